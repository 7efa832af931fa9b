-- Every place where a document holds three neighbouring terms of a user's text, read from the texts themselves.
WITH q AS (SELECT regexp_extract_all(text, '[^ \t\n\x0B\f\r,]+') AS w FROM conversations WHERE role = 'user'),
p AS (SELECT DISTINCT unnest(list_transform(range(1, len(w) - 1), lambda i: array_to_string(w[i:i + 2], ' '))) AS phrase FROM q),
d AS (SELECT doc_id, regexp_extract_all(text, '[^ \t\n\x0B\f\r,]+') AS w FROM documents),
r AS (SELECT doc_id, w, unnest(range(1, len(w) - 1)) AS position FROM d)
SELECT phrase, doc_id, position FROM (SELECT array_to_string(w[position:position + 2], ' ') AS phrase, doc_id, position FROM r)
WHERE phrase IN (SELECT phrase FROM p)
