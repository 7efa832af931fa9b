-- Per document: lines, empty lines, whitespace tokens, distinct terms, code points.
WITH c AS (
  SELECT regexp_replace(path, '^.*/', '') AS doc, line FROM corpus_lines
  WHERE NOT (starts_with(regexp_replace(path, '^.*/', ''), '_')
          OR starts_with(regexp_replace(path, '^.*/', ''), '.'))),
l AS (SELECT doc, count(*)::BIGINT AS n_lines, count(*) FILTER (WHERE line = '')::BIGINT AS n_empty_lines,
             sum(length(line))::BIGINT AS n_chars FROM c GROUP BY doc),
t AS (SELECT doc, unnest(regexp_extract_all(line, '[^ \t\n\r\f]+')) AS term FROM c),
k AS (SELECT doc, count(*)::BIGINT AS n_tokens, count(DISTINCT term)::BIGINT AS n_terms FROM t GROUP BY doc)
SELECT l.doc, n_lines, n_empty_lines, coalesce(n_tokens, 0)::BIGINT AS n_tokens,
       coalesce(n_terms, 0)::BIGINT AS n_terms, n_chars
FROM l LEFT JOIN k USING (doc)
