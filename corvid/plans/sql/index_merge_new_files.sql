-- A merged index equals the index built from all lines at once.
WITH c AS (
  SELECT regexp_replace(path, '^.*/', '') AS doc, line FROM corpus_lines
  WHERE NOT (starts_with(regexp_replace(path, '^.*/', ''), '_')
          OR starts_with(regexp_replace(path, '^.*/', ''), '.'))),
t AS (
  SELECT doc, unnest(regexp_extract_all(line, '[^ \t\n\x0B\f\r,]+')) AS term FROM c
  UNION ALL
  SELECT doc, '' FROM c
  WHERE line = ''
     OR (regexp_matches(line, '^[ \t\n\x0B\f\r,]') AND regexp_matches(line, '[^ \t\n\x0B\f\r,]'))),
tf AS (SELECT term, doc, count(*)::BIGINT AS tf FROM t GROUP BY term, doc)
SELECT term,
       ((200 * sum(tf) + count(*)) // (2 * count(*))) / 100.0 AS avg_freq,
       list(struct_pack(doc := doc, tf := tf) ORDER BY doc) AS postings
FROM tf GROUP BY term
