-- The stored index text: term, tab, two-decimal average, comma, doc:tf; pairs.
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
tf AS (SELECT term, doc, count(*)::BIGINT AS tf FROM t GROUP BY term, doc),
agg AS (
  SELECT term, (200 * sum(tf) + count(*)) // (2 * count(*)) AS h,
         string_agg(doc || ':' || tf::VARCHAR || ';', '' ORDER BY doc) AS pairs
  FROM tf GROUP BY term)
SELECT term || chr(9) || (h // 100)::VARCHAR || '.' || lpad((h % 100)::VARCHAR, 2, '0')
       || ',' || pairs AS line
FROM agg
