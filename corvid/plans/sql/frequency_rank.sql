-- Distinct index averages ranked from the largest, with term count and first term.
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
tf AS (SELECT term, doc, count(*) AS tf FROM t GROUP BY term, doc),
s AS (SELECT term, ((200 * sum(tf) + count(*)) // (2 * count(*))) / 100.0 AS avg_freq
      FROM tf GROUP BY term),
g AS (SELECT avg_freq, count(*)::BIGINT AS n_terms, min(term) AS first_term FROM s GROUP BY avg_freq)
SELECT avg_freq, (dense_rank() OVER (ORDER BY avg_freq DESC))::BIGINT AS dense_rank, n_terms, first_term
FROM g
