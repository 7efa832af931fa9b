-- Terms held by at least half of the N listed entries.
WITH c AS (
  SELECT regexp_replace(path, '^.*/', '') AS doc, line FROM corpus_lines
  WHERE NOT (starts_with(regexp_replace(path, '^.*/', ''), '_')
          OR starts_with(regexp_replace(path, '^.*/', ''), '.'))),
t AS (SELECT DISTINCT doc, unnest(regexp_extract_all(line, '[^ \t\n\r\f]+')) AS term FROM c),
n AS (SELECT count(DISTINCT path)::DOUBLE AS n FROM corpus_files),
d AS (SELECT term, count(*)::BIGINT AS df FROM t GROUP BY term)
SELECT term, df, df / (SELECT n FROM n) AS df_share, log10((SELECT n FROM n) / (df + 1)) AS idf
FROM d WHERE df >= 0.5 * (SELECT n FROM n)
