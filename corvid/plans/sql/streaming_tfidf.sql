-- After both tables streamed in, the scores equal the batch TF-IDF.
WITH c AS (
  SELECT regexp_replace(path, '^.*/', '') AS doc, line FROM corpus_lines
  WHERE NOT (starts_with(regexp_replace(path, '^.*/', ''), '_')
          OR starts_with(regexp_replace(path, '^.*/', ''), '.'))),
t AS (SELECT doc, unnest(regexp_extract_all(line, '[^ \t\n\r\f]+')) AS term FROM c),
tf AS (SELECT doc, term, count(*)::BIGINT AS tf FROM t GROUP BY doc, term),
d AS (SELECT term, count(*) AS df FROM tf GROUP BY term),
n AS (SELECT count(DISTINCT path)::DOUBLE AS n FROM corpus_files)
SELECT tf.doc, tf.term, tf.tf, log10((SELECT n FROM n) / (d.df + 1)) AS idf,
       tf.tf * log10((SELECT n FROM n) / (d.df + 1)) AS tfidf
FROM tf JOIN d USING (term)
