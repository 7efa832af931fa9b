-- TF-IDF with each source value (NULL included) as one document.
WITH t AS (SELECT source, unnest(regexp_extract_all(text, '[^ \t\n\r\f]+')) AS term FROM documents),
tf AS (SELECT source, term, count(*)::BIGINT AS tf FROM t GROUP BY source, term),
d AS (SELECT term, count(*) AS df FROM tf GROUP BY term),
n AS (SELECT count(*)::DOUBLE AS n FROM (SELECT DISTINCT source FROM documents))
SELECT tf.source, tf.term, tf.tf, log10((SELECT n FROM n) / (d.df + 1)) AS idf,
       tf.tf * log10((SELECT n FROM n) / (d.df + 1)) AS tfidf
FROM tf JOIN d USING (term)
