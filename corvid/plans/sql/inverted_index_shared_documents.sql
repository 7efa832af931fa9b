-- Inverted index over documents rows named by doc_id, no empty term.
WITH t AS (SELECT doc_id, unnest(regexp_extract_all(text, '[^ \t\n\x0B\f\r,]+')) AS term FROM documents),
tf AS (SELECT term, doc_id, count(*)::BIGINT AS tf FROM t GROUP BY term, doc_id)
SELECT term, ((200 * sum(tf) + count(*)) // (2 * count(*))) / 100.0 AS avg_freq,
       list(struct_pack(doc_id := doc_id, tf := tf) ORDER BY doc_id) AS postings
FROM tf GROUP BY term
