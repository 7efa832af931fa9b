-- Per UTC landing day: files landed, index terms first seen, distinct terms so far.
WITH f AS (SELECT path, CAST(to_timestamp(epoch_us(landed_at) // 1000000 / 86400 * 86400) AT TIME ZONE 'UTC' AS DATE) AS day FROM corpus_files),
l AS (SELECT f.day, c.line FROM corpus_lines c LEFT JOIN f USING (path)
      WHERE NOT (starts_with(regexp_replace(c.path, '^.*/', ''), '_')
              OR starts_with(regexp_replace(c.path, '^.*/', ''), '.'))),
t AS (SELECT day, unnest(regexp_extract_all(line, '[^ \t\n\x0B\f\r,]+')) AS term FROM l),
first AS (SELECT term, CASE WHEN bool_or(day IS NULL) THEN NULL ELSE min(day) END AS day FROM t GROUP BY term),
nt AS (SELECT day, count(*) AS n FROM first GROUP BY day),
nf AS (SELECT day, count(*) AS n FROM f GROUP BY day),
days AS (SELECT day FROM nf UNION SELECT day FROM l),
r AS (SELECT d.day, coalesce(nf.n, 0)::BIGINT AS n_files, coalesce(nt.n, 0)::BIGINT AS n_new_terms
      FROM days d LEFT JOIN nf ON d.day IS NOT DISTINCT FROM nf.day
                  LEFT JOIN nt ON d.day IS NOT DISTINCT FROM nt.day)
SELECT day, n_files, n_new_terms,
       (sum(n_new_terms) OVER (ORDER BY day ASC NULLS FIRST ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))::BIGINT AS n_terms_so_far
FROM r
