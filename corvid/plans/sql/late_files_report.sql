-- Files that landed more than 86,400 seconds after they were written.
WITH n AS (SELECT path, count(*)::BIGINT AS n_lines FROM corpus_lines GROUP BY path)
SELECT f.path, regexp_replace(f.path, '^.*/', '') AS doc, f.modified_at, f.landed_at,
       ((epoch_us(f.landed_at) - epoch_us(f.modified_at)) // 1000000)::BIGINT AS delay_seconds,
       coalesce(n.n_lines, 0)::BIGINT AS n_lines
FROM corpus_files f LEFT JOIN n USING (path)
WHERE f.landed_at IS NOT NULL AND epoch_us(f.landed_at) - epoch_us(f.modified_at) > 86400000000
