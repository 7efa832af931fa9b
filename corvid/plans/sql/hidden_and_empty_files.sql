-- Listed files without lines, hidden files, and files with lines but no listing.
WITH f AS (SELECT DISTINCT path FROM corpus_files),
n AS (SELECT path, count(*)::BIGINT AS n_lines FROM corpus_lines GROUP BY path),
b AS (SELECT coalesce(f.path, n.path) AS path, f.path IS NOT NULL AS listed,
             coalesce(n.n_lines, 0)::BIGINT AS n_lines
      FROM f FULL JOIN n ON f.path = n.path),
k AS (SELECT path, regexp_replace(path, '^.*/', '') AS doc, listed,
             starts_with(regexp_replace(path, '^.*/', ''), '_') OR starts_with(regexp_replace(path, '^.*/', ''), '.') AS hidden,
             n_lines FROM b)
SELECT path, doc, listed, hidden, n_lines,
       CASE WHEN hidden THEN 'hidden' WHEN NOT listed THEN 'unlisted' ELSE 'empty' END AS kind
FROM k WHERE hidden OR NOT listed OR n_lines = 0
