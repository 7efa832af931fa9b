-- Index tokens plus the line-level empty-string terms of Java's split.
WITH c AS (
  SELECT regexp_replace(path, '^.*/', '') AS doc, line FROM corpus_lines
  WHERE NOT (starts_with(regexp_replace(path, '^.*/', ''), '_')
          OR starts_with(regexp_replace(path, '^.*/', ''), '.')))
SELECT doc, unnest(regexp_extract_all(line, '[^ \t\n\x0B\f\r,]+')) AS term FROM c
UNION ALL
SELECT doc, '' AS term FROM c
WHERE line = ''
   OR (regexp_matches(line, '^[ \t\n\x0B\f\r,]') AND regexp_matches(line, '[^ \t\n\x0B\f\r,]'))
