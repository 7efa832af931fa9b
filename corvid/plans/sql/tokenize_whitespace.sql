-- One row per whitespace token (separators: space, tab, newline, CR, form feed).
WITH c AS (
  SELECT regexp_replace(path, '^.*/', '') AS doc, line FROM corpus_lines
  WHERE NOT (starts_with(regexp_replace(path, '^.*/', ''), '_')
          OR starts_with(regexp_replace(path, '^.*/', ''), '.')))
SELECT doc, unnest(regexp_extract_all(line, '[^ \t\n\r\f]+')) AS term FROM c
