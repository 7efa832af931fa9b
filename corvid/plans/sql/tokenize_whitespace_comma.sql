-- One row per token split on runs of whitespace (with vertical tab) and commas.
WITH c AS (
  SELECT regexp_replace(path, '^.*/', '') AS doc, line FROM corpus_lines
  WHERE NOT (starts_with(regexp_replace(path, '^.*/', ''), '_')
          OR starts_with(regexp_replace(path, '^.*/', ''), '.')))
SELECT doc, unnest(regexp_extract_all(line, '[^ \t\n\x0B\f\r,]+')) AS term FROM c
