-- Whitespace term counts per document (long-form term-document matrix).
WITH c AS (
  SELECT regexp_replace(path, '^.*/', '') AS doc, line FROM corpus_lines
  WHERE NOT (starts_with(regexp_replace(path, '^.*/', ''), '_')
          OR starts_with(regexp_replace(path, '^.*/', ''), '.'))),
t AS (SELECT doc, unnest(regexp_extract_all(line, '[^ \t\n\r\f]+')) AS term FROM c)
SELECT term, doc, count(*)::BIGINT AS tf FROM t GROUP BY term, doc
