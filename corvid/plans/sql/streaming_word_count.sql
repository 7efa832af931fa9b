-- After all lines streamed in, the counts equal the batch word count.
WITH c AS (
  SELECT line FROM corpus_lines
  WHERE NOT (starts_with(regexp_replace(path, '^.*/', ''), '_')
          OR starts_with(regexp_replace(path, '^.*/', ''), '.'))),
w AS (SELECT unnest(regexp_extract_all(line, '[^ \t\n\r\f]+')) AS word FROM c)
SELECT word, count(*)::BIGINT AS n FROM w GROUP BY word
