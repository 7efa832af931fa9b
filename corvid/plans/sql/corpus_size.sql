-- Listed entries (N), visible entries, documents with lines, visible empty files.
WITH f AS (SELECT DISTINCT path, regexp_replace(path, '^.*/', '') AS doc FROM corpus_files),
l AS (SELECT DISTINCT path, regexp_replace(path, '^.*/', '') AS doc FROM corpus_lines)
SELECT
  (SELECT count(*) FROM f)::BIGINT AS n_entries,
  (SELECT count(*) FROM f WHERE NOT (starts_with(doc, '_') OR starts_with(doc, '.')))::BIGINT AS n_visible,
  (SELECT count(DISTINCT doc) FROM l WHERE NOT (starts_with(doc, '_') OR starts_with(doc, '.')))::BIGINT AS n_with_lines,
  (SELECT count(*) FROM f WHERE NOT (starts_with(doc, '_') OR starts_with(doc, '.'))
     AND path NOT IN (SELECT path FROM l))::BIGINT AS n_empty
