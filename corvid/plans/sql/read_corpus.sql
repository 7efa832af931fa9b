-- Corpus lines of visible files, tagged with the file's base name.
SELECT regexp_replace(path, '^.*/', '') AS doc, line AS text
FROM corpus_lines
WHERE NOT (starts_with(regexp_replace(path, '^.*/', ''), '_')
        OR starts_with(regexp_replace(path, '^.*/', ''), '.'))
