-- Every line of a visible file once, with its path and document name.
SELECT path, regexp_replace(path, '^.*/', '') AS doc, line AS text
FROM corpus_lines
WHERE NOT (starts_with(regexp_replace(path, '^.*/', ''), '_')
        OR starts_with(regexp_replace(path, '^.*/', ''), '.'))
