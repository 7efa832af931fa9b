-- Customer lines without exactly eight fields, with their field count.
WITH s AS (SELECT path, line, regexp_replace(line, '\|+$', '') AS stripped FROM customer_lines),
n AS (SELECT path, line, CASE WHEN stripped = '' THEN 0 ELSE len(string_split(stripped, '|')) END::INTEGER AS n_fields FROM s)
SELECT path, line, n_fields FROM n WHERE n_fields <> 8
