-- Customer keys on two or more counted lines.
WITH s AS (SELECT line, regexp_replace(line, '\|+$', '') AS stripped FROM customer_lines),
f AS (SELECT line, string_split(stripped, '|') AS f FROM s WHERE stripped <> '' AND len(string_split(stripped, '|')) = 8)
SELECT f[1]::BIGINT AS c_custkey, count(*)::BIGINT AS n_lines, count(DISTINCT line)::BIGINT AS n_distinct,
       (max(f[6]::DECIMAL(18,2)) - min(f[6]::DECIMAL(18,2)))::DOUBLE AS balance_spread
FROM f GROUP BY 1 HAVING count(*) >= 2
