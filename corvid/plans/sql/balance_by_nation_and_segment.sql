-- Balance sums and line counts per nation key and market segment.
WITH s AS (SELECT line, regexp_replace(line, '\|+$', '') AS stripped FROM customer_lines),
f AS (SELECT line, string_split(stripped, '|') AS f FROM s WHERE stripped <> '' AND len(string_split(stripped, '|')) = 8)
SELECT f[4]::INTEGER AS c_nationkey, f[7] AS c_mktsegment,
       sum(f[6]::DECIMAL(18,2))::DOUBLE AS c_acctbal_sum, count(*)::BIGINT AS n_lines
FROM f GROUP BY 1, 2
