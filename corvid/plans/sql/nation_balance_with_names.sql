-- Balance sums per nation key labelled with nation and region names.
WITH s AS (SELECT line, regexp_replace(line, '\|+$', '') AS stripped FROM customer_lines),
f AS (SELECT line, string_split(stripped, '|') AS f FROM s WHERE stripped <> '' AND len(string_split(stripped, '|')) = 8),
b AS (SELECT f[4]::INTEGER AS c_nationkey, sum(f[6]::DECIMAL(18,2))::DOUBLE AS c_acctbal_sum FROM f GROUP BY 1)
SELECT b.c_nationkey, n.n_name, r.r_name, b.c_acctbal_sum
FROM b LEFT JOIN nation n ON n.n_nationkey = b.c_nationkey
       LEFT JOIN region r ON r.r_regionkey = n.n_regionkey
