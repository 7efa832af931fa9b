-- Typed customer records of lines with exactly eight fields after trailing empties drop.
WITH s AS (SELECT line, regexp_replace(line, '\|+$', '') AS stripped FROM customer_lines),
f AS (SELECT line, string_split(stripped, '|') AS f FROM s WHERE stripped <> '' AND len(string_split(stripped, '|')) = 8)
SELECT f[1]::BIGINT AS c_custkey, f[2] AS c_name, f[3] AS c_address, f[4]::INTEGER AS c_nationkey,
       f[5] AS c_phone, f[6]::DOUBLE AS c_acctbal, f[7] AS c_mktsegment, f[8] AS c_comment
FROM f
