-- Per customer nation and priority, order lines tied at the highest ship priority.
WITH s AS (SELECT line, regexp_replace(line, '\|+$', '') AS stripped FROM customer_lines),
f AS (SELECT line, string_split(stripped, '|') AS f FROM s WHERE stripped <> '' AND len(string_split(stripped, '|')) = 8),
c AS (SELECT f[1]::BIGINT AS c_custkey, min(f[4]::INTEGER) AS c_nationkey FROM f GROUP BY 1),
o AS (SELECT string_split(line, '|') AS g FROM order_lines),
r AS (SELECT g[1]::BIGINT AS o_orderkey, g[2]::BIGINT AS o_custkey, g[6] AS o_orderpriority, g[8]::INTEGER AS o_shippriority FROM o)
SELECT c.c_nationkey, r.o_orderpriority, r.o_orderkey, r.o_custkey, r.o_shippriority
FROM r JOIN c ON r.o_custkey = c.c_custkey
QUALIFY r.o_shippriority = max(r.o_shippriority) OVER (PARTITION BY c.c_nationkey, r.o_orderpriority)
