-- Position of each order line within its priority: ship priority descending, key, line text.
WITH o AS (SELECT line, string_split(line, '|') AS f FROM order_lines),
r AS (SELECT line, f[1]::BIGINT AS o_orderkey, f[6] AS o_orderpriority, f[8]::INTEGER AS o_shippriority FROM o)
SELECT o_orderkey, o_orderpriority, o_shippriority,
       (row_number() OVER (PARTITION BY o_orderpriority ORDER BY o_shippriority DESC, o_orderkey, line))::BIGINT AS pos
FROM r
