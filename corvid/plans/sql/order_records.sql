-- Order key, priority and ship priority of every order line.
WITH o AS (SELECT line, string_split(line, '|') AS f FROM order_lines),
r AS (SELECT line, f[1]::BIGINT AS o_orderkey, f[6] AS o_orderpriority, f[8]::INTEGER AS o_shippriority FROM o)
SELECT o_orderkey, o_orderpriority, o_shippriority FROM r
