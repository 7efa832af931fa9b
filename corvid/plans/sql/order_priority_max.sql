-- Highest ship priority per exact order priority text.
WITH o AS (SELECT line, string_split(line, '|') AS f FROM order_lines),
r AS (SELECT line, f[1]::BIGINT AS o_orderkey, f[6] AS o_orderpriority, f[8]::INTEGER AS o_shippriority FROM o)
SELECT o_orderpriority, max(o_shippriority) AS max_shippriority FROM r GROUP BY 1
