-- Order keys on two or more lines and how their copies differ.
WITH o AS (SELECT line, string_split(line, '|') AS f FROM order_lines),
r AS (SELECT line, f[1]::BIGINT AS o_orderkey, f[6] AS o_orderpriority, f[8]::INTEGER AS o_shippriority FROM o)
SELECT o_orderkey, count(*)::BIGINT AS n_lines, count(DISTINCT line)::BIGINT AS n_distinct,
       count(DISTINCT o_orderpriority)::BIGINT AS n_priorities,
       max(o_shippriority) AS max_shippriority, min(o_shippriority) AS min_shippriority
FROM r GROUP BY o_orderkey HAVING count(*) >= 2
