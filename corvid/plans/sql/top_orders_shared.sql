-- Top orders of the typed orders table with ship priority o_custkey % 100.
WITH r AS (SELECT o_orderkey, o_orderpriority, o_custkey % 100 AS o_shippriority FROM orders WHERE o_custkey IS NOT NULL)
SELECT o_orderkey, o_orderpriority, o_shippriority FROM r
QUALIFY o_shippriority = max(o_shippriority) OVER (PARTITION BY o_orderpriority)
