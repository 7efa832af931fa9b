-- Old text form of top orders: key text, priority, negated ship priority; empty priority left out.
WITH o AS (SELECT string_split(line, '|') AS f FROM order_lines),
r AS (SELECT f[1] AS k, f[6] AS p, f[8]::INTEGER AS s FROM o)
SELECT k || p || (-s)::VARCHAR AS line FROM r
WHERE p <> ''
QUALIFY s = max(s) OVER (PARTITION BY p)
