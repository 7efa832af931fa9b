-- Every order line with unreadable fields as NULL and the first problem found.
WITH o AS (SELECT line, string_split(line, '|') AS f,
                  len(string_split(line, '|')) - CASE WHEN line = '' OR suffix(line, '|') THEN 1 ELSE 0 END AS n
           FROM order_lines),
p AS (SELECT n,
             CASE WHEN n >= 1 AND regexp_full_match(f[1], '[+-]?[0-9]+') THEN TRY_CAST(f[1] AS BIGINT) END AS k,
             CASE WHEN n >= 6 THEN f[6] END AS pr,
             CASE WHEN n >= 8 AND regexp_full_match(f[8], '[+-]?[0-9]+') THEN TRY_CAST(f[8] AS INTEGER) END AS s
      FROM o)
SELECT k AS o_orderkey, pr AS o_orderpriority, s AS o_shippriority,
       CASE WHEN n < 8 THEN 'short' WHEN k IS NULL THEN 'bad_key' WHEN s IS NULL THEN 'bad_ship' END AS problem
FROM p
