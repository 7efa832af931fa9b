-- Balance sums per nation key of the typed customer table, NULL keys included.
SELECT c_nationkey, sum(c_acctbal::DECIMAL(18,2))::DOUBLE AS c_acctbal_sum
FROM customer GROUP BY c_nationkey
