"""Approximate aggregates: distinct counts, quantiles and frequent items.

Distinct counts use Spark's HyperLogLog sketches (``hll_sketch_agg``),
which are merged partially on every executor, so a large group never sends
its values through one task. Sketches stay small for small groups and
switch to a fixed-size register array for large ones. Groups whose
estimate is small are then recounted exactly, which costs little and makes
counts up to ``exact_below`` exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from corvid.operators.sizing import join_small, materialize

# Default sketch size: 2^12 registers, about 1.6% relative standard error.
LG_CONFIG_K = 12
# Groups recounted exactly are broadcast to the scan below this many keys.
RECOUNT_BROADCAST_KEYS = 1_000_000
# Values a frequent-items sketch tracks: with the least, counts are off by
# about 0.02% of all rows; Spark allows no more than the most.
LEAST_TRACKED = 10_000
MOST_TRACKED = 1_000_000


def approx_distinct_by(df: DataFrame, keys: list[str], value: str, out: str = "n_est",
                       exact_below: int = 100, lg_config_k: int = LG_CONFIG_K,
                       extra_aggs: list | None = None) -> DataFrame:
    """``keys, out``: estimated distinct ``value`` count per group.

    Groups whose estimate is at most twice ``exact_below`` are recounted
    exactly, so every true count up to ``exact_below`` comes out exact. The
    estimates are written once to the shared work folder; the rows to
    recount are then picked by a join against the shorter of the two key
    lists -- a semi-join on the small groups or an anti-join on the large
    ones -- so the list that is joined stays as small as possible.
    """
    aggs = [F.hll_sketch_estimate(F.hll_sketch_agg(F.col(value), lg_config_k)).alias("__est")]
    est = materialize(df.where(F.col(value).isNotNull()).groupBy(*keys)
                      .agg(*aggs, *(extra_aggs or [])), "estimates")
    limit = 2 * exact_below
    sizes = est.agg(F.count_if(F.col("__est") <= limit).alias("small"),
                    F.count_if(F.col("__est") > limit).alias("large")).first()
    renamed = [F.col(k).alias(f"__k{i}") for i, k in enumerate(keys)]

    def cond(big: DataFrame, sm: DataFrame):
        return [big[k].eqNullSafe(sm[f"__k{i}"]) for i, k in enumerate(keys)]

    rows = df.select(*keys, value)
    if sizes["small"] <= sizes["large"]:
        picked = join_small(rows, est.where(F.col("__est") <= limit).select(*renamed), cond,
                            "left_semi", RECOUNT_BROADCAST_KEYS)
    else:
        picked = join_small(rows, est.where(F.col("__est") > limit).select(*renamed), cond,
                            "left_anti", RECOUNT_BROADCAST_KEYS)
    exact = picked.groupBy(*keys).agg(F.count_distinct(value).alias("__exact"))
    joined = est.join(exact, [est[k].eqNullSafe(exact[k]) for k in keys], "left")
    return joined.select(
        *[est[k] for k in keys],
        F.coalesce(F.col("__exact"), F.col("__est")).cast("bigint").alias(out),
        *[est[c] for c in est.columns if c not in keys and c != "__est"])


def approx_distinct(df: DataFrame, value: str, exact_below: int = 100,
                    lg_config_k: int = LG_CONFIG_K) -> int:
    """Estimated distinct count of a whole column (exact when small)."""
    row = df.agg(F.hll_sketch_estimate(F.hll_sketch_agg(F.col(value), lg_config_k))).first()
    est = int(row[0] or 0)
    if est <= 2 * exact_below:
        return int(df.agg(F.count_distinct(value)).first()[0])
    return est


def approx_top_items(df: DataFrame, value: str, k: int) -> DataFrame:
    """The ``k`` most frequent values with their counts, without counting every value.

    A mergeable sketch over all rows nominates candidates; only those are
    counted exactly. The sketch names only values that stand out from its
    error. Where fewer than ``k`` do, as with evenly frequent values, every
    value is counted. Returns ``value, n_est, rank``.
    """
    df = df.where(F.col(value).isNotNull())
    tracked = min(MOST_TRACKED, max(LEAST_TRACKED, 10 * k))
    found = F.call_function("approx_top_k", F.col(value), F.lit(min(2 * k, tracked)), F.lit(tracked))
    nominated = materialize(df.agg(found.alias("__found")).select(F.explode("__found.item").alias("__cand")),
                            "top_items")
    if nominated.count() >= k:
        df = join_small(df, nominated, lambda rows, few: rows[value] == few["__cand"], "left_semi",
                        RECOUNT_BROADCAST_KEYS)
    counted = df.groupBy(value).agg(F.count(F.lit(1)).alias("n_est"))
    top = counted.orderBy(F.col("n_est").desc(), F.col(value)).limit(k)
    # At most k rows: ranked in one task.
    w = Window.orderBy(F.col("n_est").desc(), F.col(value))
    return top.withColumn("rank", F.row_number().over(w).cast("int"))
