"""Grouped sums and maxima, top rows per group with ties, and ordered positions.

Top rows per group are found as a grouped maximum joined back to the rows,
not as a window: the maximum is a partial-then-final aggregate, and the
join is a broadcast of one row per group when the group count is checked
to be small. The rows themselves never shuffle, however skewed the groups.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from corvid.operators.sizing import join_small, materialize

# Largest number of group rows broadcast to the executors without a shuffle.
BROADCAST_GROUP_LIMIT = 1_000_000


def group_sum(df: DataFrame, keys: list[str], value: str, out: str = "total",
              scale: int | None = None) -> DataFrame:
    """Sum ``value`` per key, NULL keys forming their own group.

    With ``scale`` the values are summed exactly as decimals with that many
    places, and the result is the nearest double.
    """
    v = F.col(value)
    if scale is not None:
        v = v.cast(f"decimal(38,{scale})")
    s = F.sum(v)
    if scale is not None or isinstance(df.schema[value].dataType, DecimalType):
        s = s.cast("double")
    return df.groupBy(*keys).agg(s.alias(out))


def group_max(df: DataFrame, keys: list[str], value: str, out: str | None = None) -> DataFrame:
    """The largest ``value`` per key."""
    return df.groupBy(*keys).agg(F.max(value).alias(out or f"max_{value}"))


def top_per_group(df: DataFrame, keys: list[str], value: str,
                  max_groups: int = BROADCAST_GROUP_LIMIT) -> DataFrame:
    """Every row whose ``value`` equals the largest ``value`` of its group.

    Ties are all kept; NULL keys form a group; rows with a NULL value are
    never kept. Groups are matched null-safely.
    """
    # The hash makes Spark compute all columns of all rows here, so a column that raises an error
    # for a bad row does so even if that row is below its group's maximum.
    maxima = df.groupBy(*keys).agg(
        F.max(value).alias("__max"), F.max(F.xxhash64(*df.columns)).alias("__read"))
    maxima = maxima.where(F.col("__max").isNotNull() & F.col("__read").isNotNull())
    maxima = maxima.select(*[F.col(k).alias(f"__key{i}") for i, k in enumerate(keys)], "__max")

    def cond(big: DataFrame, small: DataFrame) -> list[Column]:
        return [big[k].eqNullSafe(small[f"__key{i}"]) for i, k in enumerate(keys)] + [
            big[value] == small["__max"]]

    return join_small(df, maxima, cond, "left_semi", max_groups)


def positions_in_order(df: DataFrame, order: list[Column], groups: list[str] | None = None,
                       pos: str = "pos", max_stat_rows: int = BROADCAST_GROUP_LIMIT,
                       write_ordered: Callable[[DataFrame], None] | None = None) -> DataFrame:
    """Add 1-based positions in a total order, restarting in each group.

    The rows are range-partitioned and sorted once, so a hot group is
    spread over many tasks instead of one. Each row takes its index within
    its sorted partition; a count table with one row per partition and
    group in it is summed into offsets, which are joined back: broadcast if
    there are at most ``max_stat_rows``, else by a shuffle.

    ``write_ordered``, if given, receives the rows while they are still in
    order (sorted within partitions, partitions in order), so a text sink
    keeps the order across its part files. The sorted rows are persisted
    only while positions are computed and written; the result is then
    written to the shared work folder, the cache is released, and the
    returned DataFrame reads that written table (in no particular order).
    A cached block lost meanwhile is recomputed from the same range
    partitioning.
    """
    groups = groups or []
    spark = df.sparkSession
    sort_cols = [F.col(g).asc_nulls_first() for g in groups] + order
    sorted_df = (df.orderBy(*sort_cols)
                 .withColumn("__pid", F.spark_partition_id())
                 .withColumn("__idx", F.monotonically_increasing_id()))
    sorted_df = sorted_df.withColumn(
        "__local", F.col("__idx") - F.shiftleft(F.col("__pid").cast("bigint"), 33))
    sorted_df = sorted_df.persist(StorageLevel.MEMORY_AND_DISK)
    stats = (sorted_df.groupBy("__pid", *groups)
             .agg(F.min("__local").alias("__first"), F.count(F.lit(1)).alias("__n")))
    # Rows of a group in earlier partitions come before this partition's rows.
    earlier = Window.partitionBy(*groups).orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = materialize(stats.select(
        F.col("__pid").alias("__opid"), *[F.col(g).alias(f"__group{i}") for i, g in enumerate(groups)],
        "__first", F.coalesce(F.sum("__n").over(earlier), F.lit(0)).alias("__before")), "offsets")
    cond = [sorted_df["__pid"] == offsets["__opid"]] + [
        sorted_df[g].eqNullSafe(offsets[f"__group{i}"]) for i, g in enumerate(groups)]
    small = offsets.count() <= max_stat_rows
    ordered = sorted_df.join(F.broadcast(offsets) if small else offsets, cond, "inner").select(
        *[sorted_df[c] for c in df.columns],
        (offsets["__before"] + sorted_df["__local"] - offsets["__first"] + 1).alias(pos))
    if write_ordered is not None and not small:
        ordered = ordered.orderBy(*sort_cols)
    try:
        if write_ordered is not None:
            write_ordered(ordered)
        return materialize(ordered, "positions")
    finally:
        sorted_df.unpersist()
