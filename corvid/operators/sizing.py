"""Size-checked broadcasting and lineage cuts.

A side is broadcast only after its row count has been measured and found
under a limit; above the limit the join falls back to a shuffled join,
which adaptive execution can still split when a key is skewed. A tiny side
is collected with a row limit and broadcast from the driver; a larger one
is first written as a Parquet table in the session's shared checkpoint
folder, so it is computed once, its lineage is cut, and it survives the
loss of an executor.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corvid.session import new_folder


def materialize(df: DataFrame, label: str = "stage") -> DataFrame:
    """Write ``df`` once to a new Parquet folder in the shared work folder and read it back."""
    path = new_folder(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


# Sides up to this many rows are collected once and broadcast from the driver.
LOCAL_ROWS = 10_000


def join_small(big: DataFrame, small: DataFrame, on, how: str, max_rows: int,
               local_rows: int = LOCAL_ROWS) -> DataFrame:
    """Join ``big`` with ``small``, broadcasting ``small`` if it has at most ``max_rows`` rows.

    A side of at most ``local_rows`` rows (read with a limit, so a large
    side is never pulled whole) becomes a local relation; a larger one is
    written to the shared work folder and counted; above ``max_rows`` the
    join shuffles both sides instead of broadcasting.

    ``on`` is a column name, a list of names, or a function of
    ``(big, small)`` returning the join condition; column names of the two
    sides must differ when a condition is given.
    """
    spark = small.sparkSession
    rows = small.limit(local_rows + 1).collect()
    if len(rows) <= local_rows:
        local = spark.createDataFrame(rows, small.schema)
        cond = on(big, local) if callable(on) else on
        return big.join(F.broadcast(local), cond, how)
    small = materialize(small, "join_side")
    cond = on(big, small) if callable(on) else on
    if small.count() <= max_rows:
        return big.join(F.broadcast(small), cond, how)
    return big.join(small, cond, how)


def spread(df: DataFrame) -> DataFrame:
    """Spread an input read as fewer partitions than the session has cores.

    A few large row groups are read by a few tasks; for the text jobs the
    tokenising after the scan is the expensive step, so such an input is
    dealt round-robin over all cores first. An input that already has at
    least one partition per core, as any large input does, is left alone.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df
