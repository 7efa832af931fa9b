"""Deal documents to shards of nearly equal size without splitting equal texts.

Documents with equal texts stay together. Texts fall into a fixed number of
cells by their hash, so the list of cell sizes stays small however large the
corpus is; the cells, in hash order, are the atomic groups. The smallest shard
capacity for which a greedy pass over them needs no more than the wanted
shards is found by binary search, and the list is cut under that capacity.

A group larger than an even share of what remains (a text copied very often)
gets a shard of its own first, so it doesn't make room in the others' capacity.
All steps are Spark SQL; only the cut points come back to the calling process.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Atomic groups at most; equal texts always share one.
CELL_BITS = 16
#: A cell's rows are numbered in so many parts, so that a text that is a third of all rows isn't one task's work.
PARTS = 256

# One row with ``giants``, the cells that get a shard each, and ``cuts``, the
# cells at which a new shard begins among the others, in cell order.
CUT_POINTS = """
WITH sized AS (SELECT cell, sum(size) AS bytes FROM {rows} GROUP BY cell),
listed AS (
  SELECT array_sort(collect_list(struct(cell, bytes))) AS cells, coalesce(sum(bytes), 0L) AS total FROM sized),
parted AS (
  SELECT cells, aggregate(
    slice(sort_array(transform(cells, c -> struct(c.bytes, c.cell)), false), 1, {shards}),
    struct(total AS rest, {shards}L AS shards, CAST(array() AS array<int>) AS giants),
    (s, c) -> if(c.bytes * s.shards > s.rest,
      struct(s.rest - c.bytes AS rest, s.shards - 1L AS shards, array_append(s.giants, c.cell) AS giants), s)) AS p
  FROM listed),
ordered AS (
  SELECT p.rest, p.shards, p.giants, filter(cells, c -> NOT array_contains(p.giants, c.cell)) AS cells FROM parted),
bounded AS (
  SELECT *, coalesce(array_max(transform(cells, c -> c.bytes)), 0L) AS largest,
    CAST(ceil(rest / shards) AS bigint) AS even FROM ordered),
searched AS (
  SELECT *, aggregate(sequence(1, 62), struct(greatest(largest, even) AS low, largest + even AS high),
    (r, i) -> if(r.low >= r.high, r,
      if(aggregate(cells, struct(1L AS used, 0L AS fill),
           (s, c) -> if(s.fill + c.bytes <= (r.low + r.high) DIV 2,
             struct(s.used AS used, s.fill + c.bytes AS fill),
             struct(s.used + 1L AS used, c.bytes AS fill))).used <= shards,
         struct(r.low AS low, (r.low + r.high) DIV 2 AS high),
         struct((r.low + r.high) DIV 2 + 1L AS low, r.high AS high)))).low AS capacity
  FROM bounded),
-- The first cells at which the last shard, the last two and so on may begin without exceeding the capacity.
limited AS (
  SELECT *, aggregate(reverse(cells), struct(0L AS fill, -1 AS start, CAST(array() AS array<int>) AS starts),
    (s, c) -> if(s.fill + c.bytes <= capacity,
      struct(s.fill + c.bytes AS fill, c.cell AS start, s.starts AS starts),
      struct(c.bytes AS fill, c.cell AS start, array_append(s.starts, s.start) AS starts))).starts AS starts
  FROM searched)
SELECT giants, capacity, aggregate(cells,
  struct(0L AS fill, rest, shards, CAST(array() AS array<int>) AS cuts),
  (s, c) -> if(s.fill > 0 AND s.shards > 1 AND (s.fill + c.bytes > capacity
      OR (2 * s.fill + c.bytes) * s.shards >= 2 * s.rest
        AND c.cell >= coalesce(get(starts, CAST(s.shards - 2 AS int)), -1)),
    struct(c.bytes AS fill, s.rest - s.fill AS rest, s.shards - 1L AS shards, array_append(s.cuts, c.cell) AS cuts),
    struct(s.fill + c.bytes AS fill, s.rest AS rest, s.shards AS shards, s.cuts AS cuts))).cuts AS cuts
FROM limited
"""


def shard_rows(docs: DataFrame, group: str, size: Column, order: str, shards: int) -> DataFrame:
    """Add ``shard`` (from 0) and ``slot``, the row's place in its shard, gapless from 0.

    Rows with equal values of column ``group`` stay together; a text is best
    given by its hash, so that it isn't shuffled. ``size`` is what a row weighs. The largest shard is as small as cuts in
    the order of the groups allow, and the others are near the mean. ``slot``
    follows the groups and, in them, column ``order``. Rows without a group
    value are one group; repeated rows are placed one by one; an empty table
    stays empty. The added columns replace columns of the same names.
    """
    spark = docs.sparkSession
    cell = F.shiftrightunsigned(F.xxhash64(group), 64 - CELL_BITS).cast("int")
    cuts = spark.sql(CUT_POINTS.replace("{shards}", str(int(shards))),
                     rows=docs.select(cell.alias("cell"), size.cast("bigint").alias("size"))).first()

    def shard_of(cell: Column) -> Column:
        own = F.array_position(F.lit(cuts.giants).cast("array<int>"), cell)
        among = F.size(F.filter(F.lit(cuts.cuts).cast("array<int>"), lambda first: first <= cell))
        return F.when(own > 0, F.lit(shards) - own).otherwise(among).cast("int")

    part = cell * PARTS + F.pmod(F.xxhash64(F.col(order)), F.lit(PARTS)).cast("int")
    rows = docs.drop("shard", "slot").withColumn("_part", part)
    counts = (rows.groupBy("_part").agg(F.count("*").alias("_rows"))
              .withColumn("shard", shard_of(F.shiftright("_part", PARTS.bit_length() - 1))))
    before = Window.partitionBy("shard").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("_part", "shard", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_start"))
    place = F.row_number().over(Window.partitionBy("_part").orderBy(order)) - 1
    return (rows.withColumn("_place", place).join(starts, "_part")
            .withColumn("slot", F.col("_start") + F.col("_place")).drop("_part", "_start", "_place"))
