"""How filters of a corpus interact, whatever order they are applied in.

Which filters a document fails doesn't depend on their order, so documents are
counted once by the set they fail, kept as a bit mask. All orders are then
played through on these counts by a recursive query: it extends every sequence
of filters by each unused one, looks up how many documents pass all filters
applied by then, and thereby finds what the new step removed.
"""

from __future__ import annotations

from collections.abc import Mapping
from math import factorial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from corvid.operators.sizing import materialize

#: Separators of words: space, tab, line feed, vertical tab, form feed and carriage return.
_BLANKS = "[ \\t\\n\\x0B\\f\\r]+"


def text_faults(docs: DataFrame, text: str) -> dict[str, Column]:
    """Conditions under which a text is unfit for training, by letter; a null text counts as empty.

    A: fewer than 200 words. B: fewer than half as many distinct words as
    words. C: more than 2 % capital letters A-Z. D: a mark of code or markup.
    ``docs`` must have the array that ``split_words`` adds.
    """
    content, parts = F.coalesce(F.col(text), F.lit("")), F.col("_parts")
    # Blanks at an end of the text leave an empty string there, which is no word.
    first, last = F.get(parts, F.lit(0)) == "", (F.size(parts) > 1) & (F.element_at(parts, -1) == "")
    words = F.size(parts) - first.cast("int") - last.cast("int")
    distinct = F.size(F.array_distinct(parts)) - (first | last).cast("int")
    capitals = F.length(F.regexp_replace(content, "[^A-Z]+", ""))
    return {"A": words < 200, "B": 100 * distinct.cast("bigint") < 50 * words.cast("bigint"),
            "C": 100 * capitals.cast("bigint") > 2 * F.length(content).cast("bigint"), "D": content.rlike("[#$%&*|]")}


def split_words(docs: DataFrame, text: str) -> DataFrame:
    """Add ``_parts``, the text cut at blanks."""
    return docs.withColumn("_parts", F.split(F.coalesce(F.col(text), F.lit("")), _BLANKS))


def count_failures(docs: DataFrame, doc_id: str, text: str, part: str, faults: Mapping[str, Column],
                   repeat: str, labels: DataFrame, marks: Mapping[str, Column]) -> DataFrame:
    """``part, mask, n`` and a count for each of ``marks``: documents by the filters they fail.

    Bit k of ``mask`` stands for the k-th of ``faults``; the last bit, for the
    filter ``repeat``, is set if a document with a smaller id has the same
    text. Rows that share id and text are no repeats of each other, and a row
    without an id is neither a repeat nor repeated. ``marks`` are conditions
    on the table ``labels``, whose column ``doc_id`` may repeat: one row that
    fulfils a condition is enough. A null part is the empty one.

    A text that very many documents share is counted where it lies, so only
    one row for each part reaches the task that finds its smallest id.
    """
    mask = sum((F.when(fault, 1 << k).otherwise(0) for k, fault in enumerate(faults.values())), F.lit(0))
    content = F.coalesce(F.col(text), F.lit(""))
    rows = docs.select(F.col(doc_id).alias("_id"), F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"),
                       F.unhex(F.sha2(content, 256)).alias("_text"), mask.alias("_mask"))
    marked = labels.where(F.col(doc_id).isNotNull()).groupBy(F.col(doc_id).alias("_id")).agg(
        *(F.max(F.coalesce(condition, F.lit(False)).cast("int")).alias(name) for name, condition in marks.items()))
    counts = [F.count("*").alias("n"), *(F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in marks)]
    names = ["n", *marks]
    by_id = rows.join(marked, "_id", "left").groupBy("_text", "part", "_mask", "_id").agg(*counts)
    by_text = by_id.groupBy("_text", "part", "_mask", F.isnull("_id").alias("_nameless")).agg(
        F.min(F.struct("_id", *names)).alias("_first"), *(F.sum(name).alias(name) for name in names))
    smallest = F.min("_first._id").over(Window.partitionBy("_text"))
    first = F.when(F.col("_nameless"), F.struct(*names)).when(
        F.col("_first._id") == smallest, F.struct(*(F.col(f"_first.{name}").alias(name) for name in names))).otherwise(
        F.struct(*(F.lit(0).cast("bigint").alias(name) for name in names)))
    split = by_text.withColumn("_once", first).select("part", F.explode(F.array(
        F.struct(F.col("_mask").alias("mask"), *(F.col(f"_once.{name}").alias(name) for name in names)),
        F.struct((F.col("_mask") + (1 << len(faults))).alias("mask"),
                 *((F.col(name) - F.col(f"_once.{name}")).alias(name) for name in names)))).alias("_cell"))
    return split.select("part", "_cell.*").groupBy("part", "mask").agg(*(F.sum(name).alias(name) for name in names))


#: One row for each part and sequence of filters, the empty one included. ``cells`` has what passes a set of
#: filters, ``filters`` what fails each. The loop ends when no filter is left; its rows are as many as wanted.
_ORDERS = """
WITH RECURSIVE steps AS (
  SELECT part, '' AS prefix, '' AS letter, 0 AS applied, kept, {passed},
         0L AS removed, 0L AS redundant, 0L AS unique_fails, {nothing}
  FROM {{cells}} WHERE applied = 0
  UNION ALL
  SELECT s.part, concat(s.prefix, f.letter), f.letter, c.applied, c.kept, {now},
         s.kept - c.kept, f.fails - (s.kept - c.kept), f.unique_fails, {lost}
  FROM steps s
  JOIN {{filters}} f ON f.part = s.part AND s.applied & f.bit = 0
  JOIN {{cells}} c ON c.part = s.part AND c.applied = s.applied | f.bit
)
SELECT * FROM steps LIMIT ALL
"""


def play_orders(failures: DataFrame, letters: str, marks: list[str]) -> DataFrame:
    """What each filter removes at each step of every order: one row per part, order and step.

    ``failures`` has ``part, mask, n`` and a count for each of ``marks``, as
    ``count_failures`` returns them; bit k of ``mask`` is for the k-th of
    ``letters``. Returns ``part, filter_order, step`` and

    * ``kept``: documents left after this step, ``removed``: taken by it;
    * ``redundant``: failing its filter, but removed before;
    * ``unique_fails``: failing its filter and no other;
    * ``lost_<mark>``: removed by it and counted under the mark;
    * ``shapley``: what its filter removes, summed over all orders.
    """
    size, names = len(letters), ["n", *marks]
    failures = materialize(failures, "failures")
    every = F.explode(F.sequence(F.lit(0), F.lit((1 << size) - 1))).alias("applied")
    passes = F.col("mask").bitwiseAND(F.col("applied")) == 0
    cells = failures.select("*", every).groupBy("part", "applied").agg(
        *(F.sum(F.when(passes, F.col(name)).otherwise(0)).alias("kept" if name == "n" else name) for name in names))
    bits = F.explode(F.array(*(F.struct(F.lit(x).alias("letter"), F.lit(1 << k).alias("bit"))
                               for k, x in enumerate(letters)))).alias("_filter")
    fails = F.col("mask").bitwiseAND(F.col("bit")) != 0
    filters = failures.select("*", bits).select("*", "_filter.*").groupBy("part", "letter", "bit").agg(
        F.sum(F.when(fails, F.col("n")).otherwise(0)).alias("fails"),
        F.sum(F.when(F.col("mask") == F.col("bit"), F.col("n")).otherwise(0)).alias("unique_fails"))
    query = _ORDERS.format(
        passed=", ".join(marks), nothing=", ".join(f"0L AS lost_{m}" for m in marks),
        now=", ".join(f"c.{m}" for m in marks), lost=", ".join(f"s.{m} - c.{m}" for m in marks))
    steps = materialize(failures.sparkSession.sql(
        query, cells=materialize(cells, "cells"), filters=materialize(filters, "filters")), "filter_steps")
    own = steps.where("prefix <> ''")
    orders_with_prefix = F.element_at(F.array(*(F.lit(factorial(size - k)) for k in range(1, size + 1))), F.length("prefix"))
    shapley = own.groupBy("part", "letter").agg(F.sum(F.col("removed") * orders_with_prefix).alias("shapley"))
    orders = own.where(F.length("prefix") == size).select(
        "part", F.col("prefix").alias("filter_order"), F.explode(F.sequence(F.lit(1), F.lit(size))).alias("step"))
    orders = orders.withColumn("prefix", F.left("filter_order", F.col("step")))
    return orders.join(own, ["part", "prefix"]).join(shapley, ["part", "letter"]).select(
        "part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails",
        *(f"lost_{m}" for m in marks), "shapley")
