"""Words that occur together more often than chance would have it."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from corvid.functions.text import index_terms
from corvid.operators.products import Entries, inner_products
from corvid.operators.sizing import join_small, materialize

#: Terms with their counts are broadcast up to this many rows.
TERM_ROWS = 2_000_000
#: The likelihood ratio that independent words exceed once in a thousand times.
SIGNIFICANT = 10.83
#: Words of a block, more or less, and the least number of blocks.
BLOCK_WORDS, LEAST_BLOCKS = 4096, 6
#: What lines send to two blocks: line and place of each word, and how often the line occurs.
COLUMNS = ("line_a", "place_a", "copies", "line_b", "place_b")
MEETING = ("low int, high int, line_a array<int>, place_a array<int>, copies array<bigint>, "
           "line_b array<int>, place_b array<int>")


def likelihood_ratio(both: Column, a: Column, b: Column, n: int) -> Column:
    """Twice the sum of ``O * ln(O / E)`` over the lines with both words, either or none."""
    cells = [(both, a, b), (a - both, a, n - b), (b - both, n - a, b), (n - a - b + both, n - a, n - b)]
    return 2 * sum((F.when(seen > 0, seen * F.ln(seen.cast("double") * n / (row.cast("double") * column)))
                    .otherwise(0.0) for seen, row, column in cells), F.lit(0.0))


def associated_words(lines: DataFrame, text: str, min_lines: int = 10, least: float = SIGNIFICANT) -> DataFrame:
    """``term_a, term_b, n_lines, n_a, n_b, score`` for the word pairs that share lines significantly often.

    A word counts once per line. Repeated lines are joined first and count by
    their number. A pair can't share more lines than its rarer word has, so
    words in fewer than ``min_lines`` lines are left out before pairs are made.

    Words are dealt into blocks, and every two blocks count their pairs in one
    task. A line sends its words there once, and not a row for each pair.
    """
    n = lines.count()
    texts = lines.groupBy(F.col(text).alias("text")).agg(F.count("*").alias("copies"))
    texts = texts.withColumn("line", F.monotonically_increasing_id())
    tokens = materialize(texts.select(
        "line", "copies", F.explode_outer(F.array_distinct(index_terms(F.col("text")))).alias("term")).where("term IS NOT NULL"), "tokens")
    counts = materialize(tokens.groupBy("term").agg(F.sum("copies").alias("n")).where(F.col("n") >= min_lines), "counts")
    blocks = max(-(-counts.count() // BLOCK_WORDS), LEAST_BLOCKS)
    # A word's number is its place in its block times the blocks, plus the block.
    counts = counts.withColumn("block", F.pmod(F.xxhash64("term"), F.lit(blocks)))
    place = F.row_number().over(Window.partitionBy("block").orderBy("term")) - 1
    words = materialize(counts.select("term", "n", (place * F.lit(blocks).cast("bigint") + F.col("block")).alias("word")), "words")
    size = (words.agg(F.max("word")).first()[0] or 0) // blocks + 1
    numbered = join_small(tokens, words.select("term", "word"), "term", "inner", TERM_ROWS).groupBy("line").agg(
        F.first("copies").alias("copies"), F.collect_list("word").alias("words"))
    # Twice as many partitions as pairs of blocks, so that few pairs share one.
    met = numbered.select("copies", "words").mapInArrow(lambda batches: _send_to_blocks(batches, blocks), MEETING).repartition(
        blocks * (blocks + 1), "low", "high")
    pairs = met.groupBy("low", "high").applyInArrow(
        _pair_counter(blocks, size, min_lines), "word_a bigint, word_b bigint, n_lines bigint")
    for name in "ab":
        own = words.select(F.col("word").alias(f"word_{name}"), F.col("term").alias(f"term_{name}"), F.col("n").alias(f"n_{name}"))
        pairs = join_small(pairs, own, f"word_{name}", "inner", TERM_ROWS)
    score = likelihood_ratio(F.col("n_lines"), F.col("n_a"), F.col("n_b"), n)
    more = F.col("n_lines") > F.col("n_a").cast("double") * F.col("n_b") / n
    first = F.col("term_a") < F.col("term_b")
    ordered = (F.when(first, F.col(f"{c}_{x}")).otherwise(F.col(f"{c}_{y}")).alias(f"{c}_{x}")
               for c in ("term", "n") for x, y in ("ab", "ba"))
    return (pairs.where(more).select(*ordered, "n_lines", score.alias("score")).where(F.col("score") >= least)
            .select("term_a", "term_b", "n_lines", "n_a", "n_b", "score"))


def _send_to_blocks(batches: Iterator[pa.RecordBatch], blocks: int) -> Iterator[pa.RecordBatch]:
    """For every two blocks, the words of either in the lines that have words of both."""
    for batch in batches:
        copies, words = batch.column(0).to_numpy(), batch.column(1).flatten().to_numpy()
        line = np.repeat(np.arange(batch.num_rows), batch.column(1).value_lengths().to_numpy(zero_copy_only=False))
        order = np.argsort(words % blocks, kind="stable")
        line, place, block = line[order].astype(np.int32), (words // blocks)[order].astype(np.int32), (words % blocks)[order]
        edges = np.searchsorted(block, np.arange(blocks + 1))
        own = [slice(a, b) for a, b in zip(edges[:-1], edges[1:])]
        has = np.zeros((blocks, batch.num_rows), bool)
        has[block, line] = True
        rows = []
        for low in range(blocks):
            for high in range(low, blocks):
                a, b = has[high][line[own[low]]], has[low][line[own[high]]]
                if a.any():
                    at = line[own[low]][a]
                    rows.append((low, high, at, place[own[low]][a], copies[at], line[own[high]][b], place[own[high]][b]))
        if rows:
            kinds = [pa.int32(), pa.int32(), *(pa.list_(t) for t in (pa.int32(), pa.int32(), pa.int64(), pa.int32(), pa.int32()))]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds)],
                                             names=["low", "high", "line_a", "place_a", "copies", "line_b", "place_b"])


def _pair_counter(blocks: int, size: int, min_lines: int) -> Callable:
    """Counts the lines that each word of a block, which has up to ``size``, shares with each word of another."""
    def count(key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        low, high = (k.as_py() for k in key)
        shared = np.zeros((size, size))
        for batch in batches:
            for k in range(batch.num_rows):
                line_a, place_a, copies, line_b, place_b = (batch.column(c)[k].values.to_numpy() for c in COLUMNS)
                inner_products(Entries(place_a, line_a, copies, size),
                               Entries(place_b, line_b, np.ones(len(line_b)), size), shared)
        often = shared >= min_lines
        a, b = np.nonzero(np.triu(often, 1) if low == high else often)
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (
            a * blocks + low, b * blocks + high, shared[a, b].astype(np.int64))], names=["word_a", "word_b", "n_lines"])

    return count
