"""Pack tokenised documents into training sequences of a fixed length.

A document longer than a sequence is cut into full sequences and one shorter
first piece; every other document stays whole. What is left to place are
pieces of fewer tokens than a sequence, and pieces of equal length are alike,
so packing needs only their counts by length: a table of at most
``sequence`` entries however large the corpus is. ``plan_sequences`` decides
on these counts which lengths share a sequence; Spark numbers the pieces of
each length and looks up where each number goes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from corvid.llm.byte_tokens import ByteTokens, read_tokenizer
from corvid.llm.words import schema_with
from corvid.operators.sizing import materialize

#: Characters encoded at once.
BLOCK_CHARS = 1 << 20


def _partners(counts: np.ndarray, gap: int, most: int) -> list[int] | None:
    """Up to ``most`` (one to three) available lengths that fill ``gap`` exactly, the longest first."""
    if gap == 0:
        return []
    if counts[gap]:
        return [gap]
    if most < 2:
        return None
    there = counts[:gap] > 0

    def pair(total: int, free: np.ndarray) -> tuple[int, int] | None:
        small = np.arange(1, total // 2 + 1)
        fits = (free[small] > 0) & (free[total - small] > 0)
        if total % 2 == 0 and free[total // 2] < 2:
            fits[-1:] = False
        found = np.flatnonzero(fits)
        return (total - int(small[found[0]]), int(small[found[0]])) if len(found) else None

    if gap > 1 and (two := pair(gap, counts)):
        return list(two)
    if most < 3:
        return None
    for first in np.flatnonzero(there)[::-1]:
        if gap - first < 2:
            continue
        if 3 * first < gap:
            break
        rest = counts.copy()
        rest[first] -= 1
        if two := pair(gap - int(first), rest):
            return [int(first), *two]
    return None


def plan_sequences(counts: np.ndarray, sequence: int) -> list[tuple[list[int], int]]:
    """Which lengths share a sequence, and how many sequences are filled so.

    ``counts[n]`` pieces have ``n`` tokens. From the longest length down, a
    piece gets the one, two or three others whose lengths sum up to exactly
    what it leaves free, as often as all of them are available. What finds no
    such partners is packed by best fit: the longest piece that fits, again
    and again. Each step uses up a length, so there are few steps.

    Groups of three or four can use up short pieces that longer ones need, so
    plans with fewer partners are made too, and the one with the fewest
    sequences is returned.
    """
    plans = [_plan(counts, sequence, most) for most in (3, 2, 1)]
    return min(plans, key=lambda plan: sum(times for _, times in plan))


def _plan(counts: np.ndarray, sequence: int, most: int) -> list[tuple[list[int], int]]:
    left = counts.astype(np.int64).copy()
    plan: list[tuple[list[int], int]] = []

    def use(lengths: list[int]) -> None:
        own, uses = np.unique(lengths, return_counts=True)
        times = int((left[own] // uses).min())
        left[own] -= times * uses
        plan.append((lengths, times))

    for length in range(sequence, 0, -1):
        while left[length]:
            left[length] -= 1
            partners = _partners(left, sequence - length, most)
            left[length] += 1
            if partners is None:
                break
            use([length, *partners])
    while left.any():
        lengths, free, rest = [], sequence, left.copy()
        while free and (fitting := np.flatnonzero(rest[:free + 1])).size:
            longest = int(fitting[-1])
            times = int(min(rest[longest], free // longest))
            lengths += [longest] * times
            rest[longest] -= times
            free -= times * longest
        use(lengths)
    return plan


def _places(plan: list[tuple[list[int], int]]) -> dict[str, np.ndarray]:
    """For each length and step of the plan: the first piece number it takes, and where that goes."""
    rows, taken, sequence = [], {}, 0
    for lengths, times in plan:
        own, first, uses = np.unique(lengths, return_index=True, return_counts=True)
        starts = np.r_[0, np.cumsum(lengths)]
        for length, at, n in zip(own.tolist(), first.tolist(), uses.tolist()):
            rows.append((length, taken.get(length, 0), n, sequence, int(starts[at])))
            taken[length] = taken.get(length, 0) + n * times
        sequence += times
    table = np.array(sorted(rows), np.int64).reshape(-1, 5)
    return dict(zip(("length", "number", "uses", "sequence", "offset"), table.T))


def cut_pieces(docs: DataFrame, doc_id: str, text: str, tokenizer: str, end_id: int, sequence: int) -> DataFrame:
    """Tokenise documents and cut them: ``doc_id, piece, start, length, ids`` as little-endian 32-bit ids.

    ``end_id`` closes each document. A null text has no other token.
    """
    content = read_tokenizer(tokenizer)
    end = np.array([end_id], "<u4")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = ByteTokens(content)
        for batch in batches:
            names, texts = batch.column(0).to_pylist(), batch.column(1)
            for first, last in char_blocks(texts):
                rows = []
                for name, ids in zip(names[first:last], tokens.encode(texts[first:last].to_pylist())):
                    ids = np.concatenate([ids, end])
                    cuts = [0, *range(len(ids) % sequence or sequence, len(ids) + 1, sequence)]
                    rows += [(name, k, a, b - a, ids[a:b].tobytes()) for k, (a, b) in enumerate(zip(cuts, cuts[1:]))]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows), (batch.schema[0].type, *_PIECE_TYPES))],
                    names=["doc_id", "piece", "start", "length", "ids"])

    kind = docs.schema[doc_id].dataType.simpleString()
    return docs.select(doc_id, F.col(text).cast("string")).mapInArrow(
        cut, f"doc_id {kind}, piece int, start bigint, length int, ids binary")


_PIECE_TYPES = (pa.int32(), pa.int64(), pa.int32(), pa.binary())


def char_blocks(texts: pa.Array, chars: int = BLOCK_CHARS) -> Iterator[tuple[int, int]]:
    """First and last row of consecutive blocks of about ``chars`` bytes of text; a longer text is one block."""
    sizes = np.cumsum([0, *(0 if n is None else n for n in pc.binary_length(texts).to_pylist())])
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(sizes, sizes[first] + chars, "right")) - 1)
        yield first, min(last, len(texts))
        first = last


def pack(pieces: DataFrame, sequence: int) -> DataFrame:
    """Place pieces: adds ``sequence_id`` and ``offset``, the piece's place in it, gapless from 0.

    ``pieces`` has an int column ``length`` from 1 to ``sequence``; columns
    of the added names are replaced. It is stored first, so that cutting and
    numbering don't share a stage, where each core would need two Python
    processes; the numbers are stored as well, so each piece keeps its own if
    an executor is lost. Equal lengths, however many, are numbered by the
    tasks that read them.
    """
    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        task, seen = TaskContext.get().partitionId(), np.zeros(sequence + 1, np.int64)
        for batch in batches:
            lengths = batch.column("length").to_numpy()
            order = np.argsort(lengths, kind="stable")
            own, first, n = np.unique(lengths[order], return_index=True, return_counts=True)
            numbers = np.empty(len(lengths), np.int64)
            numbers[order] = np.arange(len(lengths)) - np.repeat(first, n) + np.repeat(seen[own], n)
            seen[own] += n
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(np.full(len(lengths), task, np.int32)), pa.array(numbers)],
                names=[*batch.schema.names, "_task", "_number"])

    pieces = materialize(pieces.drop("sequence_id", "offset"), "cut_pieces")
    columns, schema = pieces.columns, schema_with(pieces, "sequence_id bigint, offset bigint")
    stored = materialize(pieces.mapInArrow(number, schema_with(pieces, "_task int, _number bigint")), "numbered_pieces")
    counts = stored.groupBy("_task", "length").agg(F.count("*").alias("n"))
    counts = materialize(counts, "piece_counts")
    table = np.zeros(sequence + 1, np.int64)
    for row in counts.groupBy("length").agg(F.sum("n").alias("n")).collect():  # at most a row for each length
        table[row.length] = row.n
    places = _places(plan_sequences(table, sequence))
    before = Window.partitionBy("length").orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("_task", "length", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("_before"))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        firsts = places["length"] << 44 | places["number"]
        for batch in batches:
            lengths = batch.column("length").to_numpy().astype(np.int64)
            numbers = batch.column("_number").to_numpy() + batch.column("_before").to_numpy()
            at = np.searchsorted(firsts, lengths << 44 | numbers, "right") - 1
            turn, among = np.divmod(numbers - places["number"][at], places["uses"][at])
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(name) for name in columns), pa.array(places["sequence"][at] + turn),
                 pa.array(places["offset"][at] + among * lengths)], names=[*columns, "sequence_id", "offset"])

    return (stored.join(starts, ["_task", "length"])
            .mapInArrow(place, schema))


def ids_crc32(pieces: DataFrame) -> DataFrame:
    """Replace ``ids`` by ``ids_crc32``, the unsigned checksum of the ids' bytes."""
    return pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
