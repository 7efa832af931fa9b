"""Find passages of benchmark items in documents.

An item is known by its windows of consecutive words. A document holds a
window only if it holds every run of words (shingle) inside it, so it is enough
to look for one: the window's rarest in the corpus. Where a document has that
shingle, its place there says where the window would have to begin and end,
and only if that lies within the document are the words compared.

The items' windows go to every task in blocks of a fixed size; one block holds
all of a usual benchmark suite, and a larger suite makes more passes over the
documents, without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corvid.llm.words import ALPHANUMERIC, find_words, schema_with, shingle_hashes, text_blocks
from corvid.operators.sizing import materialize

#: Words of benchmark items in a block: about 100 MB of index.
BLOCK_WORDS = 1_000_000
#: Words in the shingles that are looked for; fewer in shorter windows.
SHINGLE = 3
#: Possible places whose words are compared at once.
COMPARED = 100_000

ADDED = ("n_words bigint, n_hit bigint, items array<string>, "
         "hit_spans array<struct<first: int, end: int>>")


class Windows(NamedTuple):
    """Distinct windows of a block of items; window ``w`` is ``words[starts[w]:starts[w] + sizes[w]]``.

    Its items are ``items[owners[w]:owners[w + 1]]``, as places in ``names``.
    """

    words: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray
    owners: np.ndarray
    items: np.ndarray
    names: list[str]


def make_windows(rows: list[tuple[str, str]], window: int) -> Windows:
    """Windows of ``(name, text)`` items: all runs of ``window`` words, or the whole of a shorter item."""
    parts, hashes, starts, sizes, items, at = [], [], [], [], [], 0
    names = sorted({name for name, _ in rows})
    number = {name: k for k, name in enumerate(names)}
    for first, last, data, offsets in text_blocks(pa.array([text for _, text in rows], pa.string())):
        found = find_words(data, offsets, ALPHANUMERIC)
        for k in range(first, last):
            own = found.hashes[found.bounds[k - first]:found.bounds[k - first + 1]]
            if len(own):
                size = min(window, len(own))
                hashes.append(shingle_hashes(own, size))
                starts.append(at + np.arange(len(own) - size + 1))
                sizes.append(np.full(len(starts[-1]), size))
                items.append(np.full(len(starts[-1]), number[rows[k][0]]))
                parts.append(own)
                at += len(own)
    if not parts:
        none = np.empty(0, np.int64)
        return Windows(np.empty(0, np.uint64), none, none, np.zeros(1, np.int64), none, names)
    hashes, starts, sizes, items = map(np.concatenate, (hashes, starts, sizes, items))
    order = np.lexsort((items, sizes, hashes))
    hashes, starts, sizes, items = (x[order] for x in (hashes, starts, sizes, items))
    new = np.r_[True, (hashes[1:] != hashes[:-1]) | (sizes[1:] != sizes[:-1])]
    again = np.r_[False, items[1:] == items[:-1]] & ~new
    group = np.cumsum(new)[~again] - 1
    owners = np.searchsorted(group, np.arange(int(new.sum()) + 1))
    return Windows(np.concatenate(parts), starts[new], sizes[new], owners, items[~again], names)


class Lookup:
    """Finds which of many hashes are among a sorted few."""

    def __init__(self, keys: np.ndarray):
        self.keys = np.unique(keys)
        self.bits = max(16, int(len(self.keys)).bit_length() + 4)
        self.seen = np.zeros(1 << self.bits, bool)
        self.seen[(self.keys >> np.uint64(64 - self.bits)).astype(np.int64)] = True

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places in ``hashes`` that hold a key, and which key."""
        at = np.flatnonzero(self.seen[(hashes >> np.uint64(64 - self.bits)).astype(np.int64)])
        key = np.minimum(np.searchsorted(self.keys, hashes[at]), len(self.keys) - 1)
        there = self.keys[key] == hashes[at]
        return at[there], key[there]


def _shingles(windows: Windows) -> dict[int, np.ndarray]:
    """Hashes of all shingles inside the windows, by size and place in ``windows.words``."""
    return {size: shingle_hashes(windows.words, size)
            for size in np.unique(np.minimum(windows.sizes, SHINGLE)).tolist()}


def corpus_counts(docs: DataFrame, text: str, windows: Windows) -> dict[int, dict[int, int]]:
    """How often each shingle of the windows occurs in all documents, by shingle size and hash."""
    lookups = {size: Lookup(hashes) for size, hashes in _shingles(windows).items()}

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = {size: np.zeros(len(lookup.keys), np.int64) for size, lookup in lookups.items()}
        for batch in batches:
            for _, _, data, offsets in text_blocks(batch.column(0)):
                words = find_words(data, offsets, ALPHANUMERIC).hashes
                for size, lookup in lookups.items():
                    totals[size] += np.bincount(lookup.find(shingle_hashes(words, size))[1], minlength=len(lookup.keys))
        for size, total in totals.items():
            there = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(there), size, np.int32)), pa.array(there), pa.array(total[there])],
                names=["size", "key", "n"])

    rows = (docs.select(F.col(text).cast("string")).mapInArrow(count, "size int, key bigint, n bigint")
            .groupBy("size", "key").agg(F.sum("n").alias("n")).collect())  # at most the block's shingles
    counts: dict[int, dict[int, int]] = {size: {} for size in lookups}
    for row in rows:
        counts[row.size][int(lookups[row.size].keys[row.key])] = row.n
    return counts


class WindowIndex:
    """Windows by the rarest shingle in each."""

    def __init__(self, windows: Windows, counts: dict[int, dict[int, int]]):
        self.windows = windows
        shingles = _shingles(windows)
        self.tables = {}
        for size, hashes in shingles.items():
            n = np.fromiter((counts[size].get(h, 0) for h in hashes.tolist()), np.int64, len(hashes))
            own = np.flatnonzero(np.minimum(windows.sizes, SHINGLE) == size)
            best = np.full(len(own), np.iinfo(np.int64).max)
            place = np.zeros(len(own), np.int64)
            for offset in range(int(windows.sizes[own].max(initial=size)) - size + 1):
                inside = np.flatnonzero(windows.sizes[own] - size >= offset)
                rarer = inside[n[windows.starts[own[inside]] + offset] < best[inside]]
                best[rarer], place[rarer] = n[windows.starts[own[rarer]] + offset], offset
            keys = hashes[windows.starts[own] + place]
            order = np.argsort(keys, kind="stable")
            lookup = Lookup(keys)
            bounds = np.searchsorted(keys[order], lookup.keys, "left")
            self.tables[size] = lookup, np.r_[bounds, len(keys)], own[order], place[order]

    def find(self, words: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Starts of windows in documents whose words lie between ``bounds``, and which windows they are."""
        found = [(np.empty(0, np.int64), np.empty(0, np.int64))]
        for size, (lookup, ranges, own, places) in self.tables.items():
            at, key = lookup.find(shingle_hashes(words, size))
            each = ranges[key + 1] - ranges[key]
            entry = np.repeat(ranges[key] - np.cumsum(each) + each, each) + np.arange(int(each.sum()))
            window, at = own[entry], np.repeat(at, each)
            start = at - places[entry]
            doc = np.searchsorted(bounds, at, "right") - 1
            fits = (start >= bounds[doc]) & (start + self.windows.sizes[window] <= bounds[doc + 1])
            start, window = start[fits], window[fits]
            for k in range(0, len(start), COMPARED):
                a, w = start[k:k + COMPARED], window[k:k + COMPARED]
                same = np.ones(len(a), bool)
                for step in range(int(self.windows.sizes[w].max())):
                    inside = step < self.windows.sizes[w]
                    same &= ~inside | (words[np.where(inside, a + step, 0)]
                                       == self.windows.words[np.where(inside, self.windows.starts[w] + step, 0)])
                found.append((a[same], w[same]))
        starts, which = map(np.concatenate, zip(*found))
        return starts, which


def _search(index: WindowIndex, again: bool, width: int):
    """A function for mapInArrow that adds what ``index`` finds, to what is there if ``again``."""
    windows = index.windows

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, data, offsets in text_blocks(batch.column(width)):
                found = find_words(data, offsets, ALPHANUMERIC)
                words, bounds, docs = found.hashes, found.bounds, last - first
                starts, which = index.find(words, bounds)
                names = [set() for _ in range(docs)]
                doc = np.searchsorted(bounds, starts, "right") - 1
                for d, w in np.unique(np.stack([doc, which]), axis=1).T.tolist():
                    names[d].update(windows.names[k] for k in windows.items[windows.owners[w]:windows.owners[w + 1]])
                ends = starts + windows.sizes[which]
                if again:
                    part = batch.slice(first, docs)
                    for d, (own, spans) in enumerate(zip(part.column(width + 3).to_pylist(),
                                                         part.column(width + 4).to_pylist())):
                        names[d].update(own)
                        starts = np.r_[starts, [bounds[d] + s["first"] for s in spans]].astype(np.int64)
                        ends = np.r_[ends, [bounds[d] + s["end"] for s in spans]].astype(np.int64)
                depth = np.cumsum(np.bincount(starts, minlength=len(words) + 1)
                                  - np.bincount(ends, minlength=len(words) + 1))[:len(words)]
                hit = np.r_[0, np.cumsum(depth > 0)]
                # Runs of hit words, cut where documents end.
                inner = depth > 0
                edge = np.zeros(len(words) + 1, bool)
                edge[bounds] = True
                opens = np.flatnonzero(inner & (edge[:-1] | ~np.r_[False, inner[:-1]]))
                closes = np.flatnonzero(inner & (edge[1:] | ~np.r_[inner[1:], False])) + 1
                owner = np.searchsorted(bounds, opens, "right") - 1
                spans = pa.StructArray.from_arrays(
                    [pa.array((x - bounds[owner]).astype(np.int32)) for x in (opens, closes)], names=["first", "end"])
                spans = pa.ListArray.from_arrays(
                    pa.array(np.searchsorted(owner, np.arange(docs + 1)).astype(np.int32)), spans)
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(k).slice(first, docs) for k in range(width + 1)),
                     pa.array(np.diff(bounds)), pa.array(hit[bounds[1:]] - hit[bounds[:-1]]),
                     pa.array([sorted(own) for own in names], pa.list_(pa.string())), spans],
                    names=[*batch.schema.names[:width + 1], "n_words", "n_hit", "items", "hit_spans"])

    return search


def find_items(docs: DataFrame, text: str, items: DataFrame, item_id: str, item_text: str,
               window: int = 13, block_words: int = BLOCK_WORDS) -> DataFrame:
    """Add ``n_words``, ``n_hit``, ``items`` and ``hit_spans`` to documents.

    Words are runs of ASCII letters (in either case), digits and characters
    beyond ASCII. ``n_hit`` counts words inside an occurrence of any window,
    ``items`` has the sorted ids, as strings, of the items whose windows
    occur, and ``hit_spans`` the runs of hit words by number from 0.

    An item of fewer than ``window`` words is one window; items without an id
    or a word, and documents without a word, match nothing. Repeated items
    count once. Columns of the added names are replaced.
    """
    docs = docs.drop("n_words", "n_hit", "items", "hit_spans")
    width, out, again = len(docs.columns), docs.withColumn("_text", F.col(text).cast("string")), False
    schema = schema_with(out, ADDED)
    for rows in _item_blocks(items, item_id, item_text, block_words):
        windows = make_windows(rows, window)
        index = WindowIndex(windows, corpus_counts(docs, text, windows))
        if again:  # stored, so that each block of items is searched in a stage of its own
            out = materialize(out, "found_items")
        out = out.mapInArrow(_search(index, again, width), schema)
        again = True
    return out.drop("_text")


def _item_blocks(items: DataFrame, item_id: str, item_text: str, words: int) -> Iterator[list[tuple[str, str]]]:
    """Items in blocks of at most about ``words`` words; one block at least."""
    rows, size, whole = [], 0, True
    for row in items.select(F.col(item_id).cast("string"), F.col(item_text).cast("string")).toLocalIterator():
        if row[0] is not None and row[1]:
            rows.append((row[0], row[1]))
            size += len(row[1]) // 2 + 1
            if size >= words:
                yield rows
                rows, size, whole = [], 0, False
    if rows or whole:
        yield rows


def is_contaminated() -> Column:
    """Whether at least a twentieth of a document's words lie in benchmark passages."""
    return ((F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))).alias("contaminated")
