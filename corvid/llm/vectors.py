"""Exact search for the vectors with the largest inner products.

Every task builds a ball tree over its part of the vectors. No vector in a ball
can have a larger inner product with a query than the ball's centre has plus
the product of the query's length and the ball's radius. Each query enters the
more promising half of the tree first and skips a ball once that bound is below
its ``k``-th best score. All tasks start from a score that ``k`` vectors are
known to reach. Queries are sent to the tasks in blocks of a fixed size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from corvid.operators.sizing import materialize

#: Numbers in a block of queries, and in a tree.
BLOCK_VALUES = 4_000_000
LEAF = 128
#: Queries that the first scores are taken from.
SEEDS = 1024
_LOWEST = np.iinfo(np.int64).min


def inner_products(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Exact inner products of integer rows, as 64-bit integers; beyond their range the nearest one."""
    if not queries.size or not vectors.size:
        return np.zeros((len(queries), len(vectors)), np.int64)
    largest = [float(np.abs(x.astype(float)).max()) for x in (queries, vectors)]
    if largest[0] * largest[1] * queries.shape[1] < 2 ** 53:
        return (queries.astype(float) @ vectors.astype(float).T).astype(np.int64)
    limits = np.iinfo(np.int64)
    return np.clip(queries.astype(object) @ vectors.astype(object).T, limits.min, limits.max).astype(np.int64)


class BallTree:
    """A balanced tree over integer vectors; each node is a run of ``order`` with a centre and a radius."""

    def __init__(self, keys: np.ndarray, vectors: np.ndarray):
        self.order = np.arange(len(vectors))
        self.points = vectors.astype(float)
        self.root = self._node(0, len(vectors))
        self.keys, self.vectors = keys[self.order], vectors[self.order]

    def _node(self, start: int, end: int) -> tuple:
        own = self.points[self.order[start:end]]
        centre = own.mean(axis=0)
        away = ((own - centre) ** 2).sum(axis=1)
        node = (start, end, centre, float(away.max(initial=0)) ** 0.5)
        if end - start <= LEAF or not away.any():
            return *node, None
        # Halves along the line between two vectors that are far apart.
        far = own[away.argmax()]
        line = own[((own - far) ** 2).sum(axis=1).argmax()] - far
        self.order[start:end] = self.order[start:end][np.argsort(own @ line, kind="stable")]
        middle = (start + end) // 2
        return *node, (self._node(start, middle), self._node(middle, end))


class TopScores:
    """The ``k`` best vectors of each query so far, other than its own row; ties go to the smaller id.

    ``keys`` and what is found are pairs of an id and a row number.
    """

    def __init__(self, keys: np.ndarray, queries: np.ndarray, floor: np.ndarray, k: int):
        self.keys, self.queries, self.floor, self.k = keys, queries, floor, k
        self.points = queries.astype(float)
        self.lengths = np.sqrt((self.points ** 2).sum(axis=1))
        self.scores = np.full((len(keys), k), _LOWEST)
        self.found = np.full((len(keys), k), np.iinfo(np.int64).max)
        self.filled = np.zeros((len(keys), k), bool)

    def open(self, rows: np.ndarray, node: tuple) -> tuple[np.ndarray, np.ndarray]:
        """Bounds of a ball for some queries, and which of them it may still serve."""
        bound = self.points[rows] @ node[2] + self.lengths[rows] * node[3]
        slack = 1e-9 * (np.abs(bound) + self.lengths[rows] * (np.linalg.norm(node[2]) + node[3])) + 1e-6
        return bound, bound + slack >= np.maximum(self.scores[rows, -1], self.floor[rows]).astype(float)

    def search(self, tree: BallTree, node: tuple, rows: np.ndarray) -> None:
        rows = rows[self.open(rows, node)[1]]
        if not len(rows):
            return
        if node[4] is None:
            for a in range(node[0], node[1], 8 * LEAF):
                self.add(rows, tree.keys[a:min(a + 8 * LEAF, node[1])], tree.vectors[a:min(a + 8 * LEAF, node[1])])
            return
        left, right = node[4]
        first = self.open(rows, left)[0] >= self.open(rows, right)[0]
        self.search(tree, left, rows[first])
        self.search(tree, right, rows[~first])
        self.search(tree, right, rows[first])
        self.search(tree, left, rows[~first])

    def add(self, rows: np.ndarray, keys: np.ndarray, vectors: np.ndarray) -> None:
        scores, ids = inner_products(self.queries[rows], vectors), keys[:, 0]
        other = keys[:, 1] != self.keys[rows, 1:]
        better = (other & (scores >= np.maximum(self.scores[rows, -1], self.floor[rows])[:, None])).any(axis=1)
        rows, scores, other = rows[better], scores[better], other[better]
        scores = np.c_[self.scores[rows], np.where(other, scores, _LOWEST)]
        found = np.c_[self.found[rows], np.broadcast_to(ids, other.shape)]
        filled = np.c_[self.filled[rows], other]
        best = np.lexsort((found, ~scores, ~filled), axis=1)[:, :self.k]
        self.scores[rows], self.found[rows], self.filled[rows] = (
            np.take_along_axis(x, best, axis=1) for x in (scores, found, filled))


def _by_size(keys: np.ndarray, rows: list[np.ndarray]) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """Keys and vectors for each number of components."""
    sizes = np.array([len(r) for r in rows])
    return {int(n): (keys[sizes == n], np.stack([r for r in rows if len(r) == n])) for n in np.unique(sizes)}


def _first_scores(keys: np.ndarray, queries: np.ndarray, k: int) -> np.ndarray:
    """A score that at least ``k`` other vectors reach, for each query, from queries among themselves."""
    scores = inner_products(queries, queries[:SEEDS])
    scores[keys[:, 1:] == keys[:SEEDS, 1]] = _LOWEST
    return np.partition(scores, -k, axis=1)[:, -k] if scores.shape[1] >= k else np.full(len(keys), _LOWEST)


def top_inner_products(vectors: DataFrame, vec_id: str, vector: str, is_query: Column, k: int,
                       block_values: int = BLOCK_VALUES) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` best other vectors for each row where ``is_query`` holds.

    ``vector`` is an array of whole numbers. Ties go to the smaller id; with
    fewer than ``k`` others all are returned. Only vectors with equally many
    components are compared. Rows with a null id, vector or component take no
    part. A query's own row isn't its match, but other rows of the same id
    are. If an id is on several query rows, each has matches of its own.
    """
    rows = vectors.select(F.col(vec_id).cast("bigint").alias("id"), F.col(vector).cast("array<bigint>").alias("vector"),
                          F.coalesce(is_query, F.lit(False)).alias("is_query"))
    rows = rows.where(F.col("id").isNotNull() & F.col("vector").isNotNull() & ~F.exists("vector", F.isnull))
    # Stored once, so that a row keeps its number and isn't taken for another with its id.
    rows = materialize(rows.withColumn("row", F.monotonically_increasing_id()), "vectors")
    parts = [materialize(_search_block(rows, block, k), "matches")
             for block in _query_blocks(rows.where("is_query"), block_values)]
    found = parts[0]
    for part in parts[1:]:
        found = found.union(part)
    return found


def _query_blocks(queries: DataFrame, values: int) -> Iterator[dict[int, tuple[np.ndarray, np.ndarray]]]:
    """Queries in blocks of about ``values`` numbers; one block at least."""
    keys, rows, size, whole = [], [], 0, True
    for row in queries.select("id", "row", "vector").toLocalIterator():
        keys.append((row[0], row[1]))
        rows.append(np.array(row[2], np.int64))
        size += len(row[2]) + 1
        if size >= values:
            yield _by_size(np.array(keys, np.int64), rows)
            keys, rows, size, whole = [], [], 0, False
    if rows or whole:
        yield _by_size(np.array(keys, np.int64).reshape(-1, 2), rows)


def _search_block(rows: DataFrame, block: dict[int, tuple[np.ndarray, np.ndarray]], k: int) -> DataFrame:
    floors = {n: _first_scores(keys, queries, k) for n, (keys, queries) in block.items()}

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = {n: TopScores(keys, queries, floors[n], k) for n, (keys, queries) in block.items()}
        for keys, vectors in _parts(batches):
            for n, (own, part) in _by_size(keys, vectors).items():
                if n in best:
                    tree = BallTree(own, part)
                    best[n].search(tree, tree.root, np.arange(len(best[n].keys)))
        for top in best.values():
            at = np.nonzero(top.filled)
            columns = (*top.keys[at[0]].T, top.found[at], top.scores[at])
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in columns], names=["query_id", "row", "vec_id", "score"])

    found = rows.select("id", "row", "vector").mapInArrow(
        search, "query_id bigint, row bigint, vec_id bigint, score bigint")
    order = Window.partitionBy("row").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, list[np.ndarray]]]:
    """Rows of a task in parts of about ``BLOCK_VALUES`` numbers."""
    keys, rows, size = [], [], 0
    for batch in batches:
        lists = batch.column(2)
        ends, values = lists.offsets.to_numpy(), lists.values.to_numpy(zero_copy_only=False)
        keys.append(np.stack([batch.column(0).to_numpy(), batch.column(1).to_numpy()], axis=1))
        rows += np.split(values[ends[0]:ends[-1]], ends[1:-1] - ends[0]) if len(ends) > 1 else []
        size += int(ends[-1] - ends[0]) + len(lists)
        if size >= BLOCK_VALUES:
            yield np.concatenate(keys), rows
            keys, rows, size = [], [], 0
    if rows:
        yield np.concatenate(keys), rows
