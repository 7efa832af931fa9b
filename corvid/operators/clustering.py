"""K-means from supplied initial centres.

Points are ``id bigint, vec array<double>``; centres are a small list of
``(centre_id, coordinates)`` held on the driver (k times d numbers). A
round is one Spark job:

* assignment: each Arrow batch of points is matched against the k centres
  with NumPy (a dense k-by-d distance kernel; Spark has no built-in for
  it, and an unrolled k-by-d SQL expression costs seconds of code
  compilation per round), with no shuffle of points;
* update: every task reduces its points to at most k partial rows (count,
  summed squared distance, summed coordinates), which a grouped aggregate
  adds up, so only k times d + 2 numbers reach the driver.

The loop rebuilds the plan from the collected numbers each round, so the
plan never grows. Points are persisted for the rounds and released after.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from corvid.functions.fields import INT_PATTERN, NUMBER_PATTERN

# Largest point-by-centre distance matrix built at once by the kernel.
KERNEL_CELLS = 4_000_000
# Points compared with each other for a lower bound on the cost; more give a closer bound.
BOUND_GROUP = 500

Centres = list[tuple[int, list[float]]]


# --- parsing ---------------------------------------------------------------

def _split_line(line: Column) -> tuple[Column, Column, Column]:
    tab = F.instr(line, "\t")
    id_text = F.substring(line, F.lit(1), tab - 1)
    values = F.substr(line, tab + 1)
    return tab, id_text, values


def vector_problem(line: Column, d: Column | int) -> Column:
    """The first problem of a vector line, or NULL: 'format', 'bad_id', 'bad_number', 'wrong_length'."""
    tab, id_text, values = _split_line(line)
    n_values = F.size(F.split(values, ",", -1))
    d_col = F.lit(d) if isinstance(d, int) else d
    return (F.when(tab == 0, "format")
            .when(~id_text.rlike(INT_PATTERN) | id_text.try_cast("bigint").isNull(), "bad_id")
            .when(~F.forall(F.split(values, ",", -1), lambda v: v.rlike(NUMBER_PATTERN)), "bad_number")
            .when(n_values != d_col, "wrong_length"))


def parse_vectors(lines: DataFrame, d: int | None, line: str = "line") -> DataFrame:
    """``id bigint, vec array<double>`` from ``id<TAB>x1,...,xd`` lines.

    Any bad line (no tab, a bad id, an empty or non-numeric value, or a
    length other than ``d`` when given) raises an error naming the line.
    """
    text = F.col(line)
    _, id_text, values = _split_line(text)
    problem = vector_problem(text, d if d is not None else F.size(F.split(values, ",", -1)))
    vec = F.split(values, ",", -1).cast("array<double>")
    checked = F.when(problem.isNull(), vec).otherwise(
        F.raise_error(F.concat(F.lit("bad vector line ("), problem, F.lit("): "), text)))
    return lines.select(id_text.cast("bigint").alias("id"),
                        checked.cast("array<double>").alias("vec"))


def collect_centres(centres: DataFrame, id_col: str = "id", vec_col: str = "vec") -> Centres:
    """Bring the centres to the driver, sorted by id; K-means holds them all in every process.

    Raises if ids repeat or if vectors are NULL or of different lengths.
    """
    rows = centres.select(id_col, vec_col).collect()
    out: Centres = sorted((int(r[0]), list(r[1]) if r[1] is not None else None) for r in rows)
    ids = [c for c, _ in out]
    if len(set(ids)) != len(ids):
        raise ValueError("centre ids must be distinct")
    if not out:
        raise ValueError("no centres")
    d = len(out[0][1] or [])
    for cid, v in out:
        if v is None or len(v) != d or d == 0:
            raise ValueError(f"centre {cid} has a missing or wrong-length vector")
    return out


def check_dimension(points: DataFrame, d: int, vec: str = "vec") -> DataFrame:
    """Fail on a NULL vector or one whose length is not ``d``."""
    ok = F.col(vec).isNotNull() & (F.size(vec) == d)
    return points.withColumn(vec, F.when(ok, F.col(vec)).otherwise(
        F.raise_error(F.concat(F.lit(f"vector of id "), F.col("id").cast("string"),
                               F.lit(f" is NULL or not of length {d}")))).cast("array<double>"))


# --- assignment ---------------------------------------------------------------

def _centre_arrays(centres: Centres) -> tuple[np.ndarray, np.ndarray]:
    ids = np.array([cid for cid, _ in centres], dtype=np.int64)
    coords = np.array([v for _, v in centres], dtype=np.float64)
    return ids, coords


def nearest(x: np.ndarray, coords: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index of the nearest centre row and the squared distance, for a batch of points.

    Squared differences are summed coordinate by coordinate, in order; the
    first of equal distances wins, and centres are sorted by id, so exact
    ties go to the lowest id.
    """
    n, k = x.shape[0], coords.shape[0]
    j = np.zeros(n, dtype=np.int64)
    d2 = np.zeros(n)
    # Rows are taken in chunks so the chunk-by-k distance matrix stays small.
    step = max(1, KERNEL_CELLS // max(k, 1))
    for lo in range(0, n, step):
        xs = x[lo:lo + step]
        acc = np.zeros((xs.shape[0], k))
        for i in range(coords.shape[1]):
            diff = xs[:, i:i + 1] - coords[None, :, i]
            acc += diff * diff
        jj = acc.argmin(axis=1)
        j[lo:lo + step] = jj
        d2[lo:lo + step] = acc[np.arange(xs.shape[0]), jj]
    return j, d2


def _stack(values: pd.Series, d: int) -> np.ndarray:
    if len(values) == 0:
        return np.zeros((0, d))
    return np.stack(values.to_numpy()).astype(np.float64, copy=False)


def assign_clusters(points: DataFrame, centres: Centres, vec: str = "vec") -> DataFrame:
    """Add ``centre_id`` and ``dist2`` (squared distance to the nearest centre).

    The distance kernel runs on Arrow batches of points with NumPy; the
    centres (k times d numbers) travel with the function.
    """
    ids, coords = _centre_arrays(centres)
    d = coords.shape[1]

    @F.pandas_udf("struct<centre_id:bigint,dist2:double>")
    def near(values: pd.Series) -> pd.DataFrame:
        j, d2 = nearest(_stack(values, d), coords)
        return pd.DataFrame({"centre_id": ids[j], "dist2": d2})

    return points.withColumn("__near", near(F.col(vec))).select(
        *points.columns, F.col("__near.centre_id").alias("centre_id"),
        F.col("__near.dist2").alias("dist2"))


def round_sums(points: DataFrame, centres: Centres, vec: str = "vec") -> dict[int, tuple]:
    """One assignment pass: per centre ``(n, sum dist2, [sum of each coordinate])``.

    Every task reduces its points to one row of sums for each centre. Spark
    adds these up place by place, so the plan doesn't grow with the vectors.
    """
    ids, coords = _centre_arrays(centres)
    k, d = coords.shape

    def partial(batches):
        # For each centre the number of points, their summed squared distance and their coordinates' sums.
        sums = np.zeros((k, d + 2))
        for pdf in batches:
            x = _stack(pdf[vec], d)
            j, d2 = nearest(x, coords)
            for place, weights in enumerate([np.ones(len(x)), d2, *x.T]):
                sums[:, place] += np.bincount(j, weights=weights, minlength=k)
        hit = sums[:, 0] > 0
        if hit.any():  # an empty column of lists has no type that Arrow could convert
            yield pd.DataFrame({"centre": np.flatnonzero(hit), "sums": list(sums[hit])})

    parts = points.select(vec).mapInPandas(partial, "centre int, sums array<double>")
    added = (parts.select("centre", F.posexplode("sums").alias("place", "value"))
             .groupBy("centre", "place").agg(F.sum("value").alias("value")).toArrow())
    total = np.zeros((k, d + 2))
    total[added["centre"].to_numpy(), added["place"].to_numpy()] = added["value"].to_numpy()
    return {int(ids[c]): (int(total[c, 0]), float(total[c, 1]), total[c, 2:].tolist())
            for c in np.flatnonzero(total[:, 0])}


def update_centroids(centres: Centres, sums: dict[int, tuple]) -> tuple[Centres, dict[int, int], list[float]]:
    """New centres as coordinate means; a centre without points keeps its place."""
    new: Centres = []
    counts: dict[int, int] = {}
    shifts: list[float] = []
    for cid, old in centres:
        n, _, s = sums.get(cid, (0, 0.0, None))
        counts[cid] = n
        moved = [x / n for x in s] if n else list(old)
        shifts.append(math.sqrt(sum((a - b) * (a - b) for a, b in zip(moved, old))))
        new.append((cid, moved))
    return new, counts, shifts


# --- how low any cost can be ---------------------------------------------------

def least_group_cost(x: np.ndarray, k: int) -> float:
    """A lower bound on the cost of any ``k`` centres for the rows of ``x``.

    A cluster of m points costs the sum, over its points, of half the mean
    squared distance to its members. For one point that is at least ``f(m)``,
    taken over its m nearest points (itself included). Over all points 1/m
    adds up to the number of clusters, so for every price p the cost is at
    least the sum of each point's lowest ``f(m) + p/m``, less ``p * k``. The
    best price is searched for; any other would hold as well.
    """
    dist2 = np.zeros((len(x), len(x)))
    for column in x.T:
        diff = column[:, None] - column
        dist2 += diff * diff
    dist2.sort(axis=1)
    m = np.arange(1, len(x) + 1)
    f = dist2.cumsum(axis=1) / (2 * m)

    def bound(price: float) -> float:
        return float((f + price / m).min(axis=1).sum() - price * k)

    low, high = 0.0, float(f[:, -1].sum())
    for _ in range(40):
        third = (high - low) / 3
        if bound(low + third) < bound(high - third):
            low += third
        else:
            high -= third
    return max(0.0, bound((low + high) / 2))


def least_cost(points: DataFrame, k: int, n: int, vec: str = "vec", seed: int = 17) -> float:
    """A lower bound on the K-means cost of any ``k`` centres for all ``n`` points.

    The points are dealt into groups of about ``BOUND_GROUP``. Centres for
    all points can't cost a group less than centres of its own, so the
    groups' bounds add up, and the work grows in step with the points.
    """
    groups = max(1, round(n / BOUND_GROUP))
    dealt = points.select(F.col(vec).alias("vec"), F.floor(F.rand(seed) * groups).alias("group"))

    def least(pdf: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"least": [least_group_cost(np.stack(pdf["vec"].to_numpy()), k)]})

    return dealt.groupBy("group").applyInPandas(least, "least double").agg(F.sum("least")).first()[0] or 0.0


# --- the loop -----------------------------------------------------------------

@dataclass
class RoundTrace:
    round: int
    cost: float
    max_shift: float
    n_empty: int


@dataclass
class KMeansResult:
    centres: Centres
    n_points: dict[int, int]
    rounds: int
    trace: list[RoundTrace] = field(default_factory=list)
    shifts: list[float] = field(default_factory=list)


def kmeans(points: DataFrame, initial: Centres, max_iter: int = 100, tol: float = 1e-6,
           fixed_rounds: int | None = None, start_round: int = 0,
           on_round=None, stop_after: int | None = None, vec: str = "vec") -> KMeansResult:
    """Lloyd's iterations from ``initial`` until no centre moves more than ``tol``.

    ``fixed_rounds`` runs exactly that many rounds. ``start_round`` counts
    rounds already done (a resumed run); ``on_round(result so far)`` is
    called after each round, e.g. to save state; ``stop_after`` ends the
    run after that round number, as an interrupted run would.
    """
    points = points.select(vec)
    parallelism = points.sparkSession.sparkContext.defaultParallelism
    if points.rdd.getNumPartitions() < parallelism:
        # Spread a few large input splits over all cores once, before the rounds.
        points = points.repartition(parallelism)
    cached = points.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        centres = initial
        result = KMeansResult(centres, {}, start_round)
        r = start_round
        limit = fixed_rounds if fixed_rounds is not None else max_iter
        while r < limit:
            r += 1
            sums = round_sums(cached, centres, vec)
            new, counts, shifts = update_centroids(centres, sums)
            cost = sum(v[1] for v in sums.values())
            n_empty = sum(1 for c in counts.values() if c == 0)
            result.trace.append(RoundTrace(r, cost, max(shifts), n_empty))
            result.shifts = shifts
            result.n_points = counts
            centres = new
            result.centres, result.rounds = centres, r
            if on_round is not None:
                on_round(result)
            if fixed_rounds is None and max(shifts) <= tol:
                break
            if stop_after is not None and r >= stop_after:
                break
        return result
    finally:
        cached.unpersist()


def centres_frame(spark: SparkSession, centres: Centres, n_points: dict[int, int] | None = None,
                  rounds: int | None = None) -> DataFrame:
    """A DataFrame of the (small) centre list: ``centre_id, centroid[, n_points][, rounds]``."""
    cols = "centre_id bigint, centroid array<double>"
    rows = []
    for cid, v in centres:
        row = [cid, [float(x) for x in v]]
        if n_points is not None:
            row.append(int(n_points.get(cid, 0)))
        if rounds is not None:
            row.append(int(rounds))
        rows.append(tuple(row))
    if n_points is not None:
        cols += ", n_points bigint"
    if rounds is not None:
        cols += ", rounds int"
    return spark.createDataFrame(rows, cols)
