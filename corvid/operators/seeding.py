"""First centres for K-means, chosen from the points."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corvid.operators.clustering import Centres, assign_clusters, nearest
from corvid.operators.sizing import materialize

#: Passes over the points, and how many candidates each picks for every centre wanted.
PASSES, CANDIDATES = 5, 3
#: How often the candidates are clustered, each time from other ones.
TRIES = 20


def choose_centres(points: DataFrame, k: int, seed: int = 0, vec: str = "vec") -> Centres:
    """``k`` of the points as first centres, numbered from 0; all distinct points if there are fewer.

    Each pass picks ``CANDIDATES * k`` points at random, far ones with a higher
    chance, so that every group of points soon has a candidate. The driver holds
    only these. It clusters them, weighted by the points nearest to each, several
    times and takes the start that ended best. Chance comes from a hash of the
    point, so the order of rows doesn't matter.
    """
    rows = materialize(points.groupBy(F.col(vec).alias("vec")).agg(F.count("*").alias("copies")), "distinct_points")

    def draw(number: int):
        """The logarithm of a number above 0 and up to 1."""
        return F.ln((F.pmod(F.xxhash64("vec", F.lit(seed), F.lit(number)), F.lit(1 << 52)) + 1) / float(1 << 52))

    found = [r.vec for r in rows.orderBy((draw(0) / F.col("copies")).desc(), "vec").limit(1).collect()]
    if not found:
        return []
    for number in range(1, PASSES + 1):
        far = assign_clusters(rows, list(enumerate(found))).where("dist2 > 0")
        chance = draw(number) / (F.col("copies") * F.col("dist2"))
        picked = far.orderBy(chance.desc(), "vec").limit(CANDIDATES * k).select("vec").collect()
        if not picked:
            break
        found += [r.vec for r in picked]
    if len(found) > k:
        near = assign_clusters(rows, list(enumerate(found))).groupBy("centre_id").agg(F.sum("copies").alias("n")).collect()
        weights = np.zeros(len(found))
        weights[[r.centre_id for r in near]] = [r.n for r in near]
        found = [found[i] for i in best_start(np.array(found), weights, k, seed)]
    return list(enumerate(found))


def best_start(x: np.ndarray, weights: np.ndarray, k: int, seed: int) -> list[int]:
    """Which ``k`` rows of ``x`` lead K-means over the weighted rows to the lowest cost, of ``TRIES`` random starts."""
    random, best = np.random.default_rng(seed), (np.inf, [])
    for _ in range(TRIES):
        start = [int(random.choice(len(x), p=weights / weights.sum()))]
        while len(start) < k:
            far = weights * nearest(x, x[start])[1]
            if not far.any():
                far = np.ones(len(x))
                far[start] = 0
            start.append(int(random.choice(len(x), p=far / far.sum())))
        centres = x[start]
        for _ in range(20):
            own, _ = nearest(x, centres)
            mass = np.bincount(own, weights, k)
            sums = np.stack([np.bincount(own, weights * column, k) for column in x.T], axis=1)
            centres = np.where(mass[:, None] > 0, sums / np.maximum(mass, 1)[:, None], centres)
        best = min(best, (float(weights @ nearest(x, centres)[1]), start))
    return best[1]
