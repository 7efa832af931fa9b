"""K-means with centres chosen from the points."""

from __future__ import annotations

import numpy as np
import pytest

from corvid.operators.seeding import choose_centres
from corvid.plans import kmeans_jobs


def frame(spark, rows):
    return spark.createDataFrame([([float(x) for x in row],) for row in rows], "vec array<double>")


def test_every_group_gets_a_centre_in_any_order_of_rows(spark):
    random = np.random.default_rng(1)
    # Ten groups far apart; the first has most of the points.
    rows = np.concatenate([random.normal(100 * g, 1, (600 if g == 0 else 8, 3)) for g in range(10)])
    chosen = choose_centres(frame(spark, rows), 10)
    assert sorted(round(v[0] / 100) for _, v in chosen) == list(range(10))
    assert choose_centres(frame(spark, rows[::-1]).repartition(5), 10) == chosen
    assert {tuple(v) for _, v in chosen} <= {tuple(row) for row in rows.tolist()}


def test_fewer_points_than_centres(spark):
    assert sorted(v for _, v in choose_centres(frame(spark, [[1], [2], [2], [5]]), 20)) == [[1.0], [2.0], [5.0]]
    assert choose_centres(frame(spark, [[1]]).limit(0), 20) == []


def test_cost_is_close_to_that_of_supplied_centres(spark, tables_dir):
    rows = kmeans_jobs.kmeans_own_centres(spark, tables_dir).collect()
    supplied = kmeans_jobs.kmeans_final_assignments(spark, tables_dir)
    assert sum(r.n_points for r in rows) == supplied.count()
    assert sum(r.cost for r in rows) <= 1.25 * supplied.agg({"dist2": "sum"}).first()[0]
    assert sum(r.cost for r in rows) == pytest.approx(
        sum(r.cost for r in kmeans_jobs.kmeans_own_centres(spark, tables_dir).collect()))
