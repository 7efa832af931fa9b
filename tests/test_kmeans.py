"""K-means: a hand-worked case, a NumPy brute force on the test tables, and restarts."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from corvid.operators import clustering as K
from corvid.plans import kmeans_jobs as KJ
from corvid.sources.tables import read_table
from tests.conftest import lines, write_tables


def vec_lines(spark, rows, path="/k/p.data"):
    return lines(spark, [(path, f"{i}\t" + ",".join(repr(float(x)) for x in v)) for i, v in rows])


def test_golden_ties_and_empty_cluster(spark):
    points = K.parse_vectors(vec_lines(spark, [(0, (0, 0)), (1, (0, 2)), (2, (10, 0)),
                                               (3, (10, 2)), (4, (5, 1))]), 2)
    res = K.kmeans(points, [(0, [0.0, 1.0]), (1, [10.0, 1.0]), (2, [100.0, 100.0])])
    assert res.rounds == 2
    assert np.allclose(res.centres[0][1], [5 / 3, 1]) and res.centres[1][1] == [10.0, 1.0]
    assert res.centres[2][1] == [100.0, 100.0]
    assert res.n_points == {0: 3, 1: 2, 2: 0}


def numpy_kmeans(x, ids, c, max_iter=100, tol=1e-6):
    rounds, counts = 0, None
    while rounds < max_iter:
        rounds += 1
        d2 = ((x[:, None, :] - c[None, :, :]) ** 2).sum(axis=2)
        j = d2.argmin(axis=1)
        new = c.copy()
        counts = np.bincount(j, minlength=len(c))
        for k in range(len(c)):
            if counts[k]:
                new[k] = x[j == k].mean(axis=0)
        shift = np.sqrt(((new - c) ** 2).sum(axis=1)).max()
        c = new
        if shift <= tol:
            break
    return c, counts, rounds


def test_matches_numpy_on_tables(spark, tables_dir):
    pts = read_table(spark, tables_dir, "point_lines").toPandas()
    cen = read_table(spark, tables_dir, "centre_lines").toPandas()

    def parse(df):
        ids = df["line"].str.split("\t").str[0].astype(int).to_numpy()
        x = np.array([[float(v) for v in s.split("\t")[1].split(",")] for s in df["line"]])
        return ids, x

    _, x = parse(pts)
    ids, c = parse(cen)
    order = np.argsort(ids)
    c_exp, n_exp, rounds_exp = numpy_kmeans(x, ids[order], c[order])
    got = {r["centre_id"]: r for r in KJ.kmeans_job(spark, tables_dir).collect()}
    for k, cid in enumerate(ids[order]):
        assert np.allclose(got[cid]["centroid"], c_exp[k], rtol=1e-6, atol=1e-9)
        assert got[cid]["n_points"] == n_exp[k]
        assert got[cid]["rounds"] == rounds_exp


def test_resume_equals_uninterrupted(spark, tables_dir):
    full = {r["centre_id"]: r for r in KJ.kmeans_job(spark, tables_dir).collect()}
    resumed = {r["centre_id"]: r for r in KJ.kmeans_resume_job(spark, tables_dir, 1).collect()}
    for cid, r in full.items():
        assert np.allclose(r["centroid"], resumed[cid]["centroid"], rtol=1e-9)
        assert (r["n_points"], r["rounds"]) == (resumed[cid]["n_points"], resumed[cid]["rounds"])


def test_cost_never_rises(spark, tables_dir):
    costs = [r["cost"] for r in KJ.kmeans_cost_by_round(spark, tables_dir).orderBy("round").collect()]
    assert all(b <= a * (1 + 1e-12) for a, b in zip(costs, costs[1:]))


def test_wrong_length_point_fails(spark):
    bad = lines(spark, [("/k/p", "1\t1.0,2.0"), ("/k/p", "2\t1.0")])
    with pytest.raises(Exception, match="wrong_length"):
        K.parse_vectors(bad, 2).collect()


def test_point_rejects_reasons(spark, tmp_path):
    # Made-up vector lines with one of each problem.
    points = lines(spark, [("/k/p", "1\t1.0,2.0"), ("/k/p", "no tab"), ("/k/p", "x\t1,2"),
                           ("/k/p", "2\t1,"), ("/k/p", "3\t1e5,abc"), ("/k/p", "4\t1,2,3")])
    centres = lines(spark, [("/k/c", "0\t0,0"), ("/k/c", "1\t1,1"), ("/k/c", "1\t1,1")])
    folder = write_tables(spark, tmp_path, point_lines=points, centre_lines=centres)
    got = sorted((r["line"], r["problem"]) for r in KJ.point_rejects(spark, folder).collect())
    assert got == sorted([("no tab", "format"), ("x\t1,2", "bad_id"), ("2\t1,", "bad_number"),
                          ("3\t1e5,abc", "bad_number"), ("4\t1,2,3", "wrong_length"),
                          ("1\t1,1", "repeated_centre"), ("1\t1,1", "repeated_centre")])


def test_repeated_centre_ids_fail(spark):
    cen = K.parse_vectors(lines(spark, [("/k/c", "0\t0,0"), ("/k/c", "0\t1,1")]), None)
    with pytest.raises(ValueError, match="distinct"):
        K.collect_centres(cen)


def test_read_vectors_from_files(spark, tmp_path):
    from corvid.sources.vectors import read_vectors
    f = tmp_path / "points.data"
    f.write_text("0\t1.5,-4.5388e+01\n1\t0,2\n")
    got = sorted((r["id"], r["vec"]) for r in read_vectors(spark, str(f), 2).collect())
    assert got == [(0, [1.5, -45.388]), (1, [0.0, 2.0])]


# --- brute force over the test tables ---------------------------------------

def _parse(df):
    ids = df["line"].str.split("\t").str[0].astype(int).to_numpy()
    x = np.array([[float(v) for v in s.split("\t")[1].split(",")] for s in df["line"]])
    return ids, x


@pytest.fixture(scope="module")
def tables_np(spark, tables_dir):
    pid, x = _parse(read_table(spark, tables_dir, "point_lines").toPandas())
    cid, c = _parse(read_table(spark, tables_dir, "centre_lines").toPandas())
    order = np.argsort(cid)
    return pid, x, cid[order], c[order]


def _assign(x, c):
    d2 = ((x[:, None, :] - c[None, :, :]) ** 2).sum(axis=2)
    j = d2.argmin(axis=1)
    return j, d2[np.arange(len(x)), j], d2


def _trace(x, c, rounds=None, tol=1e-6, max_iter=100):
    out, r = [], 0
    while r < (rounds or max_iter):
        r += 1
        j, best, _ = _assign(x, c)
        counts = np.bincount(j, minlength=len(c))
        new = c.copy()
        for k in range(len(c)):
            if counts[k]:
                new[k] = x[j == k].mean(axis=0)
        shift = np.sqrt(((new - c) ** 2).sum(axis=1))
        out.append((r, best.sum(), shift.max(), int((counts == 0).sum()), counts, new, shift))
        c = new
        if rounds is None and shift.max() <= tol:
            break
    return out


def test_read_points_parse(spark, tables_dir, tables_np):
    pid, x, _, _ = tables_np
    got = sorted((r["id"], tuple(r["vec"])) for r in KJ.read_points(spark, tables_dir).collect())
    assert got == sorted(zip(pid.tolist(), map(tuple, x.tolist())))


def test_assign_initial(spark, tables_dir, tables_np):
    pid, x, cid, c = tables_np
    j, best, d2 = _assign(x, c)
    got = KJ.kmeans_assign_initial(spark, tables_dir).toPandas().sort_values(["id", "dist2"])
    exp = sorted(zip(pid.tolist(), cid[j].tolist(), best.tolist()))
    for (i, cj, dd), row in zip(exp, got.itertuples()):
        assert (row.id, row.centre_id) == (i, cj) and np.isclose(row.dist2, dd, rtol=1e-9)
        assert not (d2[pid.tolist().index(i)] < dd * (1 - 1e-12)).any()


def test_one_round_and_fixed_rounds(spark, tables_dir, tables_np):
    _, x, cid, c = tables_np
    first = _trace(x, c, rounds=1)[0]
    got = {r["centre_id"]: r for r in KJ.kmeans_one_round(spark, tables_dir).collect()}
    for k, i in enumerate(cid):
        assert np.allclose(got[i]["centroid"], first[5][k], rtol=1e-9)
        assert got[i]["n_points"] == first[4][k] and np.isclose(got[i]["shift"], first[6][k])
    twelve = _trace(x, c, rounds=12)[-1]
    got = {r["centre_id"]: r for r in KJ.kmeans_fixed_rounds(spark, tables_dir).collect()}
    for k, i in enumerate(cid):
        assert np.allclose(got[i]["centroid"], twelve[5][k], rtol=1e-6)
        assert got[i]["n_points"] == twelve[4][k]


def test_cost_trace_and_final_assignments(spark, tables_dir, tables_np):
    _, x, cid, c = tables_np
    trace = _trace(x, c)
    got = sorted(tuple(r) for r in KJ.kmeans_cost_by_round(spark, tables_dir).collect())
    assert len(got) == len(trace)
    for (r, cost, shift, empty), t in zip(got, trace):
        assert r == t[0] and np.isclose(cost, t[1], rtol=1e-9) and empty == t[3]
        assert np.isclose(shift, t[2], rtol=1e-6, atol=1e-9)
    final = trace[-1][5]
    j, best, _ = _assign(x, final)
    counts = KJ.kmeans_final_assignments(spark, tables_dir).groupBy("centre_id").count().collect()
    assert {r[0]: r[1] for r in counts} == {int(cid[k]): int(n) for k, n in
                                           enumerate(np.bincount(j, minlength=len(cid))) if n}


def test_cluster_summary(spark, tables_dir, tables_np):
    _, x, cid, c = tables_np
    final = _trace(x, c)[-1][5]
    j, best, _ = _assign(x, final)
    dist = np.sqrt(best)
    got = {r["centre_id"]: r for r in KJ.kmeans_cluster_summary(spark, tables_dir).collect()}
    gaps = np.sqrt(((final[:, None, :] - final[None, :, :]) ** 2).sum(axis=2))
    np.fill_diagonal(gaps, np.inf)
    for k, i in enumerate(cid):
        r = got[i]
        assert r["n_points"] == (j == k).sum()
        if r["n_points"]:
            assert np.isclose(r["mean_dist"], dist[j == k].mean(), rtol=1e-6)
            assert np.isclose(r["max_dist"], dist[j == k].max(), rtol=1e-6)
        else:
            assert r["mean_dist"] is None and r["max_dist"] is None
        assert r["nearest_centre"] == cid[gaps[k].argmin()] and np.isclose(r["gap"], gaps[k].min())


def test_outliers(spark, tables_dir, tables_np):
    lines_df = read_table(spark, tables_dir, "point_lines").toPandas().drop_duplicates("line")
    pid, x = _parse(lines_df)
    _, xa, cid, c = tables_np
    final = _trace(xa, c)[-1][5]
    _, best, _ = _assign(x, final)
    dist = np.sqrt(best)
    kth = np.sort(dist)[::-1][99]
    got = KJ.kmeans_outliers(spark, tables_dir).toPandas()
    assert len(got) == (dist >= kth).sum()
    assert np.isclose(got["dist"].min(), kth) and got["rank"].min() == 1


def test_shared_embeddings(spark, tables_dir):
    emb = read_table(spark, tables_dir, "embeddings").toPandas().sort_values("vec_id")
    x = np.stack(emb["embedding"].to_numpy()).astype(np.float64)
    ids = emb["vec_id"].to_numpy()
    c = x[ids < 20]
    final, counts, rounds = numpy_kmeans(x, ids[ids < 20], c)
    got = {r["centre_id"]: r for r in KJ.kmeans_shared_embeddings(spark, tables_dir).collect()}
    for k, i in enumerate(ids[ids < 20]):
        assert np.allclose(got[i]["centroid"], final[k], rtol=1e-6, atol=1e-9)
        assert got[i]["n_points"] == counts[k] and got[i]["rounds"] == rounds


def test_exactly_repeated_centre_line_is_one_centre(spark, tmp_path):
    write_tables(spark, tmp_path, centre_lines=vec_lines(spark, [(2, (1, 1)), (1, (0, 0)), (2, (1, 1))]))
    assert KJ.initial_centres(spark, str(tmp_path)) == [(1, [0.0, 0.0]), (2, [1.0, 1.0])]


def test_elbow_costs_match_separate_runs(spark, tables_dir):
    rows = {r["k"]: r for r in KJ.kmeans_elbow_over_k(spark, tables_dir).collect()}
    centres = KJ.initial_centres(spark, tables_dir)
    assert sorted(rows) == list(range(2, len(centres) + 1))
    assigned, res = KJ.final_assignments(spark, tables_dir)
    assert rows[len(centres)]["rounds"] == res.rounds
    assert np.isclose(rows[len(centres)]["cost"], assigned.groupBy().sum("dist2").first()[0], rtol=1e-6)
    two = KJ.read_points(spark, tables_dir).toPandas()["vec"].to_list()
    final, _, rounds = numpy_kmeans(np.array(two), None, np.array([v for _, v in centres[:2]]))
    cost = ((np.array(two)[:, None] - final) ** 2).sum(axis=2).min(axis=1).sum()
    assert rows[2]["rounds"] == rounds and np.isclose(rows[2]["cost"], cost, rtol=1e-6)


@pytest.mark.parametrize("size", ["sf0.001", "sf0.01", "sf0.1"])
def test_sampled_cost_is_within_its_bound(spark, data_root, size):
    tables = os.path.join(data_root, size)
    row = KJ.approx_kmeans_sampled(spark, tables).first()
    full = KJ.kmeans_cost_by_round(spark, tables).orderBy(F.col("round").desc()).first()["cost"]
    assert row["cost"] <= row["cost_bound"] * full
    assert row["cost_bound"] < 10


def test_least_group_cost_is_below_the_best_split():
    rng = np.random.default_rng(5)
    for spread in (0.1, 1.0, 10.0):
        x = rng.normal(size=(9, 2)) + spread * rng.integers(0, 2, size=(9, 1))
        best = min(sum(((part - part.mean(axis=0)) ** 2).sum() for part in (x[mask], x[~mask]))
                   for bits in range(1, 2 ** 8)
                   for mask in [np.array([bits >> i & 1 for i in range(9)], dtype=bool)])
        assert 0 < K.least_group_cost(x, 2) <= best * (1 + 1e-12)  # the two can be equal but for rounding


def test_round_with_tasks_that_have_no_points(spark):
    points = spark.range(0, 8, 1, 8).where("id = 3").select(F.array(F.lit(1.0), F.lit(2.0)).alias("vec"))
    assert K.round_sums(points, [(0, [1.0, 0.0])]) == {0: (1, 4.0, [1.0, 2.0])}
