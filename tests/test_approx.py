"""Approximate reports stay within their stated error of the exact answers."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from corvid.operators import text as T
from corvid.operators.approx import approx_top_items
from corvid.plans import approx_jobs as A
from corvid.plans import corpus_jobs as C
from corvid.plans import kmeans_jobs as KJ
from corvid.sources import delimited as D
from corvid.sources.corpus import read_corpus
from corvid.sources.tables import read_table


@pytest.fixture(params=["sf0.01", "odd"])
def approx_dir(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    return path


def within(est, exact, small=100):
    if exact <= small:
        return est == exact
    return abs(est - exact) <= 0.1 * exact


def test_vocabulary_size(spark, approx_dir):
    tables_dir = approx_dir
    est = {r["doc"]: r["n_terms_est"] for r in A.approx_vocabulary_size(spark, tables_dir).collect()}
    tokens = T.tokenize_whitespace(read_corpus(spark, tables_dir))
    exact = {r["doc"]: r["n"] for r in tokens.groupBy("doc").agg(
        F.count_distinct("term").alias("n")).collect()}
    exact[None] = tokens.select("term").distinct().count()
    assert set(est) == set(exact)
    assert all(within(est[d], exact[d]) for d in exact)
    close = sum(abs(est[d] - exact[d]) <= 0.05 * exact[d] for d in exact)
    assert close >= 0.95 * len(exact)


def test_document_frequency(spark, approx_dir):
    tables_dir = approx_dir
    est = {r["term"]: r["df_est"] for r in A.approx_document_frequency(spark, tables_dir).collect()}
    exact = {r["term"]: r["df"] for r in C.idf(spark, tables_dir).collect()}
    assert set(est) == set(exact) and all(within(est[t], exact[t]) for t in exact)


def test_top_words(spark, approx_dir):
    tables_dir = approx_dir
    k = 100
    got = A.approx_top_words(spark, tables_dir, k).collect()
    counts = {r["word"]: r["n"] for r in C.word_count_job(spark, tables_dir).collect()}
    total = sum(counts.values())
    assert len(got) == k
    assert all(abs(r["n_est"] - counts[r["word"]]) <= 0.001 * total for r in got)
    kth = sorted(counts.values(), reverse=True)[k - 1]
    returned = {r["word"] for r in got}
    assert all(w in returned for w, n in counts.items() if n > kth + 0.002 * total)


def test_top_items_beyond_ten_thousand(spark):
    items = spark.range(15_000).select(F.explode(F.sequence(F.lit(0), F.col("id") % 2)), "id")
    got = approx_top_items(items, "id", 12_000).collect()
    assert [r["id"] for r in got] == [*range(1, 15_000, 2), *range(0, 9_000, 2)]
    assert [r["n_est"] for r in got] == [2] * 7_500 + [1] * 4_500


def test_top_items_among_evenly_frequent_values(spark):
    items = spark.range(200_000).select("id").union(spark.range(5).crossJoin(spark.range(1_000).select()))
    got = [(r["id"], r["n_est"], r["rank"]) for r in approx_top_items(items, "id", 20).collect()]
    assert got == [(i, 1_001 if i < 5 else 1, i + 1) for i in range(20)]


def test_balance_quantiles(spark, approx_dir):
    tables_dir = approx_dir
    bal = D.customer_balances(read_table(spark, tables_dir, "customer_lines")).toPandas()
    bal["c_acctbal"] = bal["c_acctbal"].astype(float)
    for r in A.approx_balance_quantiles_by_nation(spark, tables_dir).collect():
        vals = sorted(bal[bal["c_nationkey"] == r["c_nationkey"]]["c_acctbal"])
        n = len(vals)
        assert r["n_lines"] == n and r["min_bal"] == vals[0] and r["max_bal"] == vals[-1]
        for q, key in [(0.25, "q1"), (0.5, "median"), (0.75, "q3")]:
            ranks = [i + 1 for i, v in enumerate(vals) if v == r[key]]
            assert ranks and min(abs(x - q * n) for x in ranks) <= max(1, 0.01 * n) + 1


def test_sampled_kmeans_cost_is_close(spark, tables_dir):
    sampled = A_cost = KJ.approx_kmeans_sampled(spark, tables_dir).collect()[0]["cost"]
    full = KJ.kmeans_cost_by_round(spark, tables_dir).orderBy(F.col("round").desc()).first()["cost"]
    assert sampled == A_cost and sampled <= 1.5 * full
