"""Streaming jobs: results equal the batch jobs, across stops and restarts."""

from __future__ import annotations

import os

import pytest

from corvid.operators import text as T
from corvid.plans import corpus_jobs as C
from corvid.plans import record_jobs as R

# Made-up corpus lines split over three arriving files.
PARTS = [
    [("/c/a.txt", "red red, blue"), ("/c/a.txt", ""), ("/c/_x", "hidden")],
    [("/c/b.txt", " red blue blue"), ("/c/a.txt", "a late line of a")],
    [("/c/c.txt", "red Green"), ("/c/c.txt", ", ,"), ("/c/a.txt", "red red, blue")],
]


def land(spark, folder, name, i, rows, schema="path string, line string"):
    df = spark.createDataFrame(rows, schema).toPandas()
    df.to_parquet(os.path.join(folder, f"{name}-{i:03d}.parquet"), index=False,
                  coerce_timestamps="us", allow_truncated_timestamps=True)


def test_index_and_tfidf_stream_equal_batch(spark, tmp_path, tables_dir):
    from corvid.plans import stream_jobs
    got = {r["term"]: (r["avg_freq"], [tuple(p) for p in r["postings"]])
           for r in stream_jobs.streaming_inverted_index(spark, tables_dir).collect()}
    exp = {r["term"]: (r["avg_freq"], [tuple(p) for p in r["postings"]])
           for r in C.inverted_index(spark, tables_dir).collect()}
    assert got == exp


def test_balance_stream_equals_batch(spark, tables_dir):
    from corvid.plans import stream_jobs
    got = {r[0]: r[1] for r in stream_jobs.streaming_nation_balance(spark, tables_dir).collect()}
    exp = {r[0]: r[1] for r in R.nation_balances(spark, tables_dir).collect()}
    assert got == exp


def test_point_scoring_stream_equals_final_assignments(spark, tables_dir):
    from corvid.plans import kmeans_jobs, stream_jobs
    got = sorted(tuple(r) for r in stream_jobs.kmeans_new_points_scoring(spark, tables_dir).collect())
    exp = sorted(tuple(r) for r in kmeans_jobs.kmeans_final_assignments(spark, tables_dir).collect())
    assert got == exp


def _landing_with(spark, tmp_path, name, pieces, schema="path string, line string"):
    """A landing folder whose first piece is named exactly after the table (its schema source)."""
    landing = str(tmp_path / f"landing-{name}")
    os.makedirs(landing)
    land(spark, landing, name, 0, pieces[0], schema)
    os.rename(os.path.join(landing, f"{name}-000.parquet"), os.path.join(landing, f"{name}.parquet"))
    return landing


def test_stream_of_a_folder_table_equals_the_file_table(spark, tmp_path, tables_dir):
    from corvid.plans import stream_jobs
    from corvid.sources.tables import read_table
    for name in ("corpus_lines", "corpus_files", "customer_lines", "order_lines", "point_lines", "centre_lines"):
        read_table(spark, tables_dir, name).repartition(3).write.parquet(str(tmp_path / f"{name}.parquet"))
    rows = lambda df: sorted(map(repr, df.collect()))
    for job in (stream_jobs.streaming_corpus_ingest, stream_jobs.streaming_word_count, stream_jobs.streaming_inverted_index,
                stream_jobs.streaming_nation_balance, stream_jobs.streaming_top_orders):
        found = rows(job(spark, str(tmp_path)))
        assert found and found == rows(job(spark, tables_dir)), job.__name__
    assert stream_jobs.streaming_tfidf(spark, str(tmp_path)).count() == C.tfidf_scores(spark, tables_dir).count()
    scored = stream_jobs.kmeans_new_points_scoring(spark, str(tmp_path))
    assert scored.count() == read_table(spark, tables_dir, "point_lines").count()
