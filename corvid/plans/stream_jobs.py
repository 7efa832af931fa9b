"""Streaming jobs run over the raw tables of a folder until all rows are consumed.

Each job streams its table, keeps its state and progress in a fresh
checkpoint folder under the session's work folder, and returns the result
table as it stands afterwards. Restarting a job with the same checkpoint
and table folders continues where it stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from corvid.plans.kmeans_jobs import read_centres_folder, run_kmeans, write_centres
from corvid.session import new_folder
from corvid.streaming import jobs as S


def streaming_corpus_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    base = new_folder(spark, "corpus_ingest")
    S.run_corpus_ingest(S.stream_table(spark, tables_dir, "corpus_lines"),
                        f"{base}/table", f"{base}/checkpoint")
    return spark.read.parquet(f"{base}/table").select("path", "doc", "text")


def streaming_word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    base = new_folder(spark, "stream_word_count")
    S.run_word_count(S.stream_table(spark, tables_dir, "corpus_lines"),
                     f"{base}/table", f"{base}/checkpoint")
    return S.word_counts(spark, f"{base}/table")


def streaming_inverted_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    base = new_folder(spark, "stream_index")
    S.run_inverted_index(S.stream_table(spark, tables_dir, "corpus_lines"),
                         f"{base}/counts", f"{base}/index", f"{base}/checkpoint")
    return S.stored_index(spark, f"{base}/index")


def streaming_tfidf(spark: SparkSession, tables_dir: str) -> DataFrame:
    base = new_folder(spark, "stream_tfidf")
    S.run_tfidf_counts(S.stream_table(spark, tables_dir, "corpus_lines"),
                       S.stream_table(spark, tables_dir, "corpus_files"),
                       f"{base}/counts", f"{base}/paths", f"{base}/checkpoint")
    return S.tfidf_scores(spark, f"{base}/counts", f"{base}/paths")


def streaming_nation_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    base = new_folder(spark, "stream_balance")
    S.run_nation_balance(S.stream_table(spark, tables_dir, "customer_lines"),
                         f"{base}/table", f"{base}/checkpoint")
    return S.nation_balances(spark, f"{base}/table")


def streaming_top_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    base = new_folder(spark, "stream_top_orders")
    S.run_top_orders(S.stream_table(spark, tables_dir, "order_lines"),
                     f"{base}/maxima", f"{base}/kept", f"{base}/checkpoint")
    return S.top_orders(spark, f"{base}/maxima", f"{base}/kept")


def kmeans_new_points_scoring(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train once and store the final centres, then score the point table read as a
    stream against the centres loaded once from that folder."""
    base = new_folder(spark, "point_scoring")
    write_centres(spark, run_kmeans(spark, tables_dir), f"{base}/centres")
    centres = read_centres_folder(spark, f"{base}/centres")
    S.run_point_scoring(S.stream_table(spark, tables_dir, "point_lines"), centres,
                        f"{base}/table", f"{base}/checkpoint")
    return spark.read.parquet(f"{base}/table").select("id", "centre_id", "dist2")
