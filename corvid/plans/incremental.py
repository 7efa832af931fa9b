"""Incremental merges into stored results.

A stored result is a versioned folder (``corvid.sinks.store``): a merge
reads the current version, combines it with the new input, and writes the
next version. The new version becomes current only when its write job
commits, so a failed merge leaves the stored result unchanged.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corvid.operators import text as T
from corvid.operators.relational import positions_in_order
from corvid.operators.sizing import join_small, materialize
from corvid.session import new_folder
from corvid.sinks.store import current_version, read_version, write_version
from corvid.sinks.text import index_line
from corvid.sources.corpus import corpus_from_lines
from corvid.sources.delimited import customer_balances
from corvid.sources.index_store import parse_index_lines, posting_rows
from corvid.sources.tables import read_table


# Folder listings up to this many entries are broadcast to the line scan.
LISTING_BROADCAST_ROWS = 2_000_000
# A merge touching up to this many distinct terms broadcasts them to the stored index scan.
TOUCHED_BROADCAST_ROWS = 2_000_000


def utc_micros(text: str) -> int:
    """Microseconds since the epoch of a UTC date-time given as text, whatever the session zone."""
    t = datetime.fromisoformat(text)
    if t.tzinfo is None:
        t = t.replace(tzinfo=timezone.utc)
    return int(t.timestamp()) * 1_000_000 + t.microsecond


# --- inverted index ---------------------------------------------------------

def write_index_version(index: DataFrame, store: str, version: int) -> None:
    """Store index rows as index text lines, version ``version``."""
    write_version(index.select(index_line(F.col("term"), F.col("avg_freq"), F.col("postings"))
                               .alias("value")), store, version, fmt="text")


def read_stored_index(spark: SparkSession, store: str) -> tuple[DataFrame, int]:
    v = current_version(spark, store)
    if v is None:
        raise ValueError(f"no stored index in {store}")
    lines = read_version(spark, store, v, fmt="text").withColumnRenamed("value", "line")
    return parse_index_lines(lines), v


def merge_into_index(spark: SparkSession, store: str, new_lines: DataFrame) -> int:
    """Merge corpus lines (``path, line``) into the stored index; returns the new version.

    Only the terms the new lines contain are rebuilt: their stored postings
    are flattened back to ``term, doc, tf``, the new counts are added per
    (term, doc) -- a document present in both adds up -- and averages and
    postings are recomputed. Stored lines of every other term are copied
    into the new version unchanged, without being parsed or shuffled.
    """
    return _change_index(spark, store, new_lines, 1)


def withdraw_from_index(spark: SparkSession, store: str, old_lines: DataFrame) -> int:
    """Take corpus lines (``path, line``) out of the stored index; returns the new version.

    It works like a merge with negative counts: a document keeps what other
    files of its name hold, and terms and postings that fall to 0 go.
    """
    return _change_index(spark, store, old_lines, -1)


def _change_index(spark: SparkSession, store: str, lines: DataFrame, sign: int) -> int:
    v = current_version(spark, store)
    if v is None:
        raise ValueError(f"no stored index in {store}")
    stored = read_version(spark, store, v, fmt="text").select(
        F.col("value").alias("line"), F.substring_index("value", "\t", 1).alias("term"))
    tokens = T.tokenize_whitespace_comma(corpus_from_lines(lines), keep_empty=True)
    delta = T.term_doc_counts(tokens).withColumn("tf", F.col("tf") * sign)
    delta = materialize(delta, "index_delta")
    touched = delta.select("term").distinct()
    kept = join_small(stored, touched, "term", "left_anti", TOUCHED_BROADCAST_ROWS)
    changed = parse_index_lines(
        join_small(stored, touched, "term", "left_semi", TOUCHED_BROADCAST_ROWS))
    merged = posting_rows(changed).unionByName(delta).groupBy("term", "doc").agg(F.sum("tf").alias("tf")).where("tf > 0")
    rebuilt = T.inverted_index(merged)
    lines = kept.select(F.col("line").alias("value")).unionByName(rebuilt.select(
        index_line(F.col("term"), F.col("avg_freq"), F.col("postings")).alias("value")))
    write_version(lines, store, v + 1, fmt="text")
    return v + 1


def index_merge_new_files(spark: SparkSession, tables_dir: str,
                          cutoff: str = "2024-07-01 00:00:00") -> DataFrame:
    """Index the files landed before ``cutoff`` (UTC, or with no recorded arrival), then merge the rest.

    The delta is the files landed at or after ``cutoff`` plus lines whose
    file has no listing row. The result equals an index built from all
    lines at once.
    """
    files = read_table(spark, tables_dir, "corpus_files").select(
        "path", "landed_at", F.lit(True).alias("listed"))
    lines = read_table(spark, tables_dir, "corpus_lines")
    stamped = join_small(lines, files, "path", "left", LISTING_BROADCAST_ROWS)
    early = F.col("landed_at").isNull() | (F.unix_micros("landed_at") < F.lit(utc_micros(cutoff)))
    is_old = F.coalesce(F.col("listed") & early, F.lit(False))
    old_lines = stamped.where(is_old).select("path", "line")
    new_lines = stamped.where(~is_old).select("path", "line")
    store = new_folder(spark, "index_store")
    old_counts = T.term_doc_counts(
        T.tokenize_whitespace_comma(corpus_from_lines(old_lines), keep_empty=True))
    write_index_version(T.inverted_index(old_counts), store, 1)
    merge_into_index(spark, store, new_lines)
    return read_stored_index(spark, store)[0]


def index_withdraw_files(spark: SparkSession, tables_dir: str,
                         cutoff: str = "2024-07-01 00:00:00") -> DataFrame:
    """Index all files, then take out those written before ``cutoff`` (UTC).

    The result equals an index built without them. Files that the listing
    doesn't name stay.
    """
    lines = read_table(spark, tables_dir, "corpus_lines")
    store = new_folder(spark, "index_store")
    counts = T.term_doc_counts(T.tokenize_whitespace_comma(corpus_from_lines(lines), keep_empty=True))
    write_index_version(T.inverted_index(counts), store, 1)
    old = read_table(spark, tables_dir, "corpus_files").where(
        F.unix_micros("modified_at") < utc_micros(cutoff)).select("path")
    withdraw_from_index(spark, store, join_small(lines, old, "path", "left_semi", LISTING_BROADCAST_ROWS))
    return read_stored_index(spark, store)[0]


# --- nation balances ------------------------------------------------------------

def merge_balances(spark: SparkSession, store: str, new_lines: DataFrame) -> int:
    """Add the exact sums of new customer lines into the stored per-nation table."""
    v = current_version(spark, store)
    delta = customer_balances(new_lines).groupBy("c_nationkey").agg(
        F.sum("c_acctbal").alias("delta"))
    if v is None:
        merged = delta.select("c_nationkey", F.col("delta").alias("c_acctbal_sum"))
        nxt = 1
    else:
        old = read_version(spark, store, v)
        merged = old.join(delta, "c_nationkey", "full").select(
            "c_nationkey",
            (F.coalesce("c_acctbal_sum", F.lit(0)) + F.coalesce("delta", F.lit(0)))
            .cast("decimal(38,10)").alias("c_acctbal_sum"))
        nxt = v + 1
    write_version(merged, store, nxt)
    return nxt


def nation_balance_merge(spark: SparkSession, tables_dir: str, split: float = 0.5) -> DataFrame:
    """Balance table over the first ``split`` of lines in (path, line) order, then the rest merged in."""
    lines = read_table(spark, tables_dir, "customer_lines").select("path", "line")
    n = lines.count()
    ordered = positions_in_order(lines, [F.col("path").asc(), F.col("line").asc()])
    first = int(n * split)
    store = new_folder(spark, "balance_store")
    merge_balances(spark, store, ordered.where(F.col("pos") <= first).select("path", "line"))
    merge_balances(spark, store, ordered.where(F.col("pos") > first).select("path", "line"))
    out = read_version(spark, store, current_version(spark, store))
    return out.select("c_nationkey", F.col("c_acctbal_sum").cast("double"))

