"""Number rendering: Spark's double-to-text cast gives Java's shortest layout."""

from __future__ import annotations

import math
import os
import random

from pyspark.sql import functions as F
from corvid.operators import text as T
from corvid.plans import corpus_jobs as C
from corvid.sources.corpus import corpus_from_lines
from tests.conftest import lines


def java_layout(x: float) -> str:
    """Shortest round-trip digits (Python's repr) in Java's Double.toString layout."""
    if x == 0:
        return "-0.0" if math.copysign(1, x) < 0 else "0.0"
    sign = "-" if x < 0 else ""
    a = abs(x)
    if 1e-3 <= a < 1e7:
        s = repr(a)
        s = format(a, "f") if "e" in s else s
        return sign + (s if "." in s else s + ".0")
    mant, exp = f"{a:e}".split("e")
    digits = repr(a).replace(".", "").split("e")[0].lstrip("0").rstrip("0") or "0"
    return f"{sign}{digits[0]}.{digits[1:] or '0'}E{int(exp)}"


def test_sorted_frequencies_hold_across_part_files(spark, tmp_path):
    rows = [(f"/c/d{i % 37}", " ".join(f"w{(i * j) % 211}" for j in range(1, 9))) for i in range(600)]
    counts = T.term_doc_counts(T.tokenize_whitespace_comma(corpus_from_lines(lines(spark, rows))))
    out = str(tmp_path / "sorted")
    C.sort_by_frequency(T.term_stats(counts).repartition(7),
                        lambda rows: C.write_sorted_frequencies(rows, out))
    parts = sorted(f for f in os.listdir(out) if f.startswith("part-"))
    text = [ln for f in parts for ln in open(os.path.join(out, f), encoding="utf-8").read().splitlines()]
    keys = [(float(ln.split("\t")[1]), ln.split("\t")[0].encode()) for ln in text]
    assert len(parts) > 1 and keys == sorted(keys) and len(keys) == T.term_stats(counts).count()


def test_legacy_tfidf_line(spark):
    from corvid.sinks.text import tfidf_line
    df = corpus_from_lines(lines(spark, [("/c/a", "x y"), ("/c/b", "x")]))
    scores = T.tfidf(T.term_doc_counts(T.tokenize_whitespace(df)), 2)
    got = sorted(r[0] for r in scores.select(tfidf_line(
        F.col("doc"), F.col("term"), F.col("tf"), F.col("idf"), F.col("tfidf"), legacy=True)).collect())
    assert got == ["a, x, 1--0.17609125905568127\t", "a, y, 1-0.0\t", "b, x, 1--0.17609125905568127\t"]
