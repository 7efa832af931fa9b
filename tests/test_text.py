"""Corpus operators on small hand-worked corpora, including odd lines."""

from __future__ import annotations

import math

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from corvid.operators import text as T
from corvid.operators.relational import positions_in_order
from corvid.plans import corpus_jobs as C
from corvid.session import new_folder
from corvid.sinks.text import index_line
from corvid.sources.corpus import corpus_from_lines, read_corpus_folder
from tests.conftest import lines, write_tables

# Three small documents with a trailing comma, an empty line, a leading
# space and a line of only separators.
G1 = [("/c/a.txt", "red red, blue"), ("/c/a.txt", ""),
      ("/c/b.txt", " red blue blue"),
      ("/c/c.txt", "red Green"), ("/c/c.txt", ", ,")]


def corpus(spark, rows=G1):
    return corpus_from_lines(lines(spark, rows))


def test_word_count_golden(spark):
    got = {r["word"]: r["n"] for r in T.word_count(corpus(spark)).collect()}
    assert got == {",": 2, "Green": 1, "blue": 3, "red": 3, "red,": 1}


def test_index_lines_golden(spark):
    counts = T.term_doc_counts(T.tokenize_whitespace_comma(corpus(spark), keep_empty=True))
    idx = T.inverted_index(counts)
    got = sorted(r[0] for r in idx.select(
        index_line(F.col("term"), F.col("avg_freq"), F.col("postings"))).collect())
    assert got == sorted([
        "\t1.00,a.txt:1;b.txt:1;",
        "Green\t1.00,c.txt:1;",
        "blue\t1.50,a.txt:1;b.txt:2;",
        "red\t1.33,a.txt:2;b.txt:1;c.txt:1;",
    ])


def test_empty_term_rules(spark):
    rows = [("/c/x", ""), ("/c/x", " ,\t"), ("/c/x", ",a"), ("/c/x", "a, "), ("/c/x", "\x0ba")]
    got = [r["term"] for r in T.tokenize_whitespace_comma(corpus(spark, rows), keep_empty=True)
           .collect()]
    assert sorted(got) == sorted(["", "", "a", "a", "", "a"])
    plain = [r["term"] for r in T.tokenize_whitespace_comma(corpus(spark, rows)).collect()]
    assert sorted(plain) == ["a", "a", "a"]


def test_whitespace_tokens_keep_vertical_tab_and_nbsp(spark):
    rows = [("/c/y", "a\x0bb c d　e\tf\r\ng\fh")]
    got = [r["term"] for r in T.tokenize_whitespace(corpus(spark, rows)).collect()]
    assert got == ["a\x0bb", "c d　e", "f", "g", "h"]


def test_hidden_files_skipped_and_names_kept(spark):
    rows = [("/c/_SUCCESS", "x"), ("/c/.a.crc", "y"), ("/c/a+b c.txt", "z"), ("/c/u_v.txt", "w")]
    got = sorted(r["doc"] for r in corpus(spark, rows).collect())
    assert got == ["a+b c.txt", "u_v.txt"]


def test_average_rounds_half_up(spark):
    # Nine occurrences over eight documents: 1.125 prints as 1.13.
    rows = [(f"/c/d{i}", "t") for i in range(8)] + [("/c/d0", "t")]
    stats = T.term_stats(T.term_doc_counts(T.tokenize_whitespace_comma(corpus(spark, rows))))
    r = stats.collect()[0]
    assert (r["total"], r["df"], r["avg_freq"]) == (9, 8, 1.13)


def test_tfidf_golden(spark):
    counts = T.term_doc_counts(T.tokenize_whitespace(corpus(spark)))
    got = {(r["doc"], r["term"]): (r["tf"], round(r["idf"], 6), round(r["tfidf"], 6))
           for r in T.tfidf(counts, 3).collect()}
    assert got == {
        ("a.txt", "blue"): (1, 0.0, 0.0),
        ("a.txt", "red"): (1, -0.124939, -0.124939),
        ("a.txt", "red,"): (1, 0.176091, 0.176091),
        ("b.txt", "blue"): (2, 0.0, 0.0),
        ("b.txt", "red"): (1, -0.124939, -0.124939),
        ("c.txt", ","): (2, 0.176091, 0.352183),
        ("c.txt", "Green"): (1, 0.176091, 0.176091),
        ("c.txt", "red"): (1, -0.124939, -0.124939),
    }


def test_listing_counts_empty_and_marker_files(spark, tmp_path):
    folder = tmp_path / "t"
    folder.mkdir()
    files = spark.createDataFrame(
        [(p, "2024-01-01 00:00:00", None) for p in
         ["/c/a.txt", "/c/b.txt", "/c/c.txt", "/c/empty.txt", "/c/_SUCCESS"]],
        "path string, modified_at string, landed_at string").select(
        "path", F.col("modified_at").cast("timestamp"), F.col("landed_at").cast("timestamp"))
    write_tables(spark, folder, corpus_lines=lines(spark, G1), corpus_files=files)
    size = C.corpus_size(spark, str(folder)).collect()[0].asDict()
    assert size == {"n_entries": 5, "n_visible": 4, "n_with_lines": 3, "n_empty": 1}
    assert C.listing_size(spark, str(folder)) == 5


def test_frequency_sort_positions_and_file_order(spark):
    counts = T.term_doc_counts(T.tokenize_whitespace_comma(corpus(spark), keep_empty=True))
    ordered = C.sort_by_frequency(T.term_stats(counts))
    got = [(r["term"], r["avg_freq"], r["pos"]) for r in ordered.orderBy("pos").collect()]
    assert got == [("", 1.0, 1), ("Green", 1.0, 2), ("red", 1.33, 3), ("blue", 1.5, 4)]


def test_positions_cover_many_partitions(spark):
    df = spark.range(0, 5000).select((F.col("id") % 7).alias("g"), (F.col("id") * 37 % 1001).alias("v"),
                                     "id").repartition(13)
    got = positions_in_order(df, [F.col("v").asc(), F.col("id").asc()], groups=["g"]).toPandas()
    exp = df.toPandas().sort_values(["g", "v", "id"])
    exp["pos"] = exp.groupby("g").cumcount() + 1
    merged = got.merge(exp, on=["g", "v", "id"], suffixes=("", "_exp"))
    assert len(merged) == 5000 and (merged["pos"] == merged["pos_exp"]).all()


def test_read_corpus_folder_keeps_plus_and_spaces(spark, tmp_path):
    folder = tmp_path / "corpus"
    folder.mkdir()
    (folder / "a+b c.txt").write_text("one two\n\nthree\n")
    (folder / "_SUCCESS").write_text("")
    got = sorted((r["doc"], r["text"]) for r in read_corpus_folder(spark, str(folder)).collect())
    assert got == [("a+b c.txt", ""), ("a+b c.txt", "one two"), ("a+b c.txt", "three")]


def test_new_output_folder_refuses_existing(spark):
    out = new_folder(spark, "refuse")
    df = spark.createDataFrame([("a",)], "value string")
    df.write.text(out)
    try:
        df.write.text(out)
    except Exception as e:
        assert "already exists" in str(e).lower() or "PATH_ALREADY_EXISTS" in str(e)
    else:
        raise AssertionError("expected the second write to fail")


def java_index_split(line: str) -> list[str]:
    """Java's line.split("[\\s,]+") in Python, for comparison."""
    import re
    parts = re.split("[ \t\n\x0b\f\r,]+", line)
    while parts and parts[-1] == "" and len(parts) > 0:
        parts.pop()
    return parts if line != "" else [""]


@settings(max_examples=40, deadline=None)
@given(st.lists(st.text(alphabet=st.sampled_from(list("ab ,\t\x0b \n")), max_size=12),
                min_size=1, max_size=8))
def test_index_split_matches_java(spark, texts):
    rows = [(f"/c/d{i}", t) for i, t in enumerate(texts)]
    df = corpus(spark, rows)
    got = sorted((r["doc"], r["term"]) for r in T.tokenize_whitespace_comma(df, keep_empty=True)
                 .collect())
    exp = sorted((f"d{i}", tok) for i, t in enumerate(texts) for tok in java_index_split(t))
    assert got == exp


def test_idf_is_unclamped(spark):
    counts = spark.createDataFrame([("t", "a", 1), ("t", "b", 1), ("u", "a", 1)],
                                   "term string, doc string, tf bigint")
    got = {r["term"]: r["idf"] for r in T.idf(counts, 2).collect()}
    assert math.isclose(got["t"], math.log10(2 / 3)) and got["u"] == 0.0
