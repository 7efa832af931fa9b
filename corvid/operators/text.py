"""Text operators: tokenising, counts, the inverted index, IDF and TF-IDF.

Every operator maps DataFrames to DataFrames with built-in expressions, so
Catalyst plans them as partial and final hash aggregates with one shuffle
per grouping. The long form ``term, doc, tf`` is the scalable term-document
matrix; postings arrays are only built where a caller asks for the index.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from corvid.functions.format import half_up_hundredths, hundredths_to_double
from corvid.functions.text import index_split, whitespace_split


# Tokens are generated with the outer generators: ``split`` never returns an
# empty array, so they give the same rows, and the optimizer then does not
# add a ``size(split(text)) > 0`` filter that would split every line again.


def tokenize_whitespace(corpus: DataFrame, doc: str = "doc", text: str = "text") -> DataFrame:
    """``doc, term``: one row per whitespace token, case and punctuation kept."""
    return (corpus.select(F.col(doc), F.explode_outer(whitespace_split(F.col(text))).alias("term"))
            .where(F.col("term") != ""))


def tokenize_whitespace_comma(corpus: DataFrame, keep_empty: bool = False,
                              doc: str = "doc", text: str = "text") -> DataFrame:
    """``doc, term``: tokens split on runs of whitespace and commas.

    With ``keep_empty`` the line-level empty-string terms of Java's
    ``split`` are kept (an empty line gives one, a line starting with a
    separator gives one before its tokens).
    """
    if keep_empty:
        # One split per line: Java keeps the leading empty element when the
        # line is empty or holds a token after its leading separators, and
        # drops every trailing one.
        # The per-line flag is computed before exploding, so token rows carry
        # one boolean instead of the line and its parts.
        parts = corpus.select(F.col(doc), index_split(F.col(text)).alias("__parts"),
                              (F.col(text) == "").alias("__empty"))
        flagged = parts.select(doc, "__parts", (F.col("__empty") | (
            F.get(F.col("__parts"), 1) != "")).alias("__lead"))
        exploded = flagged.select(doc, "__lead", F.posexplode_outer("__parts").alias("__pos", "term"))
        keep = (F.col("term") != "") | ((F.col("__pos") == 0) & F.coalesce(F.col("__lead"), F.lit(False)))
        return exploded.where(keep).select(doc, "term")
    return (corpus.select(F.col(doc), F.explode_outer(index_split(F.col(text))).alias("term"))
            .where(F.col("term") != ""))


def word_count(corpus: DataFrame, text: str = "text") -> DataFrame:
    """``word, n``: occurrences of every whitespace word."""
    words = corpus.select(F.explode_outer(whitespace_split(F.col(text))).alias("word")).where(
        F.col("word") != "")
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def term_doc_counts(tokens: DataFrame, doc: str = "doc") -> DataFrame:
    """``term, doc, tf``: raw count of each term in each document."""
    return tokens.groupBy("term", doc).agg(F.count(F.lit(1)).alias("tf"))


def term_stats(counts: DataFrame) -> DataFrame:
    """``term, total, df, avg_freq`` from ``term, doc, tf``.

    ``avg_freq`` is total over the documents holding the term, rounded half
    up to two decimals with integer arithmetic.
    """
    agg = counts.groupBy("term").agg(
        F.sum("tf").alias("total"), F.count(F.lit(1)).alias("df"))
    return agg.select(
        "term", "total", "df",
        hundredths_to_double(half_up_hundredths(F.col("total"), F.col("df"))).alias("avg_freq"))


def inverted_index(counts: DataFrame, doc: str = "doc") -> DataFrame:
    """``term, avg_freq, postings``; postings sorted by document.

    A term's posting list is one array; the long form from
    ``term_doc_counts`` is the form to keep for very common terms.
    """
    agg = counts.groupBy("term").agg(
        F.sum("tf").alias("total"),
        F.count(F.lit(1)).alias("df"),
        F.sort_array(F.collect_list(F.struct(F.col(doc), F.col("tf")))).alias("postings"))
    return agg.select(
        "term",
        hundredths_to_double(half_up_hundredths(F.col("total"), F.col("df"))).alias("avg_freq"),
        "postings")


def document_frequency(counts: DataFrame) -> DataFrame:
    """``term, df``: number of documents holding each term."""
    return counts.groupBy("term").agg(F.count(F.lit(1)).alias("df"))


def idf_value(df_col, n_docs) -> F.Column:
    """``log10(N / (df + 1))``, unclamped: zero at df = N-1, negative beyond."""
    return F.log10(F.lit(float(n_docs)) / (df_col + F.lit(1)).cast("double"))


def idf(counts: DataFrame, n_docs: int) -> DataFrame:
    """``term, df, idf`` with ``idf = log10(N/(df+1))``."""
    return document_frequency(counts).withColumn("idf", idf_value(F.col("df"), n_docs))


def tfidf(counts: DataFrame, n_docs: int, doc: str = "doc") -> DataFrame:
    """``doc, term, tf, idf, tfidf``, one row per term present in a document.

    The document frequency is a partial-then-final aggregate of the counts
    and is joined back on the term; the planner reuses the counts' shuffle,
    and adaptive execution handles a hot term by splitting its partition.
    """
    scores = counts.join(idf(counts, n_docs).select("term", "idf"), "term")
    return scores.select(
        F.col(doc), "term", "tf", "idf", (F.col("tf") * F.col("idf")).alias("tfidf"))


def top_terms_per_doc(scores: DataFrame, k: int, doc: str = "doc") -> DataFrame:
    """Rows of ``scores`` whose tfidf rank within their document is at most ``k``.

    Rank is one plus the number of strictly higher scores, so ties at the
    boundary are all kept. Spark prunes each document's rows before the
    shuffle with a rank-based group limit.
    """
    w = Window.partitionBy(doc).orderBy(F.col("tfidf").desc())
    return scores.withColumn("rank", F.rank().over(w)).where(F.col("rank") <= k)
