"""Corpus jobs: word count, inverted index, frequency sort, TF-IDF and reports.

Each job takes the session and the folder holding the raw tables
(``corpus_lines``, ``corpus_files`` and the shared ``documents`` table) and
returns a DataFrame. Jobs that write text output put it in a fresh folder
under the session's checkpoint folder and return what they wrote, read
back and parsed, so the returned rows are the written rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from corvid.functions.format import shortest_double
from corvid.functions.text import base_name, is_hidden
from corvid.operators import text as T
from corvid.operators.associations import associated_words
from corvid.operators.relational import positions_in_order
from corvid.operators.sizing import join_small, materialize, spread
from corvid.session import new_folder
from corvid.sinks.text import (
    read_key_value,
    read_lines,
    tfidf_line,
    write_index,
    write_key_value,
    write_lines,
    write_tfidf,
)
from corvid.sources.corpus import read_corpus as _read_corpus
from corvid.sources.index_store import parse_index_lines, posting_rows, read_index
from corvid.sources.tables import read_table


# Folder listings up to this many entries are broadcast to line scans.
LISTING_BROADCAST_ROWS = 2_000_000


def listing_size(spark: SparkSession, tables_dir: str) -> int:
    """N as the TF-IDF job takes it: every distinct path of the folder listing."""
    files = read_table(spark, tables_dir, "corpus_files")
    return int(files.agg(F.count_distinct("path")).first()[0])


# --- reading and tokenising -------------------------------------------------

def read_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Corpus lines tagged with their document name; hidden files skipped."""
    return _read_corpus(spark, tables_dir)


def tokenize_whitespace(spark: SparkSession, tables_dir: str) -> DataFrame:
    return T.tokenize_whitespace(_read_corpus(spark, tables_dir))


def tokenize_whitespace_comma(spark: SparkSession, tables_dir: str) -> DataFrame:
    return T.tokenize_whitespace_comma(_read_corpus(spark, tables_dir))


def tokenize_with_empty_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    return T.tokenize_whitespace_comma(_read_corpus(spark, tables_dir), keep_empty=True)


# --- counts -----------------------------------------------------------------

def word_count_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count whitespace words and write ``word<TAB>n`` lines to a new folder."""
    counts = T.word_count(_read_corpus(spark, tables_dir))
    out = new_folder(spark, "word_count")
    write_key_value(counts, "word", "n", out)
    return read_key_value(spark, out, "word", "n", value_type="bigint")


def term_doc_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    counts = T.term_doc_counts(T.tokenize_whitespace(_read_corpus(spark, tables_dir)))
    return counts.select("term", "doc", "tf")


def index_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``term, doc, tf`` with the index tokeniser, empty-string term included."""
    tokens = T.tokenize_whitespace_comma(_read_corpus(spark, tables_dir), keep_empty=True)
    return T.term_doc_counts(tokens)


def term_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return T.term_stats(index_counts(spark, tables_dir))


def document_lengths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: lines, empty lines, whitespace tokens, distinct terms, characters."""
    corpus = _read_corpus(spark, tables_dir)
    lines = corpus.groupBy("doc").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(F.col("text") == "").alias("n_empty_lines"),
        F.sum(F.length("text")).cast("bigint").alias("n_chars"))
    terms = (T.term_doc_counts(T.tokenize_whitespace(corpus))
             .groupBy("doc").agg(F.sum("tf").alias("n_tokens"),
                                 F.count(F.lit(1)).alias("n_terms")))
    joined = lines.join(terms, "doc", "left")
    return joined.select(
        "doc", "n_lines", "n_empty_lines",
        F.coalesce("n_tokens", F.lit(0)).cast("bigint").alias("n_tokens"),
        F.coalesce("n_terms", F.lit(0)).cast("bigint").alias("n_terms"),
        "n_chars")


# --- inverted index and sorting ----------------------------------------------

def inverted_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The index as typed rows, without writing it."""
    return T.inverted_index(index_counts(spark, tables_dir))


def write_inverted_index(spark: SparkSession, tables_dir: str) -> str:
    """Build the index and write its lines to a new folder; returns the folder."""
    out = new_folder(spark, "inverted_index")
    write_index(inverted_index(spark, tables_dir), out)
    return out


def inverted_index_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write ``term<TAB>avg,doc:tf;...`` lines and return them parsed back."""
    return read_index(spark, write_inverted_index(spark, tables_dir))


def inverted_index_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored index lines, written to a new folder and read back."""
    return read_lines(spark, write_inverted_index(spark, tables_dir))


def read_stored_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Round trip: write the index lines, then parse them back into rows."""
    return parse_index_lines(inverted_index_lines(spark, tables_dir))


def sort_by_frequency(index: DataFrame, write_ordered=None) -> DataFrame:
    """``term, avg_freq, pos``: ascending average, ties by term, positions from 1.

    ``write_ordered`` receives the rows in that order, e.g. to write them.
    """
    return positions_in_order(index.select("term", "avg_freq"),
                              [F.col("avg_freq").asc(), F.col("term").asc()],
                              write_ordered=write_ordered)


def frequency_sort_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read the stored index and write ``term<TAB>avg`` lines in one global order.

    The sort is range-partitioned; part files taken in name order hold the
    terms in ascending order of their average.
    """
    stored = read_index(spark, write_inverted_index(spark, tables_dir))
    out = new_folder(spark, "frequency_sort")
    return sort_by_frequency(stored, lambda rows: write_sorted_frequencies(rows, out))


def write_sorted_frequencies(ordered: DataFrame, path: str) -> None:
    """``term<TAB>avg`` lines of rows already in order."""
    write_lines(ordered, F.concat(F.col("term"), F.lit("\t"), shortest_double(F.col("avg_freq"))), path)


def frequency_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per distinct average: dense rank (largest first), term count, first term."""
    stats = T.term_stats(index_counts(spark, tables_dir))
    per_avg = stats.groupBy("avg_freq").agg(
        F.count(F.lit(1)).alias("n_terms"), F.min("term").alias("first_term"))
    # The averages are distinct here, so their position from the largest is
    # their dense rank; positions come from a range-partitioned sort.
    ranked = positions_in_order(per_avg, [F.col("avg_freq").desc()], pos="dense_rank")
    return ranked.select("avg_freq", "dense_rank", "n_terms", "first_term")


# --- IDF and TF-IDF -----------------------------------------------------------

def corpus_size(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row: listed entries (N), visible entries, documents with lines, empty documents."""
    files = read_table(spark, tables_dir, "corpus_files").select("path").distinct() \
        .withColumn("listed", F.lit(True))
    with_lines = read_table(spark, tables_dir, "corpus_lines").select("path").distinct() \
        .withColumn("has_lines", F.lit(True))
    both = files.join(with_lines, "path", "full")
    doc = base_name("path")
    visible = ~is_hidden(doc)
    return both.agg(
        F.count_if(F.col("listed")).alias("n_entries"),
        F.count_if(F.col("listed") & visible).alias("n_visible"),
        F.count_distinct(F.when(F.col("has_lines") & visible, doc)).alias("n_with_lines"),
        F.count_if(F.col("listed") & visible & F.col("has_lines").isNull()).alias("n_empty"),
    )


def tfidf_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``doc, term, tf, idf, tfidf``. Counts are stored once, as both sides of the join need them."""
    counts = materialize(T.term_doc_counts(T.tokenize_whitespace(_read_corpus(spark, tables_dir))), "term_counts")
    return T.tfidf(counts, listing_size(spark, tables_dir))


def idf(spark: SparkSession, tables_dir: str) -> DataFrame:
    counts = T.term_doc_counts(T.tokenize_whitespace(_read_corpus(spark, tables_dir)))
    return T.idf(counts, listing_size(spark, tables_dir))


def tfidf_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every (doc, term) and write ``doc<TAB>term<TAB>tfidf`` lines."""
    scores = tfidf_scores(spark, tables_dir)
    write_tfidf(scores, new_folder(spark, "tfidf"))
    return scores


def tfidf_from_stored_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """TF-IDF over index terms, scored straight from the stored index lines.

    A corpus indexed once can be scored without tokenising it again: a
    posting gives tf, the posting count is df, and N is the folder
    listing. Terms are the index's (whitespace and commas, the empty term
    included). No shuffle: each index line expands into its own rows.
    """
    n = listing_size(spark, tables_dir)
    stored = read_index(spark, write_inverted_index(spark, tables_dir))
    flat = posting_rows(stored, F.size("postings").alias("df"))
    idf = T.idf_value(F.col("df"), n)
    return flat.select("doc", "term", "tf", idf.alias("idf"), (F.col("tf") * idf).alias("tfidf"))


def tfidf_legacy_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """TF-IDF in the old text form ``doc, term, tf-idf<TAB>``, written and read back."""
    scores = tfidf_scores(spark, tables_dir)
    out = new_folder(spark, "tfidf_legacy")
    write_lines(scores, tfidf_line(F.col("doc"), F.col("term"), F.col("tf"), F.col("idf"),
                                   F.col("tfidf"), legacy=True), out)
    return read_lines(spark, out)


def top_tfidf_terms_per_doc(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    top = T.top_terms_per_doc(tfidf_scores(spark, tables_dir), k)
    return top.select("doc", "term", "tf", "tfidf", F.col("rank").cast("int"))


def common_terms_by_df(spark: SparkSession, tables_dir: str, share: float = 0.5) -> DataFrame:
    n = listing_size(spark, tables_dir)
    counts = T.term_doc_counts(T.tokenize_whitespace(_read_corpus(spark, tables_dir)))
    dfs = T.document_frequency(counts).where(F.col("df") >= F.lit(float(share) * n))
    return dfs.select("term", "df", (F.col("df") / F.lit(float(n))).alias("df_share"),
                      T.idf_value(F.col("df"), n).alias("idf"))


def word_associations(spark: SparkSession, tables_dir: str, min_lines: int = 10) -> DataFrame:
    """Word pairs that share a corpus line significantly more often than independent words would."""
    return associated_words(_read_corpus(spark, tables_dir), "text", min_lines)


# --- the shared documents table ---------------------------------------------

def tfidf_documents_by_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """TF-IDF with each ``source`` value (NULL included) as one document."""
    docs = spread(read_table(spark, tables_dir, "documents").select("source", "text"))
    n = docs.select("source").distinct().count()
    counts = T.term_doc_counts(T.tokenize_whitespace(docs, doc="source"), doc="source")
    return T.tfidf(counts, n, doc="source")


def inverted_index_shared_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Inverted index with each documents row as a document named by ``doc_id``."""
    docs = spread(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    tokens = T.tokenize_whitespace_comma(docs, doc="doc_id")
    return T.inverted_index(T.term_doc_counts(tokens, doc="doc_id"), doc="doc_id")


# --- folder listing reports ----------------------------------------------------

def _lines_per_path(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "corpus_lines").groupBy("path").agg(
        F.count(F.lit(1)).alias("n_lines"))


def late_files_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files that landed more than a day after they were written."""
    files = read_table(spark, tables_dir, "corpus_files")
    delay_us = F.unix_micros("landed_at") - F.unix_micros("modified_at")
    late = files.where(F.col("landed_at").isNotNull() & (delay_us > F.lit(86_400 * 1_000_000)))
    late = late.select("path", base_name("path").alias("doc"), "modified_at", "landed_at",
                       F.floor(delay_us / F.lit(1_000_000)).cast("bigint").alias("delay_seconds"))
    counts = _lines_per_path(spark, tables_dir)
    out = late.join(counts, "path", "left")
    return out.select("path", "doc", "modified_at", "landed_at", "delay_seconds",
                      F.coalesce("n_lines", F.lit(0)).cast("bigint").alias("n_lines"))


def hidden_and_empty_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listed files without lines, hidden files with lines, and unlisted files with lines."""
    files = read_table(spark, tables_dir, "corpus_files").select("path").distinct() \
        .withColumn("listed", F.lit(True))
    both = files.join(_lines_per_path(spark, tables_dir), "path", "full")
    doc = base_name("path")
    listed = F.coalesce(F.col("listed"), F.lit(False))
    n_lines = F.coalesce(F.col("n_lines"), F.lit(0)).cast("bigint")
    hidden = is_hidden(doc)
    kind = (F.when(hidden, "hidden").when(~listed, "unlisted")
            .when(n_lines == 0, "empty"))
    out = both.select("path", doc.alias("doc"), listed.alias("listed"), hidden.alias("hidden"),
                      n_lines.alias("n_lines"), kind.alias("kind"))
    return out.where(F.col("kind").isNotNull() & ((F.col("n_lines") > 0) | F.col("listed")))


def utc_day(ts) -> F.Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def vocabulary_growth_by_landing_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landing day: files landed, index terms first seen, distinct terms so far."""
    files = read_table(spark, tables_dir, "corpus_files").select(
        "path", utc_day(F.col("landed_at")).alias("day"))
    lines = read_table(spark, tables_dir, "corpus_lines")
    lines = lines.where(~is_hidden(base_name("path")))
    # The listing is broadcast when its size allows, so a hot file's lines
    # are not gathered into one join task.
    lines = join_small(lines, files, "path", "left", LISTING_BROADCAST_ROWS).select(
        "day", F.col("line").alias("text"))
    tokens = T.tokenize_whitespace_comma(lines, doc="day")
    # NULL days sort first: order by (day is not null, day).
    first = tokens.groupBy("term").agg(
        F.min(F.struct(F.col("day").isNotNull().alias("known"), F.col("day"))).alias("first"))
    new_terms = first.groupBy(F.col("first.day").alias("day")).agg(
        F.count(F.lit(1)).alias("n_new_terms"))
    n_files = files.groupBy("day").agg(F.count(F.lit(1)).alias("n_files"))
    line_days = lines.select("day").distinct()
    days = n_files.select("day").union(line_days).distinct()
    out = (days.join(n_files, days["day"].eqNullSafe(n_files["day"]), "left")
           .select(days["day"], "n_files"))
    out = (out.join(new_terms, out["day"].eqNullSafe(new_terms["day"]), "left")
           .select(out["day"], F.coalesce("n_files", F.lit(0)).cast("bigint").alias("n_files"),
                   F.coalesce("n_new_terms", F.lit(0)).cast("bigint").alias("n_new_terms")))
    # One row per day: a small table, accumulated in one task.
    w = Window.orderBy(F.col("day").asc_nulls_first()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    return out.withColumn("n_terms_so_far", F.sum("n_new_terms").over(w).cast("bigint"))
