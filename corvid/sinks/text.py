"""Text sinks: one formatted line per row, written to a new folder.

Every writer uses Spark's default save mode, so writing into a folder that
already exists fails instead of overwriting it. Lines are built with
built-in string expressions; ``write.text`` is used instead of CSV so that
quotes, commas and empty values are written exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from corvid.functions.format import shortest_double, two_decimals_of_double


def write_lines(df: DataFrame, line: Column | str, path: str) -> None:
    col = F.col(line) if isinstance(line, str) else line
    df.select(col.alias("value")).write.text(path)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """``line``: the lines of a text folder."""
    return spark.read.text(path).select(F.col("value").alias("line"))


def key_value_line(key: Column, value: Column, sep: str = "\t") -> Column:
    return F.concat(key.cast("string"), F.lit(sep), value.cast("string"))


def write_key_value(df: DataFrame, key: str, value: str, path: str, sep: str = "\t") -> None:
    """``key<sep>value`` lines; doubles print in their shortest round-trip form."""
    write_lines(df, key_value_line(F.col(key), F.col(value), sep), path)


def read_key_value(spark: SparkSession, path: str, key: str, value: str,
                   key_type: str = "string", value_type: str = "string",
                   sep: str = "\t") -> DataFrame:
    """Parse ``key<sep>value`` lines; the key is the text before the first separator."""
    lines = spark.read.text(path)
    pos = F.instr(F.col("value"), sep)
    k = F.substring(F.col("value"), F.lit(1), pos - 1)
    v = F.substr(F.col("value"), pos + len(sep))
    return lines.select(k.cast(key_type).alias(key), v.cast(value_type).alias(value))


def index_line(term: Column, avg_freq: Column, postings: Column, doc_field: str = "doc") -> Column:
    """``term<TAB>avg,doc:tf;doc:tf;`` with the average to exactly two decimals."""
    pairs = F.transform(postings, lambda p: F.concat(
        p[doc_field].cast("string"), F.lit(":"), p["tf"].cast("string"), F.lit(";")))
    return F.concat(term, F.lit("\t"), two_decimals_of_double(avg_freq), F.lit(","),
                    F.array_join(pairs, ""))


def write_index(index: DataFrame, path: str, doc_field: str = "doc") -> None:
    write_lines(index, index_line(F.col("term"), F.col("avg_freq"), F.col("postings"), doc_field),
                path)


def tfidf_line(doc: Column, term: Column, tf: Column, idf: Column, tfidf: Column,
               legacy: bool = False) -> Column:
    """Default ``doc<TAB>term<TAB>tfidf``.

    The legacy form is ``doc, term, tf-idf<TAB>``: TF and IDF joined by a
    hyphen (so a negative IDF prints as ``--``), never multiplied, with a
    trailing tab.
    """
    if legacy:
        return F.concat(doc, F.lit(", "), term, F.lit(", "), tf.cast("string"), F.lit("-"),
                        shortest_double(idf), F.lit("\t"))
    return F.concat_ws("\t", doc, term, shortest_double(tfidf))


def write_tfidf(scores: DataFrame, path: str, legacy: bool = False) -> None:
    write_lines(scores, tfidf_line(F.col("doc"), F.col("term"), F.col("tf"), F.col("idf"),
                                   F.col("tfidf"), legacy), path)


def top_orders_line(key: Column, priority: Column, ship: Column, legacy: bool = False) -> Column:
    """Default ``key<TAB>priority<TAB>ship``.

    The legacy form runs the key, the priority and the negated ship
    priority together with no separator: ``21-URGENT-7``.
    """
    if legacy:
        return F.concat(key.cast("string"), priority, (-ship).cast("string"))
    return F.concat(key.cast("string"), F.lit("\t"), priority, F.lit("\t"), ship.cast("string"))


def write_top_orders(top: DataFrame, path: str, legacy: bool = False) -> None:
    """Write top orders; the legacy form also omits the empty-priority group."""
    if legacy:
        top = top.where(F.col("o_orderpriority") != "")
    key = F.col("o_orderkey_text") if "o_orderkey_text" in top.columns else F.col("o_orderkey")
    write_lines(top, top_orders_line(key, F.col("o_orderpriority"), F.col("o_shippriority"),
                                     legacy), path)
