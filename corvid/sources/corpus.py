"""Corpus readers: one row per line, tagged with its document name.

A document is a file, named by its base name. Files whose name starts with
'_' or '.' (job markers, checksum files) are not documents. Lines come
either from a line table ``(path, line)`` or straight from a folder of text
files; both give ``doc string, text string``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corvid.functions.text import base_name, is_hidden
from corvid.operators.sizing import spread
from corvid.sources.tables import read_table


def corpus_from_lines(lines: DataFrame, path: str = "path", line: str = "line",
                      keep_path: bool = False) -> DataFrame:
    """``doc, text`` (and ``path`` if asked) from a ``(path, line)`` table.

    Lines of hidden files are dropped; empty and repeated lines stay.
    """
    doc = base_name(path)
    cols = ([F.col(path).alias("path")] if keep_path else []) + [
        doc.alias("doc"), F.col(line).alias("text")]
    return lines.where(~is_hidden(doc)).select(*cols)


def read_corpus(spark: SparkSession, tables_dir: str, keep_path: bool = False) -> DataFrame:
    """The corpus of the ``corpus_lines`` table in ``tables_dir``, spread over all cores."""
    lines = read_table(spark, tables_dir, "corpus_lines")
    return spread(corpus_from_lines(lines, keep_path=keep_path))


def read_corpus_folder(spark: SparkSession, path: str) -> DataFrame:
    """``doc, text`` from a file or folder of text files, one row per line.

    Spark's file listing already skips names starting with '_' or '.'.
    The file name in ``_metadata`` is URL-encoded; a literal '+' is protected
    before decoding so it does not turn into a space.
    """
    raw = spark.read.text(path).select("value", "_metadata.file_name")
    name = F.url_decode(F.replace(F.col("file_name"), F.lit("+"), F.lit("%2B")))
    return raw.select(name.alias("doc"), F.col("value").alias("text"))


def folder_entry_count(spark: SparkSession, path: str) -> int:
    """Number of files in a folder, empty and hidden ones included."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if files.getUri().getScheme() == "file":
        files = files.getRawFileSystem()  # the other view of local folders hides checksum files
    return files.getContentSummary(folder).getFileCount()
