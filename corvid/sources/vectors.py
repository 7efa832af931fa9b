"""Read K-means point and centre files (``id<TAB>x1,...,xd`` per line)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corvid.operators.clustering import parse_vectors


def read_vectors(spark: SparkSession, path: str, d: int | None = None) -> DataFrame:
    """``id bigint, vec array<double>`` from a file or folder of vector lines.

    A line without a tab, with a bad id or number, or (when ``d`` is given)
    with another number of values raises an error naming the line.
    """
    lines = spark.read.text(path).select(F.col("value").alias("line"))
    return parse_vectors(lines, d)
