"""corvid: batch and streaming text, record and vector analytics on Spark.

Word counts, inverted indexes, frequency sorting, TF-IDF, grouped sums and
maxima over delimited records, top rows per group with ties, and K-means
from supplied initial centres, with readers, writers, SQL table
registration, incremental merges and streaming versions of the jobs.
"""
