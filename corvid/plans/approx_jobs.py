"""Approximate reports: vocabulary sizes, document frequencies, frequent words,
balance quantiles and distinct keys, each within a stated error.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corvid.operators import text as T
from corvid.operators.approx import approx_distinct, approx_distinct_by, approx_top_items
from corvid.plans.corpus_jobs import listing_size
from corvid.sources import delimited as D
from corvid.sources.corpus import read_corpus
from corvid.sources.tables import read_table

# Rank accuracy of the quantile sketches: 1/10000 of the group size.
QUANTILE_ACCURACY = 10_000


def approx_vocabulary_size(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct whitespace terms per document, plus one corpus row with doc NULL."""
    tokens = T.tokenize_whitespace(read_corpus(spark, tables_dir))
    per_doc = approx_distinct_by(tokens, ["doc"], "term", out="n_terms_est")
    total = approx_distinct(tokens, "term")
    corpus_row = spark.range(1).select(F.lit(None).cast("string").alias("doc"),
                                       F.lit(total).cast("bigint").alias("n_terms_est"))
    return per_doc.unionByName(corpus_row)


def approx_document_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated document frequency and IDF of every whitespace term (the term set is exact)."""
    n = listing_size(spark, tables_dir)
    tokens = T.tokenize_whitespace(read_corpus(spark, tables_dir))
    dfs = approx_distinct_by(tokens, ["term"], "doc", out="df_est")
    return dfs.select("term", "df_est", T.idf_value(F.col("df_est"), n).alias("idf_est"))


def approx_top_words(spark: SparkSession, tables_dir: str, k: int = 100) -> DataFrame:
    """The k most frequent whitespace words, counting only a sketch's candidates exactly."""
    words = T.tokenize_whitespace(read_corpus(spark, tables_dir)).select(
        F.col("term").alias("word"))
    return approx_top_items(words, "word", k)


def approx_balance_quantiles_by_nation(spark: SparkSession, tables_dir: str) -> DataFrame:
    bal = D.customer_balances(read_table(spark, tables_dir, "customer_lines")).select(
        "c_nationkey", F.col("c_acctbal").cast("double").alias("bal"))
    q = F.percentile_approx("bal", [0.25, 0.5, 0.75], QUANTILE_ACCURACY)
    agg = bal.groupBy("c_nationkey").agg(
        F.count(F.lit(1)).alias("n_lines"), F.min("bal").alias("min_bal"), q.alias("q"),
        F.max("bal").alias("max_bal"))
    return agg.select("c_nationkey", "n_lines", "min_bal", F.col("q")[0].alias("q1"),
                      F.col("q")[1].alias("median"), F.col("q")[2].alias("q3"), "max_bal")


def approx_distinct_customers_by_nation(spark: SparkSession, tables_dir: str) -> DataFrame:
    recs = D.customer_records(read_table(spark, tables_dir, "customer_lines")).select(
        "c_nationkey", "c_custkey")
    out = approx_distinct_by(recs, ["c_nationkey"], "c_custkey", out="n_customers_est",
                             lg_config_k=14, extra_aggs=[F.count(F.lit(1)).alias("n_lines")])
    return out.select("c_nationkey", "n_lines", "n_customers_est")


def approx_order_priority_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    recs = D.order_records(read_table(spark, tables_dir, "order_lines"))
    out = approx_distinct_by(recs, ["o_orderpriority", "o_shippriority"], "o_orderkey",
                             out="n_orders_est", lg_config_k=14,
                             extra_aggs=[F.count(F.lit(1)).alias("n_lines")])
    return out.select("o_orderpriority", "o_shippriority", "n_lines", "n_orders_est")
