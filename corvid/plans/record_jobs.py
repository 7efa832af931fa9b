"""Record jobs over pipe-delimited customer and order lines.

The balance job sums account balances per nation key, writes
``c_nationkey<TAB>sum`` lines and exposes them as a SQL table. The
top-orders job keeps, per order priority, every order tied at the highest
ship priority. Around them sit record parsers, quarantine folders for lines
the jobs drop or refuse, and reports on repeated keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corvid.operators.relational import (
    group_max,
    group_sum,
    positions_in_order,
    top_per_group,
)
from corvid.operators.sizing import join_small, materialize
from corvid.session import new_folder
from corvid.sinks.catalog import register_table
from corvid.sinks.text import (
    read_key_value,
    read_lines,
    write_key_value,
    write_lines,
    write_top_orders,
)
from corvid.sources import delimited as D
from corvid.sources.tables import read_table

# Dimension tables (nations, regions) are broadcast only below this size.
SMALL_TABLE_ROWS = 100_000


def _customer_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "customer_lines")


def _order_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "order_lines")


# --- customers ----------------------------------------------------------------

def customer_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return D.customer_records(_customer_lines(spark, tables_dir)).drop("line")


def customer_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines the balance job drops, with their field count; also written to a quarantine folder."""
    rejects = materialize(D.customer_rejects(_customer_lines(spark, tables_dir)))
    write_lines(rejects, "line", new_folder(spark, "customer_rejects"))
    return rejects


def nation_balances(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``c_nationkey, c_acctbal_sum``: exact decimal sums of counted lines, as doubles."""
    return group_sum(D.customer_balances(_customer_lines(spark, tables_dir)),
                     ["c_nationkey"], "c_acctbal", out="c_acctbal_sum")


BALANCE_COLUMNS = [("c_nationkey", "STRING"), ("c_acctbal_sum", "STRING")]


def write_nation_balances(spark: SparkSession, tables_dir: str,
                          table: str = "nation_balance") -> str:
    """Write ``c_nationkey<TAB>sum`` lines and register them as a SQL table."""
    out = new_folder(spark, "nation_balance")
    write_key_value(nation_balances(spark, tables_dir), "c_nationkey", "c_acctbal_sum", out)
    register_table(spark, table, out, BALANCE_COLUMNS, sep="\t")
    return out


def nation_balance_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = write_nation_balances(spark, tables_dir)
    return read_key_value(spark, out, "c_nationkey", "c_acctbal_sum", "int", "double")


def nation_balance_table_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Query the registered balance table through SQL, as the two string columns it declares."""
    write_nation_balances(spark, tables_dir, table="nation_balance")
    return spark.sql("SELECT c_nationkey, c_acctbal_sum FROM nation_balance")


def nation_balance_shared(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Balance sums over the typed customer table, summed as two-place decimals."""
    customer = read_table(spark, tables_dir, "customer")
    return group_sum(customer, ["c_nationkey"], "c_acctbal", out="c_acctbal_sum", scale=2)


def nation_balance_with_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Balance sums labelled with nation and region names (NULL when unknown)."""
    sums = nation_balances(spark, tables_dir)
    nation = read_table(spark, tables_dir, "nation").select(
        F.col("n_nationkey").alias("c_nationkey"), "n_name", "n_regionkey")
    region = read_table(spark, tables_dir, "region").select(
        F.col("r_regionkey").alias("n_regionkey"), "r_name")
    named = join_small(sums, nation, "c_nationkey", "left", SMALL_TABLE_ROWS)
    named = join_small(named, region, "n_regionkey", "left", SMALL_TABLE_ROWS)
    return named.select("c_nationkey", "n_name", "r_name", "c_acctbal_sum")


def balance_by_nation_and_segment(spark: SparkSession, tables_dir: str) -> DataFrame:
    recs = D.customer_records(_customer_lines(spark, tables_dir), money=True)
    return recs.groupBy("c_nationkey", "c_mktsegment").agg(
        F.sum("c_acctbal").cast("double").alias("c_acctbal_sum"),
        F.count(F.lit(1)).alias("n_lines"))


def customer_repeated_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    recs = D.customer_records(_customer_lines(spark, tables_dir), money=True)
    per_key = recs.groupBy("c_custkey").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_distinct("line").alias("n_distinct"),
        (F.max("c_acctbal") - F.min("c_acctbal")).cast("double").alias("balance_spread"))
    return per_key.where(F.col("n_lines") >= 2)


# --- orders -----------------------------------------------------------------

def order_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return D.order_records(_order_lines(spark, tables_dir))


def order_records_lenient(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every order line, NULL for unreadable fields; problem lines also go to a quarantine folder."""
    recs = materialize(D.order_records_lenient(_order_lines(spark, tables_dir)))
    write_lines(recs.where(F.col("problem").isNotNull()), "line",
                new_folder(spark, "order_rejects"))
    return recs.select("o_orderkey", "o_orderpriority", "o_shippriority", "problem")


def order_priority_max(spark: SparkSession, tables_dir: str) -> DataFrame:
    return group_max(order_records(spark, tables_dir), ["o_orderpriority"], "o_shippriority",
                     out="max_shippriority")


def top_orders(spark: SparkSession, tables_dir: str, keep_key_text: bool = False) -> DataFrame:
    extra = {"o_orderkey_text": (0, "string")} if keep_key_text else None
    recs = D.order_records(_order_lines(spark, tables_dir), extra=extra)
    return top_per_group(recs, ["o_orderpriority"], "o_shippriority")


def top_orders_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write ``o_orderkey<TAB>o_orderpriority<TAB>o_shippriority`` lines and read them back."""
    out = new_folder(spark, "top_orders")
    write_top_orders(top_orders(spark, tables_dir), out)
    lines = read_lines(spark, out)
    pattern = "^([^\\t]*)\\t(.*)\\t([^\\t]*)$"
    return lines.select(
        F.regexp_extract("line", pattern, 1).cast("bigint").alias("o_orderkey"),
        F.regexp_extract("line", pattern, 2).alias("o_orderpriority"),
        F.regexp_extract("line", pattern, 3).cast("int").alias("o_shippriority"))


def top_orders_legacy_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Old text form: key text, priority and negated ship priority run together."""
    top = top_orders(spark, tables_dir, keep_key_text=True)
    out = new_folder(spark, "top_orders_legacy")
    write_top_orders(top, out, legacy=True)
    return read_lines(spark, out)


def orders_ranked_within_priority(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secondary sort: per priority, ship priority descending, then key, then line text."""
    recs = D.order_records(_order_lines(spark, tables_dir), keep_line=True)
    ranked = positions_in_order(
        recs, [F.col("o_shippriority").desc(), F.col("o_orderkey").asc(), F.col("line").asc()],
        groups=["o_orderpriority"])
    return ranked.select("o_orderkey", "o_orderpriority", "o_shippriority", "pos")


def top_orders_shared(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top orders on the typed orders table, ship priority taken as ``o_custkey % 100``."""
    orders = read_table(spark, tables_dir, "orders").where(F.col("o_custkey").isNotNull())
    orders = orders.select("o_orderkey", "o_orderpriority",
                           (F.col("o_custkey") % 100).alias("o_shippriority"))
    return top_per_group(orders, ["o_orderpriority"], "o_shippriority")


def order_repeated_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    recs = D.order_records(_order_lines(spark, tables_dir), keep_line=True)
    per_key = recs.groupBy("o_orderkey").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_distinct("line").alias("n_distinct"),
        F.count_distinct("o_orderpriority").alias("n_priorities"),
        F.max("o_shippriority").alias("max_shippriority"),
        F.min("o_shippriority").alias("min_shippriority"))
    return per_key.where(F.col("n_lines") >= 2)


def top_orders_per_customer_nation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per (customer nation, priority), the orders tied at the highest ship priority.

    Orders join customers on the customer key with a shuffled join, which
    adaptive execution splits when a few customers hold many orders.
    """
    orders = D.order_records(_order_lines(spark, tables_dir),
                             extra={"o_custkey": (1, "bigint")})
    nations = (D.customer_records(_customer_lines(spark, tables_dir))
               .groupBy("c_custkey").agg(F.min("c_nationkey").alias("c_nationkey")))
    joined = orders.join(nations, orders["o_custkey"] == nations["c_custkey"], "inner")
    joined = joined.select("c_nationkey", "o_orderpriority", "o_orderkey", "o_custkey",
                           "o_shippriority")
    return top_per_group(joined, ["c_nationkey", "o_orderpriority"], "o_shippriority")
