"""Customer and order record jobs on small hand-made lines, including odd lines."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from corvid.operators.relational import group_sum, top_per_group
from corvid.plans import record_jobs as R
from corvid.sinks.text import top_orders_line
from corvid.sources import delimited as D
from tests.conftest import lines, write_tables

# Made-up customer lines: trailing pipes vary, one has an empty comment
# (seven fields), one an extra field (nine), one a quote in the name.
G2 = ["1|A|x|7|p|10.50|S|c|", "2|B|x|7|p|-0.25|S|c", "3|C|x|9|p|4.00|S|c|||",
      "4|D|x|9|p|100.00|S||", "5|E|x|9|p|100.00|S|c|extra|", '6|"F|x|12|p|1.00|S|c|',
      "7|G|x|12|p|-0.00|S|c|", "", "|||"]

# Made-up order lines; the empty priority is a group of its own.
G3 = ["1|1|O|1.0|1996-01-02|1-URGENT|k|3|c|", "2|1|O|1.0|1996-01-02|1-URGENT|k|7|c|",
      "3|1|O|1.0|1996-01-02|1-URGENT|k|7|c|", "4|1|O|1.0|1996-01-02|5-LOW|k|0|c|",
      "5|1|O|1.0|1996-01-02|2-HIGH|k|-2|c|", "6|1|O|1.0|1996-01-02|2-HIGH|k|-5|c|",
      "7|1|O|1.0|1996-01-02||k|9|c|", "3|1|O|1.0|1996-01-02|1-URGENT|k|7|c|"]


def cust(spark, rows=G2):
    return lines(spark, [("/t/customer.tbl", r) for r in rows])


def orders(spark, rows=G3):
    return lines(spark, [("/t/orders.tbl", r) for r in rows])


def test_balance_sums_golden(spark):
    sums = group_sum(D.customer_balances(cust(spark)), ["c_nationkey"], "c_acctbal")
    assert {r[0]: r[1] for r in sums.collect()} == {7: 10.25, 9: 4.0, 12: 1.0}


def test_rejects_and_records_cover_every_line(spark):
    rejects = {r["line"]: r["n_fields"] for r in D.customer_rejects(cust(spark)).collect()}
    assert rejects == {"4|D|x|9|p|100.00|S||": 7, "5|E|x|9|p|100.00|S|c|extra|": 9, "": 0, "|||": 0}
    assert D.customer_records(cust(spark)).count() + len(rejects) == len(G2)


def test_bad_balance_fails(spark):
    with pytest.raises(Exception, match="c_acctbal"):
        group_sum(D.customer_balances(cust(spark, ["1|A|x|7|p|x|S|c|"])), ["c_nationkey"],
                  "c_acctbal").collect()


def test_top_orders_golden_and_legacy(spark):
    recs = D.order_records(orders(spark), extra={"key_text": (0, "string")})
    top = top_per_group(recs, ["o_orderpriority"], "o_shippriority")
    got = sorted((r["o_orderkey"], r["o_orderpriority"], r["o_shippriority"]) for r in top.collect())
    assert got == [(2, "1-URGENT", 7), (3, "1-URGENT", 7), (3, "1-URGENT", 7), (4, "5-LOW", 0),
                   (5, "2-HIGH", -2), (7, "", 9)]
    legacy = sorted(r[0] for r in top.where(F.col("o_orderpriority") != "").select(
        top_orders_line(F.col("key_text"), F.col("o_orderpriority"), F.col("o_shippriority"),
                        legacy=True)).collect())
    assert legacy == ["21-URGENT-7", "31-URGENT-7", "31-URGENT-7", "45-LOW0", "52-HIGH2"]


def test_short_order_line_fails(spark):
    with pytest.raises(Exception, match="fewer than 8"):
        D.order_records(orders(spark, ["1|1|O|1.0|1996-01-02|1-URGENT|k"])).collect()


def test_lenient_orders_name_the_problem(spark):
    # The scanner drops only the one empty field after a final '|', so the
    # second line has eight fields and an empty ship priority.
    rows = ["1|1|O|1.0|d|1-URGENT|k|3|c|", "1|1|O|1.0|d|1-URGENT|k||", "x|1|O|1.0|d|P|k|3|",
            "2|1|O|1.0|d|P|k|y|", "", "3|1|O|1.0|d|P|k|4"]
    got = [(r["o_orderkey"], r["o_orderpriority"], r["o_shippriority"], r["problem"])
           for r in D.order_records_lenient(orders(spark, rows)).collect()]
    assert got == [(1, "1-URGENT", 3, None), (1, "1-URGENT", None, "bad_ship"),
                   (None, "P", 3, "bad_key"), (2, "P", None, "bad_ship"),
                   (None, None, None, "short"), (3, "P", 4, None)]
    short = D.order_records_lenient(orders(spark, ["1|1|O|1.0|d|P|k|"])).collect()[0]
    assert short["problem"] == "short"


def test_ranked_within_priority(spark, tmp_path):
    folder = write_tables(spark, tmp_path, order_lines=orders(spark))
    got = sorted((r["o_orderpriority"], r["pos"], r["o_orderkey"]) for r in
                 R.orders_ranked_within_priority(spark, folder).collect())
    assert got == [("", 1, 7), ("1-URGENT", 1, 2), ("1-URGENT", 2, 3), ("1-URGENT", 3, 3),
                   ("1-URGENT", 4, 1), ("2-HIGH", 1, 5), ("2-HIGH", 2, 6), ("5-LOW", 1, 4)]


def test_balance_job_writes_table(spark, tmp_path):
    folder = write_tables(spark, tmp_path, customer_lines=cust(spark))
    job = {r[0]: r[1] for r in R.nation_balance_job(spark, folder).collect()}
    assert job == {7: 10.25, 9: 4.0, 12: 1.0}
    table = {r[0]: r[1] for r in R.nation_balance_table_query(spark, folder).collect()}
    assert table == {"7": "10.25", "9": "4.0", "12": "1.0"}


def test_top_orders_per_nation_joins_customers(spark, tmp_path):
    folder = write_tables(spark, tmp_path, order_lines=orders(spark, G3 + [
        "8|99|O|1.0|d|1-URGENT|k|50|c|"]), customer_lines=cust(spark, ["1|A|x|7|p|1.00|S|c|",
                                                                          "1|A|x|3|p|1.00|S|c|"]))
    got = sorted((r["c_nationkey"], r["o_orderpriority"], r["o_orderkey"]) for r in
                 R.top_orders_per_customer_nation(spark, folder).collect())
    assert (3, "1-URGENT", 2) in got and all(k != 8 for _, _, k in got)
