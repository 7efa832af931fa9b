"""Nothing is lost or passed over: user tables, half-written versions, bad lines, long vectors, odd names."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from corvid.operators.clustering import parse_vectors
from corvid.operators.relational import positions_in_order, top_per_group
from corvid.sources.delimited import order_records
from tests.conftest import lines


def test_bad_order_key_below_the_maximum_fails(spark):
    good, bad = ("1|1|O|1.00|1995-01-01|1-URGENT|c|5|x|", "1x|1|O|1.00|1995-01-01|1-URGENT|c|0|x|")
    assert top_per_group(order_records(lines(spark, [("f", good)])), ["o_orderpriority"], "o_shippriority").count() == 1
    with pytest.raises(Exception, match="1x"):
        top_per_group(order_records(lines(spark, [("f", good), ("f", bad)])), ["o_orderpriority"], "o_shippriority").collect()


def test_long_vectors_are_parsed_and_bad_ones_named(spark):
    values = ",".join(str(k / 8) for k in range(4096))
    assert len(parse_vectors(lines(spark, [("f", f"1\t{values}")]), 4096).first().vec) == 4096
    for bad in ("1\t1,2x", "3\r\t1,2", "1\t1,2\r"):
        with pytest.raises(Exception, match="bad vector line"):
            parse_vectors(lines(spark, [("f", bad)]), 2).collect()


@pytest.mark.parametrize("limit", [1_000_000, 3])
def test_positions_with_many_groups(spark, limit):
    rows = spark.range(400).select((F.col("id") % 40).cast("string").alias("g"), "id")
    got = positions_in_order(rows, [F.col("id").asc()], groups=["g"], max_stat_rows=limit).collect()
    assert len(got) == 400 and all(r.pos == r.id // 40 + 1 for r in got)
