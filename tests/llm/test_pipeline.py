"""Stages of the run from raw documents to training sequences."""

from __future__ import annotations

import corpus_pipeline


def test_dropping_copies_leaves_texts_in_place(spark):
    # Made-up texts: 1 and 3 are copies, the others differ.
    texts = {1: "a", 2: "b", 3: "a", 4: "c"}
    rows = [(k, " ".join(f"{word}{i}" for i in range(30))) for k, word in texts.items()]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)  # as for tables too large for Spark to broadcast by itself
    try:
        kept = corpus_pipeline.drop_near_duplicates(spark, docs, "")
        assert sorted(kept.collect()) == [rows[0], rows[1], rows[3]]
        assert "Exchange hashpartitioning" not in kept._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
