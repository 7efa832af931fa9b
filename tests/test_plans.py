"""Physical plan shape: pushed-down scans, no Python in the text and record jobs,
top rows found by a broadcast of group maxima rather than a window over all rows."""

from __future__ import annotations

from corvid.plans import corpus_jobs as C
from corvid.plans import record_jobs as R


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_text_jobs_stay_in_the_jvm(spark, tables_dir):
    for df in [C.tfidf_scores(spark, tables_dir), C.inverted_index(spark, tables_dir),
               C.document_lengths(spark, tables_dir)]:
        p = plan(df)
        assert "PythonUDF" not in p and "EvalPython" not in p and "ArrowEvalPython" not in p


def test_scan_reads_only_needed_columns(spark, tables_dir):
    p = plan(R.nation_balances(spark, tables_dir))
    assert "ReadSchema: struct<line:string>" in p


def test_top_orders_use_broadcast_maxima(spark, tables_dir):
    p = plan(R.top_orders(spark, tables_dir))
    assert "BroadcastHashJoin" in p and "Window" not in p


def test_partial_aggregation_before_shuffle(spark, tables_dir):
    p = plan(C.term_doc_counts(spark, tables_dir))
    assert p.count("HashAggregate") >= 2
