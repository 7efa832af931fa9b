"""From raw documents to packed training sequences.

``STAGES`` lists the steps in order. Each takes the session, the documents that
the step before kept and the folder of the other tables, and all but the last
return documents with the same columns. ``run`` applies them to the stored
``documents`` table; every step's result is written as Parquet and read again.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corvid.llm import decontamination, near_duplicates, packing, quality, toxicity
from corvid.llm.byte_tokens import tokenizer_file
from corvid.operators.sizing import join_small, materialize
from corvid.sources.tables import read_table

#: Up to this many ids are sent to the documents; more would make the join shuffle all texts.
BROADCAST_IDS = 2_000_000


def _keep(docs: DataFrame, judge: Callable[..., DataFrame]) -> DataFrame:
    """The documents that ``judge`` returns, given them with numbered columns, which nothing it adds can clash with."""
    numbered = docs.toDF(*(f"_{k}" for k in range(len(docs.columns))))
    names = dict(zip(docs.columns, numbered.columns))
    return judge(numbered, names).select(*numbered.columns).toDF(*docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that are more likely toxic than not, as learned from ``labels``."""
    labels = read_table(spark, tables_dir, "labels").select(F.col("doc_id").alias("_0"), "toxic")

    def judge(rows: DataFrame, names: dict[str, str]) -> DataFrame:
        own = labels.withColumnRenamed("_0", names["doc_id"])
        chain = toxicity.fit_toxicity(rows, names["doc_id"], names["text"], names["lang"], own, "toxic")
        return toxicity.score_toxicity(rows, names["text"], chain).where("toxicity <= 0.5")

    return _keep(docs, judge)


def drop_low_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that are more likely of low quality than not, as learned from ``labels``."""
    labels = read_table(spark, tables_dir, "labels").select(F.col("doc_id").alias("_0"), "quality")

    def judge(rows: DataFrame, names: dict[str, str]) -> DataFrame:
        own = labels.withColumnRenamed("_0", names["doc_id"])
        model = quality.fit_quality(rows, names["doc_id"], names["text"], own, "quality")
        return quality.score_quality(rows, names["text"], model).where("score >= 0.5")

    return _keep(docs, judge)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates; of repeated ids, one row."""
    groups = materialize(near_duplicates.similar_groups(docs, "doc_id", "text").select("id", "component_id"), "groups")

    def judge(rows: DataFrame, names: dict[str, str]) -> DataFrame:
        doc_id = names["doc_id"]
        copies = groups.where("id <> component_id").select(F.col("id").alias(doc_id)).distinct()
        repeated = groups.where("id IS NOT NULL").groupBy(F.col("id").alias(doc_id)).count().where("count > 1").drop("count")
        kept = join_small(rows, copies, doc_id, "left_anti", BROADCAST_IDS)
        if repeated.isEmpty():
            return kept
        return join_small(kept, repeated, doc_id, "left_anti", BROADCAST_IDS).union(
            join_small(kept, repeated, doc_id, "left_semi", BROADCAST_IDS).dropDuplicates([doc_id]).select(*kept.columns))

    return _keep(docs, judge)


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents of which a twentieth or more are passages of ``benchmark`` items."""
    items = read_table(spark, tables_dir, "benchmark")
    return _keep(docs, lambda rows, names: decontamination.find_items(
        rows, names["text"], items, "item_id", "text").where(~decontamination.is_contaminated()))


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Where each document's tokens lie in training sequences of 1024 tokens."""
    pieces = packing.cut_pieces(docs, "doc_id", "text", tokenizer_file("byte_bpe_50k.json"), 2, 1024)
    return packing.pack(packing.ids_crc32(pieces), 1024)


STAGES = [
    ("toxicity", drop_toxic),
    ("quality", drop_low_quality),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; returns the last one's result."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, tables_dir), name.replace(" ", "_"))
    return docs
