"""The operators of this package applied to stored tables.

Each job reads ``<tables_dir>/<name>.parquet`` and returns one row per
document, page, conversation or match.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corvid.llm import (chat, decontamination, divergence, filter_audit, near_duplicates, packing, quality, sharding,
                        token_counts, toxicity, url_filters)
from corvid.llm import vectors as vector_search
from corvid.llm.byte_tokens import tokenizer_file
from corvid.sources.tables import read_table

#: Sites and sections that pages are taken from or not: host, path and verdict.
PAGE_RULES = [("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"),
              ("net", "/es/", "block"), ("net", "/fr/", "block")]


def shard_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in 40 shards of nearly equal size, equal texts together."""
    text = F.coalesce("text", F.lit(""))
    docs = read_table(spark, tables_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 16).cast("bigint").alias("size"),
        F.crc32(text).alias("text_crc32"), F.xxhash64(text).alias("text_hash"))
    placed = sharding.shard_rows(docs, "text_hash", F.col("size"), "doc_id", 40)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def pack_documents(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents as pieces of training sequences of 1024 tokens, with their places."""
    pieces = packing.cut_pieces(read_table(spark, tables_dir, "documents"), "doc_id", "text",
                                tokenizer_file("byte_bpe_50k.json", tokenizer_dir), 2, 1024)
    packed = packing.pack(packing.ids_crc32(pieces), 1024)
    return packed.select("doc_id", "piece", "start", F.col("length").cast("bigint").alias("length"), "ids_crc32",
                         "sequence_id", "offset")


def document_token_counts(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds 4096 tokens."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    sized = docs.select("doc_id", F.octet_length(F.coalesce("text", F.lit(""))).cast("bigint").alias("n_bytes"), "text")
    counted = token_counts.count_tokens(sized, "text", tokenizer_file("piece_bpe_32k.model", tokenizer_dir))
    return counted.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > 4096).alias("over_limit"))


def document_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document lie in 13-word passages of benchmark items, and in which items'."""
    found = decontamination.find_items(
        read_table(spark, tables_dir, "documents").select("doc_id", "text"), "text",
        read_table(spark, tables_dir, "benchmark"), "item_id", "text")
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), decontamination.is_contaminated())


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share at least 80 % of their runs of four words, and the one to keep of each."""
    groups = near_duplicates.similar_groups(read_table(spark, tables_dir, "documents"), "doc_id", "text", shingle=4)
    return groups.select(F.col("id").alias("doc_id"), "n_shingles", "component_id",
                         F.col("id").eqNullSafe(F.col("component_id")).alias("kept"))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's probability of being toxic, in all and by language."""
    docs = read_table(spark, tables_dir, "documents")
    chain = toxicity.fit_toxicity(docs, "doc_id", "text", "lang", read_table(spark, tables_dir, "labels"), "toxic")
    return toxicity.score_toxicity(docs.select("doc_id", "text"), "text", chain).select(
        "doc_id", F.col("toxicity").alias("score"), (F.col("toxicity") > 0.5).cast("int").alias("predicted"), "by_category")


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every hundredth embedding the ten others with the largest inner product, in steps of 1/1024."""
    number = F.transform("embedding", lambda x: x.cast("double"))
    whole = ~F.exists(number, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    vectors = read_table(spark, tables_dir, "embeddings").where(whole)
    vectors = vectors.select("vec_id", F.transform(number, lambda x: F.floor(1024 * x)).alias("vector"))
    return vector_search.top_inner_products(vectors, "vec_id", "vector", F.col("vec_id") % 100 == 0, 10)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's quality score, learned from two thirds of the labelled documents."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    model = quality.fit_quality(docs, "doc_id", "text", read_table(spark, tables_dir, "labels").where(~held_out), "quality")
    return quality.score_quality(docs, "text", model).select(
        "doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"))


def format_conversations(turns: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Format turns ``conv_id, turn, role, text``, read them back, and sum up each conversation."""
    tokenizer = tokenizer_file("byte_bpe_50k.json", tokenizer_dir)
    formatted = chat.format_turns(turns, "conv_id", "turn", "role", "text", tokenizer)
    return chat.summarize_turns(chat.read_turns(formatted, tokenizer)).withColumnRenamed("conversation", "conv_id")


def audit_document_filters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What five filters remove from each source of documents, at each step of all 120 orders."""
    docs = filter_audit.split_words(read_table(spark, tables_dir, "documents").select("doc_id", "source", "text"), "text")
    failures = filter_audit.count_failures(
        docs, "doc_id", "text", "source", filter_audit.text_faults(docs, "text"), "E", read_table(spark, tables_dir, "labels"),
        {"good": F.col("quality") == 1, "toxic": F.col("toxic") == 1})
    return filter_audit.play_orders(failures, "ABCDE", ["good", "toxic"]).withColumnsRenamed(
        {"lost_good": "good_lost", "lost_toxic": "toxic_lost"})


def judge_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each page may be used, by the rules for its site and section."""
    rules = spark.createDataFrame(PAGE_RULES, "host string, path string, verdict string")
    return url_filters.judge_urls(read_table(spark, tables_dir, "pages").select("page_id", "url"), "url", rules).drop("url")


def compare_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the sources of each language differ from each other, and the terms that set each apart."""
    return divergence.audit_sources(read_table(spark, tables_dir, "documents"), "text", "lang", "source")
