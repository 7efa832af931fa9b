"""Operators over texts, on small tables with nulls, empty and long texts, repeated rows and clashing columns."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from corvid.llm import decontamination, linear, near_duplicates, packing, quality, sharding, token_counts, toxicity
from corvid.llm.byte_tokens import ByteTokens, read_tokenizer, tokenizer_file

WORDS = [f"w{k}" for k in range(3000)] + ["é", "中文"]
DOCS = "doc_id bigint, text string, shard int, score string, n_tokens string"


def prose(seed: int, n: int) -> str:
    return " ".join(random.Random(seed).choices(WORDS, k=n))


def docs(spark, texts):
    """Made-up documents with columns whose names the operators also use."""
    return spark.createDataFrame([(k, t, 7, "own", "own") for k, t in texts], DOCS)


@pytest.fixture(scope="module")
def odd_docs(spark):
    texts = [(k, prose(k, 5 + 40 * (k % 9))) for k in range(60)]
    return docs(spark, [*texts, texts[3], texts[3], (100, None), (101, ""), (102, " \t\n"), (103, "x" * 40_000),
                        (104, prose(1, 30_000)), (105, texts[4][1]), (None, "no id"), (106, "<|endoftext|> </s>")])


@pytest.fixture(scope="module")
def empty(odd_docs):
    return odd_docs.limit(0)


def test_token_counts_equal_the_library(spark, odd_docs, empty):
    from sentencepiece import SentencePieceProcessor

    path = tokenizer_file("piece_bpe_32k.model")
    model = SentencePieceProcessor(model_file=path)
    rows = token_counts.count_tokens(odd_docs, "text", path).collect()
    assert len(rows) == odd_docs.count()
    assert all(r.n_tokens == len(model.encode(r.text or "")) and r.shard == 7 for r in rows)
    assert token_counts.count_tokens(empty, "text", path).collect() == []


def test_merging_at_once_equals_merging_one_by_one():
    from sentencepiece import SentencePieceProcessor

    content = read_tokenizer(tokenizer_file("piece_bpe_32k.model"))
    model, counter, pick = SentencePieceProcessor(model_proto=content), token_counts.TokenCounter(content), random.Random(5)
    texts = ["".join(pick.choices("aabbcdethin  \n-=é中0123AB▁😀", k=pick.randint(1, 90))) for _ in range(3000)]
    texts += ["a" * 3000, "ab" * 2000, "=" * 999]
    assert counter.count(texts) == [len(ids) for ids in model.encode(texts)]


@pytest.mark.parametrize("plain", [False, True])
def test_byte_tokens_equal_the_library(plain):
    tokens, pick = ByteTokens(read_tokenizer(tokenizer_file("byte_bpe_50k.json")), plain), random.Random(2)
    parts = ["a", "b", " ", "  ", "\n", "é", "中", "'s", "<|endoftext|>", "1", "...", "\t", "\x1c", "😀"]
    texts = ["".join(pick.choices(parts, k=pick.randint(0, 30))) for _ in range(2000)]
    assert [x.tolist() for x in tokens.encode(texts)] == [
        tokens.tokenizer.encode(t, add_special_tokens=False).ids for t in texts]


def test_packing_places_every_token_once(spark, odd_docs, empty):
    path = tokenizer_file("byte_bpe_50k.json")
    pieces = packing.cut_pieces(odd_docs, "doc_id", "text", path, 2, 64)
    rows = packing.pack(pieces, 64).collect()
    sequences, texts = {}, {}
    for r in rows:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
        texts.setdefault(r.doc_id, []).append((r.start, r.piece, np.frombuffer(r.ids, "<u4").tolist()))
    for places in sequences.values():
        places.sort()
        assert [a for a, _ in places] == [sum(n for _, n in places[:k]) for k in range(len(places))]
        assert sum(n for _, n in places) <= 64
    encode = ByteTokens(read_tokenizer(path)).encode
    once = {r.doc_id: r.text for r in odd_docs.dropDuplicates(["doc_id"]).collect()}
    for doc_id, text in once.items():
        found = [i for _, _, ids in sorted(set((s, p, tuple(i)) for s, p, i in texts[doc_id])) for i in ids]
        assert found == [*encode([text])[0].tolist(), 2]
    assert packing.pack(packing.cut_pieces(empty, "doc_id", "text", path, 2, 64), 64).collect() == []


def first_fit_decreasing(counts, sequence: int) -> int:
    free = []
    for length in np.repeat(np.arange(len(counts)), counts)[::-1].tolist():
        at = next((k for k, left in enumerate(free) if left >= length), len(free))
        free[at:at + 1] = [(free[at] if at < len(free) else sequence) - length]
    return len(free)


def test_packing_plan_uses_all_pieces_and_few_sequences():
    for seed in range(20):
        counts = np.r_[0, np.random.default_rng(seed).integers(0, 4, 100)]
        plan = packing.plan_sequences(counts, 100)
        used = np.zeros(101, int)
        for lengths, times in plan:
            assert sum(lengths) <= 100
            np.add.at(used, lengths, times)
        assert (used == counts).all()
        assert sum(times for _, times in plan) <= first_fit_decreasing(counts, 100) + 1
    halves = np.zeros(101, int)
    halves[[50, 20, 30]] = 1_000_001, 10, 10
    assert sum(times for _, times in packing.plan_sequences(halves, 100)) == 500_006


def test_shards_are_even_and_keep_equal_texts_together(spark, odd_docs, empty):
    keyed = odd_docs.withColumn("key", F.xxhash64(F.coalesce("text", F.lit("")))).drop("text")
    many = keyed.union(keyed.where("doc_id = 7").drop("doc_id").crossJoin(spark.range(1000, 1500).toDF("doc_id"))
                       .select(keyed.columns))
    rows = sharding.shard_rows(many, "key", F.lit(10), "doc_id", 6).collect()
    shards, keys = {}, {}
    for r in rows:
        shards.setdefault(r.shard, []).append(r.slot)
        keys.setdefault(r.key, set()).add(r.shard)
    assert len(rows) == many.count() and all(len(s) == 1 for s in keys.values())
    assert all(sorted(s) == list(range(len(s))) for s in shards.values())
    sizes = sorted(map(len, shards.values()))
    assert len(sizes) == 6 and sizes[-1] == 501 and sizes[-2] - sizes[0] <= 4
    assert sharding.shard_rows(empty.withColumn("key", F.lit(1)), "key", F.lit(1), "doc_id", 6).collect() == []


def test_smallest_capacity_of_a_contiguous_partition(spark):
    """The largest shard is the smallest that any cuts allow, by trying all of them."""
    for seed in range(6):
        sizes = np.random.default_rng(seed).integers(1, 9, 12).tolist()
        best = [[0] + [10 ** 9] * 12] + [[0] + [10 ** 9] * 12 for _ in range(4)]
        for k in range(1, 5):
            for end in range(1, 13):
                best[k][end] = min(max(best[k - 1][a], sum(sizes[a:end])) for a in range(end))
        cells = spark.createDataFrame(list(enumerate(sizes)), "cell int, size bigint")
        row = spark.sql(sharding.CUT_POINTS.replace("{shards}", "4"), rows=cells).first()
        assert row.giants == [] and row.capacity == best[4][12]
        edges = [0, *row.cuts, 12]
        assert max(sum(sizes[a:b]) for a, b in zip(edges, edges[1:])) == row.capacity


def brute_passages(texts, items, size):
    def split(text):
        return "".join(c if c.isalnum() or ord(c) > 127 else " " for c in (text or "").lower()).split(" ")

    out = {}
    for doc_id, text in texts:
        own, hit, names = [w for w in split(text) if w], set(), set()
        for name, item in items:
            passage = [w for w in split(item) if w]
            n = min(size, len(passage))
            for k in range(len(passage) - n + 1 if n and name is not None else 0):
                for at in range(len(own) - n + 1):
                    if own[at:at + n] == passage[k:k + n]:
                        hit.update(range(at, at + n))
                        names.add(str(name))
        out[doc_id] = (len(own), len(hit), sorted(names))
    return out


@pytest.mark.parametrize("block_words", [1_000_000, 20])
def test_benchmark_passages_equal_brute_force(spark, empty, block_words):
    passage = prose(9, 30)
    items = [(1, passage), (1, passage), (2, "short One"), (3, None), (4, "..."), (None, prose(3, 20)), (10, prose(8, 6)),
             (11, "one")]
    texts = [(1, prose(1, 50) + " " + passage + " " + prose(2, 9)), (2, passage[60:]), (3, "a SHORT, one!"), (4, None),
             (5, ""), (6, prose(3, 200)), (7, passage * 3), (8, prose(8, 6).upper() + "!")]
    table = spark.createDataFrame(items, "item_id bigint, text string")
    found = decontamination.find_items(docs(spark, texts), "text", table, "item_id", "text", 8, block_words)
    rows = {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in found.collect()}
    assert rows == brute_passages(texts, items, 8)
    assert all(sum(s.end - s.first for s in r.hit_spans) == r.n_hit for r in found.collect())
    assert decontamination.find_items(empty, "text", table, "item_id", "text").collect() == []
    none = decontamination.find_items(docs(spark, texts), "text", table.limit(0), "item_id", "text").collect()
    assert {r.n_hit for r in none} == {0}


def test_near_duplicates_equal_brute_force(spark, empty):
    base, texts = prose(1, 120).split(), []
    for k in range(150):  # copies with zero to twelve words changed, so that some are linked only through others
        pick, own = random.Random(k), list(base)
        for at in pick.sample(range(120), k % 13):
            own[at] = f"new{k}x{at}"
        texts.append((k, " ".join(own).upper() if k % 2 else "\n".join(own)))
    texts += [(200 + k, prose(50 + k, 60)) for k in range(20)] + [(300, prose(51, 60)), (301, None), (302, ""), (303, "two words"),
                                                                (304, "TWO  words"), (305, prose(51, 60) + " more")]
    texts.append(texts[0])
    sets = {}
    for doc_id, text in texts:
        w = (text or "").lower().split()
        sets[doc_id] = set(zip(*(w[k:] for k in range(4)))) if len(w) >= 4 else {tuple(w)} if w else set()
    group = {d: d for d in sets}
    for _ in range(len(sets)):
        before = dict(group)
        for a, x in sets.items():
            for b, y in sets.items():
                if a < b and x and 100 * len(x & y) >= 80 * len(x | y):
                    group[a] = group[b] = min(group[a], group[b])
        if group == before:
            break
    found = near_duplicates.similar_groups(docs(spark, texts), "doc_id", "text", shingle=4).collect()
    assert len(found) == len(texts)
    assert {r.id: (r.n_shingles, r.component_id) for r in found} == {d: (len(s), group[d]) for d, s in sets.items()}
    assert near_duplicates.similar_groups(empty, "doc_id", "text").collect() == []


def test_blocks_of_a_large_bucket_give_the_same_groups(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_MEMBERS", 4)
    test_near_duplicates_equal_brute_force(spark, spark.createDataFrame([], DOCS))


def labelled(spark, bad: str, rows: int):
    """Made-up texts; every fourth has some of the words in ``bad`` and label 0."""
    texts = [(k, prose(k, 40) + (" " + " ".join(random.Random(k).choices(bad.split(), k=4)) if k % 4 == 0 else ""))
             for k in range(rows)]
    table = spark.createDataFrame([(k, int(k % 4 > 0)) for k, _ in texts if k % 3] + [(None, 1), (5, None)],
                                  "doc_id bigint, label int")
    return docs(spark, texts), table


def test_quality_is_right_on_texts_it_did_not_learn_from(spark, odd_docs, empty):
    rows, labels = labelled(spark, "buy%% now%% cheap%% $$$", 600)
    model = quality.fit_quality(rows, "doc_id", "text", labels, "label", rows=200)
    scored = quality.score_quality(rows, "text", model).where("doc_id % 3 = 0").collect()
    assert np.mean([(r.score >= 0.5) == (r.doc_id % 4 > 0) for r in scored]) > 0.97
    odd = quality.score_quality(odd_docs, "text", model).collect()
    assert len(odd) == odd_docs.count() and all(0 <= r.score <= 1 for r in odd)
    assert quality.score_quality(empty, "text", model).collect() == []
    unlearned = quality.fit_quality(rows, "doc_id", "text", labels.limit(0), "label")
    assert {r.score for r in quality.score_quality(odd_docs, "text", unlearned).collect()} == {0.5}


def test_toxicity_chain_is_right_on_texts_it_did_not_learn_from(spark, odd_docs, empty):
    rows, labels = labelled(spark, "grumpling grumplers zoundish zounder", 600)  # made-up insults
    rows = rows.withColumn("lang", F.when(F.col("doc_id") % 8 == 0, "aa").otherwise("bb"))
    labels = labels.withColumn("label", 1 - F.col("label"))
    chain = toxicity.fit_toxicity(rows, "doc_id", "text", "lang", labels, "label")
    assert chain.names == ["aa", "bb", "any"] and [len(m.extra) for m in chain.models] == [0, 1, 2]
    scored = toxicity.score_toxicity(rows, "text", chain).where("doc_id % 3 = 0").collect()
    assert np.mean([(r.toxicity > 0.5) == (r.doc_id % 4 == 0) for r in scored]) > 0.97
    assert set(scored[0].by_category) == {"aa", "bb"}
    assert toxicity.score_toxicity(odd_docs, "text", chain).count() == odd_docs.count()
    assert toxicity.score_toxicity(empty, "text", chain).collect() == []


def test_hinge_fit_is_optimal():
    """No small change of the weights lowers the objective."""
    pick = np.random.default_rng(1)
    rows = [np.unique(pick.integers(0, 30, 8)).astype(np.int32) for _ in range(80)]
    examples = linear.Examples(np.concatenate(rows), np.r_[0, np.cumsum([len(r) for r in rows])])
    positive = np.array([3 in r or 7 in r for r in rows])

    def objective(w, b):
        margins = np.array([w[r].sum() / len(r) ** 0.5 for r in rows]) + b
        return 0.5 * (w @ w + b * b) + np.maximum(0, 1 - np.where(positive, 1, -1) * margins).sum()

    model = linear.fit_hinge(examples, positive, passes=2000)
    best = objective(model.weights[:30], model.bias)
    for _ in range(500):
        change = pick.normal(0, 0.01, 31)
        assert objective(model.weights[:30] + change[:30], model.bias + change[30]) > best - 1e-4


def test_held_out_accuracy_on_stored_tables(spark, tables_dir):
    from corvid.llm.jobs import document_quality

    labels = spark.read.parquet(os.path.join(tables_dir, "labels.parquet"))
    rows = document_quality(spark, tables_dir).where("held_out").join(labels, "doc_id").collect()
    assert all(zlib.crc32(str(r.doc_id).encode()) % 3 == 1 for r in rows)
    assert np.mean([r.predicted == r.quality for r in rows]) > 0.95
