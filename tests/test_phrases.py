"""Phrases by word positions, and word pairs, on small texts."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from corvid.operators.associations import _pair_counter, _send_to_blocks, associated_words
from corvid.operators.phrases import find_phrases, phrases_in, positional_index

# Document 3 occurs twice, with texts that only together would hold "c d".
DOCS = [(1, "a b,a b a"), (2, None), (3, "x c"), (3, "d x"), (4, " ,a\tb"), (5, "")]


def test_phrases_overlap_and_stay_within_a_text(spark):
    docs = spark.createDataFrame(DOCS, "id int, text string")
    index = positional_index(docs, "id", "text")
    asked = spark.createDataFrame([("a b",), ("b a c d",), ("a",), (None,)], "text string")
    found = find_phrases(index, phrases_in(asked, "text", 2), 2).collect()
    assert sorted(map(tuple, found)) == [("a b", 1, 1), ("a b", 1, 3), ("a b", 4, 1), ("b a", 1, 2), ("b a", 1, 4)]
    single = find_phrases(index, phrases_in(asked, "text", 1), 1).where("phrase = 'a'").collect()
    assert sorted((r.doc, r.position) for r in single) == [(1, 1), (1, 3), (1, 5), (4, 1)]
    assert find_phrases(index, phrases_in(asked.limit(0), "text", 2), 2).collect() == []


def test_places_are_gathered_without_a_shuffle(spark):
    index = positional_index(spark.createDataFrame(DOCS, "id int, text string"), "id", "text")
    found = sorted((r.term, r.doc, r.positions) for r in index.collect())
    assert found == [("a", 1, [1, 3, 5]), ("a", 4, [1]), ("b", 1, [2, 4]), ("b", 4, [2]), ("c", 3, [2]), ("d", 3, [1]),
                     ("x", 3, [1]), ("x", 3, [2])]
    assert "Exchange" not in index._jdf.queryExecution().executedPlan().toString()


def test_word_pairs_count_repeated_lines(spark):
    lines = spark.createDataFrame([("salt pepper salt",)] * 12 + [("other",)] * 30 + [("",), (None,)], "text string")
    found = associated_words(lines, "text").collect()
    assert [tuple(r)[:5] for r in found] == [("pepper", "salt", 12, 12, 12)]
    assert associated_words(lines.limit(0), "text").collect() == []


def test_a_long_line_sends_its_words_and_not_its_pairs():
    words = np.arange(3000)
    lines = pa.RecordBatch.from_arrays([pa.array([2, 1]), pa.array([words, [7]])], names=["copies", "words"])
    met = pa.Table.from_batches(_send_to_blocks(iter([lines]), 6)).to_pylist()
    assert sum(len(m["place_a"]) + len(m["place_b"]) for m in met) == 7 * len(words) + 2
    count = _pair_counter(6, 500, 2)
    found = [b for m in met for b in count((pa.scalar(m["low"]), pa.scalar(m["high"])), iter(
        [pa.RecordBatch.from_pylist([m])]))]
    pairs = {(min(a, b), max(a, b)) for t in found for a, b in zip(*(t.column(c).to_pylist() for c in (0, 1)))}
    assert len(pairs) == sum(t.num_rows for t in found) == 3000 * 2999 // 2
    assert {n for t in found for n in t.column(2).to_pylist()} == {2}
