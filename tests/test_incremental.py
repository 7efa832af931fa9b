"""Merges into stored results equal a build over all input at once."""

from __future__ import annotations

from corvid.operators import text as T
from corvid.plans import incremental as I
from corvid.session import new_folder
from corvid.sources.corpus import corpus_from_lines
from tests.conftest import lines

# Made-up corpus lines: the second part repeats a document, adds a new one,
# leaves "green" and "bare" untouched and brings the new term "new".
FIRST = [("/c/a.txt", "red red, blue"), ("/c/b.txt", "green blue"), ("/c/d.txt", "bare ,"),
         ("/c/_h", "hidden red")]
SECOND = [("/c/a.txt", "red new"), ("/c/e.txt", "blue blue, ,"), ("/c/e.txt", "")]


def index_of(spark, rows):
    tokens = T.tokenize_whitespace_comma(corpus_from_lines(lines(spark, rows)), keep_empty=True)
    return T.inverted_index(T.term_doc_counts(tokens))


def as_dict(df):
    return {r["term"]: (round(r["avg_freq"], 2), sorted(tuple(p) for p in r["postings"]))
            for r in df.collect()}


def test_index_merge_equals_full_build(spark):
    store = new_folder(spark, "index_store_test")
    I.write_index_version(index_of(spark, FIRST), store, 1)
    assert I.merge_into_index(spark, store, lines(spark, SECOND)) == 2
    got, v = I.read_stored_index(spark, store)
    assert v == 2
    assert as_dict(got) == as_dict(index_of(spark, FIRST + SECOND))
    # The version before the merge is still there and unchanged.
    first = I.parse_index_lines(
        I.read_version(spark, store, 1, fmt="text").withColumnRenamed("value", "line"))
    assert as_dict(first) == as_dict(index_of(spark, FIRST))
