"""Exact phrases, found in an index that holds the places of every term."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from corvid.functions.text import index_terms
from corvid.operators.sizing import join_small

#: Distinct words and phrases to find are broadcast up to this many rows.
PHRASE_ROWS = 2_000_000
#: Texts whose words are sorted at once.
BLOCK_TEXTS = 256


def positional_index(docs: DataFrame, doc_id: str, text: str) -> DataFrame:
    """``term, doc, row, positions``: the places, from 1, of each term in each document.

    ``row`` keeps the texts of a repeated ``doc`` apart. NULL texts have no terms.
    A text's places are gathered where it is read, so no words are shuffled.
    """
    rows = docs.select(F.col(doc_id).alias("doc"), F.monotonically_increasing_id().alias("row"),
                       index_terms(F.col(text)).alias("terms")).where("terms IS NOT NULL")
    return rows.mapInArrow(_gather_places, f"term string, doc {rows.schema['doc'].dataType.simpleString()}, "
                                           "row bigint, positions array<bigint>")


def _gather_places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, BLOCK_TEXTS):
            doc, row, terms = batch.slice(start, BLOCK_TEXTS).columns
            text = pc.list_parent_indices(terms).to_numpy()
            place = np.arange(len(text)) - np.searchsorted(text, text) + 1
            words = terms.flatten().dictionary_encode()
            word = words.indices.to_numpy()
            order = np.lexsort((place, word, text))
            text, word, place = text[order], word[order], place[order]
            first = np.flatnonzero(np.r_[True, (text[1:] != text[:-1]) | (word[1:] != word[:-1])][:len(text)])
            lists = pa.ListArray.from_arrays(pa.array(np.r_[first, len(text)], pa.int32()), pa.array(place, pa.int64()))
            yield pa.RecordBatch.from_arrays(
                [words.dictionary.take(pa.array(word[first])), doc.take(pa.array(text[first])),
                 row.take(pa.array(text[first])), lists], names=["term", "doc", "row", "positions"])


def phrases_in(texts: DataFrame, text: str, n: int) -> DataFrame:
    """``phrase``: every distinct run of ``n`` neighbouring terms, joined by single spaces."""
    terms = F.col("terms")
    starts = F.sequence(F.lit(1), F.size(terms) - n + 1)
    runs = F.when(F.size(terms) >= n, F.transform(starts, lambda i: F.array_join(F.slice(terms, i, n), " ")))
    return (texts.select(index_terms(F.col(text)).alias("terms")).select(F.explode_outer(runs).alias("phrase"))
            .where("phrase IS NOT NULL").distinct())


def find_phrases(index: DataFrame, phrases: DataFrame, n: int) -> DataFrame:
    """``phrase, doc, position``: each place where a phrase of ``n`` terms begins, overlapping ones included.

    Only the phrases' own words are taken from the index. Their places, merged
    in order, give the runs of neighbouring words in each document, so the work
    grows with the places read and not with phrases times documents.
    """
    words = phrases.select(F.explode(F.split("phrase", " ")).alias("term")).distinct()
    # A word's places in a document travel together.
    places = join_small(index, words, "term", "left_semi", PHRASE_ROWS).repartition("row").select(
        "doc", "row", "term", F.explode("positions").alias("position"))
    order = Window.partitionBy("row").orderBy("position")
    runs = places.select(
        F.concat_ws(" ", *(F.lead("term", i).over(order) for i in range(n))).alias("phrase"), "doc", "position",
        F.lead("position", n - 1).over(order).alias("last")).where(F.col("last") == F.col("position") + n - 1)
    return join_small(runs.drop("last"), phrases, "phrase", "left_semi", PHRASE_ROWS)
