"""Words that differ by one typing error."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corvid.operators.sizing import materialize

#: Longer words are looked up by their halves, since the words with one letter left out grow with the square.
LETTERS = 32


def _keys(word: Column) -> Column:
    """Hashes of which words at most one edit apart have at least one in common.

    Short words: the word, and the word with each letter left out. Of two long
    words, the one edit leaves the first or the last half of the longer one's
    length as it is; each word is taken as the longer and as the shorter one.
    """
    size = F.length(word)
    short = F.when(size <= LETTERS + 1, F.concat(F.array(F.xxhash64(word)), F.transform(
        F.sequence(F.lit(1), size),
        lambda i: F.xxhash64(F.concat(F.substring(word, F.lit(1), i - 1), F.substr(word, i + 1))))))
    halves = []
    for longest in (size, size + 1):
        half = F.floor(longest / 2).cast("int")
        halves += [F.xxhash64(longest, F.lit("first"), F.substring(word, F.lit(1), half)),
                   F.xxhash64(longest, F.lit("last"), F.substr(word, size - half + 1))]
    long = F.when(size > LETTERS, F.array(*halves))
    none = F.array().cast("array<bigint>")
    return F.array_distinct(F.concat(F.coalesce(short, none), F.coalesce(long, none)))


def one_edit_apart(words: DataFrame, terms: DataFrame) -> DataFrame:
    """``word, term`` for each of ``words`` and ``terms`` exactly one edit apart.

    An edit inserts, deletes or replaces one character. Both tables hold
    distinct, non-empty words. Words meet by the hashes of ``_keys``, and their
    edit distance decides.
    """
    asked = words.select("word", F.explode(_keys(F.col("word"))).alias("key"))
    known = terms.select("term", F.explode(_keys(F.col("term"))).alias("key"))
    near = F.levenshtein("word", "term", 1) == 1
    return asked.join(known, "key").where((F.col("word") != F.col("term")) & near).select("word", "term").distinct()


def correct(words: DataFrame, counts: DataFrame) -> DataFrame:
    """``word, term, n_docs``: the index terms one edit from each word; ``counts`` has ``term, n_docs``."""
    counts = materialize(counts, "document_counts")
    return one_edit_apart(words, counts.select("term")).join(counts, "term").select("word", "term", "n_docs")
