"""Words one edit apart equal those found by comparing all words."""

from __future__ import annotations

import itertools
import random

from corvid.operators.spelling import LETTERS, correct, one_edit_apart


def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def made_words() -> list[str]:
    """Made-up words of few letters, one outside the basic plane, and long ones around the length where keys change."""
    pick = random.Random(5)
    words = {"".join(pick.choices("abé😀", k=pick.randint(1, 5))) for _ in range(150)}
    for size in range(LETTERS - 2, LETTERS + 5):
        word = pick.choices("xyzé", k=size)
        words.add("".join(word))
        for _ in range(12):
            near, place = list(word), pick.randrange(size)
            near[place:place + pick.randint(0, 1)] = pick.choices("xyé", k=pick.randint(0, 2))
            words.add("".join(near))
    return sorted(words)


def test_equals_all_pairs(spark):
    words = made_words()
    found = one_edit_apart(spark.createDataFrame([(w,) for w in words], "word string"),
                           spark.createDataFrame([(w,) for w in words], "term string")).collect()
    assert sorted((r.word, r.term) for r in found) == sorted(
        (a, b) for a, b in itertools.permutations(words, 2) if one_edit(a, b))


def test_counts_and_no_words(spark):
    counts = spark.createDataFrame([("house", 3), ("mouse", 2), ("hose", 1), ("ohuse", 4)], "term string, n_docs bigint")
    words = spark.createDataFrame([("house",), ("",)], "word string")
    assert sorted(map(tuple, correct(words.where("word <> ''"), counts).collect())) == [
        ("house", "hose", 1), ("house", "mouse", 2)]
    assert correct(words.limit(0), counts).collect() == []
