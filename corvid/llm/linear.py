"""Linear text classifiers over hashed n-grams, small enough to fit in one process.

A text is the set of its n-grams: single tokens, pairs of neighbours and the
first bytes of each word, each hashed to one of ``1 << FEATURE_BITS`` numbers.
Models are fitted on a bounded sample of labelled texts and score texts where
they lie.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corvid.llm.words import WordRule, find_words, mix, schema_with, span_hashes, text_blocks

FEATURE_BITS = 18
#: Labelled texts of each class that a model is fitted on at most.
SAMPLE_ROWS = 6000


class Grams(NamedTuple):
    """Which n-grams of a text count: its tokens by ``rule``, with ``pairs`` of neighbours and word ``prefixes``."""

    rule: WordRule
    pairs: bool
    prefixes: tuple[int, ...]


def text_features(texts: pa.Array, grams: Grams) -> Iterator[np.ndarray]:
    """The distinct feature numbers of each text; none for a null or empty one."""
    for first, last, data, offsets in text_blocks(texts):
        words = find_words(data, offsets, grams.rule)
        each = [words.hashes]
        for size in grams.prefixes:
            each.append(mix(span_hashes(words, words.starts, np.minimum(words.starts + size, words.ends)) + np.uint64(size)))
        shift = np.uint64(64 - FEATURE_BITS)
        table = np.stack([(h >> shift).astype(np.int32) for h in each], axis=1)
        joint = mix(words.hashes[:-1] * np.uint64(3) + words.hashes[1:])
        # A token said twice in a row is the same pair, whatever the token.
        joint[words.hashes[:-1] == words.hashes[1:]] = mix(np.uint64([2]))[0]
        pairs = (joint >> shift).astype(np.int32)
        for a, b in zip(words.bounds[:-1].tolist(), words.bounds[1:].tolist()):
            own = table[a:b].ravel()
            yield np.unique(np.concatenate([own, pairs[a:b - 1]]) if grams.pairs and b > a else own)


class Examples(NamedTuple):
    """Feature numbers of many texts, one after the other, and where each text begins."""

    features: np.ndarray
    starts: np.ndarray

    def row(self, k: int) -> np.ndarray:
        return self.features[self.starts[k]:self.starts[k + 1]]

    def take(self, rows: np.ndarray) -> Examples:
        own = [self.row(k) for k in rows.tolist()]
        return Examples(np.concatenate(own) if own else self.features[:0], np.r_[0, np.cumsum([len(x) for x in own])].astype(np.int64))


def sample_examples(docs: DataFrame, doc_id: str, text: str, labels: DataFrame, classes: Column, grams: Grams,
                    rows: int = SAMPLE_ROWS, keep: tuple[str, ...] = ()) -> tuple[Examples, pa.Table]:
    """Features and label columns of at most ``rows`` labelled texts of each class 0 and 1.

    Which texts are taken depends on the hash of their ids alone. Only they
    are read from ``docs``, by a join with the sampled labels. ``keep`` names
    columns of ``docs`` that are returned with the labels.
    """
    labels = labels.where(F.col(doc_id).isNotNull()).withColumn("_class", classes)
    parts = [labels.where(F.col("_class") == k).orderBy(F.xxhash64(doc_id)).limit(rows) for k in (0, 1)]
    sample = parts[0].union(parts[1]).withColumnRenamed(doc_id, "_id").drop("_class")
    joined = docs.select(F.col(doc_id).alias("_id"), F.col(text).cast("string").alias("_text"), *keep).join(
        F.broadcast(sample), "_id")

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = pa.array(list(text_features(batch.column(1), grams)), pa.list_(pa.int32()))
            yield pa.RecordBatch.from_arrays([batch.column(0), made, *batch.columns[2:]],
                                             names=["_id", "_features", *batch.schema.names[2:]])

    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in joined.schema]
    fields[1] = "_features array<int>"
    table = joined.mapInArrow(describe, ", ".join(fields)).toArrow().sort_by("_id")
    lists = table.column("_features").combine_chunks()
    table = table.drop(["_id", "_features"])
    starts = np.r_[0, np.cumsum(np.diff(lists.offsets.to_numpy()))].astype(np.int64)
    features = lists.flatten().to_numpy(zero_copy_only=False).astype(np.int32)
    del lists
    pa.default_memory_pool().release_unused()  # the unsorted copies
    return Examples(features, starts), table


class LinearModel(NamedTuple):
    """Weights of hashed features and of ``extra`` inputs; ``slope`` and ``shift`` turn a margin into a log-odds."""

    weights: np.ndarray
    extra: np.ndarray
    bias: float
    slope: float
    shift: float

    def margins(self, examples: Examples, extra: np.ndarray | None = None) -> np.ndarray:
        sizes = np.diff(examples.starts)
        sums = np.array([self.weights[examples.row(k)].sum() for k in range(len(sizes))])
        out = sums / np.sqrt(np.maximum(sizes, 1)) + self.bias
        return out if extra is None or not len(self.extra) else out + extra @ self.extra

    def probabilities(self, examples: Examples, extra: np.ndarray | None = None) -> np.ndarray:
        odds = self.margins(examples, extra) * self.slope + self.shift
        return 1 / (1 + np.exp(-np.clip(odds, -50, 50)))


def class_ratios(examples: Examples, positive: np.ndarray) -> np.ndarray:
    """Per feature, the logarithm of how much likelier it is in class 1 than in class 0."""
    counts = np.ones((2, 1 << FEATURE_BITS), np.int64)
    for k, own in enumerate(positive.astype(int).tolist()):
        counts[own, examples.row(k)] += 1  # a text has each of its features once
    return np.log(counts[1] / counts[1].sum()) - np.log(counts[0] / counts[0].sum())


def fit_hinge(examples: Examples, positive: np.ndarray, scale: np.ndarray | None = None,
              extra: np.ndarray | None = None, cost: float = 1.0, passes: int = 8) -> LinearModel:
    """A linear model with hinge loss, fitted by coordinate descent on the dual problem.

    A text's features weigh ``scale`` each, divided by the root of their
    number. ``extra`` has further inputs for each text.
    """
    scale = np.ones(1 << FEATURE_BITS) if scale is None else scale
    extra = np.zeros((len(positive), 0)) if extra is None else extra
    weights, more, bias = np.zeros(1 << FEATURE_BITS), np.zeros(extra.shape[1]), 0.0
    signs, duals, random = np.where(positive, 1.0, -1.0), np.zeros(len(positive)), np.random.default_rng(0)

    def values(row: np.ndarray) -> np.ndarray:  # made when needed: for all texts they take twice the features' memory
        return scale[row] / max(len(row), 1) ** 0.5

    norms = np.array([(v := values(examples.row(k))) @ v for k in range(len(positive))]) + (extra ** 2).sum(axis=1) + 1
    for _ in range(passes):
        for k in random.permutation(len(positive)).tolist():
            row, sign = examples.row(k), signs[k]
            value = values(row)
            slack = sign * (weights[row] @ value + extra[k] @ more + bias) - 1
            dual = min(max(duals[k] - slack / norms[k], 0.0), cost)
            if step := (dual - duals[k]) * sign:
                duals[k] = dual
                weights[row] += step * value
                more += step * extra[k]
                bias += step
    return LinearModel(weights * scale, more, bias, 1.0, 0.0)


def calibrate(model: LinearModel, margins: np.ndarray, positive: np.ndarray, share: float | None = None) -> LinearModel:
    """Fit the model's log-odds to margins of texts it wasn't fitted on, by Newton's method.

    ``share`` is the part of class 1 among all texts, if the sample's differs.
    """
    if not len(positive) or positive.all() or not positive.any():
        return model
    inputs, line = np.stack([margins, np.ones(len(margins))], axis=1), np.array([1.0, 0.0])
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(inputs @ line, -30, 30)))
        gradient = inputs.T @ (p - positive) + 1e-2 * line
        line = line - np.linalg.solve((inputs * (p * (1 - p))[:, None]).T @ inputs + 1e-2 * np.eye(2), gradient)
    if share:
        own = positive.mean()
        line[1] += np.log(share / (1 - share)) - np.log(own / (1 - own))
    return model._replace(slope=float(line[0]), shift=float(line[1]))


def score_texts(docs: DataFrame, text: str, grams: Grams, predict, names: list[str]) -> DataFrame:
    """Add double columns ``names``: what ``predict`` returns for a block of texts, one array for each.

    The whole text is scored; a null text counts as an empty one.
    """
    docs = docs.drop(*names)
    width = len(docs.columns)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a in range(0, batch.num_rows, 500):
                part = batch.slice(a, 500)
                rows = list(text_features(part.column(width), grams))
                examples = Examples(np.concatenate(rows), np.r_[0, np.cumsum([len(x) for x in rows])])
                yield pa.RecordBatch.from_arrays([*part.columns[:width], *map(pa.array, predict(examples))],
                                                 names=[*part.schema.names[:width], *names])

    schema = schema_with(docs, ", ".join(f"`{name}` double" for name in names))
    return docs.withColumn("_text", F.col(text).cast("string")).mapInArrow(score, schema)
