"""Toxicity of texts by category, predicted one category after the other.

The categories form a chain. The model of each is linear in the text's n-grams
and in the probabilities of all earlier categories. While fitting, those
probabilities come from models that weren't fitted on the same texts, as they
will when new texts are scored.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corvid.llm.linear import (Examples, Grams, LinearModel, calibrate, class_ratios, fit_hinge, sample_examples,
                               score_texts)
from corvid.llm.words import word_rule

#: Words in lower case and their first four and five bytes, which word endings don't change.
GRAMS = Grams(word_rule(b" \t\n\v\f\r", bytes(b for b in range(33, 127) if not chr(b).isalnum())), False, (4, 5))
SAMPLE_ROWS = 4000
FOLDS = 3
#: A group needs so many toxic texts in the sample to be a category of its own.
LEAST_TEXTS = 30


class Chain(NamedTuple):
    """Models in the order in which they are applied; the last is for toxicity of any kind."""

    names: list[str]
    models: list[LinearModel]

    def probabilities(self, examples: Examples) -> list[np.ndarray]:
        found: list[np.ndarray] = []
        for model in self.models:
            found.append(model.probabilities(examples, np.stack(found, axis=1) if found else None))
        return found


def fit_chain(examples: Examples, categories: dict[str, np.ndarray], share: float | None = None) -> Chain:
    """Fit a model for each category, given as whether each text is in it, in the order of the dictionary.

    ``share`` is the part of all texts that is in the last category.
    """
    size = len(examples.starts) - 1
    folds, earlier, models = np.arange(size) % FOLDS, np.zeros((size, 0)), []
    for number, positive in enumerate(categories.values()):
        def fit(rows: np.ndarray) -> LinearModel:
            part = examples.take(rows)
            return fit_hinge(part, positive[rows], class_ratios(part, positive[rows]), earlier[rows], passes=5)

        margins = np.zeros(size)
        for fold in range(FOLDS):
            own = np.flatnonzero(folds == fold)
            margins[own] = fit(np.flatnonzero(folds != fold)).margins(examples.take(own), earlier[own])
        last = number == len(categories) - 1
        model = calibrate(fit(np.arange(size)), margins, positive, share if last else None)
        models.append(model)
        odds = np.clip(margins * model.slope + model.shift, -50, 50)
        earlier = np.c_[earlier, 1 / (1 + np.exp(-odds))]
    return Chain(list(categories), models)


def fit_toxicity(docs: DataFrame, doc_id: str, text: str, group: str, labels: DataFrame, label: str,
                 rows: int = SAMPLE_ROWS) -> Chain:
    """Learn from ``labels`` (``doc_id`` and a column ``label`` of 1 for toxic and 0 for other texts).

    The categories are toxic texts of each value of ``group``, such as the
    language, as abuse differs between them, and then toxic texts of any kind.
    At most ``rows`` documents of each class are used. Without a labelled
    document every probability is 0.5.
    """
    labels = labels.where(F.col(label).isin(0, 1)).select(doc_id, label)
    grouped = docs.select(doc_id, text, F.col(group).cast("string").alias("_group"))
    examples, table = sample_examples(grouped, doc_id, text, labels, F.col(label), GRAMS, rows, keep=("_group",))
    toxic = table.column(label).to_numpy() == 1
    groups = np.array(table.column("_group").to_pylist(), object)
    found = {g: toxic & (groups == g) for g in sorted({g for g in groups.tolist() if g is not None})}
    categories = {g: own for g, own in found.items() if own.sum() >= LEAST_TEXTS} | {"any": toxic}
    return fit_chain(examples, categories, labels.agg(F.avg(label)).first()[0])


def score_toxicity(docs: DataFrame, text: str, chain: Chain) -> DataFrame:
    """Add ``toxicity``, the probability of any toxicity, and ``by_category``, that of each earlier category."""
    names = [f"_toxic_{k}" for k in range(len(chain.names))]
    scored = score_texts(docs.drop("toxicity", "by_category"), text, GRAMS, chain.probabilities, names)
    parts = [x for name, column in zip(chain.names[:-1], names) for x in (F.lit(name), F.col(column))]
    by_category = F.create_map(*parts) if parts else F.lit(None)
    return (scored.withColumn("by_category", by_category.cast("map<string,double>"))
            .withColumn("toxicity", F.col(names[-1])).drop(*names))
