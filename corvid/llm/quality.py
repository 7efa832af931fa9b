"""A quality score for texts, learned from labelled documents.

Each n-gram a text has is weighted by how much likelier it is in good than in
bad documents, and a linear model with hinge loss is fitted on these weights.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corvid.llm.linear import (SAMPLE_ROWS, Grams, LinearModel, calibrate, class_ratios, fit_hinge,
                               sample_examples, score_texts)
from corvid.llm.words import word_rule

#: Words and runs of punctuation as written, and pairs of neighbours.
GRAMS = Grams(word_rule(b" \t\n\v\f\r", bytes(b for b in range(33, 127) if not chr(b).isalnum()), lower=False), True, ())
COST = 10.0


def fit_quality(docs: DataFrame, doc_id: str, text: str, labels: DataFrame, label: str,
                rows: int = SAMPLE_ROWS) -> LinearModel:
    """Learn from ``labels`` (``doc_id`` and a column ``label`` of 1 for good and 0 for bad).

    At most ``rows`` documents of each class are used. Rows with another
    label, or none, are ignored. Without a labelled document every score is
    0.5.
    """
    labels = labels.where(F.col(label).isin(0, 1)).select(doc_id, label)
    examples, table = sample_examples(docs, doc_id, text, labels, F.col(label), GRAMS, rows)
    good = table.column(label).to_numpy() == 1
    share = labels.agg(F.avg(label)).first()[0]
    return fit_calibrated(examples, good, share, COST)


def fit_calibrated(examples, positive: np.ndarray, share: float | None, cost: float) -> LinearModel:
    """Fit on all examples; the log-odds come from margins of halves that the other half was fitted on."""
    def fit(rows: np.ndarray) -> LinearModel:
        part = examples.take(rows)
        return fit_hinge(part, positive[rows], class_ratios(part, positive[rows]), cost=cost)

    halves = [np.arange(k, len(positive), 2) for k in (0, 1)]
    margins = np.zeros(len(positive))
    for own, other in (halves, halves[::-1]):
        margins[own] = fit(other).margins(examples.take(own))
    return calibrate(fit(np.arange(len(positive))), margins, positive, share)


def score_quality(docs: DataFrame, text: str, model: LinearModel) -> DataFrame:
    """Add ``score``, from 0 to 1 and higher for better texts; an empty text is scored too."""
    return score_texts(docs, text, GRAMS, lambda examples: [model.probabilities(examples)], ["score"])
