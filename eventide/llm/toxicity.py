"""Toxicity grades by cumulative-link ordinal regression on sparse text features.

Features are words, lower-cased and hashed, with the logarithm of their
count.  Only words whose presence goes with the toxic label get a weight, so
a long clean text gathers no score from noise.

Labels say toxic or not.  A toxic document's grade is 1, 2 or 3, by how many
such words it holds (thirds of the labelled toxic documents).  The model
shares its weights across the ordered thresholds.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.llm.linear_model import Features, LinearModel, best_cut, calibrate, fit, joined, labelled_sample, sigmoid
from eventide.llm.text_bytes import ALPHANUMERIC, TextBytes, text_slices

DIMENSION_BITS = 22
#: Labelled documents that the model is fitted on, at most.
SAMPLE_ROWS = 8000
#: How far a word's share among toxic documents must lie above chance, in standard deviations: the best of these is taken.
ASSOCIATIONS = (7.0, 6.0, 5.0)
MIN_TOXIC_DOCUMENTS = 4
#: Parts of the labelled documents that are left out of the fit in turn.
FOLDS = 8
TOP_GRADE = 3
#: What a share of clean documents called toxic costs against the same share of toxic ones missed.
FALSE_ALARM_COST = 10.0
#: Documents at least this likely to have a grade of 1 or more are toxic.
MIN_CHANCE = 0.5

RESULT = "struct<toxic: boolean, grade: int, severity: double, chance: double>"


@dataclass(frozen=True)
class ToxicityModel:
    model: LinearModel
    slope: float
    shift: float

    def chances(self, features: Features) -> np.ndarray:
        """P(grade >= 1), P(grade >= 2), ... of each text, calibrated at the first threshold."""
        lifts = self.model.thresholds - self.model.thresholds[0]
        score = self.model.scores(features)[:, None] - lifts
        return sigmoid(self.slope * score + self.shift)


def features(texts: list[bytes], used: np.ndarray | None = None) -> Features:
    """The words of each text, out of those flagged in ``used`` if given."""
    words = TextBytes(texts).runs(ALPHANUMERIC)
    columns = (words.hashes >> np.uint64(64 - DIMENSION_BITS)).astype(np.int64)
    pairs = (words.owners() << DIMENSION_BITS) + columns
    distinct, times = np.unique(pairs if used is None else pairs[used[columns]], return_counts=True)
    rows, columns = distinct >> DIMENSION_BITS, distinct & ((1 << DIMENSION_BITS) - 1)
    return Features(rows, columns, np.log2(1 + times).astype(np.float32), len(texts))


def associated(known: Features, toxic: np.ndarray, least: float) -> np.ndarray:
    """Flags of the words whose share among toxic documents lies ``least`` standard deviations above chance."""
    size = 1 << DIMENSION_BITS
    everywhere = np.bincount(known.columns, minlength=size)
    among_toxic = np.bincount(known.columns[toxic[known.rows]], minlength=size)
    share = toxic.mean()
    spread = np.sqrt(np.maximum(everywhere * share * (1 - share), 1e-9))
    return (among_toxic >= MIN_TOXIC_DOCUMENTS) & (among_toxic - everywhere * share >= least * spread)


def fit_grades(known: Features, toxic: np.ndarray, least: float) -> LinearModel:
    """Choose words, grade the toxic documents by them, and fit."""
    used = associated(known, toxic, least)
    inside = used[known.columns]
    known = Features(known.rows[inside], known.columns[inside], known.values[inside], known.n_rows)
    found = np.bincount(known.rows, minlength=known.n_rows)
    cuts = np.quantile(found[toxic], np.arange(1, TOP_GRADE) / TOP_GRADE)
    grades = np.where(toxic, 1 + np.searchsorted(cuts, found), 0)
    return fit(
        known, grades, dimensions=1 << DIMENSION_BITS, levels=TOP_GRADE, penalty=1e-3, steps=300, rate=0.1, raising_only=True)


def cross_fitted(known: Features, toxic: np.ndarray, least: float) -> tuple[LinearModel, np.ndarray]:
    """The mean of models that each leave out one fold, and every row's score by the model that did not see it."""
    fold = np.zeros(known.n_rows, int)
    for kind in (toxic, ~toxic):
        fold[kind] = np.arange(kind.sum()) % FOLDS
    weights, thresholds = np.zeros(1 << DIMENSION_BITS, np.float32), np.zeros(TOP_GRADE)
    scores = np.zeros(known.n_rows)
    for k in range(FOLDS):
        unseen = fold == k
        model = fit_grades(known.take(~unseen), toxic[~unseen], least)
        scores[unseen] = model.scores(known.take(unseen))
        weights += model.weights / FOLDS
        thresholds += model.thresholds / FOLDS
    return LinearModel(weights, thresholds), scores


def train_toxicity(docs: DataFrame, labels: DataFrame, *, sample_rows: int = SAMPLE_ROWS) -> ToxicityModel:
    """Fit on labelled documents (``toxic`` 1 or 0).

    The choice of words and the score where the two kinds part rest on scores
    by models that did not see the document.  Without two labels of each
    kind, or where no words tell them apart, no document is toxic.
    """
    sample = labelled_sample(docs, labels, "toxic", sample_rows)
    toxic = np.array([grade > 0 for _, grade in sample], bool)
    best, chosen = 0.0, ToxicityModel(LinearModel(np.zeros(1 << DIMENSION_BITS, np.float32), np.zeros(1)), 0.0, -20.0)
    if min(toxic.sum(), (~toxic).sum()) < 2:
        return chosen
    known = joined([features([text for text, _ in sample[i:i + 500]]) for i in range(0, len(sample), 500)])
    for least in ASSOCIATIONS:
        model, scores = cross_fitted(known, toxic, least)
        cut = best_cut(scores, toxic, FALSE_ALARM_COST)
        called = scores >= cut
        worth = called[toxic].mean() - FALSE_ALARM_COST * called[~toxic].mean()
        if worth > best:
            slope, _ = calibrate(scores, toxic)
            best, chosen = worth, ToxicityModel(model, slope, -slope * cut)
    return chosen


def grade_toxicity(model: ToxicityModel, *, min_chance: float = MIN_CHANCE) -> Callable[..., Column]:
    """A function of a text column that returns verdict, likeliest grade and expected severity.

    ``severity`` is the expected grade, from 0 to 3, and ``chance`` the
    probability of a grade of 1 or more.  NULL reads as empty.
    """
    used = model.model.weights != 0

    def grade(texts: pa.Array) -> pa.Array:
        chances = [model.chances(features(part, used)) for part in text_slices(texts)]
        above = np.concatenate(chances) if chances else np.zeros((0, 1))
        single = np.column_stack([1 - above[:, 0], above[:, :-1] - above[:, 1:], above[:, -1]])
        return pa.StructArray.from_arrays(
            [pa.array(above[:, 0] >= min_chance), pa.array(single.argmax(1), pa.int32()),
             pa.array(above.sum(1)), pa.array(above[:, 0])],
            ["toxic", "grade", "severity", "chance"])

    return F.arrow_udf(grade, RESULT).asNondeterministic()
