"""Linear models over hashed text features, fitted on a bounded sample.

One model covers both uses here.  Grades 0..k share one weight vector and
differ in ordered thresholds: P(grade >= j) = sigmoid(x.w - threshold_j).
With two grades this is logistic regression.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Features:
    """Sparse rows: ``values[i]`` of feature ``columns[i]`` in row ``rows[i]``."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    n_rows: int

    def take(self, kept: np.ndarray) -> Features:
        """The rows flagged in ``kept``, numbered anew."""
        inside = kept[self.rows]
        numbers = np.cumsum(kept) - 1
        return Features(numbers[self.rows[inside]], self.columns[inside], self.values[inside], int(kept.sum()))


@dataclass(frozen=True)
class LinearModel:
    weights: np.ndarray
    thresholds: np.ndarray

    def scores(self, features: Features) -> np.ndarray:
        return np.bincount(features.rows, features.values * self.weights[features.columns], features.n_rows)

    def chances(self, scores: np.ndarray) -> np.ndarray:
        """P(grade >= j) for j = 1, 2, ... in columns."""
        return sigmoid(scores[:, None] - self.thresholds)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -500, 500)))


def fit(features: Features, grades: np.ndarray, *, dimensions: int, levels: int = 0, penalty: float = 1e-4, steps: int = 150,
        rate: float = 0.3, raising_only: bool = False) -> LinearModel:
    """Fit by gradient descent with per-weight step sizes; grades weigh alike whatever their frequency.

    There are ``levels`` grades above zero, or as many as occur if that is more.
    ``raising_only`` keeps weights from falling below zero, for features that
    may speak for a higher grade but never against it.
    """
    grades = np.asarray(grades, int)
    levels = max(levels, int(grades.max(initial=0))) if len(grades) else 0
    used, columns = np.unique(features.columns, return_inverse=True)
    weights = np.zeros(len(used))
    thresholds = np.arange(max(levels, 1), dtype=float)
    if levels:
        above = grades[:, None] >= np.arange(1, levels + 1)
        balance = 1 / np.bincount(grades, minlength=levels + 1).clip(1)[grades]
        balance /= balance.sum()
        moments = [np.zeros(len(used)), np.zeros(len(used)), np.zeros(levels), np.zeros(levels)]
        for step in range(1, steps + 1):
            score = np.bincount(features.rows, features.values * weights[columns], features.n_rows)
            error = (sigmoid(score[:, None] - thresholds) - above) * balance[:, None]
            slope = np.bincount(columns, features.values * error.sum(1)[features.rows], len(used)) + penalty * weights
            for k, (target, gradient) in enumerate(((weights, slope), (thresholds, -error.sum(0)))):
                mean, square = moments[2 * k], moments[2 * k + 1]
                mean += 0.1 * (gradient - mean)
                square += 0.01 * (gradient ** 2 - square)
                target -= rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-9)
            thresholds.sort()
            if raising_only:
                weights.clip(0, out=weights)
    full = np.zeros(dimensions, np.float32)
    full[used] = weights
    return LinearModel(full, thresholds)


def calibrate(scores: np.ndarray, positive: np.ndarray, steps: int = 50) -> tuple[float, float]:
    """Slope and shift that turn scores into probabilities, by Newton steps on held-out rows.

    The targets are drawn in by one row on either side, which keeps the slope
    finite when the scores part the two classes completely.
    """
    n = int(positive.sum())
    target = np.where(positive, (n + 1) / (n + 2), 1 / (len(positive) - n + 2))
    scale = float(scores.std()) or 1.0
    inputs = np.column_stack([scores / scale, np.ones(len(scores))])
    slope = np.zeros(2)
    for _ in range(steps):
        chance = sigmoid(inputs @ slope)
        curve = (inputs * (chance * (1 - chance))[:, None]).T @ inputs + 1e-3 * np.eye(2)
        slope += np.linalg.solve(curve, inputs.T @ (target - chance) - 1e-3 * slope)
    return float(slope[0] / scale), float(slope[1])


def best_cut(scores: np.ndarray, positive: np.ndarray, false_alarm_cost: float) -> float:
    """The score that best parts the classes: most positives above it, less the cost of the others' share."""
    order = np.argsort(-scores, kind="stable")
    ordered, hits = scores[order], positive[order]
    worth = np.cumsum(hits) / hits.sum() - false_alarm_cost * np.cumsum(~hits) / (~hits).sum()
    ends = np.flatnonzero(np.append(ordered[1:] < ordered[:-1], True))
    at = int(ends[worth[ends].argmax()])
    return float(ordered[at] + ordered[min(at + 1, len(ordered) - 1)]) / 2


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, rows: int) -> list[tuple[bytes, int]]:
    """Texts and labels of at most ``rows`` labelled documents, chosen by a hash of their ids.

    The bound keeps model fitting on one machine.  Rows without a label, an
    id or a text are left out.
    """
    usable = labels.select(F.col("doc_id"), F.col(label).cast("int").alias("grade")).dropna()
    chosen = usable.orderBy(F.xxhash64("doc_id"), "doc_id", "grade").limit(rows)
    texts = docs.select("doc_id", "text").dropna().join(chosen, "doc_id").select(
        "doc_id", F.encode("text", "UTF-8").alias("text"), "grade")
    return [(bytes(row.text), row.grade) for row in sorted(texts.collect(), key=lambda row: (row.doc_id, row.text))]


def joined(parts: list[Features]) -> Features:
    """Rows of several feature sets, one after the other."""
    offsets = np.cumsum([0, *(part.n_rows for part in parts)])
    return Features(
        np.concatenate([part.rows + at for part, at in zip(parts, offsets, strict=False)] or [np.zeros(0, int)]),
        np.concatenate([part.columns for part in parts] or [np.zeros(0, int)]),
        np.concatenate([part.values for part in parts] or [np.zeros(0)]),
        int(offsets[-1]),
    )
