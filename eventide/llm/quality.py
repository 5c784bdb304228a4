"""Quality rules: plain counts first, then a classifier trained on labelled documents.

The classifier is a logistic regression over hashed word and character
n-grams.  A document's feature values are the shares of each n-gram among
its n-grams of that kind, so long and short texts compare.  Scores become
probabilities by a fit on held-out labelled rows, and a fixed threshold on
them decides.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.llm.linear_model import Features, LinearModel, calibrate, fit, joined, labelled_sample, sigmoid
from eventide.llm.text_bytes import EXACT_CODES, NOT_SPACE, Runs, TextBytes, byte_class, count_between, covered, text_slices

DIMENSION_BITS = 18
#: Labelled documents that the classifier is fitted on, at most.
SAMPLE_ROWS = 2000
#: Documents less likely than this to be good are rejected.
MIN_QUALITY = 0.5
MIN_WORDS = 10
#: Of a document's words, the per cent that may lie in repeated five-word windows.
MAX_REPEATED_PERCENT = 20

WORD_SIZES = (1, 2)
CHARACTER_SIZES = (3, 4)
SYMBOLS = byte_class(b"#*$%&|<>")

RESULT = """struct<n_words: bigint, word_chars: bigint, n_symbols: bigint, n_dup_lines: bigint,
    n_repeat_words: bigint, base_failed: boolean, quality: double, kept: boolean>"""


@dataclass(frozen=True)
class QualityModel:
    model: LinearModel
    slope: float
    shift: float

    def chances(self, text: TextBytes, words: Runs) -> np.ndarray:
        """The probability of each text to be good."""
        score = np.zeros(len(text.begins))
        for hashes, first, last in ngrams(text, words):
            total = np.concatenate([[0], np.cumsum(self.model.weights[hashes], dtype=np.float64)])
            score += (total[last] - total[first]) / np.maximum(last - first, 1)
        return sigmoid(self.slope * score + self.shift)


def ngrams(text: TextBytes, words: Runs) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each kind of n-gram: hashed features, and where those of each text begin and end."""
    shift = np.uint64(64 - DIMENSION_BITS)
    for size in WORD_SIZES:
        firsts, hashes = words.windows(size)
        yield hashes >> shift, np.searchsorted(firsts, words.first), np.searchsorted(firsts, words.last)
    for size in CHARACTER_SIZES:
        starts = np.arange(1, max(len(text.data) - size, 1))
        first, last = text.begins - 1, np.maximum(text.begins, text.ends - size + 1) - 1
        # Texts shorter than the n-gram have none, and at the end of the batch they begin behind the last one.
        yield text.hashes(starts, starts + size) >> shift, np.minimum(first, len(starts)), np.minimum(last, len(starts))


def features(texts: list[bytes]) -> Features:
    """Shares of hashed n-grams in each text."""
    text = TextBytes(texts, EXACT_CODES)
    parts = []
    for hashes, first, last in ngrams(text, text.runs(NOT_SPACE)):
        counts = last - first
        places = np.repeat(first - np.concatenate([[0], np.cumsum(counts)[:-1]]), counts) + np.arange(counts.sum())
        rows = np.repeat(np.arange(len(texts)), counts)
        pairs, times = np.unique((rows << DIMENSION_BITS) + hashes[places].astype(np.int64), return_counts=True)
        rows = pairs >> DIMENSION_BITS
        parts.append((rows.astype(np.int32), (pairs & ((1 << DIMENSION_BITS) - 1)).astype(np.int32),
                      (times / counts[rows]).astype(np.float32)))
    return Features(*(np.concatenate(x) for x in zip(*parts, strict=True)), len(texts))


def train_quality(docs: DataFrame, labels: DataFrame, *, sample_rows: int = SAMPLE_ROWS) -> QualityModel:
    """Fit on labelled documents (``quality`` 1 good, 0 poor); every fourth calibrates.

    With no labels of one of the two kinds, every document passes as good.
    """
    sample = labelled_sample(docs, labels, "quality", sample_rows)
    good = np.array([grade > 0 for _, grade in sample], bool)
    if good.all() or not good.any():
        return QualityModel(LinearModel(np.zeros(1 << DIMENSION_BITS, np.float32), np.zeros(1)), 0.0, 20.0)
    known = joined([features([text for text, _ in sample[i:i + 200]]) for i in range(0, len(sample), 200)])
    frequent = np.bincount(known.columns, minlength=1 << DIMENSION_BITS) >= min(10, 1 + len(sample) // 100)
    inside = frequent[known.columns]
    known = Features(known.rows[inside], known.columns[inside], known.values[inside], known.n_rows)
    held = np.arange(len(sample)) % 4 == 3
    if len(set(good[held])) < 2 or len(set(good[~held])) < 2:
        held = np.ones(len(sample), bool)
        model = fit(known, good, dimensions=1 << DIMENSION_BITS)
    else:
        model = fit(known.take(~held), good[~held], dimensions=1 << DIMENSION_BITS)
    return QualityModel(model, *calibrate(model.scores(known.take(held)), good[held]))


def base_counts(text: TextBytes, words: Runs) -> dict[str, np.ndarray]:
    """Plain counts of each text; see ``judge_quality`` for their meaning."""
    starts_character = (text.data & 0xC0) != 0x80
    breaks = np.flatnonzero(text.data == 0x0A)
    line_starts, line_ends = breaks[:-1] + 1, breaks[1:]
    full = count_between(words.starts, line_starts, line_ends) > 0
    line_starts, line_ends = line_starts[full], line_ends[full]
    owners = np.searchsorted(text.begins, line_starts, side="right") - 1
    lines = np.stack([owners.astype(np.uint64), text.hashes(line_starts, line_ends)], 1)
    distinct = np.unique(lines, axis=0)[:, 0].astype(np.int64)

    firsts, windows = words.windows(5)
    windows = windows + words.owners()[firsts].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    ordered = np.sort(windows)
    repeated = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    firsts = firsts[np.isin(windows, repeated)] if len(repeated) else firsts[:0]
    in_repeats = np.flatnonzero(covered(len(words.starts), firsts, firsts + 5))
    return {
        "n_words": words.counts,
        "word_chars": text.per_text(starts_character & NOT_SPACE[text.data]),
        "n_symbols": text.per_text(SYMBOLS[text.data]),
        "n_dup_lines": np.bincount(owners, minlength=len(text.begins)) - np.bincount(distinct, minlength=len(text.begins)),
        "n_repeat_words": count_between(in_repeats, words.first, words.last),
    }


def judge_quality(model: QualityModel, *, min_quality: float = MIN_QUALITY) -> Callable[..., Column]:
    """A function of a text column that returns counts, quality and verdict as one struct.

    Words are runs of other characters than white space.  ``word_chars``
    counts their code points, ``n_symbols`` markup-like symbols,
    ``n_dup_lines`` lines with a word that equal an earlier line, and
    ``n_repeat_words`` words in five-word windows that occur twice or more.
    A text of fewer than 10 words, or with over 20% of its words in repeated
    windows, fails whatever the classifier says.  NULL reads as empty.
    """

    def judge(texts: pa.Array) -> pa.Array:
        parts: list[dict[str, np.ndarray]] = []
        for part in text_slices(texts):
            text = TextBytes(part, EXACT_CODES)
            words = text.runs(NOT_SPACE)
            counts = base_counts(text, words)
            failed = (counts["n_words"] < MIN_WORDS) | (
                100 * counts["n_repeat_words"] > MAX_REPEATED_PERCENT * counts["n_words"])
            chance = model.chances(text, words)
            parts.append(counts | {"base_failed": failed, "quality": chance, "kept": ~failed & (chance >= min_quality)})
        names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "quality", "kept")
        kinds = (*[pa.int64()] * 5, pa.bool_(), pa.float64(), pa.bool_())
        columns = [pa.array(np.concatenate([x[name] for x in parts]) if parts else [], kind)
                   for name, kind in zip(names, kinds, strict=True)]
        return pa.StructArray.from_arrays(columns, list(names))

    return F.arrow_udf(judge, RESULT).asNondeterministic()
