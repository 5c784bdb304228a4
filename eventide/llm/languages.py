"""Language identification by unigram piece models that sum over all segmentations.

Every language has probabilities for the pieces of one fixed public
vocabulary.  A word's probability is the sum over all ways to cut it into
pieces, by the forward algorithm; expectation-maximisation over the same sums
fits the piece probabilities.  A text's words multiply.  All words of a batch
advance together, one byte at a time, and scores of known words are kept.
A word that no piece of the vocabulary crosses at some place is the product of its two parts,
so even long runs of letters without spaces are done in short steps.
"""

from __future__ import annotations

import base64
from collections.abc import Callable
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventide.llm.text_bytes import TextBytes, byte_class, text_slices

#: ASCII letters and every byte of a character beyond ASCII.
LETTERS = byte_class(b"abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ" + bytes(range(128, 256)))
#: Documents of each language that its model is fitted on, at most.
SAMPLE_ROWS = 300
#: Bytes of new words that are segmented together; a longer word goes alone.
GROUP_BYTES = 1 << 18
ROUNDS = 6
#: Pseudo-count of every piece in every language.
SMOOTHING = 0.01
#: Words whose scores a worker keeps; the store starts afresh beyond it.
MAX_WORDS = 1_000_000
UNKNOWN = "und"

RESULT = "struct<lang_pred: string, score: double>"


def read_pieces(path: str) -> list[bytes]:
    """Pieces of a rank file (base64 piece and rank on each line) that can lie within a lower-case word."""
    with open(path, "rb") as lines:
        pieces = {base64.b64decode(line.split()[0]) for line in lines if line.strip()}
    pieces |= {bytes([value]) for value in range(256)}
    inside = LETTERS & ~byte_class(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ")
    return sorted(piece for piece in pieces if all(inside[value] for value in piece))


def spelled_pieces(pieces: list[bytes]) -> np.ndarray:
    """Hash, number and length of each piece, in order of the hashes."""
    text = TextBytes(pieces)
    vocabulary = np.zeros(len(pieces), [("hash", np.uint64), ("number", np.int32), ("length", np.int32)])
    vocabulary["hash"], vocabulary["number"], vocabulary["length"] = text.hashes(text.begins, text.ends), np.arange(len(pieces)), text.ends - text.begins
    return np.sort(vocabulary, order="hash")


def summed(values: np.ndarray, firsts: np.ndarray) -> np.ndarray:
    """The logarithms of the sums of neighbouring rows of logarithms; each group begins at one of ``firsts``."""
    highest = np.maximum.reduceat(values, firsts)
    sizes = np.diff(np.append(firsts, len(values)))
    return highest + np.log(np.add.reduceat(np.exp(values - np.repeat(highest, sizes, axis=0)), firsts))


@dataclass
class Lattice:
    """All places at which pieces of the vocabulary lie within some words.

    The words' bytes are numbered through.  A part of a word begins at each
    byte that no piece crosses from the left.
    """

    #: Of each piece found: its first and last byte, and its number in the vocabulary.
    first: np.ndarray
    last: np.ndarray
    piece: np.ndarray
    #: Of each byte: the first byte of its part, and the word that it belongs to.
    begin: np.ndarray
    word: np.ndarray

    @classmethod
    def of(cls, text: TextBytes, starts: np.ndarray, ends: np.ndarray, vocabulary: np.ndarray) -> Lattice:
        """The lattice of byte ranges of a text."""
        lengths = ends - starts
        word = np.repeat(np.arange(len(starts)), lengths)
        offsets = np.cumsum(lengths) - lengths
        places = np.arange(len(word)) + (starts - offsets)[word]
        room = ends[word] - places
        found = []
        for size in np.unique(vocabulary["length"]).tolist():
            listed = vocabulary[vocabulary["length"] == size]
            fits = np.flatnonzero(room >= size)
            wanted = text.hashes(places[fits], places[fits] + size)
            at = np.searchsorted(listed["hash"], wanted)
            at[at == len(listed)] = 0
            known = listed["hash"][at] == wanted
            found.append((fits[known], fits[known] + size - 1, listed["number"][at[known]]))
        first, last, piece = (np.concatenate(x) if x else np.zeros(0, np.int64) for x in (list(zip(*found, strict=True)) or [(), (), ()]))
        n = len(word)
        crossed = np.cumsum(np.bincount(first + 1, minlength=n + 1)[:n + 1] - np.bincount(last + 1, minlength=n + 1)[:n + 1])[:n] > 0
        begin = np.maximum.accumulate(np.where(crossed, 0, np.arange(n)))
        return cls(first, last, piece, begin, word)

    def _steps(self, order: np.ndarray, level: np.ndarray) -> list[np.ndarray]:
        """The pieces in ``order``, cut where their ``level`` changes."""
        return np.split(order, np.flatnonzero(np.diff(level[order])) + 1) if len(order) else []

    def forward(self, chances: np.ndarray) -> np.ndarray:
        """Up to each byte, the log-probability of all segmentations of its part, in each language."""
        reached = np.zeros((len(self.word) + 1, chances.shape[1]))  # the last row stands before every part
        level = self.last - self.begin[self.last]
        before = np.where(self.first == self.begin[self.first], -1, self.first - 1)
        for some in self._steps(np.lexsort((self.last, level)), level):
            firsts = np.flatnonzero(np.diff(self.last[some], prepend=-1))
            reached[self.last[some][firsts]] = summed(reached[before[some]] + chances[self.piece[some]], firsts)
        return reached

    def _part_ends(self) -> np.ndarray:
        return np.flatnonzero(np.append(self.begin[1:] != self.begin[:-1], True)) if len(self.begin) else np.zeros(0, np.int64)

    def totals(self, chances: np.ndarray, words: int) -> np.ndarray:
        """The log-probability of every word, in each language."""
        ends = self._part_ends()
        parts = self.forward(chances)[ends]
        return np.stack([np.bincount(self.word[ends], parts[:, k], words) for k in range(chances.shape[1])], 1)

    def expected(self, chances: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Expected uses of each piece in each language; ``weights[i]`` says how often word ``i`` occurs in each."""
        reached, ends = self.forward(chances), self._part_ends()
        end = ends[np.searchsorted(ends, self.first)]
        left = np.zeros_like(reached)  # from each byte to the end of its part; the last row stands after every part
        level = end - self.first
        after = np.where(self.last == end, -1, self.last + 1)
        for some in self._steps(np.lexsort((self.first, level)), level):
            firsts = np.flatnonzero(np.diff(self.first[some], prepend=-1))
            left[self.first[some][firsts]] = summed(left[after[some]] + chances[self.piece[some]], firsts)
        before = np.where(self.first == self.begin[self.first], -1, self.first - 1)
        used = np.exp(reached[before] + chances[self.piece] + left[after] - reached[end]) * weights[self.word[self.first]]
        return np.stack([np.bincount(self.piece, used[:, k], len(chances)) for k in range(chances.shape[1])], 1)


def word_groups(starts: np.ndarray, ends: np.ndarray) -> list[np.ndarray]:
    """The numbers of some words, in groups whose lattices take little memory."""
    return np.split(np.arange(len(starts)), np.flatnonzero(np.diff(np.cumsum(ends - starts) // GROUP_BYTES)) + 1)


@dataclass
class LanguageModel:
    languages: list[str]
    vocabulary: np.ndarray
    #: Log-probabilities of the pieces, a column for each language.
    chances: np.ndarray
    known: dict[int, int] = field(default_factory=dict)
    scores: np.ndarray = field(default_factory=lambda: np.zeros((0, 0)))

    def __getstate__(self) -> dict:
        return self.__dict__ | {"known": {}, "scores": np.zeros((0, len(self.languages)))}

    def log_chances(self, texts: list[bytes]) -> np.ndarray:
        """Log-probability of each text in each language."""
        text = TextBytes(texts)
        words = text.runs(LETTERS)
        distinct, first, places = np.unique(words.hashes, return_index=True, return_inverse=True)
        if len(self.known) > MAX_WORDS:
            self.known, self.scores = {}, self.scores[:0]
        rows = np.array([self.known.get(word, -1) for word in distinct.tolist()], int)
        new = np.flatnonzero(rows < 0)
        starts, ends = words.starts[first[new]], words.ends[first[new]]
        scores = np.zeros((len(new), len(self.languages)))
        for some in word_groups(starts, ends):
            scores[some] = Lattice.of(text, starts[some], ends[some], self.vocabulary).totals(self.chances, len(some))
        rows[new] = len(self.scores) + np.arange(len(new))
        self.known.update(zip(distinct[new].tolist(), rows[new].tolist(), strict=True))
        self.scores = np.concatenate([self.scores.reshape(-1, len(self.languages)), scores])
        totals = np.concatenate([np.zeros((1, len(self.languages))), np.cumsum(self.scores[rows[places]], axis=0)])
        return totals[words.last] - totals[words.first]


def train_languages(docs: DataFrame, pieces: list[bytes], *, sample_rows: int = SAMPLE_ROWS) -> LanguageModel:
    """Fit piece probabilities to documents with a ``lang``; rows without text or language are left out."""
    usable = docs.filter("text is not null and lang is not null and doc_id is not null")
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = usable.select("doc_id", "lang", F.row_number().over(order).alias("nth")).filter(F.col("nth") <= sample_rows)
    sample = usable.select("doc_id", "text").join(F.broadcast(chosen.select("doc_id", "lang")), "doc_id").select(
        "doc_id", "lang", F.encode("text", "UTF-8").alias("text")).collect()
    sample.sort(key=lambda row: (row.lang, row.doc_id))
    languages = sorted({row.lang for row in sample})

    vocabulary = spelled_pieces(pieces)
    if not sample:
        return LanguageModel([], vocabulary, np.zeros((len(pieces), 0)))
    text = TextBytes([bytes(row.text) for row in sample])
    words = text.runs(LETTERS)
    _, first, places = np.unique(words.hashes, return_index=True, return_inverse=True)
    spoken = np.searchsorted(np.array(languages), np.array([row.lang for row in sample]))[words.owners()]
    counts = np.bincount(places * len(languages) + spoken, minlength=len(first) * len(languages)).reshape(len(first), -1)
    starts, ends = words.starts[first], words.ends[first]
    lattices = [(Lattice.of(text, starts[some], ends[some], vocabulary), counts[some]) for some in word_groups(starts, ends)]
    chances = np.full((len(pieces), len(languages)), -np.log(len(pieces)))
    for _ in range(ROUNDS):
        uses = sum(lattice.expected(chances, spoken) for lattice, spoken in lattices) + SMOOTHING
        chances = np.log(uses / uses.sum(axis=0))
    return LanguageModel(languages, vocabulary, chances)


def detect_language(model: LanguageModel) -> Callable[..., Column]:
    """A function of a text column that returns the likeliest language and its probability.

    A text that is NULL or has no letters is ``und`` with score 0, and so is
    every text when the model has seen no language.
    """

    def detect(texts: pa.Array) -> pa.Array:
        names: list[str] = []
        scores: list[float] = []
        for part in text_slices(texts):
            if not model.languages:
                names += [UNKNOWN] * len(part)
                scores += [0.0] * len(part)
                continue
            chances = model.log_chances(part)
            best = chances.argmax(axis=1)
            score = 1 / np.exp(chances - chances.max(axis=1, keepdims=True)).sum(axis=1)
            for text, language, value in zip(part, best.tolist(), score.tolist(), strict=True):
                # bytes.lower() and upper() change ASCII letters alone.
                worded = text.upper() != text.lower() or any(map(str.isalpha, text.decode()))
                names.append(model.languages[language] if worded else UNKNOWN)
                scores.append(value if worded else 0.0)
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores, pa.float64())], ["lang_pred", "score"])

    return F.arrow_udf(detect, RESULT).asNondeterministic()
