"""Benchmark passages in documents, found with a suffix automaton of the benchmark.

The automaton holds every word sequence of the benchmark items.  A document's
words run through it once, and at each word it knows the longest sequence
ending there that some item holds.  Where that is at least a window long, the
words belong to a benchmark passage.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.llm.array_blocks import without_ranges
from eventide.llm.storage import free_name, written
from eventide.llm.text_bytes import ALPHANUMERIC, TextBytes, covered, text_slices

WINDOW = 10
#: Documents with a larger share of benchmark words are dropped, others lose those words.
MAX_COVERAGE = 0.5
#: Words of benchmark text in one automaton; a larger benchmark is read in several.
BLOCK_WORDS = 200_000

PASSAGES = "struct<n_words: bigint, n_hit: bigint, items: array<string>, starts: array<bigint>, ends: array<bigint>>"
_PASSAGES = pa.struct([
    ("n_words", pa.int64()), ("n_hit", pa.int64()), ("items", pa.list_(pa.string())),
    ("starts", pa.list_(pa.int64())), ("ends", pa.list_(pa.int64())),
])


@dataclass
class SuffixAutomaton:
    """All word sequences of some items, with the items that each window occurs in.

    Items shorter than a window count as windows of their own length.
    """

    window: int = WINDOW
    steps: list[dict[int, int]] = field(default_factory=lambda: [{}])
    links: list[int] = field(default_factory=lambda: [-1])
    lengths: list[int] = field(default_factory=lambda: [0])
    #: By state and length: the items in which that window, ending in that state, occurs.
    found: dict[tuple[int, int], set[str]] = field(default_factory=dict)
    #: For each state, the lengths of windows that it ends, with their states.
    ends: dict[int, list[tuple[int, int]]] = field(default_factory=dict)
    vocabulary: np.ndarray = field(default_factory=lambda: np.zeros(0, np.uint64))
    shortest: int = WINDOW

    @classmethod
    def of(cls, items: Iterable[tuple[str, bytes]], window: int = WINDOW) -> SuffixAutomaton:
        """Build from item ids and texts."""
        automaton = cls(window)
        names, texts = zip(*items, strict=True) if items else ((), ())
        words = TextBytes(texts).runs(ALPHANUMERIC)
        automaton.vocabulary = np.unique(words.hashes)
        ids = np.searchsorted(automaton.vocabulary, words.hashes).tolist()
        sequences = {}
        for name, first, last in zip(names, words.first.tolist(), words.last.tolist(), strict=True):
            if first < last:
                sequences.setdefault(tuple(ids[first:last]), set()).add(name)
        for sequence in sequences:
            automaton._add(sequence)
        for sequence, owners in sequences.items():
            size = min(window, len(sequence))
            automaton.shortest = min(automaton.shortest, size)
            for end, state, length in automaton.walk(sequence):
                if end >= size:
                    state = automaton._holder(state, size)
                    automaton.found.setdefault((state, size), set()).update(owners)
        for state, size in automaton.found:
            automaton.ends.setdefault(state, []).append((size, state))
        return automaton

    def _add(self, sequence: tuple[int, ...]) -> None:
        last = 0
        for word in sequence:
            if word in self.steps[last]:
                known = self.steps[last][word]
                last = known if self.lengths[known] == self.lengths[last] + 1 else self._split(last, word, known)
                continue
            state = self._state({}, self.lengths[last] + 1, 0)
            while last != -1 and word not in self.steps[last]:
                self.steps[last][word] = state
                last = self.links[last]
            if last != -1:
                known = self.steps[last][word]
                exact = self.lengths[known] == self.lengths[last] + 1
                self.links[state] = known if exact else self._split(last, word, known)
            last = state

    def _state(self, steps: dict[int, int], length: int, link: int) -> int:
        self.steps.append(steps)
        self.lengths.append(length)
        self.links.append(link)
        return len(self.steps) - 1

    def _split(self, before: int, word: int, known: int) -> int:
        """A copy of ``known`` for the sequences that are no longer than those of ``before`` and one word."""
        copy = self._state(dict(self.steps[known]), self.lengths[before] + 1, self.links[known])
        self.links[known] = copy
        while before != -1 and self.steps[before].get(word) == known:
            self.steps[before][word] = copy
            before = self.links[before]
        return copy

    def _holder(self, state: int, size: int) -> int:
        """The state of the last ``size`` words of a longer match."""
        while self.lengths[self.links[state]] >= size:
            state = self.links[state]
        return state

    def walk(self, sequence: Iterable[int]) -> Iterator[tuple[int, int, int]]:
        """After each word: words read, state, and length of the longest match that ends here."""
        state = length = 0
        steps, links, lengths = self.steps, self.links, self.lengths
        for end, word in enumerate(sequence, 1):
            while state and word not in steps[state]:
                state = links[state]
                length = lengths[state]
            if word in steps[state]:
                state = steps[state][word]
                length += 1
            yield end, state, length

    def windows(self, sequence: Iterable[int]) -> Iterator[tuple[int, int, set[str]]]:
        """Where windows of items occur in a word sequence (start, end), and in which items."""
        for end, state, length in self.walk(sequence):
            while length >= self.shortest:
                for size, holder in self.ends.get(state, ()):
                    if size <= length:
                        yield end - size, end, self.found[holder, size]
                state = self.links[state]
                length = self.lengths[state]

    def passages(self, texts: list[bytes], earlier: list[dict] | None = None) -> Iterator[dict]:
        """Per text: words, words within windows, item ids, and passages in code points.

        ``earlier`` holds the results for the same texts from other automata, to be joined.
        """
        text = TextBytes(texts)
        words = text.runs(ALPHANUMERIC)
        known = np.searchsorted(self.vocabulary, words.hashes)
        known[known == len(self.vocabulary)] = 0
        inside = self.vocabulary[known] == words.hashes if len(self.vocabulary) else np.zeros(len(known), bool)
        # Only runs of benchmark words that are long enough for a window go through the automaton.
        owners = words.owners()
        joined = inside[1:] & inside[:-1] & (owners[1:] == owners[:-1])
        firsts = np.flatnonzero(inside & ~np.concatenate([[False], joined])[:len(inside)])
        lasts = np.flatnonzero(inside & ~np.concatenate([joined, [False]])[:len(inside)]) + 1
        long = lasts - firsts >= self.shortest
        # Code points up to each byte.
        characters = np.concatenate([[0], np.cumsum((text.data & 0xC0) != 0x80)])
        hits: dict[int, list[tuple[int, int, set[str]]]] = {}
        for first, last in zip(firsts[long].tolist(), lasts[long].tolist(), strict=True):
            at = int(words.first[owners[first]])
            found = [(first + start - at, first + end - at, items)
                     for start, end, items in self.windows(known[first:last].tolist())]
            hits.setdefault(int(owners[first]), []).extend(found)
        for i in range(len(texts)):
            row = {"n_words": int(words.counts[i]), "n_hit": 0, "items": [], "starts": [], "ends": []}
            row |= earlier[i] if earlier else {}
            if hits.get(i):
                starts, ends = (characters[x[words.first[i]:words.last[i]]] - characters[text.begins[i]] for x in (words.starts, words.ends))
                flags = covered(len(starts), *(np.array([x[k] for x in hits[i]]) for k in (0, 1)))
                if row["starts"]:
                    flags |= covered(len(starts), np.searchsorted(starts, row["starts"]), np.searchsorted(ends, row["ends"], side="right"))
                edges = np.flatnonzero(np.diff(np.concatenate([[False], flags, [False]])))
                row |= {
                    "n_hit": int(flags.sum()),
                    "items": sorted({name for x in hits[i] for name in x[2] if name is not None} | set(row["items"])),
                    "starts": starts[edges[::2]].tolist(),
                    "ends": ends[edges[1::2] - 1].tolist(),
                }
            yield row


def _blocks(benchmark: DataFrame, block_words: int) -> Iterator[list[tuple[str | None, bytes]]]:
    """Items in lists of about ``block_words`` words; there is at least one list."""
    items: list[tuple[str | None, bytes]] = []
    size = 0
    rows = benchmark.select(F.col("item_id").cast("string"), F.encode("text", "UTF-8").alias("text")).filter("text is not null")
    for row in rows.toLocalIterator():
        text = bytes(row.text)
        n_words = int(TextBytes([text]).runs(ALPHANUMERIC).counts[0])
        if items and size + n_words > block_words:
            yield items
            items, size = [], 0
        items.append((row.item_id, text))
        size += n_words
    yield items


def _search(automaton: SuffixAutomaton) -> Callable[..., Column]:
    def search(texts: pa.Array, earlier: pa.Array) -> pa.Array:
        rows: list[dict] = []
        for part in text_slices(texts):
            before = earlier.slice(len(rows), len(part)).to_pylist() if earlier.null_count == 0 else None
            rows.extend(automaton.passages(part, before))
        return pa.array(rows, _PASSAGES)

    return F.arrow_udf(search, PASSAGES).asNondeterministic()


def with_passages(docs: DataFrame, benchmark: DataFrame, column: str, *, window: int = WINDOW,
                  block_words: int = BLOCK_WORDS) -> DataFrame:
    """Add a column with each document's benchmark passages: a struct of word counts, items and ranges.

    Words are runs of ASCII letters and digits and of other characters beyond
    ASCII; only A to Z are lower-cased.  ``n_hit`` counts words within any
    occurrence of ``window`` consecutive words of an item, or of a whole
    shorter item.  ``starts`` and ``ends`` are the passages in code points.
    NULL texts have no words, and items with a NULL id are found but not
    listed.  A benchmark of more than ``block_words`` words is searched in
    blocks, with the table written between them, so a task holds one automaton.
    """
    for number, items in enumerate(_blocks(benchmark, block_words)):
        automaton = SuffixAutomaton.of(items, window)
        if number:
            docs = written(docs, "passages")
        earlier = F.col(column) if number else F.lit(None).cast(PASSAGES)
        docs = docs.withColumn(column, _search(automaton)("text", earlier))
    return docs


def without_passages(docs: DataFrame, benchmark: DataFrame, *, max_coverage: float = MAX_COVERAGE) -> DataFrame:
    """Cut benchmark passages out of the documents, with the columns as before.

    A line break takes the place of a passage.  A document that consists of
    benchmark words by more than ``max_coverage`` is dropped.
    """
    name = free_name(docs, "passages")
    found = with_passages(docs, benchmark, name)
    kept = found.filter(F.col(f"{name}.n_hit") <= max_coverage * F.col(f"{name}.n_words"))
    rest = without_ranges(F.col("text"), F.col(f"{name}.starts"), F.col(f"{name}.ends"))
    return kept.withColumn("text", F.when(F.col(f"{name}.n_hit") > 0, rest).otherwise(F.col("text"))).select(*docs.columns)
