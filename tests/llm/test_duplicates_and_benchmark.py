"""Near duplicates and benchmark passages against brute force, on small made-up texts."""

import itertools
import random
import re

import numpy as np
import pytest

from eventide.llm import near_duplicates
from eventide.llm.components import connected
from eventide.llm.decontamination import with_passages, without_passages

WORDS = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = str.maketrans({chr(65 + i): chr(97 + i) for i in range(26)})


def words(text):
    return WORDS.findall((text or "").translate(LOWER))


def shingles(text):
    found = words(text)
    return {tuple(found[i:i + 5]) for i in range(len(found) - 4)} or ({tuple(found)} if found else set())


def varied_texts():
    """Copies of three made-up texts with more and more words changed, and odd rows."""
    chance = random.Random(5)
    texts = []
    for base in range(3):
        source = [f"w{base}x{chance.randrange(60)}" for _ in range(120)]
        for changes in (0, 0, 1, 1, 2, 2, 3, 4, 6, 9):
            copy = list(source)
            for _ in range(changes):
                copy[chance.randrange(len(copy))] = f"new{chance.randrange(10**6)}"
            texts.append(" ".join(copy))
    return [*texts, None, "", "...", "two words", "Two, words!", "one"]


@pytest.mark.parametrize("block", [near_duplicates.BLOCK_TEXTS, 3])
def test_classes_and_links(spark, monkeypatch, block):
    monkeypatch.setattr(near_duplicates, "BLOCK_TEXTS", block)
    texts = varied_texts()
    docs = spark.createDataFrame([(i, text, i) for i, text in enumerate(texts)], "doc_id bigint, text string, root bigint")
    rows = {row.doc_id: row for row in near_duplicates.duplicate_classes(docs).collect()}
    sets = [shingles(text) for text in texts]
    near = {(i, j) for i, a in enumerate(sets) for j, b in enumerate(sets) if a and b and len(a & b) >= 0.8 * len(a | b)}
    labels = list(range(len(texts)))
    for _ in texts:
        labels = [min([labels[i], *(labels[j] for j in range(len(texts)) if (i, j) in near)]) for i in range(len(texts))]
    for i, own in enumerate(sets):
        different = {frozenset(sets[j]) for j in range(len(texts)) if (i, j) in near and sets[j] != own}
        assert (rows[i].class_id, rows[i].n_links) == (labels[i], len(different))
        assert rows[i].n_copies == max(1, sum(bool(own) and own == other for other in sets))
    kept = near_duplicates.without_duplicates(docs)
    assert kept.columns == docs.columns
    assert {row.doc_id for row in kept.collect()} == set(labels)


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id bigint, text string")
    assert near_duplicates.duplicate_classes(docs).count() == 0


def test_prefixes_shorten_until_the_target_recall():
    longest = near_duplicates.PATH_LENGTH
    without_evidence = near_duplicates.shortened(longest, {}, 0.8, 0.999)
    assert near_duplicates.chance_found(0.8, without_evidence) >= 0.999 > near_duplicates.chance_found(0.8, without_evidence + 1)
    assert near_duplicates.shortened(longest, {0.95: 10_000}, 0.8, 0.999) == longest
    assert near_duplicates.shortened(longest, {0.95: 10_000, 0.8: 1_000}, 0.8, 0.999) == longest - 1
    assert near_duplicates.shortened(longest, {0.8: 10_000}, 0.8, 0.999) == without_evidence


def test_neighbours_hold_every_common_prefix(spark):
    """Made-up paths over many partitions: texts hang together just as their prefixes say."""
    chance = random.Random(3)
    texts = {key: [[chance.randrange(2) for _ in range(near_duplicates.PATH_LENGTH)] for _ in range(near_duplicates.TREES)] for key in range(40)}
    rows = [(key, b"".join(np.array([tree, *path], np.uint16).tobytes() for tree, path in enumerate(paths))) for key, paths in texts.items()]
    near = near_duplicates.neighbours(spark.createDataFrame(rows, "text_key bigint, paths binary"), 6).collect()
    for length in (6, 8, 10):
        for tree in range(near_duplicates.TREES):
            for a, b in itertools.combinations(texts, 2):
                if texts[a][tree][:length] == texts[b][tree][:length]:
                    assert joined(near, length, a) == joined(near, length, b)
    for row in near:
        assert any(a[:row.common] == b[:row.common] for a, b in zip(texts[row.text_key], texts[row.neighbour], strict=True))


def joined(near, length, start):
    """The texts that hang together with one of them."""
    found, before = {start}, 0
    while len(found) > before:
        before = len(found)
        for row in near:
            if row.common >= length and found & {row.text_key, row.neighbour}:
                found |= {row.text_key, row.neighbour}
    return found


def test_connected_follows_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(20, 60)] + [(5, 3), (3, 3), (None, 4)], "a bigint, b bigint")
    assert {(row.node, row.root) for row in connected(links).collect()} == {(i, 20) for i in range(21, 61)} | {(5, 3)}


ITEMS = [
    (1, "Alpha beta gamma delta epsilon zeta eta theta iota kappa lambda mu"), (2, "beta gamma delta epsilon zeta eta theta iota kappa lambda"),
    (10, "short item"), (11, None), (12, "?!"), (None, "nobody"), (1, "Alpha beta gamma delta epsilon zeta eta theta iota kappa lambda mu"),
]
DOCUMENTS = [
    "x ALPHA, beta gamma-delta epsilon zeta eta theta iota kappa! y", "beta gamma delta epsilon zeta eta theta iota kappa lambda mu nu",
    "alpha beta gamma delta epsilon zeta eta theta iota", "a short. item here", "ünï short\nitem short item nobody", None, "", "short", "item short",
    "a b c d e f g h i j k l m n o p q r s t u v w beta gamma delta epsilon zeta eta theta iota kappa lambda é x y z",
]


@pytest.mark.parametrize("block", [200_000, 8])
def test_passages_match_every_window(spark, block):
    docs = spark.createDataFrame([(i, text, "x") for i, text in enumerate(DOCUMENTS)], "doc_id bigint, text string, items string")
    benchmark = spark.createDataFrame(ITEMS, "item_id bigint, text string")
    rows = with_passages(docs, benchmark, "found", block_words=block).collect()
    for row in rows:
        own, hit, items = words(row.text), set(), set()
        for item_id, text in ITEMS:
            item = words(text)
            size = min(10, len(item))
            windows = {tuple(item[i:i + size]) for i in range(len(item) - size + 1)} if item else set()
            for i in range(len(own) - size + 1):
                if tuple(own[i:i + size]) in windows:
                    hit.update(range(i, i + size))
                    items.add(item_id)
        assert (row.found.n_words, row.found.n_hit) == (len(own), len(hit)), row.text
        assert row.found["items"] == sorted(str(x) for x in items if x is not None)
        inside = [word for a, b in zip(row.found.starts, row.found.ends, strict=True) for word in words(row.text[a:b])]
        assert inside == [own[i] for i in sorted(hit)]


def test_passages_are_cut_and_clean_documents_stay(spark):
    docs = spark.createDataFrame(list(enumerate(DOCUMENTS)), "doc_id bigint, text string")
    benchmark = spark.createDataFrame(ITEMS[:2], "item_id bigint, text string")
    rest = {row.doc_id: row.text for row in without_passages(docs, benchmark).collect()}
    assert set(range(len(DOCUMENTS))) - set(rest) == {0, 1}
    assert rest[9] == "a b c d e f g h i j k l m n o p q r s t u v w \n é x y z"
    assert all(rest[i] == DOCUMENTS[i] for i in range(2, 9))


def test_empty_benchmark(spark):
    docs = spark.createDataFrame(list(enumerate(DOCUMENTS)), "doc_id bigint, text string")
    benchmark = spark.createDataFrame([], "item_id bigint, text string")
    assert without_passages(docs, benchmark).count() == len(DOCUMENTS)


def test_long_texts_with_many_passages(spark):
    """A text with thousands of short passages is searched and cut in one go."""
    benchmark = spark.createDataFrame([("a", "näive words stand here"), ("b", "other item")], "item_id string, text string")
    text = "Näive words stand here, é filler text and more of it. ".replace("Näive", "näive") * 20_000
    docs = spark.createDataFrame([(1, text), (2, "clean")], "doc_id bigint, text string")
    for block_words in (3, 100):
        found = with_passages(docs, benchmark, "found", block_words=block_words).filter("doc_id = 1").first().found
        assert (found.n_hit, len(found.starts)) == (80_000, 20_000)
        assert all(text[start:end] == "näive words stand here" for start, end in zip(found.starts, found.ends, strict=True))
    rows = {row.doc_id: row.text for row in without_passages(docs, benchmark, max_coverage=0.9).collect()}
    assert rows == {1: text.replace("näive words stand here", "\n"), 2: "clean"}
