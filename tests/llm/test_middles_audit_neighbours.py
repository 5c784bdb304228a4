"""Moved middles, filter audits and nearest neighbours against brute force, on small made-up rows."""

import hashlib
import re
from collections import Counter
from itertools import permutations

import numpy as np
import pytest
from pyspark.sql import functions as F

from eventide.llm import filter_audit, middle_filling, vantage_trees

TEXTS = [
    (1, "one\ntwo\nthree\nfour"), (2, None), (3, ""), (4, "\n\n\n"), (5, "é\r\n漢字 😀\nlast\n"), (6, "holds <M> a mark\nx"), (7, "same\ntext"),
    (7, "same\ntext"), (8, "line of a long text\n" * 40_000), (9, "<<P\n<S\nM>"), (None, "no\nid\nhere"), (10, "one unit"),
]


def moved_by_hand(doc_id, text, percent):
    text = text or ""
    digest = hashlib.sha256(f"7:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    one, two, three, four = (int(digest[i:i + 8], 16) for i in range(0, 32, 8))
    lines = re.findall(r"[^\n]*\n|[^\n]+", text)
    begin, end = sorted((one % (len(lines) + 1), two % (len(lines) + 1)))
    prefix, middle, suffix = "".join(lines[:begin]), "".join(lines[begin:end]), "".join(lines[end:])
    if not text or re.search("<[PSM]>", text) or three % 100 >= percent:
        return len(lines), "plain", None, None, text
    if four % 100 < 50:
        return len(lines), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(lines), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


@pytest.mark.parametrize("percent", [100, 50])
def test_middles_move_and_come_back(spark, percent):
    docs = spark.createDataFrame([(*row, "mine", 1) for row in TEXTS], "doc_id bigint, text string, form string, cuts int")
    moved = middle_filling.move_middles(docs, percent=percent)
    assert moved.columns == [*docs.columns, "moved"]
    rows = moved.withColumn("back", middle_filling.restored(F.col("moved.output"), F.col("moved.form"))).collect()
    assert len(rows) == len(TEXTS)
    for row in rows:
        assert tuple(row.moved) == moved_by_hand(row.doc_id, row.text, percent)
        assert row.back == (row.text or "")
        assert (row.form, row.cuts) == ("mine", 1)
    assert middle_filling.move_middles(docs.limit(0)).count() == 0


def test_other_units(spark):
    docs = spark.createDataFrame([(1, "a b  c")], "doc_id bigint, text string")
    row = middle_filling.move_middles(docs, unit=r"\s*+\S++|\s++").first()
    assert row.moved.n == 3


def test_shares_equal_the_mean_over_all_orders():
    values = np.random.default_rng(1).integers(0, 1000, 16)
    values[0] = 0
    for player, weights in enumerate(filter_audit.shapley_weights(4)):
        gains = [values[sum(1 << i for i in order[:order.index(player) + 1])] - values[sum(1 << i for i in order[:order.index(player)])]
                 for order in permutations(range(4))]
        assert sum(w * int(v) for w, v in zip(weights, values, strict=True)) * 24 == sum(gains)
    assert filter_audit.shapley_weights(1) == [[0, 1]]


def test_audit_equals_applying_the_filters(spark):
    # Doc 3 copies 1, and 8 copies 2; NULL and empty texts are copies too.
    docs = [(1, "ab", "x"), (2, "B", "y"), (3, "ab", "y"), (4, None, None), (5, "", "x"), (6, "Bb", "x"), (7, "cc", None), (8, "B", "y"), (9, "c" * 99_999, "x")]
    labels = [(1, 1), (3, 1), (3, 0), (6, 0), (7, None), (None, 1), (8, 1)]
    table = spark.createDataFrame([(*row, 5) for row in docs], "doc_id bigint, text string, source string, n int")
    filters = {"P": F.col("text").contains("b"), "Q": F.length("text") < 2}
    rows = filter_audit.audit_filters(
        table, filters, "R", part=F.coalesce("source", F.lit("")), labels=spark.createDataFrame(labels, "doc_id bigint, good int"),
        losses={"lost": F.col("good") == 1}).collect()
    found = {(row.part, row.filter_order, row.step): tuple(row)[3:] for row in rows}
    seen, fails = set(), {}
    for doc_id, text, source in docs:
        fails[doc_id] = source or "", {name for name, failed in (
            ("P", "b" in (text or "")), ("Q", text is not None and len(text) < 2), ("R", (text or "") in seen)) if failed}
        seen.add(text or "")
    good = {doc_id for doc_id, mark in labels if mark}
    expected = {}
    for part in {part for part, _ in fails.values()}:
        every = {doc_id: names for doc_id, (where, names) in fails.items() if where == part}
        total = Counter()
        for order in permutations("PQR"):
            left = dict(every)
            for step, name in enumerate(order, 1):
                gone = {doc_id for doc_id, names in left.items() if name in names}
                left = {doc_id: names for doc_id, names in left.items() if doc_id not in gone}
                total[name] += len(gone)
                expected[part, "".join(order), step] = [
                    len(left), len(gone), sum(name in names for names in every.values()) - len(gone),
                    sum(names == {name} for names in every.values()), len(gone & good)]
        for (where, order, step), counts in expected.items():
            if where == part:
                counts.append(total[order[step - 1]])
    assert found == {key: tuple(counts) for key, counts in expected.items()}
    repeated = table.filter("doc_id = 7").unionByName(table.filter("doc_id = 7"))
    row = filter_audit.audit_filters(repeated, {}, "R", part=F.lit("all"), labels=table.limit(0), losses={}).first()
    assert (row.kept, row.removed) == (1, 1)
    assert filter_audit.audit_filters(table.limit(0), filters, "R", part=F.lit("all"), labels=table, losses={}).count() == 0


def neighbours_by_hand(vectors, k):
    """Nearest others of every second id; scores are exact for small whole numbers."""
    found = {}
    for one in vectors:
        if one % 2 == 0:
            others = sorted((-float(np.dot(vectors[one], vectors[other])), other) for other in vectors if other != one)
            found[one] = [(other, -score) for score, other in others[:k]]
    return found


def test_neighbours_with_ties_copies_and_unusable_vectors(spark):
    random = np.random.default_rng(3)
    vectors = {i: random.integers(-2, 3, 4).tolist() for i in range(300)} | {i: [1, 2, 0, 0] for i in range(300, 400)}
    vectors = {i: vector for i, vector in vectors.items() if any(vector)}
    odd = [(1000, None), (1002, []), (1004, [0.0] * 4), (1006, [1.0, None, 1.0, 1.0]), (1008, [float("nan"), 1.0, 1.0, 1.0]),
           (1010, [float("inf"), 1.0, 1.0, 1.0]), (None, [9.0] * 4), (1012, [9.0])]
    rows = [(i, [float(x) for x in vector], 1) for i, vector in vectors.items()] + [(*row, 2) for row in odd]
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>, shard int")
    for k in (5, 1000):
        found = {}
        ranked = vantage_trees.nearest_neighbours(table, F.col("vec_id") % 2 == 0, k=k, relax=1).orderBy("query_id", "rank").collect()
        for row in ranked:
            found.setdefault(row.query_id, []).append((row.vec_id, row.score))
            assert row.rank == len(found[row.query_id])
        assert found == neighbours_by_hand(vectors, k)
    assert vantage_trees.nearest_neighbours(table.limit(0), F.lit(True)).count() == 0


def test_pruned_search(monkeypatch):
    """Factor one finds all; the usual factor skips leaves of grouped vectors and misses few."""
    monkeypatch.setattr(vantage_trees, "LEAF_ROWS", 32)
    random = np.random.default_rng(5)
    centres = random.normal(size=(40, 16))
    vectors = np.concatenate([centre + random.normal(size=(100, 16)) * 0.2 for centre in centres]) * random.uniform(0.9, 1.1, (4000, 1))
    ids = random.permutation(4000)
    tree = vantage_trees.VantageTree(ids, vectors, 10)
    exact = np.argsort(-(vectors[:500] @ vectors.T) + np.where(ids[:500, None] == ids, np.inf, 0), axis=1)[:, :10]
    met = []
    meet = vantage_trees.Block._meet
    monkeypatch.setattr(vantage_trees.Block, "_meet", lambda self, leaf, some: (met.append(len(some) * (leaf[1] - leaf[0])), meet(self, leaf, some)))
    compared = {}
    for relax, least in ((1, 1.0), (vantage_trees.RELAX, 0.9)):
        met.clear()
        number, found, _ = tree.search(ids[:500], vectors[:500], relax)
        pairs = set(zip(number.tolist(), found.tolist(), strict=True))
        hits = sum((i, ids[other]) in pairs for i in range(500) for other in exact[i])
        assert hits >= least * 5000
        compared[relax] = sum(met)
    assert compared[vantage_trees.RELAX] < compared[1] < 500 * 4000
