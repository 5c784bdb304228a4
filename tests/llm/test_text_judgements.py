"""Quality, toxicity and language models on held-out rows of the sample tables, and counts by brute force."""

import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from eventide.llm import languages, quality, toxicity
from eventide.llm.queries import PIECE_VOCABULARY, tokenizer_file
from eventide.llm.text_bytes import TextBytes
from tests.conftest import data_dir

ODD_TEXTS = [
    None, "", " \t\n", "a b c d e " * 3, "one\ntwo\none\n\n\ntwo\n one", "#*$%&|<> é　ü \x1c x\x85y", "long " * 30_000, "1 2 3 . !", "—",
]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.read.parquet(data_dir("sf0.1") + "/documents.parquet")


@pytest.fixture(scope="module")
def labels(spark):
    return spark.read.parquet(data_dir("sf0.1") + "/labels.parquet")


@pytest.fixture(scope="module")
def odd(spark):
    return spark.createDataFrame([(i, text, "?") for i, text in enumerate(ODD_TEXTS)], "doc_id bigint, text string, lang string")


def counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    windows = Counter(tuple(words[i:i + 5]) for i in range(len(words) - 4))
    repeated = {i + k for i in range(len(words) - 4) if windows[tuple(words[i:i + 5])] > 1 for k in range(5)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated))


def held_out(labels):
    return labels.filter("doc_id % 5 = 0"), labels.filter("doc_id % 5 > 0")


def test_quality_counts_and_held_out_verdicts(docs, labels, odd):
    test, train = held_out(labels)
    judge = quality.judge_quality(quality.train_quality(docs, train))
    for row in odd.select("text", judge("text").alias("found")).collect():
        found = row.found
        assert (found.n_words, found.word_chars, found.n_symbols, found.n_dup_lines, found.n_repeat_words) == counts(row.text)
        assert found.base_failed == (found.n_words < 10 or 100 * found.n_repeat_words > 20 * found.n_words)
        assert not (found.kept and found.base_failed)
    judged = docs.join(test, "doc_id").select("quality", judge("text").alias("found")).filter("not found.base_failed").collect()
    assert np.mean([row.found.kept == bool(row.quality) for row in judged]) > 0.98


@pytest.mark.parametrize("last", ["", "a", "ab", "é"])
def test_quality_of_short_texts_at_the_end_of_a_batch(spark, docs, labels, last):
    """A text too short for an n-gram of characters is judged the same wherever it stands."""
    judge = quality.judge_quality(quality.train_quality(docs.limit(200), labels))
    long = "a text of more than ten words that stands before or behind the short one"
    rows = [spark.createDataFrame(enumerate(texts), "doc_id bigint, text string").coalesce(1).select("text", judge("text").alias("found")).collect()
            for texts in ([long, last], [last, long], [long, last, last])]
    found = [{row.text: row.found for row in part} for part in rows]
    assert found[0] == found[1] == found[2]


def test_toxic_documents_are_found_and_clean_ones_left(docs, labels, odd):
    # Only some ten examples of each toxic word are in this training set.
    test, train = labels.filter("doc_id % 3 = 0"), labels.filter("doc_id % 3 > 0")
    grade = toxicity.grade_toxicity(toxicity.train_toxicity(docs, train))
    graded = docs.join(test, "doc_id").select(F.col("toxic").alias("label"), grade("text").alias("found")).collect()
    assert np.mean([row.found.toxic for row in graded if row.label]) > 0.85
    assert np.mean([row.found.toxic for row in graded if not row.label]) < 0.01
    for row in graded:
        assert 0 <= row.found.chance <= row.found.severity <= toxicity.TOP_GRADE
    assert not any(row.found.toxic for row in odd.select(grade("text").alias("found")).collect())


def test_words_that_tell_nothing_call_no_document_toxic(spark):
    docs = spark.createDataFrame([(i, "the same words everywhere") for i in range(40)], "doc_id bigint, text string")
    for toxic in (1, 2, 20):
        labels = docs.select("doc_id", (F.col("doc_id") < toxic).cast("int").alias("toxic"))
        grade = toxicity.grade_toxicity(toxicity.train_toxicity(docs, labels))
        assert not any(row.found.toxic for row in docs.select(grade("text").alias("found")).collect())


def test_models_without_labels_let_documents_pass(odd, labels):
    none = labels.limit(0)
    assert not any(x.t.toxic for x in odd.select(toxicity.grade_toxicity(toxicity.train_toxicity(odd, none))("text").alias("t")).collect())
    judged = odd.select(quality.judge_quality(quality.train_quality(odd, none))("text").alias("q")).collect()
    assert all(x.q.kept != x.q.base_failed for x in judged)


def segmentations(word, chances):
    """The summed probability of all ways to cut a word into pieces, and the expected uses of each piece times that sum."""
    ways = [(1.0, Counter())]
    for end in range(1, len(word) + 1):
        total, uses = 0.0, Counter()
        for start in range(end):
            chance = chances.get(word[start:end], 0)
            before, used = ways[start]
            total += before * chance
            for piece, times in used.items():
                uses[piece] += times * chance
            if chance:
                uses[word[start:end]] += before * chance
        ways.append((total, uses))
    return ways[-1]


def test_segmentations_are_summed():
    random = np.random.default_rng(2)
    pieces = [b"a", b"b", b"c", b"d", b"ab", b"ba", b"bc", b"abc", b"aaa", b"cabcabcab", b"aabbaabbaabbaabbaabb"]
    chances = dict(zip(pieces, random.dirichlet(np.ones(len(pieces))).tolist(), strict=True))
    words = [b"abc", b"ab", b"d", b"dada", b"aabb" * 15, bytes(random.choice(list(b"abcd"), 60).tolist()), b"cab" * 40]
    text = TextBytes([b" ".join(words)])
    runs = text.runs(languages.LETTERS)
    lattice = languages.Lattice.of(text, runs.starts, runs.ends, languages.spelled_pieces(pieces))
    logs = np.log(np.array([[chances[piece], 1 / len(pieces)] for piece in pieces]))
    expected = [segmentations(word, chances) for word in words]
    assert lattice.totals(logs, len(words))[:, 0] == pytest.approx(np.log([total for total, _ in expected]))
    uses = lattice.expected(logs, np.arange(len(words))[:, None])[:, 0]
    assert uses == pytest.approx([sum(i * used[piece] / total for i, (total, used) in enumerate(expected)) for piece in pieces])


def test_long_runs_of_letters_keep_their_probability():
    """Half a million letters without a space neither vanish nor take long."""
    text = TextBytes(["дом".encode() * 80_000])
    runs = text.runs(languages.LETTERS)
    pieces = languages.read_pieces(tokenizer_file(PIECE_VOCABULARY))
    lattice = languages.Lattice.of(text, runs.starts, runs.ends, languages.spelled_pieces(pieces))
    logs = np.full((len(pieces), 1), -np.log(len(pieces)))
    one = TextBytes(["дом".encode() * 8_000])
    part = languages.Lattice.of(one, np.array([1]), one.ends, languages.spelled_pieces(pieces)).totals(logs, 1)
    assert lattice.totals(logs, 1)[0, 0] == pytest.approx(10 * part[0, 0], rel=1e-3)


def test_languages_on_held_out_documents(docs, odd):
    model = languages.train_languages(docs.filter("doc_id % 3 > 0"), languages.read_pieces(tokenizer_file(PIECE_VOCABULARY)))
    detect = languages.detect_language(model)
    rows = docs.filter("doc_id % 3 = 0").select("lang", detect("text").alias("found")).collect()
    assert np.mean([row.lang == row.found.lang_pred for row in rows]) > 0.99
    found = [row.found.lang_pred for row in odd.select("doc_id", detect("text").alias("found")).orderBy("doc_id").collect()]
    assert [x == "und" for x in found] == [not any(map(str.isalpha, text or "")) for text in ODD_TEXTS]


def test_no_language_known(odd):
    model = languages.train_languages(odd.limit(0), [b"a"])
    assert {row.x.lang_pred for row in odd.select(languages.detect_language(model)("text").alias("x")).collect()} == {"und"}
