"""Token files and packed windows against the tokenizer itself, on small made-up texts."""

import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer, models, pre_tokenizers

from eventide.llm import packing, token_files
from eventide.llm.queries import WORD_TOKENIZER, tokenizer_file
from eventide.llm.word_tokens import WordTokens
from eventide.streaming.replay import work_folder

TEXTS = [
    (5, "The quick brown fox.\nJumps  over\tit's 42 dogs"), (1, None), (2, ""), (9, "word " * 5000), (3, "ÉCOLE école ́x İI ΣΑΣ ß"),
    (4, "<|endoftext|> a\x01b \x01 \x1cx\x85y　z"), (7, "same text"), (8, "same text"), (None, "no id"),
]


def crc(ids):
    return zlib.crc32(np.array(ids, "<u4").tobytes())


@pytest.fixture(scope="module")
def ids():
    tokenizer = Tokenizer.from_file(tokenizer_file(WORD_TOKENIZER))
    return {doc_id: tokenizer.encode(text or "", add_special_tokens=False).ids for doc_id, text in TEXTS}


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(doc_id, text, "mine") for doc_id, text in TEXTS]
    return spark.createDataFrame(rows, "doc_id bigint, text string, levels string")


def test_known_words_change_no_ids(ids):
    encoder = WordTokens(tokenizer_file(WORD_TOKENIZER))
    for _ in range(2):
        found = encoder.encode([text for _, text in TEXTS])
        assert [np.frombuffer(x, "<u4").tolist() for x in found] == [ids[doc_id] for doc_id, _ in TEXTS]


def test_letters_are_merged_once_for_all_punctuation(monkeypatch):
    path = tokenizer_file(WORD_TOKENIZER)
    encoder, text = WordTokens(path), "heronry, heronry. égrettes! (heronry,"
    encoder.encode(["heronry égrettes , . ! (heronry,"])
    monkeypatch.setattr(encoder, "_tokenizer", None)
    monkeypatch.setattr(encoder, "_model", None)
    assert np.frombuffer(encoder.encode([text])[0], "<u4").tolist() == Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids


def test_ids_of_mixed_characters():
    """Strings made up at random from letters, marks, digits, spaces and special tokens."""
    tokenizer, encoder = Tokenizer.from_file(tokenizer_file(WORD_TOKENIZER)), WordTokens(tokenizer_file(WORD_TOKENIZER))
    parts = [*"abXYéÉßÿÀ×ªº²İıΣςœ.,;'\"-_*#01 \n\t\x01\x1c\x85\xa0\u0301\u0327中ﬁ", "'s", "'LL", "<|endoftext|>", "<|ENDOFTEXT|>"]
    choose = random.Random(5)
    texts = ["".join(choose.choices(parts, k=choose.randint(1, 12))) for _ in range(5000)]
    found = [np.frombuffer(ids, "<u4").tolist() for ids in encoder.encode(texts)]
    assert found == [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]


def test_tokenizer_that_joins_letters_and_punctuation(tmp_path):
    tokenizer = Tokenizer(models.WordLevel({"?": 0, "a": 1, ",": 2, "a,": 3}, unk_token="?"))
    tokenizer.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
    tokenizer.save(str(tmp_path / "words.json"))
    assert np.frombuffer(WordTokens(str(tmp_path / "words.json")).encode(["a a, , b"])[0], "<u4").tolist() == [1, 3, 2, 0]


@pytest.mark.parametrize("values", [[], [0], [255, 256, 70_000, 2**32 - 1, 3], list(range(0, 200_000, 97))])
def test_levels_give_back_every_id(values):
    levels = token_files.to_levels(np.array(values, np.uint32))
    assert token_files.all_ids(levels).tolist() == values
    assert [token_files.id_at(levels, i) for i in range(len(values))] == values


def test_files_round_trip(spark, docs, ids):
    path = work_folder(spark, "tokens")
    token_files.write_tokens(docs, path, tokenizer_file(WORD_TOKENIZER), 1, block_tokens=100)
    rows = {row.doc_id: row for row in token_files.read_documents(spark, path).collect()}
    start = 0
    for doc_id in sorted(ids, key=lambda x: (x is not None, x)):
        expected = ids[doc_id] + [1]
        assert (rows[doc_id].start, rows[doc_id].n_tokens, rows[doc_id].ids_crc32) == (start, len(expected), crc(expected))
        start += len(expected)
    assert token_files.token_at(spark, path, 9, 4321) == ids[9][4321]
    assert token_files.token_at(spark, path, 9, 10**6) is None


def test_windows_are_full_and_hold_each_token_once(docs, ids):
    for pool in (64, 1 << 21):
        pieces = packing.pack_documents(docs, tokenizer_file(WORD_TOKENIZER), 2, pool_tokens=pool).collect()
        documents, windows = defaultdict(list), defaultdict(list)
        for piece in pieces:
            expected = ids[piece.doc_id] + [2]
            assert piece.ids_crc32 == crc(expected[piece.start:piece.start + piece.length])
            assert piece.doc_tokens == len(expected)
            documents[piece.doc_id].append((piece.start, piece.length))
            windows[piece.sequence_id].append((piece.offset, piece.length))
        for parts, total in [*((parts, len(ids[doc_id]) + 1) for doc_id, parts in documents.items()), *((parts, None) for parts in windows.values())]:
            at = 0
            for start, length in sorted(parts):
                assert start == at
                at += length
            assert at == total if total else at <= 4096 and at & (at - 1) == 0
        assert documents.keys() == ids.keys()


def test_empty_table(spark, docs):
    none = docs.limit(0)
    path = work_folder(spark, "tokens")
    token_files.write_tokens(none, path, tokenizer_file(WORD_TOKENIZER), 1)
    assert token_files.read_documents(spark, path).count() == 0
    assert packing.pack_documents(none, tokenizer_file(WORD_TOKENIZER), 2).count() == 0
    assert os.path.basename(path).startswith("tokens-")
