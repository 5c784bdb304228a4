"""Token ids of whole texts, with the ids of known words kept between texts.

The tokenizer splits at white space before it merges pieces, so the ids of a
text are the ids of its space-separated words in order.  Most words of a text
have been seen before.  Most new ones are letters with punctuation behind them,
which are pieces of their own, so letters go straight to the merging step.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterable
from functools import lru_cache

import numpy as np

#: Words kept per Python worker; the store starts afresh beyond it.
MAX_WORDS = 1_000_000

#: ASCII and Latin-1 letters.
_LETTERS = "".join(filter(str.isalpha, map(chr, [*range(0x80), *range(0xC0, 0x100)])))
#: A word that begins with all its letters up to an ASCII character.  A combining mark would change the letter before it.
_LETTERS_FIRST = re.compile(rf"([{_LETTERS}]++)([\x00-\x7F].*)?", re.DOTALL)


class WordTokens(dict[str, bytes]):
    """Encodes texts with a ``tokenizers`` file whose pieces never span white space.

    It maps words to their ids, and learns a word when it is first looked up.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        super().__init__({"": b""})
        self._tokenizer = Tokenizer.from_file(path)
        self._model = self._tokenizer.model
        forms = ["".join(self._pieces(letter)) for letter in _LETTERS]
        self._forms = dict(zip(map(ord, _LETTERS), forms, strict=True))
        # Other tokenizers may join letters to what follows, or have whole words as added tokens.
        self._letters_apart = self._pieces(f"{_LETTERS}.") == ["".join(forms), "."] and not any(
            token.content[0] in _LETTERS for token in self._tokenizer.get_added_tokens_decoder().values())

    def encode(self, texts: Iterable[str | None]) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers; NULL has none."""
        if len(self) > MAX_WORDS:
            self.clear()
            self[""] = b""
        return [b"".join(map(self.__getitem__, (text or "").replace("\n", " ").split(" "))) for text in texts]

    def __missing__(self, word: str) -> bytes:
        parts = _LETTERS_FIRST.fullmatch(word) if self._letters_apart else None
        if parts and parts[2]:
            ids = self[parts[1]] + self[parts[2]]
        elif parts:
            ids = _packed([token.id for token in self._model.tokenize(word.translate(self._forms))])
        else:
            ids = _packed(self._tokenizer.encode(word, add_special_tokens=False).ids)
        self[word] = ids
        return ids

    def _pieces(self, text: str) -> list[str]:
        """What the merging step gets of a text."""
        normalizer, splitter = self._tokenizer.normalizer, self._tokenizer.pre_tokenizer
        text = normalizer.normalize_str(text) if normalizer else text
        return [piece for piece, _ in splitter.pre_tokenize_str(text)] if splitter else [text]


def _packed(ids: list[int]) -> bytes:
    return np.array(ids, "<u4").tobytes()


@lru_cache(maxsize=2)
def word_tokens(path: str) -> WordTokens:
    """The encoder of a tokenizer file, one per Python worker."""
    return WordTokens(path)
