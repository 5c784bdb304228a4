"""Words and character n-grams of many texts at once, as NumPy arrays.

A batch of texts becomes one byte array with a line break before and after
every text.  Words are runs of bytes of one class, and each gets a 64-bit
hash from a polynomial prefix sum, so no Python object is made per word.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa

#: Texts are read in slices of about this many bytes, which bounds memory.
SLICE_BYTES = 1 << 18

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly; equal values stay equal."""
    values = values ^ (values >> np.uint64(32))
    values = values * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def _codes(folded: bytes) -> np.ndarray:
    return mix(np.frombuffer(folded, np.uint8).astype(np.uint64) + np.uint64(0x51ED27))


def byte_class(members: bytes) -> np.ndarray:
    """A table of 256 flags, set for the given bytes."""
    table = np.zeros(256, bool)
    table[np.frombuffer(members, np.uint8)] = True
    return table


LOWER = bytes(range(256)).lower()
FOLDED_CODES = _codes(LOWER)
EXACT_CODES = _codes(bytes(range(256)))
#: ASCII letters and digits, and every byte of a non-ASCII character.
ALPHANUMERIC = byte_class(b"0123456789abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ" + bytes(range(128, 256)))
#: Everything but a space and the control characters from tab to carriage return.
NOT_SPACE = ~byte_class(b" \t\n\x0b\x0c\r")


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_powers[0]) < n:
        size = max(n, SLICE_BYTES + (SLICE_BYTES >> 2))
        for k, base in enumerate((_BASE, _BASE_INVERSE)):
            factors = np.full(size, base, np.uint64)
            factors[0] = 1
            _powers[k] = np.multiply.accumulate(factors)
    return _powers[0][:n], _powers[1][:n]


def text_slices(texts: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[list[bytes]]:
    """The texts as UTF-8, in lists of about ``slice_bytes``; NULL reads as empty."""
    part: list[bytes] = []
    size = 0
    for value in texts.cast(pa.binary()):
        text = value.as_py() or b""
        if part and size + len(text) > slice_bytes:
            yield part
            part, size = [], 0
        part.append(text)
        size += len(text)
    if part:
        yield part


class TextBytes:
    """The bytes of a list of texts; text ``i`` lies in ``[begins[i], ends[i])``."""

    def __init__(self, texts: Sequence[bytes], codes: np.ndarray = FOLDED_CODES):
        self.data = np.frombuffer(b"\n" + b"\n".join(texts) + b"\n", np.uint8)
        lengths = np.fromiter(map(len, texts), np.int64, len(texts))
        self.ends = np.cumsum(lengths + 1)
        self.begins = self.ends - lengths
        powers, self._inverse = _power_tables(len(self.data))
        self._prefix = np.cumsum(codes[self.data] * powers, dtype=np.uint64)

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """A 64-bit hash of each byte range; ``starts`` are 1 or more."""
        return mix((self._prefix[ends - 1] - self._prefix[starts - 1]) * self._inverse[starts])

    def runs(self, members: np.ndarray) -> Runs:
        """Maximal runs of bytes of a class that does not hold the line break."""
        inside = members[self.data]
        edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
        return Runs(self, edges[::2], edges[1::2])

    def per_text(self, flags: np.ndarray) -> np.ndarray:
        """How many bytes of each text are flagged."""
        return count_between(np.flatnonzero(flags), self.begins, self.ends)


class Runs:
    """Words of a batch in text order; those of text ``i`` are ``[first[i], last[i])``."""

    def __init__(self, text: TextBytes, starts: np.ndarray, ends: np.ndarray):
        self.text, self.starts, self.ends = text, starts, ends
        self.first = np.searchsorted(starts, text.begins)
        self.last = np.searchsorted(starts, text.ends)
        self.counts = self.last - self.first
        self.hashes = text.hashes(starts, ends)

    def owners(self) -> np.ndarray:
        """The text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """First words and hashes of all windows of ``size`` words within one text."""
        n = len(self.hashes) - size + 1
        if n <= 0:
            return np.zeros(0, np.int64), np.zeros(0, np.uint64)
        owners = self.owners()
        firsts = np.flatnonzero(owners[:n] == owners[size - 1:])
        total = np.zeros(len(firsts), np.uint64)
        for k in range(size):
            total = total * _BASE + self.hashes[firsts + k]
        return firsts, mix(total)


def count_between(positions: np.ndarray, begins: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """How many of the sorted positions lie in each range."""
    return np.searchsorted(positions, ends) - np.searchsorted(positions, begins)


def covered(n: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Flags for ``n`` places, set within any of the ranges."""
    steps = np.bincount(starts, minlength=n + 1)[:n + 1] - np.bincount(ends, minlength=n + 1)[:n + 1]
    return np.cumsum(steps)[:n] > 0
