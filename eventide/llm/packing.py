"""Packing of documents into training windows of several lengths.

Windows come in context sizes of 512 to 4096 tokens.  A document goes to the
shortest size that holds it; whole 4096-token windows are first cut off
longer ones.  Each size is packed from its own documents, and what is left of
a window is filled with the longest shorter documents that fit, then with the
beginning of one more.  A window is thus always full, and a power of two long.
Windows of one size form step groups of equal token counts.

Every task packs its own documents in pools of bounded size, so nothing is
shuffled.  The last tokens of a task fill windows of ever smaller powers of two.
"""

from __future__ import annotations

import zlib
from bisect import bisect_right, insort
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from eventide.llm.text_bytes import text_slices
from eventide.llm.word_tokens import word_tokens

CONTEXT_SIZES = (512, 1024, 2048, 4096)
#: Tokens that a task holds before it packs them.
POOL_TOKENS = 1 << 21
#: Tokens in each step group.
STEP_TOKENS = 1 << 18

PIECE_COLUMNS = """doc_id bigint, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint,
    sequence_id bigint, offset bigint, context_size int, step_group bigint"""
_PIECE = pa.schema([
    *((name, pa.int64()) for name in
      ("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")),
    ("context_size", pa.int32()), ("step_group", pa.int64()),
])

#: Length, document number and first token of a piece that has no window yet.
Piece = tuple[int, int, int]


def fill_window(pieces: list[Piece], first: Piece | None, size: int) -> list[Piece]:
    """Take pieces worth exactly ``size`` tokens out of the sorted list.

    ``first`` opens the window if given.  The longest piece that fits comes
    next; when none fits, the shortest is cut.  The list must hold enough.
    """
    window = [first] if first else []
    gap = size - sum(piece[0] for piece in window)
    while gap:
        at = bisect_right(pieces, (gap, float("inf"), 0)) - 1
        if at >= 0:
            piece = pieces.pop(at)
        else:
            length, doc, start = pieces.pop(0)
            piece = (gap, doc, start)
            insort(pieces, (length - gap, doc, start + gap))
        window.append(piece)
        gap -= piece[0]
    return window


def pack_pool(pieces: list[Piece], sizes: tuple[int, ...] = CONTEXT_SIZES) -> Iterator[tuple[int, list[Piece]]]:
    """Full windows (size, pieces), leaving less than the longest size in ``pieces``."""
    longest = sizes[-1]
    for i, (length, doc, start) in enumerate(pieces):
        whole = length // longest * longest
        for at in range(start, start + whole, longest):
            yield longest, [(longest, doc, at)]
        pieces[i] = (length - whole, doc, start + whole)
    pieces[:] = sorted(piece for piece in pieces if piece[0])
    left = sum(piece[0] for piece in pieces)
    for shorter, size in reversed(list(zip((0, *sizes), sizes, strict=False))):
        while pieces and pieces[-1][0] > shorter and left >= longest:
            yield size, fill_window(pieces, pieces.pop(), size)
            left -= size


def pack_rest(pieces: list[Piece], longest: int = CONTEXT_SIZES[-1]) -> Iterator[tuple[int, list[Piece]]]:
    """Windows for the last pieces, by the powers of two that make up their total."""
    left = sum(piece[0] for piece in pieces)
    size = longest
    while left:
        while left >= size:
            yield size, fill_window(pieces, None, size)
            left -= size
        size //= 2


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int, *, pool_tokens: int = POOL_TOKENS) -> DataFrame:
    """One row for each piece of a document, with its window and its place there.

    Every document is its ids followed by ``end_id``; NULL texts count as
    empty, and NULL or repeated ``doc_id`` values are kept as they are.
    Other columns are ignored.
    """
    end = np.array([end_id], "<u4").tobytes()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_tokens(tokenizer)
        sequence = TaskContext.get().partitionId() << 40
        steps = Counter()
        held: dict[int, tuple[int | None, bytes]] = {}
        pieces: list[Piece] = []
        number = size = 0

        def rows(windows: Iterator[tuple[int, list[Piece]]]) -> pa.RecordBatch:
            nonlocal sequence
            columns: list[tuple] = []
            for context, window in windows:
                step = (TaskContext.get().partitionId() << 40) + steps[context] // STEP_TOKENS
                steps[context] += context
                offset = 0
                for length, doc, start in window:
                    doc_id, ids = held[doc]
                    crc = zlib.crc32(memoryview(ids)[4 * start:4 * (start + length)])
                    columns.append((doc_id, start, length, crc, len(ids) // 4, sequence, offset, context, step))
                    offset += length
                sequence += 1
            arrays = zip(*columns, strict=True) if columns else [[]] * len(_PIECE)
            return pa.RecordBatch.from_arrays(
                [pa.array(x, field.type) for x, field in zip(arrays, _PIECE, strict=True)], schema=_PIECE)

        for batch in batches:
            keys = iter(batch.column(0).to_pylist())
            for texts in text_slices(batch.column(1)):
                for encoded in encoder.encode([text.decode() for text in texts]):
                    held[number] = (next(keys), encoded + end)
                    pieces.append((len(encoded) // 4 + 1, number, 0))
                    size += pieces[-1][0]
                    number += 1
                if size >= pool_tokens:
                    yield rows(pack_pool(pieces))
                    held = {piece[1]: held[piece[1]] for piece in pieces}
                    size = sum(piece[0] for piece in pieces)
        yield rows(pack_pool(pieces))
        yield rows(pack_rest(pieces))

    return docs.select("doc_id", "text").mapInArrow(pack, PIECE_COLUMNS)
