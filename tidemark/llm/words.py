"""Words of whole texts as 64-bit hashes, computed for many texts at once.

Texts are handled as UTF-8 bytes. A table says which bytes belong to words and how they
are folded (A-Z to a-z); every other byte separates words. Bytes of characters outside
ASCII always belong to words.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WHITE_SPACE = b" \t\n\v\f\r"
# Texts are hashed in pieces of about this many bytes, which bounds the working memory.
PIECE_BYTES = 1 << 20
_FACTOR = 0x9E3779B97F4A7C15
_MASK = (1 << 64) - 1


class WordTable:
    """Which bytes form words; ``separators`` are the ASCII bytes that do not. With
    ``fold_case``, A-Z count as a-z."""

    def __init__(self, separators: bytes, fold_case: bool = True):
        self.separators = separators
        table = bytearray(range(256)).lower() if fold_case else bytearray(range(256))
        table[0] = 255  # a byte that UTF-8 never uses; 0 marks separators
        for byte in separators:
            table[byte] = 0
        self._fold = bytes(table)
        self._blank = self._fold.replace(b"\0", b" ")
        self._separator = re.compile(b"[" + re.escape(separators) + b"]")

    def fold(self, text: bytes) -> np.ndarray:
        """The text's bytes, lower-cased, with 0 for separators."""
        return np.frombuffer(text.translate(self._fold), np.uint8)

    def split(self, text: bytes) -> list[bytes]:
        """The text's words themselves, lower-cased."""
        if b" " not in self.separators:
            raise ValueError("a blank must separate words")
        return [w for w in text.translate(self._blank).split(b" ") if w]

    def pieces(self, text: bytes) -> Iterator[bytes]:
        """The text cut at separators into pieces of about ``PIECE_BYTES``."""
        start = 0
        while len(text) - start > PIECE_BYTES:
            cut = self._separator.search(text, start + PIECE_BYTES)
            if cut is None:
                break
            yield text[start:cut.end()]
            start = cut.end()
        yield text[start:]


# Words are runs of characters other than white space.
SPACED = WordTable(WHITE_SPACE)
# The same, telling upper from lower case.
SPACED_CASED = WordTable(WHITE_SPACE, fold_case=False)
# Words are runs of letters and digits; all other ASCII characters separate them.
ALPHANUMERIC = WordTable(bytes(b for b in range(128) if not chr(b).isalnum()))


class _Powers:
    """Powers of the hash factor and of its inverse modulo 2**64, grown on demand."""
    up = np.ones(1, np.uint64)
    down = np.ones(1, np.uint64)

    @classmethod
    def reach(cls, n: int) -> None:
        if len(cls.up) < n:
            size = max(n, PIECE_BYTES * 5 // 4)
            for name, factor in (("up", _FACTOR), ("down", pow(_FACTOR, -1, 1 << 64))):
                steps = np.full(size, factor, np.uint64)
                steps[0] = 1
                setattr(cls, name, np.cumprod(steps, dtype=np.uint64))


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value (a bijection)."""
    values = values ^ (values >> np.uint64(32))
    values = values * np.uint64(0xD6E8FEB86659FD93)
    values = values ^ (values >> np.uint64(32))
    values = values * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def _hash_block(folded: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words in a block of folded bytes, and where each word starts.

    A running polynomial sum over the block gives every word's own polynomial as a
    difference, shifted back to position 0 by the inverse power of its start."""
    _Powers.reach(len(folded) + 1)
    inside = np.concatenate(([False], folded != 0, [False]))
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    sums = np.zeros(len(folded) + 1, np.uint64)
    np.cumsum(folded * _Powers.up[:len(folded)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * _Powers.down[starts]), starts


def hash_words(texts: list[bytes | None], table: WordTable) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of all words of ``texts`` in order, and for each text the end of its
    words in that array. A null text has no words."""
    hashes: list[np.ndarray] = []
    counts = np.zeros(len(texts), np.int64)
    block: list[bytes] = []
    owners: list[int] = []
    size = 0

    def flush() -> None:
        nonlocal size
        if block:
            found, starts = _hash_block(table.fold(table.separators[:1].join(block)))
            bounds = np.cumsum([len(b) + 1 for b in block])
            np.add.at(counts, owners, np.diff(np.searchsorted(starts, bounds), prepend=0))
            hashes.append(found)
            block.clear()
            owners.clear()
            size = 0

    for i, text in enumerate(texts):
        for piece in table.pieces(text or b""):
            block.append(piece)
            owners.append(i)
            size += len(piece)
            if size >= PIECE_BYTES:
                flush()
    flush()
    return np.concatenate([np.empty(0, np.uint64), *hashes]), np.cumsum(counts)


def sequence_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """A hash for every run of ``n`` consecutive words (also those that cross texts)."""
    count = max(0, len(hashes) - n + 1)
    out = np.full(count, n, np.uint64)
    for k in range(n):
        out = out * np.uint64(_FACTOR) + hashes[k:k + count]
    return mix(out)


def text_bytes(column: pa.ChunkedArray | pa.Array) -> list[bytes | None]:
    """A string column's values as UTF-8 bytes."""
    return column.cast(pa.large_binary() if pa.types.is_large_string(column.type) else pa.binary()).to_pylist()


def slices(batches: Iterable[pa.RecordBatch], column: str = "text",
           max_bytes: int = 2 * PIECE_BYTES) -> Iterator[tuple[pa.RecordBatch, list[bytes | None]]]:
    """The batches cut into runs of rows with about ``max_bytes`` of text each (one row at
    least), together with those rows' texts."""
    for batch in batches:
        texts = batch.column(batch.schema.get_field_index(column))
        upto = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
        start = 0
        while start < len(texts):
            before = upto[start - 1] if start else 0
            end = max(start + 1, int(np.searchsorted(upto, before + max_bytes, "right")))
            yield batch.slice(start, end - start), text_bytes(texts.slice(start, end - start))
            start = end
