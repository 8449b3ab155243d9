"""Benchmark decontamination: find and remove test-set passages in training texts.

The benchmark's word windows are hashed and broadcast in blocks of bounded size; each
training text is hashed once per block and its windows looked up. Hits are verified
against the item's own words, so a hash clash never marks a text.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from tidemark.llm.storage import map_texts
from tidemark.llm.words import ALPHANUMERIC, hash_words, sequence_hashes, slices

WINDOW_WORDS = 10
# Benchmark words per broadcast (about 60 bytes each); a larger benchmark takes several.
BLOCK_WORDS = 2_000_000
_FILTER_BITS = 22


class PassageIndex:
    """The windows of a block of benchmark items: for each window length, sorted hashes
    with the item and offset that each comes from."""

    def __init__(self, items: list[tuple[int | None, list[bytes]]], window: int):
        self.items = items
        self.lengths: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]] = {}
        found: dict[int, list[tuple[np.ndarray, np.ndarray, np.ndarray]]] = {}
        for k, (_, words) in enumerate(items):
            length = min(window, len(words))
            if length:
                hashes = sequence_hashes(hash_words([b" ".join(words)], ALPHANUMERIC)[0], length)
                found.setdefault(length, []).append(
                    (hashes, np.full(len(hashes), k, np.int64), np.arange(len(hashes))))
        for length, parts in found.items():
            hashes, owner, offset = (np.concatenate(x) for x in zip(*parts))
            order = np.argsort(hashes, kind="stable")
            present = np.zeros(1 << _FILTER_BITS, bool)
            present[hashes >> np.uint64(64 - _FILTER_BITS)] = True
            self.lengths[length] = (hashes[order], owner[order], offset[order], present)

    def search(self, texts: list[bytes | None]) -> tuple[np.ndarray, dict[int, tuple[np.ndarray, set[int]]]]:
        """The number of words of each text and, for each text (by position) with a
        verified hit, a mask of the words inside benchmark windows and the positions of
        the items they come from."""
        hashes, ends = hash_words(texts, ALPHANUMERIC)
        result: dict[int, tuple[np.ndarray, set[int]]] = {}
        words: dict[int, list[bytes]] = {}
        for length, (known, owner, offset, present) in self.lengths.items():
            seen = sequence_hashes(hashes, length)
            at = np.flatnonzero(present[seen >> np.uint64(64 - _FILTER_BITS)])
            first = np.searchsorted(known, seen[at], "left")
            last = np.searchsorted(known, seen[at], "right")
            hit = np.flatnonzero(last > first)
            text_of = np.searchsorted(ends, at[hit], "right")
            for h, t in zip(hit.tolist(), text_of.tolist()):
                begin = int(ends[t - 1]) if t else 0
                start = int(at[h]) - begin
                if at[h] + length > ends[t]:
                    continue  # runs into the next text
                own = words.setdefault(t, ALPHANUMERIC.split(texts[t]))
                window = own[start:start + length]
                matched = {int(owner[j]) for j in range(first[h], last[h])
                           if self.items[owner[j]][1][offset[j]:offset[j] + length] == window}
                if matched:
                    mask, items = result.setdefault(t, (np.zeros(len(own), bool), set()))
                    mask[start:start + length] = True
                    items |= matched
        return np.diff(ends, prepend=0), result


def passage_blocks(benchmark: DataFrame, window: int, min_words: int,
                   block_words: int) -> Iterator[PassageIndex]:
    """The benchmark (``item_id``, ``text``) as indexes of at most ``block_words`` words
    (one item at least). Rows stream through the driver one partition at a time."""
    block: list[tuple[int | None, list[bytes]]] = []
    size = 0
    for item_id, text in benchmark.select("item_id", "text").toLocalIterator():
        words = ALPHANUMERIC.split((text or "").encode())
        if not words or len(words) < min_words:
            continue
        if block and size + len(words) > block_words:
            yield PassageIndex(block, window)
            block, size = [], 0
        block.append((item_id, words))
        size += len(words)
    if block:
        yield PassageIndex(block, window)


def _runs(mask: np.ndarray) -> list[dict[str, int]]:
    edges = np.flatnonzero(np.diff(np.concatenate(([0], mask.astype(np.int8), [0]))))
    return [{"start": int(a), "end": int(b)} for a, b in zip(edges[::2], edges[1::2])]


def find_passages(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS, min_words: int = 1,
                  block_words: int = BLOCK_WORDS) -> DataFrame:
    """Benchmark passages in every document.

    A window is ``window`` consecutive words of a benchmark item; an item with fewer words
    is one window, or is left out below ``min_words``. Returns one row per row of ``docs``:
    ``doc_id``, ``n_words``, ``spans`` (runs of words inside any window, as word positions
    ``[start, end)``) and ``items`` (distinct ids of the items with occurring windows,
    ascending, nulls left out). Null and empty texts have no words, repeated documents and
    items count as they are, and an empty benchmark marks nothing. Other columns of the
    inputs are not used.
    """
    spark = docs.sparkSession
    rows = docs.select("doc_id", "text").withColumns(
        {"spans": F.lit(None).cast("array<struct<start: bigint, end: bigint>>"),
         "items": F.array().cast("array<bigint>"), "n_words": F.lit(0).cast("bigint")})
    blocks = list(passage_blocks(benchmark, window, min_words, block_words)) or [PassageIndex([], window)]
    for index in blocks:
        rows = map_texts(rows, _marker(spark.sparkContext.broadcast(index)), rows.schema)
    return rows.select("doc_id", "n_words", F.coalesce("spans", F.array()).alias("spans"), "items")


def _marker(shared) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in slices(batches):
            spans = batch.column("spans").to_pylist()
            items = batch.column("items").to_pylist()
            counts, found = shared.value.search(texts)
            for t, (mask, matched) in found.items():
                for span in spans[t] or ():
                    mask[span["start"]:span["end"]] = True
                spans[t] = _runs(mask)
                ids = {shared.value.items[k][0] for k in matched} - {None}
                items[t] = sorted(ids | set(items[t]))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("text"), pa.array(spans, batch.schema.field("spans").type),
                 pa.array(items, batch.schema.field("items").type), pa.array(counts)], schema=batch.schema)
    return mark


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS, min_words: int = 1,
                      block_words: int = BLOCK_WORDS) -> DataFrame:
    """``docs`` without the documents that hold a benchmark window. All columns, repeated
    rows and documents without text stay as they are."""
    for index in passage_blocks(benchmark, window, min_words, block_words):
        shared = docs.sparkSession.sparkContext.broadcast(index)

        def clean(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch, texts in slices(batches):
                _, hit = shared.value.search(texts)
                yield batch.filter(pa.array([i not in hit for i in range(len(texts))], pa.bool_()))
        docs = map_texts(docs, clean, docs.schema)
    return docs


def remove_spans(text: str, spans: list[tuple[int, int]]) -> str:
    """``text`` without the words at the given word positions and what lies between them."""
    data = text.encode()
    folded = np.concatenate(([0], ALPHANUMERIC.fold(data) != 0, [0])).astype(np.int8)
    edges = np.flatnonzero(np.diff(folded))
    starts, ends = edges[::2], edges[1::2]
    kept, at = [], 0
    for start, end in spans:
        kept.append(data[at:starts[start]])
        at = ends[end - 1]
    return b"".join([*kept, data[at:]]).decode()
