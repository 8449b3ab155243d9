"""Greedy word-piece counts by a linear longest-match automaton.

Greedy longest-match tokenization takes, at each point, the longest vocabulary entry that
the rest of the word starts with. The automaton is the vocabulary's trie with a failure
link per node: where the trie has no next edge, the node's finished pieces are popped and
matching goes on at the link, without going back in the word. Only the number of pieces
popped is kept per node, so counting never builds a piece.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tidemark.llm.storage import map_texts
from tidemark.llm.words import slices

# Counts remembered per process, for words seen before.
REMEMBERED_WORDS = 500_000


def byte_vocabulary(tokenizer_json: str) -> set[bytes]:
    """The vocabulary of a byte-level tokenizer file as byte strings. Such files write each
    byte as one printable character: itself if printable in Latin-1, else 256 and up."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in printable]
    byte_of = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(rest)}
    vocabulary = json.loads(tokenizer_json)["model"]["vocab"]
    return {bytes(byte_of[c] for c in entry) for entry in vocabulary if all(c in byte_of for c in entry)}


class PieceAutomaton:
    """Counts greedy pieces; the vocabulary must hold every single byte, so that any text
    can be cut."""

    def __init__(self, vocabulary: Iterable[bytes]):
        entries = set(vocabulary)
        if missing := {bytes([b]) for b in range(256)} - entries:
            raise ValueError(f"{len(missing)} single bytes are not in the vocabulary")
        self.edges: dict[int, int] = {}  # node * 256 + byte -> node; node 0 is the root
        parents, depths, finished = [(0, 0)], [0], {0: False}
        for entry in entries - {b""}:
            node = 0
            for byte in entry:
                child = self.edges.get(node << 8 | byte)
                if child is None:
                    child = self.edges[node << 8 | byte] = len(parents)
                    parents.append((node, byte))
                    depths.append(depths[node] + 1)
                node = child
            finished[node] = True
        self.link = [0] * len(parents)
        self.popped = [0] * len(parents)
        for node in sorted(range(1, len(parents)), key=depths.__getitem__):
            if finished.get(node):
                self.popped[node] = 1  # the whole path is one piece; matching restarts at the root
                continue
            parent, byte = parents[node]
            at, count = self.link[parent], self.popped[parent]
            while (child := self.edges.get(at << 8 | byte)) is None:
                count += self.popped[at]
                at = self.link[at]
            self.link[node], self.popped[node] = child, count

    @cached_property
    def words(self) -> dict[bytes, int]:
        """Pieces of a word with a blank before it. Counts stay with the automaton, which a
        process keeps from task to task."""
        return _Remembered(self)

    def count(self, text: bytes) -> int:
        """The number of greedy pieces of ``text``."""
        edges, link, popped = self.edges, self.link, self.popped
        node = pieces = 0
        for byte in text:
            while (child := edges.get(node << 8 | byte)) is None:
                pieces += popped[node]
                node = link[node]
            node = child
        while node:
            pieces += popped[node]
            node = link[node]
        return pieces


class _Remembered(dict):
    """Piece counts by word, filled as words come up."""

    def __init__(self, automaton: PieceAutomaton):
        super().__init__()
        self.automaton = automaton

    def __missing__(self, word: bytes) -> int:
        pieces = self.automaton.count(b" " + word)
        if len(self) < REMEMBERED_WORDS:
            self[word] = pieces
        return pieces


def count_pieces(docs: DataFrame, vocabulary: Iterable[bytes]) -> DataFrame:
    """``doc_id``, ``n_words`` and ``n_pieces`` for every row of ``docs``: words are cut at
    white space in the whole text and matched with a blank before them, as byte-level
    vocabularies mark word starts. Null and empty texts have none."""
    shared = docs.sparkSession.sparkContext.broadcast(PieceAutomaton(vocabulary))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = shared.value.words
        for batch, texts in slices(batches):
            words = [(text or b"").split() for text in texts]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(map(len, words), pa.int64()),
                 pa.array(np.array([sum(map(pieces.__getitem__, w)) for w in words], np.int64))],
                names=["doc_id", "n_words", "n_pieces"])
    id_type = docs.schema["doc_id"].dataType.simpleString()
    return map_texts(docs.select("doc_id", "text"), count, f"doc_id {id_type}, n_words bigint, n_pieces bigint")
