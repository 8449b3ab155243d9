"""Token ids in seekable, compressed files.

A file holds one zstandard frame per document, each with its content size, so that a
reader decompresses only the documents it wants. After them come two skippable frames: the
documents' ids (64-bit integers; the smallest one stands for null), and the seek table of
the public "zstd seekable format", with both sizes and a checksum of every frame. A frame's
content is the document's token ids, little-endian, 16 or 32 bits each.
"""

from __future__ import annotations

import json
import struct
import zlib
from array import array
from collections.abc import Iterator
from functools import cached_property
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.fs
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Window, functions as F
from tokenizers import Tokenizer

from tidemark.llm.storage import map_texts, stored
from tidemark.llm.words import slices

IDS_MAGIC, TABLE_MAGIC, FOOTER_MAGIC = 0x184D2A50, 0x184D2A5E, 0x8F92EAB1
CHECKSUMS = 0x80
NULL_ID = -(1 << 63)
# A process remembers the ids of at most so many words, none longer than so many characters;
# texts are encoded about so many bytes at a time, and new words so many in one text.
REMEMBERED_WORDS, REMEMBERED_LENGTH, BYTES_AT_ONCE, WORDS_AT_ONCE = 500_000, 40, 4 << 20, 1000
FILE_COLUMNS = "part int, file string, n_docs bigint, n_tokens bigint"


class TextEncoder:
    """Encodes whole texts with a byte-level tokenizer.

    Such a tokenizer cuts every text before a single blank or line break that stands between
    two other characters, and only the pieces right after such a cut start with that
    character. It also cuts between a word's last letter and the marks after it. So these parts
    can be encoded apart: Arrow finds the different ones of many texts, those not met before
    are encoded in one go, and their ids remembered. Texts with wider gaps, and those for
    other kinds of tokenizers, are encoded as they are."""
    _space = r"[\p{Z}\t-\r\x1c-\x1f\x{85}]"
    _gap = rf"\A{_space}|{_space}\z|[ \n]{_space}|{_space}[ \n]"
    _marks = r"(\pL)([.,;:!?*#$%&]+)([ \n]|\z)"

    def __init__(self, tokenizer_json: str, end_id: int):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.model._resize_cache(0)  # its own memory of words; here each comes but once
        vocabulary = self.tokenizer.get_vocab()
        top = max(max(vocabulary.values()), end_id)
        self.dtype = np.dtype("<u2" if top < 1 << 16 else "<u4")
        self.starts = {}
        for character, written in ((" ", "\u0120"), ("\n", "\u010a")):  # as byte-level vocabularies write them
            self.starts[character] = np.zeros(top + 1, bool)
            self.starts[character][[i for piece, i in vocabulary.items() if piece.startswith(written)]] = True
        self.end = np.array([end_id], self.dtype).tobytes()
        self.known: dict[str, bytes] = {}
        kind = json.loads(tokenizer_json)
        cuts = kind.get("pre_tokenizer") or {}
        self.cuts_at_blanks = (kind.get("normalizer") is None and kind.get("post_processor") is None and cuts.get("type") == "ByteLevel"
                               and cuts.get("use_regex", True) and not cuts.get("add_prefix_space"))

    def _whole(self, texts: list[str]) -> list[bytes]:
        return [np.array(e.ids, self.dtype).tobytes()
                for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, parts: list[str], first: str) -> None:
        """Encode parts that start with ``first``, many in one text, and remember their ids."""
        if parts:
            blank = first if first == " " else ""
            texts = [blank + blank.join(parts[i:i + WORDS_AT_ONCE]) for i in range(0, len(parts), WORDS_AT_ONCE)]
            packed = b"".join(self._whole(texts))
            bounds = (np.flatnonzero(self.starts[first][np.frombuffer(packed, self.dtype)]) * self.dtype.itemsize).tolist()
            self.known.update(zip(parts, map(packed.__getitem__, map(slice, bounds, [*bounds[1:], len(packed)])), strict=True))

    def _part_ids(self, parts: list[str]) -> list[bytes]:
        """The ids of different parts: words after a blank stand without it, those after a line
        break with it, and marks with a tab before them."""
        found = list(map(self.known.get, parts))
        missing = [at for at, ids in enumerate(found) if ids is None]
        new = [parts[at] for at in missing]
        if len(self.known) + len(new) > REMEMBERED_WORDS:  # only those of the latest texts stay
            self.known = {part: ids for part, ids in zip(parts, found) if ids is not None}
        self._learn([p for p in new if p[0] not in "\n\t"], " ")
        self._learn([p for p in new if p[0] == "\n"], "\n")
        marks = [p for p in new if p[0] == "\t"]
        self.known.update(zip(marks, self._whole([m[1:] for m in marks])))
        for at, part in zip(missing, new):
            found[at] = self.known[part]
            if len(part) > REMEMBERED_LENGTH:
                del self.known[part]
        return found

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text and the end id, packed."""
        column = pa.array(texts, pa.large_string())
        whole = pc.match_substring_regex(column, self._gap) if self.cuts_at_blanks else pa.repeat(True, len(texts))
        marked = pc.replace_substring_regex(pc.if_else(whole, "", column), self._marks, "\\1 \t\\2\\3")
        parts = pc.split_pattern(pc.replace_substring(marked, "\n", " \n"), " ")
        firsts = self._whole(pc.if_else(whole, column, pc.list_element(parts, 0)).to_pylist())
        rest = pc.list_slice(parts, 1)  # a text's first word has no blank before it
        coded = rest.flatten().dictionary_encode()
        known = self._part_ids(coded.dictionary.to_numpy(zero_copy_only=False).tolist())
        # lay the parts' ids in the order of the texts
        packed = np.frombuffer(b"".join(known), self.dtype)
        sizes = np.fromiter(map(len, known), np.int64, len(known)) // self.dtype.itemsize
        order = coded.indices.to_numpy()
        upto = np.concatenate(([0], np.cumsum(sizes[order])))
        places = np.repeat((np.cumsum(sizes) - sizes)[order] - upto[:-1], sizes[order])
        places += np.arange(len(places))
        ids = packed[places].tobytes()
        bounds = (upto[rest.offsets.to_numpy()] * self.dtype.itemsize).tolist()
        return [b"".join((first, ids[start:end], self.end)) for first, start, end in zip(firsts, bounds, bounds[1:])]


class SharedEncoder:
    """What is broadcast: each process builds its own encoder when first asked, and keeps it
    with the words it has met until the job is over."""

    def __init__(self, tokenizer_json: str, end_id: int):
        self.tokenizer_json, self.end_id = tokenizer_json, end_id

    @cached_property
    def encoder(self) -> TextEncoder:
        return TextEncoder(self.tokenizer_json, self.end_id)


def write_file(out, documents: Iterator[tuple[int | None, bytes]]) -> tuple[int, int]:
    """Write documents (id, packed token ids) to the open file; returns how many documents
    and how many bytes of ids."""
    compressor = zstandard.ZstdCompressor(level=3, write_content_size=True)
    ids, table, size = array("q"), [], 0
    for doc_id, packed in documents:
        frame = compressor.compress(packed)
        out.write(frame)
        ids.append(NULL_ID if doc_id is None else doc_id)
        table.append(struct.pack("<III", len(frame), len(packed), xxhash.xxh64_intdigest(packed) & 0xFFFFFFFF))
        size += len(packed)
    out.write(struct.pack("<II", IDS_MAGIC, 8 * len(ids)) + ids.tobytes())
    out.write(struct.pack("<II", TABLE_MAGIC, 12 * len(table) + 9) + b"".join(table))
    out.write(struct.pack("<IBI", len(table), CHECKSUMS, FOOTER_MAGIC))
    return len(ids), size


class TokenFile:
    """Random access to the documents of one file (an open, seekable binary file)."""

    def __init__(self, source, width: int):
        self.source, self.width = source, width
        source.seek(0, 2)
        size = source.tell()
        source.seek(size - 9)
        self.n_docs, flags, magic = struct.unpack("<IBI", source.read(9))
        if magic != FOOTER_MAGIC or flags != CHECKSUMS:
            raise ValueError("not a token file")
        source.seek(size - 9 - 12 * self.n_docs)
        table = np.frombuffer(source.read(12 * self.n_docs), "<u4").reshape(-1, 3)
        self.sizes, self.checksums = table[:, 1].astype(np.int64), table[:, 2]
        self.offsets = np.concatenate(([0], np.cumsum(table[:, 0], dtype=np.int64)))

    @cached_property
    def doc_ids(self) -> list[int | None]:
        self.source.seek(int(self.offsets[-1]) + 8)
        return [None if i == NULL_ID else i for i in np.frombuffer(self.source.read(8 * self.n_docs), "<i8").tolist()]

    def read(self, k: int) -> np.ndarray:
        """The token ids of the file's ``k``-th document, checked against its checksum."""
        self.source.seek(int(self.offsets[k]))
        packed = zstandard.ZstdDecompressor().decompress(self.source.read(int(self.offsets[k + 1] - self.offsets[k])))
        if xxhash.xxh64_intdigest(packed) & 0xFFFFFFFF != self.checksums[k]:
            raise ValueError(f"document {k} of the file is damaged")
        return np.frombuffer(packed, "<u2" if self.width == 2 else "<u4")


def _by_place(docs: DataFrame) -> DataFrame | None:
    """``docs`` in the order in which its files hold them; none if it was not read from files."""
    try:
        placed = docs.select("doc_id", "text", F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row"))
    except AnalysisException:
        return None
    return placed.repartitionByRange("file", "row").sortWithinPartitions("file", "row").select("doc_id", "text")


def write_tokens(docs: DataFrame, tokenizer_json: str, end_id: int, path: str, as_written: bool = False) -> DataFrame:
    """Encode all whole texts and write them in ascending ``doc_id`` order (nulls first) to
    files in the folder ``path`` (a URI that the executors reach). With ``as_written``,
    documents read from files keep the order they have there, such as that of a mix.

    Returns the list of files in order: ``part``, ``file``, ``n_docs``, ``n_tokens``. Each
    task writes a file with a name of its own, and only files of finished tasks are listed,
    so a repeated task does no harm. Null texts count as empty; documents with equal ids
    are all written, ordered by text."""
    shared = docs.sparkSession.sparkContext.broadcast(SharedEncoder(tokenizer_json, end_id))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = slices(batches, max_bytes=BYTES_AT_ONCE)
        first = next(parts, None)
        if first is None:
            return
        encoder = shared.value.encoder
        documents = ((doc_id, packed) for batch, texts in chain([first], parts)
                     for doc_id, packed in zip(batch.column("doc_id").to_pylist(),
                                               encoder.encode([(text or b"").decode() for text in texts])))
        task = TaskContext.get()
        name = f"tokens-{task.partitionId():06d}-{task.taskAttemptId()}.zst"
        files, folder = pyarrow.fs.FileSystem.from_uri(path)
        files.create_dir(folder, recursive=True)
        with files.open_output_stream(f"{folder}/{name}", compression=None) as out:
            n_docs, size = write_file(out, documents)
        yield pa.RecordBatch.from_pydict(
            {"part": pa.array([task.partitionId()], pa.int32()), "file": [name], "n_docs": [n_docs],
             "n_tokens": [size // encoder.dtype.itemsize]})
    ordered = _by_place(docs) if as_written else None
    if ordered is None:
        ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    return stored(map_texts(ordered, write, FILE_COLUMNS), "token-files")


def read_tokens(files: DataFrame, path: str, width: int = 2) -> DataFrame:
    """What the files hold, one row per document: ``doc_id``, ``start`` (ids of all
    documents before it), ``n_tokens`` and ``ids_crc32`` (of its ids as little-endian
    unsigned 32-bit integers)."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, before in zip(batch.column("file").to_pylist(), batch.column("before").to_pylist()):
                store, folder = pyarrow.fs.FileSystem.from_uri(path)
                with store.open_input_file(f"{folder}/{name}") as source:
                    tokens = TokenFile(source, width)
                    checks = [zlib.crc32(tokens.read(k).astype("<u4").tobytes()) for k in range(tokens.n_docs)]
                    counts = tokens.sizes // width
                    yield pa.RecordBatch.from_pydict(
                        {"doc_id": pa.array(tokens.doc_ids, pa.int64()), "start": before + np.cumsum(counts) - counts,
                         "n_tokens": counts, "ids_crc32": pa.array(checks, pa.int64())})
    # one row per file, so a single task can sum them
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    listed = files.select("file", F.coalesce(F.sum("n_tokens").over(earlier), F.lit(0)).alias("before"))
    return (listed.repartition(max(1, files.count()))
            .mapInArrow(read, "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint"))
