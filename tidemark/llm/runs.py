"""Periodic runs: stretches of text that repeat the same words over and over.

A run is a stretch of words with smallest period ``q`` (words ``q`` apart are equal) that no
neighbouring word extends, at least ``MIN_REPEATS`` periods and ``MIN_WORDS`` words long.

Periods are searched by octave, ``w`` to ``2 w - 1``. For each octave a document is cut into
overlapping tiles, longer ones for longer periods, that are solved apart. In a tile, each
multiple of ``w`` is a boundary: the words after it are compared with those one period
further on, for all periods of the octave at once, and where they agree for long enough, the
match is followed in both directions. What tiles find of one run are overlapping intervals of
the same document and period. These are brought together and joined.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F
from pyspark.sql.pandas.types import to_arrow_type

from tidemark.llm.storage import map_texts
from tidemark.llm.words import SPACED_CASED, hash_words, mix, slices

MIN_REPEATS, MIN_WORDS = 4, 6
# Tiles hold at least this many words, and 32 times the octave's shortest period.
TILE_WORDS = 1 << 18
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def tiles(n_words: int, tile_words: int) -> dict[tuple[int, int], list[int]]:
    """The tiles (start, end) of a document and the octaves that each is searched for.
    Neighbours overlap by eight times the octave's shortest period, so at least four
    periods of any run that goes on into the next tile lie in both. Octaves with equal tiles
    share them."""
    found: dict[tuple[int, int], list[int]] = {}
    longest = (n_words // MIN_REPEATS).bit_length()
    shared = max(0, (tile_words // 32).bit_length() - 1)  # octaves up to this one share their tiles
    for octave in range(longest):
        length, overlap = max(tile_words, 32 << octave), 8 << max(octave, shared)
        start = 0
        while True:
            end = min(start + length, n_words)
            found.setdefault((start, end), []).append(octave)
            if end == n_words:
                break
            start += length - overlap
    return found


def _agree(words: np.ndarray, left: int, right: int, step: int) -> int:
    """How many words from ``left`` and ``right`` on agree, going forward (``step`` 1) or
    backward from the words before them (-1)."""
    agreed, size = 0, 64
    room = len(words) - right if step == 1 else left
    while agreed < room:
        size = min(size, room - agreed)
        if step == 1:
            differ = words[left + agreed:left + agreed + size] != words[right + agreed:right + agreed + size]
        else:
            differ = (words[left - agreed - size:left - agreed] != words[right - agreed - size:right - agreed])[::-1]
        first = int(differ.argmax())
        if differ[first]:
            return agreed + first
        agreed += size
        size *= 2
    return agreed


def search(words: np.ndarray, octaves: range) -> list[tuple[int, int, int]]:
    """Periodic intervals (start, end, period) of word hashes, for the smallest periods in
    ``octaves``. Finds all that are ``MIN_REPEATS`` periods long, and some shorter ones.

    Such an interval holds two boundaries in a row after which at least ``w`` words repeat.
    An interval that an interval of a smaller octave covers repeats a shorter piece."""
    found = []
    covered = np.zeros(len(words), np.int64)  # the furthest end of smaller periods' intervals that start up to here
    same = words  # a hash of the w words from each place on
    for octave in range(octaves.stop):
        w = 1 << octave
        if len(same) <= 2 * w:
            break
        hits = np.flatnonzero(same[w:] == np.repeat(same[::w], w)[:len(same) - w])
        at = hits // w * w
        period = hits + w - at
        fits = at + w + period < len(same)
        at, period = at[fits], period[fits]
        goes_on = same[at + w] == same[at + w + period]
        at, period = at[goes_on], period[goes_on]
        first = (at < w) | (same[at - w] != same[at - w + period])
        new = first & (covered[at] < at + period + w)
        starts, ends = [], []
        for a, q in zip(at[new].tolist(), period[new].tolist()):
            start, end = a - _agree(words, a, a + q, -1), a + q + _agree(words, a, a + q, 1)
            starts.append(start)
            ends.append(end)
            if octave in octaves:
                found.append((start, end, q))
        if starts:
            np.maximum.at(covered, starts, ends)
            np.maximum.accumulate(covered, out=covered)
        same = mix(same[:-w] * _FACTOR + same[w:])
    return found


def _joined(parts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Several hash arrays in one, with a value of its own after each, and where each starts."""
    starts = np.cumsum([0, *[len(p) + 1 for p in parts]])
    out = np.empty(starts[-1], np.uint64)
    for i, part in enumerate(parts):
        out[starts[i]:starts[i + 1] - 1] = part
    out[starts[1:] - 1] = mix(np.arange(len(parts), dtype=np.uint64) * _FACTOR + np.uint64(1))
    return out, starts[:-1]


def _interval_rows(key_type: pa.DataType, keys: list, offsets: list[int], parts: list[np.ndarray],
                   octaves: range) -> pa.RecordBatch:
    """The intervals found in ``parts`` (tiles with their documents' keys and offsets)."""
    words, starts = _joined(parts)
    found = np.array(search(words, octaves), np.int64).reshape(-1, 3)
    owner = np.searchsorted(starts, found[:, 0], "right") - 1
    shift = np.array(offsets, np.int64)[owner] - starts[owner] if len(found) else 0
    ids, digests = zip(*[keys[i] for i in owner.tolist()]) if len(found) else ((), ())
    return pa.RecordBatch.from_arrays(
        [pa.array(ids, key_type), pa.array(digests, pa.int64()), pa.array(found[:, 0] + shift),
         pa.array(found[:, 1] + shift), pa.array(found[:, 2])], ["doc_id", "digest", "start", "end", "period"])


def _intervals(docs: DataFrame, tile_words: int) -> DataFrame:
    """Periodic intervals of all tiles of all documents. Documents of one tile are searched
    where they are read, many at a time; the tiles of longer ones are spread over all tasks."""
    kind = docs.schema["doc_id"].dataType
    key_type, doc_id = to_arrow_type(kind), f"doc_id {kind.simpleString()}, digest bigint"

    def search_whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in slices(batches):
            hashes, ends = hash_words(texts, SPACED_CASED)
            parts = np.split(hashes, ends[:-1])
            octaves = range((max(map(len, parts)) // MIN_REPEATS).bit_length())
            keys = list(zip(batch.column("doc_id").to_pylist(), batch.column("digest").to_pylist()))
            yield _interval_rows(key_type, keys, [0] * len(parts), parts, octaves)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in slices(batches):
            for found, digest, text in zip(batch.column("doc_id").to_pylist(), batch.column("digest").to_pylist(), texts):
                hashes, _ = hash_words([text], SPACED_CASED)
                for (start, end), octaves in tiles(len(hashes), tile_words).items():
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([found], key_type), pa.array([digest], pa.int64()), pa.array([start], pa.int64()),
                         pa.array([octaves[0]], pa.int64()), pa.array([octaves[-1]], pa.int64()),
                         pa.array([hashes[start:end].tobytes()], pa.binary())],
                        ["doc_id", "digest", "start", "first_octave", "last_octave", "words"])

    def search_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                found, digest, start, first, last, words = (column[i].as_py() for column in batch.columns)
                yield _interval_rows(key_type, [(found, digest)], [start], [np.frombuffer(words, np.uint64)],
                                     range(first, last + 1))

    found = f"{doc_id}, start bigint, end bigint, period bigint"
    # a text has at most one word for every two bytes
    long = F.octet_length("text") > 2 * tile_words - 2
    pieces = map_texts(docs.where(long), cut, f"{doc_id}, start bigint, first_octave bigint, last_octave bigint, words binary")
    return (map_texts(docs.where(~long), search_whole, found)
            .union(map_texts(pieces.repartition("doc_id", "digest", "start", "first_octave"), search_tiles, found)))


def find_runs(docs: DataFrame, tile_words: int = TILE_WORDS) -> DataFrame:
    """All periodic runs of the documents' whole texts, one row per run: ``doc_id``,
    ``digest`` (of the text, which tells documents with one id apart), ``start`` (word number
    from 0), ``length`` (words) and ``period``. Words are what white space separates, and
    upper case differs from lower case. Null and empty texts have no runs; a repeated row
    has its runs once."""
    texts = docs.select("doc_id", "text", F.xxhash64("text").alias("digest")).where(F.col("text").isNotNull())
    found = _intervals(texts, tile_words)
    keys = ["doc_id", "digest", "period"]
    by_start = Window.partitionBy(*keys).orderBy("start", "end")
    before = F.max("end").over(by_start.rowsBetween(Window.unboundedPreceding, -1))
    # two different runs of one period share fewer words than a period
    new = F.coalesce(before - F.col("start") < F.col("period"), F.lit(True)).cast("int")
    runs = (found.withColumn("new", new).withColumn("run", F.sum("new").over(by_start))
            .groupBy(*keys, "run").agg(F.min("start").alias("start"), (F.max("end") - F.min("start")).alias("length")))
    return (runs.where((F.col("length") >= MIN_WORDS) & (F.col("length") >= MIN_REPEATS * F.col("period")))
            .select("doc_id", "digest", "start", "length", "period"))


def collapse_runs(docs: DataFrame, tile_words: int = TILE_WORDS) -> DataFrame:
    """Each document's runs and its text with every run cut down to its first period.

    One row per row of ``docs``: ``doc_id``, ``runs`` (structs of ``start, length, period`` by
    start, then period) and ``collapsed``, the words that stay, joined by single blanks. A word
    goes if any run holds it after that run's first period. A null text counts as empty."""
    runs = find_runs(docs, tile_words).groupBy(F.col("doc_id").alias("_doc"), F.col("digest").alias("_digest")).agg(
        F.sort_array(F.collect_list(F.struct("start", "period", "length"))).alias("runs"))
    texts = docs.select("doc_id", "text")
    # one way for tables of all sizes: each text moves once
    joined = texts.join(runs.hint("merge"), texts["doc_id"].eqNullSafe(runs["_doc"]) & (F.xxhash64("text") == runs["_digest"]), "left")

    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in slices(batches):
            out = []
            for text, runs in zip(texts, batch.column("runs").to_pylist()):
                words = (text or b"").split()
                if runs:
                    dropped = np.zeros(len(words) + 1, np.int64)
                    for run in runs:
                        dropped[run["start"] + run["period"]] += 1
                        dropped[run["start"] + run["length"]] -= 1
                    words = [words[i] for i in np.flatnonzero(np.cumsum(dropped[:-1]) == 0).tolist()]
                out.append(b" ".join(words))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("runs"), pa.array(out, pa.binary()).cast(pa.string())],
                                             ["doc_id", "runs", "collapsed"])
    kind = docs.schema["doc_id"].dataType.simpleString()
    out = map_texts(joined.select("doc_id", "text", F.coalesce("runs", F.array()).alias("runs")), collapse,
                    f"doc_id {kind}, runs array<struct<start: bigint, period: bigint, length: bigint>>, collapsed string")
    ordered = F.transform("runs", lambda r: F.struct(r["start"].alias("start"), r["length"].alias("length"), r["period"].alias("period")))
    return out.select("doc_id", ordered.alias("runs"), "collapsed")


def run_report(docs: DataFrame) -> DataFrame:
    """The number of runs of each document, its run with the most repeats (ties: the first,
    then the smallest period; four nulls without a run), and digests of all its runs and of
    the collapsed text."""
    found = collapse_runs(docs)
    # lengths and periods fit 31 bits, so the products compare the ratios exactly
    best = F.reduce("runs", F.get("runs", F.lit(0)),
                    lambda b, r: F.when(r["length"] * b["period"] > b["length"] * r["period"], r).otherwise(b))
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    return found.withColumn("best", best).select(
        "doc_id", F.size("runs").cast("bigint").alias("n_runs"), "best.start", "best.length", "best.period",
        F.expr("best.length * 1000 div best.period").alias("exponent_milli"),
        F.sha2(F.concat(F.array_join(lines, "\n"), F.when(F.size("runs") > 0, "\n").otherwise("")), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"))
