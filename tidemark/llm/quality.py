"""Text quality grades by ordinal regression on hashed text features.

Graded ratings 0..K-1 are modelled with a cumulative link: one weight vector w, shared by
all grades, and ordered thresholds t_1 < ... < t_{K-1}, with
P(grade >= k) = sigmoid(w.x - t_k). x marks which hashed words, and which bands of a few
shape measures (repetition, symbols, capitals), a text shows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from tidemark.llm.storage import map_texts, stored
from tidemark.llm.words import SPACED, hash_words, mix, slices

FEATURE_BITS = 20
# Rated texts used for fitting (chosen by a hash of their id), and bytes read of them in all.
SAMPLE_TEXTS = 10_000
SAMPLE_BYTES = 64 << 20
# A word counts as a feature only if this many sampled texts have it.
MIN_TEXTS = 4


def features(texts: list[bytes | None]) -> tuple[np.ndarray, np.ndarray]:
    """The distinct features of each text as hashed positions, and where each text's end.
    Whole texts are read; a null or empty text has only its shape features."""
    hashes, ends = hash_words(texts, SPACED)
    found, counts = [], []
    for t, text in enumerate(texts):
        words = hashes[ends[t - 1] if t else 0:ends[t]]
        distinct = np.unique(words)
        data = np.frombuffer(text or b"", np.uint8)
        size = max(1, len(data))
        upper = np.count_nonzero((data >= 65) & (data <= 90)) / size
        symbols = np.count_nonzero((data > 32) & (data < 127) & ~_ALNUM[data]) / size
        shape = np.array([int(8 * len(distinct) / max(1, len(words))), 100 + min(15, int(40 * upper)),
                          200 + min(15, int(40 * symbols)), 300 + int(np.log2(len(words) + 1))], np.uint64)
        own = np.unique(np.concatenate((distinct, mix(shape + np.uint64(1)))) >> np.uint64(64 - FEATURE_BITS))
        found.append(own)
        counts.append(len(own))
    return np.concatenate([np.empty(0, np.uint64), *found]).astype(np.int64), np.cumsum(counts, dtype=np.int64)


_ALNUM = np.array([chr(b).isalnum() and b < 128 for b in range(256)])


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


@dataclass
class OrdinalModel:
    """Shared weights per hashed feature and one threshold per grade above the lowest."""
    weights: np.ndarray
    thresholds: np.ndarray

    def tails(self, texts: list[bytes | None]) -> np.ndarray:
        """P(grade >= k) for k = 1..K-1, one row per text; their sum is the expected grade."""
        found, ends = features(texts)
        total = np.concatenate(([0.0], np.cumsum(self.weights[found])))
        score = total[ends] - total[np.concatenate(([0], ends[:-1]))] if len(ends) else np.empty(0)
        return _sigmoid(score[:, None] - self.thresholds)


def _all_features(texts: list[bytes | None], at_once: int = 256) -> tuple[np.ndarray, np.ndarray]:
    """``features`` of many texts, with the working memory of a few."""
    parts = [features(texts[i:i + at_once]) for i in range(0, len(texts), at_once)]
    counts = np.concatenate([np.diff(ends, prepend=0) for _, ends in parts])
    return np.concatenate([found.astype(np.int32) for found, _ in parts]), np.cumsum(counts)


def fit(texts: list[bytes | None], grades: np.ndarray, n_grades: int, **options: float) -> OrdinalModel:
    """A model fitted on texts at hand; see ``fit_features``."""
    return fit_features(*_all_features(texts), grades, n_grades, **options)


def fit_features(found: np.ndarray, ends: np.ndarray, grades: np.ndarray, n_grades: int, rounds: int = 300,
                 rate: float = 0.1, penalty: float = 3e-5) -> OrdinalModel:
    """Maximum-likelihood weights and thresholds by full-batch Adam with an L1 penalty,
    which keeps words that say nothing about quality at zero."""
    n_texts = len(ends)
    rows = np.repeat(np.arange(n_texts, dtype=np.int32), np.diff(ends, prepend=0))
    frequent = np.bincount(found, minlength=1 << FEATURE_BITS) >= MIN_TEXTS
    used = frequent[found]
    kept, found, rows = np.flatnonzero(frequent), found[used], rows[used]
    place = np.zeros(1 << FEATURE_BITS, np.int32)
    place[kept] = np.arange(len(kept))
    found = place[found]
    # params: one weight per kept feature, the first threshold, then log gaps between thresholds
    params = np.zeros(len(kept) + n_grades - 1)
    above = grades[:, None] >= np.arange(1, n_grades)
    share = np.clip(above.mean(axis=0), 0.01, 0.99)
    start = np.maximum.accumulate(np.log((1 - share) / share) + 1e-2 * np.arange(n_grades - 1))
    params[len(kept)] = start[0]
    params[len(kept) + 1:] = np.log(np.maximum(np.diff(start), 0.05))
    first = second = np.zeros_like(params)
    for step in range(1, rounds + 1):
        gaps = np.exp(params[len(kept) + 1:])
        thresholds = params[len(kept)] + np.concatenate(([0.0], np.cumsum(gaps)))
        score = np.bincount(rows, params[:len(kept)][found], minlength=n_texts)
        tail = _sigmoid(score[:, None] - thresholds)
        # likelihood of the observed grade: the difference of two neighbouring tails
        padded = np.column_stack((np.ones(n_texts), tail, np.zeros(n_texts)))
        at = np.arange(n_texts)
        chance = np.maximum(padded[at, grades] - padded[at, grades + 1], 1e-9)
        slope = padded * (1 - padded)
        by_score = -(slope[at, grades] - slope[at, grades + 1]) / chance / n_texts
        by_threshold = np.zeros((n_texts, n_grades + 1))
        by_threshold[at, grades] += slope[at, grades] / chance
        by_threshold[at, grades + 1] -= slope[at, grades + 1] / chance
        by_threshold = by_threshold[:, 1:-1].mean(axis=0)
        gradient = np.concatenate((
            np.bincount(found, by_score[rows], minlength=len(kept)) + penalty * np.sign(params[:len(kept)]),
            [by_threshold.sum()], gaps * np.cumsum(by_threshold[::-1])[::-1][1:]))
        first = 0.9 * first + 0.1 * gradient
        second = 0.99 * second + 0.01 * gradient ** 2
        params = params - rate * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.99 ** step)) + 1e-8)
    weights = np.zeros(1 << FEATURE_BITS)
    weights[kept] = params[:len(kept)]
    return OrdinalModel(weights, params[len(kept)] + np.concatenate(([0.0], np.cumsum(np.exp(params[len(kept) + 1:])))))


def rated_sample(docs: DataFrame, ratings: DataFrame, max_texts: int = SAMPLE_TEXTS,
                 max_bytes: int = SAMPLE_BYTES) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The features of at most ``max_texts`` rated texts, where each text's end, and the
    grades. The texts are those whose ids hash lowest, as many as fit in ``max_bytes``, none
    longer than a 64th of that. Tasks read them, in whole, and return only their features.
    ``ratings`` has ``doc_id`` and ``grade``; of several grades of a document the lowest
    counts."""
    def described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in slices(batches):
            found, ends = features(texts)
            packed = [own.tobytes() for own in np.split(found.astype("<i4"), ends[:-1])]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("place", "grade", "size")), pa.array(packed, pa.binary())],
                                             names=["place", "grade", "size", "features"])
    chosen = (ratings.where(F.col("doc_id").isNotNull() & F.col("grade").isNotNull())
              .groupBy("doc_id").agg(F.min("grade").cast("int").alias("grade"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_texts))
    rated = (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").where(F.octet_length("text") <= max_bytes // 64)
             .select(F.struct(F.xxhash64("doc_id").alias("at"), F.xxhash64("doc_id", "text").alias("tie")).alias("place"),
                     "grade", F.octet_length("text").alias("size"), "text"))
    rows = stored(map_texts(rated, described, "place struct<at: bigint, tie: bigint>, grade int, size int, features binary"),
                  "rated-texts")
    found: list[np.ndarray] = []
    grades: list[int] = []
    size = 0
    for row in rows.orderBy("place").toLocalIterator():
        size += row["size"]
        if size > max_bytes:
            break
        found.append(np.frombuffer(row["features"], "<i4"))
        grades.append(row["grade"])
    return (np.concatenate([np.empty(0, np.int32), *found]), np.cumsum([len(own) for own in found], dtype=np.int64),
            np.array(grades, np.int64))


def train(docs: DataFrame, ratings: DataFrame, n_grades: int, **bounds: int) -> OrdinalModel:
    """A model fitted on ``rated_sample``. Without any rated text it gives every text the
    same chance of each grade, so nothing is told apart."""
    found, ends, grades = rated_sample(docs, ratings, **bounds)
    if not len(grades):
        return OrdinalModel(np.zeros(1 << FEATURE_BITS), np.zeros(n_grades - 1))
    return fit_features(found, ends, grades, n_grades)


def grade(docs: DataFrame, model: OrdinalModel, select_from: int) -> DataFrame:
    """``doc_id``, ``expected_grade`` and ``p_select`` = P(grade >= ``select_from``) for
    every row of ``docs``, from whole texts. Null texts are graded as empty ones; repeated
    rows get equal grades."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in slices(batches):
            tails = shared.value.tails(texts)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(tails.sum(axis=1)),
                                              pa.array(tails[:, select_from - 1])],
                                             names=["doc_id", "expected_grade", "p_select"])
    id_type = docs.schema["doc_id"].dataType.simpleString()
    return map_texts(docs.select("doc_id", "text"), score, f"doc_id {id_type}, expected_grade double, p_select double")


def select(docs: DataFrame, model: OrdinalModel, select_from: int, min_chance: float = 0.5) -> DataFrame:
    """The rows of ``docs``, unchanged, whose texts reach grade ``select_from`` with a
    chance of at least ``min_chance``."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in slices(batches):
            yield batch.filter(pa.array(shared.value.tails(texts)[:, select_from - 1] >= min_chance))
    return map_texts(docs, keep, docs.schema)
