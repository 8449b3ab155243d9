"""Language identification by a small convolutional network over bytes.

Texts are cut into windows of a fixed number of UTF-8 bytes. Filters of several widths slide
over a window, the strongest response of each filter in the window is kept, and a softmax over
these gives the chance of each language. A text's chances are the mean of its windows'.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from tidemark.llm.storage import map_texts, stored
from tidemark.llm.words import slices

WINDOW_BYTES = 128
WIDTHS, FILTERS, BYTE_FEATURES = (2, 3, 4, 5), 16, 8
UNKNOWN = "und"
# The texts that a model learns from: so many per language and in all (chosen by a hash), and
# so many bytes of each, from a place that the hash gives.
TEXTS_PER_LANGUAGE, MAX_TEXTS, BYTES_PER_TEXT = 400, 10_000, 1024
# Windows evaluated at once, which bounds the working memory.
WINDOWS_AT_ONCE = 128


def windows(texts: list[bytes | None]) -> tuple[np.ndarray, np.ndarray]:
    """The texts' bytes in rows of ``WINDOW_BYTES``, each text filled up with zeros, and each
    text's number of rows."""
    counts = np.array([-(-len(t or b"") // WINDOW_BYTES) for t in texts], np.int64)
    padded = b"".join((t or b"").ljust(n * WINDOW_BYTES, b"\0") for t, n in zip(texts, counts.tolist()))
    return np.frombuffer(padded, np.uint8).reshape(-1, WINDOW_BYTES), counts


class ByteNetwork:
    """The network; ``parts`` are its arrays by name."""

    def __init__(self, languages: list[str], seed: int = 0):
        self.languages = languages
        rng = np.random.default_rng(seed)

        def start(*shape: int) -> np.ndarray:
            return rng.normal(0, np.sqrt(2 / shape[0]), shape).astype(np.float32)
        self.parts = {"bytes": rng.normal(0, 1, (256, BYTE_FEATURES)).astype(np.float32),
                      "out": start(len(WIDTHS) * FILTERS, len(languages)), "out_bias": np.zeros(len(languages), np.float32)}
        self.parts["bytes"][0] = 0  # what fills up short windows says nothing
        for w in WIDTHS:
            self.parts |= {f"filter{w}": start(w * BYTE_FEATURES, FILTERS), f"bias{w}": np.zeros(FILTERS, np.float32)}

    def _responses(self, rows: np.ndarray, w: int) -> tuple[np.ndarray, np.ndarray]:
        """What the filters of width ``w`` see at each place, and their responses there."""
        seen = self.parts["bytes"][rows].reshape(len(rows), -1)
        seen = np.lib.stride_tricks.sliding_window_view(seen, w * BYTE_FEATURES, axis=1)[:, ::BYTE_FEATURES]
        return seen, (seen.reshape(-1, w * BYTE_FEATURES) @ self.parts[f"filter{w}"]).reshape(*seen.shape[:2], FILTERS)

    def _softmax(self, pooled: np.ndarray) -> np.ndarray:
        scores = pooled @ self.parts["out"] + self.parts["out_bias"]
        chances = np.exp(scores - scores.max(axis=1, keepdims=True))
        return chances / chances.sum(axis=1, keepdims=True)

    def _tables(self) -> list[np.ndarray]:
        """What a byte adds to every filter's response, by its place in the filter. Filters are
        in order of their widths, so a place's table lacks the first, narrower ones."""
        return [np.concatenate([self.parts["bytes"] @ self.parts[f"filter{w}"][place * BYTE_FEATURES:(place + 1) * BYTE_FEATURES]
                                for w in WIDTHS if w > place], axis=1) for place in range(max(WIDTHS))]

    def chances(self, rows: np.ndarray) -> np.ndarray:
        """P(language) for each window."""
        tables, n_filters = self._tables(), len(WIDTHS) * FILTERS
        bias = np.concatenate([self.parts[f"bias{w}"] for w in WIDTHS])
        pooled = np.empty((len(rows), n_filters), tables[0].dtype)
        for i in range(0, len(rows), WINDOWS_AT_ONCE):
            part = np.ascontiguousarray(rows[i:i + WINDOWS_AT_ONCE].T)
            responses = tables[0][part]
            for place, table in enumerate(tables[1:], 1):
                responses[:-place, :, n_filters - table.shape[1]:] += table[part[place:]]
            for k, w in enumerate(WIDTHS):
                own = slice(k * FILTERS, (k + 1) * FILTERS)
                pooled[i:i + part.shape[1], own] = responses[:WINDOW_BYTES - w + 1, :, own].max(axis=0)
        return self._softmax(np.maximum(pooled + bias, 0))

    def gradients(self, rows: np.ndarray, wanted: np.ndarray) -> dict[str, np.ndarray]:
        """Of the mean cross entropy over the windows ``rows`` of languages ``wanted``."""
        pooled, places, views = [], [], []
        for w in WIDTHS:
            seen, responses = self._responses(rows, w)
            places.append(responses.argmax(axis=1))
            views.append(seen)
            pooled.append(np.maximum(responses.max(axis=1) + self.parts[f"bias{w}"], 0))
        pooled = np.concatenate(pooled, axis=1)
        error = self._softmax(pooled)
        error[np.arange(len(rows)), wanted] -= 1
        error /= len(rows)
        found = {"out": pooled.T @ error, "out_bias": error.sum(axis=0), "bytes": np.zeros_like(self.parts["bytes"])}
        back = (error @ self.parts["out"].T) * (pooled > 0)
        for k, w in enumerate(WIDTHS):
            own = back[:, k * FILTERS:(k + 1) * FILTERS]
            # only the strongest place of each filter takes part
            strongest = views[k][np.arange(len(rows))[:, None], places[k]]
            found[f"filter{w}"] = np.einsum("bfi,bf->if", strongest, own)
            found[f"bias{w}"] = own.sum(axis=0)
            to_bytes = own[:, :, None] * self.parts[f"filter{w}"].T
            at = rows[np.arange(len(rows))[:, None, None], places[k][:, :, None] + np.arange(w)]
            np.add.at(found["bytes"], at.ravel(), to_bytes.reshape(-1, BYTE_FEATURES))
        found["bytes"][0] = 0
        return found


def fit(texts: list[bytes], languages: list[str], epochs: int = 6, batch: int = 256, rate: float = 8e-3) -> ByteNetwork:
    """A network that has learnt the texts' languages (Adam, the same result in every run)."""
    names = sorted(set(languages))
    network = ByteNetwork(names)
    rows, counts = windows(texts)
    wanted = np.repeat([names.index(n) for n in languages], counts)
    rng = np.random.default_rng(1)
    first = {k: np.zeros_like(v) for k, v in network.parts.items()}
    second = {k: np.zeros_like(v) for k, v in network.parts.items()}
    step, steps = 0, max(1, epochs * -(-len(rows) // batch))
    for _ in range(epochs):
        order = rng.permutation(len(rows))
        for i in range(0, len(rows), batch):
            step += 1
            for name, gradient in network.gradients(rows[order[i:i + batch]], wanted[order[i:i + batch]]).items():
                first[name] = 0.9 * first[name] + 0.1 * gradient
                second[name] = 0.99 * second[name] + 0.01 * gradient ** 2
                change = first[name] / (1 - 0.9 ** step) / (np.sqrt(second[name] / (1 - 0.99 ** step)) + 1e-8)
                network.parts[name] = (network.parts[name] - rate * (1 - step / (steps + 1)) * change).astype(np.float32)
    return network


def train(labelled: DataFrame) -> ByteNetwork | None:
    """A network fitted on a bounded sample of ``labelled`` (``text``, ``lang``), or none if
    no row has both a text with letters and a language."""
    data = F.col("text").cast("binary")
    usable = labelled.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    chosen = usable.select("lang", data.alias("text"), F.xxhash64("text").alias("hash"))
    by_hash = Window.partitionBy("lang").orderBy("hash")
    start = F.expr(f"int(1 + pmod(hash, greatest(1, octet_length(text) - {BYTES_PER_TEXT})))")
    # ranked without the texts, so a language with most of the rows sends only short ones
    pieces = chosen.select("lang", "hash", F.substr("text", start, F.lit(BYTES_PER_TEXT)).alias("text"))
    sample = (stored(pieces.withColumn("nth", F.row_number().over(by_hash)).where(F.col("nth") <= TEXTS_PER_LANGUAGE), "language-sample")
              .orderBy("nth", "lang").limit(MAX_TEXTS).toPandas())
    if sample.empty:
        return None
    return fit([bytes(t) for t in sample["text"]], sample["lang"].tolist())


def identify(docs: DataFrame, network: ByteNetwork | None) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` (its chance) of each row's whole text. A text
    that is null or has no letter is ``und`` with score 0, and so is all without a network."""
    shared = docs.sparkSession.sparkContext.broadcast(network)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        network = shared.value
        for batch, texts in slices(batches):
            known = np.array(batch.column("has_letter").to_pylist(), bool)
            names, scores = np.full(len(texts), UNKNOWN, object), np.zeros(len(texts))
            if network is not None and known.any():
                rows, counts = windows([t for t, ok in zip(texts, known) if ok])
                mean = np.add.reduceat(network.chances(rows), np.cumsum(counts) - counts, axis=0) / counts[:, None]
                names[known] = np.array(network.languages, object)[mean.argmax(axis=1)]
                scores[known] = np.minimum(mean.max(axis=1), 1)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(names, pa.string()), pa.array(scores)],
                                             ["doc_id", "lang_pred", "score"])
    letters = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("has_letter")
    id_type = docs.schema["doc_id"].dataType.simpleString()
    return map_texts(docs.select("doc_id", "text", letters), predict, f"doc_id {id_type}, lang_pred string, score double")
