"""Groups of near-duplicate texts: an exact Jaccard join of word n-gram sets.

Two sets of sizes m and n with a similarity of at least t share a token among their first
few in *any* global order of tokens. Candidates must do so in several orders before their
sets are compared. All orders put frequent n-grams last, so common passages hardly count,
and differ in how they order the rest.

Large groups are never expanded into pairs: equal sets are one document from the start; each
token's documents are first compared with one leader, and only those that this leaves in
different groups are compared with each other.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, functions as F

from tidemark.llm.components import components
from tidemark.llm.storage import map_texts, small_side, stored
from tidemark.llm.words import SPACED, hash_words, mix, sequence_hashes, slices

SHINGLE_WORDS = 5
SIMILAR_PERCENT = 80
# N-grams found this often at least are ordered by frequency; the most frequent ones, at
# most this many, are broadcast. Both only shape the orders: any order gives the same result.
FREQUENT = 4
FREQUENT_MAX = 1_000_000
# N-grams counted together by one task before it passes on those found again.
SLICE_SHINGLES = 2_000_000
_SEEDS = (0x2545F4914F6CDD1D, 0x9FB21C651E98DF25, 0xD1B54A32D192ED03)


def shingle_sets(texts: list[bytes | None], n: int) -> Iterator[np.ndarray]:
    """Each text's distinct n-grams as hashes. Fewer than ``n`` words form one n-gram, no
    words form none."""
    hashes, ends = hash_words(texts, SPACED)
    runs = sequence_hashes(hashes, n)
    start = 0
    for end in ends.tolist():
        words = end - start
        yield np.unique(runs[start:end - n + 1] if words >= n else
                        sequence_hashes(hashes[start:end], words) if words else hashes[:0])
        start = end


def frequent_shingles(docs: DataFrame, n: int) -> tuple[np.ndarray, np.ndarray]:
    """N-grams in many documents, sorted by hash, with a rank from 1 (rarer) to 63. Counts
    are summed over slices of the corpus, leaving out single finds within a slice."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: list[np.ndarray] = []
        for _, texts in chain(slices(batches), [(None, None)]):
            if texts is not None:
                seen.append(np.concatenate(list(shingle_sets(texts, n))))
                if sum(map(len, seen)) < SLICE_SHINGLES:
                    continue
            if seen:
                found, times = np.unique(np.concatenate(seen), return_counts=True)
                seen = []
                often = times > 1
                yield pa.RecordBatch.from_arrays([pa.array(found[often].view(np.int64)), pa.array(times[often])],
                                                 names=["shingle", "times"])
    top = (map_texts(docs.select("text"), count, "shingle bigint, times bigint")
           .groupBy("shingle").agg(F.sum("times").alias("times")).where(F.col("times") >= FREQUENT)
           .orderBy(F.desc("times"), "shingle").limit(FREQUENT_MAX).toArrow())
    shingle = top.column("shingle").to_numpy().view(np.uint64)
    rank = np.minimum(63, 1 + 4 * np.log2(top.column("times").to_numpy() / FREQUENT)).astype(np.uint8)
    order = np.argsort(shingle)
    return shingle[order], rank[order]


def _prefixes(shared: Broadcast, n: int, percent: int):
    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequent, rank = shared.value
        present = np.zeros(1 << 24, bool)
        present[frequent >> np.uint64(40)] = True
        for batch, texts in slices(batches):
            sizes, keys, prefixes = [], [], ([], [], [])
            for shingles in shingle_sets(texts, n):
                ranks = np.zeros(len(shingles), np.uint64)
                maybe = np.flatnonzero(present[shingles >> np.uint64(40)])
                if len(maybe):
                    at = np.minimum(np.searchsorted(frequent, shingles[maybe]), len(frequent) - 1)
                    ranks[maybe] = np.where(frequent[at] == shingles[maybe], rank[at], 0)
                size = len(shingles)
                length = size - -(-percent * size // 100) + 1 if size else 0
                for seed, prefix in zip(_SEEDS, prefixes):
                    tokens = ranks << np.uint64(58) | mix(shingles ^ np.uint64(seed)) >> np.uint64(6)
                    if length < size:
                        tokens = np.partition(tokens, length)[:length]
                    prefix.append(np.sort(tokens).view(np.int64))
                sizes.append(size)
                keys.append((int(mix(shingles).sum().view(np.int64)), int(mix(~shingles).sum().view(np.int64))))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array([k for k, _ in keys], pa.int64()),
                 pa.array([k for _, k in keys], pa.int64()), pa.array(prefixes[0], pa.list_(pa.int64())),
                 *[pa.array([p.astype(np.int32) for p in x], pa.list_(pa.int32())) for x in prefixes[1:]]],
                names=["doc_id", "size", "key1", "key2", "first", "second", "third"])
    return profile


def _enough(shared: Column, size_a: Column, size_b: Column, percent: int) -> Column:
    """Whether so many shared n-grams make two sets similar (in whole numbers)."""
    return 100 * shared >= percent * (size_a + size_b - shared)


def _verified(pairs: DataFrame, docs: DataFrame, profiles: DataFrame, n: int, percent: int) -> DataFrame:
    """The pairs (``a``, ``b``) whose sets are similar: those that also share a token in the
    other orders, then compared in whole. Only the pairs' own documents are moved."""
    def of_both(values: DataFrame, pairs: DataFrame) -> DataFrame:
        for side in ("a", "b"):
            pairs = pairs.join(values.toDF(*[side if c == "doc_id" else f"{c}_{side}" for c in values.columns]), side)
        return pairs

    def documents(pairs: DataFrame) -> DataFrame:
        return small_side(stored(pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct(), "wanted"))

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in slices(batches):
            found = [s.view(np.int64) for s in shingle_sets(texts, n)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found, pa.list_(pa.int64()))],
                                             names=["doc_id", "shingles"])
    pairs = stored(pairs, "pairs")
    prefixes = profiles.select("doc_id", "second", "third").join(documents(pairs), "doc_id")
    pairs = stored(of_both(prefixes, pairs).where(F.arrays_overlap("second_a", "second_b") &
                                                  F.arrays_overlap("third_a", "third_b")).select("a", "b"), "candidates")
    found = stored(map_texts(docs.join(documents(pairs), "doc_id"), sets, "doc_id bigint, shingles array<bigint>"), "sets")
    shared = F.size(F.array_intersect("shingles_a", "shingles_b"))
    similar = _enough(shared, F.size("shingles_a"), F.size("shingles_b"), percent)
    return stored(of_both(found, pairs).where(similar).select("a", "b"), "links")


def near_duplicates(docs: DataFrame, n: int = SHINGLE_WORDS, percent: int = SIMILAR_PERCENT) -> DataFrame:
    """Groups of documents linked by a Jaccard similarity of at least ``percent`` between
    their sets of distinct ``n``-word shingles, case ignored for A-Z.

    Returns one row per row of ``docs`` (``doc_id`` bigint, ``text``): ``doc_id``,
    ``n_shingles`` and ``component_id``, the smallest ``doc_id`` reachable by links, itself
    included. Every link counts, whatever a group's size. Null and blank texts have no
    shingles and no links. Repeated rows are one document; rows without an id have no links
    and no component. Other columns are not used.
    """
    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    shared = docs.sparkSession.sparkContext.broadcast(frequent_shingles(docs, n))
    schema = ("doc_id bigint, size bigint, key1 bigint, key2 bigint, first array<bigint>, second array<int>, "
              "third array<int>")
    profiles = stored(map_texts(docs, _prefixes(shared, n, percent), schema), "profiles")
    equal = ["size", "key1", "key2"]
    filled = profiles.where("size > 0 AND doc_id IS NOT NULL")
    classes = stored(filled.groupBy(*equal).agg(F.min("doc_id").alias("class_id"), F.count(F.lit(1)).alias("members")),
                     "equal-sets")
    repeated = small_side(classes.where("members > 1").drop("members"))
    copies = stored(filled.select("doc_id", *equal).join(repeated, equal).where("doc_id <> class_id").select("doc_id"),
                    "equal-copies")
    single = filled.join(small_side(copies), "doc_id", "left_anti")

    tokens = single.select("doc_id", "size", F.posexplode("first").alias("at", "token"))
    met = tokens.groupBy("token").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("token")
    tokens = stored(tokens.join(met, "token"), "shared-tokens")
    leaders = tokens.groupBy("token").agg(F.min(F.struct("at", "doc_id", "size")).alias("leader"))
    tokens = tokens.join(leaders, "token")

    def possible(at_a: Column, size_a: Column, at_b: Column, size_b: Column) -> Column:
        # if this is the first token both have, no more than the rest of either can follow
        return _enough(F.least(size_a - at_a, size_b - at_b), size_a, size_b, percent)
    leader = F.col("leader")
    led = (tokens.where((F.col("doc_id") != leader["doc_id"]) &
                        possible(F.col("at"), F.col("size"), leader["at"], leader["size"]))
           .select(F.col("doc_id").alias("a"), leader["doc_id"].alias("b")).distinct())
    links = _verified(led, docs, profiles, n, percent)
    joined = stored(components(links), "led-groups")

    # what the leaders left apart: in each token's documents, all outside its largest group
    tokens = stored(tokens.join(joined.withColumnRenamed("node", "doc_id"), "doc_id", "left")
                    .select("token", "doc_id", "size", "at", F.col("leader.doc_id").alias("leader"),
                            F.coalesce("component", "doc_id").alias("part")), "grouped-tokens")
    largest = (tokens.groupBy("token", "part").count().groupBy("token")
               .agg(F.max(F.struct("count", "part"))["part"].alias("main"), F.count(F.lit(1)).alias("parts")))
    apart = tokens.join(largest.where("parts > 1").drop("parts"), "token")
    x, y = apart.where("part <> main AND doc_id <> leader").alias("x"), apart.where("doc_id <> leader").alias("y")
    rest = (x.join(y, (F.col("x.token") == F.col("y.token")) & (F.col("x.part") != F.col("y.part")) &
                   ((F.col("y.part") == F.col("y.main")) | (F.col("x.doc_id") < F.col("y.doc_id"))) &
                   possible(F.col("x.at"), F.col("x.size"), F.col("y.at"), F.col("y.size")))
            .select(F.greatest("x.doc_id", "y.doc_id").alias("a"), F.least("x.doc_id", "y.doc_id").alias("b")).distinct())
    links = links.unionAll(_verified(rest, docs, profiles, n, percent))
    of_class = components(links).withColumnRenamed("node", "class_id")
    members = (profiles.select("doc_id", *equal).join(repeated, equal, "left")
               .withColumn("class_id", F.coalesce("class_id", "doc_id")).join(small_side(of_class), "class_id", "left"))
    return members.select("doc_id", F.col("size").alias("n_shingles"),
                          F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "class_id")).alias("component_id"))


def one_of_each(docs: DataFrame, n: int = SHINGLE_WORDS, percent: int = SIMILAR_PERCENT) -> DataFrame:
    """``docs`` with one document of each near-duplicate group: the one with the smallest
    ``doc_id``. All columns stay as they are. Of rows with equal ids and texts one stays, also
    where the id is null; rows without an id are compared with no others. Documents without
    words are near nothing and stay."""
    extra = near_duplicates(docs, n, percent).where("component_id <> doc_id").select(F.col("doc_id").alias("_id"))
    extra = small_side(stored(extra, "near-duplicates"))
    return _once(docs.join(extra, docs["doc_id"] == extra["_id"], "left_anti"), docs)


def _once(rows: DataFrame, docs: DataFrame) -> DataFrame:
    """``rows`` (some of ``docs``) with one of those that share ``doc_id`` and ``text``. Only
    texts whose id occurs more than once are shuffled."""
    repeated = docs.groupBy(F.col("doc_id").alias("_id")).agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("_id")
    repeated = stored(repeated, "repeated-ids")
    if repeated.isEmpty():
        return rows
    repeated = small_side(repeated)
    same = rows["doc_id"].eqNullSafe(repeated["_id"])
    return rows.join(repeated, same, "left_anti").unionAll(
        rows.join(repeated, same, "left_semi").dropDuplicates(["doc_id", "text"]))
