"""Mixing text sources to target weights with a low-discrepancy schedule.

A mix is a sequence of slots of ``block_words`` words. The golden-ratio sequence maps
every slot to a point of [0, 1), the sources' cumulative shares map the point to a
source, and the slot's rank among its source's slots says which block of that source
fills it. A source's blocks cut its shuffled documents, read up to ``repeats`` times
over, into equal runs of words. So every stretch of the mix holds the sources in nearly
their target shares.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from tidemark.llm.storage import small_side, stored

BLOCK_WORDS = 1024
REPEATS = 3
# Documents of a source are shuffled by hash in this many buckets, slots in runs of this
# length, so that no source is ordered in one task.
SHUFFLE_BITS = 12
SLOT_RUN = 1 << 16
_GOLDEN = 0x9E3779B97F4A7C15


def source_targets(sizes: Sequence[int], weights: Sequence[float], repeats: int = REPEATS) -> list[float]:
    """Words to take from each source: all words shared by weight, none above ``repeats``
    times its source's size; what exceeds that is shared again by weight."""
    targets = [0.0] * len(sizes)
    left, free = float(sum(sizes)), {i for i, w in enumerate(weights) if w > 0}
    while free:
        total = sum(weights[i] for i in free)
        share = {i: left * weights[i] / total for i in free}
        full = {i for i in free if share[i] > repeats * sizes[i]}
        for i in full or free:
            targets[i] = float(repeats * sizes[i]) if full else share[i]
        if not full:
            break
        left -= sum(targets[i] for i in full)
        free -= full
    return targets


def running_start(rows: DataFrame, key: str, bucket: str, order: Sequence[Column | str], amount: str,
                  out: str) -> DataFrame:
    """Add ``out``: the sum of ``amount`` over the key's earlier rows, ordered by bucket
    and then ``order``. Each bucket is summed in its own task, on top of a small table of
    the totals of earlier buckets."""
    earlier = Window.partitionBy(key).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    offsets = (rows.groupBy(key, bucket).agg(F.sum(amount).alias("_sum"))
               .select(key, bucket, F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_before")))
    within = Window.partitionBy(key, bucket).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return (rows.withColumn(out, F.coalesce(F.sum(amount).over(within), F.lit(0)))
            .join(offsets, [key, bucket]).withColumn(out, F.col(out) + F.col("_before")).drop("_before"))


def slot_schedule(spark: SparkSession, shares: Sequence[float], slots: int) -> DataFrame:
    """``slot``, its source's position ``s`` in ``shares``, and the slot's rank ``block``
    among that source's slots."""
    bounds = np.cumsum(shares) / max(sum(shares), 1e-300)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            slot = batch.column(0).to_numpy()
            point = (slot.astype(np.uint64) * np.uint64(_GOLDEN) >> np.uint64(11)) / float(1 << 53)
            source = np.minimum(np.searchsorted(bounds, point, "right"), len(bounds) - 1)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(source.astype(np.int32))], names=["slot", "s"])
    rows = (spark.range(slots).mapInArrow(assign, "slot bigint, s int")
            .withColumns({"_run": F.floor(F.col("slot") / SLOT_RUN), "_one": F.lit(1)}))
    return running_start(rows, "s", "_run", ["slot"], "_one", "block").select("slot", "s", "block")


def mix_sources(docs: DataFrame, weight_of: Mapping[str | None, float], repeats: int = REPEATS,
                block_words: int = BLOCK_WORDS) -> tuple[DataFrame, DataFrame]:
    """Mix ``docs`` (``doc_id``, ``text``, ``source``) to the given weights per source.

    Returns two tables. The documents: one row per row of ``docs`` with ``row`` (a number
    for joining), ``doc_id``, ``size`` (words; 0 for null), ``source_size`` and ``target``
    of its source. The mix: ``slot``, ``row``, ``reading`` (0 for the source's first
    reading), ``first_word`` and ``words`` taken of that document in that slot. Sources
    without a weight are left out of the mix; a null source is a source. The order of a
    source's documents hangs on their ids alone, so reruns agree.
    """
    spark = docs.sparkSession
    sizes = stored(docs.select("doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")),
                                                              F.lit(0)).cast("bigint").alias("size"))
                   .withColumn("row", F.monotonically_increasing_id()), "mix-sizes")
    # one row per source, as many as the caller's weights name
    totals = [(r["source"], r["words"]) for r in sizes.groupBy("source").agg(F.sum("size").alias("words")).collect()]
    totals.sort(key=lambda x: (x[0] is None, x[0] or ""))
    targets = source_targets([n for _, n in totals], [weight_of.get(s, 0) for s, _ in totals], repeats)
    table = spark.createDataFrame([(s, i, n, t, round(t)) for i, ((s, n), t) in enumerate(zip(totals, targets))],
                                  "_source string, s int, source_size bigint, target double, limit bigint")
    known = sizes.join(F.broadcast(table), sizes["source"].eqNullSafe(table["_source"])).drop("_source")
    order = F.xxhash64("doc_id")
    placed = running_start(known.withColumn("_bucket", F.shiftrightunsigned(order, 64 - SHUFFLE_BITS)), "s", "_bucket",
                           [order, "doc_id", "size", "row"], "size", "start")
    at = F.col("reading") * F.col("source_size") + F.col("start")
    end = F.least(F.col("at") + F.col("size"), F.col("limit"))
    pieces = (placed.where("size > 0").withColumn("reading", F.explode(F.sequence(F.lit(0), F.lit(repeats - 1))))
              .withColumn("at", at).where("at < limit").withColumn("end", end)
              .withColumn("block", F.explode(F.sequence(F.floor(F.col("at") / block_words),
                                                        F.floor((F.col("end") - 1) / block_words)))))
    begin = F.greatest(F.col("at"), F.col("block") * block_words)
    blocks = [-(-round(t) // block_words) for t in targets]
    slots = slot_schedule(spark, blocks, sum(blocks)) if sum(blocks) else spark.range(0).selectExpr(
        "id AS slot", "0 AS s", "id AS block")
    # a source may miss its last few slots by the schedule's rounding; those blocks come last
    mix = (pieces.join(slots, ["s", "block"], "left")
           .select(F.coalesce("slot", F.lit(sum(blocks)) + F.col("block")).alias("slot"), "row", "reading",
                   (begin - F.col("at")).alias("first_word"),
                   (F.least(F.col("end"), (F.col("block") + 1) * block_words) - begin).alias("words")))
    return known.select("row", "doc_id", "size", "source_size", "target"), mix


def taken_words(docs: DataFrame, weight_of: Mapping[str | None, float]) -> DataFrame:
    """``doc_id``, ``size``, ``source_size``, ``target``, ``taken`` (words that the mix takes,
    repeats counted) and ``first_slot`` (the first slot that holds words of it; null if none
    does) for every row of ``docs``."""
    rows, mix = mix_sources(docs, weight_of)
    taken = mix.groupBy("row").agg(F.sum("words").alias("taken"), F.min("slot").alias("first_slot"))
    return (rows.join(taken, "row", "left")
            .select("doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken"), "first_slot"))


def mixed_documents(docs: DataFrame, weight_of: Mapping[str | None, float]) -> DataFrame:
    """The documents of the mix in its order, with the columns of ``docs``: each as often as
    the mix reads it, at the slots where the readings begin, whole even where the mix ends
    inside it, and absent if not read at all. Texts without words take no part."""
    rows, mix = mix_sources(docs, weight_of)
    readings = (mix.join(rows, "row").groupBy(F.col("doc_id").alias("id"), "reading").agg(F.min("slot").alias("slot")))
    whole = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("doc"))
    return (whole.join(small_side(stored(readings, "mix-readings")), F.col("doc.doc_id").eqNullSafe(F.col("id")))
            .orderBy("slot", "id").select("doc.*"))


def weights_by_order(docs: DataFrame, cycle: Sequence[float]) -> dict[str | None, float]:
    """Weights for all sources of ``docs``: ``cycle`` over and over, in code point order of
    the names, the null source last."""
    names = [r["source"] for r in docs.select("source").distinct().collect()]
    names.sort(key=lambda s: (s is None, s or ""))
    return {s: cycle[i % len(cycle)] for i, s in enumerate(names)}
