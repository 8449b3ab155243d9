"""Prefix aggregates over an ordered column, split so that no key lands in one task.

A running value per key ("the largest time seen before this row", a running sum, the
previous row) is a window partitioned by the key, which Spark runs in one task per
key; without a key it runs in a single task for the whole table. When some key has more
rows than one task should scan, ``cut`` sorts the table by key and order into ranges of
about equal row counts and writes it once. Every following scan computes its value per
(key, range) and adds what the key's earlier ranges contribute, from a table with at
most one row per range. So a chain of scans reads the written ranges again for each of
its steps but writes only those small tables.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F
from pyspark.sql.types import DoubleType, FloatType

from tidemark.session import checkpoint_root

_COMBINE = {
    "max": (F.max, F.greatest),
    "min": (F.min, F.least),
    "sum": (F.sum, lambda a, b: F.when(a.isNull(), b).when(b.isNull(), a).otherwise(a + b)),
}

# Rows one task should scan for a key; a table with a larger key is cut into ranges of
# about this many rows.
DEFAULT_ROWS_PER_RANGE = 1 << 20
# Tables of earlier ranges' values (one row per range) up to this size are broadcast.
BROADCAST_RANGES = 100_000
# The column that holds a row's range in a cut table; drop it after the last scan.
RANGE = "__range"


def cut(df: DataFrame, keys: Sequence[str], order: str | Sequence[str],
        rows_per_range: int | None = None) -> tuple[DataFrame, int]:
    """``df`` ready for scans over ``keys`` in ``order``, and its number of ranges.

    When no key has more than ``rows_per_range`` rows, that is ``df`` itself and 1. Else
    the rows are cut by count, wherever their order values lie, and written to the
    checkpoint folder with their range in column ``RANGE``."""
    limit = DEFAULT_ROWS_PER_RANGE if rows_per_range is None else rows_per_range
    order = [order] if isinstance(order, str) else list(order)
    sizes = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n")).agg(F.max("n").alias("largest"), F.sum("n").alias("rows"))
    size = sizes.first()
    if (size["largest"] or 0) <= limit:
        return df, 1
    ranges = -(-size["rows"] // limit)
    checkpoint_root(df.sparkSession)
    placed = df.repartitionByRange(ranges, *keys, *order).withColumn(RANGE, F.spark_partition_id())
    return placed.checkpoint(eager=True), ranges


def prefix_aggregate(df: DataFrame, value: Column | str, how: str, order_col: str | Sequence[str],
                     out_col: str, keys: Sequence[str] = (), inclusive: bool = False,
                     ranges: int | None = None) -> DataFrame:
    """Add ``out_col`` = aggregate ``how`` (max, min or sum) of ``value`` over the rows of
    the same ``keys`` that come before this row in ``order_col`` (and the row itself when
    ``inclusive``). The order (one column or several) must be unique within a key. Null
    when nothing precedes. For several scans over the same keys and order, ``cut`` the
    table first and pass its number of ``ranges`` to each; else it is cut here.
    """
    if ranges is None:
        df, ranges = cut(df, keys, order_col)
        return prefix_aggregate(df, value, how, order_col, out_col, keys, inclusive, ranges).drop(RANGE)
    order = [order_col] if isinstance(order_col, str) else list(order_col)
    agg_fn, combine = _COMBINE[how]
    value = F.col(value) if isinstance(value, str) else value
    floating = how == "sum" and isinstance(df.select(value).schema[0].dataType, (DoubleType, FloatType))
    parts = _exact_parts(value) if floating else [value]
    within = [*keys] if ranges == 1 else [*keys, RANGE]
    frame = Window.partitionBy(*within).orderBy(*order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow if inclusive else -1)
    results = [agg_fn(part).over(frame) for part in parts]
    if ranges > 1:
        names = [f"__carry{i}" for i in range(len(parts))]
        carries = _carries(df, parts, agg_fn, keys, names)
        if ranges <= BROADCAST_RANGES:
            carries = F.broadcast(carries)
        scanned = df.select("*", *[r.alias(f"__local{i}") for i, r in enumerate(results)])
        same = scanned[RANGE] == carries["__to"]
        for i, key in enumerate(keys):
            same &= scanned[key].eqNullSafe(carries[f"__key{i}"])
        df = scanned.join(carries, same, "left")
        results = [combine(F.col(name), F.col(f"__local{i}")) for i, name in enumerate(names)]
        helpers = ["__to", *names, *[f"__key{i}" for i in range(len(keys))], *[f"__local{i}" for i in range(len(parts))]]
    else:
        helpers = []
    result = results[0].cast("double") + results[1] if floating else results[0]
    return df.withColumn(out_col, result).drop(*helpers)


def _exact_parts(value: Column) -> list[Column]:
    """A floating-point value as a decimal and what the decimal leaves over (nothing, for
    ordinary measurements). Decimals add up exactly, so a sum does not depend on where
    the rows were cut."""
    value = value.cast("double")
    fixed = F.when(value.isNotNull(), F.coalesce(value.try_cast("decimal(28,12)"), F.lit(0).cast("decimal(28,12)")))
    return [fixed, value - fixed.cast("double")]


def _carries(df: DataFrame, parts: Sequence[Column], agg_fn, keys: Sequence[str], names: Sequence[str]) -> DataFrame:
    """For each range that continues a key from earlier ranges, what those contribute. A
    range continues at most one key, so there are fewer rows than ranges. They are written
    out, so that later scans of a chain do not compute them again."""
    named = [F.col(k).alias(f"__key{i}") for i, k in enumerate(keys)]
    key_names = [f"__key{i}" for i in range(len(keys))]
    totals = df.select(*named, F.col(RANGE).alias("__to"), *[p.alias(n) for p, n in zip(parts, names)]) \
               .groupBy(*key_names, "__to").agg(*[agg_fn(n).alias(n) for n in names])
    by_range = Window.partitionBy(*key_names).orderBy("__to")
    earlier = by_range.rowsBetween(Window.unboundedPreceding, -1)
    carried = totals.select(*key_names, "__to", F.row_number().over(by_range).alias("__nth"),
                            *[agg_fn(n).over(earlier).alias(n) for n in names])
    return carried.where("__nth > 1").drop("__nth").checkpoint(eager=True)


def previous_row(df: DataFrame, payload: Sequence[str], order: str | Sequence[str], out_col: str,
                 keys: Sequence[str] = (), ranges: int | None = None) -> DataFrame:
    """Add ``out_col``: a struct of ``payload`` from the key's previous row in ``order``
    (null for the first). The previous row is the one with the largest order among
    earlier rows, i.e. the maximum of ``struct(order, payload)`` over them."""
    order_cols = [order] if isinstance(order, str) else list(order)
    tagged = F.struct(*[F.col(c).alias(f"_o{i}") for i, c in enumerate(order_cols)],
                      *[F.col(c) for c in payload])
    out = prefix_aggregate(df, tagged, "max", order_cols, "_prev_row", keys=keys, inclusive=False, ranges=ranges)
    return out.withColumn(out_col, F.when(F.col("_prev_row").isNotNull(),
                                          F.struct(*[F.col(f"_prev_row.{c}").alias(c) for c in payload]))) \
              .drop("_prev_row")


def row_index(df: DataFrame, order: str | Sequence[str], out_col: str, keys: Sequence[str] = (),
              ranges: int | None = None) -> DataFrame:
    """Add ``out_col``: the row's 1-based position within its key in ``order``."""
    staged = df.withColumn("_one", F.lit(1).cast("bigint"))
    return prefix_aggregate(staged, "_one", "sum", order, out_col, keys=keys, inclusive=True,
                            ranges=ranges).drop("_one")


def bounded_lookback(df: DataFrame, keys: Sequence[str], t: str, lookback: int, fn, out_col: str) -> DataFrame:
    """Add ``out_col`` = ``fn`` (a window aggregate such as ``F.min``) of ``t`` over the
    key's rows with time in [t - lookback, t].

    Time is cut into buckets of a thousand look-backs; a row within ``lookback`` of the
    next bucket's start is also copied there, so every frame is complete inside one (key,
    bucket) partition. With one row per key and time, a partition is small however busy
    its key."""
    bucket = 1024 * max(lookback, 1)
    b = F.floor(F.col(t) / F.lit(bucket))
    halo = F.when(F.col(t) - b * bucket >= bucket - lookback, F.array(b, b + 1)).otherwise(F.array(b))
    staged = df.withColumn("_bucket", F.explode(halo)).withColumn("_home", F.col("_bucket").eqNullSafe(b))
    frame = Window.partitionBy(*keys, "_bucket").orderBy(t).rangeBetween(-lookback, 0)
    return staged.withColumn(out_col, fn(t).over(frame)).where("_home").drop("_bucket", "_home")
