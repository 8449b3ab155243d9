"""Event-time windows, watermarks and late data, in batch form.

Window bounds are computed on epoch milliseconds (see ``tidemark.functions.time``).
The batch watermark of a row is the largest event time among rows that arrived before
it (smaller ``seq``) minus the allowed disorder; it is a prefix maximum over the whole
table, computed range by range (``tidemark.operators.scan``) rather than in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F

from tidemark.functions.time import duration_ms, ms_to_timestamp, window_start_ms
from tidemark.operators.scan import cut, prefix_aggregate, previous_row, row_index


def assign_windows(rows: DataFrame, t_ms: Column | str, size: int | str, slide: int | str | None = None,
                   offset: int | str = 0, start_col: str = "window_start_ms",
                   end_col: str = "window_end_ms") -> DataFrame:
    """Attach the window(s) holding each row's time ``t_ms`` (epoch ms).

    Tumbling when ``slide`` is None. With ``slide >= size`` a row belongs to at most one
    window and rows in the gaps are dropped; with ``slide < size`` windows overlap and a
    row is repeated once per window holding it. Windows are [start, end), aligned to the
    epoch plus ``offset``."""
    size_ms, offset_ms = duration_ms(size), duration_ms(offset)
    slide_ms = size_ms if slide is None else duration_ms(slide)
    t = F.col(t_ms) if isinstance(t_ms, str) else t_ms
    last_start = window_start_ms(t, slide_ms, offset_ms)
    if slide_ms >= size_ms:
        staged = rows.withColumn(start_col, last_start).where(t < F.col(start_col) + F.lit(size_ms))
    else:
        copies = -(-size_ms // slide_ms)
        staged = (rows.withColumn("_k", F.explode(F.sequence(F.lit(0), F.lit(copies - 1))))
                  .withColumn(start_col, last_start - F.col("_k") * F.lit(slide_ms))
                  .where(t < F.col(start_col) + F.lit(size_ms)).drop("_k"))
    return staged.withColumn(end_col, F.col(start_col) + F.lit(size_ms))


def window_bounds_as_timestamps(rows: DataFrame, start_col: str = "window_start_ms",
                                end_col: str = "window_end_ms") -> DataFrame:
    return (rows.withColumn("window_start", ms_to_timestamp(start_col))
            .withColumn("window_end", ms_to_timestamp(end_col)))


def window_aggregate(rows: DataFrame, keys: Sequence[str], t_ms: Column | str, size: int | str,
                     aggs: Sequence[Column], slide: int | str | None = None,
                     offset: int | str = 0) -> DataFrame:
    """Aggregates per key and window: ``keys, window_start, window_end, aggs``."""
    windowed = assign_windows(rows, t_ms, size, slide, offset)
    out = windowed.groupBy(*keys, "window_start_ms", "window_end_ms").agg(*aggs)
    return window_bounds_as_timestamps(out).drop("window_start_ms", "window_end_ms")


def longest_per_window(rows: DataFrame, keys: Sequence[str], t_ms: Column | str, size: int | str,
                       value: str, order: str, carry: Sequence[str]) -> DataFrame:
    """The whole row with the largest ``value`` per key and window, ties by first
    arrival: the maximum of ``struct(value, -order, ...)``, a partial aggregate."""
    windowed = assign_windows(rows, t_ms, size)
    best = F.max(F.struct(F.col(value), (-F.col(order)).alias("_neg"), *[F.col(c) for c in carry])).alias("_best")
    out = windowed.groupBy(*keys, "window_start_ms", "window_end_ms").agg(best)
    out = window_bounds_as_timestamps(out)
    return out.select(*keys, "window_start", "window_end", (-F.col("_best._neg")).alias(order),
                      *[F.col(f"_best.{c}").alias(c) for c in carry if c != value],
                      F.col(f"_best.{value}").alias(value))


def session_windows(rows: DataFrame, keys: Sequence[str], ts: str, gap: int, aggs: Sequence[Column],
                    order: str = "seq") -> DataFrame:
    """Sessions per key: maximal runs of rows, in ``ts`` order, where each row is at most
    ``gap`` (in ``ts`` units) after the previous one; equal times share a session.
    ``session_start`` is the first time and ``session_end`` the last time plus the gap,
    both as given in ``ts``.

    A row starts a session when its previous row is more than ``gap`` earlier; a row's
    session is the latest start at or before it. Both are prefix scans split into
    ranges, so a very active key does not gather in one task; the sessions themselves
    are then a partial aggregate."""
    rows, ranges = cut(rows, keys, [ts, order])
    staged = previous_row(rows, [ts], [ts, order], "_prev", keys=keys, ranges=ranges)
    starts = F.col("_prev").isNull() | ((F.col(ts) - F.col(f"_prev.{ts}")) > F.lit(gap))
    staged = staged.withColumn("_start", F.when(starts, F.col(ts)))
    staged = prefix_aggregate(staged, "_start", "max", [ts, order], "session_start", keys=keys, inclusive=True,
                              ranges=ranges)
    out = staged.groupBy(*keys, "session_start").agg(
        (F.max(ts) + F.lit(gap)).alias("session_end"), *aggs)
    return out


def count_windows(rows: DataFrame, keys: Sequence[str], order: str, n: int, aggs: Sequence[Column]) -> DataFrame:
    """One result per ``n`` consecutive rows of a key in ``order``; an incomplete tail
    gives nothing."""
    numbered = row_index(rows, order, "_i", keys=keys)
    numbered = numbered.withColumn("window_index", F.floor((F.col("_i") - 1) / n).cast("bigint")).drop("_i")
    out = numbered.groupBy(*keys, "window_index").agg(F.count(F.lit(1)).alias("_n"), *aggs)
    return out.where(F.col("_n") == n).drop("_n")


def window_keep_last(rows: DataFrame, keys: Sequence[str], t_ms: Column | str, size: int | str,
                     order: str, n: int, aggs: Sequence[Column]) -> DataFrame:
    """Aggregates over only the last ``n`` arrived rows of each key and window."""
    windowed = assign_windows(rows, t_ms, size)
    part = [*keys, "window_start_ms", "window_end_ms"]
    last = windowed.withColumn("_r", F.row_number().over(Window.partitionBy(*part).orderBy(F.col(order).desc()))) \
                   .where(F.col("_r") <= n)
    out = last.groupBy(*part).agg(*aggs)
    return window_bounds_as_timestamps(out).drop("window_start_ms", "window_end_ms")


def with_watermark(rows: DataFrame, t_ms: Column | str, order: str, delay: int | str,
                   out_col: str = "watermark_ms") -> DataFrame:
    """Attach the watermark in force when each row arrived: the largest ``t_ms`` among
    rows with a smaller ``order``, minus ``delay``; null for the first row."""
    staged = rows.withColumn("_t", F.col(t_ms) if isinstance(t_ms, str) else t_ms)
    seen = prefix_aggregate(staged, "_t", "max", order, "_seen", inclusive=False)
    return seen.withColumn(out_col, F.col("_seen") - F.lit(duration_ms(delay))).drop("_seen", "_t")


def mark_late(rows: DataFrame, t_ms: Column | str, order: str, size: int | str, delay: int | str,
              lateness: int | str = 0, late_col: str = "is_late") -> DataFrame:
    """Flag rows whose window had closed when they arrived: the window end plus the
    allowed ``lateness`` is at or below the row's watermark. Adds ``window_start_ms``,
    ``window_end_ms`` and ``watermark_ms``."""
    staged = with_watermark(assign_windows(rows, t_ms, size), t_ms, order, delay)
    late = (F.col("window_end_ms") + F.lit(duration_ms(lateness))) <= F.col("watermark_ms")
    return staged.withColumn(late_col, F.coalesce(late, F.lit(False)))


def early_window_results(rows: DataFrame, keys: Sequence[str], t_ms: Column | str, size: int | str,
                         every: int | str, value: str) -> DataFrame:
    """Provisional results of each window as of every ``every`` of event time before it
    closes: per key, window and sub-interval end ``as_of``, the count, minimum and
    maximum of ``value`` over the window's rows with time before ``as_of``. Results begin
    with the sub-interval of the window's first row and come for each one from then on, also
    without new rows. The last one (``as_of`` = window end) is final."""
    every_ms, size_ms = duration_ms(every), duration_ms(size)
    windowed = assign_windows(rows, t_ms, size)
    t = F.col(t_ms) if isinstance(t_ms, str) else t_ms
    staged = windowed.withColumn("_as_of", F.least(
        F.col("window_start_ms") + (F.floor((t - F.col("window_start_ms")) / every_ms) + 1) * every_ms,
        F.col("window_end_ms")))
    part = [*keys, "window_start_ms", "window_end_ms"]
    # a row counts at the end of its sub-interval, and sees to it that the window's end has a result
    steps = F.array(F.struct(F.col("_as_of"), F.lit(1).alias("_one"), F.col(value).alias("_value")),
                    F.struct(F.col("window_end_ms").alias("_as_of"), F.lit(0).alias("_one"),
                             F.lit(None).cast(rows.schema[value].dataType).alias("_value")))
    per_step = staged.select(*part, F.explode(steps).alias("_s")).groupBy(*part, F.col("_s._as_of").alias("_as_of")).agg(
        F.sum("_s._one").alias("_n"), F.min("_s._value").alias("_min"), F.max("_s._value").alias("_max"))
    w = Window.partitionBy(*part).orderBy("_as_of").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    upto = F.coalesce(F.lead("_as_of").over(Window.partitionBy(*part).orderBy("_as_of")), F.col("_as_of") + 1) - 1
    totals = per_step.select(*part, F.sum("_n").over(w).alias("count"), F.min("_min").over(w).alias("min_" + value),
                             F.max("_max").over(w).alias("max_" + value), F.sequence("_as_of", upto, F.lit(every_ms)).alias("_steps"))
    out = totals.withColumn("_as_of", F.explode("_steps")).select(
        *part, ms_to_timestamp("_as_of").alias("as_of"), "count", "min_" + value, "max_" + value,
        (F.col("_as_of") == F.col("window_end_ms")).alias("is_final"))
    return window_bounds_as_timestamps(out).drop("window_start_ms", "window_end_ms")
