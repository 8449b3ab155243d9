"""Top-n rankings per time window (hot items, hot categories, hot URLs).

Plan: filter in the scan, count per (window, key) with partial aggregation, then keep
``row_number() <= n`` per window. Spark inserts a partial ``WindowGroupLimit`` before
the shuffle by window, so each task forwards at most n candidates per window; the hot
item that holds a tenth of all rows is collapsed by the partial count long before.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window, functions as F

from tidemark.functions.time import duration_ms, ms_to_timestamp, window_start_ms
from tidemark.operators.windows import assign_windows


def window_top_n(rows: DataFrame, key: str, t_ms: Column | str, size: int | str, slide: int | str | None,
                 n: int | None, count_col: str = "count", offset: int | str = 0,
                 initial: int = 0) -> DataFrame:
    """Count rows per ``key`` and window and keep the ``n`` keys with most rows per
    window (all when ``n`` is None), ties by the smaller key. Returns
    ``window_end, rank, key, count_col``; ``initial`` is added to every count.

    Overlapping windows are made of panes as long as the slide (or the largest length that
    divides both); rows are counted per pane, and only the counts are copied to windows."""
    count = F.count(F.lit(1))
    if slide is not None and duration_ms(slide) < duration_ms(size):
        pane = window_start_ms(F.col(t_ms) if isinstance(t_ms, str) else t_ms,
                               math.gcd(duration_ms(size), duration_ms(slide)), duration_ms(offset))
        rows, t_ms, count = rows.groupBy(key, pane.alias("_pane")).agg(count.alias("_rows")), "_pane", F.sum("_rows")
    windowed = assign_windows(rows, t_ms, size, slide, offset)
    counts = windowed.groupBy("window_end_ms", key).agg((count + F.lit(initial)).alias(count_col))
    w = Window.partitionBy("window_end_ms").orderBy(F.col(count_col).desc(), F.col(key).asc())
    ranked = counts.withColumn("rank", F.row_number().over(w).cast("int"))
    if n is not None:
        ranked = ranked.where(F.col("rank") <= n)
    return ranked.select(ms_to_timestamp("window_end_ms").alias("window_end"), "rank", key, count_col)


def heavy_summary(rows: DataFrame, key: str, span: str, size: int) -> DataFrame:
    """A summary per ``span`` whose size does not grow with the input: the exact counts of the
    ``size`` most frequent keys, and the count of all rows with a null key.

    A key left out has at most 1 / (size + 1) of a span's rows. So over any number of spans the
    sum of a key's kept counts is never above the true count, and below it by at most that
    share of all their rows."""
    counts = rows.where(F.col(key).isNotNull()).groupBy(span, key).agg(F.count(F.lit(1)).alias("n"))
    nth = F.row_number().over(Window.partitionBy(span).orderBy(F.desc("n"), key))
    kept = counts.withColumn("_nth", nth).where(F.col("_nth") <= size).drop("_nth")
    everything = rows.groupBy(span).agg(F.count(F.lit(1)).alias("n"))
    return kept.unionByName(everything.withColumn(key, F.lit(None).cast(rows.schema[key].dataType)))


def frequent_in(summary: DataFrame, key: str, span: str, wanted: DataFrame, label: str, percent: float) -> DataFrame:
    """Keys that have about ``percent`` or more of all rows of a set of spans, from their
    summaries alone. ``wanted`` lists the spans (``span``) of each set (``label``). Returns
    ``label``, ``key``, the estimate ``n`` and ``total``, the exact number of all rows."""
    # a key with that share of several spans together has it in one of them at least
    everything = summary.where(F.col(key).isNull())
    share = summary.join(everything.select(span, F.col("n").alias("_all")), span).where(F.col("n") * 100 >= F.col("_all") * percent)
    often = summary.join(share.where(F.col(key).isNotNull()).select(key).distinct(), key, "left_semi")
    sums = wanted.join(often.unionByName(everything), span).groupBy(label, key).agg(F.sum("n").alias("n"))
    total = F.max(F.when(F.col(key).isNull(), F.col("n"))).over(Window.partitionBy(label)).alias("total")
    return sums.select(label, key, "n", total).where(F.col(key).isNotNull() & (F.col("n") * 100 >= F.col("total") * percent))
