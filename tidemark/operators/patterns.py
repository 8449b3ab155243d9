"""Ordered per-key patterns: login failure bursts and pairs, value jumps, expiring totals
and out-of-order events.

Each rule is restated as prefix scans over rows ordered per key (previous row, running
counts and sums, see ``tidemark.operators.scan``), split into ranges of the order so a
hot user or sensor is spread over many tasks; none buffers a key's rows in Python.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, functions as F

from tidemark.functions.time import duration_ms
from tidemark.operators.scan import RANGE, bounded_lookback, cut, prefix_aggregate, previous_row, row_index


def login_fail_burst(logins: DataFrame, user: str = "user_id", t: str = "time", order: str = "seq",
                     is_fail: Column | None = None, within_s: int | None = 2, min_count: int = 2,
                     carry: Sequence[str] = ("ip",)) -> DataFrame:
    """Alerts by the timer rule: each failure at time t sets a timer at t + within, and
    each timer, firing in time order, flushes the user's buffered failures with time at
    most the timer's; a flush of ``min_count`` or more emits one alert describing the
    earliest flushed failure, with ``fail_count``.

    A failure at t is flushed by the first timer at or after t, which belongs to the
    earliest failure in [t - within, t]; so its flush id is the minimum failure time over
    a range frame of ``within`` seconds. Flushes are then a grouped aggregate. With
    ``within_s=None`` every timer fires at the end of input: one flush per user."""
    is_fail = F.col("result") == "fail" if is_fail is None else is_fail
    first = F.min(F.struct(F.col(t), F.col(order), *[F.col(c) for c in carry])).alias("_first")
    # failures of one user at one time always flush together
    fails = logins.where(is_fail).groupBy(user, t).agg(F.count(F.lit(1)).alias("_n"), first)
    if within_s is None:
        flushed = fails.withColumn("_flush", F.lit(0))
    else:
        flushed = bounded_lookback(fails, [user], t, within_s, F.min, "_flush")
    groups = flushed.groupBy(user, "_flush").agg(F.sum("_n").alias("fail_count"), F.min("_first").alias("_first"))
    return groups.where(F.col("fail_count") >= min_count).select(
        user, F.col(f"_first.{order}").alias(order), *[F.col(f"_first.{c}").alias(c) for c in carry],
        F.col(f"_first.{t}").alias(t), "fail_count")


def login_fail_pairs(logins: DataFrame, keys: Sequence[str] = ("user_id",), t: str = "time",
                     order: str = "seq", is_fail: Column | None = None, within_s: int = 2,
                     ranges: int | None = None) -> DataFrame:
    """A failure immediately followed (in time, then ``order``) by another failure less
    than ``within_s`` later. Matches do not overlap: in a run of rows that each pair with
    their predecessor, the 1st, 3rd, 5th ... close a pair. User and result come from the
    second row; ``keys=[]`` pairs rows across users. ``ranges=1`` says that no key is too
    large for one task, which saves counting."""
    is_fail = F.col("result") == "fail" if is_fail is None else is_fail
    if ranges is None:
        logins, ranges = cut(logins, keys, [t, order])
    staged = logins.withColumn("_fail", F.coalesce(is_fail, F.lit(False)))
    staged = previous_row(staged, ["_fail", t, order, "ip"], [t, order], "_prev", keys=keys, ranges=ranges)
    staged = row_index(staged, [t, order], "_i", keys=keys, ranges=ranges)
    closes = (F.col("_fail") & F.coalesce(F.col("_prev._fail"), F.lit(False))
              & ((F.col(t) - F.col(f"_prev.{t}")) < within_s))
    staged = staged.withColumn("_closes", closes).withColumn("_break", F.when(~F.col("_closes"), F.col("_i")))
    # position in the run of closing rows: distance to the last row that does not close
    runs = prefix_aggregate(staged, "_break", "max", [t, order], "_last_break", keys=keys, inclusive=True,
                            ranges=ranges)
    runs = runs.withColumn("_run_pos", F.col("_i") - F.col("_last_break"))
    return (runs.where(F.col("_closes") & (F.col("_run_pos") % 2 == 1))
            .select(F.col(f"_prev.{order}").alias("start_seq"), F.col(order).alias("next_seq"), *keys,
                    F.col("_prev.ip").alias("start_ip"), F.col("ip").alias("next_ip"), "result"))


def value_jumps(rows: DataFrame, keys: Sequence[str], value: str, order: str, threshold: float) -> DataFrame:
    """Rows whose ``value`` differs from the key's previous row (in ``order``) by
    strictly more than ``threshold``: ``previous`` and ``current``."""
    staged = previous_row(rows, [value], order, "_prev", keys=keys).withColumn("previous", F.col(f"_prev.{value}"))
    return (staged.where(F.abs(F.col(value) - F.col("previous")) > F.lit(threshold))
            .withColumn("current", F.col(value)).drop("_prev"))


def expiring_totals(rows: DataFrame, keys: Sequence[str], value: str, clock: str, order: str,
                    ttl: int | str = "1 hour", clock_unit_ms: int = 1, out_col: str = "total") -> DataFrame:
    """Running totals that restart after ``ttl`` without a write. In ``order``, a row
    starts a segment when it is the key's first or its clock is at least ``ttl`` after
    the previous row's; an earlier (late) clock never restarts. The total is the sum of
    ``value`` over the segment so far, nulls adding nothing (0 when the segment has no
    value yet)."""
    ttl_units = duration_ms(ttl) // clock_unit_ms
    rows, ranges = cut(rows, keys, order)
    zero = F.lit(0).cast(rows.schema[value].dataType)
    staged = previous_row(rows, [clock], order, "_prev", keys=keys, ranges=ranges)
    starts = F.col("_prev").isNull() | ((F.col(clock) - F.col(f"_prev.{clock}")) >= ttl_units)
    staged = staged.withColumn("_v", F.coalesce(F.col(value), zero))
    staged = prefix_aggregate(staged, "_v", "sum", order, "_sum_before", keys=keys, inclusive=False,
                              ranges=ranges)
    staged = staged.withColumn("_sum_before", F.coalesce(F.col("_sum_before"), zero))
    # the running sum just before the current segment's first row: the latest start's
    staged = staged.withColumn("_start", F.when(starts, F.struct(F.col(order).alias("o"), F.col("_sum_before").alias("s"))))
    staged = prefix_aggregate(staged, "_start", "max", order, "_base", keys=keys, inclusive=True, ranges=ranges)
    total = F.col("_sum_before") + F.col("_v") - F.col("_base.s")
    return staged.withColumn(out_col, total).drop("_prev", "_v", "_sum_before", "_start", "_base", RANGE)


def out_of_order(rows: DataFrame, t: Column | str, order: str, out_col: str = "out_of_order") -> DataFrame:
    """Flag rows whose time is smaller than the largest time of any earlier-arrived row."""
    staged = rows.withColumn("_t", F.col(t) if isinstance(t, str) else t)
    seen = prefix_aggregate(staged, "_t", "max", order, "_seen", inclusive=False)
    return seen.withColumn(out_col, F.coalesce(F.col("_t") < F.col("_seen"), F.lit(False))).drop("_seen", "_t")
