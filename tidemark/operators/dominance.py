"""How many things stood at or below a value at a given moment, for very many values and
moments at once.

Each change adds a value to a group (weight 1) or takes one away (-1). For a change, the sum of
the weights of all changes of its group that are neither later nor higher is the number of
values at or below it at its moment. A plain count would compare every pair. Here rows are
brought together in ranges small enough for one task, and a task counts its rows by halving.

A group with more rows than one task should hold is cut twice, into ranges of moments and into
ranges of values. Then a row's sum has three parts: rows of its own range of moments, earlier
rows of its own range of values, and whole ranges that are both earlier and lower, for which
one number per pair of ranges is enough.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from tidemark.session import checkpoint_root

# Rows that one task counts at a time.
ROWS_PER_RANGE = 1 << 20
_GROUP = ["_group1", "_group2"]


def sums_before(groups: np.ndarray, moments: np.ndarray, weights: np.ndarray, strict: bool = False) -> np.ndarray:
    """For each row, the weights of its group's rows that stand before it in the arrays and
    have no later moment (an earlier one if ``strict``), added up. Rows of a group must stand
    together, and ``groups`` must ascend.

    Rows are halved by place again and again. At each step, in order of their moments, those
    of the right half add the weights that the left half has had so far."""
    n = len(groups)
    place = np.arange(n)
    # rows of earlier groups come last, so no row of a later group counts them
    rows = np.lexsort((-place if strict else place, moments, -groups))
    sums = np.zeros(n, np.int64)
    for bit in reversed(range(max(n - 1, 0).bit_length())):
        left = (rows >> bit) & 1 == 0
        had = np.concatenate(([0], np.cumsum(np.where(left, weights[rows], 0))))
        lefts = np.concatenate(([0], np.cumsum(left)))
        block = rows >> (bit + 1) << (bit + 1)
        sums[rows[~left]] += (had[:-1] - had[block])[~left]
        nth_left = lefts[:-1] - lefts[block]
        to = np.where(left, block + nth_left, block + (1 << bit) + np.arange(n) - block - nth_left)
        halved = np.empty_like(rows)
        halved[to] = rows
        rows = halved
    return sums


def _whole_groups(batches: Iterator[pa.RecordBatch], at_least: int) -> Iterator[pa.Table]:
    """Sorted batches as tables of about ``at_least`` rows that hold whole groups."""
    held: list[pa.RecordBatch] = []
    size = 0
    for batch in batches:
        held.append(batch)
        size += batch.num_rows
        if size < at_least:
            continue
        table = pa.Table.from_batches(held)
        first, second = (table.column(c).to_numpy() for c in _GROUP)
        last = np.flatnonzero((first != first[-1]) | (second != second[-1]))
        if len(last):
            yield table.slice(0, last[-1] + 1)
            table = table.slice(last[-1] + 1)
        held, size = table.to_batches(), table.num_rows
    if size:
        yield pa.Table.from_batches(held)


def _counted(at_least: int, moment: str, strict: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _whole_groups(batches, at_least):
            first, second, moments, weights = (table.column(c).to_numpy() for c in (*_GROUP, moment, "_weight"))
            groups = np.concatenate(([0], np.cumsum((np.diff(first) != 0) | (np.diff(second) != 0))))
            sums = sums_before(groups, moments, weights, strict) + pa.compute.fill_null(table.column("_sum"), 0).to_numpy()
            place = table.schema.get_field_index("_sum")
            yield from table.set_column(place, table.schema.field(place), pa.array(sums)).to_batches(max_chunksize=10_000)
    return count


def count_at_or_below(changes: DataFrame, group: Sequence[str], moment: str, value: Sequence[str], weight: str,
                      out_col: str, rows_per_range: int | None = None) -> DataFrame:
    """Add ``out_col`` to ``changes``: how many values of the ``group`` stood at or below the
    row's ``value`` (one column or several, compared in turn) right after its ``moment`` (a
    whole number). ``weight`` is 1 where a value comes and -1 where it goes; at one moment of
    a group a value may go and another come."""
    limit = ROWS_PER_RANGE if rows_per_range is None else rows_per_range
    # two hashes stand for the group: 128 bits tell all groups apart
    staged = changes.withColumns({
        "_group1": F.xxhash64(*group), "_group2": F.xxhash64(F.lit("second"), *group),
        "_moment": F.col(moment).cast("bigint"), "_weight": F.col(weight).cast("bigint"), "_sum": F.lit(0).cast("bigint")})
    by_value = [*_GROUP, *value, "_moment", "_weight"]
    sizes = staged.groupBy(*_GROUP).count().agg(F.max("count"), F.sum("count")).first()
    if (sizes[0] or 0) <= limit:
        near = staged.repartition(*_GROUP).sortWithinPartitions(*by_value)
        out = near.mapInArrow(_counted(min(limit, 100_000), "_moment", False), near.schema)
    else:
        checkpoint_root(changes.sparkSession)
        ranges = -(-sizes[1] // limit)
        by_moment = staged.repartitionByRange(ranges, *_GROUP, "_moment").withColumn("_moments", F.spark_partition_id().cast("bigint"))
        by_moment = by_moment.sortWithinPartitions(*by_value)
        own = by_moment.mapInArrow(_counted(limit, "_moment", False), by_moment.schema).checkpoint()
        by_range = own.repartitionByRange(ranges, *by_value).withColumn("_values", F.spark_partition_id().cast("bigint"))
        by_range = by_range.sortWithinPartitions(*by_value)
        both = by_range.mapInArrow(_counted(limit, "_moments", True), by_range.schema).checkpoint()
        pairs = both.groupBy(*_GROUP, "_moments", "_values").agg(F.sum("_weight").alias("_weight"), F.lit(0).cast("bigint").alias("_sum"))
        # within a range of values later moments stand first, so that they do not count each other
        pairs = pairs.repartition(*_GROUP).sortWithinPartitions(*_GROUP, "_values", F.desc("_moments"))
        whole = pairs.mapInArrow(_counted(limit, "_moments", True), pairs.schema).select(
            *_GROUP, "_moments", "_values", F.col("_sum").alias("_whole"))
        out = both.join(whole, [*_GROUP, "_moments", "_values"]).withColumn("_sum", F.col("_sum") + F.col("_whole"))
    return out.withColumn(out_col, F.col("_sum") + F.col("_weight")).select(*changes.columns, out_col)
