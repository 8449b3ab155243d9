"""Values that hold for a while, and lookups of what held at given moments."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, functions as F

from tidemark.operators.scan import prefix_aggregate, previous_row

# With at most this many looked-up keys, their values filter the scan of the stored spans.
FILTER_KEYS = 1000


def running_total_spans(rows: DataFrame, keys: Sequence[str], value: str, order: str, out_col: str = "total") -> DataFrame:
    """A running sum per key as spans: each row's new total holds from its own ``order``
    (``from_<order>``) until that of the key's next row (``to_<order>``, null for the last).
    So the totals at all moments take no more rows than there are inputs."""
    totals = prefix_aggregate(rows.select(*keys, order, value), value, "sum", order, out_col, keys, inclusive=True)
    # the next row is the previous one in backward order
    followed = previous_row(totals.withColumn("_back", -F.col(order)), [order], "_back", "_next", keys)
    return followed.select(F.col(order).alias(f"from_{order}"), F.col(f"_next.{order}").alias(f"to_{order}"), *keys, out_col)


def spans_at(spans: DataFrame, moments: DataFrame, key: str, at: str) -> DataFrame:
    """The rows of ``spans`` that hold at each moment: ``moments`` (``key``, ``at``) joined with
    the spans of the same key whose ``from_<at>`` is at most the moment and whose ``to_<at>``
    is later or null.

    Spans are filed in cells as long as themselves or up to twice that, two at most, and those
    without an end in one cell. A moment looks in one cell of each length. So the join meets
    few spans that do not hold, however many a key has."""
    moments = moments.select(key, at).distinct()
    wanted = [r[0] for r in moments.select(key).distinct().limit(FILTER_KEYS + 1).collect()]
    if len(wanted) <= FILTER_KEYS:
        spans = spans.where(F.col(key).isin(wanted))
    start, end = F.col(f"from_{at}"), F.col(f"to_{at}")
    size = F.length(F.bin(end - start))
    filed = spans.withColumn("_size", F.when(end.isNull(), 0).otherwise(size)).withColumn(
        "_cell", F.explode(F.when(end.isNull(), F.array(F.lit(0).cast("bigint"))).otherwise(
            F.array_distinct(F.array(F.expr(f"shiftright(from_{at}, _size)"), F.expr(f"shiftright(to_{at} - 1, _size)"))))))
    sizes = F.sequence(F.lit(0), F.lit(filed.agg(F.max("_size")).first()[0] or 0))
    looked = moments.withColumn("_size", F.explode(sizes)).withColumn(
        "_cell", F.when(F.col("_size") == 0, F.lit(0).cast("bigint")).otherwise(F.expr(f"shiftright({at}, _size)")))
    holds = (start <= F.col(at)) & (end.isNull() | (F.col(at) < end))
    return looked.join(filed, [key, "_size", "_cell"]).where(holds).drop("_size", "_cell")
