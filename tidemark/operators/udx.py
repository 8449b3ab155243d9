"""Caller code on Spark: incremental window aggregates, window functions over a
window's rows, and row mapping with set-up and tear-down.

An incremental aggregate is declared either with Spark aggregate expressions (the fast
path: partial aggregation, whole-stage code) or with Python callbacks
``create/add/merge/result``. The Python form runs ``add`` over each task's rows in
Arrow batches and ships one accumulator per key and window per task, then merges the
accumulators after the shuffle, so a hot key never gathers its raw rows in one place.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from typing import Any

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tidemark.operators.windows import assign_windows, window_bounds_as_timestamps


@dataclass
class SparkAggregate:
    """Accumulators as Spark aggregate expressions and results as expressions over them."""
    accumulators: Mapping[str, Callable[[], Column]]
    results: Mapping[str, Callable[[], Column]]


@dataclass
class PythonAggregate:
    """An aggregate given as Python callbacks over an accumulator object.

    ``add(acc, row)`` receives a dict per row; ``result(acc)`` returns a dict matching
    ``result_schema`` (a DDL string)."""
    create: Callable[[], Any]
    add: Callable[[Any, Mapping[str, Any]], Any]
    merge: Callable[[Any, Any], Any]
    result: Callable[[Any], Mapping[str, Any]]
    result_schema: str
    input_columns: Sequence[str] = field(default_factory=tuple)


# Requests, mean and largest response time: count, sum and max accumulators.
LATENCY_AGGREGATE = SparkAggregate(
    accumulators={
        "requests": lambda: F.count(F.lit(1)),
        "_sum_elapsed": lambda: F.sum("elapsed_ms"),
        "max_elapsed_ms": lambda: F.max("elapsed_ms"),
    },
    results={
        "requests": lambda: F.col("requests"),
        "avg_elapsed_ms": lambda: F.col("_sum_elapsed") / F.col("requests"),
        "max_elapsed_ms": lambda: F.col("max_elapsed_ms"),
    },
)


def window_custom_aggregate(rows: DataFrame, keys: Sequence[str], t_ms: Column | str, size: int | str,
                            aggregate: SparkAggregate | PythonAggregate, slide: int | str | None = None,
                            offset: int | str = 0) -> DataFrame:
    """Apply an incremental aggregate per key and window:
    ``keys, window_start, window_end, results...``."""
    windowed = assign_windows(rows, t_ms, size, slide, offset)
    group = [*keys, "window_start_ms", "window_end_ms"]
    if isinstance(aggregate, SparkAggregate):
        accs = windowed.groupBy(*group).agg(*[fn().alias(n) for n, fn in aggregate.accumulators.items()])
        out = accs.select(*group, *[fn().alias(n) for n, fn in aggregate.results.items()])
    else:
        out = _python_aggregate(windowed, group, aggregate)
    out = window_bounds_as_timestamps(out).drop("window_start_ms", "window_end_ms")
    head = [*keys, "window_start", "window_end"]
    return out.select(*head, *[c for c in out.columns if c not in head])


def _python_aggregate(windowed: DataFrame, group: list[str], agg: PythonAggregate) -> DataFrame:
    inputs = list(agg.input_columns) or [c for c in windowed.columns if c not in group]
    key_schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in windowed.select(*group).schema.fields)

    def partial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        accs: dict[tuple, Any] = {}
        for batch in batches:
            for rec in batch.to_dict("records"):
                k = tuple(rec[g] for g in group)
                acc = accs.get(k)
                accs[k] = agg.add(agg.create() if acc is None else acc, {c: rec[c] for c in inputs})
        if accs:
            yield pd.DataFrame([(*k, pickle.dumps(a)) for k, a in accs.items()], columns=[*group, "_acc"])

    partials = windowed.select(*group, *inputs).mapInPandas(partial, f"{key_schema}, _acc binary")

    def final(pdf: pd.DataFrame) -> pd.DataFrame:
        acc = None
        for blob in pdf["_acc"]:
            one = pickle.loads(blob)
            acc = one if acc is None else agg.merge(acc, one)
        res = dict(agg.result(acc))
        return pd.DataFrame([{**{g: pdf[g].iloc[0] for g in group}, **res}])

    return partials.groupBy(*group).applyInPandas(final, f"{key_schema}, {agg.result_schema}")


def window_apply(rows: DataFrame, keys: Sequence[str], t_ms: Column | str, size: int | str,
                 fn: Callable[[pd.DataFrame], pd.DataFrame], schema: str,
                 slide: int | str | None = None, offset: int | str = 0) -> DataFrame:
    """Run ``fn`` over all rows of each key and window (a pandas frame that also holds
    ``window_start_ms`` and ``window_end_ms``); it may return any number of rows.

    Each call sees one whole window of one key, so use it where that group is bounded
    (a window of a key); prefer ``window_custom_aggregate`` otherwise."""
    windowed = assign_windows(rows, t_ms, size, slide, offset)
    return windowed.groupBy(*keys, "window_start_ms", "window_end_ms").applyInPandas(fn, schema)


def partition_map(rows: DataFrame, open_fn: Callable[[], Any], fn: Callable[[Any, pd.DataFrame], pd.DataFrame],
                  close_fn: Callable[[Any], None], schema: str) -> DataFrame:
    """Map rows batch by batch with a resource opened once per task (say a connection)
    and always closed, even when the task fails."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        resource = open_fn()
        try:
            for batch in batches:
                yield fn(resource, batch)
        finally:
            close_fn(resource)

    return rows.mapInPandas(run, schema)


def map_rows(rows: DataFrame, open_fn: Callable[[], Any], row_fn: Callable[[Any, dict[str, Any]], Mapping[str, Any]],
             close_fn: Callable[[Any], None], schema: str) -> DataFrame:
    """Map single rows, given and returned as dicts, with a resource opened once per task
    and always closed. Fields that ``schema`` (a DDL string) does not name are dropped."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        resource = open_fn()
        try:
            for batch in batches:
                yield pa.RecordBatch.from_pylist([row_fn(resource, row) for row in batch.to_pylist()], arrow_schema)
        finally:
            close_fn(resource)

    return rows.mapInArrow(run, schema)
