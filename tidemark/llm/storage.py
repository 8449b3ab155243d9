"""Intermediate tables in the shared folder, and joins that broadcast only small sides."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from tidemark.session import new_work_dir

# A joined table of at most this many rows (of a few dozen bytes each) is broadcast.
BROADCAST_ROWS = 1_000_000
# Texts are long, so fewer rows than usual go to a Python worker at a time.
ROWS_PER_BATCH = 1000


def map_texts(rows: DataFrame, function: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
              schema) -> DataFrame:
    """``rows.mapInArrow(function, schema)`` in small batches, which keeps workers small. The
    batch size is a setting of the session and stays."""
    rows.sparkSession.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", ROWS_PER_BATCH)
    return rows.mapInArrow(function, schema)


def stored(rows: DataFrame, name: str) -> DataFrame:
    """``rows`` written as Parquet to a new folder under the shared one and read back, so
    that several later uses read the files instead of computing the rows again, and a
    lost executor costs only its own tasks."""
    path = new_work_dir(rows.sparkSession, name) + "/rows"
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def small_side(rows: DataFrame, limit: int = BROADCAST_ROWS) -> DataFrame:
    """``rows`` (short ones, cheap to count) marked for broadcast if there are at most
    ``limit``; with more, the join shuffles as Spark plans it."""
    return F.broadcast(rows) if rows.count() <= limit else rows
