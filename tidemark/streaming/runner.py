"""Starting and finishing streaming queries, and tables kept current from streams.

Every query runs with a ``checkpointLocation``: a restarted query resumes from its
last committed micro-batch. Sinks written from ``foreachBatch`` replace the folder of
their batch id, so a batch re-run after a failure leaves one copy of its output.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession, Window, functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import LongType, StructType

BATCH_PREFIX = "batch-"
SNAPSHOT_PREFIX = "snapshot-"
SNAPSHOT_EVERY = 100


# Late rows are judged against the watermark in force for the batch they arrive in.
# (With several stateful operators Spark judges them against the previous batch's
# watermark; then the idle batch that ends each run moves that line, and a stopped and
# restarted query would drop different rows than an uninterrupted one. Every job here
# has one stateful operator.)
QUERY_SETTINGS = {"spark.sql.streaming.statefulOperator.allowMultiple": "false"}
_extra_settings: dict[str, str] = {}


@contextmanager
def query_settings(settings: Mapping[str, str]) -> Iterator[None]:
    """Extra settings for the streaming queries started inside the block, such as the
    number of state partitions a new query is created with (``spark.sql.shuffle.partitions``;
    a restarted query keeps the number in its checkpoint)."""
    saved = dict(_extra_settings)
    _extra_settings.update(settings)
    try:
        yield
    finally:
        _extra_settings.clear()
        _extra_settings.update(saved)


def start(writer: DataStreamWriter, checkpoint: str, available_now: bool = True,
          processing_time: str | None = None, spark: SparkSession | None = None) -> StreamingQuery:
    """Start a query; ``available_now`` processes what the source holds, then stops.

    ``QUERY_SETTINGS`` (and those of an enclosing ``query_settings`` block) apply to this
    query only: a query keeps the settings it started with, and the session's own values
    are put back afterwards."""
    writer = writer.option("checkpointLocation", checkpoint)
    if processing_time is not None:
        writer = writer.trigger(processingTime=processing_time)
    elif available_now:
        writer = writer.trigger(availableNow=True)
    spark = spark or SparkSession.getActiveSession()
    settings = {**QUERY_SETTINGS, **_extra_settings}
    saved = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        return writer.start()
    finally:
        for k, v in saved.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def run_to_end(writer: DataStreamWriter, checkpoint: str) -> None:
    """Process everything the source holds now, then stop."""
    run(writer, checkpoint)


def run(writer: DataStreamWriter, checkpoint: str, every: str | None = None) -> StreamingQuery:
    """Process everything the source holds now and stop, or, with an interval ``every``, keep
    running: the query then takes in new input that often until the caller stops it."""
    query = start(writer, checkpoint, processing_time=every)
    if every is None:
        query.awaitTermination()
    return query


def batch_path(path: str, batch_id: int) -> str:
    return f"{path}/{BATCH_PREFIX}{batch_id:012d}"


def write_batch(rows: DataFrame, path: str, batch_id: int) -> None:
    """Write one micro-batch's rows to its own folder, replacing an earlier attempt."""
    rows.write.mode("overwrite").parquet(batch_path(path, batch_id))


def read_batches(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """All rows written by ``write_batch``, with the ``batch`` number they came from."""
    return (spark.read.schema(schema).parquet(f"{path}/{BATCH_PREFIX}*")
            .withColumn("batch", F.regexp_extract(F.input_file_name(), rf"{BATCH_PREFIX}(\d+)", 1).cast("bigint")))


def _since_snapshot(spark: SparkSession, path: str, schema: StructType, before: int | None = None) -> DataFrame:
    """Rows of the newest finished snapshot (older than batch ``before``, if given) and of all
    batches after it, with the ``batch`` that each row came from."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = folder.getFileSystem(spark._jsc.hadoopConfiguration())
    names = sorted(f.getPath().getName() for f in files.listStatus(folder))

    def number(name: str) -> int:
        return int(name.rpartition("-")[2])
    finished = [n for n in names if n.startswith(SNAPSHOT_PREFIX) and (before is None or number(n) < before)
                and files.exists(spark._jvm.org.apache.hadoop.fs.Path(f"{path}/{n}/_SUCCESS"))]
    through = number(finished[-1]) if finished else -1
    parts = finished[-1:] + [n for n in names if n.startswith(BATCH_PREFIX) and number(n) > through]
    # a snapshot's rows carry their batch, those of a batch have it in their folder's name
    with_batch = StructType([*schema.fields]).add("batch", LongType())
    rows = spark.read.schema(with_batch).parquet(*[f"{path}/{n}" for n in parts])
    named = F.regexp_extract("_metadata.file_path", rf"{BATCH_PREFIX}(\d+)", 1).try_cast("bigint")
    return rows.withColumn("batch", F.coalesce("batch", named))


def _latest_rows(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    values = [c for c in rows.columns if c not in (*keys, "batch")]
    last = rows.groupBy(*keys).agg(F.max(F.struct("batch", *values)).alias("_l"))
    return last.select(*keys, *[F.col(f"_l.{c}").alias(c) for c in (*values, "batch")])


def _latest_groups(rows: DataFrame, groups: Sequence[str]) -> DataFrame:
    latest = rows.withColumn("_latest", F.max("batch").over(Window.partitionBy(*groups)))
    return latest.where(F.col("batch") == F.col("_latest")).drop("_latest")


def read_upserts(spark: SparkSession, path: str, schema: str | StructType, keys: Sequence[str]) -> DataFrame:
    """A keyed table kept as per-batch upserts: each key's row from its latest batch."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return _latest_rows(_since_snapshot(spark, path, schema), keys).drop("batch")


def read_group_replacements(spark: SparkSession, path: str, schema: str | StructType,
                            groups: Sequence[str]) -> DataFrame:
    """A table kept as per-batch replacements of whole groups: the rows each group had
    in the latest batch that wrote it."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return _latest_groups(_since_snapshot(spark, path, schema), groups).drop("batch")


def _write_snapshot(spark: SparkSession, path: str, schema: StructType, batch_id: int, keys: Sequence[str],
                    latest: Callable[[DataFrame, Sequence[str]], DataFrame]) -> None:
    """Write the table as of ``batch_id`` sorted by ``keys``, so that readers of few keys skip
    most of it. Readers then no longer open the batches before it, which may be deleted."""
    rows = latest(_since_snapshot(spark, path, schema, before=batch_id), keys)
    (rows.repartitionByRange(*keys).sortWithinPartitions(*keys)
     .write.mode("overwrite").parquet(f"{path}/{SNAPSHOT_PREFIX}{batch_id:012d}"))


def upsert_sink(path: str, keys: Sequence[str] | None = None,
                snapshot_every: int = SNAPSHOT_EVERY) -> Callable[[DataFrame, int], None]:
    """``foreachBatch`` function writing each batch's changed rows as upserts. With ``keys``,
    every ``snapshot_every``-th batch also writes the table as a whole, so that reading it
    does not take longer the more batches there have been."""
    def sink(rows: DataFrame, batch_id: int) -> None:
        write_batch(rows, path, batch_id)
        if keys and (batch_id + 1) % snapshot_every == 0:
            _write_snapshot(rows.sparkSession, path, rows.schema, batch_id, keys, _latest_rows)
    return sink


def group_replacement_sink(path: str, groups: Sequence[str],
                           snapshot_every: int = SNAPSHOT_EVERY) -> Callable[[DataFrame, int], None]:
    """Like ``upsert_sink`` for batches that hold all rows of the groups they change."""
    def sink(rows: DataFrame, batch_id: int) -> None:
        write_batch(rows, path, batch_id)
        if (batch_id + 1) % snapshot_every == 0:
            _write_snapshot(rows.sparkSession, path, rows.schema, batch_id, groups, _latest_groups)
    return sink
