"""Message topics as sinks.

A topic is either a Kafka topic (``KafkaTopic``) or a folder of record files
(``FolderTopic``) with the same record shape: ``key, value`` as bytes plus an
increasing ``offset``. The folder form is what jobs and tests use where no broker is
reachable; its writes are per batch id and overwrite that batch's folder, so a retried
batch leaves exactly one copy of its records.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, functions as F

RECORD_SCHEMA = "key BINARY, value BINARY, offset BIGINT"
# Folder topics keep one sub-folder per published batch.
BATCH_PREFIX = "batch-"


@dataclass(frozen=True)
class KafkaTopic:
    servers: str
    name: str


@dataclass(frozen=True)
class FolderTopic:
    path: str


def as_records(rows: DataFrame, value: Column, key: Column | None = None, offset: Column | str = "seq") -> DataFrame:
    """Project rows to topic records: binary ``key`` (null for no key) and ``value``."""
    key_col = F.lit(None).cast("binary") if key is None else key.cast("string").cast("binary")
    offset_col = F.col(offset) if isinstance(offset, str) else offset
    return rows.select(key_col.alias("key"), value.cast("string").cast("binary").alias("value"),
                       offset_col.cast("bigint").alias("offset"))


def publish(records: DataFrame, topic: KafkaTopic | FolderTopic, batch_id: int = 0) -> None:
    """Send records to a topic. Kafka writes are at-least-once; a folder batch is
    replaced as a whole, so publishing batch ``batch_id`` twice leaves one copy."""
    if isinstance(topic, KafkaTopic):
        (records.select("key", "value").write.format("kafka")
         .option("kafka.bootstrap.servers", topic.servers).option("topic", topic.name).save())
        return
    records.write.mode("overwrite").parquet(f"{topic.path}/{BATCH_PREFIX}{batch_id:012d}")
