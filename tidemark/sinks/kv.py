"""Key-value hashes as sinks: one named hash of field -> text value.

Rows are first reduced to one value per field (the last by ``order``), so the store
sees one write per field however many rows a field had. ``RedisHash`` sends ``HSET``
batches from every task (it needs the ``redis`` client package on the workers);
``FolderHash`` keeps a hash as files of ``hash, field, value`` rows with one folder per
write, the latest write of a field winning when read back.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from tidemark.streaming.runner import read_upserts, write_batch

HASH_SCHEMA = "hash STRING, field STRING, value STRING"
PIPELINE_SIZE = 1000


@dataclass(frozen=True)
class RedisHash:
    host: str
    port: int = 6379


@dataclass(frozen=True)
class FolderHash:
    path: str


def hash_fields(rows: DataFrame, hash_name: str, field: Column, value: Column, order: str) -> DataFrame:
    """One ``hash, field, value`` row per field: the value of the row with the largest
    ``order`` (a partial aggregate, so repeated fields collapse before the shuffle)."""
    last = (rows.select(field.alias("field"), F.struct(F.col(order).alias("o"), value.alias("v")).alias("_l"))
            .groupBy("field").agg(F.max("_l").alias("_l")))
    return last.select(F.lit(hash_name).alias("hash"), "field", F.col("_l.v").alias("value"))


def write_hash(fields: DataFrame, store: RedisHash | FolderHash, batch_id: int = 0) -> None:
    """Set each field of the hash; setting the same fields again changes nothing."""
    if isinstance(store, FolderHash):
        write_batch(fields, store.path, batch_id)
        return
    host, port = store.host, store.port

    def send(rows: Iterator) -> None:
        import redis  # the client is needed only where a Redis server is the target
        client = redis.Redis(host=host, port=port)
        try:
            pipe = client.pipeline(transaction=False)
            pending = 0
            for row in rows:
                pipe.hset(row["hash"], row["field"], row["value"])
                pending += 1
                if pending >= PIPELINE_SIZE:
                    pipe.execute()
                    pending = 0
            pipe.execute()
        finally:
            client.close()

    fields.foreachPartition(send)


def read_hash(spark: SparkSession, store: FolderHash) -> DataFrame:
    return read_upserts(spark, store.path, HASH_SCHEMA, ["hash", "field"])
