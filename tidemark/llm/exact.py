"""Exact deduplication as a stream with state that never expires.

Documents arrive as files. The stream keeps one entry per distinct text in the disk-backed
state store: its digest, the identifier of the document to keep, where that document lies
(file and row) and how often the text has come. A restarted run goes on from the
checkpoint. Texts with equal digests are compared byte by byte before the result is given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from tidemark.llm.storage import small_side
from tidemark.session import new_work_dir
from tidemark.streaming.runner import query_settings, read_upserts, run_to_end, upsert_sink

STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    # else every state partition reserves megabytes of disk, however little it holds
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}
GROUPS = ("text_sha256 string, keep struct<doc_id: bigint, file_path: string, row_index: bigint>, "
          "group_size bigint")


def _digest() -> F.Column:
    return F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256)


def update_groups(spark: SparkSession, path: str, groups: str, checkpoint: str) -> DataFrame:
    """Take in the document files at ``path`` that the stream has not seen yet, and return
    the table of distinct texts kept in the folder ``groups``."""
    # the last letter as a class of one makes the path a pattern, which may name a file or a folder
    arrivals = spark.readStream.schema(spark.read.parquet(path).schema).parquet(f"{path[:-1]}[{path[-1]}]")
    texts = arrivals.select(_digest().alias("text_sha256"), F.struct(
        F.col("doc_id").cast("bigint").alias("doc_id"), "_metadata.file_path", "_metadata.row_index").alias("at"))
    state = texts.groupBy("text_sha256").agg(F.max("at").alias("keep"), F.count(F.lit(1)).alias("group_size"))
    with query_settings(STATE_SETTINGS):
        run_to_end(state.writeStream.outputMode("update").foreachBatch(upsert_sink(groups)), checkpoint)
    return read_upserts(spark, groups, GROUPS, ["text_sha256"])


def deduplicate(spark: SparkSession, path: str) -> DataFrame:
    """Exact copies among the documents at ``path`` (Parquet with ``doc_id`` and ``text``).

    One row per document: ``doc_id``, ``keep_id`` (of equal texts the largest ``doc_id``),
    ``group_size``, ``kept`` and ``text_sha256``. Nothing is normalised. A null text counts
    as an empty one; a null ``doc_id`` is below all others; repeated rows of the kept
    document are all marked as kept. An empty table gives no rows.
    """
    work = new_work_dir(spark, "exact-copies")
    groups = update_groups(spark, path, f"{work}/groups", f"{work}/checkpoint")
    repeated = small_side(groups.where("group_size > 1").select("text_sha256", "keep.doc_id", "group_size")
                          .toDF("_digest", "_keep", "_size"))
    docs = spark.read.parquet(path).select("doc_id", "text").withColumn("text_sha256", _digest())
    copies = docs.join(repeated, F.col("text_sha256") == F.col("_digest"), "left")
    clash = (copies.where("_size > 1").select("text_sha256", F.coalesce("text", F.lit("")).alias("text")).distinct()
             .groupBy("text_sha256").count().where("count > 1"))
    if clash.limit(1).count():
        raise ValueError("different texts share a digest")
    keep = F.when(F.col("_size").isNull(), F.col("doc_id")).otherwise(F.col("_keep"))
    return copies.select("doc_id", keep.alias("keep_id"), F.coalesce("_size", F.lit(1)).cast("bigint").alias("group_size"),
                         F.col("doc_id").eqNullSafe(keep).alias("kept"), "text_sha256")
