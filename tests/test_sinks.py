"""Sinks: what a sink's target holds afterwards, and that repeating a write changes nothing."""

import uuid

import pytest
from tidemark.sinks import kv


def test_hash_keeps_last_value_per_field(spark, tmp_path):
    # made-up readings: two values for one field, the larger seq must win
    rows = spark.createDataFrame([(1, "a", 1.0), (5, "a", -3.0), (2, "b", 27.1)], "seq BIGINT, id STRING, t DOUBLE")
    from pyspark.sql import functions as F
    fields = kv.hash_fields(rows, "h", F.col("id"), F.col("t").cast("string"), "seq")
    store = kv.FolderHash(str(tmp_path / "hash"))
    kv.write_hash(fields, store)
    kv.write_hash(fields, store)
    got = {r.field: r.value for r in kv.read_hash(spark, store).collect()}
    assert got == {"a": "-3.0", "b": "27.1"}
