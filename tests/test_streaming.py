"""Stream jobs on small inputs made up for the tests, with expected results worked out by hand."""

from decimal import Decimal

import pytest

from tidemark.sources.files import table_stream
from tidemark.streaming import jobs
from tidemark.streaming.runner import (group_replacement_sink, read_group_replacements, read_upserts, upsert_sink)

LINES = "seq BIGINT, line STRING"
ORDERS = "seq BIGINT, finish_time BIGINT, member_id BIGINT, product_id BIGINT, sale DECIMAL(18,2)"


class Arrivals:
    """A folder that files of rows arrive in."""

    def __init__(self, spark, folder, schema):
        self.spark, self.folder, self.schema, self.count = spark, f"{folder}/in", schema, 0
        self.out, self.checkpoint = f"{folder}/out", f"{folder}/checkpoint"

    def add(self, *rows):
        self.count += 1
        (self.spark.createDataFrame(list(rows), self.schema).coalesce(1).write
         .parquet(f"{self.folder}/chunk-{self.count:03d}"))

    def stream(self):
        return table_stream(self.spark, f"{self.folder}/chunk-*", self.schema)

    def result(self, order):
        return [tuple(r) for r in self.spark.read.parquet(self.out).orderBy(*order).collect()]


@pytest.fixture
def readings(spark, tmp_path):
    return Arrivals(spark, tmp_path, LINES)


def test_job_with_an_interval_runs_until_stopped(readings):
    readings.add((1, "pump,100,7.5"))
    query = jobs.line_ingest_stream(readings.stream().withColumnRenamed("line", "value"), readings.out,
                                    readings.checkpoint, every="1 second")
    try:
        query.processAllAvailable()
        assert query.isActive
        readings.add((2, "pump,101,8.5"))
        query.processAllAvailable()
        assert readings.result(["value"]) == [("pump,100,7.5",), ("pump,101,8.5",)]
    finally:
        query.stop()


def test_jumps_are_found_in_a_sensor_read_in_pieces(spark, readings):
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    saved = spark.conf.get(name)
    spark.conf.set(name, "2")  # each task hands its rows over in pieces of this many
    try:
        readings.add(*[(s, f"pump,{s},{s % 3 * 8}.0") for s in range(1, 8)], (8, "fan,1,90.0"))
        jobs.value_jump_stream(readings.stream(), readings.out, readings.checkpoint)
        readings.add((9, "pump,9,-3.0"), (10, "fan,2,95.0"), (11, "fan,3,70.0"))
        jobs.value_jump_stream(readings.stream(), readings.out, readings.checkpoint)
    finally:
        spark.conf.set(name, saved)
    assert readings.result(["seq"]) == [(3, "pump", 16.0, 0.0), (6, "pump", 16.0, 0.0), (9, "pump", 8.0, -3.0), (11, "fan", 95.0, 70.0)]


def test_repeats_keep_the_smallest_number(spark, tmp_path):
    schema = "seq BIGINT, user_id BIGINT, item_id BIGINT, category_id INT, behavior STRING, ts BIGINT"
    views = Arrivals(spark, tmp_path, schema)
    views.add((4, 1, 2, 3, "pv", 50), (2, 1, 2, 3, "pv", 50), (3, 1, 2, 3, "buy", 50))
    jobs.behavior_dedup_stream(views.stream(), views.out, views.checkpoint)
    views.add((5, 1, 2, 3, "pv", 50))
    jobs.behavior_dedup_stream(views.stream(), views.out, views.checkpoint)
    kept = read_upserts(spark, views.out, schema, jobs.BEHAVIOUR_KEY)
    assert sorted(r["seq"] for r in kept.collect()) == [2, 3]


def test_snapshots_replace_the_batches_before_them(spark, tmp_path):
    schema, path = "word STRING, count BIGINT", str(tmp_path / "counts")
    sink = upsert_sink(path, ["word"], snapshot_every=2)
    for batch, rows in enumerate([[("a", 1), ("b", 1)], [("a", 2)], [("c", 1)], [("b", 5)], [("a", 3)]]):
        sink(spark.createDataFrame(rows, schema), batch)
    sink(spark.createDataFrame([("b", 5)], schema), 3)  # a batch repeated after a failure
    table = read_upserts(spark, path, schema, ["word"])
    assert sorted(map(tuple, table.collect())) == [("a", 3), ("b", 5), ("c", 1)]
    # the last snapshot and the one batch since
    assert {f.split("/")[-2].split("-")[0] for f in table.inputFiles()} == {"snapshot", "batch"}
    assert {f.split("/")[-2] for f in table.inputFiles() if "batch-" in f} == {"batch-000000000004"}


def test_snapshots_hold_whole_groups(spark, tmp_path):
    schema, path = "shop STRING, place INT", str(tmp_path / "ranking")
    sink = group_replacement_sink(path, ["shop"], snapshot_every=2)
    for batch, rows in enumerate([[("x", 1), ("x", 2), ("y", 1)], [("x", 1)], [("y", 1), ("y", 2)]]):
        sink(spark.createDataFrame(rows, schema), batch)
    assert sorted(map(tuple, read_group_replacements(spark, path, schema, ["shop"]).collect())) == [
        ("x", 1), ("y", 1), ("y", 2)]
