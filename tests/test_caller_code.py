"""Caller code on Spark: incremental window aggregates (Spark and Python forms), window
functions over a window's rows, partition maps with set-up and tear-down, SQL over views."""

import hmac

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tidemark.operators import relational, udx
from tidemark.plans import access, caller
from tidemark.sources.tables import read_table
from tests.oracle import assert_same, rows_of


def _python_latency():
    return udx.PythonAggregate(
        create=lambda: (0, 0, None),
        add=lambda acc, row: (acc[0] + 1, acc[1] + row["elapsed_ms"],
                              row["elapsed_ms"] if acc[2] is None else max(acc[2], row["elapsed_ms"])),
        merge=lambda a, b: (a[0] + b[0], a[1] + b[1], max(x for x in (a[2], b[2]) if x is not None)),
        result=lambda acc: {"requests": acc[0], "avg_elapsed_ms": acc[1] / acc[0], "max_elapsed_ms": acc[2]},
        result_schema="requests BIGINT, avg_elapsed_ms DOUBLE, max_elapsed_ms INT",
        input_columns=("elapsed_ms",))


def test_python_aggregate_equals_spark_aggregate(spark, root):
    reqs = access.requests(spark, root).repartition(4)
    spark_form = udx.window_custom_aggregate(reqs, ["url"], "t_ms", "5 minutes", udx.LATENCY_AGGREGATE,
                                             offset="5 seconds")
    python_form = udx.window_custom_aggregate(reqs, ["url"], "t_ms", "5 minutes", _python_latency(),
                                              offset="5 seconds")
    assert_same(rows_of(python_form), rows_of(spark_form))


def test_window_apply_sees_whole_windows(spark):
    # made-up readings: two keys, two 10-second windows
    rows = spark.createDataFrame([("a", 1_000, 1.0), ("a", 2_000, 3.0), ("a", 15_000, 5.0), ("b", 1_000, 7.0)],
                                 "k STRING, t_ms BIGINT, v DOUBLE")

    def spread(pdf: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"k": [pdf["k"].iloc[0]], "window_start_ms": [pdf["window_start_ms"].iloc[0]],
                             "spread": [pdf["v"].max() - pdf["v"].min()], "n": [len(pdf)]})

    out = udx.window_apply(rows, ["k"], "t_ms", "10 seconds", spread,
                           "k STRING, window_start_ms BIGINT, spread DOUBLE, n LONG")
    got = sorted(tuple(r) for r in out.collect())
    assert got == [("a", 0, 2.0, 2), ("a", 10_000, 0.0, 1), ("b", 0, 0.0, 1)]


def test_partition_map_opens_and_closes_once_per_task(spark, tmp_path):
    rows = spark.range(100).repartition(3)
    marker = str(tmp_path)

    def open_fn():
        return {"scale": 2}

    def fn(res, pdf):
        return pd.DataFrame({"id": pdf["id"], "twice": pdf["id"] * res["scale"]})

    def close_fn(res):
        import os
        import uuid
        open(os.path.join(marker, uuid.uuid4().hex), "w").close()

    out = udx.partition_map(rows, open_fn, fn, close_fn, "id LONG, twice LONG")
    assert out.agg(F.sum("twice")).first()[0] == 2 * sum(range(100))
    import os
    assert len(os.listdir(marker)) == 3


def test_sql_over_views_and_projections(spark):
    # loans of two libraries, invented for the test
    schema = "reader BIGINT, book STRING, days INT"
    town = spark.createDataFrame([(61, "atlas", 14), (62, "novel", 7), (63, "novel", 21), (63, "score", 3)], schema)
    harbour = spark.createDataFrame([(61, "chart", 2), (64, "atlas", 30)], schema)
    out = relational.sql_over_view(spark, {"town": town, "harbour": harbour},
                                   "SELECT reader, days FROM town WHERE book = 'novel' UNION ALL "
                                   "SELECT reader, days FROM harbour WHERE days >= 30")
    assert sorted(tuple(r) for r in out.collect()) == [(62, 7), (63, 21), (64, 30)]
    renamed = relational.project_rename(town, {"who": "reader", "weeks": F.col("days") / 7})
    assert renamed.columns == ["who", "weeks"]
    with_null = harbour.unionByName(spark.createDataFrame([(65, None, 1)], schema))
    assert relational.drop_null_rows(with_null, ["book"]).count() == 2
    twice = relational.union_all(town, town)
    assert relational.dedup_rows(twice.withColumn("seq", F.monotonically_increasing_id()),
                                 ["reader", "book", "days"]).count() == 4


def test_hidden_callers_have_one_token_per_number(spark, odd_root):
    calls = {r.seq: r for r in read_table(spark, odd_root, "call_logs").collect()}
    hidden = caller.hidden_callers(spark, odd_root, "another key").collect()
    assert len(hidden) == read_table(spark, odd_root, "call_logs").count()
    for row in hidden:
        call = calls[row.seq]
        for number, token in [(call.caller, row.caller_token), (call.callee, row.callee_token)]:
            assert token == (None if number is None else hmac.digest(b"another key", number.encode(), "sha256").hex())
        assert (row.station_id, row.duration, row.call_time) == (call.station_id, call.duration, call.call_time)


def test_rows_are_mapped_between_set_up_and_tear_down(spark, tmp_path):
    log = str(tmp_path / "log")

    def note(text):
        with open(log, "a") as out:
            out.write(text + "\n")

    def invert(_, row):
        return {"inverse": 1 / row["id"]}

    rows = spark.range(-2, 3, numPartitions=1)
    out = udx.map_rows(rows, lambda: note("open"), invert, lambda _: note("close"), "inverse DOUBLE")
    with pytest.raises(Exception, match="ZeroDivisionError"):
        out.collect()
    assert open(log).read().split() == ["open", "close"]
    assert [r.inverse for r in udx.map_rows(rows.where("id > 0"), lambda: None, invert, lambda _: None,
                                            "inverse DOUBLE").collect()] == [1.0, 0.5]
