"""Small invented inputs with results worked out by hand, through the operators directly."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tidemark.functions.time import epoch_ms
from tidemark.operators import changelog, patterns, relational, windows
from tidemark.operators.etl import parse_sensor_lines
from tidemark.operators.rankings import window_top_n

# readings invented for the test: two greenhouses, the fifth line an hour late
GREENHOUSE_LINES = ["north,1700003600,18.5", "south,1700003604,31.5", "north,1700003611,17.0", "north,1700003625,30.5",
                    "south,1700000000,29.0", "south,1700003633,33.0"]


@pytest.fixture()
def readings(spark):
    lines = spark.createDataFrame(list(enumerate(GREENHOUSE_LINES, start=1)), "seq BIGINT, line STRING")
    return parse_sensor_lines(lines).rows


def test_routes_late_rows_and_retractions(readings):
    routed = relational.route_by_threshold(readings, "temperature", 30.0)
    assert sorted(r.seq for r in routed.where("route = 'high'").collect()) == [2, 4, 6]
    timed = readings.withColumn("t_ms", epoch_ms("ts", "s"))
    marked = windows.mark_late(timed, "t_ms", "seq", "10 seconds", "3 seconds")
    assert [r.seq for r in marked.where("is_late").collect()] == [5]
    changes = changelog.retract_changelog(readings, ["id"], "temperature", "seq", "s").collect()
    assert sum(r.is_add for r in changes) == 6 and sum(not r.is_add for r in changes) == 4
    least = windows.window_aggregate(timed, ["id"], "t_ms", "1 minute", [F.min("temperature").alias("m")]).collect()
    assert sorted((r.id, r.m) for r in least) == [("north", 17.0), ("south", 29.0), ("south", 31.5)]


def test_every_window_ends_with_a_final_result(readings):
    # both minutes' readings of "south" leave later sub-intervals empty
    timed = readings.withColumn("t_ms", epoch_ms("ts", "s"))
    out = windows.early_window_results(timed, ["id"], "t_ms", "1 minute", "10 seconds", "temperature").collect()
    final = sorted((r.id, r["count"], r.min_temperature, r.max_temperature) for r in out if r.is_final)
    assert final == [("north", 3, 17.0, 30.5), ("south", 1, 29.0, 29.0), ("south", 2, 31.5, 33.0)]


def test_hot_items_in_gapped_windows(spark):
    # page views invented for the test: the first minute of two hours, and one view outside any window
    views = [(1700006400 + s, i) for s, i in [(0, 7), (5, 7), (9, 8), (30, 9), (31, 9), (32, 9), (50, 6), (300, 6)]]
    views += [(1700010000, 5), (1700010059, 5), (1700010060, 4)]
    rows = spark.createDataFrame(views, "ts BIGINT, item_id BIGINT").withColumn("t_ms", epoch_ms("ts", "s"))
    ranked = window_top_n(rows, "item_id", "t_ms", "1 minute", "1 hour", 3, count_col="views")
    got = [(int(r.window_end.timestamp()), r.rank, r.item_id, r.views) for r in ranked.orderBy("window_end", "rank").collect()]
    assert got == [(1700006460, 1, 9, 3), (1700006460, 2, 7, 2), (1700006460, 3, 6, 1), (1700010060, 1, 5, 2)]


def test_login_bursts_and_pairs(spark):
    # attempts invented for the test: user 40 fails twice within a second, user 41 only once
    attempts = [(1, 40, "10.9.0.4", "fail", 1700000100), (2, 41, "10.9.0.5", "fail", 1700000100),
                (3, 40, "10.9.0.6", "fail", 1700000101), (4, 41, "10.9.0.5", "success", 1700000102)]
    df = spark.createDataFrame(attempts, "seq BIGINT, user_id INT, ip STRING, result STRING, time BIGINT")
    assert [(r.user_id, r.fail_count) for r in patterns.login_fail_burst(df).collect()] == [(40, 2)]
    pairs = patterns.login_fail_pairs(df, keys=["user_id"]).collect()
    assert [(r.start_ip, r.next_ip, r.result) for r in pairs] == [("10.9.0.4", "10.9.0.6", "fail")]


def test_longest_call_per_window(spark):
    # calls invented for the test: mast A has two in one window and one in the next
    calls = [(1, "A", "x", "y", 12, 1700000001000), (2, "A", "z", "y", 90, 1700000004999), (3, "A", "x", "w", 5, 1700000005000),
             (4, "B", "v", None, 7, 1700000002000)]
    df = spark.createDataFrame(calls, "seq BIGINT, station_id STRING, caller STRING, callee STRING, "
                                      "duration BIGINT, call_time BIGINT")
    out = windows.longest_per_window(df, ["station_id"], "call_time", "5 seconds", "duration", "seq",
                                     ["caller", "callee", "call_time"]).collect()
    assert sorted((r.station_id, int(r.window_start.timestamp()), r.caller) for r in out) == [
        ("A", 1700000000, "z"), ("A", 1700000005, "x"), ("B", 1700000000, "v")]


def test_dedup_keeps_the_first_of_equal_rows(spark):
    loans = [(31, "atlas", 1), (32, "atlas", 1), (31, "atlas", 1), (31, "novel", 2), (32, "atlas", 1)]
    rows = spark.createDataFrame([(i, *r) for i, r in enumerate(loans)], "seq BIGINT, reader BIGINT, book STRING, copies INT")
    kept = relational.dedup_rows(rows, ["reader", "book", "copies"], "seq").collect()
    assert sorted(r.seq for r in kept) == [0, 1, 3]
