"""The range-split forms of the ordered operators: with ranges of a few hundred rows,
every prefix scan, previous-row lookup and bounded look-back runs split, and the jobs
must still equal their reference SQL."""

import os

import pytest
from pyspark.sql import functions as F

from tidemark.operators import patterns, scan
from tidemark.plans import access, arrival, behavior, logins, messages, sensors, shop, text
from tests.oracle import assert_same, duck, rows_of

CASES = [
    ("moving_count_avg", sensors.moving_count_avg, sensors.MOVING_COUNT_AVG_SQL),
    ("retract_changelog", sensors.retract_changelog, sensors.RETRACT_CHANGELOG_SQL),
    ("running_min_by", sensors.running_min_by, sensors.RUNNING_MIN_BY_SQL),
    ("running_max_latest", sensors.running_max_latest, sensors.RUNNING_MAX_LATEST_SQL),
    ("value_jump_alert", sensors.value_jump_alert, sensors.VALUE_JUMP_ALERT_SQL),
    ("late_rows", sensors.late_rows, sensors.LATE_ROWS_SQL),
    ("allowed_lateness", sensors.allowed_lateness, sensors.ALLOWED_LATENESS_SQL),
    ("count_window", sensors.count_window, sensors.COUNT_WINDOW_SQL),
    ("session_window", sensors.session_window, sensors.SESSION_WINDOW_SQL),
    ("bounded_watermark", behavior.bounded_watermark, behavior.BOUNDED_WATERMARK_SQL),
    ("login_fail_burst", logins.login_fail_burst, logins.LOGIN_FAIL_BURST_SQL),
    ("login_fail_pairs", logins.login_fail_pairs, logins.LOGIN_FAIL_PAIRS_SQL),
    ("monotonic_watermark", logins.monotonic_watermark, logins.MONOTONIC_WATERMARK_SQL),
    ("expiring_totals", shop.expiring_totals, shop.EXPIRING_TOTALS_SQL),
    ("top_n_updates", messages.top_n_updates, messages.TOP_N_UPDATES_SQL),
    ("top_n_stays", messages.top_n_stays, messages.TOP_N_STAYS_SQL),
    ("url_latency_percentiles", access.url_latency_percentiles, access.URL_LATENCY_PERCENTILES_SQL),
    ("watermark_loss_report", arrival.watermark_loss_report, arrival.WATERMARK_LOSS_REPORT_SQL),
    ("running_word_count", text.running_word_count, text.RUNNING_WORD_COUNT_SQL),
]


@pytest.fixture(params=[120, 700], ids=["many_hot_keys", "few_hot_keys"])
def small_ranges(request, monkeypatch):
    monkeypatch.setattr(scan, "DEFAULT_ROWS_PER_RANGE", request.param)


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_split_form_matches_sql(spark, small_ranges, name, job, sql, scale):
    root = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    assert_same(rows_of(job(spark, root)), duck(root, sql))


def test_one_far_off_time_does_not_undo_the_cut(spark):
    rows = spark.range(3000).select(F.lit("a").alias("id"), F.when(F.col("id") == 7, 10**12).otherwise(F.col("id")).alias("t"))
    cut, ranges = scan.cut(rows, ["id"], "t", rows_per_range=100)
    sizes = [r["count"] for r in cut.groupBy(scan.RANGE).count().collect()]
    assert ranges == 30 and sum(sizes) == 3000 and max(sizes) <= 200


def test_a_chain_of_scans_writes_its_input_once(spark, monkeypatch):
    rows = spark.range(1000).select(F.lit(1).alias("k"), F.col("id").alias("seq"), F.lit(1).alias("v"))
    written, checkpoint = [], type(rows).checkpoint

    def recorded(self, eager=True):
        out = checkpoint(self, eager)
        written.append(out.count())
        return out

    monkeypatch.setattr(type(rows), "checkpoint", recorded)
    monkeypatch.setattr(scan, "DEFAULT_ROWS_PER_RANGE", 100)
    totals = patterns.expiring_totals(rows, ["k"], "v", "seq", "seq", ttl=10)
    assert totals.agg(F.max("total")).first()[0] == 1000
    assert written[0] == 1000 and len(written) > 3 and max(written[1:]) < 10


def test_a_task_scans_about_a_million_rows(spark):
    rows, ranges = scan.cut(spark.range(2_500_000), [], "id")
    assert ranges == 3
    sizes = [r["count"] for r in rows.groupBy(scan.RANGE).count().collect()]
    assert sum(sizes) == 2_500_000 and max(sizes) < 1_500_000
