"""Jobs over login attempts: failure bursts and pairs, daily attempts and disorder.

Failures are rows whose ``result`` is exactly ``fail``; times are epoch seconds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from tidemark.functions.time import epoch_ms, utc_date
from tidemark.operators import patterns
from tidemark.sources.tables import read_table

WITHIN_SECONDS = 2


def logins(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "login_events")


def login_fail_burst(spark: SparkSession, root: str) -> DataFrame:
    out = patterns.login_fail_burst(logins(spark, root), within_s=WITHIN_SECONDS)
    return out.select("user_id", "seq", "ip", "time", "fail_count")


def login_fail_pairs(spark: SparkSession, root: str) -> DataFrame:
    out = patterns.login_fail_pairs(logins(spark, root), keys=["user_id"], within_s=WITHIN_SECONDS)
    return out.select("start_seq", "next_seq", "user_id", "start_ip", "next_ip", "result")


def daily_key_count(spark: SparkSession, root: str) -> DataFrame:
    """Login attempts per user and UTC day."""
    rows = logins(spark, root).select("user_id", utc_date(epoch_ms("time", "s")).alias("day"))
    return rows.groupBy("user_id", "day").agg(F.count(F.lit(1)).alias("attempts"))


def monotonic_watermark(spark: SparkSession, root: str) -> DataFrame:
    """Flag events whose time is below the largest time of any earlier-arrived event."""
    rows = logins(spark, root).select("seq", "time")
    out = patterns.out_of_order(rows, "time", "seq")
    return out.select("seq", F.timestamp_seconds("time").alias("event_time"), "out_of_order")


# --- reference SQL (DuckDB) -------------------------------------------------------

LOGIN_FAIL_BURST_SQL = """
WITH f AS (SELECT * FROM login_events WHERE result = 'fail'),
b AS (SELECT *, min(time) OVER (PARTITION BY user_id ORDER BY time RANGE BETWEEN 2 PRECEDING AND CURRENT ROW) AS flush
      FROM f),
g AS (SELECT user_id, flush, count(*) AS fail_count, min({'time': time, 'seq': seq, 'ip': ip}) AS first
      FROM b GROUP BY user_id, flush)
SELECT user_id, first.seq AS seq, first.ip AS ip, first.time AS time, fail_count FROM g WHERE fail_count >= 2
"""

LOGIN_FAIL_PAIRS_SQL = """
WITH o AS (
  SELECT *, row_number() OVER w AS i,
    lag(result) OVER w AS prev_result, lag(time) OVER w AS prev_time, lag(seq) OVER w AS prev_seq, lag(ip) OVER w AS prev_ip
  FROM login_events WINDOW w AS (PARTITION BY user_id ORDER BY time, seq)
), c AS (
  SELECT *, coalesce(result = 'fail' AND prev_result = 'fail' AND time - prev_time < 2, false) AS closes FROM o
), r AS (
  SELECT *, i - max(CASE WHEN NOT closes THEN i END) OVER (PARTITION BY user_id ORDER BY time, seq
      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS pos FROM c
)
SELECT prev_seq AS start_seq, seq AS next_seq, user_id, prev_ip AS start_ip, ip AS next_ip, result
FROM r WHERE closes AND pos % 2 = 1
"""

DAILY_KEY_COUNT_SQL = """
SELECT user_id, CAST(make_timestamp(time * 1000000) AS DATE) AS day, count(*) AS attempts
FROM login_events GROUP BY 1, 2
"""

MONOTONIC_WATERMARK_SQL = """
SELECT seq, make_timestamp(time * 1000000) AS event_time,
  coalesce(time < max(time) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), false) AS out_of_order
FROM login_events
"""
