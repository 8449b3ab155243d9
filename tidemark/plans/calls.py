"""Jobs over phone calls handled by base stations. Call times are epoch milliseconds;
answered calls have a duration above 0."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from tidemark.functions.time import ms_to_timestamp, utc_date
from tidemark.operators import aggregates, windows
from tidemark.sources.tables import read_table

WINDOW = "5 seconds"
CALL_COLUMNS = ["seq", "caller", "callee", "duration", "call_time"]


def calls(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "call_logs")


def longest_call(spark: SparkSession, root: str) -> DataFrame:
    """The whole longest answered call per station and 5-second window, ties by the
    first arrival."""
    answered = calls(spark, root).where(F.col("duration") > 0)
    out = windows.longest_per_window(answered, ["station_id"], "call_time", WINDOW, "duration", "seq",
                                     ["caller", "callee", "call_time"])
    return out.select("station_id", "window_start", "window_end", *CALL_COLUMNS)


def station_daily_calls(spark: SparkSession, root: str) -> DataFrame:
    """Calls, answered calls, talk time and longest call per station and UTC day."""
    rows = calls(spark, root).select(
        "station_id", utc_date("call_time").alias("day"),
        F.when(F.col("duration") > 0, F.col("duration")).alias("_answered"))
    return rows.groupBy("station_id", "day").agg(
        F.count(F.lit(1)).alias("calls"), F.count("_answered").alias("answered"),
        F.coalesce(F.sum("_answered"), F.lit(0)).cast("bigint").alias("talk_seconds"),
        F.max("_answered").alias("longest"))


def station_peak_load(spark: SparkSession, root: str) -> DataFrame:
    """Per station and UTC day on which a call begins: the largest number of calls in
    progress at once, and when it was first reached.

    Each call adds one at its start and takes one away at its end; their running sum per
    station is the load. A day's midnight takes part with no change of its own, so that
    calls carried over from the day before count."""
    answered = calls(spark, root).where((F.col("duration") > 0) & F.col("call_time").isNotNull()).drop("seq").distinct()
    day_ms = F.lit(86_400_000)
    midnight = F.floor(F.col("call_time") / day_ms) * day_ms
    changes = F.array(*[F.struct(t.alias("t"), F.lit(change).cast("bigint").alias("change"), F.lit(begins).alias("begins"))
                        for t, change, begins in [(F.col("call_time"), 1, True), (midnight, 0, False),
                                                  (F.col("call_time") + F.col("duration") * 1000, -1, False)]])
    instants = answered.select("station_id", F.inline(changes)).groupBy("station_id", "t").agg(
        F.sum("change").alias("change"), F.max("begins").alias("begins"))
    load = aggregates.running_sum(instants, ["station_id"], "change", "t", "calls")
    peak = F.max(F.struct("calls", (-F.col("t")).alias("earliest")))
    return (load.groupBy("station_id", utc_date("t").alias("day")).agg(peak.alias("peak"), F.max("begins").alias("begins"))
            .where("begins").select("station_id", "day", F.col("peak.calls").alias("peak_calls"),
                                    ms_to_timestamp(-F.col("peak.earliest")).alias("peak_at")))


# --- reference SQL (DuckDB) -------------------------------------------------------

LONGEST_CALL_SQL = """
WITH a AS (SELECT *, call_time - call_time % 5000 AS ws FROM call_logs WHERE duration > 0),
r AS (SELECT *, row_number() OVER (PARTITION BY station_id, ws ORDER BY duration DESC, seq) AS rn FROM a)
SELECT station_id, make_timestamp(ws * 1000) AS window_start, make_timestamp((ws + 5000) * 1000) AS window_end,
       seq, caller, callee, duration, call_time
FROM r WHERE rn = 1
"""

STATION_DAILY_CALLS_SQL = """
SELECT station_id, CAST(make_timestamp(call_time * 1000) AS DATE) AS day, count(*) AS calls,
  count(*) FILTER (WHERE duration > 0) AS answered,
  CAST(coalesce(sum(duration) FILTER (WHERE duration > 0), 0) AS BIGINT) AS talk_seconds,
  max(duration) FILTER (WHERE duration > 0) AS longest
FROM call_logs GROUP BY 1, 2
"""

STATION_PEAK_LOAD_SQL = """
WITH c AS (
  SELECT DISTINCT station_id, caller, callee, duration, call_time, call_time + duration * 1000 AS until,
         call_time // 86400000 AS day
  FROM call_logs WHERE duration > 0 AND call_time IS NOT NULL
), t AS (
  SELECT station_id, day, call_time AS instant FROM c UNION SELECT station_id, day, day * 86400000 FROM c
), n AS (
  SELECT t.station_id, t.day, t.instant, count(c.call_time) AS calls
  FROM t LEFT JOIN c ON c.station_id IS NOT DISTINCT FROM t.station_id AND c.call_time <= t.instant AND c.until > t.instant
  GROUP BY ALL
)
SELECT station_id, DATE '1970-01-01' + CAST(day AS INTEGER) AS day, max(calls) AS peak_calls,
       make_timestamp(arg_min(instant, (-calls, instant)) * 1000) AS peak_at
FROM n GROUP BY station_id, day
"""
