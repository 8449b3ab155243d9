"""How far the rows of each event stream arrive out of order."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, functions as F

from tidemark.functions.time import epoch_ms
from tidemark.operators.scan import prefix_aggregate
from tidemark.plans import access, sensors
from tidemark.plans.access import REQUESTS_SQL
from tidemark.sources.tables import read_table

DELAYS = (0, 1, 3, 5, 60, 3600)


def event_times(spark: SparkSession, root: str) -> DataFrame:
    """All event streams as ``stream, seq, t_ms``."""
    times = {
        "user_behavior": read_table(spark, root, "user_behavior").select("seq", epoch_ms("ts", "s").alias("t_ms")),
        "sensor_lines": sensors.readings(spark, root).select("seq", epoch_ms("ts", "s").alias("t_ms")),
        "access_lines": access.requests(spark, root).select("seq", "t_ms"),
        "login_events": read_table(spark, root, "login_events").select("seq", epoch_ms("time", "s").alias("t_ms")),
        "call_logs": read_table(spark, root, "call_logs").select("seq", F.col("call_time").alias("t_ms")),
        "shop_orders": read_table(spark, root, "shop_orders").select("seq", F.col("finish_time").alias("t_ms")),
    }
    return reduce(DataFrame.unionByName, [t.select(F.lit(name).alias("stream"), "seq", "t_ms") for name, t in times.items()])


def watermark_loss_report(spark: SparkSession, root: str) -> DataFrame:
    """How many rows of each stream would come too late for a watermark, per tolerated delay
    (seconds), and the furthest any row lies behind the latest time before it."""
    seen = prefix_aggregate(event_times(spark, root), "t_ms", "max", "seq", "seen", ["stream"])
    lag = F.greatest(F.coalesce(F.col("seen") - F.col("t_ms"), F.lit(0)), F.lit(0))
    late = [F.struct(F.lit(d).alias("delay_seconds"), F.count_if(F.col("lag") > d * 1000).alias("late_events")) for d in DELAYS]
    report = seen.select("stream", lag.alias("lag")).groupBy("stream").agg(
        F.count(F.lit(1)).alias("events"), F.max("lag").alias("max_lag_ms"), F.array(*late).alias("late"))
    return report.select("stream", "events", "max_lag_ms", F.inline("late")).select(
        "stream", "delay_seconds", "events", "late_events", "max_lag_ms")


# --- reference SQL (DuckDB) -------------------------------------------------------

WATERMARK_LOSS_REPORT_SQL = f"""
WITH e AS (
  SELECT 'user_behavior' AS stream, seq, ts * 1000 AS t FROM user_behavior
  UNION ALL SELECT 'sensor_lines', seq, ts * 1000 FROM ({sensors.PARSE_SENSOR_READINGS_SQL})
  UNION ALL SELECT 'access_lines', seq, epoch_ms(ts) FROM ({REQUESTS_SQL})
  UNION ALL SELECT 'login_events', seq, time * 1000 FROM login_events
  UNION ALL SELECT 'call_logs', seq, call_time FROM call_logs
  UNION ALL SELECT 'shop_orders', seq, finish_time FROM shop_orders
), l AS (
  SELECT stream, greatest(coalesce(max(t) OVER (PARTITION BY stream ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - t, 0), 0) AS lag
  FROM e)
SELECT stream, CAST(delay AS INTEGER) AS delay_seconds, count(*) AS events, count(*) FILTER (lag > delay * 1000) AS late_events, max(lag) AS max_lag_ms
FROM l, (SELECT unnest([0, 1, 3, 5, 60, 3600]) AS delay) GROUP BY 1, 2
"""
