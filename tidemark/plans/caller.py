"""Jobs built from a caller's own code: SQL text over named views, a function over the
rows of each key and window, and a row function with set-up and tear-down."""

from __future__ import annotations

import hashlib
import hmac
from typing import Any

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, functions as F

from tidemark.functions.time import epoch_ms
from tidemark.operators import relational, udx, windows
from tidemark.plans import access, calls, sensors
from tidemark.sources.tables import read_table

# Web page requests of each item beside its views and purchases in the shop. Spark dialect.
ITEM_INTEREST = r"""
WITH asked AS (
  SELECT try_cast(substr(url, 7) AS BIGINT) AS item_id, count(*) AS requests
  FROM requests WHERE url RLIKE '^/item/[0-9]+\\z' GROUP BY 1
), shop AS (
  SELECT item_id, count_if(behavior = 'pv') AS views, count_if(behavior = 'buy') AS buys
  FROM user_behavior GROUP BY item_id
)
SELECT item_id, coalesce(requests, 0) AS requests, coalesce(views, 0) AS views, coalesce(buys, 0) AS buys
FROM asked FULL JOIN shop USING (item_id) WHERE item_id IS NOT NULL
"""

MEDIAN_DISTANCE = 10.0
# Distances this close to the limit count as the limit.
DISTANCE_TOLERANCE = 0.000001


def item_interest(spark: SparkSession, root: str, sql: str = ITEM_INTEREST) -> DataFrame:
    """The answer to ``sql`` over the views ``requests`` and ``user_behavior``."""
    views = {"requests": access.requests(spark, root).drop("t_ms"),
             "user_behavior": read_table(spark, root, "user_behavior")}
    return relational.sql_over_view(spark, views, sql)


def far_from_median(readings: pd.DataFrame) -> pd.DataFrame:
    """The readings of one window that lie far above or below its median."""
    median = readings["temperature"].median()
    far = readings[(readings["temperature"] - median).abs() > MEDIAN_DISTANCE + DISTANCE_TOLERANCE]
    return far.assign(median_temperature=median)[
        ["seq", "id", "window_start_ms", "window_end_ms", "temperature", "median_temperature"]]


def unusual_readings(spark: SparkSession, root: str, window_fn=far_from_median) -> DataFrame:
    """Readings that ``window_fn`` picks from each sensor's UTC day; by default those far
    from the day's median. A call holds one sensor's readings of one day."""
    rows = sensors.readings(spark, root).select("seq", "id", "temperature", epoch_ms("ts", "s").alias("t_ms"))
    found = udx.window_apply(rows, ["id"], "t_ms", "1 day", window_fn,
                             "seq BIGINT, id STRING, window_start_ms BIGINT, window_end_ms BIGINT, "
                             "temperature DOUBLE, median_temperature DOUBLE")
    return windows.window_bounds_as_timestamps(found).select(
        "seq", "id", "window_start", "window_end", "temperature", "median_temperature")


def hide_numbers(key: bytes, call: dict[str, Any]) -> dict[str, Any]:
    """A call record with its phone numbers replaced by their keyed hashes."""
    def token(number: str | None) -> str | None:
        return None if number is None else hmac.new(key, number.encode(), hashlib.sha256).hexdigest()

    return {**call, "caller_token": token(call["caller"]), "callee_token": token(call["callee"])}


def hidden_callers(spark: SparkSession, root: str, secret: str = "demo-key") -> DataFrame:
    """Call records without phone numbers: equal numbers have equal tokens, which only the
    holder of ``secret`` can tie to a number."""
    return udx.map_rows(calls.calls(spark, root), secret.encode, hide_numbers, lambda key: None,
                        "seq BIGINT, station_id STRING, caller_token STRING, callee_token STRING, "
                        "duration BIGINT, call_time BIGINT")


# --- reference SQL (DuckDB) -------------------------------------------------------

ITEM_INTEREST_SQL = f"""
WITH r AS ({access.REQUESTS_SQL}), e AS (
  SELECT TRY_CAST(regexp_extract(url, '^/item/([0-9]+)$', 1) AS BIGINT) AS item_id, 'request' AS what FROM r
  UNION ALL SELECT item_id, behavior FROM user_behavior)
SELECT item_id, count(*) FILTER (what = 'request') AS requests, count(*) FILTER (what = 'pv') AS views,
       count(*) FILTER (what = 'buy') AS buys
FROM e WHERE item_id IS NOT NULL GROUP BY item_id
"""

UNUSUAL_READINGS_SQL = f"""
WITH d AS (SELECT *, ts // 86400 AS day FROM ({sensors.READINGS_SQL})),
m AS (SELECT *, median(temperature) OVER (PARTITION BY id, day) AS median_temperature FROM d)
SELECT seq, id, make_timestamp(day * 86400000000) AS window_start,
       make_timestamp((day + 1) * 86400000000) AS window_end, temperature, median_temperature
FROM m WHERE abs(temperature - median_temperature) > 10.000001
"""
