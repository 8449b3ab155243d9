"""Human-readable reports per window: hot items, hot URLs and the longest calls."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from tidemark.functions.time import utc_time_text
from tidemark.operators.reports import ranking_report
from tidemark.plans import access, behavior, calls

def _time_text(col: str) -> F.Column:
    """A window bound as UTC text."""
    return utc_time_text(F.unix_millis(F.col(col)))


def _end_text() -> F.Column:
    return _time_text("window_end")


def window_report(spark: SparkSession, root: str) -> DataFrame:
    """``kind, window_end, subject, report``: one report per window of the hot-items and
    hot-URL rankings (subject null), and one per station and window of the longest call."""
    items = ranking_report(
        behavior.hot_items(spark, root), ["window_end"], "rank",
        F.format_string("No %d: item %d, %d views", "rank", "item_id", "views"),
        F.concat(F.lit("Hot items, window ending "), _end_text()))
    urls = ranking_report(
        access.hot_urls(spark, root), ["window_end"], "rank",
        F.format_string("No %d: %s, %d requests", "rank", "url", "requests"),
        F.concat(F.lit("Hot URLs, window ending "), _end_text()))
    longest = calls.longest_call(spark, root).select(
        "window_end", F.col("station_id").alias("subject"),
        F.format_string("Longest call at %s in [%s, %s): %s -> %s, %d s (call %d)", "station_id",
                        _time_text("window_start"), _end_text(), "caller",
                        F.coalesce("callee", F.lit("unknown")), "duration", "seq").alias("report"))
    return (items.select(F.lit("hot_items").alias("kind"), "window_end", F.lit(None).cast("string").alias("subject"),
                         "report")
            .unionByName(urls.select(F.lit("hot_urls").alias("kind"), "window_end",
                                     F.lit(None).cast("string").alias("subject"), "report"))
            .unionByName(longest.select(F.lit("longest_call").alias("kind"), "window_end", "subject", "report")))


# --- reference SQL (DuckDB) -------------------------------------------------------

def _report_sql() -> str:
    from tidemark.plans.access import HOT_URLS_SQL
    from tidemark.plans.behavior import HOT_ITEMS_SQL
    from tidemark.plans.calls import LONGEST_CALL_SQL
    fmt = "'%Y-%m-%d %H:%M:%S'"
    return f"""
WITH i AS ({HOT_ITEMS_SQL}), u AS ({HOT_URLS_SQL}), c AS ({LONGEST_CALL_SQL})
SELECT 'hot_items' AS kind, window_end, CAST(NULL AS VARCHAR) AS subject,
       'Hot items, window ending ' || strftime(window_end, {fmt}) || chr(10)
       || string_agg(printf('No %d: item %d, %d views', rank, item_id, views), chr(10) ORDER BY rank) AS report
FROM i GROUP BY window_end
UNION ALL
SELECT 'hot_urls', window_end, NULL,
       'Hot URLs, window ending ' || strftime(window_end, {fmt}) || chr(10)
       || string_agg(printf('No %d: %s, %d requests', rank, url, requests), chr(10) ORDER BY rank)
FROM u GROUP BY window_end
UNION ALL
SELECT 'longest_call', window_end, station_id,
       printf('Longest call at %s in [%s, %s): %s -> %s, %d s (call %d)', station_id, strftime(window_start, {fmt}),
              strftime(window_end, {fmt}), caller, coalesce(callee, 'unknown'), duration, seq)
FROM c
"""


WINDOW_REPORT_SQL = _report_sql()
