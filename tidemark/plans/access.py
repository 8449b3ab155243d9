"""Jobs over web server access logs: the request table, hot URLs and URL latency.

URL windows are 5 minutes long and offset by 5 s from the epoch: window k holds
requests with ts in [300k + 5, 300k + 305) seconds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from tidemark.functions.parsing import response_status
from tidemark.functions.time import duration_ms, utc_date
from tidemark.operators import aggregates, udx
from tidemark.operators.etl import parse_access_log, write_parsed
from tidemark.operators.rankings import window_top_n
from tidemark.session import new_work_dir
from tidemark.sinks import files
from tidemark.sources.tables import read_table

SIZE = "5 minutes"
OFFSET = "5 seconds"
TOP_N = 10
DISORDER = "3 seconds"


def requests(spark: SparkSession, root: str) -> DataFrame:
    """Parsed requests ``seq, ip, ts, method, url, elapsed_ms`` with ``t_ms``."""
    rows = parse_access_log(read_table(spark, root, "access_lines")).rows
    return rows.withColumn("t_ms", F.unix_millis("ts"))


def access_log_etl(spark: SparkSession, root: str) -> DataFrame:
    """Parse the log lines once and write them as one table partitioned by validity: the
    requests, and the unparsable lines set aside with their seq and text."""
    parsed = parse_access_log(read_table(spark, root, "access_lines"))
    return write_parsed(parsed, f"{new_work_dir(spark, 'requests')}/lines").rows


def hot_urls(spark: SparkSession, root: str) -> DataFrame:
    """The ten most requested URLs per window, written as a table and read back."""
    ranked = window_top_n(requests(spark, root).select("url", "t_ms"), "url", "t_ms", SIZE, None, TOP_N,
                          count_col="requests", offset=OFFSET)
    return files.write_table(ranked.select("window_end", "rank", "url", "requests"),
                             f"{new_work_dir(spark, 'hot_urls')}/ranking")


def hot_urls_sliding(spark: SparkSession, root: str) -> DataFrame:
    """The ten most requested URLs per one-minute window sliding every 5 seconds (each
    request counts in the twelve windows that hold it)."""
    ranked = window_top_n(requests(spark, root).select("url", "t_ms"), "url", "t_ms", "1 minute", "5 seconds",
                          TOP_N, count_col="requests")
    return ranked.select("window_end", "rank", "url", "requests")


def daily_url_requests(spark: SparkSession, root: str, utc_offset: str = "8 hours") -> DataFrame:
    """Requests per URL and local day, for days that start at midnight ``utc_offset``
    ahead of UTC (one-day tumbling windows shifted back by the offset, named by the
    local date)."""
    shift = duration_ms(utc_offset)
    local = requests(spark, root).select("url", utc_date(F.col("t_ms") + F.lit(shift)).alias("day"))
    return local.groupBy("url", "day").agg(F.count(F.lit(1)).alias("requests"))


def url_latency_by_window(spark: SparkSession, root: str) -> DataFrame:
    """Per URL and window: request count, mean and largest elapsed time, through the
    caller-defined incremental window aggregate."""
    out = udx.window_custom_aggregate(
        requests(spark, root), ["url"], "t_ms", SIZE, udx.LATENCY_AGGREGATE, offset=OFFSET)
    return out.select("url", "window_start", "window_end", "requests", "avg_elapsed_ms", "max_elapsed_ms")


def url_latency_percentiles(spark: SparkSession, root: str, utc_offset: str = "8 hours") -> DataFrame:
    """The exact median, 95th and 99th percentile of the elapsed time of every URL and local day."""
    local = requests(spark, root).select("url", utc_date(F.col("t_ms") + F.lit(duration_ms(utc_offset))).alias("day"), "elapsed_ms")
    return aggregates.exact_percentiles(local, ["url", "day"], "elapsed_ms", {"p50_ms": 50, "p95_ms": 95, "p99_ms": 99}, "requests")


def url_status_report(spark: SparkSession, root: str) -> DataFrame:
    """Requests per URL and response status, with their share of the URL's requests."""
    rows = parse_access_log(read_table(spark, root, "access_lines"), keep=("seq", "line")).rows
    counts = rows.select("url", response_status("line").alias("status")).groupBy("url", "status").agg(
        F.count(F.lit(1)).alias("requests"))
    return counts.withColumn("share", F.col("requests") / F.sum("requests").over(Window.partitionBy("url")))


# --- reference SQL (DuckDB) -------------------------------------------------------

REQUESTS_SQL = r"""
WITH p AS (
  SELECT seq, line,
    regexp_extract(line, '^([^ ]*) ', 1) AS ip,
    regexp_matches(line, '^[^\[]*\[[^\]]*\]') AS has_time,
    regexp_extract(line, '^[^\[]*\[([^\]]*)\]', 1) AS time_text,
    regexp_matches(line, '".*"') AS has_quotes,
    regexp_extract(line, '^[^"]*"(.*)"', 1) AS quoted,
    regexp_extract(line, '([^ ]*)$', 1) AS last_token
  FROM access_lines
), q AS (
  SELECT *, string_split(quoted, ' ') AS tokens,
    try_strptime(time_text, '%d/%b/%Y:%H:%M:%S %z') AS tz_ts
  FROM p
)
SELECT seq, ip, CAST(tz_ts AT TIME ZONE 'UTC' AS TIMESTAMP) AS ts, tokens[1] AS method,
       split_part(tokens[2], '?', 1) AS url, CAST(last_token AS INTEGER) AS elapsed_ms
FROM q
WHERE ip <> '' AND has_time AND tz_ts IS NOT NULL AND has_quotes
  AND coalesce(tokens[1], '') <> '' AND coalesce(tokens[2], '') <> ''
  AND regexp_full_match(last_token, '-?[0-9]+') AND TRY_CAST(last_token AS INTEGER) IS NOT NULL
"""

ACCESS_LOG_ETL_SQL = REQUESTS_SQL

HOT_URLS_SQL = f"""
WITH r AS ({REQUESTS_SQL}),
c AS (
  SELECT (epoch(ts)::BIGINT - 5) // 300 * 300 + 305 AS we, url, count(*) AS requests FROM r GROUP BY 1, 2
), k AS (SELECT *, row_number() OVER (PARTITION BY we ORDER BY requests DESC, url) AS rank FROM c)
SELECT make_timestamp(we * 1000000) AS window_end, CAST(rank AS INTEGER) AS rank, url, requests
FROM k WHERE rank <= 10
"""

URL_LATENCY_BY_WINDOW_SQL = f"""
WITH r AS ({REQUESTS_SQL})
SELECT url, make_timestamp(((epoch(ts)::BIGINT - 5) // 300 * 300 + 5) * 1000000) AS window_start,
       make_timestamp(((epoch(ts)::BIGINT - 5) // 300 * 300 + 305) * 1000000) AS window_end,
       count(*) AS requests, avg(elapsed_ms) AS avg_elapsed_ms, max(elapsed_ms) AS max_elapsed_ms
FROM r GROUP BY 1, 2, 3
"""

HOT_URLS_SLIDING_SQL = f"""
WITH r AS ({REQUESTS_SQL}),
w AS (
  SELECT url, (epoch_ms(ts) // 5000 - k) * 5000 + 60000 AS we
  FROM r, range(0, 12) t(k)
),
c AS (SELECT we, url, count(*) AS requests FROM w GROUP BY 1, 2),
k AS (SELECT *, row_number() OVER (PARTITION BY we ORDER BY requests DESC, url) AS rank FROM c)
SELECT make_timestamp(we * 1000) AS window_end, CAST(rank AS INTEGER) AS rank, url, requests FROM k WHERE rank <= 10
"""

DAILY_URL_REQUESTS_SQL = f"""
WITH r AS ({REQUESTS_SQL})
SELECT url, CAST(make_timestamp(epoch_ms(ts) * 1000 + CAST(28800000000 AS BIGINT)) AS DATE) AS day, count(*) AS requests
FROM r GROUP BY 1, 2
"""

URL_STATUS_REPORT_SQL = rf"""
WITH r AS ({REQUESTS_SQL}), s AS (
  SELECT url, list_filter(string_split(string_split(line, '"')[-1], ' '), lambda x: x <> '')[1] AS token
  FROM r JOIN access_lines USING (seq)
), c AS (
  SELECT url, CASE WHEN regexp_full_match(token, '[0-9][0-9][0-9]') THEN CAST(token AS INTEGER) END AS status,
         count(*) AS requests
  FROM s GROUP BY 1, 2)
SELECT *, requests / sum(requests) OVER (PARTITION BY url) AS share FROM c
"""

URL_LATENCY_PERCENTILES_SQL = f"""
WITH r AS ({REQUESTS_SQL})
SELECT url, CAST(make_timestamp(epoch_ms(ts) * 1000 + CAST(28800000000 AS BIGINT)) AS DATE) AS day, count(*) AS requests,
       quantile_disc(elapsed_ms, 0.5) AS p50_ms, quantile_disc(elapsed_ms, 0.95) AS p95_ms, quantile_disc(elapsed_ms, 0.99) AS p99_ms
FROM r GROUP BY 1, 2
"""
