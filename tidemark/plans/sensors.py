"""Jobs over sensor readings.

Every job starts from the same reading set: the lines of ``sensor_lines`` that parse as
``id,epoch_seconds,temperature`` (see ``tidemark.functions.parsing.sensor_line``). Ids
are exact text. Times are epoch seconds; windows are epoch-aligned.

The ``*_SQL`` constants state what each job returns in SQL over the raw tables
(DuckDB dialect), as an independent check of the Spark plans.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from tidemark.functions.time import epoch_ms
from tidemark.operators import aggregates, changelog, patterns, relational, windows
from tidemark.operators.etl import parse_sensor_lines, write_parsed
from tidemark.session import new_work_dir
from tidemark.sinks import files, kv, topics
from tidemark.sources import topics as topic_source
from tidemark.sources.files import csv_table_scan
from tidemark.sources.tables import read_table

HIGH_THRESHOLD = 30.0
JUMP_THRESHOLD = 10.0
WINDOW = "10 seconds"
DISORDER = "3 seconds"
LATENESS = "10 seconds"
SESSION_GAP_SECONDS = 10
COUNT_WINDOW_ROWS = 10


def readings(spark: SparkSession, root: str) -> DataFrame:
    """The valid sensor readings: ``seq, id, ts, temperature``."""
    return parse_sensor_lines(read_table(spark, root, "sensor_lines")).rows


def _t_ms(df: DataFrame) -> DataFrame:
    return df.withColumn("t_ms", epoch_ms("ts", "s"))


def parse_sensor_readings(spark: SparkSession, root: str) -> DataFrame:
    """Parse the lines once and write them as one table partitioned by validity: the
    readings, and the malformed lines set aside with their seq and text; return the
    readings read back."""
    parsed = parse_sensor_lines(read_table(spark, root, "sensor_lines"))
    return write_parsed(parsed, f"{new_work_dir(spark, 'sensor_readings')}/lines").rows


def sensor_csv_scan(spark: SparkSession, root: str) -> DataFrame:
    """The sensor lines as a table with declared columns ``id, times, temperature``; the
    malformed lines are set aside in the other partition of what is written."""
    parsed = parse_sensor_lines(read_table(spark, root, "sensor_lines"), times_as_text=True)
    return write_parsed(parsed, f"{new_work_dir(spark, 'sensor_table')}/lines").rows \
        .select("seq", "id", "times", "temperature")


def _delivered(rows: DataFrame, name: str, output: str) -> DataFrame:
    """Write ``rows`` once with a folder per value of column ``output``, so each output can
    be read alone, and return them read back."""
    path = f"{new_work_dir(rows.sparkSession, name)}/outputs"
    rows.write.partitionBy(output).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path).select(*rows.columns)


def group_sum(spark: SparkSession, root: str) -> DataFrame:
    return aggregates.group_sum(readings(spark, root), ["id"], "temperature", "sum_temperature")


def route_by_threshold(spark: SparkSession, root: str) -> DataFrame:
    """Readings tagged ``high`` (above 30.0) or ``low`` and written to an output each; the
    main output is both."""
    return _delivered(relational.route_by_threshold(readings(spark, root), "temperature", HIGH_THRESHOLD),
                      "routes", "route")


def route_outputs(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    return relational.split_routes(route_by_threshold(spark, root), ["high", "low"])


def co_map_merge(spark: SparkSession, root: str, label: str = "normal") -> DataFrame:
    """High readings keep id and temperature; low ones become an id and a label."""
    outs = route_outputs(spark, root)
    return relational.co_map_merge(
        outs["high"], lambda d: d.select("seq", F.lit("high").alias("side"), "id", "temperature",
                                         F.lit(None).cast("string").alias("label")),
        outs["low"], lambda d: d.select("seq", F.lit("low").alias("side"), "id",
                                        F.lit(None).cast("double").alias("temperature"), F.lit(label).alias("label")))


def union_all(spark: SparkSession, root: str) -> DataFrame:
    outs = route_outputs(spark, root)
    return relational.union_all(outs["high"], outs["low"]).drop("route")


def moving_count_avg(spark: SparkSession, root: str) -> DataFrame:
    out = aggregates.moving_count_avg(readings(spark, root), ["id"], ["ts", "seq"], "temperature", preceding=2)
    return out.select("seq", "id", "cnt", F.col("_avg").alias("avg_temperature"))


def retract_changelog(spark: SparkSession, root: str) -> DataFrame:
    return changelog.retract_changelog(readings(spark, root), ["id"], "temperature", "seq", "sum_temperature")


def running_min_by(spark: SparkSession, root: str) -> DataFrame:
    out = aggregates.running_min_by(readings(spark, root), ["id"], "temperature", "seq", ["ts"])
    return out.select("seq", "id", "min_seq", "min_ts", "min_temperature")


def running_max_latest(spark: SparkSession, root: str) -> DataFrame:
    out = aggregates.running_max(readings(spark, root), ["id"], "temperature", "seq", "max_temperature")
    return out.select("seq", "id", "ts", "max_temperature")


def value_jump_alert(spark: SparkSession, root: str) -> DataFrame:
    out = patterns.value_jumps(readings(spark, root), ["id"], "temperature", "seq", JUMP_THRESHOLD)
    return out.select("seq", "id", "previous", "current")


def tumbling_min(spark: SparkSession, root: str) -> DataFrame:
    return windows.window_aggregate(_t_ms(readings(spark, root)), ["id"], "t_ms", WINDOW,
                                    [F.min("temperature").alias("min_temperature")]) \
        .select("id", "window_start", "window_end", "min_temperature")


def late_rows(spark: SparkSession, root: str) -> DataFrame:
    """Readings flagged late: their window had closed (end at or below the watermark
    of 3 s disorder) when they arrived. Late readings are written to an output of their own."""
    marked = windows.mark_late(_t_ms(readings(spark, root)), "t_ms", "seq", WINDOW, DISORDER)
    marked = marked.select("seq", "id", "ts", F.timestamp_millis("window_end_ms").alias("window_end"), "is_late")
    return _delivered(marked, "late_readings", "is_late")


def allowed_lateness(spark: SparkSession, root: str) -> DataFrame:
    """Ten-second minimum per sensor that still accepts readings until 10 s after the
    window closes; final corrected values."""
    marked = windows.mark_late(_t_ms(readings(spark, root)), "t_ms", "seq", WINDOW, DISORDER, lateness=LATENESS)
    accepted = marked.where(~F.col("is_late"))
    out = accepted.groupBy("id", "window_start_ms", "window_end_ms").agg(F.min("temperature").alias("min_temperature"))
    return windows.window_bounds_as_timestamps(out).select("id", "window_start", "window_end", "min_temperature")


def session_window(spark: SparkSession, root: str) -> DataFrame:
    """Per sensor, sessions of readings closed by a gap of more than 10 s."""
    out = windows.session_windows(readings(spark, root), ["id"], "ts", SESSION_GAP_SECONDS,
                                  [F.count(F.lit(1)).alias("readings"), F.max("temperature").alias("max_temperature")])
    return out.select("id", F.timestamp_seconds("session_start").alias("session_start"),
                      F.timestamp_seconds("session_end").alias("session_end"), "readings", "max_temperature")


def count_window(spark: SparkSession, root: str) -> DataFrame:
    return windows.count_windows(readings(spark, root), ["id"], "seq", COUNT_WINDOW_ROWS,
                                 [F.min("seq").alias("first_seq"), F.max("seq").alias("last_seq"),
                                  F.min("temperature").alias("min_temperature")])


def window_keep_last(spark: SparkSession, root: str) -> DataFrame:
    out = windows.window_keep_last(_t_ms(readings(spark, root)), ["id"], "t_ms", WINDOW, "seq", 2,
                                   [F.count(F.lit(1)).cast("int").alias("kept"),
                                    F.avg("temperature").alias("avg_temperature")])
    return out.select("id", "window_end", "kept", "avg_temperature")


def early_window_results(spark: SparkSession, root: str) -> DataFrame:
    """Provisional per-sensor results of each one-minute window as of every 10 s of
    event time, ending with the window's final result."""
    out = windows.early_window_results(_t_ms(readings(spark, root)), ["id"], "t_ms", "1 minute",
                                       WINDOW, "temperature")
    return out.select("id", "window_start", "window_end", "as_of", "count", "min_temperature", "max_temperature",
                      "is_final")


def csv_sink(spark: SparkSession, root: str, sensor: str = "sensor_1") -> DataFrame:
    """Write one sensor's readings (id, temperature) as headerless CSV and read the
    folder back with the same declared columns."""
    rows = readings(spark, root).where(F.col("id") == sensor).select("id", "temperature")
    path = f"{new_work_dir(spark, 'csv_sink')}/out"
    files.csv_sink(rows, path)
    return csv_table_scan(spark, path, "id STRING, temperature DOUBLE")


# --- reference SQL (DuckDB) -------------------------------------------------------

# The readings, by the same rules as the Spark parser.
READINGS_SQL = r"""
WITH s AS (
  SELECT seq, line, string_split(line, ',') AS p FROM sensor_lines
), f AS (
  SELECT seq, line, len(p) AS n, trim(p[1], ' ') AS id, trim(p[2], ' ') AS times, trim(p[3], ' ') AS temp_text
  FROM s
)
SELECT seq, id, CAST(times AS BIGINT) AS ts, CAST(temp_text AS DOUBLE) AS temperature
FROM f
WHERE n = 3 AND id <> ''
  AND regexp_full_match(times, '-?[0-9]+')
  AND TRY_CAST(times AS BIGINT) BETWEEN 0 AND 9999999999
  AND regexp_full_match(temp_text, '-?[0-9]+(\.[0-9]+)?')
"""


def _with_readings(body: str) -> str:
    return f"WITH readings AS ({READINGS_SQL})\n{body}"


PARSE_SENSOR_READINGS_SQL = READINGS_SQL

SENSOR_CSV_SCAN_SQL = r"""
WITH s AS (SELECT seq, string_split(line, ',') AS p FROM sensor_lines),
f AS (SELECT seq, len(p) AS n, trim(p[1], ' ') AS id, trim(p[2], ' ') AS times, trim(p[3], ' ') AS temp_text FROM s)
SELECT seq, id, times, CAST(temp_text AS DOUBLE) AS temperature FROM f
WHERE n = 3 AND id <> '' AND regexp_full_match(times, '-?[0-9]+')
  AND TRY_CAST(times AS BIGINT) BETWEEN 0 AND 9999999999
  AND regexp_full_match(temp_text, '-?[0-9]+(\.[0-9]+)?')
"""

GROUP_SUM_SQL = _with_readings("SELECT id, sum(temperature) AS sum_temperature FROM readings GROUP BY id")

ROUTE_BY_THRESHOLD_SQL = _with_readings(
    "SELECT seq, id, ts, temperature, CASE WHEN temperature > 30.0 THEN 'high' ELSE 'low' END AS route FROM readings")

CO_MAP_MERGE_SQL = _with_readings("""
SELECT seq, 'high' AS side, id, temperature, CAST(NULL AS VARCHAR) AS label FROM readings WHERE temperature > 30.0
UNION ALL
SELECT seq, 'low' AS side, id, CAST(NULL AS DOUBLE) AS temperature, 'normal' AS label FROM readings WHERE temperature <= 30.0
""")

UNION_ALL_SQL = _with_readings("SELECT seq, id, ts, temperature FROM readings")

MOVING_COUNT_AVG_SQL = _with_readings("""
SELECT seq, id,
  count(*) OVER w AS cnt, avg(temperature) OVER w AS avg_temperature
FROM readings
WINDOW w AS (PARTITION BY id ORDER BY ts, seq ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)
""")

RETRACT_CHANGELOG_SQL = _with_readings("""
, s AS (
  SELECT seq, id,
    sum(temperature) OVER (PARTITION BY id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS total,
    row_number() OVER (PARTITION BY id ORDER BY seq) AS n
  FROM readings
), p AS (
  SELECT *, lag(total) OVER (PARTITION BY id ORDER BY seq) AS prev FROM s
)
SELECT seq, true AS is_add, id, total AS sum_temperature FROM p
UNION ALL
SELECT seq, false AS is_add, id, prev AS sum_temperature FROM p WHERE n > 1
""")

RUNNING_MIN_BY_SQL = _with_readings("""
SELECT seq, id, m.seq AS min_seq, m.ts AS min_ts, m.temperature AS min_temperature FROM (
  SELECT seq, id,
    min({'temperature': temperature, 'seq': seq, 'ts': ts}) OVER (PARTITION BY id ORDER BY seq
      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS m
  FROM readings)
""")

RUNNING_MAX_LATEST_SQL = _with_readings("""
SELECT seq, id, ts,
  max(temperature) OVER (PARTITION BY id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS max_temperature
FROM readings
""")

VALUE_JUMP_ALERT_SQL = _with_readings("""
SELECT seq, id, previous, current FROM (
  SELECT seq, id, lag(temperature) OVER (PARTITION BY id ORDER BY seq) AS previous, temperature AS current
  FROM readings)
WHERE abs(current - previous) > 10.0
""")

TUMBLING_MIN_SQL = _with_readings("""
SELECT id, make_timestamp((ts - ts % 10) * 1000000) AS window_start,
       make_timestamp((ts - ts % 10 + 10) * 1000000) AS window_end, min(temperature) AS min_temperature
FROM readings GROUP BY 1, 2, 3
""")

LATE_ROWS_SQL = _with_readings("""
SELECT seq, id, ts, make_timestamp((ts - ts % 10 + 10) * 1000000) AS window_end,
  coalesce((ts - ts % 10 + 10) <= max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 3,
           false) AS is_late
FROM readings
""")

ALLOWED_LATENESS_SQL = _with_readings("""
, m AS (
  SELECT *, max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 3 AS wm FROM readings)
SELECT id, make_timestamp((ts - ts % 10) * 1000000) AS window_start,
       make_timestamp((ts - ts % 10 + 10) * 1000000) AS window_end, min(temperature) AS min_temperature
FROM m WHERE wm IS NULL OR (ts - ts % 10 + 10) + 10 > wm
GROUP BY 1, 2, 3
""")

SESSION_WINDOW_SQL = _with_readings("""
, g AS (
  SELECT *, CASE WHEN ts - lag(ts) OVER (PARTITION BY id ORDER BY ts, seq) <= 10 THEN 0 ELSE 1 END AS brk FROM readings
), s AS (
  SELECT *, sum(brk) OVER (PARTITION BY id ORDER BY ts, seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid FROM g
)
SELECT id, make_timestamp(min(ts) * 1000000) AS session_start, make_timestamp((max(ts) + 10) * 1000000) AS session_end,
       count(*) AS readings, max(temperature) AS max_temperature
FROM s GROUP BY id, sid
""")

COUNT_WINDOW_SQL = _with_readings("""
, n AS (SELECT *, (row_number() OVER (PARTITION BY id ORDER BY seq) - 1) // 10 AS window_index FROM readings)
SELECT id, window_index, min(seq) AS first_seq, max(seq) AS last_seq, min(temperature) AS min_temperature
FROM n GROUP BY id, window_index HAVING count(*) = 10
""")

WINDOW_KEEP_LAST_SQL = _with_readings("""
, r AS (
  SELECT *, ts - ts % 10 + 10 AS we,
    row_number() OVER (PARTITION BY id, ts - ts % 10 ORDER BY seq DESC) AS rn FROM readings)
SELECT id, make_timestamp(we * 1000000) AS window_end, CAST(count(*) AS INTEGER) AS kept,
       avg(temperature) AS avg_temperature
FROM r WHERE rn <= 2 GROUP BY id, we
""")

EARLY_WINDOW_RESULTS_SQL = _with_readings("""
, s AS (
  SELECT id, ts - ts % 60 AS ws, least(ts - ts % 60 + ((ts % 60) // 10 + 1) * 10, ts - ts % 60 + 60) AS step,
         temperature
  FROM readings
), steps AS (SELECT DISTINCT id, ws, unnest(range(step, ws + 61, 10)) AS step FROM s)
SELECT p.id, make_timestamp(p.ws * 1000000) AS window_start, make_timestamp((p.ws + 60) * 1000000) AS window_end,
       make_timestamp(p.step * 1000000) AS as_of, count(*) AS count, min(s.temperature) AS min_temperature,
       max(s.temperature) AS max_temperature, p.step = p.ws + 60 AS is_final
FROM steps p JOIN s ON s.id = p.id AND s.ws = p.ws AND s.step <= p.step
GROUP BY p.id, p.ws, p.step
""")

CSV_SINK_SQL = _with_readings("SELECT id, temperature FROM readings WHERE id = 'sensor_1'")


# --- sinks ---------------------------------------------------------------------------

HASH_NAME = "sersor_temp"  # the hash's name, spelled as the consumers expect it


def kv_hash_sink(spark: SparkSession, root: str) -> DataFrame:
    """Each sensor's latest temperature as text in one hash (folder-backed here; use
    ``kv.RedisHash`` to send it to a Redis server); returns the hash's contents."""
    fields = kv.hash_fields(readings(spark, root), HASH_NAME, F.col("id"),
                            changelog.as_text(F.col("temperature")), "seq")
    store = kv.FolderHash(f"{new_work_dir(spark, 'hash')}/hash")
    kv.write_hash(fields, store)
    return kv.read_hash(spark, store)


def topic_record_sink(spark: SparkSession, root: str) -> DataFrame:
    """Forward each valid reading's original line, as UTF-8 bytes and with no key, to a
    topic (folder-backed here; ``topics.KafkaTopic`` for a broker); returns the records
    the topic holds."""
    parsed = parse_sensor_lines(read_table(spark, root, "sensor_lines"), keep=("seq", "line"))
    topic = topics.FolderTopic(f"{new_work_dir(spark, 'records')}/topic")
    topics.publish(topics.as_records(parsed.rows, F.col("line")), topic)
    recs = topic_source.read_topic(spark, topic, stream=False)
    return recs.select(F.col("key").alias("msg_key"), F.col("value").alias("value"))


KV_HASH_SINK_SQL = _with_readings(
    "SELECT 'sersor_temp' AS hash, id AS field, CAST(arg_max(temperature, seq) AS VARCHAR) AS value "
    "FROM readings GROUP BY id")

TOPIC_RECORD_SINK_SQL = _with_readings(
    "SELECT CAST(NULL AS BLOB) AS msg_key, encode(s.line) AS value "
    "FROM readings JOIN sensor_lines s USING (seq)")
