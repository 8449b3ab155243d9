"""Jobs over a message topic of JSON envelopes: typed headers, latest messages per app,
global order, de-duplication by serial number, top-n entries and arrival-time windows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from tidemark.functions.parsing import MAX_EPOCH_SECONDS
from tidemark.functions.time import utc_date
from tidemark.operators import changelog, relational, windows
from tidemark.operators.etl import parse_json_envelopes, write_parsed
from tidemark.session import new_work_dir
from tidemark.sources.tables import read_table

TOP_N = 2
ARRIVAL_WINDOW = "10 seconds"


def envelopes(spark: SparkSession, root: str) -> DataFrame:
    """Valid envelopes ``seq, app_id, send_time, serial_number, data``."""
    return parse_json_envelopes(read_table(spark, root, "app_messages")).rows


def json_envelope_etl(spark: SparkSession, root: str) -> DataFrame:
    """Bind each message's JSON by field name into typed header fields and the nested
    payload; null, truncated and malformed messages are set aside in their own table."""
    parsed = parse_json_envelopes(read_table(spark, root, "app_messages"))
    return write_parsed(parsed, f"{new_work_dir(spark, 'envelopes')}/messages").rows


def _newest_first():
    return [F.col("send_time").desc(), F.col("seq").desc()]


def top_n_per_key(spark: SparkSession, root: str) -> DataFrame:
    """The two latest messages of every app (by send time, ties by later arrival)."""
    rows = envelopes(spark, root).where(F.col("send_time").isNotNull() & F.col("app_id").isNotNull())
    out = relational.top_n_per_key(rows, ["app_id"], _newest_first(), TOP_N)
    return out.select("app_id", F.col("rank").cast("int"), "seq", "send_time", "serial_number")


def global_top_k(spark: SparkSession, root: str) -> DataFrame:
    rows = envelopes(spark, root).where(F.col("send_time").isNotNull())
    out = relational.global_top_k(rows.select("seq", "app_id", "send_time", "serial_number"), _newest_first(), TOP_N)
    return out.select(F.col("rank").cast("int"), "seq", "app_id", "send_time", "serial_number")


def order_by(spark: SparkSession, root: str) -> DataFrame:
    """All messages newest first (no send time last), numbered from 1."""
    rows = envelopes(spark, root).select("seq", "app_id", "send_time")
    out = relational.order_with_position(rows, [F.col("send_time").desc_nulls_last(), F.col("seq").desc()])
    return out.select("position", "seq", "app_id", "send_time")


def serial_dedup(spark: SparkSession, root: str) -> DataFrame:
    rows = envelopes(spark, root).select("seq", "app_id", "send_time", "serial_number")
    return relational.first_per_key(rows, "serial_number", "seq").select("seq", "app_id", "send_time", "serial_number")


def top_n_updates(spark: SparkSession, root: str) -> DataFrame:
    """Each message at the moment it enters its app's top two by send time."""
    rows = envelopes(spark, root).where(F.col("send_time").isNotNull() & F.col("app_id").isNotNull()) \
        .select("seq", "app_id", "send_time", "serial_number")
    return changelog.top_n_entries(rows, ["app_id"], "send_time", "seq", TOP_N) \
        .select("seq", "app_id", "send_time", "serial_number")


def top_n_stays(spark: SparkSession, root: str) -> DataFrame:
    """How long each message stays in its app's top two by send time, and what pushed it out."""
    rows = parse_json_envelopes(read_table(spark, root, "app_messages"), keep=("seq", "arrival"), with_payload=False).rows
    rows = rows.where(F.col("send_time").isNotNull() & F.col("app_id").isNotNull())
    return changelog.top_n_stays(rows, ["app_id"], "send_time", "seq", "arrival", TOP_N) \
        .select("seq", "app_id", "send_time", "entered_at", "left_seq", "left_at")


def question_entry_report(spark: SparkSession, root: str) -> DataFrame:
    """Exam questions entered per school, subject and UTC day: entries, different questions
    and different users. A re-sent message counts once; days that are no epoch seconds are null."""
    kept = relational.first_per_key(envelopes(spark, root).select("seq", "serial_number", "data"), "serial_number", "seq")
    uploaded = F.col("data.upload_time")
    seconds = F.when(uploaded.rlike(r"^[0-9]+\z"), uploaded.try_cast("bigint"))
    day = F.when(seconds <= MAX_EPOCH_SECONDS, utc_date(seconds * 1000))
    entries = kept.where(F.col("data.question_id").isNotNull()).select(
        F.col("data.user_school_id").alias("school_id"), F.col("data.question_subject_id").alias("subject_id"),
        day.alias("day"), "data.question_id", "data.user_guid")
    return entries.groupBy("school_id", "subject_id", "day").agg(
        F.count(F.lit(1)).alias("entries"), F.count_distinct("question_id").alias("questions"),
        F.count_distinct("user_guid").alias("users"))


def processing_time_window(spark: SparkSession, root: str) -> DataFrame:
    """Messages per key in 10-second windows of arrival (ingestion) time."""
    rows = read_table(spark, root, "app_messages").select("msg_key", F.unix_millis("arrival").alias("t_ms"))
    out = windows.window_aggregate(rows, ["msg_key"], "t_ms", ARRIVAL_WINDOW, [F.count(F.lit(1)).alias("messages")])
    return out.select("msg_key", "window_start", "window_end", "messages")


# --- reference SQL (DuckDB) -------------------------------------------------------

ENVELOPES_SQL = """
SELECT seq, value ->> '$.app_id' AS app_id,
  CASE WHEN regexp_full_match(value ->> '$.send_time', '-?[0-9]+') THEN TRY_CAST(value ->> '$.send_time' AS BIGINT) END
    AS send_time,
  value ->> '$.serial_number' AS serial_number
FROM app_messages WHERE value IS NOT NULL AND json_valid(value)
"""

JSON_ENVELOPE_ETL_SQL = """
SELECT seq, value ->> '$.app_id' AS app_id,
  CASE WHEN regexp_full_match(value ->> '$.send_time', '-?[0-9]+') THEN TRY_CAST(value ->> '$.send_time' AS BIGINT) END
    AS send_time,
  value ->> '$.serial_number' AS serial_number,
  CASE WHEN json_type(value, '$.data') = 'OBJECT' THEN {
    'user_guid': value ->> '$.data.user_guid', 'user_type': value ->> '$.data.user_type',
    'user_company_id': value ->> '$.data.user_company_id', 'user_org_id': value ->> '$.data.user_org_id',
    'user_school_id': value ->> '$.data.user_school_id', 'upload_time': value ->> '$.data.upload_time',
    'question_id': value ->> '$.data.question_id', 'question_period_id': value ->> '$.data.question_period_id',
    'question_subject_id': value ->> '$.data.question_subject_id'} END AS data
FROM app_messages WHERE value IS NOT NULL AND json_valid(value)
"""

TOP_N_PER_KEY_SQL = f"""
WITH e AS ({ENVELOPES_SQL}),
r AS (SELECT *, row_number() OVER (PARTITION BY app_id ORDER BY send_time DESC, seq DESC) AS rank
      FROM e WHERE send_time IS NOT NULL AND app_id IS NOT NULL)
SELECT app_id, CAST(rank AS INTEGER) AS rank, seq, send_time, serial_number FROM r WHERE rank <= 2
"""

GLOBAL_TOP_K_SQL = f"""
WITH e AS ({ENVELOPES_SQL})
SELECT CAST(row_number() OVER (ORDER BY send_time DESC, seq DESC) AS INTEGER) AS rank, seq, app_id, send_time, serial_number
FROM e WHERE send_time IS NOT NULL ORDER BY send_time DESC, seq DESC LIMIT 2
"""

ORDER_BY_SQL = f"""
WITH e AS ({ENVELOPES_SQL})
SELECT row_number() OVER (ORDER BY send_time DESC NULLS LAST, seq DESC) AS position, seq, app_id, send_time FROM e
"""

SERIAL_DEDUP_SQL = f"""
WITH e AS ({ENVELOPES_SQL})
SELECT seq, app_id, send_time, serial_number FROM e
WHERE serial_number IS NULL OR seq = (SELECT min(seq) FROM e e2 WHERE e2.serial_number = e.serial_number)
"""

TOP_N_UPDATES_SQL = f"""
WITH e AS ({ENVELOPES_SQL})
SELECT seq, app_id, send_time, serial_number FROM e
WHERE send_time IS NOT NULL AND app_id IS NOT NULL
  AND (SELECT count(*) FROM e p WHERE p.app_id = e.app_id AND p.send_time IS NOT NULL AND p.seq < e.seq
       AND p.send_time >= e.send_time) < 2
"""

PROCESSING_TIME_WINDOW_SQL = """
SELECT msg_key, make_timestamp(w * 1000) AS window_start, make_timestamp((w + 10000) * 1000) AS window_end,
       count(*) AS messages
FROM (SELECT msg_key, epoch_ms(arrival) - epoch_ms(arrival) % 10000 AS w FROM app_messages)
GROUP BY msg_key, w
"""

TOP_N_STAYS_SQL = f"""
WITH e AS (SELECT * FROM ({ENVELOPES_SQL}) JOIN app_messages USING (seq) WHERE send_time IS NOT NULL AND app_id IS NOT NULL),
above AS (
  SELECT e.seq, o.seq AS other, row_number() OVER (PARTITION BY e.seq ORDER BY o.seq) AS nth
  FROM e JOIN e o ON o.app_id = e.app_id AND (o.send_time > e.send_time OR (o.send_time = e.send_time AND o.seq < e.seq)))
SELECT e.seq, e.app_id, e.send_time, e.arrival AS entered_at, a.other AS left_seq, o.arrival AS left_at
FROM e LEFT JOIN above a ON a.seq = e.seq AND a.nth = 2 LEFT JOIN e o ON o.seq = a.other
WHERE a.other IS NULL OR a.other > e.seq
"""

QUESTION_ENTRY_REPORT_SQL = f"""
WITH k AS ({SERIAL_DEDUP_SQL}),
d AS (
  SELECT j.data.user_school_id AS school_id, j.data.question_subject_id AS subject_id, j.data.upload_time AS uploaded,
         j.data.question_id AS question_id, j.data.user_guid AS user_guid
  FROM k JOIN ({JSON_ENVELOPE_ETL_SQL}) j USING (seq) WHERE j.data.question_id IS NOT NULL)
SELECT school_id, subject_id,
       CASE WHEN regexp_full_match(uploaded, '[0-9]+') AND TRY_CAST(uploaded AS BIGINT) <= 9999999999
            THEN CAST(make_timestamp(TRY_CAST(uploaded AS BIGINT) * 1000000) AS DATE) END AS day,
       count(*) AS entries, count(DISTINCT question_id) AS questions, count(DISTINCT user_guid) AS users
FROM d GROUP BY 1, 2, 3
"""
