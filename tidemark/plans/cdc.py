"""Jobs over a database change feed (JSON change events, one per row).

The typed change log of table ``plant.sensor_temp`` feeds a JSON change topic and a
wide-column mirror (row key ``id``, family ``f`` with ``times`` and ``temp`` as text).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from tidemark.operators import changelog
from tidemark.session import new_work_dir
from tidemark.sinks import files, topics, wide
from tidemark.sources import topics as topic_source
from tidemark.sources.tables import read_table
from tidemark.sources.wide import utf8_text, wide_column_scan

DATABASES = ["plant"]
DB, TABLE = "plant", "sensor_temp"
ROW_SCHEMA = "id STRING, times STRING, temp DOUBLE"
IMAGE = ["id", "times", "temp"]
FAMILY = "f"
# A change message: the row image in a one-element array and INSERT or DELETE.
MESSAGE_SCHEMA = "data ARRAY<STRUCT<id: STRING, times: STRING, temp: DOUBLE>>, type STRING"


def events(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "binlog_events")


def sensor_changelog(change_events: DataFrame) -> DataFrame:
    """Typed change log ``seq, msg_no, kind, id, times, temp`` of the sensor table."""
    return changelog.table_changelog(change_events, DB, TABLE, ROW_SCHEMA)


def cdc_table_changelog(spark: SparkSession, root: str) -> DataFrame:
    return sensor_changelog(events(spark, root)).select("seq", "kind", *IMAGE)


def cdc_row_history(spark: SparkSession, root: str) -> DataFrame:
    """Every version of every row of the sensor table and when it was valid."""
    return changelog.row_history(events(spark, root), DB, TABLE, ROW_SCHEMA, "id")


def caught_up_table(snapshot: DataFrame, change_events: DataFrame, path: str) -> DataFrame:
    """Write the sensor table as it is after all changes to a new folder, from a snapshot that
    was read during them (``id, times, temp, seq``) and the overlapping change log."""
    return files.write_table(changelog.caught_up(snapshot, change_events, DB, TABLE, ROW_SCHEMA, "id"), path)


def cdc_database_feed(spark: SparkSession, root: str) -> DataFrame:
    return changelog.database_feed(events(spark, root), DATABASES)


def change_messages(log: DataFrame) -> DataFrame:
    return changelog.change_messages(log, "id", IMAGE)


def mirror_mutations(log: DataFrame) -> DataFrame:
    """Cell mutations that bring the mirror to each key's last change: puts of
    ``f:times`` and ``f:temp`` (as text) for live keys, a row delete for the others.
    Every key also gets a delete at its version, so a re-put after a delete starts clean."""
    last = log.groupBy("id").agg(F.max(F.struct("seq", "msg_no", "kind", "times", "temp")).alias("_l"))
    live = last.where(F.col("_l.kind").isin(changelog.INSERT, changelog.UPDATE_AFTER))
    version = F.col("_l.seq") * 2 + 1
    puts = wide.put_cells(live, "id", FAMILY, {"times": F.col("_l.times"),
                                               "temp": changelog.as_text(F.col("_l.temp"))}, version)
    deletes = wide.delete_rows(last, "id", F.col("_l.seq") * 2)
    return puts.unionByName(deletes)


def read_mirror(spark: SparkSession, path: str) -> DataFrame:
    cells = wide.current_cells(wide.read_cells(spark, path), [FAMILY])
    return wide_column_scan(cells, {FAMILY: {"times": utf8_text, "temp": utf8_text}}) \
        .select(F.col("row_key").alias("id"), F.col(FAMILY).alias("f"))


def publish_changes(log: DataFrame, topic: topics.FolderTopic | topics.KafkaTopic, batch_id: int = 0) -> None:
    msgs = change_messages(log)
    records = topics.as_records(msgs, F.col("value"), key=F.col("msg_key"), offset=F.col("seq") * 2 + F.col("msg_no"))
    topics.publish(records, topic, batch_id)


def read_change_topic(spark: SparkSession, topic: topics.FolderTopic) -> DataFrame:
    """Messages of the change topic, unpacked: ``seq, msg_no, msg_key, type, id, times, temp``."""
    recs = topic_source.as_strings(topic_source.read_topic(spark, topic, stream=False))
    body = F.from_json("value", MESSAGE_SCHEMA)
    parsed = recs.select((F.col("offset") / 2).cast("bigint").alias("seq"), (F.col("offset") % 2).cast("int").alias("msg_no"),
                         "msg_key", body.alias("_m"))
    return parsed.select("seq", "msg_no", "msg_key", F.col("_m.type").alias("type"),
                         *[F.col("_m.data")[0][c].alias(c) for c in IMAGE])


def change_json_sink(spark: SparkSession, root: str) -> DataFrame:
    """Publish the change log as JSON messages keyed by id; return what the topic holds."""
    topic = topics.FolderTopic(f"{new_work_dir(spark, 'change_topic')}/topic")
    publish_changes(sensor_changelog(events(spark, root)), topic)
    return read_change_topic(spark, topic)


def wide_column_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Mirror the change log into the wide-column table; return the mirror's rows."""
    path = f"{new_work_dir(spark, 'mirror')}/table"
    wide.write_mutations(mirror_mutations(sensor_changelog(events(spark, root))), path)
    return read_mirror(spark, path)


def fan_out(log: DataFrame, topic: topics.FolderTopic, mirror_path: str, batch_id: int = 0) -> None:
    """Write one change log to both targets. Each target's write replaces its batch, so
    a retry after a failure between the two writes leaves what one clean run leaves."""
    publish_changes(log, topic, batch_id)
    wide.write_mutations(mirror_mutations(log), mirror_path, batch_id)


def cdc_fanout(spark: SparkSession, root: str) -> DataFrame:
    """Read the change log once (materialised in the checkpoint folder), feed the JSON
    topic and the mirror from it, and report the records each target holds."""
    work = new_work_dir(spark, "fanout")
    log = sensor_changelog(events(spark, root)).checkpoint()
    topic = topics.FolderTopic(f"{work}/topic")
    fan_out(log, topic, f"{work}/mirror")
    topic_n = topic_source.read_topic(spark, topic, stream=False).count()
    mirror_n = read_mirror(spark, f"{work}/mirror").count()
    return spark.createDataFrame([("topic", topic_n), ("mirror", mirror_n)], "target STRING, records BIGINT")


# --- reference SQL (DuckDB) -------------------------------------------------------

CHANGES_SQL = """
SELECT seq, json_extract_string(value, '$.op') AS op, json_extract(value, '$.before') AS b,
       json_extract(value, '$.after') AS a,
       json_extract_string(value, '$.source.db') AS db, json_extract_string(value, '$.source.table') AS tbl,
       CAST(json_extract(value, '$.ts_ms') AS BIGINT) AS ts_ms
FROM binlog_events WHERE value IS NOT NULL
"""

CDC_TABLE_CHANGELOG_SQL = f"""
WITH c AS ({CHANGES_SQL}), s AS (SELECT * FROM c WHERE db = 'plant' AND tbl = 'sensor_temp'),
k AS (
  SELECT seq, 0 AS n, '+I' AS kind, a AS img FROM s WHERE op IN ('r', 'c')
  UNION ALL SELECT seq, 0, '-U', b FROM s WHERE op = 'u' AND b IS NOT NULL AND json_type(b) <> 'NULL'
  UNION ALL SELECT seq, 1, '+U', a FROM s WHERE op = 'u'
  UNION ALL SELECT seq, 0, '-D', b FROM s WHERE op = 'd')
SELECT seq, kind, json_extract_string(img, '$.id') AS id, json_extract_string(img, '$.times') AS times,
       TRY_CAST(json_extract(img, '$.temp') AS DOUBLE) AS temp
FROM k
"""

CDC_DATABASE_FEED_SQL = f"""
WITH c AS ({CHANGES_SQL})
SELECT seq, db, tbl AS table_name, op, CAST(CASE WHEN op = 'd' THEN b ELSE a END AS VARCHAR) AS payload, ts_ms
FROM c WHERE db IN ('plant')
"""

_MESSAGES_SQL = f"""
WITH l AS ({CDC_TABLE_CHANGELOG_SQL})
SELECT seq, CAST(row_number() OVER (PARTITION BY seq ORDER BY CASE kind WHEN '-U' THEN 0 ELSE 1 END) - 1 AS INTEGER) AS msg_no,
       id AS msg_key, CASE WHEN kind IN ('+I', '+U') THEN 'INSERT' ELSE 'DELETE' END AS type, id, times, temp
FROM l
"""
CHANGE_JSON_SINK_SQL = _MESSAGES_SQL

WIDE_COLUMN_UPSERT_SQL = f"""
WITH l AS ({CDC_TABLE_CHANGELOG_SQL}),
r AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY seq DESC, CASE kind WHEN '-U' THEN 0 ELSE 1 END DESC) AS rn FROM l)
SELECT id, {{'times': times, 'temp': CAST(temp AS VARCHAR)}} AS f FROM r WHERE rn = 1 AND kind IN ('+I', '+U')
"""

CDC_FANOUT_SQL = f"""
SELECT 'topic' AS target, count(*) AS records FROM ({_MESSAGES_SQL})
UNION ALL
SELECT 'mirror', count(*) FROM ({WIDE_COLUMN_UPSERT_SQL})
"""

CDC_ROW_HISTORY_SQL = """
WITH e AS (SELECT min(seq) AS seq, value FROM binlog_events WHERE value IS NOT NULL GROUP BY value),
j AS (SELECT seq, value::JSON AS v FROM e WHERE json_valid(value)),
c AS (
  SELECT seq, v->>'$.op' AS op, CAST(v->>'$.source.ts_ms' AS BIGINT) AS changed,
         CASE WHEN v->>'$.op' = 'd' THEN v->'$.before' ELSE v->'$.after' END AS image
  FROM j WHERE v->>'$.source.db' = 'plant' AND v->>'$.source.table' = 'sensor_temp'
), n AS (SELECT *, lead(changed) OVER (PARTITION BY image->>'$.id' ORDER BY seq) AS until FROM c)
SELECT seq, image->>'$.id' AS id, image->>'$.times' AS times, CAST(image->>'$.temp' AS DOUBLE) AS temp,
       make_timestamp(changed * 1000) AS valid_from, make_timestamp(until * 1000) AS valid_to
FROM n WHERE op IN ('r', 'c', 'u')
"""
