"""Stream forms of the jobs.

Each function takes a streaming DataFrame of raw records (a table replayed in arrival
order, a topic, or a folder of arriving files), output and checkpoint folders. It runs
until the source holds nothing more or, given an interval ``every`` such as
``"10 seconds"``, keeps taking in new records until the caller stops the query that it
returns. A job started again with the same checkpoint resumes where it stopped.
Watermarks follow the largest event time seen so far minus the allowed disorder; rows
for windows the watermark has passed are dropped.

Rankings of closed windows are computed per micro-batch in ``foreachBatch``: append
mode hands over each window's counts exactly once, when it closes, so ranking them
there needs no state and no gathering of a window's keys into one streaming group.
"""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window, functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupStateTimeout

from tidemark.functions.parsing import sensor_line
from tidemark.functions.time import duration_ms, utc_hour_text
from tidemark.operators import aggregates
from tidemark.operators.changelog import table_changelog
from tidemark.operators.etl import parse_access_log, parse_json_envelopes, parse_sensor_lines
from tidemark.plans.cdc import DB, ROW_SCHEMA, TABLE, mirror_mutations
from tidemark.sinks import jdbc, wide
from tidemark.sources.topics import as_strings
from tidemark.streaming.keyed import scan_by_key
from tidemark.streaming.runner import (SNAPSHOT_EVERY, group_replacement_sink, read_upserts, run, upsert_sink,
                                       write_batch)


def _rank_closed_windows(path: str, key: str, count_col: str, n: int):
    def sink(counts: DataFrame, batch_id: int) -> None:
        w = Window.partitionBy("window_end").orderBy(F.col(count_col).desc(), F.col(key).asc())
        ranked = counts.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= n)
        write_batch(ranked.select("window_end", "rank", key, count_col), path, batch_id)
    return sink


def hot_items_stream(behaviour: DataFrame, out: str, checkpoint: str, disorder: str = "1 second", n: int = 3,
                     every: str | None = None) -> StreamingQuery:
    """Top ``n`` items per window of 1 minute every hour, emitted when the watermark
    passes a window's end. Every behaviour record advances the watermark; only page
    views in a window's minute are counted."""
    stamped = behaviour.withColumn("event_time", F.timestamp_seconds("ts")).withWatermark("event_time", disorder)
    # Both conditions read the event time, so they stay above the watermark and every
    # record, not just page views, moves the watermark forward.
    in_window = F.when(F.col("event_time").isNotNull(),
                       (F.col("behavior") == "pv") & (F.pmod(F.unix_seconds("event_time"), F.lit(3600)) < 60))
    counts = (stamped.where(in_window).groupBy(F.window("event_time", "1 minute").alias("w"), "item_id")
              .agg(F.count(F.lit(1)).alias("views"))
              .select(F.col("w.end").alias("window_end"), "item_id", "views"))
    return run(counts.writeStream.outputMode("append").foreachBatch(_rank_closed_windows(out, "item_id", "views", n)),
               checkpoint, every)


def hot_urls_stream(lines: DataFrame, out: str, checkpoint: str, disorder: str = "3 seconds", n: int = 10,
                    every: str | None = None) -> StreamingQuery:
    """Top ``n`` URLs per 5-minute window offset by 5 s, from raw access log lines;
    unparsable lines are dropped."""
    requests = parse_access_log(lines).rows.withWatermark("ts", disorder)
    counts = (requests.groupBy(F.window("ts", "5 minutes", "5 minutes", "5 seconds").alias("w"), "url")
              .agg(F.count(F.lit(1)).alias("requests"))
              .select(F.col("w.end").alias("window_end"), "url", "requests"))
    return run(counts.writeStream.outputMode("append").foreachBatch(_rank_closed_windows(out, "url", "requests", n)),
               checkpoint, every)


def readings_stream(lines: DataFrame) -> DataFrame:
    """Parsed sensor readings with their event time."""
    return parse_sensor_lines(lines).rows.withColumn("event_time", F.timestamp_seconds("ts"))


def tumbling_min_stream(lines: DataFrame, out: str, checkpoint: str, disorder: str = "3 seconds",
                        every: str | None = None) -> StreamingQuery:
    mins = (readings_stream(lines).withWatermark("event_time", disorder)
            .groupBy("id", F.window("event_time", "10 seconds").alias("w"))
            .agg(F.min("temperature").alias("min_temperature"))
            .select("id", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    "min_temperature"))
    return run(mins.writeStream.outputMode("append").format("parquet").option("path", out), checkpoint, every)


def longest_call_stream(calls: DataFrame, out: str, checkpoint: str, disorder: str = "3 seconds",
                        every: str | None = None) -> StreamingQuery:
    """The longest answered call per station and 5-second window, ties by first arrival."""
    stamped = calls.withColumn("event_time", F.timestamp_millis("call_time")).withWatermark("event_time", disorder)
    best = (stamped.where(F.col("duration") > 0)
            .groupBy("station_id", F.window("event_time", "5 seconds").alias("w"))
            .agg(F.max(F.struct("duration", (-F.col("seq")).alias("neg_seq"), "caller", "callee", "call_time"))
                 .alias("b"))
            .select("station_id", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    (-F.col("b.neg_seq")).alias("seq"), "b.caller", "b.callee", "b.duration", "b.call_time"))
    return run(best.writeStream.outputMode("append").format("parquet").option("path", out), checkpoint, every)


TOTAL_KEY = ["hour", "member_id", "product_id"]
RANKING_GROUP = ["hour", "member_id"]


def shop_ranking_stream(orders: DataFrame, totals_out: str, ranking_out: str, checkpoint: str,
                        every: str | None = None, snapshot_every: int = SNAPSHOT_EVERY) -> StreamingQuery:
    """Keep each shop's hourly product ranking current. Totals per (hour, shop,
    product) are running state (no watermark: late orders update their own hour);
    each batch upserts its changed totals, then re-ranks only the (hour, shop) groups it
    changed. Both tables are written anew every ``snapshot_every`` batches."""
    totals = (orders.where(F.col("sale").isNotNull()).withColumn("hour", utc_hour_text("finish_time"))
              .groupBy(*TOTAL_KEY).agg(F.sum("sale").cast("decimal(28,2)").alias("total")))
    keep_totals = upsert_sink(totals_out, TOTAL_KEY, snapshot_every)
    keep_ranking = group_replacement_sink(ranking_out, RANKING_GROUP, snapshot_every)

    def sink(changed: DataFrame, batch_id: int) -> None:
        changed = changed.persist()
        keep_totals(changed, batch_id)
        # the range of changed hours lets the scan skip the others' files
        first, last = changed.agg(F.min("hour"), F.max("hour")).first()
        if first is not None:
            current = read_upserts(changed.sparkSession, totals_out, changed.schema, TOTAL_KEY)
            affected = (current.where(F.col("hour").between(first, last))
                        .join(changed.select(*RANKING_GROUP).distinct(), RANKING_GROUP, "left_semi"))
            ranked = aggregates.sorted_ranking(affected, RANKING_GROUP, "product_id", "total")
            keep_ranking(ranked.select("hour", "member_id", "rank", "product_id", "total"), batch_id)
        changed.unpersist()

    return run(totals.writeStream.outputMode("update").foreachBatch(sink), checkpoint, every)


BEHAVIOUR_KEY = ["user_id", "item_id", "category_id", "behavior", "ts"]


def behavior_dedup_stream(behaviour: DataFrame, out: str, checkpoint: str, horizon: str = "1 hour",
                          every: str | None = None) -> StreamingQuery:
    """Drop repeated behaviour records, remembering each record until the watermark
    (largest ts minus ``horizon``) passes its time. Of repeats the smallest ``seq`` stays,
    whichever task reads it first; the output is a table keyed by ``BEHAVIOUR_KEY``."""
    stamped = behaviour.withColumn("event_time", F.timestamp_seconds("ts")).withWatermark("event_time", horizon)
    firsts = stamped.groupBy(*BEHAVIOUR_KEY, "event_time").agg(F.min("seq").alias("seq")).select("seq", *BEHAVIOUR_KEY)
    return run(firsts.writeStream.outputMode("update").foreachBatch(upsert_sink(out, BEHAVIOUR_KEY)), checkpoint, every)


def word_count_stream(lines: DataFrame, out: str, checkpoint: str, every: str | None = None) -> StreamingQuery:
    """Keep each word's count current in a keyed table (changed counts per batch)."""
    counts = aggregates.word_count(aggregates.tokenize(lines))
    return run(counts.writeStream.outputMode("update").foreachBatch(upsert_sink(out, ["word"])), checkpoint, every)


def line_ingest_stream(lines: DataFrame, out: str, checkpoint: str, every: str | None = None) -> StreamingQuery:
    """Append every arriving line to a line table."""
    rows = lines.select("value")
    return run(rows.writeStream.outputMode("append").format("parquet").option("path", out), checkpoint, every)


def text_row_stream(lines: DataFrame, out: str, checkpoint: str, template: str = "%s,%d,%s",
                    every: str | None = None) -> StreamingQuery:
    """Write each reading's text form (``id,ts,temperature``) as lines of text files."""
    text = F.format_string(template, F.col("id"), F.col("ts"), F.col("temperature").cast("string"))
    rows = parse_sensor_lines(lines).rows.select(text.alias("value"))
    return run(rows.writeStream.outputMode("append").format("text").option("path", out), checkpoint, every)


def topic_strings_stream(records: DataFrame, out: str, checkpoint: str, every: str | None = None) -> StreamingQuery:
    """A topic's records as text ``seq, msg_key, value``."""
    rows = as_strings(records).select(F.col("offset").alias("seq"), "msg_key", "value")
    return run(rows.writeStream.outputMode("append").format("parquet").option("path", out), checkpoint, every)


def topic_csv_stream(records: DataFrame, out: str, checkpoint: str, every: str | None = None) -> StreamingQuery:
    """Sensor CSV records of a topic as ``seq, id, times, temperature``; malformed
    records are set aside in ``<out>_malformed``."""
    lines = as_strings(records).select(F.col("offset").alias("seq"), F.col("value").alias("line"))
    staged = lines.withColumn("_p", sensor_line("line"))

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        write_batch(batch.where("_p.valid").select("seq", "_p.id", "_p.times", "_p.temperature"), out, batch_id)
        write_batch(batch.where("NOT _p.valid").select("seq", "line"), f"{out}_malformed", batch_id)
        batch.unpersist()

    return run(staged.writeStream.foreachBatch(sink), checkpoint, every)


def topic_json_stream(records: DataFrame, out: str, checkpoint: str, every: str | None = None) -> StreamingQuery:
    """JSON envelopes of a topic as text header fields ``seq, app_id, send_time,
    serial_number``; null and malformed values are set aside in ``<out>_malformed``."""
    def sink(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        parsed = parse_json_envelopes(batch, with_payload=False, send_time_as_text=True)
        write_batch(parsed.rows, out, batch_id)
        write_batch(parsed.malformed, f"{out}_malformed", batch_id)
        batch.unpersist()

    msgs = as_strings(records).select(F.col("offset").alias("seq"), "value")
    return run(msgs.writeStream.foreachBatch(sink), checkpoint, every)


def topic_sum_upsert_stream(records: DataFrame, url: str, table: str, checkpoint: str,
                            properties: Mapping[str, str] | None = None,
                            column_types: str = "id VARCHAR(512), times VARCHAR(256)",
                            every: str | None = None) -> StreamingQuery:
    """Sum temperature per (id, times) from a topic of sensor CSV records and keep the
    sums current in a database table keyed by (id, times), whose text types the caller may
    give as ``column_types``."""
    lines = as_strings(records).select(F.col("offset").alias("seq"), F.col("value").alias("line"))
    rows = parse_sensor_lines(lines, times_as_text=True).rows
    sums = rows.groupBy("id", "times").agg(F.sum("temperature").alias("temp"))

    def sink(changed: DataFrame, batch_id: int) -> None:
        jdbc.jdbc_upsert(changed, url, table, ["id", "times"], ["temp"], properties=properties,
                         column_types=column_types, staging=f"{table}_staging")

    return run(sums.writeStream.outputMode("update").foreachBatch(sink), checkpoint, every)


def cdc_mirror_stream(events: DataFrame, mirror: str, checkpoint: str, every: str | None = None) -> StreamingQuery:
    """Apply each batch's last change per key to the wide-column mirror."""
    def sink(batch: DataFrame, batch_id: int) -> None:
        wide.write_mutations(mirror_mutations(table_changelog(batch, DB, TABLE, ROW_SCHEMA)), mirror, batch_id)

    return run(events.writeStream.foreachBatch(sink), checkpoint, every)


# --- keyed value state ---------------------------------------------------------------

JUMP_SCHEMA = "seq BIGINT, id STRING, previous DOUBLE, current DOUBLE"
RETRACT_SCHEMA = "seq BIGINT, is_add BOOLEAN, id STRING, sum_temperature DOUBLE"


def _value_jumps(threshold: float):

    def step(new, state):
        current = new.column("temperature")
        previous = np.roll(current, 1)
        previous[new.first] = np.where(new.known, state["last"][new.key], np.nan)[new.first]
        state["last"][new.key[new.last]] = current[new.last]
        jumps = np.abs(current - previous) > threshold
        return pd.DataFrame({"seq": new.column("seq")[jumps], "id": new.column("key")[jumps], "previous": previous[jumps],
                             "current": current[jumps]})

    return step


def value_jump_stream(lines: DataFrame, out: str, checkpoint: str, threshold: float = 10.0,
                      every: str | None = None) -> StreamingQuery:
    """Alert when a sensor's reading differs from its previous one (arrival order) by
    more than ``threshold``; each sensor's last temperature is kept in keyed state."""
    readings = parse_sensor_lines(lines).rows.select("seq", "id", "temperature")
    alerts = scan_by_key(readings, "id", _value_jumps(threshold), JUMP_SCHEMA, {"last": float})
    return run(alerts.writeStream.outputMode("append").format("parquet").option("path", out), checkpoint, every)


def _retractions(new, state):
    seq, names, sums = new.column("seq"), new.column("key"), new.column("temperature").astype("float64")
    previous = np.zeros(len(sums))
    for start, end in new.spans():
        # sums accumulate left to right from the stored sum, as one long sequence would
        base = [state["total"][new.key[start]]] if new.known[start] else []
        running = np.cumsum(np.concatenate([base, sums[start:end]]))
        sums[start:end] = running[len(base):]
        previous[end - len(running) + 1:end] = running[:-1]
    state["total"][new.key[new.last]] = sums[new.last]
    had = new.known | ~new.first
    return pd.DataFrame({"seq": np.concatenate([seq[had], seq]), "is_add": np.repeat([False, True], [had.sum(), len(seq)]),
                         "id": np.concatenate([names[had], names]), "sum_temperature": np.concatenate([previous[had], sums])})


def retract_changelog_stream(lines: DataFrame, out: str, checkpoint: str, every: str | None = None) -> StreamingQuery:
    """The per-sensor running sum as a change stream (retract the old sum, add the new
    one); each sensor's sum so far is kept in keyed state."""
    readings = parse_sensor_lines(lines).rows.select("seq", "id", "temperature")
    changes = scan_by_key(readings, "id", _retractions, RETRACT_SCHEMA, {"total": float})
    return run(changes.writeStream.outputMode("append").format("parquet").option("path", out), checkpoint, every)


TOP_ENTRY_SCHEMA = "seq BIGINT, app_id STRING, send_time BIGINT, serial_number STRING"


def _top_entries(n: int):

    def step(new, state):
        keep = np.zeros(len(new.key), dtype=bool)
        times = new.column("send_time").tolist()
        for start, end in new.spans():
            best = list(state["best"][new.key[start]]) if new.known[start] else []
            for i in range(start, end):
                # enters when fewer than n earlier messages have a send time at least as large
                if sum(1 for b in best if b >= times[i]) < n:
                    keep[i] = True
                    best = sorted([*best, times[i]], reverse=True)[:n]
            state["best"][new.key[start]] = best
        return new.rows.loc[keep, ["seq", "key", "send_time", "serial_number"]].rename(columns={"key": "app_id"})

    return step


def top_n_updates_stream(messages: DataFrame, out: str, checkpoint: str, n: int = 2,
                         every: str | None = None) -> StreamingQuery:
    """Each message as it enters its app's top ``n`` by send time; the app's current
    top ``n`` send times (n numbers) are its keyed state."""
    rows = (parse_json_envelopes(messages.select("seq", "value"), with_payload=False).rows
            .where(F.col("send_time").isNotNull() & F.col("app_id").isNotNull()))
    entries = scan_by_key(rows, "app_id", _top_entries(n), TOP_ENTRY_SCHEMA, {"best": list})
    return run(entries.writeStream.outputMode("append").format("parquet").option("path", out), checkpoint, every)


def allowed_lateness_stream(lines: DataFrame, out: str, checkpoint: str, disorder: str = "3 seconds",
                            lateness: str = "10 seconds", every: str | None = None) -> StreamingQuery:
    """Ten-second minimum per sensor that keeps accepting readings for ``lateness``
    after a window closes: the watermark trails by disorder plus lateness, and every
    batch's changed minima are upserted, so late readings correct earlier results."""
    delay = f"{(duration_ms(disorder) + duration_ms(lateness)) // 1000} seconds"
    mins = (readings_stream(lines).withWatermark("event_time", delay)
            .groupBy("id", F.window("event_time", "10 seconds").alias("w"))
            .agg(F.min("temperature").alias("min_temperature"))
            .select("id", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    "min_temperature"))
    keep = upsert_sink(out, ["id", "window_start"])
    return run(mins.writeStream.outputMode("update").foreachBatch(keep), checkpoint, every)


LATE_GROUPS = 1024
LATE_SCHEMA = "seq BIGINT, id STRING, ts BIGINT, window_end TIMESTAMP, is_late BOOLEAN"


def _tag_late(size_ms: int):

    def step(key, batches, state):
        watermark = state.getCurrentWatermarkMs()
        for rows in batches:
            end_ms = (rows["ts"] * 1000 // size_ms) * size_ms + size_ms
            yield pd.DataFrame({"seq": rows["seq"], "id": rows["id"], "ts": rows["ts"],
                                "window_end": pd.to_datetime(end_ms, unit="ms", utc=True),
                                "is_late": end_ms <= watermark})

    return step


def late_rows_stream(lines: DataFrame, out: str, late_out: str, checkpoint: str, size: str = "10 seconds",
                     disorder: str = "3 seconds", every: str | None = None) -> StreamingQuery:
    """Tag every reading with whether its window had closed (end at or below the
    watermark) when it arrived; late readings also go to their own side output.

    Readings pass through a stateless keyed step that reads the current watermark, so
    late rows reach it instead of being dropped as an aggregate would drop them."""
    readings = readings_stream(lines).withWatermark("event_time", disorder)
    # groups only spread the work, so that a busy sensor's readings go to many tasks
    spread = readings.withColumn("group", F.pmod(F.hash("seq"), F.lit(LATE_GROUPS)))
    tagged = spread.groupBy("group").applyInPandasWithState(
        _tag_late(duration_ms(size)), LATE_SCHEMA, "unused INT", "append", GroupStateTimeout.NoTimeout)

    def sink(rows: DataFrame, batch_id: int) -> None:
        rows = rows.persist()
        write_batch(rows, out, batch_id)
        write_batch(rows.where("is_late"), late_out, batch_id)
        rows.unpersist()

    return run(tagged.writeStream.outputMode("append").foreachBatch(sink), checkpoint, every)
