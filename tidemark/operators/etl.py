"""Raw records to typed tables: sensor lines, access logs and JSON envelopes.

Each parser returns two DataFrames from one parse: the typed rows and the malformed
records (with their ``seq`` and original text) so a job can set the latter aside.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, functions as F

from tidemark.functions.parsing import (MESSAGE_PAYLOAD_SCHEMA, access_log_line, json_envelope,
                                       sensor_line)


class Parsed(NamedTuple):
    rows: DataFrame
    malformed: DataFrame
    # one row per record: kept columns, parsed fields, the raw text only where the record
    # is malformed, and ``valid``; what ``write_parsed`` stores
    both: DataFrame


def _split(df: DataFrame, parsed_col: str, keep: list[str], fields: list[str],
           raw_col: str, here: Column | None = None) -> Parsed:
    valid = F.col(f"{parsed_col}.valid")
    here = F.lit(True) if here is None else here
    rows = df.where(valid & here).select(*keep, *[F.col(f"{parsed_col}.{f}").alias(f) for f in fields])
    malformed = df.where(~valid & here).select(*keep, F.col(raw_col))
    both = df.select(*keep, *[F.col(f"{parsed_col}.{f}").alias(f) for f in fields],
                     F.when(~valid, F.col(raw_col)).alias(raw_col), valid.alias("valid"))
    return Parsed(rows, malformed, both)


def write_parsed(parsed: Parsed, path: str) -> Parsed:
    """Write the parse once, as one table partitioned by ``valid``, and return the good
    rows and the malformed records read back from their partitions."""
    parsed.both.write.mode("errorifexists").partitionBy("valid").parquet(path)
    stored = parsed.both.sparkSession.read.schema(parsed.both.schema).parquet(path)
    return Parsed(stored.where(F.col("valid")).select(*parsed.rows.columns),
                  stored.where(~F.col("valid")).select(*parsed.malformed.columns), stored)


def parse_sensor_lines(lines: DataFrame, line_col: str = "line", keep: tuple[str, ...] = ("seq",),
                       times_as_text: bool = False) -> Parsed:
    """Sensor lines ``id,epoch_seconds,temperature`` to readings ``id, ts, temperature``.

    With ``times_as_text`` the second field is kept as trimmed text ``times`` (the
    declared-schema CSV form) instead of ``ts``."""
    staged = lines.withColumn("_p", sensor_line(F.col(line_col)))
    fields = ["id", "times" if times_as_text else "ts", "temperature"]
    return _split(staged, "_p", list(keep), fields, line_col)


def parse_access_log(lines: DataFrame, line_col: str = "line", keep: tuple[str, ...] = ("seq",)) -> Parsed:
    """Access log lines to requests ``ip, ts, method, url, elapsed_ms``."""
    # Spark copies a column's expression into a filter on it, and so would parse twice,
    # unless the filter also reads a partition id that is given to the rows before it
    staged = lines.withColumn("_p", access_log_line(F.col(line_col))).withColumn("_task", F.spark_partition_id())
    return _split(staged, "_p", list(keep), ["ip", "ts", "method", "url", "elapsed_ms"], line_col, F.col("_task") >= 0)


def parse_json_envelopes(messages: DataFrame, value_col: str = "value",
                         keep: tuple[str, ...] = ("seq",), with_payload: bool = True,
                         send_time_as_text: bool = False) -> Parsed:
    """JSON envelopes to ``app_id, send_time, serial_number[, data]``.

    Fields are bound by name; unknown fields are ignored and missing ones are null.
    Null, truncated and malformed values are set aside."""
    payload = MESSAGE_PAYLOAD_SCHEMA if with_payload else None
    staged = messages.withColumn("_p", json_envelope(F.col(value_col), payload))
    send = "send_time_text" if send_time_as_text else "send_time"
    fields = ["app_id", send, "serial_number", *(["data"] if with_payload else [])]
    parsed = _split(staged, "_p", list(keep), fields, value_col)
    if send_time_as_text:
        parsed = Parsed(parsed.rows.withColumnRenamed("send_time_text", "send_time"), parsed.malformed,
                        parsed.both.withColumnRenamed("send_time_text", "send_time"))
    return parsed
