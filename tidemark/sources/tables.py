"""Parquet tables of a data folder, read with their declared schemas.

Every input table is declared here once. Reading with the declared schema (rather than
the file's) means a job fails loudly on a drifted file instead of silently re-typing a
column, and lets Spark prune columns and push filters straight into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLE_SCHEMAS: dict[str, str] = {
    "user_behavior": "seq BIGINT, user_id BIGINT, item_id BIGINT, category_id INT, behavior STRING, ts BIGINT",
    "sensor_lines": "seq BIGINT, line STRING",
    "access_lines": "seq BIGINT, line STRING",
    "login_events": "seq BIGINT, user_id INT, ip STRING, result STRING, time BIGINT",
    "call_logs": "seq BIGINT, station_id STRING, caller STRING, callee STRING, duration BIGINT, call_time BIGINT",
    "shop_orders": "seq BIGINT, finish_time BIGINT, member_id BIGINT, product_id BIGINT, sale DECIMAL(18,2)",
    "app_messages": "seq BIGINT, msg_key STRING, value STRING, arrival TIMESTAMP",
    "binlog_events": "seq BIGINT, msg_key STRING, value STRING",
    "wide_cells": "row_key STRING, family STRING, qualifier STRING, version BIGINT, value BINARY",
    "org_records": ("id BIGINT, org_id BIGINT, status TINYINT, time_start BIGINT, time_end BIGINT, "
                    "time_create BIGINT, time_update BIGINT, note STRING"),
    "school_logins": "id STRING, date BIGINT, regional_id BIGINT, school_id BIGINT, count BIGINT",
    "text_lines": "seq BIGINT, value STRING",
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` from folder ``root`` with its declared schema."""
    reader = spark.read
    schema = TABLE_SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(root, name))
