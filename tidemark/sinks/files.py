"""File sinks: Parquet tables, headerless CSV and one-text-line-per-row files.

Batch writes go to a new folder and refuse to replace anything already there (a job
never deletes what it did not write). Stream writes go through a checkpointed file
sink, which commits each micro-batch once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F


def write_table(rows: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``rows`` as a Parquet table at a new ``path`` and return the table read back."""
    writer = rows.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return rows.sparkSession.read.parquet(path)


def csv_sink(rows: DataFrame, path: str) -> None:
    """Write rows as headerless comma-separated files into a new folder ``path``."""
    rows.write.mode("errorifexists").option("header", "false").csv(path)


def text_form(template: str, *cols: Column | str) -> Column:
    """A row's text form from a ``printf``-style template, e.g. ``'%s,%d,%.1f'``."""
    return F.format_string(template, *[F.col(c) if isinstance(c, str) else c for c in cols])


def text_row_sink(rows: DataFrame, text: Column, path: str) -> None:
    """Write each row's text form as one line of text files in a new folder ``path``."""
    rows.select(text.alias("value")).write.mode("errorifexists").text(path)
