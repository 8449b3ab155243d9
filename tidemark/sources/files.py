"""File sources: text files as lines, and folders of arriving files as streams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def text_lines_scan(spark: SparkSession, path: str) -> DataFrame:
    """One row per line of the text files at ``path`` (column ``value``)."""
    return spark.read.text(path)


def csv_table_scan(spark: SparkSession, path: str, schema: str, stream: bool = False,
                   malformed_col: str | None = None) -> DataFrame:
    """Headerless CSV files read with a declared schema (never inferred), in batch or as
    a stream of arriving files. With ``malformed_col`` (a STRING field of ``schema``),
    lines that do not fit the schema keep their text there instead of failing."""
    reader = (spark.readStream if stream else spark.read).schema(schema).option("header", "false")
    if malformed_col:
        reader = reader.option("mode", "PERMISSIVE").option("columnNameOfCorruptRecord", malformed_col)
    return reader.csv(path)


def line_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Lines of text files arriving in folder ``path``, as a stream (column ``value``)."""
    reader = spark.readStream
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.text(path)


def table_stream(spark: SparkSession, path: str, schema: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Rows of Parquet files arriving under ``path`` (a folder or a glob), as a stream;
    files are taken oldest first, ``max_files_per_trigger`` at a time."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)
