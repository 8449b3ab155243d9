"""Wide-column tables (row key, column families, versioned cells) as cell files.

A wide-column table is stored the way it is exported: one row per cell,
``row_key, family, qualifier, version, value``. A mirror job writes mutations in that
shape: puts of cells, and row deletes as cells with a null family. Reading keeps each
cell's newest version and hides cells not newer than the row's latest delete, so
writing the same mutations again changes nothing.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

CELL_SCHEMA = "row_key STRING, family STRING, qualifier STRING, version BIGINT, value BINARY"


def put_cells(rows: DataFrame, key: str, family: str, qualifiers: Mapping[str, Column], version: Column) -> DataFrame:
    """Puts of one family's cells; a null value puts no cell."""
    cells = F.array(*[F.struct(F.lit(q).alias("q"), v.cast("string").cast("binary").alias("v"))
                      for q, v in qualifiers.items()])
    return (rows.select(F.col(key).alias("row_key"), version.cast("bigint").alias("version"),
                        F.explode(cells).alias("_c"))
            .where(F.col("_c.v").isNotNull())
            .select("row_key", F.lit(family).alias("family"), F.col("_c.q").alias("qualifier"), "version",
                    F.col("_c.v").alias("value")))


def delete_rows(keys: DataFrame, key: str, version: Column) -> DataFrame:
    """Row deletes: a marker cell with a null family at the delete's version."""
    return keys.select(F.col(key).alias("row_key"), F.lit(None).cast("string").alias("family"),
                       F.lit(None).cast("string").alias("qualifier"), version.cast("bigint").alias("version"),
                       F.lit(None).cast("binary").alias("value"))


def write_mutations(mutations: DataFrame, path: str, batch_id: int = 0) -> None:
    """Apply a batch of mutations; re-writing batch ``batch_id`` replaces it."""
    mutations.write.mode("overwrite").parquet(f"{path}/batch-{batch_id:012d}")


def read_cells(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(CELL_SCHEMA).parquet(f"{path}/batch-*")


def current_cells(cells: DataFrame, families: Sequence[str] | None = None) -> DataFrame:
    """Each live cell's newest value: newest version per cell, minus cells at or before
    their row's latest delete."""
    deletes = cells.where(F.col("family").isNull()).groupBy("row_key").agg(F.max("version").alias("_deleted"))
    puts = cells.where(F.col("family").isNotNull())
    if families is not None:
        puts = puts.where(F.col("family").isin(list(families)))
    newest = puts.groupBy("row_key", "family", "qualifier").agg(
        F.max(F.struct("version", "value")).alias("_n"))
    live = newest.join(deletes, on="row_key", how="left") \
                 .where(F.col("_deleted").isNull() | (F.col("_n.version") > F.col("_deleted")))
    return live.select("row_key", "family", "qualifier", F.col("_n.version").alias("version"),
                       F.col("_n.value").alias("value"))
