"""Projections, filters, routing, unions, de-duplication, sorts and per-key top-n.

Per-key top-n uses ``row_number() <= n``, which Spark plans as a partial
``WindowGroupLimit`` before the shuffle: each map task forwards at most n rows per key,
so a key holding a third of the table still ships only n rows per task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from tidemark.session import new_work_dir


def _cols(cols: Iterable[Column | str]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def project_rename(rows: DataFrame, columns: Mapping[str, Column | str]) -> DataFrame:
    """Select columns under new names: ``{'new_name': 'old_name' or expression}``."""
    return rows.select(*[(F.col(v) if isinstance(v, str) else v).alias(k) for k, v in columns.items()])


def filter_rows(rows: DataFrame, predicate: Column | str) -> DataFrame:
    """Keep rows matching a predicate (a column or SQL text); pushed into the scan."""
    return rows.where(predicate)


def drop_null_rows(rows: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Drop rows with a null in any of ``columns`` (all columns when None)."""
    return rows.dropna(how="any", subset=list(columns) if columns else None)


def route_by_threshold(rows: DataFrame, value: str, threshold: float = 30.0,
                       high: str = "high", low: str = "low", route_col: str = "route") -> DataFrame:
    """Tag each row ``high`` when ``value`` is strictly above ``threshold``, else ``low``."""
    return rows.withColumn(route_col, F.when(F.col(value) > F.lit(threshold), F.lit(high)).otherwise(F.lit(low)))


def split_routes(routed: DataFrame, routes: Sequence[str], route_col: str = "route") -> dict[str, DataFrame]:
    """The side outputs of a routed table: one filtered DataFrame per route name."""
    return {r: routed.where(F.col(route_col) == r) for r in routes}


def union_all(*frames: DataFrame) -> DataFrame:
    """Merge frames of one type by column name, keeping duplicates."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def co_map_merge(a: DataFrame, map_a: Callable[[DataFrame], DataFrame],
                 b: DataFrame, map_b: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Map two inputs differently and merge them; missing columns become nulls."""
    return map_a(a).unionByName(map_b(b), allowMissingColumns=True)


def sql_over_view(spark: SparkSession, views: Mapping[str, DataFrame], sql: str) -> DataFrame:
    """Register frames as temporary views and run a SQL query over them."""
    for name, frame in views.items():
        frame.createOrReplaceTempView(name)
    return spark.sql(sql)


def dedup_rows(rows: DataFrame, keys: Sequence[str], order: str = "seq") -> DataFrame:
    """One row per group of rows equal in ``keys`` (nulls equal): the one with the
    smallest ``order``. An aggregate, so duplicates collapse map-side before the shuffle."""
    others = [c for c in rows.columns if c not in keys and c != order]
    if others:
        first = F.min(F.struct(F.col(order), *_cols(others))).alias("_first")
        return (rows.groupBy(*keys).agg(first)
                .select(F.col(f"_first.{order}").alias(order), *keys,
                        *[F.col(f"_first.{c}").alias(c) for c in others])
                .select(*rows.columns))
    return rows.groupBy(*keys).agg(F.min(order).alias(order)).select(*rows.columns)


def first_per_key(rows: DataFrame, key: str, order: str = "seq", keep_null_keys: bool = True) -> DataFrame:
    """Keep only the first row (smallest ``order``) of each non-null ``key``; rows with a
    null key are kept as they are. One aggregate of ``min(struct(order, ...))``: partial
    per task, no join back to the table."""
    others = [c for c in rows.columns if c not in (key, order)]
    keyed = rows.where(F.col(key).isNotNull())
    firsts = keyed.groupBy(key).agg(F.min(F.struct(F.col(order), *_cols(others))).alias("_first"))
    kept = firsts.select(key, F.col(f"_first.{order}").alias(order),
                         *[F.col(f"_first.{c}").alias(c) for c in others]).select(*rows.columns)
    if keep_null_keys:
        kept = kept.unionByName(rows.where(F.col(key).isNull()))
    return kept


def top_n_per_key(rows: DataFrame, keys: Sequence[str], order: Sequence[Column], n: int,
                  rank_col: str = "rank") -> DataFrame:
    """The first ``n`` rows of every key by ``order`` (a total order), with their rank."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return (rows.withColumn(rank_col, F.row_number().over(w))
            .where(F.col(rank_col) <= n))


def global_top_k(rows: DataFrame, order: Sequence[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows of the whole table by ``order``, numbered from 1.

    Planned as ``TakeOrderedAndProject``: every task keeps its own k best rows and only
    those reach the final merge."""
    top = rows.orderBy(*order).limit(k)
    return top.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))


def order_with_position(rows: DataFrame, order: Sequence[Column], position_col: str = "position") -> DataFrame:
    """Sort the whole table and number the rows 1..n in that order.

    A range-partitioned sort, written once to the checkpoint folder so the numbering is
    stable under task retries; each partition then adds the row count of all partitions
    before it (a table with one row per partition)."""
    spark = rows.sparkSession
    sorted_rows = rows.orderBy(*order)
    tagged = sorted_rows.select("*", F.spark_partition_id().alias("_part"),
                                F.monotonically_increasing_id().alias("_mid"))
    tagged.write.parquet(path := f"{new_work_dir(spark, 'sorted')}/rows")
    stored = spark.read.parquet(path)
    counts = stored.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first"))
    offsets = counts.withColumn(
        "_before", F.coalesce(F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
                              F.lit(0)))
    numbered = stored.join(F.broadcast(offsets.select("_part", "_first", "_before")), on="_part")
    return (numbered.withColumn(position_col, F.col("_before") + F.col("_mid") - F.col("_first") + 1)
            .drop("_part", "_mid", "_first", "_before"))
