"""Jobs over finished shop orders: running sales, hourly product rankings and totals
that expire. ``member_id`` is the shop; ``finish_time`` is epoch milliseconds; sales
are exact decimals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from tidemark.functions.time import utc_hour_text
from tidemark.operators import aggregates, asof, patterns
from tidemark.operators.dominance import count_at_or_below
from tidemark.operators.scan import RANGE, cut, prefix_aggregate
from tidemark.session import new_work_dir
from tidemark.sinks import files
from tidemark.sources.tables import read_table

TTL = "1 hour"


def orders(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "shop_orders")


def shop_running_sales(spark: SparkSession, root: str) -> DataFrame:
    """Each shop's total sales per product (final totals)."""
    counted = orders(spark, root).where(F.col("sale").isNotNull())
    return counted.groupBy("member_id", "product_id").agg(F.sum("sale").cast("decimal(28,2)").alias("total"))


def hourly_totals(rows: DataFrame) -> DataFrame:
    hour = utc_hour_text("finish_time")
    return (rows.where(F.col("sale").isNotNull()).withColumn("hour", hour)
            .groupBy("hour", "member_id", "product_id").agg(F.sum("sale").cast("decimal(28,2)").alias("total")))


def hourly_shop_ranking(spark: SparkSession, root: str) -> DataFrame:
    """Products of each shop and UTC hour ranked by total sales, ascending, ties by the
    smaller product."""
    ranked = aggregates.sorted_ranking(hourly_totals(orders(spark, root)), ["hour", "member_id"],
                                       "product_id", "total", descending=False)
    return ranked.select("hour", "member_id", "rank", "product_id", "total")


def expiring_totals(spark: SparkSession, root: str) -> DataFrame:
    """Running totals per shop and product that restart after an hour without an order."""
    out = patterns.expiring_totals(orders(spark, root), ["member_id", "product_id"], "sale", "finish_time",
                                   "seq", ttl=TTL)
    return out.select("seq", "member_id", "product_id", F.col("total").cast("decimal(28,2)").alias("total"))


def shop_sales_as_of(spark: SparkSession, root: str) -> DataFrame:
    """Each shop's total sales per product after every order, as a table of totals and the
    orders between which they held. It is sorted by shop, so that ``sales_at`` reads little."""
    counted = orders(spark, root).where(F.col("sale").isNotNull())
    spans = asof.running_total_spans(counted, ["member_id", "product_id"], "sale", "seq")
    return files.write_table(spans.withColumn("total", F.col("total").cast("decimal(28,2)")).repartitionByRange("member_id", "from_seq")
                             .sortWithinPartitions("member_id", "from_seq"), f"{new_work_dir(spark, 'shop_sales')}/totals")


def sales_at(totals: DataFrame, wanted: DataFrame) -> DataFrame:
    """All product totals of shops right after given orders: ``totals`` is the table of
    ``shop_sales_as_of``, ``wanted`` lists shops and order numbers (``member_id, seq``)."""
    return asof.spans_at(totals, wanted, "member_id", "seq").select("member_id", "seq", "product_id", "total")


def shop_rank_after_order(spark: SparkSession, root: str) -> DataFrame:
    """Where the ordered product stands among its shop's products of that hour right after
    each order (total ascending, ties by the smaller product)."""
    shop_hour = ["member_id", "hour"]
    counted = orders(spark, root).where(F.col("sale").isNotNull()).select(
        "seq", utc_hour_text("finish_time").alias("hour"), "member_id", "product_id", "sale")
    counted = prefix_aggregate(counted, "sale", "sum", "seq", "before", [*shop_hour, "product_id"])
    counted, ranges = cut(counted, shop_hour, "seq")
    counted = prefix_aggregate(counted, F.col("before").isNull().cast("bigint"), "sum", "seq", "products", shop_hour,
                               inclusive=True, ranges=ranges).drop(RANGE)
    # an order takes the product's old total out of the ranking and puts the new one in
    after = (F.coalesce("before", F.lit(0)) + F.col("sale")).cast("decimal(28,2)")
    new = F.struct(F.lit(1).alias("weight"), after.alias("total"))
    old = F.struct(F.lit(-1).alias("weight"), F.col("before").cast("decimal(28,2)").alias("total"))
    changes = counted.select("seq", *shop_hour, "product_id", "products", F.inline(
        F.when(F.col("before").isNull(), F.array(new)).otherwise(F.array(old, new))))
    ranked = count_at_or_below(changes, shop_hour, "seq", ["total", "product_id"], "weight", "rank").where("weight = 1")
    return ranked.select("seq", "hour", "member_id", "product_id", "total", F.col("rank").cast("int"), F.col("products").cast("int"))


# --- reference SQL (DuckDB) -------------------------------------------------------

SHOP_RUNNING_SALES_SQL = """
SELECT member_id, product_id, CAST(sum(sale) AS DECIMAL(28,2)) AS total
FROM shop_orders WHERE sale IS NOT NULL GROUP BY 1, 2
"""

HOURLY_SHOP_RANKING_SQL = """
WITH t AS (
  SELECT strftime(make_timestamp(finish_time * 1000), '%Y%m%d %H') AS hour, member_id, product_id,
         CAST(sum(sale) AS DECIMAL(28,2)) AS total
  FROM shop_orders WHERE sale IS NOT NULL GROUP BY 1, 2, 3)
SELECT hour, member_id, CAST(row_number() OVER (PARTITION BY hour, member_id ORDER BY total, product_id) AS INTEGER) AS rank,
       product_id, total
FROM t
"""

EXPIRING_TOTALS_SQL = """
WITH o AS (
  SELECT *, CASE WHEN lag(finish_time) OVER w IS NULL OR finish_time - lag(finish_time) OVER w >= 3600000
            THEN 1 ELSE 0 END AS st
  FROM shop_orders WINDOW w AS (PARTITION BY member_id, product_id ORDER BY seq)
), s AS (
  SELECT *, sum(st) OVER (PARTITION BY member_id, product_id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS seg
  FROM o
)
SELECT seq, member_id, product_id,
  CAST(coalesce(sum(sale) OVER (PARTITION BY member_id, product_id, seg ORDER BY seq
       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 0) AS DECIMAL(28,2)) AS total
FROM s
"""

SHOP_SALES_AS_OF_SQL = """
SELECT seq AS from_seq, lead(seq) OVER w AS to_seq, member_id, product_id,
       CAST(sum(sale) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(28,2)) AS total
FROM shop_orders WHERE sale IS NOT NULL WINDOW w AS (PARTITION BY member_id, product_id ORDER BY seq)
"""

SHOP_RANK_AFTER_ORDER_SQL = """
WITH o AS (
  SELECT seq, strftime(make_timestamp(finish_time * 1000), '%Y%m%d %H') AS hour, member_id, product_id, sale
  FROM shop_orders WHERE sale IS NOT NULL
), t AS (
  SELECT *, sum(sale) OVER w AS total, lead(seq) OVER (PARTITION BY member_id, hour, product_id ORDER BY seq) AS until
  FROM o WINDOW w AS (PARTITION BY member_id, hour, product_id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
SELECT a.seq, a.hour, a.member_id, a.product_id, CAST(any_value(a.total) AS DECIMAL(28,2)) AS total,
       CAST(count(*) FILTER (b.total < a.total OR (b.total = a.total AND b.product_id <= a.product_id)) AS INTEGER) AS rank,
       CAST(count(*) AS INTEGER) AS products
FROM t a JOIN t b ON a.member_id = b.member_id AND a.hour = b.hour AND b.seq <= a.seq AND (b.until IS NULL OR b.until > a.seq)
GROUP BY a.seq, a.hour, a.member_id, a.product_id
"""
