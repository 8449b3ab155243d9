"""Jobs over shop users' behaviour records: hot items and categories, de-duplication and
the batch watermark.

Page views are rows whose ``behavior`` is exactly ``pv``. Windows are 1 minute long and
slide by 1 hour, so window k holds ts in [3600k, 3600k + 60) seconds and rows in the
gaps belong to no window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from tidemark.functions.time import epoch_ms
from tidemark.operators import relational, windows
from tidemark.operators.companions import top_companions
from tidemark.operators.rankings import frequent_in, heavy_summary, window_top_n
from tidemark.session import new_work_dir
from tidemark.sinks import files
from tidemark.sources.tables import read_table

VIEW = "pv"
SIZE = "1 minute"
SLIDE = "1 hour"
TOP_N = 3
SUMMARY_ITEMS = 1000
DISORDER = "1 second"
COMPANIONS = 10
EVENT_COLUMNS = ["user_id", "item_id", "category_id", "behavior", "ts"]


def page_views(spark: SparkSession, root: str) -> DataFrame:
    """Page views with their event time in ms; the filter reaches the Parquet scan."""
    rows = read_table(spark, root, "user_behavior")
    return rows.where(F.col("behavior") == VIEW).withColumn("t_ms", epoch_ms("ts", "s"))


def _rank(views: DataFrame, key: str) -> DataFrame:
    return window_top_n(views, key, "t_ms", SIZE, SLIDE, TOP_N, count_col="views")


def hot_items(spark: SparkSession, root: str) -> DataFrame:
    """The three most viewed items per window, written as a table and read back."""
    ranked = _rank(page_views(spark, root).select("item_id", "t_ms"), "item_id")
    return files.write_table(ranked, f"{new_work_dir(spark, 'hot_items')}/ranking")


def hot_categories(spark: SparkSession, root: str) -> DataFrame:
    views = page_views(spark, root).where(F.col("category_id").isNotNull()).select("category_id", "t_ms")
    return _rank(views, "category_id").select("window_end", "rank", "category_id", "views")


def hourly_view_summary(spark: SparkSession, root: str, path: str) -> DataFrame:
    """Write a summary of each UTC hour's page views to a new folder: ``hour`` (epoch hours),
    ``item_id``, ``n``. A thousand items an hour keep every estimate within 0.1 percent."""
    views = page_views(spark, root).select("item_id", F.expr("t_ms div 3600000").alias("hour"))
    return files.write_table(heavy_summary(views, "item_id", "hour", SUMMARY_ITEMS), path)


def most_viewed(summary: DataFrame, spans: DataFrame) -> DataFrame:
    """Items with about one percent or more of the page views of each span of whole hours, from
    the hourly summaries: all items above that share and none below 0.8 percent. ``spans`` has
    ``first_hour`` and ``end_hour`` (exclusive), in epoch hours."""
    hours = spans.where("end_hour > first_hour").withColumn("hour", F.explode(F.expr("sequence(first_hour, end_hour - 1)")))
    labelled = hours.select(F.struct("first_hour", "end_hour").alias("span"), "hour")
    found = frequent_in(summary, "item_id", "hour", labelled, "span", 0.9)
    return found.select("span.first_hour", "span.end_hour", "item_id", F.col("n").alias("views"), F.col("total").alias("span_views"))


def hot_items_any_span(spark: SparkSession, root: str) -> DataFrame:
    """The most viewed items of every 24 hours that end on a full hour."""
    summary = hourly_view_summary(spark, root, f"{new_work_dir(spark, 'view_summary')}/hours")
    ends = summary.select("hour").distinct().select(F.explode(F.expr("sequence(hour + 1, hour + 24)")).alias("end_hour")).distinct()
    found = most_viewed(summary, ends.withColumn("first_hour", F.col("end_hour") - 24))
    return found.select(F.timestamp_millis(F.col("end_hour") * 3_600_000).alias("span_end"), "item_id", "views", "span_views")


def item_funnel(spark: SparkSession, root: str) -> DataFrame:
    """Per item, the users who viewed it, those who later put it in the cart and those who
    then bought it. Each step keeps its first time per user and item."""
    pair = ["user_id", "item_id"]
    steps = read_table(spark, root, "user_behavior").where(F.col("behavior").isin("pv", "cart", "buy")) \
        .select(*pair, "behavior", "ts").distinct()
    reached = steps.where(F.col("behavior") == VIEW).groupBy(*pair).agg(F.min("ts").alias("viewed"))
    for behavior, before, step in [("cart", "viewed", "carted"), ("buy", "carted", "bought")]:
        times = steps.where(F.col("behavior") == behavior).select(*pair, "ts")
        first = times.join(reached.select(*pair, before), pair).where(F.col("ts") >= F.col(before)) \
                     .groupBy(*pair).agg(F.min("ts").alias(step))
        reached = reached.join(first, pair, "left")
    return reached.groupBy("item_id").agg(F.count("viewed").alias("viewers"), F.count("carted").alias("carters"),
                                          F.count("bought").alias("buyers"))


def bought_together(spark: SparkSession, root: str) -> DataFrame:
    """For every bought item, the ten others that most of its buyers bought too, to recommend."""
    bought = read_table(spark, root, "user_behavior").where(F.col("behavior") == "buy").select("user_id", "item_id")
    return top_companions(bought, "user_id", "item_id", COMPANIONS).select(
        F.col("item").alias("item_id"), "rank", F.col("companion").alias("companion_id"), "users", "buyers")


def dedup_rows(spark: SparkSession, root: str) -> DataFrame:
    """One row per group of repeated behaviour records: the first arrival."""
    return relational.dedup_rows(read_table(spark, root, "user_behavior"), EVENT_COLUMNS, "seq")


def hot_items_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Hot items counting each distinct event once. Distinct view events are found with
    a partial aggregate before the ranking."""
    views = page_views(spark, root).select(*EVENT_COLUMNS).distinct().withColumn("t_ms", epoch_ms("ts", "s"))
    return _rank(views.select("item_id", "t_ms"), "item_id")


def bounded_watermark(spark: SparkSession, root: str) -> DataFrame:
    """Every behaviour event with its event time and the watermark in force when it
    arrived (largest earlier ts minus 1 s), and whether it was late."""
    rows = read_table(spark, root, "user_behavior").select("seq", "ts").withColumn("t_ms", epoch_ms("ts", "s"))
    marked = windows.with_watermark(rows, "t_ms", "seq", DISORDER)
    return marked.select("seq", F.timestamp_seconds("ts").alias("event_time"),
                         F.timestamp_millis("watermark_ms").alias("watermark"),
                         F.coalesce(F.col("t_ms") < F.col("watermark_ms"), F.lit(False)).alias("is_late"))


# --- reference SQL (DuckDB) -------------------------------------------------------

def _hot_sql(key: str, source: str, count_expr: str = "count(*)") -> str:
    return f"""
WITH c AS (
  SELECT ts // 3600 * 3600 + 60 AS we, {key}, {count_expr} AS views
  FROM {source} WHERE ts % 3600 < 60 GROUP BY 1, 2
), r AS (
  SELECT *, row_number() OVER (PARTITION BY we ORDER BY views DESC, {key}) AS rank FROM c
)
SELECT make_timestamp(we * 1000000) AS window_end, CAST(rank AS INTEGER) AS rank, {key}, views
FROM r WHERE rank <= 3
"""


HOT_ITEMS_SQL = _hot_sql("item_id", "(SELECT * FROM user_behavior WHERE behavior = 'pv')")
HOT_CATEGORIES_SQL = _hot_sql("category_id",
                              "(SELECT * FROM user_behavior WHERE behavior = 'pv' AND category_id IS NOT NULL)")
HOT_ITEMS_DEDUP_SQL = _hot_sql(
    "item_id", "(SELECT DISTINCT user_id, item_id, category_id, behavior, ts FROM user_behavior WHERE behavior = 'pv')")

DEDUP_ROWS_SQL = """
SELECT min(seq) AS seq, user_id, item_id, category_id, behavior, ts
FROM user_behavior GROUP BY user_id, item_id, category_id, behavior, ts
"""

BOUNDED_WATERMARK_SQL = """
SELECT seq, make_timestamp(ts * 1000000) AS event_time, make_timestamp((wm - 1) * 1000000) AS watermark,
       coalesce(ts < wm - 1, false) AS is_late
FROM (SELECT seq, ts, max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS wm
      FROM user_behavior)
"""

ITEM_FUNNEL_SQL = """
WITH p AS (
  SELECT user_id, item_id, list(ts) FILTER (behavior = 'pv') AS v, list(ts) FILTER (behavior = 'cart') AS c,
         list(ts) FILTER (behavior = 'buy') AS b
  FROM user_behavior GROUP BY 1, 2
), q AS (SELECT *, list_min(list_filter(c, lambda x: x >= list_min(v))) AS carted FROM p WHERE v IS NOT NULL)
SELECT item_id, count(*) AS viewers, count(carted) AS carters,
       count(*) FILTER (list_max(b) >= carted) AS buyers
FROM q GROUP BY item_id
"""

BOUGHT_TOGETHER_SQL = """
WITH b AS (SELECT DISTINCT user_id, item_id FROM user_behavior WHERE behavior = 'buy'),
p AS (SELECT x.item_id, y.item_id AS companion_id, count(*) AS users
      FROM b x JOIN b y ON x.user_id = y.user_id AND x.item_id <> y.item_id GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY item_id ORDER BY users DESC, companion_id) AS rank FROM p)
SELECT item_id, CAST(rank AS INTEGER) AS rank, companion_id, users, n AS buyers
FROM r JOIN (SELECT item_id, count(*) AS n FROM b GROUP BY 1) USING (item_id) WHERE rank <= 10
"""
