"""Items that the same users bought, with the exact counts whatever the size of a basket."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from tidemark.session import new_work_dir
from tidemark.sinks import files

# Baskets of more items are not written out as pairs.
LARGE_BASKET = 1000


def top_companions(baskets: DataFrame, user: str, item: str, n: int, large: int = LARGE_BASKET) -> DataFrame:
    """For each item the ``n`` others that most users have together with it: ``item``, ``rank``,
    ``companion``, ``users`` (with both) and ``buyers`` (with the item); ties go to the
    smaller companion. Repeated rows of ``baskets`` count once.

    Baskets of up to ``large`` items give pairs, which are counted. Larger ones are few, and a
    pair of items is in as many of them as the two items' sets of large baskets share. Items
    with the same set are alike in this, so only the ``n + 1`` smallest of each set can be
    companions by large baskets alone, and sets are compared instead of items."""
    spark = baskets.sparkSession
    work = new_work_dir(spark, "companions")
    rows = baskets.select(F.col(user).alias("user"), F.col(item).alias("item")).distinct()
    sizes = rows.groupBy("user").agg(F.count(F.lit(1)).alias("size"))
    rows = files.write_table(rows.join(sizes, "user"), f"{work}/baskets")
    small = rows.where(F.col("size") <= large)
    pairs = (small.select("user", "item").join(small.select("user", F.col("item").alias("companion")), "user")
             .where("item < companion").groupBy("item", "companion").agg(F.count(F.lit(1)).alias("users")))
    pairs = pairs.select(F.explode(F.array(F.struct("item", "companion", "users"), F.struct(
        F.col("companion").alias("item"), F.col("item").alias("companion"), "users"))).alias("p")).select("p.*")

    in_large = files.write_table(rows.where(F.col("size") > large).groupBy("item").agg(F.sort_array(F.collect_list("user")).alias("users_of"))
                                 .withColumn("set", F.sha2(F.to_json("users_of"), 256)), f"{work}/large")
    sets = in_large.select("set", "users_of").distinct().select("set", F.explode("users_of").alias("user"))
    shared = (sets.join(sets.withColumnRenamed("set", "other"), "user").groupBy("set", "other")
              .agg(F.count(F.lit(1)).alias("users")))
    first = Window.partitionBy("set").orderBy("item")
    smallest = (in_large.select("set", "item").withColumn("k", F.row_number().over(first)).where(F.col("k") <= n + 1)
                .select(F.col("set").alias("other"), F.col("item").alias("companion")))
    best = Window.partitionBy("set").orderBy(F.desc("users"), "companion")
    by_set = shared.join(smallest, "other").withColumn("k", F.row_number().over(best)).where(F.col("k") <= n + 1)
    alone = (in_large.select("item", "set").join(by_set.select("set", "companion", "users"), "set")
             .where("item <> companion").select("item", "companion", "users"))

    own, others = in_large.select("item", "users_of"), in_large.select(F.col("item").alias("companion"), F.col("users_of").alias("users_of_other"))
    in_both = F.coalesce(F.size(F.array_intersect("users_of", "users_of_other")), F.lit(0))
    counted = (pairs.join(own, "item", "left").join(others, "companion", "left")
               .select("item", "companion", (F.col("users") + F.when(
                   F.col("users_of").isNotNull() & F.col("users_of_other").isNotNull(), in_both).otherwise(0)).alias("users")))
    found = counted.unionAll(alone).groupBy("item", "companion").agg(F.max("users").alias("users"))
    rank = Window.partitionBy("item").orderBy(F.desc("users"), "companion")
    ranked = found.withColumn("rank", F.row_number().over(rank)).where(F.col("rank") <= n)
    return (ranked.join(rows.groupBy("item").agg(F.count(F.lit(1)).alias("buyers")), "item")
            .select("item", "rank", "companion", "users", "buyers"))
