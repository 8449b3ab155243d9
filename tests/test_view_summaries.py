"""Most viewed items from hourly summaries, against exact counts."""

import pytest
from pyspark.sql import functions as F

from tidemark.operators.rankings import frequent_in, heavy_summary
from tidemark.plans import behavior
from tests.oracle import duck


def check(got, counts, lowest, highest, error):
    """``got`` {(span, item): (estimate, total)} against exact ``counts`` {(span, item): n}."""
    totals = {}
    for (span, _), n in counts.items():
        totals[span] = totals.get(span, 0) + n
    for (span, item), (n, total) in got.items():
        exact = counts[span, item]
        assert total == totals[span] and exact - error * total <= n <= exact and exact >= lowest * total
    assert all(key in got for key, n in counts.items() if n >= highest * totals[key[0]])


def test_all_days(spark, root, odd_root):
    for folder in (root, odd_root):
        got = {(r.span_end, r.item_id): (r.views, r.span_views) for r in behavior.hot_items_any_span(spark, folder).collect()}
        exact = duck(folder, """
            SELECT make_timestamp((ts // 3600 + k) * 3600000000) AS span_end, item_id, count(*)
            FROM user_behavior, range(1, 25) t(k) WHERE behavior = 'pv' GROUP BY 1, 2""")[1]
        check(got, {(span, item): n for span, item, n in exact}, 0.008, 0.01, 0.001)


@pytest.mark.parametrize("size", [9, 30])
def test_small_summaries_keep_their_error_bound(spark, size):
    rows = spark.range(20_000).select((F.col("id") % 7).alias("hour"), F.floor(F.pow(F.rand(3) * 20, 2)).alias("item")).cache()
    summary = heavy_summary(rows, "item", "hour", size)
    assert summary.groupBy("hour").count().agg(F.max("count")).first()[0] == size + 1
    wanted = spark.createDataFrame([("all", h) for h in range(7)] + [("some", h) for h in (1, 4)], "label string, hour bigint")
    got = {(r.label, r.item): (r.n, r.total) for r in frequent_in(summary, "item", "hour", wanted, "label", 2).collect()}
    exact = {(r.label, r.item): r["count"] for r in rows.join(wanted, "hour").groupBy("label", "item").count().collect()}
    check(got, exact, 0.02, 0.02 + 1 / (size + 1), 1 / (size + 1))
