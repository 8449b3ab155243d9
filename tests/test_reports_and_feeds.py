import json

import pytest
from pyspark.sql import functions as F

from tidemark.plans import behavior, cdc, messages, reports
from tests.oracle import assert_same, duck, rows_of


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_json_envelope_etl_matches_sql(spark, scale):
    import os
    root = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    assert_same(rows_of(messages.json_envelope_etl(spark, root)), duck(root, messages.JSON_ENVELOPE_ETL_SQL))


def test_cdc_database_feed_payloads_compare_as_json(spark, root):
    got = cdc.cdc_database_feed(spark, root).collect()
    cols, want = duck(root, cdc.CDC_DATABASE_FEED_SQL)

    def norm(rows):
        return sorted((r[0], r[1], r[2], r[3], json.dumps(json.loads(r[4]), sort_keys=True) if r[4] else None, r[5])
                      for r in rows)

    assert norm([tuple(r) for r in got]) == norm(want)


def test_window_report_lists_each_ranking_in_rank_order(spark, root):
    rep = reports.window_report(spark, root)
    items = rep.where("kind = 'hot_items'")
    ranking = behavior.hot_items(spark, root)
    assert items.count() == ranking.select("window_end").distinct().count()
    one = items.orderBy("window_end").first()
    lines = one.report.split("\n")
    top = ranking.where(F.col("window_end") == one.window_end).orderBy("rank").collect()
    assert len(lines) == 1 + len(top)
    assert all(line.startswith(f"No {r['rank']}: item {r['item_id']},") for line, r in zip(lines[1:], top))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_window_report_matches_sql(spark, scale):
    import os
    root = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    assert_same(rows_of(reports.window_report(spark, root)), duck(root, reports.WINDOW_REPORT_SQL))
