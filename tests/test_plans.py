"""The physical plans keep their scale properties: filters in the scan, partial
aggregation and partial top-n before shuffles, bounded global top-k."""

import contextlib
import io

from tidemark.operators import scan
from tidemark.plans import behavior, messages, sensors


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_hot_items_pushes_the_view_filter_and_limits_before_the_shuffle(spark, root):
    views = behavior.page_views(spark, root).select("item_id", "t_ms")
    from tidemark.operators.rankings import window_top_n
    plan = plan_of(window_top_n(views, "item_id", "t_ms", "1 minute", "1 hour", 3))
    assert "EqualTo(behavior,pv)" in plan
    assert "ReadSchema: struct<item_id:bigint,behavior:string,ts:bigint>" in plan
    assert "partial_count" in plan
    assert plan.count("WindowGroupLimit") >= 2 and "Partial" in plan


def test_top_n_per_key_limits_each_task(spark, root):
    assert "WindowGroupLimit" in plan_of(messages.top_n_per_key(spark, root))


def test_global_top_k_keeps_k_rows_per_task(spark, root):
    assert "TakeOrderedAndProject" in plan_of(messages.global_top_k(spark, root))


def test_dedup_aggregates_partially_before_the_shuffle(spark, root):
    assert "partial_min" in plan_of(behavior.dedup_rows(spark, root))


def test_split_scan_windows_by_key_and_range(spark, root):
    rows, ranges = scan.cut(sensors.readings(spark, root), ["id"], "seq", rows_per_range=200)
    assert ranges > 1
    text = plan_of(scan.prefix_aggregate(rows, "temperature", "max", "seq", "m", keys=["id"], ranges=ranges))
    assert "hashpartitioning(id" in text and scan.RANGE in text
    assert "BroadcastHashJoin" in text or "BroadcastExchange" in text
