"""Totals and ranks as of any moment, against plain Python loops."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidemark.operators import dominance, scan
from tidemark.operators.dominance import count_at_or_below, sums_before
from tidemark.plans import shop
from tests.oracle import assert_same, duck, rows_of

CASES = [(shop.shop_sales_as_of, shop.SHOP_SALES_AS_OF_SQL), (shop.shop_rank_after_order, shop.SHOP_RANK_AFTER_ORDER_SQL)]


@pytest.mark.parametrize("job,sql", CASES, ids=["sales", "rank"])
@pytest.mark.parametrize("rows", [150, None], ids=["split", "whole"])
def test_jobs_match_sql(spark, root, odd_root, monkeypatch, job, sql, rows):
    if rows:
        monkeypatch.setattr(scan, "DEFAULT_ROWS_PER_RANGE", rows)
        monkeypatch.setattr(dominance, "ROWS_PER_RANGE", rows)
    for folder in (root, odd_root):
        assert_same(rows_of(job(spark, folder)), duck(folder, sql))


def test_sums_before_match_a_loop():
    rng = np.random.default_rng(1)
    for n in (0, 1, 2, 7, 64, 65, 300):
        groups, moments = np.sort(rng.integers(0, 4, n)), rng.integers(0, 20, n)
        weights = rng.integers(-3, 4, n)
        for strict in (False, True):
            want = [sum(int(weights[j]) for j in range(i) if groups[j] == groups[i]
                        and (moments[j] < moments[i] or not strict and moments[j] == moments[i])) for i in range(n)]
            assert sums_before(groups, moments, weights, strict).tolist() == want


@pytest.mark.parametrize("rows_per_range", [5, 40, 10_000])
def test_counts_of_changing_values(spark, rows_per_range):
    rng, rows, live = random.Random(rows_per_range), [], {}
    for t in range(400):
        group, thing = rng.choice(["a", "a", "a", "b", None]), rng.randrange(9)
        if (group, thing) in live:
            rows.append((group, t, live[group, thing], -1, 0))
        live[group, thing] = rng.randrange(-5, 6)
        below = sum(v <= live[group, thing] for (g, _), v in live.items() if g == group)
        rows.append((group, t, live[group, thing], 1, below))
    changes = spark.createDataFrame(rows, "g string, t int, v int, w int, want int")
    got = count_at_or_below(changes, ["g"], "t", ["v"], "w", "n", rows_per_range).where("w = 1")
    assert got.count() == 400 and got.where("n != want").collect() == []


def test_sales_at_any_order(spark, root):
    totals = shop.shop_sales_as_of(spark, root)
    orders = [r for r in shop.orders(spark, root).where(F.col("sale").isNotNull()).orderBy("seq").collect()]
    rng = random.Random(2)
    wanted = {(rng.choice(orders).member_id, rng.choice(orders).seq + rng.randrange(-1, 2)) for _ in range(30)}
    wanted |= {(1001, orders[-1].seq + 5), (1001, orders[0].seq - 1), (-4, orders[5].seq)}
    want = {}
    for member, seq in wanted:
        for o in orders:
            if o.member_id == member and o.seq <= seq:
                want[member, seq, o.product_id] = want.get((member, seq, o.product_id), 0) + o.sale
    asked = spark.createDataFrame([*wanted, *wanted], "member_id bigint, seq bigint")
    got = shop.sales_at(totals, asked).collect()
    assert len(got) == len(want) and {tuple(r)[:3]: r.total for r in got} == want
