import random
from collections import Counter

import pytest

from tidemark.operators.companions import top_companions
from tidemark.plans import behavior
from tests.oracle import assert_same, duck, rows_of


@pytest.mark.parametrize("folder", ["root", "odd_root"])
def test_bought_together_matches_its_sql(spark, folder, request):
    path = request.getfixturevalue(folder)
    assert_same(rows_of(behavior.bought_together(spark, path)), duck(path, behavior.BOUGHT_TOGETHER_SQL))


@pytest.mark.parametrize("large", [0, 5, 12, 1000])
def test_large_baskets_give_the_same_counts(spark, large):
    """Whichever baskets count as large, against a plain loop over all pairs."""
    rng = random.Random(large)
    baskets = {u: set(rng.choices(range(60), k=rng.choice([1, 2, 4, 8, 30]))) for u in range(25)} | {99: set(range(80))}
    rows = [(u, i, "x") for u, items in baskets.items() for i in items for _ in range(1 + i % 2)]
    users = Counter((i, j) for items in baskets.values() for i in items for j in items if i != j)
    buyers = Counter(i for items in baskets.values() for i in items)
    want = {(i, rank, j, users[i, j], buyers[i]) for i in buyers
            for rank, j in enumerate(sorted((j for j in buyers if users[i, j]), key=lambda j: (-users[i, j], j))[:4], 1)}
    table = spark.createDataFrame(rows, "u int, i int, users string")
    assert {tuple(r) for r in top_companions(table, "u", "i", 4, large).collect()} == want
    assert top_companions(table.where("false"), "u", "i", 4, large).count() == 0
