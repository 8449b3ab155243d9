import random
import re

from tidemark.llm import jobs
from tidemark.llm.components import components
from tidemark.llm.jaccard import near_duplicates, one_of_each


def expected(rows, n, percent):
    """All pairs, compared in whole."""
    sets = {}
    for doc_id, text in rows:
        words = re.findall("[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[doc_id] = {tuple(words[i:i + n]) for i in range(max(1, len(words) - n + 1))} if words else set()
    parent = {d: d for d in sets}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x
    ids = sorted(sets)
    for i, a in enumerate(ids):
        for b in ids[i + 1:]:
            x, y = sets[a], sets[b]
            if min(len(x), len(y)) * 100 >= percent * max(len(x), len(y)) > 0 and \
                    100 * len(x & y) >= percent * len(x | y):
                low, high = sorted((find(a), find(b)))
                parent[high] = low
    return {d: (len(sets[d]), find(d)) for d in ids}


def test_whole_tables_match_all_pairs(spark, corpus):
    rows = jobs.table(spark, corpus, "documents").select("doc_id", "text").collect()
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in jobs.near_duplicate_groups(spark, corpus).collect()}
    assert got == expected(rows, 3, 90)


def edited_copies(seed, copies, length):
    """Copies of one invented text with a few words changed, dropped or added."""
    rng = random.Random(seed)
    base = [f"w{rng.randrange(500)}" for _ in range(length)]
    for _ in range(copies):
        words = list(base)
        for _ in range(rng.randrange(5)):
            i = rng.randrange(len(words))
            words[i:i + rng.randrange(2)] = [f"x{rng.randrange(10 ** 6)}"] * rng.randrange(2)
        yield " ".join(words)


def test_large_groups_of_near_copies_lose_no_link(spark, documents):
    texts = [*edited_copies(1, 150, 60), *edited_copies(2, 100, 90), *edited_copies(3, 60, 25)]
    random.Random(4).shuffle(texts)
    rows = list(enumerate(texts))
    for n, percent in ((3, 90), (5, 80), (1, 70)):
        got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in near_duplicates(documents(rows), n, percent).collect()}
        assert got == expected(rows, n, percent)


def test_odd_rows(spark, documents):
    rows = [(9, None), (8, ""), (7, " \n"), (6, "One"), (5, "one"), (4, "one two"), (3, "Ä b c"), (2, "ä b c"), (2, "ä b c"),
            (1, "long " * 300_000), (None, "one")]
    got = near_duplicates(documents(rows), 3, 90).collect()
    assert len(got) == len(rows)
    found = {r["doc_id"]: r["component_id"] for r in got if r["doc_id"] is not None}
    assert found == {9: 9, 8: 8, 7: 7, 6: 5, 5: 5, 4: 4, 3: 3, 2: 2, 1: 1}
    assert near_duplicates(documents([])).count() == 0
    kept = one_of_each(documents(rows)).collect()
    assert sorted(r["doc_id"] for r in kept if r["doc_id"] is not None) == [1, 2, 3, 4, 5, 7, 8, 9]


def test_components_of_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(100, 140)] + [(7, i) for i in range(10, 60)] + [(1, 1), (3, 2), (2, 3)]
    got = dict(components(spark.createDataFrame(edges, "a bigint, b bigint")).collect())
    assert got == {**{i: 100 for i in range(100, 141)}, **{i: 7 for i in (7, *range(10, 60))}, 3: 2, 2: 2}
