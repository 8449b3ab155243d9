import re
from collections import defaultdict

import pytest

from tidemark.llm import jobs
from tidemark.llm.mixing import mix_sources, mixed_documents, source_targets, taken_words


def test_targets_share_all_words_below_the_limit():
    assert source_targets([100, 100, 100], [1, 1, 1]) == [100, 100, 100]
    # the small source stops at three times its size; the others share the rest by weight
    assert source_targets([10, 100, 190], [5, 2, 1]) == pytest.approx([30, 180, 90])
    assert source_targets([0, 10], [1, 1]) == [0, 10]
    assert source_targets([], []) == []


def test_whole_tables_reach_their_targets(spark, corpus):
    texts = {r["doc_id"]: r for r in jobs.table(spark, corpus, "documents").collect()}
    rows = jobs.source_mix(spark, corpus).collect()
    assert sorted(r["doc_id"] for r in rows) == sorted(texts)
    taken, target = defaultdict(int), {}
    for r in rows:
        assert r["size"] == len(re.findall("[^\x20\x09-\x0D]+", texts[r["doc_id"]]["text"] or ""))
        assert 0 <= r["taken"] <= 3 * r["size"]
        source = texts[r["doc_id"]]["source"]
        taken[source] += r["taken"]
        target[source] = r["target"]
    for source in taken:
        assert abs(taken[source] - target[source]) <= 1
    assert sorted(rows) == sorted(jobs.source_mix(spark, corpus).collect())


def test_slots_hold_equal_blocks_in_even_order(spark, documents):
    rows = [(i, "w " * (50 + i % 7), "ab"[i % 2]) for i in range(400)]
    docs, mix = mix_sources(documents(rows), {"a": 3, "b": 1}, block_words=64)
    source = {r["row"]: "ab"[r["doc_id"] % 2] for r in docs.collect()}
    words, of = defaultdict(int), {}
    for r in mix.collect():
        words[r["slot"]] += r["words"]
        of[r["slot"]] = source[r["row"]]
    assert sum(w != 64 for w in words.values()) <= 2  # the last block of each source
    order = [of[s] for s in sorted(of)]
    for i in range(0, len(order) - 40, 40):  # every stretch is close to three quarters "a"
        assert abs(order[i:i + 40].count("a") - 30) <= 3


def test_odd_rows(spark, documents):
    rows = [(1, None, "a"), (2, "", None), (3, "x y", None), (3, "x y", None), (None, "z " * 5000, "b"), (5, "q", "")]
    weights = {None: 2, "a": 5, "b": 1, "": 1}
    got = taken_words(documents(rows), weights).collect()
    assert len(got) == len(rows)
    assert all(r["taken"] <= 3 * r["size"] for r in got)
    assert taken_words(documents([]), {}).count() == 0
    mixed = mixed_documents(documents(rows), weights)
    assert mixed.columns == documents(rows).columns
    assert {r["doc_id"] for r in mixed.collect()} <= {3, None, 5}


def test_the_schedule_sets_the_order(spark, documents):
    """Against a plain loop: slot k goes to the source whose share holds frac(k * golden ratio)."""
    rows = [(i, "w " * 512, "ab"[i % 2]) for i in range(200)]
    weights = {"a": 3, "b": 1}
    order = [r["source"] for r in mixed_documents(documents(rows), weights).collect()]
    golden = (5 ** 0.5 - 1) / 2
    blocks = {"a": 75, "b": 25}  # of 1024 words, two documents each
    want = ["a" if k * golden % 1 < 0.75 else "b" for k in range(sum(blocks.values()))]
    assert order[:180] == [s for s in want for _ in range(2)][:180]
    first = {r["doc_id"]: r["first_slot"] for r in taken_words(documents(rows), weights).collect()}
    assert {want[slot] for i, slot in first.items() if slot is not None and slot < 90 and i % 2} == {"b"}
    assert len({slot for slot in first.values() if slot is not None}) > 50


def test_clashing_column_names(spark, documents):
    rows = documents([(1, "a b c"), (2, "d e")]).selectExpr("*", "1 AS slot", "2 AS id", "3 AS doc", "4 AS _copy", "5 AS row")
    mixed = mixed_documents(rows, {"s": 1})
    assert mixed.columns == rows.columns
    assert sorted(r["doc_id"] for r in mixed.collect()) == [1, 2]
