from collections import Counter

import pytest

from tidemark.llm.sharding import lookup_table, place, write_shards


def test_shards_own_nearly_equal_slots_and_few_move():
    names = [f"s{i}" for i in range(10)]
    table = lookup_table(names, 1009)
    assert set(Counter(table).values()) <= {100, 101}
    fewer = lookup_table(names[:-1], 1009)
    moved = sum(a != b for a, b in zip(table, fewer) if a != 9)
    assert moved < 0.2 * 1009
    with pytest.raises(ValueError):
        lookup_table([], 7)


def test_placement_matches_the_table(spark, documents, tmp_path):
    rows = [(i, "t") for i in range(500)] + [(7, "again"), (None, "n"), (None, None)]
    docs = documents(rows)
    got = place(docs, ["a", "b", "c"], slots=101).collect()
    assert len(got) == len(rows)
    table = lookup_table(["a", "b", "c"], 101)
    assert all(r["shard"] == "abc"[table[r["slot"]]] for r in got)
    assert len({r["shard"] for r in got if r["doc_id"] == 7}) == 1
    assert "Python" not in place(docs, ["a"])._jdf.queryExecution().toString()
    write_shards(docs, ["a", "b", "c"], str(tmp_path / "out"))
    assert spark.read.parquet(str(tmp_path / "out")).count() == len(rows)
    assert place(documents([]), ["a"]).count() == 0


def test_written_rows_lie_in_their_shard(spark, documents, tmp_path):
    """Every row is in the folder that the table names, also beside columns of clashing names."""
    names = ["a", "b", "c"]
    docs = documents([(i, f"t{i}") for i in range(60)] + [(7, "again"), (None, "n")])
    docs = docs.selectExpr("*", "'own' AS shard", "1 AS slot", "2 AS _key")
    write_shards(docs, names, str(tmp_path / "out"))
    written = spark.read.parquet(str(tmp_path / "out"))
    assert written.columns == [*docs.columns, "shard_"]
    shard_of = {r["doc_id"]: r["shard"] for r in place(docs, names).select("doc_id", "shard").collect()}
    rows = written.collect()
    assert {r["shard_"] for r in rows} == set(names)
    assert all(r["shard_"] == shard_of[r["doc_id"]] and r["shard"] == "own" for r in rows)
    assert sorted(r["text"] for r in rows) == sorted(r["text"] for r in docs.collect())
