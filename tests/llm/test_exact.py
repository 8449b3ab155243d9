import hashlib
from collections import defaultdict

from tidemark.llm import jobs
from tidemark.llm.exact import deduplicate, update_groups


def expected(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[text or ""].append(doc_id)
    return sorted((i, max(ids), len(ids), i == max(ids), hashlib.sha256(text.encode()).hexdigest())
                  for text, ids in groups.items() for i in ids)


def test_whole_tables_match_plain_groups(spark, corpus):
    rows = jobs.table(spark, corpus, "documents").select("doc_id", "text").collect()
    assert sorted(map(tuple, jobs.exact_copies(spark, corpus).collect())) == expected(rows)


def test_state_carries_over_to_later_arrivals(spark, documents, tmp_path):
    path = str(tmp_path / "docs")
    documents([(1, "a"), (2, "b"), (4, None)]).write.parquet(path)
    update_groups(spark, path, f"{tmp_path}/groups", f"{tmp_path}/state")
    documents([(3, "a"), (0, "b"), (5, "c"), (5, "c"), (6, "")]).write.mode("append").parquet(path)
    groups = update_groups(spark, path, f"{tmp_path}/groups", f"{tmp_path}/state").collect()
    assert sorted((r["keep"]["doc_id"], r["group_size"]) for r in groups) == [(2, 2), (3, 2), (5, 2), (6, 2)]
    rows = [(1, "a"), (2, "b"), (4, None), (3, "a"), (0, "b"), (5, "c"), (5, "c"), (6, "")]
    assert sorted(map(tuple, deduplicate(spark, path).collect())) == expected(rows)


def test_empty_table(spark, documents, tmp_path):
    documents([]).write.parquet(str(tmp_path / "none"))
    assert deduplicate(spark, str(tmp_path / "none")).count() == 0
