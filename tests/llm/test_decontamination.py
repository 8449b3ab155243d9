import hashlib
import re

from tidemark.llm import jobs
from tidemark.llm.decontamination import drop_contaminated, find_passages, remove_spans

WORD = re.compile("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def expected(docs, items, n=10):
    """Plain nested loops over all windows."""
    windows = {}
    for item_id, text in items:
        w = words(text)
        size = min(n, len(w))
        for i in range(len(w) - size + 1 if w else 0):
            windows.setdefault(tuple(w[i:i + size]), set()).add(item_id)
    result = {}
    for doc_id, text in docs:
        w, hit, found = words(text), set(), set()
        for size in {len(k) for k in windows}:
            for i in range(len(w) - size + 1):
                if (key := tuple(w[i:i + size])) in windows:
                    hit |= set(range(i, i + size))
                    found |= windows[key] - {None}
        names = ",".join(sorted(map(str, found)))
        result[doc_id] = (len(w), len(hit), len(found), hashlib.sha256(names.encode()).hexdigest(), bool(hit))
    return result


def test_whole_tables_match_plain_loops(spark, corpus):
    docs = jobs.table(spark, corpus, "documents").select("doc_id", "text").collect()
    items = jobs.table(spark, corpus, "benchmark").select("item_id", "text").collect()
    got = {r[0]: tuple(r[1:]) for r in jobs.benchmark_passages(spark, corpus).collect()}
    assert got == expected(docs, items)
    assert any(v[4] for v in got.values())


def test_odd_rows_in_one_block_and_in_many(spark, documents):
    passage = "One two three four five six seven eight nine ten eleven twelve"
    rows = [(1, None), (2, ""), (3, "..."), (4, f"so, {passage.upper()}! {passage}"), (5, "short  Item"), (5, "short  Item"),
            (6, "one two three four five six seven eight nine"), (7, "été " * 200_000 + passage), (None, passage)]
    items = [(10, passage), (11, "SHORT item"), (12, None), (13, ""), (11, "short item"), (None, "two three")]
    benchmark = spark.createDataFrame([(*i, "x") for i in items], "item_id bigint, text string, doc_id string")
    want = expected(rows, items)
    for block_words in (1, 1000):
        found = find_passages(documents(rows), benchmark, block_words=block_words).collect()
        assert len(found) == len(rows)
        for r in found:
            hit = sum(s["end"] - s["start"] for s in r["spans"])
            assert (r["n_words"], hit, len(r["items"])) == want[r["doc_id"]][:3]
    kept = drop_contaminated(documents(rows), benchmark, min_words=5).select("doc_id").collect()
    assert sorted(r[0] for r in kept) == [1, 2, 3, 5, 5, 6]


def test_empty_tables(spark, documents):
    benchmark = spark.createDataFrame([], "item_id bigint, text string")
    assert [r["spans"] for r in find_passages(documents([(1, "a b")]), benchmark).collect()] == [[]]
    assert drop_contaminated(documents([(1, "a b")]), benchmark).count() == 1
    assert find_passages(documents([]), benchmark).count() == 0


def test_spans_are_cut_from_the_text():
    assert remove_spans("Été: one, two. Three four!", [(1, 3)]) == "Été: . Three four!"
    assert remove_spans("a b", []) == "a b"
