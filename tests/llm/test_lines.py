import random
from functools import lru_cache

import pytest

from tidemark.llm import jobs, lines as line_search
from tidemark.llm.lines import deduplicate_lines


def within(a, b, edits):
    i = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    a, b = a[i:], b[i:]
    if not a or not b:
        return len(a) + len(b) <= edits
    return edits > 0 and (within(a[1:], b[1:], edits - 1) or within(a[1:], b, edits - 1) or within(a, b[1:], edits - 1))


def expected(rows, min_chars=20, edits=2):
    """Compare every distinct line with all earlier ones."""
    lines = sorted((d, k, line) for d, text in rows if text is not None for k, line in enumerate(text.split("\n")))
    first = {}
    for d, k, line in lines:
        if len(line) >= min_chars or any(c.isalnum() for c in line):
            first.setdefault(line, (d, k))
    by_length = {}
    long = [line for line in first if len(line) >= min_chars]
    for line in long:
        by_length.setdefault(len(line), []).append(line)
    near = {line for line in long for n in range(-edits, edits + 1) for other in by_length.get(len(line) + n, ())
            if first[other] < first[line] and within(line, other, edits)}
    removed = {(d, k) for d, k, line in lines if line in first and (line in near or first[line] != (d, k))}
    return {d: None if text is None else "\n".join(x for k, x in enumerate(text.split("\n")) if (d, k) not in removed)
            for d, text in rows}


def test_whole_tables_match_all_comparisons(spark, corpus):
    rows = jobs.table(spark, corpus, "documents").select("doc_id", "text").collect()
    got = {r["doc_id"]: r["text"] for r in jobs.repeated_lines(spark, corpus).collect()}
    want = expected(rows)
    assert {d for d in want if got[d] != want[d]} == set()


@pytest.mark.parametrize("edits", [1, 2, 3])
def test_edited_lines_match_all_comparisons(documents, edits):
    rng = random.Random(5)
    lines = []
    for _ in range(40):
        base = "".join(rng.choices("abcé ", k=rng.randint(18, 60)))
        for _ in range(5):
            i, edit = rng.randrange(len(base)), rng.randrange(4)
            lines.append(base[:i] + "x" * (edit % 2) + rng.choice("ab") * (edit == 3) + base[i + (edit < 2):])
    rng.shuffle(lines)
    rows = [(i, "\n".join(lines[4 * i:4 * i + 4])) for i in range(50)]
    got = {r["doc_id"]: r["text"] for r in deduplicate_lines(documents(rows), max_edits=edits).collect()}
    assert got == expected(rows, edits=edits)


def test_lines_that_share_most_words_match_all_comparisons(documents, monkeypatch):
    """Many lines share a part, but few are near each other, so their other parts are cut further."""
    monkeypatch.setattr(line_search, "FEW_LINES", 2)
    rng = random.Random(7)
    base = [["".join(rng.choices("abcdé", k=6)) for _ in range(6)] for _ in range(2)]
    lines = []
    for n in range(160):
        words = list(base[n % 2])
        for _ in range(rng.randint(1, 2)):
            words[rng.randrange(6)] = "".join(rng.choices("ab", k=rng.randint(4, 6)))
        lines.append(" ".join(words))
    rows = [(i, "\n".join(lines[4 * i:4 * i + 4])) for i in range(40)]
    got = {r["doc_id"]: r["text"] for r in deduplicate_lines(documents(rows)).collect()}
    assert got == expected(rows)


def test_without_edits_only_equal_lines_are_removed(documents):
    line = "A line of more than twenty characters"
    rows = [(1, line), (2, f"{line}!\n{line}")]
    assert [r["n_removed"] for r in deduplicate_lines(documents(rows), max_edits=0).orderBy("doc_id").collect()] == [0, 1]


def test_a_changed_year_is_near(documents):
    rows = [(1, "Copyright 2019 by the authors"), (2, "Copyright 2020 by the authors")]
    assert [r["n_removed"] for r in deduplicate_lines(documents(rows)).orderBy("doc_id").collect()] == [0, 1]


def test_odd_rows(documents):
    line = "A line of more than twenty characters"
    rows = [(1, None), (2, ""), (3, f"{line}\n}}\n{line}"), (4, f"}}\n{line}!"), (5, "y" * 20_000), (6, "y" * 20_001)]
    got = {r["doc_id"]: (r["n_lines"], r["n_removed"], r["text"]) for r in deduplicate_lines(documents(rows)).collect()}
    assert got == {1: (0, 0, None), 2: (1, 0, ""), 3: (3, 1, f"{line}\n}}"), 4: (2, 1, "}"), 5: (1, 0, "y" * 20_000),
                   6: (1, 1, "")}
    assert deduplicate_lines(documents([])).count() == 0
    assert "Python" not in deduplicate_lines(documents(rows))._jdf.queryExecution().toString()


def test_short_lines_are_removed_if_equal(documents):
    rows = [(1, "Les.\n}\n\n7"), (2, "Les.\n}\n\n7"), (3, "Les!")]
    got = {r["doc_id"]: r["text"] for r in deduplicate_lines(documents(rows)).collect()}
    assert got == {1: "Les.\n}\n\n7", 2: "}\n", 3: "Les!"}


def test_time_grows_with_the_lines_of_a_document(documents):
    """40,000 equal lines between others; looking each up in a list of removed ones took minutes."""
    rows = [(1, "\n".join(["first"] + ["again and again"] * 40_000 + ["", "last"]))]
    got = deduplicate_lines(documents(rows)).first()
    assert (got["n_lines"], got["n_removed"], got["text"]) == (40_003, 39_999, "first\nagain and again\n\nlast")
