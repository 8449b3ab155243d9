import random

import numpy as np
import pytest

from tidemark.llm.runs import collapse_runs, find_runs, run_report, tiles


def every_run(words):
    """All runs, by trying every period at every place."""
    found, n = set(), len(words)
    for q in range(1, n // 4 + 1):
        start = None
        for i in range(n - q + 1):
            if i < n - q and words[i] == words[i + q]:
                start = i if start is None else start
            elif start is not None:
                length = i + q - start
                if length >= max(6, 4 * q) and not any(
                        all(words[k] == words[k + p] for k in range(start, start + length - p)) for p in range(1, q)):
                    found.add((start, length, q))
                start = None
    return sorted(found)


def made_text(rng, n):
    """Words from a small vocabulary, with pieces repeated up to ten times."""
    words = []
    while len(words) < n:
        piece = [rng.choice("abAB") for _ in range(rng.choice([1, 1, 2, 3, 5, 8, 13, 40]))]
        words += piece * rng.choice([1, 1, 2, 4, 5, 10]) + piece[:rng.randrange(len(piece))]
    return words[:n]


@pytest.mark.parametrize("tile_words", [32, 64, 1 << 18])
def test_finds_the_runs_that_trying_everything_finds(spark, documents, tile_words):
    rng = random.Random(tile_words)
    texts = {i: made_text(rng, rng.choice([3, 5, 6, 7, 30, 90, 200, 400])) for i in range(60)}
    texts |= {100: ["x"] * 500, 101: ["x", "y"] * 150 + ["z"], 102: [str(i % 60) for i in range(400)]}
    found = {}
    for r in find_runs(documents([(i, " ".join(t)) for i, t in texts.items()]), tile_words).collect():
        found.setdefault(r["doc_id"], []).append((r["start"], r["length"], r["period"]))
    for i, words in texts.items():
        assert sorted(found.get(i, [])) == every_run(words), i


def test_tiles_overlap_and_cover_all_words():
    for n in (0, 3, 31, 32, 100, 5000):
        octaves = {}
        for (start, end), own in tiles(n, 64).items():
            for octave in own:
                octaves.setdefault(octave, []).append((start, end))
        assert sorted(octaves) == list(range((n // 4).bit_length()))
        for octave, own in ((o, sorted(t)) for o, t in octaves.items()):
            assert own[0][0] == 0 and own[-1][1] == n
            assert all(b[0] <= a[1] - (8 << octave) for a, b in zip(own, own[1:]))


def test_collapsed_texts_of_odd_rows(spark, documents):
    docs = documents([(1, None), (2, ""), (3, " \n "), (4, "so  so so\tso so so no"), (4, "so  so so\tso so so no"), (4, "just\none"),
                      (None, "a b a b a b a b a b"), (6, "So so So so So so So so"), (7, "one\x85two é é é é é é")])
    got = sorted((str(r["doc_id"]), r["collapsed"], [tuple(x) for x in r["runs"]]) for r in collapse_runs(docs).collect())
    assert got == sorted([
        ("1", "", []), ("2", "", []), ("3", "", []), ("4", "so no", [(0, 6, 1)]), ("4", "so no", [(0, 6, 1)]), ("4", "just one", []),
        ("None", "a b", [(0, 10, 2)]), ("6", "So so", [(0, 8, 2)]), ("7", "one\x85two é", [(1, 6, 1)])])


def test_the_most_repeated_run_is_reported(spark, documents):
    text = " ".join(["a b c"] * 5 + ["x"] * 6 + ["d e"] * 12)
    rows = run_report(documents([(1, text), (2, "none")])).collect()
    got = {r["doc_id"]: tuple(r)[1:6] for r in rows}
    assert got == {1: (3, 21, 24, 2, 12000), 2: (0, None, None, None, None)}


def test_no_documents(spark, documents):
    assert run_report(documents([])).collect() == []


def test_a_very_long_run(spark, documents):
    rng = np.random.default_rng(3)
    piece = " ".join(map(str, rng.integers(0, 1000, 30_000).tolist()))
    found = find_runs(documents([(1, "start " + " ".join([piece] * 20) + " end")])).collect()
    assert [tuple(r)[2:] for r in found] == [(1, 600_000, 30_000)]
