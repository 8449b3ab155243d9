"""Repairs of small conversations made up for the tests, against trying every edit."""

import hashlib
import random
import re
from itertools import product

import pytest

from tidemark.llm import conversations
from tidemark.llm.conversations import chain_blocks, repair_report, solve_block, steps

ROWS = "conv_id bigint, turn int, role string, text string, note string"
SOUND = re.compile(r"(s?(ua)+)?")


def every_repair(rows):
    """Cost and letters of the best repair of (initial, fault) rows, found by trying all lists
    of edits with up to two inserts before each row and at the end."""
    gaps = ["", "u", "a", "ua", "au"]
    found = []
    for inserts in product(gaps, repeat=len(rows) + 1):
        for choice in product("DKua", repeat=len(rows)):
            cost, letters, roles = 0, "", ""
            for new, edit, (initial, fault) in zip(inserts, choice, rows):
                cost, letters, roles = cost + 3 * len(new), letters + "I" * len(new), roles + new
                if edit == "D":
                    cost, letters = cost + 4, letters + "D"
                    continue
                if fault in ("blank", "duplicate"):
                    break
                cost += (3 if edit in "ua" else 0) + (3 if fault == "truncated" else 0)
                letters, roles = letters + ("K" if edit == "K" else "R"), roles + (initial if edit == "K" else edit)
            else:
                cost, letters, roles = cost + 3 * len(inserts[-1]), letters + "I" * len(inserts[-1]), roles + inserts[-1]
                if SOUND.fullmatch(roles):
                    found.append((cost, letters))
    return min(found)


def random_rows(rng, n):
    return [(rng.choice("suuaa-"), rng.choice(["", "", "", "blank", "duplicate", "truncated"])) for _ in range(n)]


@pytest.mark.parametrize("n", [0, 1, 2, 3])
def test_cheapest_edits_are_the_best_of_all(n):
    rng = random.Random(n)
    for _ in range(12):
        rows = random_rows(rng, n)
        assert chain_blocks([solve_block(rows)] if rows else [], n) == every_repair(rows)


def test_blocks_give_the_same_repair_as_one_piece():
    rng = random.Random(5)
    for n in (7, 40):
        for _ in range(20):
            rows = random_rows(rng, n)
            for size in (1, 3):
                blocks = [solve_block(rows[i:i + size]) for i in range(0, n, size)]
                assert chain_blocks(reversed(blocks), n) == chain_blocks([solve_block(rows)], n)


def report(spark, rows, ids):
    got = repair_report(spark.createDataFrame([(*r, "extra") for r in rows], ROWS), spark.createDataFrame([(i,) for i in ids], "conv_id bigint"))
    return {r["conv_id"]: r for r in got.collect()}


def digest(*lines):
    return hashlib.sha256("\n".join(lines).encode()).hexdigest()


def test_report_of_odd_conversations(spark, monkeypatch):
    monkeypatch.setattr(conversations, "BLOCK_ROWS", 2)
    rows = [
        (1, 0, "system", "Be brief."), (1, 1, "user", "Hello?"), (1, 2, "assistant", "Yes."),
        (2, 0, "user", "Hello?"), (2, 0, "user", "Hello?"), (2, 1, "assistant", "Yes"), (2, 5, "user", " \t"),
        (3, None, None, None), (3, None, "user", "So."), (3, 4, "tool", "It is."),
        (None, 7, "user", "x" * 200_000 + "."),
        (5, 2, "assistant", "Late."), (5, 1, "user", "Early."),
    ]
    got = report(spark, rows, [1, 2, 3, None, 4, 5, 5])
    fields = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit")
    assert {k: tuple(r[f] for f in fields) for k, r in got.items()} == {
        1: (0, 0, 0, 0, 0, 0, "KKK"),
        2: (3, 1, 1, 1, 1, 11, "KDKD"),
        3: (0, 1, 0, 0, 2, 7, "DKR"),
        None: (0, 0, 0, 0, 0, 3, "KI"),
        4: (0, 0, 0, 0, 0, 0, ""),
        5: (0, 0, 0, 0, 0, 0, "KK"),
    }
    assert got[1]["repaired_sha256"] == digest("system:Be brief.", "user:Hello?", "assistant:Yes.")
    assert got[2]["repaired_sha256"] == digest("user:Hello?", "assistant:Yes")
    assert got[3]["repaired_sha256"] == digest("user:So.", "assistant:It is.")
    assert got[None]["repaired_sha256"] == digest("user:" + "x" * 200_000 + ".", "assistant:")
    assert got[4]["repaired_sha256"] == digest()


def test_no_rows(spark):
    assert report(spark, [], []) == {}
    assert report(spark, [], [9])[9]["audit"] == ""


def test_steps_name_rows_and_new_roles():
    assert list(steps("KIDR")) == [(0, "K", 1, None), (1, "I", None, "user"), (2, "D", 2, None), (3, "R", 3, "assistant")]


def test_one_conversation_of_many_rows(spark):
    rows = [(1, i, "user" if i % 2 == 0 else "assistant", f"Line {i}.") for i in range(3001)]
    got = report(spark, rows, [1])[1]
    assert (got["cost"], got["audit"]) == (3, "K" * 3000 + "KI")
