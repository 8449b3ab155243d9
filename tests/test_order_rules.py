"""Order-sensitive operators against plain Python loops of their rules, on small
made-up inputs with ties, equal times, nulls and long runs."""

import random

import pytest

from tidemark.operators import changelog, patterns


def _logins(seed, users=3, n=120, start=1000):
    """Random login attempts, made up for the test."""
    rng = random.Random(seed)
    rows, t = [], start
    for seq in range(n):
        t += rng.choice([0, 0, 1, 1, 2, 3, 5])
        result = rng.choice(["fail", "fail", "fail", "success", "FAIL", None])
        rows.append((seq * 10, rng.randrange(users), f"10.0.0.{rng.randrange(4)}", result, t))
    rng.shuffle(rows)
    return rows


def burst_loop(rows, within=2):
    """Timers fire in time order; each flushes buffered failures at or before it."""
    out = []
    by_user = {}
    for r in rows:
        if r[3] == "fail":
            by_user.setdefault(r[1], []).append(r)
    for user, fails in by_user.items():
        fails.sort(key=lambda r: (r[4], r[0]))
        timers = sorted({r[4] + within for r in fails})
        i = 0
        for timer in timers:
            flushed = []
            while i < len(fails) and fails[i][4] <= timer:
                flushed.append(fails[i])
                i += 1
            if len(flushed) >= 2:
                first = flushed[0]
                out.append((user, first[0], first[2], first[4], len(flushed)))
    return sorted(out)


def pairs_loop(rows, within=2):
    out = []
    by_user = {}
    for r in rows:
        by_user.setdefault(r[1], []).append(r)
    for user, rs in by_user.items():
        rs.sort(key=lambda r: (r[4], r[0]))
        i = 1
        while i < len(rs):
            a, b = rs[i - 1], rs[i]
            if a[3] == "fail" and b[3] == "fail" and b[4] - a[4] < within:
                out.append((a[0], b[0], user, a[2], b[2], b[3]))
                i += 2
            else:
                i += 1
    return sorted(out)


SCHEMA = "seq BIGINT, user_id INT, ip STRING, result STRING, time BIGINT"


@pytest.mark.parametrize("seed", range(4))
def test_login_fail_burst_matches_timer_loop(spark, seed):
    rows = _logins(seed)
    got = patterns.login_fail_burst(spark.createDataFrame(rows, SCHEMA)).select("user_id", "seq", "ip", "time",
                                                                                  "fail_count")
    assert sorted(tuple(r) for r in got.collect()) == burst_loop(rows)


def test_login_fail_burst_example_from_the_rule(spark):
    # made-up failures at 0, 1, 3 and 4 s alert once, for the one at 0 with count 2
    rows = [(1, 7, "a", "fail", 100), (2, 7, "b", "fail", 101), (3, 7, "c", "fail", 103), (4, 7, "d", "fail", 104)]
    got = patterns.login_fail_burst(spark.createDataFrame(rows, SCHEMA)).collect()
    assert [(r.seq, r.fail_count) for r in got] == [(1, 2)]


@pytest.mark.parametrize("seed", range(4))
def test_login_fail_pairs_matches_greedy_scan(spark, seed):
    rows = _logins(seed)
    got = patterns.login_fail_pairs(spark.createDataFrame(rows, SCHEMA))
    assert sorted(tuple(r) for r in got.collect()) == pairs_loop(rows)


@pytest.mark.parametrize("seed", range(2))
def test_split_scans_match_the_loops(spark, seed, monkeypatch):
    # ranges of ten rows: every user is split, runs and bursts cross range edges, and the
    # times cross a look-back bucket edge (at 2048 s)
    from tidemark.operators import scan
    monkeypatch.setattr(scan, "DEFAULT_ROWS_PER_RANGE", 10)
    rows = _logins(seed, users=2, n=150, start=1950)
    df = spark.createDataFrame(rows, SCHEMA)
    assert sorted(tuple(r) for r in patterns.login_fail_pairs(df).collect()) == pairs_loop(rows)
    bursts = patterns.login_fail_burst(df).select("user_id", "seq", "ip", "time", "fail_count")
    assert sorted(tuple(r) for r in bursts.collect()) == burst_loop(rows)


def test_four_close_failures_give_two_pairs(spark):
    # made-up failures of one user, two at each of two seconds
    rows = [(1, 1, "a", "fail", 10), (2, 1, "b", "fail", 10), (3, 1, "c", "fail", 11), (4, 1, "d", "fail", 11)]
    got = patterns.login_fail_pairs(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((r.start_seq, r.next_seq) for r in got) == [(1, 2), (3, 4)]


@pytest.mark.parametrize("seed", range(3))
def test_top_n_entries_matches_heap_loop(spark, seed):
    rng = random.Random(seed)
    # random scores for two keys, made up for the test
    rows = [(i, rng.choice(["a", "b"]), rng.choice([1, 2, 2, 3, 5, 8, 8, 9])) for i in range(200)]
    expect = []
    seen = {}
    for seq, key, score in rows:
        earlier = seen.setdefault(key, [])
        if sum(1 for s in earlier if s >= score) < 2:
            expect.append(seq)
        earlier.append(score)
    df = spark.createDataFrame(rows, "seq BIGINT, app STRING, score BIGINT")
    got = changelog.top_n_entries(df, ["app"], "score", "seq", 2)
    assert sorted(r.seq for r in got.collect()) == sorted(expect)


def test_expiring_totals_restart_after_the_gap(spark):
    from decimal import Decimal as D
    # made-up orders of one product: a gap of an hour restarts, a late order never does
    rows = [(1, 1, 1, 0, D("1.00")), (2, 1, 1, 1000, None), (3, 1, 1, 3_601_000, D("2.00")),
            (4, 1, 1, 5, D("3.00")), (5, 1, 1, 3_700_000, D("4.00"))]
    df = spark.createDataFrame(rows, "seq BIGINT, member_id BIGINT, product_id BIGINT, finish_time BIGINT, "
                                     "sale DECIMAL(18,2)")
    got = patterns.expiring_totals(df, ["member_id", "product_id"], "sale", "finish_time", "seq")
    assert {r.seq: r.total for r in got.collect()} == {1: D("1.00"), 2: D("1.00"), 3: D("2.00"), 4: D("5.00"),
                                                       5: D("4.00")}
