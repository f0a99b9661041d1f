"""Visits, moves, page scores and sets, funnels and address blocks against plain versions.

All hits, events and ranges are made up for the test.
"""

from __future__ import annotations

import datetime as dt
import ipaddress
import itertools
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from logscope.operators import audience, pages, sequences
from logscope.operators.address_blocks import address_blocks
from logscope.plans import events
from logscope.plans import reference_sql as sql
from tests.conftest import duck_rows, plan_text, rows_of

START = dt.datetime(2026, 3, 1)


def written(seconds: int) -> str:
    return str(START + dt.timedelta(seconds=seconds))


@pytest.fixture(scope="module")
def hits():
    """Hits of which one address sends half, some at the very same time, some just at the gap."""
    rng = random.Random(3)
    rows, at = [], 0
    for i in range(900):
        at += rng.choice([0, 1, 60, 600, 1799, 1800, 1801, 9000])
        rows.append((1 if rng.random() < 0.5 else rng.randint(2, 9), at, f"/{rng.randint(0, 6)}", rng.choice("ab"), i))
    rows += [(5, 100, "/alone", "a", 10_000), (5, 100, "/alone", "a", 10_000)]
    rng.shuffle(rows)
    return rows


def frame(spark, hits):
    rows = [(ip, written(at), page, file, line) for ip, at, page, file, line in hits]
    rows += [(1, "2026-02-30 00:00:00", "/bad", "a", 1), (1, "", "/bad", "a", 2), (1, None, None, "a", 3)]
    return spark.createDataFrame(rows, "ip_num long, time string, page string, log_file string, line_no long")


def by_client(hits):
    clients = defaultdict(list)
    for ip, at, page, file, line in hits:
        clients[ip].append((at, file, line, page))
    return {ip: sorted(rows) for ip, rows in clients.items()}


def test_visits(spark, hits):
    want = []
    for ip, rows in by_client(hits).items():
        visit = [rows[0]]
        for row in [*rows[1:], (1e12,)]:
            if row[0] - visit[-1][0] > 1800:
                want.append((ip, written(visit[0][0]), written(visit[-1][0]), len(visit), len({r[3] for r in visit})))
                visit = []
            visit.append(row)
    assert sorted(map(tuple, sequences.visits(frame(spark, hits)).collect())) == sorted(want)


def test_a_busy_address_is_spread_over_its_hours(spark, hits):
    plan = plan_text(sequences.visits(frame(spark, hits)))
    for line in plan.splitlines():
        if "Exchange hashpartitioning(ip_num" in line:
            assert "_hour" in line or "_visit" in line or "coalesce" in line.lower() or "ENSURE_REQUIREMENTS" in line
    assert "Window" in plan and "SinglePartition" not in plan


def test_moves_and_page_scores(spark, hits):
    moves = Counter()
    for rows in by_client(hits).values():
        moves.update((a[3], b[3]) for a, b in zip(rows, rows[1:]) if b[0] - a[0] <= 1800 and a[3] != b[3])
    table = frame(spark, hits)
    found = sequences.page_moves(table)
    assert {(r["source"], r["target"]): r["n"] for r in found.collect()} == moves
    names = sorted({h[2] for h in hits})
    n = len(names)
    matrix = np.zeros((n, n))
    for (a, b), times in moves.items():
        matrix[names.index(b), names.index(a)] = times
    sums = matrix.sum(axis=0)
    matrix = np.where(sums > 0, matrix / np.maximum(sums, 1), 1 / n)
    exact = np.linalg.solve(np.eye(n) - 0.85 * matrix, np.full(n, 0.15 / n))
    got = {r["page"]: r for r in pages.page_importance(sequences.timed_hits(table), found).collect()}
    assert sorted(got) == names
    for name, score in zip(names, exact):
        assert got[name]["score"] == pytest.approx(score, rel=1e-4)
        assert got[name]["moves_in"] == sum(t for (_, b), t in moves.items() if b == name)


def test_scores_of_a_slow_chain(spark):
    """A ring that hardly mixes needs many rounds."""
    moves = spark.createDataFrame([("a", "b", 1), ("b", "a", 1), ("c", "a", 1)], "source string, target string, n long")
    got = {r["page"]: r["score"] for r in pages.page_importance(spark.createDataFrame([("a",), ("b",), ("c",)], "page string"), moves).collect()}
    matrix = np.array([[0, 1, 1], [1, 0, 0], [0, 0, 0]])
    exact = np.linalg.solve(np.eye(3) - 0.85 * matrix, np.full(3, 0.05))
    assert [got[p] for p in "abc"] == pytest.approx(exact.tolist(), rel=1e-4)


def test_page_sets(spark):
    rng = random.Random(9)
    seen = {client: {f"/{min(int(rng.expovariate(0.3)), 12)}" for _ in range(rng.randint(1, 9))} for client in range(600)}
    rows = [(c, p) for c, some in seen.items() for p in some for _ in range(rng.randint(1, 2))]
    counts = Counter(s for some in seen.values() for k in range(2, len(some) + 1) for s in itertools.combinations(sorted(some), k))
    for per_thousand in (2, 40):
        least = max(2, -(-len(seen) * per_thousand // 1000))
        got = pages.pages_seen_together(spark.createDataFrame(rows, "ip_num long, page string"), per_thousand)
        assert dict(map(tuple, got.collect())) == {"|".join(s): n for s, n in counts.items() if n >= least}
    single = spark.createDataFrame([(1, "a"), (1, "b")], "ip_num long, page string")
    assert pages.pages_seen_together(single).count() == pages.pages_seen_together(single.where("false")).count() == 0


def test_address_blocks(spark):
    rng = random.Random(7)
    rules = [("p", a, a + rng.choice([0, 1, 5, 300, 70_000, 1 << 20])) for a in (rng.randrange(1 << 24) for _ in range(150))]
    rules += [("q", 0, 1 << 40), ("r", 9, 3), ("r", -5, 0), ("", 65_536, 131_071), ("", 131_072, 196_607), ("", 196_608, 262_143),
              ("", 262_144, 262_144), (None, (1 << 32) - 1, 1 << 32), ("p", *[1 << 25] * 2), ("p", *[1 << 25] * 2)]
    want = set()
    for province in {r[0] for r in rules}:
        spans = [(max(a, 0), min(b, (1 << 32) - 1)) for p, a, b in rules if p == province and max(a, 0) <= min(b, (1 << 32) - 1)]
        nets = [n for a, b in spans for n in ipaddress.summarize_address_range(*map(ipaddress.IPv4Address, (a, b)))]
        want |= {(province, int(n.network_address), n.prefixlen, str(n)) for n in ipaddress.collapse_addresses(nets)}
    got = address_blocks(spark.createDataFrame(rules, "province string, start_num long, end_num long")).collect()
    assert len(got) == len(want) and set(map(tuple, got)) == want


def test_audience_overlap_is_close(spark, sf001):
    _, want = duck_rows(sql.AUDIENCE_OVERLAP, sf001)
    exact = {row[:2]: row[2:] for row in want}
    got = {tuple(r)[:2]: tuple(r)[2:] for r in events.audience_overlap(spark, sf001).collect()}
    assert got.keys() == exact.keys()
    assert all(abs(a - b) <= 0.03 * sum(exact[pair]) for pair in exact for a, b in zip(got[pair], exact[pair]))


def test_large_audiences_are_estimated(spark):
    uses = spark.range(400_000).selectExpr("explode(array('a', if(id % 4 = 0, 'b', 'a'), if(id > 350000, 'c', 'a'))) AS app", "id AS device")
    got = {(r["app_a"], r["app_b"]): tuple(r)[2:] for r in audience.audience_overlap(uses).collect()}
    assert got["a", "b"] == pytest.approx((100_000, 300_000, 0), abs=12_000)
    assert got["b", "c"] == pytest.approx((12_500, 87_500, 37_499), abs=4_000)


def test_spend_curve_over_several_ranges(spark):
    rows = [(f"d{i % 500}", float(i % 7 + 1), 1, 1, 1, 0.0) for i in range(4000)]
    rows += [("d1", float("nan"), 1, 1, 1, 0.0), ("d1", None, 1, 1, 1, 0.0), ("", 5.0, 1, 1, 1, 0.0), (None, 5.0, 1, 1, 1, 0.0), ("x", 9.0, 1, 1, 0, 0.0)]
    log = spark.createDataFrame(rows, "uuid string, winprice double, iseffective int, isbilling int, iswin int, adpayment double")
    got = sorted(audience.spend_curve(log.selectExpr("*", "1 AS isbid", "1 AS adorderid", "1 AS adplatformproviderid",
                                                     "1 AS requestmode")).collect(), key=lambda r: r["spend_rank"])
    spent = Counter()
    for uuid, price, *_ in rows[:4000]:
        spent[uuid] += price / 1000
    order = sorted(spent, key=lambda d: (-round(spent[d], 6), d))
    assert [r["uuid"] for r in got] == order and [r["spend_rank"] for r in got] == list(range(1, 501))
    shares = np.cumsum([spent[d] for d in order]) / sum(spent.values())
    assert [r["spend_share"] for r in got] == pytest.approx(shares.tolist()) and got[-1]["spend_share"] == 1


def test_sequences_over_ties_and_nulls(spark, tmp_path):
    rng = random.Random(11)
    times = [START + dt.timedelta(hours=rng.randint(0, 70), microseconds=rng.randint(0, 2)) for _ in range(700)]
    rows = [(i % 600, None if rng.random() < 0.05 else 1 if rng.random() < 0.5 else rng.randint(2, 9),
             None if rng.random() < 0.05 else at, rng.choice(["view", "click", "purchase", "error", "Click"]),
             float(i), rng.choice([None, "", "é", "z"])) for i, at in enumerate(times)]
    table = spark.createDataFrame(rows, "event_id long, user_id long, ts timestamp_ntz, event_type string, value double, props string")
    table.coalesce(1).write.parquet(str(tmp_path / "parts"))
    part = next((tmp_path / "parts").glob("part-*"))
    (tmp_path / "tables").mkdir()
    part.rename(tmp_path / "tables" / "events.parquet")
    for job, statement in ((events.ordered_ad_funnel, sql.ORDERED_AD_FUNNEL), (events.purchase_last_click, sql.PURCHASE_LAST_CLICK)):
        assert rows_of(job(spark, str(tmp_path / "tables"))) == duck_rows(statement, str(tmp_path / "tables"))[1]
