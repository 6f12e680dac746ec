"""Causes, trends and summaries against direct computation over rows made up for the test."""

from __future__ import annotations

import datetime as dt
import math
import random
from collections import Counter, defaultdict
from decimal import Decimal
from fractions import Fraction
from itertools import combinations, product
from statistics import median

import pytest

from cohortlab.operators import activity as A
from cohortlab.operators import diagnostics as D
from cohortlab.operators import engagement as N
from cohortlab.operators import experiments as E
from cohortlab.operators import rewards as W
from cohortlab.operators import segments as G
from cohortlab.operators import staging as S
from cohortlab.operators import summaries as M
from cohortlab.operators import survival as V

SEGMENTS = "signup_month date, acquisition_channel string, platform string, activated_7d boolean, users bigint, retained_users bigint"
USERS = "user_id bigint, signup_date date, acquisition_channel string, platform string, region string, activated_7d boolean"
EVENTS = "event_id bigint, user_id bigint, event_ts timestamp_ntz, event_name string"
TXNS = "transaction_id bigint, user_id bigint, transaction_ts timestamp_ntz, amount decimal(12,2), status string"
ATTRIBUTES = ("acquisition_channel", "platform", "activated_7d")
MONTHS = [dt.date(2025, m, 1) for m in (3, 4, 6, 7)]


def p_value(s1, n1, s0, n0):
    q = (s0 + s1) / (n0 + n1)
    return math.erfc(abs(s1 / n1 - s0 / n0) / math.sqrt(q * (1 - q) * (1 / n0 + 1 / n1)) / math.sqrt(2)) if 0 < q < 1 else 1.0


def root_causes(rows):
    """All segments of all months, tried one by one."""
    out = set()
    for before, month in ((a, b) for a, b in zip(MONTHS, MONTHS[1:]) if b.month == a.month + 1):
        cells = {m: {r[1:4]: r[4:] for r in rows if r[0] == m} for m in (before, month)}

        def counts(choose):
            return [sum(v[i] for k, v in cells[m].items() if choose(k)) for m in (month, before) for i in (0, 1)]

        def dropped(c):
            return c[0] > 0 and c[2] > 0 and Fraction(c[1], c[0]) - Fraction(c[3], c[2]) <= Fraction(-2, 100)

        keys, causes = {*cells[before], *cells[month]}, []
        for fixed in (x for n in range(4) for x in combinations(range(3), n)):
            for values in {tuple(k[i] for i in fixed) for k in keys}:
                inside = lambda k: all(k[i] == v for i, v in zip(fixed, values))
                c = counts(inside)
                rest = [counts(lambda k: inside(k) and k[i] != v) for i in range(3) if i not in fixed for v in {k[i] for k in keys if inside(k)}]
                if dropped(c) and p_value(c[1], c[0], c[3], c[2]) < 0.001 and all(map(dropped, rest)):
                    causes.append((dict(zip(fixed, values)), c))
        for own, c in causes:
            if not any(other != own and other.items() <= own.items() for other, _ in causes):
                out.add((month, "+".join(ATTRIBUTES[i] for i in own), *(own.get(i) for i in range(3)), *c))
    return out


@pytest.mark.parametrize("seed", range(6))
def test_root_cause(spark, seed):
    rng = random.Random(seed)
    worse = [(m, {i: rng.choice(values) for i, values in enumerate((["a", "b", None], ["x", "y"], [True, False, None])) if rng.random() < 0.5})
             for m in MONTHS for _ in range(2)]
    rows = []
    for month, *key in product(MONTHS, ["a", "b", None], ["x", "y"], [True, False, None]):
        if rng.random() < 0.9:
            n = rng.randint(100, 4000)
            rate = 0.3 - 0.15 * any(m == month and all(key[i] == v for i, v in own.items()) for m, own in worse)
            rows.append((month, *key, n, round(n * rate)))
    found = [tuple(r) for r in D.retention_root_cause(spark.createDataFrame(rows, SEGMENTS)).collect()]
    assert {r[:9] for r in found} == root_causes(rows) and len(found) == len({r[:9] for r in found})


def test_limits_are_decided_on_whole_counts(spark):
    """A fall of exactly two points alerts, a lift of exactly one point may launch, and equal contributions tie."""
    seg = spark.createDataFrame([(dt.date(2025, 1, 1), "a", "x", True, 10_000, 3000), (dt.date(2025, 2, 1), "a", "x", True, 10_000, 2800),
                                 (dt.date(2025, 1, 1), "b", "x", True, 10_000, 3000), (dt.date(2025, 2, 1), "b", "x", True, 10_000, 2801)], SEGMENTS)
    assert {r.acquisition_channel: r.alert for r in D.retention_alerts(seg).collect()} == {"a": True, "b": False}
    seg = spark.createDataFrame([(dt.date(2025, 1, 1), "b", "x", True, 10, 0), (dt.date(2025, 1, 1), "a", "x", True, 10, 2),
                                 (dt.date(2025, 2, 1), "b", "x", True, 15, 6), (dt.date(2025, 2, 1), "a", "x", True, 15, 9)], SEGMENTS)
    assert [r.acquisition_channel for r in D.retention_contribution(seg).orderBy("rank").collect()] == ["a", "b"]
    rows = [(u, "e", arm, int(u % 100 < share), 0, Decimal(0)) for arm, share in (("control", 28), ("treatment", 29)) for u in range(100_000)]
    readout = spark.createDataFrame(rows, "user_id bigint, experiment_id string, variant string, retained_7d int, transactions_7d bigint, gtv_7d decimal(38,2)")
    row = E.guardrail_decision(E.arm_moments(readout)).first()
    assert (row.base_decision, row.decision) == ("Launch", "Launch")


def made_up(seed=2):
    """Users with events and payments around their signup, repeated and dirty rows included."""
    rng = random.Random(seed)
    day = lambda a, b: dt.date(2025, 1, 1) + dt.timedelta(days=rng.randint(a, b))
    users = [(u, rng.choice([day(0, 420), day(0, 420), None]) if u % 9 == 0 else day(0, 420), rng.choice(["a", "b", None]), rng.choice("xy"), "r", None) for u in range(120)]
    at = lambda a, b: dt.datetime.combine(day(a, b), dt.time(rng.randint(0, 23)))
    events = [(i, rng.choice([None, *range(125)]), at(-20, 460), rng.choice(["app_open", "APP_OPEN", "scan", None])) for i in range(3000)]
    txns = [(i, rng.randrange(125), at(-20, 460), rng.choice([None, Decimal(rng.randint(-500, 30000)) / 100]),
             rng.choice(["completed", "COMPLETED", "failed"])) for i in range(900)]
    return users, events + events[:200], txns + txns[:90]


@pytest.fixture(scope="module")
def staged(spark):
    users, events, txns = (spark.createDataFrame(rows, schema) for rows, schema in zip(made_up(), (USERS, EVENTS, TXNS)))
    return S.stage_users(users), events, S.stage_transactions(txns)


def test_activation_survival(staged):
    users, _, txns = made_up()
    end = dt.date(2026, 3, 30)
    waits = defaultdict(list)
    for u, signup, channel, platform, *_ in users:
        if signup and signup <= end:
            paid = [t[2].date() for t in txns if t[1] == u and t[4].lower() == "completed" and signup <= t[2].date() <= end]
            waits[channel, platform].append(((min(paid, default=end) - signup).days, bool(paid)))
    expected = {}
    for group, own in waits.items():
        share = 1.0
        for day in sorted({d for d, paid in own if paid}):
            risk, paying = sum(d >= day for d, _ in own), sum(paid and d == day for d, paid in own)
            share *= 1 - paying / risk
            expected[*group, day] = risk, paying, pytest.approx(share, abs=1e-12)
    assert {tuple(r[:3]): tuple(r[3:]) for r in V.activation_survival(staged[0], staged[2], "2026-03-30").collect()} == expected


def test_segment_transitions(staged):
    """Each snapshot equals the segments computed for it alone, from the facts known by then."""
    users, events, txns = staged
    found = {tuple(r[:3]): r.users for r in G.segment_transitions(users, events, txns).collect()}
    before, expected = {}, Counter()
    for i in range(14):
        end = dt.date(2025 + i // 12, i % 12 + 1, 28) + dt.timedelta(days=4)
        end -= dt.timedelta(days=end.day)
        known = A.user_activity(users.where(f"signup_date <= DATE '{end}'"), A.user_event_rollup(S.stage_events(events).where(f"event_date <= DATE '{end}'")),
                                A.user_transaction_rollup(txns.where(f"transaction_date <= DATE '{end}'")))
        now = {r.user_id: r.lifecycle_segment for r in G.user_segments(known, end.isoformat()).select("user_id", "lifecycle_segment").collect()}
        expected += Counter((end, before.get(u), s) for u, s in now.items())
        before = now
    assert found == dict(expected)


def test_audience_overlap(staged):
    users, events, _ = made_up()
    channel = {u[0]: u[2] for u in users}
    active = defaultdict(set)
    for _, u, at, name in events:
        if u in channel and (name or "").lower() == "app_open":
            active[channel[u], at.date().replace(day=1)].add(u)
    expected = {(c, a, b): (len(x | y), len(x & y), len(x - y), len(y - x)) for (c, a), x in active.items() for (d, b), y in active.items() if c == d and a < b}
    found = M.audience_overlap(M.monthly_audiences(*staged[:2])).collect()
    assert {tuple(r[:3]): tuple(r[3:]) for r in found} == expected  # small sets are exact


def test_transaction_value_quantiles(staged):
    users, _, txns = made_up()
    cohort = {u[0]: (u[1] and u[1].replace(day=1), u[2]) for u in users}
    values = defaultdict(list)
    for _, u, _, amount, status in {*txns}:
        if u in cohort and amount is not None and status.lower() == "completed":
            values[cohort[u]].append(float(amount))
    found = {tuple(r[:2]): r for r in M.transaction_value_quantiles(M.daily_payment_values(staged[0], staged[2])).collect()}
    assert found.keys() == values.keys()
    for key, own in values.items():
        assert found[key].payments == len(own)
        for q, value in zip((0.5, 0.75, 0.95), found[key][3:]):
            assert sum(v < value for v in own) <= (q + 0.01) * len(own) and sum(v <= value for v in own) >= (q - 0.01) * len(own)


def test_activity_anomalies(spark):
    rng = random.Random(5)
    days = [(dt.date(2025, 1, 1) + dt.timedelta(days=i), 0 if i == 90 else 100 + 10 * (i % 7) + rng.randint(0, 4)) for i in range(120)]
    found = N.activity_anomalies(spark.createDataFrame(days, "activity_date date, dau bigint")).orderBy("activity_date").collect()
    for i, row in enumerate(found):
        base = [days[i - 7 * k][1] for k in range(1, 9)] if i >= 56 else None
        usual = base and median(base)
        apart = base and median(abs(x - usual) for x in base)
        assert tuple(row)[:4] == (*days[i], usual, apart) and row.anomaly == (abs(days[i][1] - usual) > 8 * apart if base else None)
    assert found[90].anomaly


def test_points_aging(spark):
    rng = random.Random(6)
    kinds = ["earned", " Bonus", "redeemed", "EXPIRED ", "other", None]
    rows = [(i, rng.randrange(8), None, dt.datetime(2025, rng.randint(1, 12), rng.randint(1, 28)), rng.randint(-20, 200), rng.choice(kinds)) for i in range(200)]
    ledger = spark.createDataFrame(rows + rows[:20], "reward_id bigint, user_id bigint, transaction_id bigint, reward_ts timestamp_ntz, points int, reward_type string")
    expected = {}
    for user in range(8):
        effects = [(r[3], r[4] * (1 if r[5].strip().lower() in W.CREDITS else -1)) for r in rows
                   if r[1] == user and r[3].date() <= dt.date(2025, 11, 15) and (r[5] or "").strip().lower() in (*W.CREDITS, *W.DEBITS)]
        debit = -sum(e for _, e in effects if e < 0)
        for at, credit in sorted(e for e in effects if e[1] > 0):  # each debit uses the oldest credits
            used = min(debit, credit)
            debit -= used
            if credit > used:
                month = user, at.date().replace(day=1)
                expected[month] = expected.get(month, 0) + credit - used
    assert {tuple(r[:2]): r[2] for r in W.points_aging(ledger, "2025-11-15").collect()} == expected


def test_kpi_change_drivers(spark):
    rng = random.Random(7)
    rows = [(rng.choice([None, dt.date(2025, rng.choice([1, 2, 4, 5]), 9)]), rng.choice(["a", "b", None]), rng.choice("xy"),
             rng.random() < 0.4, rng.randint(0, 2), int(rng.random() < 0.3), int(rng.random() < 0.2)) for _ in range(150)]
    facts = spark.createDataFrame(rows, "signup_date date, acquisition_channel string, platform string, transaction_activated_7d boolean, "
                                        "completed_transactions bigint, retained_d7 int, retained_d30 int")
    found = {tuple(r[:4]): tuple(r[4:]) for r in D.kpi_change_drivers(facts).collect()}
    kpis = {"activation_rate": lambda r: r[3], "transaction_conversion": lambda r: r[4] > 0, "d7_retention": lambda r: r[5], "d30_retention": lambda r: r[6]}
    expected = {}
    for month, (kpi, value) in product((2, 5), kpis.items()):
        months = [[r for r in rows if r[0] and r[0].month == m] for m in (month - 1, month)]
        whole = [sum(map(value, own)) / len(own) for own in months]
        for segment in {r[1:3] for own in months for r in own}:
            part = [[r for r in own if r[1:3] == segment] for own in months]
            w = [len(p) / len(own) for p, own in zip(part, months)]
            r = [sum(map(value, p)) / len(p) if p else None for p in part]
            r = [r[0] if r[0] is not None else r[1], r[1] if r[1] is not None else r[0]]
            expected[dt.date(2025, month, 1), kpi, *segment] = pytest.approx(
                ((r[1] - r[0]) * sum(w) / 2, (w[1] - w[0]) * (sum(r) - sum(whole)) / 2, whole[1] - whole[0]), abs=1e-12)
    assert found == expected
    for month, kpi in product((2, 5), kpis):
        own = [v for k, v in found.items() if k[:2] == (dt.date(2025, month, 1), kpi)]
        assert sum(a + b for a, b, _ in own) == pytest.approx(own[0][2])
