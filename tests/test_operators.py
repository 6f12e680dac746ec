"""Hand-built boundary cases for the metric operators."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from cohortlab.operators import activity as A
from cohortlab.operators import engagement as N
from cohortlab.operators import experiments as E
from cohortlab.operators import retention as R
from cohortlab.operators import segments as G
from cohortlab.operators import staging as S

USERS = "user_id bigint, signup_date date, acquisition_channel string, platform string, region string, activated_7d boolean"
EVENTS = "event_id bigint, user_id bigint, event_ts timestamp_ntz, event_name string"
TXNS = "transaction_id bigint, user_id bigint, transaction_ts timestamp_ntz, amount decimal(12,2), status string"
ASSIGN = "user_id bigint, experiment_id string, variant string, assigned_at timestamp_ntz"

D = dt.date
T = dt.datetime


def test_stage_users_drops_conflicts_keeps_repeats(spark):
    raw = spark.createDataFrame([
        (1, D(2025, 1, 1), " Organic", "IOS", "South", True),
        (1, D(2025, 1, 1), " Organic", "IOS", "South", True),
        (2, D(2025, 1, 2), "referral", "web", "west", None),
        (2, D(2025, 1, 2), "referral", "ios", "west", None),
        (3, None, None, None, None, None),
        (3, None, None, None, None, None),
    ], USERS)
    got = {r["user_id"]: r for r in S.stage_users(raw).collect()}
    assert set(got) == {1, 3}
    assert got[1]["acquisition_channel"] == " organic" and got[1]["platform"] == "ios"


def test_stage_assignments_drops_reexposure(spark):
    raw = spark.createDataFrame([
        (1, "x", "control", T(2025, 3, 1)), (1, "x", "control", T(2025, 3, 1)),
        (2, "x", "control", T(2025, 3, 1)), (2, "x", "treatment", T(2025, 3, 1, 3)),
        (3, "x", "Control ", T(2025, 3, 1)),
    ], ASSIGN)
    got = sorted((r["user_id"], r["variant"]) for r in S.stage_assignments(raw).collect())
    assert got == [(1, "control"), (3, "Control ")]


def test_rollup_of_delivered_events_takes_copies_off_again(spark):
    # Made-up events around the ends of 64-day spans, before 1970, without user, time or name.
    days = [D(1969, 12, 31), D(1970, 1, 1), D(2025, 3, 4), D(2025, 3, 5), D(2025, 3, 6), D(2025, 5, 8), D(2025, 12, 31)]
    names = ["app_open", "App_Open", "receipt_scan", "offer_click", " app_open", None]
    rows = [(100 * u + i, u or None, T.combine(day, dt.time(i % 24)) if i % 17 else None, names[(i * 5 + u) % 6])
            for u in range(4) for i, day in enumerate(days * 4)]
    raw = spark.createDataFrame(rows + rows[::3] + rows[::6], EVENTS)
    repeated = S.repeated_events(raw)
    assert {(r["event_id"], r["copies"]) for r in repeated.collect()} == {
        (row[0], 1 + (i % 6 == 0)) for i, row in enumerate(rows) if i % 3 == 0}
    got = A.delivered_event_rollup(S.typed_events(raw), repeated)
    expected = A.user_event_rollup(S.stage_events(raw), with_open_dates=True)
    cols = A.EVENT_ROLLUP_COLUMNS
    assert sorted(got.select(cols).collect()) == sorted(expected.select(cols).collect())

    signups = spark.createDataFrame([(d + dt.timedelta(n),) for d in days for n in (-64, -33, -8, -1, 0, 1)], "signup_date date")
    both = got.select("user_id", "open_spans").join(expected.select("user_id", "open_dates"), "user_id").crossJoin(signups)
    flags = both.select(F.array(*R.retention_flags(opened=R.opened_in_spans)).alias("a"), F.array(*R.retention_flags()).alias("b")).collect()
    assert len(flags) == 3 * 42 and all(r["a"] == r["b"] for r in flags)
    assert {f for r in flags for f in r["b"]} == {0, 1}


def activity_of(spark, users, events, txns):
    u = S.stage_users(spark.createDataFrame(users, USERS))
    e = S.stage_events(spark.createDataFrame(events, EVENTS))
    t = S.stage_transactions(spark.createDataFrame(txns, TXNS))
    return A.user_activity(u, A.user_event_rollup(e), A.user_transaction_rollup(t))


def test_transaction_activation_boundaries(spark):
    users = [(1, D(2025, 1, 1), "organic", "ios", "south", False),
             (2, D(2025, 1, 1), "organic", "ios", "south", False),
             (3, D(2025, 1, 1), "organic", "ios", "south", False),
             (4, None, "organic", "ios", "south", False),
             (5, D(2025, 1, 1), "organic", "ios", "south", False)]
    txns = [(10, 1, T(2025, 1, 8, 23, 59), Decimal("5.00"), "failed"),
            (11, 2, T(2025, 1, 9, 0, 0), Decimal("5.00"), "completed"),
            (12, 3, T(2024, 12, 30), None, "pending"),
            (13, 4, T(2025, 1, 2), Decimal("5.00"), "completed")]
    got = {r["user_id"]: r for r in activity_of(spark, users, [], txns).collect()}
    assert got[1]["transaction_activated_7d"] is True
    assert got[2]["transaction_activated_7d"] is False
    assert got[3]["transaction_activated_7d"] is True
    assert got[4]["transaction_activated_7d"] is False
    assert got[5]["transaction_activated_7d"] is False
    assert got[5]["app_open_count"] == 0 and got[5]["gross_transaction_value"] == 0
    assert got[3]["gross_transaction_value"] == 0 and got[3]["completed_transactions"] == 0


def test_banded_retention_counts_once_and_bands(spark):
    users = spark.createDataFrame([(1, D(2025, 1, 1), "organic", "ios", "south", True),
                                   (2, D(2025, 1, 1), "organic", "ios", "south", True)], USERS)
    events = spark.createDataFrame([
        (1, 1, T(2025, 1, 2, 1), "app_open"), (2, 1, T(2025, 1, 2, 5), "APP_OPEN"),
        (3, 1, T(2025, 1, 9), "app_open"), (4, 1, T(2025, 1, 31), " app_open"),
        (5, 2, T(2025, 2, 2, 23, 59), "app_open"), (6, 2, T(2025, 1, 15), "receipt_scan"),
    ], EVENTS)
    got = {r["user_id"]: r for r in R.user_retention(S.stage_users(users),
                                                     A.user_open_dates(events)).collect()}
    assert (got[1]["retained_d1"], got[1]["retained_d7"], got[1]["retained_d14"],
            got[1]["retained_d30"]) == (1, 1, 0, 0)
    assert (got[2]["retained_d1"], got[2]["retained_d14"], got[2]["retained_d30"]) == (0, 0, 1)


def test_readout_window_is_open_at_start_closed_at_end(spark):
    asg = spark.createDataFrame([(1, "x", "control", T(2025, 3, 1, 12)),
                                 (1, "y", "treatment", T(2025, 3, 20, 12)),
                                 (9, "x", "treatment", T(2025, 3, 1))], ASSIGN)
    events = spark.createDataFrame([
        (1, 1, T(2025, 3, 1, 12), "app_open"),
        (2, 1, T(2025, 3, 8, 12), "receipt_scan"),
        (3, 1, T(2025, 3, 8, 12, 0, 0, 1), "app_open"),
        (4, 1, T(2025, 3, 21), "app_open"),
    ], EVENTS)
    txns = S.stage_transactions(spark.createDataFrame([
        (1, 1, T(2025, 3, 1, 12), Decimal("9.00"), "completed"),
        (2, 1, T(2025, 3, 8, 12), Decimal("4.00"), "completed"),
        (3, 1, T(2025, 3, 5), None, "completed"),
        (4, 1, T(2025, 3, 5), Decimal("7.00"), "refunded"),
    ], TXNS))
    out = {(r["user_id"], r["experiment_id"]): r
           for r in E.experiment_readout(S.stage_assignments(asg), events, txns).collect()}
    x = out[(1, "x")]
    assert (x["retained_7d"], x["active_days_7d"], x["transactions_7d"]) == (0, 1, 2)
    assert x["gtv_7d"] == Decimal("4.00")
    y = out[(1, "y")]
    assert (y["retained_7d"], y["active_days_7d"], y["transactions_7d"]) == (1, 1, 0)
    z = out[(9, "x")]
    assert (z["retained_7d"], z["active_days_7d"], z["transactions_7d"], z["gtv_7d"]) == (0, 0, 0, 0)


def test_user_scope_counts_overlapping_windows_twice(spark):
    asg = S.stage_assignments(spark.createDataFrame([
        (1, "x", "control", T(2025, 3, 1)), (1, "y", "control", T(2025, 3, 3))], ASSIGN))
    txns = S.stage_transactions(spark.createDataFrame([
        (1, 1, T(2025, 3, 4), Decimal("5.00"), "completed")], TXNS))
    events = spark.createDataFrame([], EVENTS)
    per = {r["experiment_id"]: r["transactions_7d"]
           for r in E.experiment_readout(asg, events, txns).collect()}
    user = {r["experiment_id"]: r["transactions_7d"]
            for r in E.experiment_readout(asg, events, txns, scope="user").collect()}
    assert per == {"x": 1, "y": 1}
    assert user == {"x": 2, "y": 2}


def test_segment_rules_in_priority_order(spark):
    rows = [
        (1, D(2026, 1, 3), None, None, 0, 0, Decimal("0"), False),
        (2, D(2025, 1, 1), T(2025, 12, 1), 8, 15, 20, Decimal("900"), True),
        (3, D(2025, 1, 1), T(2025, 12, 1), 1, 1, 1, Decimal("500"), False),
        (4, D(2025, 1, 1), T(2025, 12, 1), 1, 12, 1, Decimal("0"), False),
        (5, D(2025, 1, 1), T(2025, 12, 31), 1, 1, 1, Decimal("0"), False),
        (6, D(2025, 1, 1), T(2025, 12, 1), 1, 1, 1, Decimal("0"), False),
        (7, D(2025, 1, 1), None, 0, 0, 0, Decimal("0"), True),
        (8, D(2025, 1, 1), None, 0, 0, 0, Decimal("0"), False),
        (9, None, T(2026, 1, 10), 0, 1, 1, Decimal("0"), False),
    ]
    df = spark.createDataFrame(rows, "user_id bigint, signup_date date, last_app_open_at timestamp_ntz, "
                               "completed_transactions bigint, active_days bigint, app_open_count bigint, "
                               "gross_transaction_value decimal(38,2), transaction_activated_7d boolean")
    got = {r["user_id"]: r["lifecycle_segment"] for r in G.user_segments(df).collect()}
    assert got == {1: "New", 2: "Power User", 3: "High Value", 4: "Highly Engaged", 5: "At Risk",
                   6: "Dormant", 7: "Activated", 8: "Low Engagement", 9: "Low Engagement"}


def brute_force_rolling(open_days, calendar, window):
    out = {}
    for d in calendar:
        out[d] = len({u for u, day in open_days if d - dt.timedelta(days=window - 1) <= day <= d})
    return out


def test_rolling_active_users_against_brute_force(spark):
    import random
    rng = random.Random(7)
    start, end = D(2025, 1, 1), D(2025, 3, 31)
    days = [(u, D(2024, 12, 1) + dt.timedelta(days=rng.randint(0, 140)))
            for u in range(40) for _ in range(rng.randint(0, 12))]
    days.append((7, D(1970, 1, 1)))
    events = spark.createDataFrame(
        [(i, u, dt.datetime.combine(d, dt.time(10)), "app_open") for i, (u, d) in enumerate(days)],
        EVENTS)
    got = N.rolling_active_users(A.user_open_dates(events), start=start.isoformat(),
                                 end=end.isoformat()).collect()
    calendar = [start + dt.timedelta(days=i) for i in range((end - start).days + 1)]
    assert [r["activity_date"] for r in sorted(got, key=lambda r: r["activity_date"])] == calendar
    unique = set(days)
    for w, col in ((1, "dau"), (7, "wau"), (30, "mau")):
        expected = brute_force_rolling(unique, calendar, w)
        assert {r["activity_date"]: r[col] for r in got} == expected


def test_resurrected_needs_a_long_gap_in_the_recent_window(spark):
    users = S.stage_users(spark.createDataFrame(
        [(u, D(2025, 1, 1), "organic", "ios", "south", True) for u in (1, 2, 3, 4)], USERS))
    opens = [(1, D(2025, 11, 1)), (1, D(2026, 1, 5)), (1, D(2026, 1, 10)),
             (2, D(2025, 12, 20)), (2, D(2026, 1, 14)),
             (3, D(2026, 1, 14)),
             (4, D(2025, 11, 1)), (4, D(2026, 1, 16))]
    events = spark.createDataFrame(
        [(i, u, dt.datetime.combine(d, dt.time(9)), "app_open") for i, (u, d) in enumerate(opens)],
        EVENTS)
    got = [(r["user_id"], r["resurrected_on"], r["gap_days"])
           for r in G.resurrected_users(users, A.user_open_dates(events)).collect()]
    assert got == [(1, D(2026, 1, 5), 65)]


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_approx_dau_within_five_percent(spark, scale):
    from cohortlab.plans import jobs
    from tests.conftest import data_root
    import os
    src = os.path.join(data_root(), scale)
    exact = {r["event_date"]: r["dau"] for r in jobs.daily_active_users(spark, src).collect()}
    approx = {r["event_date"]: r["dau_estimate"]
              for r in jobs.approx_daily_active_users(spark, src).collect()}
    assert set(exact) == set(approx)
    for d, n in exact.items():
        assert abs(approx[d] - n) <= 0.05 * n


def test_approx_mau_within_five_percent(spark, sf_small):
    from cohortlab.plans import jobs
    approx = {(r["activity_month"], r["acquisition_channel"], r["platform"]): r["mau_estimate"]
              for r in jobs.approx_monthly_active_users(spark, sf_small).collect()}
    exact = {}
    users = {r["user_id"]: r for r in jobs.stage_users(spark, sf_small).collect()}
    opens = (jobs.stage_events(spark, sf_small).where("event_name = 'app_open' and user_id is not null")
             .select("user_id", "event_date").distinct().collect())
    for o in opens:
        u = users.get(o["user_id"])
        if u is None:
            continue
        k = (o["event_date"].replace(day=1), u["acquisition_channel"], u["platform"])
        exact.setdefault(k, set()).add(o["user_id"])
    assert set(approx) == set(exact)
    for k, ids in exact.items():
        assert abs(approx[k] - len(ids)) <= 0.05 * len(ids)


def test_executive_health_filters_before_counting(spark, odd_dir):
    from cohortlab.operators import kpis as K
    from cohortlab.plans.jobs import Model
    m = Model(spark, odd_dir)
    f = K.executive_filter(start="2025-03-01", end="2025-06-30", platforms=["ios", "android"])
    rows = K.executive_health(m.activity, m.retention, f).collect()
    users = m.users.where(f).count()
    total = [r for r in rows if r["level"] == "all"][0]
    assert total["new_users"] == users
    months = {r["month"] for r in rows if r["level"] == "month"}
    assert months and all(D(2025, 3, 1) <= mth <= D(2025, 6, 1) for mth in months)
    assert {r["platform"] for r in rows if r["level"] == "month_platform"} <= {"ios", "android"}
    for r in rows:
        if r["level"] not in ("all", "month"):
            assert 0 < r["month_share"] <= 1


def test_reload_table_replaces_and_counts(spark):
    import tempfile
    from cohortlab.plans.loads import reload_table
    root = tempfile.mkdtemp(prefix="reload-")
    assert reload_table(spark, spark.range(5), root) == 5
    assert reload_table(spark, spark.range(3), root) == 3
    assert reload_table(spark, spark.range(0), root) == 0
    from cohortlab.sources.versioned import VersionedTable
    t = VersionedTable(spark, root, spark.range(0).schema)
    assert t.versions() == [0, 1, 2] and t.read().count() == 0


def test_readout_against_brute_force_near_window_edges(spark):
    import random
    rng = random.Random(3)
    base = T(2025, 5, 1, 0, 0)
    assigns, events, txns = [], [], []
    for u in range(30):
        for k, exp in enumerate(("a", "b")):
            if rng.random() < 0.8:
                at = base + dt.timedelta(days=rng.randint(0, 10), hours=rng.choice([0, 6, 23]),
                                         minutes=rng.choice([0, 59]))
                assigns.append((u, exp, rng.choice(["control", "treatment"]), at))
    edges = [dt.timedelta(0), dt.timedelta(microseconds=1), dt.timedelta(days=7),
             dt.timedelta(days=7, microseconds=1), dt.timedelta(days=7, microseconds=-1),
             dt.timedelta(days=3), dt.timedelta(hours=-1), dt.timedelta(days=8)]
    eid = tid = 0
    for u, _, _, at in assigns:
        for _ in range(rng.randint(0, 6)):
            eid += 1
            events.append((eid, u, at + rng.choice(edges), rng.choice(["app_open", "receipt_scan", None])))
        for _ in range(rng.randint(0, 3)):
            tid += 1
            txns.append((tid, u, at + rng.choice(edges),
                         rng.choice([Decimal("2.50"), None]), rng.choice(["completed", "failed"])))
    asg = S.stage_assignments(spark.createDataFrame(assigns, ASSIGN))
    ev = spark.createDataFrame(events, EVENTS)
    tx = S.stage_transactions(spark.createDataFrame(txns, TXNS))
    got = {(r["user_id"], r["experiment_id"]): r for r in E.experiment_readout(asg, ev, tx).collect()}
    assert len(got) == len(assigns)
    for u, exp, _, at in assigns:
        end = at + dt.timedelta(days=7)
        inside = [e for e in events if e[1] == u and at < e[2] <= end]
        paid = [t for t in txns if t[1] == u and t[4] == "completed" and at < t[2] <= end]
        r = got[(u, exp)]
        assert r["retained_7d"] == int(any(e[3] == "app_open" for e in inside))
        assert r["active_days_7d"] == len({e[2].date() for e in inside})
        assert r["transactions_7d"] == len(paid)
        assert r["gtv_7d"] == sum((t[3] for t in paid if t[3] is not None), Decimal("0"))


@pytest.mark.parametrize("n", [1, 37, 500])
def test_sample_matches_brute_force_ranking(spark, odd_dir, n):
    import hashlib
    from cohortlab.plans import jobs
    users = jobs.stage_users(spark, odd_dir)
    pool = [r["user_id"] for r in users.collect()
            if r["activated_7d"] and r["signup_date"] is not None and r["signup_date"] <= D(2025, 10, 31)]
    ranked = sorted(pool, key=lambda u: (hashlib.md5(f"42:{u}".encode()).hexdigest(), u))
    got = [r["user_id"] for r in E.sample_eligible_users(users, n=n).collect()]
    assert sorted(got) == sorted(ranked[:n])
