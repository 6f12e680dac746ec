"""Hand-worked cases for milestones, sessions, churn risk, cohort value and validity."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

import pytest

from cohortlab.operators import activity as A
from cohortlab.operators import engagement as N
from cohortlab.operators import experiments as E
from cohortlab.operators import kpis as K
from cohortlab.operators import lifecycle as L
from cohortlab.operators import retention as R
from cohortlab.operators import staging as S

USERS = "user_id bigint, signup_date date, acquisition_channel string, platform string, region string, activated_7d boolean"
EVENTS = "event_id bigint, user_id bigint, event_ts timestamp_ntz, event_name string"
TXNS = "transaction_id bigint, user_id bigint, transaction_ts timestamp_ntz, amount decimal(12,2), status string"
LEDGER = "user_id bigint, reward_ts timestamp_ntz, reward_type string"
ASSIGN = "user_id bigint, experiment_id string, variant string, assigned_at timestamp_ntz"

D, T = dt.date, dt.datetime


def user(number, signup, channel="organic", active=True):
    return number, signup, channel, "ios", "south", active


def test_milestones_name_the_first_one_missed(spark):
    users = spark.createDataFrame([user(n, D(2025, 1, 1), active=a) for n, a in
                                   ((1, True), (2, True), (3, True), (4, True), (5, None))], USERS)
    txns = [(n, n, T(2025, 1, 2), Decimal(1), "Completed") for n in (1, 2, 3, 5)] + [(9, 4, T(2025, 1, 2), Decimal(1), "failed")]
    ledger = [(1, T(2025, 1, 5, 9), " Redeemed"), (1, T(2025, 1, 5, 9), " Redeemed"), (2, T(2025, 1, 5), "redeemed"),
              (3, T(2025, 1, 5), "earned"), (5, T(2024, 12, 1), "redeemed")]
    events = [(1, 1, T(2025, 1, 5, 23), "app_open"), (2, 1, T(2025, 1, 6), "app_open"), (3, 1, T(2025, 1, 7), "app_open"),
              (4, 2, T(2025, 1, 5, 23), "app_open"), (5, 5, T(2024, 12, 2), "app_open")]
    got = L.member_milestones(users, A.user_open_dates(spark.createDataFrame(events, EVENTS)),
                              S.stage_transactions(spark.createDataFrame(txns, TXNS)), spark.createDataFrame(ledger, LEDGER))
    rows = {r.user_id: r for r in got.collect()}
    assert {n: r.stopped_before for n, r in rows.items()} == {
        1: None, 2: "repeat_engagement", 3: "reward_redemption", 4: "first_transaction", 5: "activation"}
    assert rows[1].repeat_engagement_on == D(2025, 1, 6) and rows[5].repeat_engagement_on == D(2024, 12, 2)


def test_sessions_join_at_the_gap_and_over_midnight(spark):
    at = [T(2025, 3, 1, 23, 45), T(2025, 3, 2, 0, 15), T(2025, 3, 2, 0, 45, 0, 1), T(2025, 3, 2, 0, 59)]
    rows = [(i, 1, t, None) for i, t in enumerate(at)] + [(0, 1, at[0], None), (9, None, at[0], "app_open"), (8, 2, at[0], "x")]
    got = N.user_sessions(S.stage_events(spark.createDataFrame(rows, EVENTS)))
    assert sorted(map(tuple, got.collect())) == [
        (1, at[0], at[1], 2, 1800.0), (1, at[2], at[3], 2, 839.999999), (2, at[0], at[0], 1, 0.0)]


def test_sessions_equal_a_walk_through_the_events(spark):
    draw = random.Random(5)
    rows = [(i, i % 3, T(2025, 3, 29) + dt.timedelta(seconds=draw.randrange(4 * 86400)), "x") for i in range(600)]
    want = []
    for number in range(3):
        run = []
        for t in sorted(r[2] for r in rows if r[1] == number) + [T(2100, 1, 1)]:
            if run and t - run[-1] > dt.timedelta(minutes=30):
                want.append((number, run[0], run[-1], len(run)))
                run = []
            run.append(t)
    got = N.user_sessions(S.stage_events(spark.createDataFrame(rows, EVENTS)))
    assert sorted(tuple(r)[:4] for r in got.collect()) == sorted(want)


def churn_rows(spark, users, events):
    opens = A.user_open_dates(spark.createDataFrame(events, EVENTS))
    got = L.churn_risk(spark.createDataFrame(users, USERS), opens, as_of="2026-01-15").collect()
    return {r.user_id: r.churn_probability for r in got}


def test_churn_risk_is_learned_from_known_outcomes_only(spark):
    # Users 1-20 opened once in the period before last and left, users 21-40
    # opened on six days and stayed; 50 and 51 are like them a period later.
    users = [user(n, D(2025, 6, 1)) for n in (*range(1, 41), 50, 51)] + [user(60, D(2026, 1, 16)), user(61, None)]
    events = [(n, n, T(2025, 12, 10), "app_open") for n in range(1, 21)]
    for n in range(21, 41):
        events += [(1000 * n + d, n, T(2025, 12, d), "app_open") for d in range(1, 7)] + [(1000 * n, n, T(2025, 12, 20), "app_open")]
    events += [(5, 50, T(2026, 1, 2), "app_open"), (60, 60, T(2026, 1, 10), "app_open"), (61, 61, T(2026, 1, 10), "app_open")]
    events += [(600 + d, 51, T(2026, 1, d), "app_open") for d in range(1, 7)]
    got = churn_rows(spark, users, events)
    assert set(got) == {*range(21, 41), 50, 51}
    assert got[50] > 0.8 and got[51] < 0.2
    later = [(9000 + n, n, T(2026, 1, 16), "app_open") for n in range(1, 52)]
    assert churn_rows(spark, users, events + later) == got


def test_churn_risk_without_history(spark):
    assert churn_rows(spark, [user(1, D(2026, 1, 10))], [(1, 1, T(2026, 1, 11), "app_open")]) == {1: 0.5}


def test_weekly_cohorts_start_on_monday_over_the_year_end(spark):
    users = spark.createDataFrame([user(1, D(2024, 12, 30)), user(2, D(2025, 1, 5)), user(3, D(2025, 1, 6)), user(4, None)], USERS)
    opens = A.user_open_dates(spark.createDataFrame([(1, 1, T(2024, 12, 31), "app_open")], EVENTS))
    got = {r.signup_week: (r.cohort_users, r.d1_retention, r.d30_retention)
           for r in R.weekly_cohort_retention(R.user_retention(users, opens)).collect()}
    assert got == {D(2024, 12, 30): (2, 0.5, 0.0), D(2025, 1, 6): (1, 0.0, 0.0), None: (1, 0.0, 0.0)}


def test_cohort_value_by_age(spark):
    users = spark.createDataFrame([user(1, D(2025, 12, 10)), user(2, D(2025, 12, 31)), user(3, None)], USERS)
    txns = [(1, 1, T(2025, 12, 9), Decimal(64), "completed"), (2, 1, T(2025, 12, 10), Decimal(10), "completed"),
            (2, 1, T(2025, 12, 10), Decimal(10), "completed"), (3, 1, T(2026, 1, 9, 23), Decimal(-4), "completed"),
            (4, 1, T(2026, 1, 10), Decimal(1), "completed"), (5, 2, T(2026, 2, 28), None, "completed"),
            (6, 2, T(2026, 1, 1), Decimal(7), "pending"), (7, 3, T(2026, 1, 1), Decimal(7), "completed")]
    staged = S.stage_transactions(spark.createDataFrame(txns, TXNS))
    got = {(r.signup_month, r.age_days): tuple(r)[4:] for r in K.cohort_lifetime_value(users, staged, "2026-03-30").collect()}
    month = D(2025, 12, 1)
    assert got == {(month, 30): (2, 1, 6, 3.0), (month, 60): (2, 2, 7, 3.5), (month, 90): (2, None, None, None),
                   **{(None, n): (1, None, None, None) for n in (30, 60, 90)}}


def test_validity_of_even_uneven_and_empty_experiments(spark):
    at = T(2025, 5, 10, 12)
    rows = [(n, "even", "control" if n % 2 else "treatment", at) for n in range(40)]
    rows += [(99, "even", "holdout", at), (98, "even", "control", at), (98, "even", "treatment", at)]
    rows += [(n, "uneven", "control" if n < 30 else "treatment", at) for n in range(40)] + [(1, "empty", "Control", at)]
    raw = spark.createDataFrame(rows, ASSIGN)
    week = dt.timedelta(days=7)
    events = [(1, 1, at, "app_open"), (2, 3, at - week, "app_open"), (3, 2, at - week + dt.timedelta(microseconds=1), "app_open"),
              (4, 4, at + dt.timedelta(seconds=1), "app_open")]
    got = {r.experiment_id: r for r in E.experiment_validity(raw, S.stage_assignments(raw), spark.createDataFrame(events, EVENTS)).collect()}
    even, uneven, empty = got["even"], got["uneven"], got["empty"]
    assert tuple(even)[1:] == (20, 20, 2, 1.0, 0.05, 0.05, 1.0, True)
    assert uneven.split_p_value == pytest.approx(0.0015654, rel=1e-4) and not uneven.valid
    assert tuple(empty)[1:] == (0, 0, 1, None, None, None, None, False)
