"""Reports and source checks on six users, worked out by hand."""

from __future__ import annotations

import datetime as dt
import hashlib
import os
from decimal import Decimal

import pytest

from cohortlab.plans import jobs
from cohortlab.sources import tables as TB

JUN, JUL, AUG, MAR = (dt.date(2025, 6, 1), dt.date(2025, 7, 1), dt.date(2025, 8, 1), dt.date(2026, 3, 1))
PAID, NONE, ORGANIC, REFERRAL, LATE = (("paid_social", "android"), (None, "web"), ("organic", "ios"), ("referral", "ios"), ("organic", "web"))


def day(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


def noon(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text).replace(hour=12)


@pytest.fixture(scope="module")
def source(spark, tmp_path_factory):
    """Invented exports. User 4 and reward 31 are delivered twice; users 8 and
    9, transaction 99 and the variant "holdout" are not known."""
    rows = {
        TB.USERS: [(1, day("2025-07-10"), "paid_social", "android", "west", True), (2, day("2025-07-31"), "Paid_Social", "android", "west", False),
                   (3, day("2025-08-04"), None, "web", "west", None), (4, day("2025-06-30"), "organic", "ios", "west", True),
                   (4, day("2025-06-30"), "organic", "ios", "west", True), (5, day("2025-08-10"), "referral", "ios", "west", False),
                   (6, day("2026-03-01"), "organic", "web", "west", True)],
        TB.EVENTS: [(10, 1, noon("2025-07-11"), "app_open"), (11, 1, noon("2025-08-07"), "app_open"), (12, 3, noon("2025-08-11"), "APP_OPEN"),
                    (13, 2, noon("2025-09-02"), "app_open"), (14, 2, noon("2025-09-29"), "app_open"), (15, 5, noon("2025-08-11"), "receipt_scan")],
        TB.TRANSACTIONS: [(20, 1, noon("2025-07-17"), Decimal("4.99"), "Completed"), (21, 2, noon("2025-08-08"), Decimal("12.37"), "completed"),
                          (22, 3, noon("2025-08-04"), Decimal("9.00"), "failed"), (23, 5, noon("2025-08-09"), Decimal("7.00"), "completed"),
                          (24, 4, noon("2025-07-01"), None, "completed"), (25, 9, noon("2025-07-01"), Decimal("-1.00"), "completed")],
        TB.REWARDS: [(30, 1, 20, noon("2025-07-17"), 50, "Earned"), (31, 1, None, noon("2025-07-18"), -20, "redeemed"),
                     (31, 1, None, noon("2025-07-18"), -20, "redeemed"), (32, 2, 21, noon("2025-08-08"), 10, "earned"),
                     (33, 3, None, noon("2025-08-08"), 5, "redeemed"), (34, 8, 99, noon("2025-08-08"), 5, "earned")],
        TB.CAMPAIGNS: [(1, "Summer", " Paid_Social ", day("2025-07-10"), day("2025-07-31")), (2, "Friends", "referral", day("2025-08-11"), None),
                       (3, "Search", "organic", day("2026-01-01"), None)],
        TB.ASSIGNMENTS: [(1, "x", "control", noon("2025-07-10")), (2, "x", "treatment", noon("2025-08-26")), (3, "x", "control", noon("2025-08-11")),
                         (5, "x", "treatment", noon("2025-08-10")), (9, "x", "holdout", noon("2025-08-10")), (4, "y", "control", noon("2025-07-01"))],
    }
    folder = str(tmp_path_factory.mktemp("exports"))
    for name, schema in TB.SCHEMAS.items():
        spark.createDataFrame(rows[name], schema).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


def found(df) -> set[tuple]:
    rows = [tuple(r) for r in df.collect()]
    assert len(set(rows)) == len(rows)
    return set(rows)


def test_monthly_user_kpis(spark, source):
    """Any payment up to day 7 activates here, failed ones and those before signup included."""
    assert found(jobs.monthly_user_kpis(spark, source)) == {
        (JUL, *PAID, 2, 1, 2, 2, Decimal("17.36")), (AUG, *NONE, 1, 1, 0, 0, Decimal("0.00")), (JUN, *ORGANIC, 1, 1, 1, 1, Decimal("0.00")),
        (AUG, *REFERRAL, 1, 1, 1, 1, Decimal("7.00")), (MAR, *LATE, 1, 0, 0, 0, Decimal("0.00"))}


def test_qualified_activation(spark, source):
    """Payments on day 7 count; those on day 8, before signup or failed do not."""
    assert found(jobs.qualified_activation(spark, source)) == {
        (JUL, *PAID, 2, 1, 0.5), (AUG, *NONE, 1, 0, 0.0), (JUN, *ORGANIC, 1, 1, 1.0), (AUG, *REFERRAL, 1, 0, 0.0), (MAR, *LATE, 1, 0, 0.0)}


def test_new_users_by_period(spark, source):
    days = ["2025-06-30", "2025-07-10", "2025-07-31", "2025-08-04", "2025-08-10", "2026-03-01"]
    weeks = {"2025-06-30": 1, "2025-07-07": 1, "2025-07-28": 1, "2025-08-04": 2, "2026-02-23": 1}
    assert found(jobs.new_users_by_period(spark, source)) == {
        *(("day", day(d), 1) for d in days), *(("week", day(d), n) for d, n in weeks.items()),
        ("month", JUN, 1), ("month", JUL, 2), ("month", AUG, 2), ("month", MAR, 1)}


def test_retention_heatmap(spark, source):
    """The last cohort's first day after signup is not over for all its users."""
    returned = {(JUL, *PAID, 1), (JUL, *PAID, 60), (AUG, *NONE, 7)}
    users = {(JUL, *PAID): 2, (AUG, *NONE): 1, (JUN, *ORGANIC): 1, (AUG, *REFERRAL): 1}
    expected = {(*c, n, size, int((*c, n) in returned), ((*c, n) in returned) / size) for c, size in users.items() for n in (1, 7, 14, 30, 60)}
    assert found(jobs.retention_heatmap(spark, source)) == expected | {(MAR, *LATE, n, 1, None, None) for n in (1, 7, 14, 30, 60)}


def test_cohort_summary(spark, source):
    assert found(jobs.cohort_summary(spark, source)) == {
        ("2025-07", *PAID, 2, 0.5, 0.5), ("2025-06", *ORGANIC, 1, 1.0, 0.0), ("2025-08", *REFERRAL, 1, 0.0, 0.0), ("2026-03", *LATE, 1, 1.0, 0.0)}


def test_headline_findings(spark, source):
    assert found(jobs.headline_findings(spark, source)) == {(6, 0.6, 0.5, 0.5, 0.5, 0.0, 6, Decimal("23.36"))}


def test_stickiness(spark, source):
    by_day = {r[0]: tuple(r)[1:] for r in jobs.stickiness(spark, source).collect()}
    assert len(by_day) == 454 and min(by_day) == day("2025-01-01") and max(by_day) == day("2026-03-30")
    assert {d: by_day[day(d)] for d in ("2025-01-01", "2025-08-07", "2025-08-11", "2025-09-05", "2025-09-06")} == {
        "2025-01-01": (0, 0, None), "2025-08-07": (1, 1, 1.0), "2025-08-11": (1, 2, 0.5), "2025-09-05": (0, 3, 0.0), "2025-09-06": (0, 2, 0.0)}


def test_reward_accrual(spark, source):
    minute = dt.timedelta(minutes=1)
    assert found(jobs.reward_accrual(spark, source)) == {
        (20, 1, 20, noon("2025-07-17") + minute, 50, "earned"), (21, 2, 21, noon("2025-08-08") + minute, 123, "earned"),
        (23, 5, 23, noon("2025-08-09") + minute, 70, "earned"), (25, 9, 25, noon("2025-07-01") + minute, 50, "earned")}


def test_reward_redemption_rate(spark, source):
    assert found(jobs.reward_redemption_rate(spark, source)) == {
        (*PAID, 2, 2, 1, 0.5), *((*c, 1, 0, 0, None) for c in (NONE, ORGANIC, REFERRAL, LATE))}


def test_arms(spark, source):
    """An open at the end of the seven days counts, one at their start does not."""
    assert found(jobs.arm_summary(spark, source)) == {("x", 2, 1, 2, 1), ("y", 1, 0, 0, 0)}
    effects = jobs.segment_treatment_effects(spark, source).drop("z_stat", "p_value")
    assert found(effects) == {
        ("x", *PAID, 1, 1, 1.0, 1.0, 0.0, "Iterate"), ("x", *NONE, 1, 0, 0.0, None, None, "Iterate"),
        ("x", *REFERRAL, 0, 1, None, 0.0, None, "Iterate"), ("y", *ORGANIC, 1, 0, 0.0, None, None, "Iterate")}


def test_variants_depend_on_the_user_alone(spark, sf_small):
    rows = jobs.assign_variants(spark, sf_small).collect()
    assert {r.user_id for r in rows} == {r.user_id for r in jobs.sample_eligible_users(spark, sf_small).collect()}
    for r in rows:
        u = int(hashlib.md5(f"42:exp_reward_push_test:{r.user_id}".encode()).hexdigest()[:8], 16) / 2**32
        assert tuple(r)[1:] == ("exp_reward_push_test", "control" if u < 0.5 else "treatment", dt.datetime(2025, 11, 1))


def test_campaign_signups(spark, source):
    """Both end dates count, and a running campaign has none."""
    rows = {(r.campaign_id, r.acquisition_channel, r.signups, r.activated_users, r.activation_rate) for r in jobs.campaign_signups(spark, source).collect()}
    assert rows == {(1, "paid_social", 2, 1, 0.5), (2, "referral", 0, 0, None), (3, "organic", 1, 1, 1.0)}


def test_row_checks(spark, source):
    assert found(jobs.check_accepted_values(spark, source)) == {
        ("app_users", "acquisition_channel", "Paid_Social", 1), ("experiment_assignments", "variant", "holdout", 1)}
    assert found(jobs.check_relationship(spark, source)) == {
        ("app_transactions", "user_id", 9, 1), ("reward_ledger", "user_id", 8, 1), ("reward_ledger", "transaction_id", 99, 1),
        ("experiment_assignments", "user_id", 9, 1)}
    assert found(jobs.check_condition(spark, source)) == {
        ("app_transactions", 25, "amount_non_negative", Decimal("-1.00"), 1), ("reward_ledger", 31, "points_non_negative", Decimal("-20.00"), 2)}


def test_missing_values(spark, source):
    rows = found(jobs.check_not_null(spark, source))
    assert len(rows) == 29 and all(passed == (n == 0) for *_, n, passed in rows)
    assert {r[:3] for r in rows if r[2]} == {
        ("app_users", "acquisition_channel", 1), ("app_users", "activated_7d", 1), ("app_transactions", "amount", 1), ("campaigns", "end_date", 2)}


def test_validate_sources(spark, source):
    rows = found(jobs.validate_sources(spark, source))
    assert len(rows) == 14 and all(passed == (n == 0) for *_, n, passed in rows)
    assert {r[:4] for r in rows if r[3]} == {
        ("app_users", "user_id", "unique", 1), ("app_users", "acquisition_channel", "not_null", 1),
        ("app_users", "acquisition_channel", "accepted_values", 1), ("experiment_assignments", "variant", "accepted_values", 1)}


def test_references_are_checked_without_joins(spark, source):
    """Values are counted in one aggregate per parent column, not sorted for a join each."""
    plan = jobs.check_relationship(spark, source)._jdf.queryExecution().executedPlan().toString()
    assert "Join" not in plan


def test_segment_facts_are_grouped_once(spark, source):
    """Events go straight to user and month, without a shuffle by day before."""
    plan = jobs.segment_transitions(spark, source)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 5
