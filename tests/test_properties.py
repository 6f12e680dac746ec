"""Laws the results must obey whatever the data, and plan-level checks."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cohortlab.operators import diagnostics as D
from cohortlab.plans import jobs


def test_one_row_per_user(spark, odd_dir):
    users = jobs.stage_users(spark, odd_dir)
    n = users.count()
    assert users.select("user_id").distinct().count() == n
    for fn in (jobs.user_activity, jobs.user_retention, jobs.user_segments):
        df = fn(spark, odd_dir)
        assert df.count() == n
        assert df.join(users, "user_id", "left_anti").count() == 0


def test_segments_and_shares_add_up(spark, odd_dir):
    n = jobs.stage_users(spark, odd_dir).count()
    prof = jobs.segment_profile(spark, odd_dir).collect()
    assert sum(r["users"] for r in prof) == n
    assert sum(r["user_share"] for r in prof) == pytest.approx(1.0)
    seg = jobs.user_segments(spark, odd_dir)
    assert seg.where(F.col("lifecycle_segment").isNull()).count() == 0


def test_banded_retention_covers_exact_day(spark, odd_dir):
    ret = {r["user_id"]: r for r in jobs.user_retention(spark, odd_dir).collect()}
    assert all(r["retained_d1"] in (0, 1) and r["retained_d30"] in (0, 1) for r in ret.values())
    exact = jobs.cohort_retention_report(spark, odd_dir).collect()
    banded = {(r["month"], r["acquisition_channel"], r["platform"]): r
              for r in jobs.monthly_retention(spark, odd_dir).collect()}
    for r in exact:
        key = (r["signup_cohort"], r["acquisition_channel"], r["platform"])
        if None in key:
            continue
        b = banded[key]
        assert r["d7_retention"] <= round(b["d7_retention"], 4) + 1e-4
        assert r["d30_retention"] <= round(b["d30_retention"], 4) + 1e-4
        assert r["d1_retention"] == pytest.approx(round(b["d1_retention"], 4), abs=1e-4)


def test_active_user_windows_nest(spark, sf_small):
    for r in jobs.rolling_active_users(spark, sf_small).collect():
        assert r["dau"] <= r["wau"] <= r["mau"]


def test_drilldown_levels_sum_to_mature_users(spark, odd_dir):
    seg = jobs.segment_retention(spark, odd_dir)
    month_users = {r["signup_month"]: r["n"]
                   for r in seg.groupBy("signup_month").agg(F.sum("users").alias("n")).collect()}
    drill = jobs.retention_drilldown(spark, odd_dir)
    for r in drill.groupBy("level", "signup_month").agg(F.sum("users").alias("n")).collect():
        assert r["n"] == month_users[r["signup_month"]]


def test_contributions_sum_to_total_change(spark, odd_dir):
    seg = jobs.segment_retention(spark, odd_dir)
    rows = D.retention_contribution(seg, k=10_000).collect()
    by_month = {}
    for r in rows:
        by_month.setdefault(r["signup_month"], []).append(r)
    assert by_month
    for month, rs in by_month.items():
        assert sum(r["contribution"] for r in rs) == pytest.approx(rs[0]["total_change"], abs=1e-12)
        assert [r["rank"] for r in rs] == sorted(r["rank"] for r in rs)


def test_funnel_is_nested(spark, odd_dir):
    rows = jobs.funnel_dropoff(spark, odd_dir).collect()
    groups = {}
    for r in rows:
        groups.setdefault((r["signup_month"], r["acquisition_channel"], r["platform"]), {})[r["stage"]] = r["users"]
    for stages in groups.values():
        assert [stages[k] for k in range(1, 6)] == sorted((stages[k] for k in range(1, 6)), reverse=True)


def _rows(df):
    return sorted(map(repr, df.collect()))


@pytest.mark.parametrize("name", ["kpi_monthly", "experiment_readout", "retention_driver_report",
                                  "rolling_active_users", "sample_eligible_users"])
def test_results_ignore_partitioning_and_time_zone(spark, odd_dir, name):
    fn = getattr(jobs, name)
    base = _rows(fn(spark, odd_dir))
    old_parts = spark.conf.get("spark.sql.shuffle.partitions")
    old_zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        assert _rows(fn(spark, odd_dir)) == base
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old_parts)
        spark.conf.set("spark.sql.session.timeZone", old_zone)


@pytest.mark.parametrize("name", ["kpi_monthly", "experiment_scorecard", "user_segments",
                                  "rolling_active_users", "executive_health", "guardrail_decision",
                                  "approx_monthly_active_users", "validate_sources"])
def test_plans_stay_in_the_jvm(spark, sf_small, name):
    plan = getattr(jobs, name)(spark, sf_small)._jdf.queryExecution().executedPlan().toString()
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas",
                        "MapInPandas", "PythonUDF"):
        assert python_node not in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
