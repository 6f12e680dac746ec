"""The user layer and cohort tables on a few rows worked out by hand."""

from __future__ import annotations

import datetime as dt
import os
import re
import tempfile
from decimal import Decimal

import pytest

from cohortlab.operators import rewards, staging
from cohortlab.plans import jobs
from cohortlab.sources import tables as TB

JAN, FEB = dt.date(2025, 1, 1), dt.date(2025, 2, 1)


def at(day: str, hour: int = 12) -> dt.datetime:
    return dt.datetime.fromisoformat(day).replace(hour=hour)


@pytest.fixture(scope="module")
def source(spark):
    """Users 1 and 2 share a cohort, 3 has its own; 9 is not a known user."""
    rows = {
        TB.USERS: [(1, dt.date(2025, 1, 10), "Organic", "iOS", "west", True), (2, dt.date(2025, 1, 31), "organic", "ios", None, False),
                   (3, dt.date(2025, 2, 1), None, "web", "south", None)],
        TB.EVENTS: [(10, 1, at("2025-01-11"), "app_open"), (10, 1, at("2025-01-11"), "app_open"), (11, 1, at("2025-01-17", 1), "APP_OPEN"),
                    (12, 1, at("2025-01-17", 2), "receipt_scan"), (13, 2, at("2025-02-01"), None), (14, 9, at("2025-02-01"), "app_open"),
                    (15, None, at("2025-02-01"), "app_open")],
        TB.TRANSACTIONS: [(20, 1, at("2025-01-17", 23), Decimal("10.10"), "Completed"), (21, 1, at("2025-03-01"), Decimal("5.05"), "completed"),
                          (22, 2, at("2025-02-20"), Decimal("7.00"), "failed")],
    }
    folder = tempfile.mkdtemp(prefix="cohorts-")
    for name, schema in TB.SCHEMAS.items():
        spark.createDataFrame(rows.get(name, []), schema).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


def found(df):
    return {tuple(r) for r in df.collect()}


def test_user_event_rollup(spark, source):
    assert found(jobs.user_event_rollup(spark, source)) == {
        (1, at("2025-01-11"), at("2025-01-17", 1), 2, 1, 2), (2, None, None, 0, 0, 1), (9, at("2025-02-01"), at("2025-02-01"), 1, 0, 1)}


def test_funnel(spark, source):
    assert found(jobs.funnel(spark, source)) == {(JAN, "organic", "ios", 2, 1, 1, 2, 1, 0.5), (FEB, None, "web", 1, 0, 0, 0, 0, 0.0)}


def test_kpi_monthly(spark, source):
    assert found(jobs.kpi_monthly(spark, source)) == {
        (JAN, "organic", "ios", 2, 1, 0.5, 1, 0.5, 2, Decimal("15.15"), 0.5, 0.5, 0.0, 0.0),
        (FEB, None, "web", 1, 0, 0.0, 0, 0.0, 0, Decimal("0.00"), None, None, None, None)}


def test_source_checks(spark, source):
    """Every table's keys are unique but for one redelivered event."""
    assert found(jobs.check_unique(spark, source)) == {("app_events", "10", 2, 1)}


def test_events_are_shuffled_once_and_then_only_their_sums(spark, source):
    executed = jobs.user_event_rollup(spark, source)._jdf.queryExecution().executedPlan().toString()
    assert "SinglePartition" not in executed
    keys = re.findall(r"Exchange hashpartitioning\(([^)]*)\).*\n\W*(\w+)\(keys=.*functions=\[(partial_)?", executed)
    assert [("event_id" in by, node, partial) for by, node, partial in keys] == [
        (False, "HashAggregate", "partial_")] * 2 + [(True, "HashAggregate", "")]


def test_events_of_one_user_and_day_spread_over_tasks(spark):
    """A third of all events come from one user on one day, another third from no user."""
    events = spark.range(30_000).selectExpr(
        "id AS event_id", "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id END AS user_id",
        "timestamp_ntz'2025-03-01 10:00:00' AS event_ts", "'app_open' AS event_name")
    staged = staging.stage_events(events)
    rows = sorted(len(part) for part in staged.select("event_id").rdd.glom().collect())
    assert sum(rows) == 30_000 and rows[-1] <= 3 * max(rows[len(rows) // 2], 1)



def test_points_balance(spark):
    rows = [(1, 1, None, at("2026-01-15", 23), 100, "Earned "), (1, 1, None, at("2026-01-15", 23), 100, "Earned "),
            (2, 1, None, at("2026-01-01"), -5, "bonus"), (3, 1, None, at("2026-01-02"), 30, "redeemed"), (4, 1, None, at("2026-01-16"), 9, "earned"),
            (5, 2, None, at("2026-01-02"), 7, " EXPIRED"), (6, 3, None, at("2026-01-02"), 7, None), (7, 3, None, at("2026-01-02"), 7, "gift")]
    ledger = spark.createDataFrame(rows, TB.SCHEMAS[TB.REWARDS])
    assert found(rewards.points_balance(ledger, "2026-01-15")) == {(1, 100, -5, 30, 0, 65, False), (2, 0, 0, 0, 7, -7, True)}
