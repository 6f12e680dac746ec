"""Warehouse load, mart build, findings files and the incremental event merge."""

from __future__ import annotations

import datetime as dt
import os
import shutil
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from cohortlab.operators import loading as L
from cohortlab.operators.staging import stage_events
from cohortlab.plans import jobs, loads
from cohortlab.plans.reference_sql import reference_sql
from cohortlab.sources import tables as TB
from tests.compare import RAW_TABLES, assert_same_rows, duckdb_rows


def rows_of(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@pytest.fixture()
def root():
    return tempfile.mkdtemp(prefix="load-run-")


def test_load_source_tables_partitions_distinct_rows(spark, odd_dir, root):
    summary = {r["table_name"]: r for r in loads.load_source_tables(spark, odd_dir, root).collect()}
    assert set(summary) == set(RAW_TABLES)
    for t in RAW_TABLES:
        cols, distinct = duckdb_rows(odd_dir, f"SELECT count(*) FROM (SELECT DISTINCT * FROM {t})")
        raw = duckdb_rows(odd_dir, f"SELECT count(*) FROM {t}")[1][0][0]
        s = summary[t]
        assert s["rows_read"] == raw
        assert s["rows_loaded"] + s["rows_quarantined"] == distinct[0][0]
    targets = loads.warehouse_tables(spark, root)
    users = targets[TB.USERS].read()
    events = targets[TB.EVENTS].read()
    assert users.count() == users.select("user_id").distinct().count()
    assert events.count() == events.select("event_id").distinct().count()
    assert events.join(users, "user_id", "left_anti").count() == 0
    for name, schema in TB.SCHEMAS.items():
        df = targets[name].read()
        for f in schema.fields:
            if f.name not in TB.NULLABLE.get(name, ()):
                assert df.where(F.col(f.name).isNull()).count() == 0, (name, f.name)
    ledger = targets[TB.REWARDS].read()
    txns = targets[TB.TRANSACTIONS].read()
    assert ledger.where("transaction_id is not null").join(txns, "transaction_id", "left_anti").count() == 0
    assert txns.where("amount < 0").count() == 0
    q = targets["quarantine"].read()
    assert q.where("reason is null").count() == 0


def test_load_rerun_gives_identical_tables(spark, sf_small, root):
    loads.load_source_tables(spark, sf_small, root)
    targets = loads.warehouse_tables(spark, root)
    first = {n: rows_of(t.read()) for n, t in targets.items()}
    loads.load_source_tables(spark, sf_small, root)
    assert all(t.latest() == 2 for t in targets.values())
    assert {n: rows_of(t.read()) for n, t in targets.items()} == first


def copy_source(src: str, skip: str | None = None) -> str:
    dst = tempfile.mkdtemp(prefix="source-")
    for t in RAW_TABLES:
        if t != skip:
            shutil.copyfile(os.path.join(src, f"{t}.parquet"), os.path.join(dst, f"{t}.parquet"))
    return dst


def test_missing_table_fails_before_writing(spark, sf_small, root):
    src = copy_source(sf_small, skip=TB.CAMPAIGNS)
    with pytest.raises(Exception):
        loads.load_source_tables(spark, src, root)
    assert not os.path.exists(os.path.join(root, TB.USERS))


def test_mistyped_column_fails_before_writing(spark, sf_small, root):
    src = copy_source(sf_small)
    t = pq.read_table(os.path.join(src, "campaigns.parquet"))
    t = t.set_column(0, "campaign_id", pa.array([str(x) for x in t.column(0).to_pylist()]))
    pq.write_table(t, os.path.join(src, "campaigns.parquet"))
    with pytest.raises(ValueError, match="campaign_id"):
        loads.load_source_tables(spark, src, root)
    assert not os.path.exists(os.path.join(root, TB.USERS))


def test_no_valid_user_keeps_previous_load(spark, sf_small, root):
    loads.load_source_tables(spark, sf_small, root)
    before = rows_of(loads.warehouse_tables(spark, root)[TB.USERS].read())
    src = copy_source(sf_small)
    t = pq.read_table(os.path.join(src, "app_users.parquet"))
    t = t.set_column(1, "signup_date", pa.nulls(t.num_rows, pa.date32()))
    pq.write_table(t, os.path.join(src, "app_users.parquet"))
    with pytest.raises(RuntimeError, match="no user"):
        loads.load_source_tables(spark, src, root)
    targets = loads.warehouse_tables(spark, root)
    assert targets[TB.USERS].latest() == 1
    assert rows_of(targets[TB.USERS].read()) == before


def test_empty_export_leaves_empty_table(spark, sf_small, root):
    src = copy_source(sf_small)
    t = pq.read_table(os.path.join(src, "reward_ledger.parquet"))
    pq.write_table(t.slice(0, 0), os.path.join(src, "reward_ledger.parquet"))
    summary = {r["table_name"]: r for r in loads.load_source_tables(spark, src, root).collect()}
    assert summary[TB.REWARDS]["rows_loaded"] == 0
    assert loads.warehouse_tables(spark, root)[TB.REWARDS].read().count() == 0


def test_build_marts_matches_queries_and_reruns(spark, sf_small, root):
    out = {r["relation"]: (r["kind"], r["rows"]) for r in loads.build_marts(spark, sf_small, root).collect()}
    expected = {"stg_users": jobs.stage_users, "stg_events": jobs.stage_events,
                "stg_transactions": jobs.stage_transactions, "int_user_activity": jobs.user_activity,
                "mart_user_retention": jobs.user_retention, "mart_funnel": jobs.funnel,
                "mart_kpi_monthly": jobs.kpi_monthly, "mart_user_segments": jobs.user_segments,
                "mart_experiment_readout": jobs.experiment_readout}
    assert list(out) == list(expected)
    for name, fn in expected.items():
        assert out[name][0] == ("view" if name.startswith(("stg_", "int_")) else "table")
        assert rows_of(spark.table(name)) == rows_of(fn(spark, sf_small)), name
    first = {n: rows_of(spark.table(n)) for n in loads.MARTS}
    loads.build_marts(spark, sf_small, root)
    assert {n: rows_of(spark.table(n)) for n in loads.MARTS} == first
    tests = spark.read.parquet(os.path.join(root, "source_tests", "version=0"))
    assert tests.count() == 14


def test_marts_are_counted_without_staging_the_events_again(spark, sf_small, root):
    plan = loads.build_marts(spark, sf_small, root)._jdf.queryExecution().optimizedPlan().toString()
    assert "transaction_id" in plan and "event_id" not in plan


def test_marts_in_a_schema_of_their_own(spark, odd_dir, root):
    for _ in range(2):
        loads.build_marts(spark, odd_dir, root, schema="dashboards")
        assert {t.name for t in spark.catalog.listTables("dashboards") if not t.isTemporary} == set(loads.MARTS)
    assert rows_of(spark.table("dashboards.mart_funnel")) == rows_of(jobs.funnel(spark, odd_dir))


def test_incremental_merge_is_idempotent_and_resumes(spark, odd_dir, root):
    events = TB.read_table(spark, odd_dir, TB.EVENTS)
    staged = stage_events(events)
    loads.write_event_partitions(staged.where("event_ts < timestamp_ntz'2025-07-01 00:00:00'"),
                                 root, "initial")
    # A stop part-way: half of the new rows already written to the load's partitions.
    loads.write_event_partitions(
        staged.where("event_ts >= timestamp_ntz'2025-07-01 00:00:00'").sample(0.5, seed=1),
        root, "next")
    loads.merge_new_events(spark, root, events, "next")
    loads.merge_new_events(spark, root, events, "next")
    merged = loads.read_event_table(spark, root)
    assert merged.count() == merged.select("event_id").distinct().count()
    cols, rows = duckdb_rows(odd_dir, reference_sql("stage_events"))
    assert_same_rows(merged.columns, merged.collect(), cols, rows)
    loads.merge_new_events(spark, root, events, "later")
    assert loads.read_event_table(spark, root).count() == len(rows)


def test_null_and_unknown_parents(spark):
    rows = spark.createDataFrame(
        [(n, 7, None, dt.datetime(2025, 1, 1), 5, "bonus") for n in range(50)]
        + [(90, 7, 3, dt.datetime(2025, 1, 1), 5, "earned"), (91, 7, 4, dt.datetime(2025, 1, 1), 5, "earned"),
           (92, 8, None, dt.datetime(2025, 1, 1), 5, "bonus")], TB.SCHEMAS[TB.REWARDS])
    parents = {"user_id": spark.createDataFrame([(7,)], "user_id bigint"),
               "transaction_id": spark.createDataFrame([(3,)], "transaction_id bigint")}
    got = {r.reward_id: r._reason for r in L.classify(rows, TB.REWARDS, parents).collect()}
    assert got == dict.fromkeys([*range(50), 90]) | {91: "unknown transaction", 92: "unknown user"}


def test_conflicting_keys_are_found_and_broadcast(spark):
    day = dt.datetime(2025, 1, 1)
    rows = spark.createDataFrame(
        [(1, 5, None, day, 5, "bonus"), (1, None, 5, day, 5, "bonus"), (2, 5, 5, day, 5, "bonus"), (2, 5, 5, day, 5, "bonus"),
         (3, 5, None, day, 5, "bonus"), (3, 5, None, day, 5, "earned")], TB.SCHEMAS[TB.REWARDS])
    kept = []

    def store(keys):
        kept.append(keys.persist())
        keys.count()
        return keys

    c = L.classify(rows, TB.REWARDS, store=store)
    loaded, rejected = L.loaded(c), L.quarantined(c, TB.REWARDS)
    assert "SortMergeJoin" not in loaded._jdf.queryExecution().executedPlan().toString()
    assert [r.reward_id for r in loaded.collect()] == [2]
    assert sorted(r.reason for r in rejected.collect()) == ["key held by several distinct rows"] * 3 + ["user_id is null"]
    for keys in kept:
        keys.unpersist()


def test_merge_deals_dates_with_many_events_in_parts(spark, root, monkeypatch):
    monkeypatch.setattr(loads, "EVENTS_PER_PART", 3)
    busy, quiet = dt.datetime(2025, 1, 1, 9), dt.datetime(2025, 1, 2, 9)
    rows = [(n, 7, busy, "App_Open") for n in range(20)] * 2 + [(50, None, quiet, None)] * 2
    events = spark.createDataFrame(rows, TB.SCHEMAS[TB.EVENTS])
    # An event that the table holds stays as it is, whatever the delivery says of it.
    held = spark.createDataFrame([(4, 1, busy, "held")], TB.SCHEMAS[TB.EVENTS])
    loads.merge_new_events(spark, root, events.limit(0), "none")
    loads.write_event_partitions(stage_events(held), root, "initial")
    for load in ("next", "next", "later"):
        loads.merge_new_events(spark, root, events, load)
        got = {r.event_id: (r.user_id, r.event_name) for r in loads.read_event_table(spark, root).collect()}
        assert loads.read_event_table(spark, root).count() == 21
        assert got == dict.fromkeys(range(20), (7, "app_open")) | {4: (1, "held"), 50: (None, None)}
