"""Streaming jobs: split deliveries, stop and restart, replayed batches."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pyarrow.parquet as pq
import pytest

from cohortlab.plans import jobs, streams
from cohortlab.plans.reference_sql import reference_sql
from cohortlab.streaming import ingest, rollups
from cohortlab.sources import tables as TB
from cohortlab.sources.versioned import KeyedTable
from tests.compare import assert_same_rows, duckdb_rows


def land(source_dir: str, table: str, folder: str, parts: int, first: int | None = None) -> list[str]:
    """Split a raw export into ``parts`` deliveries in row order, plus one
    delivery that repeats every tenth row (a redelivery, late on purpose).
    Only the first ``first`` files are landed now; the rest are returned."""
    t = pq.read_table(os.path.join(source_dir, f"{table}.parquet"))
    n = t.num_rows
    step = -(-n // parts)
    files = []
    for i in range(parts):
        files.append((f"part-{i:03d}.parquet", t.slice(i * step, step)))
    files.append((f"part-{parts:03d}.parquet", t.take(list(range(0, n, 10)))))
    os.makedirs(folder, exist_ok=True)
    pending = []
    for k, (name, tab) in enumerate(files):
        target = os.path.join(folder, name)
        if first is None or k < first:
            pq.write_table(tab, target)
        else:
            pending.append((target, tab))
    return pending


def finish_landing(pending) -> None:
    for target, tab in pending:
        pq.write_table(tab, target)


def drop_last_commit(checkpoint: str) -> None:
    """Forget the last committed batch, as if the job stopped after writing it."""
    commits = os.path.join(checkpoint, "commits")
    last = max(int(f) for f in os.listdir(commits) if f.isdigit())
    os.remove(os.path.join(commits, str(last)))
    crc = os.path.join(commits, f".{last}.crc")
    if os.path.exists(crc):
        os.remove(crc)


def expected(source_dir: str, name: str, table: str, landing: str):
    return duckdb_rows(source_dir, reference_sql(name), {table: os.path.join(landing, "*.parquet")})


@pytest.fixture()
def run_root():
    return tempfile.mkdtemp(prefix="stream-run-")


@pytest.fixture(params=["10m", "-1"])
def broadcasts(spark, request):
    """Users small enough to broadcast, and too many for it."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", request.param)
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_daily_active_users_stream_equals_batch(spark, sf_small, run_root):
    landing = os.path.join(run_root, "landing")
    pending = land(sf_small, TB.EVENTS, landing, parts=4, first=3)
    out = os.path.join(run_root, "out")
    rollups.stream_daily_active_users(spark, landing, out, max_files_per_trigger=1)
    finish_landing(pending)
    rollups.stream_daily_active_users(spark, landing, out, max_files_per_trigger=1)
    drop_last_commit(os.path.join(out, "_checkpoint"))
    df = rollups.stream_daily_active_users(spark, landing, out, max_files_per_trigger=1)
    cols, rows = expected(sf_small, "daily_active_users", TB.EVENTS, landing)
    assert_same_rows(df.columns, df.collect(), cols, rows)


def test_user_activity_stream_equals_batch(spark, sf_small, run_root):
    landing = os.path.join(run_root, "landing")
    pending = land(sf_small, TB.EVENTS, landing, parts=3, first=2)
    out = os.path.join(run_root, "out")
    rollups.stream_user_activity(spark, landing, out, max_files_per_trigger=1)
    finish_landing(pending)
    df = rollups.stream_user_activity(spark, landing, out, max_files_per_trigger=1)
    batch = jobs.user_event_rollup(spark, sf_small)  # redelivered events count once
    assert_same_rows(df.columns, df.collect(), batch.columns, [tuple(r) for r in batch.collect()])


def test_keyed_table_writes_changes_and_merges_them(spark, run_root):
    schema = spark.createDataFrame([], "k bigint, v string").schema
    table = KeyedTable(spark, os.path.join(run_root, "keyed"), schema, ["k"], merge_every=3)
    batches = [[(1, "a"), (2, "a")], [(2, "b"), (None, "b")], [(3, "c")], [(1, None)]]
    want = {}
    for version, rows in enumerate(batches):
        want |= dict(rows)
        for _ in range(2):  # a batch may be replayed after a restart
            table.upsert(spark.createDataFrame(rows, schema), version)
            assert {r.k: r.v for r in table.read().collect()} == want
        assert table.changes.read(version).count() == len(rows)
    assert table.full.versions() == [2]


def test_replaced_export_is_read_anew(spark, tmp_path):
    """A new export of the same name gives its own result; a rerun over it resumes."""
    def export(days):
        rows = [(i, i, dt.datetime(2025, 1, day, 9), "app_open") for i, day in enumerate(days)]
        frame = spark.createDataFrame(rows, "event_id bigint, user_id bigint, event_ts timestamp_ntz, event_name string")
        pq.write_table(frame.toArrow(), tmp_path / "app_events.parquet")

    def active():
        return {r.event_date.day: r.dau for r in streams.stream_daily_active_users(spark, str(tmp_path)).collect()}

    export([1, 1, 2])
    assert active() == active() == {1: 2, 2: 1}
    export([3, 3, 3, 4])
    assert active() == active() == {3: 3, 4: 1}


def state_folders(root) -> list[str]:
    return [folder for folder, _, _ in os.walk(root) if os.path.basename(folder) == "state"]


def test_ingest_keeps_no_keys_in_executors(spark, sf_small, run_root):
    """Keys of all time outgrow a state store, so they are looked up in the tables."""
    users = TB.read_table(spark, sf_small, TB.USERS)
    ingest.ingest_events(spark, TB.table_path(sf_small, TB.EVENTS), users, run_root)
    assert os.path.isdir(os.path.join(run_root, "_checkpoint")) and not state_folders(run_root)


@pytest.mark.parametrize("stream", [rollups.stream_daily_active_users, rollups.stream_user_activity])
def test_rollups_keep_no_keys_in_executors(spark, sf_small, run_root, stream):
    stream(spark, TB.table_path(sf_small, TB.EVENTS), run_root)
    assert os.path.isdir(os.path.join(run_root, "_checkpoint")) and not state_folders(run_root)
