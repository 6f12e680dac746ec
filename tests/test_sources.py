"""Source readers and writers: CSV exports, declared tables, JDBC settings."""

from __future__ import annotations

import os
import tempfile
from types import SimpleNamespace

import pytest

from cohortlab.plans.loads import export_csv
from cohortlab.sources import jdbc
from cohortlab.sources import tables as TB
from cohortlab.sources.workspace import workspace_root


def test_csv_round_trip_with_declared_schema(spark, odd_dir):
    out = tempfile.mkdtemp(prefix="csv-")
    for name in TB.SCHEMAS:
        export_csv(TB.read_table(spark, odd_dir, name), os.path.join(out, f"{name}.csv"))
        back = TB.read_csv_table(spark, out, name)
        orig = TB.read_table(spark, odd_dir, name)
        assert back.schema == orig.schema
        assert back.exceptAll(orig).count() == 0 and orig.exceptAll(back).count() == 0, name


def test_csv_missing_file_fails(spark):
    with pytest.raises(Exception):
        TB.read_csv_table(spark, tempfile.mkdtemp(), TB.USERS).count()


def test_create_source_tables_is_idempotent(spark):
    loc = tempfile.mkdtemp(prefix="tables-")
    names = TB.create_source_tables(spark, "raw_exports", loc)
    assert TB.create_source_tables(spark, "raw_exports", loc) == names
    for name in names:
        table = name.split(".")[1]
        assert spark.table(name).schema == TB.SCHEMAS[table]
        assert spark.table(name).count() == 0


def test_jdbc_settings_report_every_missing_variable():
    with pytest.raises(ValueError, match="PGHOST, PGPORT, PGDATABASE, PGUSER, PGPASSWORD"):
        jdbc.settings_from_env({})
    with pytest.raises(ValueError, match="^missing connection settings: PGPASSWORD$"):
        jdbc.settings_from_env({"PGHOST": "h", "PGPORT": "5432", "PGDATABASE": "d", "PGUSER": "u"})
    s = jdbc.settings_from_env({"PGHOST": "h", "PGPORT": "5432", "PGDATABASE": "d",
                                "PGUSER": "u", "PGPASSWORD": "made-up-for-the-test"})
    assert s["url"] == "jdbc:postgresql://h:5432/d?sslmode=require"


def test_row_count_check_with_expected_users(spark, odd_dir):
    from cohortlab.operators import quality as Q
    raw = TB.RawTables(spark, odd_dir)
    rows = {r["table_name"]: r for r in Q.check_row_counts(raw).collect()}
    distinct_users = rows[TB.USERS]["distinct_keys"]
    assert all(r["passed"] for r in rows.values())
    ok = {r["table_name"]: r["passed"]
          for r in Q.check_row_counts(raw, expected_users=distinct_users).collect()}
    bad = {r["table_name"]: r["passed"]
           for r in Q.check_row_counts(raw, expected_users=distinct_users + 1).collect()}
    assert ok[TB.USERS] is True and bad[TB.USERS] is False
    assert bad[TB.EVENTS] is True


def test_cluster_needs_a_shared_folder():
    def session(master, **conf):
        return SimpleNamespace(sparkContext=SimpleNamespace(master=master),
                               conf=SimpleNamespace(get=lambda name, default=None: conf.get(name, default)))
    shared, local = {"spark.checkpoint.dir": "hdfs:/shared/"}, {"spark.sql.warehouse.dir": "/home/me/warehouse"}
    assert workspace_root(session("yarn", **shared)) == "hdfs:/shared/cohortlab"
    assert workspace_root(session("local[4]", **local)) == "/home/me/warehouse/_checkpoints/cohortlab"
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        workspace_root(session("yarn", **local))
