"""Jobs that write: warehouse load, mart build, findings files, incremental
event merge and user upsert.

Every output lives under a root folder that the caller passes; by default
it is the job's folder in the shared workspace (``spark.checkpoint.dir``).
Tables are versioned (``sources.versioned``), so a refresh becomes visible
only once complete and a rerun or resume writes the same rows.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortlab.operators import kpis as K
from cohortlab.operators import loading as L
from cohortlab.operators import quality as Q
from cohortlab.operators import retention as R
from cohortlab.operators import segments as G
from cohortlab.operators import staging as S
from cohortlab.operators import experiments as E
from cohortlab.operators import activity as A
from cohortlab.plans import jobs
from cohortlab.sources import tables as TB
from cohortlab.sources.versioned import VersionedTable
from cohortlab.sources.workspace import job_dir

QUARANTINE_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("reason", T.StringType()),
    T.StructField("row_json", T.StringType()),
])

LOAD_ORDER = [TB.USERS, TB.TRANSACTIONS, TB.REWARDS, TB.EVENTS, TB.ASSIGNMENTS, TB.CAMPAIGNS]


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def check_declared_types(spark: SparkSession, source_dir: str) -> None:
    """Fails when a raw table is missing or a column's stored type differs.

    Reads only Parquet footers, so it runs before any data is touched.
    """
    for name, declared in TB.SCHEMAS.items():
        stored = spark.read.parquet(TB.table_path(source_dir, name)).schema
        types = {f.name: f.dataType for f in stored.fields}
        for field in declared.fields:
            if field.name not in types:
                raise ValueError(f"{name}: column {field.name} is missing")
            if types[field.name] != field.dataType:
                raise ValueError(f"{name}.{field.name}: stored as {types[field.name].simpleString()},"
                                 f" declared {field.dataType.simpleString()}")


def warehouse_tables(spark: SparkSession, root: str) -> dict[str, VersionedTable]:
    """The six tables and the quarantine, which become current by one commit."""
    schemas = TB.SCHEMAS | {"quarantine": QUARANTINE_SCHEMA}
    return {name: VersionedTable(spark, f"{root}/{name}", schema, commits=f"{root}/_commits")
            for name, schema in schemas.items()}


def load_source_tables(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Load the six raw exports into typed warehouse tables, validated first.

    Exact repeats collapse; rows breaking a declared constraint go to the
    quarantine table with their reason.  All seven tables are written as one
    new version and committed only when users and events were loaded, so a
    failed load leaves the previous contents in place.  Returns per table the
    raw, loaded and quarantined row counts.
    """
    root = root or job_dir(spark, "warehouse", source_dir)
    check_declared_types(spark, source_dir)
    raw = TB.RawTables(spark, source_dir)
    targets = warehouse_tables(spark, root)
    version = (targets[TB.USERS].latest() or 0) + 1

    def load(name: str) -> None:
        # Children check their foreign keys against the parent rows already
        # written for this version, so no parent is recomputed.
        parents = {}
        if name in (TB.TRANSACTIONS, TB.REWARDS, TB.EVENTS, TB.ASSIGNMENTS):
            parents["user_id"] = _written(spark, targets[TB.USERS], version).select("user_id")
        if name == TB.REWARDS:
            parents["transaction_id"] = (_written(spark, targets[TB.TRANSACTIONS], version)
                                         .select("transaction_id"))
        kept: list[DataFrame] = []

        def store(keys: DataFrame) -> DataFrame:
            kept.append(keys.persist(StorageLevel.MEMORY_AND_DISK))
            keys.count()
            return keys

        try:
            c = L.classify(raw.table(name), name, parents, store)
            targets[name].write(L.loaded(c), version)
            targets["quarantine"].write_part(L.quarantined(c, name), version, name)
        finally:
            for keys in kept:
                keys.unpersist()

    # Users first, then transactions (the ledger's parent), then the rest at once.
    for wave in ([TB.USERS], [TB.TRANSACTIONS], [TB.REWARDS, TB.EVENTS, TB.ASSIGNMENTS, TB.CAMPAIGNS]):
        run_concurrently([lambda n=n: load(n) for n in wave])

    if (_written(spark, targets[TB.USERS], version).limit(1).count() == 0
            or _written(spark, targets[TB.EVENTS], version).limit(1).count() == 0):
        for t in targets.values():
            t.discard(version)
        raise RuntimeError("load rejected: no user or no event passed validation")
    targets[TB.USERS].commit(version)  # and with it every other table
    return load_summary(spark, source_dir, root)


def _written(spark: SparkSession, table: VersionedTable, version: int) -> DataFrame:
    """Rows of a version written in this run, before it is committed."""
    return spark.read.schema(table.schema).parquet(table.version_path(version))


def run_concurrently(tasks: list[Callable[[], object]], workers: int = 4) -> list[object]:
    """Run independent Spark jobs side by side; the first failure is raised."""
    if len(tasks) == 1:
        return [tasks[0]()]
    with ThreadPoolExecutor(max_workers=min(workers, len(tasks))) as pool:
        return [f.result() for f in [pool.submit(t) for t in tasks]]


def load_summary(spark: SparkSession, source_dir: str, root: str) -> DataFrame:
    """Raw, loaded and quarantined row counts per table of the current load."""
    targets = warehouse_tables(spark, root)
    zero = F.lit(0).cast("bigint")
    parts = [targets["quarantine"].read().groupBy("table_name").agg(
        zero.alias("rows_read"), zero.alias("rows_loaded"),
        F.count(F.lit(1)).alias("rows_quarantined"))]
    for name in TB.SCHEMAS:
        parts.append(TB.read_table(spark, source_dir, name).agg(
            F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("rows_read"),
            zero.alias("rows_loaded"), zero.alias("rows_quarantined")))
        parts.append(targets[name].read().agg(
            F.lit(name).alias("table_name"), zero.alias("rows_read"),
            F.count(F.lit(1)).alias("rows_loaded"), zero.alias("rows_quarantined")))
    counts = ["rows_read", "rows_loaded", "rows_quarantined"]
    return (_union(parts).groupBy("table_name")
            .agg(*[F.sum(c).cast("bigint").alias(c) for c in counts])
            .where(F.col("table_name").isin(list(TB.SCHEMAS))))


def reload_table(spark: SparkSession, df: DataFrame, root: str) -> int:
    """Full refresh of one table: its rows become exactly ``df``'s.

    The new contents are written as the next version and committed, so an
    existing table is replaced in one step, a missing one is created, and
    empty input leaves an empty table.  Returns the rows loaded, counted from
    the written files.
    """
    table = VersionedTable(spark, root, df.schema)
    version = table.replace(df)
    return table.read(version).count()


# ---------------------------------------------------------------- marts

VIEWS = ["stg_users", "stg_events", "stg_transactions", "int_user_activity"]
MARTS = ["mart_user_retention", "mart_funnel", "mart_kpi_monthly", "mart_user_segments",
         "mart_experiment_readout"]


def materialize(spark: SparkSession, df: DataFrame, name: str, kind: str, root: str) -> None:
    """Publish a result as a view (lazy, recomputed when read) or a table.

    A table, whose name may begin with a schema, is written as a new
    committed version under ``root/name`` and
    the catalog entry is pointed at it, so readers switch in one step.  Only a
    table whose columns changed is dropped and created anew.
    """
    if kind == "view":
        df.createOrReplaceTempView(name)
        return
    if kind != "table":
        raise ValueError("kind must be 'view' or 'table'")
    t = VersionedTable(spark, f"{root}/{name}", df.schema)
    v = t.replace(df)
    if spark.catalog.tableExists(name):
        if spark.table(name).dtypes == df.dtypes:
            spark.sql(f"ALTER TABLE {name} SET LOCATION '{t.version_path(v)}'")
            return
        spark.sql(f"DROP TABLE {name}")
    spark.sql(f"CREATE TABLE {name} USING parquet LOCATION '{t.version_path(v)}'")


def build_marts(spark: SparkSession, source_dir: str, root: str | None = None, *,
                schema: str | None = None) -> DataFrame:
    """Rebuild the staging and intermediate views and the five marts.

    Source tests are written first, as a side table, and do not stop the
    build.  The repeated events they find and the user activity layer, which
    feeds four marts, are persisted for the build.  The mart tables go to
    ``schema``, which is created if needed, or to the current one; the views
    belong to the session.
    Returns one row per relation with its kind and row count.
    """
    root = root or job_dir(spark, "marts", source_dir)
    if schema:
        spark.sql(f"CREATE SCHEMA IF NOT EXISTS {schema}")
    table_of = {n: f"{schema}.{n}" if schema else n for n in MARTS}
    raw = TB.RawTables(spark, source_dir)
    repeated = S.repeated_events(raw.events).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        tests = Q.validate_sources(raw, repeated)
        VersionedTable(spark, f"{root}/source_tests", tests.schema).replace(tests)
        view_rows = _build_models(spark, raw, repeated, root, table_of)
    finally:
        repeated.unpersist()

    rows = [_row_count(spark.table(n), n, "view") if n not in view_rows else
            spark.range(1).select(F.lit(n).alias("relation"), F.lit("view").alias("kind"),
                                  F.lit(view_rows[n]).cast("bigint").alias("rows")) for n in VIEWS]
    return _union(rows + [_row_count(spark.table(table_of[n]), n, "table") for n in MARTS])


def _row_count(df: DataFrame, relation: str, kind: str) -> DataFrame:
    return (df.agg(F.count(F.lit(1)).cast("bigint").alias("rows"))
            .select(F.lit(relation).alias("relation"), F.lit(kind).alias("kind"), "rows"))


def _build_models(spark: SparkSession, raw: TB.RawTables, repeated: DataFrame, root: str,
                  table_of: dict[str, str]) -> dict[str, int]:
    """Publish the views and marts; returns the row counts of views that the build has counted."""
    users = S.stage_users(raw.users)
    events = S.stage_events(raw.events)
    txns = S.stage_transactions(raw.transactions)
    txn_rollup = A.user_transaction_rollup(txns)
    activity = A.user_activity(users, A.user_event_rollup(events), txn_rollup)
    for name, df in (("stg_users", users), ("stg_events", events),
                     ("stg_transactions", txns), ("int_user_activity", activity)):
        materialize(spark, df, name, "view", root)

    # One pass over events gives every user's activity and days with an open; the
    # four user-based marts are all cut from it, so it is persisted once.
    rollup = A.delivered_event_rollup(S.typed_events(raw.events), repeated)
    facts = (A.user_activity(users, rollup, txn_rollup, keep=("open_spans",))
             .select("*", *R.retention_flags(opened=R.opened_in_spans)).drop("open_spans")
             .persist(StorageLevel.MEMORY_AND_DISK))
    try:
        user_cols = activity.columns
        retention = facts.select("user_id", "signup_date",
                                 F.trunc("signup_date", "month").alias("signup_month"),
                                 "acquisition_channel", "platform", "region", "activated_7d",
                                 *R.BANDS)
        marts = {
            "mart_user_retention": retention,
            "mart_funnel": K.funnel(facts),
            "mart_kpi_monthly": K.kpi_monthly_from_facts(facts),
            "mart_user_segments": G.user_segments(facts.select(*user_cols), as_of=jobs.SEGMENT_AS_OF),
            "mart_experiment_readout": E.experiment_readout(
                S.stage_assignments(raw.assignments), raw.events, txns),
        }
        run_concurrently([lambda n=n, df=df: materialize(spark, df, table_of[n], "table", root)
                          for n, df in marts.items()])
        # Facts have one row per staged user; staged events are all rows but the further copies.
        copies = repeated.agg(F.coalesce(F.sum("copies"), F.lit(0))).first()[0]
        n_users = facts.count()
        return {"stg_users": n_users, "int_user_activity": n_users, "stg_events": raw.events.count() - copies}
    finally:
        facts.unpersist()


# ---------------------------------------------------------------- findings files

def export_csv(df: DataFrame, path: str) -> None:
    """Headered CSV with no index column, one file; for report-sized frames only.

    Values keep their spaces (Spark trims them on write by default), and
    doubles are printed with every digit needed to read them back exactly.
    The single file comes from moving the finished, small result into one
    partition, so the work that produces it keeps its parallelism.
    """
    df.repartition(1).write.mode("overwrite").options(**TB.CSV_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return (spark.read.schema(schema).options(**TB.CSV_OPTIONS).option("mode", "FAILFAST")
            .csv(path))


def findings_report(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the cohort summary, headline findings and experiment verdict files.

    The three results are report-sized (cohorts, one row, experiments), so
    each is written as a single CSV.  Returns the experiment verdicts read
    back from their file.
    """
    out_dir = out_dir or job_dir(spark, "findings", source_dir)
    cohort = jobs.cohort_summary(spark, source_dir)
    headline = jobs.headline_findings(spark, source_dir)
    summary = jobs.experiment_summary(spark, source_dir)
    export_csv(cohort, f"{out_dir}/cohort_summary")
    export_csv(headline, f"{out_dir}/headline_findings")
    export_csv(summary, f"{out_dir}/experiment_summary")
    return read_csv(spark, f"{out_dir}/experiment_summary", summary.schema)


# ---------------------------------------------------------------- incremental loads

EVENT_TABLE_SCHEMA = T.StructType([
    T.StructField("event_id", T.LongType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("event_ts", T.TimestampNTZType()),
    T.StructField("event_date", T.DateType()),
    T.StructField("event_name", T.StringType()),
])


MERGED_EVENT_SCHEMA = T.StructType(
    [f for f in EVENT_TABLE_SCHEMA.fields if f.name != "event_date"]
    + [T.StructField("event_date", T.DateType()), T.StructField("load_id", T.StringType())])


def read_event_table(spark: SparkSession, root: str) -> DataFrame:
    """The merged event table: every date and load partition, staged columns only."""
    return (spark.read.schema(MERGED_EVENT_SCHEMA).parquet(root)
            .select(*[f.name for f in EVENT_TABLE_SCHEMA.fields]))


def write_event_partitions(df: DataFrame, root: str, load_id: str) -> None:
    """Write staged events as ``event_date=<d>/load_id=<id>`` partitions of the table.

    Rows are rebalanced on the date first, so each date is written as a few files
    (adaptive execution splits a date that is very large) rather than one
    small file per task and date.
    """
    _write_partitions(df.hint("rebalance", "event_date"), root, load_id)


def _write_partitions(df: DataFrame, root: str, load_id: str) -> None:
    """Replace exactly the (date, load) partitions the rows fall in, by dynamic overwrite."""
    (df.select(*[f.name for f in EVENT_TABLE_SCHEMA.fields]).withColumn("load_id", F.lit(load_id))
       .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
       .partitionBy("event_date", "load_id").parquet(root))


EVENTS_PER_PART = 2_000_000
"""Delivered events of one date that one task merges and writes."""


def merge_new_events(spark: SparkSession, root: str, delivery: DataFrame, load_id: str) -> None:
    """Insert the delivery's events whose event_id the table does not hold yet.

    The table is partitioned by event date and then by load.  Copies of an
    event share its timestamp and so its date, so the delivery is compared
    only with the existing partitions of the dates it contains (a list
    bounded by the calendar), and only their event_id column is read.  The
    load's own partitions are left out of the comparison, so rerunning or
    resuming a load rewrites them with the same rows and no event_id is ever
    stored twice.

    Delivered events and existing ids are dealt once, by date and, on dates with
    many events, by part of the ids.  Repeats collapse, known events go and the
    partitions are written where the rows then are.
    """
    staged = S.typed_events(delivery).withColumn("event_date", F.to_date("event_ts"))
    dates = staged.groupBy("event_date").count().collect()
    if not dates:
        return
    on_dates = F.col("event_date").isin([r["event_date"] for r in dates if r["event_date"] is not None])
    existing = (spark.read.schema(MERGED_EVENT_SCHEMA).parquet(root)
                .where(on_dates & (F.col("load_id") != F.lit(load_id)) & F.col("event_id").isNotNull())
                .select("event_date", "event_id", F.lit(True).alias("_known")))
    large = {r["event_date"]: -(-r["count"] // EVENTS_PER_PART) for r in dates if r["count"] > EVENTS_PER_PART}
    parts = reduce(lambda other, d: F.when(F.col("event_date").eqNullSafe(F.lit(d)), large[d]).otherwise(other),
                   large, F.lit(1))
    dealt = (staged.withColumn("_known", F.lit(False)).unionByName(existing, allowMissingColumns=True)
             .withColumn("_part", F.pmod(F.xxhash64("event_id"), parts))
             .repartition("event_date", "_part"))
    same_id = Window.partitionBy("event_date", "_part", "event_id")
    in_order = same_id.orderBy("user_id", "event_ts", "event_name")
    # Equal rows share a rank, which is the number of the first of them.
    new = (dealt.withColumn("_first", F.row_number().over(in_order) == F.rank().over(in_order))
           .withColumn("_known", F.max("_known").over(same_id))
           .where(F.col("_first") & ~F.col("_known")))
    _write_partitions(new, root, load_id)


USER_SCHEMA = TB.SCHEMAS[TB.USERS]


def upsert_users(spark: SparkSession, dim: VersionedTable, export: DataFrame,
                 quarantine: VersionedTable) -> int:
    """Upsert a user export into the user dimension by user_id.

    A user_id with exactly one distinct (lower-cased) export row gets that
    row; one with several distinct rows keeps its current row and its export
    rows go to the quarantine table.  The new dimension is committed as the
    next version, so running the same upsert again gives the same rows.
    Returns the committed version.
    """
    batch = S.users_lowered(export).distinct()
    counts = batch.groupBy("user_id").count()
    conflicted = counts.where(F.col("count") > 1).select("user_id")
    accepted = batch.join(conflicted, "user_id", "left_anti")
    current = dim.read()
    new_state = (current.join(accepted.select("user_id"), "user_id", "left_anti")
                 .unionByName(accepted))
    latest = dim.latest()
    version = 0 if latest is None else latest + 1
    dim.write(new_state, version)
    quarantine.write(batch.join(conflicted, "user_id", "left_semi"), version)
    quarantine.commit(version)
    dim.commit(version)
    return version
