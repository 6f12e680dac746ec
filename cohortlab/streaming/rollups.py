"""Streaming rollups kept current in tables keyed by date or by user.

Each micro-batch stores what it adds, reduced to one row per event, user and day
or opener, in a folder named by its id.  The rows of the keys it changed are then
added up over all folders through its own and written as version ``n`` of a keyed
table.  Replaying a batch after a restart rewrites the same folder and version,
and nothing is held in executors between batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortlab.functions import expr as X
from cohortlab.sources.versioned import KeyedTable
from cohortlab.operators import activity as A
from cohortlab.streaming.feeds import first_deliveries, overwrite_batch, read_batches, read_feed, run_to_end
from cohortlab.sources import tables as TB

DAU_SCHEMA = T.StructType([T.StructField("event_date", T.DateType()),
                           T.StructField("dau", T.LongType())])

USER_ROLLUP_SCHEMA = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("first_app_open_at", T.TimestampNTZType()),
    T.StructField("last_app_open_at", T.TimestampNTZType()),
    T.StructField("app_open_count", T.LongType()),
    T.StructField("receipt_scan_count", T.LongType()),
    T.StructField("active_days", T.LongType()),
])


EVENT_ID = T.StructType([T.StructField("event_id", T.LongType())])

USER_DAY_SCHEMA = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("event_date", T.DateType()),
    T.StructField("first_open", T.TimestampNTZType()),
    T.StructField("last_open", T.TimestampNTZType()),
    T.StructField("opens", T.LongType()),
    T.StructField("scans", T.LongType()),
])

OPENER_SCHEMA = T.StructType([T.StructField("event_date", T.DateType()),
                              T.StructField("user_id", T.LongType())])


def _of_changed_keys(spark: SparkSession, root: str, schema: T.StructType, key: str, batch_id: int) -> DataFrame:
    """Stored rows through a batch whose key the batch changed."""
    rows = read_batches(spark, root, schema, before=batch_id + 1)
    if not batch_id:
        return rows
    changed = spark.read.schema(schema).parquet(f"{root}/batch_id={batch_id}").select(key).distinct()
    return rows.join(changed, key, "left_semi")


def stream_daily_active_users(spark: SparkSession, feed_path: str, out_root: str,
                              max_files_per_trigger: int | None = None) -> DataFrame:
    """Distinct users with an open per event date, maintained from the feed.

    Openers are stored once per date, so a repeat or a late row changes only
    its own date's count.  Returns the per-date table after the run.
    """
    table = KeyedTable(spark, f"{out_root}/daily_active_users", DAU_SCHEMA, ["event_date"])
    openers = f"{out_root}/openers"

    def handle(batch: DataFrame, batch_id: int) -> None:
        earlier = [read_batches(spark, openers, OPENER_SCHEMA, before=batch_id)] if batch_id else []
        overwrite_batch(first_deliveries(batch.distinct(), OPENER_SCHEMA.names, earlier), openers, batch_id)
        table.upsert(_of_changed_keys(spark, openers, OPENER_SCHEMA, "event_date", batch_id)
                     .groupBy("event_date").agg(F.count(F.lit(1)).cast("bigint").alias("dau")), batch_id)

    feed = read_feed(spark, feed_path, TB.EVENTS, max_files_per_trigger)
    opens = (feed.where(F.col("user_id").isNotNull() & X.is_open("event_name"))
             .select(F.to_date("event_ts").alias("event_date"), "user_id"))
    run_to_end(opens, f"{out_root}/_checkpoint", handle)
    return table.read()


def stream_user_activity(spark: SparkSession, feed_path: str, out_root: str,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Per-user event rollup kept equal to the batch rollup of all rows read.

    An event_id of an earlier batch is not counted again.  New events are
    reduced to one row per user and day, so a user with very many events
    costs no more than the calendar has days.
    """
    table = KeyedTable(spark, f"{out_root}/user_event_rollup", USER_ROLLUP_SCHEMA, ["user_id"])
    ids, days = f"{out_root}/event_ids", f"{out_root}/user_days"

    def handle(batch: DataFrame, batch_id: int) -> None:
        earlier = [read_batches(spark, ids, EVENT_ID, before=batch_id)] if batch_id else []
        new = first_deliveries(batch, ["event_id"], earlier)
        overwrite_batch(A.user_days(new), days, batch_id)
        overwrite_batch(batch.select("event_id"), ids, batch_id)
        merged = (_of_changed_keys(spark, days, USER_DAY_SCHEMA, "user_id", batch_id)
                  .groupBy("user_id", "event_date")
                  .agg(F.min("first_open").alias("first_open"), F.max("last_open").alias("last_open"),
                       F.sum("opens").alias("opens"), F.sum("scans").alias("scans")))
        table.upsert(A.rollup_days(merged), batch_id)

    feed = read_feed(spark, feed_path, TB.EVENTS, max_files_per_trigger)
    events = (feed.where(F.col("user_id").isNotNull())
              .select("event_id", "user_id", "event_ts", F.to_date("event_ts").alias("event_date"), "event_name"))
    run_to_end(events, f"{out_root}/_checkpoint", handle)
    return table.read()
