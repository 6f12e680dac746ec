"""Streaming jobs over one source folder's exports, run until drained.

Each job keeps its tables and checkpoint in a fixed folder per source in
the shared workspace, so calling it again resumes from the checkpoint and
returns the same final table. New files in a feed's folder are added to it.
An export that has been written anew, so that its oldest file is another, is
read from its beginning into a folder of its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortlab.sources import tables as TB
from cohortlab.sources.versioned import first_delivery
from cohortlab.sources.workspace import job_dir, source_tag
from cohortlab.streaming import ingest, rollups


def _feed_dir(spark: SparkSession, job: str, source_dir: str, table: str) -> str:
    """The job's folder for this source, as long as the feed is the same one."""
    first = first_delivery(spark, TB.table_path(source_dir, table))
    return f"{job_dir(spark, job, source_dir)}/{source_tag(first)}"


def stream_event_ingest(spark: SparkSession, source_dir: str, out_root: str | None = None,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Clean event table from the event feed; redeliveries dropped, invalid events quarantined."""
    out_root = out_root or _feed_dir(spark, "stream_event_ingest", source_dir, TB.EVENTS)
    return ingest.ingest_events(spark, TB.table_path(source_dir, TB.EVENTS),
                                TB.read_table(spark, source_dir, TB.USERS), out_root,
                                max_files_per_trigger)


def stream_transaction_ingest(spark: SparkSession, source_dir: str, out_root: str | None = None,
                              max_files_per_trigger: int | None = None) -> DataFrame:
    """Clean payment table from the payment feed; repeats dropped, invalid rows quarantined."""
    out_root = out_root or _feed_dir(spark, "stream_transaction_ingest", source_dir, TB.TRANSACTIONS)
    return ingest.ingest_transactions(spark, TB.table_path(source_dir, TB.TRANSACTIONS),
                                      TB.read_table(spark, source_dir, TB.USERS), out_root,
                                      max_files_per_trigger)


def stream_daily_active_users(spark: SparkSession, source_dir: str, out_root: str | None = None,
                              max_files_per_trigger: int | None = None) -> DataFrame:
    """Per-date distinct openers kept current from the event feed, late rows included."""
    out_root = out_root or _feed_dir(spark, "stream_daily_active_users", source_dir, TB.EVENTS)
    return rollups.stream_daily_active_users(spark, TB.table_path(source_dir, TB.EVENTS),
                                             out_root, max_files_per_trigger)


def stream_user_activity_upsert(spark: SparkSession, source_dir: str, out_root: str | None = None,
                                max_files_per_trigger: int | None = None) -> DataFrame:
    """Per-user event rollup merged batch by batch from the event feed."""
    out_root = out_root or _feed_dir(spark, "stream_user_activity_upsert", source_dir, TB.EVENTS)
    return rollups.stream_user_activity(spark, TB.table_path(source_dir, TB.EVENTS),
                                        out_root, max_files_per_trigger)
