"""Streaming ingestion of the event and payment feeds into clean tables.

Redelivered keys are dropped by comparing each micro-batch with the keys written
by earlier ones: the feed promises nothing about lateness, so every key counts,
and tables hold more keys than the memory of a state store.  Known users are
looked up within each micro-batch, whatever the size of the user export.
Each micro-batch writes its clean and quarantined rows to folders named by batch
id, so a batch replayed after a restart replaces its own output and nothing
is lost or written twice.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortlab.streaming.feeds import first_deliveries, overwrite_batch, read_batches, read_feed, run_to_end
from cohortlab.sources import tables as TB


def _known_users(users: DataFrame) -> DataFrame:
    return users.select("user_id").where(F.col("user_id").isNotNull()).distinct() \
                .withColumn("_known", F.lit(True))


def _first_reason(cases: list[tuple[str, Column]]) -> Column:
    out = F.lit(None).cast("string")
    for reason, failing in reversed(cases):
        out = F.when(failing, F.lit(reason)).otherwise(out)
    return out


PARTS = 16
"""Parts over which the rows of one user are spread in the look-up."""


def _with_known(rows: DataFrame, batch: DataFrame, users: DataFrame, key: str) -> DataFrame:
    """The batch's ``rows`` with ``_known``, true for users of the export.

    Streaming batches are planned without adaptive execution, so a user with
    a large share of the rows is spread by hand: the export meets only the
    distinct users of each part, and the rows join those part by part.
    """
    part = F.pmod(F.xxhash64(key), F.lit(PARTS)).alias("_part")
    found = (batch.select("user_id", part).distinct()
             .join(_known_users(users), "user_id").select("user_id", "_part", "_known"))
    return rows.select("*", part).join(found, ["user_id", "_part"], "left").drop("_part")


def _split_batches(out_root: str, schema: T.StructType, users: DataFrame, reason: Column):
    """Writes each batch's new rows, clean and quarantined; the key is the first column."""
    columns = schema.names
    key = T.StructType(schema.fields[:1])

    def handle(batch: DataFrame, batch_id: int) -> None:
        earlier = [read_batches(batch.sparkSession, f"{out_root}/{name}", key, before=batch_id)
                   for name in ("clean", "quarantine")] if batch_id else []
        rows = first_deliveries(batch, key.names, earlier)
        flagged = _with_known(rows, batch, users, columns[0]).select(*columns, reason.alias("_reason"))
        flagged.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            overwrite_batch(flagged.where(F.col("_reason").isNull()).select(*columns),
                            f"{out_root}/clean", batch_id)
            overwrite_batch(flagged.where(F.col("_reason").isNotNull())
                            .select(F.col("_reason").alias("reason"), *columns),
                            f"{out_root}/quarantine", batch_id)
        finally:
            flagged.unpersist()
    return handle


def event_table_schema(with_reason: bool = False) -> T.StructType:
    fields = [T.StructField("event_id", T.LongType()), T.StructField("user_id", T.LongType()),
              T.StructField("event_ts", T.TimestampNTZType()), T.StructField("event_date", T.DateType()),
              T.StructField("event_name", T.StringType())]
    if with_reason:
        fields = [T.StructField("reason", T.StringType())] + fields
    return T.StructType(fields)


def transaction_table_schema(with_reason: bool = False) -> T.StructType:
    fields = [T.StructField("transaction_id", T.LongType()), T.StructField("user_id", T.LongType()),
              T.StructField("transaction_ts", T.TimestampNTZType()),
              T.StructField("transaction_date", T.DateType()),
              T.StructField("amount", T.DecimalType(12, 2)), T.StructField("status", T.StringType())]
    if with_reason:
        fields = [T.StructField("reason", T.StringType())] + fields
    return T.StructType(fields)


def ingest_events(spark: SparkSession, feed_path: str, users: DataFrame, out_root: str,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Drain the event feed into ``out_root/clean`` and ``out_root/quarantine``.

    An event is quarantined when its user_id is NULL or unknown, or its name
    is NULL.  Returns the clean table after the run.
    """
    feed = read_feed(spark, feed_path, TB.EVENTS, max_files_per_trigger)
    staged = feed.select(
        "event_id", "user_id", "event_ts", F.to_date("event_ts").alias("event_date"),
        F.lower("event_name").alias("event_name"))
    reason = _first_reason([
        ("user_id is null", F.col("user_id").isNull()),
        ("unknown user", F.col("_known").isNull()),
        ("event_name is null", F.col("event_name").isNull()),
    ])
    run_to_end(staged, f"{out_root}/_checkpoint", _split_batches(out_root, event_table_schema(), users, reason))
    return read_batches(spark, f"{out_root}/clean", event_table_schema())


def ingest_transactions(spark: SparkSession, feed_path: str, users: DataFrame, out_root: str,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Drain the payment feed into ``out_root/clean`` and ``out_root/quarantine``.

    A row is quarantined when its amount is NULL or negative, its status is
    NULL, or its user_id matches no user.  Returns the clean table.
    """
    feed = read_feed(spark, feed_path, TB.TRANSACTIONS, max_files_per_trigger)
    staged = feed.select(
        "transaction_id", "user_id", "transaction_ts",
        F.to_date("transaction_ts").alias("transaction_date"),
        F.col("amount").cast("decimal(12,2)").alias("amount"),
        F.lower("status").alias("status"))
    reason = _first_reason([
        ("amount is null", F.col("amount").isNull()),
        ("negative amount", F.col("amount") < 0),
        ("status is null", F.col("status").isNull()),
        ("unknown user", F.col("_known").isNull()),
    ])
    run_to_end(staged, f"{out_root}/_checkpoint",
               _split_batches(out_root, transaction_table_schema(), users, reason))
    return read_batches(spark, f"{out_root}/clean", transaction_table_schema())


def read_quarantine(spark: SparkSession, out_root: str, schema: T.StructType) -> DataFrame:
    return read_batches(spark, f"{out_root}/quarantine", schema)

