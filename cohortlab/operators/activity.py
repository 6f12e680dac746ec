"""Per-user rollups of events and transactions, and the user activity layer.

Facts are always reduced to user grain (or user-day grain) by an aggregate
with map-side combining before they meet the user table, so a user holding
a large share of all events costs one partial-aggregate row per task, not a
skewed join partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlab.functions import expr as X

EVENT_ROLLUP_COLUMNS = ["user_id", "first_app_open_at", "last_app_open_at",
                        "app_open_count", "receipt_scan_count", "active_days"]


def user_days(staged_events: DataFrame) -> DataFrame:
    """Per user and active day: first and last open, open and scan counts."""
    is_open = X.is_open("event_name")
    return (staged_events
            .where(F.col("user_id").isNotNull())
            .groupBy("user_id", "event_date")
            .agg(F.min(F.when(is_open, F.col("event_ts"))).alias("first_open"),
                 F.max(F.when(is_open, F.col("event_ts"))).alias("last_open"),
                 F.count_if(is_open).alias("opens"),
                 F.count_if(X.is_scan("event_name")).alias("scans")))


def rollup_days(daily: DataFrame, with_open_dates: bool = False) -> DataFrame:
    """The per-user rollup of ``user_days``, one row per user and day."""
    aggs = [F.min("first_open").alias("first_app_open_at"),
            F.max("last_open").alias("last_app_open_at"),
            F.sum("opens").cast("bigint").alias("app_open_count"),
            F.sum("scans").cast("bigint").alias("receipt_scan_count"),
            F.count(F.lit(1)).cast("bigint").alias("active_days")]
    if with_open_dates:
        aggs.append(F.array_sort(F.collect_list(F.when(F.col("opens") > 0, F.col("event_date"))))
                    .alias("open_dates"))
    return daily.groupBy("user_id").agg(*aggs)


def user_event_rollup(staged_events: DataFrame, with_open_dates: bool = False) -> DataFrame:
    """Per user: first and last open, open and scan counts, distinct active days.

    Takes staged events (one row per event_id).  Aggregates first to
    (user, day) and then to user, which replaces a distinct count with a plain
    count of day rows and keeps both shuffles small.  ``with_open_dates``
    also keeps the sorted dates with an open (``open_dates``), so retention
    flags can come from the same pass.
    """
    return rollup_days(user_days(staged_events), with_open_dates)


def delivered_event_rollup(typed_events: DataFrame, repeated: DataFrame) -> DataFrame:
    """``user_event_rollup`` of events with their copies, and each user's days with an open.

    Copies change counts only, so those of ``repeated`` (see
    ``staging.repeated_events``) are taken off again and the events need not be
    made distinct.  Days are bits of one number per user and span of 64 days;
    ``open_spans`` lists the spans with an open (``retention.opened_in_spans``).
    """
    values = ["user_id", "event_ts", "event_name"]
    counted = (typed_events.select(*values, F.lit(1).cast("bigint").alias("n"))
               .union(repeated.select(*values, -F.col("copies"))))
    is_open = X.is_open("event_name")
    day = F.unix_date(F.to_date("event_ts"))
    bit = F.call_function("shiftleft", F.lit(1).cast("bigint"), day.bitwiseAND(63))
    spans = (counted.where(F.col("user_id").isNotNull())
             .groupBy("user_id", F.shiftright(day, 6).alias("span"))
             .agg(F.bit_or(bit).alias("days"), F.bit_or(F.when(is_open, bit)).alias("open_days"),
                  F.min(F.when(is_open, F.col("event_ts"))).alias("first_open"),
                  F.max(F.when(is_open, F.col("event_ts"))).alias("last_open"),
                  F.sum(F.when(is_open, F.col("n")).otherwise(0)).alias("opens"),
                  F.sum(F.when(X.is_scan("event_name"), F.col("n")).otherwise(0)).alias("scans")))
    # Events without a time have no bit and count as one day, as in ``rollup_days``.
    return (spans.groupBy("user_id")
            .agg(F.min("first_open").alias("first_app_open_at"), F.max("last_open").alias("last_app_open_at"),
                 F.sum("opens").alias("app_open_count"), F.sum("scans").alias("receipt_scan_count"),
                 F.sum(F.coalesce(F.bit_count("days"), F.lit(1))).alias("active_days"),
                 F.collect_list(F.when(F.col("open_days").isNotNull(), F.struct("span", "open_days"))).alias("open_spans")))


TRANSACTION_ROLLUP_COLUMNS = ["user_id", "first_transaction_at",
                              "completed_transactions", "gross_transaction_value"]


def user_transaction_rollup(staged_txns: DataFrame) -> DataFrame:
    """Per user: first transaction of any status, count and value of completed ones."""
    completed = F.coalesce(F.col("status") == F.lit(X.COMPLETED), F.lit(False))
    return (staged_txns
            .groupBy("user_id")
            .agg(F.min("transaction_ts").alias("first_transaction_at"),
                 F.count_if(completed).cast("bigint").alias("completed_transactions"),
                 F.sum(F.when(completed, F.col("amount")))
                  .cast("decimal(38,2)").alias("gross_transaction_value")))


ACTIVITY_COLUMNS = [
    "user_id", "signup_date", "acquisition_channel", "platform", "region",
    "activated_7d", "first_app_open_at", "last_app_open_at", "app_open_count",
    "receipt_scan_count", "active_days", "first_transaction_at",
    "completed_transactions", "gross_transaction_value", "transaction_activated_7d",
]


def transaction_activated(first_txn: str = "first_transaction_at",
                          signup: str = "signup_date", days: int = 7):
    """First transaction dated on or before signup + ``days``; never NULL.

    Status and a lower bound are not checked, matching the activity layer's
    definition; see ``kpis.qualified_activation`` for the documented one.
    """
    return F.coalesce(F.to_date(F.col(first_txn)) <= F.date_add(F.col(signup), days),
                      F.lit(False))


def user_activity(staged_users: DataFrame, event_rollup: DataFrame,
                  txn_rollup: DataFrame, days: int = 7, keep=()) -> DataFrame:
    """One row per user: attributes, event and transaction rollups, activation.

    Both rollups come out of aggregates hash-partitioned on user_id, so the
    two left joins shuffle only the user table.  Columns named in ``keep``
    (such as ``open_dates``) are carried through after the standard ones.
    """
    joined = (staged_users
              .join(event_rollup, "user_id", "left")
              .join(txn_rollup, "user_id", "left"))
    return joined.select(
        "user_id", "signup_date", "acquisition_channel", "platform", "region",
        "activated_7d", "first_app_open_at", "last_app_open_at",
        F.coalesce("app_open_count", F.lit(0)).cast("bigint").alias("app_open_count"),
        F.coalesce("receipt_scan_count", F.lit(0)).cast("bigint").alias("receipt_scan_count"),
        F.coalesce("active_days", F.lit(0)).cast("bigint").alias("active_days"),
        "first_transaction_at",
        F.coalesce("completed_transactions", F.lit(0)).cast("bigint")
         .alias("completed_transactions"),
        F.coalesce("gross_transaction_value", F.lit(0).cast("decimal(38,2)"))
         .cast("decimal(38,2)").alias("gross_transaction_value"),
        transaction_activated(days=days).alias("transaction_activated_7d"),
        *keep,
    )


def user_open_dates(events: DataFrame) -> DataFrame:
    """Per user with a non-NULL id: the sorted distinct dates of its app opens.

    One row per user, hash-partitioned on user_id.  The array is bounded by
    the number of calendar days, however many events a user has, and the
    set is built with map-side combining, so a heavy user is cheap.  Raw or
    staged events give the same result: copies share their date.
    """
    return (events
            .where(F.col("user_id").isNotNull() & X.is_open("event_name"))
            .groupBy("user_id")
            .agg(F.array_sort(F.collect_set(F.to_date("event_ts"))).alias("open_dates")))
