"""Staging: typed, case-folded, de-duplicated views of the raw exports.

Repeated deliveries are identical copies of one key, so de-duplication is a
hash aggregate on the key with map-side combining.  Conflict detection (a key
held by several different rows) compares the smallest and largest row per key
in the same single aggregate, instead of counting distinct rows, so a hot key
is reduced on the map side and never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlab.functions import expr as X


def _unique_rows(df: DataFrame, keys: list[str], cols: list[str]) -> DataFrame:
    """One row per key whose rows are all identical; conflicting keys vanish."""
    others = [c for c in cols if c not in keys]
    row = F.struct(*others)
    agg = df.groupBy(*keys).agg(F.min(row).alias("_lo"), F.max(row).alias("_hi"))
    return (agg.where(F.col("_lo").eqNullSafe(F.col("_hi")))
               .select(*keys, *[F.col("_lo")[c].alias(c) for c in others])
               .select(*cols))


def users_lowered(users: DataFrame) -> DataFrame:
    """User attributes with channel, platform and region lower-cased, untrimmed."""
    return users.select(
        F.col("user_id").cast("bigint").alias("user_id"),
        F.col("signup_date").cast("date").alias("signup_date"),
        F.lower("acquisition_channel").alias("acquisition_channel"),
        F.lower("platform").alias("platform"),
        F.lower("region").alias("region"),
        F.col("activated_7d").cast("boolean").alias("activated_7d"),
    )


USER_COLUMNS = ["user_id", "signup_date", "acquisition_channel", "platform",
                "region", "activated_7d"]


def stage_users(users: DataFrame) -> DataFrame:
    """One row per user_id whose lower-cased export rows all agree.

    A user_id exported with different attributes is left out entirely; it
    is reported by the data-quality checks instead.
    """
    return _unique_rows(users_lowered(users), ["user_id"], USER_COLUMNS)


def typed_events(events: DataFrame) -> DataFrame:
    """Typed events with lower-cased names, repeats included."""
    return events.select(
        F.col("event_id").cast("bigint").alias("event_id"),
        F.col("user_id").cast("bigint").alias("user_id"),
        F.col("event_ts").cast("timestamp_ntz").alias("event_ts"),
        X.lowered_name("event_name").alias("event_name"))


def stage_events(events: DataFrame) -> DataFrame:
    """One row per event_id with its calendar date and lower-cased name.

    Rows sharing an event_id are identical redeliveries, so collapsing
    equal rows is collapsing event_ids.  The rows are dealt by all their
    values, so the events of one user and day, or of no user, spread over tasks.
    """
    return (typed_events(events).distinct()
            .select("event_id", "user_id", "event_ts", F.to_date("event_ts").alias("event_date"), "event_name"))


def repeated_events(events: DataFrame) -> DataFrame:
    """Events delivered more than once, with the number of their further ``copies``.

    Rows sharing an event_id are identical redeliveries.  The name is kept as
    app open, receipt scan or NULL, so that only numbers are aggregated.
    """
    kind = F.when(X.is_open("event_name"), 1).when(X.is_scan("event_name"), 2)
    return (typed_events(events).where(F.col("event_id").isNotNull())
            .groupBy("event_id")
            .agg(F.max("user_id").alias("user_id"), F.max("event_ts").alias("event_ts"), F.max(kind).alias("_kind"),
                 (F.count(F.lit(1)) - 1).alias("copies"))
            .where(F.col("copies") > 0)
            .select("event_id", "user_id", "event_ts",
                    F.when(F.col("_kind") == 1, X.OPEN).when(F.col("_kind") == 2, X.SCAN).alias("event_name"), "copies"))


def stage_transactions(txns: DataFrame) -> DataFrame:
    """One row per transaction_id with its calendar date and lower-cased status.

    Rows sharing a transaction_id are identical repeats; see ``stage_events``.
    """
    return (txns
            .select(
                F.col("transaction_id").cast("bigint").alias("transaction_id"),
                F.col("user_id").cast("bigint").alias("user_id"),
                F.col("transaction_ts").cast("timestamp_ntz").alias("transaction_ts"),
                F.col("amount").cast("decimal(12,2)").alias("amount"),
                F.lower("status").alias("status"))
            .distinct()
            .select("transaction_id", "user_id", "transaction_ts",
                    F.to_date("transaction_ts").alias("transaction_date"),
                    "amount", "status"))


ASSIGNMENT_COLUMNS = ["user_id", "experiment_id", "variant", "assigned_at"]


def stage_assignments(assignments: DataFrame) -> DataFrame:
    """One row per (user_id, experiment_id) whose rows all agree.

    The variant is kept exactly as exported; a pair re-exposed in the other
    arm, or at another time, is left out.
    """
    typed = assignments.select(
        F.col("user_id").cast("bigint").alias("user_id"),
        F.col("experiment_id").cast("string").alias("experiment_id"),
        F.col("variant").cast("string").alias("variant"),
        F.col("assigned_at").cast("timestamp_ntz").alias("assigned_at"),
    )
    return _unique_rows(typed, ["user_id", "experiment_id"], ASSIGNMENT_COLUMNS)


def stage_ledger(rewards: DataFrame) -> DataFrame:
    """Distinct ledger rows with the reward type lower-cased, untrimmed."""
    return (rewards
            .select("reward_id", "user_id", "transaction_id", "reward_ts", "points",
                    F.lower("reward_type").alias("reward_type"))
            .distinct())
