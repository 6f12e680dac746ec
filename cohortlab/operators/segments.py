"""Lifecycle segments, segment profiles and resurrected users."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlab.functions import expr as X
from cohortlab.operators.activity import transaction_activated

# Lifecycle labels in priority order; the first rule that holds wins.
SEGMENT_ORDER = ["New", "Power User", "High Value", "Highly Engaged", "At Risk",
                 "Dormant", "Activated", "Low Engagement"]


def days_since_last_open(as_of: str | Column, last: str = "last_app_open_at") -> Column:
    """Calendar days from the last open to ``as_of``; NULL without opens."""
    return F.datediff(F.lit(as_of).cast("date"), F.to_date(F.col(last))).cast("int")


def lifecycle_segment(as_of: str | Column = "2026-01-15", new_days: int = 14,
                      power_txns: int = 8, power_days: int = 15, high_value: float = 500,
                      engaged_days: int = 12, at_risk=(15, 30)) -> Column:
    """One label per user, first matching rule wins; a rule on NULL does not hold.

    Value and engagement outrank dormancy, users who never opened cannot be
    At Risk or Dormant, and signups after ``as_of`` are New.
    """
    new_since = F.date_sub(F.lit(as_of).cast("date"), new_days)
    ds = F.col("days_since_last_activity")
    return (F.when(F.col("signup_date") >= new_since, "New")
            .when((F.col("completed_transactions") >= power_txns)
                  & (F.col("active_days") >= power_days), "Power User")
            .when(F.col("gross_transaction_value") >= F.lit(high_value), "High Value")
            .when(F.col("active_days") >= engaged_days, "Highly Engaged")
            .when(ds.between(at_risk[0], at_risk[1]), "At Risk")
            .when(ds > at_risk[1], "Dormant")
            .when(F.col("transaction_activated_7d"), "Activated")
            .otherwise("Low Engagement"))


def user_segments(activity: DataFrame, as_of: str = "2026-01-15") -> DataFrame:
    """User activity plus days since the last open and the lifecycle segment."""
    s = activity.withColumn("days_since_last_activity", days_since_last_open(as_of))
    return s.withColumn("lifecycle_segment", lifecycle_segment(as_of))


def segment_transitions(staged_users: DataFrame, events: DataFrame, staged_txns: DataFrame,
                        first: str = "2025-01-31", last: str = "2026-02-28") -> DataFrame:
    """Users by lifecycle segment at each month's end and at the month's end before.

    A user's facts are reduced to one entry per calendar month where they are
    read, with its active days as bits of a number, and each snapshot adds up
    the entries through it.  Facts after the last snapshot are left out.  Raw
    and staged events give the same.
    """
    begin, end = F.lit(first).cast("date"), F.lit(last).cast("date")
    none = lambda kind: F.lit(None).cast(kind)
    day = F.to_date("event_ts")
    completed = F.coalesce(F.col("status") == X.COMPLETED, F.lit(False))
    facts = (events.where(F.col("user_id").isNotNull() & (day <= end))
             .select("user_id", F.last_day(day).alias("month"), F.call_function("shiftleft", F.lit(1).cast("bigint"), F.day(day)).alias("days"),
                     F.when(X.is_open("event_name"), day).alias("opened"), F.lit(0).alias("payments"),
                     none("decimal(12,2)").alias("value"), none("date").alias("paid"))
             .union(staged_txns.where(F.col("transaction_date") <= end).select(
                 "user_id", F.last_day("transaction_date"), none("bigint"), none("date"), completed.cast("int"),
                 F.when(completed, F.col("amount")), "transaction_date")))
    months = (facts.groupBy("user_id", "month")
              .agg(F.bit_count(F.bit_or("days")).alias("days"), F.max("opened").alias("opened"), F.sum("payments").alias("payments"),
                   F.sum("value").cast("decimal(38,2)").alias("value"), F.min("paid").alias("paid"))
              .groupBy("user_id").agg(F.collect_list(F.struct("month", "days", "opened", "payments", "value", "paid")).alias("months")))
    dates = F.transform(F.sequence(F.trunc(begin, "month"), end, F.expr("interval 1 month")), F.last_day)
    at = (staged_users.where(F.col("signup_date").isNotNull()).select("user_id", "signup_date").join(months, "user_id", "left")
          .select("*", F.explode(dates).alias("snapshot_date")).where("signup_date <= snapshot_date"))
    past = F.filter(F.coalesce("months", F.array()), lambda m: m.month <= F.col("snapshot_date"))
    total = lambda field, kind: F.aggregate("past", F.lit(0).cast(kind), lambda n, m: (n + F.coalesce(m[field], F.lit(0))).cast(kind))
    state = at.withColumn("past", past).select(
        "user_id", "signup_date", "snapshot_date", total("days", "bigint").alias("active_days"),
        total("payments", "bigint").alias("completed_transactions"), total("value", "decimal(38,2)").alias("gross_transaction_value"),
        F.array_max(F.transform("past", lambda m: m.opened)).alias("last_app_open_at"),
        F.array_min(F.transform("past", lambda m: m.paid)).alias("first_transaction_at"))
    state = (state.withColumn("days_since_last_activity", days_since_last_open(F.col("snapshot_date")))
             .withColumn("transaction_activated_7d", transaction_activated()))
    by_user = Window.partitionBy("user_id").orderBy("snapshot_date")
    segment = lifecycle_segment(F.col("snapshot_date")).alias("to_segment")
    return (state.select("user_id", "snapshot_date", segment)
            .withColumn("from_segment", F.lag("to_segment").over(by_user))
            .groupBy("snapshot_date", "from_segment", "to_segment").agg(F.count("*").alias("users")))


def segment_profile(segments: DataFrame, retention: DataFrame | None = None) -> DataFrame:
    """Size, value, engagement, activation and retention of each segment.

    The per-segment aggregate has at most eight rows, so the share of all
    users is taken with a window over that small result.  Without
    ``retention``, the segment rows must carry the retention flags.
    """
    j = segments
    if retention is not None:
        j = segments.join(retention.select("user_id", "retained_d7", "retained_d30"),
                          "user_id", "left")
    g = (j.groupBy("lifecycle_segment")
          .agg(F.count(F.lit(1)).cast("bigint").alias("users"),
               F.sum("gross_transaction_value").cast("decimal(38,2)").alias("gross_transaction_value"),
               F.avg(F.col("active_days").cast("double")).alias("avg_active_days"),
               F.avg(F.col("app_open_count").cast("double")).alias("avg_app_opens"),
               F.avg(F.col("transaction_activated_7d").cast("int").cast("double"))
                .alias("activation_rate"),
               F.avg(F.col("retained_d7").cast("double")).alias("d7_retention"),
               F.avg(F.col("retained_d30").cast("double")).alias("d30_retention")))
    total = F.sum("users").over(Window.partitionBy())
    return g.select(
        "lifecycle_segment", "users", X.ratio(F.col("users"), total).alias("user_share"),
        "gross_transaction_value",
        X.ratio(F.col("gross_transaction_value"), F.col("users")).alias("value_per_user"),
        "avg_active_days", "avg_app_opens", "activation_rate", "d7_retention", "d30_retention")


def resurrected_users(staged_users: DataFrame, open_dates: DataFrame,
                      as_of: str = "2026-01-15", gap: int = 30, recent: int = 14) -> DataFrame:
    """Users whose open in the last ``recent`` days follows more than ``gap``
    days without one.

    Gaps come from each user's own sorted open-date array (previous date by
    position), so no window over all users' days is needed.
    """
    start = (dt.date.fromisoformat(as_of) - dt.timedelta(days=recent - 1)).isoformat()
    lo, hi = F.lit(start).cast("date"), F.lit(as_of).cast("date")
    d = F.col("open_dates")
    returns = F.transform(
        F.slice(d, 2, F.greatest(F.size(d) - 1, F.lit(0))),
        lambda x, i: F.struct(x.alias("day"),
                              F.datediff(x, F.element_at(d, i + 1)).alias("gap")))
    hits = F.filter(returns, lambda r: r["day"].between(lo, hi) & (r["gap"] > gap))
    latest = F.array_max(hits)
    u = (staged_users.select("user_id")
         .join(open_dates, "user_id")
         .select("user_id", latest.alias("hit"))
         .where(F.col("hit").isNotNull()))
    return u.select("user_id", F.col("hit.day").alias("resurrected_on"),
                    F.col("hit.gap").cast("int").alias("gap_days"))
