"""Cohort retention: per-user flags, banded and exact-day cohort rates.

Each user's open dates arrive as one sorted array (``user_open_dates``), so
a retention flag is an array predicate on the user's own row.  Joining users
to their open dates is a one-to-one join on user_id; nothing fans out to
event or user-day grain.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlab.functions import expr as X

# Inclusive day bands after signup used by the banded retention flags.
BANDS: dict[str, tuple[int, int]] = {
    "retained_d1": (1, 1),
    "retained_d7": (6, 8),
    "retained_d14": (13, 15),
    "retained_d30": (28, 32),
}

DIMS = ("acquisition_channel", "platform")


def opened_between(lo: int, hi: int, dates: str = "open_dates",
                   signup: str = "signup_date") -> Column:
    """True if some open date lies in signup + lo .. signup + hi; NULL-safe."""
    start = F.date_add(F.col(signup), lo)
    end = F.date_add(F.col(signup), hi)
    hit = F.exists(F.col(dates), lambda d: (d >= start) & (d <= end))
    return F.coalesce(hit, F.lit(False))


def opened_on(offset: int, dates: str = "open_dates", signup: str = "signup_date") -> Column:
    """True if the user opened exactly ``offset`` days after signup."""
    return F.coalesce(F.array_contains(F.col(dates), F.date_add(F.col(signup), offset)),
                      F.lit(False))


def opened_in_spans(lo: int, hi: int, spans: str = "open_spans", signup: str = "signup_date") -> Column:
    """``opened_between`` for days kept as bits of 64-day spans (``activity.delivered_event_rollup``)."""
    all_days = F.lit(-1).cast("bigint")

    def hit(s: Column) -> Column:
        begin = F.unix_date(F.date_add(F.col(signup), lo)) - s["span"] * 64
        end = begin + (hi - lo)
        days = (s["open_days"].bitwiseAND(F.call_function("shiftleft", all_days, F.greatest(begin, F.lit(0))))
                .bitwiseAND(F.call_function("shiftrightunsigned", all_days, 63 - F.least(end, F.lit(63)))))
        return (begin <= 63) & (end >= 0) & (days != 0)

    return F.coalesce(F.exists(F.col(spans), hit), F.lit(False))


def retention_flags(bands: dict[str, tuple[int, int]] | None = None, opened=opened_between) -> list[Column]:
    """The banded 0/1 retention flags of a user row holding ``open_dates``, or what ``opened`` reads."""
    bands = bands or BANDS
    return [opened(lo, hi).cast("int").alias(name) for name, (lo, hi) in bands.items()]


def with_open_dates(staged_users: DataFrame, open_dates: DataFrame) -> DataFrame:
    """Users with their open-date array (NULL when they never opened)."""
    return staged_users.join(open_dates, "user_id", "left")


def user_retention(staged_users: DataFrame, open_dates: DataFrame,
                   bands: dict[str, tuple[int, int]] | None = None) -> DataFrame:
    """Per user 0/1 flags for an open in each day band after signup."""
    bands = bands or BANDS
    u = with_open_dates(staged_users, open_dates)
    flags = retention_flags(bands)
    return u.select("user_id", "signup_date",
                    X.month_start("signup_date").alias("signup_month"),
                    "acquisition_channel", "platform", "region", "activated_7d",
                    *flags)


def retention_sums(retention: DataFrame, dims=DIMS) -> DataFrame:
    """Per (month, dims): user count and the sum of each banded flag."""
    return (retention.groupBy(F.col("signup_month").alias("month"), *dims)
            .agg(F.count(F.lit(1)).alias("_users"),
                 *[F.sum(c).alias(f"_{c}") for c in BANDS]))


def monthly_retention(retention: DataFrame, dims=DIMS) -> DataFrame:
    """Per signup month and dims: the unrounded mean of each banded flag."""
    s = retention_sums(retention, dims)
    return s.select("month", *dims,
                    *[X.ratio(f"_retained_d{n}", "_users").alias(f"d{n}_retention")
                      for n in (1, 7, 14, 30)])


def weekly_cohort_retention(retention: DataFrame, dims=DIMS) -> DataFrame:
    """Users and banded retention per signup week (its Monday) and dims.

    Rates are unrounded means over all users of the cohort; those who never
    opened the app, or signed up too recently, count as not retained.
    """
    return (retention.groupBy(F.trunc("signup_date", "week").alias("signup_week"), *dims)
            .agg(F.count(F.lit(1)).alias("cohort_users"),
                 *[F.avg(flag).alias(flag.replace("retained_", "") + "_retention") for flag in BANDS]))


def cohort_retention_exact(staged_users: DataFrame, open_dates: DataFrame,
                           days=(1, 7, 14, 30), dims=DIMS) -> DataFrame:
    """Exact-day retention per signup cohort, in cohort order.

    A user counts for day N when an open is dated exactly signup + N.  A
    cohort whose month or a dimension is NULL reports 0 for every rate.
    """
    u = with_open_dates(staged_users, open_dates)
    g = (u.groupBy(X.month_start("signup_date").alias("signup_cohort"), *dims)
          .agg(F.count(F.lit(1)).alias("cohort_users"),
               *[F.count_if(opened_on(n)).alias(f"_d{n}") for n in days]))
    keyed = F.col("signup_cohort").isNotNull()
    for d in dims:
        keyed = keyed & F.col(d).isNotNull()
    rates = [F.when(keyed, X.rate(f"_d{n}", "cohort_users")).otherwise(F.lit(0.0))
              .alias(f"d{n}_retention") for n in days]
    return (g.select("signup_cohort", *dims, F.col("cohort_users").cast("bigint"), *rates)
             .orderBy(F.col("signup_cohort").asc_nulls_last(),
                      *[F.col(d).asc_nulls_last() for d in dims]))


def mature_users(staged_users: DataFrame, cutoff: str = "2025-11-29") -> DataFrame:
    """Users who signed up on or before ``cutoff``, old enough to observe D30."""
    return staged_users.where(F.col("signup_date") <= F.lit(cutoff).cast("date"))


SEGMENT_KEYS = ["signup_month", "acquisition_channel", "platform", "activated_7d"]


def segment_retention(staged_users: DataFrame, open_dates: DataFrame,
                      cutoff: str = "2025-11-29", lo: int = 28, hi: int = 32,
                      dims=DIMS) -> DataFrame:
    """Banded D30 retention of mature cohorts per month, dims and stored activation."""
    u = with_open_dates(mature_users(staged_users, cutoff), open_dates)
    return (u.groupBy(X.month_start("signup_date").alias("signup_month"), *dims, "activated_7d")
             .agg(F.count(F.lit(1)).cast("bigint").alias("users"),
                  F.count_if(opened_between(lo, hi)).cast("bigint").alias("retained_users"))
             .withColumn("d30_retention", X.ratio("retained_users", "users")))


def retention_drivers(seg: DataFrame, dims=DIMS) -> DataFrame:
    """Adds the previous present month's D30 and the change from it.

    The previous month is the latest earlier month present for the same
    segment, skipping gaps.  Rates are rounded once from exact counts.
    """
    w = Window.partitionBy(*dims, "activated_7d").orderBy("signup_month")
    prev_r = F.lag("retained_users").over(w)
    prev_n = F.lag("users").over(w)
    out = seg.select(
        "signup_month", *dims, "activated_7d", "users", "retained_users",
        X.rate("retained_users", "users").alias("d30_retention"),
        X.rate(prev_r, prev_n).alias("previous_month_retention"),
        X.rate_difference("retained_users", "users", prev_r, prev_n).alias("mom_change_pp"))
    return out.orderBy(F.col("signup_month").asc_nulls_last(),
                       F.col("mom_change_pp").asc_nulls_last(),
                       *[F.col(d).asc_nulls_last() for d in dims],
                       F.col("activated_7d").asc_nulls_last())


def cohort_summary(staged_users: DataFrame, open_dates: DataFrame, dims=DIMS) -> DataFrame:
    """Per yyyy-MM signup month and dims: users, stored activation, D30 band share.

    Users with a NULL month or dimension are left out.
    """
    u = with_open_dates(staged_users, open_dates).where(F.col("signup_date").isNotNull())
    for d in dims:
        u = u.where(F.col(d).isNotNull())
    return (u.groupBy(F.date_format("signup_date", "yyyy-MM").alias("signup_month"), *dims)
             .agg(F.count(F.lit(1)).cast("bigint").alias("users"),
                  F.avg(F.col("activated_7d").cast("int")).alias("activation_rate"),
                  F.avg(opened_between(28, 32).cast("int")).alias("d30_retention")))


def retention_heatmap(staged_users: DataFrame, open_dates: DataFrame,
                      offsets=(1, 7, 14, 30, 60), observed_until: str = "2026-03-30",
                      dims=DIMS) -> DataFrame:
    """Cohort by age matrix of exact-day open retention.

    A cell is NULL when the cohort's last signup day plus the age is past
    ``observed_until``: not every user in it could have reached that age.
    """
    u = with_open_dates(staged_users, open_dates)
    g = (u.groupBy(X.month_start("signup_date").alias("signup_month"), *dims)
          .agg(F.count(F.lit(1)).alias("cohort_users"),
               *[F.count_if(opened_on(n)).alias(f"_r{n}") for n in offsets]))
    cells = F.explode(F.array(*[
        F.struct(F.lit(n).alias("day_offset"), F.col(f"_r{n}").alias("_retained"))
        for n in offsets])).alias("cell")
    long = g.select("signup_month", *dims, "cohort_users", cells)
    observable = (F.col("signup_month").isNotNull()
                  & (F.date_add(F.last_day("signup_month"), F.col("cell.day_offset"))
                     <= F.lit(observed_until).cast("date")))
    retained = F.when(observable, F.col("cell._retained")).cast("bigint")
    return long.select(
        "signup_month", *dims, F.col("cell.day_offset").cast("int").alias("day_offset"),
        F.col("cohort_users").cast("bigint"),
        retained.alias("retained_users"),
        X.rate(retained, "cohort_users").alias("retention"))
