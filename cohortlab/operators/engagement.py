"""Active-user metrics: DAU, trailing WAU/MAU, stickiness, sketches."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlab.functions import expr as X


def daily_active_users(events: DataFrame) -> DataFrame:
    """Distinct users with an open per calendar date.

    The distinct count is planned as a partial aggregate on (date, user), so
    repeated opens and a heavy user collapse before the shuffle.
    """
    return (events
            .where(F.col("user_id").isNotNull() & X.is_open("event_name"))
            .groupBy(F.to_date("event_ts").alias("event_date"))
            .agg(F.count_distinct("user_id").cast("bigint").alias("dau")))


def _coverage_deltas(open_dates: DataFrame, windows: dict[str, int]) -> DataFrame:
    """Per date, how many users enter and leave each trailing window.

    A user with sorted open dates a_1 < a_2 < ... is counted by a trailing
    W-day window on date x when some a_i lies in x-W+1..x.  The covered dates
    form disjoint runs [a_i, min(a_i + W, a_{i+1})), so each open date adds
    +1 at a_i and -1 at the end of its run; a running sum over dates gives
    the exact distinct count with no per-window explosion.
    """
    d = F.col("open_dates")
    runs = F.transform(d, lambda x, i: F.struct(x.alias("day"),
                                                F.try_element_at(d, i + 2).alias("nxt")))
    r = open_dates.select(F.explode(runs).alias("r"))
    events = [F.struct(F.col("r.day").alias("day"),
                       *[F.lit(1).alias(n) for n in windows])]
    for name, w in windows.items():
        end = F.date_add(F.col("r.day"), w)
        end = F.when(F.col("r.nxt").isNotNull(), F.least(end, F.col("r.nxt"))).otherwise(end)
        events.append(F.struct(end.alias("day"),
                               *[F.lit(-1 if n == name else 0).alias(n) for n in windows]))
    return (r.select(F.explode(F.array(*events)).alias("e"))
             .groupBy(F.col("e.day").alias("day"))
             .agg(*[F.sum(f"e.{n}").alias(n) for n in windows]))


def rolling_active_users(open_dates: DataFrame, start: str = "2025-01-01",
                         end: str = "2026-03-30",
                         windows: dict[str, int] | None = None) -> DataFrame:
    """Exact DAU, WAU and MAU on trailing windows over a gap-free calendar.

    Opens outside the calendar still count in windows that reach into it.
    The final running sum is a window over one row per date, so it is
    bounded by the calendar length, not by the data.
    """
    windows = windows or {"dau": 1, "wau": 7, "mau": 30}
    deltas = _coverage_deltas(open_dates, windows)
    spark = open_dates.sparkSession
    cal = spark.range(1).select(F.explode(F.sequence(F.lit(start).cast("date"),
                                                     F.lit(end).cast("date"))).alias("day"))
    cal = cal.select("day", *[F.lit(0).cast("bigint").alias(n) for n in windows])
    allrows = (deltas.unionByName(cal).groupBy("day")
               .agg(*[F.sum(n).alias(n) for n in windows]))
    w = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = allrows.select("day", *[F.sum(n).over(w).cast("bigint").alias(n) for n in windows])
    return (running.where(F.col("day").between(F.lit(start).cast("date"), F.lit(end).cast("date")))
                   .select(F.col("day").alias("activity_date"), *windows))


def stickiness(rolling: DataFrame) -> DataFrame:
    """DAU over trailing 30-day MAU per calendar date, rounded to 4 places."""
    return rolling.select("activity_date", "dau", "mau",
                          X.rate("dau", "mau").alias("stickiness"))


def _median(values) -> Column:
    """Median of an array of numbers."""
    ordered, n = F.array_sort(values), F.size(values)
    return (F.get(ordered, ((n - 1) / 2).cast("int")) + F.get(ordered, (n / 2).cast("int"))) / F.lit(2.0)


def activity_anomalies(rolling: DataFrame, weeks: int = 8, tolerance: float = 8) -> DataFrame:
    """Dates whose active users depart from the usual level of their weekday.

    The baseline is the same weekday in the ``weeks`` weeks before.  Its median
    and median deviation are not moved by a few odd days, so an outage neither
    hides itself nor the next one.  Takes a gap-free calendar with ``dau``; the
    first dates, without a full baseline, are not judged.
    """
    before = Window.partitionBy(F.dayofweek("activity_date")).orderBy("activity_date").rowsBetween(-weeks, -1)
    days = rolling.select("activity_date", "dau", F.collect_list("dau").over(before).alias("_baseline"))
    days = days.withColumn("expected_dau", F.when(F.size("_baseline") == weeks, _median("_baseline")))
    apart = F.transform("_baseline", lambda dau: F.abs(dau - F.col("expected_dau")))
    days = days.withColumn("usual_deviation", F.when(F.col("expected_dau").isNotNull(), _median(apart)))
    return days.select("activity_date", "dau", "expected_dau", "usual_deviation",
                       (F.abs(F.col("dau") - F.col("expected_dau")) > tolerance * F.col("usual_deviation")).alias("anomaly"))


def distinct_estimate(c: str, lg_k: int = 14):
    """Mergeable HLL sketch estimate of the distinct values of ``c``.

    The sketch keeps exact hash coupons while a group is small and switches
    to 2^lg_k registers beyond that: lg_k 14 gives a relative standard error
    near 0.8%, so estimates stay well inside 5%, and small groups come out
    exact where a register-only HyperLogLog could merge two users.
    """
    return F.hll_sketch_estimate(F.hll_sketch_agg(F.col(c), lg_k)).cast("double")


def approx_daily_active_users(events: DataFrame, lg_k: int = 14) -> DataFrame:
    """Estimated distinct daily active users.

    Skips the exact (date, user) distinct shuffle: each task ships one
    mergeable sketch per date, however many opens the date has.
    """
    return (events
            .where(F.col("user_id").isNotNull() & X.is_open("event_name"))
            .groupBy(F.to_date("event_ts").alias("event_date"))
            .agg(distinct_estimate("user_id", lg_k).alias("dau_estimate")))


def approx_monthly_active_users(staged_users: DataFrame, open_dates: DataFrame,
                                lg_k: int = 14,
                                dims=("acquisition_channel", "platform")) -> DataFrame:
    """Estimated distinct users with an open per calendar month and user segment.

    Each user's months come from its own open-date array, joined one-to-one
    to the user's attributes; the per-group distinct count is a mergeable
    sketch.
    """
    months = F.array_distinct(F.transform(F.col("open_dates"), lambda x: F.trunc(x, "month")))
    j = staged_users.select("user_id", *dims).join(open_dates, "user_id")
    return (j.select("user_id", *dims, F.explode(months).alias("activity_month"))
             .groupBy("activity_month", *dims)
             .agg(distinct_estimate("user_id", lg_k).alias("mau_estimate")))


def user_sessions(staged_events: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Runs of a user's events that follow each other by at most ``gap_minutes``.

    Events of one clock slot as long as the gap always share a session, so
    they are reduced to one row first.  What is ordered per user is then
    bounded by the calendar, however many events a user has.
    """
    if gap_minutes < 1 or 1440 % gap_minutes:
        raise ValueError("the gap must divide a day into whole slots")
    minute = F.hour("event_ts") * 60 + F.minute("event_ts")
    slots = (staged_events.where(F.col("user_id").isNotNull())
             .groupBy("user_id", "event_date", F.floor(minute / gap_minutes).alias("_slot"))
             .agg(F.min("event_ts").alias("_first"), F.max("event_ts").alias("_last"), F.count("*").alias("_events")))
    in_order = Window.partitionBy("user_id").orderBy("_first")
    pause = F.col("_first") - F.lag("_last").over(in_order)
    starts = F.coalesce(pause > F.make_dt_interval(mins=F.lit(gap_minutes)), F.lit(True))
    length = F.col("session_end") - F.col("session_start")
    return (slots.withColumn("_starts", starts.cast("int"))
            .withColumn("_session", F.sum("_starts").over(in_order))
            .groupBy("user_id", "_session")
            .agg(F.min("_first").alias("session_start"), F.max("_last").alias("session_end"),
                 F.sum("_events").alias("events"))
            .select("user_id", "session_start", "session_end", "events",
                    length.cast("interval second").cast("decimal(18,6)").cast("double").alias("duration_seconds")))
