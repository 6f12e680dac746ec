"""Questions answered from small summaries instead of the facts.

A summary is a mergeable sketch of one day or month. Summaries are computed
once, stored, and combined by whoever asks; a new day adds its own summary and
nothing old is read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlab.functions import expr as X

AUDIENCE_LG_K = 14
"""Sets are exact up to 2**14 users, and within about 0.8% of their size beyond."""
QUANTILE_K = 1000
"""Ranks are right within about 0.3% of the values."""


def monthly_audiences(staged_users: DataFrame, events: DataFrame) -> DataFrame:
    """A theta sketch (``users``) of the users with an app open, per channel and month.

    Opens are reduced to one row per user and month before they meet the
    users. Copies of an event change nothing, so raw events will do.
    """
    months = (events.where(F.col("user_id").isNotNull() & X.is_open("event_name"))
              .select("user_id", X.month_start("event_ts").alias("month")).distinct())
    return (months.join(staged_users.select("user_id", "acquisition_channel"), "user_id")
            .groupBy("acquisition_channel", "month").agg(F.theta_sketch_agg("user_id", AUDIENCE_LG_K).alias("users")))


def audience_overlap(audiences: DataFrame) -> DataFrame:
    """Users whom any two months of a channel share or lose, from its monthly sketches."""
    first = audiences.select("acquisition_channel", F.col("month").alias("first_month"), F.col("users").alias("_first"))
    second = audiences.select(F.col("acquisition_channel").alias("_channel"), F.col("month").alias("second_month"), F.col("users").alias("_second"))
    pairs = first.join(second, F.col("acquisition_channel").eqNullSafe(F.col("_channel")) & (F.col("first_month") < F.col("second_month")))
    size = lambda sketch, name: F.theta_sketch_estimate(sketch).cast("double").alias(name)
    return pairs.select("acquisition_channel", "first_month", "second_month",
                        size(F.theta_union("_first", "_second", AUDIENCE_LG_K), "either_users"),
                        size(F.theta_intersection("_first", "_second"), "both_users"),
                        size(F.theta_difference("_first", "_second"), "only_first"),
                        size(F.theta_difference("_second", "_first"), "only_second"))


def daily_payment_values(staged_users: DataFrame, staged_txns: DataFrame) -> DataFrame:
    """Number and KLL sketch (``amounts``) of completed payments per day and signup cohort."""
    paid = staged_txns.where((F.col("status") == X.COMPLETED) & F.col("amount").isNotNull())
    cohorts = staged_users.select("user_id", X.month_start("signup_date").alias("signup_month"), "acquisition_channel")
    return (paid.join(cohorts, "user_id").groupBy("transaction_date", "signup_month", "acquisition_channel")
            .agg(F.count("*").alias("payments"), F.kll_sketch_agg_double(F.col("amount").cast("double"), QUANTILE_K).alias("amounts")))


def transaction_value_quantiles(daily: DataFrame) -> DataFrame:
    """Median and upper payment values per signup cohort, from its daily summaries."""
    cohorts = daily.groupBy("signup_month", "acquisition_channel").agg(
        F.sum("payments").cast("bigint").alias("payments"), F.kll_merge_agg_double("amounts", QUANTILE_K).alias("_amounts"))
    at = lambda share, name: F.kll_sketch_get_quantile_double("_amounts", F.lit(share)).alias(name)
    return cohorts.select("signup_month", "acquisition_channel", "payments", at(0.5, "median_value"), at(0.75, "p75_value"), at(0.95, "p95_value"))
