"""Acquisition campaigns: signups and activation attributed to each campaign.

A campaign is credited with the users of its channel who signed up while it
ran.  Users are first reduced to counts per (signup date, channel), so the
date-range join meets one row per day and channel, however many users sign
up; overlapping campaigns of one channel are each credited in full.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlab.functions import expr as X

CAMPAIGN_COLUMNS = ["campaign_id", "campaign_name", "acquisition_channel", "start_date", "end_date"]


def stage_campaigns(campaigns: DataFrame) -> DataFrame:
    """One row per campaign_id whose rows all agree, channel trimmed and lower-cased.

    Exact repeats collapse; an id held by several different rows is left
    out, as is a campaign that ends before it starts.
    """
    rows = campaigns.select(*CAMPAIGN_COLUMNS).distinct()
    single = rows.groupBy("campaign_id").count().where(F.col("count") == 1).select("campaign_id")
    return (rows.join(single, "campaign_id", "left_semi")
            .where(F.col("end_date").isNull() | (F.col("end_date") >= F.col("start_date")))
            .withColumn("acquisition_channel", F.lower(F.trim("acquisition_channel"))))


def campaign_signups(staged_users: DataFrame, campaigns: DataFrame,
                     export_end: str = "2026-03-30") -> DataFrame:
    """Per campaign: signups of its channel while it ran, and their stored activation.

    A running campaign (no end date) counts through ``export_end``.  Channels
    are compared without surrounding spaces on both sides.
    """
    daily = (staged_users.withColumn("acquisition_channel", F.trim("acquisition_channel"))
             .where(F.col("signup_date").isNotNull() & F.col("acquisition_channel").isNotNull())
             .groupBy("signup_date", "acquisition_channel")
             .agg(F.count(F.lit(1)).alias("_n"),
                  F.count_if(F.coalesce(F.col("activated_7d"), F.lit(False))).alias("_act")))
    c = stage_campaigns(campaigns)
    end = F.coalesce(c["end_date"], F.lit(export_end).cast("date"))
    j = c.join(daily, (c["acquisition_channel"] == daily["acquisition_channel"])
               & daily["signup_date"].between(c["start_date"], end), "left")
    g = (j.groupBy(*[c[k] for k in CAMPAIGN_COLUMNS])
          .agg(F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("signups"),
               F.coalesce(F.sum("_act"), F.lit(0)).cast("bigint").alias("activated_users")))
    return g.withColumn("activation_rate", X.rate("activated_users", "signups"))
