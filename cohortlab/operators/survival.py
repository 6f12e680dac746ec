"""Time from signup to first payment, with users who are still waiting."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlab.functions import expr as X


def activation_survival(staged_users: DataFrame, staged_txns: DataFrame, observed_until: str,
                        dims=("acquisition_channel", "platform")) -> DataFrame:
    """The share of users still waiting for their first payment, by days since signup.

    A user who has not paid leaves the group at risk after the last day on
    which they were observed, so young cohorts do not look slow (the
    Kaplan-Meier estimate). Payments before signup are ignored. One row per
    day on which somebody of the group paid; the windows run over days, not users.
    """
    end = F.lit(observed_until).cast("date")
    paid = (staged_txns.where((F.col("status") == X.COMPLETED) & (F.col("transaction_date") <= end))
            .groupBy("user_id").agg(F.collect_set("transaction_date").alias("_paid")))
    users = staged_users.where(F.col("signup_date") <= end).join(paid, "user_id", "left")
    first = F.array_min(F.filter("_paid", lambda day: day >= F.col("signup_date")))
    days = (users.select(*dims, F.datediff(F.coalesce(first, end), "signup_date").alias("days_since_signup"), first.isNotNull().alias("_pays"))
            .groupBy(*dims, "days_since_signup").agg(F.count("*").alias("_users"), F.count_if("_pays").alias("paying_users")))
    group = Window.partitionBy(*dims)
    at_risk = F.sum("_users").over(group.orderBy(F.desc("days_since_signup")))
    kept = 1 - F.col("paying_users") / F.col("at_risk")
    waiting = F.product(kept).over(group.orderBy("days_since_signup"))
    return (days.withColumn("at_risk", at_risk).where("paying_users > 0")
            .select(*dims, "days_since_signup", "at_risk", "paying_users", waiting.alias("waiting_share")))
