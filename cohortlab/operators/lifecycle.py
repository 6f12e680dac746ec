"""Where members stand in their life with the app, and who is about to leave."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlab.functions import expr as X


def member_milestones(staged_users: DataFrame, open_dates: DataFrame, staged_txns: DataFrame,
                      ledger: DataFrame) -> DataFrame:
    """When each user first paid, first redeemed points and came back after
    that, and the first milestone they have not reached.

    Takes the raw ledger; its types are compared without case and surrounding
    spaces.  Facts are reduced to one row per user before they meet the users,
    and a later milestone counts even if an earlier one is missing.
    """
    paid = (staged_txns.where(F.col("status") == X.COMPLETED)
            .groupBy("user_id").agg(F.min("transaction_ts").alias("first_transaction_at")))
    redeemed = (ledger.where(F.lower(F.trim("reward_type")) == "redeemed")
                .groupBy("user_id").agg(F.min("reward_ts").alias("first_redemption_at")))
    users = (staged_users.join(paid, "user_id", "left").join(redeemed, "user_id", "left")
             .join(open_dates, "user_id", "left"))
    came_back = F.array_min(F.filter("open_dates", lambda d: d > F.to_date("first_redemption_at")))
    return (users.select("user_id", "signup_date", "activated_7d", "first_transaction_at", "first_redemption_at",
                         came_back.alias("repeat_engagement_on"))
            .withColumn("stopped_before",
                        F.when(~F.coalesce("activated_7d", F.lit(False)), "activation")
                         .when(F.col("first_transaction_at").isNull(), "first_transaction")
                         .when(F.col("first_redemption_at").isNull(), "reward_redemption")
                         .when(F.col("repeat_engagement_on").isNull(), "repeat_engagement")))


AGE_STEP, AGES, OPENS = 15, 9, 6
"""Users are compared by age in steps of 15 days (the last step is open-ended)
and by days with an open, 1 to 6 or more."""


def churn_risk(staged_users: DataFrame, open_dates: DataFrame, as_of: str, *, days: int = 30,
               periods: int = 4, prior: int = 5) -> DataFrame:
    """Chance that each user active in the ``days`` through ``as_of`` does not
    open the app in the ``days`` after.

    It is the share of users of like age and activity who went dormant in the
    last ``periods`` periods whose outcome was known by ``as_of``.  Small
    groups lean on all users of their age, and those on all users, with the
    weight of ``prior`` users.  Nothing after ``as_of`` is looked at.
    """
    today = dt.date.fromisoformat(as_of)
    dates = F.array(*[F.lit(today - dt.timedelta(days * k)) for k in range(periods + 1)])
    opens = F.size(F.filter("open_dates", lambda d: (d > F.date_sub("_at", days)) & (d <= F.col("_at"))))
    active = (staged_users.join(open_dates, "user_id")
              .select("user_id", "signup_date", "open_dates", F.explode(dates).alias("_at"))
              .where(F.col("signup_date") <= F.col("_at"))
              .withColumn("_opens", F.least(opens, F.lit(OPENS))).where("_opens > 0")
              .withColumn("_age", F.least(F.floor(F.datediff("_at", "signup_date") / AGE_STEP), F.lit(AGES - 1))))
    stayed = F.exists("open_dates", lambda d: (d > F.col("_at")) & (d <= F.date_add("_at", days)))
    known = (active.where(F.col("_at") < F.lit(today)).groupBy("_age", "_opens")
             .agg(F.count("*").alias("_users"), F.count_if(~stayed).alias("_left")))
    groups = (staged_users.sparkSession.range(AGES * OPENS)
              .select(F.floor(F.col("id") / OPENS).alias("_age"), (F.col("id") % OPENS + 1).cast("int").alias("_opens"))
              .join(known, ["_age", "_opens"], "left").fillna(0, ["_users", "_left"]))

    def share(window, base: Column, weight: int) -> Column:
        return (F.sum("_left").over(window) + base * weight) / (F.sum("_users").over(window) + weight)

    # The windows run over the few dozen groups, not over users.
    rates = groups
    for keys, base, weight in (([], F.lit(0.5), 2), (["_age"], F.col("churn_probability"), prior),
                               (["_age", "_opens"], F.col("churn_probability"), prior)):
        rates = rates.withColumn("churn_probability", share(Window.partitionBy(*keys), base, weight))
    return (active.where(F.col("_at") == F.lit(today))
            .join(F.broadcast(rates), ["_age", "_opens"]).select("user_id", "churn_probability"))
