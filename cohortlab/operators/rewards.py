"""Reward points: accrual from payments and redemption rates."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlab.functions import expr as X


def reward_accrual(staged_txns: DataFrame, per_dollar: int = 10, minimum: int = 50) -> DataFrame:
    """One earned reward per completed payment with an amount, a minute later.

    Points are ``floor(max(minimum, per_dollar * amount))``, so a negative
    amount still earns the floor.
    """
    t = staged_txns.where((F.col("status") == F.lit(X.COMPLETED)) & F.col("amount").isNotNull())
    pts = F.floor(F.greatest(F.lit(minimum).cast("decimal(20,2)"),
                             F.col("amount") * F.lit(per_dollar))).cast("int")
    return t.select(F.col("transaction_id").alias("reward_id"), "user_id", "transaction_id",
                    (F.col("transaction_ts") + F.make_dt_interval(mins=F.lit(1)))
                    .alias("reward_ts"),
                    pts.alias("points"), F.lit("earned").alias("reward_type"))


def reward_redemption_rate(staged_users: DataFrame, ledger: DataFrame,
                           dims=("acquisition_channel", "platform")) -> DataFrame:
    """Share of earners who also redeemed, per user segment.

    The ledger is reduced to two flags per user before meeting the users.
    """
    per_user = (ledger.groupBy("user_id")
                .agg(F.bool_or(F.col("reward_type") == "earned").alias("_earned"),
                     F.bool_or(F.col("reward_type") == "redeemed").alias("_redeemed")))
    u = staged_users.join(per_user, "user_id", "left")
    earned = F.coalesce(F.col("_earned"), F.lit(False))
    redeemed = earned & F.coalesce(F.col("_redeemed"), F.lit(False))
    g = (u.groupBy(*dims)
          .agg(F.count(F.lit(1)).cast("bigint").alias("users"),
               F.count_if(earned).cast("bigint").alias("earners"),
               F.count_if(redeemed).cast("bigint").alias("redeemers")))
    return g.withColumn("redemption_rate", X.rate("redeemers", "earners"))


CREDITS, DEBITS = ("earned", "bonus"), ("redeemed", "expired")


def _movements(ledger: DataFrame, as_of: str) -> DataFrame:
    """Distinct ledger rows of the four types through ``as_of``, with the type as ``_kind``."""
    return (ledger.where(F.to_date("reward_ts") <= F.lit(as_of).cast("date")).distinct()
            .withColumn("_kind", F.lower(F.trim("reward_type"))).where(F.col("_kind").isin(*CREDITS, *DEBITS)))


def points_balance(ledger: DataFrame, as_of: str) -> DataFrame:
    """Points of each member by type through the day ``as_of``, and the balance.

    Takes the raw ledger.  Repeated rows count once, types are compared
    without case and surrounding spaces, and rows of other types are left out.
    """
    sums = _movements(ledger, as_of).groupBy("user_id").agg(*[
        F.sum(F.when(F.col("_kind") == k, F.col("points")).otherwise(0)).cast("bigint").alias(f"{k}_points")
        for k in (*CREDITS, *DEBITS)])
    balance = (F.col("earned_points") + F.col("bonus_points")
               - F.col("redeemed_points") - F.col("expired_points"))
    return sums.withColumn("balance", balance).withColumn("negative_balance", F.col("balance") < 0)


def points_aging(ledger: DataFrame, as_of: str) -> DataFrame:
    """Unspent points of each member as of a day, by the month they were posted in.

    The ledger does not say which points a debit uses, so debits use up the
    oldest credits first.  What is left of a month's credits then depends on
    monthly sums only: the credits through that month, less all debits.
    """
    effect = F.when(F.col("_kind").isin(*CREDITS), F.col("points")).otherwise(-F.col("points")).cast("bigint")
    months = (_movements(ledger, as_of).groupBy("user_id", X.month_start("reward_ts").alias("posted_month"))
              .agg(F.sum(F.greatest(effect, F.lit(0))).alias("_credits"), F.sum(F.greatest(-effect, F.lit(0))).alias("_debits")))
    member = Window.partitionBy("user_id")
    left = (F.sum("_credits").over(member.orderBy("posted_month")) - F.sum("_debits").over(member)).alias("_left")
    unspent = F.least("_credits", "_left").alias("unspent_points")
    return months.select("user_id", "posted_month", "_credits", left).select("user_id", "posted_month", unspent).where("unspent_points > 0")
