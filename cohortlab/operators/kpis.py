"""Cohort KPIs: signup funnel, monthly KPI table, activation, new users,
executive health cards.

All of these aggregate user-grain frames to a handful of cohort keys; the
only large shuffle is the one that builds the user activity layer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlab.functions import expr as X
from cohortlab.operators.retention import DIMS, retention_sums


def funnel(activity: DataFrame, dims=DIMS) -> DataFrame:
    """Per signup cohort: users reaching each funnel stage, counted independently."""
    g = (activity.groupBy(X.month_start("signup_date").alias("signup_month"), *dims)
         .agg(F.count(F.lit(1)).alias("signed_up_users"),
              F.count_if(F.col("first_app_open_at").isNotNull()).alias("app_opened_users"),
              F.count_if(F.col("receipt_scan_count") > 0).alias("receipt_scanners"),
              F.count_if(F.col("first_transaction_at").isNotNull()).alias("transacting_users"),
              F.count_if(F.col("transaction_activated_7d")).alias("activated_7d_users")))
    counts = ["signed_up_users", "app_opened_users", "receipt_scanners",
              "transacting_users", "activated_7d_users"]
    return g.select("signup_month", *dims, *[F.col(c).cast("bigint") for c in counts],
                    X.rate("activated_7d_users", "signed_up_users").alias("activation_rate_7d"))


def monthly_user_kpis(activity: DataFrame, dims=DIMS) -> DataFrame:
    """Per signup month and dims: new, activated and transacting users and
    lifetime completed transactions and value, credited to the signup month."""
    return (activity.groupBy(X.month_start("signup_date").alias("month"), *dims)
            .agg(F.count(F.lit(1)).cast("bigint").alias("new_users"),
                 F.count_if(F.col("transaction_activated_7d")).cast("bigint")
                  .alias("activated_users"),
                 F.count_if(F.col("completed_transactions") > 0).cast("bigint")
                  .alias("transacting_users"),
                 F.sum("completed_transactions").cast("bigint").alias("completed_transactions"),
                 F.sum("gross_transaction_value").cast("decimal(38,2)")
                  .alias("gross_transaction_value")))


def kpi_monthly_from_facts(facts: DataFrame, dims=DIMS) -> DataFrame:
    """``kpi_monthly`` from one frame of users carrying their retention flags.

    A single aggregate per cohort replaces the two aggregates and their
    join.  Retention stays NULL for a cohort with a NULL month or dimension,
    as the key-equality join would leave it.
    """
    g = (facts.groupBy(X.month_start("signup_date").alias("month"), *dims)
         .agg(F.count(F.lit(1)).cast("bigint").alias("new_users"),
              F.count_if(F.col("transaction_activated_7d")).cast("bigint").alias("activated_users"),
              F.count_if(F.col("completed_transactions") > 0).cast("bigint").alias("transacting_users"),
              F.sum("completed_transactions").cast("bigint").alias("completed_transactions"),
              F.sum("gross_transaction_value").cast("decimal(38,2)").alias("gross_transaction_value"),
              *[F.sum(f"retained_d{n}").alias(f"_r{n}") for n in (1, 7, 14, 30)]))
    keyed = F.col("month").isNotNull()
    for d in dims:
        keyed = keyed & F.col(d).isNotNull()
    return g.select(
        "month", *dims, "new_users", "activated_users",
        X.rate("activated_users", "new_users").alias("activation_rate"),
        "transacting_users",
        X.rate("transacting_users", "new_users").alias("transaction_conversion_rate"),
        "completed_transactions",
        F.round("gross_transaction_value", 2).cast("decimal(38,2)").alias("gross_transaction_value"),
        *[F.when(keyed, X.rate(f"_r{n}", "new_users")).alias(f"d{n}_retention")
          for n in (1, 7, 14, 30)])


# Nested funnel stages: each requires every earlier one.
STAGES = [
    (1, "signup"),
    (2, "app_open"),
    (3, "receipt_scan"),
    (4, "first_transaction"),
    (5, "activated_7d"),
]


def funnel_dropoff(activity: DataFrame, dims=DIMS) -> DataFrame:
    """Nested funnel per cohort with conversion from signup and step drop-off."""
    s2 = F.col("first_app_open_at").isNotNull()
    s3 = s2 & (F.col("receipt_scan_count") > 0)
    s4 = s3 & F.col("first_transaction_at").isNotNull()
    s5 = s4 & F.coalesce(F.col("transaction_activated_7d"), F.lit(False))
    g = (activity.groupBy(X.month_start("signup_date").alias("signup_month"), *dims)
         .agg(F.count(F.lit(1)).alias("_s1"), F.count_if(s2).alias("_s2"),
              F.count_if(s3).alias("_s3"), F.count_if(s4).alias("_s4"),
              F.count_if(s5).alias("_s5")))
    rows = []
    for k, name in STAGES:
        prev = F.col(f"_s{k - 1}") if k > 1 else F.lit(None).cast("bigint")
        rows.append(F.struct(
            F.lit(k).alias("stage"), F.lit(name).alias("stage_name"),
            F.col(f"_s{k}").cast("bigint").alias("users"),
            X.rate(f"_s{k}", "_s1").alias("conversion_from_signup"),
            X.rate(F.col(f"_s{k}"), prev).alias("step_conversion"),
            (prev - F.col(f"_s{k}")).cast("bigint").alias("drop_off")))
    return (g.select("signup_month", *dims, F.explode(F.array(*rows)).alias("s"))
             .select("signup_month", *dims, "s.*"))


def qualified_activation(staged_users: DataFrame, staged_txns: DataFrame,
                         days: int = 7, dims=DIMS) -> DataFrame:
    """Activation as documented: a completed transaction dated signup day 0..days.

    Completed transactions are first reduced to distinct (user, date) pairs,
    then joined to users, so a user with many payments costs one row a day.
    """
    paid_days = (staged_txns
                 .where(F.col("status") == F.lit(X.COMPLETED))
                 .select("user_id", "transaction_date").distinct())
    qualified = (paid_days.join(staged_users.select("user_id", "signup_date"), "user_id")
                 .where(F.col("transaction_date").between(
                     F.col("signup_date"), F.date_add("signup_date", days)))
                 .select("user_id").distinct()
                 .withColumn("_qualified", F.lit(True)))
    u = staged_users.join(qualified, "user_id", "left")
    g = (u.groupBy(X.month_start("signup_date").alias("signup_month"), *dims)
          .agg(F.count(F.lit(1)).cast("bigint").alias("new_users"),
               F.count_if(F.col("_qualified").isNotNull()).cast("bigint").alias("activated_users")))
    return g.withColumn("activation_rate", X.rate("activated_users", "new_users"))


def new_users_by_period(staged_users: DataFrame) -> DataFrame:
    """Distinct signups per day, ISO week (Monday start) and month.

    Staged users hold one row per user_id, so a row count is a distinct
    user count.  Daily counts are aggregated once; weeks and months roll up
    from the daily rows, which are one per calendar day.
    """
    daily = (staged_users.where(F.col("signup_date").isNotNull())
             .groupBy("signup_date").agg(F.count(F.lit(1)).alias("n")))
    grains = F.explode(F.array(
        F.struct(F.lit("day").alias("grain"), F.col("signup_date").alias("period_start")),
        F.struct(F.lit("week").alias("grain"),
                 F.to_date(F.date_trunc("week", "signup_date")).alias("period_start")),
        F.struct(F.lit("month").alias("grain"), X.month_start("signup_date").alias("period_start")),
    )).alias("p")
    return (daily.select(grains, "n")
            .groupBy("p.grain", "p.period_start")
            .agg(F.sum("n").cast("bigint").alias("new_users"))
            .select("grain", "period_start", "new_users"))


EXEC_LEVELS = ["all", "month", "month_channel", "month_platform", "month_region"]


def executive_filter(start: str | None = None, end: str | None = None,
                     channels=None, platforms=None, regions=None):
    """Dashboard filter over user rows: signup dates and attribute values.

    Each argument left as None does not filter.
    """
    cond = F.lit(True)
    if start is not None:
        cond = cond & (F.col("signup_date") >= F.lit(start).cast("date"))
    if end is not None:
        cond = cond & (F.col("signup_date") <= F.lit(end).cast("date"))
    for column, values in (("acquisition_channel", channels), ("platform", platforms),
                           ("region", regions)):
        if values is not None:
            cond = cond & F.col(column).isin(list(values))
    return cond


def executive_health(activity: DataFrame, retention: DataFrame | None = None,
                     filters=None) -> DataFrame:
    """KPI cards per signup month, overall and split by channel, platform, region.

    One grouping-sets aggregate over user rows; each split row carries its
    share of the month's new users.  ``filters`` (see ``executive_filter``)
    restricts the users before anything is counted, so shares stay shares
    of the filtered month.  Without ``retention``, the activity rows must
    carry ``retained_d7`` and ``retained_d30`` themselves.
    """
    if filters is not None:
        activity = activity.where(filters)
    u = activity
    if retention is not None:
        u = activity.join(retention.select("user_id", "retained_d7", "retained_d30"),
                          "user_id", "left")
    u = u.withColumn("month", X.month_start("signup_date"))
    keys = ["month", "acquisition_channel", "platform", "region"]
    g = u.groupingSets(
        [[], ["month"], ["month", "acquisition_channel"], ["month", "platform"],
         ["month", "region"]],
        *keys,
    ).agg(F.count(F.lit(1)).alias("_n"),
          F.count_if(F.col("transaction_activated_7d")).alias("_act"),
          F.count_if(F.col("completed_transactions") > 0).alias("_txn"),
          F.sum("retained_d7").alias("_r7"),
          F.sum("retained_d30").alias("_r30"),
          F.sum("gross_transaction_value").alias("_gtv"),
          F.grouping_id(*keys).alias("_gid"))
    # grouping_id bits, most significant first: month, channel, platform, region.
    level = (F.when(F.col("_gid") == 15, "all").when(F.col("_gid") == 7, "month")
             .when(F.col("_gid") == 3, "month_channel").when(F.col("_gid") == 5, "month_platform")
             .otherwise("month_region"))
    g = g.withColumn("level", level)
    month_total = F.max(F.when(F.col("level") == "month", F.col("_n"))).over(
        Window.partitionBy("level_group", "month"))
    g = g.withColumn("level_group", F.when(F.col("level") == "all", 1).otherwise(0))
    share = (F.when(F.col("level") == "all", F.lit(None).cast("double"))
             .when(F.col("level") == "month", F.lit(1.0))
             .otherwise(X.ratio(F.col("_n"), month_total)))
    return g.select(
        "level", "month", "acquisition_channel", "platform", "region",
        F.col("_n").cast("bigint").alias("new_users"),
        X.ratio("_act", "_n").alias("activation_rate"),
        X.ratio("_txn", "_n").alias("transaction_conversion"),
        X.ratio("_r7", "_n").alias("d7_retention"),
        X.ratio("_r30", "_n").alias("d30_retention"),
        F.col("_gtv").cast("decimal(38,2)").alias("gross_transaction_value"),
        share.alias("month_share"))


def cohort_lifetime_value(staged_users: DataFrame, staged_txns: DataFrame, observed_until: str,
                          ages=(30, 60, 90), dims=("acquisition_channel", "platform")) -> DataFrame:
    """Payers and completed transaction value of each signup cohort by age.

    Value counts from the signup date through ``age_days`` later.  It is NULL
    where the cohort's last signups had not reached that age by
    ``observed_until``.  Payments are summed per user and date before they
    meet the users.
    """
    daily = (staged_txns.where(F.col("status") == X.COMPLETED)
             .groupBy("user_id", "transaction_date").agg(F.sum("amount").alias("_amount")))
    age = F.datediff("transaction_date", "signup_date")
    value = (daily.join(staged_users.select("user_id", "signup_date"), "user_id").where(age.between(0, max(ages)))
             .groupBy("user_id").agg(F.min(age).alias("_first_age"),
                                     *[F.sum(F.when(age <= n, F.col("_amount"))).alias(f"_value_{n}") for n in ages]))
    cohorts = (staged_users.join(value, "user_id", "left")
               .groupBy(X.month_start("signup_date").alias("signup_month"), *dims)
               .agg(F.count("*").alias("cohort_users"), F.array(*[
                   F.struct(F.lit(n).alias("age_days"), F.count_if(F.col("_first_age") <= n).alias("paying_users"),
                            F.coalesce(F.sum(f"_value_{n}"), F.lit(0)).cast("decimal(38,2)").alias("value"))
                   for n in ages]).alias("_ages")))
    observed = F.date_add(F.last_day("signup_month"), F.col("age_days")) <= F.lit(observed_until).cast("date")
    return (cohorts.select("signup_month", *dims, "cohort_users", F.inline("_ages"))
            .select("signup_month", *dims, "age_days", "cohort_users",
                    F.when(observed, F.col("paying_users")).alias("paying_users"),
                    F.when(observed, F.col("value")).alias("gross_transaction_value"),
                    F.when(observed, X.ratio("value", "cohort_users")).alias("value_per_user")))
