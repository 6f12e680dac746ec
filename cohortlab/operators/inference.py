"""Experiment results that hold up: corrected for earlier activity, for daily
reading, for rare large payments and for many user groups.

Users are reduced to sums per experiment and arm (and date, or group) in one
aggregate; everything after that works on a few rows per experiment.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlab.functions import expr as X
from cohortlab.operators import experiments as E

ARMS = {"c": X.CONTROL, "t": X.TREATMENT}


def adjusted_lift(staged_assignments: DataFrame, readout: DataFrame, events: DataFrame, days: int = 7) -> DataFrame:
    """Lift in 7-day return, corrected for the users' active days before assignment.

    In each arm the outcome is regressed on the days with any event in the
    ``days`` before assignment, and the arm's mean is moved to the activity
    that both arms have together. Sums of whole numbers are kept exact until
    the last division. All results are NULL if an arm has fewer than two users.
    """
    before = staged_assignments.withColumn("assigned_at", F.col("assigned_at") - F.make_dt_interval(F.lit(days)))
    earlier = E.post_assignment_activity(before, events, days).select(*E.KEYS, F.col("active_days_7d").alias("x"))
    users = readout.join(earlier, E.KEYS, "left").select("experiment_id", "variant", F.coalesce("x", F.lit(0)).alias("x"), F.col("retained_7d").alias("y"))
    sums = {"n": F.lit(1), "x": F.col("x"), "y": F.col("y"), "xx": F.col("x") * F.col("x"), "xy": F.col("x") * F.col("y")}
    arms = users.groupBy("experiment_id").agg(*[
        F.sum(F.when(F.col("variant") == variant, value).otherwise(0)).cast("decimal(18,0)").alias(f"{name}_{arm}")
        for arm, variant in ARMS.items() for name, value in sums.items()])
    both = F.try_divide((F.col("x_c") + F.col("x_t")).cast("double"), (F.col("n_c") + F.col("n_t")).cast("double"))
    means, adjusted, variances = {}, {}, []
    for arm in ARMS:
        n, x, y, xx, xy = (F.col(f"{name}_{arm}") for name in sums)
        vx, vy, cxy = ((n * a - b * c).cast("double") for a, b, c in ((xx, x, x), (y, y, y), (xy, x, y)))  # y is 0 or 1
        slope = F.when(vx > 0, cxy / vx).otherwise(0.0)
        count = n.cast("double")
        means[arm] = X.ratio(y, n)
        adjusted[arm] = means[arm] - slope * (X.ratio(x, n) - both)
        variances.append(F.try_divide(F.greatest(vy - slope * cxy, F.lit(0.0)), count * count * (count - 1)))
    enough = (F.col("n_c") >= 2) & (F.col("n_t") >= 2)
    error = F.sqrt(variances[0] + variances[1])
    out = arms.select("experiment_id", *[F.when(enough, c).alias(name) for name, c in (
        ("absolute_lift", means["t"] - means["c"]), ("adjusted_lift", adjusted["t"] - adjusted["c"]),
        ("standard_error", F.when(error < 1e-6, 0.0).otherwise(error)))])
    return out.withColumn("p_value", X.two_sided_p(F.try_divide("adjusted_lift", "standard_error")))


def sequential_verdicts(readout: DataFrame, days: int = 7, planned_lift: float = 0.02, alpha: float = 0.05) -> DataFrame:
    """A verdict for every date on which outcomes become known, ``days`` after assignment.

    The p-value comes from a mixture of likelihood ratios over lifts about as
    large as planned. It only ever falls, and it falls below ``alpha`` at any
    time with a chance of at most ``alpha`` if the arms do not differ, so
    reading it daily is safe.
    """
    daily = E.arm_summary(readout.withColumn("outcome_date", F.to_date(F.col("assigned_at") + F.make_dt_interval(F.lit(days)))),
                          by=("experiment_id", "outcome_date"))
    so_far = Window.partitionBy("experiment_id").orderBy("outcome_date")
    counts = ["control_users", "control_successes", "treatment_users", "treatment_successes"]
    known = (daily.where("control_users + treatment_users > 0")
             .select("experiment_id", "outcome_date", *[F.sum(c).over(so_far).alias(c) for c in counts]))
    n_c, s_c, n_t, s_t = (F.col(c).cast("double") for c in counts)
    q = (s_c + s_t) / (n_c + n_t)
    v = q * (1 - q) * (F.try_divide(F.lit(1.0), n_c) + F.try_divide(F.lit(1.0), n_t))
    w, lift = F.lit(planned_lift**2), F.col("absolute_lift")
    against = F.sqrt((F.col("_v") + w) / F.col("_v")) * F.exp(-lift * lift * w / (2 * F.col("_v") * (F.col("_v") + w)))
    tested = known.select("*", E.absolute_lift().alias("absolute_lift"), v.alias("_v"))
    tested = tested.withColumn("_p", F.when(F.col("_v") > 0, F.least(F.lit(1.0), against)).otherwise(1.0))
    tested = tested.withColumn("p_value", F.min("_p").over(so_far))
    return tested.select("experiment_id", "outcome_date", "control_users", "control_successes", "treatment_users",
                         "treatment_successes", "absolute_lift", "p_value", E.decision(F.col("p_value"), lift, alpha).alias("decision"))


RESAMPLES = 2000


def _uniform(*seed: Column | str) -> Column:
    """A number in (0, 1) that depends on the seed only."""
    return (F.shiftrightunsigned(F.xxhash64(*seed), 11) + 0.5) / float(1 << 53)


def _poisson_weight(uniform: Column) -> Column:
    """How often a resample draws a user: 0, 1, 2, ... with mean 1."""
    below, weight = 0.0, F.lit(0)
    for k in range(16):
        below += math.exp(-1) / math.factorial(k)
        weight = weight + (uniform > below).cast("int")
    return weight


def value_interval(readout: DataFrame, resamples: int = RESAMPLES, alpha: float = 0.05) -> DataFrame:
    """Difference in transaction value per user between the arms, with a bootstrap interval.

    Each resample weighs every user by a Poisson number hashed from the user
    and the resample, so resamples are built with map-side sums in one pass
    and a rerun gives the same bounds. Only paying users are weighed one by
    one: the others add nothing but their number, which is drawn as a whole.
    Values are summed in whole cents.
    """
    arm = F.when(F.col("variant") == X.CONTROL, "c").when(F.col("variant") == X.TREATMENT, "t")
    users = readout.select("experiment_id", "user_id", arm.alias("arm"), (F.col("gtv_7d") * 100).cast("bigint").alias("cents"))
    each = F.explode(F.sequence(F.lit(1), F.lit(resamples))).alias("resample")
    arms = users.where("arm IS NOT NULL").groupBy("experiment_id", "arm").agg(
        F.count("*").alias("users"), F.sum("cents").alias("cents"), F.count_if(F.col("cents") == 0).alias("others"))
    weight = _poisson_weight(_uniform("experiment_id", "user_id", "resample")).alias("weight")
    paying = (users.where("arm IS NOT NULL AND cents != 0").select("*", each).select("experiment_id", "arm", "resample", "cents", weight)
              .groupBy("experiment_id", "arm", "resample").agg(F.sum("weight").alias("drawn"), F.sum(F.col("weight") * F.col("cents")).alias("drawn_cents")))
    seed = ["experiment_id", "arm", "resample"]
    normal = (F.sqrt(-2 * F.log(_uniform(*seed, F.lit("radius")))) * F.cos(2 * math.pi * _uniform(*seed, F.lit("angle"))))
    others = F.greatest(F.lit(0.0), F.round(F.col("others") + F.sqrt("others") * normal))
    drawn = arms.select("*", each).join(paying, seed, "left").fillna(0, ["drawn", "drawn_cents"])
    drawn = drawn.select(*seed, F.try_divide(F.col("drawn_cents") / 100.0, F.col("drawn") + others).alias("mean"))
    by_arm = lambda name: [F.max(F.when(F.col("arm") == a, F.col(name))).alias(f"{name}_{a}") for a in ARMS]
    lifts = drawn.groupBy("experiment_id", "resample").agg(*by_arm("mean")).withColumn("lift", F.col("mean_t") - F.col("mean_c"))
    bounds = lifts.groupBy("experiment_id").agg(F.percentile("lift", F.lit(alpha / 2)).alias("ci_lower"),
                                                F.percentile("lift", F.lit(1 - alpha / 2)).alias("ci_upper"))
    means = arms.withColumn("value", F.col("cents") / 100.0 / F.col("users")).groupBy("experiment_id").agg(*by_arm("value"))
    lift = (F.col("value_t") - F.col("value_c")).alias("value_lift")
    known = F.col("value_t").isNotNull() & F.col("value_c").isNotNull()
    return (readout.select("experiment_id").distinct().join(means, "experiment_id", "left").join(bounds, "experiment_id", "left")
            .select("experiment_id", F.col("value_c").alias("control_value"), F.col("value_t").alias("treatment_value"), lift,
                    *[F.when(known, F.col(c)).alias(c) for c in ("ci_lower", "ci_upper")]))


def corrected_segment_effects(readout: DataFrame, staged_users: DataFrame, alpha: float = 0.05,
                              attributes=("acquisition_channel", "platform", "region", "activated_7d")) -> DataFrame:
    """Effect per experiment and single attribute value, corrected for the number of groups.

    ``corrected_p_value`` keeps the expected share of false findings among an
    experiment's affected groups below ``alpha`` (Benjamini-Hochberg).
    """
    arms = E.arm_summary(readout.join(staged_users.select("user_id", *attributes), "user_id"), by=("experiment_id", *attributes))
    counts = ["control_users", "control_successes", "treatment_users", "treatment_successes"]
    values = F.explode(F.array(*[F.struct(F.lit(a).alias("attribute"), F.col(a).cast("string").alias("value")) for a in attributes]))
    groups = (arms.select("experiment_id", values.alias("of"), *counts)
              .groupBy("experiment_id", "of.attribute", "of.value").agg(*[F.sum(c).cast("bigint").alias(c) for c in counts])
              .where("control_users + treatment_users > 0")
              .select("*", E.absolute_lift().alias("absolute_lift"), X.two_sided_p(E.z_stat()).alias("p_value")))
    experiment = Window.partitionBy("experiment_id")
    rank = F.row_number().over(experiment.orderBy(F.col("p_value").asc_nulls_last(), "attribute", "value"))
    ranked = groups.select("*", rank.alias("_rank"), F.count("p_value").over(experiment).alias("_tests"))
    from_here = F.min(F.col("p_value") * F.col("_tests") / F.col("_rank")).over(experiment.orderBy(F.desc("_rank")))
    corrected = F.when(F.col("p_value").isNotNull(), F.greatest("p_value", F.least(F.lit(1.0), from_here)))
    return ranked.withColumn("corrected_p_value", corrected).select(
        "experiment_id", "attribute", "value", "control_users", "treatment_users", "absolute_lift", "p_value", "corrected_p_value",
        F.coalesce(F.col("corrected_p_value") < alpha, F.lit(False)).alias("affected"))
