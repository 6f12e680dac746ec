"""Experiment readout and statistics for any number of experiments at once.

The readout reduces events and transactions to one outcome row per
assignment.  Statistics reduce the readout to per-arm counts in one
aggregate and then apply column expressions, so z-tests, intervals, sample
sizes and decisions are computed for every experiment (or segment) in the
same job, on the executors.

The seven-day window after an assignment is (assigned_at, assigned_at + 7
days]: open at the start, closed at the end, touching eight calendar dates.
Each assignment is expanded into those eight (user, date) keys and equi-joined
to facts at (user, date) grain, so a heavy user's facts spread over many
join partitions and no range join is needed.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlab.functions import expr as X
from cohortlab.functions import stats

KEYS = ["user_id", "experiment_id"]


def _window_days(assignments: DataFrame, days: int) -> DataFrame:
    """Each assignment with its window end, once per calendar date it touches."""
    if days < 1:
        raise ValueError("the readout window must span at least one day")
    end = F.col("assigned_at") + F.make_dt_interval(F.lit(days))
    return (assignments
            .select(*KEYS, "assigned_at", end.alias("_end"))
            .withColumn("_day", F.explode(F.sequence(F.to_date("assigned_at"),
                                                     F.to_date("_end")))))


def event_day_bounds(events: DataFrame) -> DataFrame:
    """Per (user, date): earliest and latest event, and earliest and latest open.

    Enough to decide whether any event (or open) of that date falls inside a
    window that starts or ends on it.  Copies of an event change nothing, so
    raw events need no de-duplication here.
    """
    is_open = X.is_open("event_name")
    return (events
            .where(F.col("user_id").isNotNull())
            .groupBy("user_id", F.to_date("event_ts").alias("_day"))
            .agg(F.min("event_ts").alias("_first"), F.max("event_ts").alias("_last"),
                 F.min(F.when(is_open, F.col("event_ts"))).alias("_first_open"),
                 F.max(F.when(is_open, F.col("event_ts"))).alias("_last_open")))


def post_assignment_activity(assignments: DataFrame, events: DataFrame,
                             days: int = 7) -> DataFrame:
    """Per assignment with activity: returned (any open) and distinct active dates."""
    wd = _window_days(assignments, days)
    # Only events on a date that some window touches are aggregated; the dates are bounded by the calendar.
    touched = F.broadcast(wd.select(F.col("_day").alias("_touched")).distinct())
    events = events.join(touched, F.to_date("event_ts") == F.col("_touched"), "left_semi")
    j = wd.join(event_day_bounds(events), ["user_id", "_day"])
    active = (F.col("_last") > F.col("assigned_at")) & (F.col("_first") <= F.col("_end"))
    opened = F.coalesce((F.col("_last_open") > F.col("assigned_at"))
                        & (F.col("_first_open") <= F.col("_end")), F.lit(False))
    return (j.groupBy(*KEYS)
             .agg(F.max(opened.cast("int")).alias("retained_7d"),
                  F.count_if(active).cast("bigint").alias("active_days_7d")))


def post_assignment_transactions(assignments: DataFrame, staged_txns: DataFrame,
                                 days: int = 7) -> DataFrame:
    """Per assignment with payments: completed transactions and their value in
    its window."""
    wd = _window_days(assignments, days)
    tx = (staged_txns.where(F.col("status") == F.lit(X.COMPLETED))
          .select("user_id", F.col("transaction_date").alias("_day"), "transaction_ts", "amount"))
    j = (wd.join(tx, ["user_id", "_day"])
           .where((F.col("transaction_ts") > F.col("assigned_at"))
                  & (F.col("transaction_ts") <= F.col("_end"))))
    return (j.groupBy(*KEYS)
             .agg(F.count(F.lit(1)).cast("bigint").alias("transactions_7d"),
                  F.sum("amount").cast("decimal(38,2)").alias("gtv_7d")))


READOUT_COLUMNS = ["user_id", "experiment_id", "variant", "assigned_at", "retained_7d",
                   "active_days_7d", "transactions_7d", "gtv_7d"]


def experiment_readout(staged_assignments: DataFrame, events: DataFrame,
                       staged_txns: DataFrame, days: int = 7,
                       scope: str = "assignment") -> DataFrame:
    """One outcome row per assignment.

    ``scope='assignment'`` (the default) totals transactions in each
    assignment's own window.  ``scope='user'`` totals them over all of the
    user's windows and repeats the total on each of the user's rows, so a
    payment inside two windows counts twice.
    """
    if scope not in ("assignment", "user"):
        raise ValueError("scope must be 'assignment' or 'user'")
    act = post_assignment_activity(staged_assignments, events, days)
    txn = post_assignment_transactions(staged_assignments, staged_txns, days)
    out = staged_assignments.join(act, KEYS, "left")
    if scope == "assignment":
        out = out.join(txn, KEYS, "left")
    else:
        per_user = (txn.groupBy("user_id")
                    .agg(F.sum("transactions_7d").alias("transactions_7d"),
                         F.sum("gtv_7d").alias("gtv_7d")))
        out = out.join(per_user, "user_id", "left")
    return out.select(
        *KEYS, "variant", "assigned_at",
        F.coalesce("retained_7d", F.lit(0)).cast("int").alias("retained_7d"),
        F.coalesce("active_days_7d", F.lit(0)).cast("bigint").alias("active_days_7d"),
        F.coalesce("transactions_7d", F.lit(0)).cast("bigint").alias("transactions_7d"),
        F.coalesce("gtv_7d", F.lit(0).cast("decimal(38,2)")).cast("decimal(38,2)").alias("gtv_7d"))


# --------------------------------------------------------------------------
# Arm counts and statistics
# --------------------------------------------------------------------------

def arm_summary(readout: DataFrame, metric: str = "retained_7d",
                by=("experiment_id",)) -> DataFrame:
    """Users and successes per arm; variants other than the two arms are ignored."""
    c = F.col("variant") == F.lit(X.CONTROL)
    t = F.col("variant") == F.lit(X.TREATMENT)
    hit = F.col(metric) == 1
    return (readout.groupBy(*by)
            .agg(F.count_if(c).cast("bigint").alias("control_users"),
                 F.count_if(c & hit).cast("bigint").alias("control_successes"),
                 F.count_if(t).cast("bigint").alias("treatment_users"),
                 F.count_if(t & hit).cast("bigint").alias("treatment_successes")))


def require_both_arms(arms: DataFrame) -> DataFrame:
    """Fails the job when any row has an empty arm.

    Written as a filter so that column pruning cannot drop the check.
    """
    empty = (F.col("control_users") == 0) | (F.col("treatment_users") == 0)
    return arms.where(F.when(empty, F.raise_error(F.concat(
        F.lit("both experiment arms must contain observations: "),
        F.coalesce(F.col("experiment_id").cast("string"), F.lit("NULL")))))
        .otherwise(F.lit(True)))


def _p(s: str, n: str) -> Column:
    return F.try_divide(F.col(s).cast("double"), F.col(n).cast("double"))


def control_rate() -> Column:
    return _p("control_successes", "control_users")


def treatment_rate() -> Column:
    return _p("treatment_successes", "treatment_users")


def absolute_lift() -> Column:
    return treatment_rate() - control_rate()


def relative_lift() -> Column:
    return F.try_divide(absolute_lift(), control_rate())


def z_stat() -> Column:
    """Pooled two-proportion z statistic; NULL when the pooled rate is 0 or 1."""
    n = (F.col("control_users") + F.col("treatment_users")).cast("double")
    q = F.try_divide((F.col("control_successes") + F.col("treatment_successes")).cast("double"), n)
    var = q * (F.lit(1.0) - q) * (F.try_divide(F.lit(1.0), F.col("treatment_users").cast("double"))
                                  + F.try_divide(F.lit(1.0), F.col("control_users").cast("double")))
    return F.when((q > 0) & (q < 1), F.try_divide(absolute_lift(), F.sqrt(var)))


def decision(p_value: Column, lift: Column, alpha: float = 0.05) -> Column:
    """Launch if significant and positive, Stop if significant otherwise, else Iterate."""
    sig = F.coalesce(p_value < F.lit(alpha), F.lit(False))
    return (F.when(sig & (lift > 0), F.lit("Launch"))
             .when(sig, F.lit("Stop")).otherwise(F.lit("Iterate")))


def lift_columns(arms: DataFrame) -> DataFrame:
    return arms.select("experiment_id",
                       control_rate().alias("control_rate"),
                       treatment_rate().alias("treatment_rate"),
                       absolute_lift().alias("absolute_lift"),
                       relative_lift().alias("relative_lift"))


def experiment_lift(arms: DataFrame) -> DataFrame:
    """Arm rates with absolute and relative lift; an empty arm fails the job."""
    return lift_columns(require_both_arms(arms))


def proportion_ztest(arms: DataFrame) -> DataFrame:
    """Two-sided pooled z-test of treatment against control."""
    a = require_both_arms(arms).withColumn("z_stat", z_stat())
    return a.select("experiment_id", "z_stat", X.two_sided_p("z_stat").alias("p_value"))


def experiment_decision(arms: DataFrame, alpha: float = 0.05) -> DataFrame:
    """Lift, z-test, significance and the launch decision per experiment."""
    a = (require_both_arms(arms)
         .withColumn("z_stat", z_stat())
         .withColumn("p_value", X.two_sided_p("z_stat")))
    return a.select(
        "experiment_id",
        control_rate().alias("control_rate"), treatment_rate().alias("treatment_rate"),
        absolute_lift().alias("absolute_lift"), relative_lift().alias("relative_lift"),
        "z_stat", "p_value",
        F.coalesce(F.col("p_value") < F.lit(alpha), F.lit(False)).alias("statistically_significant"),
        decision(F.col("p_value"), absolute_lift(), alpha).alias("decision"))


def cohens_h(p: Column, mde: Column) -> Column:
    """Arcsine effect size between ``p`` and ``p + mde``."""
    return F.abs(F.lit(2.0) * F.asin(F.sqrt(p)) - F.lit(2.0) * F.asin(F.sqrt(p + mde)))


def sample_size_per_arm(p: Column, mde: Column, alpha: float = 0.05,
                        power: float = 0.8) -> Column:
    """Users per arm for a two-sided test of ``p`` against ``p + mde``, equal arms.

    NULL when ``p + mde`` leaves [0, 1] or ``p`` is NULL.
    """
    t = stats.standardized_effect(alpha, power)
    h = cohens_h(p, mde)
    n = F.lit(2.0) * F.pow(F.try_divide(F.lit(t), h), 2)
    ok = (p + mde <= 1) & (p + mde >= 0) & (h > 0)
    return F.when(ok, F.ceil(n)).cast("bigint")


def required_sample_size(arms: DataFrame, mdes=(0.01, 0.02, 0.03), alpha: float = 0.05,
                         power: float = 0.8) -> DataFrame:
    """Per experiment and absolute MDE: users per arm over the observed control rate."""
    a = arms.select("experiment_id", control_rate().alias("baseline_rate"))
    g = a.withColumn("mde", F.explode(F.array(*[F.lit(float(m)) for m in mdes])))
    return g.select("experiment_id", "mde", "baseline_rate",
                    sample_size_per_arm(F.col("baseline_rate"), F.col("mde"), alpha, power)
                    .alias("required_per_arm"))


def experiment_summary(arms: DataFrame, baseline: float = 0.24, mde: float = 0.02,
                       alpha: float = 0.05, power: float = 0.8) -> DataFrame:
    """Decision per experiment plus the planned users per arm for a fixed
    planning baseline and MDE (a design constant, not the observed rate)."""
    d = experiment_decision(arms, alpha)
    return d.withColumn("required_sample_per_arm_for_2pp_mde",
                        sample_size_per_arm(F.lit(baseline), F.lit(mde), alpha, power))


def lift_confidence_interval(arms: DataFrame, alpha: float = 0.05) -> DataFrame:
    """Unpooled Wald interval for the absolute lift."""
    z = stats.z_two_sided(alpha)
    pc, pt = control_rate(), treatment_rate()
    half = F.lit(z) * F.sqrt(pc * (F.lit(1.0) - pc) / F.col("control_users")
                             + pt * (F.lit(1.0) - pt) / F.col("treatment_users"))
    a = require_both_arms(arms)
    return a.select("experiment_id", absolute_lift().alias("absolute_lift"),
                    (absolute_lift() - half).alias("ci_lower"),
                    (absolute_lift() + half).alias("ci_upper"))


def power_of(h: Column, s: Column, alpha: float = 0.05) -> Column:
    """Power of a two-sided z-test for effect ``h`` at standard error ``s``."""
    z = stats.z_two_sided(alpha)
    r = F.try_divide(h, s)
    return X.normal_cdf(r - F.lit(z)) + X.normal_cdf(-r - F.lit(z))


def sensitivity_columns(planned_mde: float = 0.02, alpha: float = 0.05,
                        power: float = 0.8) -> list[Column]:
    t = stats.standardized_effect(alpha, power)
    p = control_rate()
    s = F.sqrt(F.lit(1.0) / F.col("control_users") + F.lit(1.0) / F.col("treatment_users"))
    h_det = F.lit(t) * s
    angle = F.asin(F.sqrt(p)) + h_det / F.lit(2.0)
    mde = F.when(angle <= F.lit(math.pi / 2), F.pow(F.sin(angle), 2) - p)
    h_plan = cohens_h(p, F.lit(planned_mde))
    pw = F.when(p + F.lit(planned_mde) <= 1, power_of(h_plan, s, alpha))
    return [h_det.alias("detectable_h"), mde.alias("mde_at_observed_n"),
            pw.alias("power_at_2pp")]


def experiment_sensitivity(arms: DataFrame, planned_mde: float = 0.02, alpha: float = 0.05,
                           power: float = 0.8) -> DataFrame:
    """Smallest detectable lift at the observed arm sizes, and power at a planned lift."""
    a = require_both_arms(arms)
    return a.select("experiment_id", "control_users", "treatment_users",
                    *sensitivity_columns(planned_mde, alpha, power))


def experiment_validity(assignments: DataFrame, staged_assignments: DataFrame, events: DataFrame,
                        days: int = 7, alpha: float = 0.05) -> DataFrame:
    """Whether each experiment's result can be trusted.

    Arms planned to be even must be of like size, and their users must have
    opened the app alike in the ``days`` before assignment.  Takes the raw
    assignments too: users left out of both arms are counted from them.
    """
    before = staged_assignments.withColumn("assigned_at", F.col("assigned_at") - F.make_dt_interval(F.lit(days)))
    opened = post_assignment_activity(before, events, days).select(*KEYS, "retained_7d")
    arms = arm_summary(staged_assignments.join(opened, KEYS, "left"))
    exposed = assignments.select(*KEYS).distinct().groupBy("experiment_id").agg(F.count("*").alias("_users"))
    n_c, n_t = F.col("control_users"), F.col("treatment_users")
    counts = exposed.join(arms, "experiment_id", "left").fillna(0)
    tested = counts.select(
        "experiment_id", "control_users", "treatment_users", (F.col("_users") - n_c - n_t).alias("excluded_users"),
        X.two_sided_p(F.try_divide(n_c - n_t, F.sqrt(n_c + n_t))).alias("split_p_value"),
        control_rate().alias("prior_control_rate"), treatment_rate().alias("prior_treatment_rate"),
        X.two_sided_p(z_stat()).alias("prior_p_value"))
    differs = (F.col("split_p_value") < alpha) | (F.col("prior_p_value") < alpha)
    return tested.withColumn("valid", (n_c > 0) & (n_t > 0) & ~F.coalesce(differs, F.lit(False)))


# --------------------------------------------------------------------------
# Guardrails and the scorecard
# --------------------------------------------------------------------------

GUARDRAILS = ("transactions_7d", "gtv_7d")


def arm_moments(readout: DataFrame, primary: str = "retained_7d",
                guardrails=GUARDRAILS, by=("experiment_id",)) -> DataFrame:
    """Arm counts of the primary metric plus mean and sample variance of each
    guardrail, per arm, in one aggregate."""
    c = F.col("variant") == F.lit(X.CONTROL)
    t = F.col("variant") == F.lit(X.TREATMENT)
    hit = F.col(primary) == 1
    aggs = [F.count_if(c).cast("bigint").alias("control_users"),
            F.count_if(c & hit).cast("bigint").alias("control_successes"),
            F.count_if(t).cast("bigint").alias("treatment_users"),
            F.count_if(t & hit).cast("bigint").alias("treatment_successes")]
    for g in guardrails:
        v = F.col(g).cast("double")
        for arm, cond in (("c", c), ("t", t)):
            aggs += [F.avg(F.when(cond, v)).alias(f"_{g}_{arm}_mean"),
                     F.var_samp(F.when(cond, v)).alias(f"_{g}_{arm}_var")]
    return readout.groupBy(*by).agg(*aggs)


def guardrail_worse(g: str, alpha: float = 0.05) -> Column:
    """True when treatment is significantly worse than control on guardrail ``g``."""
    se2 = (F.try_divide(F.col(f"_{g}_t_var"), F.col("treatment_users").cast("double"))
           + F.try_divide(F.col(f"_{g}_c_var"), F.col("control_users").cast("double")))
    z = F.when(se2 > 0, (F.col(f"_{g}_t_mean") - F.col(f"_{g}_c_mean")) / F.sqrt(se2))
    return F.coalesce((z < 0) & (X.two_sided_p(z) < F.lit(alpha)), F.lit(False))


def guardrail_columns(guardrails=GUARDRAILS, alpha: float = 0.05,
                      min_lift: float = 0.01) -> list[Column]:
    z = z_stat()
    p = X.two_sided_p(z)
    base = decision(p, absolute_lift(), alpha)
    names = F.array(*[F.when(guardrail_worse(g, alpha), F.lit(g)) for g in guardrails])
    worse = F.array_sort(F.filter(names, lambda x: x.isNotNull()))
    final = (F.when(F.size(worse) > 0, F.lit("Stop"))
              .when((base == "Launch") & (X.compare_difference(
                  "treatment_successes", "treatment_users", "control_successes", "control_users", min_lift) < 0), F.lit("Iterate"))
              .otherwise(base))
    return [absolute_lift().alias("absolute_lift"), p.alias("p_value"),
            base.alias("base_decision"), worse.alias("worse_guardrails"), final.alias("decision")]


def guardrail_decision(moments: DataFrame, guardrails=GUARDRAILS, alpha: float = 0.05,
                       min_lift: float = 0.01) -> DataFrame:
    """Decision with practical significance and guardrails.

    A guardrail significantly worse in treatment means Stop; a Launch whose
    lift is below ``min_lift`` becomes Iterate.
    """
    a = require_both_arms(moments)
    return a.select("experiment_id", *guardrail_columns(guardrails, alpha, min_lift))


def experiment_scorecard(moments: DataFrame, alpha: float = 0.05, planned_mde: float = 0.02,
                         power: float = 0.8, min_lift: float = 0.01) -> DataFrame:
    """One row per experiment combining lift, test, interval, sensitivity and
    the guardrail decision, all from the same arm aggregate."""
    a = require_both_arms(moments)
    z = stats.z_two_sided(alpha)
    pc, pt = control_rate(), treatment_rate()
    half = F.lit(z) * F.sqrt(pc * (F.lit(1.0) - pc) / F.col("control_users")
                             + pt * (F.lit(1.0) - pt) / F.col("treatment_users"))
    s_cols = sensitivity_columns(planned_mde, alpha, power)
    g_cols = guardrail_columns(GUARDRAILS, alpha, min_lift)
    return a.select(
        "experiment_id", "control_users", "treatment_users",
        control_rate().alias("control_rate"), treatment_rate().alias("treatment_rate"),
        absolute_lift().alias("absolute_lift"), relative_lift().alias("relative_lift"),
        X.two_sided_p(z_stat()).alias("p_value"),
        (absolute_lift() - half).alias("ci_lower"), (absolute_lift() + half).alias("ci_upper"),
        s_cols[1], s_cols[2], g_cols[4])


def segment_treatment_effects(readout: DataFrame, staged_users: DataFrame,
                              dims=("acquisition_channel", "platform"),
                              alpha: float = 0.05) -> DataFrame:
    """Treatment effect per experiment and user segment.

    A segment with an empty arm does not fail: its missing rate, the lift
    and the test are NULL and the decision is Iterate.
    """
    r = readout.join(staged_users.select("user_id", *dims), "user_id")
    arms = arm_summary(r, by=("experiment_id", *dims))
    z = z_stat()
    p = X.two_sided_p(z)
    return arms.select(
        "experiment_id", *dims, "control_users", "treatment_users",
        control_rate().alias("control_rate"), treatment_rate().alias("treatment_rate"),
        absolute_lift().alias("absolute_lift"), z.alias("z_stat"), p.alias("p_value"),
        decision(p, absolute_lift(), alpha).alias("decision"))


# --------------------------------------------------------------------------
# Designing a new experiment
# --------------------------------------------------------------------------

def _hash_text(*parts: Column | str) -> Column:
    return F.md5(F.concat_ws(":", *[F.lit(p) if isinstance(p, str) else p for p in parts]))


def sample_eligible_users(staged_users: DataFrame, n: int = 12000,
                          cutoff: str = "2025-10-31", seed: int = 42) -> DataFrame:
    """Seeded sample without replacement of up to ``n`` activated early users.

    Users are ranked by the MD5 of ``seed:user_id`` (ties by user_id) and the
    first ``n`` kept, so the choice does not depend on partitioning.  Users
    are first counted per leading four digits of the digest; only groups
    whose predecessors hold fewer than ``n`` users can reach the sample, so
    the final ordering runs over little more than ``n`` rows however large
    the pool is.
    """
    pool = staged_users.where(F.coalesce(F.col("activated_7d"), F.lit(False))
                              & (F.col("signup_date") <= F.lit(cutoff).cast("date")))
    keyed = pool.select("user_id", _hash_text(str(seed), F.col("user_id").cast("string")).alias("_key"))
    keyed = keyed.withColumn("_lead", F.substring("_key", 1, 4))
    before = Window.orderBy("_lead").rowsBetween(Window.unboundedPreceding, -1)
    needed = (keyed.groupBy("_lead").count()
              .select("_lead", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_before"))
              .where(F.col("_before") < n).select("_lead"))
    return (keyed.join(needed, "_lead", "left_semi").orderBy("_key", "user_id").limit(n)
            .select("user_id"))


def assign_variants(audience: DataFrame, experiment_id: str, assigned_at: str,
                    control_share: float = 0.5, seed: int = 42) -> DataFrame:
    """Independent per-user split into control and treatment by a seeded hash."""
    h = _hash_text(str(seed), experiment_id, F.col("user_id").cast("string"))
    u = F.conv(F.substring(h, 1, 8), 16, 10).cast("bigint").cast("double") / F.lit(2.0 ** 32)
    return audience.select(
        "user_id", F.lit(experiment_id).alias("experiment_id"),
        F.when(u < F.lit(control_share), F.lit(X.CONTROL)).otherwise(F.lit(X.TREATMENT))
         .alias("variant"),
        F.lit(assigned_at).cast("timestamp_ntz").alias("assigned_at"))
