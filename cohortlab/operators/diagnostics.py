"""Retention diagnostics over the mature-cohort segment table: alerts,
contribution ranking and drill-down.

Inputs have one row per (signup month, channel, platform, activation flag),
a few thousand rows at most; windows and self-joins here never touch user or
event grain.  Segment keys may be NULL and are matched null-safely.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlab.functions import expr as X
from cohortlab.operators import experiments as E
from cohortlab.operators.retention import opened_between, with_open_dates

SEGMENT = ["acquisition_channel", "platform", "activated_7d"]


def retention_alerts(seg: DataFrame, alpha: float = 0.05, min_drop: float = 0.02) -> DataFrame:
    """Segments whose D30 fell significantly and by at least ``min_drop``
    against the previous month present for the same segment."""
    w = Window.partitionBy(*SEGMENT).orderBy("signup_month")
    s = seg.select("signup_month", *SEGMENT, "users", "retained_users",
                   F.lag("signup_month").over(w).alias("previous_month"),
                   F.lag("users").over(w).alias("previous_users"),
                   F.lag("retained_users").over(w).alias("previous_retained"))
    s = s.where(F.col("previous_month").isNotNull())
    # The previous month is the control arm, this month the treatment arm.
    arms = s.select("*",
                    F.col("previous_users").alias("control_users"),
                    F.col("previous_retained").alias("control_successes"),
                    F.col("users").alias("treatment_users"),
                    F.col("retained_users").alias("treatment_successes"))
    z = E.z_stat()
    change = X.ratio("retained_users", "users") - X.ratio("previous_retained", "previous_users")
    out = arms.select("signup_month", *SEGMENT, "users", "retained_users", "previous_month",
                      "previous_users", "previous_retained", change.alias("change"),
                      z.alias("z_stat"))
    out = out.withColumn("p_value", X.two_sided_p("z_stat"))
    dropped = X.compare_difference("retained_users", "users", "previous_retained", "previous_users", -min_drop) <= 0
    alert = F.coalesce((F.col("p_value") < alpha) & dropped, F.lit(False))
    return out.withColumn("alert", alert)


def retention_contribution(seg: DataFrame, k: int = 5) -> DataFrame:
    """Per month, the ``k`` segments contributing most negatively to the change
    in overall D30 against the calendar month before.

    A segment's contribution is ``w_m r_m - w_prev r_prev`` (user share times
    retention, i.e. retained users over the month's users); contributions sum
    to the change in the month's overall retained share.  They are ranked as
    exact fractions over the two months' users.
    """
    totals = (seg.groupBy("signup_month")
              .agg(F.sum("users").alias("_u"), F.sum("retained_users").alias("_r")))
    cur = seg.select("signup_month", *SEGMENT, F.col("retained_users").alias("_rc"))
    prev = seg.select(F.add_months("signup_month", 1).alias("_pm"),
                      *[F.col(c).alias(f"_p_{c}") for c in SEGMENT],
                      F.col("retained_users").alias("_rp"))
    cond = cur["signup_month"] == prev["_pm"]
    for c in SEGMENT:
        cond = cond & cur[c].eqNullSafe(prev[f"_p_{c}"])
    j = cur.join(prev, cond, "full")
    j = j.select(F.coalesce("signup_month", "_pm").alias("signup_month"),
                 *[F.when(F.col("signup_month").isNotNull(), F.col(c))
                   .otherwise(F.col(f"_p_{c}")).alias(c) for c in SEGMENT],
                 F.coalesce("_rc", F.lit(0)).alias("_rc"), F.coalesce("_rp", F.lit(0)).alias("_rp"))
    tc = totals.select("signup_month", F.col("_u").alias("_uc"), F.col("_r").alias("_rtc"))
    tp = totals.select(F.add_months("signup_month", 1).alias("signup_month"),
                       F.col("_u").alias("_up"), F.col("_r").alias("_rtp"))
    j = j.join(tc, "signup_month").join(tp, "signup_month")
    contribution = X.ratio("_rc", "_uc") - X.ratio("_rp", "_up")
    total = X.ratio("_rtc", "_uc") - X.ratio("_rtp", "_up")
    whole = lambda count: F.col(count).cast("decimal(18,0)")
    j = j.select("signup_month", *SEGMENT, contribution.alias("contribution"),
                 total.alias("total_change"), (whole("_rc") * whole("_up") - whole("_rp") * whole("_uc")).alias("_order"))
    w = Window.partitionBy("signup_month").orderBy(
        F.col("_order").asc(), *[F.col(c).asc_nulls_last() for c in SEGMENT])
    ranked = j.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)
    return ranked.select("signup_month", "rank", *SEGMENT, "contribution", "total_change")


DRILL_LEVELS = {
    "channel": ["acquisition_channel"],
    "channel_platform": ["acquisition_channel", "platform"],
    "channel_platform_activation": ["acquisition_channel", "platform", "activated_7d"],
}


def retention_drilldown(seg: DataFrame) -> DataFrame:
    """D30 and its change from the calendar month before, at three drill levels.

    One grouping-sets aggregate builds all levels; ``grouping_id`` tells a
    rolled-up column from a NULL value.
    """
    sets = [["signup_month", *cols] for cols in DRILL_LEVELS.values()]
    g = (seg.groupingSets(sets, "signup_month", *SEGMENT)
            .agg(F.sum("users").cast("bigint").alias("users"),
                 F.sum("retained_users").cast("bigint").alias("retained_users"),
                 F.grouping_id().alias("_gid")))
    # grouping_id bits, set when rolled up: month 8 (never), channel 4,
    # platform 2, activation 1.
    level = (F.when(F.col("_gid") == 3, "channel").when(F.col("_gid") == 1, "channel_platform")
             .otherwise("channel_platform_activation"))
    g = g.select(level.alias("level"), "signup_month", *SEGMENT, "users", "retained_users",
                 X.ratio("retained_users", "users").alias("d30_retention"))
    p = g.select(F.col("level").alias("_pl"), F.add_months("signup_month", 1).alias("_pm"),
                 *[F.col(c).alias(f"_p_{c}") for c in SEGMENT],
                 F.col("d30_retention").alias("previous_d30"))
    cond = (g["level"] == p["_pl"]) & (g["signup_month"] == p["_pm"])
    for c in SEGMENT:
        cond = cond & g[c].eqNullSafe(p[f"_p_{c}"])
    j = g.join(p, cond, "left")
    return j.select("level", "signup_month", *SEGMENT, "users", "retained_users",
                    "d30_retention", "previous_d30",
                    (F.col("d30_retention") - F.col("previous_d30")).alias("change"))


_BITS = {"acquisition_channel": 4, "platform": 2, "activated_7d": 1}
"""What each attribute adds to ``grouping_id`` while it is open."""
_COUNTS = ["users", "retained_users", "previous_users", "previous_retained"]


def _dropped(counts: dict[str, Column], min_drop: float) -> Column:
    """Whether a group present in both months lost at least ``min_drop`` of its retention."""
    return F.coalesce(X.compare_difference(counts["retained_users"], counts["users"], counts["previous_retained"],
                                           counts["previous_users"], -min_drop) <= 0, F.lit(False))


def _segment_key(open_bits: Column, columns: dict[str, Column]) -> Column:
    """One text per segment; ``open_bits`` tells an open attribute from a NULL value."""
    return F.to_json(F.struct(open_bits.alias("open"), *[c.alias(name) for name, c in columns.items()]))


def retention_root_cause(seg: DataFrame, min_drop: float = 0.02, alpha: float = 0.001) -> DataFrame:
    """The segments that a month's fall in D30 against the calendar month before comes from.

    A segment fixes none, some or all attributes.  It is a cause if it fell by
    at least ``min_drop``, significantly, and would still have fallen without
    the users of any one value of an attribute that it leaves open; otherwise
    that value explains the fall.  Segments inside another cause are left out.
    All combinations come from one cube over the segment table, whose size
    depends on the attributes and months only.
    """
    later = seg.select(F.add_months("signup_month", 1).alias("signup_month"), *SEGMENT, F.lit(0).alias("users"), F.lit(0).alias("retained_users"),
                       F.col("users").alias("previous_users"), F.col("retained_users").alias("previous_retained"))
    both = seg.select("signup_month", *SEGMENT, "users", "retained_users", F.lit(0).alias("previous_users"),
                      F.lit(0).alias("previous_retained")).unionByName(later)
    attributes = [*_BITS]
    sets = [["signup_month", *[a for a in attributes if not bits & _BITS[a]]] for bits in range(8)]
    groups = both.groupingSets(sets, "signup_month", *attributes).agg(
        *[F.sum(c).cast("bigint").alias(c) for c in _COUNTS], F.grouping_id().alias("_open"))
    groups = groups.withColumn("_key", _segment_key(F.col("_open"), {a: F.col(a) for a in attributes}))
    # each segment with one attribute fixed more, seen from the segment that leaves it open
    parents = F.array(*[F.when(F.col("_open").bitwiseAND(bit) == 0, _segment_key(
        F.col("_open") + bit, {b: F.when(F.lit(a != b), F.col(b)) for b in attributes})) for a, bit in _BITS.items()])
    parts = groups.select("signup_month", F.explode(parents).alias("_key"), *[F.col(c).alias(f"_{c}") for c in _COUNTS]).where("_key IS NOT NULL")
    rest = {c: F.col(c) - F.col(f"_{c}") for c in _COUNTS}
    spread = (parts.join(groups.select("signup_month", "_key", *_COUNTS), ["signup_month", "_key"])
              .groupBy("signup_month", "_key").agg(F.bool_and(_dropped(rest, min_drop)).alias("_spread")))
    tested = groups.join(spread, ["signup_month", "_key"], "left").select(
        "*", F.col("previous_users").alias("control_users"), F.col("previous_retained").alias("control_successes"),
        F.col("users").alias("treatment_users"), F.col("retained_users").alias("treatment_successes"))
    causes = (tested.withColumn("p_value", X.two_sided_p(E.z_stat()))
              .where(_dropped({c: F.col(c) for c in _COUNTS}, min_drop) & (F.col("p_value") < alpha) & F.coalesce("_spread", F.lit(True))))
    wider = causes.select(F.col("signup_month").alias("_month"), F.col("_open").alias("_wider"), *[F.col(a).alias(f"_{a}") for a in attributes])
    inside = (F.col("signup_month") == F.col("_month")) & (F.col("_open") != F.col("_wider"))
    for a, bit in _BITS.items():
        inside &= (F.col("_wider").bitwiseAND(bit) > 0) | ((F.col("_open").bitwiseAND(bit) == 0) & F.col(a).eqNullSafe(F.col(f"_{a}")))
    names = F.concat_ws("+", *[F.when(F.col("_open").bitwiseAND(bit) == 0, F.lit(a)) for a, bit in _BITS.items()])
    change = X.ratio("retained_users", "users") - X.ratio("previous_retained", "previous_users")
    return causes.join(wider, inside, "left_anti").select(
        "signup_month", names.alias("fixed_attributes"), *attributes, *_COUNTS, change.alias("change"), "p_value")


def kpi_change_drivers(facts: DataFrame) -> DataFrame:
    """What each segment adds to a month's change of four KPIs: by its own rate,
    and by its share of the signups.

    ``facts`` has one row per user with activity and retention flags.  Months
    are compared with the calendar month before, if both have users.  Rate
    and mix effects of all segments add up to the change of the whole month.
    """
    dims = ["acquisition_channel", "platform"]
    kpis = {"activation_rate": F.col("transaction_activated_7d").cast("int"),
            "transaction_conversion": (F.col("completed_transactions") > 0).cast("int"),
            "d7_retention": F.col("retained_d7"), "d30_retention": F.col("retained_d30")}
    counts = (facts.where(F.col("signup_date").isNotNull()).groupBy(X.month_start("signup_date").alias("signup_month"), *dims)
              .agg(F.count("*").alias("n"), *[F.sum(c).alias(name) for name, c in kpis.items()]))
    cells = F.explode(F.array(*[F.struct(F.lit(name).alias("kpi"), F.col(name).alias("s")) for name in kpis])).alias("cell")
    cells = counts.select("signup_month", *dims, "n", cells).select("signup_month", *dims, "cell.kpi", "n", "cell.s")
    none = F.lit(0).cast("bigint")
    both = (cells.select("signup_month", "kpi", *dims, F.col("n").alias("n1"), F.col("s").alias("s1"), none.alias("n0"), none.alias("s0"))
            .union(cells.select(F.add_months("signup_month", 1), "kpi", *dims, none, none, "n", "s"))
            .groupBy("signup_month", "kpi", *dims).agg(*[F.sum(c).alias(c) for c in ("n0", "s0", "n1", "s1")]))
    whole = Window.partitionBy("signup_month", "kpi")
    both = both.select("*", *[F.sum(c).over(whole).alias(f"all_{c}") for c in ("n0", "s0", "n1", "s1")]).where("all_n0 > 0 AND all_n1 > 0")
    own = [X.ratio("s0", "n0"), X.ratio("s1", "n1")]
    r0, r1 = F.coalesce(*own), F.coalesce(*reversed(own))  # a segment absent in one month keeps its rate
    w0, w1 = X.ratio("n0", "all_n0"), X.ratio("n1", "all_n1")
    all0, all1 = X.ratio("all_s0", "all_n0"), X.ratio("all_s1", "all_n1")
    return both.select("signup_month", "kpi", *dims, ((r1 - r0) * (w0 + w1) / 2).alias("rate_effect"),
                       ((w1 - w0) * ((r0 + r1) - (all0 + all1)) / 2).alias("mix_effect"), (all1 - all0).alias("total_change"))


def headline_findings(staged_users: DataFrame, open_dates: DataFrame, staged_txns: DataFrame,
                      channel: str = "paid_social", platform: str = "android",
                      since: str = "2025-07-01") -> DataFrame:
    """One row comparing a focus segment with the other users since the same date.

    Two global aggregates (users, transactions) are stacked and collapsed,
    so no join between them is needed.
    """
    u = with_open_dates(staged_users, open_dates)
    recent = F.col("signup_date") >= F.lit(since).cast("date")
    focus = F.coalesce(recent & (F.col("acquisition_channel") == channel)
                       & (F.col("platform") == platform), F.lit(False))
    other = F.coalesce(recent, F.lit(False)) & ~focus
    act = F.col("activated_7d").cast("int")
    d30 = opened_between(28, 32).cast("int")
    ua = u.agg(F.count(F.lit(1)).cast("bigint").alias("users"),
               F.avg(act).alias("overall_activation"),
               F.avg(F.when(focus, act)).alias("problem_activation"),
               F.avg(F.when(other, act)).alias("h2_other_activation"),
               F.avg(F.when(focus, d30)).alias("problem_d30"),
               F.avg(F.when(other, d30)).alias("h2_other_d30"))
    ta = staged_txns.agg(
        F.count(F.lit(1)).cast("bigint").alias("transactions"),
        F.sum(F.when(F.col("status") == X.COMPLETED, F.col("amount")))
         .cast("decimal(38,2)").alias("gtv"))
    both = ua.unionByName(ta, allowMissingColumns=True)
    cols = ["users", "overall_activation", "problem_activation", "h2_other_activation",
            "problem_d30", "h2_other_d30", "transactions", "gtv"]
    return both.agg(*[F.max(c).alias(c) for c in cols])
