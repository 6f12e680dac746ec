"""Batch jobs: each reads the raw exports of ``source_dir`` and returns one
result as a lazy DataFrame.

Every job builds a single logical plan from the operators, so Catalyst
prunes columns, pushes filters into the Parquet scans and reuses exchanges
shared by several branches of the same plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortlab.operators import activity as A
from cohortlab.operators import campaigns as C
from cohortlab.operators import diagnostics as D
from cohortlab.operators import engagement as N
from cohortlab.operators import experiments as E
from cohortlab.operators import inference as I
from cohortlab.operators import kpis as K
from cohortlab.operators import lifecycle as L
from cohortlab.operators import quality as Q
from cohortlab.operators import retention as R
from cohortlab.operators import rewards as W
from cohortlab.operators import segments as G
from cohortlab.operators import staging as S
from cohortlab.operators import summaries as M
from cohortlab.operators import survival as V
from cohortlab.sources.tables import RawTables
from cohortlab.sources.workspace import written

# Parameters of the reports, stated once.
SEGMENT_AS_OF = "2026-01-15"
MATURE_CUTOFF = "2025-11-29"
EXPORT_END = "2026-03-30"
CALENDAR_START = "2025-01-01"


class Model:
    """The staged layer and user-grain building blocks of one source folder.

    Attributes are lazy frames; nothing runs until an action.
    """

    def __init__(self, spark: SparkSession, source_dir: str):
        self.raw = RawTables(spark, source_dir)

    @property
    def users(self) -> DataFrame:
        return S.stage_users(self.raw.users)

    @property
    def events(self) -> DataFrame:
        return S.stage_events(self.raw.events)

    @property
    def transactions(self) -> DataFrame:
        return S.stage_transactions(self.raw.transactions)

    @property
    def assignments(self) -> DataFrame:
        return S.stage_assignments(self.raw.assignments)

    @property
    def open_dates(self) -> DataFrame:
        return A.user_open_dates(self.raw.events)

    @property
    def event_rollup(self) -> DataFrame:
        return A.user_event_rollup(self.events)

    @property
    def transaction_rollup(self) -> DataFrame:
        return A.user_transaction_rollup(self.transactions)

    @property
    def activity(self) -> DataFrame:
        return A.user_activity(self.users, self.event_rollup, self.transaction_rollup)

    @property
    def facts(self) -> DataFrame:
        """User activity plus retention flags, from one pass over events."""
        rollup = A.user_event_rollup(self.events, with_open_dates=True)
        activity = A.user_activity(self.users, rollup, self.transaction_rollup, keep=("open_dates",))
        return activity.select("*", *R.retention_flags()).drop("open_dates")

    @property
    def retention(self) -> DataFrame:
        return R.user_retention(self.users, self.open_dates)

    @property
    def readout(self) -> DataFrame:
        return E.experiment_readout(self.assignments, self.raw.events, self.transactions)

    @property
    def arms(self) -> DataFrame:
        return E.arm_summary(self.readout)

    @property
    def moments(self) -> DataFrame:
        return E.arm_moments(self.readout)

    @property
    def segment_retention(self) -> DataFrame:
        return R.segment_retention(self.users, self.open_dates, cutoff=MATURE_CUTOFF)


# ---------------------------------------------------------------- staging

def stage_users(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed users, attributes lower-cased untrimmed; user_ids with conflicting rows left out."""
    return Model(spark, source_dir).users


def stage_events(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per event_id with calendar date and lower-cased name."""
    return Model(spark, source_dir).events


def stage_transactions(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per transaction_id with calendar date and lower-cased status."""
    return Model(spark, source_dir).transactions


def stage_assignments(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per (user, experiment); pairs with conflicting rows left out."""
    return Model(spark, source_dir).assignments


# ---------------------------------------------------------------- activity

def user_event_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per user: first and last open, open and scan counts, distinct active days."""
    return Model(spark, source_dir).event_rollup


def user_transaction_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per user: first transaction of any status, completed count and value."""
    return Model(spark, source_dir).transaction_rollup


def user_activity(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per user: attributes, both rollups, transaction-based 7-day activation."""
    return Model(spark, source_dir).activity


def user_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per user 0/1 flags: open on day 1 and in the day 6-8, 13-15 and 28-32 bands."""
    return Model(spark, source_dir).retention


# ---------------------------------------------------------------- marts

def funnel(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per signup cohort: users reaching each stage, counted independently, and activation rate."""
    return K.funnel(Model(spark, source_dir).activity)


def monthly_user_kpis(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per signup cohort: new, activated and transacting users, lifetime volume and value."""
    return K.monthly_user_kpis(Model(spark, source_dir).activity)


def monthly_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per signup cohort: unrounded mean of each banded retention flag."""
    return R.monthly_retention(Model(spark, source_dir).retention)


def kpi_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly cohort KPI table: counts, rounded rates, lifetime value, banded retention."""
    return K.kpi_monthly_from_facts(Model(spark, source_dir).facts)


def cohort_retention_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact-day D1/D7/D14/D30 open retention per cohort, in cohort order."""
    m = Model(spark, source_dir)
    return R.cohort_retention_exact(m.users, m.open_dates)


def segment_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mature-cohort D30 (day 28-32) per month, channel, platform and stored activation."""
    return Model(spark, source_dir).segment_retention


def retention_driver_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Segment D30 with the previous present month's value and the change, worst first."""
    return R.retention_drivers(Model(spark, source_dir).segment_retention)


def cohort_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per yyyy-MM cohort: users, mean stored activation, D30 band share."""
    m = Model(spark, source_dir)
    return R.cohort_summary(m.users, m.open_dates)


def retention_heatmap(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cohort by age matrix of exact-day retention, blank where not yet observable."""
    m = Model(spark, source_dir)
    return R.retention_heatmap(m.users, m.open_dates, observed_until=EXPORT_END)


def funnel_dropoff(spark: SparkSession, source_dir: str) -> DataFrame:
    """Nested funnel per cohort with conversion from signup and stage drop-off."""
    return K.funnel_dropoff(Model(spark, source_dir).activity)


def qualified_activation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Activation as documented: a completed payment on signup day 0-7, per cohort."""
    m = Model(spark, source_dir)
    return K.qualified_activation(m.users, m.transactions)


def new_users_by_period(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct signups per day, ISO week and month."""
    return K.new_users_by_period(Model(spark, source_dir).users)


def executive_health(spark: SparkSession, source_dir: str) -> DataFrame:
    """Executive KPI cards per month, overall and by channel, platform and region."""
    return K.executive_health(Model(spark, source_dir).facts)


# ---------------------------------------------------------------- experiments

def experiment_readout(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per assignment: return, active days, completed payments and value in 7 days."""
    return Model(spark, source_dir).readout


def experiment_readout_user_scope(spark: SparkSession, source_dir: str) -> DataFrame:
    """Readout with payment outcomes totalled over all of a user's windows."""
    m = Model(spark, source_dir)
    return E.experiment_readout(m.assignments, m.raw.events, m.transactions, scope="user")


def arm_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Users and 7-day-return successes per experiment arm."""
    return Model(spark, source_dir).arms


def experiment_lift(spark: SparkSession, source_dir: str) -> DataFrame:
    """Arm rates with absolute and relative lift per experiment."""
    return E.experiment_lift(Model(spark, source_dir).arms)


def proportion_ztest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pooled two-proportion z-test per experiment."""
    return E.proportion_ztest(Model(spark, source_dir).arms)


def experiment_decision(spark: SparkSession, source_dir: str) -> DataFrame:
    """Launch, Stop or Iterate per experiment from significance and lift."""
    return E.experiment_decision(Model(spark, source_dir).arms)


def required_sample_size(spark: SparkSession, source_dir: str) -> DataFrame:
    """Users per arm to detect 1, 2 and 3 point lifts over the control rate."""
    return E.required_sample_size(Model(spark, source_dir).arms)


def experiment_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Verdict per experiment plus the planned sample size for a 2-point lift."""
    return E.experiment_summary(Model(spark, source_dir).arms)


def lift_confidence_interval(spark: SparkSession, source_dir: str) -> DataFrame:
    """Unpooled Wald interval of the absolute lift per experiment."""
    return E.lift_confidence_interval(Model(spark, source_dir).arms)


def experiment_sensitivity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Smallest detectable lift at the observed arm sizes and power at 2 points."""
    return E.experiment_sensitivity(Model(spark, source_dir).arms)


def guardrail_decision(spark: SparkSession, source_dir: str) -> DataFrame:
    """Decision with a practical-significance floor and payment guardrails."""
    return E.guardrail_decision(Model(spark, source_dir).moments)


def experiment_scorecard(spark: SparkSession, source_dir: str) -> DataFrame:
    """One scorecard row per experiment combining every readout statistic."""
    return E.experiment_scorecard(Model(spark, source_dir).moments)


def segment_treatment_effects(spark: SparkSession, source_dir: str) -> DataFrame:
    """Treatment effect per experiment and user channel and platform."""
    m = Model(spark, source_dir)
    return E.segment_treatment_effects(m.readout, m.users)


def sample_eligible_users(spark: SparkSession, source_dir: str) -> DataFrame:
    """Seeded hash sample of up to 12,000 activated users signed up by 2025-10-31."""
    return E.sample_eligible_users(Model(spark, source_dir).users)


def assign_variants(spark: SparkSession, source_dir: str) -> DataFrame:
    """Seeded per-user hash split of the sampled audience into two arms."""
    audience = E.sample_eligible_users(Model(spark, source_dir).users)
    return E.assign_variants(audience, "exp_reward_push_test", "2025-11-01 00:00:00")


# ---------------------------------------------------------------- segments

def user_segments(spark: SparkSession, source_dir: str) -> DataFrame:
    """One lifecycle segment per user as of 2026-01-15, with days since last open."""
    return G.user_segments(Model(spark, source_dir).activity, as_of=SEGMENT_AS_OF)


def segment_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Size, value, engagement, activation and retention of each lifecycle segment."""
    facts = Model(spark, source_dir).facts
    return G.segment_profile(G.user_segments(facts, as_of=SEGMENT_AS_OF))


def resurrected_users(spark: SparkSession, source_dir: str) -> DataFrame:
    """Users whose open in the last 14 days follows a gap of over 30 days."""
    m = Model(spark, source_dir)
    return G.resurrected_users(m.users, m.open_dates, as_of=SEGMENT_AS_OF)


# ---------------------------------------------------------------- diagnostics

def retention_alerts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Segments whose D30 fell significantly and by 2+ points from the previous month."""
    return D.retention_alerts(Model(spark, source_dir).segment_retention)


def retention_contribution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Five segments contributing most to each month's change in D30."""
    return D.retention_contribution(Model(spark, source_dir).segment_retention)


def retention_drilldown(spark: SparkSession, source_dir: str) -> DataFrame:
    """D30 and its monthly change at channel, platform and activation levels."""
    return D.retention_drilldown(Model(spark, source_dir).segment_retention)


def headline_findings(spark: SparkSession, source_dir: str) -> DataFrame:
    """One-row comparison of the focus segment with other second-half signups."""
    m = Model(spark, source_dir)
    return D.headline_findings(m.users, m.open_dates, m.transactions)


# ---------------------------------------------------------------- engagement

def daily_active_users(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct users opening the app per calendar date."""
    return N.daily_active_users(Model(spark, source_dir).raw.events)


def rolling_active_users(spark: SparkSession, source_dir: str) -> DataFrame:
    """DAU, trailing 7-day WAU and 30-day MAU on a gap-free calendar."""
    return N.rolling_active_users(Model(spark, source_dir).open_dates,
                                  start=CALENDAR_START, end=EXPORT_END)


def stickiness(spark: SparkSession, source_dir: str) -> DataFrame:
    """DAU over trailing 30-day MAU per calendar date."""
    rolling = N.rolling_active_users(Model(spark, source_dir).open_dates,
                                     start=CALENDAR_START, end=EXPORT_END,
                                     windows={"dau": 1, "mau": 30})
    return N.stickiness(rolling)


def approx_daily_active_users(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sketch estimate of daily active users, for very large volumes."""
    return N.approx_daily_active_users(Model(spark, source_dir).raw.events)


def approx_monthly_active_users(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sketch estimate of monthly active users per channel and platform."""
    m = Model(spark, source_dir)
    return N.approx_monthly_active_users(m.users, m.open_dates)


# ---------------------------------------------------------------- rewards

def reward_accrual(spark: SparkSession, source_dir: str) -> DataFrame:
    """One earned reward per completed payment, a minute later, 10 points a dollar, 50 minimum."""
    return W.reward_accrual(Model(spark, source_dir).transactions)


def reward_redemption_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of reward earners who also redeemed, per channel and platform."""
    m = Model(spark, source_dir)
    return W.reward_redemption_rate(m.users, S.stage_ledger(m.raw.rewards))


def reward_points_balance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each member's points balance as of 2026-01-15, with negative balances flagged."""
    return W.points_balance(RawTables(spark, source_dir).rewards, as_of=SEGMENT_AS_OF)


# ---------------------------------------------------------------- data quality

def check_not_null(spark: SparkSession, source_dir: str) -> DataFrame:
    """NULL counts of every declared non-NULL column of the raw tables."""
    return Q.check_not_null(RawTables(spark, source_dir))


def check_unique(spark: SparkSession, source_dir: str) -> DataFrame:
    """Declared key values held by more than one raw row."""
    return Q.check_unique(RawTables(spark, source_dir))


def check_accepted_values(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw values outside the declared lists for channel, platform and variant."""
    return Q.check_accepted_values(RawTables(spark, source_dir))


def check_relationship(spark: SparkSession, source_dir: str) -> DataFrame:
    """Foreign key values with no parent row."""
    return Q.check_relationship(RawTables(spark, source_dir))


def check_condition(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw rows with a negative amount or negative points."""
    return Q.check_condition(RawTables(spark, source_dir))


def check_row_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw and distinct-key row counts per table; passes when a table has rows."""
    return Q.check_row_counts(RawTables(spark, source_dir))


def validate_sources(spark: SparkSession, source_dir: str) -> DataFrame:
    """The fourteen declared source tests with failure counts."""
    return Q.validate_sources(RawTables(spark, source_dir))


# ---------------------------------------------------------------- campaigns

def campaign_signups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Signups and stored activation credited to each campaign while it ran."""
    m = Model(spark, source_dir)
    return C.campaign_signups(m.users, m.raw.campaigns, export_end=EXPORT_END)


# ---------------------------------------------------------------- members and cohorts

def member_milestones(spark: SparkSession, source_dir: str) -> DataFrame:
    """First payment, redemption and return of each user, and where they stopped."""
    m = Model(spark, source_dir)
    return L.member_milestones(m.users, m.open_dates, m.transactions, m.raw.rewards)


def churn_risk(spark: SparkSession, source_dir: str) -> DataFrame:
    """Chance of each monthly active user to go dormant in the next 30 days."""
    m = Model(spark, source_dir)
    return L.churn_risk(m.users, m.open_dates, as_of=SEGMENT_AS_OF)


def user_sessions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sessions of each user: events at most 30 minutes apart."""
    return N.user_sessions(Model(spark, source_dir).events)


def weekly_cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """Banded retention per signup week, channel and platform."""
    return R.weekly_cohort_retention(Model(spark, source_dir).retention)


def cohort_lifetime_value(spark: SparkSession, source_dir: str) -> DataFrame:
    """Transaction value per signed-up user 30, 60 and 90 days after signup."""
    m = Model(spark, source_dir)
    return K.cohort_lifetime_value(m.users, m.transactions, observed_until=EXPORT_END)


def experiment_validity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Arm sizes and earlier app return of each experiment, tested for balance."""
    m = Model(spark, source_dir)
    return E.experiment_validity(m.raw.assignments, m.assignments, m.raw.events)


# ---------------------------------------------------------------- causes and trends

def retention_root_cause(spark: SparkSession, source_dir: str) -> DataFrame:
    """The few segments, at any combination of attributes, that each monthly fall in D30 comes from."""
    return D.retention_root_cause(Model(spark, source_dir).segment_retention)


def kpi_change_drivers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each month's KPI changes by segment: moved by its own rate, or by the signup mix."""
    return D.kpi_change_drivers(Model(spark, source_dir).facts)


def activation_survival(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of new users still waiting for their first payment, by days since signup."""
    m = Model(spark, source_dir)
    return V.activation_survival(m.users, m.transactions, observed_until=EXPORT_END)


def segment_transitions(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many users moved between lifecycle segments from one month's end to the next."""
    m = Model(spark, source_dir)
    return G.segment_transitions(m.users, m.raw.events, m.transactions)


def activity_anomalies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Days whose active users depart from the usual level of that weekday."""
    return N.activity_anomalies(N.rolling_active_users(Model(spark, source_dir).open_dates, start=CALENDAR_START, end=EXPORT_END))


def audience_overlap(spark: SparkSession, source_dir: str) -> DataFrame:
    """Active users that any two months share or lose, per channel, from stored monthly sketches."""
    m = Model(spark, source_dir)
    return M.audience_overlap(written(M.monthly_audiences(m.users, m.raw.events), "monthly-audiences"))


def transaction_value_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typical and high payment values per signup cohort, from stored daily sketches."""
    m = Model(spark, source_dir)
    return M.transaction_value_quantiles(written(M.daily_payment_values(m.users, m.transactions), "daily-payment-values"))


def reward_points_aging(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each member's unspent points as of 2026-01-15, by the month they were posted in."""
    return W.points_aging(RawTables(spark, source_dir).rewards, as_of=SEGMENT_AS_OF)


# ---------------------------------------------------------------- experiment inference

def experiment_adjusted_lift(spark: SparkSession, source_dir: str) -> DataFrame:
    """Experiment lift corrected for activity before assignment."""
    m = Model(spark, source_dir)
    return I.adjusted_lift(m.assignments, m.readout, m.raw.events)


def experiment_sequential(spark: SparkSession, source_dir: str) -> DataFrame:
    """An experiment verdict per day that may be read while the test runs."""
    return I.sequential_verdicts(Model(spark, source_dir).readout)


def experiment_value_interval(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bootstrap interval for an experiment's effect on transaction value per user."""
    return I.value_interval(Model(spark, source_dir).readout)


def segment_effects_corrected(spark: SparkSession, source_dir: str) -> DataFrame:
    """User groups that an experiment affects, corrected for the number of groups looked at."""
    m = Model(spark, source_dir)
    return I.corrected_segment_effects(m.readout, m.users)
