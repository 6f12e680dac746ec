"""Experiment inference against direct computation over users made up for the test."""

from __future__ import annotations

import datetime as dt
import math
import random
from collections import defaultdict
from decimal import Decimal
from statistics import mean

import numpy as np
import pytest

from cohortlab.operators import experiments as E
from cohortlab.operators import inference as I

READOUT = ("user_id bigint, experiment_id string, variant string, assigned_at timestamp_ntz, retained_7d int, "
           "active_days_7d bigint, transactions_7d bigint, gtv_7d decimal(38,2)")
START = dt.datetime(2025, 5, 1, 12)


def made_up(seed=4, n=900):
    rng = random.Random(seed)
    rows = []
    for user in range(n):
        experiment = rng.choice("abc")
        variant = rng.choice(["control", "treatment", "treatment", "holdout"]) if experiment != "c" else "control"
        value = Decimal(rng.choice([0, 0, 0, rng.randint(1, 9000), rng.randint(1, 90000)])) / 100
        back = int(rng.random() < (0.5 if variant == "treatment" and experiment == "a" else 0.25))
        rows.append((user, experiment, variant, START + dt.timedelta(hours=rng.randint(0, 200)), back, 0, 0, value))
    return rows


def p_value(z):
    return math.erfc(abs(z) / math.sqrt(2))


@pytest.fixture(scope="module")
def readout(spark):
    return spark.createDataFrame(made_up(), READOUT).repartition(4).cache()


def test_adjusted_lift(spark, readout):
    rng = random.Random(8)
    events = [(i, row[0], row[3] - dt.timedelta(hours=rng.choice([0, 1, 30, 167, 168, 169, -1, 90])), "any")
              for i, row in enumerate(rng.choices(made_up(), k=4000))]
    frame = spark.createDataFrame(events, "event_id bigint, user_id bigint, event_ts timestamp_ntz, event_name string")
    found = {r[0]: r for r in I.adjusted_lift(readout.select(*E.KEYS, "variant", "assigned_at"), readout, frame).collect()}
    assigned = {row[0]: row[3] for row in made_up()}
    days = defaultdict(set)
    for _, user, at, _ in events:
        if assigned[user] - dt.timedelta(hours=168) < at <= assigned[user]:
            days[user].add(at.date())
    assert found["c"][1:] == (None,) * 4
    for experiment in "ab":
        arms = {v: np.array([(len(days[r[0]]), r[4]) for r in made_up() if r[1:3] == (experiment, v)], float) for v in ("control", "treatment")}
        everyone = np.concatenate([*arms.values()])[:, 0].mean()
        adjusted, error = {}, 0.0
        for v, xy in arms.items():
            cov = np.cov(xy.T)
            b = cov[0, 1] / cov[0, 0]
            adjusted[v] = xy[:, 1].mean() - b * (xy[:, 0].mean() - everyone)
            error += (cov[1, 1] - b * cov[0, 1]) / len(xy)
        lift = adjusted["treatment"] - adjusted["control"]
        raw = arms["treatment"][:, 1].mean() - arms["control"][:, 1].mean()
        assert found[experiment][1:] == pytest.approx((raw, lift, math.sqrt(error), p_value(lift / math.sqrt(error))), rel=1e-9)


def test_sequential_verdicts(readout):
    rows = [r.asDict() for r in I.sequential_verdicts(readout).orderBy("experiment_id", "outcome_date").collect()]
    for experiment in "abc":
        arms = [r for r in made_up() if r[1] == experiment and r[2] != "holdout"]
        dates = sorted({(r[3] + dt.timedelta(days=7)).date() for r in arms})
        own = [r for r in rows if r["experiment_id"] == experiment]
        assert [r["outcome_date"] for r in own] == dates
        smallest = 1.0
        for r in own:
            known = [x for x in arms if (x[3] + dt.timedelta(days=7)).date() <= r["outcome_date"]]
            c, t = ([x[4] for x in known if x[2] == v] for v in ("control", "treatment"))
            assert (r["control_users"], r["control_successes"], r["treatment_users"], r["treatment_successes"]) == (len(c), sum(c), len(t), sum(t))
            lift = mean(t) - mean(c) if c and t else None
            q = mean(c + t)
            if lift is not None and 0 < q < 1:
                v, w = q * (1 - q) * (1 / len(c) + 1 / len(t)), 0.0004
                smallest = min(smallest, 1 / (math.sqrt(v / (v + w)) * math.exp(lift**2 * w / (2 * v * (v + w)))))
            assert r["absolute_lift"] == (lift if lift is None else pytest.approx(lift)) and r["p_value"] == pytest.approx(smallest)
            assert r["decision"] == ("Iterate" if smallest >= 0.05 else "Launch" if lift > 0 else "Stop")


def test_value_interval(readout):
    found = {r[0]: r for r in I.value_interval(readout).collect()}
    again = {r[0]: r for r in I.value_interval(readout.repartition(7, "gtv_7d")).collect()}
    assert found["c"][2:] == (None,) * 4
    rng = np.random.default_rng(1)
    for experiment in "ab":
        control, treatment = (np.array([float(r[7]) for r in made_up() if r[1:3] == (experiment, v)]) for v in ("control", "treatment"))
        row = found[experiment]
        assert row[1:4] == pytest.approx((control.mean(), treatment.mean(), treatment.mean() - control.mean()))
        assert row[4:] == pytest.approx(again[experiment][4:])
        drawn = [rng.choice(treatment, len(treatment)).mean() - rng.choice(control, len(control)).mean() for _ in range(20_000)]
        assert 0.01 < np.mean(drawn < np.float64(row.ci_lower)) < 0.04
        assert 0.01 < np.mean(drawn > np.float64(row.ci_upper)) < 0.04


def test_corrected_segment_effects(spark, readout):
    rng = random.Random(3)
    users = [(u, rng.choice(["x", "y", None]), rng.choice("pq"), "r", rng.choice([True, False, None])) for u in range(850)]
    staged = spark.createDataFrame(users, "user_id bigint, acquisition_channel string, platform string, region string, activated_7d boolean")
    rows = I.corrected_segment_effects(readout, staged).collect()
    named = {u[0]: dict(zip(("acquisition_channel", "platform", "region", "activated_7d"),
                            (*u[1:4], None if u[4] is None else str(u[4]).lower()))) for u in users}
    expected = {}
    for user, experiment, variant, _, back, *_ in made_up():
        if user in named and variant != "holdout":
            for group in named[user].items():
                expected.setdefault((experiment, *group), {"control": [], "treatment": []})[variant].append(back)
    assert {tuple(r[:3]) for r in rows} == set(expected) and len(rows) == len(expected)
    for experiment in "abc":
        own = {tuple(r[:3]): r for r in rows if r.experiment_id == experiment}
        tests = {}
        for key, r in own.items():
            c, t = expected[key]["control"], expected[key]["treatment"]
            assert (r.control_users, r.treatment_users) == (len(c), len(t))
            q = mean(c + t)
            if c and t and 0 < q < 1:
                tests[key] = p_value((mean(t) - mean(c)) / math.sqrt(q * (1 - q) * (1 / len(c) + 1 / len(t))))
            assert r.p_value == (pytest.approx(tests[key]) if key in tests else None)
        ordered = sorted(tests, key=tests.get)
        for i, key in enumerate(ordered):
            corrected = min(1, *(len(ordered) * tests[k] / j for j, k in enumerate(ordered[i:], i + 1)), 1)
            assert own[key].corrected_p_value == pytest.approx(corrected) and own[key].affected == (corrected < 0.05)
        assert all(r.corrected_p_value is None and not r.affected for k, r in own.items() if k not in tests)
