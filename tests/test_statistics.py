"""Experiment statistics against published test vectors and edge cases."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from cohortlab.functions import stats
from cohortlab.operators import experiments as E


def arms(spark, *rows):
    schema = ("experiment_id string, control_users bigint, control_successes bigint, "
              "treatment_users bigint, treatment_successes bigint")
    return spark.createDataFrame(list(rows), schema)


def one(df):
    rows = df.collect()
    assert len(rows) == 1
    return rows[0].asDict()


def test_lift_and_ztest_vectors(spark):
    a = arms(spark, ("e", 5000, 1200, 5000, 1350))
    lift = one(E.experiment_lift(a))
    assert lift["relative_lift"] == pytest.approx(0.125)
    z = one(E.proportion_ztest(a))
    assert round(z["z_stat"], 6) == 3.441462
    assert round(z["p_value"], 6) == 0.000579
    z2 = one(E.proportion_ztest(arms(spark, ("e", 100, 0, 100, 5))))
    assert round(z2["z_stat"], 6) == 2.264554
    assert round(z2["p_value"], 6) == 0.023540


def test_swapping_arms_negates_z(spark):
    a = one(E.proportion_ztest(arms(spark, ("e", 5000, 1200, 5000, 1350))))
    b = one(E.proportion_ztest(arms(spark, ("e", 5000, 1350, 5000, 1200))))
    assert a["z_stat"] == pytest.approx(-b["z_stat"])
    assert a["p_value"] == pytest.approx(b["p_value"])


@pytest.mark.parametrize("c, t, expected", [
    ((5000, 1200), (5000, 1350), "Launch"),
    ((5000, 1350), (5000, 1200), "Stop"),
    ((5000, 1200), (5000, 1230), "Iterate"),
    ((100, 0), (100, 0), "Iterate"),
])
def test_decisions(spark, c, t, expected):
    d = one(E.experiment_decision(arms(spark, ("e", c[0], c[1], t[0], t[1]))))
    assert d["decision"] == expected
    if c[1] + t[1] == 0:
        assert d["z_stat"] is None and d["p_value"] is None
        assert d["statistically_significant"] is False


def test_zero_control_rate_gives_null_relative_lift(spark):
    d = one(E.experiment_lift(arms(spark, ("e", 100, 0, 100, 5))))
    assert d["relative_lift"] is None
    assert d["absolute_lift"] == pytest.approx(0.05)


def test_empty_arm_fails(spark):
    with pytest.raises(Exception, match="both experiment arms"):
        E.experiment_decision(arms(spark, ("e", 0, 0, 100, 5))).collect()


def test_confidence_interval_vector(spark):
    ci = one(E.lift_confidence_interval(arms(spark, ("e", 5000, 1200, 5000, 1350))))
    assert round(ci["ci_lower"], 6) == 0.012925
    assert round(ci["ci_upper"], 6) == 0.047075


@pytest.mark.parametrize("p, mde, n", [(0.24, 0.02, 7356), (0.24, 0.03, 3311),
                                       (0.10, 0.01, 14745), (0.50, 0.001, 3924426)])
def test_sample_size_vectors(spark, p, mde, n):
    df = spark.range(1).select(E.sample_size_per_arm(F.lit(p), F.lit(mde)).alias("n"))
    assert df.first()["n"] == n


def test_sample_size_null_beyond_one(spark):
    df = spark.range(1).select(E.sample_size_per_arm(F.lit(0.99), F.lit(0.02)).alias("n"))
    assert df.first()["n"] is None


def test_standardized_effect_solves_power():
    t = stats.standardized_effect()
    assert stats.power_at(t) == pytest.approx(0.8, abs=1e-12)
    assert t == pytest.approx(2.8015817870, abs=1e-9)


def test_sensitivity_inverts_sample_size(spark):
    a = arms(spark, ("e", 7356, 1765, 7356, 1800))
    s = one(E.experiment_sensitivity(a))
    p = 1765 / 7356
    h = abs(2 * math.asin(math.sqrt(p)) - 2 * math.asin(math.sqrt(p + s["mde_at_observed_n"])))
    assert h == pytest.approx(s["detectable_h"], rel=1e-9)
    assert s["power_at_2pp"] == pytest.approx(0.8, abs=0.01)


def test_erfc_matches_python(spark):
    xs = [0.0, 0.1, 0.5, 1.0, 2.0, 3.5, 6.0]
    df = spark.createDataFrame([(x,) for x in xs], "x double")
    from cohortlab.functions import expr as X
    got = [r["e"] for r in df.select(X.erfc("x").alias("e")).collect()]
    for x, g in zip(xs, got):
        assert g == pytest.approx(math.erfc(x), rel=1e-12, abs=1e-300)


def test_guardrail_worse_means_stop(spark):
    # Made-up readout: treatment returns more often but pays much less.
    rows = []
    for i in range(400):
        rows.append((i, "e", "control", int(i % 4 == 0), 3, 30.0))
        rows.append((1000 + i, "e", "treatment", int(i % 3 == 0), 1 + (i % 2), 10.0 + (i % 3)))
    df = spark.createDataFrame(rows, "user_id long, experiment_id string, variant string, "
                               "retained_7d int, transactions_7d long, gtv_7d double")
    g = one(E.guardrail_decision(E.arm_moments(df)))
    assert g["base_decision"] == "Launch"
    assert g["worse_guardrails"] == ["gtv_7d", "transactions_7d"]
    assert g["decision"] == "Stop"
