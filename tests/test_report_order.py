"""Reports keep their row order, with ties and NULLs."""

from __future__ import annotations

import datetime as dt
import random

from cohortlab.operators import retention as R

D = dt.date
JAN, FEB = D(2025, 1, 1), D(2025, 2, 1)


def test_cohorts_by_month_then_channel_then_platform(spark):
    order = [(JAN, "a", "ios"), (JAN, "a", "web"), (JAN, "b", "ios"), (JAN, None, "ios"), (FEB, "a", "ios"), (FEB, "a", None),
             (None, "a", "ios"), (None, None, None)]
    rows = [(n, *cohort) for n, cohort in enumerate(order)]
    random.Random(3).shuffle(rows)
    users = spark.createDataFrame(rows, "user_id bigint, signup_date date, acquisition_channel string, platform string")
    opens = spark.createDataFrame([], "user_id bigint, open_dates array<date>")
    assert [tuple(r)[:3] for r in R.cohort_retention_exact(users, opens).collect()] == order


def test_drivers_by_month_then_worst_change(spark):
    # month, channel, platform, activated, users, retained; February falls by 0.2, 0.1, 0.1 and 0.
    order = [(JAN, "a", "ios", False, 10, 5), (JAN, "a", "ios", True, 10, 5), (JAN, "b", "ios", True, 10, 5), (JAN, "b", "web", True, 10, 5),
             (FEB, "b", "web", True, 10, 3), (FEB, "a", "ios", True, 10, 4), (FEB, "b", "ios", True, 10, 4), (FEB, "a", "ios", False, 10, 5),
             (FEB, "a", "ios", None, 10, 0), (FEB, None, "ios", True, 10, 0)]
    rows = random.Random(4).sample(order, len(order))
    seg = spark.createDataFrame(rows, "signup_month date, acquisition_channel string, platform string, activated_7d boolean, "
                                      "users bigint, retained_users bigint")
    assert [tuple(r)[:6] for r in R.retention_drivers(seg).collect()] == order
