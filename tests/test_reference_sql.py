"""Every job with reference SQL returns the same rows as that SQL."""

from __future__ import annotations

import pytest

from cohortlab.plans import jobs, loads, streams
from cohortlab.plans.reference_sql import names, reference_sql
from tests.compare import assert_same_rows, duckdb_rows

NAMES = names()


def job(name):
    return getattr(jobs, name, None) or getattr(streams, name, None) or getattr(loads, name)


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_small(spark, sf_small, name):
    df = job(name)(spark, sf_small)
    cols, rows = duckdb_rows(sf_small, reference_sql(name))
    assert_same_rows(df.columns, df.collect(), cols, rows)


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_odd(spark, odd_dir, name):
    df = job(name)(spark, odd_dir)
    cols, rows = duckdb_rows(odd_dir, reference_sql(name))
    assert_same_rows(df.columns, df.collect(), cols, rows)
