"""Column expressions shared by the operators.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; none is a Python UDF.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

OPEN = "app_open"
SCAN = "receipt_scan"
COMPLETED = "completed"
CONTROL = "control"
TREATMENT = "treatment"


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def month_start(c: str | Column) -> Column:
    """First day of the month of a date, as a date."""
    return F.trunc(col_(c), "month")


def lowered_name(c: str | Column = "event_name") -> Column:
    """Case-folded text without trimming, NULL kept."""
    return F.lower(col_(c))


def is_open(c: str | Column = "event_name") -> Column:
    """True for app opens after case folding; NULL names are not opens."""
    return F.coalesce(F.lower(col_(c)) == F.lit(OPEN), F.lit(False))


def is_scan(c: str | Column = "event_name") -> Column:
    return F.coalesce(F.lower(col_(c)) == F.lit(SCAN), F.lit(False))


def ratio(n: str | Column, d: str | Column) -> Column:
    """Unrounded ``n / d`` as a double; NULL when ``d`` is 0 or NULL."""
    return F.try_divide(col_(n).cast("double"), col_(d).cast("double"))


def rate(n: str | Column, d: str | Column, places: int = 4) -> Column:
    """``n / d`` rounded half away from zero to ``places``; NULL when d is 0.

    The quotient is taken as decimal(38,18), which holds the exact ratio of
    two counts far past the rounding digit, so rounding happens once.
    """
    q = F.try_divide(col_(n).cast("decimal(20,0)"), col_(d).cast("decimal(20,0)"))
    return F.round(q, places).cast("double")


def rate_difference(n1: str | Column, d1: str | Column, n0: str | Column,
                    d0: str | Column, places: int = 4) -> Column:
    """``n1/d1 - n0/d0`` rounded once, half away from zero; exact until then.

    Cross-multiplied into one fraction of integers, so nothing is rounded
    before the final digit.
    """
    num = col_(n1).cast("decimal(20,0)") * col_(d0).cast("decimal(20,0)") \
        - col_(n0).cast("decimal(20,0)") * col_(d1).cast("decimal(20,0)")
    den = col_(d1).cast("decimal(20,0)") * col_(d0).cast("decimal(20,0)")
    mag = F.try_divide(F.abs(num).cast("decimal(20,0)"), den.cast("decimal(20,0)"))
    return (F.signum(num) * F.round(mag, places)).cast("double")


def compare_difference(n1: str | Column, d1: str | Column, n0: str | Column, d0: str | Column,
                       limit: float) -> Column:
    """Below 0, 0 or above 0 as ``n1/d1 - n0/d0`` is below, at or above ``limit``.

    Decided on whole counts (up to 15 digits), so that a difference exactly at
    the limit is seen as such; ``limit`` has up to four decimals.  NULL when a
    denominator is 0 or a count is NULL.
    """
    a, b, c, d = (col_(x).cast("decimal(15,0)") for x in (n1, d1, n0, d0))
    scaled = F.lit(10_000).cast("decimal(6,0)") * (a * d - c * b) - F.lit(round(limit * 10_000)).cast("decimal(6,0)") * (b * d)
    return F.when((b > 0) & (d > 0), F.signum(scaled))


def _erfc(x: Column) -> Column:
    call = F.call_function(
        "try_reflect",
        F.lit("org.apache.commons.math3.special.Erf"),
        F.lit("erfc"),
        x.cast("double"),
    )
    return F.when(x.isNull(), F.lit(None).cast("double")).otherwise(call.cast("double"))


def erfc(x: str | Column) -> Column:
    """Complementary error function, evaluated in the JVM.

    Spark has no ``erfc``; the Commons Math implementation bundled with Spark
    is called through ``try_reflect``.  NULL in gives NULL out.  Use it on
    aggregated rows only.
    """
    return _erfc(col_(x))


def normal_cdf(x: str | Column) -> Column:
    """Standard normal distribution function ``Phi(x)``."""
    return F.lit(0.5) * erfc(-col_(x) / F.lit(math.sqrt(2.0)))


def two_sided_p(z: str | Column) -> Column:
    """Two-sided normal p-value of a z statistic."""
    return erfc(F.abs(col_(z)) / F.lit(math.sqrt(2.0)))
