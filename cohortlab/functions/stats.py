"""Constants of the normal distribution used to plan and read experiments.

These depend only on parameters such as alpha and power, never on data, so
they are computed once on the driver with the standard library and passed to
Spark as literals.
"""

from __future__ import annotations

from statistics import NormalDist

_N = NormalDist()


def z_two_sided(alpha: float = 0.05) -> float:
    """Critical value of a two-sided test, the ``1 - alpha/2`` quantile."""
    return _N.inv_cdf(1.0 - alpha / 2.0)


def power_at(t: float, alpha: float = 0.05) -> float:
    """Power of a two-sided z-test whose standardised effect is ``t``."""
    z = z_two_sided(alpha)
    return _N.cdf(t - z) + _N.cdf(-t - z)


def standardized_effect(alpha: float = 0.05, power: float = 0.8) -> float:
    """The ``t > 0`` at which a two-sided z-test reaches ``power``.

    Both tails count, so this is slightly below ``z + Phi^-1(power)``.
    Sample sizes follow as ``n = 2 (t / h)^2`` per arm for Cohen's ``h``,
    and detectable effects as ``h = t * sqrt(1/n_c + 1/n_t)``.
    """
    if not 0.0 < alpha < 1.0 or not alpha < power < 1.0:
        raise ValueError("need 0 < alpha < power < 1")
    lo, hi = 0.0, 1.0
    while power_at(hi, alpha) < power:
        hi *= 2.0
    for _ in range(200):
        mid = (lo + hi) / 2.0
        if power_at(mid, alpha) < power:
            lo = mid
        else:
            hi = mid
    return (lo + hi) / 2.0
