"""Statistical expressions with the estimators used across the library.

* percentiles: linear interpolation at position p × (n − 1) of the sorted
  values (Spark's exact ``percentile``); ``approx=True`` switches to
  ``percentile_approx`` with a stated accuracy.
* std: sample (n − 1).
* skew / kurt: bias-corrected G1 and excess G2 derived from Spark's
  population moments.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def quantiles(x: Column, probs: list[float], approx: bool = False,
              accuracy: int = 10000) -> Column:
    """Array of quantiles of x at ``probs``."""
    arr = F.array(*[F.lit(float(p)) for p in probs])
    if approx:
        return F.percentile_approx(x, arr, accuracy)
    return F.percentile(x, arr)


def quantile(x: Column, p: float) -> Column:
    return F.percentile(x, F.lit(float(p)))


def skew_g1(x: Column) -> Column:
    """Bias-corrected sample skewness G1; NULL when fewer than 3 values."""
    n = F.count(x).cast("double")
    g1 = F.skewness(x)
    return F.when(n >= 3, g1 * F.sqrt(n * (n - 1)) / (n - 2))


def kurt_g2(x: Column) -> Column:
    """Bias-corrected excess kurtosis G2; NULL when fewer than 4 values."""
    n = F.count(x).cast("double")
    g2 = F.kurtosis(x)
    return F.when(n >= 4, (n - 1) / ((n - 2) * (n - 3)) * ((n + 1) * g2 + 6))


def normal_cdf(z: Column) -> Column:
    """Standard normal distribution function through erf.

    Spark has no erf, so the Abramowitz–Stegun 7.1.26 rational approximation
    (absolute error below 1.5e-7) is written as a column expression.
    """
    t_arg = F.abs(z) / math.sqrt(2.0)
    t = 1.0 / (1.0 + 0.3275911 * t_arg)
    poly = t * (0.254829592 + t * (-0.284496736 + t * (1.421413741 + t * (-1.453152027 + t * 1.061405429))))
    erf_abs = 1.0 - poly * F.exp(-(t_arg * t_arg))
    erf = F.when(z >= 0, erf_abs).otherwise(-erf_abs)
    return 0.5 * (1.0 + erf)
