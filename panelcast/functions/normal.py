"""Standard normal quantile function as a Spark column expression.

Spark SQL has no inverse normal CDF. This is P. J. Acklam's rational approximation
(relative error below 1.2e-9 over (0, 1)), written with built-in arithmetic so it stays
inside whole-stage code generation instead of a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Coefficients of Acklam's approximation: central-region numerator a and denominator b,
# tail-region numerator c and denominator d, and the break point between regions.
_A = (-3.969683028665376e01, 2.209460984245205e02, -2.759285104469687e02,
      1.383577518672690e02, -3.066479806614716e01, 2.506628277459239e00)
_B = (-5.447609879822406e01, 1.615858368580409e02, -1.556989798598866e02,
      6.680131188771972e01, -1.328068155288572e01)
_C = (-7.784894002430293e-03, -3.223964580411365e-01, -2.400758277161838e00,
      -2.549732539343734e00, 4.374664141464968e00, 2.938163982698783e00)
_D = (7.784695709041462e-03, 3.224671290700398e-01, 2.445134137142996e00,
      3.754408661907416e00)
_P_LOW = 0.02425


def _horner(coefs, x: Column) -> Column:
    acc = F.lit(coefs[0])
    for c in coefs[1:]:
        acc = acc * x + F.lit(c)
    return acc


def normal_quantile(p: Column) -> Column:
    """z with Phi(z) = p for p in (0, 1); null outside."""
    q = p - F.lit(0.5)
    r = q * q
    central = _horner(_A, r) * q / (_horner(_B, r) * r + F.lit(1.0))
    t_lo = F.sqrt(F.lit(-2.0) * F.log(p))
    lower = _horner(_C, t_lo) / (_horner(_D, t_lo) * t_lo + F.lit(1.0))
    t_hi = F.sqrt(F.lit(-2.0) * F.log(F.lit(1.0) - p))
    upper = -_horner(_C, t_hi) / (_horner(_D, t_hi) * t_hi + F.lit(1.0))
    return (
        F.when((p <= 0) | (p >= 1) | p.isNull(), F.lit(None).cast("double"))
        .when(p < _P_LOW, lower)
        .when(p > 1 - _P_LOW, upper)
        .otherwise(central)
    )
