"""Numeric expressions: guarded ratios, truncating division, exact rounding."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

_WIDE_INT = "decimal(38,0)"


def clamp(x: Column, lo: float, hi: float) -> Column:
    """Limit ``x`` to ``[lo, hi]``; a missing value stays missing."""
    return F.when(x < lo, F.lit(lo)).when(x > hi, F.lit(hi)).otherwise(x)


def safe_ratio(num: Column, den: Column, positive_only: bool = False) -> Column:
    """``num / den`` as a double, NULL when the divisor is 0 (or not positive)."""
    cond = den > 0 if positive_only else den != 0
    return F.when(cond, num.cast("double") / den.cast("double"))


def int_div(num: Column, den: Column) -> Column:
    """Integer division truncating toward zero; NULL when the divisor is 0."""
    return F.when(den != 0, F.call_function("div", num, den))


def round_ratio_half_up(num: Column, den: Column, places: int = 2) -> Column:
    """``num / den`` rounded exactly to ``places`` decimals, halves away from zero.

    Both operands are integral.  The quotient is never materialised as a
    rounded decimal or a double: with ``N = num * 10**places`` the result is
    ``sign * ((2|N| + |den|) div (2|den|)) / 10**places`` in exact integer
    arithmetic, so no double rounding can move a value across a half.  NULL when
    ``den`` is 0.
    """
    scale = 10**places
    n = num.cast(_WIDE_INT) * F.lit(scale).cast(_WIDE_INT)
    d = den.cast(_WIDE_INT)
    sign = F.when((n < 0) != (d < 0), F.lit(-1)).otherwise(F.lit(1))
    units = F.call_function("div", F.abs(n) * 2 + F.abs(d), F.abs(d) * 2)
    value = (units * sign).cast(_WIDE_INT) / F.lit(scale).cast(_WIDE_INT)
    return F.when(d != 0, value.cast(f"decimal(38,{places})"))


def round_half_even(x: Column, places: int = 1) -> Column:
    """Round a double to ``places`` decimals with halves to even."""
    return F.bround(x, places)


def points(condition: Column, value: float) -> Column:
    """``value`` when the condition holds, else 0; a missing test earns 0."""
    return F.when(condition, F.lit(value)).otherwise(F.lit(0))


#: Step of the trapezoidal rule in :func:`erfc`; its relative error is about exp(-(pi / step) ** 2).
_STEP = 0.5


def erfc(x: Column) -> Column:
    """Complementary error function for ``x >= 0``, right to about 14 digits, also far out.

    Spark has none.  Small values use the power series of erf.  Others use the
    trapezoidal rule on ``erfc(x) = 2x/pi * exp(-x^2) * integral of exp(-t^2) / (t^2 + x^2)``,
    which converges so fast that 13 terms are enough, with the correction for the
    pole of the integrand near the axis.
    """
    square = x * x
    series = F.lit(0.0)
    for n in range(14, -1, -1):
        series = series * square + (-1) ** n / (math.factorial(n) * (2 * n + 1))
    near = 1 - series * x * (2 / math.sqrt(math.pi))
    total = 1 / (2 * square)
    for k in range(1, 14):
        total = total + math.exp(-((k * _STEP) ** 2)) / (square + (k * _STEP) ** 2)
    pole = F.when(x < math.pi / _STEP, 2 / (F.exp(x * (2 * math.pi / _STEP)) - 1)).otherwise(0.0)
    far = total * F.exp(-square) * x * (2 * _STEP / math.pi) - pole
    return F.when(x < 0.5, near).otherwise(far)


def two_sided_p(z: Column) -> Column:
    """Probability that a standard normal value lies at least as far from 0 as ``z``."""
    return erfc(F.abs(z) / math.sqrt(2))
