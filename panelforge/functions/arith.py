"""Arithmetic that keeps IEEE meaning under ANSI mode.

Spark's ``/`` raises on a zero divisor when ANSI mode is on, and ``log(0)`` is
NULL.  Factor formulas, however, are defined with IEEE semantics: ``x/0`` is a
signed infinity and ``0/0`` is missing.  Everything here stays a built-in
expression, so it runs inside whole-stage code generation.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

INF = float("inf")


def _c(x) -> Column:
    if isinstance(x, Column):
        return x
    if isinstance(x, str):
        return F.col(x)
    return F.lit(x)


def div(a, b) -> Column:
    """``a / b`` with ``x/0`` = +-inf by the sign of ``x``; ``0/0`` and NULL inputs give NULL."""
    a, b = _c(a).cast("double"), _c(b).cast("double")
    return F.when(b != 0, a / b).when(b == 0, F.when(a > 0, F.lit(INF)).when(a < 0, F.lit(-INF)))


def safe_ratio(a, b) -> Column:
    """``a / b``, NULL when the divisor is zero or missing (``try_divide``)."""
    return F.try_divide(_c(a).cast("double"), _c(b).cast("double"))


def finite(x) -> Column:
    """True when ``x`` is a real number: not NULL, not NaN and not infinite."""
    x = _c(x)
    return x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(INF))


def nan_to_null(x) -> Column:
    """Map NaN to NULL, the engine's one missing value."""
    x = _c(x)
    return F.when(~F.isnan(x), x)


def null_if_not_finite(x) -> Column:
    """Keep ``x`` only when it is finite."""
    x = _c(x)
    return F.when(finite(x), x)


def log_signed(x) -> Column:
    """Natural log with ``log(0) = -inf`` and NULL for negative input."""
    x = _c(x)
    return F.when(x == 0, F.lit(-INF)).when(x > 0, F.log(x))


def zero_if_not_finite(x) -> Column:
    """Replace NULL, NaN and infinities by 0."""
    x = _c(x)
    return F.when(finite(x), x).otherwise(F.lit(0.0))


E = math.e
