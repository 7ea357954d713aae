"""Window specifications and rolling helpers over an instrument's row order.

A rolling window of ``n`` covers the current row and the ``n - 1`` rows before
it within one instrument, counted in calendar slots (gap rows included).
``n = 0`` means expanding from the first row.  Aggregates skip NULLs, so a
window "uses only non-null values"; one with none gives NULL.
"""

from __future__ import annotations

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F


def ordered(part: str | list[str], order: str | list[str]) -> WindowSpec:
    part = [part] if isinstance(part, str) else list(part)
    order = [order] if isinstance(order, str) else list(order)
    return Window.partitionBy(*part).orderBy(*order)


def trailing(part, order, n: int) -> WindowSpec:
    """Current row and ``n - 1`` earlier rows; ``n = 0`` is expanding."""
    w = ordered(part, order)
    if n == 0:
        return w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    if n < 0:
        raise ValueError("window length must be >= 0")
    return w.rowsBetween(-(n - 1), Window.currentRow)


def running(part, order) -> WindowSpec:
    return ordered(part, order).rowsBetween(Window.unboundedPreceding, Window.currentRow)


def following(part, order) -> WindowSpec:
    return ordered(part, order).rowsBetween(Window.currentRow, Window.unboundedFollowing)


def whole(part) -> WindowSpec:
    part = [part] if isinstance(part, str) else list(part)
    return Window.partitionBy(*part)


def ffill(x, part, order) -> Column:
    """Latest non-null value at or before the row."""
    return F.last(x, ignorenulls=True).over(running(part, order))


def bfill(x, part, order) -> Column:
    """Earliest non-null value at or after the row: the latest one in reversed order, which takes a single pass."""
    back = [F.col(c).desc() for c in ([order] if isinstance(order, str) else order)]
    return F.last(x, ignorenulls=True).over(running(part, back))


def full_count(x, w: WindowSpec) -> Column:
    """Number of non-null values of ``x`` in the frame."""
    return F.count(x).over(w)


def require_full(value: Column, x, w: WindowSpec, n: int) -> Column:
    """``value`` only where the frame holds ``n`` non-null values of ``x``."""
    return F.when(F.count(x).over(w) == n, value)
