"""The formula vocabulary of the feature language as ``Column`` builders.

Every element-wise operator maps to a built-in expression, and every
time-series operator to a window over one instrument's rows in time order
(``part`` and ``order`` name the columns), so a formula written with these
functions is one projection that Catalyst compiles into whole-stage code;
there is no formula parser and no per-row Python.

Conventions shared by all operators:

* Missing is NULL; NaN inputs are mapped to NULL by :func:`op_field`.
* Division follows IEEE (``x/0`` is a signed infinity, ``0/0`` missing).
* ``order`` numbers each series' rows consecutively (the panel's calendar
  slot ``t`` does).  A rolling window of ``n`` rows covers the current row
  and the ``n - 1`` rows before it; ``n = 0`` is expanding.  Aggregates skip
  missing values and give NULL when the window holds none; windows may be
  partial at the start of a series.
* Comparisons with a missing side are false (``op_ne`` is true), so they
  can be summed as 0/1 counts.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F

from panelforge.functions.arith import INF, _c, div, log_signed, nan_to_null

INST = "instrument"
ORDER = "t"
# Below this window standard deviation a fit or correlation is undefined.
FLAT_STD = 2e-5


# ---------------------------------------------------------------- element-wise operators
def op_field(name: str) -> Column:
    """A raw field, NaN read as missing."""
    return nan_to_null(F.col(name).cast("double"))


def op_abs(x) -> Column:
    return F.abs(_c(x))


def op_sign(x) -> Column:
    return F.signum(_c(x))


def op_log(x) -> Column:
    """Natural log; ``log(0)`` is minus infinity and negative input is missing."""
    return log_signed(_c(x))


def op_power(x, y) -> Column:
    return nan_to_null(F.pow(_c(x), _c(y)))


def op_add(x, y) -> Column:
    return _c(x) + _c(y)


def op_sub(x, y) -> Column:
    return _c(x) - _c(y)


def op_mul(x, y) -> Column:
    return _c(x) * _c(y)


def op_div(x, y) -> Column:
    return div(x, y)


def op_greater(x, y) -> Column:
    """Element-wise maximum (missing when either side is)."""
    x, y = _c(x), _c(y)
    return F.when(x.isNotNull() & y.isNotNull(), F.greatest(x, y))


def op_less(x, y) -> Column:
    """Element-wise minimum (missing when either side is)."""
    x, y = _c(x), _c(y)
    return F.when(x.isNotNull() & y.isNotNull(), F.least(x, y))


def op_gt(x, y) -> Column:
    return F.coalesce(_c(x) > _c(y), F.lit(False))


def op_ge(x, y) -> Column:
    return F.coalesce(_c(x) >= _c(y), F.lit(False))


def op_lt(x, y) -> Column:
    return F.coalesce(_c(x) < _c(y), F.lit(False))


def op_le(x, y) -> Column:
    return F.coalesce(_c(x) <= _c(y), F.lit(False))


def op_eq(x, y) -> Column:
    """Equality; two missing values are not equal."""
    return F.coalesce(_c(x) == _c(y), F.lit(False))


def op_ne(x, y) -> Column:
    return F.coalesce(_c(x) != _c(y), F.lit(True))


def op_and(x, y) -> Column:
    return _c(x) & _c(y)


def op_or(x, y) -> Column:
    return _c(x) | _c(y)


def op_not(x) -> Column:
    return ~_c(x)


def op_if(cond, a, b) -> Column:
    return F.when(_c(cond), _c(a)).otherwise(_c(b))


def op_is_null(x) -> Column:
    return _c(x).isNull()


def op_is_inf(x) -> Column:
    return F.coalesce(F.abs(_c(x)) == F.lit(INF), F.lit(False))


def op_date(ts: str = "datetime") -> Column:
    """The date of each bar."""
    return F.to_date(F.col(ts))


# ---------------------------------------------------------------- windows
def series(part: str | list[str] = INST, order: str = ORDER) -> WindowSpec:
    part = [part] if isinstance(part, str) else list(part)
    return Window.partitionBy(*part).orderBy(order)


def rolling(n: int, part=INST, order: str = ORDER) -> WindowSpec:
    """The current row and ``n - 1`` rows before it; ``n = 0`` expands from the first row."""
    w = series(part, order)
    if n < 0:
        raise ValueError("window length must be >= 0")
    start = Window.unboundedPreceding if n == 0 else -(n - 1)
    return w.rowsBetween(start, Window.currentRow)


def _row(part, order) -> Column:
    """Row position within the series.

    ``order`` must number the rows consecutively (the panel's calendar slot
    ``t`` does: gap days are rows too), so positions need no extra window.
    """
    return F.col(order).cast("double")


# ---------------------------------------------------------------- time-series operators
def ts_ref(x, n: int, part=INST, order: str = ORDER) -> Column:
    """Value ``n`` rows back (``n < 0``: ahead); ``n = 0`` is the series' first value."""
    x = _c(x)
    if n > 0:
        return F.lag(x, n).over(series(part, order))
    if n < 0:
        return F.lead(x, -n).over(series(part, order))
    return F.first(x).over(rolling(0, part, order))


def ts_delta(x, n: int, part=INST, order: str = ORDER) -> Column:
    return _c(x) - ts_ref(x, n, part, order)


def ts_mean(x, n: int, part=INST, order: str = ORDER) -> Column:
    return F.avg(_c(x)).over(rolling(n, part, order))


def ts_sum(x, n: int, part=INST, order: str = ORDER) -> Column:
    return F.sum(_c(x)).over(rolling(n, part, order))


def ts_std(x, n: int, part=INST, order: str = ORDER) -> Column:
    return F.stddev_samp(_c(x)).over(rolling(n, part, order))


def ts_var(x, n: int, part=INST, order: str = ORDER) -> Column:
    return F.var_samp(_c(x)).over(rolling(n, part, order))


def ts_count(x, n: int, part=INST, order: str = ORDER) -> Column:
    return F.count(_c(x)).over(rolling(n, part, order))


def ts_max(x, n: int, part=INST, order: str = ORDER) -> Column:
    return F.max(_c(x)).over(rolling(n, part, order))


def ts_min(x, n: int, part=INST, order: str = ORDER) -> Column:
    return F.min(_c(x)).over(rolling(n, part, order))


def ts_skew(x, n: int, part=INST, order: str = ORDER) -> Column:
    """Bias-corrected sample skewness of the valid values (at least 3); a flat window gives 0."""
    w = rolling(n, part, order)
    k = F.count(_c(x)).over(w).cast("double")
    g1 = nan_to_null(F.skewness(_c(x)).over(w))
    return F.when(k >= 3, F.coalesce(g1 * F.sqrt(k * (k - 1)) / (k - 2), F.lit(0.0)))


def ts_kurt(x, n: int, part=INST, order: str = ORDER) -> Column:
    """Bias-corrected sample excess kurtosis of the valid values (at least 4); a flat window gives -3."""
    w = rolling(n, part, order)
    k = F.count(_c(x)).over(w).cast("double")
    g2 = nan_to_null(F.kurtosis(_c(x)).over(w))
    return F.when(k >= 4, F.coalesce(((k + 1) * g2 + 6) * (k - 1) / ((k - 2) * (k - 3)), F.lit(-3.0)))


def _frame_start(n: int, part, order) -> Column:
    """Position of the oldest row in the frame."""
    return F.min(_row(part, order)).over(rolling(n, part, order))


def ts_idxmax(x, n: int, part=INST, order: str = ORDER) -> Column:
    """1-based position, from the oldest row of the window, of the first maximum; a missing value wins."""
    x = _c(x)
    row = _row(part, order)
    best = F.max(F.struct(x.isNull().alias("m"), x.alias("v"), (-row).alias("r"))).over(rolling(n, part, order))
    return (-best["r"]) - _frame_start(n, part, order) + 1


def ts_idxmin(x, n: int, part=INST, order: str = ORDER) -> Column:
    """1-based position of the first minimum; a missing value wins."""
    return ts_idxmax(-_c(x), n, part, order)


def ts_quantile(x, n: int, q: float, part=INST, order: str = ORDER) -> Column:
    """Exact, linearly interpolated quantile of the valid values."""
    return F.percentile(_c(x), F.lit(q)).over(rolling(n, part, order))


def ts_median(x, n: int, part=INST, order: str = ORDER) -> Column:
    return ts_quantile(x, n, 0.5, part, order)


def ts_mad(x, n: int, part=INST, order: str = ORDER) -> Column:
    """Mean absolute deviation about the window mean."""
    vals = F.collect_list(_c(x)).over(rolling(n, part, order))
    mean = F.aggregate(vals, F.lit(0.0), lambda a, v: a + v) / F.size(vals)
    dev = F.aggregate(vals, F.lit(0.0), lambda a, v: a + F.abs(v - mean)) / F.size(vals)
    return F.when(F.size(vals) > 0, dev)


def ts_rank(x, n: int, part=INST, order: str = ORDER) -> Column:
    """Percentile (average rank over the valid count) of the current value within its window."""
    x = _c(x)
    vals = F.collect_list(x).over(rolling(n, part, order))
    below = F.size(F.filter(vals, lambda v: v < x))
    equal = F.size(F.filter(vals, lambda v: v == x))
    return F.when(x.isNotNull(), (below + (equal + 1) / 2.0) / F.size(vals))


def ts_slope(x, n: int, part=INST, order: str = ORDER) -> Column:
    """Least-squares slope against the row position (gaps keep their position)."""
    return F.regr_slope(_c(x), _row(part, order)).over(rolling(n, part, order))


def ts_rsquare(x, n: int, part=INST, order: str = ORDER) -> Column:
    """R-squared of that fit; missing for a (nearly) flat window."""
    w = rolling(n, part, order)
    r2 = F.regr_r2(_c(x), _row(part, order)).over(w)
    return F.when(F.stddev_samp(_c(x)).over(w) > FLAT_STD, r2) if n > 0 else r2


def ts_resi(x, n: int, part=INST, order: str = ORDER) -> Column:
    """Residual of the current point from the window's least-squares line."""
    w = rolling(n, part, order)
    row = _row(part, order)
    slope = F.regr_slope(_c(x), row).over(w)
    return _c(x) - (F.regr_avgy(_c(x), row).over(w) + slope * (row - F.regr_avgx(_c(x), row).over(w)))


def ts_wma(x, n: int, part=INST, order: str = ORDER) -> Column:
    """Linearly weighted mean (weights 1..L over the frame, summing to one), divided by the valid count."""
    w = rolling(n, part, order)
    row = _row(part, order)
    start = _frame_start(n, part, order)
    length = row - start + 1
    weighted = F.sum(row * _c(x)).over(w) - (start - 1) * F.sum(_c(x)).over(w)
    return weighted / (length * (length + 1) / 2.0) / F.count(_c(x)).over(w)


def ts_corr(x, y, n: int, part=INST, order: str = ORDER) -> Column:
    """Pearson correlation over complete pairs; missing when either side is (nearly) flat."""
    x, y = _c(x), _c(y)
    both = x.isNotNull() & y.isNotNull()
    px, py = F.when(both, x), F.when(both, y)
    w = rolling(n, part, order)
    sx, sy = F.stddev_samp(px).over(w), F.stddev_samp(py).over(w)
    return F.when((sx > FLAT_STD) & (sy > FLAT_STD), F.covar_samp(px, py).over(w) / (sx * sy))


def ts_cov(x, y, n: int, part=INST, order: str = ORDER) -> Column:
    return F.covar_samp(_c(x), _c(y)).over(rolling(n, part, order))


def ts_rolling_time(x, micros: int, func: str = "mean", part=INST, order: str = "ts") -> Column:
    """A reducer over a trailing duration (open on the left): rows with ``order`` in ``(now - d, now]``."""
    key = F.unix_micros(F.col(order).cast("timestamp")) if order else None
    w = Window.partitionBy(part).orderBy(key).rangeBetween(-(micros - 1), 0)
    reducers = {"mean": F.avg, "sum": F.sum, "max": F.max, "min": F.min, "std": F.stddev_samp, "count": F.count}
    return reducers[func](_c(x)).over(w)


def ts_ffill(x, part=INST, order: str = ORDER) -> Column:
    return F.last(_c(x), ignorenulls=True).over(rolling(0, part, order))


def ts_bfill(x, part=INST, order: str = ORDER) -> Column:
    """Next valid value, as a forward fill over the reversed order (no quadratic following frame)."""
    part = [part] if isinstance(part, str) else list(part)
    w = Window.partitionBy(*part).orderBy(F.col(order).desc()).rowsBetween(Window.unboundedPreceding, 0)
    return F.last(_c(x), ignorenulls=True).over(w)


def day_last(x, part=INST, day: str = "date") -> Column:
    """The day's last valid value (in time order ``ts``) on every row of that day."""
    part = [part] if isinstance(part, str) else list(part)
    w = Window.partitionBy(*part, day).orderBy("ts").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return F.last(_c(x), ignorenulls=True).over(w)


def day_cumsum(x, start: str, end: str, part=INST, day: str = "date", ts: str = "ts") -> Column:
    """Running intraday sum of ``x`` over rows whose clock time is in ``[start, end]``; 0 outside."""
    part = [part] if isinstance(part, str) else list(part)
    clock = F.date_format(F.col(ts), "HH:mm:ss")
    inside = (clock >= F.lit(start)) & (clock <= F.lit(end))
    w = Window.partitionBy(*part, day).orderBy(ts).rowsBetween(Window.unboundedPreceding, 0)
    return F.when(inside, F.sum(F.when(inside, _c(x))).over(w)).otherwise(F.lit(0.0))


def ts_beta(r, m, n: int, part=INST, order: str = ORDER) -> Column:
    """Rolling beta of ``r`` on the market return ``m`` (see ``join_benchmark``)."""
    w = rolling(n, part, order)
    r, m = _c(r), _c(m)
    both = r.isNotNull() & m.isNotNull()
    return div(F.covar_samp(F.when(both, r), F.when(both, m)).over(w), F.var_samp(F.when(both, m)).over(w))


def ema_alpha(n: float) -> float:
    """Smoothing of an exponential mean: ``2 / (n + 1)``, or ``n`` itself when ``0 < n < 1``."""
    return n if 0 < n < 1 else 2.0 / (n + 1)


def ts_ema(x, n: float, part=INST, order: str = ORDER, tolerance: float = 1e-18) -> Column:
    """Normalised exponential mean; missing rows still decay the weights of older ones.

    For ``n > 0`` the weight of a valid value ``k`` rows back is ``(1 - a)^k``
    with ``a = ema_alpha(n)``, divided by the sum of the valid weights.  Rows are
    summed up in blocks, so long that a weight falls below ``tolerance`` within
    one (about 400 rows for ``n = 20``): a running sum of the row's own block and
    the total of the block before it, which costs the same for every ``n``.  In a
    long gap old values are left behind; where gaps occur, keep the mean of valid
    rows only and carry it on with ``ts_ffill``, as missing rows don't change it.
    ``n = 0`` uses a span of the rows so far over the whole history, counting
    missing values as 0.
    """
    x = _c(x)
    if n == 0:
        vals = F.collect_list(F.struct(x.alias("v"))).over(rolling(0, part, order))
        a = 1 - 2.0 / (1 + F.size(vals))
        acc = F.aggregate(
            vals,
            F.struct(F.lit(0.0).alias("num"), F.lit(0.0).alias("den")),
            lambda s, e: F.struct(
                (s["num"] * a + F.coalesce(e["v"], F.lit(0.0))).alias("num"), (s["den"] * a + 1).alias("den")
            ),
        )
        return acc["num"] / acc["den"]
    rest = 1 - ema_alpha(n)
    if rest <= 0:
        return x.cast("double")
    length = int(math.ceil(math.log(tolerance) / math.log(rest))) + 1
    part = [part] if isinstance(part, str) else list(part)
    row = F.row_number().over(series(part, order)) - 1
    block, place = F.floor(row / length), row % length
    own = Window.partitionBy(*part, block).orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = Window.partitionBy(*part).orderBy(block).rangeBetween(-1, -1)
    # Weights grow from a block's start, so that one sum serves all of its rows.
    weight = F.when(x.isNotNull(), F.pow(F.lit(1 / rest), place))

    def total(values: Column) -> Column:
        return F.coalesce(F.sum(values).over(own), F.lit(0.0)) + F.coalesce(F.sum(values).over(before), F.lit(0.0)) * rest**length

    weights = total(weight)
    return F.when(weights > 0, total(x * weight) / weights)


def join_benchmark(panel, bench, value: str, name: str = "bench", order: str = ORDER):
    """Attach one other series (an index, say) to every row by calendar position.

    ``bench`` holds one row per position, so it is a calendar-sized table:
    it is broadcast only after its size is checked.
    """
    from panelforge.operators.common import broadcast_if_small

    side = broadcast_if_small(bench.select(F.col(order), F.col(value).alias(name)))
    return panel.join(side, order, "left")
