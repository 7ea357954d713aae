"""Time-series factor families over the adjusted daily panel.

Windows of ``n`` rows cover the current row and ``n - 1`` earlier calendar
slots of the same instrument; aggregates use only the non-null values and a
window with none gives NULL.  Everything is a built-in window expression over
``partitionBy(instrument).orderBy(t)``: all families of one query share a
single exchange and sort, and the panel's hash partitioning by instrument is
reused from the cleaning steps.

Numerically stable aggregates (``stddev_samp``, ``covar_samp``) are used
instead of power sums, so a near-constant price series does not lose its
variance to cancellation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelforge.functions.arith import div, finite
from panelforge.functions.windows import ordered, trailing

INST = "instrument"
EPS = 1e-12
# Below this sample std a series counts as constant for fits and correlations.
FLAT_STD = 2e-5
# Windows of the 158-factor library.
WINDOWS_158 = (5, 10, 20, 30, 60)


def _w(n: int):
    return trailing(INST, "t", n)


def _lag(c: str, k: int = 1) -> Column:
    return F.lag(c, k).over(ordered(INST, "t"))


def with_prev(panel: DataFrame) -> DataFrame:
    """Add previous-row close and volume, the inputs of change-based families."""
    return panel.withColumn("prev_close", _lag("adj_close")).withColumn("prev_volume", _lag("adj_volume"))


def with_values(df: DataFrame, values: dict[str, Column]) -> DataFrame:
    """Add named values over windows as columns: formulas read them several times, and Spark computes a window anew for each mention."""
    return df.select("*", *[v.alias(k) for k, v in values.items()])


def _from_values(df: DataFrame, values: dict[str, Column], formulas: dict[str, Column]) -> DataFrame:
    return with_values(df, values).select(INST, "trade_date", *[v.alias(k) for k, v in formulas.items()])


# ---------------------------------------------------------------- candles
def candle_columns(o="adj_open", h="adj_high", lo="adj_low", c="adj_close") -> dict[str, Column]:
    o, h, lo, c = (F.col(x) for x in (o, h, lo, c))
    both = o.isNotNull() & c.isNotNull()
    top = F.when(both, F.greatest(o, c))
    bottom = F.when(both, F.least(o, c))
    rng = h - lo + EPS
    return {
        "kmid": div(c - o, o),
        "klen": div(h - lo, o),
        "kmid2": div(c - o, rng),
        "kup": div(h - top, o),
        "kup2": div(h - top, rng),
        "klow": div(bottom - lo, o),
        "klow2": div(bottom - lo, rng),
        "ksft": div(2 * c - h - lo, o),
        "ksft2": div(2 * c - h - lo, rng),
    }


def factor_candle(panel: DataFrame) -> DataFrame:
    """Nine candle-shape features of each bar relative to its open and range."""
    cols = candle_columns()
    return panel.select(INST, "trade_date", *[v.alias(k) for k, v in cols.items()])


# ---------------------------------------------------------------- trend
def _pair(x: Column, y: Column) -> tuple[Column, Column]:
    """Mask both sides to rows where both are finite (complete pairs)."""
    ok = finite(x) & finite(y)
    return F.when(ok, x), F.when(ok, y)


def trend_values(n: int, c: str = "adj_close") -> dict[str, Column]:
    """The values over ``n`` rows that ``trend_columns`` uses."""
    w = _w(n)
    x, pos = _pair(F.col(c), F.col("t").cast("double"))
    return {
        "_past": _lag(c, n),
        "_mean": F.avg(c).over(w),
        "_std": F.stddev_samp(c).over(w),
        "_x_mean": F.avg(x).over(w),
        "_x_std": F.stddev_samp(x).over(w),
        "_t_mean": F.avg(pos).over(w),
        "_t_var": F.var_samp(pos).over(w),
        "_x_t_cov": F.covar_samp(x, pos).over(w),
    }


def trend_columns(c: str = "adj_close") -> dict[str, Column]:
    """roc, ma, std, beta (slope on position), rsqr and resi of ``c`` from the columns of ``trend_values``."""
    cc, cov, var_t, std_c = (F.col(k) for k in (c, "_x_t_cov", "_t_var", "_x_std"))
    slope = F.try_divide(cov, var_t)
    intercept = F.col("_x_mean") - slope * F.col("_t_mean")
    fitted = intercept + slope * F.col("t")
    r2 = F.try_divide(cov * cov, var_t * std_c * std_c)
    return {
        "roc": div(F.col("_past"), cc),
        "ma": div(F.col("_mean"), cc),
        "std": div(F.col("_std"), cc),
        "beta": div(slope, cc),
        "rsqr": F.when(std_c > FLAT_STD, r2),
        "resi": div(cc - fitted, cc),
    }


def factor_trend(panel: DataFrame, n: int = 20) -> DataFrame:
    """Rolling trend features of the close: lag ratio, mean, std, slope, fit and residual."""
    return _from_values(panel, trend_values(n), trend_columns())


# ---------------------------------------------------------------- range
def _first_extreme(x: str, n: int, largest: bool) -> Column:
    """The first max (or min) of ``x`` in the window and, as ``k``, its slot - negated for the max."""
    xc = F.col(x)
    k = -F.col("t") if largest else F.col("t")
    best = F.when(xc.isNotNull(), F.struct(xc.alias("v"), k.alias("k")))
    return (F.max(best) if largest else F.min(best)).over(_w(n))


def range_values(n: int) -> dict[str, Column]:
    """The values over ``n`` rows that ``range_columns`` uses."""
    w = _w(n)
    return {
        "_high": F.max("adj_high").over(w),
        "_low": F.min("adj_low").over(w),
        "_quantiles": F.percentile(F.col("adj_close"), F.array(F.lit(0.2), F.lit(0.8))).over(w),
        "_closes": F.collect_list("adj_close").over(w),
        "_first_high": _first_extreme("adj_high", n, True),
        "_first_low": _first_extreme("adj_low", n, False),
        "_rows": F.count(F.lit(1)).over(w),
    }


def range_columns() -> dict[str, Column]:
    """Extremes, quantiles, average-tie rank, stochastic position and places of the extremes, from the columns of ``range_values``.

    ``imax`` and ``imin`` are places counted from 1, the window's oldest row.
    """
    c, hh, ll, closes = F.col("adj_close"), F.col("_high"), F.col("_low"), F.col("_closes")
    below = F.size(F.filter(closes, lambda v: v < c))
    equal = F.size(F.filter(closes, lambda v: v == c))
    start = F.col("t") - F.col("_rows") + 1
    return {
        "max": div(hh, c),
        "low": div(ll, c),
        "qtlu": div(F.col("_quantiles")[1], c),
        "qtld": div(F.col("_quantiles")[0], c),
        "rank": F.when(c.isNotNull(), (below + (equal + 1) / 2.0) / F.size(closes)),
        "rsv": div(c - ll, hh - ll + EPS),
        "imax": (-F.col("_first_high")["k"] - start + 1).cast("double"),
        "imin": (F.col("_first_low")["k"] - start + 1).cast("double"),
    }


def factor_range(panel: DataFrame, n: int = 20) -> DataFrame:
    """Rolling high/low extremes, close quantiles, rank and stochastic position."""
    return _from_values(panel, range_values(n), range_columns())


# ---------------------------------------------------------------- price-volume
def _corr_values(name: str, x: Column, y: Column, n: int) -> dict[str, Column]:
    """Dispersion of both sides and covariance over the window's complete finite pairs."""
    px, py = _pair(x, y)
    w = _w(n)
    return {f"_{name}_x": F.stddev_samp(px).over(w), f"_{name}_y": F.stddev_samp(py).over(w), f"_{name}_cov": F.covar_samp(px, py).over(w)}


def _safe_corr(name: str) -> Column:
    """Pearson correlation from the columns of ``_corr_values``; NULL for a flat side or < 2 pairs."""
    sx, sy, cov = (F.col(f"_{name}_{k}") for k in ("x", "y", "cov"))
    return F.when((sx > FLAT_STD) & (sy > FLAT_STD), F.try_divide(cov, sx * sy))


def price_volume_values(n: int) -> dict[str, Column]:
    """The values over ``n`` rows that ``price_volume_columns`` uses."""
    c, v = F.col("adj_close"), F.col("adj_volume")
    log_v = F.when(v + 1 > 0, F.log(v + 1))
    c_ratio = div(c, F.col("prev_close"))
    v_ratio = div(v, F.col("prev_volume"))
    log_vr = F.when(v_ratio + 1 > 0, F.log(v_ratio + 1))
    return _corr_values("corr", c, log_v, n) | _corr_values("cord", c_ratio, log_vr, n)


def price_volume_columns() -> dict[str, Column]:
    return {name: _safe_corr(name) for name in ("corr", "cord")}


def factor_price_volume(panel: DataFrame, n: int = 20) -> DataFrame:
    """Rolling correlation of price with log volume, and of their daily changes."""
    return _from_values(with_prev(panel), price_volume_values(n), price_volume_columns())


# ---------------------------------------------------------------- up/down
def _pos(x: Column) -> Column:
    return F.when(x.isNotNull(), F.greatest(x, F.lit(0.0)))


def up_down_values(n: int) -> dict[str, Column]:
    """The values over ``n`` rows that ``up_down_columns`` uses."""
    w = _w(n)
    d = F.col("adj_close") - F.col("prev_close")
    return {
        "_rows": F.count(F.lit(1)).over(w),
        "_rises": F.sum(F.when(d > 0, 1).otherwise(0)).over(w),
        "_falls": F.sum(F.when(d < 0, 1).otherwise(0)).over(w),
        "_gains": F.sum(_pos(d)).over(w),
        "_losses": F.sum(_pos(-d)).over(w),
        "_moves": F.sum(F.abs(d)).over(w),
    }


def up_down_columns() -> dict[str, Column]:
    """Shares of rising/falling rows and of gains/losses, from the columns of ``up_down_values``."""
    up, down = F.col("_rises") / F.col("_rows"), F.col("_falls") / F.col("_rows")
    total = F.col("_moves") + EPS
    sump, sumn = F.col("_gains") / total, F.col("_losses") / total
    return {"cntp": up, "cntn": down, "cntd": up - down, "sump": sump, "sumn": sumn, "sumd": sump - sumn}


def factor_up_down(panel: DataFrame, n: int = 20) -> DataFrame:
    """Rolling shares of up and down days and of gains and losses."""
    return _from_values(with_prev(panel), up_down_values(n), up_down_columns())


# ---------------------------------------------------------------- the feature query
def feature_values() -> dict[str, Column]:
    """The values over windows that ``feature_columns`` uses."""
    return {
        "_mean5": F.avg("adj_close").over(_w(5)),
        "_std20": F.stddev_samp("adj_close").over(_w(20)),
        "_past10": _lag("adj_close", 10),
        "_volume5": F.avg("adj_volume").over(_w(5)),
    }


def feature_columns() -> dict[str, Column]:
    """The default named formulas of the central feature query, from the columns of ``feature_values``."""
    c, v = F.col("adj_close"), F.col("adj_volume")
    return {"ma5": div(F.col("_mean5"), c), "std20": div(F.col("_std20"), c), "roc10": div(F.col("_past10"), c), "vma5": div(F.col("_volume5"), v + EPS)}


def compute_features(panel: DataFrame, formulas: dict[str, Column] | None = None) -> DataFrame:
    """Evaluate named formulas over the whole panel (the wide read of a feature query)."""
    if formulas is None:
        panel, formulas = with_values(panel, feature_values()), feature_columns()
    return panel.select(INST, "trade_date", "t", *[v.alias(k) for k, v in formulas.items()])


# ---------------------------------------------------------------- 158 factors
class _Rolling:
    """Window statistics of one query, each computed once and named.

    Sums, means and counts come from running (prefix) sums: a running frame
    is evaluated incrementally, and a window total is ``S(t) - S(t - n)``.
    Infinite inputs are counted apart so a window that holds one still gives
    the IEEE result, and integer sums (counts, positions) are exact.
    Variances and covariances use Spark's stable sliding aggregates, since a
    difference of power sums would lose a flat window's zero variance.
    """

    def __init__(self) -> None:
        self.prefix: dict[str, Column] = {}
        self.windowed: dict[str, Column] = {}
        self.levels: list[dict[str, Column]] = [{}, {}]
        self.keys: set[str] = set()

    def stage(self, name: str, expr: Column, level: int = 0) -> Column:
        """Materialise ``expr`` as a named column of projection ``level`` (0 after the windows)."""
        if name not in self.levels[level]:
            self.levels[level][name] = expr
        return F.col(name)

    def _prefix(self, key: str, expr: Column) -> None:
        if key not in self.keys:
            self.keys.add(key)
            x = expr.cast("double")
            self.prefix[f"ps_{key}"] = F.when(finite(x), x).otherwise(F.lit(0.0))
            self.prefix[f"pn_{key}"] = F.when(finite(x), 1).otherwise(0)
            self.prefix[f"pp_{key}"] = F.when(x == F.lit(float("inf")), 1).otherwise(0)
            self.prefix[f"pm_{key}"] = F.when(x == F.lit(float("-inf")), 1).otherwise(0)

    def _diff(self, name: str, n: int) -> Column:
        key = f"{name}_{n}"
        if key not in self.windowed:
            w = ordered(INST, "t")
            self.windowed[key] = F.col(name) - F.coalesce(F.lag(name, n).over(w), F.lit(0))
        return F.col(key)

    def total(self, key: str, expr: Column, n: int) -> tuple[Column, Column]:
        """(sum, count) of the non-null values of ``expr`` in the window; the sum follows IEEE for infinities."""
        self._prefix(key, expr)
        s = self._diff(f"ps_{key}", n)
        cnt = self._diff(f"pn_{key}", n)
        pinf = self._diff(f"pp_{key}", n)
        minf = self._diff(f"pm_{key}", n)
        inf = float("inf")
        ieee = (
            F.when((pinf > 0) & (minf > 0), F.lit(None).cast("double"))
            .when(pinf > 0, F.lit(inf))
            .when(minf > 0, F.lit(-inf))
            .otherwise(s)
        )
        tot = self.stage(f"sum_{key}_{n}", ieee)
        num = self.stage(f"cnt_{key}_{n}", cnt + pinf + minf)
        return tot, num

    def mean(self, key: str, expr: Column, n: int) -> Column:
        s, cnt = self.total(key, expr, n)
        return self.stage(f"mean_{key}_{n}", F.when(cnt > 0, s / cnt), level=1)

    def sliding(self, key: str, agg: Column, n: int) -> Column:
        name = f"sw_{key}_{n}"
        if name not in self.windowed:
            self.windowed[name] = agg.over(_w(n))
        return F.col(name)

    def apply(self, df: DataFrame, outputs: dict[str, Column], keys: list[str]) -> DataFrame:
        run = running_frame()
        prefixed = df.select("*", *[F.sum(e).over(run).alias(k) for k, e in self.prefix.items()])
        staged = prefixed.select("*", *[e.alias(k) for k, e in self.windowed.items()])
        for level in self.levels:
            if level:
                staged = staged.select("*", *[e.alias(k) for k, e in level.items()])
        return staged.select(*keys, *[v.alias(k) for k, v in outputs.items()])


def running_frame():
    from panelforge.functions.windows import running

    return running(INST, "t")


def _rows_in_frame(n: int) -> Column:
    return F.least(F.col("_rn"), F.lit(n)).cast("double")


def _inputs(panel: DataFrame) -> DataFrame:
    w = ordered(INST, "t")
    return panel.select(
        "*",
        F.row_number().over(w).alias("_rn"),
        F.lag("adj_close").over(w).alias("prev_close"),
        F.lag("adj_volume").over(w).alias("prev_volume"),
    )


def _family_columns(r: _Rolling, n: int, families: set[str]) -> dict[str, Column]:
    c, h, lo, v = F.col("adj_close"), F.col("adj_high"), F.col("adj_low"), F.col("adj_volume")
    t = F.col("t").cast("double")
    out: dict[str, Column] = {}
    if families & {"trend"}:
        has = c.isNotNull()
        pos = F.when(has, t)
        mean_c = r.mean("c", c, n)
        mean_t = r.mean("t", pos, n)
        s_t, n_t = r.total("t", pos, n)
        s_t2, _ = r.total("t2", pos * pos, n)
        var_t = r.stage(f"var_t_{n}", F.when(n_t > 1, (s_t2 - s_t * s_t / n_t) / (n_t - 1)), level=1)
        std_c = r.sliding("std_c", F.stddev_samp(c), n)
        cov = r.sliding("cov_ct", F.covar_samp(c, pos), n)
        slope = F.try_divide(cov, F.when(var_t > 0, var_t))
        fitted = mean_c + slope * (t - mean_t)
        r2 = F.try_divide(cov * cov, var_t * std_c * std_c)
        out.update(
            {
                "roc": div(F.lag("adj_close", n).over(ordered(INST, "t")), c),
                "ma": div(mean_c, c),
                "std": div(std_c, c),
                "beta": div(slope, c),
                "rsqr": F.when(std_c > FLAT_STD, r2),
                "resi": div(c - fitted, c),
            }
        )
    if families & {"range"}:
        hh = r.sliding("max_h", F.max(h), n)
        ll = r.sliding("min_l", F.min(lo), n)
        q = r.sliding("pct_c", F.percentile(c, F.array(F.lit(0.2), F.lit(0.8))), n)
        vals = r.sliding("list_c", F.collect_list(c), n)
        below = F.size(F.filter(vals, lambda x: x < c))
        equal = F.size(F.filter(vals, lambda x: x == c))
        best_h = r.sliding("argmax_h", F.max(F.when(h.isNotNull(), F.struct(h.alias("v"), (-F.col("t")).alias("k")))), n)
        best_l = r.sliding("argmin_l", F.min(F.when(lo.isNotNull(), F.struct(lo.alias("v"), F.col("t").alias("k")))), n)
        start = F.col("t") - _rows_in_frame(n) + 1
        out.update(
            {
                "max": div(hh, c),
                "low": div(ll, c),
                "qtlu": div(q.getItem(1), c),
                "qtld": div(q.getItem(0), c),
                "rank": F.when(c.isNotNull(), (below + (equal + 1) / 2.0) / F.size(vals)),
                "rsv": div(c - ll, hh - ll + EPS),
                "imax": (-best_h["k"] - start + 1).cast("double"),
                "imin": (best_l["k"] - start + 1).cast("double"),
            }
        )
    if families & {"pv"}:
        log_v = F.when(v + 1 > 0, F.log(v + 1))
        c_ratio = div(c, F.col("prev_close"))
        v_ratio = div(v, F.col("prev_volume"))
        log_vr = F.when(v_ratio + 1 > 0, F.log(v_ratio + 1))
        out.update({"corr": _sliding_corr(r, "cv", c, log_v, n), "cord": _sliding_corr(r, "cdv", c_ratio, log_vr, n)})
    if families & {"updown"}:
        out.update(_up_down(r, n, "adj_close", "prev_close", ""))
    if families & {"vupdown"}:
        out.update(_up_down(r, n, "adj_volume", "prev_volume", "v"))
    if families & {"volume"}:
        mean_v = r.mean("v", v, n)
        arv = F.abs(div(c, F.col("prev_close")) - 1) * v
        out.update(
            {
                "vma": div(mean_v, v + EPS),
                "vstd": div(r.sliding("std_v", F.stddev_samp(v), n), v + EPS),
                "wvma": div(r.sliding("std_arv", F.stddev_samp(arv), n), r.mean("arv", arv, n) + EPS),
            }
        )
    return out


def _sliding_corr(r: _Rolling, key: str, x: Column, y: Column, n: int) -> Column:
    px, py = _pair(x, y)
    sx = r.sliding(f"sx_{key}", F.stddev_samp(px), n)
    sy = r.sliding(f"sy_{key}", F.stddev_samp(py), n)
    cov = r.sliding(f"cov_{key}", F.covar_samp(px, py), n)
    return F.when((sx > FLAT_STD) & (sy > FLAT_STD), F.try_divide(cov, sx * sy))


def _up_down(r: _Rolling, n: int, x: str, prev: str, prefix: str) -> dict[str, Column]:
    d = F.col(x) - F.col(prev)
    rows = _rows_in_frame(n)
    up, _ = r.total(f"up_{x}", F.when(d > 0, 1).otherwise(0), n)
    down, _ = r.total(f"dn_{x}", F.when(d < 0, 1).otherwise(0), n)
    gains, n_g = r.total(f"gain_{x}", _pos(d), n)
    losses, _ = r.total(f"loss_{x}", _pos(-d), n)
    total = gains + losses + EPS
    sump = F.when(n_g > 0, gains / total)
    sumn = F.when(n_g > 0, losses / total)
    out = {"sump": sump, "sumn": sumn, "sumd": sump - sumn}
    if not prefix:
        out = {"cntp": up / rows, "cntn": down / rows, "cntd": (up - down) / rows, **out}
    return {f"{prefix}{k}": val for k, val in out.items()}


def _rolling_select(panel: DataFrame, windows, families: set[str], rename) -> DataFrame:
    staged = _inputs(panel)
    r = _Rolling()
    outputs: dict[str, Column] = {}
    for n in windows:
        for k, col in _family_columns(r, n, families).items():
            name = rename(k, n)
            if name is not None:
                outputs[name] = col
    return r.apply(staged, outputs, [INST, "trade_date"])


def factor_158_select(panel: DataFrame, windows=WINDOWS_158) -> DataFrame:
    """The 158-factor projection: candles and price ratios, then 29 rolling families per window."""
    staged = _inputs(panel)
    r = _Rolling()
    c = F.col("adj_close")
    outputs: dict[str, Column] = {k.upper(): col for k, col in candle_columns().items()}
    for name, src in (("OPEN0", "adj_open"), ("HIGH0", "adj_high"), ("LOW0", "adj_low"), ("VWAP0", "vwap")):
        outputs[name] = div(F.col(src), c)
    fams = {"trend", "range", "pv", "updown", "vupdown", "volume"}
    names = {
        "roc": "ROC", "ma": "MA", "std": "STD", "beta": "BETA", "rsqr": "RSQR", "resi": "RESI",
        "max": "MAX", "low": "MIN", "qtlu": "QTLU", "qtld": "QTLD", "rank": "RANK", "rsv": "RSV",
        "corr": "CORR", "cord": "CORD", "cntp": "CNTP", "cntn": "CNTN", "cntd": "CNTD",
        "sump": "SUMP", "sumn": "SUMN", "sumd": "SUMD", "vma": "VMA", "vstd": "VSTD", "wvma": "WVMA",
        "vsump": "VSUMP", "vsumn": "VSUMN", "vsumd": "VSUMD",
    }
    for n in windows:
        cols = _family_columns(r, n, fams)
        for k, col in cols.items():
            if k in names:
                outputs[f"{names[k]}{n}"] = col
        outputs[f"IMAX{n}"] = cols["imax"] / n
        outputs[f"IMIN{n}"] = cols["imin"] / n
        outputs[f"IMXD{n}"] = (cols["imax"] - cols["imin"]) / n
    order = list(candle_columns().keys())
    ordered_names = [k.upper() for k in order] + ["OPEN0", "HIGH0", "LOW0", "VWAP0"]
    fam_order = ["ROC", "MA", "STD", "BETA", "RSQR", "RESI", "MAX", "MIN", "QTLU", "QTLD", "RANK", "RSV",
                 "IMAX", "IMIN", "IMXD", "CORR", "CORD", "CNTP", "CNTN", "CNTD", "SUMP", "SUMN", "SUMD",
                 "VMA", "VSTD", "WVMA", "VSUMP", "VSUMN", "VSUMD"]
    for n in windows:
        ordered_names += [f"{f}{n}" for f in fam_order]
    return r.apply(staged, {k: outputs[k] for k in ordered_names}, [INST, "trade_date"])


def factors_158(panel: DataFrame, windows=WINDOWS_158) -> DataFrame:
    """All 158 factors over one instrument partitioning, each window statistic computed once."""
    return factor_158_select(panel, windows)
