"""Further feature families composed from the formula vocabulary.

Each family is a dictionary of named formulas over the adjusted panel
(``adj_open/high/low/close``, ``adj_volume``, ``vwap`` and the calendar slot
``t``), evaluated in one projection per family, so all windows of a family
share the panel's partitioning by instrument.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelforge.functions.ranks import average_pct
from panelforge.functions import expressions as X
from panelforge.functions.arith import div, finite

INST = "instrument"
EPS = 1e-12
C, O, H, L, V, VW = "adj_close", "adj_open", "adj_high", "adj_low", "adj_volume", "vwap"
WINDOWS = (5, 10, 20, 30, 60)


def evaluate(panel: DataFrame, formulas: dict[str, Column], staged: dict[str, Column] | None = None) -> DataFrame:
    """The formulas of every row.

    ``staged`` names values over windows that formulas use.  A division reads
    both of its sides several times, and Spark would compute a window anew for each.
    """
    if staged:
        panel = panel.select("*", *[v.alias(k) for k, v in staged.items()])
    return panel.select(INST, "trade_date", *[f.alias(k) for k, f in formulas.items()])


def _ret() -> Column:
    return div(F.col(C), X.ts_ref(C, 1)) - 1


def lag_columns(lags=range(1, 5)) -> dict[str, Column]:
    """Lagged open, high, low and close over today's close; lagged volume over today's volume."""
    out = {}
    for k in lags:
        for name, col in (("open", O), ("high", H), ("low", L), ("close", C)):
            out[f"{name}{k}"] = div(X.ts_ref(col, k), F.col(C))
        out[f"volume{k}"] = div(X.ts_ref(V, k), F.col(V) + EPS)
    return out


def extreme_age_columns(windows=WINDOWS) -> dict[str, Column]:
    """Age of the window's highest high and lowest low (as a share of the window), and their difference."""
    out = {}
    for n in windows:
        imax, imin = X.ts_idxmax(H, n), X.ts_idxmin(L, n)
        out[f"imax{n}"] = imax / n
        out[f"imin{n}"] = imin / n
        out[f"imxd{n}"] = (imax - imin) / n
    return out


def volume_values(windows=WINDOWS) -> dict[str, Column]:
    """The values over windows that ``volume_columns`` divides."""
    out = {}
    dv = F.col(V) - X.ts_ref(V, 1)
    weighted = F.abs(_ret()) * F.col(V)
    for n in windows:
        out[f"_mean{n}"], out[f"_std{n}"] = X.ts_mean(V, n), X.ts_std(V, n)
        out[f"_weighted_mean{n}"], out[f"_weighted_std{n}"] = X.ts_mean(weighted, n), X.ts_std(weighted, n)
        out[f"_up{n}"], out[f"_down{n}"] = X.ts_sum(X.op_greater(dv, 0), n), X.ts_sum(X.op_greater(-dv, 0), n)
        out[f"_total{n}"] = X.ts_sum(F.abs(dv), n)
    return out


def volume_columns(windows=WINDOWS, staged: bool = False) -> dict[str, Column]:
    """Volume level and dispersion, return-weighted volume dispersion, and shares of rising and falling volume.

    ``staged`` formulas take ``volume_values`` from columns.
    """
    out = {}
    over = {k: F.col(k) if staged else v for k, v in volume_values(windows).items()}
    for n in windows:
        up, down, total = over[f"_up{n}"], over[f"_down{n}"], over[f"_total{n}"]
        out[f"vma{n}"] = div(over[f"_mean{n}"], F.col(V) + EPS)
        out[f"vstd{n}"] = div(over[f"_std{n}"], F.col(V) + EPS)
        out[f"wvma{n}"] = div(over[f"_weighted_std{n}"], over[f"_weighted_mean{n}"] + EPS)
        out[f"vsump{n}"] = div(up, total + EPS)
        out[f"vsumn{n}"] = div(down, total + EPS)
        out[f"vsumd{n}"] = div(up - down, total + EPS)
    return out


def values_360(depth: int = 60) -> dict[str, Column]:
    """The earlier values that ``lags_360`` divides."""
    fields = {"close": C, "open": O, "high": H, "low": L, "vwap": VW, "volume": V}
    return {f"_{name}{k}": X.ts_ref(col, k) if k else F.col(col) for name, col in fields.items() for k in range(depth - 1, -1, -1)}


def lags_360(depth: int = 60, staged: bool = False) -> dict[str, Column]:
    """Lags ``depth - 1 .. 0`` of close, open, high, low and VWAP over today's close, and of volume over today's volume.

    ``staged`` formulas take ``values_360`` from columns.
    """
    return {k[1:]: div(F.col(k) if staged else v, F.col(V) + EPS if k.startswith("_volume") else F.col(C)) for k, v in values_360(depth).items()}


def roi_band_columns(windows=(5, 10, 20)) -> dict[str, Column]:
    """Return volatility, summed log return, rolling Sharpe ratio and position in the 2-std band (partial windows allowed)."""
    out = {}
    r = _ret()
    lr = X.op_log(div(F.col(C), X.ts_ref(C, 1)))
    for n in windows:
        out[f"ret_vol{n}"] = X.ts_std(r, n)
        out[f"log_ret{n}"] = X.ts_sum(lr, n)
        out[f"sharpe{n}"] = div(X.ts_mean(r, n), X.ts_std(r, n))
        out[f"band{n}"] = div(F.col(C) - X.ts_mean(C, n), 2 * X.ts_std(C, n))
    return out


def returns_columns(windows=(1, 5, 10, 20)) -> dict[str, Column]:
    """Simple and log N-bar returns; the window's highest and lowest close against its first close."""
    out = {}
    for n in windows:
        past = X.ts_ref(C, n)
        out[f"ret{n}"] = div(F.col(C), past) - 1
        out[f"logret{n}"] = X.op_log(div(F.col(C), past))
        first = F.first(F.col(C)).over(X.rolling(n + 1))
        out[f"max_ret{n}"] = div(X.ts_max(C, n + 1), first) - 1
        out[f"min_ret{n}"] = div(X.ts_min(C, n + 1), first) - 1
    return out


def average_columns(windows=(5, 10, 20)) -> dict[str, Column]:
    """Simple, exponential and volume-weighted means; close over the simple mean and the mean's daily change."""
    out = {}
    for n in windows:
        sma = X.ts_mean(C, n)
        out[f"sma{n}"] = sma
        out[f"ema{n}"] = F.when(F.col(C).isNotNull(), X.ts_ema(C, n))  # the job carries it through gaps
        out[f"vwma{n}"] = div(X.ts_sum(F.col(C) * F.col(V), n), X.ts_sum(V, n))
        out[f"close_sma{n}"] = div(F.col(C), sma)
        out[f"sma_chg{n}"] = div(sma, F.lag(sma).over(X.series())) - 1
    return out


def _corr_min(x: Column, y: Column, n: int) -> Column:
    """Rolling correlation over complete pairs, given only when at least ``n // 2`` pairs exist."""
    both = x.isNotNull() & y.isNotNull()
    pairs = F.sum(both.cast("int")).over(X.rolling(n))
    return F.when(pairs >= n // 2, X.ts_corr(x, y, n))


def correlation_columns(windows=(10, 20)) -> dict[str, Column]:
    """Close with volume, high with low, and the return with its own lag."""
    out = {}
    r = _ret()
    for n in windows:
        out[f"corr_cv{n}"] = _corr_min(F.col(C), F.col(V), n)
        out[f"corr_hl{n}"] = _corr_min(F.col(H), F.col(L), n)
        out[f"autocorr{n}"] = _corr_min(r, F.lag(r).over(X.series()), n)
    return out


def roi_columns(windows=(5, 20), horizons=(1, 5)) -> dict[str, Column]:
    """Compounded trailing return, its volatility and Sharpe ratio; forward returns and their ratio."""
    out = {}
    r = _ret()
    for n in windows:
        growth = F.exp(X.ts_sum(F.log1p(F.when(r > -1, r)), n))
        out[f"roi{n}"] = growth - 1
        out[f"roi_vol{n}"] = X.ts_std(r, n)
        out[f"roi_sharpe{n}"] = div(X.ts_mean(r, n), X.ts_std(r, n))
    fwd = {h: div(X.ts_ref(C, -h), F.col(C)) - 1 for h in horizons}
    for h, f in fwd.items():
        out[f"fwd{h}"] = f
    if len(horizons) >= 2:
        out[f"fwd_ratio{horizons[-1]}_{horizons[0]}"] = div(fwd[horizons[-1]], fwd[horizons[0]])
    return out


def rsi_simple(n: int = 14) -> Column:
    """RSI from simple mean gains and losses; 100 when the window holds only gains."""
    d = F.col(C) - X.ts_ref(C, 1)
    gain, loss = X.ts_mean(F.when(d > 0, d).otherwise(F.when(d.isNotNull(), 0.0)), n), X.ts_mean(
        F.when(d < 0, -d).otherwise(F.when(d.isNotNull(), 0.0)), n
    )
    return F.when(loss == 0, F.when(gain > 0, F.lit(100.0))).otherwise(100 - 100 / (1 + gain / loss))


def fund_columns() -> dict[str, Column]:
    """A compact preset: returns over 1, 5 and 10 rows, means over 5, 10 and 20, volatility over 5 and 10, RSI 14 and the next return."""
    r = _ret()
    out = {f"ret{n}": div(F.col(C), X.ts_ref(C, n)) - 1 for n in (1, 5, 10)}
    out.update({f"ma{n}": div(X.ts_mean(C, n), F.col(C)) for n in (5, 10, 20)})
    out.update({f"vol{n}": X.ts_std(r, n) for n in (5, 10)})
    out["rsi14"] = rsi_simple(14)
    out["target"] = div(X.ts_ref(C, -1), F.col(C)) - 1
    return out


def cross_section_columns(df: DataFrame, value: str = C) -> DataFrame:
    """Per date: average rank over the count and z-score of the close, and the return minus the date's mean return."""
    staged = df.select(INST, "trade_date", F.col(value).alias("x"), _ret().alias("r"))
    day = Window.partitionBy("trade_date")
    ok = finite("x")
    rank = average_pct("x", ["trade_date"], ok)
    z = F.try_divide(F.col("x") - F.avg("x").over(day), F.stddev_samp("x").over(day))
    return staged.select(
        INST,
        "trade_date",
        F.when(ok, rank).alias("cs_rank"),
        F.when(ok, z).alias("cs_z"),
        (F.col("r") - F.avg(F.when(finite("r"), F.col("r"))).over(day)).alias("excess_ret"),
    )
