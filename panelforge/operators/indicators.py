"""Technical indicators over the adjusted daily panel.

Unlike the factor families, these need a *full* window: a value is emitted
only when the frame of ``n`` rows holds ``n`` non-null inputs.  All but MACD
are built-in window expressions; MACD's exponential means are recurrences and
run as one grouped Arrow pass per instrument (a daily series, bounded by the
calendar length).
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelforge.functions.arith import div
from panelforge.functions.windows import ordered, running, trailing

INST = "instrument"
# Trading days per year used to annualise volatility.
DAYS_PER_YEAR = 252


def _w(n: int):
    return trailing(INST, "t", n)


def _full(value: Column, x: Column, n: int) -> Column:
    return F.when(F.count(x).over(_w(n)) == n, value)


def _prev_close() -> Column:
    return F.lag("adj_close").over(ordered(INST, "t"))


def ta_rsi(panel: DataFrame, n: int = 14) -> DataFrame:
    """Relative strength index from simple mean gains and losses."""
    staged = panel.withColumn("d", F.col("adj_close") - _prev_close())
    d = F.col("d")
    gain = F.when(d.isNotNull(), F.greatest(d, F.lit(0.0)))
    loss = F.when(d.isNotNull(), F.greatest(-d, F.lit(0.0)))
    mg = F.avg(gain).over(_w(n))
    ml = F.avg(loss).over(_w(n))
    rsi = F.when(ml != 0, 100 - 100 / (1 + mg / ml))
    return staged.select(INST, "trade_date", _full(rsi, d, n).alias("rsi"))


def ta_bollinger(panel: DataFrame, n: int = 20, k: float = 2.0) -> DataFrame:
    """Bollinger bands, width, position within the bands and z-score."""
    c = F.col("adj_close")
    m = F.avg(c).over(_w(n))
    s = F.stddev_samp(c).over(_w(n))
    upper, lower = m + k * s, m - k * s
    cols = {
        "upper": upper,
        "lower": lower,
        "width": F.try_divide(upper - lower, m),
        "position": F.try_divide(c - lower, upper - lower),
        "z": F.try_divide(c - m, s),
    }
    return panel.select(INST, "trade_date", *[_full(v, c, n).alias(name) for name, v in cols.items()])


def ta_stochastic(panel: DataFrame, n: int = 14, d_len: int = 3) -> DataFrame:
    """Stochastic %K, its moving average %D, and Williams %R."""
    w = _w(n)
    h, lo, c = F.col("adj_high"), F.col("adj_low"), F.col("adj_close")
    full = (F.count(h).over(w) == n) & (F.count(lo).over(w) == n)
    hh = F.max(h).over(w)
    ll = F.min(lo).over(w)
    rng = hh - ll
    k = F.when(full & (rng != 0), 100 * (c - ll) / rng)
    wr = F.when(full & (rng != 0), -100 * (hh - c) / rng)
    staged = panel.select(INST, "trade_date", "t", k.alias("k"), wr.alias("wr"))
    d = _full(F.avg("k").over(_w(d_len)), F.col("k"), d_len)
    return staged.select(INST, "trade_date", "k", d.alias("d"), "wr")


def ta_cci(panel: DataFrame, n: int = 20, c: float = 0.015) -> DataFrame:
    """Commodity channel index on the typical price."""
    staged = panel.withColumn("tp", (F.col("adj_high") + F.col("adj_low") + F.col("adj_close")) / 3)
    tp = F.col("tp")
    vals = F.collect_list(tp).over(_w(n))
    mean = F.avg(tp).over(_w(n))
    mad = F.aggregate(vals, F.lit(0.0), lambda acc, x: acc + F.abs(x - mean)) / F.size(vals)
    cci = F.when(mad != 0, (tp - mean) / (c * mad))
    return staged.select(INST, "trade_date", _full(cci, tp, n).alias("cci"))


def ta_volatility(panel: DataFrame, n: int = 20, periods: int = DAYS_PER_YEAR) -> DataFrame:
    """Return volatility, average true range and annualised volatility."""
    staged = panel.withColumn("pc", _prev_close())
    pc = F.col("pc")
    r = div(F.col("adj_close"), pc) - 1
    tr = F.greatest(F.col("adj_high") - F.col("adj_low"), F.abs(F.col("adj_high") - pc), F.abs(F.col("adj_low") - pc))
    staged = staged.select(INST, "trade_date", "t", r.alias("r"), tr.alias("tr"))
    r, tr = F.col("r"), F.col("tr")
    return staged.select(
        INST,
        "trade_date",
        _full(F.stddev_samp(r).over(_w(n)), r, n).alias("ret_std"),
        _full(F.avg(tr).over(_w(n)), tr, n).alias("atr"),
        _full(F.sqrt(periods * F.var_samp(r).over(_w(n))), r, n).alias("ann_vol"),
    )


def ta_volume_flow(panel: DataFrame, n: int = 20) -> DataFrame:
    """On-balance volume, its moving average and the volume ratio."""
    v = F.col("adj_volume")
    step = F.signum(F.col("adj_close") - _prev_close()) * v
    obv = F.sum(F.coalesce(step, F.lit(0.0))).over(running(INST, "t"))
    staged = panel.select(INST, "trade_date", "t", "adj_volume", obv.alias("obv"))
    o = F.col("obv")
    return staged.select(
        INST,
        "trade_date",
        "obv",
        _full(F.avg(o).over(_w(n)), o, n).alias("obv_ma"),
        _full(div(v, F.avg(v).over(_w(n))), v, n).alias("vol_ratio"),
    )


def _ema_adjusted(x: np.ndarray, span: int) -> np.ndarray:
    """Exponential mean with start-up adjustment: weights (1-a)^k over all earlier values."""
    a = 2.0 / (span + 1.0)
    r = 1.0 - a
    out = np.empty(len(x))
    num = den = 0.0
    for i, v in enumerate(x):
        num = v + r * num
        den = 1.0 + r * den
        out[i] = num / den
    return out


def _macd_group(pdf: pd.DataFrame, fast: int, slow: int, signal: int) -> pd.DataFrame:
    pdf = pdf.sort_values("t", kind="mergesort")
    c = pdf["adj_close"].to_numpy(dtype="float64")
    macd = _ema_adjusted(c, fast) - _ema_adjusted(c, slow)
    sig = _ema_adjusted(macd, signal)
    return pd.DataFrame(
        {
            INST: pdf[INST].to_numpy(),
            "trade_date": pdf["trade_date"].to_numpy(),
            "macd": macd,
            "signal": sig,
            "hist": macd - sig,
        }
    )


def ta_macd(panel: DataFrame, fast: int = 12, slow: int = 26, signal: int = 9) -> DataFrame:
    """MACD line, signal and histogram; gap rows are skipped."""
    rows = panel.where(F.col("adj_close").isNotNull()).select(INST, "trade_date", "t", "adj_close")
    schema = "instrument string, trade_date date, macd double, signal double, hist double"
    return rows.groupBy(INST).applyInPandas(lambda pdf: _macd_group(pdf, fast, slow, signal), schema)
