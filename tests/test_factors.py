"""Rolling factors against straightforward pandas/NumPy versions on a panel with gaps."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from panelforge.operators import factors, indicators

N_ROWS = 40


def _panel(spark):
    """Made-up adjusted panel for the test: two instruments, gaps, a flat stretch and a zero volume."""
    rng = np.random.default_rng(7)
    rows = []
    for inst in ("X1", "X2"):
        price = 20.0
        for t in range(N_ROWS):
            price *= math.exp(rng.normal(0, 0.02))
            gap = t in (5, 6, 17) and inst == "X1"
            flat = 25 <= t <= 31 and inst == "X2"
            c = None if gap else (15.0 if flat else round(price, 4))
            h = None if gap else (c if flat else round(c * 1.01, 4))
            lo = None if gap else (c if flat else round(c * 0.99, 4))
            o = None if gap else (c if flat else round(c * (1 + rng.normal(0, 0.005)), 4))
            v = None if gap else (0.0 if t == 12 else float(rng.integers(1000, 5000)))
            rows.append((inst, pd.Timestamp("2024-01-01").date() + pd.Timedelta(days=t), t, o, h, lo, c, v, None, 1.0))
    schema = (
        "instrument string, trade_date date, t int, adj_open double, adj_high double, adj_low double, "
        "adj_close double, adj_volume double, vwap double, f double"
    )
    return spark.createDataFrame(rows, schema), pd.DataFrame(rows, columns=[s.split()[0] for s in schema.split(", ")])


def _close(a, b, tol=1e-9):
    if a is None or (isinstance(a, float) and math.isnan(a)):
        return b is None or (isinstance(b, float) and math.isnan(b))
    if b is None or (isinstance(b, float) and math.isnan(b)):
        return False
    if math.isinf(a) or math.isinf(b):
        return a == b
    return abs(a - b) <= tol * (1 + abs(b))


def _compare(got: pd.DataFrame, want: dict, cols):
    got = got.set_index(["instrument", "trade_date"])
    for (inst, d), vals in want.items():
        row = got.loc[(inst, d)]
        for c in cols:
            assert _close(row[c], vals[c]), (inst, d, c, row[c], vals[c])


def _nanf(x):
    return None if x is None or (isinstance(x, float) and math.isnan(x)) else x


def test_trend_and_range_against_pandas(spark):
    df, pdf = _panel(spark)
    n = 10
    got = factors.factor_trend(df, n).join(factors.factor_range(df, n), ["instrument", "trade_date"]).toPandas()
    want = {}
    for inst, g in pdf.groupby("instrument"):
        g = g.sort_values("t").reset_index(drop=True)
        for i in range(len(g)):
            w = g.iloc[max(0, i - n + 1) : i + 1]
            c = g.adj_close[i]
            cv = w.adj_close.dropna()
            rec = {}
            if c is None or (isinstance(c, float) and math.isnan(c)):
                rec["ma"] = rec["rank"] = None
            else:
                rec["ma"] = cv.mean() / c if len(cv) else None
                rec["rank"] = ((cv < c).sum() + ((cv == c).sum() + 1) / 2) / len(cv)
                rec["qtlu"] = np.quantile(cv, 0.8) / c
                rec["max"] = w.adj_high.max() / c
                if len(cv) >= 2:
                    pos = w.t[w.adj_close.notna()].astype(float)
                    slope, icpt = np.polyfit(pos, cv, 1)
                    rec["beta"] = slope / c
                    rec["resi"] = (c - (icpt + slope * g.t[i])) / c
            want[(inst, g.trade_date[i])] = rec
    got = got.set_index(["instrument", "trade_date"])
    for key, rec in want.items():
        for col, val in rec.items():
            assert _close(_nanf(got.loc[key][col]), val, 1e-7), (key, col, got.loc[key][col], val)


def test_up_down_counts_rows_with_null_changes(spark):
    df, pdf = _panel(spark)
    out = factors.factor_up_down(df, 5).where((F.col("instrument") == "X1") & (F.col("trade_date") == "2024-01-08")).first()
    g = pdf[pdf.instrument == "X1"].sort_values("t").reset_index(drop=True)
    d = g.adj_close - g.adj_close.shift(1)
    w = d.iloc[3:8]
    assert _close(out.cntp, (w > 0).sum() / 5)
    assert _close(out.cntn, (w < 0).sum() / 5)


def test_flat_window_has_no_correlation_or_fit(spark):
    df, _ = _panel(spark)
    row = factors.factor_trend(df, 5).where((F.col("instrument") == "X2") & (F.col("trade_date") == "2024-01-31")).first()
    assert row.rsqr is None and row.std == 0.0
    pv = factors.factor_price_volume(df, 5).where((F.col("instrument") == "X2") & (F.col("trade_date") == "2024-01-31")).first()
    assert pv.corr is None


def test_158_library_agrees_with_single_window_functions(spark):
    df, _ = _panel(spark)
    lib = factors.factors_158(df, (10,))
    assert len(lib.columns) == 2 + 9 + 4 + 29
    trend = factors.factor_trend(df, 10)
    j = lib.join(trend, ["instrument", "trade_date"]).toPandas()
    for a, b in (("ROC10", "roc"), ("MA10", "ma"), ("STD10", "std"), ("BETA10", "beta"), ("RSQR10", "rsqr"), ("RESI10", "resi")):
        for x, y in zip(j[a], j[b]):
            assert _close(_nanf(x), _nanf(y)), (a, x, y)


def test_macd_matches_pandas_ewm(spark):
    df, pdf = _panel(spark)
    got = indicators.ta_macd(df).toPandas().set_index(["instrument", "trade_date"])
    for inst, g in pdf.dropna(subset=["adj_close"]).groupby("instrument"):
        g = g.sort_values("t")
        c = g.adj_close.astype(float)
        macd = c.ewm(span=12, adjust=True).mean() - c.ewm(span=26, adjust=True).mean()
        sig = macd.ewm(span=9, adjust=True).mean()
        for d, m, s in zip(g.trade_date, macd, sig):
            assert _close(got.loc[(inst, d)].macd, m) and _close(got.loc[(inst, d)].signal, s)


def test_rsi_needs_a_full_window(spark):
    df, _ = _panel(spark)
    out = indicators.ta_rsi(df, 14).where(F.col("instrument") == "X1").orderBy("trade_date").toPandas()
    assert out.rsi.iloc[:14].isna().all()
    assert out.rsi.dropna().between(0, 100).all()


def test_each_window_value_is_computed_once(spark):
    df, _ = _panel(spark)
    for family in (factors.factor_trend, factors.factor_range, factors.factor_price_volume, factors.factor_up_down, factors.compute_features):
        plan = family(df)._jdf.queryExecution().optimizedPlan().toString()
        assert 0 < plan.count("windowspecdefinition(") <= 8, family.__name__
