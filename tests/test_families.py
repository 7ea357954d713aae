"""Feature families against pandas on a made-up daily series with a gap."""

from __future__ import annotations

import datetime

import numpy as np
import pandas as pd
import pytest

from panelforge.operators import families


def _panel(spark):
    """Made-up adjusted bars for the test: one instrument, 40 rows, a missing day and a zero-volume day."""
    rng = np.random.default_rng(12)
    n = 40
    close = 10 * np.cumprod(1 + rng.normal(0, 0.02, n))
    vol = rng.integers(1000, 5000, n).astype(float)
    close[7] = np.nan
    vol[12] = 0.0
    rows = []
    for t in range(n):
        c = None if np.isnan(close[t]) else float(close[t])
        rows.append(("A", datetime.date(2024, 1, 1) + datetime.timedelta(days=t), t, c, c and c * 1.01, c and c * 0.98, c and c * 0.995, float(vol[t]), c))
    schema = "instrument string, trade_date date, t int, adj_close double, adj_high double, adj_low double, adj_open double, adj_volume double, vwap double"
    return spark.createDataFrame(rows, schema), pd.Series(close), pd.Series(vol)


def test_lags_and_volume_family(spark):
    df, close, vol = _panel(spark)
    got = families.evaluate(df, {**families.lag_columns(), **families.volume_columns((5,))}).toPandas().sort_values("trade_date").reset_index(drop=True)
    np.testing.assert_allclose(got["close2"], close.shift(2) / close, equal_nan=True)
    np.testing.assert_allclose(got["volume3"], vol.shift(3) / (vol + 1e-12), equal_nan=True)
    np.testing.assert_allclose(got["vma5"], vol.rolling(5, min_periods=1).mean() / (vol + 1e-12), equal_nan=True)
    dv = vol - vol.shift(1)
    up = dv.clip(lower=0).where(dv.notna()).rolling(5, min_periods=1).sum()
    tot = dv.abs().rolling(5, min_periods=1).sum()
    np.testing.assert_allclose(got["vsump5"], up / (tot + 1e-12), equal_nan=True)


def test_fund_preset_rsi_is_100_with_only_gains(spark):
    rows = [("A", datetime.date(2024, 1, 1) + datetime.timedelta(days=t), t, 10.0 + t) for t in range(20)]
    df = spark.createDataFrame(rows, "instrument string, trade_date date, t int, adj_close double")
    got = families.evaluate(df, {"rsi14": families.rsi_simple(14)}).toPandas().sort_values("trade_date")
    assert (got.rsi14.iloc[1:] == 100.0).all()


def test_roi_compounds_returns(spark):
    df, close, _ = _panel(spark)
    got = families.evaluate(df, families.roi_columns((5,), (1,))).toPandas().sort_values("trade_date").reset_index(drop=True)
    r = close / close.shift(1) - 1
    want = np.exp(np.log1p(r).rolling(5, min_periods=1).sum()) - 1
    np.testing.assert_allclose(got["roi5"], want, equal_nan=True, rtol=1e-10)
    np.testing.assert_allclose(got["fwd1"], close.shift(-1) / close - 1, equal_nan=True)


@pytest.mark.parametrize("formulas, values", [(families.volume_columns, families.volume_values), (families.lags_360, families.values_360)])
def test_staged_formulas_compute_each_window_once(spark, formulas, values):
    df, _, _ = _panel(spark)
    size = (5,) if formulas is families.volume_columns else 5
    plain, staged = families.evaluate(df, formulas(size)), families.evaluate(df, formulas(size, staged=True), values(size))
    windows = lambda found: found._jdf.queryExecution().optimizedPlan().toString().count("windowspecdefinition(")
    assert windows(staged) < windows(plain)
    assert staged.orderBy("trade_date").collect() == plain.orderBy("trade_date").collect()


def test_exponential_averages_do_not_gather_earlier_rows(spark):
    df, close, _ = _panel(spark)
    found = families.evaluate(df, families.average_columns())
    assert "collect_list" not in found._jdf.queryExecution().analyzed().toString()
    expected = close.ewm(span=20, min_periods=1).mean()
    got = [r["ema20"] for r in found.orderBy("trade_date").collect()]
    assert all((g is None and np.isnan(c)) or abs(g - e) < 1e-9 for g, e, c in zip(got, expected, close))
