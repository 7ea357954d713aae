"""Formula operators against pandas rolling windows on made-up series with gaps and ties."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from panelforge.functions import expressions as X

N = 6


def _frame(spark):
    """Made-up series for the test: two instruments, missing values, repeated values, one flat stretch."""
    rng = np.random.default_rng(17)
    rows = []
    for inst, n in (("A", 45), ("B", 30)):
        x = np.round(rng.normal(10, 2, n), 1)
        y = x * 0.5 + rng.normal(0, 1, n)
        x[[3, 4, 17]] = np.nan
        x[20:26] = 7.0
        y[[5, 11]] = np.nan
        for t in range(n):
            rows.append((inst, t, None if np.isnan(x[t]) else float(x[t]), None if np.isnan(y[t]) else float(y[t])))
    return spark.createDataFrame(rows, "instrument string, t int, x double, y double")


def _roll(s: pd.Series, fn):
    return s.rolling(N, min_periods=1).apply(fn, raw=True)


def _rank_last(a):
    if np.isnan(a[-1]):
        return np.nan
    return pd.Series(a).rank(pct=True).iloc[-1]


def _slope_fit(a):
    pos = np.arange(len(a), dtype=float)
    ok = ~np.isnan(a)
    if ok.sum() < 2:
        return (np.nan, np.nan, np.nan)
    k, c = np.polyfit(pos[ok], a[ok], 1)
    fit = k * pos[ok] + c
    ss = ((a[ok] - a[ok].mean()) ** 2).sum()
    r2 = 1 - ((a[ok] - fit) ** 2).sum() / ss if ss > 0 else np.nan
    return (k, r2, a[-1] - (k * pos[-1] + c))


def _guarded_corr(s: pd.Series, y: pd.Series) -> pd.Series:
    both = s.notna() & y.notna()
    sx = s.where(both).rolling(N, min_periods=1).std()
    sy = y.where(both).rolling(N, min_periods=1).std()
    return s.rolling(N, min_periods=1).corr(y).where((sx > 2e-5) & (sy > 2e-5))


def _wma(a):
    w = np.arange(1, len(a) + 1, dtype=float)
    return np.nanmean(w / w.sum() * a)


EXPECTED = {
    "ts_mean": (lambda: X.ts_mean("x", N), lambda s, y: s.rolling(N, min_periods=1).mean()),
    "ts_sum": (lambda: X.ts_sum("x", N), lambda s, y: s.rolling(N, min_periods=1).sum()),
    "ts_std": (lambda: X.ts_std("x", N), lambda s, y: s.rolling(N, min_periods=1).std()),
    "ts_var": (lambda: X.ts_var("x", N), lambda s, y: s.rolling(N, min_periods=1).var()),
    "ts_skew": (lambda: X.ts_skew("x", N), lambda s, y: s.rolling(N, min_periods=1).skew()),
    "ts_kurt": (lambda: X.ts_kurt("x", N), lambda s, y: s.rolling(N, min_periods=1).kurt()),
    "ts_max": (lambda: X.ts_max("x", N), lambda s, y: s.rolling(N, min_periods=1).max()),
    "ts_min": (lambda: X.ts_min("x", N), lambda s, y: s.rolling(N, min_periods=1).min()),
    "ts_count": (lambda: X.ts_count("x", N), lambda s, y: s.rolling(N, min_periods=0).count()),
    "ts_idxmax": (lambda: X.ts_idxmax("x", N), lambda s, y: _roll(s, lambda a: np.argmax(a) + 1)),
    "ts_idxmin": (lambda: X.ts_idxmin("x", N), lambda s, y: _roll(s, lambda a: np.argmin(a) + 1)),
    "ts_quantile": (lambda: X.ts_quantile("x", N, 0.3), lambda s, y: s.rolling(N, min_periods=1).quantile(0.3)),
    "ts_median": (lambda: X.ts_median("x", N), lambda s, y: s.rolling(N, min_periods=1).median()),
    "ts_mad": (lambda: X.ts_mad("x", N), lambda s, y: _roll(s, lambda a: np.nanmean(np.abs(a - np.nanmean(a))))),
    "ts_rank": (lambda: X.ts_rank("x", N), lambda s, y: _roll(s, _rank_last)),
    "ts_slope": (lambda: X.ts_slope("x", N), lambda s, y: _roll(s, lambda a: _slope_fit(a)[0])),
    "ts_rsquare": (lambda: X.ts_rsquare("x", N), lambda s, y: _roll(s, lambda a: _slope_fit(a)[1] if np.nanstd(a, ddof=1) > 2e-5 else np.nan)),
    "ts_resi": (lambda: X.ts_resi("x", N), lambda s, y: _roll(s, lambda a: _slope_fit(a)[2])),
    "ts_wma": (lambda: X.ts_wma("x", N), lambda s, y: _roll(s, _wma)),
    "ts_ema": (lambda: X.ts_ema("x", N), lambda s, y: s.ewm(span=N, min_periods=1).mean()),
    "ts_ref": (lambda: X.ts_ref("x", 2), lambda s, y: s.shift(2)),
    "ts_lead": (lambda: X.ts_ref("x", -1), lambda s, y: s.shift(-1)),
    "ts_delta": (lambda: X.ts_delta("x", 3), lambda s, y: s - s.shift(3)),
    "ts_corr": (lambda: X.ts_corr("x", "y", N), lambda s, y: _guarded_corr(s, y)),
    "ts_cov": (lambda: X.ts_cov("x", "y", N), lambda s, y: s.rolling(N, min_periods=1).cov(y)),
    "ts_ffill": (lambda: X.ts_ffill("x"), lambda s, y: s.ffill()),
    "ts_bfill": (lambda: X.ts_bfill("x"), lambda s, y: s.bfill()),
    "ts_mean_expanding": (lambda: X.ts_mean("x", 0), lambda s, y: s.expanding(min_periods=1).mean()),
}


@pytest.fixture(scope="module")
def computed(spark):
    df = _frame(spark)
    out = df.select("instrument", "t", "x", "y", *[fn().alias(k) for k, (fn, _) in EXPECTED.items()])
    return out.toPandas().sort_values(["instrument", "t"])


@pytest.mark.parametrize("name", sorted(EXPECTED))
def test_window_operator_matches_pandas(computed, name):
    for _, g in computed.groupby("instrument"):
        want = EXPECTED[name][1](g["x"].astype(float).reset_index(drop=True), g["y"].astype(float).reset_index(drop=True))
        got = g[name].astype(float).reset_index(drop=True)
        np.testing.assert_allclose(got.to_numpy(), want.to_numpy(dtype=float), rtol=1e-7, atol=1e-9, equal_nan=True, err_msg=name)


def test_elementwise_operators(spark):
    rows = [(1.0, 2.0), (0.0, 0.0), (-3.0, 0.0), (None, 1.0), (4.0, None), (float("nan"), 1.0)]
    df = spark.createDataFrame(rows, "a double, b double").select(X.op_field("a").alias("a"), X.op_field("b").alias("b"))
    got = df.select(
        X.op_div("a", "b").alias("div"),
        X.op_greater("a", "b").alias("gt_max"),
        X.op_less("a", "b").alias("lt_min"),
        X.op_gt("a", "b").alias("gt"),
        X.op_eq("a", "b").alias("eq"),
        X.op_ne("a", "b").alias("ne"),
        X.op_log("a").alias("log"),
        X.op_sign("a").alias("sign"),
        X.op_is_null("a").alias("isnull"),
        X.op_if(X.op_gt("a", "b"), F.col("a"), F.col("b")).alias("pick"),
    ).collect()
    assert [r.div for r in got] == [0.5, None, float("-inf"), None, None, None]
    assert [r.gt_max for r in got] == [2.0, 0.0, 0.0, None, None, None]
    assert [r.lt_min for r in got] == [1.0, 0.0, -3.0, None, None, None]
    assert [r.gt for r in got] == [False, False, False, False, False, False]
    assert [r.eq for r in got] == [False, True, False, False, False, False]
    assert [r.ne for r in got] == [True, False, True, True, True, True]
    assert got[1].log == float("-inf") and got[2].log is None
    assert [r.isnull for r in got] == [False, False, False, True, False, True]
    assert [r.pick for r in got] == [2.0, 0.0, 0.0, 1.0, None, 1.0]


def test_ts_beta_is_cov_over_var(spark):
    rng = np.random.default_rng(4)
    m = rng.normal(0, 0.01, 30)
    r = 1.3 * m + rng.normal(0, 0.002, 30)
    rows = [("A", t, float(r[t])) for t in range(30)]
    bench = spark.createDataFrame([(t, float(m[t])) for t in range(30)], "t int, mkt double")
    panel = X.join_benchmark(spark.createDataFrame(rows, "instrument string, t int, r double"), bench, "mkt", "m")
    got = panel.select("t", X.ts_beta("r", "m", 10).alias("beta")).toPandas().sort_values("t")["beta"].to_numpy()
    s, b = pd.Series(r), pd.Series(m)
    want = (s.rolling(10, min_periods=1).cov(b) / b.rolling(10, min_periods=1).var()).to_numpy()
    np.testing.assert_allclose(got, want, rtol=1e-9, equal_nan=True)


def test_exponential_mean_sums_blocks_instead_of_every_rows_past(spark):
    rng = np.random.default_rng(3)
    x = [None if v < 0.1 else float(v) for v in rng.random(1000)]
    df = spark.createDataFrame([("A", t, v) for t, v in enumerate(x)], "instrument string, t int, x double").select("t", X.ts_ema("x", 20).alias("value"))
    assert "collect_list" not in df._jdf.queryExecution().analyzed().toString()
    expected = pd.Series(x, dtype="float64").ewm(span=20, min_periods=1).mean()
    found = [r["value"] for r in df.orderBy("t").collect()]
    assert all((f is None and pd.isna(e)) or abs(f - e) < 1e-12 for f, e in zip(found, expected))
