"""Learning-pipeline processors against pandas on made-up feature rows with gaps and infinities."""

from __future__ import annotations

import datetime

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from panelforge.operators import labels, processors

KEYS = ["instrument", "trade_date"]


def _rows(spark):
    """Made-up feature rows for the test: 3 instruments x 12 days, a NULL, an infinity, a flat feature."""
    rng = np.random.default_rng(2)
    out = []
    for i, inst in enumerate(["A", "B", "C"]):
        for t in range(12):
            d = datetime.date(2022, 12, 20) + datetime.timedelta(days=t)
            a = float(rng.normal(i, 1))
            b = 5.0
            if (inst, t) == ("A", 3):
                a = None
            if (inst, t) == ("B", 5):
                a = float("inf")
            out.append((inst, d, t, a, b))
    df = spark.createDataFrame(out, "instrument string, trade_date date, t int, a double, b double")
    return df, df.toPandas()


def _finite(s: pd.Series) -> pd.Series:
    return s.where(np.isfinite(s.astype(float)))


def test_minmax_fits_on_the_training_range(spark):
    df, pdf = _rows(spark)
    stats = processors.fit_minmax(df, ["a", "b"], "2022-01-01", "2022-12-31")
    got = processors.apply_minmax(df, stats, ["a", "b"], KEYS).toPandas().sort_values(KEYS).reset_index(drop=True)
    train = pdf[pdf.trade_date <= datetime.date(2022, 12, 31)]
    lo, hi = _finite(train.a).min(), _finite(train.a).max()
    want = pdf.sort_values(KEYS).reset_index(drop=True)
    exp = np.where(np.isfinite(want.a.astype(float)), (want.a - lo) / (hi - lo), want.a)
    np.testing.assert_allclose(got.a.astype(float), exp.astype(float), equal_nan=True)
    assert (got.b == 5.0).all()  # a constant column passes through


def test_robust_scaling_exact(spark):
    df, pdf = _rows(spark)
    stats = processors.fit_robust(df, ["a"], "2022-01-01", "2023-12-31")
    got = processors.apply_robust(df, stats, ["a"], KEYS).toPandas().sort_values(KEYS).reset_index(drop=True)
    v = _finite(pdf.a.astype(float))
    med = v.median()
    mad = (v - med).abs().median()
    want = pdf.sort_values(KEYS).reset_index(drop=True).a.astype(float)
    exp = np.where(np.isfinite(want), np.clip((want - med) / ((mad + 1e-12) * 1.4826), -3, 3), want)
    np.testing.assert_allclose(got.a.astype(float), exp, equal_nan=True)


def test_cross_sectional_robust_zscore_and_fills(spark):
    df, pdf = _rows(spark)
    got = processors.cs_robust_zscore(df, ["a"], KEYS).toPandas().set_index(KEYS).sort_index()
    fill = processors.cs_fill_mean(df, ["a"], KEYS).toPandas().set_index(KEYS).sort_index()
    rep = processors.cs_replace_inf(df, ["a"], KEYS).toPandas().set_index(KEYS).sort_index()
    for d, g in pdf.groupby("trade_date"):
        v = _finite(g.a.astype(float))
        c = v - v.median()
        z = np.clip(c / (c.abs().median() * 1.4826), -3, 3)
        for inst, want in zip(g.instrument, z):
            have = got.loc[(inst, d), "a"]
            assert (np.isnan(want) and pd.isna(have)) or abs(have - want) < 1e-9
        mean = v.mean()
        for inst, a in zip(g.instrument, g.a):
            f = fill.loc[(inst, d), "a"]
            r = rep.loc[(inst, d), "a"]
            assert abs(f - (mean if pd.isna(a) else a)) < 1e-12 or (np.isinf(a) and np.isinf(f))
            if a is not None and not pd.isna(a) and np.isinf(a):
                assert abs(r - mean) < 1e-12


def test_outlier_treatments(spark):
    df, pdf = _rows(spark)
    bounds = spark.createDataFrame([("a", -0.5, 1.5), ("b", 0.0, 10.0)], "feature string, lo double, hi double")
    clipped = processors.treat_outliers(df, bounds, ["a", "b"], KEYS, "clip").toPandas()
    fin = clipped.a[np.isfinite(clipped.a.astype(float))]
    assert fin.min() >= -0.5 and fin.max() <= 1.5
    nulled = processors.treat_outliers(df, bounds, ["a", "b"], KEYS, "null", max_missing=0.0).toPandas()
    a = _finite(pdf.a.astype(float))
    assert len(nulled) == int(((a >= -0.5) & (a <= 1.5)).sum())
    flags = processors.flag_outliers(df, bounds, ["a", "b"], KEYS).toPandas()
    assert flags.a_outlier.sum() == int(((a < -0.5) | (a > 1.5)).sum())


def test_fills_and_scaling_by_instrument(spark):
    df, pdf = _rows(spark)
    for method in ("ffill", "bfill", "mean", "median"):
        got = processors.fill_by_instrument(df, ["a"], KEYS, method).toPandas().set_index(KEYS).sort_index()
        for inst, g in pdf.sort_values("t").groupby("instrument"):
            v = _finite(g.a.astype(float)).reset_index(drop=True)
            want = {"ffill": v.ffill(), "bfill": v.bfill(), "mean": v.fillna(v.mean()), "median": v.fillna(v.median())}[method]
            want = want.fillna(0.0)
            have = got.loc[inst].a.to_numpy()
            np.testing.assert_allclose(have, want.to_numpy(), err_msg=method)
    got = processors.norm_by_instrument(df, ["a"], KEYS, "robust").toPandas().set_index(KEYS).sort_index()
    for inst, g in pdf.groupby("instrument"):
        v = _finite(g.a.astype(float))
        want = (v - v.median()) / (v.quantile(0.75) - v.quantile(0.25))
        np.testing.assert_allclose(got.loc[inst].a.to_numpy(dtype=float), want.to_numpy(), equal_nan=True)


def test_row_filters_and_weights(spark):
    df, pdf = _rows(spark)
    trimmed = processors.trim_rows(df, 2, 3).toPandas()
    assert sorted(trimmed.t.unique()) == list(range(2, 9)) and len(trimmed) == 3 * 7
    named = processors.filter_by_name(df, ["A", "C"]).toPandas()
    assert set(named.instrument) == {"A", "C"}
    partly = processors.filter_by_name(df, ["A"], start="2022-12-25", end="2022-12-31").toPandas()
    assert set(partly[partly.trade_date.between(datetime.date(2022, 12, 25), datetime.date(2022, 12, 31))].instrument) == {"A"}
    assert set(partly.instrument) == {"A", "B", "C"}
    short = df.where(~((F.col("instrument") == "B") & (F.col("t") == 0)))
    covered = processors.filter_by_coverage(short, "2022-12-20", "2022-12-31").toPandas()
    assert set(covered.instrument) == {"A", "C"}
    w = processors.time_weights(df, [("2022-12-20", "2022-12-25", 0.5), ("2022-12-25", "2022-12-26", 3.0)]).toPandas()
    assert set(w[w.trade_date == datetime.date(2022, 12, 25)].w) == {3.0}
    assert set(w[w.trade_date == datetime.date(2022, 12, 31)].w) == {1.0}
    dropped = processors.drop_null_rows(df, ["a"]).count()
    assert dropped == len(pdf) - 1


def test_label_variants_match_pandas(spark):
    rng = np.random.default_rng(9)
    close = np.cumprod(1 + rng.normal(0, 0.02, 15)) * 10
    close[6] = np.nan
    rows = [("A", datetime.date(2024, 1, 1) + datetime.timedelta(days=t), t, None if np.isnan(c) else float(c)) for t, c in enumerate(close)]
    panel = spark.createDataFrame(rows, "instrument string, trade_date date, t int, adj_close double")
    got = labels.label_variants(panel, 3).toPandas().sort_values("t")
    s = pd.Series(close)
    ret = s.shift(-3) / s - 1
    daily = s / s.shift(1) - 1
    vol = pd.Series([daily.iloc[i + 1 : i + 4].std() for i in range(len(s))])
    np.testing.assert_allclose(got.fwd_return.astype(float), ret, equal_nan=True)
    np.testing.assert_allclose(got.fwd_vol.astype(float), vol, equal_nan=True)
    assert list(got.direction.astype("Int64").fillna(-1)) == [(-1 if np.isnan(r) else int(r > 0)) for r in ret]
