"""Constrained fits, stitching, rank autocorrelation, dispersion, importance, folds and family scaling."""

from __future__ import annotations

import datetime as dt
import itertools
import math

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from panelforge.operators import evaluation, folds, models, processors

D = dt.date


def _brute_nnls(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Exact NNLS by trying every support set and keeping the best feasible one."""
    k = x.shape[1]
    best, best_loss = np.zeros(k), float(np.sum(y**2))
    for r in range(1, k + 1):
        for sub in itertools.combinations(range(k), r):
            b_sub, *_ = np.linalg.lstsq(x[:, sub], y, rcond=None)
            if np.all(b_sub >= -1e-12):
                b = np.zeros(k)
                b[list(sub)] = b_sub
                loss = float(np.sum((y - x @ b) ** 2))
                if loss < best_loss - 1e-12:
                    best, best_loss = b, loss
    return best


def test_fit_nnls_matches_support_enumeration(spark):
    rng = np.random.default_rng(2)
    x = rng.normal(size=(300, 4))
    y = x @ np.array([1.5, -2.0, 0.3, 0.0]) + rng.normal(scale=0.5, size=300)
    rows = [tuple(float(v) for v in (*xi, yi)) for xi, yi in zip(x, y)]
    df = spark.createDataFrame(rows, "a double, b double, c double, d double, label double")
    got = {r.feature: r.coef for r in models.fit_nnls(df, ["a", "b", "c", "d"]).collect()}
    want = _brute_nnls(x, y)
    assert np.allclose([got[n] for n in "abcd"], want, atol=1e-8)
    assert got["b"] == 0.0


def test_stitch_predictions_later_fold_wins(spark):
    rows = [
        ("m", "A", D(2024, 1, 2), 0, D(2023, 1, 1), 1.0),
        ("m", "A", D(2024, 1, 2), 1, D(2023, 6, 1), 2.0),
        ("m", "A", D(2024, 1, 3), 0, D(2023, 1, 1), 3.0),
        ("m", "B", D(2024, 1, 2), 1, D(2023, 6, 1), None),
        ("m", "B", D(2024, 1, 2), 0, D(2023, 1, 1), 5.0),
    ]
    df = spark.createDataFrame(rows, "model string, instrument string, trade_date date, fold int, fold_start date, score double")
    got = {(r.instrument, r.trade_date.day): (r.fold, r.score) for r in evaluation.stitch_predictions(df).collect()}
    # A missing score from the newer fold still wins: the newer model's output replaces the older one.
    assert got == {("A", 2): (1, 2.0), ("A", 3): (0, 3.0), ("B", 2): (1, None)}


def test_signal_rank_autocorr_matches_pandas(spark):
    rng = np.random.default_rng(4)
    rows = []
    for d in range(6):
        for i in range(12):
            if (d, i) in ((2, 3), (4, 7)):
                continue  # missed days: the lag is over the instrument's own rows
            rows.append(("m", D(2024, 1, 1) + dt.timedelta(days=d), f"I{i}", float(rng.normal()), dt.datetime(2024, 1, 1)))
    df = spark.createDataFrame(rows, "model string, trade_date date, instrument string, score double, made_at timestamp_ntz")
    got = {r.trade_date: r.rank_autocorr for r in evaluation.signal_rank_autocorr(df).collect()}
    pdf = pd.DataFrame(rows, columns=["model", "d", "i", "s", "made"]).sort_values(["i", "d"])
    pdf["prev"] = pdf.groupby("i")["s"].shift(1)
    pairs = pdf.dropna(subset=["prev"])
    for d, g in pairs.groupby("d"):
        want = g["s"].rank().corr(g["prev"].rank())
        assert math.isclose(got[d], want, rel_tol=1e-9)


def test_run_dispersion_matches_pandas(spark):
    rows = [("r1", 0.1, -0.2), ("r2", 0.3, -0.1), ("r3", 0.2, None)]
    df = spark.createDataFrame(rows, "run string, ir double, mdd double")
    got = {r.metric: r for r in evaluation.run_dispersion(df).collect()}
    pdf = pd.DataFrame(rows, columns=["run", "ir", "mdd"])
    for m in ("ir", "mdd"):
        assert math.isclose(got[m].mean, pdf[m].mean(), rel_tol=1e-12)
        assert math.isclose(got[m].std, pdf[m].std(), rel_tol=1e-12)
        assert math.isclose(got[m].mean_over_std, pdf[m].mean() / pdf[m].std(), rel_tol=1e-12)
    assert got["mdd"].n_runs == 2


def test_permutation_importance_shuffles_within_dates(spark):
    rng = np.random.default_rng(8)
    rows = []
    for d in range(5):
        for i in range(30):
            a, b = rng.normal(), rng.normal()
            rows.append((D(2024, 1, 1) + dt.timedelta(days=d), f"I{i:02d}", a, b, 2.0 * a + rng.normal(scale=0.1)))
    df = spark.createDataFrame(rows, "trade_date date, instrument string, a double, b double, label double")
    out = {r.feature: r for r in evaluation.permutation_importance(df, {"a": 2.0, "b": 0.0}, ["a", "b"], repeats=3).collect()}
    assert out["b"].mean_increase == 0.0
    # A shuffle of a feature with weight 2 and unit variance adds about 2 * 4 * var = 8 to the squared error.
    assert 5.0 < out["a"].mean_increase < 11.0


def test_folds_due_between_trained_and_now(spark):
    rows = [(k, seg, D(2024, m, 1), D(2024, m, 28)) for k, m in enumerate(range(1, 7)) for seg in ("test",)]
    rows += [(k, "train", D(2020, 1, 1), D(2023, 12, 1)) for k in range(6)]
    f = spark.createDataFrame(rows, "fold int, segment string, start_date date, end_date date")
    due = sorted({r.fold for r in folds.folds_due(f, "2024-02-01", "2024-04-15").collect()})
    assert due == [2, 3]


def test_multi_horizon_folds_purge(spark):
    days = [D(2024, 1, 1) + dt.timedelta(days=k) for k in range(30)]
    cal = spark.createDataFrame([(d, k) for k, d in enumerate(days)], "trade_date date, t int")
    lab = spark.createDataFrame([("A", d, k, 0.0) for k, d in enumerate(days)], "instrument string, trade_date date, t int, label double")
    segs = (("train", "2024-01-01", "2024-01-15"), ("test", "2024-01-16", "2024-01-30"))
    out = folds.multi_horizon_folds({1: lab, 5: lab}, cal, segs, leak=2).toPandas()
    # The test segment starts at t = 15; horizon h keeps train rows with t <= 15 - (h + 2) - 1.
    assert out[(out.horizon == 1) & (out.segment == "train")].trade_date.max() == days[11]
    assert out[(out.horizon == 5) & (out.segment == "train")].trade_date.max() == days[7]
    assert len(out[(out.horizon == 5) & (out.segment == "test")]) == 15


def test_rolling_normalize_matches_pandas(spark):
    rng = np.random.default_rng(9)
    days = [D(2024, 1, 1) + dt.timedelta(days=k) for k in range(20)]
    rows = [(f"I{i}", d, float(rng.normal(5, 2)) if rng.random() > 0.1 else None) for d in days for i in range(6)]
    df = spark.createDataFrame(rows, "instrument string, trade_date date, x double")
    fold_rows = [(0, "train", days[0], days[9]), (0, "test", days[10], days[14]), (1, "train", days[0], days[14]), (1, "test", days[15], days[19])]
    f = spark.createDataFrame(fold_rows, "fold int, segment string, start_date date, end_date date")
    got = folds.rolling_normalize(df, f, ["x"]).toPandas()
    pdf = pd.DataFrame(rows, columns=["i", "d", "x"])
    for k, tr_end, te in ((0, days[9], (days[10], days[14])), (1, days[14], (days[15], days[19]))):
        tr = pdf[pdf.d <= tr_end].x.dropna()
        m, sd = tr.mean(), tr.std(ddof=0)
        g = got[got.fold == k].merge(pdf, left_on=["instrument", "trade_date"], right_on=["i", "d"], suffixes=("", "_raw"))
        assert set(g.trade_date) <= set(d for d in days if te[0] <= d <= te[1])
        want = (g.x_raw - m) / sd
        assert np.allclose(g.x.to_numpy(dtype=float), want.to_numpy(dtype=float), equal_nan=True)


def test_cs_family_norm_squeezes_tails(spark):
    vals = [0.0, 0.1, -0.1, 0.2, -0.2, 0.05, 50.0, -40.0, 0.15, -0.05, None]
    rows = [("I%d" % k, D(2024, 1, 2), v) for k, v in enumerate(vals)]
    df = spark.createDataFrame(rows, "instrument string, trade_date date, x double")
    out = processors.cs_family_norm(df, {"log": ["x"]}, ["instrument", "trade_date"]).toPandas().set_index("instrument")
    z = out.x.dropna()
    assert z.max() == 3.5 and z.min() == -3.5
    assert (z.abs() <= 3.5).all()
    assert pd.isna(out.loc["I10", "x"])
    assert z.loc["I3"] > z.loc["I1"] > z.loc["I0"]


def test_processor_pipeline_append_and_independent(spark):
    raw = spark.createDataFrame([(1.0, None), (None, 2.0)], "x double, label double")

    def fill(df):
        return df.withColumn("x", F.coalesce("x", F.lit(0.0)))

    def keep_labelled(df):
        return df.where(F.col("label").isNotNull())

    app = processors.processor_pipeline(raw, [fill], [keep_labelled], "append")
    ind = processors.processor_pipeline(raw, [fill], [keep_labelled], "independent")
    assert [r.x for r in app["learn"].collect()] == [0.0]
    assert [r.x for r in ind["learn"].collect()] == [None]
    assert sorted(r.x for r in app["infer"].collect()) == [0.0, 1.0]
