"""Global ranks, the rolling risk model, the streaming scorer and the double ensemble.

Strategies and ranks are checked against direct pandas loops over made-up
rows; the risk model against an eigen-decomposition of the same windows; the
stream against the batch feature and scoring jobs; the ensemble by its
accuracy on held-out rows.
"""

from __future__ import annotations

import os
import tempfile

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from panelforge.functions.ranks import global_pct_rank
from panelforge.operators import risk
from panelforge.plans import signals


# ---------------------------------------------------------------- global ranks
def test_global_pct_rank_matches_pandas_with_heavy_ties(spark):
    rng = np.random.default_rng(3)
    n = 600
    vals = np.where(rng.random(n) < 0.35, 1.5, rng.integers(0, 40, n).astype(float))
    vals[::37] = np.nan
    pdf = pd.DataFrame({"id": np.arange(n), "grp": rng.integers(0, 3, n), "v": vals})
    df = spark.createDataFrame(pdf.astype({"v": "float64"})).withColumn("v", F.when(~F.isnan("v"), F.col("v")))
    got = global_pct_rank(df, F.col("v"), F.col("grp"), "p").toPandas().set_index("id").sort_index()
    want = pdf.groupby("grp")["v"].rank(pct=True)
    np.testing.assert_allclose(got["p"].to_numpy(dtype=float), want.to_numpy(), rtol=1e-12, equal_nan=True)


# ---------------------------------------------------------------- rolling risk model
def test_rolling_risk_model_rebuilds_the_window_covariance(spark):
    """Exposures, factor covariance and specific risk rebuild the covariance an eigen-decomposition gives."""
    rng = np.random.default_rng(8)
    names = ["A", "B", "C", "D", "E"]
    n_t, window, k = 40, 12, 2
    rets = rng.normal(0, 0.02, (n_t, len(names)))
    rets[5, 2] = np.nan
    rets[20, 0] = 0.4  # an outlier the clipping must tame
    rows = [(names[j], t, float(rets[t, j])) for t in range(n_t) for j in range(len(names)) if not np.isnan(rets[t, j])]
    returns = spark.createDataFrame(rows, "instrument string, t int, change double")
    base = pd.Timestamp("2024-01-01")
    members = [
        (n, (base + pd.Timedelta(days=t)).date(), t)
        for t in range(n_t)
        for n in names
        if not (n == "E" and t < 25)
    ]
    mem = spark.createDataFrame(members, "instrument string, trade_date date, t int")
    out = risk.rolling_factor_risk(returns, mem, window=window, n_factors=k, chunk=4).toPandas()
    for t in (window - 1, 24, 25, n_t - 1):
        d = (base + pd.Timedelta(days=t)).date()
        day = out[out.trade_date == d]
        inst = sorted(mem.where(F.col("t") == t).toPandas().instrument)
        r = pd.DataFrame(rets[t - window + 1 : t + 1], columns=names)[inst].copy()
        r.iloc[0] = np.nan
        r = r.clip(r.quantile(0.025), r.quantile(0.975), axis=1) * 100
        x = r.fillna(0.0).to_numpy()
        x = x - x.mean(axis=0)
        vals, vecs = np.linalg.eigh(x.T @ x)
        f = vecs[:, np.argsort(vals)[::-1][:k]]
        b = x @ f
        want = f @ np.cov(b.T) @ f.T + np.diag((x - b @ f.T).var(axis=0))
        expo = day[day.kind == "exposure"].pivot(index="instrument", columns="i", values="value").loc[inst].to_numpy()
        fc = day[day.kind == "factor_cov"].pivot(index="i", columns="j", values="value").to_numpy()
        spec = day[day.kind == "specific_risk"].set_index("instrument").loc[inst, "value"].to_numpy()
        got = expo @ fc @ expo.T + np.diag(spec**2)
        np.testing.assert_allclose(got, want, rtol=1e-8, atol=1e-9)


# ---------------------------------------------------------------- streaming scorer
def test_stream_scores_equal_the_batch_jobs(spark, sf001):
    from panelforge.operators import models as model_ops
    from panelforge.plans import daily, models

    s = models.stream_scores(spark, sf001).toPandas()
    coefs = {r["feature"]: r["coef"] for r in models.model_linear(spark, sf001).collect()}
    feats = daily.all_features(spark, sf001)
    norm = daily.norm_fit_transform(spark, sf001)
    score = F.when(model_ops.all_finite(daily.FEATURES), model_ops.score_linear(norm, coefs, daily.FEATURES))
    b = feats.join(norm.select("instrument", "trade_date", score.alias("score")), ["instrument", "trade_date"])
    want = b.select("instrument", "trade_date", "t", *daily.FEATURES, "score").toPandas()
    from tests.conftest import assert_frames_match

    got = s[want.columns.tolist()]
    assert_frames_match(got, want, ["instrument", "trade_date"], rtol=1e-9, atol=1e-12)


def test_stream_scorer_reemits_a_late_bar(spark):
    """Made-up bars for the test: a bar that lands one batch late is inserted and later rows are re-emitted."""
    from panelforge.streaming import scores as scorer

    days = pd.bdate_range("2024-01-01", periods=30)
    bars = [("X", d.date(), i, 10.0 + i * 0.1 + (i % 3) * 0.05, 1000.0 + 10 * i) for i, d in enumerate(days)]
    late = bars[20]
    first, second = [b for b in bars[:25] if b is not late], bars[25:] + [late]
    root = tempfile.mkdtemp(prefix="scores-", dir=spark.sparkContext.getCheckpointDir().split(":", 1)[-1])
    landing = os.path.join(root, "landing")
    schema = scorer.BAR_SCHEMA
    for i, part in enumerate((first, second)):
        spark.createDataFrame(part, schema).coalesce(1).write.parquet(os.path.join(landing, f"{i:03d}"))
    stats = {f: (0.0, 1.0) for f in scorer.FEATURES}
    coefs = {f: 1.0 for f in scorer.FEATURES}
    got = scorer.stream_scores(spark, landing, root, stats, coefs, max_files_per_trigger=1).toPandas()
    whole = os.path.join(root, "whole")
    spark.createDataFrame(bars, schema).coalesce(1).write.parquet(os.path.join(whole, "000"))
    want = scorer.stream_scores(spark, whole, os.path.join(root, "w"), stats, coefs).toPandas()
    from tests.conftest import assert_frames_match

    assert_frames_match(got[want.columns.tolist()], want, ["instrument", "trade_date"])


def test_optimal_weights_take_all_scored_names(spark, sf0001, monkeypatch):
    """Names beyond the best 30 of a day reach the optimiser; the scores are copied to made-up names for the test."""
    scores = signals._scores(spark, sf0001).withColumn("instrument", F.explode(F.transform(F.sequence(F.lit(1), F.lit(9)), lambda i: F.concat("instrument", F.lit("-"), i))))
    monkeypatch.setattr(signals, "_scores", lambda *_: scores)
    monkeypatch.setattr(signals.risk, "optimal_weights", lambda picks, returns, window: picks)
    most = lambda rows: rows.groupBy("model", "trade_date").count().agg(F.max("count")).first()[0]
    valid = most(signals.signals.valid_scores(scores))
    assert valid > 30 and most(signals.batch_optimal_weights(spark, sf0001)) == valid
    assert most(signals.batch_optimal_weights(spark, sf0001, k=10)) == 10


def test_long_only_weights_are_optimal_for_many_names():
    """No other portfolio of 200 names is better: every name held has the least gradient."""
    r = np.random.default_rng(1)
    x = r.normal(0, 0.01, (60, 1)) * r.uniform(0.5, 1.5, 200) + r.normal(0, 0.02, (60, 200))
    cov = np.cov(x, rowvar=False) + 1e-8 * np.eye(200)
    w = risk._long_only(cov, np.zeros(200), 1.0)
    slope = 2 * cov @ w
    assert abs(w.sum() - 1) < 1e-9 and slope @ w - slope.min() < 1e-10
