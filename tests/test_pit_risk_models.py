"""Point-in-time facts, covariance estimators and least-squares fits against direct computations."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from panelforge.operators import models, pit, risk
from panelforge.operators.common import calendar_index, materialize

D = dt.date


def test_pit_latest_ignores_restatements_of_older_periods(spark):
    cal = calendar_index(spark.createDataFrame([(D(2024, 4, d),) for d in (1, 2, 3, 4, 5, 8, 9, 10)], "trade_date date"))
    # Made-up revision log for the test: Q4 published, Q1 published, then Q4 restated, then Q1 restated on a weekend.
    facts = spark.createDataFrame(
        [
            ("SH600017", "eps_q", 202304, D(2024, 4, 1), 1.0),
            ("SH600017", "eps_q", 202401, D(2024, 4, 3), 2.0),
            ("SH600017", "eps_q", 202304, D(2024, 4, 4), 1.5),
            ("SH600017", "eps_q", 202401, D(2024, 4, 6), 2.5),
            ("SH600017", "eps_q", 202401, D(2024, 4, 6), 2.4),
        ],
        "instrument string, field string, period int, published date, value double",
    )
    got = {r.trade_date: (r.period, r.value) for r in pit.pit_latest(facts, cal).collect()}
    assert got[D(2024, 4, 1)] == (202304, 1.0)
    assert got[D(2024, 4, 2)] == (202304, 1.0)
    assert got[D(2024, 4, 3)] == (202401, 2.0)
    assert got[D(2024, 4, 4)] == (202401, 2.0)
    assert got[D(2024, 4, 5)] == (202401, 2.0)
    assert got[D(2024, 4, 8)] == (202401, 2.5)
    fixed = {r.trade_date: r.value for r in pit.pit_period(facts, cal, 202304, 2023).collect()}
    assert fixed[D(2024, 4, 3)] == 1.0 and fixed[D(2024, 4, 4)] == 1.5


def test_pit_rolling_needs_four_known_quarters(spark):
    cal = calendar_index(spark.createDataFrame([(D(2024, 5, d),) for d in (6, 7, 8)], "trade_date date"))
    rows = [("SZ000017", "roe_q", p, D(2024, 5, 6), float(i + 1)) for i, p in enumerate([202302, 202303, 202304, 202401])]
    rows.append(("SZ000017", "roe_q", 202402, D(2024, 5, 8), 10.0))
    facts = spark.createDataFrame(rows, "instrument string, field string, period int, published date, value double")
    got = {r.trade_date: (r.mean4, r.n_known) for r in pit.pit_rolling(facts, cal).collect()}
    assert got[D(2024, 5, 6)] == (2.5, 4)
    assert got[D(2024, 5, 8)] == ((2 + 3 + 4 + 10) / 4, 4)


def test_previous_quarter_codes(spark):
    df = spark.createDataFrame([(202401,), (202304,)], "p int")
    out = df.select(*[pit.previous_quarter(F.col("p"), k).alias(f"k{k}") for k in range(4)]).collect()
    assert tuple(out[0]) == (202401, 202304, 202303, 202302)
    assert tuple(out[1]) == (202304, 202303, 202302, 202301)


def _returns(spark, n_inst=7, window=30, seed=3):
    """Made-up centred returns for the test."""
    rng = np.random.default_rng(seed)
    x = rng.normal(0, 0.02, size=(window, n_inst))
    x -= x.mean(axis=0)
    rows = [(D(2024, 1, 31), f"I{j}", k, float(x[k, j])) for k in range(window) for j in range(n_inst)]
    return spark.createDataFrame(rows, "asof date, instrument string, k int, x double"), x


def test_blocked_pair_covariance_matches_numpy(spark):
    df, x = _returns(spark)
    want = np.cov(x, rowvar=False, bias=True)
    for block in (2, 100):
        got = risk.pair_covariance(df, window=x.shape[0], block_size=block).toPandas()
        assert len(got) == x.shape[1] * (x.shape[1] + 1) // 2
        for r in got.itertuples():
            i, j = int(r.i[1:]), int(r.j[1:])
            assert r.i <= r.j
            assert abs(r.cov - want[i, j]) < 1e-12


def test_ledoit_wolf_matches_direct_formula(spark):
    df, x = _returns(spark)
    t, n = x.shape
    s = x.T @ x / t
    mu = np.trace(s) / n
    delta_ = (s**2).sum()
    beta_ = ((x**2).T @ (x**2)).sum()
    beta = (beta_ / t - delta_) / (n * t)
    delta = (delta_ - 2 * mu * np.trace(s) + n * mu**2) / n
    a = min(max(min(beta, delta) / delta, 0.0), 1.0)
    want = (1 - a) * s + a * mu * np.eye(n)
    pairs = risk.pair_covariance(df, window=t)
    got = risk.ledoit_wolf(pairs, df, window=t).toPandas()
    assert abs(got.alpha.iloc[0] - a) < 1e-10
    for r in got.itertuples():
        assert abs(r.cov - want[int(r.i[1:]), int(r.j[1:])]) < 1e-12


def test_least_squares_recovers_planted_coefficients(spark):
    rng = np.random.default_rng(11)
    x = rng.normal(size=(500, 3))
    y = x @ np.array([0.5, -1.25, 2.0]) + rng.normal(0, 1e-6, 500)
    pdf = pd.DataFrame(x, columns=["a", "b", "c"]).assign(label=y)
    coef = models.fit_least_squares(spark.createDataFrame(pdf), ["a", "b", "c"]).toPandas().set_index("feature")
    assert np.allclose(coef.coef[["a", "b", "c"]], [0.5, -1.25, 2.0], atol=1e-5)
    assert (coef.n_train == 500).all()


def test_pca_risk_model_matches_numpy_eigenvectors(spark):
    df, x = _returns(spark, n_inst=6, window=25)
    t, n = x.shape
    s = x.T @ x / t
    vals, vecs = np.linalg.eigh(s)
    order = np.argsort(vals)[::-1][:2]
    got = risk.pca_risk_model(df, window=t, n_factors=2, block_size=4).toPandas()
    for j, idx in enumerate(order):
        part = got[got.factor == j].assign(i=lambda d: d.instrument.str[1:].astype(int)).sort_values("i")
        v = vecs[:, idx]
        sign = np.sign(v @ part.exposure.to_numpy())
        assert np.allclose(part.exposure.to_numpy(), sign * v, atol=1e-8)
        assert np.allclose(part.factor_var, vals[idx])
    spec = got.groupby("instrument").specific_var.first()
    expl = got.assign(e=got.exposure**2 * got.factor_var).groupby("instrument").e.sum()
    for name in spec.index:
        i = int(name[1:])
        assert abs(spec[name] - (s[i, i] - expl[name])) < 1e-12


def test_long_only_weights_respect_constraints(spark):
    rng = np.random.default_rng(9)
    rows = []
    window = 40
    rets = rng.normal(0, [0.01, 0.02, 0.03, 0.015], size=(window, 4))
    for k in range(window):
        for j in range(4):
            rows.append(("m", D(2024, 2, 1), f"N{j}", k, float(rets[k, j])))
    grp = pd.DataFrame(rows, columns=["model", "trade_date", "instrument", "k", "r"])
    out = risk._weights_group(grp, window, 1.0, 0.0)
    cov = np.cov(rets, rowvar=False)
    for method, part in out.groupby("method"):
        w = part.sort_values("instrument").weight.to_numpy()
        assert (w >= -1e-12).all() and abs(w.sum() - 1) < 1e-9
        if method == "min_variance":
            eq = np.full(4, 0.25)
            assert w @ cov @ w <= eq @ cov @ eq + 1e-15
        if method == "risk_parity":
            rc = w * (cov @ w)
            assert np.allclose(rc, rc.mean(), rtol=1e-6)


def _lw_constant_correlation(x: np.ndarray):
    """Direct full-matrix form of the constant-correlation shrinkage (ordered pairs, no blocking)."""
    t, n = x.shape
    s = x.T @ x / t
    var = np.diag(s)
    sd = np.sqrt(var)
    r = s / np.outer(sd, sd)
    rbar = (r.sum() - n) / (n * (n - 1))
    f = rbar * np.outer(sd, sd)
    np.fill_diagonal(f, var)
    pi_mat = (x**2).T @ (x**2) / t - s**2
    theta = (x**3).T @ x / t - var[:, None] * s
    off = ~np.eye(n, dtype=bool)
    rho = np.trace(pi_mat) + rbar * (np.sqrt(np.outer(1 / var, var)) * theta)[off].sum()
    gamma = ((f - s) ** 2).sum()
    delta = min(max((pi_mat.sum() - rho) / gamma / t, 0.0), 1.0)
    return delta, delta * f + (1 - delta) * s


def test_constant_correlation_shrinkage_matches_direct_formula(spark):
    _, x = _returns(spark, window=30)
    # A common factor with different loadings, so correlations differ from pair to pair.
    rng = np.random.default_rng(5)
    x = x + np.outer(rng.normal(0, 0.02, size=x.shape[0]), [-1.0, -0.5, 0.0, 0.5, 1.0, 2.0, 3.0])
    x -= x.mean(axis=0)
    rows = [(D(2024, 1, 31), f"I{j}", k, float(x[k, j])) for k in range(x.shape[0]) for j in range(x.shape[1])]
    df = spark.createDataFrame(rows, "asof date, instrument string, k int, x double")
    delta, want = _lw_constant_correlation(x)
    for block in (2, 100):
        got = risk.ledoit_wolf_constant_correlation(risk.pair_moments(df, window=x.shape[0], block_size=block), window=x.shape[0]).toPandas()
        assert len(got) == x.shape[1] * (x.shape[1] + 1) // 2
        assert abs(got.alpha.iloc[0] - delta) < 1e-10 and 0.0 < delta < 1.0
        for r in got.itertuples():
            assert abs(r.cov - want[int(r.i[1:]), int(r.j[1:])]) < 1e-12


def _poet_direct(x: np.ndarray, k: int, thresh: float, method: str) -> np.ndarray:
    """Full-matrix POET from the SVD of the centred returns."""
    t, n = x.shape
    a, d, bt = np.linalg.svd(x, full_matrices=False)
    low = (bt[:k].T * (d[:k] ** 2 / t)) @ bt[:k]
    u = x - (a[:, :k] * d[:k]) @ bt[:k]
    su = u.T @ u / t
    sd = np.sqrt(np.diag(su))
    r = su / np.outer(sd, sd)
    tau = thresh * (1 / np.sqrt(n) + np.sqrt(np.log(n) / t))
    if method == "soft":
        m = np.sign(r) * np.maximum(np.abs(r) - tau, 0.0)
    else:
        m = np.where(np.abs(r) > tau, r, 0.0)
    np.fill_diagonal(m, 1.0)
    return low + m * np.outer(sd, sd)


def test_poet_matches_direct_formula(spark):
    _, x = _returns(spark, n_inst=9, window=40)
    rng = np.random.default_rng(6)
    x = x + np.outer(rng.normal(0, 0.02, size=x.shape[0]), np.linspace(-1, 2, x.shape[1]))
    x -= x.mean(axis=0)
    rows = [(D(2024, 1, 31), f"I{j}", k, float(x[k, j])) for k in range(x.shape[0]) for j in range(x.shape[1])]
    df = spark.createDataFrame(rows, "asof date, instrument string, k int, x double")
    for method, thresh in (("soft", 0.5), ("hard", 0.3)):
        want = _poet_direct(x, 2, thresh, method)
        got = risk.poet(df, window=x.shape[0], n_factors=2, thresh=thresh, method=method, block_size=4).toPandas()
        assert len(got) == x.shape[1] * (x.shape[1] + 1) // 2
        for r in got.itertuples():
            assert abs(r.cov - want[int(r.i[1:]), int(r.j[1:])]) < 1e-10


ESTIMATES = {
    "constant_correlation": lambda df, t: risk.ledoit_wolf_constant_correlation(risk.pair_moments(df, t), t),
    "poet": lambda df, t: risk.poet(df, t),
    "oas": lambda df, t: risk.oas(risk.pair_covariance(df, t), t),
    "identity": lambda df, t: risk.ledoit_wolf(risk.pair_covariance(df, t), df, t),
}


@pytest.mark.parametrize("name", ESTIMATES)
def test_pairs_are_neither_stored_nor_exchanged(spark, monkeypatch, name):
    df, x = _returns(spark, n_inst=40)
    stored = []

    def watched(rows):
        kept = materialize(rows)
        stored.append(kept.count())
        return kept

    monkeypatch.setattr(risk, "materialize", watched)
    got = ESTIMATES[name](df, x.shape[0])
    assert got.count() == 40 * 41 // 2
    assert max(stored, default=0) <= 40
    # A join of pairs with rows per instrument would exchange them, unless the instruments happen to be few.
    small = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = got.select("*")._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", small)
    assert "SortMergeJoin" not in plan[: plan.index("FlatMapGroupsIn")]


def test_a_window_is_one_row(spark):
    changes = [("A", t, float(t * t)) for t in range(6)] + [("B", t, float(t)) for t in range(1, 6)] + [("C", t, 1.0) for t in range(4)]
    changes = spark.createDataFrame(changes, "instrument string, t int, change double")
    dates = spark.createDataFrame([(D(2024, 1, 31), 3), (D(2024, 2, 29), 5)], "asof date, asof_t int")
    got = {(r.asof.month, r.instrument): r.x for r in risk.window_returns(changes, dates, 4).collect()}
    assert got == {(1, "A"): [5.5, 0.5, -2.5, -3.5], (1, "C"): [0.0] * 4, (2, "A"): [11.5, 2.5, -4.5, -9.5], (2, "B"): [1.5, 0.5, -0.5, -1.5]}


def test_weights_of_a_whole_market_need_no_covariance_matrix(spark):
    # Made-up returns of 3,000 names, whose covariance matrix would take 72 MB and minutes to solve.
    x = np.random.default_rng(4).normal(0, 0.02, size=(3000, 20))
    names = [f"N{i:04}" for i in range(len(x))]
    group = pd.DataFrame({"model": "m", "trade_date": D(2024, 2, 1), "instrument": names, "r": list(x)})
    out = risk._weights_group(group, 20, 1.0, 1e-8).set_index(["method", "instrument"])["weight"]
    w = out["risk_parity"].loc[names].to_numpy()
    a = (x - x.mean(1)[:, None]) / np.sqrt(19)
    shares = w * (a @ (w @ a) + 1e-8 * w)
    assert abs(w.sum() - 1) < 1e-9 and np.allclose(shares, shares.mean(), rtol=1e-5)
