"""Performance reports, holdings changes, target weights, schedules and shrinkage against direct computations."""

from __future__ import annotations

import datetime

import numpy as np
import pandas as pd

from panelforge.operators import performance, risk, tracking
from panelforge.plans import performance as jobs
from panelforge.plans import scans as scan_jobs
from panelforge.plans import signals as signal_jobs

D0 = datetime.date(2024, 3, 1)


def _day(i: int) -> datetime.date:
    return D0 + datetime.timedelta(days=i)


def _soft_topk_loop(cur: dict, scores: dict, topk: int, max_sold: float) -> dict:
    """The first-fill rule as a direct loop, best-ranked names first."""
    top = sorted(scores, key=lambda n: (-scores[n], n))[:topk]
    if not cur:
        return {n: 1 / topk for n in top}
    final = dict(cur)
    freed = 0.0
    for n in list(final):
        if n not in top:
            sw = min(max_sold, final[n])
            freed += sw
            final[n] -= sw
    for n in top:
        add = min(max(1 / topk - final.get(n, 0.0), 0.0), freed)
        final[n] = final.get(n, 0.0) + add
        freed -= add
    return {n: w for n, w in final.items() if w > 0}


def test_soft_topk_first_fill_matches_a_direct_loop(spark):
    """Made-up books and scores for the test."""
    books = {
        ("P1", _day(0)): {"A": 0.5, "B": 0.3, "C": 0.2},
        ("P1", _day(1)): {"A": 0.1, "D": 0.6},
        ("P2", _day(0)): {"E": 0.9},
    }
    scores = {_day(0): {"A": 3.0, "B": -1.0, "C": 2.0, "D": 0.5, "E": 1.0}, _day(1): {"A": 1.0, "B": 2.0, "C": 3.0, "D": -2.0, "E": 0.0}}
    cur = spark.createDataFrame(
        [(p, d, n, w) for (p, d), b in books.items() for n, w in b.items()], "portfolio string, trade_date date, instrument string, weight double"
    )
    sc = spark.createDataFrame([(d, n, s) for d, m in scores.items() for n, s in m.items()], "trade_date date, instrument string, score double")
    for max_sold in (1.0, 0.2):
        got = performance.soft_topk_weights(cur, sc, topk=2, max_sold_weight=max_sold).toPandas()
        for (p, d), b in books.items():
            want = _soft_topk_loop(b, scores[d], 2, max_sold)
            have = got[(got.portfolio == p) & (got.trade_date == d)].set_index("instrument").target.to_dict()
            assert set(have) == set(want)
            for n in want:
                assert abs(have[n] - want[n]) < 1e-12


def test_twap_slices_are_whole_lots_that_add_up(spark):
    """Made-up parent orders for the test, one of them crossing the lunch break."""
    rows = [
        (1, "P", "X", _day(0), 1, 12345.0, datetime.datetime(2024, 3, 1, 10, 0), datetime.datetime(2024, 3, 1, 10, 7)),
        (2, "P", "Y", _day(0), 0, 1000.0, datetime.datetime(2024, 3, 1, 11, 25), datetime.datetime(2024, 3, 1, 13, 5)),
    ]
    orders = spark.createDataFrame(
        rows, "order_id long, portfolio string, instrument string, trade_date date, direction int, amount double, start_time timestamp, end_time timestamp"
    )
    got = performance.twap_schedule(orders).toPandas()
    for oid, amount, n in ((1, 12345.0, 7), (2, 1000.0, 10)):
        g = got[got.order_id == oid].sort_values("minute")
        assert len(g) == n
        assert abs(g.planned.sum() - amount) < 1e-9
        assert (g.planned.iloc[:-1] % 100 == 0).all()


def test_position_changes_mark_buys_holds_and_sells(spark):
    cal = spark.createDataFrame([(_day(i), i) for i in range(4)], "trade_date date, t int")
    held = spark.createDataFrame(
        [("P", _day(0), "A"), ("P", _day(1), "A"), ("P", _day(1), "B"), ("P", _day(2), "B")], "portfolio string, trade_date date, instrument string"
    )
    got = {(r.trade_date, r.instrument): r.status for r in performance.position_changes(held, cal, "portfolio").collect()}
    assert got == {
        (_day(0), "A"): 1,
        (_day(1), "A"): 0,
        (_day(1), "B"): 1,
        (_day(2), "A"): -1,
        (_day(2), "B"): 0,
        (_day(3), "B"): -1,
    }


def test_ratios_and_alpha_beta(spark):
    rng = np.random.default_rng(1)
    b = rng.normal(0, 0.01, 60)
    r = 0.0004 + 1.2 * b + rng.normal(0, 0.002, 60)
    series = spark.createDataFrame([("P", _day(i), float(r[i])) for i in range(60)], "portfolio string, trade_date date, return double")
    bench = spark.createDataFrame([(_day(i), float(b[i])) for i in range(60)], "trade_date date, return double")
    ab = performance.alpha_beta(series, bench).first()
    beta, alpha = np.polyfit(b, r, 1)
    assert abs(ab.beta - beta) < 1e-9 and abs(ab.alpha - alpha) < 1e-9
    above = performance.alpha_beta(series, bench, risk_free=0.0002).first()
    assert above.beta == ab.beta and abs(above.alpha - np.polyfit(b - 0.0002, r - 0.0002, 1)[1]) < 1e-9
    rr = performance.return_ratios(series).first()
    assert abs(rr.compound_annual - (np.prod(1 + r) ** (250 / 60) - 1)) < 1e-9
    assert abs(rr.simple_annual - r.mean() * 250) < 1e-12


def test_benchmark_bins_put_the_best_in_bin_one(spark):
    vals = spark.createDataFrame([(f"N{i}", _day(0), float(i)) for i in range(20)], "instrument string, trade_date date, score double")
    members = spark.createDataFrame([(f"N{i}", _day(0)) for i in range(0, 20, 2)], "instrument string, trade_date date")
    got = performance.benchmark_bins(vals, members, "score", bins=5).toPandas().set_index("instrument").bin
    member_scores = np.arange(0, 20, 2.0)
    edges = np.quantile(member_scores, [0.2, 0.4, 0.6, 0.8])
    for i in range(20):
        assert got[f"N{i}"] == 1 + int((edges > i).sum())


def test_oas_intensity_matches_numpy(spark):
    rng = np.random.default_rng(5)
    n, p = 30, 4
    x = rng.normal(size=(n, p))
    x = x - x.mean(axis=0)
    s = x.T @ x / n
    rows = [(_day(0), f"I{i}", f"I{j}", float(s[i, j])) for i in range(p) for j in range(i, p)]
    pairs = spark.createDataFrame(rows, "asof date, i string, j string, cov double")
    got = risk.oas(pairs, n).toPandas()
    tr_s2, tr2 = (s**2).sum(), np.trace(s) ** 2
    alpha = (1 - 2 / p) * (tr_s2 + tr2) / ((n + 1 - 2 / p) * (tr_s2 + tr2 / p))
    assert abs(got.alpha.iloc[0] - alpha) < 1e-12
    want = (1 - alpha) * s + alpha * np.trace(s) / p * np.eye(p)
    for r in got.itertuples():
        assert abs(r.cov - want[int(r.i[1:]), int(r.j[1:])]) < 1e-12
    pub = risk.oas(pairs, n, published=True).toPandas().alpha.iloc[0]
    assert abs(pub - min(((1 - 2 / p) * tr_s2 + tr2) / ((n + 1 - 2 / p) * (tr_s2 - tr2 / p)), 1.0)) < 1e-12


def test_oas_intensity_needs_no_pass_over_the_pairs(spark):
    days, rng = 12, np.random.default_rng(6)
    x = rng.normal(size=(5, days))
    x = x - x.mean(axis=1, keepdims=True)
    centred = spark.createDataFrame([(_day(0), f"I{i}", v.tolist()) for i, v in enumerate(x)], "asof date, instrument string, x array<double>")
    pairs = risk.pair_covariance(centred, days)
    want = risk.oas(pairs, days).first().alpha
    one = risk.oas(pairs.where("i = 'I1' and j = 'I3'"), days, centred=centred).collect()
    assert len(one) == 1 and abs(one[0].alpha - want) < 1e-12


def test_portfolio_returns_add_fees_back(spark):
    value = spark.createDataFrame(
        [("P", _day(0), 100.0), ("P", _day(1), 103.0), ("P", _day(2), 101.0)], "portfolio string, trade_date date, total double"
    )
    trades = spark.createDataFrame([("P", _day(1), 50.0, 1.0)], "portfolio string, trade_date date, traded_value double, fee double")
    got = performance.portfolio_returns(value, trades).toPandas().sort_values("trade_date")
    assert pd.isna(got["return"].iloc[0])
    assert abs(got["return"].iloc[1] - 0.04) < 1e-12 and abs(got.turnover.iloc[1] - 0.5) < 1e-12
    assert abs(got["return"].iloc[2] - (-2.0 / 103.0)) < 1e-12


def test_returns_are_over_the_starting_cash_and_the_ledger(spark):
    value = spark.createDataFrame([("P", _day(0), -5.0), ("P", _day(1), 5.0)], "portfolio string, trade_date date, total double")
    trades = spark.createDataFrame([], "portfolio string, trade_date date, traded_value double, fee double")
    got = performance.portfolio_returns(value, trades, starting_cash=105.0).toPandas().sort_values("trade_date")
    assert got.total.tolist() == [100.0, 110.0]
    assert abs(got["return"].iloc[1] - 0.1) < 1e-12


def test_every_model_gets_its_own_weights_bins_and_tracking_inputs(spark):
    d = _day(0)
    rows = {"m1": {"A": 3.0, "B": 2.0, "C": 1.0}, "m2": {"A": 1.0, "B": 2.0, "C": 3.0}}
    scores = spark.createDataFrame(
        [(m, d, i, s) for m, one in rows.items() for i, s in one.items()], "model string, trade_date date, instrument string, score double"
    )
    book = spark.createDataFrame([("P", d, "B", 1.0)], "portfolio string, trade_date date, instrument string, weight double")
    members = spark.createDataFrame([(i, d) for i in "ABC"], "instrument string, trade_date date")
    bench = spark.createDataFrame([(d, "A", 60.0), (d, "B", 40.0)], "trade_date date, instrument string, weight double")
    tradable = members.selectExpr("*", "true as tradable")
    black = members.select("instrument").limit(0)
    targets = performance.soft_topk_weights(book, scores, 1, by=["model"])
    bins = performance.benchmark_bins(scores, members, "score", 3, by=["model"])
    inputs = tracking.index_tracking_inputs(bench, scores, tradable, black, by=["model"])
    assert {(r.model, r.instrument, r.target) for r in targets.collect()} == {("m1", "A", 1.0), ("m2", "C", 1.0)}
    for m, one in rows.items():
        alone = scores.where(f"model = '{m}'").drop("model")
        for every, single in (
            (bins, performance.benchmark_bins(alone, members, "score", 3)),
            (inputs, tracking.index_tracking_inputs(bench, alone, tradable, black)),
        ):
            assert sorted(every.where(f"model = '{m}'").select(single.columns).collect()) == sorted(single.collect())


def test_active_risk_per_model_matches_the_quadratic_form(spark):
    d = _day(0)
    expo, var, spec = {"A": 1.0, "B": -0.5}, 0.04, {"A": 0.1, "B": 0.2}
    model = spark.createDataFrame(
        [(d, "exposure", i, "f", None, e) for i, e in expo.items()]
        + [(d, "specific_risk", i, None, None, e) for i, e in spec.items()]
        + [(d, "factor_cov", None, "f", "f", var)],
        "trade_date date, kind string, instrument string, i string, j string, value double",
    )
    schema = "model string, trade_date date, instrument string, weight double"
    books = {"m1": {"A": 1.0}, "m2": {"A": 0.5, "B": 0.5}}
    weights = spark.createDataFrame([(m, d, i, w) for m, b in books.items() for i, w in b.items()], schema)
    bench = spark.createDataFrame([(m, d, i, 0.5) for m in books for i in "AB"], schema)
    got = {r.model: r.tracking_var for r in risk.active_risk(weights, bench, model, by=["model"]).collect()}
    for m, b in books.items():
        x = {i: b.get(i, 0.0) - 0.5 for i in "AB"}
        want = sum(x[i] * expo[i] for i in x) ** 2 * var + sum((x[i] * spec[i]) ** 2 for i in x)
        assert abs(got[m] - want) < 1e-12


def test_volatility_schedule_follows_the_closed_form(spark):
    start = datetime.datetime.combine(_day(0), datetime.time(9, 30))
    orders = spark.createDataFrame(
        [("o", "P", "A", _day(0), 1, 1e6, start, start + datetime.timedelta(minutes=4))],
        "order_id string, portfolio string, instrument string, trade_date date, direction int, amount double, start_time timestamp, end_time timestamp",
    )
    vol = spark.createDataFrame([("A", _day(0), 0.5)], "instrument string, trade_date date, vol double")
    got = performance.volatility_schedule(orders, vol, 1e-6, 2.5e-6, unit=1).toPandas().sort_values("minute").planned.to_numpy()
    k = np.arccosh(1 + 0.4 * 0.25 / 2)
    left = 1e6 * np.sinh(k * np.arange(4, -1, -1)) / np.sinh(k * 4)
    assert np.abs(got - -np.diff(left)).max() <= 1 and got.sum() == 1e6


def test_reports_cover_all_models_and_have_capital(spark, sf0001):
    models = {r[0] for r in spark.read.parquet(f"{sf0001}/model_scores.parquet").select("model").distinct().collect()}
    assert len(models) > 1
    for job in (jobs.soft_topk_weights, jobs.benchmark_bins, jobs.active_risk, signal_jobs.rebalance_orders, scan_jobs.index_tracking_inputs):
        assert models <= {r[0] for r in job(spark, sf0001).select("model").distinct().collect()}, job.__name__
    returns = jobs.portfolio_returns(spark, sf0001)
    assert returns.where("total <= 0 or abs(return) > 0.2").isEmpty()
