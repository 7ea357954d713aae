"""Backtests, research runs and order books on made-up rows, against plain calculations."""

from __future__ import annotations

import datetime
import math
import random
import tempfile

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from panelforge.operators import datasets, index_risk, models, pit, ticks
from panelforge.operators.common import calendar_index
from panelforge.plans import research
from tests.feeds import day, moment, trade_days

D = trade_days("2024-01-01", 12)


@pytest.mark.parametrize("fill", ["both", "forward", "none"])
def test_calendar_windows(spark, fill):
    r = random.Random(1)
    rows = [(s, t, float(t) if t % 5 else None) for s in "ab" for t in sorted(r.sample(range(20), 9))]
    df = spark.createDataFrame(rows, "s string, t int, v double")
    got = {(x["s"], x["t"]): x["x"] for x in datasets.calendar_windows(df, ["s"], F.array("v", F.lit(1.0)), 6, fill).collect()}
    for s, t, _ in rows:
        seen = {b: [v, 1.0] for a, b, v in rows if a == s and t - 6 < b <= t}
        want = []
        for k in range(t - 5, t + 1):
            before = [b for b in seen if b <= k]
            want.append(seen[k] if k in seen else seen[max(before)] if before and fill != "none" else seen[min(seen)] if fill == "both" else [None, None])
        assert got[s, t] == want


def test_penalised_models_meet_their_optimality_conditions(spark):
    rng = np.random.default_rng(5)
    x = rng.normal(size=(300, 4)) @ np.diag([1, 1, 2, 0.1])
    y, w = x @ np.array([0.5, 0.0, -0.2, 0.0]) + 0.1 * rng.normal(size=300), np.where(np.arange(300) % 2, 2.0, 1.0)
    df = spark.createDataFrame([(*map(float, a), float(b), float(c)) for a, b, c in zip(x, y, w)], "a double, b double, c double, d double, label double, w double")
    for scale in (1, 2):
        xtx, xty, total = models.weighted_moments(df, list("abcd"), F.col("w") * scale)
        assert np.allclose(xtx, scale * (x * w[:, None]).T @ x) and total == pytest.approx(scale * w.sum())
        b = models.ridge(xtx, xty, 3.0)
        assert np.allclose(xtx @ b - xty + 3.0 * b, 0, atol=1e-9)
        b = models.lasso(xtx, xty, total, 0.05)
        slope = (xty - xtx @ b) / total
        assert np.allclose(slope[b != 0], 0.05 * np.sign(b[b != 0])) and (np.abs(slope[b == 0]) <= 0.05).all() and 0 < (b == 0).sum() < 4


def test_valuation_as_known(spark):
    """A restated old quarter changes the sum from its publication on; unknown quarters leave it open."""
    days = trade_days("2024-01-01", 10)
    eps = [(202301, days[0], 1.0), (202302, days[0], 2.0), (202303, days[1], 3.0), (202304, days[3], 4.0), (202302, days[5], 20.0), (202301, days[7], None)]
    sales = [(202304, days[2], 30.0), (202204, days[4], 20.0), (202204, days[6], 0.0)]
    facts = [("A", f, p, d, v) for f, x in (("eps_q", eps), ("revenue_q", sales)) for p, d, v in x]
    cal = calendar_index(spark.createDataFrame([(d,) for d in days], "trade_date date"))
    closes = [("A", d, None if i == 4 else 10.0 + i) for i, d in enumerate(days)] + [("B", days[0], 1.0)]
    found = pit.valuation_factors(spark.createDataFrame(closes, "instrument string, trade_date date, close double"), spark.createDataFrame(facts, "instrument string, field string, period int, published date, value double"), cal)
    got = {(r["instrument"], r["trade_date"]): tuple(r)[2:] for r in found.collect()}
    assert got["B", days[0]] == (None,) * 4 and len(got) == 11
    assert [got["A", d][0] for d in days] == [202302, 202303, 202303] + [202304] * 7
    assert [got["A", d][1] for d in days] == [None] * 3 + [10.0] * 2 + [28.0] * 5
    assert got["A", days[4]][2] == 10.0 / 13 and got["A", days[5]][2] == 28.0 / 15
    assert [got["A", d][3] for d in days] == [None] * 4 + [0.5] * 2 + [None] * 4


def test_one_factor_shrinkage(spark):
    """The shared error, computed element by element from its definition, gives the same intensity."""
    rng = np.random.default_rng(8)
    x = rng.normal(size=(60, 5)) + rng.normal(size=(60, 1))
    x -= x.mean(axis=0)
    cov, alpha = index_risk.shrink_to_one_factor(x)
    days, n = x.shape
    m = x.mean(axis=1)
    s, b, v = x.T @ x / days, x.T @ m / days, (m @ m) / days
    target = np.array([[s[i, i] if i == j else b[i] * b[j] / v for j in range(n)] for i in range(n)])
    error = shared = 0.0
    for i in range(n):
        for j in range(n):
            noise = x[:, i] * x[:, j] - s[i, j]
            error += (noise**2).mean()
            if i == j:
                shared += (noise**2).mean()
                continue
            # First-order change of the target when day t weighs more.
            moves = (b[j] * v * x[:, i] * m + b[i] * v * x[:, j] * m - b[i] * b[j] * m * m) / v**2
            shared += (moves * noise).mean()
    want = np.clip((error - shared) / ((s - target) ** 2).sum() / days, 0, 1)
    assert 0 < want < 1 and alpha == pytest.approx(want) and np.allclose(cov, (1 - want) * s + want * target)


def test_index_members_without_history_stay(spark):
    changes = spark.createDataFrame([("A", t, 0.01 * (-1) ** t) for t in range(6)] + [("B", 5, 0.02), ("B", 4, float("nan")), ("B", 0, 9.0)], "instrument string, t int, change double")
    members = spark.createDataFrame([("I", x, 5) for x in "ABC"] + [("I", "D", 4), ("J", "A", 5)], "index_code string, instrument string, t int")
    found = index_risk.index_covariance(changes, members, spark.createDataFrame([(D[5], 5)], "asof date, asof_t int"), 4).collect()
    got = {(r["index_code"], r["i"], r["j"]): r for r in found}
    assert set(got) == {("I", a, b) for a, b in ("AA", "AB", "AC", "BB", "BC", "CC")} | {("J", "A", "A")}
    assert got["I", "A", "A"]["cov"] == pytest.approx(1e-4) and got["I", "B", "B"]["cov"] == pytest.approx(0.02**2 * 3 / 16)
    assert got["I", "C", "C"]["corr"] is None and got["J", "A", "A"]["alpha"] == 0 and got["J", "A", "A"]["corr"] == pytest.approx(1)


def test_book_levels(spark):
    at = lambda s: moment(f"2024-01-02T10:00:{s:02d}")
    rows = [
        ("A", at(1), [10.2, 10.4], [100, 300], [10.0, 9.8], [200, 400]), ("A", at(9), [10.3], [500], [10.1], [100]), ("A", at(9), [10.3], [500], [10.1], [100]),
        ("A", at(20), None, [9], [10.0], [9]), ("A", at(21), [], [], [10.0], [9]),
    ]
    found = ticks.book_levels(spark.createDataFrame(rows, "instrument string, ts timestamp_ntz, ask_px array<double>, ask_size array<long>, bid_px array<double>, bid_size array<long>"))
    got = {r["level"]: r for r in found.collect()}
    assert sorted(got) == list(range(1, 11))
    assert got[1]["spread"] == pytest.approx(0.4 / 20.4) and got[1]["mid"] == pytest.approx(1) and got[1]["ask_step"] == pytest.approx(0.4 / 20.2)
    assert got[2]["spread"] == pytest.approx(1.2 / 20.2) and got[2]["ask_share"] == pytest.approx(300 / 1600) and got[1]["ask_share"] == pytest.approx(300 / 1600)
    assert list(got[3])[3:] == [None] * 6


def test_research_run_stores_what_it_fitted(spark, sf0001):
    folder = tempfile.mkdtemp(prefix="run-")
    found = research.research_run(spark, sf0001, store=folder)
    scores = spark.read.parquet(f"{folder}/scores").toPandas()
    assert found.count() == scores["trade_date"].nunique() and scores["trade_date"].min() >= day("2023-07-01")
    for r in found.orderBy("trade_date").limit(40).collect():
        part = scores[scores["trade_date"] == r["trade_date"]].dropna()
        assert r["n"] == len(part)
        if r["ic"] is not None:
            assert r["ic"] == pytest.approx(part["score"].corr(part["label"])) and r["rank_ic"] == pytest.approx(part["score"].rank().corr(part["label"].rank()))
    stats = {r["feature"]: r for r in spark.read.parquet(f"{folder}/statistics").collect()}
    feats = research.all_features(spark, sf0001).where("trade_date <= '2022-12-31'").toPandas()
    for name, r in stats.items():
        median = feats[name].median()
        assert r["median"] == pytest.approx(median) and r["mad"] == pytest.approx((feats[name] - median).abs().median())
    assert spark.read.parquet(f"{folder}/summary").first()["ic_mean"] == pytest.approx(found.toPandas()["ic"].mean())
