"""Factor premia and drift, features as known, peers and replayed orders on made-up rows, against plain calculations."""

from __future__ import annotations

import datetime
import math
import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from panelforge.operators import peers, premia, replay
from panelforge.operators.common import calendar_index, materialize
from panelforge.operators.factors import compute_features
from panelforge.plans.daily import calendar
from panelforge.sources.tables import read_table
from tests.feeds import DAY, moment, trade_days

D = trade_days("2024-01-01", 12)
NAN = float("nan")


def test_premia_match_least_squares(spark):
    r, rows = np.random.default_rng(1), []
    for d, n in zip(D, (4, 5, 30, 31, 30, 0)):
        for i in range(n):
            a, b = float(r.integers(0, 9)), float(r.normal())
            # On the fifth date both factors have the same ranks.
            rows.append((d, a, 3 * a + 1 if d == D[4] else b, 100 + a * 0.2 + float(r.normal())))
    rows += [(D[2], NAN, 1.0, 1.0), (D[2], 1.0, None, 1.0), (D[2], 1.0, 1.0, float("inf")), (D[3], float("-inf"), 1.0, 1.0)]
    table = spark.createDataFrame(rows, "trade_date date, a double, b double, label double")
    daily = premia.daily_premia(table, ["a", "b"])
    frame, want = pd.DataFrame(rows, columns=["d", "a", "b", "label"]), {}
    for d in D[:4]:
        x = frame[(frame["d"] == d) & np.isfinite(frame[["a", "b", "label"]].astype(float)).all(axis=1)]
        ranked = (x[["a", "b"]].rank(pct=True) - 0.5) * 3.46
        want[d] = np.linalg.lstsq(np.column_stack([np.ones(len(x)), ranked]), x["label"].astype(float), rcond=None)[0][1:]
    got = {x["trade_date"]: (x["a"], x["b"]) for x in daily.collect()}
    assert got.keys() == want.keys()
    for d in D[:4]:
        assert got[d] == pytest.approx(tuple(want[d]), rel=1e-9)
    found = {x["factor"]: x for x in premia.factor_premia(daily.where(F.col("trade_date") > D[1]), ["a", "b"]).collect()}
    a = np.array([want[D[2]][0], want[D[3]][0]])
    assert (found["a"]["premium"], found["a"]["t_stat"], found["a"]["n_days"]) == pytest.approx((a.mean(), a.mean() / (a.std(ddof=1) / math.sqrt(2)), 2))
    none = premia.factor_premia(daily.where("false"), ["a", "b"]).collect()
    assert [tuple(x) for x in none] == [("a", None, None, None, 0), ("b", None, None, None, 0)]


@pytest.mark.parametrize("block_size", [256, 3])
def test_peers_match_pairwise_correlation(spark, block_size):
    r = np.random.default_rng(3)
    x = pd.DataFrame(r.normal(size=(30, 9)) + r.normal(size=(30, 1)), columns=list("ABCDEFGHI"))
    x["B"], x["C"] = x["A"], 0.5
    x = x.mask(r.random(x.shape) < 0.2)
    x.loc[5:, "I"] = np.nan
    rows = [(c, t, None if math.isnan(v) else float(v)) for c in x for t, v in enumerate(x[c])] + [("A", 30, 99.0), ("A", -1, NAN)]
    changes = spark.createDataFrame(rows, "instrument string, t int, change double")
    found = peers.peer_graph(changes, spark.createDataFrame([(D[0], 29)], "asof date, asof_t int"), 3, 30, 15, block_size).toPandas()
    corr = x.drop(columns=["C", "I"]).corr(min_periods=15)
    assert set(found["instrument"]) == set(corr)
    for name, rows in found.groupby("instrument"):
        best = corr[name].drop(name).dropna().sort_values(ascending=False)[:3]
        rows = rows.sort_values("place")
        assert rows["place"].tolist() == list(range(1, len(best) + 1))
        assert rows["corr"].to_numpy() == pytest.approx(best.to_numpy(), abs=1e-9)
        assert rows["n_days"].tolist() == [int((x[name].notna() & x[p].notna()).sum()) for p in rows["peer"]]


def test_dates_of_a_period_share_their_returns(spark, monkeypatch):
    x = pd.DataFrame(np.random.default_rng(8).normal(size=(40, 7)), columns=list("ABCDEFG"))
    changes = spark.createDataFrame([(c, t, float(v)) for c in x for t, v in enumerate(x[c])], "instrument string, t int, change double")
    stored = []

    def watched(rows):
        kept = materialize(rows)
        stored.append(kept.agg(F.sum(F.size("r"))).first()[0] if "r" in kept.columns else 0)
        return kept

    monkeypatch.setattr(peers, "materialize", watched)
    monkeypatch.setattr(peers, "STRIP", 2, raising=False)
    dates = spark.createDataFrame([(D[0] + DAY * t, t) for t in range(29, 39)], "asof date, asof_t int")
    found = peers.peer_graph(changes, dates, 2, 30, 15, 3).toPandas().set_index(["asof", "instrument", "place"])
    assert len(found) == 10 * 7 * 2
    for t in range(29, 39):
        corr = x[t - 29 : t + 1].corr()
        for name in x:
            best = corr[name].drop(name).sort_values(ascending=False)[:2]
            assert [found.loc[(D[0] + DAY * t, name, place), "peer"] for place in (1, 2)] == list(best.index)
    assert sum(stored) <= x.size


def test_replayed_orders_match_a_plain_loop(spark):
    r = random.Random(5)
    minutes = [moment(f"{d}T00:00:00") + datetime.timedelta(minutes=m) for d in D[:2] for m in (*range(570, 690), *range(780, 900))]
    bars = {m: (round(10 + r.random(), 2), r.choice([500, 3000, 9000, 40_000])) for m in minutes if r.random() < 0.7}
    # Trades outside the session take no part.
    rows = [("A", m, p, v) for m, (p, v) in [*bars.items(), (moment(f"{D[0]}T12:00:00"), (99.0, 10**6)), (moment(f"{D[0]}T15:00:00"), (99.0, 10**6))]]
    spans = [("09:30:00", "10:00:00"), ("11:20:00", "13:10:00"), ("09:30:30", "09:35:01"), ("08:00:00", "16:00:00"), ("12:00:00", "12:30:00"), ("14:00:00", "14:00:00"), ("14:00:00", "13:00:00")]
    orders = [(i, "A", i % 2, r.choice([0.0, 150.0, 2050.0, 10_000.0, 90_000.0, NAN]), moment(f"{D[0]}T{a}"), moment(f"{D[0]}T{b}")) for i, (a, b) in enumerate(spans * 6)]
    orders += [(90, "A", 1, 50_000.0, moment(f"{D[0]}T14:50:00"), moment(f"{D[1]}T09:40:00")), (91, "B", 0, 500.0, minutes[0], minutes[9])]
    table = spark.createDataFrame(orders, "order_id long, instrument string, direction int, amount double, start_time timestamp_ntz, end_time timestamp_ntz")
    days = calendar_index(spark.createDataFrame([(d,) for d in D], "trade_date date"))
    steps = replay.order_steps(table, spark.createDataFrame(rows, "instrument string, bucket timestamp_ntz, close double, volume long"), days)
    got = {(x["order_id"], x["method"]): tuple(x)[2:] for x in replay.replay_results(replay.replay_orders(steps)).collect()}
    assert len(got) == 2 * len(orders)
    for i, name, side, amount, start, end in orders:
        amount = 0.0 if math.isnan(amount) else amount
        window = [m for m in minutes if start <= m < end]
        prices = [bars[m][0] for m in window if m in bars and name == "A"]
        base = sum(prices) / len(prices) if prices else None
        for method in ("fast", "twap"):
            filled, value, last = 0.0, 0.0, None
            for k, m in enumerate(window, 1):
                left = amount - filled
                want = left if method == "fast" or k == len(window) else min(left, 100 * round((amount * k / len(window) - filled) / 100))
                if m not in bars or name != "A" or want <= 0:
                    continue
                dealt = math.floor((min(want, 0.1 * bars[m][1]) + 0.1) / 100) * 100
                if dealt:
                    filled, value, last = filled + dealt, value + dealt * bars[m][0], m
            price = value / filled if filled else None
            gain = (1 - 2 * side) * (price / base - 1) if filled else None
            assert got[i, method] == (pytest.approx(filled), pytest.approx(filled / amount) if amount else None, price and pytest.approx(price), base and pytest.approx(base), None if gain is None else pytest.approx(gain, abs=1e-12), last), (i, method)
