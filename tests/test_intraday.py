"""Minute grids, resampling, day windows, daily links, book and event features, on small built tables."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from panelforge.operators import intraday

DAY = dt.date(2024, 12, 20)
T0 = dt.datetime(2024, 12, 20, 9, 30)


def _calendar(spark):
    return spark.createDataFrame([(dt.date(2024, 12, 19), 0), (DAY, 1)], "trade_date date, t int")


def _bars(spark, rows):
    """Minute bars: (instrument, minute offset from 09:30, close, volume); other prices equal the close."""
    data = [(i, T0 + dt.timedelta(minutes=m), c, c, c, c, c, v, 1) for i, m, c, v in rows]
    schema = "instrument string, bucket timestamp_ntz, open double, high double, low double, close double, vwap double, volume long, n_trades long"
    return spark.createDataFrame(data, schema)


def test_minute_grid_and_resample_emit_empty_buckets(spark):
    bars = _bars(spark, [("A", 0, 10.0, 5), ("A", 1, 11.0, 7), ("A", 7, 12.0, 1)])
    grid = intraday.minute_grid(bars, _calendar(spark))
    assert grid.count() == 240
    out = intraday.resample_time(grid, 5).orderBy("bucket").collect()
    assert len(out) == 48
    b0, b1, b2 = out[0], out[1], out[2]
    assert (b0.open, b0.close, b0.high, b0.low, b0.volume) == (10.0, 11.0, 11.0, 10.0, 12)
    assert (b1.open, b1.close, b1.volume) == (12.0, 12.0, 1)
    assert b2.volume is None and b2.close is None and b2.close_ffill == 12.0


def test_day_cumsum_and_day_last(spark):
    # 215 minutes after 09:30 is 13:05, after the lunch break.
    bars = _bars(spark, [("A", 0, 10.0, 5), ("A", 10, 11.0, 7), ("A", 45, 12.0, 1), ("A", 215, 13.0, 2)])
    grid = intraday.minute_grid(bars, _calendar(spark))
    cum = intraday.day_cumsum(grid, "volume", "09:30", "10:00").orderBy("idx").toPandas()
    assert cum.cum_volume.iloc[0] == 5 and cum.cum_volume.iloc[10] == 12 and cum.cum_volume.iloc[30] == 12
    assert cum.cum_volume.iloc[31] == 0 and cum.cum_volume.iloc[45] == 0
    last = intraday.day_last(grid, "close").select("day_last_close").distinct().collect()
    assert [r.day_last_close for r in last] == [13.0]


def test_adjust_intraday_scales_to_daily_close(spark):
    bars = _bars(spark, [("A", 0, 10.0, 100), ("A", 5, 20.0, 50), ("B", 0, 5.0, 10)])
    grid = intraday.minute_grid(bars, _calendar(spark))
    daily = spark.createDataFrame([("A", DAY, 40.0, 1000.0), ("B", DAY, 5.0, 0.0)], "instrument string, trade_date date, adj_close double, adj_volume double")
    out = intraday.adjust_intraday(grid, daily).where("close is not null").toPandas().set_index(["instrument", "idx"])
    assert out.loc[("A", 0), "factor"] == 2.0 and out.loc[("A", 0), "close"] == 20.0 and out.loc[("A", 5), "volume"] == 25.0
    assert bool(out.loc[("B", 0), "paused"]) and not bool(out.loc[("A", 0), "paused"])


def test_fill_missing_intraday_adds_empty_days(spark):
    daily = spark.createDataFrame([("A", DAY), ("B", DAY), ("B", dt.date(2024, 12, 1))], "instrument string, trade_date date")
    minute_days = spark.createDataFrame([("A", DAY)], "instrument string, trade_date date")
    out = intraday.fill_missing_intraday(daily, minute_days, _calendar(spark))
    pdf = out.toPandas()
    assert set(pdf.instrument) == {"B"} and len(pdf) == 240 and pdf.close.isna().all()


def test_ts_rolling_time_matches_brute_force(spark):
    rng = np.random.default_rng(5)
    offs = np.sort(rng.integers(0, 20_000_000, size=60))  # microseconds after 09:30
    offs[5] = offs[4]  # two trades sharing a timestamp
    rows = [(k, "A", T0 + dt.timedelta(microseconds=int(o)), "T", float(rng.normal(10, 1)), int(rng.integers(1, 100))) for k, o in enumerate(offs)]
    ev = spark.createDataFrame(rows, "tick_id long, instrument string, ts timestamp_ntz, kind string, price double, size long")
    got = intraday.ts_rolling_time(ev, 3).toPandas().set_index("tick_id")
    # Chunks of 5 s: most frames straddle a chunk border and need the halo.
    small = intraday.ts_rolling_time(ev, 3, chunk_seconds=5).toPandas().set_index("tick_id")
    assert len(got) == len(small) == len(rows)
    for k, o in enumerate(offs):
        assert math.isclose(small.loc[k, "price_mean_3s"], got.loc[k, "price_mean_3s"], rel_tol=1e-12)
        inside = [r for r in rows if o - 3_000_000 < offs[r[0]] <= o]
        assert math.isclose(got.loc[k, "price_mean_3s"], np.mean([r[4] for r in inside]), rel_tol=1e-12)
        assert got.loc[k, "size_sum_3s"] == sum(r[5] for r in inside)


def test_book_intensity_shares_match_brute_force(spark):
    rng = np.random.default_rng(11)
    rows = []
    for k in range(300):
        sec = int(rng.integers(0, 1200))
        ts = T0 + dt.timedelta(seconds=sec, microseconds=int(rng.integers(0, 999_999)))
        side = [None, "B", "S"][int(rng.integers(0, 3))]
        rows.append((k, "A", ts, ["T", "O", "C"][int(rng.integers(0, 3))], side))
    ev = spark.createDataFrame(rows, "tick_id long, instrument string, ts timestamp_ntz, kind string, side string")
    got = intraday.book_intensity(ev, 10, 900).toPandas()
    pdf = pd.DataFrame(rows, columns=["id", "i", "ts", "kind", "side"])
    pdf["sec"] = (pdf.ts - pd.Timestamp("2024-12-20")).dt.total_seconds().astype(int)
    for r in got.sample(40, random_state=1).itertuples():
        for s, label in ((10, "short"), (900, "long")):
            w = pdf[(pdf.sec > r.sec - s) & (pdf.sec <= r.sec)]
            assert math.isclose(getattr(r, f"buy_share_{label}"), (w.side == "B").mean(), rel_tol=1e-12)
            assert math.isclose(getattr(r, f"trade_share_{label}"), (w.kind == "T").mean(), rel_tol=1e-12)


def test_norm_pooled_matches_numpy(spark):
    rows = [("A", DAY, i, float(10 + i), float(11 + i), None if i == 3 else float(9 + i), float(10 + i), float(10 + i), 100 * i) for i in range(8)]
    df = spark.createDataFrame(rows, "instrument string, trade_date date, idx int, open double, high double, low double, close double, vwap double, volume long")
    out = intraday.norm_pooled(df).orderBy("idx").toPandas()
    prices = np.array([v for r in rows for v in r[3:8] if v is not None])
    m = prices.mean()
    sd = np.abs(prices - m).std()
    assert np.allclose(out.open.to_numpy(), ((np.array([r[3] for r in rows]) - m) / sd).astype(np.float32), rtol=1e-6)
    vols = np.log1p(np.array([r[8] for r in rows], dtype=float))
    want = (vols - vols.mean()) / np.abs(vols - vols.mean()).std()
    assert np.allclose(out.volume.to_numpy(), want.astype(np.float32), rtol=1e-5)
    assert out.low.isna().sum() == 1


def test_day_vectors_shape_and_previous_day(spark):
    rows = []
    for d, base in ((dt.date(2024, 12, 19), 1.0), (DAY, 2.0)):
        for idx in range(240):
            rows.append(("A", d, idx, base, base, base, base + idx, base, float(idx)))
    df = spark.createDataFrame(rows, "instrument string, trade_date date, idx int, open double, high double, low double, close double, vwap double, volume double")
    out = {r.trade_date: r.vector for r in intraday.day_vectors(df).collect()}
    v = out[DAY]
    assert len(v) == 12 and all(len(x) == 240 for x in v)
    assert v[3][5] == 1.0 + 5 and v[9][5] == 2.0 + 5
    assert out[dt.date(2024, 12, 19)][0] is None


def test_factors_quotes_fill_and_guard(spark):
    d0, d1 = dt.date(2024, 12, 19), DAY
    cal = _calendar(spark)
    bars = _bars(spark, [("A", 0, 10.0, 100), ("A", 3, 11.0, 50)]).unionByName(
        spark.createDataFrame(
            [("A", dt.datetime(2024, 12, 19, 9, 30), 9.0, 9.0, 9.0, 9.0, 9.0, 10, 1)],
            "instrument string, bucket timestamp_ntz, open double, high double, low double, close double, vwap double, volume long, n_trades long",
        )
    )
    grid = intraday.minute_grid(bars, cal)
    quotes = spark.createDataFrame(
        [("A", T0, 9.9, 10.1, 300, 200), ("A", T0 + dt.timedelta(minutes=2), 10.9, 11.1, 0, 400)],
        "instrument string, bucket timestamp_ntz, bid1 double, ask1 double, bid_size1 long, ask_size1 long",
    )
    # The previous close of DAY is 0: every ratio to it must come out missing, not infinite.
    daily = spark.createDataFrame([("A", d0, 0.0, 10.0), ("A", d1, 11.0, 150.0)], "instrument string, trade_date date, adj_close double, adj_volume double")
    out = intraday.factors_quotes(grid, quotes, daily).where(F.col("trade_date") == d1).orderBy("idx").toPandas()
    assert out.bid_0.isna().all() and out.close_0.isna().all()
    # Depth is forward-filled: minute 1 still shows the 09:30 quote; the mean minute volume of the day before is 10 / 240.
    assert math.isclose(out.bid_size_0.iloc[1], 300 / (10 / 240))
    assert out.bid_size_0.iloc[2] == 0.0 and math.isclose(out.ask_size_0.iloc[5], 400 / (10 / 240))


def test_daily_rows_without_minutes_stay(spark):
    grid = intraday.minute_grid(_bars(spark, [("A", 0, 10.0, 5)]), _calendar(spark))
    daily = spark.createDataFrame([("A", DAY, 1.0), ("A", dt.date(2024, 12, 19), 2.0), ("B", DAY, 3.0)], "instrument string, trade_date date, adj_close double")
    found = {(r["instrument"], r["trade_date"]): r["close_m00"] for r in intraday.join_multi_frequency(grid, daily, 120).collect()}
    assert found == {("A", DAY): 10.0, ("A", dt.date(2024, 12, 19)): None, ("B", DAY): None}


def test_greatest_of_repeated_snapshots_counts(spark):
    at = lambda s: T0 + dt.timedelta(seconds=s)
    rows = [("A", at(0), [10.0], [1], [9.0], [1]), ("A", at(3), [12.0], [5], [9.0], [1]), ("A", at(3), [11.0], [9], [9.0], [1])]
    for data in (rows, rows[::-1]):
        r = intraday.book_derivatives(spark.createDataFrame(data, "instrument string, ts timestamp_ntz, ask_px array<double>, ask_size array<long>, bid_px array<double>, bid_size array<long>")).first()
        assert (r["d_mid"], r["d_spread"], r["d_ask_size"]) == (1.0, 2.0, 4.0)


def test_previous_day_s_minutes_need_the_previous_trading_day(spark):
    """After a day without ticks there is no minute of the day before, and no other day takes its place."""
    days = [dt.date(2024, 12, d) for d in (16, 17, 18, 19)]
    calendar = spark.createDataFrame([(d, i) for i, d in enumerate(days)], "trade_date date, t int")
    data = [("A", dt.datetime.combine(d, dt.time(9, 30)), *[c] * 5, 1, 1) for d, c in ((days[0], 10.0), (days[1], 12.0), (days[3], 15.0))]
    bars = spark.createDataFrame(data, "instrument string, bucket timestamp_ntz, open double, high double, low double, close double, vwap double, volume long, n_trades long")
    daily = spark.createDataFrame([("A", d, i, 10.0 + i) for i, d in enumerate(days)], "instrument string, trade_date date, t int, adj_close double")
    found = {r["trade_date"]: (r["close_0"], r["close_1d"]) for r in intraday.factors_intraday(intraday.minute_grid(bars, calendar), daily).where("idx = 0").collect()}
    assert found == {days[0]: (None, None), days[1]: (1.2, None), days[3]: (15 / 12, None)}
