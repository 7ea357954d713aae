"""Readers, slices, source joins, calendar sampling, profiles and tracking inputs on small built tables."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from panelforge.operators import quality, reshape, tracking
from panelforge.operators.universe import flags_to_spans
from panelforge.sources import scans

D = dt.date


def _calendar(spark, days):
    rows = [(d, i) for i, d in enumerate(days)]
    return spark.createDataFrame(rows, "trade_date date, t int")


def test_scan_calendar_snaps_range_to_trading_days(spark):
    cal = _calendar(spark, [D(2024, 1, 2), D(2024, 1, 3), D(2024, 1, 5), D(2024, 1, 8)])
    # 2024-01-04 is a holiday here: the start snaps forward, the end (Sunday 7th) back.
    got = [r.trade_date for r in scans.scan_calendar(cal, "2024-01-04", "2024-01-07").orderBy("t").collect()]
    assert got == [D(2024, 1, 5)]


def test_scan_universe_clips_drops_and_filters(spark):
    spans = spark.createDataFrame(
        [
            ("IDX300", "SH600001", D(2023, 1, 1), D(2024, 6, 30)),
            ("IDX300", "SH600002", D(2020, 1, 1), D(2021, 12, 31)),  # ends before the range: dropped
            ("IDX300", "SZ000003", D(2024, 3, 1), D(2025, 3, 1)),
            ("IDX500", "SH600004", D(2024, 1, 1), D(2024, 2, 1)),  # other index
        ],
        "index_code string, instrument string, start_date date, end_date date",
    )
    out = scans.scan_universe(spans, "IDX300", "2024-01-01", "2024-12-31").orderBy("instrument").collect()
    assert [(r.instrument, r.start_date, r.end_date) for r in out] == [
        ("SH600001", D(2024, 1, 1), D(2024, 6, 30)),
        ("SZ000003", D(2024, 3, 1), D(2024, 12, 31)),
    ]
    named = scans.scan_universe(spans, "IDX300", "2024-01-01", "2024-12-31", name_pattern="^SH")
    assert [r.instrument for r in named.collect()] == ["SH600001"]


def test_scan_static_table_semi_join_keeps_rows_once(spark):
    panel = spark.createDataFrame(
        [("A", D(2024, 1, 2), 1.0), ("A", D(2024, 1, 3), 2.0), ("B", D(2024, 1, 2), 3.0), ("A", D(2023, 12, 29), 0.5)],
        "instrument string, trade_date date, x double",
    )
    # Two overlapping spans of A must not duplicate its rows.
    members = spark.createDataFrame(
        [("A", D(2024, 1, 1), D(2024, 1, 31)), ("A", D(2024, 1, 3), D(2024, 1, 3))],
        "instrument string, start_date date, end_date date",
    )
    got = scans.scan_static_table(panel, members, "2024-01-01", "2024-12-31").orderBy("trade_date").collect()
    assert [(r.instrument, r.x) for r in got] == [("A", 1.0), ("A", 2.0)]


def test_drop_invalid_bars_rules(spark):
    rows = [
        ("ok", 10.0, 11.0, 9.0, 10.5, 100, 5.0),
        ("null_close", 10.0, 11.0, 9.0, None, 100, 5.0),
        ("zero_price", 0.0, 11.0, 9.0, 10.0, 100, 5.0),
        ("swapped", 10.0, 9.0, 11.0, 10.0, 100, 5.0),
        ("wide", 10.0, 20.0, 5.0, 10.0, 100, 60.0),
        ("no_amp", 10.0, 10.0, 10.0, 10.0, 0, None),
    ]
    df = spark.createDataFrame(rows, "symbol string, open double, high double, low double, close double, volume long, amplitude double")
    kept = sorted(r.symbol for r in scans.drop_invalid_bars(df).collect())
    assert kept == ["no_amp", "ok"]


def test_standardize_vendor_stock_and_fund(spark):
    raw = spark.createDataFrame(
        [("600017", D(2024, 1, 2), "10.00", "11.00", "9.00", "10.00", "1000", "10000.0", 20.0), ("000001", D(2024, 1, 2), "x", "1", "1", "0", "5", "5", 1.0)],
        "symbol string, trade_date date, open string, high string, low string, close string, volume string, amount string, adj_close double",
    )
    got = {r.instrument: r for r in scans.standardize_vendor(raw).collect()}
    assert got["SH600017"].factor == 2.0 and got["SH600017"].volume == 1000
    assert got["SZ000001"].open is None and got["SZ000001"].factor is None
    nav = spark.createDataFrame([("510300", D(2024, 1, 2), 1.234)], "symbol string, trade_date date, nav double")
    f = scans.standardize_vendor(nav, kind="fund").collect()[0]
    assert f.open == f.high == f.low == f.close == 1.234 and f.volume == 0


def test_fetch_slice_last_slots_and_columns(spark):
    rows = [(i, d, t, float(t)) for i in ("A", "B") for t, d in enumerate([D(2024, 1, k) for k in range(2, 8)])]
    panel = spark.createDataFrame(rows, "instrument string, trade_date date, t int, adj_close double")
    got = reshape.fetch_slice(panel, ["adj_close"], last_n=2).collect()
    assert sorted((r.instrument, r.adj_close) for r in got) == [("A", 4.0), ("A", 5.0), ("B", 4.0), ("B", 5.0)]
    assert reshape.fetch_slice(panel, ["adj_close"], last_n=2).columns == ["instrument", "trade_date", "adj_close"]


def test_select_where_windows_see_shortened_series(spark):
    vols = [1, 0, 1, 1, 0, 1]
    rows = [("A", D(2024, 1, 1) + dt.timedelta(days=t), t, float(t), float(v)) for t, v in enumerate(vols)]
    panel = spark.createDataFrame(rows, "instrument string, trade_date date, t int, adj_close double, adj_volume double")
    got = reshape.select_where(panel, F.col("adj_volume") > 0, "adj_close", 2).orderBy("trade_date").collect()
    pdf = pd.DataFrame(rows, columns=["i", "d", "t", "c", "v"])
    want = pdf[pdf.v > 0].c.rolling(2, min_periods=1).mean().tolist()
    assert [r.adj_close_mean2 for r in got] == want


def test_join_sources_later_source_wins(spark):
    a = spark.createDataFrame([("A", D(2024, 1, 2), 1.0, 5.0)], "instrument string, trade_date date, x double, y double")
    b = spark.createDataFrame([("A", D(2024, 1, 2), 2.0)], "instrument string, trade_date date, x double")
    c = spark.createDataFrame([("A", "bank")], "instrument string, y string")
    out = reshape.join_sources([a, b, c], [["instrument", "trade_date"], ["instrument"]]).collect()[0]
    assert out.x == 2.0 and out.y == "bank"


def test_join_column_groups_is_a_full_outer_join(spark):
    g1 = spark.createDataFrame([("A", D(2024, 1, 2), 1.0)], "instrument string, trade_date date, v double")
    g2 = spark.createDataFrame([("B", D(2024, 1, 2), 2.0)], "instrument string, trade_date date, v double")
    out = reshape.join_column_groups({"p": g1, "s": g2}).orderBy("instrument").collect()
    assert [(r.instrument, r.p__v, r.s__v) for r in out] == [("A", 1.0, None), ("B", None, 2.0)]


def test_resample_calendar_firsts_and_every_n(spark):
    days = [D(2024, 1, 30), D(2024, 1, 31), D(2024, 2, 1), D(2024, 2, 2), D(2024, 2, 5), D(2024, 2, 6)]
    cal = _calendar(spark, days)
    got = {}
    for r in reshape.resample_calendar(cal, every_n=2).collect():
        got.setdefault(r.freq, []).append(r.trade_date)
    assert sorted(got["month"]) == [D(2024, 1, 30), D(2024, 2, 1)]
    assert sorted(got["week"]) == [D(2024, 1, 30), D(2024, 2, 5)]
    assert sorted(got["every_2"]) == [D(2024, 1, 30), D(2024, 2, 1), D(2024, 2, 5)]


def test_aggregate_range_matches_pandas(spark):
    rows = [("A", D(2024, 1, k), float(k), float(k % 3)) for k in range(1, 10)] + [("B", D(2024, 1, 5), None, 0.0)]
    panel = spark.createDataFrame(rows, "instrument string, trade_date date, adj_close double, adj_volume double")
    out = {r.instrument: r for r in reshape.aggregate_range(panel, "2024-01-02", "2024-01-08").collect()}
    a = out["A"]
    pdf = pd.DataFrame([r for r in rows if r[0] == "A" and D(2024, 1, 2) <= r[1] <= D(2024, 1, 8)], columns=["i", "d", "c", "v"])
    want = (pdf.c.iloc[0], pdf.c.iloc[-1], pdf.c.mean(), pdf.v.sum(), bool((pdf.v > 0).all()), len(pdf))
    assert (a.first_close, a.last_close, a.mean_close, a.total_volume, a.always_traded, a.n_rows) == want
    assert out["B"].first_close is None and out["B"].n_rows == 1


def test_flags_spans_round_trip(spark):
    days = [D(2024, 1, k) for k in range(1, 11)]
    cal = _calendar(spark, days)
    flags = [True, True, False, True, None, True, True, True, False, True]
    rows = [("A", d, t, f) for t, (d, f) in enumerate(zip(days, flags))]
    df = spark.createDataFrame(rows, "instrument string, trade_date date, t int, f boolean")
    spans = flags_to_spans(df, "f")
    assert sorted((r.start_date.day, r.end_date.day) for r in spans.collect()) == [(1, 2), (4, 4), (6, 8), (10, 10)]
    back = reshape.spans_to_flags(spans, cal)
    assert sorted(r.trade_date.day for r in back.collect()) == [d.day for d, f in zip(days, flags) if f]


def test_trend_timing_signal_direction(spark):
    orders = spark.createDataFrame(
        [(1, "A", D(2024, 1, 2), 1), (2, "A", D(2024, 1, 2), 0), (3, "B", D(2024, 1, 2), 1), (4, "C", D(2024, 1, 2), 1)],
        "order_id long, instrument string, trade_date date, direction int",
    )
    sig = spark.createDataFrame([("A", D(2024, 1, 2), 1), ("B", D(2024, 1, 2), -1)], "instrument string, trade_date date, signal int")
    got = {r.order_id: r.pick for r in reshape.trend_timing_signal(orders, sig).collect()}
    assert got == {1: "earlier", 2: "later", 3: "later", 4: None}


def test_profile_distinct_counts_missing_once(spark):
    rows = [(D(2024, 1, 2), 1.0), (D(2024, 1, 2), 1.0), (D(2024, 1, 2), None), (D(2024, 1, 2), float("nan")), (D(2024, 1, 2), 2.0)]
    df = spark.createDataFrame(rows, "trade_date date, x double")
    r = quality.profile_distinct(df, ["x"]).collect()[0]
    assert r.n_distinct == 3 and r.has_missing


def test_profile_histogram_matches_numpy(spark):
    rng = np.random.default_rng(3)
    vals = list(rng.normal(size=200)) + [float("inf"), None]
    df = spark.createDataFrame([(float(v) if v is not None else None,) for v in vals], "x double")
    out = quality.profile_histogram(df, ["x"], bins=10).orderBy("bin").toPandas()
    finite_vals = np.array([v for v in vals if v is not None and math.isfinite(v)])
    counts, _ = np.histogram(finite_vals, bins=10)
    got = np.zeros(10, dtype=int)
    got[out["bin"].to_numpy() - 1] = out["count"].to_numpy()
    assert got.tolist() == counts.tolist()


def test_prediction_profile_levels(spark):
    rows = [("m", D(2024, 1, 2), "A", 1.0), ("m", D(2024, 1, 2), "B", 3.0), ("m", D(2024, 1, 3), "A", float("nan")), ("m", D(2024, 1, 3), "B", 5.0)]
    df = spark.createDataFrame(rows, "model string, trade_date date, instrument string, score double")
    out = quality.prediction_profile(df).toPandas()
    overall = out[out.level == "all"].iloc[0]
    assert overall.n == 3 and overall["mean"] == 3.0 and overall["median"] == 3.0
    per_inst = out[out.level == "instrument"].set_index("instrument")
    assert per_inst.loc["A", "n"] == 1 and per_inst.loc["B", "mean"] == 4.0
    assert set(out[out.level == "date"].trade_date) == {D(2024, 1, 2), D(2024, 1, 3)}


def test_index_tracking_inputs_bounds(spark):
    d = D(2024, 1, 31)
    bench = spark.createDataFrame([(d, "A", 5.0), (d, "B", 3.0), (d, "C", None)], "trade_date date, instrument string, weight double")
    scores = spark.createDataFrame([(d, "A", 0.5), (d, "D", -0.2), (D(2024, 1, 30), "B", 9.0)], "trade_date date, instrument string, score double")
    tradable = spark.createDataFrame([(d, "A", True), (d, "B", False), (d, "D", True)], "trade_date date, instrument string, tradable boolean")
    # Made-up risk-warned listing name, for the test.
    listings = spark.createDataFrame([("D", "*ST Example"), ("A", "Example Bank")], "instrument string, name string")
    black = tracking.blacklisted_names(listings, F.col("instrument"))
    out = {r.instrument: r for r in tracking.index_tracking_inputs(bench, scores, tradable, black, b_dev=0.01).collect()}
    assert set(out) == {"A", "B", "C", "D"}
    assert out["B"].score == -0.2 and out["C"].score == -0.2
    assert math.isclose(out["A"].lower, 0.04) and math.isclose(out["A"].upper, 0.06)
    assert out["B"].lower == out["B"].upper == 0.03
    assert out["D"].lower == out["D"].upper == 0.0 and out["D"].blacklisted
    assert out["C"].lower == out["C"].upper == 0.0 and not out["C"].tradable


def test_check_columns_reports_all_null_columns(spark):
    rows = [("600001", 1.0, None, 1.0), ("600001", 2.0, None, None), ("600002", 1.0, 1.0, 1.0)]
    df = spark.createDataFrame(rows, "symbol string, open double, high double, adj_close double")
    df = df.withColumn("low", F.col("open")).withColumn("close", F.col("open")).withColumn("volume", F.lit(1))
    out = quality.check_columns(df).collect()
    assert [(r.symbol, r.missing_columns, r.factor_missing) for r in out] == [("600001", ["high"], False)]


def test_scan_bar_files_symbol_from_file_name(spark, tmp_path):
    # Two made-up vendor files, one per code, plus a nested folder.
    (tmp_path / "600017.csv").write_text("trade_date,open,high,low,close,volume,amount,adj_close\n2024-01-02,1,2,0.5,1.5,100,150,3.0\n")
    (tmp_path / "sub").mkdir()
    (tmp_path / "sub" / "000001.csv").write_text("trade_date,open,high,low,close,volume,amount,adj_close\n2024-01-02,5,5,5,5,0,,\n2024-01-03,x,6,4,5,10,50,5\n")
    df = scans.scan_bar_files(spark, str(tmp_path), exclude=["amount"])
    got = sorted((r.symbol, r.trade_date, r.open, r.volume) for r in df.collect())
    assert got == [("000001", D(2024, 1, 2), 5.0, 0), ("000001", D(2024, 1, 3), None, 10), ("600017", D(2024, 1, 2), 1.0, 100)]
    assert "amount" not in df.columns
    assert scans.scan_bar_files(spark, str(tmp_path), include=["close"]).columns == ["symbol", "close"]


def test_trend_signal_follows_the_means_of_a_long_series(spark):
    x = [10 + np.sin(t / 40) for t in range(600)]
    df = spark.createDataFrame([("A", D(2020, 1, 1) + dt.timedelta(t), t, float(v)) for t, v in enumerate(x)], "instrument string, trade_date date, t int, adj_close double")
    found = reshape.trend_signal(df)
    assert "collect_list" not in found._jdf.queryExecution().analyzed().toString()
    mean = lambda n: pd.Series(x).ewm(span=n).mean()
    expected = np.sign(mean(10) - mean(20)).tolist()
    assert [r["signal"] for r in found.orderBy("trade_date").collect()][2:] == expected[1:-1]
