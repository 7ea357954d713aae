"""Rows at the edges: days without a neighbour, tied scores, zero closes, long gaps. All rows are made up."""

from __future__ import annotations

import datetime
from decimal import Decimal

from pyspark.sql import functions as F

from panelforge.functions import expressions as X
from panelforge.operators import calendars, families, performance, signals
from panelforge.operators.common import calendar_index
from panelforge.sources import bars, scans

D = lambda day, month=1: datetime.date(2024, month, day)


def _calendar(spark, days):
    return calendar_index(spark.createDataFrame([(d,) for d in days], "trade_date date"))


def test_shift_has_no_day_before_the_first_and_after_the_last(spark):
    cal = _calendar(spark, [D(3), D(4), D(5)])
    forward = {r["day"]: r["shifted"] for r in calendars.shift_trading_date(cal, "2024-01-02", "2024-01-06", 1).collect()}
    assert forward == {D(2): None, D(3): D(4), D(4): D(5), D(5): D(5), D(6): D(5)}
    back = {r["day"]: r["shifted"] for r in calendars.shift_trading_date(cal, "2024-01-02", "2024-01-06", -1).collect()}
    assert back == {D(2): D(3), D(3): D(3), D(4): D(3), D(5): D(4), D(6): None}


def _scores(spark, day_scores):
    made = datetime.datetime(2024, 1, 9)
    rows = [("m", day, name, score, made) for day, scores in day_scores.items() for name, score in scores.items()]
    return spark.createDataFrame(rows, "model string, trade_date date, instrument string, score double, made_at timestamp")


def test_ties_at_the_bottom_follow_the_one_order(spark):
    scores = _scores(spark, {D(3): {"A": 2.0, "B": 1.0, "C": 1.0, "D": 1.0}})
    labels = spark.createDataFrame([(n, D(3), r) for n, r in zip("ABCD", (0.4, 0.1, 0.2, 0.3))], "instrument string, trade_date date, label double")
    row = signals.topk_long_short(scores, labels, k=1).first()
    assert abs(row["long_excess"] - 0.15) < 1e-12 and abs(row["short_excess"] - (0.25 - 0.3)) < 1e-12


def test_turnover_of_tied_bottom_names(spark):
    scores = _scores(spark, {D(3): {"A": 2.0, "B": 1.0, "C": 1.0}, D(4): {"A": 2.0, "B": 1.5, "C": 1.0}})
    row = signals.signal_turnover(scores, _calendar(spark, [D(3), D(4)]), n_buckets=3).first()
    assert (row["top_turnover"], row["bottom_turnover"]) == (0.0, 0.0)


def test_splice_with_a_zero_close(spark):
    old, new = datetime.datetime(2024, 1, 5), datetime.datetime(2024, 7, 5)
    bar = lambda day, close, loaded: ("600017", day, *[Decimal(close)] * 4, 100, Decimal(1), Decimal(1), Decimal(1), Decimal(1), Decimal(1), 1.0, loaded)
    schema = (
        "symbol string, trade_date date, open decimal(10,2), high decimal(10,2), low decimal(10,2), close decimal(10,2), volume bigint, amount decimal(18,2), "
        "amplitude decimal(8,4), change_percent decimal(8,4), change_amount decimal(10,2), turnover_rate decimal(8,4), adj_close double, loaded_at timestamp_ntz"
    )
    rows = spark.createDataFrame([bar(D(3), 0, old), bar(D(3), 5, new), bar(D(4), 6, new)], schema)
    row = bars.splice_history(rows, "2024-07-01").first()
    assert (row["trade_date"], row["close"], row["volume"], row["scale"]) == (D(4), 6.0, 100.0, 1.0)


def test_universe_keeps_spans_begun_before_a_day_without_trade(spark):
    cal = _calendar(spark, [D(d) for d in range(2, 31)])
    spans = spark.createDataFrame([("I", "A", datetime.date(2023, 12, 1), D(20)), ("I", "B", D(25), D(28))], "index_code string, instrument string, start_date date, end_date date")
    found = scans.scan_universe(spans, "I", "2024-01-01", "2024-12-31", min_days=10, calendar=cal).collect()
    assert [(r["instrument"], r["start_date"], r["end_date"]) for r in found] == [("A", D(1), D(20))]


def test_exponential_mean_carries_on_through_a_long_gap(spark):
    first = D(1)
    rows = [("A", first + datetime.timedelta(i), [1.0, 2.0][i] if i < 2 else None) for i in range(400)]
    df = spark.createDataFrame(rows, "instrument string, trade_date date, x double").select("*", F.when(F.col("x").isNotNull(), X.ts_ema("x", 10, order="trade_date")).alias("value"))
    values = [r["value"] for r in df.withColumn("value", X.ts_ffill("value", order="trade_date")).orderBy("trade_date").collect()]
    a = 2 / 11
    assert all(abs(v - (2 + (1 - a)) / (2 - a)) < 1e-12 for v in values[1:])


def test_cross_section_rank_averages_ties_over_the_count(spark):
    rows = [(n, D(3), v, 0) for n, v in zip("ABCD", (1.0, 2.0, 2.0, None))]
    panel = spark.createDataFrame(rows, f"instrument string, trade_date date, {families.C} double, t int")
    ranks = {r["instrument"]: r["cs_rank"] for r in families.cross_section_columns(panel).collect()}
    assert ranks["A"] == 1 / 3 and ranks["B"] == ranks["C"] == 2.5 / 3 and ranks["D"] is None


def test_trade_side_ranks_count_from_the_best(spark):
    labels = spark.createDataFrame([(n, D(3), v) for n, v in zip("ABCD", (4.0, 3.0, 2.0, 1.0))], "instrument string, trade_date date, label double")
    changes = spark.createDataFrame([("m", "A", D(3), 1), ("m", "D", D(3), -1)], "model string, instrument string, trade_date date, status int")
    found = performance.trade_side_ranks(changes, labels).select("side", F.col("mean_pct")).collect()
    assert {r["side"]: r["mean_pct"] for r in found} == {"bought": 0.25, "sold": 1.0}
