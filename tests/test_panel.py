"""Daily panel construction: ingestion round trip, calendar alignment, cleaning steps."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from panelforge.operators import cleaning
from panelforge.operators.common import calendar_index
from panelforge.plans import daily
from panelforge.sources import bars as bar_source
from panelforge.sources.tables import read_table


def _calendar(spark, days):
    return calendar_index(spark.createDataFrame([(d,) for d in days], "trade_date date"))


DAYS = [dt.date(2024, 1, d) for d in (2, 3, 4, 5, 8, 9, 10, 11)]


def test_every_staged_row_is_clean_or_quarantined(spark, sf001, odd_dir):
    for folder in (sf001, odd_dir):
        raw = read_table(spark, folder, "daily_bars")
        n_raw = raw.count()
        clean = daily.clean_bars(spark, folder).drop("t")
        rejects = daily.reject_invalid_bars(spark, folder)
        assert clean.count() + rejects.count() == n_raw
        assert clean.groupBy("instrument", "trade_date").count().where("count > 1").count() == 0
        reasons = {r.reason for r in rejects.select("reason").distinct().collect()}
        assert reasons <= set(bar_source.REJECT_REASONS)


def test_align_calendar_fills_gaps_inside_each_life(spark):
    cal = _calendar(spark, DAYS)
    # Made-up bars for the test: A trades on days 0, 1 and 4; B only on day 6.
    clean = spark.createDataFrame(
        [
            ("A", DAYS[0], 0, 10.0, 11.0, 9.0, 10.5, 100.0, 1000.0, 1.0),
            ("A", DAYS[1], 1, 10.5, 11.0, 10.0, 10.8, 120.0, 1300.0, None),
            ("A", DAYS[4], 4, 11.0, 12.0, 10.5, 11.5, 90.0, 1000.0, 2.0),
            ("B", DAYS[6], 6, 5.0, 5.0, 5.0, 5.0, 0.0, 0.0, 1.0),
        ],
        "instrument string, trade_date date, t int, open double, high double, low double, close double, "
        "volume double, amount double, factor double",
    )
    aligned = cleaning.align_calendar(clean, cal).orderBy("instrument", "t").toPandas()
    a = aligned[aligned.instrument == "A"]
    assert list(a.t) == [0, 1, 2, 3, 4]
    assert list(a.filled) == [False, False, True, True, False]
    assert a.close.isna().tolist() == [False, False, True, True, False]
    assert list(aligned[aligned.instrument == "B"].t) == [6]
    panel = cleaning.adjust_prices(cleaning.align_calendar(clean, cal)).orderBy("instrument", "t").toPandas()
    # The factor carries forward across the missing one and the gap rows.
    assert panel[panel.instrument == "A"].f.tolist() == [1.0, 1.0, 1.0, 1.0, 2.0]
    assert panel.loc[panel.instrument == "A", "adj_close"].iloc[-1] == 23.0


def test_trading_streak_matches_a_loop(spark, sf001):
    got = daily.trading_streak(spark, sf001).toPandas()
    al = daily.aligned(spark, sf001).select("instrument", "trade_date", "volume").toPandas()
    want = []
    for inst, g in al.sort_values("trade_date").groupby("instrument"):
        paused = (g.volume.isna() | (g.volume <= 0)).tolist()
        if all(paused):
            continue
        lo = paused.index(False)
        hi = len(paused) - 1 - paused[::-1].index(False)
        s = 0
        for i, (d, p) in enumerate(zip(g.trade_date, paused)):
            s = 0 if p else s + 1
            if lo <= i <= hi:
                want.append((inst, d, p, s))
    w = pd.DataFrame(want, columns=["instrument", "trade_date", "paused", "streak"])
    m = got.merge(w, on=["instrument", "trade_date"], suffixes=("", "_w"))
    assert len(m) == len(got) == len(w)
    assert (m.paused == m.paused_w).all() and (m.streak == m.streak_w).all()


def test_repair_unit_errors_divides_runs(spark):
    # Made-up bars for the test: days 2-4 quoted 100 times too large.
    rows = []
    closes = [10.0, 10.1, 1010.0, 1020.0, 1015.0, 10.2, 10.3]
    for i, c in enumerate(closes):
        rows.append(("600017", "SH600017", DAYS[i], c, c, c, c))
    bars = spark.createDataFrame(rows, "symbol string, instrument string, trade_date date, open double, high double, low double, close double")
    out = cleaning.repair_unit_errors(bars).orderBy("trade_date").toPandas()
    assert out.repaired.tolist() == [0, 0, 1, 1, 1, 0, 0]
    assert np.allclose(out.close, [10.0, 10.1, 10.1, 10.2, 10.15, 10.2, 10.3])


def test_impute_and_mask(spark, sf001):
    imp = daily.impute_bars(spark, sf001)
    assert imp.where(F.col("volume").isNull() | F.col("amount").isNull()).count() == 0
    # A price is missing only for an instrument with no price at all.
    missing = imp.where(F.col("close").isNull()).select("instrument").distinct().collect()
    for r in missing:
        assert imp.where((F.col("instrument") == r.instrument) & F.col("close").isNotNull()).count() == 0
    masked = daily.mask_suspended(spark, sf001)
    assert masked.where((F.col("adj_volume") <= 0) & F.col("adj_close").isNotNull()).count() == 0
