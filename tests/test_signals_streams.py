"""Signal reports against brute-force pandas, and streaming jobs against their batch forms."""

from __future__ import annotations

import datetime

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from panelforge.operators import signals, ticks
from panelforge.plans import signals as signal_jobs
from panelforge.sources.tables import read_table


def _pairs(spark):
    """Made-up scores and labels for the test, with ties and a tiny day."""
    rng = np.random.default_rng(5)
    rows = []
    for day in pd.date_range("2024-03-01", periods=4, freq="D"):
        n = 3 if day.day == 4 else 12
        for i in range(n):
            rows.append(("m1", day.date(), f"S{i:02d}", float(rng.integers(0, 5)), float(rng.normal())))
    return spark.createDataFrame(rows, "model string, trade_date date, instrument string, score double, label double")


def test_rank_ic_matches_pandas_spearman(spark):
    df = _pairs(spark)
    got = signals.rank_ic(df).toPandas().set_index("trade_date")
    for d, g in df.toPandas().groupby("trade_date"):
        want = g.score.rank().corr(g.label.rank())
        assert abs(got.loc[d].rank_ic - want) < 1e-12


def test_quantile_buckets_drop_the_remainder(spark):
    df = _pairs(spark)
    got = signals.quantile_returns(df, 5).toPandas()
    for d, g in df.toPandas().groupby("trade_date"):
        g = g.sort_values(["score", "instrument"], ascending=[False, True]).reset_index(drop=True)
        m = len(g) // 5
        mine = got[got.trade_date == d].set_index("bucket")
        if m == 0:
            assert mine.empty
            continue
        for b in range(1, 6):
            want = g.label.iloc[(b - 1) * m : b * m].mean()
            assert abs(mine.loc[b].mean_label - want) < 1e-12


def test_long_short_uses_top_and_bottom_k(spark):
    df = _pairs(spark)
    got = signals.long_short_return(df, 0.25).toPandas().set_index("trade_date")
    for d, g in df.toPandas().groupby("trade_date"):
        k = int(len(g) * 0.25)
        if k == 0:
            assert d not in got.index
            continue
        top = g.sort_values(["score", "instrument"], ascending=[False, True]).label.iloc[:k].mean()
        bottom = g.sort_values(["score", "instrument"], ascending=[True, True]).label.iloc[:k].mean()
        assert abs(got.loc[d].long_short - (top - bottom) / 2) < 1e-12


def test_ensemble_takes_latest_scores_and_skips_nan(spark, sf001):
    scores = read_table(spark, sf001, "model_scores")
    latest = signals.latest_scores(scores)
    assert latest.groupBy("model", "trade_date", "instrument").count().where("count > 1").count() == 0
    assert latest.where(F.isnan("score")).count() == 0
    ens = signal_jobs.ensemble_average(spark, sf001)
    assert ens.where((F.col("n_models") < 1) | F.col("score").isNull()).count() == 0


def _dense_forward_return(events, horizon_s=60):
    """Brute force: materialise every grid second, carry the mid forward, shift by the horizon."""
    from pyspark.sql import Window

    q = events.where(F.col("bid1").isNotNull() & F.col("ask1").isNotNull()).select(
        "instrument", "ts", "tick_id", ((F.col("bid1") + F.col("ask1")) / 2).alias("mid")
    )
    q = q.withColumn("day", F.to_date("ts")).withColumn("g", ticks._ceil_second(F.col("ts")))
    per_second = q.groupBy("instrument", "day", "g").agg(F.max(F.struct("ts", "tick_id", "mid"))["mid"].alias("mid"))
    bounds = q.groupBy("instrument", "day").agg(
        ticks._ceil_second(F.min("ts")).alias("g0"), ticks.trunc("SECOND", F.max("ts")).alias("g1")
    )
    grid = bounds.where(F.col("g0") <= F.col("g1")).select(
        "instrument", "day", F.explode(F.sequence("g0", "g1", F.expr("INTERVAL 1 SECOND"))).alias("g")
    )
    filled = grid.join(per_second, ["instrument", "day", "g"], "left")
    w = Window.partitionBy("instrument", "day").orderBy("g")
    staged = filled.select(
        "instrument", "g", F.last("mid", ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("m"), "day"
    )
    fwd = F.try_divide(F.lead("m", horizon_s).over(w), F.col("m")) - 1
    rets = staged.select("instrument", ticks.trunc("MINUTE", F.col("g")).alias("minute"), fwd.alias("fwd"))
    return rets.groupBy("instrument", "minute").agg(F.avg("fwd").alias("fwd_ret"))


def test_piecewise_forward_return_equals_dense_grid(spark, sf0001):
    events = ticks.ingest_ticks(read_table(spark, sf0001, "ticks"))
    got = ticks.book_forward_return(events).toPandas()
    want = _dense_forward_return(events).toPandas()
    m = got.merge(want, on=["instrument", "minute"], how="outer", suffixes=("", "_d"), indicator=True)
    assert (m._merge == "both").all()
    assert (m.fwd_ret.isna() == m.fwd_ret_d.isna()).all()
    ok = m.fwd_ret.notna()
    assert np.allclose(m.fwd_ret[ok], m.fwd_ret_d[ok], rtol=1e-9, atol=1e-12)


def test_quotes_are_spread_over_a_fixed_number_of_partitions(spark):
    # Partitions sized by adaptive execution would be few, and each would sort more quotes as the feed grows.
    events = spark.createDataFrame([], "instrument string, ts timestamp_ntz, tick_id string, bid1 double, ask1 double")
    plan = ticks.book_forward_return(events)._jdf.queryExecution().executedPlan().toString()
    assert "REPARTITION_BY_NUM" in plan
