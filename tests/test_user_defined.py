"""User-defined operators, reducers and table functions against pandas."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from panelforge.operators import user_defined as U

D = dt.date


def test_signed_log_operator(spark):
    df = spark.createDataFrame([("A", 1, -2.0), ("A", 2, 0.0), ("A", 3, None), ("A", 4, 3.5)], "instrument string, k int, x double")
    got = {r.k: r.y for r in U.apply_operator(df, U.signed_log, ["x"], "y", ["k"]).collect()}
    assert math.isclose(got[1], -math.log1p(2.0)) and got[2] == 0.0 and got[3] is None and math.isclose(got[4], math.log1p(3.5))


def test_reducers_match_pandas(spark):
    rng = np.random.default_rng(1)
    rows = [("A" if k < 15 else "B", D(2024, 1, 1) + dt.timedelta(days=k % 15), float(10 + rng.normal())) for k in range(30)]
    rows.append(("B", D(2024, 1, 20), None))
    # Rows shuffled: the ordered reducer must not depend on arrival order.
    order = rng.permutation(len(rows))
    df = spark.createDataFrame([rows[i] for i in order], "instrument string, trade_date date, close double")
    iqr = {r.instrument: r.v for r in df.groupBy("instrument").agg(U.interquartile_range(F.col("close")).alias("v")).collect()}
    dd = {r.instrument: r.close_reduced for r in U.aggregate_with(df, ["instrument"], "close", "trade_date", U.path_drawdown).collect()}
    pdf = pd.DataFrame(rows, columns=["i", "d", "c"]).sort_values(["i", "d"])
    for inst, g in pdf.groupby("i"):
        c = g.c.dropna()
        assert math.isclose(iqr[inst], c.quantile(0.75) - c.quantile(0.25), rel_tol=1e-12)
        assert math.isclose(dd[inst], float((1 - c / c.cummax()).max()), rel_tol=1e-12)


def test_per_instrument_and_per_date_table_functions(spark):
    rng = np.random.default_rng(3)
    days = [D(2024, 1, 1) + dt.timedelta(days=k) for k in range(40)]
    rows = [(i, d, float(10 * np.exp(rng.normal(scale=0.02)))) for i in ("A", "B") for d in days]
    df = spark.createDataFrame(rows, "instrument string, trade_date date, adj_close double")
    out = U.per_group(df, ["instrument"], U.ewm_volatility(halflife=5, warmup=10), U.EWM_VOL_SCHEMA).toPandas()
    assert len(out) == 2 * 30
    a = pd.DataFrame([r for r in rows if r[0] == "A"], columns=["i", "d", "c"])
    want = a.c.pct_change().ewm(halflife=5, min_periods=2, ignore_na=True).std().iloc[10:].to_numpy()
    got = out[out.instrument == "A"].sort_values("trade_date").ewm_vol.to_numpy()
    assert np.allclose(got, want, equal_nan=True)

    cs = spark.createDataFrame(
        [(D(2024, 1, 2), "A", 1, 0.1), (D(2024, 1, 2), "B", 1, 0.3), (D(2024, 1, 2), "C", None, 0.5), (D(2024, 1, 3), "A", 1, 0.2)],
        "trade_date date, instrument string, sector_code int, ret double",
    )
    got = {(r.trade_date.day, r.instrument): r.ret_demeaned for r in U.per_group(cs, ["trade_date"], U.sector_demean, U.SECTOR_DEMEAN_SCHEMA).collect()}
    assert math.isclose(got[(2, "A")], -0.1) and math.isclose(got[(2, "B")], 0.1) and got[(2, "C")] == 0.0 and got[(3, "A")] == 0.0
