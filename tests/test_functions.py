"""Column helpers: IEEE division, average ranks, instrument code formats."""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import functions as F

from panelforge.functions.arith import div, finite
from panelforge.functions.ranks import average_pct, average_rank
from panelforge.functions.symbols import from_dotted, instrument_of, is_six_digits, to_dotted


def test_div_follows_ieee_signs(spark):
    rows = [(1.0, 0.0), (-2.0, 0.0), (0.0, 0.0), (None, 0.0), (3.0, None), (6.0, 3.0), (1.0, -0.0)]
    df = spark.createDataFrame(rows, "a double, b double").select(div("a", "b").alias("q"))
    got = [r.q for r in df.collect()]
    assert got[0] == math.inf and got[1] == -math.inf
    assert got[2] is None and got[3] is None and got[4] is None
    assert got[5] == 2.0
    assert got[6] == math.inf


def test_finite_rejects_nan_and_infinities(spark):
    df = spark.createDataFrame([(1.0,), (float("nan"),), (math.inf,), (None,)], "x double")
    assert [r.ok for r in df.select(finite("x").alias("ok")).collect()] == [True, False, False, False]


def test_average_rank_matches_pandas_with_ties(spark):
    # Made-up scores for the test, with ties, a NULL and two groups.
    data = [("a", 1, 3.0), ("a", 2, 1.0), ("a", 3, 3.0), ("a", 4, None), ("a", 5, 2.0), ("b", 1, 5.0), ("b", 2, 5.0)]
    df = spark.createDataFrame(data, "g string, i int, x double")
    out = df.select("g", "i", "x", average_rank("x", ["g"]).alias("r"), average_pct("x", ["g"]).alias("p")).toPandas()
    pdf = pd.DataFrame(data, columns=["g", "i", "x"])
    pdf["r"] = pdf.groupby("g")["x"].rank(method="average")
    pdf["p"] = pdf.groupby("g")["x"].rank(method="average", pct=True)
    m = out.merge(pdf, on=["g", "i"], suffixes=("", "_want"))
    for col in ("r", "p"):
        a, b = m[col], m[f"{col}_want"]
        assert ((a - b).abs().fillna(0) < 1e-12).all() and (a.isna() == b.isna()).all()


def test_symbol_formats_round_trip(spark):
    codes = ["600017", "000020", "300017", "430017", "800017", "60001A", "600017 ", "12345"]
    df = spark.createDataFrame([(c,) for c in codes], "symbol string")
    out = df.select(
        "symbol",
        is_six_digits(F.col("symbol")).alias("ok"),
        instrument_of(F.col("symbol")).alias("inst"),
        to_dotted(F.col("symbol")).alias("dotted"),
    ).withColumn("back", from_dotted(F.col("dotted")))
    rows = {r.symbol: r for r in out.collect()}
    assert rows["600017"].inst == "SH600017" and rows["600017"].dotted == "600017.SS"
    assert rows["000020"].inst == "SZ000020" and rows["300017"].inst == "SZ300017"
    assert rows["430017"].inst == "BJ430017" and rows["800017"].dotted == "800017.BJ"
    for bad in ("60001A", "600017 ", "12345"):
        assert not rows[bad].ok and rows[bad].inst is None and rows[bad].dotted is None
    for r in rows.values():
        assert r.back == r.inst
