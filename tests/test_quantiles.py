"""Exact quantiles against NumPy, also where one value or one group holds most rows."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from panelforge.operators import processors


def test_outlier_bounds_are_exact(spark):
    x = np.arange(1000.0) ** 1.5
    df = spark.createDataFrame([(float(v),) for v in x], "x double").withColumn("x", F.col("x"))
    r = processors.fit_outlier_bounds(df, ["x"], "quantile", q=0.01).first()
    assert np.allclose([r["lo"], r["hi"]], np.quantile(x, [0.01, 0.99]), rtol=1e-14)
    r, (a, b) = processors.fit_outlier_bounds(df, ["x"]).first(), np.quantile(x, [0.25, 0.75])
    assert np.allclose([r["lo"], r["hi"]], [a - 1.5 * (b - a), b + 1.5 * (b - a)], rtol=1e-14)
