"""Training labels.

A score made at the close of ``t`` can only trade at ``t + 1``, so the default
label is the return from the next slot to the one after it, shifted on the
instrument's calendar rows (not on dates).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelforge.functions.arith import div, finite
from panelforge.functions.windows import ordered

INST = "instrument"


def label_forward_return(panel: DataFrame, h: int = 1) -> DataFrame:
    """``adj_close`` ``h + 1`` rows ahead over ``adj_close`` one row ahead, minus 1."""
    w = ordered(INST, "t")
    far = F.lead("adj_close", h + 1).over(w)
    near = F.lead("adj_close", 1).over(w)
    return panel.select(INST, "trade_date", "t", (div(far, near) - 1).alias("label"))


def label_excess_binary(labels: DataFrame) -> DataFrame:
    """1 when the finite label is at least that day's mean finite label, else 0."""
    ok = labels.where(finite("label"))
    m = F.avg("label").over(Window.partitionBy("trade_date"))
    return ok.select(INST, "trade_date", F.when(F.col("label") >= m, 1).otherwise(0).cast("int").alias("y"))


def label_variants(panel: DataFrame, h: int = 5) -> DataFrame:
    """Other training targets over ``h`` rows: the return from ``t`` to ``t + h``, its direction, forward volatility.

    ``direction`` is 1 for a positive return and 0 otherwise (missing with the
    return); ``fwd_vol`` is the sample standard deviation of the daily returns
    of rows ``t + 1 .. t + h``.
    """
    w = ordered(INST, "t")
    ret = div(F.lead("adj_close", h).over(w), F.col("adj_close")) - 1
    daily = div(F.col("adj_close"), F.lag("adj_close").over(w)) - 1
    ahead = ordered(INST, "t").rowsBetween(1, h)
    staged = panel.withColumn("__r", F.when(finite(daily), daily))
    return staged.select(
        INST,
        "trade_date",
        "t",
        ret.alias("fwd_return"),
        F.when(finite(ret), F.when(ret > 0, 1).otherwise(0)).cast("int").alias("direction"),
        F.stddev_samp("__r").over(ahead).alias("fwd_vol"),
    )
