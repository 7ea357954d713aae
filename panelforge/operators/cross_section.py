"""Per-date cross-sectional transforms and fitted normalisation.

Cross-sectional steps partition by ``trade_date``: one exchange turns the
instrument-partitioned panel into date groups.  A date holds at most one row
per instrument, so a group is bounded by the size of the universe.

Fitted scalers keep fit and transform apart: statistics come from a training
date range only, are stored as a small table, and are applied later to any
range (including inference), which is what keeps future data out of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelforge.functions.arith import finite
from panelforge.functions.ranks import average_pct

DATE = "trade_date"
# Scale of a centred uniform rank to unit variance (sqrt(12) rounded).
RANK_SCALE = 3.46
# Consistency constant of the median absolute deviation for normal data.
MAD_SCALE = 1.4826
ROBUST_CLIP = 3.0


def cs_rank(df: DataFrame, x: str, keys: list[str]) -> DataFrame:
    """Centred percentile rank of ``x`` per date; non-finite values stay NULL."""
    ok = finite(x)
    pct = average_pct(x, [DATE], ok)
    return df.select(*keys, ((pct - 0.5) * RANK_SCALE).alias("rank_norm"))


def cs_zscore(df: DataFrame, x: str, keys: list[str]) -> DataFrame:
    """Per-date z-score (sample std) and a robust median/MAD z-score clipped to [-3, 3]."""
    valid = df.select(*keys, F.when(finite(x), F.col(x)).alias("x"))
    grp = Window.partitionBy(DATE, F.col("x").isNotNull())
    mean = F.avg("x").over(grp)
    std = F.stddev_samp("x").over(grp)
    med = F.median("x").over(grp)
    staged = valid.select(*keys, "x", F.try_divide(F.col("x") - mean, F.when(std != 0, std)).alias("z"), med.alias("med"))
    dev_grp = Window.partitionBy(DATE, F.col("x").isNotNull())
    mad = F.median(F.abs(F.col("x") - F.col("med"))).over(dev_grp)
    robust = F.when(mad != 0, (F.col("x") - F.col("med")) / (mad * MAD_SCALE))
    clipped = F.greatest(F.lit(-ROBUST_CLIP), F.least(F.lit(ROBUST_CLIP), robust))
    return staged.select(*keys, "z", F.when(F.col("x").isNotNull() & robust.isNotNull(), clipped).alias("robust"))


def fit_zscore(df: DataFrame, features: list[str], fit_start: str, fit_end: str) -> DataFrame:
    """Mean and population std of each feature over finite values in the fit range.

    Returns a long table ``(feature, mean, std)``: one aggregate over the
    training rows, small enough to store and to broadcast at transform time.
    """
    rows = df.where(F.col(DATE).between(F.lit(fit_start).cast("date"), F.lit(fit_end).cast("date")))
    aggs = []
    for f in features:
        v = F.when(finite(f), F.col(f))
        aggs += [F.avg(v).alias(f"{f}__mean"), F.stddev_pop(v).alias(f"{f}__std")]
    wide = rows.agg(*aggs)
    stack = ", ".join(f"'{f}', `{f}__mean`, `{f}__std`" for f in features)
    return wide.selectExpr(f"stack({len(features)}, {stack}) as (feature, mean, std)")


def apply_zscore(df: DataFrame, stats: DataFrame, features: list[str], keys: list[str]) -> DataFrame:
    """``(x - mean) / std`` with stored statistics; a zero std passes the value through.

    The statistics table holds one row per feature (its size is the feature
    count, not the data), so it is read once and inlined as literals; the
    panel is neither joined nor shuffled.
    """
    fitted = {r["feature"]: (r["mean"], r["std"]) for r in stats.where(F.col("feature").isin(features)).collect()}
    out = []
    for f in features:
        mean, std = fitted.get(f, (None, None))
        x = F.col(f)
        if mean is None or std is None or std == 0:
            scaled = x
        else:
            scaled = (x - F.lit(float(mean))) / F.lit(float(std))
        out.append(F.when(finite(x), scaled).otherwise(x).alias(f))
    return df.select(*keys, *out)
