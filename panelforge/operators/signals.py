"""Signal evaluation: information coefficients, quantile spreads, turnover, blends.

Scores are keyed by (model, trade_date, instrument).  Every per-day statistic
groups by (model, trade_date), a group holding at most one row per
instrument - the universe size - so ranking windows and aggregates stay
bounded however long the history grows.  Correlations are built from
covariance and standard deviations with explicit guards, since a constant
cross-section has no correlation.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelforge.functions.arith import finite, nan_to_null
from panelforge.functions.ranks import average_rank
from panelforge.operators.common import broadcast_if_small

INST = "instrument"
DAY = ["model", "trade_date"]
# Trading days per year of the additive risk report.
RISK_PERIODS = 238
# Named evaluation segments (closed date ranges).
SEGMENTS = (
    ("train", "2019-01-01", "2022-12-31"),
    ("valid", "2023-01-01", "2023-06-30"),
    ("test", "2023-07-01", "2024-12-31"),
)


def latest_scores(scores: DataFrame) -> DataFrame:
    """One score per (model, trade_date, instrument): the latest ``made_at``; NaN becomes NULL."""
    agg = scores.groupBy("model", "trade_date", INST).agg(F.max(F.struct("made_at", "score")).alias("s"))
    return agg.select("model", "trade_date", INST, nan_to_null(F.col("s.score")).alias("score"))


def valid_scores(scores: DataFrame) -> DataFrame:
    return latest_scores(scores).where(F.col("score").isNotNull())


def score_label_pairs(scores: DataFrame, labels: DataFrame) -> DataFrame:
    """Latest scores joined to labels; rows with a non-finite score or label dropped."""
    s = latest_scores(scores)
    j = s.join(labels.select(INST, "trade_date", "label"), [INST, "trade_date"])
    return j.where(finite("score") & finite("label"))


def pearson(x: Column, y: Column) -> Column:
    """Aggregate Pearson correlation; NULL for fewer than 2 pairs or a constant side."""
    sx, sy = F.stddev_samp(x), F.stddev_samp(y)
    return F.when((F.count(x) >= 2) & (sx > 0) & (sy > 0), F.covar_samp(x, y) / (sx * sy))


def ic(pairs: DataFrame) -> DataFrame:
    """Daily Pearson correlation of score and label per model."""
    return pairs.groupBy(*DAY).agg(pearson(F.col("score"), F.col("label")).alias("ic"), F.count(F.lit(1)).alias("n"))


def rank_ic(pairs: DataFrame) -> DataFrame:
    """Daily Spearman correlation: Pearson of the average ranks of score and label."""
    ranked = pairs.select(
        *DAY, average_rank("score", DAY).alias("rs"), average_rank("label", DAY).alias("rl")
    )
    out = ranked.groupBy(*DAY).agg(pearson(F.col("rs"), F.col("rl")).alias("rank_ic"), F.count(F.lit(1)).alias("n"))
    return out.where(F.col("n") >= 2)


def segment_of(date_col: str = "trade_date", segments=SEGMENTS) -> Column:
    out = None
    for name, a, b in segments:
        cond = F.col(date_col).between(F.lit(a).cast("date"), F.lit(b).cast("date"))
        out = F.when(cond, F.lit(name)) if out is None else out.when(cond, F.lit(name))
    return out


def _ratio(m: Column, s: Column) -> Column:
    return F.when(s.isNotNull() & (s != 0), m / s)


def ic_summary(daily_ic: DataFrame, daily_rank_ic: DataFrame, segments=SEGMENTS) -> DataFrame:
    """Mean, sample std and their ratio of daily IC and rank IC per model and segment."""
    j = daily_ic.select(*DAY, "ic").join(daily_rank_ic.select(*DAY, "rank_ic"), DAY, "full")
    j = j.withColumn("segment", segment_of("trade_date", segments)).where(F.col("segment").isNotNull())
    j = j.where(F.col("ic").isNotNull() | F.col("rank_ic").isNotNull())
    g = j.groupBy("model", "segment").agg(
        F.avg("ic").alias("ic_mean"),
        F.stddev_samp("ic").alias("ic_std"),
        F.avg("rank_ic").alias("rank_ic_mean"),
        F.stddev_samp("rank_ic").alias("rank_ic_std"),
        F.count("ic").alias("n_days"),
    )
    return g.select(
        "model",
        "segment",
        "ic_mean",
        "ic_std",
        _ratio(F.col("ic_mean"), F.col("ic_std")).alias("icir"),
        "rank_ic_mean",
        "rank_ic_std",
        _ratio(F.col("rank_ic_mean"), F.col("rank_ic_std")).alias("rank_icir"),
        "n_days",
    )


def ic_monthly(daily_ic: DataFrame, scores: DataFrame) -> DataFrame:
    """Mean daily IC per calendar month, every month of each model's span shown."""
    span = scores.groupBy("model").agg(
        F.trunc(F.min("trade_date"), "month").alias("m0"), F.trunc(F.max("trade_date"), "month").alias("m1")
    )
    months = span.select("model", F.explode(F.sequence("m0", "m1", F.expr("INTERVAL 1 MONTH"))).alias("month"))
    monthly = daily_ic.groupBy("model", F.trunc("trade_date", "month").alias("month")).agg(F.avg("ic").alias("ic_mean"))
    return months.join(monthly, ["model", "month"], "left").select("model", "month", "ic_mean")


def _order_ranks(df: DataFrame) -> DataFrame:
    """Row numbers by score descending and ascending (instrument breaks ties in both) and the day's count.

    ``rn_last`` counts from the end of the descending order, where the last of tied names comes first.
    """
    desc = Window.partitionBy(*DAY).orderBy(F.col("score").desc(), F.col(INST).asc())
    asc = Window.partitionBy(*DAY).orderBy(F.col("score").asc(), F.col(INST).asc())
    n = F.count(F.lit(1)).over(Window.partitionBy(*DAY))
    ranked = df.select("*", F.row_number().over(desc).alias("rn_top"), F.row_number().over(asc).alias("rn_bottom"), n.alias("n"))
    return ranked.withColumn("rn_last", F.col("n") + 1 - F.col("rn_top"))


def long_short_return(pairs: DataFrame, q: float = 0.2) -> DataFrame:
    """Half the spread of mean labels between the top and bottom ``q`` of scores."""
    r = _order_ranks(pairs).withColumn("k", F.floor(F.col("n") * q))
    g = r.where(F.col("k") >= 1).groupBy(*DAY).agg(
        F.avg(F.when(F.col("rn_top") <= F.col("k"), F.col("label"))).alias("long"),
        F.avg(F.when(F.col("rn_bottom") <= F.col("k"), F.col("label"))).alias("short"),
        F.avg("label").alias("avg"),
    )
    return g.select(*DAY, ((F.col("long") - F.col("short")) / 2).alias("long_short"), "avg")


def long_short_precision(pairs: DataFrame, q: float = 0.2) -> DataFrame:
    """Share of top picks with above-average label and of bottom picks below it."""
    r = _order_ranks(pairs).withColumn("k", F.floor(F.col("n") * q))
    r = r.withColumn("dm", F.col("label") - F.avg("label").over(Window.partitionBy(*DAY)))
    top = F.col("rn_top") <= F.col("k")
    bottom = F.col("rn_bottom") <= F.col("k")
    g = r.where(F.col("k") >= 1).groupBy(*DAY).agg(
        (F.count_if(top & (F.col("dm") > 0)) / F.max("k")).alias("long_prec"),
        (F.count_if(bottom & (F.col("dm") < 0)) / F.max("k")).alias("short_prec"),
    )
    return g


def quantile_returns(pairs: DataFrame, n_buckets: int = 5) -> DataFrame:
    """Mean label of each of ``n_buckets`` equal score buckets per day; the remainder is dropped."""
    r = _order_ranks(pairs).withColumn("m", F.floor(F.col("n") / n_buckets))
    p = F.col("rn_top") - 1
    inb = r.where((F.col("m") >= 1) & (p < n_buckets * F.col("m")))
    bucket = (F.floor(p / F.col("m")) + 1).cast("int")
    return inb.groupBy(*DAY, bucket.alias("bucket")).agg(F.avg("label").alias("mean_label"))


def signal_autocorr(scores: DataFrame, calendar: DataFrame, lag: int = 1) -> DataFrame:
    """Rank correlation of each model's scores with its own scores ``lag`` trading days earlier."""
    s = valid_scores(scores).join(broadcast_if_small(calendar), "trade_date")
    prev = s.select("model", INST, (F.col("t") + lag).alias("t"), F.col("score").alias("prev_score"))
    pairs = s.join(prev, ["model", INST, "t"])
    ranked = pairs.select(
        *DAY, average_rank("score", DAY).alias("a"), average_rank("prev_score", DAY).alias("b")
    )
    out = ranked.groupBy(*DAY).agg(pearson(F.col("a"), F.col("b")).alias("autocorr"), F.count(F.lit(1)).alias("n"))
    return out.where(F.col("n") >= 2).select(*DAY, "autocorr")


def signal_turnover(scores: DataFrame, calendar: DataFrame, n_buckets: int = 5) -> DataFrame:
    """Share of today's top and bottom buckets that were not in yesterday's."""
    s = valid_scores(scores).join(broadcast_if_small(calendar), "trade_date")
    r = _order_ranks(s).withColumn("m", F.floor(F.col("n") / n_buckets))
    r = r.where(F.col("m") >= 1)
    flags = r.select(
        "model", "trade_date", "t", INST, "m", (F.col("rn_top") <= F.col("m")).alias("top"), (F.col("rn_last") <= F.col("m")).alias("bottom")
    )
    members = flags.where(F.col("top") | F.col("bottom"))
    prev = members.select(
        "model", INST, (F.col("t") + 1).alias("t"), F.col("top").alias("was_top"), F.col("bottom").alias("was_bottom")
    )
    days = flags.select("model", "trade_date", "t", "m").distinct()
    prev_days = days.select("model", (F.col("t") + 1).alias("t"))
    both = days.join(prev_days, ["model", "t"], "left_semi")
    kept = members.join(prev, ["model", INST, "t"]).groupBy("model", "t").agg(
        F.count_if(F.col("top") & F.col("was_top")).alias("top_kept"),
        F.count_if(F.col("bottom") & F.col("was_bottom")).alias("bottom_kept"),
    )
    j = both.join(kept, ["model", "t"], "left")
    m = F.col("m")
    return j.select(
        "model",
        "trade_date",
        (1 - F.coalesce(F.col("top_kept"), F.lit(0)) / m).alias("top_turnover"),
        (1 - F.coalesce(F.col("bottom_kept"), F.lit(0)) / m).alias("bottom_turnover"),
    )


def prediction_error(pairs: DataFrame, segments=SEGMENTS) -> DataFrame:
    """Mean squared error and its root per model and segment."""
    p = pairs.withColumn("segment", segment_of("trade_date", segments)).where(F.col("segment").isNotNull())
    g = p.groupBy("model", "segment").agg(
        F.avg((F.col("score") - F.col("label")) ** 2).alias("mse"), F.count(F.lit(1)).alias("n")
    )
    return g.select("model", "segment", "mse", F.sqrt("mse").alias("rmse"), "n")


def topk_long_short(scores: DataFrame, labels: DataFrame, k: int = 50) -> DataFrame:
    """Equal-weight top-k and bottom-k returns in excess of the day's mean."""
    s = valid_scores(scores)
    j = s.join(labels.select(INST, "trade_date", "label"), [INST, "trade_date"], "left")
    j = j.withColumn("r", F.when(finite("label"), F.col("label")).otherwise(F.lit(0.0)))
    r = _order_ranks(j)
    g = r.groupBy(*DAY).agg(
        F.avg(F.when(F.col("rn_top") <= k, F.col("r"))).alias("long"),
        F.avg(F.when(F.col("rn_last") <= k, F.col("r"))).alias("short"),
        F.avg("r").alias("all"),
    )
    le = F.col("long") - F.col("all")
    se = F.col("all") - F.col("short")
    return g.select(*DAY, le.alias("long_excess"), se.alias("short_excess"), (le + se).alias("total"))


def return_curves(series: DataFrame, value: str = "total", key: str = "model") -> DataFrame:
    """Running cumulative sum and drawdown from its running peak."""
    w = Window.partitionBy(key).orderBy("trade_date").rowsBetween(Window.unboundedPreceding, 0)
    staged = series.select(key, "trade_date", F.sum(value).over(w).alias("cum"))
    return staged.select(key, "trade_date", "cum", (F.col("cum") - F.max("cum").over(w)).alias("drawdown"))


def risk_summary(series: DataFrame, value: str = "total", key: str = "model", periods: int = RISK_PERIODS) -> DataFrame:
    """Additive risk report: mean, std, annualised return, information ratio, max drawdown."""
    curves = return_curves(series, value, key)
    dd = curves.groupBy(key).agg(F.min("drawdown").alias("max_drawdown"))
    g = series.groupBy(key).agg(F.avg(value).alias("mean"), F.stddev_samp(value).alias("std"))
    g = g.join(dd, key)
    return g.select(
        key,
        "mean",
        "std",
        (F.col("mean") * periods).alias("annualized_return"),
        F.when(F.col("std") != 0, F.col("mean") / F.col("std") * math.sqrt(periods)).alias("information_ratio"),
        "max_drawdown",
    )


def ensemble_average(scores: DataFrame, models: list[str] | None = None, after: str | None = None) -> DataFrame:
    """Per-day z-scores of each model averaged across models."""
    s = valid_scores(scores)
    if models is not None:
        s = s.where(F.col("model").isin(*models))
    if after is not None:
        s = s.where(F.col("trade_date") > F.lit(after).cast("date"))
    w = Window.partitionBy(*DAY)
    std = F.stddev_samp("score").over(w)
    z = F.when(std.isNotNull() & (std != 0), (F.col("score") - F.avg("score").over(w)) / std)
    zs = s.select("trade_date", INST, z.alias("z"))
    g = zs.groupBy("trade_date", INST).agg(F.avg("z").alias("score"), F.count("z").cast("int").alias("n_models"))
    return g.where(F.col("n_models") > 0)


def signal_asof(scores: DataFrame, calendar: DataFrame, step: int = 5) -> DataFrame:
    """For each rebalance step, each instrument's last valid score of the previous step."""
    cal = broadcast_if_small(calendar)
    s = valid_scores(scores).join(cal, "trade_date").withColumn("step", F.floor(F.col("t") / step).cast("int"))
    last = s.groupBy("model", INST, "step").agg(F.max(F.struct("t", "score")).alias("v"))
    nxt = last.select("model", INST, (F.col("step") + 1).alias("step"), F.col("v.score").alias("score"))
    step_dates = calendar.groupBy(F.floor(F.col("t") / step).cast("int").alias("step")).agg(
        F.min("trade_date").alias("step_date")
    )
    return nxt.join(broadcast_if_small(step_dates), "step").select("model", "step_date", INST, "score")


def inverse_vol_weights(scores: DataFrame, vol: DataFrame, k: int = 50) -> DataFrame:
    """Weights proportional to 1/volatility among each model's top-k eligible picks per day."""
    s = valid_scores(scores).join(vol.select(INST, "trade_date", "ret_std"), [INST, "trade_date"])
    s = s.where(finite("ret_std") & (F.col("ret_std") > 0))
    w = Window.partitionBy(*DAY).orderBy(F.col("score").desc(), F.col(INST).asc())
    top = s.withColumn("rn", F.row_number().over(w)).where(F.col("rn") <= k)
    inv = 1.0 / F.col("ret_std")
    return top.select(*DAY, INST, (inv / F.sum(inv).over(Window.partitionBy(*DAY))).alias("weight"))
