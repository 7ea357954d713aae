"""Data-quality checks and profiles.

Each check is an aggregate: per-instrument checks group by instrument (the
panel's own partitioning), per-date profiles group by date after unpivoting
features with ``stack``.  Reports are small; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelforge.functions.arith import finite
from panelforge.functions.windows import ordered
from panelforge.operators.quantiles import exact_quantiles

INST = "instrument"
# Largest relative day-to-day step tolerated in prices and in volume.
PRICE_JUMP = 0.5
VOLUME_JUMP = 3.0
# Largest calendar gap, in days, between consecutive bars.
MAX_GAP_DAYS = 7
# Relative and absolute tolerance for matching a stored value to its source.
RTOL, ATOL = 1e-5, 1e-8


def _unpivot(df: DataFrame, keys: list[str], cols: list[str], name: str = "field", value: str = "value") -> DataFrame:
    pairs = ", ".join(f"'{c}', CAST(`{c}` AS DOUBLE)" for c in cols)
    return df.selectExpr(*[f"`{k}`" for k in keys], f"stack({len(cols)}, {pairs}) AS ({name}, {value})")


def check_missing(aligned: DataFrame, limit: int = 20) -> DataFrame:
    """Instruments with more than ``limit`` missing values in any OHLCV column."""
    cols = ["open", "high", "low", "close", "volume"]
    counts = aligned.groupBy(INST).agg(
        *[F.count_if(F.col(c).isNull()).alias(f"null_{c}") for c in cols]
    )
    over = F.lit(False)
    for c in cols:
        over = over | (F.col(f"null_{c}") > limit)
    return counts.where(over)


def check_jumps(bars: DataFrame) -> DataFrame:
    """First date and largest relative step per (symbol, field) where a step exceeds its threshold."""
    cols = ["open", "high", "low", "close", "volume"]
    w = ordered("symbol", "trade_date")
    steps = bars.select(
        "symbol",
        "trade_date",
        *[
            F.when(F.lag(c).over(w) != 0, F.abs(F.col(c) / F.lag(c).over(w) - 1)).alias(c)
            for c in cols
        ],
    )
    long = _unpivot(steps, ["symbol", "trade_date"], cols, "field", "step")
    limit = F.when(F.col("field") == "volume", F.lit(VOLUME_JUMP)).otherwise(F.lit(PRICE_JUMP))
    big = F.col("step") > limit
    out = long.groupBy("symbol", "field").agg(
        F.min(F.when(big, F.col("trade_date"))).alias("first_date"), F.max("step").alias("max_step")
    )
    return out.where(F.col("first_date").isNotNull())


def check_gaps(clean: DataFrame, max_days: int = MAX_GAP_DAYS) -> DataFrame:
    """Consecutive bars of an instrument more than ``max_days`` calendar days apart."""
    prev = F.lag("trade_date").over(ordered(INST, "trade_date"))
    staged = clean.select(INST, prev.alias("prev_date"), "trade_date")
    gap = F.datediff("trade_date", "prev_date")
    return staged.where(gap > max_days).select(INST, "prev_date", "trade_date", gap.cast("int").alias("gap_days"))


def check_integrity(bars: DataFrame) -> DataFrame:
    """One row of violation counts over the stored bars."""
    o, h, lo, c = (F.col(x) for x in ("open", "high", "low", "close"))
    prev = F.lag("close").over(ordered("symbol", "trade_date"))
    staged = bars.select(o, h, lo, c, F.try_divide(c, prev).alias("ratio"))
    non_pos = (o <= 0) | (h <= 0) | (lo <= 0) | (c <= 0)
    bad = (h < lo) | (h < o) | (h < c) | (lo > o) | (lo > c)
    big = (F.col("ratio") < 0.5) | (F.col("ratio") > 1.5)
    return staged.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.coalesce(non_pos, F.lit(False))).alias("non_positive"),
        F.count_if(F.coalesce(bad, F.lit(False))).alias("bad_range"),
        F.count_if(F.coalesce(big, F.lit(False))).alias("big_move"),
    )


SUMMARY_COLS = ["open", "high", "low", "close", "volume", "amount", "turnover_rate", "factor"]


def dataset_summary(clean: DataFrame) -> DataFrame:
    """Row and instrument counts, date range, close moments and a completeness score."""
    cells = F.lit(len(SUMMARY_COLS)) * F.count(F.lit(1))
    nulls = sum((F.count_if(F.col(c).isNull()) for c in SUMMARY_COLS), F.lit(0))
    infs = sum((F.count_if(F.abs(F.col(c)) == float("inf")) for c in SUMMARY_COLS), F.lit(0))
    return clean.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.countDistinct(INST).alias("n_instruments"),
        F.min("trade_date").alias("first_date"),
        F.max("trade_date").alias("last_date"),
        F.avg("close").alias("close_mean"),
        F.stddev_samp("close").alias("close_std"),
        (1 - F.try_divide(nulls, cells) - F.try_divide(infs, cells)).alias("score"),
    )


def profile_missing(features: DataFrame, cols: list[str]) -> DataFrame:
    """Per (date, feature): rows, NULLs and infinities."""
    long = _unpivot(features, ["trade_date"], cols, "feature", "x")
    x = F.col("x")
    return long.groupBy("trade_date", "feature").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(x.isNull()).alias("n_null"),
        F.count_if(x.isNotNull() & (F.abs(x) == float("inf"))).alias("n_inf"),
    )


def _bias_corrected(n: Column, g1: Column, g2: Column, var_pop: Column) -> tuple[Column, Column]:
    """Sample skewness G1 and excess kurtosis G2 from population moments (0 for a flat sample)."""
    flat = var_pop <= 1e-14
    skew = F.when(n >= 3, F.when(flat, F.lit(0.0)).otherwise(g1 * F.sqrt(n * (n - 1)) / (n - 2)))
    kurt = F.when(
        n >= 4, F.when(flat, F.lit(0.0)).otherwise((n - 1) / ((n - 2) * (n - 3)) * ((n + 1) * g2 + 6))
    )
    return skew, kurt


def profile_moments(features: DataFrame, cols: list[str]) -> DataFrame:
    """Per (date, feature) over finite values: mean, sample std, skewness and excess kurtosis."""
    long = _unpivot(features, ["trade_date"], cols, "feature", "x")
    ok = long.where(finite("x"))
    x = F.col("x")
    flat = F.var_pop(x) <= 1e-14
    j = ok.groupBy("trade_date", "feature").agg(
        F.count(x).cast("double").alias("n"),
        F.avg(x).alias("mean"),
        F.stddev_samp(x).alias("std"),
        F.var_pop(x).alias("vp"),
        F.when(~flat, F.skewness(x)).alias("g1"),
        F.when(~flat, F.kurtosis(x)).alias("g2"),
    )
    skew, kurt = _bias_corrected(F.col("n"), F.col("g1"), F.col("g2"), F.col("vp"))
    return j.select("trade_date", "feature", "mean", "std", skew.alias("skew"), kurt.alias("kurt"))


def reconcile_tables(source: DataFrame, stored: DataFrame) -> DataFrame:
    """Per instrument: rows only in the source, only in the store, and mismatched OHLCV cells."""
    cols = ["open", "high", "low", "close", "volume"]
    a = source.select(INST, "trade_date", F.lit(True).alias("in_a"), *[F.col(c).cast("double").alias(f"a_{c}") for c in cols])
    b = stored.select(INST, "trade_date", F.lit(True).alias("in_b"), *[F.col(c).cast("double").alias(f"b_{c}") for c in cols])
    j = a.join(b, [INST, "trade_date"], "full")
    both = F.col("in_a").isNotNull() & F.col("in_b").isNotNull()

    def differs(c: str) -> Column:
        x, y = F.col(f"a_{c}"), F.col(f"b_{c}")
        same = (x.isNull() & y.isNull()) | (F.abs(x - y) <= ATOL + RTOL * F.abs(y))
        return both & ~F.coalesce(same, F.lit(False))

    mism = sum((F.when(differs(c), 1).otherwise(0) for c in cols), F.lit(0))
    return j.groupBy(INST).agg(
        F.count_if(F.col("in_b").isNull()).alias("only_source"),
        F.count_if(F.col("in_a").isNull()).alias("only_stored"),
        F.sum(mism).cast("long").alias("mismatched"),
    )


def check_columns(bars: DataFrame, key: str = "symbol") -> DataFrame:
    """Per code, the OHLCV columns that are entirely missing and whether the adjustment is absent.

    A column counts as missing for a code when none of its rows has a value;
    the adjustment (``adj_close``) likewise.  Only codes with a finding are
    returned, with the missing columns listed in order.
    """
    cols = ["open", "high", "low", "close", "volume"]
    counts = bars.groupBy(key).agg(*[F.count(c).alias(f"n_{c}") for c in [*cols, "adj_close"]])
    missing = F.filter(
        F.array(*[F.when(F.col(f"n_{c}") == 0, F.lit(c)) for c in cols]), lambda x: x.isNotNull()
    )
    no_factor = F.col("n_adj_close") == 0
    return counts.select(key, missing.alias("missing_columns"), no_factor.alias("factor_missing")).where(
        (F.size("missing_columns") > 0) | F.col("factor_missing")
    )


def profile_distinct(df: DataFrame, cols: list[str], date: str = "trade_date") -> DataFrame:
    """Distinct values per date and field, counting a missing value (NULL or NaN) as one more value.

    Fields are unpivoted first, so each (date, field, value) is deduplicated
    map-side before the count; no per-column distinct aggregate is expanded.
    """
    long = _unpivot(df, [date], cols).withColumn("value", F.nanvl(F.col("value"), F.lit(None).cast("double")))
    distinct = long.select(date, "field", "value").distinct()
    return distinct.groupBy(date, "field").agg(
        F.count("value").alias("n_values"),
        F.max(F.col("value").isNull().cast("int")).cast("boolean").alias("has_missing"),
    ).select(date, "field", (F.col("n_values") + F.col("has_missing").cast("int")).alias("n_distinct"), "has_missing")


def profile_histogram(df: DataFrame, cols: list[str], bins: int = 20) -> DataFrame:
    """Equal-width histogram of each field's finite values over its own [min, max].

    Two aggregates: the per-field range (one row per field, broadcast) and
    the per-(field, bin) counts.  A field with a single value puts all rows
    in bin 1.  Output: field, bin, lower, upper, count.
    """
    long = _unpivot(df, [], cols).where(finite(F.col("value")))
    ranges = long.groupBy("field").agg(F.min("value").alias("lo"), F.max("value").alias("hi"))
    width = (F.col("hi") - F.col("lo")) / bins
    b = F.when(F.col("hi") > F.col("lo"), F.least(F.width_bucket("value", "lo", "hi", F.lit(bins)), F.lit(bins))).otherwise(1)
    counted = long.join(F.broadcast(ranges), "field").groupBy("field", "lo", "hi", b.alias("bin")).agg(F.count(F.lit(1)).alias("count"))
    return counted.select(
        "field",
        F.col("bin").cast("int").alias("bin"),
        (F.col("lo") + (F.col("bin") - 1) * width).alias("lower"),
        (F.col("lo") + F.col("bin") * width).alias("upper"),
        "count",
    )


def prediction_profile(scores: DataFrame, value: str = "score", keys=("model",)) -> DataFrame:
    """Score moments and exact quartiles overall, per date and per instrument.

    ``level`` says which grouping a row belongs to (``all``, ``date`` or
    ``instrument``); the other grouping column is NULL there.
    """
    v = F.col(value)
    ok = scores.where(finite(v))
    moments = [
        F.count(v).alias("n"), F.avg(v).alias("mean"), F.stddev_samp(v).alias("std"), F.skewness(v).alias("skew"), F.kurtosis(v).alias("kurt"),
        F.min(v).alias("min"), F.max(v).alias("max"),
    ]
    quartiles = [0.25, 0.5, 0.75]
    # A date holds a row per instrument and an instrument one per date; only the overall level has no such bound.
    cols = [*keys, "trade_date", INST]
    parts = ok.groupingSets([[*keys, "trade_date"], [*keys, INST]], *cols).agg(*moments, F.percentile(v, quartiles).alias("quantiles"))
    parts = parts.withColumn("level", F.when(F.col(INST).isNull(), "date").otherwise("instrument"))
    overall = ok.groupBy(*keys).agg(*moments).join(exact_quantiles(ok, [value], quartiles, keys).drop("feature"), list(keys))
    found = parts.unionByName(overall.withColumn("level", F.lit("all")), allowMissingColumns=True)
    q = F.col("quantiles")
    return found.select("level", *cols, "n", "mean", "std", "skew", "kurt", "min", q[0].alias("q25"), q[1].alias("median"), q[2].alias("q75"), "max")
