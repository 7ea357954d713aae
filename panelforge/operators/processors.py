"""Data processors of the learning pipeline: fitted scalers, fills, outlier treatment and row filters.

Fitted processors keep fit and transform apart.  ``fit_*`` aggregates
statistics over a training date range into a table with one row per feature
(or per instrument and feature); ``apply_*`` projects them onto any range.
Per-feature statistics are a handful of numbers and are inlined as literals,
so the panel is neither joined nor shuffled; per-instrument statistics are
joined on the instrument, the key the panel is already partitioned by.

Cross-sectional processors partition by date, a group bounded by the
universe; per-instrument ones by instrument, a group bounded by the calendar.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelforge.functions.arith import finite
from panelforge.operators.quantiles import exact_quantiles

INST = "instrument"
DATE = "trade_date"
MAD_SCALE = 1.4826
CLIP = 3.0
EPS = 1e-12


def _in_range(fit_start: str, fit_end: str) -> Column:
    return F.col(DATE).between(F.lit(fit_start).cast("date"), F.lit(fit_end).cast("date"))


def _finite_or_null(c: str) -> Column:
    return F.when(finite(c), F.col(c))


def _stack(wide: DataFrame, features: list[str], stats: list[str]) -> DataFrame:
    """One row per feature from a one-row frame of ``{feature}__{stat}`` columns."""
    parts = ", ".join(f"'{f}', " + ", ".join(f"`{f}__{s}`" for s in stats) for f in features)
    return wide.selectExpr(f"stack({len(features)}, {parts}) as (feature, {', '.join(stats)})")


def _fitted(stats: DataFrame, features: list[str]) -> dict[str, dict]:
    return {r["feature"]: r.asDict() for r in stats.where(F.col("feature").isin(features)).collect()}


# ---------------------------------------------------------------- fitted scalers
def fit_minmax(df: DataFrame, features: list[str], fit_start: str, fit_end: str) -> DataFrame:
    aggs = []
    for f in features:
        v = _finite_or_null(f)
        aggs += [F.min(v).alias(f"{f}__lo"), F.max(v).alias(f"{f}__hi")]
    return _stack(df.where(_in_range(fit_start, fit_end)).agg(*aggs), features, ["lo", "hi"])


def apply_minmax(df: DataFrame, stats: DataFrame, features: list[str], keys: list[str]) -> DataFrame:
    """``(x - min) / (max - min)`` with training-range bounds; a constant column passes through."""
    fitted = _fitted(stats, features)
    out = []
    for f in features:
        s = fitted.get(f, {})
        lo, hi = s.get("lo"), s.get("hi")
        x = F.col(f)
        scaled = x if lo is None or hi is None or hi == lo else (x - F.lit(lo)) / F.lit(hi - lo)
        out.append(F.when(finite(x), scaled).otherwise(x).alias(f))
    return df.select(*keys, *out)


def fit_robust(df: DataFrame, features: list[str], fit_start: str, fit_end: str) -> DataFrame:
    """Median and median absolute deviation of each feature over the training range, exact at any size."""
    rows = df.where(_in_range(fit_start, fit_end)).select(*[_finite_or_null(f).alias(f) for f in features])
    return median_and_deviation(rows, features)


def median_and_deviation(rows: DataFrame, features: list[str]) -> DataFrame:
    """``(feature, median, mad)`` over the non-null values of each feature."""
    found = {r["feature"]: r["quantiles"][0] for r in exact_quantiles(rows, features, [0.5]).collect()}
    away = rows.select(*[F.abs(F.col(f) - F.lit(found.get(f))).alias(f) for f in features])
    spread = {r["feature"]: r["quantiles"][0] for r in exact_quantiles(away, features, [0.5]).collect()}
    return rows.sparkSession.createDataFrame([(f, found.get(f), spread.get(f)) for f in features], "feature string, median double, mad double")


def apply_robust(df: DataFrame, stats: DataFrame, features: list[str], keys: list[str], clip: float = CLIP) -> DataFrame:
    """``(x - median) / ((MAD + eps) * 1.4826)``, clipped to ``+-clip``."""
    fitted = _fitted(stats, features)
    out = []
    for f in features:
        s = fitted.get(f, {})
        med, mad = s.get("median"), s.get("mad")
        x = F.col(f)
        if med is None or mad is None:
            out.append(x.alias(f))
            continue
        z = (x - F.lit(med)) / F.lit((mad + EPS) * MAD_SCALE)
        out.append(F.when(finite(x), F.greatest(F.lit(-clip), F.least(F.lit(clip), z))).otherwise(x).alias(f))
    return df.select(*keys, *out)


# ---------------------------------------------------------------- cross-sectional processors
def cs_robust_zscore(df: DataFrame, features: list[str], keys: list[str], clip: bool = True, date: str = DATE) -> DataFrame:
    """Per date: ``(x - median) / (MAD * 1.4826)``, clipped to +-3 when ``clip``."""
    day = Window.partitionBy(date)
    staged = df
    for f in features:
        v = _finite_or_null(f)
        staged = staged.withColumn(f"__c_{f}", v - F.percentile(v, F.lit(0.5)).over(day))
    out = []
    for f in features:
        c = F.col(f"__c_{f}")
        mad = F.percentile(F.abs(c), F.lit(0.5)).over(day) * MAD_SCALE
        z = F.try_divide(c, mad)
        if clip:
            z = F.when(z.isNotNull(), F.greatest(F.lit(-CLIP), F.least(F.lit(CLIP), z)))
        out.append(z.alias(f))
    return staged.select(*keys, *out)


def cs_fill_mean(df: DataFrame, features: list[str], keys: list[str], date: str = DATE) -> DataFrame:
    """Missing values replaced by the date's mean of the feature."""
    day = Window.partitionBy(date)
    return df.select(*keys, *[F.coalesce(F.col(f), F.avg(_finite_or_null(f)).over(day)).alias(f) for f in features])


def cs_replace_inf(df: DataFrame, features: list[str], keys: list[str], date: str = DATE) -> DataFrame:
    """Infinite values replaced by the date's mean of the finite values."""
    day = Window.partitionBy(date)
    out = []
    for f in features:
        inf = F.abs(F.col(f)) == F.lit(float("inf"))
        out.append(F.when(inf, F.avg(_finite_or_null(f)).over(day)).otherwise(F.col(f)).alias(f))
    return df.select(*keys, *out)


def fill_constant(df: DataFrame, features: list[str], value: float = 0.0) -> DataFrame:
    """Missing (and NaN) values of ``features`` set to ``value``."""
    return df.withColumns({f: F.coalesce(F.nanvl(F.col(f), F.lit(None).cast("double")), F.lit(value)) for f in features})


def tanh_denoise(df: DataFrame, features: list[str]) -> DataFrame:
    """``tanh(x - 1)`` on feature columns, squeezing large values."""
    return df.withColumns({f: F.tanh(F.col(f) - 1) for f in features})


# ---------------------------------------------------------------- outliers
def fit_outlier_bounds(df: DataFrame, features: list[str], method: str = "iqr", k: float = 1.5, q: float = 0.01) -> DataFrame:
    """Lower and upper bounds per feature: IQR fences, mean +- k std, or the ``q`` / ``1 - q`` quantiles."""
    values = df.select(*[_finite_or_null(f).alias(f) for f in features])
    if method == "zscore":
        aggs = []
        for f in features:
            aggs += [(F.avg(f) - k * F.stddev_samp(f)).alias(f"{f}__lo"), (F.avg(f) + k * F.stddev_samp(f)).alias(f"{f}__hi")]
        return _stack(values.agg(*aggs), features, ["lo", "hi"])
    if method not in ("iqr", "quantile"):
        raise ValueError(f"unknown outlier method {method!r}")
    found = exact_quantiles(values, features, [0.25, 0.75] if method == "iqr" else [q, 1 - q])
    room = k * (F.col("quantiles")[1] - F.col("quantiles")[0]) if method == "iqr" else F.lit(0.0)
    bounds = {r["feature"]: (r["lo"], r["hi"]) for r in found.select("feature", (F.col("quantiles")[0] - room).alias("lo"), (F.col("quantiles")[1] + room).alias("hi")).collect()}
    return df.sparkSession.createDataFrame([(f, *bounds.get(f, (None, None))) for f in features], "feature string, lo double, hi double")


def flag_outliers(df: DataFrame, bounds: DataFrame, features: list[str], keys: list[str]) -> DataFrame:
    """``{feature}_outlier``: true where a finite value lies outside its bounds."""
    fitted = _fitted(bounds, features)
    flags = []
    for f in features:
        lo, hi = fitted[f]["lo"], fitted[f]["hi"]
        out = finite(f) & ((F.col(f) < F.lit(lo)) | (F.col(f) > F.lit(hi)))
        flags.append(F.coalesce(out, F.lit(False)).alias(f"{f}_outlier"))
    return df.select(*keys, *features, *flags)


def treat_outliers(
    df: DataFrame, bounds: DataFrame, features: list[str], keys: list[str], how: str = "clip", max_missing: float = 0.5
) -> DataFrame:
    """Clip values to their bounds (``clip``), or null them and drop rows missing more than ``max_missing`` (``null``)."""
    fitted = _fitted(bounds, features)
    cols = []
    for f in features:
        lo, hi = F.lit(fitted[f]["lo"]), F.lit(fitted[f]["hi"])
        x = F.col(f)
        if how == "clip":
            cols.append(F.when(finite(x), F.greatest(lo, F.least(hi, x))).otherwise(x).alias(f))
        elif how == "null":
            cols.append(F.when(finite(x) & (x >= lo) & (x <= hi), x).alias(f))
        else:
            raise ValueError(f"unknown treatment {how!r}")
    out = df.select(*keys, *cols)
    if how == "null":
        missing = sum((F.col(f).isNull().cast("int") for f in features), F.lit(0))
        out = out.where(missing <= F.lit(max_missing * len(features)))
    return out


# ---------------------------------------------------------------- per-instrument processors
def fill_by_instrument(df: DataFrame, features: list[str], keys: list[str], method: str = "ffill", order: str = "t") -> DataFrame:
    """Fill each instrument's gaps forward, backward, or with its mean or median; what stays missing becomes 0."""
    run = Window.partitionBy(INST).orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    back = Window.partitionBy(INST).orderBy(F.col(order).desc()).rowsBetween(Window.unboundedPreceding, 0)
    whole = Window.partitionBy(INST)
    out = []
    for f in features:
        v = _finite_or_null(f)
        if method == "ffill":
            filled = F.last(v, ignorenulls=True).over(run)
        elif method == "bfill":
            filled = F.last(v, ignorenulls=True).over(back)
        elif method == "mean":
            filled = F.coalesce(v, F.avg(v).over(whole))
        elif method == "median":
            filled = F.coalesce(v, F.percentile(v, F.lit(0.5)).over(whole))
        else:
            raise ValueError(f"unknown fill {method!r}")
        out.append(F.coalesce(filled, F.lit(0.0)).alias(f))
    return df.select(*keys, order, *out) if order not in keys else df.select(*keys, *out)


def norm_by_instrument(df: DataFrame, features: list[str], keys: list[str], method: str = "standard") -> DataFrame:
    """Scale each instrument's series by its own statistics: ``standard``, ``robust`` (median/IQR) or ``minmax``."""
    whole = Window.partitionBy(INST)
    out = []
    for f in features:
        v = _finite_or_null(f)
        if method == "standard":
            z = F.try_divide(v - F.avg(v).over(whole), F.stddev_samp(v).over(whole))
        elif method == "robust":
            qs = F.percentile(v, F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))).over(whole)
            z = F.try_divide(v - qs[1], qs[2] - qs[0])
        elif method == "minmax":
            lo, hi = F.min(v).over(whole), F.max(v).over(whole)
            z = F.try_divide(v - lo, hi - lo)
        else:
            raise ValueError(f"unknown scaling {method!r}")
        out.append(z.alias(f))
    return df.select(*keys, *out)


# ---------------------------------------------------------------- rows and matrices
def drop_null_rows(df: DataFrame, columns: list[str]) -> DataFrame:
    """Rows with a value in every one of ``columns`` (NaN counts as missing)."""
    ok = F.lit(True)
    for c in columns:
        ok = ok & F.col(c).isNotNull() & ~F.isnan(F.col(c))
    return df.where(ok)


def trim_rows(df: DataFrame, left: int = 0, right: int = 0, order: str = "t") -> DataFrame:
    """Each instrument's series without its first ``left`` and last ``right`` rows."""
    w = Window.partitionBy(INST).orderBy(order)
    n = F.count(F.lit(1)).over(Window.partitionBy(INST))
    rn = F.row_number().over(w)
    return df.withColumn("__rn", rn).withColumn("__n", n).where(
        (F.col("__rn") > left) & (F.col("__rn") <= F.col("__n") - right)
    ).drop("__rn", "__n")


def filter_by_coverage(df: DataFrame, start: str, end: str) -> DataFrame:
    """Rows of instruments whose data starts on or before ``start`` and ends on or after ``end``."""
    span = df.groupBy(INST).agg(F.min(DATE).alias("__lo"), F.max(DATE).alias("__hi"))
    ok = span.where((F.col("__lo") <= F.lit(start).cast("date")) & (F.col("__hi") >= F.lit(end).cast("date")))
    return df.join(ok.select(INST), INST, "left_semi")


def filter_by_name(df: DataFrame, patterns: list[str], start: str | None = None, end: str | None = None) -> DataFrame:
    """Instruments whose code starts with one of ``patterns`` (regular expressions); dates outside [start, end] untouched."""
    match = F.col(INST).rlike("^(?:" + "|".join(patterns) + ")")
    if start is None and end is None:
        return df.where(match)
    inside = F.lit(True)
    if start is not None:
        inside = inside & (F.col(DATE) >= F.lit(start).cast("date"))
    if end is not None:
        inside = inside & (F.col(DATE) <= F.lit(end).cast("date"))
    return df.where(match | ~inside)


def time_weights(df: DataFrame, ranges: list[tuple[str, str, float]], default: float = 1.0) -> DataFrame:
    """A sample weight ``w`` per row from date ranges; a later range in the list wins an overlap."""
    w = F.lit(default)
    for start, end, weight in ranges:
        inside = F.col(DATE).between(F.lit(start).cast("date"), F.lit(end).cast("date"))
        w = F.when(inside, F.lit(float(weight))).otherwise(w)
    return df.withColumn("w", w)


def feature_matrix(df: DataFrame, features: list[str], out: str = "features") -> DataFrame:
    """An MLlib vector per row with missing and infinite values set to 0."""
    from pyspark.ml.feature import VectorAssembler

    clean = df.withColumns({f: F.when(finite(f), F.col(f)).otherwise(F.lit(0.0)) for f in features})
    return VectorAssembler(inputCols=features, outputCol=out).transform(clean)


# ---------------------------------------------------------------- family transforms and pipelines
FAMILY_TRANSFORMS = {
    "root": lambda c: F.signum(c) * F.sqrt(F.abs(c)),
    "log": lambda c: F.signum(c) * F.log1p(F.abs(c)),
    "exp": lambda c: F.expm1(c),
}
# Robust z-scores beyond +-SQUEEZE_FROM are squeezed into SQUEEZE_FROM..SQUEEZE_TO.
SQUEEZE_FROM, SQUEEZE_TO = 3.0, 3.5


def cs_family_norm(df: DataFrame, families: dict[str, list[str]], keys: list[str], date: str = DATE) -> DataFrame:
    """Per-family transform (signed root, signed log, exp), then a per-date robust z-score with squeezed tails.

    Within each date, values beyond +-3 are mapped linearly from (3, max]
    onto (3, 3.5] (and likewise below -3), so extremes keep their order but
    cannot dominate.  Median, MAD, max and min are window aggregates over the
    date's cross-section.
    """
    features = [f for cols in families.values() for f in cols]
    transformed = df.select(*keys, *[FAMILY_TRANSFORMS[fam](_finite_or_null(f)).alias(f) for fam, cols in families.items() for f in cols])
    z = cs_robust_zscore(transformed, features, keys, clip=False, date=date)
    day = Window.partitionBy(date)
    out = []
    for f in features:
        c = F.col(f)
        hi, lo = F.max(c).over(day), F.min(c).over(day)
        span = SQUEEZE_TO - SQUEEZE_FROM
        up = SQUEEZE_FROM + span * F.try_divide(c - SQUEEZE_FROM, hi - SQUEEZE_FROM)
        down = -SQUEEZE_FROM - span * F.try_divide(-SQUEEZE_FROM - c, -SQUEEZE_FROM - lo)
        out.append(F.when(c > SQUEEZE_FROM, up).when(c < -SQUEEZE_FROM, down).otherwise(c).alias(f))
    return z.select(*keys, *out)


def processor_pipeline(raw: DataFrame, infer_steps: list, learn_steps: list, mode: str = "append") -> dict[str, DataFrame]:
    """Raw, inference and learning views of a dataset.

    Each step is a ``DataFrame -> DataFrame`` function (the processors of
    this module with their arguments bound).  The inference view applies
    ``infer_steps`` to the raw rows; the learning view applies
    ``learn_steps`` after them (``mode='append'``) or to the raw rows alone
    (``mode='independent'``).  Steps are lazy transforms, so shared prefixes
    are planned once per action.
    """
    infer = reduce(lambda df, step: step(df), infer_steps, raw)
    start = infer if mode == "append" else raw
    learn = reduce(lambda df, step: step(df), learn_steps, start)
    return {"raw": raw, "infer": infer, "learn": learn}
