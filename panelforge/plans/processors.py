"""Learning-pipeline processors as jobs over the default feature table.

Each job reads the feeds, computes the default features for every instrument
and date, and applies one processor: fitted scalers learn on the training
range only and are applied to every date; cross-sectional processors work
per date; per-instrument ones per instrument.
"""

from __future__ import annotations

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelforge.operators import labels, processors
from panelforge.operators.cross_section import apply_zscore, fit_zscore
from panelforge.plans.daily import FEATURES, KEYS, all_features, panel

FIT_START, FIT_END = "2019-01-01", "2022-12-31"


def _feats(spark: SparkSession, data_dir: str) -> DataFrame:
    return all_features(spark, data_dir)


def norm_minmax(spark: SparkSession, data_dir: str) -> DataFrame:
    f = _feats(spark, data_dir)
    return processors.apply_minmax(f, processors.fit_minmax(f, FEATURES, FIT_START, FIT_END), FEATURES, KEYS)


def norm_zscore(spark: SparkSession, data_dir: str) -> DataFrame:
    f = _feats(spark, data_dir)
    return apply_zscore(f, fit_zscore(f, FEATURES, FIT_START, FIT_END), FEATURES, KEYS)


def norm_robust(spark: SparkSession, data_dir: str) -> DataFrame:
    f = _feats(spark, data_dir)
    return processors.apply_robust(f, processors.fit_robust(f, FEATURES, FIT_START, FIT_END), FEATURES, KEYS)


def cs_robust_zscore(spark: SparkSession, data_dir: str) -> DataFrame:
    return processors.cs_robust_zscore(_feats(spark, data_dir), FEATURES, KEYS)


def cs_fill_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    return processors.cs_fill_mean(_feats(spark, data_dir), FEATURES, KEYS)


def cs_replace_inf(spark: SparkSession, data_dir: str) -> DataFrame:
    return processors.cs_replace_inf(_feats(spark, data_dir), FEATURES, KEYS)


def fill_constant(spark: SparkSession, data_dir: str, value: float = 0.0) -> DataFrame:
    return processors.fill_constant(_feats(spark, data_dir), FEATURES, value).select(*KEYS, *FEATURES)


def tanh_denoise(spark: SparkSession, data_dir: str) -> DataFrame:
    return processors.tanh_denoise(_feats(spark, data_dir), FEATURES).select(*KEYS, *FEATURES)


def flag_outliers(spark: SparkSession, data_dir: str, method: str = "iqr") -> DataFrame:
    f = _feats(spark, data_dir)
    bounds = processors.fit_outlier_bounds(f.where(F.col("trade_date") <= F.lit(FIT_END).cast("date")), FEATURES, method)
    return processors.flag_outliers(f, bounds, FEATURES, KEYS)


def treat_outliers(spark: SparkSession, data_dir: str, how: str = "clip") -> DataFrame:
    """Values clipped to the training range's 1% and 99% quantiles."""
    f = _feats(spark, data_dir)
    train = f.where(F.col("trade_date") <= F.lit(FIT_END).cast("date"))
    bounds = processors.fit_outlier_bounds(train, FEATURES, "quantile", q=0.01)
    return processors.treat_outliers(f, bounds, FEATURES, KEYS, how)


def fill_by_instrument(spark: SparkSession, data_dir: str, method: str = "ffill") -> DataFrame:
    return processors.fill_by_instrument(_feats(spark, data_dir), FEATURES, KEYS, method)


def norm_by_instrument(spark: SparkSession, data_dir: str, method: str = "robust") -> DataFrame:
    return processors.norm_by_instrument(_feats(spark, data_dir), FEATURES, KEYS, method)


def drop_null_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return processors.drop_null_rows(_feats(spark, data_dir), FEATURES).select(*KEYS, *FEATURES)


def trim_rows(spark: SparkSession, data_dir: str, left: int = 20, right: int = 2) -> DataFrame:
    """Each instrument's features without the first rows (incomplete windows) and the last (no label yet)."""
    return processors.trim_rows(_feats(spark, data_dir), left, right).select(*KEYS, *FEATURES)


def filter_by_coverage(spark: SparkSession, data_dir: str, start: str = "2020-01-02", end: str = "2024-12-31") -> DataFrame:
    return processors.filter_by_coverage(panel(spark, data_dir), start, end).select(*KEYS, "adj_close")


def filter_by_name(spark: SparkSession, data_dir: str, patterns=("SH60", "SZ00")) -> DataFrame:
    return processors.filter_by_name(panel(spark, data_dir), list(patterns)).select(*KEYS, "adj_close")


def time_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample weights that discount the oldest training year and stress the most recent one."""
    ranges = [("2019-01-01", "2019-12-31", 0.5), ("2022-01-01", "2022-12-31", 2.0)]
    return processors.time_weights(_feats(spark, data_dir), ranges).select(*KEYS, "w")


def feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    m = processors.feature_matrix(_feats(spark, data_dir), FEATURES)
    return m.select(*KEYS, vector_to_array("features").alias("features"))


def label_variants(spark: SparkSession, data_dir: str, h: int = 5) -> DataFrame:
    return labels.label_variants(panel(spark, data_dir), h)
