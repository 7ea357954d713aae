"""Feature-family jobs: each evaluates one family of named formulas over the adjusted panel of every instrument."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelforge.functions import expressions as X
from panelforge.operators import families
from panelforge.plans.daily import panel


def factor_lags(spark: SparkSession, data_dir: str) -> DataFrame:
    return families.evaluate(panel(spark, data_dir), families.lag_columns())


def factor_extreme_age(spark: SparkSession, data_dir: str) -> DataFrame:
    return families.evaluate(panel(spark, data_dir), families.extreme_age_columns())


def factor_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    return families.evaluate(panel(spark, data_dir), families.volume_columns(staged=True), families.volume_values())


def factors_360(spark: SparkSession, data_dir: str) -> DataFrame:
    return families.evaluate(panel(spark, data_dir), families.lags_360(staged=True), families.values_360())


def factors_roi_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    return families.evaluate(panel(spark, data_dir), families.roi_band_columns())


def ta_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    return families.evaluate(panel(spark, data_dir), families.returns_columns())


def ta_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    means = families.evaluate(panel(spark, data_dir), families.average_columns())
    return means.withColumns({c: X.ts_ffill(c, order="trade_date") for c in means.columns if c.startswith("ema")})


def ta_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    return families.evaluate(panel(spark, data_dir), families.correlation_columns())


def ta_roi(spark: SparkSession, data_dir: str) -> DataFrame:
    return families.evaluate(panel(spark, data_dir), families.roi_columns())


def ta_cross_section(spark: SparkSession, data_dir: str) -> DataFrame:
    return families.cross_section_columns(panel(spark, data_dir))


def fund_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return families.evaluate(panel(spark, data_dir), families.fund_columns())
