"""Data-quality jobs: checks on staged and clean bars, feature profiles, reconciliation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelforge.operators import quality
from panelforge.plans.daily import FEATURES, aligned, all_features, clean_bars
from panelforge.sources import bars as bar_source
from panelforge.sources.tables import read_table


def check_missing(spark: SparkSession, data_dir: str, limit: int = 20) -> DataFrame:
    return quality.check_missing(aligned(spark, data_dir), limit)


def check_jumps(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.check_jumps(bar_source.merge_loads(read_table(spark, data_dir, "daily_bars")))


def check_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.check_gaps(clean_bars(spark, data_dir))


def check_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.check_integrity(bar_source.merge_loads(read_table(spark, data_dir, "daily_bars")))


def dataset_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.dataset_summary(clean_bars(spark, data_dir))


def profile_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.profile_missing(all_features(spark, data_dir), FEATURES)


def profile_moments(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.profile_moments(all_features(spark, data_dir), FEATURES)


def reconcile_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    source = bar_source.latest_bars(read_table(spark, data_dir, "daily_bars"))
    return quality.reconcile_tables(source, clean_bars(spark, data_dir))
