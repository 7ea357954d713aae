"""Intraday jobs: minute grids, resampling, day windows, links to the daily panel, book and event features.

Minute bars come from the cleaned exchange events; the daily side is the
adjusted panel.  See ``panelforge.operators.intraday`` for the partitioning
rules (everything windows per instrument and trading day).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelforge.operators import intraday, ticks
from panelforge.plans.daily import calendar, panel
from panelforge.sources.tables import read_table


def _events(spark: SparkSession, data_dir: str) -> DataFrame:
    return ticks.ingest_ticks(read_table(spark, data_dir, "ticks"))


def _grid(spark: SparkSession, data_dir: str) -> DataFrame:
    return intraday.minute_grid(ticks.minute_bars(_events(spark, data_dir)), calendar(spark, data_dir))


def resample_time(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    return intraday.resample_time(_grid(spark, data_dir), n)


def resample_session(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    return intraday.resample_session(_events(spark, data_dir), n)


def ts_rolling_time(spark: SparkSession, data_dir: str, seconds: int = 3) -> DataFrame:
    return intraday.ts_rolling_time(_events(spark, data_dir), seconds)


def day_last(spark: SparkSession, data_dir: str) -> DataFrame:
    return intraday.day_last(_grid(spark, data_dir), "close")


def day_cumsum(spark: SparkSession, data_dir: str) -> DataFrame:
    return intraday.day_cumsum(_grid(spark, data_dir), "volume", "09:30", "10:00")


def adjust_intraday(spark: SparkSession, data_dir: str) -> DataFrame:
    return intraday.adjust_intraday(_grid(spark, data_dir), panel(spark, data_dir))


def fill_missing_intraday(spark: SparkSession, data_dir: str) -> DataFrame:
    minute_days = _grid(spark, data_dir).select("instrument", "trade_date").distinct()
    return intraday.fill_missing_intraday(panel(spark, data_dir), minute_days, calendar(spark, data_dir))


def join_multi_frequency(spark: SparkSession, data_dir: str, n: int = 15) -> DataFrame:
    daily = panel(spark, data_dir).select("instrument", "trade_date", "adj_close", "adj_volume")
    return intraday.join_multi_frequency(_grid(spark, data_dir), daily, n, "close")


def execution_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    return intraday.execution_quotes(_grid(spark, data_dir))


def book_derivatives(spark: SparkSession, data_dir: str) -> DataFrame:
    return intraday.book_derivatives(read_table(spark, data_dir, "book_snapshots"))


def book_intensity(spark: SparkSession, data_dir: str) -> DataFrame:
    return intraday.book_intensity(_events(spark, data_dir))


def norm_pooled(spark: SparkSession, data_dir: str) -> DataFrame:
    return intraday.norm_pooled(_grid(spark, data_dir).select("instrument", "trade_date", "minute_ts", "idx", *intraday.BAR_FIELDS))


def day_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    scaled = intraday.norm_pooled(_grid(spark, data_dir).select("instrument", "trade_date", "idx", *intraday.BAR_FIELDS))
    return intraday.day_vectors(scaled)


def factors_intraday(spark: SparkSession, data_dir: str) -> DataFrame:
    return intraday.factors_intraday(_grid(spark, data_dir), panel(spark, data_dir))


def factors_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    events = ticks.ingest_ticks(read_table(spark, data_dir, "ticks"), with_sizes=True)
    grid = intraday.minute_grid(ticks.minute_bars(events), calendar(spark, data_dir))
    return intraday.factors_quotes(grid, intraday.quote_minutes(events), panel(spark, data_dir))
