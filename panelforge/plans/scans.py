"""Reading, slicing, joining and profiling jobs over a data folder.

These are the plain access paths of the library: a prepared panel restricted
to a universe and a range, calendars and universes clipped to a range, the
staging table joined to its metadata, column groups and source chains on the
panel key, and per-date profiles.  Each returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelforge.functions import expressions as X
from panelforge.functions.symbols import instrument_of
from panelforge.operators import quality, reshape, tracking
from panelforge.operators.factors import candle_columns
from panelforge.operators.signals import latest_scores
from panelforge.operators.universe import flags_to_spans as spans_of_flags
from panelforge.plans.daily import calendar, clean_bars, panel, staged_bars
from panelforge.plans.universe import benchmark_return
from panelforge.sources import scans
from panelforge.sources.tables import read_table

KEYS = ["instrument", "trade_date"]
PANEL_FIELDS = ["adj_open", "adj_high", "adj_low", "adj_close", "adj_volume"]


# ---------------------------------------------------------------- readers
def scan_static_table(spark: SparkSession, data_dir: str, index: str = "IDX300", start: str = "2023-01-01", end: str = "2024-12-31") -> DataFrame:
    """The adjusted panel of an index's members (on the days they were members) inside a date range."""
    spans = read_table(spark, data_dir, "index_spans").where(F.col("index_code") == index)
    return scans.scan_static_table(panel(spark, data_dir), spans, start, end).drop("t", "f")


def scan_calendar(spark: SparkSession, data_dir: str, start: str = "2020-01-01", end: str = "2024-12-31") -> DataFrame:
    return scans.scan_calendar(calendar(spark, data_dir), start, end)


def scan_universe(spark: SparkSession, data_dir: str, index: str = "IDX300", start: str = "2022-01-01", end: str = "2024-12-31", min_days: int | None = None) -> DataFrame:
    return scans.scan_universe(read_table(spark, data_dir, "index_spans"), index, start, end, min_days=min_days, calendar=calendar(spark, data_dir))


def scan_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    return scans.scan_ticks(read_table(spark, data_dir, "ticks"))


def scan_staging_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return scans.scan_staging_table(staged_bars(spark, data_dir), read_table(spark, data_dir, "listings"))


def standardize_vendor(spark: SparkSession, data_dir: str) -> DataFrame:
    return scans.standardize_vendor(staged_bars(spark, data_dir))


def drop_invalid_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    return scans.drop_invalid_bars(staged_bars(spark, data_dir))


# ---------------------------------------------------------------- slices and column groups
def fetch_slice(spark: SparkSession, data_dir: str, last_n: int = 20) -> DataFrame:
    """Adjusted close and volume of every instrument over the last ``last_n`` calendar slots of the panel."""
    return reshape.fetch_slice(panel(spark, data_dir), ["t", "adj_close", "adj_volume"], last_n=last_n)


def select_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The price group of the panel (adjusted OHLC), other columns dropped."""
    return reshape.select_columns(panel(spark, data_dir), keep=["adj_open", "adj_high", "adj_low", "adj_close"])


def select_where(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """``n``-row mean close over traded days only (suspended rows removed before the window)."""
    return reshape.select_where(panel(spark, data_dir), F.col("adj_volume") > 0, "adj_close", n)


def sort_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    return reshape.sort_panel(panel(spark, data_dir).select(*KEYS, *PANEL_FIELDS), "time")


def join_column_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Candle features and the models' latest scores (one column per model), fully outer-joined on the key."""
    candles = panel(spark, data_dir).select(*KEYS, *[v.alias(k) for k, v in candle_columns().items()])
    wide = latest_scores(read_table(spark, data_dir, "model_scores")).groupBy(*KEYS).pivot("model").agg(F.first("score"))
    return reshape.join_column_groups({"candle": candles, "score": wide})


def join_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean bars, then the adjusted panel, then listing metadata; later sources win same-named columns."""
    bars = clean_bars(spark, data_dir).select(*KEYS, "close", "volume", "amount", "turnover_rate")
    adj = panel(spark, data_dir).select(*KEYS, *PANEL_FIELDS, "vwap")
    meta = read_table(spark, data_dir, "listings").select(
        instrument_of(F.col("symbol")).alias("instrument"), F.trim("name").alias("name"), "board", "sector_code"
    ).where(F.col("instrument").isNotNull()).dropDuplicates(["instrument"])
    return reshape.join_sources([bars, adj, meta], [KEYS, ["instrument"]], "left")


def join_benchmark(spark: SparkSession, data_dir: str, index: str = "IDX300") -> DataFrame:
    """Each instrument's daily return beside the index's return on the same day."""
    bench = benchmark_return(spark, data_dir).where(F.col("index_code") == index)
    p = panel(spark, data_dir)
    ret = p.select(*KEYS, "t", (F.col("adj_close") / F.lag("adj_close").over(X.series()) - 1).alias("ret"))
    return X.join_benchmark(ret, bench, "ret", "bench_ret", order="trade_date").select(*KEYS, "ret", "bench_ret")


def ts_beta(spark: SparkSession, data_dir: str, index: str = "IDX300", n: int = 60) -> DataFrame:
    """Rolling ``n``-day beta on the index and the beta-adjusted excess return."""
    j = join_benchmark(spark, data_dir, index).join(calendar(spark, data_dir), "trade_date")
    beta = X.ts_beta("ret", "bench_ret", n)
    staged = j.select(*KEYS, "ret", "bench_ret", beta.alias("beta"))
    return staged.select(*KEYS, "beta", (F.col("ret") - F.col("beta") * F.col("bench_ret")).alias("excess"))


# ---------------------------------------------------------------- calendars and ranges
def resample_calendar(spark: SparkSession, data_dir: str, every_n: int = 5) -> DataFrame:
    return reshape.resample_calendar(calendar(spark, data_dir), every_n)


def aggregate_range(spark: SparkSession, data_dir: str, start: str = "2024-01-01", end: str = "2024-12-31") -> DataFrame:
    return reshape.aggregate_range(panel(spark, data_dir), start, end)


def flags_to_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maximal spans of consecutive traded days (volume above 0) per instrument."""
    flags = panel(spark, data_dir).select(*KEYS, "t", (F.col("adj_volume") > 0).alias("traded"))
    return spans_of_flags(flags, "traded")


def trend_timing_signal(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every parent order, whether the earlier or the later bar of its day is the better one to trade."""
    sig = reshape.trend_signal(panel(spark, data_dir))
    return reshape.trend_timing_signal(read_table(spark, data_dir, "trade_orders"), sig)


def index_tracking_inputs(spark: SparkSession, data_dir: str, index: str = "IDX300") -> DataFrame:
    """Optimiser inputs for each month-end weight date of an index and each model's scores."""
    bench = read_table(spark, data_dir, "index_weights").where(F.col("index_code") == index)
    scores = latest_scores(read_table(spark, data_dir, "model_scores"))
    tradable = panel(spark, data_dir).select(*KEYS, (F.col("adj_volume") > 0).alias("tradable"))
    black = tracking.blacklisted_names(read_table(spark, data_dir, "listings"), instrument_of(F.col("symbol")))
    return tracking.index_tracking_inputs(bench, scores, tradable, black, by=["model"])


# ---------------------------------------------------------------- checks and profiles
def check_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.check_columns(staged_bars(spark, data_dir))


def profile_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.profile_distinct(panel(spark, data_dir), PANEL_FIELDS)


def profile_histogram(spark: SparkSession, data_dir: str, bins: int = 20) -> DataFrame:
    p = panel(spark, data_dir)
    daily = p.select((F.col("adj_close") / F.lag("adj_close").over(X.series()) - 1).alias("daily_return"), F.log1p("adj_volume").alias("log_volume"))
    return quality.profile_histogram(daily, ["daily_return", "log_volume"], bins)


def prediction_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.prediction_profile(latest_scores(read_table(spark, data_dir, "model_scores")))
