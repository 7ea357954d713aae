"""Universe, calendar, fundamentals and attribution jobs over a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelforge.operators import attribution, calendars, cleaning, pit, universe
from panelforge.plans.daily import aligned, calendar, clean_bars, panel
from panelforge.sources import bars as bar_source
from panelforge.sources.tables import read_table

KEYS = ["instrument", "trade_date"]


# ---------------------------------------------------------------- listings and universes
def filter_listed(spark: SparkSession, data_dir: str, prefixes=universe.DEFAULT_PREFIXES) -> DataFrame:
    return universe.filter_listed(read_table(spark, data_dir, "listings"), prefixes)


def format_symbol(spark: SparkSession, data_dir: str) -> DataFrame:
    return universe.format_symbol(read_table(spark, data_dir, "listings"))


def filter_liquid(spark: SparkSession, data_dir: str) -> DataFrame:
    return universe.filter_liquid(clean_bars(spark, data_dir))


def join_membership(spark: SparkSession, data_dir: str, index: str = "IDX300") -> DataFrame:
    p = universe.join_membership(panel(spark, data_dir), read_table(spark, data_dir, "index_spans"), index)
    return p.select(*KEYS, "adj_close", "adj_volume")


def filter_by_expression(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """Spans where the adjusted close is above its ``n``-row mean."""
    flags = universe.above_moving_average(panel(spark, data_dir), n)
    return universe.flags_to_spans(flags, "holds")


def membership_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return universe.membership_changes(read_table(spark, data_dir, "index_weights"), calendar(spark, data_dir))


def membership_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    return universe.membership_spans(read_table(spark, data_dir, "index_weights"), calendar(spark, data_dir))


# ---------------------------------------------------------------- calendars
def shift_trading_date(
    spark: SparkSession, data_dir: str, start: str = "2019-01-01", end: str = "2025-01-05", n: int = 5
) -> DataFrame:
    return calendars.shift_trading_date(calendar(spark, data_dir), start, end, n)


def minute_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    return calendars.minute_calendar(calendar(spark, data_dir))


def rolling_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    return calendars.rolling_folds(calendar(spark, data_dir))


def infer_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    return calendars.infer_calendar(bar_source.latest_bars(read_table(spark, data_dir, "daily_bars")))


def resample_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly bars (ISO weeks) from the adjusted panel, dated on each week's first trading day."""
    p = panel(spark, data_dir).withColumn("week", F.date_trunc("week", F.col("trade_date")).cast("date"))

    def first_by(c: str, last: bool = False):
        v = F.when(F.col(c).isNotNull(), F.struct(F.col("t"), F.col(c).alias("v")))
        return (F.max(v) if last else F.min(v))["v"]

    bars = p.groupBy("instrument", "week").agg(
        first_by("adj_open").alias("open"),
        F.max("adj_high").alias("high"),
        F.min("adj_low").alias("low"),
        first_by("adj_close", last=True).alias("close"),
        F.sum("adj_volume").alias("volume"),
    )
    cal = calendar(spark, data_dir)
    weeks = cal.groupBy(F.date_trunc("week", F.col("trade_date")).cast("date").alias("week")).agg(
        F.min("trade_date").alias("week_date")
    )
    return bars.join(F.broadcast(weeks), "week").select(
        "instrument", "week_date", "open", "high", "low", "close", "volume"
    )


def tradability_flags(spark: SparkSession, data_dir: str, limit: float = 0.095) -> DataFrame:
    """Suspension and price-limit blocks per instrument and day."""
    al = aligned(spark, data_dir)
    chg = cleaning.daily_change(cleaning.adjust_prices(al))
    j = al.select(*KEYS, "close").join(chg.select(*KEYS, "change"), KEYS)
    suspended = F.col("close").isNull()
    c = F.col("change")
    return j.select(
        *KEYS,
        suspended.alias("suspended"),
        (suspended | F.coalesce(c >= limit, F.lit(False))).alias("buy_blocked"),
        (suspended | F.coalesce(c <= -limit, F.lit(False))).alias("sell_blocked"),
    )


# ---------------------------------------------------------------- fundamentals
def _facts(spark: SparkSession, data_dir: str) -> DataFrame:
    return pit.ingest_pit(read_table(spark, data_dir, "pit_facts"))


def pit_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    return pit.pit_latest(_facts(spark, data_dir), calendar(spark, data_dir))


def pit_period(spark: SparkSession, data_dir: str, quarterly: int = 202302, annual: int = 2023) -> DataFrame:
    return pit.pit_period(_facts(spark, data_dir), calendar(spark, data_dir), quarterly, annual)


def pit_rolling(spark: SparkSession, data_dir: str) -> DataFrame:
    return pit.pit_rolling(_facts(spark, data_dir), calendar(spark, data_dir))


def valuation_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Earnings yield and sales growth on every trading day, from facts as they were known then."""
    return pit.valuation_factors(aligned(spark, data_dir), _facts(spark, data_dir), calendar(spark, data_dir))


# ---------------------------------------------------------------- benchmarks and attribution
def _change(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.daily_change(panel(spark, data_dir))


def benchmark_return(spark: SparkSession, data_dir: str) -> DataFrame:
    members = universe.expand_spans(read_table(spark, data_dir, "index_spans"), calendar(spark, data_dir))
    return attribution.benchmark_return(members, _change(spark, data_dir))


def group_decomposition(spark: SparkSession, data_dir: str) -> DataFrame:
    return attribution.group_decomposition(
        read_table(spark, data_dir, "index_weights"), read_table(spark, data_dir, "listings"), _change(spark, data_dir)
    )


def brinson_attribution(spark: SparkSession, data_dir: str, portfolio: str = "IDX300", benchmark: str = "IDX1000") -> DataFrame:
    return attribution.brinson_attribution(group_decomposition(spark, data_dir), portfolio, benchmark)
