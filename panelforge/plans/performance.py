"""Portfolio performance, holdings changes, target weights, execution schedules and risk reports over a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelforge.operators import indicators, labels, performance, portfolio, risk, signals
from panelforge.operators.pit import spread_to_days
from panelforge.operators.universe import expand_spans
from panelforge.plans import models as model_jobs
from panelforge.plans import signals as signal_jobs
from panelforge.plans.daily import calendar, clean_bars, panel
from panelforge.plans.universe import benchmark_return
from panelforge.sources.tables import read_table

INST = "instrument"


def _trades(spark: SparkSession, data_dir: str) -> DataFrame:
    f = portfolio.fills_with_orders(read_table(spark, data_dir, "trade_orders"), read_table(spark, data_dir, "order_fills"))
    return f.select(
        "portfolio", "trade_date", (F.col("price") * F.col("amount")).alias("traded_value"), F.coalesce("fee", F.lit(0.0)).alias("fee")
    )


def portfolio_returns(spark: SparkSession, data_dir: str, starting_cash: float = performance.STARTING_CASH) -> DataFrame:
    """Daily return before costs, cost rate and turnover of each ledger portfolio, which began with ``starting_cash``."""
    value = signal_jobs.portfolio_value(spark, data_dir)
    return performance.portfolio_returns(value, _trades(spark, data_dir), starting_cash=starting_cash)


def risk_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    return performance.risk_monthly(portfolio_returns(spark, data_dir))


def return_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    return performance.return_ratios(portfolio_returns(spark, data_dir))


def alpha_beta(spark: SparkSession, data_dir: str, index: str = "IDX300") -> DataFrame:
    """Beta and Jensen's alpha of each ledger portfolio against an index's equal-weight return."""
    bench = benchmark_return(spark, data_dir).where(F.col("index_code") == index).select("trade_date", F.col("ret").alias("return"))
    return performance.alpha_beta(portfolio_returns(spark, data_dir), bench)


def _held(spark: SparkSession, data_dir: str) -> DataFrame:
    """(portfolio, trade_date, instrument, position) for every trading day a ledger position is open."""
    hold = signal_jobs.holdings_from_fills(spark, data_dir)
    events = hold.select("portfolio", INST, F.col("trade_date").alias("d"), "position")
    days = spread_to_days(events, ["portfolio", INST], calendar(spark, data_dir), "d")
    return days.where(F.col("position") > 0)


def position_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    held = _held(spark, data_dir).select("portfolio", "trade_date", INST)
    return performance.position_changes(held, calendar(spark, data_dir), "portfolio")


def soft_topk_weights(spark: SparkSession, data_dir: str, topk: int = 50) -> DataFrame:
    """Targets moving each ledger portfolio's current weights toward each model's top names.

    A holding without a bar that day counts at its last close.
    """
    held = _held(spark, data_dir)
    closes = clean_bars(spark, data_dir).where("close is not null").select(INST, F.col("trade_date").alias("d"), "close")
    valued = held.join(spread_to_days(closes, [INST], calendar(spark, data_dir), "d"), [INST, "trade_date"]).select(
        "portfolio", "trade_date", INST, (F.col("position") * F.col("close")).alias("v")
    )
    total = F.sum("v").over(Window.partitionBy("portfolio", "trade_date"))
    current = valued.select("portfolio", "trade_date", INST, F.try_divide(F.col("v"), total).alias("weight"))
    scores = signals.valid_scores(read_table(spark, data_dir, "model_scores"))
    return performance.soft_topk_weights(current, scores, topk, by=["model"])


def twap_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    return performance.twap_schedule(read_table(spark, data_dir, "trade_orders"))


def volatility_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Slices of each parent order by the volatility of the 20 days before it."""
    before = F.lag("ret_std").over(Window.partitionBy(INST).orderBy("trade_date"))
    vol = indicators.ta_volatility(panel(spark, data_dir)).select(INST, "trade_date", before.alias("vol"))
    return performance.volatility_schedule(read_table(spark, data_dir, "trade_orders"), vol)


def trade_side_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    lab = labels.label_forward_return(panel(spark, data_dir))
    return performance.trade_side_returns(position_changes(spark, data_dir), lab, "portfolio")


def trade_side_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    lab = labels.label_forward_return(panel(spark, data_dir))
    return performance.trade_side_ranks(position_changes(spark, data_dir), lab, "portfolio")


def benchmark_bins(spark: SparkSession, data_dir: str, index: str = "IDX300") -> DataFrame:
    """Every scored name of each model binned by the index members' score deciles of the day."""
    scores = signals.valid_scores(read_table(spark, data_dir, "model_scores"))
    spans = read_table(spark, data_dir, "index_spans").where(F.col("index_code") == index)
    members = expand_spans(spans, calendar(spark, data_dir))
    return performance.benchmark_bins(scores, members, "score", by=["model"])


def cov_oas(spark: SparkSession, data_dir: str, year: int = 2024, window: int = risk.DEFAULT_WINDOW) -> DataFrame:
    """Oracle-approximating shrinkage of the month-end sample covariance."""
    centred = model_jobs.centred_returns(spark, data_dir, year, window)
    return risk.oas(risk.pair_covariance(centred, window), window, centred=centred)


def active_risk(spark: SparkSession, data_dir: str, index: str = "IDX300", k: int = 10) -> DataFrame:
    """Tracking risk of each model's equal-weight book of its top ``k`` index members against the index's equal weights, per day.

    The risk model covers index members only, so a book of other names would seem free of risk.
    """
    spans = read_table(spark, data_dir, "index_spans").where(F.col("index_code") == index)
    members = expand_spans(spans, calendar(spark, data_dir)).select("trade_date", INST).distinct()
    scores = signals.valid_scores(read_table(spark, data_dir, "model_scores")).join(members, ["trade_date", INST], "left_semi")
    day = Window.partitionBy("model", "trade_date")
    even = (1.0 / F.count(F.lit(1)).over(day)).alias("weight")
    top = scores.withColumn("rk", F.row_number().over(day.orderBy(F.col("score").desc(), F.col(INST)))).where(F.col("rk") <= k)
    book = top.select("model", "trade_date", INST, even)
    bench = members.join(book.select("model", "trade_date").distinct(), "trade_date").select("model", "trade_date", INST, even)
    model = model_jobs.rolling_risk_model(spark, data_dir, index)
    return risk.active_risk(book, bench, model, scores.select("model", "trade_date", INST, "score"), by=["model"])
