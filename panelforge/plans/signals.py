"""Signal, portfolio and execution reports over a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelforge.operators import cleaning, indicators, labels, portfolio, risk, signals
from panelforge.operators.performance import STARTING_CASH
from panelforge.operators.pit import spread_to_days
from panelforge.plans.daily import calendar, clean_bars, panel
from panelforge.plans.universe import tradability_flags
from panelforge.sources.tables import read_table


def _scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "model_scores")


def _labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return labels.label_forward_return(panel(spark, data_dir))


def _pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return signals.score_label_pairs(_scores(spark, data_dir), _labels(spark, data_dir))


def ic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily Pearson IC of each model's scores against the forward-return label."""
    return signals.ic(_pairs(spark, data_dir))


def rank_ic(spark: SparkSession, data_dir: str) -> DataFrame:
    return signals.rank_ic(_pairs(spark, data_dir))


def ic_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    pairs = _pairs(spark, data_dir)
    return signals.ic_summary(signals.ic(pairs), signals.rank_ic(pairs))


def ic_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    return signals.ic_monthly(signals.ic(_pairs(spark, data_dir)), _scores(spark, data_dir))


def long_short_return(spark: SparkSession, data_dir: str, q: float = 0.2) -> DataFrame:
    return signals.long_short_return(_pairs(spark, data_dir), q)


def long_short_precision(spark: SparkSession, data_dir: str, q: float = 0.2) -> DataFrame:
    return signals.long_short_precision(_pairs(spark, data_dir), q)


def quantile_returns(spark: SparkSession, data_dir: str, n_buckets: int = 5) -> DataFrame:
    return signals.quantile_returns(_pairs(spark, data_dir), n_buckets)


def signal_autocorr(spark: SparkSession, data_dir: str, lag: int = 1) -> DataFrame:
    return signals.signal_autocorr(_scores(spark, data_dir), calendar(spark, data_dir), lag)


def signal_turnover(spark: SparkSession, data_dir: str, n_buckets: int = 5) -> DataFrame:
    return signals.signal_turnover(_scores(spark, data_dir), calendar(spark, data_dir), n_buckets)


def prediction_error(spark: SparkSession, data_dir: str) -> DataFrame:
    return signals.prediction_error(_pairs(spark, data_dir))


def topk_long_short(spark: SparkSession, data_dir: str, k: int = 50) -> DataFrame:
    return signals.topk_long_short(_scores(spark, data_dir), _labels(spark, data_dir), k)


def risk_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return signals.risk_summary(topk_long_short(spark, data_dir))


def return_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    return signals.return_curves(topk_long_short(spark, data_dir))


def ensemble_average(spark: SparkSession, data_dir: str) -> DataFrame:
    return signals.ensemble_average(_scores(spark, data_dir))


def signal_asof(spark: SparkSession, data_dir: str, step: int = 5) -> DataFrame:
    return signals.signal_asof(_scores(spark, data_dir), calendar(spark, data_dir), step)


def inverse_vol_weights(spark: SparkSession, data_dir: str, k: int = 50) -> DataFrame:
    vol = indicators.ta_volatility(panel(spark, data_dir))
    return signals.inverse_vol_weights(_scores(spark, data_dir), vol, k)


# ---------------------------------------------------------------- orders and fills
def _orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "trade_orders")


def _fills(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "order_fills")


def trade_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    return portfolio.trade_costs(_orders(spark, data_dir), _fills(spark, data_dir))


def holdings_from_fills(spark: SparkSession, data_dir: str) -> DataFrame:
    return portfolio.holdings_from_fills(_orders(spark, data_dir), _fills(spark, data_dir))


def portfolio_value(spark: SparkSession, data_dir: str) -> DataFrame:
    h = holdings_from_fills(spark, data_dir)
    return portfolio.portfolio_value(h, clean_bars(spark, data_dir), calendar(spark, data_dir))


def execution_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    return portfolio.execution_quality(_orders(spark, data_dir), _fills(spark, data_dir), clean_bars(spark, data_dir))


def execution_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return portfolio.execution_summary(execution_quality(spark, data_dir))


def order_capacity(spark: SparkSession, data_dir: str) -> DataFrame:
    flags = tradability_flags(spark, data_dir)
    return portfolio.order_capacity(_orders(spark, data_dir), panel(spark, data_dir), flags)


def batch_optimal_weights(spark: SparkSession, data_dir: str, k: int | None = None, window: int = 60) -> DataFrame:
    """Long-only optimal weights among all names that each model scores on a day, or its top ``k``."""
    cal = calendar(spark, data_dir)
    s = signals.valid_scores(_scores(spark, data_dir)).join(cal, "trade_date")
    if k is not None:
        w = Window.partitionBy("model", "trade_date").orderBy(F.col("score").desc(), F.col("instrument"))
        s = s.withColumn("rn", F.row_number().over(w)).where(F.col("rn") <= k)
    picks = s.select("model", "trade_date", "t", "instrument")
    returns = cleaning.daily_change(panel(spark, data_dir))
    return risk.optimal_weights(picks, returns, window)


def rebalance_orders(spark: SparkSession, data_dir: str, k: int = 50, starting_cash: float = STARTING_CASH) -> DataFrame:
    """Orders moving each portfolio from its ledger holdings to each model's inverse-volatility weights.

    There are orders for the days on which a portfolio trades; its capital is
    ``starting_cash`` plus its ledger's total that day.
    """
    cal = calendar(spark, data_dir)
    hold = holdings_from_fills(spark, data_dir)
    closes = clean_bars(spark, data_dir)
    value = portfolio.portfolio_value(hold, closes, cal)
    days = hold.select("portfolio", "trade_date").distinct()
    targets = days.join(inverse_vol_weights(spark, data_dir, k), "trade_date")
    capital = value.select("portfolio", "trade_date", F.greatest(F.col("total") + starting_cash, F.lit(0.0)).alias("total"))
    events = hold.select("portfolio", "instrument", F.col("trade_date").alias("d"), "position")
    pos = spread_to_days(events, ["portfolio", "instrument"], cal, "d").join(days, ["portfolio", "trade_date"], "left_semi")
    return portfolio.rebalance_orders(targets, pos, closes.select("instrument", "trade_date", "close"), capital, by=["model"])
