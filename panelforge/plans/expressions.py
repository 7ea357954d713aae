"""Formula operators as jobs: each applies one operator of the feature language to the adjusted daily panel.

Every job reads the feeds, builds the adjusted panel (one shuffle by
instrument) and evaluates its operator over each instrument's series of
adjusted closes (and volumes, for two-input operators) - the same windows a
composed feature formula uses.  Output: (instrument, trade_date, value).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelforge.functions import expressions as X
from panelforge.plans.daily import panel

N = 20
CLOSE, OPEN, HIGH, LOW, VOLUME = "adj_close", "adj_open", "adj_high", "adj_low", "adj_volume"


def evaluate(spark: SparkSession, data_dir: str, value: Column) -> DataFrame:
    """``value`` evaluated on every row of the adjusted panel."""
    return panel(spark, data_dir).select("instrument", "trade_date", value.alias("value"))


def ts_mean(spark: SparkSession, data_dir: str, n: int = N) -> DataFrame:
    return evaluate(spark, data_dir, X.ts_mean(CLOSE, n))

def ts_sum(spark: SparkSession, data_dir: str, n: int = N) -> DataFrame:
    return evaluate(spark, data_dir, X.ts_sum(CLOSE, n))

def ts_std(spark: SparkSession, data_dir: str, n: int = N) -> DataFrame:
    return evaluate(spark, data_dir, X.ts_std(CLOSE, n))

def ts_var(spark: SparkSession, data_dir: str, n: int = N) -> DataFrame:
    return evaluate(spark, data_dir, X.ts_var(CLOSE, n))

def ts_skew(spark: SparkSession, data_dir: str, n: int = N) -> DataFrame:
    return evaluate(spark, data_dir, X.ts_skew(CLOSE, n))

def ts_kurt(spark: SparkSession, data_dir: str, n: int = N) -> DataFrame:
    return evaluate(spark, data_dir, X.ts_kurt(CLOSE, n))

def ts_max(spark: SparkSession, data_dir: str, n: int = N) -> DataFrame:
    return evaluate(spark, data_dir, X.ts_max(CLOSE, n))

def ts_min(spark: SparkSession, data_dir: str, n: int = N) -> DataFrame:
    return evaluate(spark, data_dir, X.ts_min(CLOSE, n))

def ts_idxmax(spark: SparkSession, data_dir: str, n: int = N) -> DataFrame:
    return evaluate(spark, data_dir, X.ts_idxmax(CLOSE, n))

def ts_idxmin(spark: SparkSession, data_dir: str, n: int = N) -> DataFrame:
    return evaluate(spark, data_dir, X.ts_idxmin(CLOSE, n))

def ts_median(spark: SparkSession, data_dir: str, n: int = N) -> DataFrame:
    return evaluate(spark, data_dir, X.ts_median(CLOSE, n))

def ts_mad(spark: SparkSession, data_dir: str, n: int = N) -> DataFrame:
    return evaluate(spark, data_dir, X.ts_mad(CLOSE, n))

def ts_rank(spark: SparkSession, data_dir: str, n: int = N) -> DataFrame:
    return evaluate(spark, data_dir, X.ts_rank(CLOSE, n))

def ts_count(spark: SparkSession, data_dir: str, n: int = N) -> DataFrame:
    return evaluate(spark, data_dir, X.ts_count(CLOSE, n))

def ts_slope(spark: SparkSession, data_dir: str, n: int = N) -> DataFrame:
    return evaluate(spark, data_dir, X.ts_slope(CLOSE, n))

def ts_rsquare(spark: SparkSession, data_dir: str, n: int = N) -> DataFrame:
    return evaluate(spark, data_dir, X.ts_rsquare(CLOSE, n))

def ts_resi(spark: SparkSession, data_dir: str, n: int = N) -> DataFrame:
    return evaluate(spark, data_dir, X.ts_resi(CLOSE, n))

def ts_wma(spark: SparkSession, data_dir: str, n: int = N) -> DataFrame:
    return evaluate(spark, data_dir, X.ts_wma(CLOSE, n))

def ts_ema(spark: SparkSession, data_dir: str, n: int = N) -> DataFrame:
    mean = evaluate(spark, data_dir, F.when(F.col(CLOSE).isNotNull(), X.ts_ema(CLOSE, n)))
    return mean.withColumn("value", X.ts_ffill("value", order="trade_date"))

def ts_quantile(spark: SparkSession, data_dir: str, n: int = N, q: float = 0.8) -> DataFrame:
    return evaluate(spark, data_dir, X.ts_quantile(CLOSE, n, q))


def ts_ref(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    return evaluate(spark, data_dir, X.ts_ref(CLOSE, n))


def ts_delta(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    return evaluate(spark, data_dir, X.ts_delta(CLOSE, n))


def ts_corr(spark: SparkSession, data_dir: str, n: int = N) -> DataFrame:
    return evaluate(spark, data_dir, X.ts_corr(CLOSE, X.op_log(F.col(VOLUME) + 1), n))


def ts_cov(spark: SparkSession, data_dir: str, n: int = N) -> DataFrame:
    return evaluate(spark, data_dir, X.ts_cov(CLOSE, VOLUME, n))


def ts_ffill(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluate(spark, data_dir, X.ts_ffill(CLOSE))


def ts_bfill(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluate(spark, data_dir, X.ts_bfill(CLOSE))


def op_field(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluate(spark, data_dir, X.op_field(CLOSE))


def op_abs(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluate(spark, data_dir, X.op_abs(X.ts_delta(CLOSE, 1)))


def op_sign(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluate(spark, data_dir, X.op_sign(X.ts_delta(CLOSE, 1)))


def op_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluate(spark, data_dir, X.op_log(VOLUME))


def op_power(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluate(spark, data_dir, X.op_power(X.op_div(CLOSE, OPEN), 2))


def op_add(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluate(spark, data_dir, X.op_add(HIGH, LOW))


def op_sub(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluate(spark, data_dir, X.op_sub(HIGH, LOW))


def op_mul(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluate(spark, data_dir, X.op_mul(CLOSE, VOLUME))


def op_div(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluate(spark, data_dir, X.op_div(X.op_sub(CLOSE, OPEN), OPEN))


def op_greater(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluate(spark, data_dir, X.op_greater(OPEN, CLOSE))


def op_less(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluate(spark, data_dir, X.op_less(OPEN, CLOSE))


def op_gt(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluate(spark, data_dir, X.op_gt(CLOSE, OPEN))


def op_ge(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluate(spark, data_dir, X.op_ge(CLOSE, OPEN))


def op_lt(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluate(spark, data_dir, X.op_lt(CLOSE, OPEN))


def op_le(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluate(spark, data_dir, X.op_le(CLOSE, OPEN))


def op_eq(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluate(spark, data_dir, X.op_eq(CLOSE, X.ts_ref(CLOSE, 1)))


def op_ne(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluate(spark, data_dir, X.op_ne(CLOSE, X.ts_ref(CLOSE, 1)))


def op_and(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluate(spark, data_dir, X.op_and(X.op_gt(CLOSE, OPEN), X.op_gt(VOLUME, X.ts_mean(VOLUME, 5))))


def op_or(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluate(spark, data_dir, X.op_or(X.op_gt(CLOSE, OPEN), X.op_gt(VOLUME, X.ts_mean(VOLUME, 5))))


def op_not(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluate(spark, data_dir, X.op_not(X.op_gt(CLOSE, OPEN)))


def op_if(spark: SparkSession, data_dir: str) -> DataFrame:
    """Up-day range or down-day range, signed: ``If(close > open, high - low, low - high)``."""
    return evaluate(spark, data_dir, X.op_if(X.op_gt(CLOSE, OPEN), X.op_sub(HIGH, LOW), X.op_sub(LOW, HIGH)))


def op_is_null(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluate(spark, data_dir, X.op_is_null(CLOSE))


def op_is_inf(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluate(spark, data_dir, X.op_is_inf(X.op_div(VOLUME, X.ts_ref(VOLUME, 1))))


def op_date(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluate(spark, data_dir, X.op_date("trade_date"))
