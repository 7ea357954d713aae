"""Jobs that run user-defined operators, reducers and table functions over the adjusted panel."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelforge.functions import expressions as X
from panelforge.functions.symbols import instrument_of
from panelforge.operators import user_defined as U
from panelforge.plans.daily import panel
from panelforge.sources.tables import read_table

KEYS = ["instrument", "trade_date"]


def _returns(spark: SparkSession, data_dir: str) -> DataFrame:
    p = panel(spark, data_dir)
    return p.select(*KEYS, "adj_close", (F.col("adj_close") / F.lag("adj_close").over(X.series()) - 1).alias("ret"))


def udf_operator(spark: SparkSession, data_dir: str) -> DataFrame:
    """A user scalar operator (signed log, as a pandas UDF) applied to every daily return."""
    return U.apply_operator(_returns(spark, data_dir), U.signed_log, ["ret"], "signed_log_ret", KEYS)


def udf_aggregate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly reduction per instrument with user reducers: return spread (grouped pandas UDF) and drawdown (ordered)."""
    r = _returns(spark, data_dir).withColumn("month", F.date_trunc("month", "trade_date").cast("date"))
    keys = ["instrument", "month"]
    spread = r.groupBy(*keys).agg(U.interquartile_range(F.col("ret")).alias("ret_iqr"))
    dd = U.aggregate_with(r, keys, "adj_close", "trade_date", U.path_drawdown).withColumnRenamed("adj_close_reduced", "max_drawdown")
    return spread.join(dd, keys)


def udf_per_instrument(spark: SparkSession, data_dir: str) -> DataFrame:
    """A per-instrument table function (exponentially weighted volatility, warm-up rows dropped)."""
    p = panel(spark, data_dir).select(*KEYS, "adj_close")
    return U.per_group(p, ["instrument"], U.ewm_volatility(), U.EWM_VOL_SCHEMA)


def udf_per_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """A per-date table function: daily returns demeaned within each sector."""
    meta = read_table(spark, data_dir, "listings").select(instrument_of(F.col("symbol")).alias("instrument"), "sector_code")
    meta = meta.where(F.col("instrument").isNotNull()).dropDuplicates(["instrument"])
    r = _returns(spark, data_dir).where(F.col("ret").isNotNull()).join(meta, "instrument", "left")
    return U.per_group(r.select("trade_date", "instrument", "sector_code", "ret"), ["trade_date"], U.sector_demean, U.SECTOR_DEMEAN_SCHEMA)
