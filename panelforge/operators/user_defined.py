"""Extension points: user-defined operators, reducers and per-instrument or per-date table functions.

Nothing needs registering: a scalar operator is any ``Column -> Column``
function or a scalar ``pandas_udf``; a custom reducer is a grouped-aggregate
``pandas_udf``; a table function runs with ``applyInPandas`` over groups
whose size is bounded - one instrument's daily history, or one date's
cross-section - never over a group that grows with the whole table.  Each
helper below takes the user's function and applies it with Arrow batches.
The small built-in examples (a signed log, a drawdown reducer, an
exponentially weighted volatility, a per-sector demeaning) are what the
registered jobs run.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import DoubleType

INST = "instrument"


# ---------------------------------------------------------------- scalar operators
@pandas_udf(DoubleType())
def signed_log(x: pd.Series) -> pd.Series:
    """``sign(x) * log(1 + |x|)``: an example user scalar operator over Arrow batches."""
    return np.sign(x) * np.log1p(np.abs(x))


def apply_operator(df: DataFrame, op: Callable[..., Column], inputs: list[str], out: str, keys: list[str]) -> DataFrame:
    """Evaluate a user operator (a Column function or a scalar ``pandas_udf``) on ``inputs``."""
    return df.select(*keys, op(*[F.col(c) for c in inputs]).alias(out))


# ---------------------------------------------------------------- reducers
@pandas_udf(DoubleType())
def interquartile_range(x: pd.Series) -> float:
    """Grouped-aggregate example reducer: the spread between the 75th and 25th percentiles."""
    v = x.dropna()
    return float(v.quantile(0.75) - v.quantile(0.25)) if len(v) else float("nan")


@pandas_udf(DoubleType())
def path_drawdown(paths: pd.Series) -> pd.Series:
    """Maximum drawdown of each date-ordered price array (one array per group)."""

    def dd(a) -> float:
        v = np.asarray([x for x in a if x is not None and not np.isnan(x)], dtype=float)
        if len(v) == 0:
            return float("nan")
        return float(np.max(1.0 - v / np.maximum.accumulate(v)))

    return paths.map(dd)


def aggregate_with(df: DataFrame, keys: list[str], value: str, order: str, reducer) -> DataFrame:
    """Reduce each group's ``value`` with a user reducer that needs the rows in ``order``.

    The group's values are gathered as a sorted array (bounded by the group,
    for example one instrument-month) and the reducer, a scalar
    ``pandas_udf`` over arrays, runs on Arrow batches of groups.
    """
    arr = F.sort_array(F.collect_list(F.struct(F.col(order).alias("o"), F.col(value).alias("v"))))
    g = df.groupBy(*keys).agg(arr.alias("__path"))
    return g.select(*keys, reducer(F.col("__path")["v"]).alias(value + "_reduced"))


# ---------------------------------------------------------------- table functions
def per_group(df: DataFrame, keys: list[str], fn: Callable[[pd.DataFrame], pd.DataFrame], schema: str) -> DataFrame:
    """Run a user ``pandas.DataFrame -> pandas.DataFrame`` function on every group of ``keys``.

    The function may change the row count.  Callers choose keys whose
    groups are bounded (an instrument's daily series, one date).
    """
    return df.groupBy(*keys).applyInPandas(fn, schema)


EWM_VOL_SCHEMA = "instrument string, trade_date date, ewm_vol double"


def ewm_volatility(halflife: float = 20.0, warmup: int = 20) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """Per-instrument table function: exponentially weighted volatility of daily returns, warm-up rows dropped."""

    def fn(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("trade_date")
        ret = pdf["adj_close"].astype(float).pct_change(fill_method=None)
        vol = ret.ewm(halflife=halflife, min_periods=2, ignore_na=True).std()
        out = pd.DataFrame({INST: pdf[INST].to_numpy(), "trade_date": pdf["trade_date"].to_numpy(), "ewm_vol": vol.to_numpy()})
        return out.iloc[warmup:]

    return fn


SECTOR_DEMEAN_SCHEMA = "trade_date date, instrument string, sector_code int, ret double, ret_demeaned double"


def sector_demean(pdf: pd.DataFrame) -> pd.DataFrame:
    """Per date: each return minus its sector's mean return (names without a sector form their own group)."""
    sector = pdf["sector_code"].fillna(-1)
    mean = pdf.groupby(sector)["ret"].transform("mean")
    out = pdf[["trade_date", INST, "sector_code", "ret"]].copy()
    out["ret_demeaned"] = pdf["ret"] - mean
    return out
