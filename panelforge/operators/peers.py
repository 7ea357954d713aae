"""Each instrument's most correlated peers, as a graph for models that learn from relations."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelforge.functions.arith import finite
from panelforge.operators.common import broadcast_if_small, materialize, spread_by_key

INST = "instrument"
# Instruments of a block, and how many of them meet another block at once.
BLOCK_SIZE = 4096
STRIP = 256
# Trading days whose dates share a copy of the returns before them.
PERIOD = 120
# A variance below this share of the mean square is rounding.
FLAT = 1e-12


def shared_correlation(x: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Correlation of each column of ``x`` with each of ``y`` over the rows where both have a value, and their number.

    NaN marks a missing value; a pair without variance on either side gets NaN.
    """
    in_x, in_y = (~np.isnan(x)).astype(float), (~np.isnan(y)).astype(float)
    # Correlation doesn't depend on a shift; centring keeps the sums of squares small.
    x, y = (np.where(np.isnan(m), 0.0, m - np.nansum(m, 0) / np.maximum(1, (~np.isnan(m)).sum(0))) for m in (x, y))
    n = in_x.T @ in_y
    sum_x, sum_y, square_x, square_y = x.T @ in_y, in_x.T @ y, (x**2).T @ in_y, in_x.T @ y**2
    var_x, var_y = n * square_x - sum_x**2, n * square_y - sum_y**2
    varies = (var_x > FLAT * n * square_x) & (var_y > FLAT * n * square_y)
    scale = np.sqrt(np.where(varies, var_x, 1.0)) * np.sqrt(np.where(varies, var_y, 1.0))
    return np.where(varies, (n * (x.T @ y) - sum_x * sum_y) / scale, np.nan), n.astype(np.int64)


def _closest(names: np.ndarray, peers: np.ndarray, corr: np.ndarray, days: np.ndarray, k: int) -> pd.DataFrame:
    """The ``k`` greatest entries of each row of ``corr``; ``peers`` are in ascending order, so ties go by name."""
    least = np.partition(corr, -k, axis=1)[:, -k, None] if corr.shape[1] > k else -np.inf
    row, column = np.nonzero((corr >= least) & (corr > -np.inf))
    order = np.lexsort((column, -corr[row, column], row))
    row, column = row[order], column[order]
    first = np.arange(len(row)) - np.searchsorted(row, row) < k
    row, column = row[first], column[first]
    return pd.DataFrame({INST: names[row], "peer": peers[column], "corr": corr[row, column], "n_days": days[row, column]})


def _best_of_blocks(left: tuple, right: tuple, k: int, least_days: int, same: bool) -> pd.DataFrame:
    """The ``k`` closest peers of each instrument of two blocks in the other one; a block is (names, returns by day and name)."""
    left, right = ((names[full], x[:, full]) for names, x in (left, right) for full in [(~np.isnan(x)).sum(0) >= least_days])
    (names, x), (others, y) = left, right
    found, back = [], []
    for start in range(0, len(names) if len(others) else 0, STRIP):
        part = names[start : start + STRIP]
        corr, days = shared_correlation(x[:, start : start + STRIP], y)
        corr[(days < least_days) | np.isnan(corr) | (part[:, None] == others[None, :])] = -np.inf
        found.append(_closest(part, others, corr, days, k))
        if not same:
            back.append(_closest(others, part, corr.T, days.T, k))
    if back:
        found.append(pd.concat(back).sort_values([INST, "corr", "peer"], ascending=[True, False, True]).groupby(INST).head(k))
    return pd.concat(found) if found else pd.DataFrame({INST: [], "peer": [], "corr": [], "n_days": []})


def peer_graph(changes: DataFrame, dates: DataFrame, k: int = 10, window: int = 240, least_days: int = 120, block_size: int = BLOCK_SIZE) -> DataFrame:
    """``(asof, instrument, place, peer, corr, n_days)``: the ``k`` peers whose returns correlate most over ``window`` trading days.

    ``changes`` has (instrument, t, change) and ``dates`` (asof, asof_t).  A
    pair is compared over the days on which both have a return, at least
    ``least_days``.  Instruments are dealt into blocks; a task takes two blocks
    with their returns before the dates of one period, multiplies them strip by
    strip and passes on only the ``k`` best of each instrument.
    """
    period = lambda t: F.floor(t / PERIOD).cast("int")
    ends = dates.groupBy(period(F.col("asof_t")).alias("period")).agg(F.collect_list("asof").alias("asof"), F.collect_list("asof_t").alias("asof_t"))
    ends = broadcast_if_small(materialize(ends))
    past = changes.where(finite("change")).select(INST, "t", "change", F.explode(F.sequence(period(F.col("t")), period(F.col("t") + window - 1))).alias("period"))
    # Days count from the first that a window of the period can hold.
    day = (F.col("t") - F.col("period") * PERIOD + window - 1).cast("short")
    series = past.join(ends.select("period"), "period").groupBy("period", INST).agg(F.collect_list(day).alias("day"), F.collect_list("change").alias("r"))
    series = materialize(series.where(F.size("r") >= least_days))
    most = series.groupBy("period").count().agg(F.max("count")).first()[0] or 0
    blocks = max(1, math.ceil(most / block_size))
    placed = series.withColumn("own", F.pmod(F.xxhash64(INST), F.lit(blocks)).cast("int")).withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    placed = placed.join(ends, "period").select("period", "asof", "asof_t", INST, "day", "r", "own", F.least("own", "other").alias("a"), F.greatest("own", "other").alias("b"))

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(INST)
        a, b, since = group["a"].iloc[0], group["b"].iloc[0], group["period"].iloc[0] * PERIOD
        sides = []
        for side in (a, b):
            part = group[group["own"] == side]
            x = np.full((PERIOD + window - 1, len(part)), np.nan)
            for column, (at, change) in enumerate(zip(part["day"], part["r"])):
                x[at, column] = change
            sides.append((part[INST].to_numpy(), x))
        found = []
        for asof, t in zip(group["asof"].iloc[0], group["asof_t"].iloc[0]):
            left, right = ((names, x[t - since : t - since + window]) for names, x in sides)
            found.append(_best_of_blocks(left, right, k, least_days, a == b).assign(asof=asof))
        return pd.concat(found)[["asof", INST, "peer", "corr", "n_days"]]

    met = spread_by_key(placed, "period", "a", "b").groupBy("period", "a", "b").applyInPandas(compare, f"asof date, {INST} string, peer string, corr double, n_days long")
    place = F.row_number().over(Window.partitionBy("asof", INST).orderBy(F.desc("corr"), "peer"))
    return met.withColumn("place", place).where(F.col("place") <= k).select("asof", INST, "place", "peer", "corr", "n_days")
