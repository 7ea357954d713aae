"""Covariance of index members, shrunk toward a single-factor model."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelforge.functions.arith import finite
from panelforge.operators.common import broadcast_if_small

INST = "instrument"


def shrink_to_one_factor(x: np.ndarray) -> tuple[np.ndarray, float]:
    """Covariance of the centred columns of ``x`` and the shrinkage intensity (Ledoit and Wolf, 2003).

    The target explains covariances by the columns' mean, the market, and
    keeps the variances.  The intensity weighs the sampling error of the
    covariances, less its part shared with the target, against the distance
    between both.
    """
    days = len(x)
    market = x.mean(axis=1)
    sample, beta, variance = x.T @ x / days, x.T @ market / days, market @ market / days
    target = np.outer(beta, beta) / variance if variance > 0 else np.zeros_like(sample)
    np.fill_diagonal(target, np.diag(sample))
    distance = ((sample - target) ** 2).sum()
    if distance == 0:
        return sample, 0.0
    squares = x**2
    error = (squares.T @ squares / days - sample**2).sum()
    shared = (squares**2).sum() / days - (np.diag(sample) ** 2).sum()
    if variance > 0:
        tied = x * market[:, None]
        # Asymptotic covariances of each sample covariance with beta, and of the betas with each other.
        with_beta = squares.T @ tied / days - beta[:, None] * sample
        among = tied.T @ tied / days - variance * sample
        off = lambda m: m.sum() - np.trace(m)
        shared += 2 * off(with_beta * beta[None, :]) / variance - off(among * np.outer(beta, beta)) / variance**2
    alpha = float(np.clip((error - shared) / distance / days, 0, 1))
    return (1 - alpha) * sample + alpha * target, alpha


def index_covariance(changes: DataFrame, members: DataFrame, dates: DataFrame, window: int) -> DataFrame:
    """``(index_code, asof, i, j, cov, corr, alpha)`` for each pair i <= j of an index's members on each date.

    ``changes`` has (instrument, t, change), ``members`` (index_code,
    instrument, t) and ``dates`` (asof, asof_t).  A missing change counts as 0,
    so members with a short history stay.  One task holds one index at one
    date, which an index's definition bounds.
    """
    chosen = members.join(broadcast_if_small(dates), F.col("t") == F.col("asof_t")).select("index_code", "asof", "asof_t", INST)
    past = changes.where(finite("change")).select(INST, "t", "change")
    in_window = F.when((F.col("t") <= F.col("asof_t")) & (F.col("t") > F.col("asof_t") - window), F.struct((F.col("asof_t") - F.col("t")).alias("k"), "change"))
    series = chosen.join(past, INST, "left").groupBy("index_code", "asof", INST).agg(F.collect_list(in_window).alias("r"))
    series = series.select("index_code", "asof", INST, F.transform("r", lambda x: x["k"]).alias("k"), F.transform("r", lambda x: x["change"]).alias("change"))

    def solve(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(INST)
        x = np.zeros((window, len(group)))
        for column, (k, change) in enumerate(zip(group["k"], group["change"])):
            x[np.asarray(k, int), column] = change
        cov, alpha = shrink_to_one_factor(x - x.mean(axis=0))
        i, j = np.triu_indices(len(group))
        scale = np.sqrt(np.diag(cov)[i] * np.diag(cov)[j])
        names = group[INST].to_numpy()
        corr = np.divide(cov[i, j], scale, out=np.full(len(i), np.nan), where=scale > 0)
        return pd.DataFrame({"index_code": group["index_code"].iloc[0], "asof": group["asof"].iloc[0], "i": names[i], "j": names[j], "cov": cov[i, j], "corr": corr, "alpha": alpha})

    found = series.groupBy("index_code", "asof").applyInPandas(solve, "index_code string, asof date, i string, j string, cov double, corr double, alpha double")
    return found.withColumn("corr", F.nanvl("corr", F.lit(None).cast("double")))
