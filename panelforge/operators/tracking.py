"""Inputs of an index-tracking (enhanced indexing) optimiser, as one table per rebalance date.

The optimiser itself is a solver and runs elsewhere; what it needs from the
data is, per (date, instrument): a score with no gaps, the benchmark weight,
lower and upper weight bounds, and whether the name can be traded.  All of
it is joins on (trade_date, instrument) and a per-date minimum.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

INST = "instrument"
KEYS = ["trade_date", INST]
# Largest deviation from the benchmark weight allowed per name (fraction of the book).
B_DEV = 0.01
# Name prefixes of specially treated (risk-warned) listings, which may not be held.
BLACKLIST_PREFIXES = ("ST", "*ST")


def index_tracking_inputs(
    bench: DataFrame, scores: DataFrame, tradable: DataFrame, blacklist: DataFrame, b_dev: float = B_DEV, by: Sequence[str] = ()
) -> DataFrame:
    """Scores, benchmark weights and weight bounds per rebalance date and instrument.

    * ``bench``: (trade_date, instrument, weight) in percent; its dates are the rebalance dates.
    * ``scores``: (trade_date, instrument, score), one per key.
    * ``tradable``: (trade_date, instrument, tradable) for the rebalance dates.
    * ``blacklist``: (instrument) names that must have zero weight.

    The universe of a date is its benchmark members plus its scored names.
    A missing score becomes that date's smallest score; bounds are the
    benchmark weight plus or minus ``b_dev`` (never below 0); an untradable
    name is pinned to its benchmark weight; a blacklisted one to 0.  ``by`` names
    further key columns of ``scores``, such as the model: each of their values
    gets inputs of its own (null on a date without scores).
    """
    b = bench.select(*KEYS, (F.coalesce(F.col("weight"), F.lit(0.0)) / 100.0).alias("bench_weight"))
    dates = b.select("trade_date").distinct()
    s = scores.join(dates, "trade_date", "left_semi").select(*by, *KEYS, "score")
    if by:
        b = b.join(s.select(*by, "trade_date").distinct(), "trade_date", "left")
    u = b.join(s, [*by, *KEYS], "full")
    u = u.join(tradable.select(*KEYS, "tradable"), KEYS, "left")
    u = u.join(blacklist.select(INST).distinct().withColumn("blacklisted", F.lit(True)), INST, "left")
    bw = F.coalesce(F.col("bench_weight"), F.lit(0.0))
    score = F.coalesce(F.col("score"), F.min("score").over(Window.partitionBy(*by, "trade_date")))
    can_trade = F.coalesce(F.col("tradable"), F.lit(False))
    black = F.coalesce(F.col("blacklisted"), F.lit(False))
    lower = F.when(black, 0.0).when(~can_trade, bw).otherwise(F.greatest(bw - b_dev, F.lit(0.0)))
    upper = F.when(black, 0.0).when(~can_trade, bw).otherwise(bw + b_dev)
    return u.select(
        *by, *KEYS, score.alias("score"), bw.alias("bench_weight"), lower.alias("lower"), upper.alias("upper"),
        can_trade.alias("tradable"), black.alias("blacklisted"),
    )


def blacklisted_names(listings: DataFrame, instrument_col) -> DataFrame:
    """Instruments whose (trimmed) listing name carries a risk-warning prefix."""
    name = F.trim(F.regexp_replace(F.col("name"), "\u3000", " "))
    flagged = F.lit(False)
    for p in BLACKLIST_PREFIXES:
        flagged = flagged | name.startswith(p)
    return listings.where(flagged).select(instrument_col.alias(INST)).where(F.col(INST).isNotNull()).distinct()
