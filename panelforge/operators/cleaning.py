"""Daily panel construction and cleaning.

The panel is keyed by ``(instrument, trade_date)`` with ``t``, the date's
position in the trading calendar.  Every step here works within one
instrument's history, so the whole chain (clean bars -> aligned -> adjusted
-> features) runs on one hash partitioning by ``instrument``: windows after
the first reuse it and only re-sort within partitions.  One instrument holds
at most one row per calendar slot, so a partition group is bounded by the
length of the calendar no matter how large the feed grows.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelforge.functions.arith import div, finite, zero_if_not_finite
from panelforge.functions.windows import bfill, ffill, ordered, running
from panelforge.operators.common import broadcast_if_small

INST = "instrument"
ALIGNED_VALUES = ["open", "high", "low", "close", "volume", "amount", "factor"]
ADJ_PRICES = ["adj_open", "adj_high", "adj_low", "adj_close"]


def align_calendar(clean: DataFrame, calendar: DataFrame) -> DataFrame:
    """Insert the missing calendar slots inside each instrument's life.

    Each clean bar is expanded into itself plus one empty row per calendar
    slot before the instrument's next bar (``lead`` + ``explode(sequence)``),
    so no join against a dense instrument x date grid is needed and the rows
    never leave their partition.  Inserted rows have NULL values and
    ``filled = true``.
    """
    w = ordered(INST, "trade_date")
    with_next = clean.select(INST, "t", *ALIGNED_VALUES, F.lead("t").over(w).alias("next_t"))
    slots = with_next.select(
        INST,
        "t",
        *ALIGNED_VALUES,
        F.explode(F.sequence(F.col("t"), F.coalesce(F.col("next_t") - 1, F.col("t")))).alias("slot"),
    )
    is_bar = F.col("slot") == F.col("t")
    aligned = slots.select(
        INST,
        F.col("slot").cast("int").alias("t"),
        *[F.when(is_bar, F.col(c)).alias(c) for c in ALIGNED_VALUES],
        (~is_bar).alias("filled"),
    )
    cal = broadcast_if_small(calendar)
    return aligned.join(cal, "t").select(INST, "trade_date", "t", *ALIGNED_VALUES, "filled")


def adjust_prices(aligned: DataFrame, *keep: str) -> DataFrame:
    """Adjusted panel: prices times the carried-forward factor ``f``, volume divided by it; ``keep`` names further columns to pass on."""
    f = ffill("factor", INST, "t")
    staged = aligned.withColumn("f", f)
    fc = F.col("f")
    return staged.select(
        INST,
        "trade_date",
        "t",
        (F.col("open") * fc).alias("adj_open"),
        (F.col("high") * fc).alias("adj_high"),
        (F.col("low") * fc).alias("adj_low"),
        (F.col("close") * fc).alias("adj_close"),
        div(F.col("volume"), fc).alias("adj_volume"),
        F.when(F.col("volume") > 0, div(F.col("amount"), F.col("volume")) * fc).alias("vwap"),
        "f",
        *keep,
    )


def rebase_prices(panel: DataFrame) -> DataFrame:
    """Divide each instrument's prices by its first valid adjusted close."""
    c0 = F.first("adj_close", ignorenulls=True).over(
        ordered(INST, "t").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    staged = panel.withColumn("c0", c0)
    c = F.col("c0")
    return staged.select(
        INST,
        "trade_date",
        *[div(F.col(x), c).alias(x) for x in ADJ_PRICES],
        (F.col("adj_volume") * c).alias("adj_volume"),
        div(F.col("vwap"), c).alias("vwap"),
        div(F.col("f"), c).alias("f"),
    )


def daily_change(panel: DataFrame) -> DataFrame:
    """Return on the forward-filled adjusted close; NULL on the first row."""
    staged = panel.withColumn("cf", ffill("adj_close", INST, "t"))
    prev = F.lag("cf").over(ordered(INST, "t"))
    return staged.select(INST, "trade_date", "t", (div(F.col("cf"), prev) - 1).alias("change"))


def impute_bars(aligned: DataFrame) -> DataFrame:
    """Prices and factor fill forward then backward; volume and amount become 0."""
    filled = [
        F.coalesce(F.col(c), ffill(c, INST, "t"), bfill(c, INST, "t")).alias(c)
        for c in ("open", "high", "low", "close")
    ]
    return aligned.select(
        INST,
        "trade_date",
        *filled,
        F.coalesce(F.col("volume"), F.lit(0.0)).alias("volume"),
        F.coalesce(F.col("amount"), F.lit(0.0)).alias("amount"),
        F.coalesce(F.col("factor"), ffill("factor", INST, "t"), bfill("factor", INST, "t")).alias("factor"),
        "filled",
    )


def mask_suspended(panel: DataFrame) -> DataFrame:
    """Blank prices, volume and VWAP on days without positive volume."""
    traded = F.coalesce(F.col("adj_volume") > 0, F.lit(False))
    cols = [*ADJ_PRICES, "adj_volume", "vwap"]
    return panel.select(INST, "trade_date", *[F.when(traded, F.col(c)).alias(c) for c in cols])


def trading_streak(aligned: DataFrame) -> DataFrame:
    """Consecutive traded days, resetting on paused days; paused ends trimmed."""
    paused = F.coalesce(F.col("volume") <= 0, F.lit(True))
    staged = aligned.select(INST, "trade_date", "t", paused.alias("paused"))
    last_pause = F.max(F.when(F.col("paused"), F.col("t"))).over(running(INST, "t"))
    whole = Window.partitionBy(INST)
    first_traded = F.min(F.when(~F.col("paused"), F.col("t"))).over(whole)
    last_traded = F.max(F.when(~F.col("paused"), F.col("t"))).over(whole)
    first_t = F.min("t").over(whole)
    streak = F.when(F.col("paused"), F.lit(0)).otherwise(F.col("t") - F.coalesce(last_pause, first_t - 1))
    out = staged.select(
        INST,
        "trade_date",
        "paused",
        streak.cast("int").alias("streak"),
        first_traded.alias("lo"),
        last_traded.alias("hi"),
        "t",
    )
    return out.where((F.col("t") >= F.col("lo")) & (F.col("t") <= F.col("hi"))).select(
        INST, "trade_date", "paused", "streak"
    )


def basic_bar_features(panel: DataFrame) -> DataFrame:
    """Return, log return, range, gap and VWAP per bar; anything undefined is 0."""
    prev = F.lag("adj_close").over(ordered(INST, "t"))
    staged = panel.withColumn("prev", prev)
    c, p = F.col("adj_close"), F.col("prev")
    ratio = div(c, p)
    log_ret = F.when(finite(ratio) & (ratio > 0), F.log(ratio))
    typical = (F.col("adj_high") + F.col("adj_low") + c) / 3
    return staged.select(
        INST,
        "trade_date",
        "t",
        zero_if_not_finite(ratio - 1).alias("ret"),
        zero_if_not_finite(log_ret).alias("log_ret"),
        zero_if_not_finite(div(F.col("adj_high") - F.col("adj_low"), c)).alias("hl_range"),
        zero_if_not_finite(div(F.col("adj_open"), p) - 1).alias("gap"),
        zero_if_not_finite(F.coalesce(F.col("vwap"), typical)).alias("vwap_f"),
    )


def complete_panel(bars: DataFrame) -> DataFrame:
    """Every instrument crossed with every observed weekday date.

    The weekday dates are a bounded dimension (at most five per week), so
    they get a dense index; each instrument then explodes the index range
    and picks its bar with an equi-join, with no cartesian product.
    """
    weekdays = (
        bars.select("trade_date")
        .where(F.dayofweek("trade_date").between(2, 6))
        .distinct()
        .select("trade_date", (F.row_number().over(Window.orderBy("trade_date")) - 1).alias("d"))
    )
    dates = broadcast_if_small(weekdays)
    n_dates = weekdays.count()
    grid = (
        bars.select(INST)
        .distinct()
        .select(INST, F.explode(F.sequence(F.lit(0), F.lit(n_dates - 1))).alias("d"))
        .where(F.lit(n_dates) > 0)
        .join(dates, "d")
    )
    vals = bars.select(INST, "trade_date", F.col("close").cast("double").alias("close"), "volume")
    return grid.join(vals, [INST, "trade_date"], "left").select(INST, "trade_date", "close", "volume")


REPAIR_LOW, REPAIR_HIGH = 89.0, 111.0


def _repair_group(pdf: pd.DataFrame) -> pd.DataFrame:
    pdf = pdf.sort_values("trade_date", kind="mergesort").reset_index(drop=True)
    px = pdf[["open", "high", "low", "close"]].to_numpy(dtype="float64", na_value=np.nan)
    repaired = np.zeros(len(pdf), dtype="int32")
    while len(px) > 1:
        close = px[:, 3]
        change = np.full(len(close), np.nan)
        change[1:] = close[1:] / close[:-1] - 1.0
        hit = (change >= REPAIR_LOW) & (change <= REPAIR_HIGH)
        if not hit.any():
            break
        px[hit] = px[hit] / 100.0
        repaired[hit] += 1
    out = pd.DataFrame(px, columns=["open", "high", "low", "close"])
    out.insert(0, "trade_date", pdf["trade_date"].to_numpy())
    out.insert(0, INST, pdf[INST].to_numpy())
    out["repaired"] = repaired
    return out.astype({"open": "float64", "high": "float64", "low": "float64", "close": "float64"})


REPAIR_SCHEMA = "instrument string, trade_date date, open double, high double, low double, close double, repaired int"


def repair_unit_errors(bars: DataFrame) -> DataFrame:
    """Divide runs of prices quoted 100 times too large until no jump remains.

    The repeat-until-stable loop is a recurrence, so it runs per instrument in
    a grouped Arrow UDF, but only for instruments that have a qualifying jump
    at all (found with one ``lag``); every other bar passes through as built-in
    expressions with ``repaired = 0``.
    """
    kept = bars.where(F.col("close") > 0).select(
        INST, "trade_date", *[F.col(c).cast("double").alias(c) for c in ("open", "high", "low", "close")]
    )
    change = F.col("close") / F.lag("close").over(ordered(INST, "trade_date")) - 1
    jumps = kept.withColumn("change", change).where(F.col("change").between(REPAIR_LOW, REPAIR_HIGH))
    jumps = jumps.select(INST).distinct()
    affected = kept.join(jumps, INST, "left_semi")
    untouched = kept.join(jumps, INST, "left_anti").withColumn("repaired", F.lit(0))
    fixed = affected.groupBy(INST).applyInPandas(_repair_group, REPAIR_SCHEMA)
    return untouched.unionByName(fixed)
