"""Portfolio performance, position changes, target weights, execution schedules and trade-side reports.

Every report is a keyed aggregate or window: per (portfolio, day) series are
ordered windows on one portfolio (a group bounded by its calendar), per-day
cross-sections partition by date (bounded by the universe), and monthly or
whole-run figures are grouped aggregates.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelforge.functions.ranks import average_pct
from panelforge.functions.arith import finite
from panelforge.operators.ticks import in_session

INST = "instrument"
# Trading days in a year for annualised ratios.
YEAR_DAYS = 250
LOT = 100
# Cash that a portfolio holds before its first trade.
STARTING_CASH = 1e8


# ---------------------------------------------------------------- returns and ratios
def portfolio_returns(value: DataFrame, trades: DataFrame, key: str = "portfolio", starting_cash: float = 0.0) -> DataFrame:
    """Daily return before costs, cost rate and turnover, each over the previous day's value.

    ``value`` is (key, trade_date, total) and ``trades`` (key, trade_date,
    traded_value, fee); ``starting_cash`` is added to every ``total``, for a
    ledger that begins without cash.  The return adds the day's fees back to the value
    change, so it is the return before costs; the first day of a portfolio
    has no previous value and no return.
    """
    t = trades.groupBy(key, "trade_date").agg(F.sum("traded_value").alias("turn"), F.sum("fee").alias("cost"))
    w = Window.partitionBy(key).orderBy("trade_date")
    j = value.withColumn("total", F.col("total") + starting_cash).join(t, [key, "trade_date"], "left")
    prev = F.lag("total").over(w)
    cost = F.coalesce(F.col("cost"), F.lit(0.0))
    return j.select(
        key,
        "trade_date",
        "total",
        F.try_divide(F.col("total") - prev + cost, prev).alias("return"),
        F.try_divide(cost, prev).alias("cost_rate"),
        F.try_divide(F.coalesce(F.col("turn"), F.lit(0.0)), prev).alias("turnover"),
    )


def risk_monthly(series: DataFrame, value: str = "return", key: str = "portfolio", min_rows: int = 3) -> DataFrame:
    """Mean, std, annualised return and information ratio per key and month; months under ``min_rows`` rows are skipped."""
    m = series.where(finite(value)).withColumn("month", F.trunc("trade_date", "month"))
    g = m.groupBy(key, "month").agg(F.avg(value).alias("mean"), F.stddev_samp(value).alias("std"), F.count(F.lit(1)).alias("n"))
    return g.where(F.col("n") >= min_rows).select(
        key,
        "month",
        "mean",
        "std",
        (F.col("mean") * YEAR_DAYS).alias("annualized_return"),
        F.when(F.col("std") != 0, F.col("mean") / F.col("std") * math.sqrt(YEAR_DAYS)).alias("information_ratio"),
        "n",
    )


def return_ratios(series: DataFrame, value: str = "return", key: str = "portfolio") -> DataFrame:
    """Annualised return, simple (mean x 250) and compounded (growth to the power 250 / days, minus 1), with volatility and Sharpe."""
    s = series.where(finite(value))
    g = s.groupBy(key).agg(
        F.avg(value).alias("mean"),
        F.stddev_samp(value).alias("std"),
        F.sum(F.log1p(value)).alias("log_growth"),
        F.count(F.lit(1)).alias("n"),
    )
    return g.select(
        key,
        (F.col("mean") * YEAR_DAYS).alias("simple_annual"),
        (F.exp(F.col("log_growth") * YEAR_DAYS / F.col("n")) - 1).alias("compound_annual"),
        (F.col("std") * math.sqrt(YEAR_DAYS)).alias("annual_vol"),
        F.when(F.col("std") != 0, F.col("mean") / F.col("std") * math.sqrt(YEAR_DAYS)).alias("sharpe"),
        "n",
    )


def alpha_beta(series: DataFrame, bench: DataFrame, value: str = "return", key: str = "portfolio", risk_free: float = 0.0) -> DataFrame:
    """Market beta (slope of the return on the benchmark return) and Jensen's alpha, daily and annualised.

    Alpha is the return above ``risk_free``, a daily rate, that beta times the
    benchmark's doesn't explain.
    """
    j = series.where(finite(value)).join(bench.select("trade_date", F.col("return").alias("b")), "trade_date").where(finite("b"))
    g = j.groupBy(key).agg(
        F.regr_slope(value, "b").alias("beta"), F.avg(value).alias("mr"), F.avg("b").alias("mb"), F.count(F.lit(1)).alias("n")
    )
    alpha = F.col("mr") - risk_free - F.col("beta") * (F.col("mb") - risk_free)
    return g.select(key, "beta", alpha.alias("alpha"), (alpha * YEAR_DAYS).alias("annual_alpha"), "n")


# ---------------------------------------------------------------- holdings
def position_changes(held: DataFrame, calendar: DataFrame, key: str = "model") -> DataFrame:
    """Status of every name held on a day or the day before: 0 held on, 1 bought, -1 sold.

    ``held`` is (key, trade_date, instrument) for every day a name is held.
    A full outer join of each day's book with the previous trading day's
    (on calendar position ``t - 1``) gives the intersection (held) and the
    two differences (bought, sold).
    """
    today = held.join(calendar, "trade_date").select(key, INST, "t", F.lit(True).alias("now"))
    before = today.select(key, INST, (F.col("t") + 1).alias("t"), F.lit(True).alias("was"))
    j = today.join(before, [key, INST, "t"], "full").join(calendar, "t")
    status = F.when(F.col("now") & F.col("was"), 0).when(F.col("now"), 1).otherwise(-1)
    last_t = calendar.agg(F.max("t")).first()[0]
    return j.where(F.col("t") <= F.lit(last_t)).select(key, "trade_date", INST, status.cast("int").alias("status"))


def soft_topk_weights(
    current: DataFrame, scores: DataFrame, topk: int, max_sold_weight: float = 1.0, method: str = "first_fill", by: Sequence[str] = ()
) -> DataFrame:
    """Target weights that move a book toward equal weights on the day's top ``topk`` names.

    ``current`` is (portfolio, trade_date, instrument, weight) and ``scores``
    (trade_date, instrument, score).  Names outside the top ``topk`` give up
    weight up to ``max_sold_weight`` each.  ``first_fill`` hands the freed
    weight to the top names in rank order, each up to ``1/topk`` (a running
    sum of shortfalls in rank order); ``average_fill`` splits it evenly.  A
    portfolio without holdings gets ``1/topk`` on each top name.  ``by`` names
    further key columns of ``scores``, such as the model: every book then gets
    targets for each of their values on that day.
    """
    rank_w = Window.partitionBy(*by, "trade_date").orderBy(F.col("score").desc(), F.col(INST))
    top = scores.where(finite("score")).withColumn("rk", F.row_number().over(rank_w)).where(F.col("rk") <= topk)
    days = current.select("portfolio", "trade_date").distinct()
    book = current.select("portfolio", "trade_date", INST, F.col("weight").alias("w"))
    if by:
        book = book.join(top.select(*by, "trade_date").distinct(), "trade_date")
    cand = days.join(top.select(*by, "trade_date", INST, "rk"), "trade_date")
    j = book.join(cand, ["portfolio", *by, "trade_date", INST], "full")
    w0 = F.coalesce(F.col("w"), F.lit(0.0))
    sold = F.when(F.col("rk").isNull(), F.least(F.lit(max_sold_weight), w0)).otherwise(F.lit(0.0))
    j = j.withColumn("sold", sold).withColumn("kept", w0 - F.col("sold"))
    port = Window.partitionBy("portfolio", *by, "trade_date")
    freed = F.sum("sold").over(port)
    has_book = F.sum(w0).over(port) > 0
    if method == "first_fill":
        short = F.when(F.col("rk").isNotNull(), F.greatest(F.lit(1.0 / topk) - F.col("kept"), F.lit(0.0))).otherwise(0.0)
        j = j.withColumn("short", short)
        before = F.coalesce(
            F.sum("short").over(port.orderBy("rk").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)
        )
        add = F.when(F.col("rk").isNotNull(), F.least(F.col("short"), F.greatest(freed - before, F.lit(0.0)))).otherwise(0.0)
    elif method == "average_fill":
        n_top = F.count("rk").over(port)
        add = F.when(F.col("rk").isNotNull(), freed / n_top).otherwise(0.0)
    else:
        raise ValueError(f"unknown buy method {method!r}")
    target = F.when(has_book, F.col("kept") + add).otherwise(F.when(F.col("rk").isNotNull(), F.lit(1.0 / topk)).otherwise(0.0))
    out = j.select("portfolio", *by, "trade_date", INST, target.alias("target"))
    return out.where(F.col("target") > 0)


# ---------------------------------------------------------------- execution schedules
def twap_schedule(orders: DataFrame, unit: int = LOT) -> DataFrame:
    """Even slices of each parent order over the session minutes of its window, in whole lots.

    Slice ``i`` of ``n`` brings the cumulative target to
    ``floor(amount * i / n / unit) * unit``; the last slice takes whatever
    remains, so the slices add up to the order.  Minutes come from the
    order's own window (at most a session day), so each order expands to a
    bounded number of rows with no join.
    """
    minutes = F.sequence(
        F.date_trunc("minute", F.col("start_time")), F.col("end_time") - F.expr("INTERVAL 1 MINUTE"), F.expr("INTERVAL 1 MINUTE")
    )
    m = orders.select("order_id", "portfolio", INST, "trade_date", "direction", "amount", F.explode(minutes).alias("minute"))
    # A minute slot trades when the whole minute lies inside a session.
    m = m.where(in_session(F.col("minute")) & in_session(F.col("minute") + F.expr("INTERVAL 59 SECONDS")))
    w = Window.partitionBy("order_id").orderBy("minute")
    m = m.withColumn("i", F.row_number().over(w)).withColumn("n", F.count(F.lit(1)).over(Window.partitionBy("order_id")))
    cum = F.when(F.col("i") == F.col("n"), F.col("amount")).otherwise(F.floor(F.col("amount") * F.col("i") / F.col("n") / unit) * unit)
    prev = F.when(F.col("i") == 1, F.lit(0.0)).otherwise(F.floor(F.col("amount") * (F.col("i") - 1) / F.col("n") / unit) * unit)
    return m.select("order_id", "portfolio", INST, "trade_date", "direction", "minute", (cum - prev).alias("planned"))


def volatility_schedule(orders: DataFrame, vol: DataFrame, risk_aversion: float = 1e-6, impact: float = 2.5e-6, unit: int = LOT) -> DataFrame:
    """Front-loaded slices following the optimal-execution ``sinh`` profile, driven by trailing volatility.

    The remaining holding after ``i`` of ``n`` slices is
    ``X sinh(k (n - i)) / sinh(k n)`` with ``k = acosh(1 + kappa^2 / 2)`` and
    ``kappa^2 = risk_aversion / impact * sigma^2``: a volatile instrument trades
    early, a calm one, or one whose trades move the price more, evenly.
    ``vol`` is (instrument, trade_date, vol), the daily volatility known before
    that day's trading.
    """
    base = twap_schedule(orders, unit).drop("planned")
    j = base.join(vol.select(INST, "trade_date", "vol"), [INST, "trade_date"], "left")
    w = Window.partitionBy("order_id")
    j = j.withColumn("i", F.row_number().over(w.orderBy("minute"))).withColumn("n", F.count(F.lit(1)).over(w))
    j = j.join(orders.select("order_id", "amount"), "order_id")
    kappa2 = F.lit(risk_aversion / impact) * F.coalesce(F.col("vol"), F.lit(0.0)) ** 2
    k = F.acosh(1 + kappa2 / 2)

    def left(i: Column) -> Column:
        even = (F.col("n") - i) / F.col("n")
        return F.when(k > 1e-12, F.sinh(k * (F.col("n") - i)) / F.sinh(k * F.col("n"))).otherwise(even)

    def done(i: Column) -> Column:
        return F.floor(F.col("amount") * (1 - left(i)) / unit) * unit

    cum = F.when(F.col("i") == F.col("n"), F.col("amount")).otherwise(done(F.col("i")))
    prev = F.when(F.col("i") == 1, F.lit(0.0)).otherwise(done(F.col("i") - 1))
    return j.select("order_id", "portfolio", INST, "trade_date", "direction", "minute", (cum - prev).alias("planned"))


# ---------------------------------------------------------------- trade-side reports
def trade_side_returns(changes: DataFrame, labels: DataFrame, key: str = "model") -> DataFrame:
    """Mean label of bought, held and sold names in excess of the day's mean label, and its running sum."""
    lab = labels.where(finite("label")).select(INST, "trade_date", "label")
    day_mean = lab.groupBy("trade_date").agg(F.avg("label").alias("m"))
    j = changes.join(lab, [INST, "trade_date"]).join(day_mean, "trade_date")
    side = F.when(F.col("status") == 1, "bought").when(F.col("status") == 0, "held").otherwise("sold")
    g = j.groupBy(key, "trade_date", side.alias("side")).agg((F.avg("label") - F.first("m")).alias("excess"))
    w = Window.partitionBy(key, "side").orderBy("trade_date").rowsBetween(Window.unboundedPreceding, 0)
    return g.withColumn("cum_excess", F.sum("excess").over(w))


def trade_side_ranks(changes: DataFrame, labels: DataFrame, key: str = "model") -> DataFrame:
    """Mean descending rank of the label over the day's count (the best name is near 0) of bought, held and sold names."""
    lab = labels.where(finite("label")).select(INST, "trade_date", "label")
    ranked = lab.withColumn("falling", -F.col("label")).withColumn("pct", average_pct("falling", ["trade_date"]))
    side = F.when(F.col("status") == 1, "bought").when(F.col("status") == 0, "held").otherwise("sold")
    return changes.join(ranked, [INST, "trade_date"]).groupBy(key, "trade_date", side.alias("side")).agg(
        F.avg("pct").alias("mean_pct"), F.count(F.lit(1)).alias("n")
    )


def benchmark_bins(values: DataFrame, members: DataFrame, value: str, bins: int = 10, by: Sequence[str] = ()) -> DataFrame:
    """Bin every name by the benchmark members' percentiles of ``value`` that day; bin 1 holds the highest values.

    The members' cut points are one exact ``percentile`` array per date;
    a name's bin is one plus the number of cut points above its value.  ``by``
    names further key columns of ``values``, each binned by itself.
    """
    cuts = [i / bins for i in range(1, bins)]
    m = values.join(members.select(INST, "trade_date"), [INST, "trade_date"], "left_semi")
    edges = m.where(finite(value)).groupBy(*by, "trade_date").agg(F.percentile(value, F.array(*[F.lit(c) for c in cuts])).alias("edges"))
    j = values.where(finite(value)).join(edges, [*by, "trade_date"])
    above = F.size(F.filter("edges", lambda e: e > F.col(value)))
    return j.select(*by, INST, "trade_date", value, (above + 1).cast("int").alias("bin"))
