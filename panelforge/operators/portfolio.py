"""Orders, fills, costs, holdings and portfolio value as table operations.

There is no simulation loop: fills become a ledger by running sums per
(portfolio, instrument), holdings are carried onto trading days by exploding
calendar positions between trades, and valuation is an equi-join to the
carried close - every step a join, aggregate or window over keyed groups.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelforge.operators.pit import spread_to_days

INST = "instrument"
# Transaction cost rates of buys and sells, and the minimum charge per fill.
OPEN_COST = 0.0015
CLOSE_COST = 0.0025
MIN_COST = 5.0
# Share of the day's volume an order may take, and the trading lot.
VOLUME_SHARE = 0.1
LOT = 100


def side_sign(direction: Column) -> Column:
    """+1 for a buy (direction 1), -1 for a sell (direction 0)."""
    return F.when(direction == 1, F.lit(1.0)).otherwise(F.lit(-1.0))


def fills_with_orders(orders: DataFrame, fills: DataFrame) -> DataFrame:
    """Fills of existing orders, with the order's portfolio, instrument, date and side."""
    o = orders.select("order_id", "portfolio", INST, F.col("trade_date"), "direction")
    return fills.join(o, "order_id").withColumn("sign", side_sign(F.col("direction")))


def trade_costs(
    orders: DataFrame, fills: DataFrame, open_cost=OPEN_COST, close_cost=CLOSE_COST, min_cost=MIN_COST
) -> DataFrame:
    """Value and commission of each fill (rate by side, with a minimum charge)."""
    f = fills_with_orders(orders, fills)
    value = F.col("price") * F.col("amount")
    rate = F.when(F.col("direction") == 1, F.lit(open_cost)).otherwise(F.lit(close_cost))
    cost = F.when(F.col("amount") > 0, F.greatest(value * rate, F.lit(min_cost))).otherwise(F.lit(0.0))
    return f.select("fill_id", "order_id", value.alias("value"), cost.alias("cost"), "fee")


def holdings_from_fills(orders: DataFrame, fills: DataFrame) -> DataFrame:
    """Daily traded amount, running position and cash change per portfolio and instrument."""
    f = fills_with_orders(orders, fills)
    daily = f.groupBy("portfolio", INST, "trade_date").agg(
        F.sum(F.col("sign") * F.col("amount")).alias("traded"),
        (-F.sum(F.col("sign") * F.col("price") * F.col("amount")) - F.coalesce(F.sum("fee"), F.lit(0.0))).alias(
            "cash_flow"
        ),
    )
    w = Window.partitionBy("portfolio", INST).orderBy("trade_date").rowsBetween(Window.unboundedPreceding, 0)
    return daily.select("portfolio", INST, "trade_date", "traded", F.sum("traded").over(w).alias("position"), "cash_flow")


def portfolio_value(holdings: DataFrame, closes: DataFrame, calendar: DataFrame) -> DataFrame:
    """Market value of positions, running cash and total per portfolio and trading day.

    Positions and closes are each carried forward onto trading days from
    their own event dates; the valuation is an equi-join on
    (instrument, trade_date) followed by a per-(portfolio, day) sum.
    """
    pos_events = holdings.select("portfolio", INST, F.col("trade_date").alias("d"), "position")
    pos_days = spread_to_days(pos_events, ["portfolio", INST], calendar, "d")
    close_events = closes.where(F.col("close").isNotNull()).select(INST, F.col("trade_date").alias("d"), "close")
    close_days = spread_to_days(close_events, [INST], calendar, "d")
    valued = pos_days.join(close_days, [INST, "trade_date"], "left")
    mv = valued.groupBy("portfolio", "trade_date").agg(
        F.sum(F.col("position") * F.coalesce(F.col("close"), F.lit(0.0))).alias("holdings")
    )
    flows = holdings.groupBy("portfolio", "trade_date").agg(F.sum("cash_flow").alias("flow"))
    # Days from each portfolio's first trade to the calendar end.
    first = holdings.groupBy("portfolio").agg(F.min("trade_date").alias("d")).withColumn("one", F.lit(1))
    days = spread_to_days(first, ["portfolio"], calendar, "d").drop("one")
    j = days.join(mv, ["portfolio", "trade_date"], "left").join(flows, ["portfolio", "trade_date"], "left")
    w = Window.partitionBy("portfolio").orderBy("trade_date").rowsBetween(Window.unboundedPreceding, 0)
    cash = F.sum(F.coalesce(F.col("flow"), F.lit(0.0))).over(w)
    out = j.select("portfolio", "trade_date", F.coalesce(F.col("holdings"), F.lit(0.0)).alias("holdings"), cash.alias("cash"))
    return out.withColumn("total", F.col("holdings") + F.col("cash"))


def execution_quality(orders: DataFrame, fills: DataFrame, clean: DataFrame) -> DataFrame:
    """Per order: filled amount, fill rate, average fill price and advantage over the day's VWAP."""
    agg = fills.groupBy("order_id").agg(
        F.sum("amount").alias("filled"), F.sum(F.col("price") * F.col("amount")).alias("value")
    )
    bars = clean.select(
        INST, "trade_date", F.try_divide(F.col("amount"), F.when(F.col("volume") != 0, F.col("volume"))).alias("base")
    )
    j = orders.join(agg, "order_id", "left").join(bars, [INST, "trade_date"], "left")
    filled = F.coalesce(F.col("filled"), F.lit(0.0))
    avg_price = F.try_divide(F.col("value"), F.when(F.col("filled") != 0, F.col("filled")))
    staged = j.select(
        "order_id",
        "portfolio",
        "direction",
        filled.alias("filled"),
        F.when(F.col("amount") != 0, filled / F.col("amount")).alias("fill_rate"),
        avg_price.alias("avg_price"),
        "base",
    )
    adv = (1 - 2 * F.col("direction")) * (F.try_divide(F.col("avg_price"), F.col("base")) - 1)
    return staged.select("order_id", "portfolio", "filled", "fill_rate", "avg_price", "base", adv.alias("advantage"))


def execution_summary(quality: DataFrame) -> DataFrame:
    """Per portfolio: mean fill rate and price advantage, equal, amount- and value-weighted."""
    q = quality.where(F.col("fill_rate").isNotNull())
    a = F.col("advantage")
    has = a.isNotNull()
    w_amt = F.when(has, F.col("filled"))
    w_val = F.when(has, F.col("filled") * F.col("avg_price"))
    return q.groupBy("portfolio").agg(
        F.avg("fill_rate").alias("ffr"),
        F.avg(a).alias("pa"),
        F.try_divide(F.sum(a * w_amt), F.sum(w_amt)).alias("pa_amount"),
        F.try_divide(F.sum(a * w_val), F.sum(w_val)).alias("pa_value"),
        F.try_divide(F.count_if(a > 0), F.count(a)).alias("pos"),
        F.count(F.lit(1)).alias("n_orders"),
    )


def order_capacity(
    orders: DataFrame, panel: DataFrame, flags: DataFrame, share: float = VOLUME_SHARE, unit: int = LOT
) -> DataFrame:
    """Clip orders to a share of the day's volume, round to whole lots, zero blocked sides."""
    p = panel.select(INST, "trade_date", "adj_volume", "f")
    fl = flags.select(INST, "trade_date", "buy_blocked", "sell_blocked")
    j = orders.join(p, [INST, "trade_date"], "left").join(fl, [INST, "trade_date"], "left")
    cap = F.least(F.col("amount"), F.coalesce(F.col("adj_volume") * share, F.lit(0.0)))
    f = F.coalesce(F.col("f"), F.lit(1.0))
    dealt = F.floor((cap * f + 0.1) / unit) * unit / f
    blocked = F.coalesce(
        F.when(F.col("direction") == 1, F.col("buy_blocked")).otherwise(F.col("sell_blocked")), F.lit(False)
    )
    return j.select(
        "order_id", cap.alias("cap"), F.when(blocked, F.lit(0.0)).otherwise(dealt.cast("double")).alias("dealt"), blocked.alias("blocked")
    )



def rebalance_orders(targets: DataFrame, holdings: DataFrame, prices: DataFrame, capital: DataFrame, unit: int = LOT, by: Sequence[str] = ()) -> DataFrame:
    """Lot-rounded orders that move current holdings toward target weights.

    ``targets``: (portfolio, trade_date, instrument, weight); ``holdings``:
    (portfolio, instrument, trade_date, position) as carried by the ledger;
    ``prices``: (instrument, trade_date, close); ``capital``: (portfolio,
    trade_date, total).  The target share count is the target value over the
    price rounded down to whole lots; the order is the difference to the held
    position (sells of names no longer targeted included), direction 1 buys
    and 0 sells.  ``by`` names further key columns of the targets, such as the
    model; each of their values gets orders from the same holdings.
    """
    keys = ["portfolio", *by, "trade_date", INST]
    if by:
        holdings = holdings.join(targets.select("portfolio", *by, "trade_date").distinct(), ["portfolio", "trade_date"])
    t = targets.join(capital, ["portfolio", "trade_date"]).join(prices, [INST, "trade_date"], "left")
    target_shares = F.when(
        F.col("close") > 0, F.floor(F.col("weight") * F.col("total") / F.col("close") / unit) * unit
    ).otherwise(F.lit(0.0))
    tgt = t.select(*keys, target_shares.alias("target"))
    held = holdings.select(*keys, F.col("position").alias("held"))
    j = tgt.join(held, keys, "full")
    delta = F.coalesce(F.col("target"), F.lit(0.0)) - F.coalesce(F.col("held"), F.lit(0.0))
    out = j.select(*keys, F.coalesce("target", F.lit(0.0)).alias("target"), F.coalesce("held", F.lit(0.0)).alias("held"), delta.alias("delta"))
    return out.where(F.col("delta") != 0).select(
        *keys, "target", "held", F.abs("delta").alias("amount"), F.when(F.col("delta") > 0, 1).otherwise(0).alias("direction")
    )
