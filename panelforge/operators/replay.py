"""Parent orders replayed against the day's minute bars, by different ways to split them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelforge.functions.arith import finite
from panelforge.operators.calendars import AFTERNOON_START_MIN, MORNING_START_MIN, SESSION_HALF_MINUTES
from panelforge.operators.portfolio import INST, LOT, VOLUME_SHARE

METHODS = ("fast", "twap")
DAY_MINUTES = 2 * SESSION_HALF_MINUTES


def minutes_before(ts: Column) -> Column:
    """How many of its day's session minutes start before ``ts``."""
    minute = F.ceil((F.hour(ts) * 3600 + F.minute(ts) * 60 + F.extract(F.lit("SECOND"), ts).cast("double")) / 60)
    inside = lambda start: F.greatest(F.lit(0), F.least(F.lit(SESSION_HALF_MINUTES), minute - start))
    return (inside(MORNING_START_MIN) + inside(AFTERNOON_START_MIN)).cast("int")


def order_steps(orders: DataFrame, bars: DataFrame, calendar: DataFrame) -> DataFrame:
    """``(order_id, direction, amount, n, steps)``: the ``n`` session minutes of each order's window and the bars in them.

    ``steps`` has (k, ts, price, volume), k from 1.  Bars are gathered by
    instrument and day first, at most one a minute, so orders don't meet them
    one by one.  An order that runs over several days goes on counting.
    """
    day = F.to_date("bucket")
    # A bar's minute starts before the end of that minute.
    number = minutes_before(F.col("bucket") + F.expr("interval 1 second"))
    in_session = number > minutes_before(F.col("bucket"))
    books = bars.where(in_session & finite(F.col("close").cast("double"))).groupBy(INST, day.alias("day")).agg(
        F.sort_array(F.collect_list(F.struct(number.alias("k"), F.col("bucket").alias("ts"), F.col("close").cast("double").alias("price"), F.col("volume").cast("double").alias("volume")))).alias("bars")
    )
    start, end = F.to_date("start_time"), F.to_date("end_time")
    runs = orders.where(F.col("start_time") < F.col("end_time")).select("order_id", INST, "start_time", "end_time", F.explode(F.sequence(start, end)).alias("day"))
    runs = runs.join(F.broadcast(calendar.select(F.col("trade_date").alias("day"))), "day")
    first = F.when(F.col("day") == start, minutes_before(F.col("start_time"))).otherwise(0)
    last = F.when(F.col("day") == end, minutes_before(F.col("end_time"))).otherwise(DAY_MINUTES)
    runs = runs.select("order_id", INST, "day", first.alias("first"), last.alias("last"))
    earlier = Window.partitionBy("order_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.withColumn("before", F.coalesce(F.sum(F.col("last") - F.col("first")).over(earlier), F.lit(0)))
    met = F.filter("bars", lambda b: (b["k"] > F.col("first")) & (b["k"] <= F.col("last")))
    moved = F.transform(met, lambda b: F.struct((b["k"] - F.col("first") + F.col("before")).cast("double").alias("k"), b["ts"].alias("ts"), b["price"].alias("price"), b["volume"].alias("volume")))
    steps = runs.join(books, [INST, "day"], "left").groupBy("order_id").agg(
        F.sum(F.col("last") - F.col("first")).alias("n"), F.sort_array(F.flatten(F.collect_list(moved))).alias("steps")
    )
    amount = F.coalesce(F.nanvl("amount", F.lit(0.0)), F.lit(0.0)).alias("amount")
    return orders.select("order_id", "direction", amount).join(steps, "order_id", "left")


def replay_orders(steps: DataFrame, share: float = VOLUME_SHARE, lot: int = LOT) -> DataFrame:
    """``(order_id, method, direction, amount, base, fills)``: what each order deals per minute by each method.

    ``fast`` takes what the volume allows, ``twap`` follows an even schedule
    in whole lots and asks for all that is left in its last minute.  What a
    step asks for depends on all earlier ones, so the steps of an order are
    folded in order; there are at most as many as session minutes.
    """
    rows = steps.withColumn("method", F.explode(F.array(*map(F.lit, METHODS))))

    def deal(state: Column, step: Column) -> Column:
        left = F.col("amount") - state["filled"]
        due = lot * F.rint((F.col("amount") * step["k"] / F.col("n") - state["filled"]) / lot)
        want = F.when((F.col("method") == "fast") | (step["k"] == F.col("n")), left).otherwise(F.least(left, due))
        dealt = F.when(want > 0, F.floor((F.least(want, share * step["volume"]) + 0.1) / lot) * lot).otherwise(0).cast("double")
        fill = F.struct(step["ts"].alias("ts"), step["price"].alias("price"), dealt.alias("dealt"))
        return F.struct((state["filled"] + dealt).alias("filled"), F.concat(state["fills"], F.array(fill)).alias("fills"))

    none = F.from_json(F.lit("[]"), "array<struct<ts:timestamp_ntz,price:double,dealt:double>>")
    folded = F.aggregate("steps", F.struct(F.lit(0.0).alias("filled"), none.alias("fills")), deal)["fills"]
    base = F.try_divide(F.aggregate("steps", F.lit(0.0), lambda a, x: a + x["price"]), F.size("steps"))
    return rows.select("order_id", "method", "direction", "amount", base.alias("base"), F.filter(folded, lambda x: x["dealt"] > 0).alias("fills"))


def replay_results(replayed: DataFrame) -> DataFrame:
    """How much of each order was filled, and its average price against the plain mean price of its window."""
    total = lambda value: F.coalesce(F.aggregate("fills", F.lit(0.0), lambda a, x: a + value(x)), F.lit(0.0))
    rows = replayed.withColumns({"filled": total(lambda x: x["dealt"]), "value": total(lambda x: x["dealt"] * x["price"])})
    rows = rows.withColumn("avg_price", F.try_divide("value", "filled"))
    advantage = (1 - 2 * F.col("direction")) * (F.try_divide("avg_price", "base") - 1)
    return rows.select(
        "order_id", "method", "filled", F.try_divide("filled", "amount").alias("fill_rate"), "avg_price", "base",
        advantage.alias("advantage"), F.array_max(F.transform("fills", lambda x: x["ts"])).alias("last_fill"),
    )
