"""Exchange events: cleaning, minute bars, session positions and order-book summaries.

Tick data is where skew lives: one instrument can carry a large share of all
events.  Nothing here groups by instrument alone.  Bars and book summaries
group by (instrument, minute) and aggregate map-side first; the one-second
mid-price grid partitions by (instrument, trading day), a group bounded by
the seconds in a session however hot the instrument is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelforge.operators.common import spread_by_key

INST = "instrument"
US = 1_000_000
# Session windows in seconds after midnight: auction + morning, afternoon.
MORNING_OPEN = (9 * 3600 + 15 * 60) * US
MORNING_CLOSE = (11 * 3600 + 30 * 60) * US
AFTERNOON_OPEN = 13 * 3600 * US
AFTERNOON_CLOSE = 15 * 3600 * US
# Continuous trading starts at 09:30; the morning holds 120 minutes.
CONTINUOUS_OPEN = (9 * 3600 + 30 * 60) * US
MORNING_MINUTES = 120
# Arrival delay after which an event counts as late.
LATE_AFTER_US = 60 * US


def trunc(unit: str, ts: Column) -> Column:
    """``date_trunc`` that keeps a naive timestamp naive."""
    return F.date_trunc(unit, ts).cast("timestamp_ntz")


def micros_of_day(ts: Column) -> Column:
    """Microseconds since midnight of a naive timestamp."""
    return F.timestamp_diff("MICROSECOND", trunc("DAY", ts), ts)


def in_session(ts: Column) -> Column:
    tod = micros_of_day(ts)
    return tod.between(MORNING_OPEN, MORNING_CLOSE) | tod.between(AFTERNOON_OPEN, AFTERNOON_CLOSE)


def first_arrivals(ticks: DataFrame) -> DataFrame:
    """One row per event id, its first arrival.

    This is a ``min(struct(recv_ts, ...))`` aggregate, so feed replays of one
    id collapse map-side before the shuffle.
    """
    cols = ["instrument", "ts", "kind", "side", "price", "size", "bid1", "ask1", "bid_size1", "ask_size1"]
    return ticks.groupBy("tick_id").agg(F.min(F.struct("recv_ts", *cols)).alias("r")).select("tick_id", "r.*")


def ingest_ticks(ticks: DataFrame, with_sizes: bool = False) -> DataFrame:
    """One row per event id (its first arrival) inside the session windows, flagged when late.

    ``with_sizes`` also keeps the top-of-book sizes.
    """
    kept = first_arrivals(ticks).where(in_session(F.col("ts")))
    late = F.timestamp_diff("MICROSECOND", F.col("ts"), F.col("recv_ts")) > LATE_AFTER_US
    sizes = ["bid_size1", "ask_size1"] if with_sizes else []
    return kept.select("tick_id", INST, "ts", "recv_ts", "kind", "side", "price", "size", "bid1", "ask1", *sizes, late.alias("late"))


def trade_events(events: DataFrame) -> DataFrame:
    return events.where((F.col("kind") == "T") & F.col("price").isNotNull() & (F.col("size") > 0))


def minute_bar_aggs() -> list[Column]:
    first = F.min(F.struct("ts", "tick_id", "price"))
    last = F.max(F.struct("ts", "tick_id", "price"))
    volume = F.sum("size")
    return [
        first["price"].alias("open"),
        F.max("price").alias("high"),
        F.min("price").alias("low"),
        last["price"].alias("close"),
        volume.alias("volume"),
        (F.sum(F.col("price") * F.col("size")) / volume).alias("vwap"),
        F.count(F.lit(1)).alias("n_trades"),
    ]


def minute_bars(events: DataFrame) -> DataFrame:
    """One-minute OHLCV bars of trades; first and last by (ts, tick_id)."""
    t = trade_events(events)
    return t.groupBy(INST, trunc("MINUTE", F.col("ts")).alias("bucket")).agg(*minute_bar_aggs())


def session_bucket(events: DataFrame, n: int = 5) -> DataFrame:
    """Minute of continuous trading (lunch skipped) and its ``n``-minute bucket."""
    tod = micros_of_day(F.col("ts"))
    minute = (
        F.when((tod >= CONTINUOUS_OPEN) & (tod < MORNING_CLOSE), F.floor((tod - CONTINUOUS_OPEN) / (60 * US)))
        .when(
            (tod >= AFTERNOON_OPEN) & (tod < AFTERNOON_CLOSE),
            MORNING_MINUTES + F.floor((tod - AFTERNOON_OPEN) / (60 * US)),
        )
        .cast("int")
    )
    return events.select("tick_id", minute.alias("minute"), F.floor(minute / n).cast("int").alias("bucket"))


def _sum_array(arr: Column) -> Column:
    return F.aggregate(arr, F.lit(0.0), lambda acc, x: acc + F.coalesce(x.cast("double"), F.lit(0.0)))


def book_depth_spread(book: DataFrame) -> DataFrame:
    """Per-minute mean mid price, relative spread and depth imbalance of book snapshots."""
    ok = book.where(
        F.col("ask_px").isNotNull() & F.col("bid_px").isNotNull() & (F.size("ask_px") > 0) & (F.size("bid_px") > 0)
    )
    a1 = F.element_at("ask_px", 1)
    b1 = F.element_at("bid_px", 1)
    mid = (a1 + b1) / 2
    bid_depth = _sum_array(F.col("bid_size"))
    ask_depth = _sum_array(F.col("ask_size"))
    staged = ok.select(
        INST,
        trunc("MINUTE", F.col("ts")).alias("minute"),
        mid.alias("mid"),
        F.try_divide(a1 - b1, mid).alias("spread"),
        F.try_divide(bid_depth - ask_depth, bid_depth + ask_depth).alias("imbalance"),
    )
    return staged.groupBy(INST, "minute").agg(
        F.avg("mid").alias("mid"), F.avg("spread").alias("spread"), F.avg("imbalance").alias("imbalance"), F.count(F.lit(1)).alias("n")
    )


def _ceil_second(ts: Column) -> Column:
    t = trunc("SECOND", ts)
    return F.when(t == ts, t).otherwise(t + F.expr("INTERVAL 1 SECOND"))


def book_forward_return(events: DataFrame, horizon_s: int = 60) -> DataFrame:
    """Mean mid-price return ``horizon_s`` seconds ahead over a one-second grid, per minute.

    Per instrument and day the grid runs over every whole second from the
    first to the last quote; each grid point takes the mid of the latest quote
    at or before it.  The mid is a step function, so the average of
    ``mid(g + h) / mid(g) - 1`` over the grid points of a minute is computed
    exactly from pieces on which both ``mid(g)`` and ``mid(g + h)`` are
    constant: piece boundaries are the quote seconds, the same seconds moved
    back by ``h``, the minute starts and the end of the valid range.  Each
    piece is weighted by its number of grid points, so no dense per-second
    grid is materialised - the work is proportional to quotes plus minutes.
    """
    q = events.where(F.col("bid1").isNotNull() & F.col("ask1").isNotNull()).select(
        INST, "ts", "tick_id", ((F.col("bid1") + F.col("ask1")) / 2).alias("mid")
    )
    day_start = trunc("DAY", F.col("ts"))
    q = q.select(
        INST,
        F.to_date("ts").alias("day"),
        F.timestamp_diff("SECOND", day_start, _ceil_second(F.col("ts"))).alias("g"),
        F.timestamp_diff("SECOND", day_start, trunc("SECOND", F.col("ts"))).alias("g_floor"),
        "ts",
        "tick_id",
        "mid",
    )
    # A fixed number of partitions: few large ones would sort many quotes at once.
    q = spread_by_key(q, INST, "day")
    # Last quote per grid second, and the day's grid bounds (seconds since midnight).
    steps = q.groupBy(INST, "day", "g").agg(F.max(F.struct("ts", "tick_id", "mid"))["mid"].alias("mid"))
    bounds = q.groupBy(INST, "day").agg(F.min("g").alias("g0"), F.max("g_floor").alias("g1"))
    bounds = bounds.where(F.col("g0") <= F.col("g1"))
    h = horizon_s
    null_d = F.lit(None).cast("double")
    now = steps.select(INST, "day", F.col("g").alias("pos"), F.col("mid").alias("a"), null_d.alias("b"))
    ahead = steps.select(INST, "day", (F.col("g") - h).alias("pos"), null_d.alias("a"), F.col("mid").alias("b"))
    marks = bounds.select(
        INST,
        "day",
        F.explode(
            F.array_union(
                F.array(F.col("g0"), F.col("g1") - h + 1, F.col("g1") + 1),
                F.sequence((F.floor(F.col("g0") / 60) + 1) * 60, F.greatest(F.col("g1"), (F.floor(F.col("g0") / 60) + 1) * 60), F.lit(60).cast("long")),
            )
        ).alias("pos"),
    ).select(INST, "day", "pos", null_d.alias("a"), null_d.alias("b"))
    ev = now.unionByName(ahead).unionByName(marks)
    ev = spread_by_key(ev, INST, "day").groupBy(INST, "day", "pos").agg(F.max("a").alias("a"), F.max("b").alias("b"))
    w = Window.partitionBy(INST, "day").orderBy("pos")
    run = w.rowsBetween(Window.unboundedPreceding, 0)
    pieces = ev.select(
        INST,
        "day",
        "pos",
        F.last("a", ignorenulls=True).over(run).alias("m_now"),
        F.last("b", ignorenulls=True).over(run).alias("m_ahead"),
        F.lead("pos").over(w).alias("next_pos"),
    ).join(bounds, [INST, "day"])
    inside = pieces.where((F.col("pos") >= F.col("g0")) & (F.col("pos") <= F.col("g1")))
    ratio = F.try_divide(F.col("m_ahead"), F.col("m_now")) - 1
    valid = (F.col("pos") <= F.col("g1") - h) & ratio.isNotNull()
    weight = (F.col("next_pos") - F.col("pos")).cast("double")
    minute = F.col("day").cast("timestamp_ntz") + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), (F.floor(F.col("pos") / 60) * 60).cast("double"))
    staged = inside.select(INST, minute.alias("minute"), F.when(valid, weight).alias("wt"), F.when(valid, weight * ratio).alias("wr"))
    return staged.groupBy(INST, "minute").agg(F.try_divide(F.sum("wr"), F.sum("wt")).alias("fwd_ret"))


def event_intensity(events: DataFrame, width: str = "60 seconds", slide: str = "10 seconds") -> DataFrame:
    """Sliding-window event counts by kind per instrument, and the share of trades."""
    w = F.window("ts", width, slide)
    g = events.groupBy(INST, w.alias("w")).agg(
        F.count_if(F.col("kind") == "T").alias("n_trade"),
        F.count_if(F.col("kind") == "O").alias("n_order"),
        F.count_if(F.col("kind") == "C").alias("n_cancel"),
        F.count(F.lit(1)).alias("n_all"),
    )
    return g.select(
        INST,
        F.col("w.start").alias("window_start"),
        "n_trade",
        "n_order",
        "n_cancel",
        (F.col("n_trade") / F.col("n_all")).alias("trade_share"),
    )


BOOK_LEVELS = 10


def book_levels(books: DataFrame, levels: int = BOOK_LEVELS) -> DataFrame:
    """Price and size features of every order book level per instrument and minute.

    Prices are related to the sum of the best ask and bid; each feature takes
    its latest value in the minute.  Sizes are a level's mean size over the
    books that list it, as a share of all sizes in the minute.  The last
    level's step leads back to the first.  Of repeated snapshots the greatest
    by value counts, and books with an empty side don't.
    """
    cols = ["ask_px", "ask_size", "bid_px", "bid_size"]
    full = books.where((F.size("ask_px") > 0) & (F.size("bid_px") > 0))
    books = full.groupBy(INST, "ts").agg(F.max(F.struct(*cols)).alias("b")).select(INST, "ts", "b.*")
    at = lambda c, level: F.get(c, level - 1)
    best = at("ask_px", F.lit(1)) + at("bid_px", F.lit(1))
    add = lambda c: F.aggregate(F.coalesce(c, F.array().cast("array<bigint>")), F.lit(0).cast("bigint"), lambda a, x: a + F.coalesce(x, F.lit(0).cast("bigint")))
    level, after = F.col("level"), F.when(F.col("level") == levels, 1).otherwise(F.col("level") + 1)
    rows = books.withColumn("all_sizes", add("ask_size") + add("bid_size")).withColumn("best", best)
    rows = rows.withColumn("level", F.explode(F.sequence(F.lit(1), F.lit(levels))))
    step = lambda c: F.try_divide(2 * F.abs(at(c, after) - at(c, level)), "best")
    terms = {
        "spread": F.try_divide(2 * (at("ask_px", level) - at("bid_px", level)), "best"),
        "mid": F.try_divide(at("ask_px", level) + at("bid_px", level), "best"),
        "ask_step": step("ask_px"),
        "bid_step": step("bid_px"),
    }
    latest = [F.max(F.when(v.isNotNull(), F.struct("ts", v.alias("v"))))["v"].alias(k) for k, v in terms.items()]
    minute = rows.groupBy(INST, trunc("MINUTE", F.col("ts")).alias("minute"), "level").agg(
        *latest, F.avg(at("ask_size", level)).alias("ask"), F.avg(at("bid_size", level)).alias("bid"), F.sum("all_sizes").alias("total")
    )
    return minute.select(INST, "minute", "level", *terms, *[F.try_divide(c, "total").alias(f"{c}_share") for c in ("ask", "bid")])
