"""Intraday jobs over minute bars, events and book snapshots.

Every window here partitions by (instrument, trading day), never by
instrument alone: a hot instrument spreads over its days, and a group is
bounded by one session (240 minutes, or one day's events).  Grids of session
minutes are built per (instrument, day) that has data, so empty minutes are
emitted without a cross join, and joins to the daily panel are equi-joins on
(instrument, trade_date).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelforge.functions.arith import null_if_not_finite
from panelforge.operators.calendars import with_session_minutes
from panelforge.operators.common import broadcast_if_small
from panelforge.operators.ticks import US, micros_of_day, session_bucket, trunc

INST = "instrument"
DAY = [INST, "trade_date"]
SESSION_MINUTES = 240
BAR_FIELDS = ["open", "high", "low", "close", "vwap", "volume"]
PRICE_FIELDS = ["open", "high", "low", "close", "vwap"]


def by_day(order: str = "idx") -> Window:
    return Window.partitionBy(*DAY).orderBy(order)


def with_day(df: DataFrame, ts: str) -> DataFrame:
    return df.withColumn("trade_date", F.to_date(F.col(ts)))


def _ffill(c: str) -> Column:
    """Last non-missing value of ``c`` so far within the (instrument, day)."""
    return F.last(c, ignorenulls=True).over(by_day().rowsBetween(Window.unboundedPreceding, 0))


# ---------------------------------------------------------------- grids and resampling
def minute_grid(bars: DataFrame, calendar: DataFrame) -> DataFrame:
    """Minute bars on the full session grid of each (instrument, day) that has any bar.

    The grid is the day's 240 session minutes (``idx`` 0..239); minutes
    without trades carry NULL prices and volume.  Auction and out-of-session
    bars fall outside the grid and are dropped.
    """
    b = with_day(bars, "bucket")
    days = b.select(*DAY).distinct().join(broadcast_if_small(calendar.select("trade_date")), "trade_date", "left_semi")
    # Minutes are generated per (instrument, day) row, not joined on the date:
    # a date key would put every instrument's grid for that day in one task.
    grid = with_session_minutes(days)
    return grid.join(b.withColumnRenamed("bucket", "minute_ts"), [*DAY, "minute_ts"], "left")


def resample_time(grid: DataFrame, n: int = 5) -> DataFrame:
    """``n``-minute bars from the minute grid, empty buckets included.

    open/close are the first/last non-missing minute values, high/low the
    extremes, volume the sum - NULL for a bucket with no trade (an empty
    sum is missing, not 0) - and ``close_ffill`` carries the last close
    forward across empty buckets within the day.
    """
    g = grid.withColumn("bucket", F.floor(F.col("idx") / n).cast("int"))
    traded = F.col("volume").isNotNull()
    agg = g.groupBy(*DAY, "bucket").agg(
        F.min("minute_ts").alias("bucket_ts"),
        F.min_by(F.col("open"), F.when(traded, F.col("idx"))).alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        F.max_by(F.col("close"), F.when(traded, F.col("idx"))).alias("close"),
        F.sum("volume").alias("volume"),
    )
    ffill = F.last("close", ignorenulls=True).over(by_day("bucket").rowsBetween(Window.unboundedPreceding, 0))
    return agg.withColumn("close_ffill", ffill)


def resample_session(events: DataFrame, n: int = 5) -> DataFrame:
    """Last trade price per ``n``-minute session bucket, per instrument and day.

    Buckets count continuous-trading minutes with the lunch break removed;
    the last price is the one with the greatest (ts, tick_id) among trades
    with a price.
    """
    pos = session_bucket(events, n)
    trades = events.where((F.col("kind") == "T") & F.col("price").isNotNull()).join(pos, "tick_id")
    trades = with_day(trades, "ts").where(F.col("bucket").isNotNull())
    return trades.groupBy(*DAY, "bucket").agg(
        F.max_by("price", F.struct("ts", "tick_id")).alias("last_price"),
        F.count(F.lit(1)).alias("n_trades"),
    )


# ---------------------------------------------------------------- rolling time and day windows
# Rolling-time windows run per chunk of this many seconds of one instrument's day.
CHUNK_SECONDS = 60


def ts_rolling_time(events: DataFrame, seconds: int = 3, chunk_seconds: int = CHUNK_SECONDS) -> DataFrame:
    """Mean trade price and traded size over the trailing ``seconds`` of each trade, per instrument and day.

    The frame is ``(now - d, now]`` in microseconds; trades sharing a
    timestamp all see each other (a range frame includes peers).  A hot
    instrument's day can hold a large share of all events, so the window does
    not partition by (instrument, day) alone: the day is cut into
    ``chunk_seconds`` chunks, and each chunk also receives a copy of the
    previous chunk's last ``seconds`` of trades (a halo), enough for every
    frame of its own rows.  Windows run per (instrument, day, chunk) and the
    halo copies are dropped afterwards, so results equal one window over the
    whole day.
    """
    if seconds > chunk_seconds:
        raise ValueError("the trailing duration must not exceed the chunk length")
    trades = with_day(events.where((F.col("kind") == "T") & F.col("price").isNotNull()), "ts")
    us = F.unix_micros(F.col("ts").cast("timestamp"))
    chunk_us = chunk_seconds * US
    staged = trades.select("tick_id", *DAY, "ts", "price", "size", us.alias("us")).withColumn("chunk", F.floor(F.col("us") / chunk_us))
    in_halo = (F.col("us") - F.col("chunk") * chunk_us) >= chunk_us - seconds * US
    copies = F.when(in_halo, F.array(F.lit(False), F.lit(True))).otherwise(F.array(F.lit(False)))
    spread = staged.withColumn("halo", F.explode(copies)).withColumn("chunk", F.col("chunk") + F.col("halo").cast("long"))
    w = Window.partitionBy(*DAY, "chunk").orderBy("us").rangeBetween(-(seconds * US - 1), 0)
    out = spread.select(
        "tick_id", *DAY, "ts", "halo",
        F.avg("price").over(w).alias(f"price_mean_{seconds}s"),
        F.sum("size").over(w).alias(f"size_sum_{seconds}s"),
    )
    return out.where(~F.col("halo")).drop("halo")


def day_last(grid: DataFrame, value: str = "close") -> DataFrame:
    """The day's last valid ``value`` on every minute of that day."""
    last = F.last(value, ignorenulls=True).over(Window.partitionBy(*DAY).orderBy("idx").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    return grid.select(*DAY, "minute_ts", "idx", F.col(value), last.alias(f"day_last_{value}"))


def day_cumsum(grid: DataFrame, value: str = "volume", start: str = "09:30", end: str = "10:00") -> DataFrame:
    """Running sum of ``value`` over the minutes whose clock time is in ``[start, end]``; 0 outside."""
    tod = F.date_format("minute_ts", "HH:mm")
    inside = tod.between(start, end)
    run = F.sum(F.when(inside, F.coalesce(F.col(value), F.lit(0)))).over(by_day().rowsBetween(Window.unboundedPreceding, 0))
    return grid.select(*DAY, "minute_ts", "idx", F.col(value), F.when(inside, run).otherwise(0).alias(f"cum_{value}"))


# ---------------------------------------------------------------- daily links
def adjust_intraday(grid: DataFrame, daily: DataFrame) -> DataFrame:
    """Minute prices scaled into the daily adjusted price space.

    Per (instrument, day), ``factor = daily adjusted close / last valid
    minute close``; every minute price is multiplied by it and volume is
    divided by it.  ``paused`` carries the daily bar's suspension (no volume).
    """
    last = F.last("close", ignorenulls=True).over(Window.partitionBy(*DAY).orderBy("idx").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    g = grid.withColumn("last_close", last)
    d = daily.select(*DAY, "adj_close", (F.coalesce(F.col("adj_volume"), F.lit(0.0)) <= 0).alias("paused"))
    j = g.join(d, DAY, "left")
    factor = F.try_divide(F.col("adj_close"), F.col("last_close"))
    out = [*DAY, "minute_ts", "idx"] + [(F.col(c) * factor).alias(c) for c in PRICE_FIELDS]
    return j.select(*out, F.try_divide(F.col("volume"), factor).alias("volume"), factor.alias("factor"), F.coalesce("paused", F.lit(True)).alias("paused"))


def fill_missing_intraday(daily: DataFrame, minute_days: DataFrame, calendar: DataFrame) -> DataFrame:
    """Empty minute rows for (instrument, day) pairs that have a daily bar but no minute data.

    ``minute_days`` holds the (instrument, trade_date) pairs with minute
    bars; only days inside its date range are considered.
    """
    lo = minute_days.select(F.min("trade_date")).scalar()
    hi = minute_days.select(F.max("trade_date")).scalar()
    inside = daily.select(*DAY).where(F.col("trade_date").between(lo, hi))
    missing = inside.join(minute_days.select(*DAY).distinct(), DAY, "left_anti")
    days = missing.join(broadcast_if_small(calendar.select("trade_date")), "trade_date", "left_semi")
    return with_session_minutes(days).select(
        *DAY, "minute_ts", "idx", *[F.lit(None).cast("double").alias(c) for c in PRICE_FIELDS], F.lit(None).cast("long").alias("volume")
    )


def join_multi_frequency(grid: DataFrame, daily: DataFrame, n: int = 15, value: str = "close") -> DataFrame:
    """Every daily row with the day's ``n``-minute means of ``value`` as ``240 / n`` columns, NULL on days without minutes."""
    buckets = SESSION_MINUTES // n
    staged = grid.withColumn("b", F.floor(F.col("idx") / n).cast("int"))
    means = staged.groupBy(*DAY).pivot("b", list(range(buckets))).agg(F.avg(value))
    renamed = means.select(*DAY, *[F.col(str(b)).alias(f"{value}_m{b:02d}") for b in range(buckets)])
    return daily.join(renamed, DAY, "left")


def execution_quotes(grid: DataFrame) -> DataFrame:
    """Execution prices per minute: forward-filled close, VWAP falling back to it, zero-filled volume.

    ``vwap_proxy`` is ``(open + 2 high + 2 low + close) / 6`` of the filled bar.
    """
    close = _ffill("close")
    o, h, lo = (F.coalesce(F.col(c), close) for c in ("open", "high", "low"))
    return grid.select(
        *DAY, "minute_ts", "idx",
        close.alias("close"),
        F.coalesce(F.col("vwap"), close).alias("vwap"),
        F.coalesce(F.col("volume"), F.lit(0)).alias("volume"),
        ((o + 2 * h + 2 * lo + close) / 6).alias("vwap_proxy"),
    )


# ---------------------------------------------------------------- order book and events
def book_derivatives(book: DataFrame) -> DataFrame:
    """Per-minute means of the 3-second changes of mid price, spread and top-of-book sizes.

    Of snapshots repeated at one (instrument, ts) the greatest by value counts; each
    change is against the previous snapshot of the same instrument and day.
    """
    snap = book.groupBy(INST, "ts").agg(F.max(F.struct("ask_px", "bid_px", "ask_size", "bid_size")).alias("b"))
    a, bb = F.col("b.ask_px")[0], F.col("b.bid_px")[0]
    staged = with_day(snap, "ts").select(
        *DAY, "ts",
        ((a + bb) / 2).alias("mid"), (a - bb).alias("spread"),
        F.col("b.ask_size")[0].cast("double").alias("ask_size"), F.col("b.bid_size")[0].cast("double").alias("bid_size"),
    )
    w = Window.partitionBy(*DAY).orderBy("ts")
    diffs = staged.select(
        *DAY, trunc("MINUTE", F.col("ts")).alias("minute_ts"),
        *[(F.col(c) - F.lag(c).over(w)).alias(f"d_{c}") for c in ("mid", "spread", "ask_size", "bid_size")],
    )
    return diffs.groupBy(*DAY, "minute_ts").agg(*[F.avg(f"d_{c}").alias(f"d_{c}") for c in ("mid", "spread", "ask_size", "bid_size")])


def book_intensity(events: DataFrame, short_s: int = 10, long_s: int = 900) -> DataFrame:
    """Shares of recent events by side and kind, over a short and a long trailing window, per second.

    Events are first counted per (instrument, day, second) - a map-side
    aggregate - and the windows then run over seconds, so a frame holds at
    most ``long_s`` rows however busy the instrument.  ``buy_share_ratio``
    is the short share over the long share; ``trade_share_roc`` the change
    of the short trade share against the previous second with events.
    """
    e = with_day(events, "ts")
    sec = F.floor(micros_of_day(F.col("ts")) / US).cast("long")
    per_sec = e.groupBy(*DAY, sec.alias("sec")).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("side") == "B").alias("n_buy"),
        F.count_if(F.col("kind") == "T").alias("n_trade"),
        F.count_if(F.col("kind") == "C").alias("n_cancel"),
    )

    def frame(s: int):
        return Window.partitionBy(*DAY).orderBy("sec").rangeBetween(-(s - 1), 0)

    cols = []
    for label, s in (("short", short_s), ("long", long_s)):
        n = F.sum("n").over(frame(s))
        cols += [
            (F.sum("n_buy").over(frame(s)) / n).alias(f"buy_share_{label}"),
            (F.sum("n_trade").over(frame(s)) / n).alias(f"trade_share_{label}"),
            (F.sum("n_cancel").over(frame(s)) / n).alias(f"cancel_share_{label}"),
        ]
    staged = per_sec.select(*DAY, "sec", *cols)
    roc = F.col("trade_share_short") - F.lag("trade_share_short").over(Window.partitionBy(*DAY).orderBy("sec"))
    return staged.select(
        "*",
        F.try_divide(F.col("buy_share_short"), F.col("buy_share_long")).alias("buy_share_ratio"),
        roc.alias("trade_share_roc"),
    )


# ---------------------------------------------------------------- pooled scaling and day vectors
def _group_values(src: DataFrame, groups: dict[str, list[str]]) -> DataFrame:
    pairs = [F.struct(F.lit(g).alias("g"), F.col(c).cast("double").alias("v")) for g, cols in groups.items() for c in cols]
    long = src.select(F.explode(F.array(*pairs)).alias("p")).select("p.g", "p.v")
    return long.where(F.col("v").isNotNull() & ~F.isnan("v"))


def fit_pooled(src: DataFrame, groups: dict[str, list[str]]) -> dict[str, tuple[float, float]]:
    """Centre (mean) and scale (std of absolute deviations) per column group.

    Two grouped aggregates over all rows - one for the means, one for the
    scales - each producing one row per group; only those rows reach the
    driver, as fitted parameters.
    """
    long = _group_values(src, groups)
    means = {r.g: r.m for r in long.groupBy("g").agg(F.avg("v").alias("m")).collect()}
    centre = F.col("v") - F.coalesce(*[F.when(F.col("g") == g, F.lit(m)) for g, m in means.items()], F.lit(None).cast("double"))
    scales = {r.g: r.s for r in long.groupBy("g").agg(F.stddev_pop(F.abs(centre)).alias("s")).collect()}
    return {g: (means[g], scales.get(g)) for g in means}


def norm_pooled(grid: DataFrame, groups: dict[str, list[str]] | None = None, log_volume: bool = True) -> DataFrame:
    """One centre and one scale per column group, pooled over all rows and columns of the group.

    Volumes go through ``log1p`` first.  The centre is the group mean and
    the scale the standard deviation of the absolute deviations from it
    (see ``fit_pooled``); outputs are narrowed to ``float``.
    """
    groups = groups or {"price": PRICE_FIELDS, "volume": ["volume"]}
    src = grid
    if log_volume and "volume" in grid.columns:
        src = src.withColumn("volume", F.log1p(F.col("volume").cast("double")))
    params = fit_pooled(src, groups)
    scaled = {}
    for g, cols in groups.items():
        m, sd = params.get(g, (None, None))
        for c in cols:
            scaled[c] = F.try_divide(F.col(c).cast("double") - F.lit(m), F.lit(sd)).cast("float")
    return src.withColumns(scaled)


def day_vectors(grid: DataFrame) -> DataFrame:
    """One 12 x 240 vector per instrument and day: today's and the previous day's six minute fields.

    Input is the (pooled-scaled) minute grid.  Each day's fields are gathered
    in minute order (``sort_array`` over 240 structs, bounded per group); the
    previous day of the same instrument is attached by a lag over days.
    """
    per_day = grid.groupBy(*DAY).agg(F.sort_array(F.collect_list(F.struct("idx", *BAR_FIELDS))).alias("m"))
    today = per_day.select(*DAY, *[F.col("m")[c].alias(c) for c in BAR_FIELDS])
    w = Window.partitionBy(INST).orderBy("trade_date")
    prev = [F.lag(c).over(w).alias(f"prev_{c}") for c in BAR_FIELDS]
    both = today.select(*DAY, *BAR_FIELDS, *prev)
    return both.select(*DAY, F.array(*[F.col(f"prev_{c}") for c in BAR_FIELDS], *[F.col(c) for c in BAR_FIELDS]).alias("vector"))


# ---------------------------------------------------------------- minute factors
def factors_intraday(grid: DataFrame, daily: DataFrame, volume_days: int = 30) -> DataFrame:
    """Minute features against earlier day-end closes and a lagged volume mean.

    For each minute: today's filled prices over yesterday's daily close,
    the same minute of the previous trading day over the close the day before
    it (NULL if the instrument had no minutes on that day),
    and volume over the mean minute volume of the previous ``volume_days``
    days (from daily sums and counts, so no 7200-row frame is needed).
    """
    filled = grid.select(*DAY, "idx", *[_ffill(c).alias(c) for c in ("open", "high", "low", "close")], F.coalesce("volume", F.lit(0)).cast("double").alias("volume"))
    dw = Window.partitionBy(INST).orderBy("trade_date")
    d = daily.select(*DAY, F.lag("trade_date").over(dw).alias("day_before"), F.lag("adj_close", 1).over(dw).alias("close_1"), F.lag("adj_close", 2).over(dw).alias("close_2"))
    vol_day = filled.groupBy(*DAY).agg(F.sum("volume").alias("vs"), F.count("volume").alias("vn"))
    vw = Window.partitionBy(INST).orderBy("trade_date").rowsBetween(-volume_days, -1)
    vmean = vol_day.select(*DAY, F.try_divide(F.sum("vs").over(vw), F.sum("vn").over(vw)).alias("vol_mean"))
    j = filled.join(d, DAY, "left").join(vmean, DAY, "left")
    today = [F.try_divide(F.col(c), F.col("close_1")).alias(f"{c}_0") for c in ("open", "high", "low", "close")]
    staged = j.select(*DAY, "day_before", "idx", *today, F.try_divide(F.col("volume"), F.col("vol_mean")).alias("volume_0"), "close_1", "close_2", "close")
    # The same minute one day back, scaled by the close two days back.
    pw = Window.partitionBy(INST, "idx").orderBy("trade_date")
    yday = F.when(F.lag("trade_date").over(pw) == F.col("day_before"), F.try_divide(F.lag("close").over(pw), F.col("close_2"))).alias("close_1d")
    return staged.select(*DAY, "idx", "open_0", "high_0", "low_0", "close_0", "volume_0", yday)


QUOTE_FIELDS = ["bid1", "ask1", "bid_size1", "ask_size1"]


def quote_minutes(events: DataFrame) -> DataFrame:
    """Top of book at the end of each minute: the quote of the minute's last event (by ts, tick_id)."""
    last = F.max_by(F.struct(*QUOTE_FIELDS), F.struct("ts", "tick_id"))
    g = events.where(F.col("bid1").isNotNull() | F.col("ask1").isNotNull()).groupBy(INST, trunc("MINUTE", F.col("ts")).alias("bucket"))
    return g.agg(last.alias("q")).select(INST, "bucket", "q.*")


def factors_quotes(grid: DataFrame, quotes: DataFrame, daily: DataFrame, volume_days: int = 30) -> DataFrame:
    """The minute price and volume features plus bid, ask and depth features, with infinity guards.

    Quotes are forward-filled within the day; bid and ask are scaled by the
    previous daily close like the prices, depth sizes by the mean minute
    traded volume of the previous ``volume_days`` days.  Any infinite or NaN
    ratio (a zero close or zero mean volume) becomes NULL.
    """
    q = with_day(quotes, "bucket").withColumnRenamed("bucket", "minute_ts")
    g = grid.join(q, [*DAY, "minute_ts"], "left")
    filled = g.withColumns({c: _ffill(c) for c in QUOTE_FIELDS})
    base = factors_intraday(filled, daily, volume_days)
    dw = Window.partitionBy(INST).orderBy("trade_date")
    d = daily.select(*DAY, F.lag("adj_close", 1).over(dw).alias("close_1"))
    vol_day = filled.groupBy(*DAY).agg(F.sum(F.coalesce("volume", F.lit(0))).alias("vs"), F.count(F.lit(1)).alias("vn"))
    vw = Window.partitionBy(INST).orderBy("trade_date").rowsBetween(-volume_days, -1)
    vmean = vol_day.select(*DAY, F.try_divide(F.sum("vs").over(vw), F.sum("vn").over(vw)).alias("vol_mean"))
    qf = filled.join(d, DAY, "left").join(vmean, DAY, "left").select(
        *DAY, "idx",
        null_if_not_finite(F.try_divide(F.col("bid1"), F.col("close_1"))).alias("bid_0"),
        null_if_not_finite(F.try_divide(F.col("ask1"), F.col("close_1"))).alias("ask_0"),
        null_if_not_finite(F.try_divide(F.col("bid_size1"), F.col("vol_mean"))).alias("bid_size_0"),
        null_if_not_finite(F.try_divide(F.col("ask_size1"), F.col("vol_mean"))).alias("ask_size_0"),
    )
    guarded = base.select(*DAY, "idx", *[null_if_not_finite(F.col(c)).alias(c) for c in base.columns if c not in (*DAY, "idx")])
    return guarded.join(qf, [*DAY, "idx"])
