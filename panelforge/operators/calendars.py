"""Trading-calendar arithmetic: snapping, shifting, session minutes, folds.

All of these work on the calendar, a dimension of at most one row per day;
ordered windows over it without a partition key are bounded by the span's
length, never by the size of the panel.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelforge.operators.common import broadcast_if_small

# Session minutes of the exchange day: 09:30-11:29 and 13:00-14:59.
MORNING_START_MIN = 9 * 60 + 30
AFTERNOON_START_MIN = 13 * 60
SESSION_HALF_MINUTES = 120


def day_map(calendar: DataFrame, start: str, end: str) -> DataFrame:
    """Every calendar day in ``[start, end]`` with the surrounding trading days.

    Columns: ``day``, ``left_t`` (position of the latest trading day at or
    before it) and ``right_t`` (earliest at or after it).
    """
    days = calendar.sparkSession.range(1).select(
        F.explode(F.sequence(F.lit(start).cast("date"), F.lit(end).cast("date"))).alias("day")
    )
    bounds = calendar.agg(F.min("trade_date").alias("lo"), F.max("trade_date").alias("hi"))
    cal_days = calendar.select(F.col("trade_date").alias("day"), "t")
    span = bounds.select(F.explode(F.sequence("lo", "hi")).alias("day"))
    all_days = days.unionByName(span).distinct().join(cal_days, "day", "left")
    w = Window.orderBy("day")
    out = all_days.select(
        "day",
        F.last("t", ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("left_t"),
        F.first("t", ignorenulls=True).over(w.rowsBetween(0, Window.unboundedFollowing)).alias("right_t"),
    )
    return out.where(F.col("day").between(F.lit(start).cast("date"), F.lit(end).cast("date")))


def shift_trading_date(calendar: DataFrame, start: str, end: str, n: int) -> DataFrame:
    """Snap each day to trading days and move ``n`` trading days, clipped to the calendar; NULL where there is no day to start from."""
    dm = day_map(calendar, start, end)
    last_t = calendar.agg(F.max("t")).first()[0]
    if n > 0:
        shifted_t = F.when(F.col("left_t").isNotNull(), F.least(F.col("left_t") + n, F.lit(last_t)))
    elif n < 0:
        shifted_t = F.when(F.col("right_t").isNotNull(), F.greatest(F.col("right_t") + n, F.lit(0)))
    else:
        shifted_t = F.col("left_t")
    staged = dm.select("day", "left_t", "right_t", shifted_t.alias("shift_t"))
    cal = broadcast_if_small(calendar)

    def date_of(tcol: str, name: str) -> DataFrame:
        return cal.select(F.col("t").alias(tcol), F.col("trade_date").alias(name))

    out = (
        staged.join(date_of("left_t", "left_day"), "left_t", "left")
        .join(date_of("right_t", "right_day"), "right_t", "left")
        .join(date_of("shift_t", "shifted"), "shift_t", "left")
    )
    return out.select("day", "left_day", "right_day", "shifted")


def with_session_minutes(df: DataFrame) -> DataFrame:
    """Each row (with a ``trade_date``) repeated for the day's 240 session minutes: ``idx`` and ``minute_ts``.

    A narrow expansion (``explode(sequence)``), so it needs no join and no
    shuffle: the minutes of one row stay in that row's task.
    """
    staged = df.select("*", F.explode(F.sequence(F.lit(0), F.lit(2 * SESSION_HALF_MINUTES - 1))).alias("idx"))
    minute_of_day = F.when(
        F.col("idx") < SESSION_HALF_MINUTES, F.col("idx") + MORNING_START_MIN
    ).otherwise(F.col("idx") - SESSION_HALF_MINUTES + AFTERNOON_START_MIN)
    ts = F.col("trade_date").cast("timestamp_ntz") + F.make_dt_interval(F.lit(0), F.lit(0), minute_of_day)
    return staged.withColumn("minute_ts", ts).withColumn("idx", F.col("idx").cast("int"))


def minute_calendar(calendar: DataFrame) -> DataFrame:
    """Trading days expanded into their 240 session minutes."""
    return with_session_minutes(calendar.select("trade_date")).select("minute_ts", "trade_date", "idx")


def rolling_folds(
    calendar: DataFrame, test_start: str = "2023-01-01", step: int = 60, valid_len: int = 118, gap: int = 2
) -> DataFrame:
    """Walk-forward folds: expanding train, fixed validation, purged gaps, ``step``-day tests.

    Fold ``k`` tests positions ``s + step*k`` to ``s + step*k + step - 1``;
    validation ends ``gap + 1`` positions before the test and spans
    ``valid_len`` positions; training ends ``gap + 1`` positions before that.
    """
    s = calendar.where(F.col("trade_date") >= F.lit(test_start).cast("date")).agg(F.min("t")).first()[0]
    last = calendar.agg(F.max("t")).first()[0]
    if s is None:
        return calendar.sparkSession.createDataFrame([], "fold int, segment string, start_date date, end_date date")
    starts = calendar.where((F.col("t") >= s) & ((F.col("t") - s) % step == 0)).select(
        ((F.col("t") - s) / step).cast("int").alias("fold"), F.col("t").alias("p")
    )
    p = F.col("p")
    v_end = p - gap - 1
    v_start = v_end - valid_len + 1
    segs = starts.select(
        "fold",
        F.explode(
            F.array(
                F.struct(F.lit("train").alias("segment"), F.lit(0).alias("a"), (v_start - gap - 1).alias("b")),
                F.struct(F.lit("valid").alias("segment"), v_start.alias("a"), v_end.alias("b")),
                F.struct(F.lit("test").alias("segment"), p.alias("a"), F.least(p + step - 1, F.lit(last)).alias("b")),
            )
        ).alias("s"),
    ).select("fold", "s.*")
    cal = broadcast_if_small(calendar)
    a = cal.select(F.col("t").alias("a"), F.col("trade_date").alias("start_date"))
    b = cal.select(F.col("t").alias("b"), F.col("trade_date").alias("end_date"))
    return segs.join(a, "a").join(b, "b").select("fold", "segment", "start_date", "end_date")


def infer_calendar(bars: DataFrame, min_share: float = 0.5, min_listed: int = 10) -> DataFrame:
    """Trading days inferred from bars: dates where enough already-listed instruments report.

    ``listed(d)`` counts instruments whose first bar is on or before ``d`` (a
    running sum of first-bar counts over dates); ``reporting(d)`` counts
    instruments with a bar on ``d``.  Both are per-date aggregates, so the
    running sum runs over the date dimension only.
    """
    per_inst = bars.groupBy("instrument").agg(F.min("trade_date").alias("first_date"))
    firsts = per_inst.groupBy(F.col("first_date").alias("trade_date")).agg(F.count(F.lit(1)).alias("n_first"))
    reporting = bars.groupBy("trade_date").agg(F.countDistinct("instrument").alias("reporting"))
    dates = reporting.join(firsts, "trade_date", "full")
    listed = F.sum(F.coalesce(F.col("n_first"), F.lit(0))).over(
        Window.orderBy("trade_date").rowsBetween(Window.unboundedPreceding, 0)
    )
    staged = dates.select("trade_date", F.coalesce(F.col("reporting"), F.lit(0)).alias("reporting"), listed.alias("listed"))
    return staged.where(
        (F.col("reporting") >= min_share * F.col("listed")) & (F.col("listed") >= min_listed) & (F.col("reporting") > 0)
    ).select("trade_date", F.col("reporting").cast("long"), F.col("listed").cast("long"))
