"""Universes: listing filters, index membership, rule-based spans.

Membership spans are stored as closed date intervals.  Applying them to the
panel is an interval semi join (equality on instrument plus a ``between``
condition); the span table is broadcast only after its size is checked, and
otherwise the planner joins on the instrument key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelforge.functions.symbols import exchange_of, from_dotted, instrument_of, is_six_digits, to_dotted
from panelforge.functions.windows import ordered, trailing
from panelforge.operators.common import broadcast_if_small

INST = "instrument"
# White space trimmed from listing names and statuses, ideographic space included.
_TRIM = r"^[\s　]+|[\s　]+$"
# Name markers of special treatment and of delisting.
ST_PREFIXES = ("ST", "*ST")
DELISTED_MARK = "退"
DEFAULT_PREFIXES = ("60", "68", "00", "30")


def _trim_all(c: Column) -> Column:
    return F.regexp_replace(c, _TRIM, "")


def filter_listed(listings: DataFrame, prefixes=DEFAULT_PREFIXES) -> DataFrame:
    """Active, well-formed codes of the chosen exchange prefixes, without ST or delisting marks."""
    sym = F.col("symbol")
    name = _trim_all(F.col("name"))
    status = F.lower(_trim_all(F.col("status")))
    prefix_ok = F.lit(False)
    for p in prefixes:
        prefix_ok = prefix_ok | sym.startswith(p)
    not_st = F.lit(True)
    for p in ST_PREFIXES:
        not_st = not_st & ~name.startswith(p)
    keep = is_six_digits(sym) & prefix_ok & (status == "active") & ~name.contains(DELISTED_MARK) & not_st
    return listings.where(F.coalesce(keep, F.lit(False))).select("symbol", "exchange", "name", "board")


def format_symbol(listings: DataFrame) -> DataFrame:
    """Prefix and dotted forms of each code, and the dotted form converted back."""
    dotted = to_dotted(F.col("symbol"))
    return listings.select(
        "symbol",
        instrument_of(F.col("symbol")).alias("instrument"),
        dotted.alias("dotted"),
        from_dotted(dotted).alias("back"),
    )


def join_membership(panel: DataFrame, spans: DataFrame, index: str, date_col: str = "trade_date") -> DataFrame:
    """Panel rows whose instrument is a member of ``index`` on that date (counted once)."""
    s = spans.where(F.col("index_code") == index).select(
        F.col(INST).alias("m_inst"), F.col("start_date").alias("m_start"), F.col("end_date").alias("m_end")
    )
    s = broadcast_if_small(s)
    cond = (F.col(INST) == F.col("m_inst")) & F.col(date_col).between(F.col("m_start"), F.col("m_end"))
    return panel.join(s, cond, "left_semi")


def flags_to_spans(flags: DataFrame, flag: str, key: str = INST) -> DataFrame:
    """Maximal runs of consecutive rows where ``flag`` holds, as closed spans.

    Rows are consecutive calendar slots (``t``), so a run is the set of
    flagged rows sharing ``t - row_number()``.
    """
    on = flags.where(F.coalesce(F.col(flag), F.lit(False)))
    island = F.col("t") - F.row_number().over(ordered(key, "t"))
    staged = on.select(key, "trade_date", "t", island.alias("island"))
    return staged.groupBy(key, "island").agg(
        F.min("trade_date").alias("start_date"),
        F.max("trade_date").alias("end_date"),
        F.count(F.lit(1)).cast("int").alias("n_days"),
    ).select(key, "start_date", "end_date", "n_days")


def above_moving_average(panel: DataFrame, n: int = 20) -> DataFrame:
    """Flag rows whose adjusted close is above its mean over the last ``n`` rows."""
    c = F.col("adj_close")
    holds = F.coalesce(c > F.avg(c).over(trailing(INST, "t", n)), F.lit(False))
    return panel.select(INST, "trade_date", "t", holds.alias("holds"))


def filter_liquid(clean: DataFrame, min_days: int = 100, min_close: float = 0.01) -> DataFrame:
    """Instruments with enough bars, no sub-penny close and positive mean volume."""
    stats = clean.groupBy(INST).agg(
        F.count(F.lit(1)).alias("n_days"), F.min("close").alias("min_close"), F.avg("volume").alias("mean_volume")
    )
    return stats.where(
        (F.col("n_days") >= min_days) & (F.col("min_close") >= min_close) & (F.col("mean_volume") > 0)
    )


def _snapshots(weights: DataFrame) -> DataFrame:
    """Distinct (index, snapshot date) with the snapshot's number and neighbours."""
    snaps = weights.select("index_code", "trade_date").distinct()
    w = Window.partitionBy("index_code").orderBy("trade_date")
    return snaps.select(
        "index_code",
        "trade_date",
        F.row_number().over(w).alias("sn"),
        F.lag("trade_date").over(w).alias("prev_snap"),
        F.lead("trade_date").over(w).alias("next_snap"),
        F.max("trade_date").over(Window.partitionBy("index_code")).alias("last_snap"),
    )


def membership_changes(weights: DataFrame, calendar: DataFrame) -> DataFrame:
    """Additions and removals between consecutive weight snapshots of each index.

    A removal is dated on the last snapshot that still holds the instrument;
    an addition on the first trading day after the previous snapshot.
    """
    members = weights.select("index_code", "trade_date", INST).distinct()
    snaps = broadcast_if_small(_snapshots(weights))
    m = members.join(snaps, ["index_code", "trade_date"])
    present = members.select(
        "index_code", F.col("trade_date").alias("other_date"), INST, F.lit(True).alias("there")
    )
    # Removals: a member whose index has a next snapshot without it.
    fwd = m.where(F.col("next_snap").isNotNull()).alias("a").join(
        present.alias("b"),
        (F.col("a.index_code") == F.col("b.index_code"))
        & (F.col(f"a.{INST}") == F.col(f"b.{INST}"))
        & (F.col("a.next_snap") == F.col("b.other_date")),
        "left_anti",
    )
    removals = fwd.select("index_code", INST, F.col("trade_date").alias("change_date"), F.lit("remove").alias("change"))
    back = m.where(F.col("prev_snap").isNotNull()).alias("a").join(
        present.alias("b"),
        (F.col("a.index_code") == F.col("b.index_code"))
        & (F.col(f"a.{INST}") == F.col(f"b.{INST}"))
        & (F.col("a.prev_snap") == F.col("b.other_date")),
        "left_anti",
    )
    next_day = _next_trading_day(calendar)
    additions = back.join(next_day, back["prev_snap"] == next_day["day"], "left").select(
        "index_code", INST, F.col("next_trading_day").alias("change_date"), F.lit("add").alias("change")
    )
    return removals.unionByName(additions)


def _next_trading_day(calendar: DataFrame) -> DataFrame:
    """For every day of the calendar's span, the first trading day strictly after it."""
    bounds = calendar.agg(F.min("trade_date").alias("lo"), F.max("trade_date").alias("hi"))
    days = bounds.select(F.explode(F.sequence("lo", "hi")).alias("day"))
    cal = calendar.select(F.col("trade_date").alias("day"), F.lit(True).alias("is_td"))
    w = Window.orderBy("day").rowsBetween(1, Window.unboundedFollowing)
    staged = days.join(cal, "day", "left")
    nxt = F.min(F.when(F.col("is_td"), F.col("day"))).over(w)
    return broadcast_if_small(staged.select("day", nxt.alias("next_trading_day")))


def membership_spans(weights: DataFrame, calendar: DataFrame) -> DataFrame:
    """Closed membership spans rebuilt from consecutive month-end snapshots.

    A run that reaches the index's last snapshot stays open to the end of the
    calendar.
    """
    members = weights.select("index_code", "trade_date", INST).distinct()
    snaps = broadcast_if_small(_snapshots(weights))
    m = members.join(snaps, ["index_code", "trade_date"])
    island = F.col("sn") - F.row_number().over(ordered(["index_code", INST], "sn"))
    runs = m.select("index_code", INST, "trade_date", "last_snap", island.alias("island")).groupBy(
        "index_code", INST, "island"
    ).agg(F.min("trade_date").alias("start_date"), F.max("trade_date").alias("end_snap"), F.max("last_snap").alias("last_snap"))
    cal_end = calendar.agg(F.max("trade_date")).first()[0]
    end = F.when(F.col("end_snap") == F.col("last_snap"), F.lit(cal_end)).otherwise(F.col("end_snap"))
    return runs.select("index_code", INST, "start_date", end.alias("end_date"))


def expand_spans(spans: DataFrame, calendar: DataFrame) -> DataFrame:
    """Daily membership rows ``(index_code, instrument, trade_date, t)``, each counted once.

    Spans are mapped to calendar positions and exploded; the output has one
    row per member and trading day, the size of the membership panel itself.
    """
    cal = broadcast_if_small(calendar)
    days = spans.select("index_code", INST, "start_date", "end_date")
    # Snap span ends onto calendar positions with an as-of lookup over days.
    bounds = calendar.agg(F.min("trade_date").alias("lo"), F.max("trade_date").alias("hi"))
    all_days = bounds.select(F.explode(F.sequence("lo", "hi")).alias("day"))
    tagged = all_days.join(cal.select(F.col("trade_date").alias("day"), "t"), "day", "left")
    w = Window.orderBy("day")
    snapped = broadcast_if_small(
        tagged.select(
            "day",
            F.first("t", ignorenulls=True).over(w.rowsBetween(0, Window.unboundedFollowing)).alias("right_t"),
            F.last("t", ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("left_t"),
        )
    )
    s = days.join(snapped.select(F.col("day").alias("start_date"), F.col("right_t").alias("ta")), "start_date", "left")
    s = s.join(snapped.select(F.col("day").alias("end_date"), F.col("left_t").alias("tb")), "end_date", "left")
    s = s.select("index_code", INST, F.coalesce("ta", F.lit(0)).alias("ta"), F.col("tb"))
    s = s.where(F.col("tb").isNotNull() & (F.col("ta") <= F.col("tb")))
    rows = s.select("index_code", INST, F.explode(F.sequence("ta", "tb")).alias("t")).distinct()
    return rows.join(cal, "t").select("index_code", INST, "trade_date", "t")


def exchange_column(symbol: str = "symbol") -> Column:
    return exchange_of(F.col(symbol))
