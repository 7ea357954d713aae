"""Slicing, column groups, joins of sources, calendar resampling and range aggregates over the panel.

All of these are projections, predicates, equi-joins or grouped aggregates:
Catalyst prunes the columns a caller drops and pushes date predicates to the
scan.  Joins are on the panel key ``(instrument, trade_date)``, so a chain of
them reuses one hash partitioning; calendar-sized sides are broadcast after
a size check.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelforge.functions import expressions as X
from panelforge.functions.windows import ordered
from panelforge.operators.common import broadcast_if_small

INST = "instrument"
KEYS = [INST, "trade_date"]


# ---------------------------------------------------------------- slices and column groups
def fetch_slice(
    panel: DataFrame,
    columns: list[str] | None = None,
    start: str | None = None,
    end: str | None = None,
    instruments: DataFrame | None = None,
    last_n: int | None = None,
) -> DataFrame:
    """Rows of a time range, of a set of instruments, or of the last ``last_n`` calendar slots.

    The last slots are found with a scalar subquery (``max(t)``), which
    Spark evaluates once and broadcasts as a literal; ``instruments`` is a
    one-column table joined as a semi join.
    """
    rows = panel
    if start is not None:
        rows = rows.where(F.col("trade_date") >= F.lit(start).cast("date"))
    if end is not None:
        rows = rows.where(F.col("trade_date") <= F.lit(end).cast("date"))
    if last_n is not None:
        latest = rows.select(F.max("t")).scalar()
        rows = rows.where(F.col("t") > latest - last_n)
    if instruments is not None:
        rows = rows.join(broadcast_if_small(instruments.select(INST).distinct()), INST, "left_semi")
    keep = [c for c in (columns or []) if c not in KEYS]
    return rows.select(*KEYS, *keep) if columns is not None else rows


def select_columns(df: DataFrame, keep: list[str] | None = None, drop: list[str] | None = None, keys=KEYS) -> DataFrame:
    """Keep only the named columns (plus the key), or drop the named ones."""
    if keep is not None:
        return df.select(*keys, *[c for c in keep if c not in keys])
    return df.drop(*(drop or []))


def select_where(panel: DataFrame, cond: Column, value: str, n: int) -> DataFrame:
    """``n``-row mean of ``value`` over the rows that satisfy ``cond`` only.

    Removing the rows before the window (rather than masking them) makes the
    window see the shortened series: its ``n`` rows are the last ``n``
    qualifying rows, however far back they lie.
    """
    kept = panel.where(cond)
    w = ordered(INST, "t").rowsBetween(-(n - 1), 0)
    return kept.select(*KEYS, F.col(value), F.avg(value).over(w).alias(f"{value}_mean{n}"))


def sort_panel(df: DataFrame, by: str = "time") -> DataFrame:
    """Order by (date, instrument) for ``by='time'`` or (instrument, date) for ``by='instrument'``."""
    order = ["trade_date", INST] if by == "time" else [INST, "trade_date"]
    return df.orderBy(*order)


def join_column_groups(groups: dict[str, DataFrame], keys=KEYS) -> DataFrame:
    """Full outer join of column groups on the panel key; columns are prefixed ``group.``-style as ``group__col``.

    A key present in any group yields one row; the missing groups' columns
    are NULL there.
    """
    renamed = [
        g.select(*keys, *[F.col(c).alias(f"{name}__{c}") for c in g.columns if c not in keys])
        for name, g in groups.items()
    ]
    return reduce(lambda a, b: a.join(b, keys, "full"), renamed)


def join_sources(frames: list[DataFrame], keys: list[list[str]] | list[str], how: str = "left") -> DataFrame:
    """Chain of equi-joins in which a later source replaces same-named columns.

    ``keys`` is one key list for every step, or one list per joined frame.
    """
    steps = keys if keys and isinstance(keys[0], list) else [keys] * (len(frames) - 1)
    out = frames[0]
    for nxt, k in zip(frames[1:], steps):
        overlap = [c for c in nxt.columns if c in out.columns and c not in k]
        out = out.drop(*overlap).join(nxt, k, how)
    return out


# ---------------------------------------------------------------- calendars
def resample_calendar(calendar: DataFrame, every_n: int = 5) -> DataFrame:
    """Sampled trading days: first of each week, first of each month, and every ``n``-th slot.

    Output ``(freq, trade_date, t)`` with ``freq`` in ``week``, ``month`` and
    ``every_<n>``.  The calendar is small, so this is one aggregate each.
    """
    week = calendar.groupBy(F.date_trunc("week", "trade_date").alias("k")).agg(F.min_by("t", "trade_date").alias("t"))
    month = calendar.groupBy(F.date_trunc("month", "trade_date").alias("k")).agg(F.min_by("t", "trade_date").alias("t"))
    cal = calendar.select("trade_date", "t")
    first_t = calendar.select(F.min("t")).scalar()
    nth = cal.where(((F.col("t") - first_t) % every_n) == 0).withColumn("freq", F.lit(f"every_{every_n}"))
    picked = [
        w.join(cal, "t").select(F.lit(name).alias("freq"), "trade_date", "t") for name, w in (("week", week), ("month", month))
    ]
    return reduce(DataFrame.unionByName, [*picked, nth.select("freq", "trade_date", "t")])


def aggregate_range(panel: DataFrame, start: str, end: str) -> DataFrame:
    """Per instrument, the closed range ``[start, end]`` reduced to one row.

    First and last close (by date), mean close, total volume, whether every
    row traded, and the number of rows.  Partial aggregates run map-side.
    """
    rows = panel.where(F.col("trade_date").between(F.lit(start).cast("date"), F.lit(end).cast("date")))
    return rows.groupBy(INST).agg(
        F.min_by("adj_close", "trade_date").alias("first_close"),
        F.max_by("adj_close", "trade_date").alias("last_close"),
        F.avg("adj_close").alias("mean_close"),
        F.sum("adj_volume").alias("total_volume"),
        F.bool_and(F.coalesce(F.col("adj_volume") > 0, F.lit(False))).alias("always_traded"),
        F.count(F.lit(1)).alias("n_rows"),
    )


def spans_to_flags(spans: DataFrame, calendar: DataFrame, flag: str = "flag", key: str = INST) -> DataFrame:
    """Inverse of ``flags_to_spans``: one flagged row per calendar day inside each span.

    The span ends are mapped to calendar positions and expanded with
    ``sequence``; a span is bounded by the calendar length.
    """
    cal = broadcast_if_small(calendar.select("trade_date", "t"))
    with_t = spans.join(cal.select(F.col("trade_date").alias("start_date"), F.col("t").alias("t0")), "start_date").join(
        cal.select(F.col("trade_date").alias("end_date"), F.col("t").alias("t1")), "end_date"
    )
    rows = with_t.select(key, F.explode(F.sequence("t0", "t1")).alias("t"))
    return rows.join(cal, "t").select(key, "trade_date", "t", F.lit(True).alias(flag))


# ---------------------------------------------------------------- trend timing
def trend_signal(panel: DataFrame, fast: int = 10, slow: int = 20) -> DataFrame:
    """Sign of EMA``fast`` - EMA``slow`` of the adjusted close, known at the previous close.

    The signal used on a day is the one computed at the end of the day
    before, so no decision uses the day's own prices.
    """
    diff = X.ts_ema("adj_close", fast) - X.ts_ema("adj_close", slow)
    staged = panel.select(*KEYS, "t", F.when(F.col("adj_close").isNotNull(), diff).alias("diff")).withColumn("sig", F.signum(X.ts_ffill("diff", order="t")))
    return staged.select(*KEYS, F.lag("sig", 1).over(ordered(INST, "t")).cast("int").alias("signal"))


def trend_timing_signal(orders: DataFrame, signal: DataFrame) -> DataFrame:
    """For each order, which bar of the day's pair to trade: ``earlier`` or ``later``.

    In a rising trend a buy is cheaper early and a sell is dearer late; in a
    falling trend the reverse.  A zero or unknown signal has no preference.
    """
    j = orders.select("order_id", INST, "trade_date", "direction").join(signal, KEYS, "left")
    buy = F.col("direction") == 1
    up, down = F.col("signal") > 0, F.col("signal") < 0
    pick = (
        F.when(up & buy, "earlier").when(up & ~buy, "later").when(down & buy, "later").when(down & ~buy, "earlier")
    )
    return j.select("order_id", INST, "trade_date", "direction", "signal", pick.alias("pick"))
