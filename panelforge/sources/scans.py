"""Reading jobs: prepared panels, calendars, universes, ticks and the staging table.

Each reader is a projection and a predicate over a Parquet scan, so Spark
pushes the date, instrument and clock-time filters into the scan and reads
only the columns the caller keeps.  Small dimension tables (listings, index
spans) are broadcast only after their size has been checked.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelforge.functions.symbols import instrument_of
from panelforge.operators.common import broadcast_if_small
from panelforge.operators.ticks import in_session

INST = "instrument"
PRICE_COLS = ["open", "high", "low", "close"]
# Highest plausible daily amplitude in percent; a wider bar is a data error.
MAX_AMPLITUDE = 50.0


def _date_range(col: str, start: str | None, end: str | None) -> Column:
    cond = F.lit(True)
    if start is not None:
        cond = cond & (F.col(col) >= F.lit(start).cast("date"))
    if end is not None:
        cond = cond & (F.col(col) <= F.lit(end).cast("date"))
    return cond


def scan_static_table(
    panel: DataFrame, members: DataFrame | None = None, start: str | None = None, end: str | None = None
) -> DataFrame:
    """A prepared panel restricted to a time range and, optionally, to a universe.

    ``members`` holds ``(instrument, start_date, end_date)`` spans; a row is
    kept when its date lies in one of its instrument's spans (a semi join,
    so an instrument in two overlapping spans is not duplicated).
    """
    rows = panel.where(_date_range("trade_date", start, end))
    if members is None:
        return rows
    spans = broadcast_if_small(
        members.select(F.col(INST).alias("m_inst"), F.col("start_date").alias("m_start"), F.col("end_date").alias("m_end"))
    )
    cond = (F.col(INST) == F.col("m_inst")) & F.col("trade_date").between(F.col("m_start"), F.col("m_end"))
    return rows.join(spans, cond, "left_semi")


def scan_calendar(calendar: DataFrame, start: str | None = None, end: str | None = None) -> DataFrame:
    """Trading days in the closed range ``[start, end]``.

    A start on a holiday snaps forward to the next trading day and an end
    snaps back to the previous one, which a plain range predicate does.
    """
    return calendar.where(_date_range("trade_date", start, end)).select("trade_date", "t")


def scan_universe(
    spans: DataFrame,
    index: str,
    start: str,
    end: str,
    name_pattern: str | None = None,
    min_days: int | None = None,
    calendar: DataFrame | None = None,
) -> DataFrame:
    """Membership spans of ``index`` clipped to ``[start, end]``; empty spans dropped.

    Filters then run in order: an instrument-name pattern (a regular
    expression), then a minimum number of trading days inside the clipped
    span (which needs the calendar).
    """
    s = spans.where(F.col("index_code") == index).select(
        INST,
        F.greatest(F.col("start_date"), F.lit(start).cast("date")).alias("start_date"),
        F.least(F.col("end_date"), F.lit(end).cast("date")).alias("end_date"),
    )
    s = s.where(F.col("start_date") <= F.col("end_date"))
    if name_pattern is not None:
        s = s.where(F.col(INST).rlike(name_pattern))
    if min_days is not None and calendar is not None:
        # Trading days per span: the difference of calendar positions. The
        # requested range may begin or end on another day, so it is first
        # narrowed to the trading days inside it.
        cal = broadcast_if_small(calendar.select("trade_date", "t"))
        first, last = calendar.where(F.col("trade_date").between(F.lit(start).cast("date"), F.lit(end).cast("date"))).agg(F.min("trade_date"), F.max("trade_date")).first()
        s = (
            s.withColumns({"from": F.greatest("start_date", F.lit(first)), "to": F.least("end_date", F.lit(last))})
            .join(cal.select(F.col("trade_date").alias("from"), F.col("t").alias("t0")), "from", "left")
            .join(cal.select(F.col("trade_date").alias("to"), F.col("t").alias("t1")), "to", "left")
            .where((F.col("t1") - F.col("t0") + 1) >= min_days)
            .drop("t0", "t1", "from", "to")
        )
    return s.select(INST, "start_date", "end_date")


def scan_ticks(ticks: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Raw exchange events inside trading hours (09:15-11:30 and 13:00-15:00).

    Unlike the cleaning job this keeps replays and late arrivals: it is the
    plain reader for callers that want the feed as delivered.
    """
    cols = columns or ["tick_id", INST, "ts", "kind", "side", "price", "size", "bid1", "ask1", "bid_size1", "ask_size1"]
    return ticks.where(in_session(F.col("ts"))).select(*cols)


def _active(status: Column) -> Column:
    return F.lower(F.trim(status)) == "active"


def scan_staging_table(
    bars: DataFrame,
    listings: DataFrame,
    start: str | None = None,
    end: str | None = None,
    symbols: list[str] | None = None,
    prefix: str | None = None,
    limit: int | None = None,
) -> DataFrame:
    """Staged bars of listed codes whose status is active, ordered by code and date.

    The listing table is one row per code, so it is broadcast after a size
    check; codes and prefix filter the bar scan before the join.  ``limit``
    caps the ordered output only when the caller asks for a preview.
    """
    rows = bars.where(_date_range("trade_date", start, end))
    if symbols is not None:
        rows = rows.where(F.col("symbol").isin(symbols))
    if prefix is not None:
        rows = rows.where(F.col("symbol").startswith(prefix))
    meta = listings.where(_active(F.col("status"))).select(
        "symbol", F.trim(F.col("name")).alias("name"), "exchange", "board", "sector_code"
    ).dropDuplicates(["symbol"])
    out = rows.join(broadcast_if_small(meta), "symbol", "inner").orderBy("symbol", "trade_date")
    return out.limit(limit) if limit is not None else out


def standardize_vendor(raw: DataFrame, kind: str = "stock") -> DataFrame:
    """Vendor bars renamed and typed to the panel's columns.

    ``kind='stock'`` maps a staged bar (code, decimal prices, adjusted close)
    to ``instrument, trade_date, open .. close, volume, amount, factor``;
    ``kind='fund'`` maps a net-value series (``symbol, trade_date, nav``) to
    a flat bar whose four prices equal the net value, with zero volume.
    Unparseable numbers become NULL (``try_cast``), not errors.
    """
    inst = instrument_of(F.col("symbol")).alias(INST)
    if kind == "fund":
        nav = F.col("nav").try_cast("double")
        return raw.select(
            inst, "trade_date", *[nav.alias(c) for c in PRICE_COLS], F.lit(0).cast("long").alias("volume"),
            F.lit(0.0).alias("amount"), F.lit(1.0).alias("factor"),
        )
    close = F.col("close").try_cast("double")
    return raw.select(
        inst,
        "trade_date",
        *[F.col(c).try_cast("double").alias(c) for c in PRICE_COLS],
        F.col("volume").try_cast("long").alias("volume"),
        F.col("amount").try_cast("double").alias("amount"),
        F.when(close > 0, F.col("adj_close").try_cast("double") / close).alias("factor"),
    )


def drop_invalid_bars(bars: DataFrame, max_amplitude: float = MAX_AMPLITUDE) -> DataFrame:
    """Bars with all of OHLCV present, positive prices, a consistent range and a sane amplitude.

    High must be the largest and low the smallest of the four prices; the
    amplitude (high - low over the previous close, in percent) must not
    exceed ``max_amplitude``.  One predicate, so it runs inside the scan stage.
    """
    o, h, lo, c = (F.col(x).cast("double") for x in PRICE_COLS)
    present = o.isNotNull() & h.isNotNull() & lo.isNotNull() & c.isNotNull() & F.col("volume").isNotNull()
    positive = (o > 0) & (h > 0) & (lo > 0) & (c > 0) & (F.col("volume") >= 0)
    consistent = (h >= F.greatest(o, c, lo)) & (lo <= F.least(o, c, h))
    amp = F.col("amplitude").cast("double")
    sane = amp.isNull() | (F.abs(amp) <= max_amplitude)
    return bars.where(present & positive & consistent & sane)


# Columns of a per-instrument bar file, as written by a vendor export.
BAR_FILE_SCHEMA = (
    "trade_date date, open double, high double, low double, close double, volume long, amount double, adj_close double"
)
# Default: the symbol is the file name without its extension.
FILE_SYMBOL_PATTERN = r"([^/]+?)(?:\.[A-Za-z0-9]+)?$"


def scan_bar_files(
    spark,
    path: str,
    fmt: str = "csv",
    schema: str = BAR_FILE_SCHEMA,
    symbol_pattern: str = FILE_SYMBOL_PATTERN,
    include: list[str] | None = None,
    exclude: list[str] | None = None,
) -> DataFrame:
    """Read a folder of per-instrument bar files; the symbol comes from each file's path.

    Files are found recursively (no partition inference), read with the
    declared schema, and the symbol is the first group of ``symbol_pattern``
    matched against the file path (``_metadata.file_path``).  ``include``
    keeps only the named fields, ``exclude`` drops them.
    """
    reader = spark.read.schema(schema).option("recursiveFileLookup", "true")
    if fmt == "csv":
        reader = reader.option("header", "true")
    raw = reader.format(fmt).load(path)
    symbol = F.regexp_extract(F.col("_metadata.file_path"), symbol_pattern, 1)
    fields = [c for c in raw.columns if (include is None or c in include) and c not in (exclude or [])]
    return raw.select(symbol.alias("symbol"), *fields)
