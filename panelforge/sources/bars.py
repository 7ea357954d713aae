"""Daily bar ingestion: newest load per key, validation, quarantine and merges.

Staged vendor rows arrive in load order with re-loads (exact copies),
restatements (a later ``loaded_at`` for the same code and day) and invalid
values.  Every "latest row per key" step is an aggregate of
``max(struct(loaded_at, ...))``: it is deterministic, and its partial
(map-side) aggregation collapses any number of copies of one key before the
shuffle, so a hot key never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelforge.functions.symbols import instrument_of, is_six_digits
from panelforge.functions.windows import ffill
from panelforge.operators.common import broadcast_if_small, expand_counts, spread_by_key

PRICES = ["open", "high", "low", "close"]
VALUE_COLS = [
    "open",
    "high",
    "low",
    "close",
    "volume",
    "amount",
    "amplitude",
    "change_percent",
    "change_amount",
    "turnover_rate",
    "adj_close",
]
# Rules a clean bar must pass, in the order a quarantined row reports them.
REJECT_REASONS = [
    "bad_symbol",
    "superseded",
    "not_trading_day",
    "null_field",
    "non_positive_price",
    "inconsistent_range",
    "amplitude",
]
MAX_AMPLITUDE = 50.0


def _dbl(c: str) -> Column:
    return F.col(c).cast("double").alias(c)


def latest_bars(raw: DataFrame) -> DataFrame:
    """One row per (symbol, trade_date) of six-digit symbols: the greatest ``loaded_at``.

    Adds ``instrument`` (``SH``/``SZ``/``BJ`` + symbol).  Values keep their
    staged types.
    """
    cols = [c for c in VALUE_COLS if c in raw.columns]
    agg = (
        raw.where(is_six_digits("symbol"))
        .groupBy("symbol", "trade_date")
        .agg(F.max(F.struct("loaded_at", *cols)).alias("r"))
    )
    return agg.select("symbol", instrument_of(F.col("symbol")).alias("instrument"), "trade_date", "r.*")


def load_versions(raw: DataFrame) -> DataFrame:
    """The rows that :func:`latest_bars` returned at some time, with ``next_loaded_at``, when the next one replaced each."""
    cols = [c for c in VALUE_COLS if c in raw.columns]
    key = ["symbol", "trade_date"]
    loads = raw.where(is_six_digits("symbol")).groupBy(*key, "loaded_at").agg(F.max(F.struct(*cols)).alias("r"))
    following = F.lead("loaded_at").over(Window.partitionBy(*key).orderBy("loaded_at"))
    return loads.select("symbol", instrument_of(F.col("symbol")).alias("instrument"), "trade_date", "loaded_at", following.alias("next_loaded_at"), "r.*")


def first_loaded_bars(raw: DataFrame) -> DataFrame:
    """One row per (symbol, trade_date): the smallest ``loaded_at``, any symbol."""
    agg = raw.groupBy("symbol", "trade_date").agg(F.min(F.struct("loaded_at", *PRICES, "volume")).alias("r"))
    return agg.select(
        "symbol", "trade_date", *[F.col(f"r.{c}").cast("double").alias(c) for c in PRICES], "r.volume", "r.loaded_at"
    )


def _rule_reason(bar: DataFrame) -> Column:
    """First failed validity rule of a newest-load bar joined to the calendar (NULL = clean)."""
    o, h, lo, c, v = (F.col(x) for x in ("open", "high", "low", "close", "volume"))
    return (
        F.when(F.col("t").isNull(), F.lit("not_trading_day"))
        .when(o.isNull() | h.isNull() | lo.isNull() | c.isNull() | v.isNull(), F.lit("null_field"))
        .when((o <= 0) | (h <= 0) | (lo <= 0) | (c <= 0), F.lit("non_positive_price"))
        .when((h < o) | (h < c) | (h < lo) | (lo > o) | (lo > c), F.lit("inconsistent_range"))
        .when(F.coalesce(F.col("amplitude"), F.lit(0)) > MAX_AMPLITUDE, F.lit("amplitude"))
    )


def _checked(latest: DataFrame, calendar: DataFrame) -> DataFrame:
    cal = broadcast_if_small(calendar)
    j = latest.join(cal, "trade_date", "left")
    return j.withColumn("reason", _rule_reason(j))


def clean_bars(raw: DataFrame, calendar: DataFrame) -> DataFrame:
    """The clean daily bar table.

    Newest load per key; six-digit symbols on trading days whose prices are
    present, positive and consistent and whose amplitude is at most 50.
    ``factor`` is ``adj_close / close``, carried forward from the instrument's
    last earlier clean bar where missing.
    """
    return valid_bars(latest_bars(raw), calendar)


def valid_bars(latest: DataFrame, calendar: DataFrame) -> DataFrame:
    """The clean bars among ``latest``, which holds one load per instrument and date."""
    ok = spread_by_key(_checked(latest, calendar).where(F.col("reason").isNull()), "instrument")
    raw_factor = F.try_divide(F.col("adj_close"), F.col("close").cast("double"))
    return ok.select(
        "instrument",
        "trade_date",
        "t",
        *[_dbl(c) for c in PRICES],
        F.col("volume").cast("double").alias("volume"),
        _dbl("amount"),
        _dbl("turnover_rate"),
        ffill(raw_factor, "instrument", "trade_date").alias("factor"),
    )


def rejected_bars(raw: DataFrame, calendar: DataFrame) -> DataFrame:
    """Every staged row that does not reach the clean table, with the first failed rule."""
    def shape(df: DataFrame, reason: Column) -> DataFrame:
        return df.select(
            "symbol",
            "trade_date",
            "loaded_at",
            *[_dbl(c) for c in PRICES],
            F.col("volume").cast("long").alias("volume"),
            _dbl("amplitude"),
            reason.alias("reason"),
        )

    bad_symbol = shape(raw.where(~is_six_digits("symbol")), F.lit("bad_symbol"))

    # Every copy of a key except one copy of its newest load is superseded.
    good = raw.where(is_six_digits("symbol"))
    cols = [c for c in VALUE_COLS if c in raw.columns]
    distinct_rows = good.groupBy("symbol", "trade_date", F.struct("loaded_at", *cols).alias("r")).agg(
        F.count(F.lit(1)).alias("n")
    )
    newest = good.groupBy("symbol", "trade_date").agg(F.max(F.struct("loaded_at", *cols)).alias("newest"))
    counted = distinct_rows.join(newest, ["symbol", "trade_date"]).select(
        "symbol",
        "trade_date",
        "r",
        (F.col("n") - F.when(F.col("r").eqNullSafe(F.col("newest")), 1).otherwise(0)).alias("n_superseded"),
    )
    superseded = shape(expand_counts(counted, "n_superseded").select("symbol", "trade_date", "r.*"), F.lit("superseded"))

    failed = _checked(latest_bars(raw), calendar).where(F.col("reason").isNotNull())
    by_rule = shape(failed, F.col("reason"))
    return bad_symbol.unionByName(superseded).unionByName(by_rule)


# ---------------------------------------------------------------- merges into the store
UPSERT_COLS = ["open", "high", "low", "close", "volume", "amount", "turnover_rate", "adj_close"]


def merge_loads(rows: DataFrame) -> DataFrame:
    """Cell-level merge of bar loads: per key, each column takes its latest non-null load.

    One aggregate per key; the per-column ``max(struct(loaded_at, value))``
    over non-null values is deterministic and combines map-side.
    """
    good = rows.where(is_six_digits("symbol"))
    aggs = [
        F.max(F.when(F.col(c).isNotNull(), F.struct(F.col("loaded_at"), F.col(c).alias("v")))).alias(c)
        for c in UPSERT_COLS
    ]
    merged = good.groupBy("symbol", "trade_date").agg(*aggs, F.max("loaded_at").alias("loaded_at"))
    out = []
    for c in UPSERT_COLS:
        v = F.col(f"{c}.v")
        out.append((v.cast("long") if c == "volume" else v.cast("double")).alias(c))
    return merged.select("symbol", "trade_date", *out, "loaded_at")


def typed_bars(rows: DataFrame) -> DataFrame:
    """The newest load per key as instrument, date, prices and volume, without any validation."""
    return latest_bars(rows).select("instrument", "trade_date", *[_dbl(c) for c in PRICES], F.col("volume").cast("long"), "loaded_at")


def refresh_ranges(listings: DataFrame, rows: DataFrame, start: str, end: str) -> DataFrame:
    """Per listed code, what remains to download for ``[start, end]`` given the stored bars."""
    last = rows.groupBy("symbol").agg(F.max("trade_date").alias("last_date"))
    j = listings.select("symbol").join(last, "symbol", "left")
    s, e = F.lit(start).cast("date"), F.lit(end).cast("date")
    ld = F.col("last_date")
    null_date = F.lit(None).cast("date")
    mode = (
        F.when(ld.isNull(), F.lit("full"))
        .when(ld >= e, F.lit("up_to_date"))
        .when(ld < s, F.lit("gap_fill"))
        .otherwise(F.lit("incremental"))
    )
    from_date = (
        F.when(ld.isNull(), s).when(ld >= e, null_date).when(ld < s, s).otherwise(F.date_add(ld, 1))
    )
    to_date = F.when(ld.isNotNull() & (ld >= e), null_date).otherwise(e)
    return j.select("symbol", ld.alias("last_date"), mode.alias("mode"), from_date.alias("from_date"), to_date.alias("to_date"))


def splice_history(rows: DataFrame, cutoff: str) -> DataFrame:
    """Rescale a new batch to agree with the last stored bar, then drop the overlap.

    ``s = old close / new close`` on the last old date when both exist and are
    not zero, else 1; prices are multiplied by ``s`` and
    volume divided by it.
    """
    ts = F.lit(cutoff).cast("timestamp_ntz")
    old = latest_bars(rows.where(F.col("loaded_at") < ts))
    new = latest_bars(rows.where(F.col("loaded_at") >= ts))
    anchor = old.groupBy("symbol").agg(F.max_by(F.struct("trade_date", "close"), "trade_date").alias("a")).select(
        "symbol", F.col("a.trade_date").alias("d0"), F.col("a.close").cast("double").alias("old_close")
    )
    new_on_d0 = new.select("symbol", F.col("trade_date").alias("d0"), F.col("close").cast("double").alias("new_close"))
    scale = anchor.join(new_on_d0, ["symbol", "d0"], "left").select(
        "symbol",
        "d0",
        F.when((F.col("old_close") != 0) & (F.col("new_close") != 0), F.col("old_close") / F.col("new_close")).otherwise(1.0).alias(
            "scale"
        ),
    )
    j = new.join(scale, "symbol", "left")
    kept = j.where(F.col("d0").isNull() | (F.col("trade_date") > F.col("d0")))
    s = F.coalesce(F.col("scale"), F.lit(1.0))
    return kept.select(
        "symbol",
        "trade_date",
        *[(F.col(c).cast("double") * s).alias(c) for c in PRICES],
        (F.col("volume").cast("double") / s).alias("volume"),
        s.alias("scale"),
    )


def instrument_spans(clean: DataFrame) -> DataFrame:
    """First and last date and row count of each instrument in the clean table."""
    return clean.groupBy("instrument").agg(
        F.min("trade_date").alias("first_date"), F.max("trade_date").alias("last_date"), F.count(F.lit(1)).alias("n_rows")
    )
