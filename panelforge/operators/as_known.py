"""Month-end features from only what had been loaded by then."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelforge.operators.common import broadcast_if_small, materialize
from panelforge.sources.bars import load_versions, valid_bars

INST = "instrument"
# Features that differ by no more than this share of their size are the same.
TOLERANCE = 1e-9


def _differs(a: str, b: str) -> Column:
    close = F.abs(F.col(a) - F.col(b)) <= TOLERANCE * F.greatest(F.abs(a), F.abs(b))
    return ~(F.col(a).eqNullSafe(F.col(b)) | F.coalesce(close, F.lit(False)))


def features_as_known(raw: DataFrame, calendar: DataFrame, dates: DataFrame, features: Callable[[DataFrame], DataFrame], names: Sequence[str]) -> DataFrame:
    """``(asof, instrument, <names>, restated)`` for each date of ``dates`` (asof) on which an instrument's row was known.

    ``features`` turns clean bars into (instrument, trade_date, filled,
    <names>).  It runs once over all loads.  Only instruments with a bar that
    was loaded after a date, though traded by then, or the other way round, may
    look different on that date; their known bars are put together anew and go
    through ``features`` under a name that holds the date.  So the work grows
    with the late loads and not with the number of dates.
    """
    versions = materialize(load_versions(raw))
    dates = broadcast_if_small(dates.select("asof", F.date_add("asof", 1).cast("timestamp_ntz").alias("until")))
    values = [c for c in versions.columns if c not in ("loaded_at", "next_loaded_at")]
    final = materialize(features(valid_bars(versions.where(F.col("next_loaded_at").isNull()).select(values), calendar)).join(dates, F.col("trade_date") == F.col("asof")))

    late = (F.col("trade_date") <= F.col("asof")) & (F.col("loaded_at") >= F.col("until"))
    early = (F.col("trade_date") > F.col("asof")) & (F.col("loaded_at") < F.col("until"))
    open_pairs = materialize(versions.select(INST, "trade_date", "loaded_at").join(dates, late | early).select(INST, "asof", "until").distinct())
    known = versions.join(open_pairs, INST).where((F.col("loaded_at") < F.col("until")) & (F.col("next_loaded_at").isNull() | (F.col("next_loaded_at") >= F.col("until"))))
    named = known.withColumn(INST, F.concat_ws("@", INST, F.col("asof").cast("string"))).select(values)
    rebuilt = features(valid_bars(named, calendar)).withColumns({"asof": F.substring_index(INST, "@", -1).cast("date"), INST: F.substring_index(INST, "@", 1)})
    rebuilt = rebuilt.where(F.col("trade_date") == F.col("asof")).select("asof", INST, *names)

    last = final.select("asof", INST, F.lit(True).alias("stays"), *[F.col(c).alias(f"last_{c}") for c in names])
    changed = ~F.coalesce("stays", F.lit(False))
    for c in names:
        changed = changed | _differs(c, f"last_{c}")
    anew = rebuilt.join(last, ["asof", INST], "left").select("asof", INST, *names, changed.alias("restated"))
    # Of the others, a row that only fills a gap before a later bar wasn't known.
    same = final.where(~F.col("filled")).join(open_pairs, ["asof", INST], "left_anti").select("asof", INST, *names, F.lit(False).alias("restated"))
    return same.unionByName(anew)
