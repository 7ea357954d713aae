"""Writers of the stored tables: partitioned, rerunnable, touching only what changed.

:func:`write_changed` is the one way into a stored table.  It compares each
partition with what is stored and overwrites only those that differ, so a
second run of the same job changes no file, and a run that was cut short is
simply run again.  :func:`merge_rows` builds on it to upsert by key.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelforge.operators import pit as pit_ops
from panelforge.operators import ticks as tick_ops
from panelforge.operators.common import materialize
from panelforge.sources import bars as bar_source
from panelforge.sources.tables import read_table

KEYS = ["instrument", "trade_date"]


def read_if_present(spark: SparkSession, path: str) -> DataFrame | None:
    """The stored table at ``path``, or None before its first write."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
            return None
        raise


def _fingerprints(rows: DataFrame, part: str | None) -> dict[str, tuple]:
    """Row count and sum of row hashes by partition value; equal rows in any order give equal ones."""
    cols = sorted(c for c in rows.columns if c != part)
    missing = F.array(*[F.col(c).isNull() for c in cols])
    value = F.col(part).cast("string") if part else F.lit("")
    found = rows.groupBy(value.alias("part")).agg(F.count("*").alias("n"), F.sum(F.xxhash64(*cols, missing).cast("decimal(20,0)")).alias("h"))
    return {r["part"]: (r["n"], r["h"]) for r in found.collect()}


def write_changed(rows: DataFrame, path: str, part: str | None = None, order: tuple | list = (), scope: Column | None = None) -> list[str]:
    """Make the table at ``path`` hold ``rows``, writing only the partitions whose rows differ.

    ``part`` names the partition column, which is never null; without one the
    table is written as a whole or not at all.  Files are sorted by ``order``.
    ``scope``, a condition on ``part``, leaves all other partitions alone.
    Returns the partitions that were written.  ``rows`` may read the same
    table: they are materialised first.
    """
    rows = materialize(rows)
    stored = read_if_present(rows.sparkSession, path)
    new = _fingerprints(rows, part)
    old = {} if stored is None else _fingerprints(stored if scope is None else stored.where(scope), part)
    changed, vanished = sorted(k for k in new if new[k] != old.get(k)), old.keys() - new.keys()
    if stored is not None and not changed and not vanished:
        return []
    if vanished and scope is not None:
        rows = materialize(stored.where(~scope).unionByName(rows))
    elif part and not vanished:
        rows = rows.where(F.col(part).cast("string").isin(changed))
    by = [*([part] if part else []), *order]
    if by:
        rows = rows.repartitionByRange(*by).sortWithinPartitions(*by)
    writer = rows.write.mode("overwrite")
    if part:
        # A partition that has lost all its rows goes only when the whole table is replaced.
        writer = writer.partitionBy(part).option("partitionOverwriteMode", "static" if vanished else "dynamic")
    writer.parquet(path)
    return sorted({*changed, *vanished})


def merge_rows(rows: DataFrame, path: str, keys: list[str], part: str, replaces: Column | None = None) -> list[str]:
    """Upsert ``rows`` by ``keys`` into the table at ``path``, reading and writing only partitions that they touch.

    Stored rows that meet ``replaces`` go, too, so a refreshed range keeps no
    row that the new one lacks.  Returns the partitions that were written.
    """
    stored = read_if_present(rows.sparkSession, path)
    if stored is None:
        return write_changed(rows, path, part, keys)
    rows = materialize(rows)
    touched = rows.select(part)
    kept = stored
    if replaces is not None:
        touched = touched.union(stored.where(replaces).select(part))
        kept = stored.where(~F.coalesce(replaces, F.lit(False)))
    scope = F.col(part).isin([r[0] for r in touched.distinct().collect()])
    merged = kept.where(scope).join(rows.select(*keys), keys, "left_anti").unionByName(rows)
    return write_changed(merged, path, part, keys, scope)


def by_year(rows: DataFrame) -> DataFrame:
    return rows.withColumn("year", F.year("trade_date"))


def write_clean_bars(spark: SparkSession, data_dir: str, calendar: DataFrame, out_dir: str) -> dict[str, str]:
    """Ingest staged bars: clean table partitioned by year, quarantine partitioned by reason."""
    raw = read_table(spark, data_dir, "daily_bars")
    paths = {k: os.path.join(out_dir, k) for k in ("bars", "rejects")}
    write_changed(by_year(bar_source.clean_bars(raw, calendar).drop("t")), paths["bars"], "year", KEYS)
    write_changed(bar_source.rejected_bars(raw, calendar), paths["rejects"], "reason")
    return paths


def write_spans(bars: DataFrame, out_dir: str) -> None:
    """Store the calendar of the dates in ``bars`` and the span of each instrument."""
    write_changed(bars.select("trade_date").distinct(), os.path.join(out_dir, "calendar"), order=["trade_date"])
    write_changed(bar_source.instrument_spans(bars), os.path.join(out_dir, "instruments"), order=["instrument"])


def write_panel_tables(clean: DataFrame, out_dir: str) -> dict[str, str]:
    """Store the bars by year sorted by instrument and date, the calendar of their dates, and instrument spans."""
    paths = {k: os.path.join(out_dir, k) for k in ("bars", "calendar", "instruments")}
    write_changed(by_year(clean), paths["bars"], "year", KEYS)
    write_spans(clean.sparkSession.read.parquet(paths["bars"]), out_dir)
    return paths


def merge_bar_loads(spark: SparkSession, stored_path: str, batch: DataFrame) -> None:
    """Merge a batch of staged loads into the stored bar table, rewriting only the years it changes.

    The stored rows of the touched years and the batch are merged cell by
    cell (a later NULL keeps the earlier value); other years are not read or
    written.  Batches come in load order.
    """
    cols = ["symbol", "trade_date", *bar_source.UPSERT_COLS, "loaded_at"]
    rows, scope = batch.select(*cols), None
    stored = read_if_present(spark, stored_path)
    if stored is not None:
        scope = F.col("year").isin([r[0] for r in batch.select(F.year("trade_date")).distinct().collect()])
        rows = stored.where(scope).select(*cols).unionByName(rows)
    write_changed(by_year(bar_source.merge_loads(rows)), stored_path, "year", ["symbol", "trade_date"], scope)


def append_bars(new_rows: DataFrame, out_dir: str) -> DataFrame:
    """Append the bars that extend the stored history in ``out_dir``; returns them.

    Kept are bars later than the instrument's last stored one, and those of
    instruments not stored yet.  Calendar and instrument spans follow.  Run
    again with the same rows, it finds nothing left to append.
    """
    spark, path = new_rows.sparkSession, os.path.join(out_dir, "bars")
    stored = read_if_present(spark, path)
    if stored is not None:
        ends = stored.groupBy("instrument").agg(F.max("trade_date").alias("stored_end"))
        late = F.col("stored_end").isNull() | (F.col("trade_date") > F.col("stored_end"))
        new_rows = new_rows.join(ends, "instrument", "left").where(late).drop("stored_end")
    new_rows = materialize(new_rows)
    merge_rows(by_year(new_rows), path, KEYS, "year")
    write_spans(spark.read.parquet(path), out_dir)
    return new_rows


def append_facts(spark: SparkSession, facts: DataFrame, path: str) -> DataFrame:
    """Append facts that the revision table at ``path`` doesn't hold yet; returns the table.

    Exact repeats of a raw fact count once.  Two facts that differ in what was
    given, such as a date that the other leaves to the default, stay apart.
    """
    given = F.struct("symbol", "period_end", F.col("published").alias("given"))
    new = pit_ops.ingest_pit(facts.withColumn("raw", given), ["raw"])
    stored = read_if_present(spark, path)
    if stored is not None:
        new = materialize(new.exceptAll(stored.select(*new.columns)))
    if stored is None or not new.isEmpty():
        new.write.mode("append").parquet(path)
    return spark.read.parquet(path).drop("raw")


def merge_events(batch: DataFrame, path: str) -> None:
    """Merge exchange events into the table at ``path`` by trade date, keeping each id's first arrival."""
    stored = read_if_present(batch.sparkSession, path)
    rows, scope = batch.withColumn("trade_date", F.to_date("ts")), None
    if stored is not None:
        scope = F.col("trade_date").isin([r[0] for r in rows.select("trade_date").distinct().collect()])
        rows = stored.where(scope).unionByName(rows)
    first = tick_ops.first_arrivals(rows).withColumn("trade_date", F.to_date("ts"))
    write_changed(first, path, "trade_date", ["instrument", "ts"], scope)


def store_statistics(stats: DataFrame, path: str) -> None:
    """Store fitted numbers (one row per feature) for reuse at inference."""
    write_changed(stats.coalesce(1), path)


def load_statistics(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def write_scores(scores: DataFrame, path: str) -> None:
    """Store scores partitioned by date; only the dates present in ``scores`` are replaced."""
    merge_rows(scores, path, KEYS, "trade_date")
