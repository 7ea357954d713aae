"""Jobs that keep stored tables up to date.

Each job takes the folder ``store`` that holds its tables and brings them up to
date with the feeds; run again on the same feeds, it changes nothing.  Without
``store`` it starts a new one under the session's ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelforge.operators import cleaning, cross_section, datasets, labels, models, signals
from panelforge.operators.common import materialize, new_folder
from panelforge.operators.ticks import ingest_ticks as clean_events
from panelforge.operators.ticks import minute_bars, trunc
from panelforge.plans import models as model_jobs
from panelforge.plans import ticks as tick_jobs
from panelforge.plans.daily import FEATURES, KEYS, all_features, calendar, clean_bars, norm_stats, panel, staged_bars
from panelforge.sources import bars as bar_source
from panelforge.sources import store as tables
from panelforge.sources.tables import read_table
from panelforge.streaming import ticks as tick_stream

DEFAULT_CUTOFF = "2024-07-01 00:00:00"
LIVE_MODELS = ("gbt_alpha", "linear_base")


# ---------------------------------------------------------------- bars
def ingest_daily_bars(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """The clean daily bar table, stored by year; staged rows that fail a rule are stored by reason."""
    paths = tables.write_clean_bars(spark, data_dir, calendar(spark, data_dir), store or new_folder(spark, "bars"))
    return spark.read.parquet(paths["bars"]).drop("year")


def upsert_bars(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """The stored bar table once all loads are merged into it, a later NULL cell keeping the earlier value."""
    path = f"{store or new_folder(spark, 'bar-loads')}/loads"
    tables.merge_bar_loads(spark, path, staged_bars(spark, data_dir))
    return spark.read.parquet(path).drop("year")


def append_panel(spark: SparkSession, data_dir: str, cutoff: str = DEFAULT_CUTOFF, store: str | None = None) -> DataFrame:
    """Rows of the batch loaded at or after ``cutoff`` that extend the stored history, appended to it.

    A new store first takes the loads before ``cutoff``.  Calendar and
    instrument spans beside the bars are extended, too.
    """
    store = store or new_folder(spark, "appended")
    raw, moment = staged_bars(spark, data_dir), F.lit(cutoff).cast("timestamp_ntz")
    if tables.read_if_present(spark, f"{store}/bars") is None:
        tables.append_bars(bar_source.typed_bars(raw.where(F.col("loaded_at") < moment)), store)
    return tables.append_bars(bar_source.typed_bars(raw.where(F.col("loaded_at") >= moment)), store)


def refresh_ranges(spark: SparkSession, data_dir: str, start: str = "2024-01-01", end: str = "2024-12-31") -> DataFrame:
    """Per listed code, the date range still to download for ``[start, end]``."""
    return bar_source.refresh_ranges(read_table(spark, data_dir, "listings"), staged_bars(spark, data_dir), start, end)


def splice_history(spark: SparkSession, data_dir: str, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """The new batch rescaled onto the stored history, without the overlap."""
    return bar_source.splice_history(staged_bars(spark, data_dir), cutoff)


def write_panel(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Instrument spans (first, last date, rows) as stored beside the clean bars and their calendar."""
    paths = tables.write_panel_tables(clean_bars(spark, data_dir).drop("t"), store or new_folder(spark, "panel"))
    return spark.read.parquet(paths["instruments"])


def _panel_of(spark: SparkSession, data_dir: str, raw: DataFrame) -> DataFrame:
    cal = calendar(spark, data_dir)
    return cleaning.adjust_prices(cleaning.align_calendar(bar_source.clean_bars(raw, cal), cal))


def refresh_panel(spark: SparkSession, data_dir: str, cutoff: str = DEFAULT_CUTOFF, store: str | None = None) -> DataFrame:
    """Bring the stored adjusted panel up to date with all loads; returns what changed by instrument and year.

    A new store first takes the panel as of the loads before ``cutoff``.  A
    restated bar changes its own day, a new factor all days that carry it, and
    a first bar the days since the instrument's last one; comparing both
    versions row by row finds them all.  Only years with a difference are
    written.  Rejected bars are stored by reason, and instrument spans follow.
    """
    store = store or new_folder(spark, "refreshed")
    path, raw = f"{store}/panel", staged_bars(spark, data_dir)
    if tables.read_if_present(spark, path) is None:
        known = raw.where(F.col("loaded_at") < F.lit(cutoff).cast("timestamp_ntz"))
        tables.write_changed(tables.by_year(_panel_of(spark, data_dir, known)), path, "year", KEYS)
    fresh = materialize(tables.by_year(_panel_of(spark, data_dir, raw)))
    stored = spark.read.parquet(path).select(fresh.columns)
    values = F.struct(*[c for c in fresh.columns if c not in (*KEYS, "year")])
    both = stored.select(*KEYS, "year", values.alias("old")).join(fresh.select(*KEYS, "year", values.alias("new")), [*KEYS, "year"], "full")
    differs = both.where(~F.col("old").eqNullSafe(F.col("new")))
    changes = materialize(
        differs.groupBy("instrument", "year").agg(
            F.count_if(F.col("old").isNull()).alias("added"),
            F.count_if(F.col("new").isNull()).alias("removed"),
            F.count_if(F.col("old").isNotNull() & F.col("new").isNotNull()).alias("changed"),
            F.min("trade_date").alias("first_date"),
        )
    )
    tables.write_changed(fresh, path, "year", KEYS)
    tables.write_changed(bar_source.rejected_bars(raw, calendar(spark, data_dir)), f"{store}/rejects", "reason")
    tables.write_spans(spark.read.parquet(path), store)
    return changes


# ---------------------------------------------------------------- fundamentals, events
def ingest_pit(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """The point-in-time revision table with all facts appended that it lacked."""
    return tables.append_facts(spark, read_table(spark, data_dir, "pit_facts"), f"{store or new_folder(spark, 'facts')}/revisions")


def ingest_ticks(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Clean events: first arrival per id, session hours only, late arrivals flagged.

    A stream reads files that arrived since the last run and merges their
    events into a table by trade date, so neither a restart nor a replay adds
    an event twice.
    """
    store = store or new_folder(spark, "events")
    path = f"{store}/events"
    query = (
        tick_stream.read_tick_stream(spark, data_dir, "ticks.parquet")
        .writeStream.foreachBatch(lambda batch, _: tables.merge_events(batch, path))
        .option("checkpointLocation", f"{store}/checkpoint").trigger(availableNow=True).start()
    )
    query.awaitTermination()
    return clean_events(spark.read.parquet(path)).drop("bid1", "ask1")


def repair_minute_bars(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Bring trades that came too late for the stream into the stored minute bars; returns the repaired bars.

    A new store first takes the bars of the stream.  Only minutes with a late
    trade are computed again, and only their dates are written.
    """
    store = store or new_folder(spark, "minute-bars")
    path, bar = f"{store}/bars", ["instrument", "bucket"]
    dated = lambda rows: rows.withColumn("trade_date", F.to_date("bucket"))
    if tables.read_if_present(spark, path) is None:
        tables.write_changed(dated(tick_jobs.stream_bars(spark, data_dir)), path, "trade_date", bar)
    events = clean_events(read_table(spark, data_dir, "ticks")).withColumn("bucket", trunc("MINUTE", F.col("ts")))
    too_late = F.timestamp_diff("MICROSECOND", F.col("ts"), F.col("recv_ts")) > tick_stream.BAR_MAX_DELAY_US
    late = minute_bars(events.where(too_late)).select(*bar, F.col("n_trades").alias("late_trades"))
    right = minute_bars(events.join(late.select(*bar), bar, "left_semi"))
    repaired = materialize(right.join(late, bar))
    tables.merge_rows(dated(repaired.drop("late_trades")), path, bar, "trade_date")
    return repaired.withColumn("status", F.when(F.col("late_trades") == F.col("n_trades"), "added").otherwise("changed"))


# ---------------------------------------------------------------- models
def _statistics(spark: SparkSession, data_dir: str, store: str, **fit_range: str) -> DataFrame:
    path = f"{store}/statistics"
    if tables.read_if_present(spark, path) is None:
        tables.store_statistics(norm_stats(spark, data_dir, **fit_range), path)
    return tables.load_statistics(spark, path)


def norm_fit_transform(spark: SparkSession, data_dir: str, fit_start="2019-01-01", fit_end="2022-12-31", store: str | None = None) -> DataFrame:
    """Default features scaled with stored statistics, which a new store takes from the training range."""
    stats = _statistics(spark, data_dir, store or new_folder(spark, "features"), fit_start=fit_start, fit_end=fit_end)
    return cross_section.apply_zscore(all_features(spark, data_dir), stats, FEATURES, KEYS)


def export_training_data(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Write the complete training rows by segment; returns the manifest stored beside them."""
    manifest = datasets.write_training_data(model_jobs.complete_rows(spark, data_dir), FEATURES, store or new_folder(spark, "training"))
    return manifest.drop("feature_names")


def update_predictions(spark: SparkSession, data_dir: str, last: str = "2024-06-30", store: str | None = None) -> DataFrame:
    """Replace the stored scores of dates after ``last`` by those of the stored linear model; returns them.

    A new store first takes the fitted model and feature statistics, which
    later runs reuse as they are.
    """
    store = store or new_folder(spark, "predictions")
    stats, path = _statistics(spark, data_dir, store), f"{store}/coefficients"
    if tables.read_if_present(spark, path) is None:
        tables.store_statistics(model_jobs.model_linear(spark, data_dir), path)
    coefs = {r["feature"]: r["coef"] for r in spark.read.parquet(path).collect()}
    new = F.col("trade_date") > F.lit(last).cast("date")
    feats = cross_section.apply_zscore(all_features(spark, data_dir).where(new), stats, FEATURES, KEYS).where(models.all_finite(FEATURES))
    scores = feats.select(*KEYS, models.score_linear(feats, coefs, FEATURES).alias("score"))
    tables.merge_rows(tables.by_year(scores), f"{store}/scores", KEYS, "year", replaces=new)
    return spark.read.parquet(f"{store}/scores").where(new).drop("year")


def update_labels(spark: SparkSession, data_dir: str, from_date: str = "2024-06-01", as_of: str = "2024-12-20", store: str | None = None) -> DataFrame:
    """Replace the stored labels after ``from_date`` by those whose horizon has passed by ``as_of``; returns them."""
    path = f"{store or new_folder(spark, 'labels')}/labels"
    found = labels.label_forward_return(panel(spark, data_dir).where(F.col("trade_date") <= F.lit(as_of).cast("date")))
    new = F.col("trade_date") > F.lit(from_date).cast("date")
    rows = found.where(new & F.col("label").isNotNull()).select(*KEYS, "label")
    tables.merge_rows(tables.by_year(rows), path, KEYS, "year", replaces=new)
    return spark.read.parquet(path).where(new).drop("year")


def online_signals(spark: SparkSession, data_dir: str, models=LIVE_MODELS, last: str = "2024-09-30", store: str | None = None) -> DataFrame:
    """Upsert the blended scores of live models after ``last`` into the stored signals; returns them."""
    path = f"{store or new_folder(spark, 'signals')}/signals"
    rows = signals.ensemble_average(read_table(spark, data_dir, "model_scores"), list(models), last)
    tables.merge_rows(tables.by_year(rows), path, KEYS, "year")
    return spark.read.parquet(path).where(F.col("trade_date") > F.lit(last).cast("date")).drop("year")
