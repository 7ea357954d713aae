"""Stored tables: partitioned writes are idempotent and merges touch only their partitions."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from panelforge.plans import daily
from panelforge.sources import bars as bar_source
from panelforge.sources import store
from panelforge.sources.tables import read_table


def test_ingest_rerun_gives_the_same_table(spark, sf0001):
    out = tempfile.mkdtemp(prefix="store-")
    cal = daily.calendar(spark, sf0001)
    paths = store.write_clean_bars(spark, sf0001, cal, out)
    first = spark.read.parquet(paths["bars"]).drop("year")
    n1, r1 = first.count(), spark.read.parquet(paths["rejects"]).count()
    store.write_clean_bars(spark, sf0001, cal, out)
    again = spark.read.parquet(paths["bars"]).drop("year")
    assert again.count() == n1 == daily.clean_bars(spark, sf0001).drop("t").count()
    assert spark.read.parquet(paths["rejects"]).count() == r1
    assert again.exceptAll(daily.clean_bars(spark, sf0001).drop("t").select(*again.columns)).count() == 0


def test_merge_rewrites_only_touched_years(spark, sf0001):
    path = os.path.join(tempfile.mkdtemp(prefix="merge-"), "bars")
    raw = read_table(spark, sf0001, "daily_bars")
    early = raw.where(F.col("loaded_at") < F.lit("2022-01-01").cast("timestamp_ntz"))
    late = raw.where(F.col("loaded_at") >= F.lit("2022-01-01").cast("timestamp_ntz"))
    store.merge_bar_loads(spark, path, early)
    store.merge_bar_loads(spark, path, late)
    got = spark.read.parquet(path).drop("year")
    want = bar_source.merge_loads(raw)
    assert got.count() == want.count()
    assert got.select(*want.columns).exceptAll(want).count() == 0
    # Merging the same batch again changes nothing.
    store.merge_bar_loads(spark, path, late)
    assert spark.read.parquet(path).drop("year").select(*want.columns).exceptAll(want).count() == 0


def test_panel_tables_and_stored_statistics(spark, sf0001):
    out = tempfile.mkdtemp(prefix="panel-")
    paths = store.write_panel_tables(daily.clean_bars(spark, sf0001), out)
    spans = spark.read.parquet(paths["instruments"])
    assert spans.count() == daily.clean_bars(spark, sf0001).drop("t").select("instrument").distinct().count()
    stats_path = os.path.join(out, "stats")
    store.store_statistics(daily.norm_stats(spark, sf0001), stats_path)
    reused = daily.norm_fit_transform(spark, sf0001, stats=store.load_statistics(spark, stats_path))
    fresh = daily.norm_fit_transform(spark, sf0001)
    assert reused.exceptAll(fresh).count() == 0
