"""Jobs that keep stored tables: what they write, and that a second run changes no file."""

from __future__ import annotations

import glob
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from panelforge.plans import daily, store
from panelforge.sources import store as tables
from tests.feeds import bar, day, moment, trade_days, write_feeds

CUTOFF = "2024-07-01 00:00:00"


def files(folder: str) -> dict[str, float]:
    return {p: os.path.getmtime(p) for p in glob.glob(f"{folder}/**/*.parquet", recursive=True)}


def rows(df) -> set[tuple]:
    found = [tuple(r) for r in df.collect()]
    assert len(found) == len(set(found))
    return set(found)


@pytest.fixture()
def folder():
    return tempfile.mkdtemp(prefix="store-")


def test_write_changed_leaves_equal_partitions_alone(spark, folder):
    path, make = f"{folder}/t", lambda data: spark.createDataFrame(data, "k int, v double, w double, part string")
    first = [(1, 1.0, None, "a"), (2, float("nan"), 2.0, "b"), (3, None, 1.0, "c")]
    assert tables.write_changed(make(first), path, "part", ["k"]) == ["a", "b", "c"]
    before = files(path)
    assert tables.write_changed(make(first[::-1]), path, "part", ["k"]) == [] and files(path) == before
    # A value that moves to another column is a change; a partition without rows disappears.
    assert tables.write_changed(make([(1, None, 1.0, "a"), *first[1:]]), path, "part", ["k"]) == ["a"]
    assert {p: t for p, t in files(path).items() if "part=a" not in p} == {p: t for p, t in before.items() if "part=a" not in p}
    assert tables.write_changed(make(first[:2]), path, "part", ["k"]) == ["a", "c"]
    assert {r["part"] for r in spark.read.parquet(path).collect()} == {"a", "b"}


def test_merge_rows_upserts_and_replaces_a_range(spark, folder):
    path, make = f"{folder}/t", lambda data: spark.createDataFrame(data, "k int, v int, part int")
    tables.merge_rows(make([(1, 1, 0), (2, 2, 0), (3, 3, 1), (9, 9, 2)]), path, ["k"], "part")
    before = files(f"{path}/part=2")
    assert tables.merge_rows(make([(2, 20, 0), (4, 4, 0)]), path, ["k"], "part") == ["0"]
    assert tables.merge_rows(make([(3, 30, 1)]), path, ["k"], "part", replaces=F.col("k").isin(3, 4)) == ["0", "1"]
    assert rows(spark.read.parquet(path)) == {(1, 1, 0), (2, 20, 0), (3, 30, 1), (9, 9, 2)} and files(f"{path}/part=2") == before
    assert tables.merge_rows(make([]), path, ["k"], "part", replaces=F.col("k") == 9) == ["2"]
    assert {r["k"] for r in spark.read.parquet(path).collect()} == {1, 2, 3}


@pytest.fixture(scope="module")
def bars_dir(spark):
    """Two years of one stock with a restatement, a stock that starts in the new batch, one rejected bar."""
    days = [*trade_days("2023-12-25", 5), *trade_days("2024-06-24", 8)]
    old = [bar("600001", d, 10 + i) for i, d in enumerate(days[:10])]
    new = [
        bar("600001", days[8], 99, "2024-07-05"), *(bar("600001", d, 30, "2024-07-05") for d in days[10:]),
        bar("000002", days[11], 5, "2024-07-05"), bar("000002", days[12], -5, "2024-07-05"), bar("x", days[12], 5, "2024-07-05"),
    ]
    return write_feeds(spark, daily_bars=old + new, trade_days=[{"trade_date": d} for d in days]), days


def test_append_panel(spark, folder, bars_dir):
    path, days = bars_dir
    found = store.append_panel(spark, path, store=folder)
    assert {(r["instrument"], r["trade_date"], r["close"]) for r in found.collect()} == {("SH600001", d, 30.0) for d in days[10:]} | {("SZ000002", days[11], 5.0), ("SZ000002", days[12], -5.0)}
    assert spark.read.parquet(f"{folder}/bars").count() == 15
    assert rows(spark.read.parquet(f"{folder}/instruments")) == {("SH600001", days[0], days[12], 13), ("SZ000002", days[11], days[12], 2)}
    assert spark.read.parquet(f"{folder}/calendar").count() == 13
    before = files(folder)
    assert store.append_panel(spark, path, store=folder).count() == 0 and files(folder) == before


def test_refresh_panel(spark, folder, bars_dir):
    path, days = bars_dir
    found = store.refresh_panel(spark, path, store=folder)
    # The stored panel ends on 2024-06-28; a restated bar, three new days and a new stock follow.
    assert rows(found) == {("SH600001", 2024, 3, 0, 1, days[8]), ("SZ000002", 2024, 1, 0, 0, days[11])}
    stored = spark.read.parquet(f"{folder}/panel").drop("year")
    fresh = daily.panel(spark, path)
    assert stored.count() == fresh.count() == 14 and fresh.exceptAll(stored.select(fresh.columns)).count() == 0
    assert {r["reason"] for r in spark.read.parquet(f"{folder}/rejects").collect()} == {"bad_symbol", "superseded", "non_positive_price"}
    before = files(folder)
    assert store.refresh_panel(spark, path, store=folder).count() == 0 and files(folder) == before


def test_refresh_panel_leaves_other_years_alone(spark, folder, bars_dir):
    path, days = bars_dir
    store.refresh_panel(spark, path, cutoff="2099-01-01 00:00:00", store=folder)
    before = files(f"{folder}/panel/year=2023")
    more = [r.asDict() for r in spark.read.parquet(f"{path}/daily_bars.parquet").collect()] + [bar("600001", days[12], 31, "2024-07-09")]
    changed = write_feeds(spark, daily_bars=more, trade_days=[{"trade_date": d} for d in days])
    assert rows(store.refresh_panel(spark, changed, store=folder)) == {("SH600001", 2024, 0, 0, 1, days[12])}
    assert before and files(f"{folder}/panel/year=2023") == before


def test_clean_bars_upserts_and_spans_are_stored_once(spark, folder, bars_dir):
    path, days = bars_dir
    for job, n in ((store.ingest_daily_bars, 14), (store.upsert_bars, 15), (store.write_panel, 2)):
        home = f"{folder}/{job.__name__}"
        assert job(spark, path, store=home).count() == n
        before = files(home)
        assert job(spark, path, store=home).count() == n and files(home) == before and before


def test_facts_are_appended_once(spark, folder):
    fact = {"symbol": "600001", "field": "eps_q", "period_end": day("2023-03-31"), "value": 1.0}
    given = [fact, fact, fact | {"published": day("2023-05-15")}, fact | {"value": None}, fact | {"symbol": "60001x"}]
    path = write_feeds(spark, pit_facts=given)
    expected = [("SH600001", "eps_q", 202301, day("2023-05-15"), None)] + [("SH600001", "eps_q", 202301, day("2023-05-15"), 1.0)] * 2
    for _ in range(2):
        assert sorted(map(tuple, store.ingest_pit(spark, path, store=folder).collect()), key=str) == sorted(expected, key=str)
    later = write_feeds(spark, pit_facts=[fact, fact | {"value": 2.0}])
    assert store.ingest_pit(spark, later, store=folder).count() == 4


def tick(i: int, ts: str, recv: str | None = None, price: float = 10.0, **other) -> dict:
    return {"tick_id": i, "instrument": "SH600001", "ts": moment(ts), "recv_ts": moment(recv or ts), "kind": "T", "side": "B", "price": price, "size": 100} | other


def test_events_survive_restarts_and_replays(spark, folder):
    path = write_feeds(spark, ticks=[tick(1, "2024-12-02T10:00:05"), tick(2, "2024-12-02T12:00:00"), tick(3, "2024-12-02T14:00:00", "2024-12-02T14:02:00")])
    assert store.ingest_ticks(spark, path, store=folder).count() == 2
    before = files(f"{folder}/events")
    assert store.ingest_ticks(spark, path, store=folder).count() == 2 and files(f"{folder}/events") == before
    more = spark.createDataFrame([tuple(tick(i, *at).get(c) for c in spark.read.parquet(f"{path}/ticks.parquet").columns) for i, at in ((1, ["2024-12-02T10:00:05", "2024-12-02T10:09:00"]), (7, ["2024-12-03T10:00:00"]))], spark.read.parquet(f"{path}/ticks.parquet").schema)
    more.write.mode("append").parquet(f"{path}/ticks.parquet")
    found = {r["tick_id"]: r["late"] for r in store.ingest_ticks(spark, path, store=folder).collect()}
    assert found == {1: False, 3: True, 7: False}


def test_stored_models_labels_signals_and_training_rows(spark, folder, sf0001):
    """On whole tables: later runs reuse what is stored and replace only their range."""
    scores = store.update_predictions(spark, sf0001, store=f"{folder}/p")
    assert scores.count() > 0 and scores.agg(F.min("trade_date")).first()[0] > day("2024-06-30")
    before = files(f"{folder}/p")
    again = store.update_predictions(spark, sf0001, last="2024-09-30", store=f"{folder}/p")
    assert files(f"{folder}/p") == before and again.count() == scores.where("trade_date > '2024-09-30'").count()
    for job in (store.update_labels, store.online_signals, store.export_training_data, store.norm_fit_transform):
        home = f"{folder}/{job.__name__}"
        first = job(spark, sf0001, store=home).count()
        before = files(home)
        assert job(spark, sf0001, store=home).count() == first > 0 and files(home) == before and before
    manifest = {r["segment"]: r["n_rows"] for r in spark.read.parquet(f"{folder}/export_training_data/manifest").collect()}
    written = spark.read.parquet(f"{folder}/export_training_data/rows").groupBy("segment").count()
    assert manifest == {r["segment"]: r["count"] for r in written.collect()}
