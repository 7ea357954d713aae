"""Structured Streaming scorer: per-instrument bar state, features and a linear score for each new bar.

Adjusted daily bars arrive as files.  ``applyInPandasWithState`` keys the
stream by instrument and keeps, per instrument, the bars of the last
``2 x lookback`` calendar slots - the state is bounded by the formulas' look-back,
not by the history.  For every new bar it evaluates the default feature
formulas over the bars in state, scales them with stored training statistics
and applies stored linear coefficients.  A bar that arrives late but within
the kept slots is inserted and the features of it and of every later bar in
state are emitted again (the sink keeps the latest); a bar older than that is
left to the batch job.  Results equal the batch feature and scoring jobs.

Output goes through ``foreachBatch`` into an epoch-partitioned sink, so a
replayed micro-batch overwrites its own epoch; the checkpoint keeps offsets
and state, so a restarted query resumes without duplicates.
"""

from __future__ import annotations

import os

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout

from panelforge.streaming.ticks import read_sink, run_to_sink

INST = "instrument"
# Rows the default formulas look back (the 20-row standard deviation).
LOOKBACK = 20
EPS = 1e-12
FEATURES = ["ma5", "std20", "roc10", "vma5"]
BAR_SCHEMA = "instrument string, trade_date date, t int, adj_close double, adj_volume double"
STATE_SCHEMA = "first_t int, t array<int>, day array<int>, close array<double>, volume array<double>"
OUT_SCHEMA = (
    "instrument string, trade_date date, t int, ma5 double, std20 double, roc10 double, vma5 double, score double"
)
EPOCH = pd.Timestamp("1970-01-01")


def _div(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """IEEE division: ``x/0`` is a signed infinity, ``0/0`` and missing inputs are missing."""
    with np.errstate(all="ignore"):
        out = a / b
    zero = b == 0
    out = np.where(zero & (a > 0), np.inf, out)
    out = np.where(zero & (a < 0), -np.inf, out)
    out = np.where(zero & ((a == 0) | np.isnan(a)), np.nan, out)
    return np.where(np.isnan(a) | np.isnan(b), np.nan, out)


def _window_stats(values: np.ndarray, n: int):
    """Trailing mean and sample std over ``n`` slots of a dense slot series (NaN = no value)."""
    m = len(values)
    mean = np.full(m, np.nan)
    std = np.full(m, np.nan)
    for i in range(m):
        w = values[max(0, i - n + 1) : i + 1]
        w = w[~np.isnan(w)]
        if len(w):
            mean[i] = w.mean()
        if len(w) > 1:
            std[i] = w.std(ddof=1)
    return mean, std


def bar_features(close: np.ndarray, volume: np.ndarray, start_lag: np.ndarray) -> dict[str, np.ndarray]:
    """The default formulas over a dense run of slots.

    ``close`` and ``volume`` are indexed by slot (NaN where a slot has no
    value); ``start_lag`` tells, per slot, whether the slot ten rows back lies
    inside the instrument's history.
    """
    ma5, _ = _window_stats(close, 5)
    _, std20 = _window_stats(close, 20)
    vma5, _ = _window_stats(volume, 5)
    lag10 = np.full(len(close), np.nan)
    lag10[10:] = close[:-10]
    lag10 = np.where(start_lag, lag10, np.nan)
    return {
        "ma5": _div(ma5, close),
        "std20": _div(std20, close),
        "roc10": _div(lag10, close),
        "vma5": _div(vma5, volume + EPS),
    }


def linear_score(feats: dict[str, np.ndarray], stats: dict, coefs: dict) -> np.ndarray:
    """Stored z-scores then ``x . b``; missing unless every feature is finite."""
    total = np.zeros(len(next(iter(feats.values()))))
    ok = np.ones(len(total), dtype=bool)
    for f in FEATURES:
        x = feats[f]
        fin = np.isfinite(x)
        mean, std = stats.get(f, (None, None))
        z = x if (mean is None or std is None or std == 0) else (x - mean) / std
        ok &= fin
        total = total + np.where(fin, z, 0.0) * coefs[f]
    return np.where(ok, total, np.nan)


def _score_state(key, batches, state, stats: dict, coefs: dict, lookback: int):
    inst = key[0]
    new = pd.concat(list(batches), ignore_index=True)
    if state.exists:
        first_t, ts, days, closes, vols = state.get
        old = pd.DataFrame({"t": list(ts), "day": list(days), "adj_close": list(closes), "adj_volume": list(vols)})
        first_t = int(first_t)
    else:
        old = pd.DataFrame({"t": [], "day": [], "adj_close": [], "adj_volume": []})
        first_t = None
    new = new.assign(day=(pd.to_datetime(new["trade_date"]) - EPOCH).dt.days)[["t", "day", "adj_close", "adj_volume"]]
    kept_from = int(old["t"].min()) if len(old) else None
    if kept_from is not None and kept_from != first_t:
        # Too late to recompute from state: the windows reach slots already dropped.
        new = new[new["t"] >= kept_from + lookback - 1]
    if new.empty:
        return
    first_t = int(new["t"].min()) if first_t is None else min(first_t, int(new["t"].min()))
    bars = pd.concat([old, new], ignore_index=True).drop_duplicates("t", keep="last").sort_values("t")
    bars = bars.astype({"t": "int64", "day": "int64"})
    lo, hi = int(bars["t"].min()), int(bars["t"].max())
    slots = pd.RangeIndex(lo, hi + 1)
    dense = bars.set_index("t").reindex(slots)
    close = dense["adj_close"].to_numpy(dtype="float64")
    volume = dense["adj_volume"].to_numpy(dtype="float64")
    feats = bar_features(close, volume, slots.to_numpy() - 10 >= first_t)
    score = linear_score(feats, stats, coefs)
    emit = dense["day"].notna().to_numpy() & (slots.to_numpy() >= int(new["t"].min()))
    out = pd.DataFrame(
        {
            INST: inst,
            "trade_date": (EPOCH + pd.to_timedelta(dense["day"].to_numpy()[emit], unit="D")).date,
            "t": slots.to_numpy()[emit].astype("int32"),
            **{f: feats[f][emit] for f in FEATURES},
            "score": score[emit],
        }
    )
    keep = bars[bars["t"] > hi - 2 * lookback]
    state.update(
        (
            first_t,
            keep["t"].astype(int).tolist(),
            keep["day"].astype(int).tolist(),
            keep["adj_close"].astype(float).tolist(),
            keep["adj_volume"].astype(float).tolist(),
        )
    )
    yield out


def score_stream(bars: DataFrame, stats: dict, coefs: dict, lookback: int = LOOKBACK) -> DataFrame:
    """Streaming features and scores: one output row per new (or re-emitted) bar."""
    return bars.groupBy(INST).applyInPandasWithState(
        lambda key, pdfs, state: _score_state(key, pdfs, state, stats, coefs, lookback),
        OUT_SCHEMA,
        STATE_SCHEMA,
        "update",
        GroupStateTimeout.NoTimeout,
    )


def replay_by_period(bars: DataFrame, folder: str, files_per_period: int, period: str = "year") -> list[str]:
    """Land a stored bar table in ``folder`` one period at a time, oldest first.

    Each period is written by its own job into ``files_per_period`` files
    (hash-partitioned by instrument), so a file stream reading
    ``files_per_period`` files per trigger sees the history arrive period by
    period - the way a backfill of a live scorer replays it.
    """
    keyed = bars.withColumn("__p", F.date_trunc(period, "trade_date"))
    periods = [r["__p"] for r in keyed.select("__p").distinct().orderBy("__p").collect()]
    paths = []
    for i, p in enumerate(periods):
        path = os.path.join(folder, f"{i:06d}")
        keyed.where(F.col("__p") == F.lit(p)).drop("__p").repartition(files_per_period, INST).write.mode(
            "overwrite"
        ).parquet(path)
        paths.append(path)
    return paths


def stream_scores(
    spark: SparkSession, landing: str, root: str, stats: dict, coefs: dict, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Run the scorer over the bar files in ``landing`` and return the upserted score table."""
    reader = spark.readStream.schema(BAR_SCHEMA).option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = score_stream(reader.parquet(landing), stats, coefs)
    sink, ckpt = os.path.join(root, "scores"), os.path.join(root, "scores-checkpoint")
    run_to_sink(stream, sink, ckpt, mode="update")
    return read_sink(spark, sink, [INST, "trade_date"])
