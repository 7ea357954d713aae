"""Shared fixtures: one local Spark session, the table folders, DuckDB views.

The folder holding ``sf0.001``, ``sf0.01`` and ``sf0.1`` comes from the
``TEST_DATA_DIR`` environment variable.
"""

from __future__ import annotations

import datetime
import math
import os
import tempfile

import pandas as pd
import pytest
from pyspark.sql import SparkSession

TABLES = [
    "listings",
    "trade_days",
    "daily_bars",
    "ticks",
    "book_snapshots",
    "pit_facts",
    "index_spans",
    "index_weights",
    "model_scores",
    "trade_orders",
    "order_fills",
]


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="panelforge-test-")
    session = (
        SparkSession.builder.master("local[*]")
        .appName("panelforge-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if session.sparkContext.getCheckpointDir() is None:
        session.sparkContext.setCheckpointDir(os.path.join(scratch, "checkpoints"))
    yield session


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    return os.path.join(data_root(), "odd")


def duck_for(folder: str):
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _same(a, b, rtol: float, atol: float) -> bool:
    na = a is None or (isinstance(a, float) and math.isnan(a)) or a is pd.NaT
    nb = b is None or (isinstance(b, float) and math.isnan(b)) or b is pd.NaT
    if na or nb:
        return na and nb
    if isinstance(a, float) or isinstance(b, float):
        a, b = float(a), float(b)
        if math.isinf(a) or math.isinf(b):
            return a == b
        return abs(a - b) <= atol + rtol * abs(b)
    return a == b


def assert_frames_match(got: pd.DataFrame, want: pd.DataFrame, keys: list[str], rtol=1e-9, atol=1e-10) -> None:
    """Same rows (matched on ``keys``) and values within tolerance; NULL and NaN are both missing."""
    assert list(got.columns) == list(want.columns), (list(got.columns), list(want.columns))
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    g = got.sort_values(keys, kind="mergesort").reset_index(drop=True)
    w = want.sort_values(keys, kind="mergesort").reset_index(drop=True)
    bad = []
    for c in got.columns:
        for i, (x, y) in enumerate(zip(g[c].tolist(), w[c].tolist())):
            if not _same(_norm(x), _norm(y), rtol, atol):
                bad.append((c, i, x, y, {k: g.at[i, k] for k in keys}))
                break
    assert not bad, f"mismatches: {bad[:5]}"


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, datetime.datetime):
        return v if (v.hour, v.minute, v.second, v.microsecond) != (0, 0, 0, 0) else v.date()
    if isinstance(v, datetime.date):
        return v
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            return v.item()
        except (ValueError, AttributeError):
            return v
    return v
