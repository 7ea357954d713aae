"""Explicit schemas of the raw feeds and a reader that enforces them.

Reading with a declared schema (instead of inferring one) makes an unknown or
retyped column an error at the scan, keeps instrument codes as strings with
their leading zeros, and lets Parquet prune columns and push filters down.
Timestamps are naive exchange-local time (``TIMESTAMP_NTZ``).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_D = T.DoubleType()
_L = T.LongType()
_S = T.StringType()
_DT = T.DateType()
_TS = T.TimestampNTZType()


def _struct(*fields) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "listings": _struct(
        ("symbol", _S),
        ("exchange", _S),
        ("name", _S),
        ("board", _S),
        ("list_date", _DT),
        ("delist_date", _DT),
        ("status", _S),
        ("sector_code", T.IntegerType()),
        ("updated_at", _TS),
    ),
    "trade_days": _struct(("trade_date", _DT)),
    "daily_bars": _struct(
        ("symbol", _S),
        ("trade_date", _DT),
        ("open", T.DecimalType(10, 2)),
        ("high", T.DecimalType(10, 2)),
        ("low", T.DecimalType(10, 2)),
        ("close", T.DecimalType(10, 2)),
        ("volume", _L),
        ("amount", T.DecimalType(18, 2)),
        ("amplitude", T.DecimalType(8, 4)),
        ("change_percent", T.DecimalType(8, 4)),
        ("change_amount", T.DecimalType(10, 2)),
        ("turnover_rate", T.DecimalType(8, 4)),
        ("adj_close", _D),
        ("loaded_at", _TS),
    ),
    "ticks": _struct(
        ("tick_id", _L),
        ("instrument", _S),
        ("ts", _TS),
        ("recv_ts", _TS),
        ("kind", _S),
        ("side", _S),
        ("price", _D),
        ("size", _L),
        ("bid1", _D),
        ("ask1", _D),
        ("bid_size1", _L),
        ("ask_size1", _L),
    ),
    "book_snapshots": _struct(
        ("instrument", _S),
        ("ts", _TS),
        ("ask_px", T.ArrayType(_D)),
        ("ask_size", T.ArrayType(_L)),
        ("bid_px", T.ArrayType(_D)),
        ("bid_size", T.ArrayType(_L)),
    ),
    "pit_facts": _struct(
        ("symbol", _S),
        ("field", _S),
        ("period_end", _DT),
        ("published", _DT),
        ("value", _D),
    ),
    "index_spans": _struct(("index_code", _S), ("instrument", _S), ("start_date", _DT), ("end_date", _DT)),
    "index_weights": _struct(("index_code", _S), ("trade_date", _DT), ("instrument", _S), ("weight", _D)),
    "model_scores": _struct(
        ("model", _S), ("trade_date", _DT), ("instrument", _S), ("score", _D), ("made_at", _TS)
    ),
    "trade_orders": _struct(
        ("order_id", _L),
        ("portfolio", _S),
        ("instrument", _S),
        ("trade_date", _DT),
        ("direction", T.IntegerType()),
        ("amount", _D),
        ("start_time", _TS),
        ("end_time", _TS),
        ("submitted_at", _TS),
    ),
    "order_fills": _struct(
        ("fill_id", _L), ("order_id", _L), ("ts", _TS), ("price", _D), ("amount", _D), ("fee", _D)
    ),
}


def table_path(data_dir: str, name: str) -> str:
    """Location of a feed inside a data folder (``<dir>/<name>.parquet``)."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one feed from ``data_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))
