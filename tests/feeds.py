"""Small made-up feeds, written as the tables that jobs read."""

from __future__ import annotations

import datetime
import tempfile

from panelforge.sources.tables import SCHEMAS, table_path

DAY = datetime.timedelta(days=1)


def day(text: str) -> datetime.date:
    return datetime.date.fromisoformat(text)


def moment(text: str) -> datetime.datetime:
    return datetime.datetime.fromisoformat(text)


def trade_days(start: str, n: int) -> list[datetime.date]:
    """``n`` weekdays from ``start`` on."""
    days, at = [], day(start)
    while len(days) < n:
        if at.weekday() < 5:
            days.append(at)
        at += DAY
    return days


def bar(symbol: str, date: datetime.date, close: float, loaded: str | None = None, volume: int = 1000, **other) -> dict:
    """A valid staged bar whose four prices are all ``close``, unless ``other`` says otherwise."""
    loaded_at = moment(loaded) if loaded else datetime.datetime.combine(date + DAY, datetime.time())
    values = {"open": close, "high": close, "low": close, "close": close, "adj_close": close, "amount": None if close is None else close * volume}
    return {"symbol": symbol, "trade_date": date, "volume": volume, "amplitude": 1, "change_percent": 0, "change_amount": 0, "turnover_rate": 1, "loaded_at": loaded_at, **values, **other}


def write_feeds(spark, folder: str | None = None, **tables: list[dict]) -> str:
    """Write each table, given as a list of rows, with its declared schema; missing columns are NULL."""
    from decimal import Decimal

    folder = folder or tempfile.mkdtemp(prefix="feeds-")
    for name, rows in tables.items():
        fields = SCHEMAS[name].fields
        cast = lambda v, t: None if v is None else Decimal(str(v)) if t.typeName() == "decimal" else float(v) if t.typeName() == "double" else v
        data = [tuple(cast(r.get(f.name), f.dataType) for f in fields) for r in rows]
        spark.createDataFrame(data, SCHEMAS[name]).write.mode("overwrite").parquet(table_path(folder, name))
    return folder
