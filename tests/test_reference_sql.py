"""Each job against its reference SQL statement, evaluated by DuckDB on the same tables."""

from __future__ import annotations

import pytest

from panelforge.plans import daily, store
from tests.conftest import assert_frames_match, duck_for

CASES = [
    ("dedup_bars", daily.dedup_bars, daily.FIRST_LOADED_BARS_SQL, ["symbol", "trade_date"]),
    ("ingest_daily_bars", store.ingest_daily_bars, daily.CLEAN_BARS_SQL, ["instrument", "trade_date"]),
    ("align_calendar", daily.align_calendar, daily.ALIGNED_BARS_SQL, ["instrument", "trade_date"]),
    ("adjust_prices", daily.adjust_prices, daily.ADJUSTED_PANEL_SQL, ["instrument", "trade_date"]),
    ("daily_change", daily.daily_change, daily.DAILY_CHANGE_SQL, ["instrument", "trade_date"]),
    ("label_forward_return", daily.label_forward_return, daily.FORWARD_RETURN_LABEL_SQL, ["instrument", "trade_date"]),
    ("features", daily.features, daily.INDEX_FEATURES_SQL, ["instrument", "trade_date"]),
]


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
@pytest.mark.parametrize("name,job,sql,keys", CASES, ids=[c[0] for c in CASES])
def test_job_matches_reference_sql(spark, request, folder, name, job, sql, keys):
    path = request.getfixturevalue(folder)
    got = job(spark, path).toPandas()
    want = duck_for(path).sql(sql).df()
    assert_frames_match(got, want, keys)
