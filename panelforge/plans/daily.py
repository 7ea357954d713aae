"""Daily-panel jobs: each reads the feeds from a data folder and returns a DataFrame.

The chain is staged bars -> clean bars -> calendar-aligned rows -> adjusted
panel.  Feature, label and indicator jobs all start from the adjusted panel,
so they inherit one hash partitioning by instrument and add no shuffle of
their own until a per-date step regroups by ``trade_date``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelforge.operators import cleaning, cross_section, factors, indicators, labels
from panelforge.operators.common import calendar_index
from panelforge.operators.universe import join_membership
from panelforge.sources import bars as bar_source
from panelforge.sources.tables import read_table

KEYS = ["instrument", "trade_date"]
FEATURES = ["ma5", "std20", "roc10", "vma5"]


def calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    return calendar_index(read_table(spark, data_dir, "trade_days"))


def staged_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "daily_bars")


def clean_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    return bar_source.clean_bars(staged_bars(spark, data_dir), calendar(spark, data_dir))


def aligned(spark: SparkSession, data_dir: str) -> DataFrame:
    cal = calendar(spark, data_dir)
    return cleaning.align_calendar(bar_source.clean_bars(staged_bars(spark, data_dir), cal), cal)


def panel(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.adjust_prices(aligned(spark, data_dir))


# ---------------------------------------------------------------- ingestion
def dedup_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """First loaded row per code and day, any code."""
    return bar_source.first_loaded_bars(staged_bars(spark, data_dir))


def reject_invalid_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged rows kept out of the clean table, with the first rule they fail."""
    return bar_source.rejected_bars(staged_bars(spark, data_dir), calendar(spark, data_dir))


# ---------------------------------------------------------------- panel
def align_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    return aligned(spark, data_dir)


def adjust_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    return panel(spark, data_dir)


def rebase_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.rebase_prices(panel(spark, data_dir))


def daily_change(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.daily_change(panel(spark, data_dir)).drop("t")


def impute_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.impute_bars(aligned(spark, data_dir))


def mask_suspended(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.mask_suspended(panel(spark, data_dir))


def trading_streak(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.trading_streak(aligned(spark, data_dir))


def basic_bar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.basic_bar_features(panel(spark, data_dir)).drop("t")


def repair_unit_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.repair_unit_errors(bar_source.latest_bars(staged_bars(spark, data_dir)))


def complete_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.complete_panel(bar_source.latest_bars(staged_bars(spark, data_dir)))


# ---------------------------------------------------------------- factors
def factor_candle(spark: SparkSession, data_dir: str) -> DataFrame:
    return factors.factor_candle(panel(spark, data_dir))


def factor_trend(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    return factors.factor_trend(panel(spark, data_dir), n)


def factor_range(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    return factors.factor_range(panel(spark, data_dir), n)


def factor_price_volume(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    return factors.factor_price_volume(panel(spark, data_dir), n)


def factor_up_down(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    return factors.factor_up_down(panel(spark, data_dir), n)


def factors_158(spark: SparkSession, data_dir: str) -> DataFrame:
    return factors.factors_158(panel(spark, data_dir))


def all_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The default formulas over every instrument and date (no universe, no range)."""
    return factors.compute_features(panel(spark, data_dir))


# ---------------------------------------------------------------- labels
def label_forward_return(spark: SparkSession, data_dir: str, h: int = 1) -> DataFrame:
    return labels.label_forward_return(panel(spark, data_dir), h).drop("t")


def label_excess_binary(spark: SparkSession, data_dir: str) -> DataFrame:
    return labels.label_excess_binary(labels.label_forward_return(panel(spark, data_dir)))


# ---------------------------------------------------------------- indicators
def ta_rsi(spark: SparkSession, data_dir: str, n: int = 14) -> DataFrame:
    return indicators.ta_rsi(panel(spark, data_dir), n)


def ta_macd(spark: SparkSession, data_dir: str) -> DataFrame:
    return indicators.ta_macd(panel(spark, data_dir))


def ta_bollinger(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    return indicators.ta_bollinger(panel(spark, data_dir), n)


def ta_stochastic(spark: SparkSession, data_dir: str) -> DataFrame:
    return indicators.ta_stochastic(panel(spark, data_dir))


def ta_cci(spark: SparkSession, data_dir: str) -> DataFrame:
    return indicators.ta_cci(panel(spark, data_dir))


def ta_volatility(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    return indicators.ta_volatility(panel(spark, data_dir), n)


def ta_volume_flow(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    return indicators.ta_volume_flow(panel(spark, data_dir), n)


# ---------------------------------------------------------------- cross-section
def cs_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    feats = cleaning.basic_bar_features(panel(spark, data_dir))
    return cross_section.cs_rank(feats, "ret", KEYS)


def cs_zscore(spark: SparkSession, data_dir: str) -> DataFrame:
    feats = cleaning.basic_bar_features(panel(spark, data_dir))
    return cross_section.cs_zscore(feats, "ret", KEYS)


def norm_stats(spark: SparkSession, data_dir: str, fit_start="2019-01-01", fit_end="2022-12-31") -> DataFrame:
    """Fitted mean / population std of the default features over the training range."""
    return cross_section.fit_zscore(all_features(spark, data_dir), FEATURES, fit_start, fit_end)


def norm_fit_transform(
    spark: SparkSession, data_dir: str, fit_start="2019-01-01", fit_end="2022-12-31", stats: DataFrame | None = None
) -> DataFrame:
    """Default features scaled with statistics fitted on the training range only.

    Pass ``stats`` (for example a stored statistics table) to reuse fitted
    values at inference instead of refitting.
    """
    feats = all_features(spark, data_dir)
    if stats is None:
        stats = cross_section.fit_zscore(feats, FEATURES, fit_start, fit_end)
    return cross_section.apply_zscore(feats, stats, FEATURES, KEYS)



# ---------------------------------------------------------------- the central feature query
# Rows of history the default formulas look back (the longest window).
FEATURE_LOOKBACK = 20


def features(
    spark: SparkSession,
    data_dir: str,
    start: str = "2024-01-01",
    end: str = "2024-12-31",
    index: str = "IDX300",
    formulas=None,
    lookback: int = FEATURE_LOOKBACK,
) -> DataFrame:
    """Named time-series formulas over an index universe and a closed date range.

    The read is widened by the formulas' look-back before the windows run
    (so windows see rows before ``start``), the results are trimmed to
    ``[start, end]``, and only then is index membership applied - the
    universe never shortens a time series.
    """
    cal = calendar(spark, data_dir)
    lo_t = cal.where(F.col("trade_date") >= F.lit(start).cast("date")).agg(F.min("t")).first()[0]
    p = panel(spark, data_dir)
    if lo_t is not None:
        p = p.where(F.col("t") >= lo_t - lookback)
    feats = factors.compute_features(p, formulas)
    narrow = feats.where(F.col("trade_date").between(F.lit(start).cast("date"), F.lit(end).cast("date")))
    members = join_membership(narrow, read_table(spark, data_dir, "index_spans"), index)
    return members.drop("t")


# ---------------------------------------------------------------- reference SQL (DuckDB)
# Independent statements of what the jobs above return, written against the
# raw feeds registered as views under their table names.  Tests compare each
# job with its statement.

# Trading calendar with 0-based positions.
CALENDAR_CTE = """
cal AS (
  SELECT trade_date, CAST(row_number() OVER (ORDER BY trade_date) - 1 AS INTEGER) AS t
  FROM (SELECT DISTINCT trade_date FROM trade_days WHERE trade_date IS NOT NULL)
)"""

# Newest load per (symbol, trade_date) of six-digit codes, with the prefixed instrument.
# Loads with equal loaded_at are ordered by their values (greatest first, NULL last).
LATEST_BARS_CTE = """
latest AS (
  SELECT CASE WHEN substr(symbol, 1, 1) = '6' THEN 'SH'
              WHEN substr(symbol, 1, 1) IN ('0', '3') THEN 'SZ'
              WHEN substr(symbol, 1, 1) IN ('4', '8') THEN 'BJ' END || symbol AS instrument,
         * EXCLUDE (rn)
  FROM (
    SELECT *, row_number() OVER (
      PARTITION BY symbol, trade_date
      ORDER BY loaded_at DESC, open DESC NULLS LAST, high DESC NULLS LAST, low DESC NULLS LAST,
               close DESC NULLS LAST, volume DESC NULLS LAST, amount DESC NULLS LAST, amplitude DESC NULLS LAST,
               change_percent DESC NULLS LAST, change_amount DESC NULLS LAST, turnover_rate DESC NULLS LAST,
               adj_close DESC NULLS LAST) AS rn
    FROM daily_bars WHERE regexp_full_match(symbol, '[0-9]{6}')
  ) WHERE rn = 1
)"""

# Clean bars: valid newest loads on trading days, factor carried forward.
CLEAN_BARS_CTE = (
    CALENDAR_CTE
    + ","
    + LATEST_BARS_CTE
    + """,
valid AS (
  SELECT l.instrument, l.trade_date, c.t,
         CAST(open AS DOUBLE) AS open, CAST(high AS DOUBLE) AS high, CAST(low AS DOUBLE) AS low,
         CAST(close AS DOUBLE) AS close, CAST(volume AS DOUBLE) AS volume, CAST(amount AS DOUBLE) AS amount,
         CAST(turnover_rate AS DOUBLE) AS turnover_rate,
         CASE WHEN close <> 0 THEN adj_close / CAST(close AS DOUBLE) END AS raw_factor
  FROM latest l JOIN cal c ON c.trade_date = l.trade_date
  WHERE open IS NOT NULL AND high IS NOT NULL AND low IS NOT NULL AND close IS NOT NULL AND volume IS NOT NULL
    AND open > 0 AND high > 0 AND low > 0 AND close > 0
    AND high >= open AND high >= close AND high >= low AND low <= open AND low <= close
    AND coalesce(amplitude, 0) <= 50
),
clean AS (
  SELECT * EXCLUDE (raw_factor),
         last_value(raw_factor IGNORE NULLS) OVER (
           PARTITION BY instrument ORDER BY trade_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS factor
  FROM valid
)"""
)

# Calendar-aligned rows and the adjusted panel.
PANEL_CTE = (
    CLEAN_BARS_CTE
    + """,
bounds AS (SELECT instrument, min(t) AS lo, max(t) AS hi FROM clean GROUP BY instrument),
aligned AS (
  SELECT b.instrument, c.trade_date, c.t, k.open, k.high, k.low, k.close, k.volume, k.amount, k.factor,
         k.instrument IS NULL AS filled
  FROM bounds b JOIN cal c ON c.t BETWEEN b.lo AND b.hi
  LEFT JOIN clean k ON k.instrument = b.instrument AND k.t = c.t
),
adj AS (
  SELECT *, last_value(factor IGNORE NULLS) OVER (
    PARTITION BY instrument ORDER BY t ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS f
  FROM aligned
),
panel AS (
  SELECT instrument, trade_date, t, open * f AS adj_open, high * f AS adj_high, low * f AS adj_low,
         close * f AS adj_close,
         CASE WHEN f = 0 AND volume = 0 THEN NULL ELSE volume / f END AS adj_volume,
         CASE WHEN volume > 0 THEN amount / volume * f END AS vwap, f
  FROM adj
)"""
)

FIRST_LOADED_BARS_SQL = """
SELECT symbol, trade_date, CAST(open AS DOUBLE) AS open, CAST(high AS DOUBLE) AS high, CAST(low AS DOUBLE) AS low,
       CAST(close AS DOUBLE) AS close, volume, loaded_at
FROM (
  SELECT *, row_number() OVER (
    PARTITION BY symbol, trade_date
    ORDER BY loaded_at, open NULLS FIRST, high NULLS FIRST, low NULLS FIRST, close NULLS FIRST, volume NULLS FIRST) AS rn
  FROM daily_bars)
WHERE rn = 1
"""

CLEAN_BARS_SQL = (
    "WITH"
    + CLEAN_BARS_CTE
    + """
SELECT instrument, trade_date, open, high, low, close, volume, amount, turnover_rate, factor FROM clean
"""
)

ALIGNED_BARS_SQL = "WITH" + PANEL_CTE + "\nSELECT instrument, trade_date, t, open, high, low, close, volume, amount, factor, filled FROM aligned\n"

ADJUSTED_PANEL_SQL = "WITH" + PANEL_CTE + "\nSELECT * FROM panel\n"

DAILY_CHANGE_SQL = (
    "WITH"
    + PANEL_CTE
    + """,
carried AS (
  SELECT instrument, trade_date, t, last_value(adj_close IGNORE NULLS) OVER (
    PARTITION BY instrument ORDER BY t ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cf
  FROM panel
)
SELECT instrument, trade_date, cf / lag(cf) OVER (PARTITION BY instrument ORDER BY t) - 1 AS change FROM carried
"""
)

FORWARD_RETURN_LABEL_SQL = (
    "WITH"
    + PANEL_CTE
    + """
SELECT instrument, trade_date,
       lead(adj_close, 2) OVER (PARTITION BY instrument ORDER BY t)
         / lead(adj_close, 1) OVER (PARTITION BY instrument ORDER BY t) - 1 AS label
FROM panel
"""
)

# Default feature formulas over the IDX300 universe in 2024.
INDEX_FEATURES_SQL = (
    "WITH"
    + PANEL_CTE
    + """,
feats AS (
  SELECT instrument, trade_date,
    avg(adj_close) OVER (PARTITION BY instrument ORDER BY t ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) / adj_close AS ma5,
    stddev_samp(adj_close) OVER (PARTITION BY instrument ORDER BY t ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) / adj_close AS std20,
    lag(adj_close, 10) OVER (PARTITION BY instrument ORDER BY t) / adj_close AS roc10,
    avg(adj_volume) OVER (PARTITION BY instrument ORDER BY t ROWS BETWEEN 4 PRECEDING AND CURRENT ROW)
      / (adj_volume + 1e-12) AS vma5
  FROM panel
)
SELECT * FROM feats
WHERE trade_date BETWEEN DATE '2024-01-01' AND DATE '2024-12-31'
  AND EXISTS (SELECT 1 FROM index_spans s WHERE s.index_code = 'IDX300' AND s.instrument = feats.instrument
              AND feats.trade_date BETWEEN s.start_date AND s.end_date)
"""
)
