"""Fold bookkeeping for rolling retraining: due folds, per-horizon purged datasets, per-fold normalisation.

Folds are a handful of rows (broadcast); the per-fold statistics of the
normalisation come from running sums of per-date sums, the same trick as the
walk-forward fit, so no row is copied once per fold.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelforge.functions.arith import finite
from panelforge.operators.common import broadcast_if_small

INST = "instrument"
KEYS = [INST, "trade_date"]


def folds_due(folds: DataFrame, trained_until: str, now: str) -> DataFrame:
    """Folds whose test period has begun by ``now`` and starts after the latest trained fold.

    ``trained_until`` is the test start of the newest fold already trained;
    everything strictly later and no later than ``now`` is due, oldest first.
    """
    tests = folds.where(F.col("segment") == "test")
    due = tests.where((F.col("start_date") > F.lit(trained_until).cast("date")) & (F.col("start_date") <= F.lit(now).cast("date")))
    return folds.join(due.select("fold"), "fold", "left_semi").orderBy("fold", "segment")


def multi_horizon_folds(labels: dict[int, DataFrame], calendar: DataFrame, segments, leak: int = 2) -> DataFrame:
    """One purged dataset per label horizon, stacked with a ``horizon`` column.

    A training or validation row whose label looks ``h`` days ahead overlaps
    the next segment unless it ends ``h + leak`` trading days before that
    segment starts, so those last rows are dropped.  ``labels`` maps a horizon
    to its label table ``(instrument, trade_date, t, label)``.
    """
    cal = broadcast_if_small(calendar.select("trade_date", "t"))
    bounds = []
    for i, (name, start, end) in enumerate(segments):
        nxt = segments[i + 1][1] if i + 1 < len(segments) else None
        bounds.append((name, start, end, nxt))
    parts = []
    for h, lab in labels.items():
        for name, start, end, nxt in bounds:
            seg = lab.where(F.col("trade_date").between(F.lit(start).cast("date"), F.lit(end).cast("date")))
            if nxt is not None:
                first_next = cal.where(F.col("trade_date") >= F.lit(nxt).cast("date")).select(F.min("t")).scalar()
                seg = seg.where(F.col("t") <= first_next - (h + leak) - 1)
            parts.append(seg.select(F.lit(h).alias("horizon"), F.lit(name).alias("segment"), *KEYS, "label"))
    return reduce(DataFrame.unionByName, parts)


def rolling_normalize(rows: DataFrame, folds: DataFrame, features: list[str]) -> DataFrame:
    """Z-score each fold's test rows with the mean and std fitted on that fold's training dates.

    Per-date sums, sums of squares and counts are accumulated over dates (one
    row per date); a fold's statistics are the running totals at its training
    end.  Test rows are matched to their fold by date range (folds broadcast).
    """
    per_date = rows.groupBy("trade_date").agg(
        *[agg for f in features for agg in (
            F.sum(F.when(finite(f), F.col(f))).alias(f"s_{f}"),
            F.sum(F.when(finite(f), F.col(f) * F.col(f))).alias(f"q_{f}"),
            F.count(F.when(finite(f), F.lit(1))).alias(f"n_{f}"),
        )]
    )
    stat_cols = [c for c in per_date.columns if c != "trade_date"]
    w = Window.orderBy("trade_date").rowsBetween(Window.unboundedPreceding, 0)
    cum = per_date.select("trade_date", *[F.sum(c).over(w).alias(c) for c in stat_cols])
    train_end = folds.where(F.col("segment") == "train").select("fold", F.col("end_date").alias("train_end"))
    at_end = cum.join(broadcast_if_small(train_end), F.col("trade_date") <= F.col("train_end")).groupBy("fold").agg(
        F.max(F.struct("trade_date", *stat_cols)).alias("s")
    )
    stats = []
    for f in features:
        n, s, q = F.col(f"s.n_{f}"), F.col(f"s.s_{f}"), F.col(f"s.q_{f}")
        mean = s / n
        std = F.sqrt(F.greatest(q / n - mean * mean, F.lit(0.0)))
        stats += [mean.alias(f"m_{f}"), std.alias(f"d_{f}")]
    fold_stats = at_end.select("fold", *stats)
    tests = folds.where(F.col("segment") == "test").select("fold", "start_date", "end_date").join(fold_stats, "fold")
    j = rows.join(broadcast_if_small(tests), F.col("trade_date").between(F.col("start_date"), F.col("end_date")))
    scaled = [F.try_divide(F.col(f) - F.col(f"m_{f}"), F.col(f"d_{f}")).alias(f) for f in features]
    return j.select("fold", *KEYS, *scaled)
