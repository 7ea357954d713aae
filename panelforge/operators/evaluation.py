"""Model evaluation beyond daily IC: rank autocorrelation, drift between periods, stitching, importance, dispersion.

Per-date statistics group by date (a cross-section, bounded by the number of
instruments); per-instrument lags partition by (model, instrument), bounded
by one history.  Fold coefficient tables are a few rows and are broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelforge.functions.arith import finite
from panelforge.functions.ranks import average_rank
from panelforge.operators.common import broadcast_if_small
from panelforge.operators.models import all_finite, fold_score
from panelforge.operators.signals import pearson, valid_scores

INST = "instrument"
DAY = ["model", "trade_date"]


def signal_rank_autocorr(scores: DataFrame, lag: int = 1) -> DataFrame:
    """Per model and date, the correlation of today's score ranks with the ranks of each instrument's own earlier score.

    The earlier score is ``lag`` rows back in the instrument's own series of
    scored days (not ``lag`` calendar days), so a missed day does not break
    the pair.
    """
    s = valid_scores(scores)
    prev = F.lag("score", lag).over(Window.partitionBy("model", INST).orderBy("trade_date"))
    pairs = s.select(*DAY, INST, "score", prev.alias("prev_score")).where(F.col("prev_score").isNotNull())
    ranked = pairs.select(*DAY, average_rank("score", DAY).alias("a"), average_rank("prev_score", DAY).alias("b"))
    out = ranked.groupBy(*DAY).agg(pearson(F.col("a"), F.col("b")).alias("rank_autocorr"), F.count(F.lit(1)).alias("n"))
    return out.where(F.col("n") >= 2).select(*DAY, "rank_autocorr")


def period_similarity(rows: DataFrame, coefs: DataFrame, names: list[str]) -> DataFrame:
    """Daily rank IC of every period's model on every date outside its training range.

    ``coefs`` holds one row per period (``fold``, ``train_end``,
    ``b_<feature>``); each row of ``rows`` is scored by every period's model
    and dates up to the period's training end are masked.  The result is the
    drift table (period x date) used to weight periods by similarity.
    """
    ok = rows.where(all_finite(names) & finite("label"))
    scored = ok.join(broadcast_if_small(coefs), F.col("trade_date") > F.col("train_end"))
    s = scored.select("fold", "trade_date", INST, fold_score(names).alias("score"), "label")
    part = ["fold", "trade_date"]
    ranked = s.select(*part, average_rank("score", part).alias("rs"), average_rank("label", part).alias("rl"))
    out = ranked.groupBy(*part).agg(pearson(F.col("rs"), F.col("rl")).alias("rank_ic"), F.count(F.lit(1)).alias("n"))
    return out.where(F.col("n") >= 2)


def stitch_predictions(preds: DataFrame, keys=("model", INST, "trade_date"), start: str = "fold_start") -> DataFrame:
    """Union of fold outputs with one row per key: the fold that started latest wins a duplicate.

    ``max_by`` over (start, fold) is a map-side aggregate, so duplicates
    collapse before the shuffle.
    """
    k = list(keys)
    agg = preds.groupBy(*k).agg(F.max_by(F.struct("score", "fold"), F.struct(start, "fold")).alias("s"))
    return agg.select(*k, F.col("s.score").alias("score"), F.col("s.fold").alias("fold"))


def run_dispersion(metrics: DataFrame, run: str = "run") -> DataFrame:
    """Mean, sample std and mean/std of every risk metric across runs.

    ``metrics`` is wide, one row per run; its numeric columns are the metrics.
    """
    names = [c for c, t in metrics.dtypes if c != run and t in ("double", "float", "int", "bigint")]
    pairs = ", ".join(f"'{c}', CAST(`{c}` AS DOUBLE)" for c in names)
    long = metrics.selectExpr(f"`{run}`", f"stack({len(names)}, {pairs}) AS (metric, value)")
    g = long.groupBy("metric").agg(F.avg("value").alias("mean"), F.stddev_samp("value").alias("std"), F.count("value").alias("n_runs"))
    return g.select("metric", "mean", "std", F.try_divide(F.col("mean"), F.col("std")).alias("mean_over_std"), "n_runs")


def permutation_importance(rows: DataFrame, coefs: dict[str, float], names: list[str], repeats: int = 3, seed: int = 7) -> DataFrame:
    """Increase of the squared error of a linear model when one feature is shuffled within each date.

    The shuffle is a seeded hash order: within (date, feature, repeat) every
    row takes the value of the row whose hash rank equals its own position,
    a join on (date, feature, repeat, position) - no data goes to the driver.
    Output per feature: mean and std of the loss increase over ``repeats``,
    and their ratio.
    """
    ok = rows.where(all_finite(names) & finite("label"))
    score = sum((F.col(n) * float(coefs[n]) for n in names), F.lit(0.0))
    base = ok.select("trade_date", INST, (F.col("label") - score).alias("e"), *names)
    long = base.select(
        "trade_date", INST, "e",
        F.explode(F.array(*[F.struct(F.lit(n).alias("feature"), F.col(n).alias("x")) for n in names])).alias("f"),
    ).select("trade_date", INST, "e", "f.feature", "f.x").withColumn("rep", F.explode(F.sequence(F.lit(0), F.lit(repeats - 1))))
    grp = ["trade_date", "feature", "rep"]
    pos = F.row_number().over(Window.partitionBy(*grp).orderBy(INST))
    hashed = F.row_number().over(Window.partitionBy(*grp).orderBy(F.xxhash64(F.lit(seed), "rep", "feature", INST), INST))
    staged = long.select(*grp, INST, "e", "x", pos.alias("pos"), hashed.alias("hpos"))
    donor = staged.select(*grp, F.col("hpos").alias("pos"), F.col("x").alias("x_perm"))
    j = staged.join(donor, [*grp, "pos"])
    coef = F.coalesce(*[F.when(F.col("feature") == n, F.lit(float(coefs[n]))) for n in names])
    delta = coef * (F.col("x_perm") - F.col("x"))
    per_rep = j.groupBy("feature", "rep").agg((F.avg((F.col("e") - delta) ** 2) - F.avg(F.col("e") ** 2)).alias("increase"))
    g = per_rep.groupBy("feature").agg(F.avg("increase").alias("mean_increase"), F.stddev_samp("increase").alias("std_increase"))
    return g.select("feature", "mean_increase", "std_increase", F.try_divide(F.col("mean_increase"), F.col("std_increase")).alias("importance"))
