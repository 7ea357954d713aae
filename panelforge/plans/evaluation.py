"""Model-evaluation and retraining jobs: constrained fits, batch scoring, drift, stitching, importance, folds.

All jobs start from the default features normalised with training-range
statistics and the forward-return label, as the other model jobs do.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelforge.operators import ensemble, evaluation, folds, models, processors
from panelforge.operators.calendars import rolling_folds as fold_table
from panelforge.operators.common import broadcast_if_small
from panelforge.operators.cross_section import cs_rank
from panelforge.operators.labels import label_forward_return
from panelforge.operators.signals import SEGMENTS
from panelforge.plans.daily import FEATURES, all_features, calendar, norm_fit_transform, panel
from panelforge.plans.models import complete_rows, _labels, _segment
from panelforge.plans.signals import risk_summary
from panelforge.sources.tables import read_table

INST = "instrument"
KEYS = [INST, "trade_date"]
HORIZONS = (1, 5, 10, 20)


def _features_with_label(spark: SparkSession, data_dir: str) -> DataFrame:
    return norm_fit_transform(spark, data_dir).join(_labels(spark, data_dir).select(*KEYS, "label"), KEYS, "left")


def _linear_coefs(spark: SparkSession, data_dir: str) -> dict[str, float]:
    fitted = models.fit_least_squares(_segment(complete_rows(spark, data_dir), "train"), FEATURES).collect()
    return {r.feature: r.coef for r in fitted}


def model_nnls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least squares with non-negative coefficients on the train segment."""
    return models.fit_nnls(_segment(complete_rows(spark, data_dir), "train"), FEATURES)


def score_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of the linear model on the test segment, beside the raw (unnormalised) forward-return label."""
    coefs = _linear_coefs(spark, data_dir)
    rows = _segment(_features_with_label(spark, data_dir), "test").where(models.all_finite(FEATURES))
    return rows.select(*KEYS, models.score_linear(rows, coefs, FEATURES).alias("score"), "label")


def _fold_coefs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    feats = _features_with_label(spark, data_dir)
    return feats, models.fold_coefficients(feats, fold_table(calendar(spark, data_dir)), FEATURES)


def stitch_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Walk-forward models each scoring from their test start onward; per date the latest-started model wins."""
    feats, coefs = _fold_coefs(spark, data_dir)
    starts = fold_table(calendar(spark, data_dir)).where(F.col("segment") == "test").select("fold", F.col("start_date").alias("fold_start"))
    live = broadcast_if_small(coefs.join(starts, "fold"))
    rows = feats.where(models.all_finite(FEATURES)).join(live, F.col("trade_date") >= F.col("fold_start"))
    preds = rows.select(F.lit("linear_walk_forward").alias("model"), "fold", "fold_start", *KEYS, models.fold_score(FEATURES).alias("score"))
    return evaluation.stitch_predictions(preds)


def period_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    feats, coefs = _fold_coefs(spark, data_dir)
    return evaluation.period_similarity(feats, coefs, FEATURES)


def signal_rank_autocorr(spark: SparkSession, data_dir: str, lag: int = 1) -> DataFrame:
    return evaluation.signal_rank_autocorr(read_table(spark, data_dir, "model_scores"), lag)


def run_dispersion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spread of the long-short risk metrics across the research models (one run per model)."""
    return evaluation.run_dispersion(risk_summary(spark, data_dir), run="model")


def permutation_importance(spark: SparkSession, data_dir: str, repeats: int = 3) -> DataFrame:
    """Loss increase of the linear model on the valid segment when each feature is shuffled within dates."""
    rows = _segment(_features_with_label(spark, data_dir), "valid")
    return evaluation.permutation_importance(rows, _linear_coefs(spark, data_dir), FEATURES, repeats)


def loss_reweight(spark: SparkSession, data_dir: str) -> DataFrame:
    return ensemble.loss_reweight(_segment(complete_rows(spark, data_dir), "train"), FEATURES)


def folds_due(spark: SparkSession, data_dir: str, trained_until: str = "2024-03-01") -> DataFrame:
    """Folds due for training after the one whose test began at ``trained_until``, as of the calendar's last day."""
    cal = calendar(spark, data_dir)
    now = cal.select(F.max("trade_date")).first()[0]
    return folds.folds_due(fold_table(cal), trained_until, str(now))


def multi_horizon_folds(spark: SparkSession, data_dir: str, leak: int = 2) -> DataFrame:
    p = panel(spark, data_dir)
    return folds.multi_horizon_folds({h: label_forward_return(p, h) for h in HORIZONS}, calendar(spark, data_dir), SEGMENTS, leak)


def rolling_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    cal = calendar(spark, data_dir)
    return folds.rolling_normalize(all_features(spark, data_dir), fold_table(cal), FEATURES)


def _robust_features(df: DataFrame) -> DataFrame:
    return processors.cs_robust_zscore(df, FEATURES, [*KEYS, "label"])


def _fill_zero(df: DataFrame) -> DataFrame:
    return processors.fill_constant(df, FEATURES, 0.0)


def _labelled(df: DataFrame) -> DataFrame:
    return processors.drop_null_rows(df, ["label"])


def _rank_label(df: DataFrame) -> DataFrame:
    return cs_rank(df, "label", [*KEYS, *FEATURES]).withColumnRenamed("rank_norm", "label")


def processor_pipeline(spark: SparkSession, data_dir: str, mode: str = "append") -> DataFrame:
    """Inference view (per-date robust z-score, gaps filled with 0) and learning view (labelled rows, label rank-normalised per date)."""
    cols = [*KEYS, *FEATURES, "label"]
    raw = all_features(spark, data_dir).join(_labels(spark, data_dir).select(*KEYS, "label"), KEYS, "left").select(*cols)
    views = processors.processor_pipeline(raw, [_robust_features, _fill_zero], [_labelled, _rank_label], mode)
    return views["infer"].select(F.lit("infer").alias("view"), *cols).unionByName(views["learn"].select(F.lit("learn").alias("view"), *cols))


def cs_family_norm(spark: SparkSession, data_dir: str) -> DataFrame:
    families = {"root": ["std20"], "log": ["ma5", "vma5"], "exp": ["roc10"]}
    return processors.cs_family_norm(all_features(spark, data_dir), families, KEYS)
