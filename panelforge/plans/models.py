"""Dataset, model and risk-model jobs over a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelforge.operators import cleaning, datasets, ensemble, index_risk, labels, models, risk
from panelforge.operators.calendars import rolling_folds as fold_table
from panelforge.operators.signals import SEGMENTS
from panelforge.operators.universe import expand_spans
from panelforge.operators.common import materialize, new_folder
from panelforge.plans.daily import FEATURES, calendar, norm_fit_transform, norm_stats, panel
from panelforge.streaming import scores as score_streaming
from panelforge.sources.tables import read_table

INST = "instrument"
KEYS = [INST, "trade_date"]


def _labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return labels.label_forward_return(panel(spark, data_dir))


def complete_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scaled features and label of every row where all are finite."""
    return datasets.complete_rows(norm_fit_transform(spark, data_dir), _labels(spark, data_dir), FEATURES)


def _segment(rows: DataFrame, name: str) -> DataFrame:
    _, a, b = next(s for s in SEGMENTS if s[0] == name)
    return rows.where(F.col("trade_date").between(F.lit(a).cast("date"), F.lit(b).cast("date")))


def split_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    return datasets.split_segments(_labels(spark, data_dir))


def split_by_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    return datasets.split_by_ratio(_labels(spark, data_dir))


def sequence_samples(spark: SparkSession, data_dir: str, step_len: int = 8) -> DataFrame:
    p = panel(spark, data_dir)
    feats = cleaning.basic_bar_features(p).join(labels.label_forward_return(p).select(*KEYS, "label"), KEYS, "left")
    return datasets.sequence_samples(feats, step_len)


def model_linear(spark: SparkSession, data_dir: str) -> DataFrame:
    """No-intercept least squares of the label on the normalised features, on the train segment."""
    return models.fit_least_squares(_segment(complete_rows(spark, data_dir), "train"), FEATURES)


def model_walk_forward(spark: SparkSession, data_dir: str) -> DataFrame:
    feats = norm_fit_transform(spark, data_dir).join(_labels(spark, data_dir).select(*KEYS, "label"), KEYS, "left")
    return models.walk_forward_linear(feats, fold_table(calendar(spark, data_dir)), FEATURES)


def model_gbt(spark: SparkSession, data_dir: str) -> DataFrame:
    """Boosted trees trained on the train segment, stopped early on valid, scoring the test segment."""
    rows = complete_rows(spark, data_dir)
    model = models.fit_gbt(_segment(rows, "train"), _segment(rows, "valid"), FEATURES)
    feats = norm_fit_transform(spark, data_dir).join(_labels(spark, data_dir).select(*KEYS, "label"), KEYS, "left")
    scored = models.score_model(model, _segment(feats, "test"), FEATURES)
    return scored.select(INST, "trade_date", "score", "label")


def feature_importance(spark: SparkSession, data_dir: str, top_n: int = 3) -> DataFrame:
    """Features ranked by the boosted-tree importance, the best ``top_n`` kept."""
    rows = complete_rows(spark, data_dir)
    model = models.fit_gbt(_segment(rows, "train"), _segment(rows, "valid"), FEATURES)
    ranked = models.feature_importance(model, FEATURES, top_n)
    return spark.createDataFrame(ranked, "feature string, importance double, rank int")


def centred_returns(spark: SparkSession, data_dir: str, year: int, window: int) -> DataFrame:
    """Centred returns in the windows that end at the year's month ends, written once for all passes of an estimator."""
    chg = cleaning.daily_change(panel(spark, data_dir))
    return materialize(risk.window_returns(chg, risk.month_end_dates(calendar(spark, data_dir), year), window))


def cov_sample(spark: SparkSession, data_dir: str, year: int = 2024, window: int = risk.DEFAULT_WINDOW) -> DataFrame:
    """Population covariance of daily returns over trailing windows at month ends."""
    return risk.pair_covariance(centred_returns(spark, data_dir, year, window), window)


def cov_shrink(spark: SparkSession, data_dir: str, year: int = 2024, window: int = risk.DEFAULT_WINDOW) -> DataFrame:
    """Ledoit-Wolf shrunk covariance toward a constant-variance target."""
    centred = centred_returns(spark, data_dir, year, window)
    return risk.ledoit_wolf(risk.pair_covariance(centred, window), centred, window)


def cov_ledoit_wolf(spark: SparkSession, data_dir: str, year: int = 2024, window: int = risk.DEFAULT_WINDOW) -> DataFrame:
    """Ledoit-Wolf shrunk covariance toward the constant-correlation target, intensity from fourth moments."""
    centred = centred_returns(spark, data_dir, year, window)
    return risk.ledoit_wolf_constant_correlation(risk.pair_moments(centred, window), window)


def cov_poet(spark: SparkSession, data_dir: str, year: int = 2024, window: int = risk.DEFAULT_WINDOW, n_factors: int = 3) -> DataFrame:
    """POET covariance at month ends: principal-component part plus soft-thresholded residual covariance."""
    return risk.poet(centred_returns(spark, data_dir, year, window), window, n_factors)


def index_risk_matrix(spark: SparkSession, data_dir: str, year: int = 2024, window: int = risk.DEFAULT_WINDOW) -> DataFrame:
    """Covariance and correlation of every index's members at month ends, shrunk toward a single-factor model."""
    cal = calendar(spark, data_dir)
    members = expand_spans(read_table(spark, data_dir, "index_spans"), cal)
    changes = cleaning.daily_change(panel(spark, data_dir))
    return index_risk.index_covariance(changes, members, risk.month_end_dates(cal, year), window)


def model_compare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Linear, forest and boosted-tree candidates ranked on the validation segment."""
    rows = complete_rows(spark, data_dir)
    return models.compare_regressors(_segment(rows, "train"), _segment(rows, "valid"), FEATURES)


def cov_factor(spark: SparkSession, data_dir: str, year: int = 2024, window: int = risk.DEFAULT_WINDOW, n_factors: int = 5) -> DataFrame:
    """Principal-component risk model at month ends: exposures, factor variance, specific variance."""
    return risk.pca_risk_model(centred_returns(spark, data_dir, year, window), window, n_factors)


def rolling_risk_model(
    spark: SparkSession, data_dir: str, index: str = "IDX300", window: int = risk.DEFAULT_WINDOW, n_factors: int = 10
) -> DataFrame:
    """Principal-component risk model of the index members for every trading date with a full window.

    Returns are clipped per member to their 2.5% and 97.5% window quantiles;
    the output holds exposures, the factor covariance and specific risk.
    """
    cal = calendar(spark, data_dir)
    spans = read_table(spark, data_dir, "index_spans").where(F.col("index_code") == index)
    members = expand_spans(spans, cal).select(INST, "trade_date", "t")
    chg = cleaning.daily_change(panel(spark, data_dir))
    return risk.rolling_factor_risk(chg, members, window, n_factors)


def stream_scores(spark: SparkSession, data_dir: str, files_per_period: int = 4) -> DataFrame:
    """Features and linear-model scores emitted by the streaming scorer as the bar history arrives year by year.

    The stored linear model and normalisation statistics (a few numbers per
    feature) are fitted in batch; the adjusted bars are landed one year at a
    time and the scorer keeps each instrument's recent bars as state.
    """
    coefs = {r["feature"]: r["coef"] for r in model_linear(spark, data_dir).collect()}
    stats = {r["feature"]: (r["mean"], r["std"]) for r in norm_stats(spark, data_dir).collect()}
    root = new_folder(spark, "stream-scores")
    bars = panel(spark, data_dir).select(INST, "trade_date", "t", "adj_close", "adj_volume")
    landing = f"{root}/landing"
    score_streaming.replay_by_period(bars, landing, files_per_period)
    return score_streaming.stream_scores(spark, landing, root, stats, coefs, files_per_period)


def model_double_ensemble(spark: SparkSession, data_dir: str, num_models: int = 6) -> DataFrame:
    """Double ensemble of boosted trees trained on the train segment; averaged scores for the test segment."""
    rows = complete_rows(spark, data_dir)
    subs, subsets = ensemble.fit_double_ensemble(_segment(rows, "train"), FEATURES, num_models=num_models)
    feats = norm_fit_transform(spark, data_dir).join(_labels(spark, data_dir).select(*KEYS, "label"), KEYS, "left")
    test = _segment(feats, "test").where(models.all_finite(FEATURES))
    return ensemble.score_double_ensemble(subs, subsets, test).select(INST, "trade_date", "score", "label")
