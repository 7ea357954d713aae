"""Research jobs over a data folder: from the panel to scored models, with all fitted parts stored."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelforge.functions.arith import finite
from panelforge.functions.ranks import average_rank
from panelforge.operators import datasets, labels, models, screening
from panelforge.operators.common import materialize, new_folder
from panelforge.operators.processors import CLIP, EPS, MAD_SCALE, median_and_deviation
from panelforge.operators.signals import SEGMENTS, pearson, segment_of
from panelforge.operators.universe import expand_spans
from panelforge.plans.daily import FEATURES, KEYS, all_features, calendar, norm_fit_transform, panel
from panelforge.plans.models import complete_rows
from panelforge.sources.store import by_year, write_changed
from panelforge.sources.tables import read_table

# Standard deviation of uniform ranks in (0, 1], inverted: ranked targets get about unit variance.
RANK_SCALE = 3.46
# Later training rows count twice.
TIME_WEIGHTS = (("2021-01-01", "2022-12-31", 2.0),)
RIDGE_ALPHAS = (0.05, 100.0, 10_000.0)
LASSO_ALPHAS = (0.00001, 0.00003, 0.0001)


def research_run(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Scale features robustly, fit ranked labels on the train segment, score the test segment; daily IC and rank IC.

    Medians, coefficients, test scores with raw labels and the run's summary
    are kept in ``store``.  Statistics and coefficients see train rows only.
    """
    store = store or new_folder(spark, "research-run")
    label = labels.label_forward_return(panel(spark, data_dir)).select(*KEYS, "label")
    rows = materialize(all_features(spark, data_dir).join(label, KEYS).select(*KEYS, *FEATURES, "label", segment_of().alias("segment")))
    train = F.col("segment") == "train"
    stats = median_and_deviation(rows.where(train).select(FEATURES), FEATURES)
    write_changed(stats, f"{store}/statistics")
    fitted = {r["feature"]: r for r in spark.read.parquet(f"{store}/statistics").collect()}

    def scaled(name: str):
        if fitted[name]["median"] is None:
            return F.lit(0.0)
        z = (F.nanvl(name, F.lit(None).cast("double")) - F.lit(fitted[name]["median"])) / F.lit(MAD_SCALE * (fitted[name]["mad"] + EPS))
        return F.when(z.isNotNull(), F.greatest(F.lit(-CLIP), F.least(F.lit(CLIP), z))).otherwise(0.0)

    ready = rows.select(*KEYS, "segment", "label", *[scaled(f).alias(f) for f in FEATURES])
    known = ready.where(train & F.col("label").isNotNull())
    share = average_rank("label", ["trade_date"]) / F.count(F.lit(1)).over(Window.partitionBy("trade_date"))
    write_changed(models.fit_least_squares(known.withColumn("target", (share - 0.5) * RANK_SCALE), FEATURES, "target"), f"{store}/coefficients")
    coefs = {r["feature"]: r["coef"] for r in spark.read.parquet(f"{store}/coefficients").collect()}
    test = ready.where(F.col("segment") == "test")
    write_changed(by_year(test.select(*KEYS, models.score_linear(test, coefs, FEATURES).alias("score"), "label")), f"{store}/scores", "year", KEYS)

    scores, real = spark.read.parquet(f"{store}/scores"), F.coalesce(finite("label") & finite("score"), F.lit(False))
    ranked = scores.select("trade_date", F.when(real, F.col("score")).alias("s"), F.when(real, F.col("label")).alias("l"), *[average_rank(c, ["trade_date"], real).alias(f"{c}_rank") for c in ("score", "label")])
    daily = materialize(ranked.groupBy("trade_date").agg(pearson(F.col("s"), F.col("l")).alias("ic"), pearson(F.col("score_rank"), F.col("label_rank")).alias("rank_ic"), F.count("s").alias("n")))
    ratio = lambda c: F.when(F.stddev_samp(c) != 0, F.avg(c) / F.stddev_samp(c))
    write_changed(daily.agg(F.avg("ic").alias("ic_mean"), ratio("ic").alias("icir"), F.avg("rank_ic").alias("rank_ic_mean"), ratio("rank_ic").alias("rank_icir")), f"{store}/summary")
    return daily


def model_regularized(spark: SparkSession, data_dir: str, weights=TIME_WEIGHTS, store: str | None = None) -> DataFrame:
    """Ridge and lasso models over several penalties with time-weighted samples; the chosen one's test scores are stored.

    One pass over the train segment serves all penalties, and one over the
    valid segment measures all models.
    """
    store = store or new_folder(spark, "regularized")
    rows = materialize(complete_rows(spark, data_dir).withColumn("segment", segment_of()))
    weight = F.lit(1.0)
    for start, end, w in weights:
        weight = F.when(F.col("trade_date").between(F.lit(start).cast("date"), F.lit(end).cast("date")), w).otherwise(weight)
    xtx, xty, total = models.weighted_moments(rows.where("segment = 'train'"), FEATURES, weight)
    fits = [("ridge", a, models.ridge(xtx, xty, a)) for a in RIDGE_ALPHAS] + [("lasso", a, models.lasso(xtx, xty, total, a)) for a in LASSO_ALPHAS]
    coefs = [dict(zip(FEATURES, map(float, b))) for _, _, b in fits]
    valid = rows.where("segment = 'valid'")
    errors = valid.agg(*[F.avg((F.col("label") - models.score_linear(valid, c, FEATURES)) ** 2) for c in coefs]).first()
    best = min(range(len(fits)), key=lambda i: (errors[i] is None, errors[i] or 0.0))
    test = rows.where("segment = 'test'")
    write_changed(by_year(test.select(*KEYS, models.score_linear(test, coefs[best], FEATURES).alias("score"), "label")), f"{store}/scores", "year", KEYS)
    found = [(name, alpha, *c.values(), errors[i], i == best) for i, ((name, alpha, _), c) in enumerate(zip(fits, coefs))]
    return spark.createDataFrame(found, "estimator string, alpha double, " + ", ".join(f"{f} double" for f in FEATURES) + ", valid_mse double, chosen boolean")


def factor_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every factor of the candle, trend, range, price-volume and up-down families ranked by what it says about returns."""
    bars = panel(spark, data_dir)
    rows, names = screening.screened_factors(bars)
    return screening.screen_factors(screening.with_labels(rows, bars), names)


def sequence_dataset(spark: SparkSession, data_dir: str, length: int = 30, fill: str = "both", store: str | None = None) -> DataFrame:
    """Windows of scaled features per index member and trading day, with absent days filled; stored by segment."""
    path = f"{store or new_folder(spark, 'sequences')}/samples"
    members = expand_spans(read_table(spark, data_dir, "index_spans"), calendar(spark, data_dir))
    rows = members.join(norm_fit_transform(spark, data_dir), KEYS)
    windows = datasets.calendar_windows(rows, ["index_code", "instrument"], F.array(*FEATURES), length, fill)
    label = labels.label_forward_return(panel(spark, data_dir)).where(F.col("label").isNotNull()).select(*KEYS, "label")
    samples = windows.withColumn("segment", segment_of("trade_date", SEGMENTS)).where(F.col("segment").isNotNull()).join(label, KEYS)
    columns = ["index_code", *KEYS, "segment", "x", "label"]
    write_changed(samples.select(columns), path, "segment", ["index_code", *KEYS])
    return spark.read.parquet(path).select(columns)
