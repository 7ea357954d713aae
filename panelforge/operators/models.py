"""Model fitting and scoring on the panel.

Least squares is solved from the Gram matrix: ``X'X`` and ``X'y`` are one
Spark aggregate over the training rows (k x k numbers for k features), and
only that small system is solved on the driver.  Walk-forward folds with
expanding training windows reuse per-date Gram matrices through a running sum
over dates, so no training row is copied once per fold.  Tree models use
MLlib's distributed gradient-boosted trees with early stopping on the
validation rows.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelforge.functions.arith import finite
from panelforge.operators.common import broadcast_if_small

INST = "instrument"


def _gram_aggs(names: list[str], label: str = "label") -> list[Column]:
    out = []
    for i, a in enumerate(names):
        for b in names[i:]:
            out.append(F.sum(F.col(a) * F.col(b)).alias(f"xx_{a}__{b}"))
        out.append(F.sum(F.col(a) * F.col(label)).alias(f"xy_{a}"))
    out.append(F.count(F.lit(1)).alias("n"))
    return out


def _solve(row, names: list[str]) -> np.ndarray:
    k = len(names)
    xtx = np.zeros((k, k))
    xty = np.zeros(k)
    for i, a in enumerate(names):
        for j in range(i, k):
            v = row[f"xx_{a}__{names[j]}"] or 0.0
            xtx[i, j] = xtx[j, i] = v
        xty[i] = row[f"xy_{a}"] or 0.0
    sol, *_ = np.linalg.lstsq(xtx, xty, rcond=None)
    return sol


def fit_least_squares(rows: DataFrame, names: list[str], label: str = "label") -> DataFrame:
    """No-intercept least squares coefficients of ``label`` on ``names``.

    Returns ``(feature, coef, n_train)``; the only data brought to the driver
    is the k x k Gram matrix.
    """
    g = rows.agg(*_gram_aggs(names, label)).first()
    coef = _solve(g, names) if g["n"] else np.full(len(names), np.nan)
    spark = rows.sparkSession
    data = [(n, float(c), int(g["n"])) for n, c in zip(names, coef)]
    return spark.createDataFrame(data, "feature string, coef double, n_train bigint")


def score_linear(rows: DataFrame, coefs: dict[str, float], names: list[str]) -> Column:
    """``x . b`` as a column expression."""
    expr = F.lit(0.0)
    for n in names:
        expr = expr + F.col(n) * F.lit(float(coefs[n]))
    return expr


def all_finite(names: list[str]) -> Column:
    ok = F.lit(True)
    for n in names:
        ok = ok & finite(n)
    return ok


def fold_coefficients(rows: DataFrame, folds: DataFrame, names: list[str]) -> DataFrame:
    """Least-squares coefficients of each fold, fitted on its (expanding) training dates.

    Per-date Gram matrices are summed cumulatively over dates; each fold's
    fit is the running sum at its training end, so no training row is copied
    once per fold.  The running sum is over one row per date (a calendar-sized
    table).  Returns ``(fold, train_end, b_<feature>...)``.
    """
    train_rows = rows.where(finite("label") & all_finite(names))
    per_date = train_rows.groupBy("trade_date").agg(*_gram_aggs(names))
    stat_cols = [c for c in per_date.columns if c != "trade_date"]
    w = Window.orderBy("trade_date").rowsBetween(Window.unboundedPreceding, 0)
    cum = per_date.select("trade_date", *[F.sum(c).over(w).alias(c) for c in stat_cols])
    train_ends = folds.where(F.col("segment") == "train").select("fold", F.col("end_date").alias("train_end"))
    at_end = cum.join(
        train_ends, cum["trade_date"] <= train_ends["train_end"]
    ).groupBy("fold", "train_end").agg(F.max(F.struct("trade_date", *stat_cols)).alias("s"))
    fitted = at_end.select("fold", "train_end", "s.*").collect()
    coef_rows = [(int(r["fold"]), r["train_end"], *[float(x) for x in _solve(r, names)]) for r in fitted]
    schema = "fold int, train_end date, " + ", ".join(f"b_{n} double" for n in names)
    return rows.sparkSession.createDataFrame(coef_rows, schema)


def fold_score(names: list[str]) -> Column:
    """Linear score from the ``b_<feature>`` columns of a joined coefficient row."""
    score = F.lit(0.0)
    for n in names:
        score = score + F.col(n) * F.col(f"b_{n}")
    return score


def walk_forward_linear(rows: DataFrame, folds: DataFrame, names: list[str]) -> DataFrame:
    """Fit one least-squares model per fold on its training dates and score its test dates.

    The fold table (a handful of rows) is broadcast to score test rows by
    date range.
    """
    coefs = fold_coefficients(rows, folds, names).drop("train_end")
    tests = folds.where(F.col("segment") == "test").select("fold", "start_date", "end_date").join(coefs, "fold")
    tests = broadcast_if_small(tests)
    scored = rows.where(all_finite(names)).join(
        tests, F.col("trade_date").between(F.col("start_date"), F.col("end_date"))
    )
    return scored.select("fold", INST, "trade_date", fold_score(names).alias("score"))


def nnls_from_gram(xtx: np.ndarray, xty: np.ndarray, iters: int = 100_000, tol: float = 1e-13) -> np.ndarray:
    """Non-negative least squares from the normal equations, by cyclic coordinate descent.

    Minimises ``b'Gb/2 - c'b`` over ``b >= 0``; each step solves one
    coordinate exactly and clips it at 0, which converges for a positive
    semi-definite ``G``.  Columns with a zero diagonal get 0.
    """
    k = len(xty)
    b = np.zeros(k)
    for _ in range(iters):
        change = 0.0
        for j in range(k):
            if xtx[j, j] <= 0:
                continue
            new = max(0.0, b[j] - (xtx[j] @ b - xty[j]) / xtx[j, j])
            change = max(change, abs(new - b[j]))
            b[j] = new
        if change <= tol * max(1.0, float(np.abs(b).max())):
            break
    return b


def fit_nnls(rows: DataFrame, names: list[str], label: str = "label") -> DataFrame:
    """No-intercept least squares with non-negative coefficients.

    The Gram matrix is one Spark aggregate; the k x k problem is solved on
    the driver.  Returns ``(feature, coef, n_train)``.
    """
    g = rows.agg(*_gram_aggs(names, label)).first()
    k = len(names)
    xtx, xty = np.zeros((k, k)), np.zeros(k)
    for i, a in enumerate(names):
        for j in range(i, k):
            xtx[i, j] = xtx[j, i] = g[f"xx_{a}__{names[j]}"] or 0.0
        xty[i] = g[f"xy_{a}"] or 0.0
    coef = nnls_from_gram(xtx, xty) if g["n"] else np.full(k, np.nan)
    data = [(n, float(c), int(g["n"])) for n, c in zip(names, coef)]
    return rows.sparkSession.createDataFrame(data, "feature string, coef double, n_train bigint")


def weighted_moments(rows: DataFrame, names: list[str], weight: Column, label: str = "label") -> tuple[np.ndarray, np.ndarray, float]:
    """Weighted ``X'X``, ``X'y`` and the sum of weights, from one aggregate over ``rows``.

    Every penalty of :func:`ridge` and :func:`lasso` is solved from them.
    """
    products = {(i, j): F.sum(F.col("__w") * F.col(a) * F.col(b)) for i, a in enumerate(names) for j, b in enumerate([*names, label]) if j >= i}
    found = rows.withColumn("__w", weight).agg(F.sum("__w").alias("w"), *[v.alias(f"m{i}_{j}") for (i, j), v in products.items()]).first()
    k = len(names)
    moments = np.zeros((k, k + 1))
    for i, j in products:
        moments[i, j] = found[f"m{i}_{j}"] or 0.0
    xtx = np.triu(moments[:, :k])
    return xtx + np.triu(xtx, 1).T, moments[:, k], found["w"] or 0.0


def ridge(xtx: np.ndarray, xty: np.ndarray, alpha: float) -> np.ndarray:
    """Minimiser of the squared error plus ``alpha`` times the squared coefficients."""
    return np.linalg.lstsq(xtx + alpha * np.eye(len(xty)), xty, rcond=None)[0]


def lasso(xtx: np.ndarray, xty: np.ndarray, total: float, alpha: float, steps: int = 100_000, tolerance: float = 1e-13) -> np.ndarray:
    """Minimiser of half the mean squared error plus ``alpha`` times the absolute coefficients, by coordinate descent."""
    b = np.zeros(len(xty))
    if total <= 0:
        return b
    g, c = xtx / total, xty / total
    for _ in range(steps):
        largest = 0.0
        for j in np.flatnonzero(np.diag(g) > 0):
            pull = c[j] - g[j] @ b + g[j, j] * b[j]
            new = np.sign(pull) * max(0.0, abs(pull) - alpha) / g[j, j]
            largest, b[j] = max(largest, abs(new - b[j])), new
        if largest <= tolerance * max(1.0, np.abs(b).max()):
            break
    return b


def _assemble(df: DataFrame, names: list[str]) -> DataFrame:
    from pyspark.ml.feature import VectorAssembler

    return VectorAssembler(inputCols=names, outputCol="features").transform(df)


def fit_gbt(train: DataFrame, valid: DataFrame, names: list[str], max_iter: int = 60, depth: int = 4, seed: int = 7):
    """Gradient-boosted regression trees with early stopping on the validation rows."""
    from pyspark.ml.regression import GBTRegressor

    data = train.withColumn("is_valid", F.lit(False)).unionByName(valid.withColumn("is_valid", F.lit(True)))
    gbt = GBTRegressor(
        featuresCol="features",
        labelCol="label",
        maxIter=max_iter,
        maxDepth=depth,
        stepSize=0.1,
        subsamplingRate=0.8,
        seed=seed,
        validationIndicatorCol="is_valid",
        validationTol=0.0,
    )
    return gbt.fit(_assemble(data, names))


def score_model(model, rows: DataFrame, names: list[str]) -> DataFrame:
    out = model.transform(_assemble(rows.where(all_finite(names)), names))
    return out.withColumnRenamed("prediction", "score").drop("features")


def feature_importance(model, names: list[str], top_n: int | None = None) -> list[tuple[str, float, int]]:
    """Features ranked by the tree model's importance (ties by name), optionally the top ``n``."""
    imp = model.featureImportances.toArray()
    ranked = sorted(zip(names, imp), key=lambda p: (-p[1], p[0]))
    if top_n is not None:
        ranked = ranked[:top_n]
    return [(n, float(v), i + 1) for i, (n, v) in enumerate(ranked)]


def compare_regressors(train: DataFrame, valid: DataFrame, names: list[str], seed: int = 7) -> DataFrame:
    """Fit linear, random-forest and boosted-tree regressors; rank them on the validation rows.

    Each candidate is an MLlib estimator fitted on the training rows.  On the
    validation rows it is scored by mean squared error and by its mean daily
    rank correlation with the label (computed with Spark aggregates);
    ``rank`` orders candidates by that correlation, then by error.
    """
    from pyspark.ml.regression import GBTRegressor, LinearRegression, RandomForestRegressor

    from panelforge.operators.signals import rank_ic

    candidates = {
        "linear": LinearRegression(featuresCol="features", labelCol="label", fitIntercept=False, standardization=False),
        "forest": RandomForestRegressor(featuresCol="features", labelCol="label", numTrees=30, maxDepth=5, seed=seed),
        "gbt": GBTRegressor(featuresCol="features", labelCol="label", maxIter=40, maxDepth=4, stepSize=0.1, seed=seed),
    }
    tr = _assemble(train, names)
    va = _assemble(valid.where(all_finite(names)), names)
    results = []
    for name, est in candidates.items():
        scored = est.fit(tr).transform(va).withColumnRenamed("prediction", "score").withColumn("model", F.lit(name))
        mse = scored.agg(F.avg((F.col("score") - F.col("label")) ** 2)).first()[0]
        ric = rank_ic(scored.select("model", "trade_date", INST, "score", "label")).agg(F.avg("rank_ic")).first()[0]
        results.append((name, float(mse) if mse is not None else None, float(ric) if ric is not None else None))
    spark = train.sparkSession
    out = spark.createDataFrame(results, "model string, valid_mse double, valid_rank_ic double")
    w = Window.orderBy(F.col("valid_rank_ic").desc_nulls_last(), F.col("valid_mse").asc_nulls_last(), "model")
    return out.withColumn("rank", F.row_number().over(w).cast("int"))
