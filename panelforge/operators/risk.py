"""Covariance risk models over trailing return windows.

For each estimation date the window's return matrix is n x T.  The pair
table ``cov(i, j)`` is inherently n^2/2 rows per date; the work to build it
is split into *blocks of instruments*: every (date, block a, block b) group
holds at most two blocks' windows, and NumPy multiplies them inside the task.
Pairs leave a task in small batches and are never written or exchanged: what
an estimator needs to know of all pairs is summed up first, and the pairs are
then made once more for its result.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelforge.functions.arith import finite
from panelforge.operators.common import broadcast_if_small, materialize, spread_by_key

INST = "instrument"
DEFAULT_WINDOW = 240
# Instruments of a block: a block of 240 returns each takes 8 MB, and each window is copied once per block.
BLOCK_SIZE = 4096
# Pairs that leave a task at once.
BATCH_PAIRS = 1 << 18


def month_end_dates(calendar: DataFrame, year: int) -> DataFrame:
    """The last trading day of each month of ``year``, with its calendar position."""
    in_year = calendar.where(F.year("trade_date") == year)
    return in_year.groupBy(F.trunc("trade_date", "month").alias("m")).agg(F.max(F.struct("trade_date", "t")).alias("s")).select(
        F.col("s.trade_date").alias("asof"), F.col("s.t").alias("asof_t")
    )


def window_returns(returns: DataFrame, asof: DataFrame, window: int = DEFAULT_WINDOW) -> DataFrame:
    """``(asof, instrument, x)``: the centred returns, latest first, of every instrument with ``window`` valid returns in a trailing window.

    Each return row is attached to the (few) estimation dates whose window
    covers it - a range join against a small broadcast table of dates.
    """
    r = returns.where(finite("change")).select(INST, "t", F.col("change").alias("r"))
    dates = broadcast_if_small(asof)
    rows = r.join(dates, (F.col("t") <= F.col("asof_t")) & (F.col("t") > F.col("asof_t") - window))
    past = F.sort_array(F.collect_list(F.struct((F.col("asof_t") - F.col("t")).alias("k"), "r")))
    full = rows.groupBy("asof", INST).agg(past.alias("past"), F.avg("r").alias("mean")).where(F.size("past") == window)
    return full.select("asof", INST, F.transform("past", lambda p: p["r"] - F.col("mean")).alias("x"))


def _series(centred: DataFrame) -> DataFrame:
    """Centred returns as ``window_returns`` gives them, also from one row (asof, instrument, k, x) per return."""
    if "k" not in centred.columns:
        return centred
    return centred.groupBy("asof", INST).agg(F.sort_array(F.collect_list(F.struct("k", "x"))).alias("s")).select("asof", INST, F.col("s")["x"].alias("x"))


def _n_blocks(series: DataFrame, block_size: int) -> int:
    most = series.groupBy("asof").count().agg(F.max("count")).first()[0] or 0
    return max(1, math.ceil(most / block_size))


def _matrix(lists: pa.ChunkedArray) -> np.ndarray:
    return np.concatenate([chunk.flatten().to_numpy(zero_copy_only=False) for chunk in lists.chunks]).reshape(len(lists), -1)


def pairs_of(
    series: DataFrame, vectors: Sequence[str], measure: Callable[[dict, dict], list[tuple[np.ndarray, np.ndarray]]], columns: Sequence[str], block_size: int
) -> DataFrame:
    """``(asof, i, j, *columns)`` of every pair of instruments, i <= j, on each date.

    ``series`` has the array columns ``vectors``.  ``measure`` gets them for two
    sets of instruments, as matrices with a row per instrument, and returns two
    matrices for each of ``columns``: its values if the row's instrument is
    ``i``, and if it is ``j``.
    """
    blocks = _n_blocks(series, block_size)
    placed = series.select("asof", INST, *vectors, F.pmod(F.xxhash64(INST), F.lit(blocks)).cast("int").alias("own"), F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("other"))
    placed = placed.select("asof", INST, *vectors, "own", F.least("own", "other").alias("a"), F.greatest("own", "other").alias("b"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group = pa.Table.from_batches(batches).sort_by(INST)
        a, b = group["a"][0].as_py(), group["b"][0].as_py()
        # In the order of names, so that a row's place tells which of two names comes first.
        places = [np.flatnonzero(group["own"].to_numpy() == side) for side in (a, b)]
        if not min(map(len, places)):
            return
        names = group[INST].combine_chunks()
        left, right = ({v: _matrix(group[v].take(pa.array(at))) for v in vectors} for at in places)
        step = max(1, BATCH_PAIRS // len(places[1]))
        for start in range(0, len(places[0]), step):
            part = slice(start, start + step)
            row, column = np.meshgrid(places[0][part], places[1], indexing="ij")
            turned = row > column
            kept = ~turned if a == b else np.full(row.shape, True)
            found = [np.where(turned, back, forth)[kept] for forth, back in measure({v: m[part] for v, m in left.items()}, right)]
            i, j = (pc.take(names, pa.array(f(row, column)[kept])) for f in (np.minimum, np.maximum))
            yield pa.RecordBatch.from_arrays([pa.repeat(group["asof"][0], len(i)), i, j, *map(pa.array, found)], ["asof", "i", "j", *columns])

    schema = ", ".join(["asof date, i string, j string", *(f"{c} double" for c in columns)])
    return spread_by_key(placed, "asof", "a", "b").groupBy("asof", "a", "b").applyInArrow(compare, schema)


def pair_covariance(centred: DataFrame, window: int = DEFAULT_WINDOW, block_size: int = BLOCK_SIZE) -> DataFrame:
    """Population covariance of every instrument pair (i <= j) per estimation date."""

    def covariance(a: dict, b: dict) -> list[tuple[np.ndarray, np.ndarray]]:
        cov = a["x"] @ b["x"].T / window
        return [(cov, cov)]

    return pairs_of(_series(centred), ["x"], covariance, ["cov"], block_size)


def _gram(series: DataFrame, window: int, block_size: int) -> DataFrame:
    """``(asof, s, t, g)``: the products of all instruments' returns on two days of a window, summed over the instruments."""
    s, t = (m.ravel() for m in np.meshgrid(np.arange(window), np.arange(window), indexing="ij"))

    def multiply(block: pd.DataFrame) -> pd.DataFrame:
        x = np.stack(block.sort_values(INST)["x"])
        return pd.DataFrame({"asof": block["asof"].iloc[0], "s": s, "t": t, "g": (x.T @ x).ravel()})

    block = F.pmod(F.xxhash64(INST), F.lit(_n_blocks(series, block_size))).alias("block")
    return series.groupBy("asof", block).applyInPandas(multiply, "asof date, s int, t int, g double").groupBy("asof", "s", "t").agg(F.sum("g").alias("g"))


def _traces(series: DataFrame, window: int) -> DataFrame:
    """``(asof, n, trace, frob, beta_raw)``: the covariances' trace and sum of squares, and the sum of squares of each day's own product."""
    own_day = F.col("s") == F.col("t")
    sums = _gram(series, window, BLOCK_SIZE).groupBy("asof").agg(
        (F.sum(F.when(own_day, F.col("g"))) / window).alias("trace"),
        (F.sum(F.col("g") ** 2) / window**2).alias("frob"),
        F.sum(F.when(own_day, F.col("g") ** 2)).alias("beta_raw"),
    )
    return series.groupBy("asof").agg(F.count(F.lit(1)).alias("n")).join(sums, "asof")


def ledoit_wolf(pairs: DataFrame, centred: DataFrame, window: int = DEFAULT_WINDOW) -> DataFrame:
    """Shrink the sample covariance toward ``mu * I`` with the Ledoit-Wolf intensity (clipped to [0, 1]).

    The covariances' trace and sum of squares are those of the T x T products
    between days, so the intensity needs no pass over the pairs.
    """
    st = materialize(_traces(_series(centred), window))
    n, tr, fro, braw = F.col("n"), F.col("trace"), F.col("frob"), F.col("beta_raw")
    mu = tr / n
    beta = (braw / window - fro) / (n * window)
    delta = (fro - 2 * mu * tr + n * mu * mu) / n
    b = F.least(beta, delta)
    alpha = F.when(b == 0, F.lit(0.0)).otherwise(F.try_divide(b, delta))
    alpha = F.greatest(F.lit(0.0), F.least(F.lit(1.0), alpha))
    params = F.broadcast(st.select("asof", mu.alias("mu"), alpha.alias("alpha")))
    j = pairs.join(params, "asof")
    shrunk = (1 - F.col("alpha")) * F.col("cov") + F.when(F.col("i") == F.col("j"), F.col("alpha") * F.col("mu")).otherwise(0.0)
    return j.select("asof", "i", "j", shrunk.alias("cov"), "alpha")


# ---------------------------------------------------------------- Ledoit-Wolf toward constant correlation
def pair_moments(centred: DataFrame, window: int = DEFAULT_WINDOW, block_size: int = BLOCK_SIZE) -> DataFrame:
    """``(asof, i, j, cov, m4, ti, tj, var_i, var_j)`` of every pair (i <= j): what shrinkage needs.

    With centred returns ``x`` and means over the window, ``m4`` is the mean of
    ``x_i^2 x_j^2``, ``ti`` that of ``x_i^3 x_j`` and ``tj`` that of ``x_i x_j^3``.
    """

    def moments(a: dict, b: dict) -> list[tuple[np.ndarray, np.ndarray]]:
        x, y = a["x"], b["x"].T
        cov, m4, cubed_x, cubed_y = (p @ q / window for p, q in ((x, y), (x**2, y**2), (x**3, y), (x, y**3)))
        var_x, var_y = (x**2).sum(1, keepdims=True) / window, (y**2).sum(0, keepdims=True) / window
        return [(cov, cov), (m4, m4), (cubed_x, cubed_y), (cubed_y, cubed_x), (var_x, var_y), (var_y, var_x)]

    return pairs_of(_series(centred), ["x"], moments, ["cov", "m4", "ti", "tj", "var_i", "var_j"], block_size)


def ledoit_wolf_constant_correlation(moments: DataFrame, window: int = DEFAULT_WINDOW) -> DataFrame:
    """Shrink the sample covariance toward the constant-correlation target (Ledoit and Wolf, 2004).

    The target keeps the variances and sets every correlation to the mean
    sample correlation ``r``.  The intensity ``(pi - rho) / gamma / T``,
    clipped to [0, 1], comes from per-pair fourth moments: ``pi`` sums the
    variances of the products ``x_i x_j``, ``rho`` their covariance with the
    target, ``gamma`` is the squared distance to the target.  One pass over the
    pairs sums up what these need per date, a second makes the result.
    """
    off = F.col("i") != F.col("j")
    scale = F.sqrt(F.col("var_i") * F.col("var_j"))
    s = F.col("cov")
    pi = F.col("m4") - s * s
    theta_i = F.col("ti") - F.col("var_i") * s
    theta_j = F.col("tj") - F.col("var_j") * s
    theta = F.try_divide(F.sqrt("var_j"), F.sqrt("var_i")) * theta_i + F.try_divide(F.sqrt("var_i"), F.sqrt("var_j")) * theta_j
    over = lambda value: F.sum(F.when(off, value).otherwise(0.0))
    sums = materialize(moments.groupBy("asof").agg(
        F.avg(F.when(off, F.try_divide(s, scale))).alias("rbar"),
        F.sum(F.when(off, 2 * pi).otherwise(pi)).alias("pi"),
        F.sum(F.when(off, 0.0).otherwise(pi)).alias("own"),
        over(theta).alias("theta"),
        over(scale**2).alias("scales"), over(scale * s).alias("tied"), over(s**2).alias("squares"),
    ))
    r = F.col("rbar")
    gamma = 2 * (r**2 * F.col("scales") - 2 * r * F.col("tied") + F.col("squares"))
    # A distance this small is rounding: the covariance is its own target.
    gamma = F.when(gamma > 1e-13 * F.col("squares"), gamma)
    kappa = F.try_divide(F.col("pi") - F.col("own") - r * F.col("theta"), gamma)
    delta = F.greatest(F.lit(0.0), F.least(F.lit(1.0), kappa / window))
    # One row per estimation date.
    out = moments.join(F.broadcast(sums.select("asof", "rbar", F.coalesce(delta, F.lit(0.0)).alias("alpha"))), "asof")
    target = F.when(off, r * scale).otherwise(s)
    shrunk = F.col("alpha") * target + (1 - F.col("alpha")) * s
    return out.select("asof", "i", "j", shrunk.alias("cov"), "alpha")


# ---------------------------------------------------------------- principal-component risk model
def _top_eigen(pdf: pd.DataFrame, window: int, n_factors: int) -> pd.DataFrame:
    k = np.zeros((window, window))
    k[pdf["s"].to_numpy(), pdf["t"].to_numpy()] = pdf["g"].to_numpy() / window
    vals, vecs = np.linalg.eigh(k)
    order = np.argsort(vals)[::-1][:n_factors]
    return pd.DataFrame({"asof": pdf["asof"].iloc[0], "factor": range(len(order)), "u": list(vecs.T[order]), "factor_var": np.maximum(vals[order], 0.0)})


def _dot(a: Column, b: Column) -> Column:
    return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda done, v: done + v)


def principal_components(series: DataFrame, window: int, n_factors: int, block_size: int = BLOCK_SIZE) -> DataFrame:
    """``(asof, factor, u, factor_var)``: each date's leading components, ``u`` over the days of the window.

    The eigenproblem is solved in its dual, T x T form: ``X X' / T`` is a sum
    over instrument blocks (each block a bounded group), so its size depends
    on the window length, never on the universe.
    """
    schema = "asof date, factor int, u array<double>, factor_var double"
    return materialize(_gram(series, window, block_size).groupBy("asof").applyInPandas(lambda pdf: _top_eigen(pdf, window, n_factors), schema))


def pca_risk_model(centred: DataFrame, window: int = DEFAULT_WINDOW, n_factors: int = 5, block_size: int = BLOCK_SIZE) -> DataFrame:
    """Principal-component risk model per estimation date: exposures, factor and specific variance.

    Exposures are ``X' u_j / sqrt(T lambda_j)``, from a join of every window
    with its date's few components; the specific variance is each instrument's
    variance minus what the factors explain.
    """
    series = _series(centred)
    parts = F.broadcast(principal_components(series, window, n_factors, block_size).groupBy("asof").agg(F.sort_array(F.collect_list(F.struct("factor", "u", "factor_var"))).alias("parts")))
    load = lambda p: F.struct(p["factor"].alias("factor"), F.try_divide(_dot(F.col("x"), p["u"]), F.sqrt(p["factor_var"] * window)).alias("exposure"), p["factor_var"].alias("factor_var"))
    rows = series.join(parts, "asof").select("asof", INST, (_dot(F.col("x"), F.col("x")) / window).alias("var"), F.transform("parts", load).alias("loads"))
    explained = F.aggregate("loads", F.lit(0.0), lambda done, p: done + F.coalesce(p["exposure"] ** 2 * p["factor_var"], F.lit(0.0)))
    return rows.withColumn("specific_var", F.col("var") - explained).select("asof", INST, F.inline("loads"), "specific_var").select("asof", INST, "factor", "exposure", "factor_var", "specific_var")


# ---------------------------------------------------------------- POET: low rank plus thresholded residuals
# SCAD thresholding constant (Fan and Li, 2001).
SCAD_A = 3.7


def _threshold(r, tau, method: str):
    """Soft, hard or SCAD thresholding of a correlation ``r`` at ``tau``."""
    a = F.abs(r)
    soft = F.signum(r) * F.greatest(a - tau, F.lit(0.0))
    if method == "soft":
        return soft
    if method == "hard":
        return F.when(a > tau, r).otherwise(0.0)
    mid = ((SCAD_A - 1) * r - F.signum(r) * SCAD_A * tau) / (SCAD_A - 2)
    return F.when(a <= 2 * tau, soft).when(a <= SCAD_A * tau, mid).otherwise(r)


def poet(centred: DataFrame, window: int = DEFAULT_WINDOW, n_factors: int = 3, thresh: float = 1.0, method: str = "soft",
         block_size: int = BLOCK_SIZE) -> DataFrame:
    """POET covariance (Fan, Liao and Mincheva, 2013): principal-component part plus thresholded residual covariance.

    The top ``n_factors`` components come from ``pca_risk_model`` (dual, T x T
    eigenproblem).  Residual returns subtract each instrument's rank-K fit.
    Blocks of instruments then meet with residuals and loadings, so that a
    pair has its residual covariance and low-rank part at once.  Residual
    correlations off the diagonal are thresholded at
    ``thresh * (1/sqrt(p) + sqrt(log(p) / T))`` and scaled back.
    """
    series = _series(centred)
    parts = principal_components(series, window, n_factors, block_size).where(F.col("factor_var") > 0)
    parts = parts.groupBy("asof").agg(F.sort_array(F.collect_list(F.struct("factor", "u"))).alias("parts"))
    # x'u for each component; their fit is the sum of (x'u) u, and their share of a covariance the product of both x'u, over T.
    scored = series.join(F.broadcast(parts), "asof", "left").select("asof", INST, "x", F.coalesce("parts", F.array().cast("array<struct<factor:int,u:array<double>>>")).alias("parts"))
    scored = scored.withColumn("xu", F.transform("parts", lambda p: _dot(F.col("x"), p["u"])))
    less = lambda rest, p: F.zip_with(rest, p["parts"]["u"], lambda v, u: v - p["xu"] * u)
    resid = scored.select("asof", INST, F.aggregate(F.arrays_zip("parts", "xu"), F.col("x"), less).alias("x"), F.concat("xu", F.array(F.lit(0.0))).alias("xu"))
    # Both products of the pairs need the residuals, which are written once.
    resid = materialize(resid)

    def products(a: dict, b: dict) -> list[tuple[np.ndarray, np.ndarray]]:
        cov, low = (a[v] @ b[v].T / window for v in ("x", "xu"))
        own_a, own_b = ((m["x"] ** 2).sum(1) / window for m in (a, b))
        return [(cov, cov), (low, low), (own_a[:, None], own_b[None, :]), (own_b[None, :], own_a[:, None])]

    su = pairs_of(resid, ["x", "xu"], products, ["cov", "low", "su_i", "su_j"], block_size)
    pairs = su.join(F.broadcast(resid.groupBy("asof").agg(F.count(F.lit(1)).alias("p"))), "asof")
    tau = thresh * (1 / F.sqrt(F.col("p")) + F.sqrt(F.log(F.col("p")) / window))
    scale = F.sqrt(F.col("su_i") * F.col("su_j"))
    r = F.try_divide(F.col("cov"), scale)
    off = F.coalesce(_threshold(r, tau, method), F.lit(0.0)) * scale
    cov = F.col("low") + F.when(F.col("i") == F.col("j"), F.col("cov")).otherwise(off)
    return pairs.select("asof", "i", "j", cov.alias("cov"))


# ---------------------------------------------------------------- long-only portfolio weights
def _project_simplex(v: np.ndarray) -> np.ndarray:
    """Euclidean projection onto {w >= 0, sum w = 1} (sort-based)."""
    u = np.sort(v)[::-1]
    css = np.cumsum(u)
    idx = np.arange(1, len(v) + 1)
    rho = np.nonzero(u * idx > (css - 1))[0][-1]
    theta = (css[rho] - 1) / (rho + 1.0)
    return np.maximum(v - theta, 0.0)


class _Products:
    """The covariance ``a a' + ridge`` without its n x n matrix; ``a`` has a column per day."""

    def __init__(self, a: np.ndarray, ridge: float):
        self.a, self.ridge = a, ridge

    def __matmul__(self, w: np.ndarray) -> np.ndarray:
        return self.a @ (w @ self.a) + self.ridge * w

    def largest(self) -> float:
        """The largest eigenvalue."""
        return np.linalg.norm(self.a, 2) ** 2 + self.ridge


def _long_only(cov: np.ndarray | _Products, mu: np.ndarray, risk_aversion: float, iters: int = 20_000) -> np.ndarray:
    """Minimum of ``w'Cw - (2/risk_aversion) mu'w`` on the simplex (mu = 0: minimum variance).

    Projected gradients with momentum, which starts anew whenever it points uphill; it
    converges for hundreds of names with few returns, too.
    """
    n = len(mu)
    w = ahead = np.full(n, 1.0 / n)
    pace = 1.0
    largest = cov.largest() if isinstance(cov, _Products) else np.linalg.eigvalsh(cov).max()
    step = 1.0 / (2 * largest + 1e-12)
    for _ in range(iters):
        w_new = _project_simplex(ahead - step * (2 * (cov @ ahead) - (2.0 / risk_aversion) * mu))
        if np.abs(w_new - ahead).sum() < 1e-12:
            return w_new
        if (ahead - w_new) @ (w_new - w) > 0:
            pace = 1.0
        faster = (1 + np.sqrt(1 + 4 * pace * pace)) / 2
        ahead = w_new + (pace - 1) / faster * (w_new - w)
        w, pace = w_new, faster
    return w


def _risk_parity(a: np.ndarray, ridge: float, iters: int = 1000) -> np.ndarray:
    """Equal risk contributions ``w_i (C w)_i`` for ``C = a a' + ridge``, scaled to sum to one.

    They minimise ``w'Cw / 2 - sum(log w_i) / n``.  With more names than days,
    Newton's method finds ``v = a'w``, a number per day, from which each weight
    follows as the positive root of a quadratic.  Otherwise the weights
    themselves are improved one by one.
    """
    n, days = a.shape
    b = 1.0 / n
    if n > days and ridge > 0:

        def weights(v: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            c = a @ v
            root = np.sqrt(c * c + 4 * ridge * b)
            return np.where(c > 0, 2 * b / (root + np.abs(c)), (root + np.abs(c)) / (2 * ridge)), root

        v = np.full(n, 1.0 / np.sqrt((a * a).sum() + n * ridge)) @ a
        w, root = weights(v)
        for _ in range(iters):
            rest = v - w @ a
            move = -np.linalg.solve(np.eye(days) + (a * (w / root)[:, None]).T @ a, rest)
            size, slope = 1.0, abs(rest @ move)
            while size > 1e-10:
                w, root = weights(v + size * move)
                if abs((v + size * move - w @ a) @ move) <= 0.9 * slope:
                    break
                size /= 2
            v = v + size * move
            if np.abs(size * move).max() < 1e-13 * max(1.0, np.abs(v).max()):
                break
        return w / w.sum()
    cov = a @ a.T + ridge * np.eye(n)
    w = np.full(n, 1.0 / np.sqrt(np.trace(cov)))
    for _ in range(iters):
        prev = w.copy()
        for i in range(n):
            rest = cov[i] @ w - cov[i, i] * w[i]
            w[i] = (-rest + np.sqrt(rest * rest + 4 * cov[i, i] * b)) / (2 * cov[i, i])
        if np.abs(w - prev).max() < 1e-14 * max(1.0, np.abs(w).max()):
            break
    return w / w.sum()


def _weights_group(pdf: pd.DataFrame, window: int, risk_aversion: float, ridge: float) -> pd.DataFrame:
    """Weights of one model and day, from each name's returns: a list ``r``, or a row per return and its place ``k``."""
    if "k" in pdf:
        pdf = pdf.sort_values("k").groupby(["model", "trade_date", INST], as_index=False).agg({"r": list})
    pdf = pdf[pdf["r"].map(len) == window].sort_values(INST)
    if pdf.empty:
        return pd.DataFrame(columns=["model", "trade_date", INST, "method", "weight"])
    x = np.stack(pdf["r"])
    mu = x.mean(axis=1)
    # The covariance is a product of this matrix, which has far fewer columns than a market has names.
    a = (x - mu[:, None]) / np.sqrt(window - 1)
    plans = {
        "min_variance": _long_only(_Products(a, ridge), np.zeros(len(x)), risk_aversion),
        "mean_variance": _long_only(_Products(a, ridge), mu, risk_aversion),
        "risk_parity": _risk_parity(a, ridge),
    }
    return pd.concat([pdf[["model", "trade_date", INST]].assign(method=method, weight=w) for method, w in plans.items()])


def optimal_weights(
    picks: DataFrame, returns: DataFrame, window: int = 60, risk_aversion: float = 1.0, ridge: float = 1e-8
) -> DataFrame:
    """Long-only minimum-variance, mean-variance and risk-parity weights per (model, date).

    ``picks`` holds (model, trade_date, t, instrument), at most a market's names
    per day.  A day's trailing ``window`` returns are one list per instrument,
    and one grouped Arrow UDF per (model, date) solves the three problems.
    """
    wanted = picks.groupBy(INST, "t").agg(F.collect_set(F.struct("model", "trade_date")).alias("books"))
    past = Window.partitionBy(INST).orderBy("t").rangeBetween(1 - window, 0)
    r = returns.where(finite("change")).select(INST, "t", "change").join(wanted, [INST, "t"], "left")
    r = r.select(INST, "books", F.collect_list("change").over(past).alias("r")).where(F.col("books").isNotNull() & (F.size("r") == window))
    rows = r.select(F.inline("books"), INST, "r")
    schema = "model string, trade_date date, instrument string, method string, weight double"
    return spread_by_key(rows, "model", "trade_date").groupBy("model", "trade_date").applyInPandas(
        lambda pdf: _weights_group(pdf, window, risk_aversion, ridge), schema
    )


# ---------------------------------------------------------------- rolling statistical risk model
ROLLING_SCHEMA = "trade_date date, kind string, instrument string, i int, j int, value double"


def _pca_decompose(x: np.ndarray, n_factors: int):
    """Exposures ``F`` (n x k), factor returns ``B`` (T x k) and residuals of a centred T x n matrix."""
    u, s, vt = np.linalg.svd(x, full_matrices=False)
    k = min(n_factors, vt.shape[0])
    comp = vt[:k]
    # Fix each component's sign: its largest loading is positive.
    flip = np.sign(comp[np.arange(k), np.abs(comp).argmax(axis=1)])
    flip[flip == 0] = 1.0
    comp = comp * flip[:, None]
    b = x @ comp.T
    return comp.T, b, x - b @ comp


def _risk_window(r: np.ndarray, n_factors: int, lower: float, upper: float):
    """Clip each column to its own quantiles, scale to percent, fill gaps with 0, centre, decompose."""
    with np.errstate(all="ignore"):
        lo = np.nanquantile(r, lower, axis=0)
        hi = np.nanquantile(r, upper, axis=0)
    x = np.clip(r, lo, hi) * 100.0
    x = np.nan_to_num(x, nan=0.0, posinf=0.0, neginf=0.0)
    x = x - x.mean(axis=0)
    f, b, resid = _pca_decompose(x, n_factors)
    cov_b = np.atleast_2d(np.cov(b.T)) if b.shape[0] > 1 else np.zeros((b.shape[1], b.shape[1]))
    return f, cov_b, resid.var(axis=0)


def _rolling_chunk(rets: pd.DataFrame, members: pd.DataFrame, window: int, n_factors: int, lower: float, upper: float):
    out = []
    if members.empty:
        return pd.DataFrame(columns=["trade_date", "kind", INST, "i", "j", "value"])
    grid = rets.pivot_table(index="t", columns=INST, values="r", aggfunc="first") if not rets.empty else pd.DataFrame()
    for (d, t), m in members.groupby(["trade_date", "t"]):
        names = sorted(m[INST].unique())
        # Prices of slots t-window+1 .. t give window-1 returns; the first row has none.
        rows = range(int(t) - window + 1, int(t) + 1)
        r = grid.reindex(index=rows, columns=names).to_numpy(dtype="float64")
        r[0, :] = np.nan
        with np.errstate(all="ignore"):
            f, cov_b, var_u = _risk_window(r, n_factors, lower, upper)
        for a, name in enumerate(names):
            for k in range(f.shape[1]):
                out.append((d, "exposure", name, k, None, float(f[a, k])))
            out.append((d, "specific_risk", name, None, None, float(np.sqrt(var_u[a]))))
        for a in range(cov_b.shape[0]):
            for b in range(cov_b.shape[1]):
                out.append((d, "factor_cov", None, a, b, float(cov_b[a, b])))
    res = pd.DataFrame(out, columns=["trade_date", "kind", INST, "i", "j", "value"])
    return res.astype({"i": "Int32", "j": "Int32"})


def rolling_factor_risk(
    returns: DataFrame,
    members: DataFrame,
    window: int = DEFAULT_WINDOW,
    n_factors: int = 10,
    lower: float = 0.025,
    upper: float = 0.975,
    chunk: int = 20,
) -> DataFrame:
    """A statistical (principal-component) risk model for every date of the membership table.

    ``returns`` are (instrument, t, change) daily returns and ``members`` the
    (instrument, trade_date, t) rows of the universe.  For a date at slot ``t``
    the window is the members' returns over slots ``t - window + 2 .. t`` (the
    first of the ``window`` price slots has no return); each member's returns
    are clipped to its own ``lower``/``upper`` quantiles, scaled to percent,
    gaps filled with 0 and centred.  The output is a long table: ``exposure``
    rows (instrument, factor ``i``), ``factor_cov`` rows (``i``, ``j``) and
    ``specific_risk`` rows (residual volatility per instrument).

    Dates are grouped into runs of ``chunk`` consecutive slots; a return row is
    sent to every run whose windows cover it, so it is copied about
    ``window / chunk`` times instead of ``window`` times, and a group holds one
    run's members over ``window + chunk`` slots - bounded by the index size.
    """
    m = members.where(F.col("t") >= window - 1).select(INST, "trade_date", "t", (F.col("t") / chunk).cast("int").alias("g"))
    span = F.sequence((F.col("t") / chunk).cast("int"), ((F.col("t") + window - 2) / chunk).cast("int"))
    r = returns.where(finite("change")).select(INST, "t", F.col("change").alias("r"), F.explode(span).alias("g"))
    r = r.join(m.select(INST, "g").distinct(), [INST, "g"], "left_semi")
    return (
        r.groupBy("g")
        .cogroup(m.groupBy("g"))
        .applyInPandas(lambda a, b: _rolling_chunk(a, b, window, n_factors, lower, upper), ROLLING_SCHEMA)
    )


def oas(pairs: DataFrame, window: int = DEFAULT_WINDOW, published: bool = False, centred: DataFrame | None = None) -> DataFrame:
    """Oracle-approximating shrinkage of the sample covariance toward ``mu * I``.

    With ``p`` instruments, ``n = window`` observations, ``tr(S)^2`` and
    ``tr(S^2)``, the default intensity is
    ``(1 - 2/p)(tr(S^2) + tr(S)^2) / ((n + 1 - 2/p)(tr(S^2) + tr(S)^2 / p))``,
    not clipped.  ``published=True`` uses
    the form of Chen et al. (2010): ``((1 - 2/p) tr(S^2) + tr(S)^2) /
    ((n + 1 - 2/p)(tr(S^2) - tr(S)^2 / p))``, clipped to at most 1.

    Both traces come from the ``centred`` returns of the pairs, whose products
    between days need no pass over the pairs; without them, from the pairs.
    """
    diag = F.col("i") == F.col("j")
    if centred is not None:
        stats = _traces(_series(centred), window).select("asof", F.col("n").alias("p"), "trace", F.col("frob").alias("tr_s2"))
    else:
        # A row per date; the pairs are made again for the result, as they take far more room than time.
        stats = pairs.groupBy("asof").agg(
            F.count_if(diag).alias("p"),
            F.sum(F.when(diag, F.col("cov"))).alias("trace"),
            F.sum(F.when(diag, F.col("cov") ** 2).otherwise(2 * F.col("cov") ** 2)).alias("tr_s2"),
        )
    p, tr, tr_s2 = F.col("p").cast("double"), F.col("trace"), F.col("tr_s2")
    tr2 = tr * tr
    if published:
        alpha = F.least(F.lit(1.0), F.try_divide((1 - 2 / p) * tr_s2 + tr2, (window + 1 - 2 / p) * (tr_s2 - tr2 / p)))
    else:
        alpha = F.try_divide((1 - 2 / p) * (tr_s2 + tr2), (window + 1 - 2 / p) * (tr_s2 + tr2 / p))
    params = F.broadcast(materialize(stats).select("asof", (tr / p).alias("mu"), F.coalesce(alpha, F.lit(0.0)).alias("alpha")))
    j = pairs.join(params, "asof")
    shrunk = (1 - F.col("alpha")) * F.col("cov") + F.when(diag, F.col("alpha") * F.col("mu")).otherwise(0.0)
    return j.select("asof", "i", "j", shrunk.alias("cov"), "alpha")


def active_risk(
    weights: DataFrame, bench: DataFrame, exposures: DataFrame, scores: DataFrame | None = None, by: Sequence[str] = ()
) -> DataFrame:
    """Active weight, factor exposure, expected excess return and tracking variance for given weights.

    ``weights`` and ``bench`` are (trade_date, instrument, weight); the risk
    model is the long table of ``rolling_factor_risk`` (exposure, factor_cov
    and specific_risk rows).  Tracking variance is ``x' F C F' x +
    sum(d_i^2 x_i^2)`` for the active weights ``x``, computed as joins and
    sums: first the active factor exposure ``F' x`` per factor, then the
    quadratic form over the (small) factor covariance.  ``by`` names further key
    columns of the weights and scores, each a book of its own.
    """
    day = [*by, "trade_date"]
    w = weights.select(*day, INST, F.col("weight").alias("w"))
    b = bench.select(*day, INST, F.col("weight").alias("wb"))
    act = w.join(b, [*day, INST], "full").select(
        *day, INST, (F.coalesce("w", F.lit(0.0)) - F.coalesce("wb", F.lit(0.0))).alias("active")
    )
    expo = exposures.where(F.col("kind") == "exposure").select("trade_date", INST, F.col("i").alias("factor"), F.col("value").alias("e"))
    fexp = act.join(expo, ["trade_date", INST]).groupBy(*day, "factor").agg(F.sum(F.col("active") * F.col("e")).alias("fx"))
    cov = exposures.where(F.col("kind") == "factor_cov").select("trade_date", F.col("i").alias("factor"), F.col("j").alias("other"), F.col("value").alias("c"))
    quad = (
        fexp.join(cov, ["trade_date", "factor"])
        .join(fexp.select(*day, F.col("factor").alias("other"), F.col("fx").alias("fy")), [*day, "other"])
        .groupBy(*day)
        .agg(F.sum(F.col("fx") * F.col("c") * F.col("fy")).alias("factor_var"))
    )
    spec = exposures.where(F.col("kind") == "specific_risk").select("trade_date", INST, F.col("value").alias("d"))
    sv = act.join(spec, ["trade_date", INST]).groupBy(*day).agg(
        F.sum((F.col("d") * F.col("active")) ** 2).alias("specific_var")
    )
    out = act.groupBy(*day).agg(F.sum(F.abs("active")).alias("gross_active")).join(quad, day, "left").join(
        sv, day, "left"
    )
    if scores is not None:
        er = act.join(scores.select(*day, INST, "score"), [*day, INST]).groupBy(*day).agg(
            F.sum(F.col("active") * F.col("score")).alias("expected_excess")
        )
        out = out.join(er, day, "left")
    tv = F.coalesce(F.col("factor_var"), F.lit(0.0)) + F.coalesce(F.col("specific_var"), F.lit(0.0))
    return out.withColumn("tracking_var", tv)
