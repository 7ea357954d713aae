"""Whitening and hard negatives against direct calculations on small made-up vectors."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from panelforge.llm import negatives, whitening
from panelforge.llm.vectors import quantised

POINTS = "vec_id long, label int, point array<long>, component string"


def whitened(spark, points: np.ndarray, components: int = 16):
    rows = [(i, 0, p.tolist(), "extra") for i, p in enumerate(points)]
    found = whitening.whiten(spark.createDataFrame(rows, POINTS), components).toPandas().sort_values(["vec_id", "component"])
    return found, found["whitened"].to_numpy().reshape(len(points), -1)


def test_whitening_far_from_zero(spark):
    rng = np.random.default_rng(2)
    points = np.floor(rng.normal(size=(500, 20)) @ rng.normal(size=(20, 20)) * 30).astype(np.int64) + 1_000_000
    points[50:200] = points[50]  # repeated points count once
    found, white = whitened(spark, points)
    fit = np.unique(points, axis=0)
    n, total = len(fit), fit.sum(axis=0)
    centred = (n * points - total) / n
    values, axes = np.linalg.eigh((lambda c: c.T @ c / n)((n * fit - total) / n))
    values, axes = values[::-1], axes[:, ::-1][:, :16]
    want = centred @ axes / np.sqrt(values[:16])
    assert np.allclose(white, want * np.sign((white * want).sum(axis=0)), rtol=1e-8, atol=1e-9)
    first = found[found["component"] == 1]
    assert [int(x) for x in first["deviation"]] == [sum(int(v) ** 2 for v in row) for row in n * points - total]
    assert (found["n"] == n).all() and found["identity_error"].max() < 1e-9
    assert np.allclose(found["explained"][:16], values[:16] / values.sum())


def test_deviations_beyond_64_bits(spark):
    points = np.array([[0, 0], [1 << 40, 5], [0, 7]])
    found, _ = whitened(spark, points)
    assert int(found["deviation"].iloc[0]) == (1 << 40) ** 2 + 12**2


def test_whitening_of_dependent_equal_or_no_points(spark):
    rng = np.random.default_rng(3)
    flat = rng.integers(-50, 50, size=(40, 3))
    found, white = whitened(spark, np.concatenate([flat, flat[:, :1] * 2, flat[:, :1] * 0 + 9], axis=1))
    assert np.allclose(white[:, :3].T @ white[:, :3] / 40, np.eye(3), atol=1e-9) and np.isnan(white[:, 3:]).all()
    assert np.allclose(found["explained"][:5].sum(), 1) and (found["explained"][3:5] == 0).all()
    found, white = whitened(spark, np.full((4, 2), 3))
    assert len(found) == 8 and np.isnan(white).all() and found["explained"].isna().all() and (found["deviation"] == 0).all()
    assert whitening.whiten(spark.createDataFrame([], POINTS)).count() == 0


def test_quantised_drops_what_is_not_a_sound_vector(spark):
    rows = [(1, [0.5, -0.01]), (2, None), (3, [float("nan"), 1.0]), (4, [float("inf"), 1.0]), (5, [None, 1.0]), (6, [1.0]), (7, []), (8, [0.0, 0.0])]
    found = quantised(spark.createDataFrame(rows, "vec_id long, embedding array<float>"), 64).collect()
    assert {r["vec_id"]: r["point"] for r in found} == {1: [32, -1], 8: [0, 0]}


def mined(ids, labels, points, is_anchor) -> set[tuple]:
    """Hard negatives by trying every row."""
    found, best = set(), lambda rows, k: sorted(rows, key=lambda x: (-x[0], x[1]))[:k]
    for a in np.flatnonzero(is_anchor(ids)):
        score = [int(sum(int(x) * int(y) for x, y in zip(points[a], p))) for p in points]
        for p, positive in best([(score[i], ids[i]) for i in range(len(ids)) if i != a and labels[i] == labels[a]], 5):
            fits = [(s, i) for s, i, label in zip(score, ids, labels) if label != labels[a] and 30 * p <= 100 * s <= 90 * p]
            found |= {(int(ids[a]), int(positive), rank, int(i), p, s) for rank, (s, i) in enumerate(best(fits, 10), 1)}
    return found


COLUMNS = ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]


@pytest.mark.parametrize("spread", [0.05, 1.0])
def test_hard_negatives(spark, monkeypatch, spread):
    """Both where segment summaries decide nearly all pairs and where they decide none; with ties, in several blocks."""
    monkeypatch.setattr(negatives, "BLOCK_ROWS", 70)
    monkeypatch.setattr(negatives, "PAIRS", 500)
    rng = np.random.default_rng(4)
    level = np.repeat(rng.normal(size=(6, 8)), 4, axis=1)
    labels = rng.integers(0, 4, 600)
    points = np.floor(40 * (level[rng.integers(0, 6, 600)] + spread * rng.normal(size=(600, 32)))).astype(np.int64)
    points[100:180] = points[100]
    ids = np.arange(600)
    rows = [(i, int(label), p.tolist(), "extra") for i, label, p in zip(ids.tolist(), labels, points)]
    odd = [(None, 1, rows[0][2], ""), (900, None, rows[0][2], "")]
    found = negatives.hard_negatives(spark.createDataFrame(rows + odd, POINTS), F.col("vec_id") % 5 == 0).select(COLUMNS).collect()
    assert len(found) == len(set(found)) and set(map(tuple, found)) == mined(ids, labels, points, lambda x: x % 5 == 0)


def test_few_rows_and_repeated_anchors(spark):
    rows = [(0, 1, [10, 0], ""), (0, 1, [10, 0], ""), (1, 1, [10, 1], ""), (2, 2, [5, 0], ""), (2, 2, [5, 0], ""), (3, 2, [-5, 0], "")]
    found = negatives.hard_negatives(spark.createDataFrame(rows, POINTS), F.col("vec_id") == 0).select(COLUMNS).collect()
    assert sorted(map(tuple, found)) == [(0, 1, 1, 2, 100, 50), (0, 1, 2, 2, 100, 50)]
    assert negatives.hard_negatives(spark.createDataFrame([], POINTS), F.lit(True)).count() == 0
