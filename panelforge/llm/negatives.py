"""Hard negatives for contrastive training, found exactly by bounding scores from segment summaries.

A vector is cut into segments.  With the mean and the deviation of each segment
of two vectors, their inner product lies within the sum of the deviations'
products around the sum of the means' products.  Few long segments come first,
then more and shorter ones; only pairs whose bounds still allow them a place
in the result are multiplied out.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelforge.llm.common import saved
from panelforge.llm.vectors import matrix

# Segments of a vector, level by level.
LEVELS = (4, 16)
# Vectors, and anchors, that meet in one task at most.
BLOCK_ROWS = 50_000
# Pairs whose bounds are held at once.
PAIRS = 1 << 20
ANY_SCORE = 1 << 62


def segment_summaries(vectors: np.ndarray, segments: int) -> tuple[np.ndarray, np.ndarray]:
    """Mean and deviation of each segment, both times the root of its length, so that products add up to scores."""
    length = vectors.shape[1]
    starts = np.unique(np.arange(min(segments, length)) * length // min(segments, length))
    sizes = np.diff(np.append(starts, length))
    total = np.add.reduceat(vectors, starts, axis=1)
    squares = np.add.reduceat(vectors**2, starts, axis=1)
    return total / np.sqrt(sizes), np.sqrt(np.maximum(0, squares - total**2 / sizes))


def _best(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Positions of the ``k`` largest scores, ties to the smaller id."""
    at = np.arange(len(scores))
    if len(scores) > k:
        at = np.flatnonzero(scores >= np.partition(scores, -k)[-k])
    return at[np.lexsort((ids[at], -scores[at]))[:k]]


def best_in_windows(anchors: pa.Table, rows: pa.Table, k: int, same_label: bool) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """For each anchor and each of its score windows, the ids and scores of the ``k`` best rows inside.

    ``anchors`` has ``anchor_id, label, point, least, most``, the last two being
    lists with one entry per window; ``rows`` has ``vec_id, label, point``.
    """
    a, b = matrix(anchors["point"]), matrix(rows["point"])
    exact_floats = float(np.abs(a).max()) * float(np.abs(b).max()) * a.shape[1] < 2**53
    fa, fb = a.astype(float), b.astype(float)
    if exact_floats:
        a, b = fa, fb
    levels = [(*segment_summaries(fa, n), *segment_summaries(fb, n)) for n in LEVELS if n < a.shape[1]]
    slack = 1e-9 * (1 + np.linalg.norm(fa, axis=1).max() * np.linalg.norm(fb, axis=1).max())
    ids, labels = (rows[c].to_numpy() for c in ("vec_id", "label"))
    anchor_ids, anchor_labels = (anchors[c].to_numpy() for c in ("anchor_id", "label"))
    least, most = (anchors[c].to_pylist() for c in ("least", "most"))
    step = max(1, PAIRS // (len(ids) * max(1, max(map(len, least)))))
    for start in range(0, len(a), step):
        part = np.arange(start, min(start + step, len(a)))
        of = np.repeat(np.arange(len(part)), [len(least[i]) for i in part])
        low = np.array([x for i in part for x in least[i]], float)[:, None]
        high = np.array([x for i in part for x in most[i]], float)[:, None]
        fits = (anchor_labels[part, None] == labels) == same_label
        fits &= anchor_ids[part, None] != ids
        open_ = fits[of]
        for mean, deviation, row_mean, row_deviation in levels:
            middle, spread = mean[part] @ row_mean.T, deviation[part] @ row_deviation.T + slack
            lower, upper = (middle - spread)[of], (middle + spread)[of]
            open_ &= (upper >= low) & (lower <= high)
            sure = open_ & (lower >= low) & (upper <= high)
            enough = np.flatnonzero(sure.sum(axis=1) >= k)
            if len(enough):
                reached = np.partition(np.where(sure[enough], lower[enough], -np.inf), -k, axis=1)[:, -k]
                open_[enough] &= upper[enough] >= reached[:, None]
        left = np.flatnonzero(open_.any(axis=0))
        score = a[part] @ b[left].T
        for w, i in enumerate(of):
            inside = np.flatnonzero(open_[w, left] & (score[i] >= low[w]) & (score[i] <= high[w]))
            found = inside[_best(score[i, inside], ids[left[inside]], k)]
            yield int(anchor_ids[part[i]]), w - int(np.searchsorted(of, i)), ids[left[found]], score[i, found].astype(np.int64)


def _search(anchors: DataFrame, rows: DataFrame, k: int, same_label: bool, blocks: int, anchor_blocks: int) -> DataFrame:
    """(anchor_id, window, rank, vec_id, score): the best rows of each window over all blocks of rows."""
    schema = pa.schema([("anchor_id", pa.int64()), ("window", pa.int32()), ("vec_id", pa.int64()), ("score", pa.int64())])

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        if not left.num_rows or not right.num_rows:
            return schema.empty_table()
        found = list(best_in_windows(left, right, k, same_label))
        sizes = [len(ids) for _, _, ids, _ in found]
        return pa.table(
            [
                pa.array(np.repeat([a for a, _, _, _ in found], sizes).astype(np.int64)),
                pa.array(np.repeat([w for _, w, _, _ in found], sizes).astype(np.int32)),
                pa.array(np.concatenate([ids for _, _, ids, _ in found])),
                pa.array(np.concatenate([score for _, _, _, score in found])),
            ],
            schema=schema,
        )

    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    left = anchors.withColumn("part", F.pmod(F.xxhash64("anchor_id"), F.lit(anchor_blocks)).cast("int")).withColumn("block", every(blocks))
    right = rows.withColumn("part", every(anchor_blocks))
    found = left.groupBy("part", "block").cogroup(right.groupBy("part", "block")).applyInArrow(search, "anchor_id long, window int, vec_id long, score long")
    order = Window.partitionBy("anchor_id", "window").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def hard_negatives(points: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10, percent: tuple[int, int] = (30, 90)) -> DataFrame:
    """For each anchor and each of its nearest rows of the same label, the rows of other labels that are nearly as near.

    ``points`` needs ``vec_id``, ``label`` and ``point``, vectors of whole
    numbers of one length; other columns are ignored.  ``is_anchor`` is a
    condition on ``vec_id``.  Scores are inner products, and ties go to the
    smaller id.  An anchor's positives are the ``positives`` best other rows of
    its label.  Its negatives for a positive are the ``negatives`` best rows of
    other labels whose score is from ``percent[0]`` to ``percent[1]`` percent
    of the positive's.  Returns ``anchor_id, positive_id, rank, negative_id,
    positive_score, negative_score, positive_rank``.

    Rows without id or label take no part.  Of anchor rows that repeat an id
    one counts, the greatest by label and point; as positives and negatives
    they count each, but not for themselves.  Fewer rows than asked for are all
    returned, an empty table gives an empty result.

    Every anchor meets every row, in blocks of both; a block's size is bounded.
    """
    usable = points.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull()).select(F.col("vec_id").cast("long"), F.col("label").cast("long"), "point")
    stored = saved(usable)
    chosen = F.max(F.struct("label", "point")).alias("row")
    anchors = stored.where(is_anchor).groupBy(F.col("vec_id").alias("anchor_id")).agg(chosen).select("anchor_id", "row.*")
    total = stored.count()
    blocks = max(math.ceil(total / BLOCK_ROWS), points.sparkSession.sparkContext.defaultParallelism)
    anchor_blocks = max(1, math.ceil(anchors.count() / BLOCK_ROWS))
    rows = stored.withColumn("at", F.monotonically_increasing_id()).withColumn("block", F.pmod("at", F.lit(blocks)).cast("int")).drop("at")

    any_score = [F.array(F.lit(x).cast("long")).alias(name) for x, name in ((-ANY_SCORE, "least"), (ANY_SCORE, "most"))]
    near = saved(_search(anchors.select("*", *any_score), rows, positives, True, blocks, anchor_blocks).withColumnsRenamed({"vec_id": "positive_id", "score": "positive_score", "rank": "positive_rank"}).drop("window"))
    scores = near.groupBy("anchor_id").agg(F.transform(F.array_sort(F.collect_list(F.struct("positive_rank", "positive_score"))), lambda x: x["positive_score"]).alias("scores"))
    # Whole scores s with percent[0] * p <= 100 * s <= percent[1] * p.
    least = F.transform("scores", lambda p: F.ceil(p * percent[0] / F.lit(100).cast("decimal(3,0)")).cast("long")).alias("least")
    most = F.transform("scores", lambda p: F.floor(p * percent[1] / F.lit(100).cast("decimal(3,0)")).cast("long")).alias("most")
    windows = anchors.join(scores, "anchor_id").select("anchor_id", "label", "point", least, most)
    found = _search(windows, rows, negatives, False, blocks, anchor_blocks).withColumn("positive_rank", F.col("window") + 1)
    return found.join(near, ["anchor_id", "positive_rank"]).select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"), "positive_rank"
    )
