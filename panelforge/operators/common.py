"""Plan-shaping helpers used across operators.

* :func:`broadcast_if_small` broadcasts a side only after checking its row
  count, and otherwise leaves the join to the planner (sort-merge, or a
  runtime broadcast chosen by adaptive execution).
* :func:`expand_counts` turns ``(row, n)`` back into ``n`` rows while spreading
  a very large ``n`` over many tasks.
* :func:`materialize` cuts a long lineage by checkpointing into the shared
  folder the session names in ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Tasks per core for CPU-bound per-key window work (balances uneven key hashing).
TASKS_PER_CORE = 4
# Default row bound under which a dimension table is broadcast.
BROADCAST_MAX_ROWS = 2_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Hint a broadcast when ``df`` has at most ``max_rows`` rows.

    The check runs ``limit(max_rows + 1).count()``, which stops reading as soon
    as the bound is exceeded.  Larger inputs are returned unhinted so the
    planner shuffles them instead.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def expand_counts(df: DataFrame, n_col: str, chunk: int = 1 << 16) -> DataFrame:
    """Repeat each row ``n_col`` times (rows with ``n <= 0`` vanish).

    A row is first split into ``ceil(n / chunk)`` chunk rows, which are
    hash-partitioned by the row and the chunk number before each chunk is
    exploded.  One row repeated a billion times therefore fans out over many
    tasks instead of one.
    """
    n = F.col(n_col).cast("long")
    cols = [c for c in df.columns if c != n_col]
    chunks = (
        df.where(n > 0)
        .withColumn("__chunk", F.explode(F.sequence(F.lit(0).cast("long"), F.ceil(n / chunk).cast("long") - 1)))
        .withColumn("__size", F.least(F.lit(chunk).cast("long"), n - F.col("__chunk") * chunk))
    )
    spread = chunks.repartition(F.xxhash64(*[F.col(c) for c in cols], F.col("__chunk")))
    return spread.withColumn("__i", F.explode(F.sequence(F.lit(1).cast("long"), F.col("__size")))).select(*cols)


def spread_by_key(df: DataFrame, *keys: str) -> DataFrame:
    """Hash-partition ``df`` by ``keys`` over every core of the cluster.

    Per-key window work is CPU-bound while its input is small in bytes, so
    adaptive execution would coalesce the shuffle into a few partitions and
    run the windows on a few cores.  An explicit partition count keeps
    several tasks per core; later windows on the same keys reuse this
    partitioning without another exchange.  Keys hash unevenly into few
    partitions, so the count is four per core (measured: about 10% faster
    than two per core for the 158 factors), or the configured shuffle
    partitions when that is larger.
    """
    spark = df.sparkSession
    n = max(TASKS_PER_CORE * spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions", "200")))
    return df.repartition(n, *keys)


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` into ``spark.checkpoint.dir`` to cut its lineage.

    The folder comes from the session's configuration, which on a cluster is
    shared storage that survives the loss of an executor.  Callers rely on
    stable rows, so a missing setting is an error.
    """
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        conf_dir = df.sparkSession.conf.get("spark.checkpoint.dir", None)
        if not conf_dir:
            raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
        sc.setCheckpointDir(conf_dir)
    return df.checkpoint(eager=True)


def calendar_index(trade_days: DataFrame, date_col: str = "trade_date") -> DataFrame:
    """Trading calendar with ``t``, the 0-based position of each date.

    A calendar holds at most one row per day, so numbering it in one ordered
    window is bounded by the length of the span (about 250 rows a year).
    """
    w = Window.orderBy(date_col)
    return trade_days.where(F.col(date_col).isNotNull()).select(
        F.col(date_col).alias("trade_date")
    ).distinct().select("trade_date", (F.row_number().over(w) - 1).cast("int").alias("t"))


def new_folder(spark, name: str) -> str:
    """A fresh folder for ``name`` under the session's ``spark.checkpoint.dir`` (shared storage on a cluster)."""
    base = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        raise RuntimeError("spark.checkpoint.dir is not set; this job stores its state there")
    return os.path.join(base, f"{name}-{uuid.uuid4().hex}")

