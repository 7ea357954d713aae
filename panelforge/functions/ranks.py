"""Ranks with ties averaged, as cross-sectional and rolling ranks define them.

The average rank of a value is the mean of the first and last positions its
tie group occupies.  Neither ``percent_rank`` nor ``cume_dist`` gives that, but
the two ``rank()`` orders do: the lowest position is ``rank`` ascending and the
highest is ``n + 1 - rank`` descending.
"""

from __future__ import annotations

from pyspark.sql import Column, Window
from pyspark.sql import functions as F


def average_rank(x: str, part: list[str], valid: Column | None = None) -> Column:
    """1-based average rank of ``x`` within ``part``; rows failing ``valid`` get NULL.

    Rows outside ``valid`` are ranked in a separate group (keyed by the
    validity flag) so they neither count nor take positions.
    """
    ok = F.col(x).isNotNull() if valid is None else valid
    grp = F.coalesce(ok, F.lit(False))
    asc = Window.partitionBy(*part, grp).orderBy(F.col(x).asc())
    desc = Window.partitionBy(*part, grp).orderBy(F.col(x).desc())
    n = F.count(F.lit(1)).over(Window.partitionBy(*part, grp))
    lo = F.rank().over(asc)
    hi = n + 1 - F.rank().over(desc)
    return F.when(grp, (lo + hi).cast("double") / 2.0)


def average_pct(x: str, part: list[str], valid: Column | None = None) -> Column:
    """Average rank divided by the number of valid values, in (0, 1]."""
    ok = F.col(x).isNotNull() if valid is None else valid
    grp = F.coalesce(ok, F.lit(False))
    n = F.count(F.lit(1)).over(Window.partitionBy(*part, grp))
    return F.when(grp, average_rank(x, part, ok) / n)


def global_pct_rank(df, value: Column, group: Column | None = None, out: str = "pct"):
    """Average rank over the whole frame (or per ``group``) divided by the count, for every row of ``df``.

    A frame-wide rank cannot run in one ordered window: that would put every
    row in one task.  Instead the distinct (group, value) pairs are counted
    first (copies of a value collapse map-side, so a value held by a third of
    the rows is one row), range-partitioned by (group, value) and summed
    cumulatively inside each range; each range's offset is the total of the
    ranges before it - a table of (range, group) sums small enough to
    broadcast.  The counted pairs are checkpointed so that both passes see the
    same ranges.  NULL values get NULL.
    """
    from panelforge.operators.common import materialize

    spark = df.sparkSession
    n_parts = max(spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions", "200")))
    g = group if group is not None else F.lit(0)
    keyed = df.withColumn("__g", g).withColumn("__v", value)
    counts = keyed.where(F.col("__v").isNotNull()).groupBy("__g", "__v").agg(F.count(F.lit(1)).alias("__c"))
    ranged = counts.repartitionByRange(n_parts, "__g", "__v").withColumn("__pid", F.spark_partition_id())
    within = Window.partitionBy("__pid", "__g").orderBy("__v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranged = materialize(ranged.withColumn("__cum", F.sum("__c").over(within)))
    sizes = ranged.groupBy("__pid", "__g").agg(F.sum("__c").alias("__s"))
    before = Window.partitionBy("__g").orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(
        "__pid", "__g", F.coalesce(F.sum("__s").over(before), F.lit(0)).alias("__off"), F.sum("__s").over(Window.partitionBy("__g")).alias("__n")
    )
    ranks = ranged.join(F.broadcast(offsets), ["__pid", "__g"]).select(
        "__g", "__v", ((F.col("__off") + F.col("__cum") - (F.col("__c") - 1) / 2.0) / F.col("__n")).alias(out)
    )
    return keyed.join(ranks, ["__g", "__v"], "left").drop("__g", "__v")
