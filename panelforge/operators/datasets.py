"""Training-set preparation: segments, ratio splits, sequence samples, manifests."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelforge.functions.arith import finite
from panelforge.functions.windows import trailing
from panelforge.operators.common import broadcast_if_small
from panelforge.operators.signals import SEGMENTS, segment_of
from panelforge.sources.store import write_changed

INST = "instrument"


def split_segments(rows: DataFrame, segments=SEGMENTS) -> DataFrame:
    """Tag rows with the closed date segment they fall in; rows outside every segment are dropped."""
    tagged = rows.select(INST, "trade_date", segment_of("trade_date", segments).alias("segment"))
    return tagged.where(F.col("segment").isNotNull())


def split_by_ratio(labels: DataFrame, train: float = 0.7, valid: float = 0.15) -> DataFrame:
    """Chronological split by row count that keeps each date whole.

    Rows are counted per date (an aggregate), the running count over dates
    is a window over the date dimension only, and the per-date segment is
    joined back as a bounded broadcast.
    """
    ok = labels.where(finite("label"))
    per_date = ok.groupBy("trade_date").agg(F.count(F.lit(1)).alias("c"))
    w = Window.orderBy("trade_date").rowsBetween(Window.unboundedPreceding, -1)
    total = F.sum("c").over(Window.partitionBy())
    before = F.coalesce(F.sum("c").over(w), F.lit(0))
    seg = (
        F.when(before < train * total, F.lit("train"))
        .when(before < (train + valid) * total, F.lit("valid"))
        .otherwise(F.lit("test"))
    )
    dates = broadcast_if_small(per_date.select("trade_date", seg.alias("segment")))
    return ok.join(dates, "trade_date").select(INST, "trade_date", "segment")


SEQ_FEATURES = ["ret", "log_ret", "hl_range", "gap"]


def sequence_samples(feats: DataFrame, step_len: int = 8, cols=SEQ_FEATURES) -> DataFrame:
    """Trailing ``step_len`` rows of features per instrument and date, oldest first, left-padded.

    The frame is a fixed ``step_len`` rows, so each sample is built from a
    bounded window of its own instrument with no self-join.
    """
    elem = F.array(*[F.col(c).cast("double") for c in cols])
    hist = F.collect_list(F.struct(F.col("t").alias("t"), elem.alias("v"))).over(trailing(INST, "t", step_len))
    staged = feats.select(INST, "trade_date", "label", F.array_sort(hist).alias("h"))
    vals = F.transform("h", lambda s: s["v"])
    pad = F.array_repeat(F.array(*[F.lit(None).cast("double") for _ in cols]), F.lit(step_len) - F.size("h"))
    return staged.select(INST, "trade_date", F.concat(pad, vals).alias("x"), "label")


def calendar_windows(rows: DataFrame, by: list[str], value: Column, length: int = 30, fill: str = "both") -> DataFrame:
    """Add ``x``: ``value``, an array, on each of the ``length`` trading days that end at the row, oldest first.

    ``rows`` has one row per ``by`` and calendar position ``t``.  A day without
    a row takes the value of the latest earlier row in the window, else of the
    earliest later one (``both``), or NULLs where no earlier one exists
    (``forward``), or always (``none``).  Each row of a window is repeated up to
    the next one, so the work follows the window's length.
    """
    if fill not in ("both", "forward", "none"):
        raise ValueError(f"unknown fill {fill!r}")
    near = Window.partitionBy(*by).orderBy("t").rangeBetween(-(length - 1), 0)
    staged = rows.withColumn("__v", value).withColumn("__h", F.array_sort(F.collect_list(F.struct("t", F.col("__v").alias("v"))).over(near)))
    empty = F.transform("__v", lambda _: F.lit(None).cast("double"))
    first = F.col("__h")[0]
    head = F.array_repeat(first["v"] if fill == "both" else empty, F.greatest(F.lit(0), first["t"] - F.col("t") + length - 1))
    days = lambda i: F.coalesce(F.get("__h", i + 1)["t"], F.col("t") + 1) - F.get("__h", i)["t"]
    if fill == "none":
        spread = F.transform("__h", lambda e, i: F.concat(F.array(e["v"]), F.array_repeat(empty, days(i) - 1)))
    else:
        spread = F.transform("__h", lambda e, i: F.array_repeat(e["v"], days(i)))
    return staged.withColumn("x", F.concat(head, F.flatten(spread))).drop("__v", "__h")


def complete_rows(features: DataFrame, labels: DataFrame, names: list[str]) -> DataFrame:
    """Feature rows joined to labels where every feature and the label are finite."""
    j = features.join(labels.select(INST, "trade_date", "label"), [INST, "trade_date"])
    ok = finite("label")
    for n in names:
        ok = ok & finite(n)
    return j.where(ok)


def training_manifest(rows: DataFrame, names: list[str], segments=SEGMENTS) -> DataFrame:
    """Per segment: rows, distinct instruments, feature count and date range."""
    tagged = rows.withColumn("segment", segment_of("trade_date", segments)).where(F.col("segment").isNotNull())
    return tagged.groupBy("segment").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.countDistinct(INST).alias("n_instruments"),
        F.lit(len(names)).cast("int").alias("n_features"),
        F.min("trade_date").alias("first_date"),
        F.max("trade_date").alias("last_date"),
    )


def write_training_data(rows: DataFrame, names: list[str], out_dir: str, segments=SEGMENTS) -> DataFrame:
    """Write complete rows partitioned by segment, plus a manifest with the feature names.

    Only segments whose rows changed are written to ``out_dir/rows``; returns the manifest in ``out_dir/manifest``.
    """
    tagged = rows.withColumn("segment", segment_of("trade_date", segments)).where(F.col("segment").isNotNull())
    write_changed(tagged.select(INST, "trade_date", *names, "label", "segment"), f"{out_dir}/rows", "segment", [INST, "trade_date"])
    stored = rows.sparkSession.read.parquet(f"{out_dir}/rows")
    manifest = training_manifest(stored.drop("segment"), names, segments).withColumn("feature_names", F.array(*[F.lit(n) for n in names]))
    write_changed(manifest, f"{out_dir}/manifest")
    return rows.sparkSession.read.parquet(f"{out_dir}/manifest")
