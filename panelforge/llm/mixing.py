"""Mixing of document sources to target shares.

Targets are shares of all words by source weight.  A source whose target
exceeds its size gives complete epochs first; the rest of its target is filled
by weighted sampling without replacement (Efraimidis and Spirakis): each
document draws an exponential key divided by its quality, and documents are
taken in key order up to the word budget.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelforge.llm.common import saved, text_buffer, text_slices, word_spans

# Documents of one source that one task puts in order.
SORTED_DOCS = 50_000
# Passes over a source's documents to fill what longer ones left open.
FILLS = 3
_IS_LETTER = np.zeros(256, bool)
_IS_LETTER[[*range(65, 91), *range(97, 123), *range(128, 256)]] = True


def measure(docs: DataFrame) -> DataFrame:
    """(doc_id, source, size, quality): words of each text, and the share of letters in them (0.05 at least)."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            data, offsets = text_buffer(batch.column("text"))
            starts, ends, first = word_spans(data, offsets)
            letters = np.concatenate([[0], np.cumsum(_IS_LETTER[data])])
            length = np.concatenate([[0], np.cumsum(ends - starts)])
            share = np.diff(letters[offsets]) / np.maximum(1, np.diff(length[first]))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("source"), pa.array(np.diff(first)), pa.array(np.maximum(0.05, share))],
                ["doc_id", "source", "size", "quality"],
            )

    return docs.select(F.col("doc_id").cast("long"), F.col("source").cast("string"), "text").mapInArrow(count, "doc_id long, source string, size long, quality double")


def source_targets(sizes: DataFrame, weights: tuple[float, ...], most: float) -> DataFrame:
    """Add ``target`` to one row per source (source, source_size).

    The sources, by code point and null last, take the ``weights`` in turn and
    share the sum of all sizes.  No target exceeds ``most`` times its source;
    the excess is shared again by weight.  What the uncapped sources get in
    the end is one level times their weight, and that level is the largest of
    those found by capping the first 0, 1, 2... sources in the order in which
    they fill up.  The windows see one row per source.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    w = F.element_at(F.array(*map(F.lit, map(float, weights))), (F.row_number().over(order) - 1) % len(weights) + 1)
    cap = most * F.col("source_size")
    filling = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    all_rows = Window.partitionBy()
    capped = F.sum("cap").over(filling.rowsBetween(Window.unboundedPreceding, -1))
    open_weight = F.sum("weight").over(filling.rowsBetween(0, Window.unboundedFollowing))
    level = (F.sum("source_size").over(all_rows) - F.coalesce(capped, F.lit(0.0))) / open_weight
    return (
        sizes.withColumns({"weight": w, "cap": cap})
        .withColumn("level", level)
        .withColumn("target", F.least("cap", F.col("weight") * F.max("level").over(all_rows)))
        .select("source", "source_size", "target")
    )


def _fill(rows: DataFrame) -> DataFrame:
    """Take documents of each source in key order as long as they fit its ``gap``, passing over those that are larger.

    ``rows`` has ``group`` (the source), ``range`` and ``key``, ``size``,
    ``gap`` and ``extra``; taken ones get ``extra`` 1, and ``gap`` shrinks.
    """
    open_ = (F.col("extra") == 0) & (F.col("size") > 0) & (F.col("size") <= F.col("gap"))
    rows = rows.withColumn("room", F.when(open_, F.col("size")).otherwise(0))
    before = F.sum("words").over(Window.partitionBy("group").orderBy("range").rowsBetween(Window.unboundedPreceding, -1))
    starts = rows.groupBy("group", "range").agg(F.sum("room").alias("words")).select("group", "range", F.coalesce(before, F.lit(0)).alias("before"))
    within = Window.partitionBy("group", "range").orderBy("key", "row").rowsBetween(Window.unboundedPreceding, 0)
    stop = F.col("before") + F.sum("room").over(within)
    fits = (F.col("room") > 0) & (F.col("stop") <= F.col("gap"))
    placed = rows.join(starts, ["group", "range"]).withColumn("stop", stop).withColumn("extra", F.when(fits, 1).otherwise(F.col("extra")))
    used = placed.groupBy("group").agg(F.coalesce(F.max(F.when(fits, F.col("stop"))), F.lit(0)).alias("used"))
    return placed.join(used, "group").withColumn("gap", F.col("gap") - F.col("used")).drop("room", "before", "stop", "used")


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = (1, 2, 3), most: float = 3, seed: int = 17) -> DataFrame:
    """How often each document enters the mix.

    ``docs`` needs ``doc_id``, ``source`` and ``text``; other columns are
    ignored.  Returns ``doc_id, source, size, source_size, target, copies,
    taken``: words of the document and of its source, the source's target,
    whole copies of the document in the mix and the words they have.

    Documents are taken whole, in key order, as long as they fit the budget.
    What a long one leaves open goes to later ones that still fit, and the rest
    to the document that comes closest to it.  Keys are hashed
    from ``doc_id`` and ``seed``, so reruns agree.  Empty and null texts have no
    words and follow the complete epochs only.  Rows with a null source form
    one source.  Rows that repeat an id draw the same key and count each.

    The order within a source is found in ranges of keys, each summed before
    it is sorted, so a source of any size spreads over many tasks.
    """
    name = F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias("group")
    rows = saved(measure(docs)).withColumn("row", F.monotonically_increasing_id())
    uniform = (F.pmod(F.xxhash64(F.lit(seed), F.coalesce("doc_id", F.lit(-1))), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    sources = rows.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("docs"))
    largest = sources.agg(F.max("docs")).first()[0] or 0
    # Whatever the quality of a source's documents, at most a third of their keys lie within a factor of e.
    ranges = 8 * max(1, math.ceil(largest / SORTED_DOCS))
    targets = source_targets(sources.select("source", "source_size"), weights, most).select(name, "source_size", "target")
    epochs = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0).cast("long")
    placed = (
        rows.select("*", name, (-F.log(uniform) / F.col("quality")).alias("key"))
        .join(targets, "group")
        .withColumns({"range": F.floor(F.log("key") * ranges).cast("long"), "epochs": epochs, "extra": F.lit(0)})
        .withColumn("gap", F.col("target") - F.col("epochs") * F.col("source_size"))
        .drop("quality")
    )
    for _ in range(FILLS):
        placed = saved(_fill(placed))
    off = F.abs(F.col("size") - F.col("gap"))
    last = placed.where((F.col("extra") == 0) & (off < F.col("gap"))).groupBy("group").agg(F.min_by("row", F.struct(off, "key", "row")).alias("last"))
    copies = F.col("epochs") + F.when(F.coalesce(F.col("row") == F.col("last"), F.lit(False)), 1).otherwise(F.col("extra"))
    return (
        placed.join(last, "group", "left").withColumn("copies", copies.cast("long"))
        .select("doc_id", "source", "size", "source_size", "target", "copies", (F.col("copies") * F.col("size")).alias("taken"))
    )
