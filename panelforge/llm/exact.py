"""Exact duplicates against an index of texts seen before.

The index is a minimal perfect hash over the distinct digests of the history:
every digest has a slot of its own, and the slot holds the full digest, the
document that represents it and the number of copies.  A lookup compares all
bytes, so a text that is not in the history is never taken for one that is.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelforge.llm.common import mix, saved, text_slices

# Distinct digests that one part of the index holds.
PART_DIGESTS = 100_000
_SLOT = np.dtype([("digest", "V32"), ("keep_id", "<i8"), ("copies", "<i8")])


def digests(docs: DataFrame) -> DataFrame:
    """(doc_id, digest): SHA-256 of each text with A-Z in lower case; null counts as empty."""

    def digest(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            found = [hashlib.sha256((x or b"").lower()).digest() for x in batch.column("text").cast(pa.binary()).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found, pa.binary())], ["doc_id", "digest"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(digest, "doc_id long, digest binary")


def _words(keys: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(keys).view(np.uint64).reshape(-1, 4)


def _place(words: np.ndarray, level: int, size: int) -> np.ndarray:
    """The cell of each digest in a level of ``size`` cells."""
    x = np.full(len(words), level, np.uint64)
    for i in range(4):
        x = mix(x + words[:, i])
    return (x % np.uint64(size)).astype(np.int64)


def perfect_hash(keys: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """Slots of distinct 32-byte ``keys`` and the levels that find them.

    A key takes its cell in the first level where no other key falls into the
    same cell; the rest go on to the next, smaller level.  A key's slot is the
    number of taken cells before its own, so ``n`` keys fill slots 0 to n-1.
    """
    slots, levels, left, before = np.zeros(len(keys), np.int64), [], np.arange(len(keys)), 0
    words = _words(keys)
    while len(left):
        size = 2 * len(left)
        cell = _place(words[left], len(levels), size)
        taken = np.bincount(cell, minlength=size) == 1
        alone = taken[cell]
        slots[left[alone]] = before + np.cumsum(taken)[cell[alone]] - 1
        before += int(taken.sum())
        levels.append(taken)
        left = left[~alone]
    return slots, levels


def find_slots(keys: np.ndarray, levels: list[np.ndarray]) -> np.ndarray:
    """The only slot where each key can be; -1 where there is none."""
    slots, left, before = np.full(len(keys), -1, np.int64), np.arange(len(keys)), 0
    words = _words(keys)
    for level, taken in enumerate(levels):
        cell = _place(words[left], level, len(taken))
        hit = taken[cell]
        slots[left[hit]] = before + np.cumsum(taken)[cell[hit]] - 1
        before += int(taken.sum())
        left = left[~hit]
    return slots


def _table(batch: pa.Table) -> np.ndarray:
    """The rows (digest, keep_id, copies) of an Arrow table as NumPy records."""
    rows = np.zeros(batch.num_rows, _SLOT)
    if len(rows):
        rows["digest"] = np.frombuffer(b"".join(batch.column("digest").to_pylist()), "V32")
        rows["keep_id"] = batch.column("keep_id").fill_null(np.iinfo(np.int64).min).to_numpy()
        rows["copies"] = batch.column("copies").to_numpy()
    return rows


def build_index(history: DataFrame, parts: int) -> DataFrame:
    """The index over ``history`` (digest, keep_id, copies; digests distinct), in ``parts`` rows.

    Returns ``part, sizes, cells, slots``: the size of each level, all levels'
    cells as packed bits, and the slots as packed records.
    """

    def build(group: pa.Table) -> pa.Table:
        rows = _table(group)
        slots, levels = perfect_hash(rows["digest"])
        packed = np.zeros(len(rows), _SLOT)
        packed[slots] = rows
        return pa.table({
            "part": pa.array([group.column("part")[0].as_py()], pa.int64()),
            "sizes": pa.array([[len(x) for x in levels]], pa.list_(pa.int64())),
            "cells": pa.array([np.packbits(np.concatenate(levels)).tobytes()], pa.binary()),
            "slots": pa.array([packed.tobytes()], pa.binary()),
        })

    return history.withColumn("part", _part(parts)).groupBy("part").applyInArrow(build, "part long, sizes array<long>, cells binary, slots binary")


def _part(parts: int):
    return F.pmod(F.xxhash64("digest"), F.lit(parts)).alias("part")


def merge_batch(index: DataFrame, batch: DataFrame, parts: int) -> DataFrame:
    """Look up ``batch`` (digest, keep_id, copies; digests distinct) in the index.

    Returns one row per text in either: a member's slot is brought up to date
    with the batch, other texts form groups of their own.
    """

    def probe(stored: pa.Table, new: pa.Table) -> pa.Table:
        rows, old = _table(new), np.zeros(0, _SLOT)
        member = np.zeros(len(rows), bool)
        if stored.num_rows:
            part = stored.to_pylist()[0]
            old = np.frombuffer(part["slots"], _SLOT).copy()
            cells = np.unpackbits(np.frombuffer(part["cells"], np.uint8)).astype(bool)
            slots = find_slots(rows["digest"], np.split(cells[: sum(part["sizes"])], np.cumsum(part["sizes"])[:-1]))
            member = (slots >= 0) & (_words(old["digest"])[slots] == _words(rows["digest"])).all(axis=1)
            at = slots[member]
            old["keep_id"][at] = np.maximum(old["keep_id"][at], rows["keep_id"][member])
            old["copies"][at] += rows["copies"][member]
        out = np.concatenate([old, rows[~member]])
        raw = pa.py_buffer(np.ascontiguousarray(out["digest"]).tobytes())
        return pa.table({
            "digest": pa.FixedSizeBinaryArray.from_buffers(pa.binary(32), len(out), [None, raw]).cast(pa.binary()),
            "keep_id": pa.array(out["keep_id"], mask=out["keep_id"] == np.iinfo(np.int64).min),
            "copies": pa.array(out["copies"]),
        })

    return index.groupBy("part").cogroup(batch.withColumn("part", _part(parts)).groupBy("part")).applyInArrow(probe, "digest binary, keep_id long, copies long")


def exact_duplicates(docs: DataFrame, history: float = 0.5) -> DataFrame:
    """Which document stays of each group of equal texts.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  Texts
    are equal when identical after lower-casing A-Z; a null text is empty.  The
    largest ``doc_id`` stays.  The documents in the lower share ``history`` of the
    range of ids count as seen before and are indexed; the others are looked
    up.  The result doesn't depend on that share.

    Returns ``doc_id, keep_id, group_size, kept, text_sha256``, one row per
    document.  A row without an id is kept only if no copy has an id, and its
    group then has no ``keep_id``.  Rows that repeat an id share its fate.

    Copies are counted before each exchange, and only groups of two or more
    are joined back, in a join that adaptive execution splits where one group
    holds many rows.
    """
    rows = saved(digests(docs))
    low, high, n = rows.agg(F.min("doc_id"), F.max("doc_id"), F.count("*")).first()
    seen = F.coalesce(F.col("doc_id") <= F.lit(None if low is None else low + int((high - low) * history)).cast("long"), F.lit(False))
    parts = max(1, math.ceil(n / PART_DIGESTS))
    counted = lambda x: x.groupBy("digest").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("copies"))
    groups = merge_batch(build_index(counted(rows.where(seen)), parts), counted(rows.where(~seen)), parts).where("copies > 1")
    keep = F.when(F.col("copies").isNull(), F.col("doc_id")).otherwise(F.col("keep_id"))
    return rows.join(groups, "digest", "left").select(
        "doc_id",
        keep.alias("keep_id"),
        F.coalesce("copies", F.lit(1)).cast("long").alias("group_size"),
        F.col("doc_id").eqNullSafe(keep).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )
