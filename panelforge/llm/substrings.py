"""Removal of long passages that already occur in an earlier document.

A window is ``width`` consecutive words.  Windows whose smallest word-group
hash (their minimiser) is the same word group follow one another, so they
travel together as one packed string to the bucket of that minimiser, where
equal windows meet and are compared word for word.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelforge.llm.common import mix, saved, span_hashes, text_buffer, text_slices, word_spans

# Words in the groups whose hashes are minimised.
GROUP_WORDS = 8
# Runs of windows that one bucket compares in memory.
BUCKET_RUNS = 5_000


def window_runs(hashes: np.ndarray, first: np.ndarray, width: int, group: int = GROUP_WORDS) -> tuple[np.ndarray, ...]:
    """Runs of consecutive windows with one minimiser.

    ``hashes`` are the word hashes of several texts, ``first`` the index of
    each text's first word.  Returns for each run the text's index, the first
    window's start (a word index), the number of windows and the minimiser.
    """
    none = np.zeros(0, np.int64)
    last = len(hashes) - width + 1
    if last <= 0:
        return none, none, none, none
    most = len(hashes) - group + 1
    grouped = hashes[:most]
    for i in range(1, group):  # order matters: each step scrambles what came before
        grouped = mix(grouped + np.uint64(i)) + hashes[i : most + i]
    span, low = width - group + 1, grouped
    reach = 1
    while 2 * reach <= span:
        low = np.minimum(low[:-reach], low[reach:])
        reach *= 2
    if reach < span:
        low = np.minimum(low[: len(low) - (span - reach)], low[span - reach :])
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))[:last]
    whole = np.arange(last) + width <= first[1:][text]
    starts = np.flatnonzero(whole)
    if not len(starts):
        return none, none, none, none
    low, text = low[starts], text[starts]
    new = np.concatenate([[True], (np.diff(starts) > 1) | (low[1:] != low[:-1]) | (text[1:] != text[:-1])])
    at = np.flatnonzero(new)
    return text[at], starts[at], np.diff(np.append(at, len(starts))), low[at].view(np.int64)


def _words(batch: pa.RecordBatch) -> tuple[np.ndarray, ...]:
    data, offsets = text_buffer(batch.column("text"))
    starts, ends, first = word_spans(data, offsets)
    return data, starts, ends, first


def minimisers(docs: DataFrame, width: int) -> DataFrame:
    """(doc_id, minimiser): one row per run of windows."""

    def find(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            data, starts, ends, first = _words(batch)
            text, _, _, low = window_runs(span_hashes(data, starts, ends), first, width)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").take(pa.array(text)), pa.array(low)], ["doc_id", "minimiser"])

    return docs.mapInArrow(find, "doc_id long, minimiser long")


def packed_runs(docs: DataFrame, wanted: DataFrame, width: int) -> DataFrame:
    """(doc_id, start, minimiser, words): the runs whose minimiser ``wanted`` (doc_id, shared) lists for their document."""

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            data, starts, ends, first = _words(batch)
            text, begin, count, low = window_runs(span_hashes(data, starts, ends), first, width)
            shared = batch.column("shared")
            row = np.repeat(np.arange(len(shared)), np.diff(shared.offsets.to_numpy()))
            wanted = np.stack([row, shared.flatten().to_numpy(zero_copy_only=False)], axis=1) if len(row) else np.zeros((0, 2), np.int64)
            wanted = set(map(tuple, wanted.tolist()))
            take = [i for i, x in enumerate(zip(text.tolist(), low.tolist())) if x in wanted]
            words = [b" ".join(data[starts[begin[i]] : ends[begin[i] + count[i] + width - 2]].tobytes().split()) for i in take]
            text, begin, low = text[take], begin[take], low[take]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(text)), pa.array(begin - first[text]), pa.array(low), pa.array(words, pa.binary())],
                ["doc_id", "start", "minimiser", "words"],
            )

    return docs.join(wanted, "doc_id").mapInArrow(pack, "doc_id long, start long, minimiser long, words binary")


def windows(words: bytes, width: int) -> list[bytes]:
    """The windows of a packed string, in order."""
    gaps = [-1, *np.flatnonzero(np.frombuffer(words, np.uint8) == 32).tolist(), len(words)]
    return [words[gaps[i] + 1 : gaps[i + width]] for i in range(len(gaps) - width)]


def _ranges(flags: list[bool], start: int, width: int) -> Iterator[tuple[int, int]]:
    """Word ranges that the flagged windows cover."""
    edges = np.flatnonzero(np.diff(np.concatenate([[False], flags, [False]]).astype(np.int8)))
    for a, b in edges.reshape(-1, 2).tolist():
        yield start + a, start + b + width - 1


def repeated_passages(docs: DataFrame, width: int = 50) -> DataFrame:
    """(doc_id, ranges): the word ranges of each document that an earlier document holds.

    Only runs whose minimiser occurs in two documents travel.  Minimisers with
    more than ``BUCKET_RUNS`` runs would overfill a bucket; their windows are
    instead reduced to 128-bit digests, whose smallest ``doc_id`` is found by an
    aggregate that combines before its exchange.
    """
    runs = minimisers(docs, width)
    shared = runs.groupBy("minimiser").agg(F.min("doc_id").alias("a"), F.max("doc_id").alias("b"), F.count("*").alias("runs")).where("a < b")
    hot = F.col("runs") > BUCKET_RUNS
    marked = saved(
        runs.join(shared.select("minimiser", "runs"), "minimiser")
        .groupBy("doc_id")
        .agg(F.collect_set(F.when(~hot, F.col("minimiser"))).alias("shared"), F.collect_set(F.when(hot, F.col("minimiser"))).alias("hot"))
    )
    total = marked.agg(F.sum(F.size("shared"))).first()[0] or 0

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        found = []
        for _, runs in rows.sort_values(["minimiser", "doc_id"]).groupby("minimiser", sort=False):
            if runs["doc_id"].iat[0] == runs["doc_id"].iat[-1]:
                continue
            owner: dict[bytes, int] = {}
            whole: dict[bytes, int] = {}
            for doc, start, words in zip(runs["doc_id"], runs["start"], runs["words"]):
                if whole.setdefault(words, doc) < doc:  # the same run, window by window
                    found.append((doc, start, start + words.count(b" ") + 1))
                    continue
                flags = [owner.setdefault(x, doc) < doc for x in windows(words, width)]
                found += [(doc, a, b) for a, b in _ranges(flags, start, width)]
        return pd.DataFrame(found, columns=["doc_id", "start", "stop"], dtype="int64")

    buckets = max(1, math.ceil(total / BUCKET_RUNS))
    met = packed_runs(docs, marked.where("size(shared) > 0").select("doc_id", "shared"), width)
    met = met.groupBy(F.pmod("minimiser", F.lit(buckets)).alias("bucket")).applyInPandas(compare, "doc_id long, start long, stop long")

    def digests(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc, start, words in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "start", "words"))):
                keys = [hashlib.blake2b(x, digest_size=16).digest() for x in windows(words, width)]
                at = np.arange(start, start + len(keys))
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(keys), doc)), pa.array(at), pa.array(keys, pa.binary())], ["doc_id", "start", "window"])

    single = packed_runs(docs, marked.where("size(hot) > 0").select("doc_id", F.col("hot").alias("shared")), width)
    single = single.mapInArrow(digests, "doc_id long, start long, window binary")
    owners = single.groupBy("window").agg(F.min("doc_id").alias("owner"), F.max("doc_id").alias("newest")).where("owner < newest")
    apart = single.join(owners, "window").where("doc_id > owner").select("doc_id", "start", (F.col("start") + width).alias("stop"))
    return met.union(apart).groupBy("doc_id").agg(F.sort_array(F.collect_set(F.struct("start", "stop"))).alias("ranges"))


def drop_repeated_passages(docs: DataFrame, width: int = 50) -> DataFrame:
    """Each document without the words of passages that an earlier document holds.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  Returns
    ``doc_id, text, n_words, n_removed``; ``text`` holds the words that stay,
    joined by one space.  A word goes if any window of ``width`` words that
    covers it also starts in a document with a smaller ``doc_id``; windows are
    judged on the input.  Texts shorter than a window, empty and null texts lose
    nothing.  A row without an id loses nothing and takes nothing from others.
    Rows that repeat an id are copies of one document.
    """
    rows = docs.select(F.col("doc_id").cast("long"), "text")
    found = repeated_passages(rows.where("doc_id is not null and text is not null"), width)

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            texts, words_in, removed = [], [], []
            data, starts, ends, first = _words(batch)
            for i, ranges in enumerate(batch.column("ranges").to_pylist()):
                a, b = first[i], first[i + 1]
                keep = np.ones(b - a, bool)
                for r in ranges or ():
                    keep[r["start"] : r["stop"]] = False
                texts.append(b" ".join(data[s:e].tobytes() for s, e in zip(starts[a:b][keep].tolist(), ends[a:b][keep].tolist())).decode())
                words_in.append(b - a)
                removed.append(b - a - int(keep.sum()))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(texts, pa.string()), pa.array(words_in, pa.int64()), pa.array(removed, pa.int64())],
                ["doc_id", "text", "n_words", "n_removed"],
            )

    return rows.join(found, "doc_id", "left").mapInArrow(cut, "doc_id long, text string, n_words long, n_removed long")
