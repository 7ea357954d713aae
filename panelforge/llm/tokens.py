"""Byte-level BPE encoding and decoding.

Texts up to ``STEP`` characters are encoded where they are read.  Longer ones
are cut into overlapping chunks, which are pre-tokenised apart from each other.
Two neighbours are joined where both see a pre-token boundary in their overlap:
from there on they agree.  The pieces between these points are encoded in
parallel and their ids put together in order.
"""

from __future__ import annotations

import base64
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelforge.llm.common import text_slices, tokenizer_file

RANKS = "byte_bpe_multi_50k.tiktoken"
# How a text is split before merging; part of the vocabulary's definition.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Characters from one chunk to the next, and characters that neighbours share.
STEP, OVERLAP = 32_000, 1_000


@lru_cache(maxsize=2)
def _encoding(ranks: bytes) -> tiktoken.Encoding:
    pairs = (line.split() for line in ranks.splitlines() if line)
    return tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks={base64.b64decode(a): int(b) for a, b in pairs}, special_tokens={})


def _ranks(path: str | None) -> bytes:
    with open(tokenizer_file(path, RANKS), "rb") as f:
        return f.read()


def boundaries(text: str, low: int, high: int) -> list[int]:
    """Pre-token boundaries of ``text`` from ``low`` to ``high`` that follow a letter or digit.

    White space before a boundary could be split otherwise once the text after
    it is gone, so such boundaries don't serve as joints.
    """
    return [m.end() for m in regex.finditer(PATTERN, text) if low <= m.end() < min(high, len(text)) and text[m.end() - 1].isalnum()]


def _encode(docs: DataFrame, ranks: bytes) -> DataFrame:
    """Replace ``text`` by ``ids``, keeping the other columns."""
    names = [c for c in docs.columns if c != "text"]

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = _encoding(ranks)
        for batch in text_slices(batches):
            ids = [encoding.encode_to_numpy(x or "").astype("<u4").tobytes() for x in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in names), pa.array(ids, pa.binary())], [*names, "ids"])

    return docs.mapInArrow(encode, ", ".join(f"{c} {docs.schema[c].dataType.simpleString()}" for c in names) + ", ids binary")


def joined_pieces(texts: DataFrame, step: int = STEP, overlap: int = OVERLAP) -> DataFrame:
    """Cut ``texts`` (row, doc_id, text) into pieces (row, doc_id, k, text) that can be encoded apart.

    A text in which two neighbours share no boundary is one piece.
    """
    chunks = texts.select("row", "doc_id", F.length("text").alias("n"), "text").select(
        "row", "doc_id", "n", F.posexplode(F.transform(F.sequence(F.lit(0), F.greatest(F.lit(0), F.ceil((F.col("n") - overlap) / step).cast("int") - 1)), lambda k: F.substr("text", k * step + 1, F.lit(step + overlap)))).alias("k", "text")
    ).repartition("row", "k")

    def find(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            found = [boundaries(x, 0, step + overlap) for x in batch.column("text").to_pylist()]
            head = [[x for x in at if x < overlap] for at in found]
            tail = [[x - step for x in at if x >= step] for at in found]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(head, pa.list_(pa.int32())), pa.array(tail, pa.list_(pa.int32()))], [*batch.schema.names, "head", "tail"])

    seen = chunks.mapInArrow(find, "row long, doc_id long, n int, k int, text string, head array<int>, tail array<int>")
    order, whole = Window.partitionBy("row").orderBy("k"), Window.partitionBy("row")
    joint = F.when(F.col("k") == 0, 0).otherwise(F.array_min(F.array_intersect("head", F.lag("tail").over(order))))
    cut = seen.withColumn("joint", joint).withColumn("next", F.lead("joint").over(order)).withColumn("apart", F.count_if(F.col("joint").isNull()).over(whole) == 0)
    end = F.coalesce(F.col("next") + step, F.length("text"))
    pieces = cut.where("apart").select("row", "doc_id", "k", F.substr("text", F.col("joint") + 1, end - F.col("joint")).alias("text"))
    parts = F.array_sort(F.collect_list(F.struct("k", F.when(F.col("k") == 0, F.col("text")).otherwise(F.substr("text", F.lit(overlap + 1))).alias("text"))))
    unjoined = cut.where("not apart").groupBy("row", "doc_id").agg(F.array_join(F.transform(parts, lambda x: x["text"]), "").alias("text"))
    return pieces.union(unjoined.select("row", "doc_id", F.lit(0), "text"))


def encode(docs: DataFrame, ranks_file: str | None = None, step: int = STEP, overlap: int = OVERLAP) -> DataFrame:
    """Token ids of every text.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  Returns
    ``doc_id, ids``; ``ids`` holds the ids as little-endian unsigned 32-bit
    integers, as token files do.  Special tokens are ordinary text.  An empty or
    null text has no ids.  Each row is encoded for itself, so repeated rows and
    rows without an id get their ids too.  ``ranks_file`` defaults to the
    multilingual ranks in the folder that TOKENIZER_DIR names.
    """
    ranks = _ranks(ranks_file)
    rows = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    long = F.length("text") > step + overlap
    pieces = _encode(joined_pieces(rows.where(long).select(F.monotonically_increasing_id().alias("row"), "doc_id", "text"), step, overlap).repartition("row", "k"), ranks)
    ordered = F.transform(F.array_sort(F.collect_list(F.struct("k", "ids"))), lambda x: x["ids"])
    joined = pieces.groupBy("row", "doc_id").agg(ordered.alias("parts")).select("doc_id", F.aggregate("parts", F.lit(b""), lambda a, b: F.concat(a, b)).alias("ids"))
    return _encode(rows.where(~long), ranks).union(joined)


def decode(tokens: DataFrame, ranks_file: str | None = None) -> DataFrame:
    """Add ``bytes`` to ``tokens`` (doc_id, ids): the bytes of all ids in a row. Null ids give no bytes."""
    ranks = _ranks(ranks_file)

    def join(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = _encoding(ranks)
        for batch in text_slices(batches, "ids"):
            found = [encoding.decode_bytes(np.frombuffer(x or b"", "<u4").tolist()) for x in batch.column("ids").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("ids"), pa.array(found, pa.binary())], ["doc_id", "ids", "bytes"])

    return tokens.select("doc_id", "ids").mapInArrow(join, "doc_id long, ids binary, bytes binary")
