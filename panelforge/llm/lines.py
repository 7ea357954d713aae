"""Removal of lines that many documents share.

Every text is exploded into normalised lines, whose hashes are counted by
document.  A frequent line stays only in the newest document that holds it;
the others are put together again from their remaining lines, in order.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelforge.llm.common import WHITE, saved, text_slices


def line_key(line: bytes, min_chars: int) -> bytes | None:
    """Digest of a line without outer white space and in lower case (A-Z); None below ``min_chars``."""
    key = line.strip(WHITE).lower()
    if len(key) < min_chars or (len(key) < 4 * min_chars and len(key.decode()) < min_chars):
        return None
    return hashlib.blake2b(key, digest_size=16).digest()


def line_keys(docs: DataFrame, min_chars: int = 20) -> DataFrame:
    """(doc_id, line): each document's different line digests."""

    def explode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            ids, keys = [], []
            for doc, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").cast(pa.binary()).to_pylist()):
                found = {line_key(x, min_chars) for x in (text or b"").split(b"\n")} - {None}
                ids += [doc] * len(found)
                keys += found
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(keys, pa.binary())], ["doc_id", "line"])

    known = docs.where("doc_id is not null and text is not null").select(F.col("doc_id").cast("long"), "text")
    return known.mapInArrow(explode, "doc_id long, line binary")


def drop_common_lines(docs: DataFrame, min_chars: int = 20, min_docs: int = 3) -> DataFrame:
    """Each document without the lines that at least ``min_docs`` documents hold.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  Returns
    ``doc_id, text, n_lines, n_dropped``.  Lines end at ``\\n``.  A line's key is
    the line without outer white space, A-Z in lower case; keys shorter than
    ``min_chars`` code points always stay.  The largest ``doc_id`` that holds a
    key keeps all its lines.  A null text is one empty line.  A row without an
    id is returned unchanged and counts for no line.  Rows that repeat an id
    are one document to the count, and each is returned.

    Counting shuffles one digest per document and line, combined before each
    exchange, so a line in a third of all documents does not meet in one task.
    The frequent lines are written first: the join that marks their documents then
    shuffles both sides anew, and adaptive execution can split it.
    """
    keys = line_keys(docs, min_chars)
    common = saved(
        keys.groupBy("line")
        .agg(F.count_distinct("doc_id").alias("docs"), F.max("doc_id").alias("keeper"))
        .where(F.col("docs") >= min_docs)
        .select("line", "keeper")
    )
    marked = keys.join(common, "line").where("doc_id < keeper").groupBy("doc_id").agg(F.collect_set("line").alias("lines"))

    def rebuild(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            texts, counts, dropped = [], [], []
            for text, marks in zip(batch.column("text").cast(pa.binary()).to_pylist(), batch.column("lines").to_pylist()):
                lines = (text or b"").split(b"\n")
                drop = set(marks or ())
                kept = [x for x in lines if line_key(x, min_chars) not in drop] if drop else lines
                texts.append(b"\n".join(kept).decode())
                counts.append(len(lines))
                dropped.append(len(lines) - len(kept))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(texts, pa.string()), pa.array(counts, pa.int64()), pa.array(dropped, pa.int64())],
                ["doc_id", "text", "n_lines", "n_dropped"],
            )

    rows = docs.select(F.col("doc_id").cast("long"), "text").join(marked, "doc_id", "left")
    return rows.mapInArrow(rebuild, "doc_id long, text string, n_lines long, n_dropped long")
