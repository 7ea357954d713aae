"""Packing of documents into training sequences of bounded length, by best fit.

Documents are cut only where they are longer than a sequence.  The pieces go,
longest first, into the open sequence with the least room that still holds
them.  A segment tree over the room left finds it in logarithmic time.
"""

from __future__ import annotations

import math
import os
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelforge.llm.common import saved, text_slices, tokenizer_file

TOKENIZER = "word_bpe_49k.json"
CAPACITY = 4096
# Pieces that are packed together in one task, about.
GROUP_ROWS = 20_000
# Text bytes whose words are looked up at once.
TEXT_BYTES = 1 << 22
# Words whose ids a task remembers; those not used since so many others came are forgotten.
KNOWN_WORDS = 700_000


class WordEncoder:
    """Token ids of texts by a tokenizer that splits at white space and drops it.

    Such a tokenizer gives a text the ids of its words one after the other, so
    each distinct word is encoded once and memory doesn't follow the text.
    """

    def __init__(self, definition: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark's tasks share the cores already
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.mark_id, self.mark = next(((i, x.content) for i, x in self.tokenizer.get_added_tokens_decoder().items()), (None, None))
        self.ids: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def _encode_words(self, words: list[str]) -> list[bytes]:
        """Ids of each word; all go in one call, with a special token between them, unless they hold it themselves."""
        ids_of = lambda texts: [np.array(x.ids, "<u4") for x in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        if self.mark and words and not any(self.mark in w for w in words):
            ids = ids_of([self.mark.join(words)])[0]
            marks = np.flatnonzero(ids == self.mark_id) * 4
            data = ids.tobytes()
            return [data[a:b] for a, b in zip([0, *(marks + 4).tolist()], [*marks.tolist(), len(data)])]
        return [x.tobytes() for x in ids_of(words)]

    def encode(self, texts: pa.Array) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers; null counts as empty."""
        words = pc.split_pattern(pc.replace_substring(pc.fill_null(texts, ""), "\n", " "), " ")
        coded = words.flatten().dictionary_encode()
        if len(self.ids) > KNOWN_WORDS:
            self.ids, self.older = {}, self.ids
        wanted = coded.dictionary.to_pylist()
        new = [w for w in wanted if w not in self.ids and w not in self.older]
        self.ids |= {w: self.older[w] for w in wanted if w in self.older}
        self.ids |= zip(new, self._encode_words(new))
        ids = pa.array(map(self.ids.__getitem__, wanted), pa.binary(), size=len(wanted)).take(coded.indices)
        return pc.binary_join(pa.ListArray.from_arrays(pc.subtract(words.offsets, words.offsets[0]), ids), b"").to_pylist()


@lru_cache(maxsize=1)
def _encoder(definition: str) -> WordEncoder:
    """The encoder of this process; later tasks go on with the words that it knows."""
    return WordEncoder(definition)


def token_pieces(docs: DataFrame, capacity: int = CAPACITY, end_id: int = 1, tokenizer: str | None = None) -> DataFrame:
    """Token ids of every text, followed by ``end_id``, in pieces of at most ``capacity`` ids.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  Returns
    ``doc_id, piece`` (from 0), ``start`` (ids of the document before the
    piece), ``length`` and ``ids``, little-endian unsigned 32-bit integers.
    All pieces but a document's last are full.  An empty or null text is one
    piece that holds ``end_id`` alone.  Rows that repeat an id, or have none,
    are encoded each.  ``tokenizer`` is the path of a tokenizer file and
    defaults to the word vocabulary in the folder that TOKENIZER_DIR names.
    """
    with open(tokenizer_file(tokenizer, TOKENIZER), encoding="utf-8") as f:
        definition = f.read()
    end, width = np.array([end_id], "<u4").tobytes(), 4 * capacity

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(definition)
        for batch in text_slices(batches, size=TEXT_BYTES):
            ids = [x + end for x in encoder.encode(batch.column("text"))]
            cuts = [(row, k, x[k * width : (k + 1) * width]) for row, x in enumerate(ids) for k in range(math.ceil(len(x) / width))]
            piece = np.array([k for _, k, _ in cuts])
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id").take(pa.array([row for row, _, _ in cuts])),
                    pa.array(piece.astype(np.int32)),
                    pa.array(piece * capacity),
                    pa.array([len(x) // 4 for _, _, x in cuts], pa.int64()),
                    pa.array([x for _, _, x in cuts], pa.binary()),
                ],
                ["doc_id", "piece", "start", "length", "ids"],
            )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(encode, "doc_id long, piece int, start long, length long, ids binary")


class OpenSequences:
    """Sequences by the room they have left, in a segment tree whose nodes count the sequences below them."""

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.counts = [0] * (2 * self.leaves)
        self.numbers: list[list[int]] = [[] for _ in range(capacity + 1)]

    def add(self, room: int, number: int) -> None:
        self.numbers[room].append(number)
        self._count(room, 1)

    def take(self, length: int) -> tuple[int, int] | None:
        """Remove and return (room, number) of the sequence with the least room of at least ``length``."""
        counts, node = self.counts, self.leaves + length
        if not counts[node]:
            while node > 1 and (node & 1 or not counts[node + 1]):
                node >>= 1
            if node <= 1:
                return None
            node += 1
            while node < self.leaves:
                node = 2 * node if counts[2 * node] else 2 * node + 1
        room = node - self.leaves
        self._count(room, -1)
        return room, self.numbers[room].pop()

    def _count(self, room: int, change: int) -> None:
        node = self.leaves + room
        while node:
            self.counts[node] += change
            node >>= 1


def best_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence and offset of each piece, by best fit in the order of falling length."""
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    open_, n = OpenSequences(capacity), 0
    for i in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[i])
        found = open_.take(length)
        if found is None:
            found, n = (capacity, n), n + 1
        room, number = found
        sequence[i], offset[i] = number, capacity - room
        open_.add(room - length, number)
    return sequence, offset


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add ``sequence_id`` and ``offset``: the sequence of each piece and its place there.

    ``pieces`` needs ``length``, from 1 to ``capacity``; other columns stay, and
    equal rows are packed each.  Sequences have no gaps.  An empty table stays
    empty.

    Pieces are dealt at random into groups of about 20,000, each packed by one
    task.  A group leaves room in its last sequences only, so many groups need
    hardly more sequences than one would.
    """
    rows = saved(pieces.drop("sequence_id", "offset")).withColumn("__row", F.monotonically_increasing_id())
    groups = max(1, math.ceil(rows.count() / GROUP_ROWS))

    def fit(group: pa.Table) -> pa.Table:
        sequence, offset = best_fit(group["length"].to_numpy(), capacity)
        first = group["group"][0].as_py() << 32 if group.num_rows else 0
        return pa.table({"__row": group["__row"], "sequence_id": sequence + first, "offset": offset})

    dealt = rows.select("__row", F.col("length").cast("long"), F.pmod(F.xxhash64("__row"), F.lit(groups)).alias("group"))
    places = dealt.groupBy("group").applyInArrow(fit, "__row long, sequence_id long, offset long")
    return rows.join(places, "__row").drop("__row")
