"""Near-duplicate documents by weighted MinHash.

A document is the multiset of its groups of five words.  Every element throws
darts whose ranks follow from its hash alone; the region that counts grows with
the element's weight.  The darts fall on the coordinates of the signature and
the earliest stays, so two signatures agree on a coordinate with the
probability of their weighted Jaccard similarity (DartMinHash, Christiani 2020).
Documents that agree on a band of coordinates are compared exactly.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelforge.llm.common import lower_ascii, mix, saved, span_hashes, text_buffer, text_slices, word_spans

BANDS, BAND_ROWS = 20, 5
SHINGLE_WORDS = 5
# Bytes of packed elements of one bucket that are compared with as many others at once.
BLOCK_BYTES = 1 << 18
# Up to so many ids of documents to compare are sent to all tasks, which then skip the other texts.
SENT_IDS = 1_000_000


def shingles(batch: pa.RecordBatch, width: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Elements of each text: (text index, hash, weight), one for each different group of ``width`` words.

    A text of fewer words is one group; a text without words has none.
    """
    data, offsets = text_buffer(batch.column("text"))
    data = lower_ascii(data)
    starts, ends, first = word_spans(data, offsets)
    words = span_hashes(data, starts, ends)
    n_words = np.diff(first)
    text = np.repeat(np.arange(len(n_words)), n_words)
    place = np.arange(len(words)) - first[:-1][text]
    here = n_words[text]
    total = words.copy()
    for i in range(1, width):
        total = mix(total + np.uint64(i))
        inside = np.flatnonzero(place + i < here)
        total[inside] += words[inside + i]
    whole = (place + width <= here) | (place == 0)
    text, total = text[whole], total[whole]
    order = np.lexsort((total, text))
    text, total = text[order], total[order]
    new = np.flatnonzero(np.concatenate([[True], (text[1:] != text[:-1]) | (total[1:] != total[:-1])])) if len(text) else np.zeros(0, np.int64)
    return text[new], total[new], np.diff(np.append(new, len(text))).astype(float)


def _uniform(x: np.ndarray) -> np.ndarray:
    return ((x >> np.uint64(11)).astype(float) + 0.5) / (1 << 53)


def dart_signatures(text: np.ndarray, hashes: np.ndarray, weights: np.ndarray, n_texts: int, size: int) -> np.ndarray:
    """Signatures (n_texts, size) of weighted sets, given as elements sorted by text.

    The plane of weight and rank is strewn with one dart per unit of area.  A
    text of total weight W looks at its elements' weights up to rank t / W,
    where t darts are enough to hit every coordinate with good probability;
    where one is missed, the text looks further.  Rows without elements are 0.
    """
    out = np.zeros((n_texts, size), np.uint64)
    cells = np.ceil(weights).astype(np.int64)
    cell_of = np.repeat(np.arange(len(text)), cells)
    depth = np.arange(len(cell_of)) - np.repeat(np.cumsum(cells) - cells, cells)
    owner, room = text[cell_of], np.minimum(1.0, weights[cell_of] - depth)
    seed = mix(hashes[cell_of] + mix(depth.astype(np.uint64)))
    limit = size * (np.log(size) + 2) / np.maximum(np.bincount(text, weights, n_texts), 1e-300)
    left = np.bincount(text, minlength=n_texts) > 0
    while left.any():
        live = np.flatnonzero(left[owner])
        rank, n, found = np.zeros(len(live)), 0, []
        while len(live):
            n += 1
            dart = mix(seed[live] + np.uint64((n * 0xD1342543DE82EF95) % (1 << 64)))
            rank = rank - np.log(_uniform(dart))
            near = rank <= limit[owner[live]]
            live, rank, dart = live[near], rank[near], dart[near]
            name = mix(dart)
            hit = _uniform(mix(name)) <= room[live]
            found.append((owner[live][hit] * size + (name[hit] % np.uint64(size)).astype(np.int64), rank[hit], name[hit]))
        at, rank, name = (np.concatenate(x) for x in zip(*found))
        order = np.lexsort((rank, at))
        at, name = at[order], name[order]
        first = np.flatnonzero(np.concatenate([[True], at[1:] != at[:-1]])) if len(at) else np.zeros(0, np.int64)
        out.reshape(-1)[at[first]] = name[first]
        full = np.bincount(at[first] // size, minlength=n_texts) == size
        left &= ~full
        limit = limit * 2
    return out


def sketches(docs: DataFrame) -> DataFrame:
    """(doc_id, digest, bands): a digest of each text's words and the hashes of its signature's bands; null for texts without words."""

    def sketch(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            text, hashes, weights = shingles(batch)
            signature = dart_signatures(text, hashes, weights, batch.num_rows, BANDS * BAND_ROWS).reshape(-1, BANDS, BAND_ROWS)
            band = np.tile(np.arange(BANDS, dtype=np.uint64), (batch.num_rows, 1))
            for i in range(BAND_ROWS):
                band = mix(band + signature[:, :, i])
            words = [(x or b"").lower().split() for x in batch.column("text").cast(pa.binary()).to_pylist()]
            digest = [hashlib.blake2b(b" ".join(x), digest_size=16).digest() if x else None for x in words]
            bands = pa.array([x if y else None for x, y in zip(band.view(np.int64), words)], pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(digest, pa.binary()), bands], ["doc_id", "digest", "bands"])

    return docs.mapInArrow(sketch, "doc_id long, digest binary, bands array<long>")


def elements(docs: DataFrame) -> DataFrame:
    """(doc_id, elements): the 32-bit hashes of each text's elements, repeats numbered, in order."""

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            text, hashes, weights = shingles(batch)
            cells = weights.astype(np.int64)
            depth = np.arange(cells.sum()) - np.repeat(np.cumsum(cells) - cells, cells)
            owner = np.repeat(text, cells)
            short = (mix(np.repeat(hashes, cells) + mix(depth.astype(np.uint64))) >> np.uint64(32)).astype("<u4")
            short = short[np.lexsort((short, owner))]
            ends = np.cumsum(np.bincount(owner, minlength=batch.num_rows))[:-1]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array([x.tobytes() for x in np.split(short, ends)], pa.binary())], ["doc_id", "elements"])

    return docs.mapInArrow(pack, "doc_id long, elements binary")


def similarity(a: bytes, b: bytes) -> float:
    """Jaccard similarity of two packed sets."""
    x, y = np.frombuffer(a, "<u4"), np.frombuffer(b, "<u4")
    both = np.sort(np.concatenate([x, y]), kind="stable")
    shared = int((both[1:] == both[:-1]).sum())
    return shared / max(1, len(both) - shared)


def elements_of(ids: DataFrame, docs: DataFrame) -> DataFrame:
    """``elements`` of the documents in ``ids``, and of others where there are too many ids to send them to all tasks."""
    ids = saved(ids.select("doc_id").distinct())
    return elements(docs.join(F.broadcast(ids), "doc_id", "left_semi") if ids.count() <= SENT_IDS else docs)


def compare(pairs: DataFrame, docs: DataFrame, least: float) -> DataFrame:
    """Add ``alike`` to ``pairs`` (a, b), a stored table: whether their similarity is ``least`` or more."""
    sets = elements_of(pairs.select(F.explode(F.array("a", "b")).alias("doc_id")), docs)

    def judge(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            alike = [similarity(x, y) >= least for x, y in zip(batch.column("x").to_pylist(), batch.column("y").to_pylist())]
            yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b"), pa.array(alike, pa.bool_())], ["a", "b", "alike"])

    one = pairs.join(sets.withColumnsRenamed({"doc_id": "a", "elements": "x"}), "a")
    return one.join(sets.withColumnsRenamed({"doc_id": "b", "elements": "y"}), "b").select("a", "b", "x", "y").mapInArrow(judge, "a long, b long, alike boolean")


def components(links: DataFrame) -> DataFrame:
    """(doc_id, class_id) for every document in ``links`` (a, b); the class is named by its smallest id.

    In each round every node moves to its smallest neighbour, which merges
    their links; a node's move is followed until no links are left.
    """
    edges = saved(links.select("a", "b").union(links.select("b", "a")).distinct())
    names = edges.select(F.col("a").alias("doc_id"), F.col("a").alias("class_id")).distinct()
    while not edges.isEmpty():
        moves = saved(edges.groupBy("a").agg(F.least("a", F.min("b")).alias("to")))
        names = saved(names.join(moves.withColumnRenamed("a", "class_id"), "class_id", "left").select("doc_id", F.coalesce("to", "class_id").alias("class_id")))
        left = edges.join(moves, "a").select(F.col("to").alias("x"), "b").join(moves.withColumnsRenamed({"a": "b", "to": "y"}), "b")
        edges = saved(left.where("x != y").select(F.col("x").alias("a"), F.col("y").alias("b")).distinct())
    return names


def linked_classes(members: DataFrame, classes: DataFrame, docs: DataFrame, least: float) -> DataFrame:
    """(a, b): pairs of classes of which two documents share a bucket and are similar.

    In each bucket, those outside its largest class meet all members,
    block by block, and each reports a class once.  The members of one class
    don't meet, so a class of any size costs no comparisons of its own.
    """
    placed = members.select("band", "key", "doc_id").join(classes, "doc_id", "left").withColumn("class_id", F.coalesce("class_id", "doc_id"))
    counts = placed.groupBy("band", "key", "class_id").agg(F.count("*").alias("n"))
    split = counts.groupBy("band", "key").agg(F.max_by("class_id", F.struct("n", "class_id")).alias("main"), F.count("*").alias("classes"))
    mixed = saved(placed.join(split.where("classes > 1").select("band", "key", "main"), ["band", "key"]))
    sets = saved(elements_of(mixed, docs))
    sized = mixed.join(sets.select("doc_id", F.octet_length("elements").alias("bytes")), "doc_id")
    blocks = sized.groupBy("band", "key").agg(F.least(F.ceil(F.sum("bytes") / BLOCK_BYTES), F.count("*")).alias("blocks"))
    full = mixed.join(blocks, ["band", "key"]).withColumn("block", F.pmod(F.xxhash64("doc_id"), "blocks")).join(sets, "doc_id")
    block = lambda rows, name: rows.groupBy("band", "key", "block", "blocks").agg(F.collect_list(F.struct("class_id", "elements")).alias(name)).drop("blocks" if name == "every" else "block")

    def meet(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            links = [np.zeros((0, 2), np.int64)]
            for one, every in zip(batch.column("one"), batch.column("every")):
                classes, packed = every.values.field(0).to_numpy(), every.values.field(1).to_pylist()
                sizes = np.array([len(x) // 4 for x in packed])
                flat = np.frombuffer(b"".join(packed), "<u4")
                order = np.argsort(flat, kind="stable")
                flat, owner = flat[order], np.repeat(np.arange(len(sizes)), sizes)[order]
                for mine, x in zip(one.values.field(0).to_numpy(), one.values.field(1).to_pylist()):
                    x = np.frombuffer(x, "<u4")
                    first, n = np.searchsorted(flat, x), np.searchsorted(flat, x, "right")
                    n -= first
                    shared = np.bincount(owner[np.repeat(first - np.cumsum(n) + n, n) + np.arange(n.sum())], minlength=len(sizes))
                    others = np.unique(classes[(classes != mine) & (shared >= least * (sizes + len(x) - shared))])
                    links.append(np.stack([np.minimum(mine, others), np.maximum(mine, others)], 1))
            found = np.unique(np.concatenate(links), axis=0)
            yield pa.RecordBatch.from_arrays([pa.array(found[:, 0]), pa.array(found[:, 1])], ["a", "b"])

    outside = block(full.where("class_id != main"), "one").withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    met = outside.join(block(full, "every"), ["band", "key", "block"])
    return met.select("one", "every").mapInArrow(meet, "a long, b long").distinct()


def near_duplicates(docs: DataFrame, least: float = 0.8) -> DataFrame:
    """Classes of documents that are linked by a similarity of ``least`` or more.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  Returns
    ``doc_id, class_id, class_size, kept``; ``class_id`` is the smallest ``doc_id`` of
    the class, and that document stays.  A text of fewer than five words is one
    element.  Empty and null texts are a class each, as are rows without an id
    (their ``class_id`` is null).  Rows that repeat an id count and are returned
    each.

    Copies go through as one document.  In each band's bucket the others are
    first compared with the smallest id, and those that fail with a member drawn
    anew in every band.  This joins most classes with few comparisons.  Members of
    a bucket that are still in different classes are then all compared, so no
    link that joins two classes is left out.
    """
    rows = docs.select(F.col("doc_id").cast("long"), "text")
    sketch = saved(sketches(rows))
    firsts = saved(sketch.where("doc_id is not null and digest is not null").groupBy("digest").agg(F.min("doc_id").alias("first"), F.first("bands").alias("bands")))
    banded = firsts.select(F.col("first").alias("doc_id"), F.posexplode("bands").alias("band", "key"))
    drawn = F.min_by("doc_id", F.xxhash64("doc_id", "band"))
    buckets = saved(banded.groupBy("band", "key").agg(F.min("doc_id").alias("hub"), drawn.alias("other"), F.count("*").alias("n")).where("n > 1"))
    texts = rows.where("doc_id is not null and text is not null")
    pair = lambda x, y: (F.least(x, y).alias("a"), F.greatest(x, y).alias("b"))
    members = banded.join(buckets, ["band", "key"])
    judged = saved(compare(saved(members.where("doc_id != hub").select(*pair("doc_id", "hub")).distinct()), texts, least))
    failed = judged.where("not alike").select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    again = members.join(failed, "doc_id").where("doc_id != other").select(*pair("doc_id", "other")).distinct().join(judged, ["a", "b"], "left_anti")
    links = saved(judged.union(compare(saved(again), texts, least)).where("alike").select("a", "b"))
    classes = components(links)
    # Only the classes that turn out to be linked are joined further.
    joined = components(saved(linked_classes(members, classes, texts, least))).select(F.col("doc_id").alias("class_id"), F.col("class_id").alias("whole_id"))
    named = firsts.select("digest", "first").join(classes, F.col("first") == F.col("doc_id"), "left").select("digest", F.coalesce("class_id", "first").alias("class_id"))
    named = named.join(joined, "class_id", "left").select("digest", F.coalesce("whole_id", "class_id").alias("class_id"))
    found = sketch.select("doc_id", "digest").join(named, "digest", "left")
    found = found.select("doc_id", F.when(F.col("doc_id").isNotNull(), F.coalesce("class_id", "doc_id")).alias("class_id"))
    sizes = found.groupBy("class_id").agg(F.count("*").alias("class_size")).where("class_size > 1")
    size = F.coalesce("class_size", F.lit(1)).alias("class_size")
    return found.join(sizes, "class_id", "left").select("doc_id", "class_id", size, F.col("doc_id").eqNullSafe(F.col("class_id")).alias("kept"))
