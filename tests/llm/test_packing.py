"""Packing of documents into sequences. All texts are made up for the tests."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from panelforge.llm import packing

ODD_TEXTS = [None, "", " \n\t ", "A", "it's ŒUVRE d'Été x\x1c!\x1c!", "é ́a  ΣΑΣ Σ", "中文没有空格" * 50, "a\r\nb\x0bc\x0cd\x85e", "1234 $$$ don't", "x" * 3000, "word " * 9000, "a<|endoftext|>b <|startoftext|> c"]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER))


def ids_of(tokenizer, text) -> list[int]:
    return [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]


def test_pieces_hold_the_tokenizer_s_ids_in_gapless_sequences(spark, tokenizer):
    r = random.Random(5)
    letters = "abcdefghij  \n\tÉß中1$' 　"
    texts = ODD_TEXTS + ["".join(r.choices(letters, k=r.randint(1, 4000))) for _ in range(150)]
    rows = [(i, x, 0, "extra") for i, x in enumerate(texts)] + [(3, "A", 0, "repeated"), (None, "no id", 0, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, length int, sequence_id string")
    found = packing.pack(packing.token_pieces(docs)).toPandas()
    for i, text in enumerate(texts):
        part = found[found["doc_id"] == i].sort_values(["piece", "sequence_id"])
        want = ids_of(tokenizer, text)
        if i != 3:
            assert np.frombuffer(b"".join(part["ids"]), "<u4").tolist() == want
            assert part["piece"].tolist() == list(range(-(-len(want) // 4096)))
            assert part["start"].tolist() == [4096 * k for k in part["piece"]] and (part["length"][:-1] == 4096).all()
    assert (found["doc_id"] == 3).sum() == 2 and found["doc_id"].isna().sum() == 1
    for _, part in found.sort_values("offset").groupby("sequence_id"):
        assert part["offset"].tolist() == [0, *np.cumsum(part["length"])[:-1]] and part["length"].sum() <= 4096
    assert found["sequence_id"].nunique() <= -(-found["length"].sum() // 4096) + 1


def test_best_fit_agrees_with_a_plain_search():
    r = random.Random(6)
    for capacity in (1, 7, 64, 100):
        lengths = np.array([r.randint(1, capacity) for _ in range(400)])
        room, want = [], {}
        for i in np.argsort(-lengths, kind="stable"):
            fitting = [x for x in room if x >= lengths[i]]
            left = min(fitting) if fitting else capacity
            if fitting:
                room.remove(left)
            room.append(left - lengths[i])
            want[i] = capacity - left
        sequence, offset = packing.best_fit(lengths, capacity)
        assert len(set(sequence)) == len(room) and offset.tolist() == [want[i] for i in range(len(lengths))]


def test_groups_keep_their_sequences_apart(spark, monkeypatch):
    monkeypatch.setattr(packing, "GROUP_ROWS", 50)
    lengths = [(i, 1 + i * 37 % 100) for i in range(1_000)]
    found = packing.pack(spark.createDataFrame(lengths, "piece long, length int"), 100).toPandas()
    assert sorted(found["piece"]) == list(range(1_000))
    assert (found.groupby("sequence_id")["length"].sum() <= 100).all()
    assert not found.duplicated(["sequence_id", "offset"]).any()


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert packing.pack(packing.token_pieces(docs)).count() == 0


def test_checksum_of_ids_is_the_common_one(spark, tokenizer):
    row = packing.token_pieces(spark.createDataFrame([(1, "Some words")], "doc_id long, text string")).selectExpr("crc32(ids) as c").first()
    assert row["c"] == zlib.crc32(np.array(ids_of(tokenizer, "Some words"), "<u4").tobytes())
