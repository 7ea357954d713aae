"""The stages from documents to token ids, each on nulls, repeated rows, no rows and names that clash. All texts are made up."""

from __future__ import annotations

import random
from collections import Counter

import pytest

import corpus_pipeline

# The last four columns bear names that the operators use for their own results.
SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, copies int, kept boolean, language string, mixed_copies int"
KEEPING = corpus_pipeline.STAGES[:-1]


def sentence(r: random.Random, n: int, lang: str = "en") -> str:
    parts = {"en": ["the", "ing", "and", "tion", "er", "with"], "de": ["öl", "sch", "der", "ung", "ein", "über"]}[lang]
    return " ".join("".join(r.choices(parts, k=r.randint(1, 3))) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    r = random.Random(9)
    made = [(i, sentence(r, 60, lang), lang, f"s{i % 3}") for i in range(60) for lang in [("en", "de")[i % 2]]]
    text = made[0][1]
    made += [(100, text.upper(), "en", "s0"), (101, text + " more", "en", "s0"), (102, None, None, None), (103, "", "en", "s1"), (104, "12 34 $$", "de", "s1")]
    made += [(105, sentence(r, 80), "en", None)] * 2 + [(None, sentence(r, 50), "en", "s2")]
    return [(*x, 0, 7, False, "x", 5) for x in made]


def ids(df) -> Counter:
    return Counter(r["doc_id"] for r in df.collect())


def test_stages_keep_what_they_should(spark, rows):
    docs = spark.createDataFrame(rows, SCHEMA)
    every = ids(docs)
    gone = {}
    for name, stage in KEEPING[:3]:
        found = stage(spark, docs, "")
        assert found.columns == docs.columns
        assert {tuple(r) for r in found.collect()} <= {tuple(r) for r in docs.collect()}
        gone[name] = set(every - ids(found))
    assert gone["known language"] == {102, 103, 104}
    # Null and empty texts are equal, too; rows that share an id stay together.
    assert gone["no exact copies"] == {0, 102}
    assert len(gone["no near copies"] & {0, 100, 101}) == 2 and not gone["no near copies"] - {0, 100, 101, 102, 103}


def test_mix_and_ids(spark, rows):
    docs = spark.createDataFrame(rows, SCHEMA)
    mixed = corpus_pipeline.mixed(spark, docs, "")
    assert mixed.columns == docs.columns and set(ids(mixed)) <= set(ids(docs)) and max(ids(mixed).values()) > 1
    found = corpus_pipeline.encoded(spark, docs, "").collect()
    assert Counter(r["doc_id"] for r in found) == ids(docs) and {r["doc_id"] for r in found if not r["n_tokens"]} == {102, 103}


def test_no_documents(spark):
    docs = spark.createDataFrame([], SCHEMA)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, "").count() == 0


def test_all_stages_in_a_row(spark, rows, tmp_path):
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    found = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert found and not {r["doc_id"] for r in found} & {0, 102, 103, 104} and all(r["n_tokens"] * 4 == len(r["ids"]) for r in found)
