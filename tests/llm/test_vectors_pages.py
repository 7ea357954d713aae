"""Neighbours, languages and revisits on small tables. All rows are made up for the tests."""

from __future__ import annotations

import datetime
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from panelforge.llm import captures, language, neighbours

VECTORS = "vec_id long, embedding array<float>, rank int, score double"


def test_nearest_neighbours(spark):
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(20, 16))
    points = (centres[rng.integers(0, 20, 3_000)] + 0.5 * rng.normal(size=(3_000, 16))).astype(np.float32)
    points[100:400] = points[100]  # ties
    rows = [(i, p.tolist(), 0, 0.0) for i, p in enumerate(points)]
    odd = [(9_000, None, 0, 0.0), (9_001, [0.0] * 16, 0, 0.0), (9_020, [float("nan")] * 16, 0, 0.0), (9_040, [None] * 16, 0, 0.0), (9_060, [1.0], 0, 0.0), (None, rows[0][1], 0, 0.0)]
    found = neighbours.nearest_neighbours(spark.createDataFrame(rows + odd, VECTORS), F.col("vec_id") % 20 == 0, sample=1_000).toPandas()
    exact = points.astype(float)
    hits = 0
    assert sorted(found["query_id"].unique()) == list(range(0, 3_000, 20))
    for q, part in found.groupby("query_id"):
        score = np.cumsum(exact * exact[q], axis=1)[:, -1]
        assert (score[part["vec_id"]] == part["score"]).all() and part["rank"].tolist() == list(range(1, 21))
        score[q] = -np.inf
        hits += len(set(np.lexsort((np.arange(3_000), -score))[:20]) & set(part["vec_id"]))
    assert hits / len(found) >= 0.9


def test_few_or_no_vectors(spark):
    rows = [(i, [float(i + 1), 1.0], 0, 0.0) for i in range(5)]
    found = neighbours.nearest_neighbours(spark.createDataFrame(rows, VECTORS), F.col("vec_id") == 0).collect()
    assert [r["vec_id"] for r in found] == [4, 3, 2, 1]
    assert neighbours.nearest_neighbours(spark.createDataFrame([], VECTORS), F.lit(True)).count() == 0


@pytest.fixture(scope="module")
def profiles(spark):
    return language.fit_profiles(spark.createDataFrame(labelled(1, 300), "doc_id long, text string, lang string"))


def labelled(seed: int, n: int) -> list[tuple]:
    r = random.Random(seed)
    parts = {"aa": ["the", "ing", "and", "tion", "er"], "bb": ["öl", "sch", "der", "ung", "ein"]}
    word = lambda lang: "".join(r.choices(parts[lang], k=r.randint(1, 3)))
    return [(i, " ".join(word(lang) for _ in range(r.randint(5, 60))), lang) for i in range(n) for lang in [("aa", "bb")[i % 2]]]


def test_language_held_out(spark, profiles):
    rows = [(i, None, t, None, f"h{i % 7}.example", lang) for i, t, lang in labelled(2, 200)]
    texts = spark.createDataFrame(rows, "doc_id long, page_id long, text string, declared string, host string, language string")
    found = {r["doc_id"]: r for r in language.identify_languages(texts, profiles).collect()}
    assert np.mean([found[r[0]]["language"] == r[-1] for r in rows]) > 0.97 and all(x["accepted"] for x in found.values())


def test_language_odd_rows_and_evidence(spark, profiles):
    """A text that fits both languages follows its tag, or its host; what has no letter is not accepted; digits don't count against a text."""
    host = [(100 + i, None, "der schung ein der ung", None, "bb.example") for i in range(30)]
    rows = [(1, None, "x y", "BB-de", None), (2, None, "x y", None, "bb.example"), (3, None, None, "aa", None), (4, None, "12 $$", None, None), (5, None, "", None, None), (6, None, "4a13bc3f14f7945614a0203af883 the and the ering", None, None)]
    found = {r["doc_id"]: r for r in language.identify_languages(spark.createDataFrame(rows + host, "doc_id long, page_id long, text string, declared string, host string"), profiles).collect()}
    assert [found[i]["language"] for i in range(1, 7)] == ["bb", "bb", None, None, None, "aa"]
    assert [found[i]["accepted"] for i in range(1, 7)] == [True, True, False, False, False, True]


def test_revisits(spark):
    at = lambda day, hour=0: datetime.datetime(2024, 1, day, hour)
    old, new = {"ETag": '"1"', "Content-Type": "text/html", "X-A": "old"}, {"etag": 'W/"1"', "Content-Length": "0", "x-a": "new"}
    rows = [
        (1, "http://www.Example.org/a/#top", at(1), 200, old, "?"), (2, "https://example.org:443/a", at(1, 5), 304, new, "?"), (3, "https://example.org/a", at(9), 304, new, "?"),
        (4, "https://example.org/a", at(10), 200, {"ETag": '"2"'}, "?"), (5, "https://example.org/a", at(11), 304, new, "?"), (6, "https://example.org/b?y=1&x=2", at(3), 304, new, "?"),
        (7, "https://example.org/b?x=2&y=1", at(4), 404, None, "?"), (8, None, at(4), 304, None, "?"), (9, "https://example.org/a", None, 304, None, "?"), (10, "https://example.org/a", at(1), 304, new, "?"),
    ]
    schema = "record_id long, url string, captured_at timestamp, status int, headers map<string,string>, outcome string"
    found = {r["record_id"]: r for r in captures.resolve_revisits(spark.createDataFrame(rows, schema)).collect()}
    assert {i: (r["outcome"], r["response_id"]) for i, r in found.items()} == {
        1: ("full", 1), 2: ("resolved", 1), 3: ("resolved", 1), 4: ("full", 4), 5: ("changed", None), 6: ("unmatched", None), 7: ("other", None), 8: ("unmatched", None), 9: ("unmatched", None), 10: ("unmatched", None),
    }
    assert found[3]["headers"] == {"etag": 'W/"1"', "content-type": "text/html", "x-a": "new"}
    assert captures.resolve_revisits(spark.createDataFrame([], schema)).count() == 0
