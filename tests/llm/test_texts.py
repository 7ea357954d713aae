"""Text operators against plain Python on small tables with odd rows. All texts are made up for the tests."""

from __future__ import annotations

import collections
import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from panelforge.llm import exact, language, lines, mixing, near, personal, substrings, tokens

WHITE = " \t\n\x0b\x0c\r"
SCHEMA = "doc_id long, text string, source string, lang string, kept string, ranges string"


def lower(text: str) -> str:
    return re.sub("[A-Z]", lambda m: m.group().lower(), text)


def corpus(seed: int = 1) -> list[tuple]:
    """Random texts with copies, shared passages and lines, rows without text or id, and a very long text."""
    r = random.Random(seed)
    vocabulary = ["".join(r.choices("abcdeéß", k=r.randint(1, 7))) for _ in range(400)]
    prose = lambda n: " ".join(r.choices(vocabulary, k=n))
    passage, line = prose(60), "A line that Many documents hold"
    texts = [prose(r.randint(1, 200)) for _ in range(40)]
    texts += [t.upper() for t in texts[:5]] + [f"{prose(30)}\t{passage}\n{prose(9)}" for _ in range(6)]
    texts += [f"{prose(5)}\n  {line.lower()} \r\n{prose(4)}\n{line}" for _ in range(5)]
    texts += [None, None, "", "", " \n ", "\n\n", "x", "x", passage + " " + passage, prose(9_000)]
    rows = [(i, t, r.choice(["a", "b", None]), "xx", "?", "?") for i, t in enumerate(texts)]
    return [*rows, (None, passage, "a", None, None, None), (None, None, None, None, None, None)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(corpus(), SCHEMA).repartition(5).cache()


@pytest.fixture(scope="module")
def texts():
    return {i: t or "" for i, t, *_ in corpus() if i is not None}


def by_id(df, *columns):
    return {r["doc_id"]: tuple(r[c] for c in columns) for r in df.collect() if r["doc_id"] is not None}


def test_common_lines(docs, texts):
    key = lambda x: lower(x.strip(WHITE))
    holders = collections.defaultdict(set)
    for i, t in texts.items():
        for x in t.split("\n"):
            holders[key(x)].add(i)
    gone = lambda i, x: len(key(x)) >= 20 and len(holders[key(x)]) >= 3 and max(holders[key(x)]) != i
    want = {i: ("\n".join(x for x in t.split("\n") if not gone(i, x)), t.count("\n") + 1, sum(gone(i, x) for x in t.split("\n"))) for i, t in texts.items()}
    assert sum(x[2] for x in want.values()) > 0
    assert by_id(lines.drop_common_lines(docs), "text", "n_lines", "n_dropped") == want


@pytest.mark.parametrize("bucket", [5_000, 3])
def test_repeated_passages(docs, texts, monkeypatch, bucket):
    """Also with buckets so small that shared windows travel one by one."""
    monkeypatch.setattr(substrings, "BUCKET_RUNS", bucket)
    first, want = {}, {}
    for i, t in sorted(texts.items()):
        words = re.findall(r"[^\x20\x09-\x0D]+", t)
        keep = [True] * len(words)
        for a in range(len(words) - 49):
            if first.setdefault(tuple(words[a : a + 50]), i) < i:
                keep[a : a + 50] = [False] * 50
        want[i] = (" ".join(w for w, k in zip(words, keep) if k), len(words), keep.count(False))
    assert sum(x[2] for x in want.values()) > 0
    assert by_id(substrings.drop_repeated_passages(docs), "text", "n_words", "n_removed") == want


@pytest.mark.parametrize("history", [0.0, 0.5, 1.0])
def test_exact_duplicates(docs, history):
    groups = collections.defaultdict(list)
    for i, t, *_ in corpus():
        groups[lower(t or "")].append(i)
    want = {}
    for t, ids in groups.items():
        keep = max((i for i in ids if i is not None), default=None)
        want |= {i: (keep, len(ids), i == keep, hashlib.sha256(t.encode()).hexdigest()) for i in ids if i is not None}
    assert by_id(exact.exact_duplicates(docs, history), "keep_id", "group_size", "kept", "text_sha256") == want


def test_perfect_hash():
    import numpy as np

    keys = np.frombuffer(b"".join(hashlib.sha256(str(i).encode()).digest() for i in range(3_000)), "V32")
    slots, levels = exact.perfect_hash(keys[:2_000])
    assert sorted(slots) == list(range(2_000))
    assert (exact.find_slots(keys[:2_000], levels) == slots).all()


def test_near_duplicates(spark):
    r = random.Random(2)
    words = [f"w{i}" for i in range(3_000)]
    base = [r.choices(words, k=200) for _ in range(10)]
    edited = lambda x, n: [*x[: 90 + n], "changed", *x[91 + n :]]
    rows = [(i, " ".join(t)) for i, t in enumerate([*base, *(edited(base[0], n) for n in range(6)), base[1], [x.upper() for x in base[2]]])]
    rows += [(50, None), (51, ""), (52, "two words"), (53, "Two  words"), (None, " ".join(base[3]))]
    found = near.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))
    want = {i: i for i, _ in rows if i is not None} | {i: 0 for i in range(10, 16)} | {16: 1, 17: 2, 53: 52}
    assert {k: v[0] for k, v in by_id(found, "class_id").items()} == want
    assert found.count() == len(rows) and found.where("kept and doc_id is not null").count() == len(set(want.values()))


@pytest.mark.parametrize("block", [1 << 18, 4_000])
def test_near_duplicates_that_only_share_an_original(spark, monkeypatch, block):
    """Edited copies less than 0.8 alike are one class by their original, which has the middle id."""
    monkeypatch.setattr(near, "BLOCK_BYTES", block)
    r = random.Random(5)
    original = [f"w{r.randint(0, 9_999)}" for _ in range(400)]
    rows = [(100, " ".join(original))]
    for i in [*range(60, 100), *range(101, 141)]:
        edited = list(original)
        for place in r.sample(range(5, 395, 10), 7):
            edited[place] = f"changed{i}"
        rows.append((i, " ".join(edited)))
    found = by_id(near.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")), "class_id", "class_size")
    assert set(found.values()) == {(60, 81)}


def test_signatures_estimate_weighted_similarity():
    import numpy as np

    r = np.random.default_rng(3)
    hashes = np.sort(r.integers(0, 1 << 63, 300).astype(np.uint64))
    a, b = r.uniform(0, 3, 300), r.uniform(0, 3, 300)
    got = near.dart_signatures(np.repeat([0, 1], 300), np.tile(hashes, 2), np.concatenate([a, b]), 2, 2_000)
    assert (got[0] == got[1]).mean() == pytest.approx(np.minimum(a, b).sum() / np.maximum(a, b).sum(), abs=0.04)


def test_mix_sources(docs):
    rows = mixing.mix_sources(docs).toPandas()
    assert len(rows) == len(corpus()) and (rows["taken"] <= 3 * rows["size"]).all()
    sources = rows.groupby("source", dropna=False).agg(target=("target", "first"), taken=("taken", "sum"), size=("size", "sum"), full=("source_size", "first"))
    assert (sources["size"] == sources["full"]).all()
    want, left, names = {}, float(sources["size"].sum()), sorted(sources.index, key=lambda x: (x != x or x is None, str(x)))
    weight = {s: i % 3 + 1 for i, s in enumerate(names)}
    size = dict(zip(sources.index, sources["size"]))
    open_ = set(names)
    while open_:  # share by weight; cap what is above, share the excess again
        level = left / sum(weight[s] for s in open_)
        over = {s for s in open_ if level * weight[s] > 3 * size[s]} or open_
        want |= {s: min(3 * size[s], level * weight[s]) for s in over}
        left -= sum(want[s] for s in over)
        open_ -= over
    assert dict(zip(sources.index, sources["target"])) == pytest.approx(want)
    assert ((sources["taken"] - sources["target"]).abs() <= rows["size"].max()).all()
    again = mixing.mix_sources(docs.repartition(3)).toPandas()
    assert rows.groupby("doc_id")["taken"].sum().equals(again.groupby("doc_id")["taken"].sum())


@pytest.mark.parametrize("step,overlap", [(32_000, 1_000), (50, 20)])
def test_tokens(docs, texts, step, overlap):
    """Ids agree with encoding each text whole, also where every text is cut; decoding gives the text back."""
    encoding = tokens._encoding(tokens._ranks(None))
    long = {"a" * 300: 900, "x   \n\n  y" * 40: 901, "it's 'round 12 o'clock " * 30: 902}
    rows = docs.select("doc_id", "text").union(docs.sparkSession.createDataFrame([(i, t) for t, i in long.items()], "doc_id long, text string"))
    found = by_id(tokens.decode(tokens.encode(rows, step=step, overlap=overlap)), "ids", "bytes")
    for i, t in (texts | {i: t for t, i in long.items()}).items():
        assert bytes(found[i][0]) == b"".join(x.to_bytes(4, "little") for x in encoding.encode_ordinary(t))
        assert bytes(found[i][1]) == t.encode()


def test_rare_languages_are_known(spark):
    """A language of one document in 3,000 has a profile, too."""
    rare = F.col("id") == 1_234
    docs = spark.range(3_000).select(F.col("id").alias("doc_id"), F.when(rare, "es").otherwise("en").alias("lang"), F.when(rare, "el tiempo era bueno").otherwise("the weather was fine").alias("text"))
    profiles = language.fit_profiles(docs, sample=50)
    assert profiles.languages == ["en", "es"]


def test_personal_data_rules(spark):
    texts = [
        "mail a.b@c.example.org, x@y or ß😀 q@r.s_t@u.v", "at 1.2.3.4 and 1.2.3.400 and 10.20.30.40.50.60.70.80", "4111 1111 1111 1111 and 4111111111111112",
        "+49 (30) 123-4567, +1 2 and +12345678901234567", None, "", "9" * 5_000, "a.b-" * 5_000, "1 2-" * 5_000,
    ]
    rules = {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    }

    def ok(kind, x):
        d = [int(c) for c in x if c.isdigit()]
        luhn = sum(n if i % 2 == 0 else sum(divmod(2 * n, 10)) for i, n in enumerate(d[::-1])) % 10 == 0
        return {"email": True, "ip": kind != "ip" or all(int(p) < 256 for p in x.split(".")), "card": 16 <= len(d) <= 19 and luhn, "phone": 8 <= len(d) <= 15}[kind]

    want = {
        i: [(k, m.start(), m.end()) for k, kind in enumerate(rules) for m in (re.finditer(rules[kind], t or "") if len(t or "") < 1_000 else ()) if ok(kind, m.group())]
        for i, t in enumerate(texts)
    }
    found = personal.find_personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), None)
    assert {k: [tuple(x) for x in v[0]] for k, v in by_id(found, "rules").items()} == want


def test_personal_data_classifier(spark):
    """The trees find phone numbers that lack the plus sign and leave other numbers alone."""
    r = random.Random(4)
    number = lambda: f"({r.randint(100, 999)}) 555-{r.randint(1000, 9999)}"
    rows = [(i, f"please call +1 {number()} today" if i % 2 else f"order no {r.randint(10**8, 10**9)} was sent") for i in range(600)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    fitted = personal.fit(docs)
    asked = spark.createDataFrame([(1, "please call 1 (222) 555-1234 today"), (2, "order no 123456789 was sent")], "doc_id long, text string")
    assert {k: len(v[0]) for k, v in by_id(personal.find_personal_data(asked, fitted), "spans").items()} == {1: 1, 2: 0}


def test_personal_data_learns_from_every_text(spark):
    """A few numbers among many texts are enough to learn from, wherever they are."""
    # All numbers are made up for the test.
    r = random.Random(8)
    number = lambda: f"({r.randint(100, 999)}) 555-{r.randint(1000, 9999)}"
    rows = [(i, f"please call +1 {number()} today" if i % 2_000 == 7 else f"order no {r.randint(10**8, 10**9)} was sent") for i in range(40_000)]
    fitted = personal.fit(spark.createDataFrame(rows, "doc_id long, text string"))
    asked = spark.createDataFrame([(1, "please call 1 (222) 555-1234 today"), (2, "order no 123456789 was sent")], "doc_id long, text string")
    assert {k: len(v[0]) for k, v in by_id(personal.find_personal_data(asked, fitted), "spans").items()} == {1: 1, 2: 0}


def test_personal_data_in_missed_forms(spark):
    """Forms that the rules miss are found, also where most numbers and addresses have them."""
    # All numbers and addresses are made up for the test.
    r = random.Random(6)
    number = lambda: f"({r.randint(100, 999)}) 555-{r.randint(1000, 9999)}"
    makes = [
        lambda i: f"please call +1 {number()} today", lambda i: f"please call 1 {number()} today", lambda i: f"or call {number()} today", lambda i: f"write to ann{i}@mail.example.com now",
        lambda i: f"write to ann{i} at mail dot example dot com now", lambda i: f"order no {r.randint(10**8, 10**9)} was sent", lambda i: f"they sat at home{i}. De facto",
    ]
    fitted = personal.fit(spark.createDataFrame([(i, makes[i % len(makes)](i)) for i in range(1_400)], "doc_id long, text string"))
    asked = ["please call 1 (222) 555-1234 today", "or call (222) 555-1234 today", "write to bob at mail dot example dot com now", "order no 123456789 was sent", "they sat at home. De facto"]
    found = personal.find_personal_data(spark.createDataFrame(list(enumerate(asked)), "doc_id long, text string"), fitted)
    assert {k: [asked[k][x["start"] : x["stop"]] for x in v[0]] for k, v in by_id(found, "spans").items()} == {
        0: ["1 (222) 555-1234"], 1: ["(222) 555-1234"], 2: ["bob at mail dot example dot com"], 3: [], 4: [],
    }


def test_empty_tables(spark):
    empty = spark.createDataFrame([], "doc_id long, text string, source string")
    for job in (lines.drop_common_lines, substrings.drop_repeated_passages, exact.exact_duplicates, near.near_duplicates, mixing.mix_sources, tokens.encode):
        assert job(empty).count() == 0
    assert personal.fit(empty) is None and personal.find_personal_data(empty, None).count() == 0
    assert empty.select(F.col("doc_id")).isEmpty()
