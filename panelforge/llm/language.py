"""Language of a text from several kinds of evidence.

Character groups give the likelihood of the text in each language.  Bayes' rule
joins it with the language that the page declares in its markup and with how
often the page's host uses each language.  Hosts with few pages lean on the
suffix of their address, and suffixes on the whole corpus.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelforge.llm.common import lower_ascii, saved, text_buffer, text_slices

# Character groups are three bytes, hashed into so many cells.
CELLS = 1 << 16
# How much a host or an address suffix leans on the level above, in pages.
LEAN = 10.0
# Prior share of texts in none of the known languages.
OTHER = 1e-3


@dataclass
class Profiles:
    """Known languages and the log probability of each cell (cells, languages); the last column is for any other language."""

    languages: list[str]
    log_share: np.ndarray


def _cells(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The cell of every group of three bytes, and the range of each text's groups.

    Groups with digits or signs say nothing about a language; their cell is the extra one, ``CELLS``.
    """
    x = lower_ascii(data).astype(np.int64)
    wordy = ((x >= 97) & (x <= 122)) | (x >= 128) | (x == 32)
    cells = np.where(wordy[:-2] & wordy[1:-1] & wordy[2:], ((x[:-2] * 251 + x[1:-1]) * 251 + x[2:]) % CELLS, CELLS) if len(x) > 2 else np.zeros(0, np.int64)
    return cells, np.stack([np.minimum(offsets[:-1], len(cells)), np.clip(offsets[1:] - 2, offsets[:-1], max(len(cells), 0)).clip(max=len(cells))], axis=1)


def fit_profiles(labelled: DataFrame, sample: int = 4_000, seed: int = 7) -> Profiles:
    """Fit on about ``sample`` rows of each language in ``labelled`` (doc_id, text, lang), with whole texts.

    A hash chooses the rows.  The first row by hash always counts, so every language is known however rare it is.
    """
    place = F.pmod(F.xxhash64("doc_id", "text", F.lit(seed)), F.lit(1 << 40))
    rows = labelled.where("lang is not null and text is not null").select("lang", "text", place.alias("place"))
    ends = rows.groupBy("lang").agg(F.greatest(F.min("place"), (F.lit(float(sample << 40)) / F.count("*")).cast("long")).alias("end"))
    rows = rows.join(F.broadcast(ends), "lang").where("place <= end").select("text", "lang")

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            cells, ranges = _cells(*text_buffer(batch.column("text")))
            langs = np.array(batch.column("lang").to_pylist())
            for lang in np.unique(langs):
                n = np.bincount(np.concatenate([cells[a:b] for a, b in ranges[langs == lang]]), minlength=CELLS)[:CELLS]
                at = np.flatnonzero(n)
                yield pa.RecordBatch.from_arrays([pa.array([str(lang)] * len(at), pa.string()), pa.array(at), pa.array(n[at])], ["lang", "cell", "n"])

    counts = rows.mapInArrow(count, "lang string, cell long, n long").groupBy("lang", "cell").agg(F.sum("n").alias("n")).toPandas()
    languages = sorted(counts["lang"].unique())
    table = np.full((CELLS, len(languages) + 1), 0.5)
    table[counts["cell"], np.searchsorted(languages, counts["lang"])] += counts["n"]
    table[:, -1] = 1.0
    return Profiles(languages, np.log(table / table.sum(axis=0)))


def text_evidence(texts: DataFrame, profiles: Profiles) -> DataFrame:
    """(doc_id, page_id, declared, host, evidence, vote): log likelihoods of each text, and the likeliest language's place.

    Neighbouring groups share two of their three characters, so each counts a third.
    """
    table = np.concatenate([profiles.log_share, np.zeros((1, profiles.log_share.shape[1]))])

    def weigh(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            cells, ranges = _cells(*text_buffer(batch.column("text")))
            found = np.zeros((batch.num_rows, table.shape[1]))
            for i in range(table.shape[1]):
                total = np.concatenate([[0.0], np.cumsum(table[:, i][cells], dtype=float)])
                found[:, i] = (total[ranges[:, 1]] - total[ranges[:, 0]]) / 3
            evidence = pa.ListArray.from_arrays(pa.array(np.arange(len(found) + 1) * found.shape[1], pa.int32()), pa.array(found.reshape(-1)))
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in names), evidence, pa.array(found.argmax(axis=1), pa.int32())], [*names, "evidence", "vote"])

    names = ["doc_id", "page_id", "declared", "host", "lettered"]
    rows = texts.select(
        F.col("doc_id").cast("long"),
        F.col("page_id").cast("long"),
        F.lower(F.substring_index(F.replace(F.trim("declared"), F.lit("_"), F.lit("-")), "-", 1)).alias("declared"),
        F.lower(F.coalesce("host", F.lit(""))).alias("host"),
        F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("lettered"),
        "text",
    )
    return rows.mapInArrow(weigh, "doc_id long, page_id long, declared string, host string, lettered boolean, evidence array<double>, vote int")


def _smoothed(counts: Column, above: Column) -> Column:
    """Shares of ``counts`` (an array), drawn toward the shares ``above`` as if by ``LEAN`` more pages."""
    n = F.aggregate(counts, F.lit(0.0), lambda a, b: a + b)
    return F.zip_with(counts, above, lambda c, p: (c + LEAN * p) / (n + LEAN))


def identify_languages(texts: DataFrame, profiles: Profiles, least: float = 0.5) -> DataFrame:
    """The language of every text.

    ``texts`` needs ``doc_id``, ``page_id``, ``text``, ``declared`` (a language tag from
    the markup) and ``host``; each may be null, and other columns are ignored.
    Returns ``doc_id, page_id, language, probability, accepted``.

    ``language`` is null for texts without a letter and for those that fit none of the
    known languages better than chance.  ``accepted`` asks for a language with a
    probability of ``least`` or more.  Unknown tags say nothing; rows without a host
    share one prior.  Repeated rows agree.

    Hosts are counted by an aggregate that combines before its exchange.  A text's
    own vote is taken out of its host's counts, so it doesn't confirm itself.
    """
    known = profiles.languages
    n = len(known) + 1
    if n == 1:
        return texts.select(F.col("doc_id").cast("long"), F.col("page_id").cast("long"), F.lit(None).cast("string").alias("language"), F.lit(None).cast("double").alias("probability"), F.lit(False).alias("accepted"))
    rows = saved(text_evidence(texts, profiles)).withColumn("suffix", F.substring_index("host", ".", -1))
    votes = lambda name: F.array(*(F.sum((F.col("lettered") & (F.col("vote") == i)).cast("double")) for i in range(n))).alias(name)

    # How often texts in each language carry each tag: a table of at most n x n numbers.
    tags = F.when(F.col("declared").isin(known), F.col("declared"))
    seen = np.ones((n, n))
    for r in rows.where("lettered").groupBy(tags.alias("tag"), "vote").count().where("tag is not null").collect():
        seen[known.index(r["tag"]), r["vote"]] += r["count"]
    log_tag = np.log(seen / seen.sum(axis=0))
    tag = reduce(lambda a, i: a.when(F.col("declared") == known[i], F.array(*map(F.lit, log_tag[i].tolist()))), range(len(known)), F.when(F.lit(False), F.array().cast("array<double>")))
    tag = tag.otherwise(F.array_repeat(F.lit(0.0), n))

    overall = np.array(rows.agg(votes("n")).first()["n"] or [0.0] * n, dtype=float)
    overall = (overall[:-1] + 1) / (overall[:-1] + 1).sum() * (1 - OTHER)
    overall = F.array(*map(F.lit, [*overall.tolist(), OTHER]))
    hosts = rows.groupBy("host", "suffix").agg(votes("host_votes"))
    suffixes = rows.groupBy("suffix").agg(votes("suffix_votes")).select("suffix", _smoothed(F.col("suffix_votes"), overall).alias("suffix_share"))
    hosts = hosts.join(suffixes, "suffix").drop("suffix")

    others = F.transform("host_votes", lambda v, i: F.greatest(F.lit(0.0), v - F.when(F.col("lettered") & (F.col("vote") == i), 1.0).otherwise(0.0)))
    joint = F.zip_with(F.zip_with("evidence", tag, lambda a, b: a + b), _smoothed(others, F.col("suffix_share")), lambda a, p: a + F.log(p))
    share = 1 / F.aggregate("joint", F.lit(0.0), lambda a, x: a + F.exp(x - F.array_max("joint")))
    best = F.array_position("joint", F.array_max("joint")).cast("int")
    language = F.when(F.col("lettered"), F.get(F.array(*map(F.lit, known)), best - 1))
    return (
        rows.join(hosts, "host")
        .withColumn("joint", joint)
        .select("doc_id", "page_id", language.alias("language"), F.when(F.col("lettered"), share).alias("probability"))
        .withColumn("accepted", F.col("language").isNotNull() & (F.col("probability") >= least))
    )


def page_texts(pages: DataFrame) -> DataFrame:
    """(page_id, text, declared, host) of web pages (page_id, url, html)."""
    text = F.regexp_replace("html", r"(?is)<(script|style)\b.*?</\1\s*>|<!--.*?-->|<[^>]*>", " ")
    return pages.select(
        "page_id",
        text.alias("text"),
        F.nullif(F.regexp_extract("html", r"(?i)<html\b[^>]*?\blang\s*=\s*[\"']?([A-Za-z_-]+)", 1), F.lit("")).alias("declared"),
        F.nullif(F.regexp_extract("url", r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1), F.lit("")).alias("host"),
    )
