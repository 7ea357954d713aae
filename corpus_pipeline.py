"""From raw documents to token ids of a training mix.

Each stage takes ``(spark, docs, data_dir)`` and returns a DataFrame, which is
written as Parquet and read again as the next stage's ``docs``.  All but the last
return the columns of ``docs``.  Rows that share an id stay or go together.
Rows without an id can't be matched with a decision against them, so they stay.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelforge.llm import exact, jobs, language, mixing, near, tokens
from panelforge.llm.common import shared_folder


def _without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    return docs.join(dropped.select(F.col("doc_id").cast(docs.schema["doc_id"].dataType)), "doc_id", "left_anti").select(docs.columns)


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop texts in no known language, such as texts without a letter."""
    found = language.identify_languages(jobs.corpus_texts(docs), language.fit_profiles(docs))
    return _without(docs, found.where("not accepted"))


def no_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the newest of each group of equal texts."""
    return _without(docs, exact.exact_duplicates(docs).where("not kept"))


def no_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of nearly equal texts."""
    return _without(docs, near.near_duplicates(docs).where("not kept"))


def mixed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or sample documents so that sources reach their shares of the words."""
    found, times = mixing.mix_sources(docs), "_".join([*docs.columns, "copies"])  # no column of docs has this name
    copies = found.groupBy(F.col("doc_id").alias(f"{times}_of")).agg(F.max("copies").alias(times)).where(F.col(times) > 0)
    chosen = docs.join(copies, docs["doc_id"].eqNullSafe(copies[f"{times}_of"]))
    return chosen.withColumn(times, F.explode(F.sequence(F.lit(1), F.col(times)))).select(docs.columns)


def encoded(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of each document, and the digest of the text that they decode to."""
    found = tokens.decode(tokens.encode(docs))
    return found.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), "ids", F.sha2("bytes", 256).alias("decoded_sha256"))


STAGES = [
    ("known language", known_language),
    ("no exact copies", no_exact_copies),
    ("no near copies", no_near_copies),
    ("mixed", mixed),
    ("encoded", encoded),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``; the stages' results lie in the session's shared folder."""
    folder = f"{shared_folder(spark)}/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for i, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{i}.parquet"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
