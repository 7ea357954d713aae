"""The corpus operators as jobs over the tables of a folder: ``job(spark, data_dir)``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelforge.llm import exact, language, lines, mixing, near, neighbours, packing, personal, substrings, tokens


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest of all vectors for every twentieth one."""
    return neighbours.nearest_neighbours(_table(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0)


def unrepeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of each document that stay once passages of 50 words from earlier documents are removed."""
    found = substrings.drop_repeated_passages(_table(spark, data_dir, "documents"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of equal documents and which of each stays."""
    return exact.exact_duplicates(_table(spark, data_dir, "documents"))


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document enter a mix of the sources weighted 1, 2, 3 in turn."""
    found = mixing.mix_sources(_table(spark, data_dir, "documents"))
    return found.select("doc_id", "size", "source_size", "target", "taken", "source", "copies")


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of each document's token ids and of the text that they decode to."""
    found = tokens.decode(tokens.encode(_table(spark, data_dir, "documents")))
    return found.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"), F.sha2("bytes", 256).alias("decoded_sha256"))


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classes of nearly equal documents and which of each stays."""
    return near.near_duplicates(_table(spark, data_dir, "documents"))


def corpus_texts(documents: DataFrame) -> DataFrame:
    """Documents as texts with a declared language and a host."""
    return documents.select("doc_id", F.lit(None).cast("long").alias("page_id"), "text", F.col("lang").alias("declared"), F.col("source").alias("host"))


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document and of every web page."""
    documents = _table(spark, data_dir, "documents")
    pages = language.page_texts(_table(spark, data_dir, "pages"))
    texts = corpus_texts(documents).unionByName(pages.withColumn("doc_id", F.lit(None).cast("long")))
    return language.identify_languages(texts, language.fit_profiles(documents))


def _listed(found: str) -> Column:
    name = F.array(*map(F.lit, personal.KINDS))
    return F.array_join(F.transform(found, lambda x: F.concat_ws(":", F.get(name, x["kind"]), x["start"], x["stop"])), ",")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spans of personal data in every document."""
    documents = _table(spark, data_dir, "documents")
    found = personal.find_personal_data(documents, personal.fit(documents))
    count = lambda i: F.size(F.filter("rules", lambda x: x["kind"] == i)).cast("long")
    counts = [count(i).alias(f"n_{kind}") for i, kind in enumerate(personal.KINDS)]
    return found.select("doc_id", *counts, F.sha2(_listed("rules"), 256).alias("base_sha256"), _listed("spans").alias("spans"))


def uncommon_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of each document that stay once those of three or more documents are removed."""
    found = lines.drop_common_lines(_table(spark, data_dir, "documents"))
    return found.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document lies in training sequences of 4096 tokens."""
    pieces = packing.token_pieces(_table(spark, data_dir, "documents"))
    return packing.pack(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))
