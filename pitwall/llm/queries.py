"""Jobs over a dataset folder: each applies one operator to whole tables.

Every job takes a Spark session and the folder that holds ``documents``,
``labels``, ``benchmark`` and ``pages`` as Parquet tables, and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.llm import (
    bpe, decontamination, domain, filter_audit, fingerprints, jaccard_join, language_id, main_text, quality, repeated_bytes, repeated_windows, toxicity,
)
from pitwall.llm.labels import held_out, with_ids
from pitwall.store import shared_root


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of all documents, compared with an edited text and the next document."""
    return fingerprints.compare_with_edits(table(spark, folder, "documents"))


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Byte-level BPE ids of all documents and the texts decoded from them, as digests."""
    return bpe.round_trip_digests(table(spark, folder, "documents"), bpe.default_ranks())


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of all documents, learned from the labelled ones that are not held out."""
    documents = table(spark, folder, "documents")
    return toxicity.score(documents, toxicity.fit(documents, table(spark, folder, "labels")))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of all documents, learned from the labelled ones that are not held out."""
    documents = table(spark, folder, "documents")
    return quality.score(documents, quality.fit(documents, table(spark, folder, "labels")))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of all documents, learned from those that are not held out."""
    documents = table(spark, folder, "documents")
    return language_id.predict(documents, language_id.fit(documents))


def benchmark_hits(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document occurs in benchmark items, and in which."""
    shared_root(spark)
    return decontamination.report(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def domain_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How much closer each document is to the documents labelled good than to all documents."""
    documents, labels = table(spark, folder, "documents"), table(spark, folder, "labels")
    good = labels.where((F.col("quality") == 1) & ~held_out()).select("doc_id").distinct()
    return domain.score_corpus(documents, with_ids(documents, good))


def repeated_word_windows(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without windows of 20 words that occur earlier."""
    return repeated_windows.digests(table(spark, folder, "documents"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents linked by sharing 85 % of their runs of four words."""
    shared_root(spark)
    return jaccard_join.groups(table(spark, folder, "documents"), width=4, percent=85)


def repeated_bytes_removed(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without strings of 50 bytes that start in an earlier one."""
    return repeated_bytes.digests(table(spark, folder, "documents"))


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What each text filter removes in every order of the filters, for each language."""
    return filter_audit.audit_text_filters(table(spark, folder, "documents"), table(spark, folder, "labels"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every stored web page."""
    return main_text.extract(table(spark, folder, "pages"))
