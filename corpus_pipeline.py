"""From raw documents to token ids: the stages that prepare a training corpus.

``run(spark, folder)`` applies STAGES to the ``documents`` table of a dataset
folder. Each stage's result is written as Parquet and read again as the next
one's documents, so a lost executor repeats part of one stage at most. All
stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pitwall.llm import bpe, decontamination, jaccard_join, repeated_windows, toxicity
from pitwall.store import new_run_dir, shared_root


def clean_of_toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Reject documents that a classifier fitted on the dataset's labels calls toxic."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    return toxicity.drop_toxic(docs, toxicity.fit(docs, labels))


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group linked by 80 % equal runs of five words."""
    shared_root(spark)
    return jaccard_join.drop_near_copies(docs)


def without_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of 20 words and more that occur earlier in the corpus."""
    return repeated_windows.cut_repeats(docs)


def without_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Reject documents that hold a passage of a benchmark item."""
    shared_root(spark)
    return decontamination.drop_contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode the texts for training: ``doc_id, ids``."""
    return bpe.encode_documents(docs, bpe.default_ranks())


STAGES = [
    ("toxicity", clean_of_toxicity),
    ("n-gram Jaccard join", one_of_each_group),
    ("substring dedup", without_repeats),
    ("benchmark decontamination", without_benchmark),
    ("byte-level BPE", token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a dataset folder; the result is the last stage's."""
    folder = new_run_dir(spark, sf_dir, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
