"""From raw documents to a packed training corpus, stage by stage.

``run`` writes each stage's result as Parquet and hands the reread table to the next.
All stages but the last return documents with their own columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hearth.llm import containment, mixing, packing, quality, similarity
from hearth.llm.staging import new_folder, staged


def good_documents(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop the documents that the classifiers find poor or toxic."""
    labels = spark.read.parquet(f"{source_dir}/labels.parquet")
    rejected = quality.classify_quality(docs, labels).where(~quality.is_kept())
    return docs.join(rejected.select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def distinct_documents(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep one document of each group of similar ones."""
    return similarity.one_of_each_group(docs)


def documents_without_leaks(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop the documents that contain a benchmark item."""
    return containment.without_leaks(docs, spark.read.parquet(f"{source_dir}/benchmark.parquet"))


def mixed_sources(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Take each document as often as its source's target says."""
    return mixing.mixed_documents(docs)


def packed_tokens(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Write the mix as a token file; one row per document in it, a copy being a document."""
    path = new_folder(spark, "token-file")
    packing.write_token_file(docs, path)
    return packing.read_token_file(spark, path)


STAGES = [
    ("quality", good_documents),
    ("similar documents", distinct_documents),
    ("benchmark leaks", documents_without_leaks),
    ("source mix", mixed_sources),
    ("packed tokens", packed_tokens),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run all stages over the documents; returns what the token file holds."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, source_dir), name.replace(" ", "-"))
    return docs
