"""Draw the documents that look most like a target text collection.

Importance resampling: every document weighs as much as the target's texts favour its
features over the corpus at large, and a random number is added to each weight, so that
the highest sums are a sample without replacement with those odds. Features are runs of
up to ``LONGEST`` words, counted in ``BUCKETS`` buckets by their CRC-32; ``checksums``
derives the CRC of every run from running checksums of the text.

A bucket that holds t of the target's T features and s of the corpus's S gains
``1000 * ln((t + 1) * (S + BUCKETS) / ((s + 1) * (T + BUCKETS)))``, a document weighs the
mean gain of its features, both rounded down. The random number depends on doc_id and
seed only, so reruns agree.

Words are runs of letters, digits and non-ASCII characters of the whole text, with A-Z
lower-cased. Null and empty texts have no features and weigh 0; only documents of
``LEAST_WORDS`` words and more are drawn. Equal scores are drawn by ascending doc_id; of
rows with equal doc_id and score any may come first. An empty target favours nothing, an
empty corpus gives no rows. Other columns play no part.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hearth.llm.checksums import run_checksums
from hearth.llm.staging import staged

LONGEST = 2
BUCKETS = 10_000
LEAST_WORDS = 20


def bucket_counts(texts: DataFrame, longest: int = LONGEST, buckets: int = BUCKETS) -> np.ndarray:
    """How many features of all texts fall into each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros(buckets, np.int64)
        for batch in batches:
            for _, _, checksums in run_checksums(batch.column(0), longest):
                held += np.bincount(checksums % buckets, minlength=buckets)
        found = np.flatnonzero(held)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(held[found])], ["bucket", "held"])

    totals = texts.select("text").mapInArrow(count, "bucket long, held long").groupBy("bucket").agg(F.sum("held"))
    held = np.zeros(buckets, np.int64)
    for bucket, number in totals.collect():  # One row per bucket.
        held[bucket] = number
    return held


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """What a feature of each bucket adds to a document's weight."""
    all_corpus, all_target = int(corpus.sum()) + corpus.size, int(target.sum()) + target.size
    pairs = zip(target.tolist(), corpus.tolist())
    odds = [(t + 1) * all_corpus / ((s + 1) * all_target) for t, s in pairs]
    return np.array([math.floor(1000 * math.log(x)) for x in odds], np.int64)


def importance_weights(
    docs: DataFrame, target: DataFrame, longest: int = LONGEST, buckets: int = BUCKETS
) -> DataFrame:
    """doc_id, n_words, n_features and weight of every document; ``target`` needs a text column."""
    gains = bucket_gains(bucket_counts(docs, longest, buckets), bucket_counts(target, longest, buckets))
    doc_kind = docs.schema["doc_id"].dataType.simpleString()

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.num_rows
            n_words, n_features, total = np.zeros((3, rows), np.int64)
            for n, owners, checksums in run_checksums(batch.column("text"), longest):
                found = np.bincount(owners, minlength=rows)
                n_features += found
                if n == 1:
                    n_words += found
                np.add.at(total, owners, gains[checksums % buckets])
            columns = [n_words, n_features, total // np.maximum(n_features, 1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *map(pa.array, columns)], ["doc_id", "n_words", "n_features", "weight"]
            )

    return docs.select("doc_id", "text").mapInArrow(
        weigh, f"doc_id {doc_kind}, n_words long, n_features long, weight long"
    )


def resampled(
    docs: DataFrame, target: DataFrame, percent: int = 25, least_words: int = LEAST_WORDS, seed: int = 7
) -> DataFrame:
    """Weigh all documents and draw ``percent`` of those with ``least_words`` words.

    Returns doc_id, n_features, weight, score, rank; rank counts the drawn documents
    from the highest score down and is null for the others.
    """
    name = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    uniform = (F.conv(F.substring(F.sha2(name, 256), 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    chance = F.floor(-1000 * F.log(-F.log(uniform)))
    scored = staged(
        importance_weights(docs, target).select(
            "doc_id", "n_features", "weight", (F.col("weight") + chance).alias("score"),
            (F.col("n_words") >= least_words).alias("able"),
        ),
        "resampling-scores",
    )
    # Scores are whole numbers in a narrow range: counting each places all documents
    # without sorting them in one task.
    levels = scored.where("able").groupBy("score").agg(F.count("*").alias("held"))
    higher = Window.orderBy(F.desc("score")).rowsBetween(Window.unboundedPreceding, -1)
    levels = levels.select(
        F.lit(True).alias("able"),
        "score",
        F.coalesce(F.sum("held").over(higher), F.lit(0)).alias("above"),
        F.floor(F.sum("held").over(Window.partitionBy(F.lit(0))) * percent / 100).alias("drawn"),
    )
    equals = Window.partitionBy("able", "score").orderBy("doc_id")
    place = F.col("above") + F.row_number().over(equals)
    return scored.join(levels, ["able", "score"], "left").select(
        "doc_id", "n_features", "weight", "score", F.when(place <= F.col("drawn"), place).cast("long").alias("rank")
    )


def documents_like_benchmark(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents, weighed and drawn for their likeness to the benchmark's texts."""
    return resampled(
        spark.read.parquet(f"{source_dir}/documents.parquet"), spark.read.parquet(f"{source_dir}/benchmark.parquet")
    )
