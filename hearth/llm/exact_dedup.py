"""Exact deduplication, with an extendible-hash index on shared files.

Copies are found by grouping: texts are equal when their 64-bit keys and all their
bytes are. The index stores what was found; its directory plays no part in finding it.

The directory over the key's leading bits sends each key to a bucket: where a bucket
would hold more distinct keys than its capacity, the directory doubles and the bucket
splits, until it fits or the directory has ``2**DEEPEST`` entries. The index is a
Parquet table whose files each hold a range of buckets. Different texts with one key
have an entry each.

Copies are merged before the index is shuffled, so a text that makes up a third of
all rows is one entry per task.

A null text counts as an empty one. Other columns, whatever their names, play no
part. Two texts are equal only when all bytes are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hearth.llm.staging import staged

BUCKET_KEYS = 50_000
DEEPEST = 16

#: What exact_duplicates returns, for tables of moderate size.
EXACT_DUPLICATES_SQL = """
WITH texts AS (SELECT doc_id, coalesce(text, '') AS text FROM documents)
SELECT doc_id,
       max(doc_id) OVER same AS keep_id,
       count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept,
       sha256(text) AS text_sha256
FROM texts WINDOW same AS (PARTITION BY text)
"""


def _leading(key: Column, bits: int) -> Column:
    return F.shiftrightunsigned(key, 64 - bits)


def bucket_directory(keys: DataFrame, capacity: int = BUCKET_KEYS) -> DataFrame:
    """The directory: one row per occupied prefix of ``DEEPEST`` bits, with its bucket.

    ``depth`` is the number of leading bits that the bucket's keys share, ``bucket``
    the value of those bits at full depth. It has at most ``2**DEEPEST`` rows.
    """
    cells = keys.groupBy(_leading(F.col("key"), DEEPEST).alias("cell")).agg(F.count("*").alias("held"))
    fits = F.lit(DEEPEST)
    for depth in range(DEEPEST - 1, -1, -1):
        prefix = F.shiftright("cell", DEEPEST - depth)
        load = F.sum("held").over(Window.partitionBy(F.lit(depth), prefix))
        cells = cells.withColumn(f"load_{depth}", load)
        fits = F.when(F.col(f"load_{depth}") <= capacity, F.lit(depth)).otherwise(fits)
    spare = F.lit(DEEPEST) - F.col("depth")
    return cells.withColumn("depth", fits).select(
        "cell", "depth", F.expr(f"shiftleft(shiftright(cell, {DEEPEST} - depth), {DEEPEST} - depth)").alias("bucket")
    )


def duplicate_index(docs: DataFrame, capacity: int = BUCKET_KEYS) -> DataFrame:
    """The stored index: bucket, key, text_sha256, keep_id, group_size, one row per distinct text."""
    text = F.coalesce("text", F.lit(""))
    # Grouping by key and text compares bytes; each task merges its own copies first.
    entries = staged(
        docs.select("doc_id", F.xxhash64(text).alias("key"), text.alias("text"))
        .groupBy("key", "text")
        .agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
        .select("key", F.sha2("text", 256).alias("text_sha256"), "keep_id", "group_size"),
        "dedup-entries",
    )
    directory = F.broadcast(bucket_directory(entries, capacity))
    return staged(
        entries.join(directory, _leading(F.col("key"), DEEPEST) == F.col("cell"))
        .select("bucket", "key", "text_sha256", "keep_id", "group_size")
        .repartitionByRange("bucket", "key"),
        "dedup-index",
    )


def exact_duplicates(docs: DataFrame, capacity: int = BUCKET_KEYS) -> DataFrame:
    """For every document the row of its equals that stays, the one with the largest doc_id.

    Returns doc_id, keep_id, group_size, kept, text_sha256.
    """
    index = duplicate_index(docs, capacity)
    text = F.coalesce("text", F.lit(""))
    digests = docs.select("doc_id", F.xxhash64(text).alias("key"), F.sha2(text, 256).alias("text_sha256"))
    # Most texts are alone; only the others need their entry.
    repeated = index.where("group_size > 1").select("key", "text_sha256", "keep_id", "group_size")
    return digests.join(repeated, ["key", "text_sha256"], "left").select(
        "doc_id",
        F.coalesce("keep_id", "doc_id").alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        F.coalesce(F.col("keep_id") == F.col("doc_id"), F.lit(True)).alias("kept"),
        "text_sha256",
    )


def document_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact duplicates among all documents."""
    return exact_duplicates(spark.read.parquet(f"{source_dir}/documents.parquet").select("doc_id", "text"))
