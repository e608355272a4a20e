"""Count each document's tokens in flat token files that have no index.

Such a file holds ids of a fixed width one after the other, with an end-of-document
id behind each document, and documents run on from file to file in the order of the
paths. Each task finds the end ids of its files with numpy, block by block. A scan
over the files' totals then says where each file starts in the whole stream and
where the document began that its first end id closes, so a document may span any
number of files.

Files are read whole by Spark's ``binaryFile`` source: write shards that fit into a
task, below 2 GB. An empty file adds nothing; bytes after a file's last whole id are
an error. Ids after the last end id of all are a document that has not ended.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hearth.llm.staging import staged

SCAN_IDS = 1 << 20


def end_places(ids: np.ndarray, end_id: int, step: int = SCAN_IDS) -> np.ndarray:
    """Places just after each ``end_id``."""
    found = [np.flatnonzero(ids[i : i + step] == end_id) + i + 1 for i in range(0, ids.size, step)]
    return np.concatenate(found) if found else np.zeros(0, np.int64)


def token_counts(files: DataFrame, end_id: int = 1, id_bytes: int = 2) -> DataFrame:
    """One row per document of the stream: document, start, n_tokens, ended.

    ``files`` has path and content, as from ``spark.read.format("binaryFile")``.
    ``document`` numbers the documents from 0, ``start`` is the place of the first id
    in the whole stream, ``n_tokens`` includes the end id.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch.column("path").to_pylist(), batch.column("content")):
                ids = np.frombuffer(content.as_buffer() or b"", f"<u{id_bytes}")
                ends = end_places(ids, end_id)
                # One more row without an end tells the file's length.
                rows = ends.size + 1
                columns = [
                    pa.array([path] * rows, pa.string()),
                    pa.array(np.arange(rows)),
                    pa.array(np.append(ends, 0), mask=np.arange(rows) == ends.size),
                    pa.array(np.append(np.append(0, ends[:-1])[: ends.size], 0), mask=np.isin(np.arange(rows), (0, ends.size))),
                    pa.array(np.full(rows, ids.size)),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["path", "nth", "end", "start", "n_ids"])

    found = staged(
        files.select("path", "content").mapInArrow(scan, "path string, nth long, end long, start long, n_ids long"),
        "token-ends",
    )
    # One row per file.
    totals = found.groupBy("path").agg(
        F.max("n_ids").alias("n_ids"), F.count("end").alias("n_ends"), F.max("end").alias("last_end")
    )
    earlier = Window.orderBy("path").rowsBetween(Window.unboundedPreceding, -1)
    places = staged(
        totals.withColumn("ids_before", F.coalesce(F.sum("n_ids").over(earlier), F.lit(0)))
        .withColumn("ends_before", F.coalesce(F.sum("n_ends").over(earlier), F.lit(0)))
        .withColumn("last_end", F.col("ids_before") + F.col("last_end"))
        .withColumn("open_since", F.coalesce(F.max("last_end").over(earlier), F.lit(0))),
        "token-files",
    )
    ended = (
        found.where("end IS NOT NULL")
        .join(places.select("path", "ids_before", "ends_before", "open_since"), "path")
        .withColumn("start", F.coalesce(F.col("start") + F.col("ids_before"), "open_since"))
        .select(
            (F.col("nth") + F.col("ends_before")).alias("document"),
            "start",
            (F.col("end") + F.col("ids_before") - F.col("start")).alias("n_tokens"),
            F.lit(True).alias("ended"),
        )
    )
    rest = places.agg(
        F.coalesce(F.sum("n_ends"), F.lit(0)).alias("document"),
        F.coalesce(F.max("last_end"), F.lit(0)).alias("start"),
        F.coalesce(F.sum("n_ids"), F.lit(0)).alias("total"),
    )
    open_end = rest.where("total > start").select(
        "document", "start", (F.col("total") - F.col("start")).alias("n_tokens"), F.lit(False).alias("ended")
    )
    return ended.unionByName(open_end)
