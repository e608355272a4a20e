"""Stream readers of the landed tables and the folders where streaming jobs keep state."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from hearth.housing import DEFAULT_START
from hearth.sources import landed
from hearth.sources.store import is_dir, storage_root


# Changes with the layout of the stored batches. Streams kept in another layout are left alone
# and everything that has landed is taken in anew.
_STREAMS = "streams-3"


def read_stream(
    spark: SparkSession, source_dir: str, name: str, files_per_trigger: int | None = None
) -> DataFrame:
    """Landed table ``name`` as a stream of its files; each new file is new input.

    The schema is taken from the table as it is now, so it is fixed for the
    stream. ``files_per_trigger`` bounds how many new files one micro-batch
    takes. A table stored as one file is streamed from its folder, filtered to
    that file name.
    """
    path = landed.table_path(source_dir, name)
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    if is_dir(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", path.rsplit("/", 1)[1]).parquet(source_dir)


def job_dir(
    spark: SparkSession, job: str, source_dir: str, root: str | None = None, start: str | None = DEFAULT_START
) -> str:
    """Folder holding one streaming job's checkpoints and outputs for one source folder.

    A job with another date floor is a stream of its own: what it has taken in can't serve both.
    """
    source = source_dir.rstrip("/") + ("" if start == DEFAULT_START else f"?start={start}")
    tag = hashlib.sha1(source.encode("utf-8")).hexdigest()[:12]
    return f"{storage_root(spark, root)}/{_STREAMS}/{job}-{tag}"


def run_available(writer: DataStreamWriter, checkpoint: str) -> None:
    """Process everything that has landed since the last run, then stop."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
