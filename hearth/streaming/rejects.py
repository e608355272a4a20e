"""Reject counts per source and reason, kept current as responses land.

Both payload tables are read as streams and decoded; their rejects are unioned
and counted by a streaming aggregation whose state holds one count per
(source, reason). Each batch emits the counts it changed (update mode); the
current counts are each key's newest emitted row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hearth.sources import landed
from hearth.sources import series as series_decode
from hearth.sources import survey as survey_decode
from hearth.streaming.batches import BatchTable
from hearth.streaming.inputs import job_dir, read_stream, run_available

COUNTS_SCHEMA = T.StructType(
    [
        T.StructField("source", T.StringType()),
        T.StructField("reason", T.StringType()),
        T.StructField("payloads", T.LongType()),
    ]
)


def stream_reject_counts(
    spark: SparkSession, source_dir: str, root: str | None = None, files_per_trigger: int | None = None
) -> DataFrame:
    """Run the reject-count stream and return one row per source and reason with rejects.

    Columns: source ('series' or 'survey'), reason, payloads.
    """
    base = job_dir(spark, "reject_counts", source_dir, root)
    counts = BatchTable(spark, f"{base}/counts", COUNTS_SCHEMA)
    series = series_decode.rejects(
        series_decode.check_payloads(read_stream(spark, source_dir, landed.SERIES_PAYLOADS, files_per_trigger))
    ).select(F.lit("series").alias("source"), "reason")
    survey = survey_decode.rejects(
        survey_decode.check_payloads(read_stream(spark, source_dir, landed.SURVEY_PAYLOADS, files_per_trigger))
    ).select(F.lit("survey").alias("source"), "reason")
    live = series.unionByName(survey).groupBy("source", "reason").agg(F.count("*").alias("payloads"))
    run_available(live.writeStream.outputMode("update").foreachBatch(counts.write), f"{base}/checkpoint")
    return counts.latest(["source", "reason"])
