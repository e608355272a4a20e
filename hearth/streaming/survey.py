"""Survey responses as a stream: typed rows appended once per accepted response, rejects aside."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from hearth.schemas import SURVEY_SCHEMA
from hearth.sources import landed
from hearth.sources import survey as decode
from hearth.streaming.batches import BatchTable
from hearth.streaming.inputs import job_dir, read_stream, run_available

REJECTS_SCHEMA = T.StructType(
    [
        T.StructField("payload_id", T.LongType()),
        T.StructField("survey_year", T.IntegerType()),
        T.StructField("geo_level", T.StringType()),
        T.StructField("requested_state", T.StringType()),
        T.StructField("landed_at", T.TimestampType()),
        T.StructField("http_status", T.IntegerType()),
        T.StructField("reason", T.StringType()),
    ]
)


class SurveyStream:
    """The survey stream's tables under ``base``: decoded ``rows`` and ``rejects``, per batch."""

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base
        self.rows = BatchTable(spark, f"{base}/rows", SURVEY_SCHEMA)
        self.rejects = BatchTable(spark, f"{base}/rejects", REJECTS_SCHEMA)

    def survey(self, after: int = -1) -> DataFrame:
        """Every decoded row of the batches after ``after``, repeats kept, in staged column order."""
        return self.rows.rows(after).select(*SURVEY_SCHEMA.fieldNames())

    def run(self, source_dir: str, files_per_trigger: int | None = None) -> None:
        payloads = read_stream(self.spark, source_dir, landed.SURVEY_PAYLOADS, files_per_trigger)
        run_available(payloads.writeStream.foreachBatch(self._batch), f"{self.base}/checkpoint")

    def _batch(self, payloads: DataFrame, batch_id: int) -> None:
        checked = decode.check_payloads(payloads).persist()
        try:
            self.rejects.write(decode.rejects(checked), batch_id)
            self.rows.write(decode.survey_rows(checked), batch_id)
        finally:
            checked.unpersist()


def survey_stream(
    spark: SparkSession, source_dir: str, root: str | None = None, files_per_trigger: int | None = None
) -> SurveyStream:
    """Run the survey stream over what has landed since its last run and return its tables."""
    stream = SurveyStream(spark, job_dir(spark, "survey", source_dir, root))
    stream.run(source_dir, files_per_trigger)
    return stream


def stream_survey_ingest(
    spark: SparkSession, source_dir: str, root: str | None = None, files_per_trigger: int | None = None
) -> DataFrame:
    """Stream landed survey responses into the staged survey rows and return all rows so far.

    Each accepted response's rows appear exactly once; rejects are written
    per batch to the stream's ``rejects`` table. Columns: the staged survey's.
    """
    return survey_stream(spark, source_dir, root, files_per_trigger).survey()
