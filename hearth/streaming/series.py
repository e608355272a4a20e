"""Series responses as a stream: rejects, the upserted long series and yearly means.

One streaming query decodes each micro-batch of landed responses once and
writes three per-batch tables:

* ``rejects``: the batch's unusable responses, as they arrive;
* ``landings``: the batch's usable responses, each with its dates and values in
  lists. The current long series takes each date from its latest landing over
  all batches, chosen by landing time and payload id, never by arrival, so the
  result does not depend on the order or grouping in which responses land;
* ``means``: for every (series_id, year) that the batch changed, the yearly mean
  recomputed from the current long series, so a revision replaces the values
  it revises. The current means are each key's newest batch.

Landings lie in buckets by series, so the work for a batch grows with the history of the
series that it brings, not with that of all. Replaced values are stored until ``merge``
drops them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hearth.housing import DEFAULT_START
from hearth.operators import series as ops
from hearth.sources import landed
from hearth.sources import series as decode
from hearth.streaming.batches import BatchTable
from hearth.streaming.inputs import job_dir, read_stream, run_available

LANDINGS_SCHEMA = T.StructType(
    [
        T.StructField("series_id", T.StringType()),
        T.StructField("payload_id", T.LongType()),
        T.StructField("landed_at", T.TimestampType()),
        T.StructField("dates", T.ArrayType(T.DateType())),
        T.StructField("values", T.ArrayType(T.DoubleType())),
    ]
)
REJECTS_SCHEMA = T.StructType(
    [
        T.StructField("payload_id", T.LongType()),
        T.StructField("series_id", T.StringType()),
        T.StructField("landed_at", T.TimestampType()),
        T.StructField("http_status", T.IntegerType()),
        T.StructField("reason", T.StringType()),
    ]
)
MEANS_SCHEMA = T.StructType(
    [
        T.StructField("series_id", T.StringType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("mean_value", T.DoubleType()),
        T.StructField("observations", T.LongType()),
    ]
)


class SeriesStream:
    """The series stream's tables under ``base``."""

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base
        self.rejects = BatchTable(spark, f"{base}/rejects", REJECTS_SCHEMA)
        self.landings = BatchTable(spark, f"{base}/landings", LANDINGS_SCHEMA, spread="series_id")
        self.means = BatchTable(spark, f"{base}/means", MEANS_SCHEMA)

    def long(self) -> DataFrame:
        """The current upserted long series: series_id, date, value, payload_id."""
        current = ops.unpack(ops.latest_of_packed(self.landings.rows()))
        return current.select("series_id", "date", "value", "payload_id")

    def yearly_means(self) -> DataFrame:
        return self.means.latest(["series_id", "year"])

    def run(self, source_dir: str, start: str | None, files_per_trigger: int | None = None) -> None:
        payloads = read_stream(self.spark, source_dir, landed.SERIES_PAYLOADS, files_per_trigger)
        writer = payloads.writeStream.foreachBatch(lambda df, batch_id: self._batch(df, batch_id, start))
        run_available(writer, f"{self.base}/checkpoint")

    def _batch(self, payloads: DataFrame, batch_id: int, start: str | None) -> None:
        checked = decode.check_payloads(payloads).drop("observations").persist()
        try:
            self.rejects.write(decode.rejects(checked), batch_id)
            self.landings.write(decode.pack(checked, start), batch_id)
        finally:
            checked.unpersist()
        landed_now = self.landings.rows(after=batch_id - 1).where(F.col("batch_id") == batch_id)
        series = landed_now.select("series_id").distinct()
        # The history of the batch's series alone.
        known = self.landings.rows(like=series).join(series, "series_id", "left_semi")
        current = ops.unpack(ops.latest_of_packed(known))
        means = current.groupBy("series_id", F.year("date").cast("int").alias("year")).agg(
            F.avg("value").alias("mean_value"), F.count("value").alias("observations"), F.max("batch_id").alias("newest")
        )
        # In other years none of the batch's values counts.
        self.means.write(means.where(F.col("newest") == batch_id), batch_id)

    def merge(self) -> None:
        """Rewrite the tables' small batches as one each, without the values that later landings replaced."""
        self.means.merge(["series_id", "year"])
        self.landings.merge(keep=lambda rows: ops.repack(ops.latest_of_packed(rows)))


def series_stream(
    spark: SparkSession,
    source_dir: str,
    root: str | None = None,
    start: str | None = DEFAULT_START,
    files_per_trigger: int | None = None,
) -> SeriesStream:
    """Run the series stream over what has landed since its last run and return its tables."""
    stream = SeriesStream(spark, job_dir(spark, "series", source_dir, root, start))
    stream.run(source_dir, start, files_per_trigger)
    return stream


def stream_series_ingest(
    spark: SparkSession,
    source_dir: str,
    root: str | None = None,
    start: str | None = DEFAULT_START,
    files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream landed series responses into the upserted long series and return it.

    Columns: series_id, date, value, payload_id. Rejected responses are
    written per batch to the stream's ``rejects`` table.
    """
    return series_stream(spark, source_dir, root, start, files_per_trigger).long()


def stream_series_rejects(
    spark: SparkSession, source_dir: str, root: str | None = None, start: str | None = DEFAULT_START
) -> DataFrame:
    """The rejects the series stream has written so far (after running it)."""
    return series_stream(spark, source_dir, root, start).rejects.rows().drop("batch_id")


def stream_series_yearly(
    spark: SparkSession,
    source_dir: str,
    root: str | None = None,
    start: str | None = DEFAULT_START,
    files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream landed series responses and return the yearly means of the upserted values.

    Columns: series_id, year, mean_value, observations.
    """
    return series_stream(spark, source_dir, root, start, files_per_trigger).yearly_means()
