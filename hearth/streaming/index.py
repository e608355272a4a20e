"""Wide index rows as a stream: yearly means per region name, without streaming state.

Each micro-batch's wide rows are stored with their months in lists, in buckets by
region name. For the names that the batch brings, the yearly means are then computed
anew from all their stored months, of which exact copies count once. Only names with more
than one stored row can have copies; the months of all others are averaged where they are
read and never shuffled. The current means are each key's newest batch.

Nothing is kept in a state store, and the work for a batch grows with the months of its own
regions. Copies that land again and again are stored until ``merge`` drops them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hearth.housing import DEFAULT_START
from hearth.operators import index as ops
from hearth.operators.clean import require
from hearth.schemas import INDEX_ID_COLUMNS
from hearth.sources import index as wide_index
from hearth.sources import landed
from hearth.streaming.batches import BatchTable
from hearth.streaming.inputs import job_dir, read_stream, run_available

MEANS_SCHEMA = T.StructType(
    [
        T.StructField("region_name", T.StringType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("zhvi", T.DoubleType()),
    ]
)
#: A region's months as they landed; ``others`` is a digest of the identifiers besides its name.
MONTHS_SCHEMA = T.StructType(
    [
        T.StructField("region_name", T.StringType()),
        T.StructField("dates", T.ArrayType(T.DateType())),
        T.StructField("values", T.ArrayType(T.DoubleType())),
        T.StructField("others", T.LongType()),
    ]
)


class IndexStream:
    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base
        self.months = BatchTable(spark, f"{base}/months", MONTHS_SCHEMA, spread="region_name")
        self.means = BatchTable(spark, f"{base}/means", MEANS_SCHEMA)

    def yearly_means(self) -> DataFrame:
        return self.means.latest(["region_name", "year"])

    def run(self, source_dir: str, start: str | None, files_per_trigger: int | None = None) -> None:
        wide = read_stream(self.spark, source_dir, landed.HOME_VALUE_WIDE, files_per_trigger)
        writer = wide.writeStream.foreachBatch(lambda df, batch_id: self._batch(df, batch_id, start))
        run_available(writer, f"{self.base}/checkpoint")

    def _batch(self, wide: DataFrame, batch_id: int, start: str | None) -> None:
        identifiers = [c for c in INDEX_ID_COLUMNS if c != "region_name"]
        named = wide_index.pack(wide.where(F.col("region_name").isNotNull()), start)
        self.months.write(named.withColumn("others", F.xxhash64(*identifiers)), batch_id)
        self._write_means(batch_id)

    def _write_means(self, batch_id: int) -> None:
        landed_now = self.months.rows(after=batch_id - 1).where(F.col("batch_id") == batch_id)
        known = self.months.rows(like=landed_now)
        stored = known.groupBy("region_name").agg(F.count("*").alias("rows"), F.max("batch_id").alias("newest"))
        shared = stored.where((F.col("rows") > 1) & (F.col("newest") == batch_id)).select("region_name").persist()
        try:
            # Once counted, the planner knows their size, and doesn't shuffle all months to find those of a few names.
            shared.count()
            alone = ops.unpack(landed_now.join(shared, "region_name", "left_anti"))
            compared = ops.clean(known.join(shared, "region_name", "left_semi").drop("batch_id"))
            columns = ["region_name", "date", "zhvi"]
            months = require(alone, ["zhvi"]).select(columns).unionByName(compared.select(columns))
            self.means.write(ops.yearly_means(months), batch_id)
        finally:
            shared.unpersist()

    def merge(self) -> None:
        """Rewrite the tables' small batches as one each, and repeated rows once."""
        self.months.merge(MONTHS_SCHEMA.fieldNames())
        self.means.merge(["region_name", "year"])


def index_stream(
    spark: SparkSession,
    source_dir: str,
    root: str | None = None,
    start: str | None = DEFAULT_START,
    files_per_trigger: int | None = None,
) -> IndexStream:
    """Run the index stream over what has landed since its last run and return its tables."""
    stream = IndexStream(spark, job_dir(spark, "index", source_dir, root, start))
    stream.run(source_dir, start, files_per_trigger)
    return stream


def stream_index_yearly(
    spark: SparkSession,
    source_dir: str,
    root: str | None = None,
    start: str | None = DEFAULT_START,
    files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream landed wide index rows and return the yearly means per region name.

    Columns: region_name, year, zhvi.
    """
    return index_stream(spark, source_dir, root, start, files_per_trigger).yearly_means()
