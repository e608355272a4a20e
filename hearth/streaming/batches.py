"""Tables written one micro-batch at a time from a ``foreachBatch`` sink.

Layout: ``<path>/batch=<id>/attempt=<version>/`` with one folder per attempt at writing
that batch. Readers take the newest completed attempt of every batch, so a batch that
Spark replays after a failure is counted once, and a half-written attempt is never read.
``merge`` rewrites many small batches as one folder, which stands beside the attempts of
the last of them. Nothing is deleted.

A table with a ``spread`` column keeps its rows in ``BUCKETS`` buckets by that column.
Jobs that need the history of a batch's keys read only the buckets of these keys.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hearth.sources.store import SUCCESS_MARKER, exists, list_children, new_version_name

BATCH_COLUMN = "batch_id"
BUCKETS = 32
_BUCKET = "bucket"
_PREFIX = "batch="
_ATTEMPT = "attempt="
_MERGED = "merged-"


class BatchTable:
    def __init__(self, spark: SparkSession, path: str, schema: T.StructType, spread: str | None = None):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self.spread = spread
        self._stored = T.StructType(schema.fields + [T.StructField(BATCH_COLUMN, T.LongType())])

    def _bucket(self) -> Column:
        return F.pmod(F.xxhash64(self.spread), F.lit(BUCKETS)).cast("int")

    def _write(self, rows: DataFrame, batch_id: int, version: str) -> None:
        """Write rows which, in a table with a ``spread`` column, carry their bucket and are dealt by it."""
        path = f"{self.path}/{_PREFIX}{batch_id:012d}/{_ATTEMPT}{version}"
        if self.spread is None:
            rows.select(*self._stored.fieldNames()).write.mode("errorifexists").parquet(path)
        else:
            rows = rows.select(*self._stored.fieldNames(), _BUCKET)
            rows.write.mode("errorifexists").partitionBy(_BUCKET).parquet(path)

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Write the rows of micro-batch ``batch_id`` as a new attempt of that batch."""
        rows = df.withColumn(BATCH_COLUMN, F.lit(batch_id).cast("bigint"))
        self._write(self._dealt(rows), batch_id, new_version_name())

    def _dealt(self, rows: DataFrame) -> DataFrame:
        return rows if self.spread is None else rows.withColumn(_BUCKET, self._bucket()).hint("rebalance", _BUCKET)

    def committed(self) -> list[tuple[int, str]]:
        """(last batch id, folder) of what is read: the newest merged batches and those after them."""
        found: list[tuple[int, str]] = []
        for name in reversed(list_children(self.spark, self.path)):
            if not name.startswith(_PREFIX):
                continue
            folder = f"{self.path}/{name}"
            attempts = [a for a in list_children(self.spark, folder) if exists(self.spark, f"{folder}/{a}/{SUCCESS_MARKER}")]
            merged = [a for a in attempts if a.startswith(f"{_ATTEMPT}{_MERGED}")]
            if attempts:
                found.append((int(name.removeprefix(_PREFIX)), f"{folder}/{(merged or attempts)[-1]}"))
            if merged:
                break
        return found[::-1]

    def last_batch(self) -> int:
        """Id of the newest completed batch, -1 before the first."""
        done = self.committed()
        return done[-1][0] if done else -1

    def rows(self, after: int = -1, like: DataFrame | None = None) -> DataFrame:
        """All rows of the completed batches with id above ``after``, with their batch id.

        With ``like``, only the buckets that hold its values of the ``spread`` column: all
        rows of these values, and some of others.
        """
        paths = [p for b, p in self.committed() if b > after]
        if not paths:
            return self.spark.createDataFrame([], self._stored)
        bucket = [] if self.spread is None else [T.StructField(_BUCKET, T.IntegerType())]
        kind = T.StructType(self._stored.fields + bucket)
        rows = self.spark.read.schema(kind).option("basePath", self.path).parquet(*paths)
        if like is not None:
            # At most BUCKETS rows.
            buckets = [row[0] for row in like.select(self._bucket()).distinct().collect()]
            rows = rows.where(F.col(_BUCKET).isin(buckets))
        return rows.where(F.col(BATCH_COLUMN) > after).select(*self._stored.fieldNames())

    def _newest(self, rows: DataFrame, keys: list[str]) -> DataFrame:
        values = [c for c in self._stored.fieldNames() if c not in keys]
        newest = F.max_by(F.struct(*values), F.col(BATCH_COLUMN))
        return rows.groupBy(*keys).agg(newest.alias("row")).select(*keys, "row.*")

    def latest(self, keys: list[str]) -> DataFrame:
        """Per key, the row from the newest batch that wrote the key (an update log's current state)."""
        return self._newest(self.rows(), keys).select(*self.schema.fieldNames())

    def _merged(self, keys: list[str] | None) -> DataFrame:
        rows = self.rows()
        if self.spread is not None:
            # Dealt by bucket and key at once, rows are compared and written where they are.
            rows = rows.withColumn(_BUCKET, self._bucket()).repartitionByRange(_BUCKET, self.spread)
        if keys is None:
            return rows
        return self._newest(rows, keys if self.spread is None else [_BUCKET, *keys])

    def merge(self, keys: list[str] | None = None, keep: Callable[[DataFrame], DataFrame] | None = None) -> None:
        """Rewrite all completed batches as one folder, which later reads open in their place.

        With ``keys`` only each key's newest row stays, with ``keep`` what it makes of the rows.
        Rows keep their batch id. A stream may go on writing meanwhile, and may write its last
        batch again: that batch is part of the merged rows already and isn't read twice.
        """
        done = self.committed()
        if len(done) < 2:
            return
        last = done[-1][0]
        rows = self._merged(keys) if keep is None else self._dealt(keep(self.rows()))
        self._write(rows.where(F.col(BATCH_COLUMN) <= last), last, f"{_MERGED}{new_version_name()}")
