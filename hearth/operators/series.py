"""Series operators: upsert to the latest landing, yearly means, alignment."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hearth.housing import NATIONAL_SERIES


def floor_dates(rows: DataFrame, start: str | None) -> DataFrame:
    """Keep rows dated on or after ``start`` (inclusive); all rows when ``start`` is None."""
    if start is None:
        return rows
    return rows.where(F.col("date") >= F.lit(start).cast("date"))


def landing_order() -> F.Column:
    """Total order of landings: later ``landed_at`` wins, ties to the larger payload_id."""
    return F.struct(F.col("landed_at"), F.col("payload_id"))


def latest_values(rows: DataFrame) -> DataFrame:
    """One row per (series_id, date): value and payload_id of the latest landing listing it.

    ``rows`` has payload_id, series_id, landed_at, date, value. ``max_by`` is a
    declarative aggregate, so each task keeps one candidate per key before the
    shuffle; the result does not depend on arrival order, and landing a payload
    twice changes nothing.
    """
    win = F.max_by(F.struct("value", "payload_id"), landing_order())
    return rows.groupBy("series_id", "date").agg(win.alias("w")).select(
        "series_id", "date", F.col("w.value").alias("value"), F.col("w.payload_id").alias("payload_id")
    )


def latest_of_packed(packed: DataFrame) -> DataFrame:
    """Packed responses without the observations that a later landing of their series replaces.

    ``packed`` has series_id, payload_id, landed_at, dates and values, and may have more
    columns. Only a series that landed more than once is taken apart, into one row per
    date, and compared. The others stay whole, so little more than the packed rows is sorted.
    """
    others = [c for c in packed.columns if c not in ("dates", "values")]
    apart = F.transform(
        F.arrays_zip("dates", "values"),
        lambda o: F.struct(o["dates"].alias("date"), F.array(o["dates"]).alias("dates"), F.array(o["values"]).alias("values")),
    )
    whole = F.array(F.struct(F.lit(None).cast("date").alias("date"), "dates", "values"))
    # A response may list a date twice.
    alone = (F.col("landings") == 1) & (F.size(F.array_distinct("dates")) == F.size("dates"))
    counted = packed.withColumn("landings", F.count("*").over(Window.partitionBy("series_id")))
    parts = counted.select(*others, F.inline(F.when(alone, whole).otherwise(apart)))
    newest = Window.partitionBy("series_id", "date").orderBy(landing_order().desc())
    return parts.withColumn("place", F.row_number().over(newest)).where("place = 1").select(*packed.columns)


def unpack(packed: DataFrame) -> DataFrame:
    """One row per observation of packed responses: their other columns, date and value."""
    others = [c for c in packed.columns if c not in ("dates", "values")]
    return packed.select(*others, F.inline(F.arrays_zip("dates", "values")).alias("date", "value"))


def repack(packed: DataFrame) -> DataFrame:
    """Packed responses with the parts that :func:`latest_of_packed` left of each in one row again."""
    others = [c for c in packed.columns if c not in ("dates", "values")]
    parts = packed.groupBy(*others).agg(F.collect_list(F.struct("dates", "values")).alias("parts"))
    dates, values = F.flatten("parts.dates").alias("dates"), F.flatten("parts.values").alias("values")
    return parts.select(*others, dates, values)


def first_and_latest(rows: DataFrame) -> DataFrame:
    """Per (series_id, date): the earliest and the latest landing's value and payload."""
    first = F.min_by(F.struct("value", "payload_id"), landing_order())
    last = F.max_by(F.struct("value", "payload_id"), landing_order())
    return rows.groupBy("series_id", "date").agg(first.alias("f"), last.alias("l")).select(
        "series_id",
        "date",
        F.col("f.value").alias("first_value"),
        F.col("l.value").alias("value"),
        F.col("l.payload_id").alias("payload_id"),
    )


def revisions(rows: DataFrame) -> DataFrame:
    """Every distinct value of each (series_id, date), numbered from 0 as they first landed.

    ``rows`` is as for :func:`latest_values`. A null is a value too; one that returns
    gets no second row. change is the difference from the value before.
    """
    first = F.min(F.struct("landed_at", "payload_id")).alias("first")
    order = Window.partitionBy("series_id", "date").orderBy("first")
    return rows.groupBy("series_id", "date", "value").agg(first).select(
        "series_id",
        "date",
        (F.row_number().over(order) - 1).alias("revision"),
        "value",
        "first.landed_at",
        "first.payload_id",
        (F.col("value") - F.lag("value").over(order)).alias("change"),
    )


def yearly_means(long: DataFrame) -> DataFrame:
    """Per series_id and calendar year: mean of non-null values and their count."""
    return long.groupBy("series_id", F.year("date").alias("year")).agg(
        F.avg("value").alias("mean_value"), F.count("value").alias("observations")
    )


def align(long: DataFrame, series: list[str] | None = None) -> DataFrame:
    """One row per date listed by any of ``series``, one column per series, no filling.

    A pivot over a fixed value list: a single aggregation instead of one full
    outer join per series.
    """
    ids = series or NATIONAL_SERIES
    return (
        long.where(F.col("series_id").isin(ids))
        .groupBy("date")
        .pivot("series_id", ids)
        .agg(F.max("value"))
        .select("date", *ids)
    )


def national_yearly_means(long: DataFrame, series: list[str] | None = None) -> DataFrame:
    """Yearly means of each of ``series``, one column per series, one row per year with a date."""
    ids = series or NATIONAL_SERIES
    return (
        long.where(F.col("series_id").isin(ids))
        .groupBy(F.year("date").alias("year"))
        .pivot("series_id", ids)
        .agg(F.avg("value"))
        .select(F.col("year").cast("int").alias("year"), *ids)
    )
