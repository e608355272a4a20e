"""Series jobs: decode, reject, upsert, clean, align and average landed responses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearth.housing import DEFAULT_START, NATIONAL_SERIES, PREVIEW_ROWS
from hearth.operators import series as ops
from hearth.operators.clean import distinct_rows
from hearth.schemas import ALIGNED_SCHEMA, SERIES_LONG_SCHEMA
from hearth.sources import landed
from hearth.sources import series as decode
from hearth.sources.store import TableStore, read_csv


# Reference SQL (DuckDB) for the series jobs. ``verdicts`` gives every payload
# its first failing rule (status, body, shape, date; null when it decodes) and
# its observation list; ``observations`` lists every observation of an accepted
# payload with its parsed date and strict numeric value.
_SERIES_VERDICTS_SQL = """
WITH parsed AS (
    SELECT payload_id, series_id, landed_at, http_status,
           CASE WHEN json_valid(body) THEN CAST(body AS JSON) END AS doc
    FROM series_payloads
), lists AS (
    SELECT *, json_extract(doc, '$.observations') AS obs FROM parsed
), verdicts AS (
    SELECT payload_id, series_id, landed_at, http_status, obs,
        CASE
            WHEN http_status IS NULL OR http_status <> 200 THEN 'status'
            WHEN doc IS NULL OR json_type(doc) <> 'OBJECT' THEN 'body'
            WHEN obs IS NOT NULL AND NOT (
                json_type(obs) = 'ARRAY'
                AND coalesce(list_bool_and(list_transform(json_extract(obs, '$[*]'), lambda e: coalesce(
                    json_type(e) = 'OBJECT'
                    AND json_type(e, '$.date') = 'VARCHAR'
                    AND json_type(e, '$.value') IN ('VARCHAR', 'NULL'), false))), true)) THEN 'shape'
            WHEN obs IS NOT NULL AND NOT coalesce(list_bool_and(list_transform(json_extract(obs, '$[*]'), lambda e: coalesce(
                    regexp_full_match(e ->> '$.date', '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                    AND try_strptime(e ->> '$.date', '%Y-%m-%d') IS NOT NULL, false))), true) THEN 'date'
        END AS reason
    FROM lists
), elements AS (
    SELECT payload_id, series_id, landed_at, unnest(json_extract(obs, '$[*]')) AS e
    FROM verdicts
    WHERE reason IS NULL AND obs IS NOT NULL
), observations AS (
    SELECT payload_id, series_id, landed_at,
           CAST(e ->> '$.date' AS DATE) AS date,
           CASE WHEN regexp_full_match(e ->> '$.value', '-?[0-9]+(\\.[0-9]+)?([eE][+-]?[0-9]+)?')
                THEN TRY_CAST(e ->> '$.value' AS DOUBLE) END AS value
    FROM elements
), conflicts AS (
    SELECT payload_id
    FROM observations
    GROUP BY payload_id
    HAVING count(DISTINCT date) < count(DISTINCT {'d': date, 'v': value})
)
"""

# Reference SQL for ``decode_series_payloads``; landing times as UTC wall-clock time.
DECODED_SERIES_SQL = _SERIES_VERDICTS_SQL + """
SELECT payload_id, series_id, landed_at AT TIME ZONE 'UTC' AS landed_at, date, value FROM observations
"""

# Reference SQL for ``series_payload_rejects``.
SERIES_REJECTS_SQL = _SERIES_VERDICTS_SQL + """
SELECT payload_id, series_id, landed_at AT TIME ZONE 'UTC' AS landed_at, http_status,
       coalesce(reason, CASE WHEN payload_id IN (SELECT payload_id FROM conflicts) THEN 'conflict' END) AS reason
FROM verdicts
WHERE reason IS NOT NULL OR payload_id IN (SELECT payload_id FROM conflicts)
"""

# Reference SQL for the rows of ``ingest_series``: from 2000-01-01 on, per series
# and date the value of the latest landing (ties to the larger payload id) among
# payloads without a conflicting date.
UPSERTED_SERIES_SQL = _SERIES_VERDICTS_SQL + """
SELECT series_id, date,
       arg_max({'value': value, 'payload_id': payload_id}, {'t': landed_at, 'p': payload_id}).value AS value,
       arg_max({'value': value, 'payload_id': payload_id}, {'t': landed_at, 'p': payload_id}).payload_id AS payload_id
FROM observations
WHERE payload_id NOT IN (SELECT payload_id FROM conflicts) AND date >= DATE '2000-01-01'
GROUP BY series_id, date
"""

# Reference SQL for ``series_yearly_means``: per series and year, the mean of the
# upserted non-null values and their count.
SERIES_YEARLY_MEANS_SQL = (
    "SELECT series_id, CAST(year(date) AS INTEGER) AS year, avg(value) AS mean_value,\n"
    "       count(value) AS observations\n"
    "FROM (" + UPSERTED_SERIES_SQL + ") AS upserted\n"
    "GROUP BY series_id, year(date)\n"
)


def checked_payloads(spark: SparkSession, source_dir: str) -> DataFrame:
    return decode.check_payloads(landed.series_payloads(spark, source_dir))


def decoded_frame(payloads: DataFrame) -> DataFrame:
    rows = decode.decoded_rows(decode.check_payloads(payloads))
    return rows.select("payload_id", "series_id", "landed_at", "date", "value")


def decode_series_payloads(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every observation of every accepted response, repeats kept, no date floor.

    Columns: payload_id, series_id, landed_at, date, value.
    """
    return decoded_frame(landed.series_payloads(spark, source_dir))


def series_payload_rejects(spark: SparkSession, source_dir: str) -> DataFrame:
    """Responses that cannot be used: bad status, body, shape or date, or a conflicting date.

    Columns: payload_id, series_id, landed_at, http_status, reason.
    """
    return decode.rejects(checked_payloads(spark, source_dir))


def kept_rows(payloads: DataFrame, start: str | None = DEFAULT_START) -> DataFrame:
    """Observations of accepted, conflict-free payloads on or after ``start``."""
    rows = decode.kept_rows(decode.check_payloads(payloads))
    return ops.floor_dates(rows, start)


def upserted_frame(checked: DataFrame, start: str | None = DEFAULT_START) -> DataFrame:
    """:func:`ingest_frame` of payloads that have been checked already."""
    rows = ops.floor_dates(decode.kept_rows(checked), start)
    return ops.latest_values(rows).select(*SERIES_LONG_SCHEMA.fieldNames())


def ingest_frame(payloads: DataFrame, start: str | None = DEFAULT_START) -> DataFrame:
    """The upserted long series: one row per series and date, from the latest landing."""
    return upserted_frame(decode.check_payloads(payloads), start)


def ingest_series(
    spark: SparkSession, source_dir: str, start: str = DEFAULT_START, root: str | None = None
) -> DataFrame:
    """Stage the long series table and its rejects; return the staged table.

    Writes ``series_payload_rejects`` and ``series_long`` as new versions.
    Columns: series_id, date, value, payload_id.
    """
    store = TableStore(spark, root)
    payloads = landed.series_payloads(spark, source_dir)
    store.write_parquet(decode.rejects(decode.check_payloads(payloads)), "series_payload_rejects")
    path = store.write_parquet(ingest_frame(payloads, start), "series_long")
    return spark.read.schema(SERIES_LONG_SCHEMA).parquet(path)


def align_frame(long: DataFrame) -> DataFrame:
    return ops.align(long, NATIONAL_SERIES)


def align_series(
    spark: SparkSession, source_dir: str, start: str = DEFAULT_START, root: str | None = None
) -> DataFrame:
    """Stage the six national series side by side on date, ordered by date.

    Writes ``series_aligned``. Columns: date and one double per national series.
    """
    store = TableStore(spark, root)
    long = ingest_frame(landed.series_payloads(spark, source_dir), start)
    path = store.write_parquet(align_frame(long), "series_aligned")
    return spark.read.schema(ALIGNED_SCHEMA).parquet(path).orderBy("date")


def clean_series(spark: SparkSession, source_dir: str, start: str = DEFAULT_START) -> DataFrame:
    """Distinct (series_id, date, value) of all landings from ``start`` on, nulls kept, sorted."""
    rows = ops.floor_dates(decode_series_payloads(spark, source_dir), start)
    return distinct_rows(rows.select("series_id", "date", "value")).orderBy("series_id", "date")


def series_date_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Series dates holding two or more distinct values (null counts) across accepted responses.

    Columns: series_id, date, values_seen (distinct non-null, ascending),
    has_null, payloads (distinct payloads listing the date).
    """
    rows = decode_series_payloads(spark, source_dir)
    # Collapse repeats per payload first, so the grouped step sees each
    # (payload, value) once.
    per_payload = rows.select("series_id", "date", "value", "payload_id").dropDuplicates()
    grouped = per_payload.groupBy("series_id", "date").agg(
        F.array_sort(F.collect_set("value")).alias("values_seen"),
        F.max(F.col("value").isNull()).alias("has_null"),
        F.count_distinct("payload_id").alias("payloads"),
    )
    distinct_values = F.size("values_seen") + F.col("has_null").cast("int")
    return grouped.where(distinct_values >= 2)


# Reference SQL (DuckDB) for ``series_revision_history``; archived and current
# responses are read as one table.
SERIES_REVISION_HISTORY_SQL = _SERIES_VERDICTS_SQL.replace(
    "FROM series_payloads", "FROM (FROM series_payloads UNION ALL BY NAME FROM series_archive)"
) + """
, firsts AS (
    SELECT series_id, date, value, min({'t': landed_at, 'p': payload_id}) AS first
    FROM observations
    WHERE payload_id NOT IN (SELECT payload_id FROM conflicts) AND date >= DATE '2000-01-01'
    GROUP BY ALL
)
SELECT series_id, date, CAST(row_number() OVER landings - 1 AS INTEGER) AS revision, value,
       first.t AT TIME ZONE 'UTC' AS landed_at, first.p AS payload_id, value - lag(value) OVER landings AS change
FROM firsts
WINDOW landings AS (PARTITION BY series_id, date ORDER BY first)
"""


def series_revision_history(spark: SparkSession, source_dir: str, start: str = DEFAULT_START) -> DataFrame:
    """Every distinct value each series date has had, in landing order.

    Archived and current responses count alike. Columns: series_id, date, revision
    (0 is the first value), value, landed_at, payload_id, change.
    """
    archive = landed.series_archive(spark, source_dir)
    return ops.revisions(kept_rows(landed.series_payloads(spark, source_dir).unionByName(archive), start))


def series_yearly_means_frame(long: DataFrame) -> DataFrame:
    return ops.yearly_means(long).select(
        "series_id", F.col("year").cast("int").alias("year"), "mean_value", "observations"
    )


def series_yearly_means(spark: SparkSession, source_dir: str, start: str = DEFAULT_START) -> DataFrame:
    """Per series and calendar year: mean of the upserted non-null values and their count."""
    return series_yearly_means_frame(ingest_frame(landed.series_payloads(spark, source_dir), start))


def national_frame(payloads: DataFrame, start: str | None = DEFAULT_START) -> DataFrame:
    return ops.national_yearly_means(ingest_frame(payloads, start), NATIONAL_SERIES)


def national_yearly_means(spark: SparkSession, source_dir: str, start: str = DEFAULT_START) -> DataFrame:
    """Yearly means of the six national series, one column each, as joined into the panel."""
    return national_frame(landed.series_payloads(spark, source_dir), start)


def series_coverage(spark: SparkSession, source_dir: str, start: str = DEFAULT_START) -> DataFrame:
    """Per series in the catalog or the landings: catalog entry, landings, accepted, observations.

    Columns: series_id, in_catalog, frequency_short, landings, accepted,
    observations, first_date, last_date.
    """
    payloads = landed.series_payloads(spark, source_dir)
    catalog = landed.series_catalog(spark, source_dir).select(
        "series_id", F.lit(True).alias("in_catalog"), "frequency_short"
    )
    landings = decode.check_payloads(payloads).groupBy("series_id").agg(
        F.count("*").alias("landings"),
        F.count_if(F.col("reason").isNull()).alias("accepted"),
    )
    observed = (
        ingest_frame(payloads, start)
        .where(F.col("value").isNotNull())
        .groupBy("series_id")
        .agg(
            F.count("*").alias("observations"),
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
        )
    )
    joined = catalog.join(landings, "series_id", "full").join(observed, "series_id", "left")
    return joined.select(
        "series_id",
        F.coalesce("in_catalog", F.lit(False)).alias("in_catalog"),
        "frequency_short",
        F.coalesce("landings", F.lit(0)).cast("bigint").alias("landings"),
        F.coalesce("accepted", F.lit(0)).cast("bigint").alias("accepted"),
        F.coalesce("observations", F.lit(0)).cast("bigint").alias("observations"),
        "first_date",
        "last_date",
    )


def relanded_series(spark: SparkSession, source_dir: str, start: str = DEFAULT_START) -> DataFrame:
    """Series with two or more kept landings: how many upserted dates a later landing changed.

    Columns: series_id, landings, changed_dates, latest_landing.
    """
    payloads = landed.series_payloads(spark, source_dir)
    checked = decode.check_payloads(payloads)
    kept = F.col("kept").isNotNull()
    per_series = checked.groupBy("series_id").agg(
        F.count_if(kept).alias("landings"), F.max(F.when(kept, F.col("landed_at"))).alias("latest_landing")
    )
    rows = ops.floor_dates(decode.kept_rows(checked), start)
    changed = (
        ops.first_and_latest(rows)
        .where(~F.col("value").eqNullSafe(F.col("first_value")))
        .groupBy("series_id")
        .agg(F.count("*").alias("changed_dates"))
    )
    return (
        per_series.where(F.col("landings") >= 2)
        .join(changed, "series_id", "left")
        .select(
            "series_id",
            "landings",
            F.coalesce("changed_dates", F.lit(0)).cast("bigint").alias("changed_dates"),
            "latest_landing",
        )
    )


def series_preview(
    spark: SparkSession, source_dir: str, start: str = DEFAULT_START, root: str | None = None
) -> DataFrame:
    """Write the first 100 aligned rows by date as CSV with a header; return them."""
    store = TableStore(spark, root)
    aligned = align_frame(ingest_frame(landed.series_payloads(spark, source_dir), start))
    head = aligned.orderBy("date").limit(PREVIEW_ROWS)
    path = store.write_csv(head.coalesce(1), "series_preview")
    return read_csv(spark, path, ALIGNED_SCHEMA).orderBy("date")


def state_series_yearly(spark: SparkSession, source_dir: str, start: str = DEFAULT_START) -> DataFrame:
    """Yearly means of the state-level series, keyed by state FIPS code, ready to meet the panel.

    The catalog marks a series as state-level and names its state's FIPS code;
    the upserted values of those series are averaged per calendar year.
    Catalog entries listed more than once count once (the least title and
    units win). Columns: state_fips, series_id, title, units, year,
    mean_value, observations.
    """
    entry = F.min(F.struct("geo_fips", "title", "units"))
    catalog = (
        landed.series_catalog(spark, source_dir)
        .where((F.col("geo_level") == "state") & F.col("geo_fips").isNotNull())
        .groupBy("series_id")
        .agg(entry.alias("e"))
        .select("series_id", F.col("e.geo_fips").alias("state_fips"), F.col("e.title").alias("title"), F.col("e.units").alias("units"))
    )
    means = series_yearly_means_frame(ingest_frame(landed.series_payloads(spark, source_dir), start))
    return means.join(catalog, "series_id", "inner").select(
        "state_fips", "series_id", "title", "units", "year", "mean_value", "observations"
    )
