"""Index operators: cleaning and yearly means of the long monthly index."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hearth.operators.clean import distinct_rows, require


def _identifiers(packed: DataFrame) -> list[str]:
    return [c for c in packed.columns if c not in ("dates", "values")]


def _distinct_months(packed: DataFrame, alike: list[str]) -> DataFrame:
    """Packed rows in which no month and value of equal identifiers stands twice.

    Only rows that share the columns ``alike`` with another row are taken apart, into one
    row per month. All others stay whole, so little more than the packed rows is compared.
    """
    month = F.arrays_zip("dates", "values")
    apart = F.transform(month, lambda m: F.struct(F.array(m["dates"]).alias("dates"), F.array(m["values"]).alias("values")))
    parts = F.when(F.col("rows") == 1, F.array(F.struct("dates", "values"))).otherwise(apart)
    counted = packed.withColumn("rows", F.count("*").over(Window.partitionBy(*alike)))
    return distinct_rows(counted.select(*_identifiers(packed), F.inline(parts)))


def unpack(packed: DataFrame) -> DataFrame:
    """One row per month of packed rows: their identifiers, date and zhvi."""
    months = F.arrays_zip("dates", "values")
    return packed.select(*_identifiers(packed), F.inline(months).alias("date", "zhvi"))


def clean(packed: DataFrame) -> DataFrame:
    """The months of packed rows without those that lack a value, rows equal in every column once."""
    return require(unpack(_distinct_months(packed, _identifiers(packed))), ["zhvi"])


def copied(packed: DataFrame) -> DataFrame:
    """The packed rows whose identifiers another row has too; only their months can repeat."""
    ids = _identifiers(packed)
    counted = packed.withColumn("rows", F.count("*").over(Window.partitionBy(*ids)))
    return counted.where("rows > 1").drop("rows")


def yearly_means(clean_long: DataFrame, key: str = "region_name") -> DataFrame:
    """Unweighted mean of the monthly values per ``key`` and calendar year; null keys left out.

    The aggregate is split into a map-side partial and a final step, so a key
    holding a large share of rows is reduced in every task before the shuffle.
    """
    return (
        clean_long.where(F.col(key).isNotNull())
        .groupBy(key, F.year("date").cast("int").alias("year"))
        .agg(F.avg("zhvi").alias("zhvi"))
    )


def yearly_means_by_code(clean_long: DataFrame) -> DataFrame:
    """Mean value per (state_code_fips, area_code, year) with the least non-null name.

    Rows without a state code are left out; area_code is null for state rows.
    """
    codes = ["state_code_fips", "area_code", "year"]
    # Names are compared once per region and year: the least text can't be kept up month by month without sorting.
    named = (
        clean_long.where(F.col("state_code_fips").isNotNull())
        .groupBy("state_code_fips", "area_code", F.year("date").cast("int").alias("year"), "region_name")
        .agg(F.sum("zhvi").alias("total"), F.count("zhvi").alias("months"))
    )
    return named.groupBy(*codes).agg(
        (F.sum("total") / F.sum("months")).alias("zhvi"), F.min("region_name").alias("region_name")
    )


def repeated_rows(wide: DataFrame, key: str) -> DataFrame:
    """Keys held by more than one row: key, rows, distinct_rows (nulls equal, NaN equal).

    Rows are told apart by a digest of all columns, so that only two numbers per row are
    shuffled. Rows whose digests meet may still differ: these alone are compared in full.
    """
    columns = [F.col(f"`{c}`") for c in wide.columns]
    digest = F.xxhash64(*columns)
    digests = wide.groupBy(key, digest.alias("digest")).agg(F.count("*").alias("rows"))
    # Groups of equal digest hold one distinct row each, and those below one more per difference.
    met = digests.where("rows > 1").select(F.col(key).alias("_key"), F.col("digest").alias("_digest"))
    compared = wide.join(met, F.col(key).eqNullSafe(F.col("_key")) & (digest == F.col("_digest")), "left_semi")
    unlike = compared.groupBy(*columns).agg(F.lit(0).alias("rows")).select(F.col(key), "rows", F.lit(1).alias("distinct"))
    return (
        digests.select(F.col(key), "rows", F.when(F.col("rows") > 1, 0).otherwise(1).alias("distinct"))
        .unionByName(unlike)
        .groupBy(key)
        .agg(F.sum("rows").alias("rows"), F.sum("distinct").alias("distinct_rows"))
        .where(F.col("rows") > 1)
    )


def downturns(clean_long: DataFrame) -> DataFrame:
    """The deepest fall below an earlier peak per region name; of equal falls the earliest.

    Months of one name are averaged first, values that aren't positive left out.
    """
    monthly = (
        clean_long.where(F.col("region_name").isNotNull() & (F.col("zhvi") > 0))
        .groupBy("region_name", "date")
        .agg(F.avg("zhvi").alias("value"))
    )
    month = F.struct("date", "value")
    return _deepest_falls(monthly.groupBy("region_name").agg(F.collect_list(month).alias("months")))


def downturns_of_packed(packed: DataFrame) -> DataFrame:
    """:func:`downturns` of packed rows; only names that several rows share are averaged by month."""
    parts = _distinct_months(packed.where(F.col("region_name").isNotNull()), ["region_name"])
    alone = F.size("dates") > 1
    value = F.get("values", F.lit(0))
    monthly = parts.groupBy("region_name", "dates", F.when(alone, F.col("values")).alias("whole")).agg(
        F.avg(F.when(~alone & (value > 0), value)).alias("value")
    )
    part = F.struct("dates", F.coalesce("whole", F.array("value")).alias("values"))
    histories = monthly.groupBy("region_name").agg(F.collect_list(part).alias("parts"))
    months = F.arrays_zip(F.flatten("parts.dates").alias("date"), F.flatten("parts.values").alias("value"))
    return _deepest_falls(histories.select("region_name", months.alias("months")))


def _deepest_falls(histories: DataFrame) -> DataFrame:
    """The deepest fall in each region's ``months``, a list of dates and values with each date once."""
    kind = "peak_date date, peak_value double, trough_date date, trough_value double, fall double, recovered_date date"
    fall_type = f"struct<{kind.replace(' date', ': date').replace(' double', ': double')}>"
    months = histories.select("region_name", F.col("months").cast("array<struct<date: date, value: double>>").alias("months"))

    def step(state: Column, month: Column) -> Column:
        date, value, deepest = month["date"], month["value"], state["deepest"]
        at_peak = F.coalesce(value >= state["peak_value"], F.lit(True))
        peak_value = F.when(at_peak, value).otherwise(state["peak_value"])
        peak_date = F.when(at_peak, date).otherwise(state["peak_date"])
        fall = 1 - value / state["peak_value"]
        fallen = F.struct(state["peak_date"], state["peak_value"], date, value, fall, F.lit(None)).cast(fall_type)
        recovered = deepest["recovered_date"].isNull() & (value >= deepest["peak_value"])
        now = F.when(~at_peak & (fall > F.coalesce(deepest["fall"], F.lit(0.0))), fallen)
        now = now.when(recovered, deepest.withField("recovered_date", date)).otherwise(deepest)
        return F.struct(peak_date.alias("peak_date"), peak_value.alias("peak_value"), now.alias("deepest"))

    nothing = F.lit(None).cast(f"struct<peak_date: date, peak_value: double, deepest: {fall_type}>")
    ordered = F.array_sort(F.filter("months", lambda m: m["value"] > 0))
    found = months.select("region_name", F.aggregate(ordered, nothing, step)["deepest"].alias("d"))
    return found.where(F.col("d").isNotNull()).select(
        "region_name", "d.peak_date", "d.peak_value", "d.trough_date", "d.trough_value",
        (F.col("d.fall") * 100).alias("fall_pct"), "d.recovered_date",
    )
