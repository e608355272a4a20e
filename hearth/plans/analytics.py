"""Questions asked of the panel: summaries, trends, rankings, histories and changes.

Each ``*_of`` function takes a panel DataFrame (stored or lazy); the jobs of
the same name build the panel from the landed tables first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from hearth.functions import ratio, round_half_even
from hearth.housing import (
    AXIS_PADDING,
    DEFAULT_REGION,
    DEFAULT_START,
    DEFAULT_TOP_K,
    DEFAULT_YEAR,
    LEADERS_K,
    LOAN_MONTHS,
    METRICS,
    MORTGAGE_RATE_SERIES,
    PRICE_INDEX_SERIES,
    SALE_PRICE_SERIES,
    check_metric,
)
from hearth.operators import rank
from hearth.operators.broadcast import calendar_year_table
from hearth.operators.panel import with_postal_codes
from hearth.plans import index as index_plans
from hearth.plans import series as series_plans
from hearth.plans.panel import BUILD_PANEL_SQL, panel_frame
from hearth.sources import landed


# ---------------------------------------------------------------- summaries


def _headline_figures() -> list:
    return [
        round_half_even(F.avg("price_to_income_ratio"), 2).alias("price_to_income_ratio"),
        round_half_even(F.avg("median_home_value") / F.lit(1000.0), 1).alias("median_home_value_k"),
        round_half_even(F.avg("median_household_income") / F.lit(1000.0), 1).alias("median_household_income_k"),
        round_half_even(F.avg(MORTGAGE_RATE_SERIES), 2).alias("mortgage_rate"),
        round_half_even(F.avg("median_gross_rent"), 0).cast("bigint").alias("median_gross_rent"),
    ]


# Reference SQL (DuckDB) for ``year_summary`` of the default year: means over
# that year's panel rows, rounded half to even after scaling.
YEAR_SUMMARY_SQL = (
    "WITH panel AS (" + BUILD_PANEL_SQL + ")\n"
    "SELECT round_even(avg(price_to_income_ratio) * 100.0, 0) / 100.0 AS price_to_income_ratio,\n"
    "       round_even(avg(median_home_value) / 1000.0 * 10.0, 0) / 10.0 AS median_home_value_k,\n"
    "       round_even(avg(median_household_income) / 1000.0 * 10.0, 0) / 10.0 AS median_household_income_k,\n"
    "       round_even(avg(MORTGAGE30US) * 100.0, 0) / 100.0 AS mortgage_rate,\n"
    "       CAST(round_even(avg(median_gross_rent), 0) AS BIGINT) AS median_gross_rent\n"
    f"FROM panel WHERE year = {DEFAULT_YEAR}\n"
)

# Reference SQL (DuckDB) for ``national_trend``: per panel year the mean mortgage
# rate and sale price, years missing either dropped.
NATIONAL_TREND_SQL = (
    "WITH panel AS (" + BUILD_PANEL_SQL + ")\n"
    "SELECT year, avg(MORTGAGE30US) AS MORTGAGE30US, avg(MSPUS) AS MSPUS FROM panel GROUP BY year\n"
    "HAVING avg(MORTGAGE30US) IS NOT NULL AND avg(MSPUS) IS NOT NULL ORDER BY year\n"
)


def year_summary_of(panel: DataFrame, year: int = DEFAULT_YEAR) -> DataFrame:
    """One row of five headline means over ``year``'s panel rows; nulls when it has none."""
    return panel.where(F.col("year") == F.lit(year)).agg(*_headline_figures())


def year_summary(spark: SparkSession, source_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Mean ratio (2 places), home value and income in thousands (1), mortgage rate (2), rent (0)."""
    return year_summary_of(panel_frame(spark, source_dir, year=year), year)


def year_summary_all_years_of(panel: DataFrame) -> DataFrame:
    return panel.groupBy("year").agg(*_headline_figures())


def year_summary_all_years(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five headline figures for every panel year at once."""
    return year_summary_all_years_of(panel_frame(spark, source_dir))


def national_trend_of(panel: DataFrame) -> DataFrame:
    return (
        panel.groupBy("year")
        .agg(F.avg(MORTGAGE_RATE_SERIES).alias(MORTGAGE_RATE_SERIES), F.avg(SALE_PRICE_SERIES).alias(SALE_PRICE_SERIES))
        .where(F.col(MORTGAGE_RATE_SERIES).isNotNull() & F.col(SALE_PRICE_SERIES).isNotNull())
        .orderBy("year")
    )


def national_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mortgage rate and median sale price per panel year, years missing either dropped."""
    return national_trend_of(panel_frame(spark, source_dir))


# ---------------------------------------------------------------- cross-sections and rankings


def cross_section_of(panel_codes: DataFrame, year: int = DEFAULT_YEAR, metric: str = METRICS[0]) -> DataFrame:
    check_metric(metric)
    return panel_codes.where(
        (F.col("year") == F.lit(year)) & F.col(metric).isNotNull() & F.col("state_abbrev").isNotNull()
    ).select("state_abbrev", "state_name", F.col(metric).cast("double").alias("value"))


def cross_section(
    spark: SparkSession, source_dir: str, year: int = DEFAULT_YEAR, metric: str = METRICS[0]
) -> DataFrame:
    """One metric for every panel row of ``year`` with a postal code, as behind the map view."""
    check_metric(metric)
    codes = landed.state_codes(spark, source_dir)
    return cross_section_of(with_postal_codes(panel_frame(spark, source_dir, year=year), codes), year, metric)


def ranking_of(panel: DataFrame, year: int, metric: str, k: int, descending: bool) -> DataFrame:
    check_metric(metric)
    rows = panel.where(F.col("year") == F.lit(year)).select("state_name", F.col(metric).cast("double").alias("value"))
    return rank.top_k(rows, "value", k, descending).select("rank", "state_name", "value")


def top_regions(
    spark: SparkSession, source_dir: str, year: int = DEFAULT_YEAR, metric: str = METRICS[0], k: int = DEFAULT_TOP_K
) -> DataFrame:
    """The ``k`` highest values of ``metric`` in ``year``, ties by name. Columns: rank, state_name, value."""
    return ranking_of(panel_frame(spark, source_dir, year=year), year, metric, k, True)


def bottom_regions(
    spark: SparkSession, source_dir: str, year: int = DEFAULT_YEAR, metric: str = METRICS[0], k: int = DEFAULT_TOP_K
) -> DataFrame:
    """The ``k`` lowest values of ``metric`` in ``year``, ties by name. Columns: rank, state_name, value."""
    return ranking_of(panel_frame(spark, source_dir, year=year), year, metric, k, False)


def top_regions_by_year_of(panel: DataFrame, metric: str = METRICS[0], k: int = DEFAULT_TOP_K) -> DataFrame:
    check_metric(metric)
    rows = panel.select("year", "state_name", F.col(metric).cast("double").alias("value"))
    return rank.top_k_per_group(rows, ["year"], "value", k, True).select("year", "rank", "state_name", "value")


def top_regions_by_year(
    spark: SparkSession, source_dir: str, metric: str = METRICS[0], k: int = DEFAULT_TOP_K
) -> DataFrame:
    """The top_regions ranking of every panel year. Columns: year, rank, state_name, value."""
    return top_regions_by_year_of(panel_frame(spark, source_dir), metric, k)


def affordability_extremes_by_year_of(panel: DataFrame, k: int = DEFAULT_TOP_K) -> DataFrame:
    rows = panel.select("year", "state_name", "price_to_income_ratio")
    least = rank.top_k_per_group(rows, ["year"], "price_to_income_ratio", k, True).withColumn("side", F.lit("least"))
    most = rank.top_k_per_group(rows, ["year"], "price_to_income_ratio", k, False).withColumn("side", F.lit("most"))
    return least.unionByName(most).select("year", "side", "rank", "state_name", "price_to_income_ratio")


def affordability_extremes_by_year(spark: SparkSession, source_dir: str, k: int = DEFAULT_TOP_K) -> DataFrame:
    """Per year, the ``k`` least affordable (highest ratio) and most affordable regions."""
    return affordability_extremes_by_year_of(panel_frame(spark, source_dir), k)


# ---------------------------------------------------------------- one region


def region_history_of(panel: DataFrame, region: str, fallback: str = DEFAULT_REGION) -> DataFrame:
    """Rows of ``region``, or of ``fallback`` when no panel row has that exact name."""
    chosen = panel.agg(
        F.coalesce(
            F.max(F.when(F.col("state_name") == F.lit(region), F.col("state_name"))), F.lit(fallback)
        ).alias("state_name")
    )
    # ``chosen`` is a one-row global aggregate.
    rows = panel.join(F.broadcast(chosen), "state_name", "left_semi")
    return rows.select(
        "state_name", "year", "median_home_value", "median_household_income", "price_to_income_ratio"
    ).orderBy("year")


def region_history(
    spark: SparkSession, source_dir: str, region: str = DEFAULT_REGION, fallback: str = DEFAULT_REGION
) -> DataFrame:
    """One region's home value, income and unrounded ratio by year, with a fallback region."""
    return region_history_of(panel_frame(spark, source_dir), region, fallback)


# ---------------------------------------------------------------- leaders


def leading_regions_of(panel: DataFrame, k: int = LEADERS_K) -> DataFrame:
    means = (
        panel.where(F.col("zhvi").isNotNull() & F.col("state_name").isNotNull())
        .groupBy("state_name")
        .agg(F.avg("zhvi").alias("mean_zhvi"))
    )
    return rank.top_k(means, "mean_zhvi", k, True).select("rank", "state_name", "mean_zhvi")


def leading_regions(spark: SparkSession, source_dir: str, k: int = LEADERS_K) -> DataFrame:
    """The ``k`` names with the highest mean index value over all panel years."""
    return leading_regions_of(panel_frame(spark, source_dir), k)


def leaders_over_time_of(panel: DataFrame, k: int = LEADERS_K) -> DataFrame:
    # At most k names.
    leaders = F.broadcast(leading_regions_of(panel, k).select("state_name"))
    rows = panel.where(F.col("zhvi").isNotNull()).join(leaders, "state_name", "left_semi")
    return rows.select("year", "state_name", "zhvi").orderBy("year", "zhvi", "state_name")


def leaders_over_time(spark: SparkSession, source_dir: str, k: int = LEADERS_K) -> DataFrame:
    """Index value by year for the leading regions, chosen once over all years."""
    return leaders_over_time_of(panel_frame(spark, source_dir), k)


def leaders_axis_bound_of(panel: DataFrame, k: int = LEADERS_K) -> DataFrame:
    return leaders_over_time_of(panel, k).agg((F.max("zhvi") * F.lit(AXIS_PADDING)).alias("bound"))


def leaders_axis_bound(spark: SparkSession, source_dir: str, k: int = LEADERS_K) -> DataFrame:
    """1.1 times the largest leading value: the animated chart's axis bound."""
    return leaders_axis_bound_of(panel_frame(spark, source_dir), k)


# ---------------------------------------------------------------- change over time


def ratio_change_by_region_of(panel: DataFrame) -> DataFrame:
    per_year = (
        panel.where(F.col("state_name").isNotNull() & F.col("price_to_income_ratio").isNotNull())
        .groupBy("state_name", "year")
        .agg(F.avg("price_to_income_ratio").alias("ratio"))
    )
    ends = per_year.groupBy("state_name").agg(
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
        F.min_by("ratio", "year").alias("first_ratio"),
        F.max_by("ratio", "year").alias("last_ratio"),
    )
    change = F.when(F.col("first_year") == F.col("last_year"), F.lit(0.0)).otherwise(
        F.col("last_ratio") - F.col("first_ratio")
    )
    return ends.select("state_name", "first_year", "last_year", "first_ratio", "last_ratio", change.alias("change"))


def ratio_change_by_region(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each region's mean ratio in its first and last panel year, and the change."""
    return ratio_change_by_region_of(panel_frame(spark, source_dir))


def rate_price_relation_of(national: DataFrame) -> DataFrame:
    both = national.where(F.col(MORTGAGE_RATE_SERIES).isNotNull() & F.col(SALE_PRICE_SERIES).isNotNull())
    x, y = F.col(MORTGAGE_RATE_SERIES), F.col(SALE_PRICE_SERIES)
    stats = both.agg(
        F.count("*").alias("years"),
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
        F.corr(x, y).alias("r"),
        (F.min(x) < F.max(x)).alias("x_varies"),
        (F.min(y) < F.max(y)).alias("y_varies"),
    )
    ok = (F.col("years") >= 2) & F.col("x_varies") & F.col("y_varies")
    return stats.select(
        "years", "first_year", "last_year", F.when(ok, F.col("r")).alias("correlation")
    )


def rate_price_relation(spark: SparkSession, source_dir: str, start: str = DEFAULT_START) -> DataFrame:
    """Pearson correlation of yearly mortgage rates and sale prices, with the years used."""
    return rate_price_relation_of(series_plans.national_yearly_means(spark, source_dir, start))


def event_period_change_of(index_yearly: DataFrame, national: DataFrame, from_year: int, to_year: int) -> DataFrame:
    ends = (
        index_yearly.where(F.col("year").isin(from_year, to_year))
        .groupBy("region_name")
        .agg(
            F.max(F.when(F.col("year") == from_year, F.col("zhvi"))).alias("zhvi_from"),
            F.max(F.when(F.col("year") == to_year, F.col("zhvi"))).alias("zhvi_to"),
            F.count_if(F.col("year") == from_year).alias("n_from"),
            F.count_if(F.col("year") == to_year).alias("n_to"),
        )
        .where((F.col("n_from") > 0) & (F.col("n_to") > 0))
    )
    index_values = national.select("year", F.col(PRICE_INDEX_SERIES).alias("nat"))
    nat_from = calendar_year_table(index_values.select(F.col("year").alias("from_key"), F.col("nat").alias("nat_from")))
    nat_to = calendar_year_table(index_values.select(F.col("year").alias("to_key"), F.col("nat").alias("nat_to")))
    change = F.when(F.col("zhvi_from") != 0, (F.col("zhvi_to") / F.col("zhvi_from") - 1) * 100)
    nat_change = F.when(F.col("nat_from") != 0, (F.col("nat_to") / F.col("nat_from") - 1) * 100)
    keyed = ends.withColumn("from_key", F.lit(from_year)).withColumn("to_key", F.lit(to_year))
    joined = keyed.join(nat_from, "from_key", "left").join(nat_to, "to_key", "left")
    return joined.select(
        "region_name",
        "zhvi_from",
        "zhvi_to",
        change.alias("change_pct"),
        (change - nat_change).alias("excess_pct"),
    )


def event_period_change(
    spark: SparkSession, source_dir: str, from_year: int = 2019, to_year: int = 2021, start: str = DEFAULT_START
) -> DataFrame:
    """Each region's index change over an event period, and its excess over the national index.

    Only the month columns of the two years are read from the wide index.
    """
    first, last = sorted((from_year, to_year))
    lo = max(f"{first:04d}-01-01", start) if start else f"{first:04d}-01-01"
    wide = landed.home_value_wide(spark, source_dir)
    index_yearly = index_plans.yearly_frame(wide, lo, f"{last:04d}-12-31")
    national = series_plans.national_yearly_means(spark, source_dir, start)
    return event_period_change_of(index_yearly, national, from_year, to_year)


def region_trend_of(index_yearly: DataFrame) -> DataFrame:
    stats = index_yearly.groupBy("region_name").agg(
        F.count("*").alias("years"),
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
        F.regr_slope(F.col("zhvi"), F.col("year").cast("double")).alias("slope"),
        F.min_by("zhvi", "year").alias("first_value"),
        F.max_by("zhvi", "year").alias("last_value"),
    )
    span = (F.col("last_year") - F.col("first_year")).cast("double")
    growth = F.when(
        F.col("first_value") > 0,
        (F.pow(F.col("last_value") / F.col("first_value"), F.lit(1.0) / span) - 1) * 100,
    )
    return stats.where(F.col("years") >= 2).select(
        "region_name", "years", "first_year", "last_year", "slope", growth.alias("growth_pct")
    )


def region_trend(spark: SparkSession, source_dir: str, start: str = DEFAULT_START) -> DataFrame:
    """Least-squares dollars per year and compound growth of each region's yearly means."""
    return region_trend_of(index_plans.index_yearly_means(spark, source_dir, start))




# ---------------------------------------------------------------- year-on-year change


def region_yearly_change_of(panel: DataFrame) -> DataFrame:
    """Per region and panel year: index value and price-to-income ratio, and their change
    from the region's previous panel year.

    Repeated panel rows of one region and year are averaged first, so the
    window sees one row per region and year: its partitions hold a region's
    years, however many input rows a region has. Columns: region_name, year,
    zhvi, price_to_income_ratio, previous_year, zhvi_change_pct (percent,
    null without a previous positive value), ratio_change.
    """
    yearly = (
        panel.where(F.col("region_name").isNotNull())
        .groupBy("region_name", "year")
        .agg(F.avg("zhvi").alias("zhvi"), F.avg("price_to_income_ratio").alias("price_to_income_ratio"))
    )
    by_region = Window.partitionBy("region_name").orderBy("year")
    prev_zhvi = F.lag("zhvi").over(by_region)
    prev_ratio = F.lag("price_to_income_ratio").over(by_region)
    return yearly.select(
        "region_name",
        "year",
        "zhvi",
        "price_to_income_ratio",
        F.lag("year").over(by_region).alias("previous_year"),
        F.when(prev_zhvi > 0, (F.col("zhvi") / prev_zhvi - F.lit(1.0)) * F.lit(100.0)).alias("zhvi_change_pct"),
        (F.col("price_to_income_ratio") - prev_ratio).alias("ratio_change"),
    )


def region_yearly_change(spark: SparkSession, source_dir: str) -> DataFrame:
    """Year-on-year change of each region's index value and affordability ratio, to show
    where affordability moved fastest."""
    return region_yearly_change_of(panel_frame(spark, source_dir))


# ---------------------------------------------------------------- rents and loan payments


# Reference SQL (DuckDB) for ``rent_to_income_by_year``.
RENT_TO_INCOME_SQL = (
    "WITH panel AS (" + BUILD_PANEL_SQL + ")\n"
    "SELECT state_name, year, median_gross_rent, median_household_income,\n"
    "       median_gross_rent * 12 / nullif(CAST(median_household_income AS DOUBLE), 0) AS rent_to_income_ratio\n"
    "FROM panel\n"
)


def rent_to_income_by_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """A year's median gross rent over median household income, for every panel row."""
    yearly_rent = F.col("median_gross_rent").cast("double") * 12
    return panel_frame(spark, source_dir).select(
        "state_name", "year", "median_gross_rent", "median_household_income",
        ratio(yearly_rent, F.col("median_household_income")).alias("rent_to_income_ratio"),
    )


def mortgage_to_income_of(panel: DataFrame) -> DataFrame:
    home = F.col("median_home_value").cast("double")
    monthly_rate = F.col("mortgage_rate") / 1200
    payment = F.when(F.col("mortgage_rate") == 0, home / LOAN_MONTHS).when(
        F.col("mortgage_rate") > 0, ratio(home * monthly_rate, 1 - F.pow(1 + monthly_rate, F.lit(-LOAN_MONTHS)))
    )
    return (
        panel.withColumn("mortgage_rate", F.col(MORTGAGE_RATE_SERIES))
        .withColumn("monthly_payment", payment)
        .select(
            "state_name", "year", "mortgage_rate", "monthly_payment",
            ratio(F.col("monthly_payment") * 12, F.col("median_household_income")).alias("payment_to_income_ratio"),
        )
    )


def mortgage_to_income_by_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Yearly payments on a 30-year loan over the median home, over median income, for every panel row.

    The whole home value is lent at the year's mean mortgage rate and paid back in equal
    monthly payments. Without a rate of at least 0 both results are null.
    """
    return mortgage_to_income_of(panel_frame(spark, source_dir))
