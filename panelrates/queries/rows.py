"""Row-level queries that filter, clean, enrich and rank the panel."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelrates.functions.rates import (
    implied_cases,
    pooled_rate,
    rate_from_counts,
    to_log_scale,
)
from panelrates.functions.statistics import round_half_even
from panelrates.operators import joins, ranking
from panelrates.panel import (
    AGE_BANDS,
    FOCUS_COUNTRIES,
    LABEL,
    OUTLIER_COUNTRY,
    SPARSE_YEAR,
    with_age_bands,
    with_continent,
    apply_exclusions,
)
from panelrates.plans import cleaning
from panelrates.runtime import scratch_folder
from panelrates.sources.tables import (
    read_areas,
    read_listed_rows,
    read_panel,
    read_patterns,
)

_OBSERVATION = (
    "row_id",
    "area_id",
    "country",
    "year",
    "sex",
    "age",
    "cases",
    "population",
    "rate",
)


def country_extract(spark: SparkSession, folder: str) -> DataFrame:
    """Return the counts and rates for the two focus countries."""
    return (
        read_panel(spark, folder)
        .filter(F.col("country").isin(*FOCUS_COUNTRIES))
        .select(*_OBSERVATION)
    )


def trimmed_panel(spark: SparkSession, folder: str) -> DataFrame:
    """Exclude the sparse year and the outlier country from the panel for refitting."""
    return apply_exclusions(read_panel(spark, folder), SPARSE_YEAR | OUTLIER_COUNTRY)


def clean_panel(spark: SparkSession, folder: str) -> DataFrame:
    """Standardise labels and tag each row as kept or with the reason it is excluded from the clean table."""
    return cleaning.clean_panel(
        read_panel(spark, folder),
        read_patterns(spark, folder),
        scratch_folder(spark, "clean"),
    )


def fill_hdi_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Impute missing Human Development Index values from other rows and years of the same area."""
    panel_df = read_panel(spark, folder).select(
        "row_id", "area_id", "year", "hdi_for_year"
    )
    return cleaning.fill_yearly_gaps(panel_df, "hdi_for_year", "hdi").drop(
        "hdi_for_year"
    )


def select_listed_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Return observations whose ``row_id`` is in ``listed_rows``."""
    observations_df = read_panel(spark, folder).select(*_OBSERVATION)
    return joins.semi_join(observations_df, read_listed_rows(spark, folder), "row_id")


def drop_listed_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Return observations whose ``row_id`` is not in ``listed_rows``."""
    observations_df = read_panel(spark, folder).select(*_OBSERVATION)
    return joins.anti_join(observations_df, read_listed_rows(spark, folder), "row_id")


def recode_age_levels(spark: SparkSession, folder: str) -> DataFrame:
    """Return each row's age band label and its ordinal position, youngest first. Unknown ages sort last."""
    ages_df = with_age_bands(read_panel(spark, folder).select("row_id", "age"))
    return ranking.with_level_positions(ages_df, "age", AGE_BANDS, "age_position")


def derive_rate_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Derive each row's rate from its counts, the case count implied by its published rate, and the model label."""
    return read_panel(spark, folder).select(
        "row_id",
        rate_from_counts().alias("computed_rate"),
        round_half_even(rate_from_counts()).alias("rounded_rate"),
        implied_cases().alias("implied_cases"),
        to_log_scale().alias(LABEL),
    )


def continent_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Look up each row's continent by country name."""
    return with_continent(
        read_panel(spark, folder).select("row_id", "country"),
        read_patterns(spark, folder),
    )


def attach_area_details(spark: SparkSession, folder: str) -> DataFrame:
    """Left join the reporting area attributes to each row and flag whether a match was found."""
    areas_df = read_areas(spark, folder).withColumn("matched", F.lit(True))
    panel_df = read_panel(spark, folder).select("row_id", "area_id", "year", "rate")
    return (
        joins.Lookup.stored(areas_df, ["area_id"])
        .attach_to(panel_df)
        .fillna({"matched": False})
    )


def attach_level_means(spark: SparkSession, folder: str) -> DataFrame:
    """Add the mean and non-null count of rates to each row, grouped separately by sex, country, year, age and GDP."""
    prefixes = {
        "sex": "sex",
        "country": "country",
        "year": "year",
        "age": "age",
        "gdp_per_capita": "gdp",
    }
    panel_df = read_panel(spark, folder).select("row_id", "rate", *prefixes)
    aggregates = {"mean": F.avg("rate"), "n": F.count("rate")}
    return joins.with_level_aggregates(panel_df, prefixes, aggregates).drop(
        "rate", *prefixes
    )


def year_size_on_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Add the per-year observation count to each row."""
    panel_df = read_panel(spark, folder).select("row_id", "year")
    return joins.with_group_aggregates(panel_df, ["year"], {"n": F.count("*")})


def group_rate_on_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Return each row's rate alongside the pooled rate for its country and sex."""
    panel_df = read_panel(spark, folder).select(
        "row_id", "country", "sex", "rate", "cases", "population"
    )
    enriched_df = joins.with_group_aggregates(
        panel_df, ["country", "sex"], {"group_rate": pooled_rate()}
    )
    return enriched_df.drop("cases", "population")


def sort_by_wealth(spark: SparkSession, folder: str) -> DataFrame:
    """Assign row numbers by descending GDP per capita, breaking ties by source order."""
    panel_df = read_panel(spark, folder).select(
        "row_id", "country", "year", "gdp_per_capita"
    )
    return ranking.with_row_number(
        panel_df, [F.desc_nulls_last("gdp_per_capita"), "row_id"]
    )


def top_rows_per_year(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 25 observations per year by published rate, including ties."""
    panel_df = read_panel(spark, folder).select(
        "row_id", "year", "country", "sex", "age", "rate"
    )
    return ranking.top_n_per_group(panel_df, "rate", 25, by=["year"])
