"""Profiling queries for the panel: column statistics, distributions, associations and data quality checks."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelrates.operators import associations, distributions, profiling
from panelrates.panel import with_age_bands
from panelrates.plans import quality
from panelrates.sources.tables import (
    DELIVERY_FIELDS,
    TEXT_FIELDS,
    read_panel,
    read_patterns,
)


def table_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Return the panel's row count and the type, non-null count and range of each delivery column."""
    return profiling.table_profile(read_panel(spark, folder).select(*DELIVERY_FIELDS))


def distinct_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the exact distinct count of each delivery column, counting null as a value."""
    return profiling.distinct_counts(read_panel(spark, folder).select(*DELIVERY_FIELDS))


def approx_distinct_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Return approximate distinct counts per year for the high-cardinality columns."""
    columns = ["area_id", "population", "rate", "gdp_for_year", "gdp_per_capita"]
    return profiling.approx_distinct_counts(
        read_panel(spark, folder), columns, by=["year"]
    )


def category_levels(spark: SparkSession, folder: str) -> DataFrame:
    """Return the distinct values of each string column, numbered in sorted order."""
    return profiling.category_levels(read_panel(spark, folder), TEXT_FIELDS)


def missing_fraction(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the null fraction of each delivery column to identify those too sparse to use as features."""
    return profiling.missing_fraction(
        read_panel(spark, folder).select(*DELIVERY_FIELDS)
    )


def rate_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Compute a 30-bin histogram of the published rates to show their skew."""
    return distributions.histogram(read_panel(spark, folder), "rate")


def box_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Compute exact quartiles and box plot whiskers of the published rates per country."""
    return distributions.box_stats(read_panel(spark, folder), "rate", by=["country"])


def box_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Return observations whose rate is an outlier for their sex and age band."""
    rates_df = with_age_bands(read_panel(spark, folder)).select(
        "row_id", "sex", "age", "rate"
    )
    return distributions.box_outliers(rates_df, "rate", by=["sex", "age"])


def approx_box_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate the quartiles of the published rates per year in one scan, with at most 0.1% rank error."""
    return distributions.approx_quartiles(
        read_panel(spark, folder), "rate", by=["year"]
    )


def target_transform_skewness(spark: SparkSession, folder: str) -> DataFrame:
    """Compare root and shifted log transforms of the published rates to find the least skewed."""
    rate = F.col("rate")
    root_transforms = {
        "none": rate,
        "square_root": F.sqrt(rate),
        "cube_root": F.cbrt(rate),
    }
    log_transforms = {f"log_{shift}": F.log(rate + shift) for shift in (0.1, 1, 10)}
    return distributions.compare_skewness(
        read_panel(spark, folder).filter(rate >= 0), root_transforms | log_transforms
    )


def feature_correlations(spark: SparkSession, folder: str) -> DataFrame:
    """Compute pairwise correlations between numeric columns to find redundant features."""
    numeric_columns = [name for name in DELIVERY_FIELDS if name not in TEXT_FIELDS]
    return associations.correlations(read_panel(spark, folder), numeric_columns)


def category_associations(spark: SparkSession, folder: str) -> DataFrame:
    """Measure pairwise association between categorical columns, such as generation and age."""
    panel_df = with_age_bands(read_panel(spark, folder))
    return associations.category_associations(
        panel_df, ["country", "sex", "age", "generation"]
    )


def panel_quality_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Count the rows per country that would distort rates or be excluded from the models."""
    return quality.quality_audit(read_panel(spark, folder))


def panel_grain_check(spark: SparkSession, folder: str) -> DataFrame:
    """Find duplicate panel cells, which would be double-counted in totals."""
    return quality.find_duplicate_cells(read_panel(spark, folder))


def incomplete_area_years(spark: SparkSession, folder: str) -> DataFrame:
    """Find area-years with missing counts in any of their twelve sex and age cells."""
    return quality.incomplete_area_years(read_panel(spark, folder))


def unresolved_country_names(spark: SparkSession, folder: str) -> DataFrame:
    """Return country names that do not resolve to a continent, with the reason and affected row count."""
    return quality.unresolved_country_names(
        read_panel(spark, folder), read_patterns(spark, folder)
    )
