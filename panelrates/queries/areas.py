"""Queries for rates, trends and effects by reporting area."""

from pyspark.sql import DataFrame, SparkSession

from panelrates.plans import areas
from panelrates.sources.tables import read_panel


def area_year_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate over sex and age to get totals and a pooled rate per area and year."""
    return areas.area_year_rates(read_panel(spark, folder))


def three_rates_by_area(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each area's pooled, mean and mean yearly rates to show the impact of the averaging method."""
    return areas.rate_metrics_by_area(read_panel(spark, folder))


def area_rate_trends(spark: SparkSession, folder: str) -> DataFrame:
    """Fit a linear trend to each area's yearly rates to show where rates are rising or falling."""
    return areas.area_rate_trends(read_panel(spark, folder))


def shrunken_area_effects(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each area's deviation from the global mean log rate, with more shrinkage for areas with few rows."""
    return areas.shrunken_area_effects(read_panel(spark, folder))


def reorder_area_levels(spark: SparkSession, folder: str) -> DataFrame:
    """Rank all areas by mean rate."""
    return areas.reorder_area_levels(read_panel(spark, folder))
