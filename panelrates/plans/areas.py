"""Rates, trends and effects per reporting area. Area cardinality grows with the data, so every step is distributed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelrates.functions.columns import all_not_null, as_double
from panelrates.functions.rates import sum_complete_pairs, pooled_rate, rate_from_counts
from panelrates.functions.statistics import rounded_sort_key, regularized_mean
from panelrates.operators.ranking import with_row_number
from panelrates.operators.trends import linear_trends
from panelrates.panel import LABEL, labelled
from panelrates.plans.exploration import rates_by
from panelrates.runtime import materialize


def area_year_rates(panel: DataFrame) -> DataFrame:
    """Compute totals and the pooled rate per area and year. The rate only uses rows where both counts are non-null."""
    return panel.groupBy("area_id", "year").agg(
        F.count("*").alias("n"),
        F.sum("cases").alias("total_cases"),
        F.sum("population").alias("total_population"),
        pooled_rate().alias("rate"),
    )


def rate_metrics_by_area(panel: DataFrame) -> DataFrame:
    """Compute each area's pooled rate, mean published rate, and mean yearly pooled rate."""
    cases, population = sum_complete_pairs(as_double("cases"), as_double("population"))
    yearly_totals = panel.groupBy("area_id", "year").agg(
        cases.alias("cases"),
        population.alias("population"),
        F.sum("rate").alias("rate_total"),
        F.count("rate").alias("n_rates"),
    )
    return yearly_totals.groupBy("area_id").agg(
        pooled_rate().alias("pooled_rate"),
        F.try_divide(F.sum("rate_total"), F.sum("n_rates")).alias("mean_rate"),
        F.avg(rate_from_counts()).alias("mean_yearly_rate"),
    )


def area_rate_trends(panel: DataFrame) -> DataFrame:
    """Fit an OLS trend to each area's yearly pooled rates."""
    yearly_rates = rates_by(
        panel.filter(all_not_null("area_id", "year")), "area_id", "year"
    )
    trends = linear_trends(yearly_rates, x="year", y="rate", by=["area_id"])
    return trends.select("area_id", F.col("n").alias("n_years"), "slope", "intercept")


def shrunken_area_effects(panel: DataFrame, penalty: float = 5) -> DataFrame:
    """Estimate each area's deviation from the global mean log rate, shrunk towards zero for areas with few rows."""
    areas = materialize(
        labelled(panel)
        .groupBy("area_id")
        .agg(F.count("*").alias("n"), F.sum(LABEL).alias("total"))
    )
    global_mean = F.lit(areas.agg(F.sum("total") / F.sum("n")).first()[0]).cast(
        "double"
    )
    effect = regularized_mean(F.col("total") - F.col("n") * global_mean, "n", penalty)
    return areas.select(
        "area_id", "n", global_mean.alias("global_mean"), effect.alias("effect")
    )


def reorder_area_levels(panel: DataFrame) -> DataFrame:
    """Rank all areas by ascending mean published rate, nulls last, breaking ties by ``area_id``."""
    means = (
        panel.filter(all_not_null("area_id"))
        .groupBy("area_id")
        .agg(F.avg("rate").alias("mean_rate"))
    )
    return with_row_number(
        means, [rounded_sort_key("mean_rate").asc_nulls_last(), "area_id"]
    )
