"""Country comparisons that account for the age, sex and time differences hidden by pooled rates."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelrates.functions.columns import (
    all_not_null,
    as_double,
    double_array_literal,
    alias_columns,
)
from panelrates.functions.levels import level_position
from panelrates.functions.rates import (
    implied_cases,
    pooled_rate,
    rate_from_counts,
    pooled_rate_aggregates,
)
from panelrates.functions.statistics import rounded_sort_key
from panelrates.panel import AGE_BANDS, with_age_bands
from panelrates.plans.exploration import rates_by

# Percentage of the standard population in each age band.
STANDARD_POPULATION = dict(zip(AGE_BANDS, (17.29, 16.69, 15.54, 25.15, 13.44, 3.065)))


def age_standardised_rates(
    panel: DataFrame, standard: Mapping[str, float] = STANDARD_POPULATION
) -> DataFrame:
    """Compute crude and age-standardised rates per country and year, using the ``standard`` population as weights.

    Uses direct standardisation, which requires a rate for every age band. ``n_bands`` counts the bands that have one.
    """
    valid_df = with_age_bands(panel).filter(
        F.col("age").isin(*standard) & all_not_null("cases", "population")
    )
    totals = (F.sum(as_double(name)).alias(name) for name in ("cases", "population"))
    band_rates = (
        valid_df.groupBy("country", "year", "age")
        .agg(*totals)
        .withColumn("rate", rate_from_counts())
    )
    weight = F.element_at(
        double_array_literal(standard.values()), level_position("age", list(standard))
    ) / sum(standard.values())
    return band_rates.groupBy("country", "year").agg(
        F.count("rate").cast("int").alias("n_bands"),
        pooled_rate().alias("crude_rate"),
        F.when(F.count("rate") == len(standard), F.sum(weight * F.col("rate"))).alias(
            "standardised_rate"
        ),
    )


def standardised_ratios(
    panel: DataFrame, strata: Sequence[str] = ("year", "sex", "age")
) -> DataFrame:
    """Compute each country's ratio of ``observed`` cases to those ``expected`` under panel-wide stratum rates.

    Uses indirect standardisation. Unlike a pooled rate, the ratio is not inflated by an older population or by
    reporting mostly in high-rate years. Only rows with non-null strata and valid counts are included.
    """
    valid_df = with_age_bands(panel).filter(
        all_not_null(*strata) & (F.col("cases") >= 0) & (F.col("population") > 0)
    )
    stratum_totals = valid_df.groupBy("country", *strata).agg(*pooled_rate_aggregates())
    stratum_window = Window.partitionBy(*strata)
    reference_rate = rate_from_counts(
        F.sum("cases").over(stratum_window), F.sum("population").over(stratum_window)
    )
    country_totals = (
        stratum_totals.withColumn("expected", implied_cases(reference_rate))
        .groupBy("country")
        .agg(F.sum("cases").alias("observed"), F.sum("expected").alias("expected"))
    )
    return country_totals.withColumn("ratio", F.try_divide("observed", "expected"))


def peak_year_trends(panel: DataFrame) -> DataFrame:
    """Find the year each country's pooled rate peaked, and the trend slopes up to and from that year.

    Ties resolve to the earliest year. The corresponding slope is null if the peak is in the first or last year.
    """
    yearly_rates = rates_by(panel, "country", "year").filter(
        all_not_null("year", "rate")
    )
    peak = F.first("year").over(
        Window.partitionBy("country").orderBy(rounded_sort_key("rate").desc(), "year")
    )

    def fit_slope(condition: Column) -> Column:
        return F.regr_slope("rate", F.when(condition, F.col("year")))

    measures = {
        "n_years": F.count("*"),
        "peak_rate": F.max("rate"),
        "slope_before": fit_slope(F.col("year") <= F.col("peak_year")),
        "slope_after": fit_slope(F.col("year") >= F.col("peak_year")),
    }
    return (
        yearly_rates.withColumn("peak_year", peak)
        .groupBy("country", "peak_year")
        .agg(*alias_columns(measures))
    )


def sex_ratios(panel: DataFrame) -> DataFrame:
    """Compute each country's male and female pooled rates and their ratio, matching ``sex`` case-insensitively."""
    totals_by_sex = panel.groupBy("country", "sex").agg(*pooled_rate_aggregates())
    rates = {
        f"{sex}_rate": pooled_rate(F.when(F.lower("sex") == sex, F.col("cases")))
        for sex in ("male", "female")
    }
    country_rates = totals_by_sex.groupBy("country").agg(*alias_columns(rates))
    return country_rates.withColumn("ratio", F.try_divide("male_rate", "female_rate"))
