"""Exploratory queries on rates by country, continent, year, age and sex."""

from pyspark.sql import DataFrame, SparkSession

from panelrates.panel import FOCUS_COUNTRIES
from panelrates.plans import comparisons, exploration
from panelrates.sources.tables import read_panel, read_patterns


def top_countries_by_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 25 countries with the highest pooled rate over all years, including ties."""
    return exploration.top_countries_by_rate(read_panel(spark, folder))


def country_mean_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the unweighted mean of the published rates for each of the two focus countries."""
    return exploration.country_mean_rate(read_panel(spark, folder), FOCUS_COUNTRIES)


def coverage_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Count observations per year, to find the year that is too sparse to model."""
    return exploration.coverage_by_year(read_panel(spark, folder))


def least_covered_countries(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ten countries with the fewest observations, including ties."""
    return exploration.least_covered_countries(read_panel(spark, folder))


def rate_by_continent(spark: SparkSession, folder: str) -> DataFrame:
    """Rank continents by pooled rate, ascending."""
    return exploration.rate_by_continent(
        read_panel(spark, folder), read_patterns(spark, folder)
    )


def mean_cases_by_continent(spark: SparkSession, folder: str) -> DataFrame:
    """Rank continents by mean case count per observation, ascending."""
    return exploration.mean_cases_by_continent(
        read_panel(spark, folder), read_patterns(spark, folder)
    )


def rate_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the worldwide pooled rate for each year."""
    return exploration.rate_by_year(read_panel(spark, folder))


def rate_by_age(spark: SparkSession, folder: str) -> DataFrame:
    """Rank age bands by pooled rate, ascending."""
    return exploration.rate_by_age(read_panel(spark, folder))


def rate_by_sex(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the pooled rate for each sex, ranked in ascending order."""
    return exploration.rate_by_sex(read_panel(spark, folder))


def rate_by_year_sex(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the pooled rate by year and sex."""
    return exploration.rates_by(read_panel(spark, folder), "year", "sex")


def high_rate_country_years(spark: SparkSession, folder: str) -> DataFrame:
    """Return the country-years with a pooled rate above 48, which stand out in the yearly box plots."""
    return exploration.high_rate_country_years(read_panel(spark, folder))


def continent_rate_spread(spark: SparkSession, folder: str) -> DataFrame:
    """Compute box plot statistics of country-level mean rates for each continent."""
    return exploration.continent_rate_spread(
        read_panel(spark, folder), read_patterns(spark, folder)
    )


def year_rate_spread(spark: SparkSession, folder: str) -> DataFrame:
    """Compute box plot statistics of country-level pooled rates for each year."""
    return exploration.year_rate_spread(read_panel(spark, folder))


def age_rate_spread(spark: SparkSession, folder: str) -> DataFrame:
    """Compute box plot statistics of country-level pooled rates for each age band."""
    return exploration.age_rate_spread(read_panel(spark, folder))


def spread_outlier_countries(spark: SparkSession, folder: str) -> DataFrame:
    """Return the outlier countries in the continent, year and age box plots."""
    return exploration.spread_outlier_countries(
        read_panel(spark, folder), read_patterns(spark, folder)
    )


def cases_vs_wealth(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each country's mean case count and mean GDP per capita, and flag very large counts."""
    return exploration.cases_vs_wealth(
        read_panel(spark, folder), read_patterns(spark, folder)
    )


def rate_vs_population(spark: SparkSession, folder: str) -> DataFrame:
    """Return each country's rate and population, with the fitted trend and an outlier flag."""
    return exploration.rate_vs_population(read_panel(spark, folder))


def population_trend_band(spark: SparkSession, folder: str) -> DataFrame:
    """Evaluate the regression of country population on rate at 80 points, with its 95% confidence band."""
    return exploration.population_trend_band(read_panel(spark, folder))


def rate_vs_wealth(spark: SparkSession, folder: str) -> DataFrame:
    """Rank countries by GDP per capita, descending, with their rate, the fitted trend and an outlier flag."""
    return exploration.rate_vs_wealth(read_panel(spark, folder))


def wealth_trend_band(spark: SparkSession, folder: str) -> DataFrame:
    """Evaluate the regression of country rate on GDP per capita at 80 points, with its 95% confidence band."""
    return exploration.wealth_trend_band(read_panel(spark, folder))


def age_standardised_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Compute age-standardised rates by country and year, using one standard population for comparability."""
    return comparisons.age_standardised_rates(read_panel(spark, folder))


def standardised_country_ratios(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each country's ratio of observed to expected cases, standardised by year, sex and age."""
    return comparisons.standardised_ratios(read_panel(spark, folder))


def rate_turning_points(spark: SparkSession, folder: str) -> DataFrame:
    """Return the year each country's rate peaked, with the trend slopes before and after it."""
    return comparisons.peak_year_trends(read_panel(spark, folder))


def sex_ratio_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the male-to-female rate ratio for each country."""
    return comparisons.sex_ratios(read_panel(spark, folder))
