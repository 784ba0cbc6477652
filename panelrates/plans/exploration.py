"""Rate aggregations by country, continent, year, age and sex for the exploratory charts.

Each analysis aggregates the panel once, then operates on a summary whose size is bounded by the number of countries,
years and age bands. Strings are not normalized, nulls form their own group, and cells are not deduplicated.

Each analysis also accepts the output of ``summarise`` instead of the panel, so several can share a single scan.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelrates.functions.columns import as_double, alias_columns, explode_records
from panelrates.functions.levels import level_position
from panelrates.functions.rates import (
    sum_complete_pairs,
    pooled_rate,
    pooled_rate_aggregates,
)
from panelrates.functions.statistics import round_half_even
from panelrates.operators.distributions import summary_box_outliers, summary_box_stats
from panelrates.operators.patterns import match_names
from panelrates.operators.ranking import rank_levels, top_n
from panelrates.operators.trends import trend_band, with_fitted_line
from panelrates.panel import AGE_BANDS, with_age_bands, with_continent
from panelrates.runtime import materialize

# Columns that need unweighted sums and means in addition to pooled rates.
_MEAN_COLUMNS = ("cases", "population", "rate", "gdp_per_capita")


def summarise(panel: DataFrame) -> DataFrame:
    """Pre-aggregate the panel by country, year, sex and age, with the sums and counts this module needs."""
    aggregates = {"n_summarised": F.count("*")} | dict(
        zip(("cases", "population"), sum_complete_pairs())
    )
    for column in _MEAN_COLUMNS:
        aggregates |= {
            f"{column}_total": F.sum(column),
            f"{column}_count": F.count(column),
        }
    return panel.groupBy("country", "year", "sex", "age").agg(
        *alias_columns(aggregates)
    )


def _is_summary(panel: DataFrame) -> bool:
    return "n_summarised" in panel.columns


def _count(panel: DataFrame, column: str | None = None) -> Column:
    if _is_summary(panel):
        return F.sum(f"{column}_count" if column else "n_summarised")
    return F.count(column or "*")


def _summand(panel: DataFrame, column: str) -> Column:
    return F.col(f"{column}_total" if _is_summary(panel) else column)


def _mean(panel: DataFrame, column: str) -> Column:
    return F.try_divide(
        F.sum(as_double(_summand(panel, column))), _count(panel, column)
    )


def _exceeds_any(**thresholds: float) -> Column:
    """Return a non-null boolean that is true if any named column exceeds its threshold."""
    return F.greatest(
        F.lit(False),
        *(F.col(column) > threshold for column, threshold in thresholds.items()),
    )


def _add_continent(countries: DataFrame, patterns: DataFrame) -> DataFrame:
    return match_names(countries, "country", patterns, "continent")


def rates_by(panel: DataFrame, *by: str) -> DataFrame:
    """Compute the pooled ``rate`` per group."""
    return panel.groupBy(*by).agg(pooled_rate().alias("rate"))


def top_countries_by_rate(panel: DataFrame, n: int = 25) -> DataFrame:
    """Return the top ``n`` countries by pooled rate across all years, including ties."""
    return top_n(rates_by(panel, "country"), "rate", n)


def country_mean_rate(panel: DataFrame, countries: Sequence[str]) -> DataFrame:
    """Compute the unweighted mean published rate for each of the given countries."""
    mean_rate = _mean(panel, "rate")
    return (
        panel.filter(F.col("country").isin(*countries))
        .groupBy("country")
        .agg(
            _count(panel, "rate").alias("n"),
            mean_rate.alias("mean_rate"),
            round_half_even(mean_rate).cast("long").alias("rounded_rate"),
        )
    )


def row_counts(panel: DataFrame, by: str) -> DataFrame:
    """Count the observations per group as ``n``."""
    return panel.groupBy(by).agg(_count(panel).alias("n"))


def coverage_by_year(panel: DataFrame) -> DataFrame:
    """Count the observations per year and flag the years with the lowest count."""
    has_year = F.col("year").isNotNull()
    min_count = F.min(F.when(has_year, F.col("n"))).over(Window.partitionBy())
    return row_counts(panel, "year").withColumn(
        "is_thinnest", has_year & (F.col("n") == min_count)
    )


def least_covered_countries(panel: DataFrame, n: int = 10) -> DataFrame:
    """Return the ``n`` countries with the fewest observations, including ties."""
    return top_n(row_counts(panel, "country"), "n", n, largest=False)


def rate_by_continent(panel: DataFrame, patterns: DataFrame) -> DataFrame:
    """Rank continents by pooled rate, ascending."""
    cases, population = sum_complete_pairs(as_double("cases"), as_double("population"))
    country_totals = panel.groupBy("country").agg(
        cases.alias("cases"), population.alias("population")
    )
    return rank_levels(
        rates_by(_add_continent(country_totals, patterns), "continent"),
        "continent",
        "rate",
    )


def mean_cases_by_continent(panel: DataFrame, patterns: DataFrame) -> DataFrame:
    """Rank continents by mean case count per observation, ascending."""
    country_totals = panel.groupBy("country").agg(
        F.sum(as_double(_summand(panel, "cases"))).alias("total"),
        _count(panel, "cases").alias("n"),
    )
    mean_cases = F.try_divide(F.sum("total"), F.sum("n"))
    continent_means = (
        _add_continent(country_totals, patterns)
        .groupBy("continent")
        .agg(mean_cases.alias("mean_cases"))
    )
    return rank_levels(continent_means, "continent", "mean_cases")


def rate_by_year(panel: DataFrame) -> DataFrame:
    """Compute the pooled rate and its underlying totals per year."""
    return panel.groupBy("year").agg(*pooled_rate_aggregates())


def rate_by_age(panel: DataFrame) -> DataFrame:
    """Rank age bands by pooled rate, ascending."""
    return rank_levels(rates_by(with_age_bands(panel), "age"), "age", "rate")


def rate_by_sex(panel: DataFrame) -> DataFrame:
    """Compute the pooled rate by sex, ranked in ascending order."""
    return rank_levels(rates_by(panel, "sex"), "sex", "rate")


def high_rate_country_years(panel: DataFrame, rate_limit: float = 48) -> DataFrame:
    """Return the country-years whose pooled rate exceeds ``rate_limit``."""
    return (
        panel.groupBy("country", "year")
        .agg(*pooled_rate_aggregates())
        .filter(F.col("rate") > rate_limit)
    )


def _continent_points(panel: DataFrame, patterns: DataFrame) -> DataFrame:
    return _add_continent(
        panel.groupBy("country").agg(_mean(panel, "rate").alias("rate")), patterns
    )


def continent_rate_spread(panel: DataFrame, patterns: DataFrame) -> DataFrame:
    """Compute box plot statistics of country-level mean published rates per continent."""
    return summary_box_stats(_continent_points(panel, patterns), "rate", ["continent"])


def year_rate_spread(panel: DataFrame) -> DataFrame:
    """Compute box plot statistics of country-level pooled rates per year."""
    return summary_box_stats(rates_by(panel, "year", "country"), "rate", ["year"])


def age_rate_spread(panel: DataFrame) -> DataFrame:
    """Compute box plot statistics of country-level pooled rates per age band. ``position`` gives the age order."""
    box_stats = summary_box_stats(
        rates_by(with_age_bands(panel), "age", "country"), "rate", ["age"]
    )
    return box_stats.select(
        "age",
        level_position("age", AGE_BANDS).alias("position"),
        *box_stats.columns[1:],
    )


def spread_outlier_countries(panel: DataFrame, patterns: DataFrame) -> DataFrame:
    """Return the outlier countries in the continent, year and age box plots. ``side`` is 'low' or 'high'."""
    summary = panel if _is_summary(panel) else materialize(summarise(panel))
    points_by_chart = {
        "continent": _continent_points(summary, patterns),
        "year": rates_by(summary, "year", "country"),
        "age": rates_by(with_age_bands(summary), "age", "country"),
    }
    chart_dfs = (
        df.select(
            F.lit(chart).alias("chart"),
            F.col(chart).cast("string").alias("level"),
            "country",
            "rate",
        )
        for chart, df in points_by_chart.items()
    )
    outliers = summary_box_outliers(
        reduce(DataFrame.union, chart_dfs), "rate", ["chart", "level"]
    )
    return outliers.withColumn(
        "side", F.when(F.col("rate") < F.col("lower_fence"), "low").otherwise("high")
    )


def cases_vs_wealth(
    panel: DataFrame, patterns: DataFrame, cases_limit: float = 2_000
) -> DataFrame:
    """Compute mean cases and mean GDP per capita by country, flagging mean cases above ``cases_limit``."""
    country_means = panel.groupBy("country").agg(
        _mean(panel, "cases").alias("mean_cases"),
        _mean(panel, "gdp_per_capita").alias("mean_gdp"),
    )
    return _add_continent(country_means, patterns).select(
        "country",
        "continent",
        "mean_cases",
        "mean_gdp",
        _exceeds_any(mean_cases=cases_limit).alias("flagged"),
    )


def _population_points(panel: DataFrame) -> DataFrame:
    yearly = panel.groupBy("country", "year").agg(
        pooled_rate().alias("rate"), _mean(panel, "population").alias("pop")
    )
    return yearly.groupBy("country").agg(
        F.avg("rate").alias("rate"), F.sum("pop").alias("pop")
    )


def rate_vs_population(
    panel: DataFrame, rate_limit: float = 35, pop_limit: float = 400_000_000
) -> DataFrame:
    """Compute mean yearly rate and ``pop`` by country, regress ``pop`` on rate, and flag outliers.

    ``pop`` is the mean population per row, summed across years. It is a proxy for size, not the actual population.
    """
    points = with_fitted_line(_population_points(panel), x="rate", y="pop")
    return points.withColumn("flagged", _exceeds_any(rate=rate_limit, pop=pop_limit))


def population_trend_band(panel: DataFrame) -> DataFrame:
    """Compute the regression line and 95% confidence band for ``rate_vs_population``."""
    return trend_band(_population_points(panel), x="rate", y="pop")


def _wealth_points(panel: DataFrame) -> DataFrame:
    aggs = {
        "gdp": _mean(panel, "gdp_per_capita"),
        "rate": pooled_rate(),
        "pop": F.sum(_summand(panel, "population")),
    }
    return panel.groupBy("country").agg(*alias_columns(aggs))


def rate_vs_wealth(
    panel: DataFrame, gdp_limit: float = 64_000, rate_limit: float = 40
) -> DataFrame:
    """Regress country-level pooled rates on mean GDP per capita, flag outliers, and rank by ``gdp`` descending."""
    points = with_fitted_line(_wealth_points(panel), x="gdp", y="rate")
    flagged = points.withColumn("flagged", _exceeds_any(gdp=gdp_limit, rate=rate_limit))
    return rank_levels(flagged, "country", "gdp", descending=True)


def wealth_trend_band(panel: DataFrame) -> DataFrame:
    """Compute the regression line and 95% confidence band for ``rate_vs_wealth``."""
    return trend_band(_wealth_points(panel), x="gdp", y="rate")


def rate_breakdowns(
    panel: DataFrame, patterns: DataFrame, n_countries: int = 25
) -> DataFrame:
    """Return one table of row counts and pooled rates by continent, top country, year, age, sex and (year, sex)."""
    cases, population = sum_complete_pairs(as_double("cases"), as_double("population"))
    summary = (
        with_age_bands(panel)
        .groupBy("country", "year", "age", "sex")
        .agg(
            _count(panel).alias("n"),
            cases.alias("cases"),
            population.alias("population"),
        )
    )
    summary = with_continent(materialize(summary), patterns)
    grouping_sets = {
        column: (column, None)
        for column in ("continent", "country", "year", "age", "sex")
    }
    grouping_sets["year_sex"] = ("year", F.col("sex"))
    group_keys = explode_records(
        {
            "section": name,
            "level": F.col(level).cast("string"),
            "sublevel": F.lit(sublevel).cast("string"),
        }
        for name, (level, sublevel) in grouping_sets.items()
    )
    breakdowns = (
        summary.select(group_keys, "n", "cases", "population")
        .groupBy("section", "level", "sublevel")
        .agg(F.sum("n").alias("n"), pooled_rate().alias("rate"))
    )
    is_country = F.col("section") == "country"
    return breakdowns.filter(~is_country).union(
        top_n(breakdowns.filter(is_country), "rate", n_countries).drop("rank")
    )
