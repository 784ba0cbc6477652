"""Reporting jobs that build a directory of result tables from raw CSV."""

from collections.abc import Callable, Collection
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelrates.models.forest import ForestSettings
from panelrates.operators import profiling
from panelrates.operators.distributions import histogram
from panelrates.plans import exploration
from panelrates.plans.ingest import load_deliveries, load_or_reuse_panel
from panelrates.plans.studies import compare_rate_models, training_penalty_curve
from panelrates.runtime import run_concurrently
from panelrates.sources.store import stored_table, write_tables
from panelrates.sources.tables import DELIVERY_FIELDS, TEXT_FIELDS

# Totals pre-aggregated by country, year, sex and age. All rate tables are derived from this table.
SUMMARY_TABLE = "summary"

TableBuilders = dict[str, Callable[[], DataFrame]]


def _chart_table_builders(
    panel: DataFrame, summary: DataFrame, patterns: DataFrame
) -> TableBuilders:
    """Return builders for the profile, histogram, box plot and scatter plot tables shared by both jobs."""
    delivery_df = panel.select(*DELIVERY_FIELDS)
    return {
        "table_profile": partial(profiling.table_profile, delivery_df),
        "distinct_counts": partial(profiling.distinct_counts, delivery_df),
        "missing_fraction": partial(profiling.missing_fraction, delivery_df),
        "rate_histogram": partial(histogram, panel, "rate"),
        "coverage_by_year": partial(exploration.coverage_by_year, summary),
        "continent_rate_spread": partial(
            exploration.continent_rate_spread, summary, patterns
        ),
        "year_rate_spread": partial(exploration.year_rate_spread, summary),
        "age_rate_spread": partial(exploration.age_rate_spread, summary),
        "cases_vs_wealth": partial(exploration.cases_vs_wealth, summary, patterns),
        "rate_vs_wealth": partial(exploration.rate_vs_wealth, summary),
        "wealth_trend_band": partial(exploration.wealth_trend_band, summary),
        "rate_vs_population": partial(exploration.rate_vs_population, summary),
        "population_trend_band": partial(exploration.population_trend_band, summary),
    }


def exploration_report(lines: DataFrame, patterns: DataFrame, output: str) -> DataFrame:
    """Write the tables for all exploratory charts and return the rate breakdowns."""
    panel = load_deliveries(lines, output)
    summary = stored_table(lines.sparkSession, output, SUMMARY_TABLE).write(
        exploration.summarise(panel)
    )
    builders = {
        "rate_breakdowns": partial(exploration.rate_breakdowns, summary, patterns),
        "coverage_by_country": partial(exploration.row_counts, summary, "country"),
    }
    return write_tables(
        lines.sparkSession,
        output,
        builders | _chart_table_builders(panel, summary, patterns),
    )["rate_breakdowns"]


def _all_table_builders(
    panel: DataFrame, patterns: DataFrame, output: str, settings: ForestSettings
) -> TableBuilders:
    """Return builders for all result tables. The studies come first because they take longest to run."""
    table = stored_table(panel.sparkSession, output, SUMMARY_TABLE)
    summary = (
        table.read_latest()
        if table.n_finished()
        else table.write(exploration.summarise(panel))
    )
    return {
        "rate_prediction_study": partial(
            compare_rate_models, panel, patterns, output, settings=settings
        ),
        "penalty_sweep_study": partial(training_penalty_curve, panel),
        "category_levels": partial(profiling.category_levels, panel, TEXT_FIELDS),
        "least_covered_countries": partial(
            exploration.least_covered_countries, summary
        ),
        "top_countries_by_rate": partial(exploration.top_countries_by_rate, summary),
        "high_rate_country_years": partial(
            exploration.high_rate_country_years, summary
        ),
        "rate_by_continent": partial(exploration.rate_by_continent, summary, patterns),
        "mean_cases_by_continent": partial(
            exploration.mean_cases_by_continent, summary, patterns
        ),
        "rate_by_year": partial(exploration.rate_by_year, summary),
        "rate_by_age": partial(exploration.rate_by_age, summary),
        "rate_by_sex": partial(exploration.rate_by_sex, summary),
        "rate_by_year_sex": partial(exploration.rates_by, summary, "year", "sex"),
    } | _chart_table_builders(panel, summary, patterns)


def full_analysis(
    lines: DataFrame,
    patterns: DataFrame,
    output: str,
    only: Collection[str] | None = None,
    settings: ForestSettings = ForestSettings(),
) -> DataFrame:
    """Write all 25 result tables, or those listed in ``only``, and return their row counts.

    Tables already committed in ``output`` are reused, including the ingested panel. Call again to resume an
    interrupted run. New input requires a new output directory.
    """
    spark = lines.sparkSession
    get_table = partial(stored_table, spark, output)
    builders = _all_table_builders(
        load_or_reuse_panel(lines, output), patterns, output, settings
    )
    table_names = list(builders if only is None else only)
    write_tables(
        spark,
        output,
        {
            name: builders[name]
            for name in table_names
            if not get_table(name).n_finished()
        },
    )

    def count_rows(name: str) -> DataFrame:
        return (
            get_table(name)
            .read_latest()
            .agg(F.lit(name).alias("result"), F.count("*").alias("n_rows"))
        )

    return reduce(
        DataFrame.union,
        run_concurrently(spark, (partial(count_rows, name) for name in table_names)),
    )
