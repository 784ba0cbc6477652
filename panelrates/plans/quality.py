"""Data quality checks for rows and country names that would distort rates or be excluded from the models."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelrates.functions.columns import all_not_null
from panelrates.functions.levels import level_position
from panelrates.functions.rates import rate_from_counts
from panelrates.operators.patterns import match_names
from panelrates.panel import AGE_BANDS, AGE_CODES, PANEL_KEYS, SEXES, with_age_bands
from panelrates.runtime import materialize

# Published rates have two decimal places, so rounding errors of up to 0.005 are expected.
RATE_TOLERANCE = 0.006


def quality_audit(panel: DataFrame, by: str = "country") -> DataFrame:
    """Count total rows and violations of each quality check per group. A row can fail multiple checks."""
    population = F.col("population")
    violations = {
        "n_missing_key": ~all_not_null(*PANEL_KEYS),
        "n_missing_measure": ~all_not_null("cases", "population", "rate"),
        "n_negative": F.least("cases", "population", "rate") < 0,
        "n_zero_population": population == 0,
        "n_unknown_age": ~F.col("age").isin(*AGE_BANDS, *AGE_CODES),
        "n_rate_mismatch": (population > 0)
        & (F.abs(F.col("rate") - rate_from_counts()) > RATE_TOLERANCE),
    }
    violation_counts = (
        F.count_if(condition).alias(name) for name, condition in violations.items()
    )
    return panel.groupBy(by).agg(F.count("*").alias("n"), *violation_counts)


def find_duplicate_cells(panel: DataFrame) -> DataFrame:
    """Find duplicate panel keys and count the distinct (cases, population) pairs for each."""
    first_id_col = "first_row_id"
    last_id_col = "last_row_id"
    versions = (
        panel.filter(all_not_null(*PANEL_KEYS))
        .groupBy(*PANEL_KEYS, "cases", "population")
        .agg(
            F.count("*").alias("n_rows"),
            F.min("row_id").alias(first_id_col),
            F.max("row_id").alias(last_id_col),
        )
    )
    cells = versions.groupBy(*PANEL_KEYS).agg(
        F.sum("n_rows").alias("n_rows"),
        F.count("*").alias("n_versions"),
        F.min(first_id_col).alias(first_id_col),
        F.max(last_id_col).alias(last_id_col),
    )
    return cells.filter(F.col("n_rows") > 1)


def incomplete_area_years(panel: DataFrame) -> DataFrame:
    """Find area-years with missing counts for any (sex, age band) cell, which biases their pooled rates."""
    cell_index = (
        (level_position("sex", SEXES) - 1) * len(AGE_BANDS)
        + level_position("age", AGE_BANDS)
        - 1
    )
    # Count distinct cells with a bitmask to avoid a second shuffle.
    cell_mask = F.when(
        all_not_null("cases", "population"), F.pow(2, cell_index).cast("long")
    )
    n_cells = F.coalesce(F.bit_count(F.bit_or(cell_mask)), F.lit(0))
    df = with_age_bands(panel).filter(all_not_null("area_id", "year"))
    area_years = df.groupBy("area_id", "year").agg(
        (len(SEXES) * len(AGE_BANDS) - n_cells).alias("n_missing_cells")
    )
    return area_years.filter(F.col("n_missing_cells") > 0)


def unresolved_country_names(panel: DataFrame, patterns: DataFrame) -> DataFrame:
    """Find country names that do not map to a continent, with the reason and affected row count."""
    country_counts = (
        panel.filter(all_not_null("country"))
        .groupBy("country")
        .agg(F.count("*").alias("n_rows"))
    )
    # Materialize first to block predicate pushdown, which would evaluate every pattern against every input row.
    matches = match_names(materialize(country_counts), "country", patterns, "continent")
    n_matches = F.col("n_matches")
    reason = (
        F.when(n_matches == 0, "unmatched")
        .when(n_matches > 1, "ambiguous")
        .otherwise("no_continent")
    )
    return matches.filter(F.col("continent").isNull()).select(
        "country", reason.alias("problem"), n_matches, "n_rows"
    )
