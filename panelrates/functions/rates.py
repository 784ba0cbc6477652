"""Expressions for rates per 100,000 people and the log transform used to model them."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from panelrates.functions.columns import (
    ColumnOrName,
    all_not_null,
    as_column,
    as_double,
)

RATE_MULTIPLIER = 100_000


def rate_from_counts(
    cases: ColumnOrName = "cases", population: ColumnOrName = "population"
) -> Column:
    """Compute cases per 100,000 people, returning null when the population is 0."""
    return F.try_divide(as_double(cases) * RATE_MULTIPLIER, as_double(population))


def implied_cases(
    rate: ColumnOrName = "rate", population: ColumnOrName = "population"
) -> Column:
    """Compute the case count implied by a rate and a population."""
    return as_double(rate) * as_double(population) / RATE_MULTIPLIER


def sum_complete_pairs(
    cases: ColumnOrName = "cases", population: ColumnOrName = "population"
) -> tuple[Column, Column]:
    """Sum cases and population over the rows where both are non-null."""
    is_complete = all_not_null(cases, population)
    return F.sum(F.when(is_complete, as_column(cases))), F.sum(
        F.when(is_complete, as_column(population))
    )


def pooled_rate(
    cases: ColumnOrName = "cases",
    population: ColumnOrName = "population",
    skip_missing: bool = True,
) -> Column:
    """Aggregate to total cases per 100,000 of total population. This is not the mean of the per-row rates.

    Rows with a null in either count are skipped. With ``skip_missing=False``, any such row makes the result null.
    """
    rate = rate_from_counts(
        *sum_complete_pairs(as_double(cases), as_double(population))
    )
    return (
        rate
        if skip_missing
        else F.when(F.bool_and(all_not_null(cases, population)), rate)
    )


def pooled_rate_aggregates() -> list[Column]:
    """Return aggregate expressions for total ``cases``, total ``population`` and the pooled ``rate``."""
    cases, population = sum_complete_pairs()
    rate = rate_from_counts(cases, population)
    return [cases.alias("cases"), population.alias("population"), rate.alias("rate")]


def to_log_scale(rate: ColumnOrName = "rate") -> Column:
    """Apply ln(1 + rate) to reduce skew while preserving zeros. The result is null unless rate > -1."""
    return F.log1p(rate)


def to_rate_scale(log_rate: ColumnOrName, corrected: bool = True) -> Column:
    """Back-transform a log-scale value to a rate.

    The exact inverse is e^x - 1. ``corrected=False`` returns the commonly reported e^x, which is higher by 1.
    """
    return F.expm1(log_rate) if corrected else F.exp(log_rate)
