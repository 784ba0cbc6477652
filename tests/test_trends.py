"""Tests for linear trends, confidence bands and robust (Huber) regression."""

import numpy as np
import pytest

from panelrates.functions.statistics import student_t_critical
from panelrates.operators.trends import linear_trends, robust_trend, trend_band
from panelrates.queries import exploration, exploration_sql, models
from panelrates.runtime import create_dataframe
from tests.brute_force import fit_huber_line, query_duckdb
from tests.comparing import assert_rows


def _make_points_df(spark, points):
    return create_dataframe(spark, points, "x double, y double")


def test_trend_and_band_match_known_values(spark):
    df = _make_points_df(
        spark, [(1, 2), (2, 4), (3, 5), (4, 4), (5, 5), (9, None), (None, 9)]
    )
    assert_rows(
        linear_trends(df, "x", "y").select("n", "slope", "intercept"), [(5, 0.6, 2.2)]
    )
    midpoint_df = trend_band(df, "x", "y", points=3).filter("point = 1")
    assert_rows(midpoint_df, [(1, 3.0, 4.0, 4 - 1.272979, 4 + 1.272979)], absolute=1e-6)


def test_trend_band_has_null_bounds_for_two_points_and_is_empty_for_constant_x(spark):
    two_point_df = trend_band(
        _make_points_df(spark, [(0, 1), (1, 3)]), "x", "y", points=2
    )
    assert_rows(two_point_df, [(0, 0.0, 1.0, None, None), (1, 1.0, 3.0, None, None)])
    constant_x_df = trend_band(
        _make_points_df(spark, [(0.1, 1), (0.1, 3), (0.1, 4)]), "x", "y"
    )
    assert_rows(constant_x_df, [])
    assert constant_x_df.dtypes == two_point_df.dtypes


@pytest.mark.parametrize("tables", ["sample_folder", "awkward_folder"])
@pytest.mark.parametrize(
    ("query", "points"),
    [
        (
            exploration.wealth_trend_band,
            f"SELECT gdp, rate FROM ({exploration_sql.RATE_VS_WEALTH})",
        ),
        (
            exploration.population_trend_band,
            f"SELECT rate, pop FROM ({exploration_sql.RATE_VS_POPULATION})",
        ),
    ],
    ids=["wealth", "population"],
)
def test_country_confidence_bands_match_coefficient_covariance(
    spark, request, tables, query, points
):
    folder = request.getfixturevalue(tables)
    x, y = query_duckdb(folder, points).dropna().to_numpy().T
    coefficients, covariance = np.polyfit(x, y, 1, cov=True)
    grid = np.linspace(x.min(), x.max(), 80)
    design = np.vander(grid, 2)
    fitted = np.polyval(coefficients, grid)
    margin = student_t_critical(0.95, len(x) - 2) * np.sqrt(
        np.sum(design @ covariance * design, axis=1)
    )
    assert_rows(
        query(spark, folder),
        zip(range(80), grid, fitted, fitted - margin, fitted + margin),
    )


@pytest.mark.parametrize("tables", ["small_folder", "awkward_folder"])
def test_robust_trend_minimizes_huber_loss(spark, request, tables):
    folder = request.getfixturevalue(tables)
    x, y = (
        query_duckdb(folder, "SELECT gdp_per_capita::DOUBLE, rate FROM mortality_panel")
        .dropna()
        .to_numpy()
        .T
    )
    assert_rows(
        models.robust_wealth_trend(spark, folder), [fit_huber_line(x, y)], absolute=0
    )


@pytest.mark.parametrize("seed", range(4))
def test_robust_trend_handles_small_heavy_tailed_samples(spark, seed):
    x, y = np.random.default_rng(seed).standard_cauchy((2, 12))
    assert_rows(
        robust_trend(_make_points_df(spark, zip(x, y)), "x", "y"),
        [fit_huber_line(x, y)],
    )


def test_robust_trend_handles_perfect_fit_and_constant_x(spark):
    linear_df = _make_points_df(spark, [(x, 0.1 + 0.7 * x) for x in range(9)])
    assert_rows(robust_trend(linear_df, "x", "y"), [(9, 0.1, 0.7, 0.0, 0.1, 0.7)])
    assert_rows(
        robust_trend(_make_points_df(spark, [(1, 1), (1, 2)]), "x", "y"),
        [(2, None, None, None, None, None)],
    )
