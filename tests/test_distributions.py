"""Tests for quantiles, box plots, histograms and sketch-based approximations."""

import numpy as np
import pytest

from panelrates.operators import quantiles
from panelrates.operators.associations import category_associations
from panelrates.operators.distributions import (
    box_outliers,
    box_stats,
    histogram,
    summary_box_stats,
)
from panelrates.operators.profiling import missing_fraction
from panelrates.operators.quantiles import exact_quantiles, value_counts
from panelrates.queries import profiling
from panelrates.runtime import create_dataframe
from tests.brute_force import query_duckdb
from tests.comparing import assert_rows


@pytest.mark.parametrize("values_in_memory", [0, 10**6])
def test_in_memory_and_sliced_quantiles_match_numpy(
    spark, monkeypatch, values_in_memory
):
    monkeypatch.setattr(quantiles, "VALUES_PER_SLICE", 100)
    monkeypatch.setattr(quantiles, "MAX_VALUES_IN_MEMORY", values_in_memory)
    rng = np.random.default_rng(3)
    groups = {
        "continuous": rng.lognormal(size=3_001),
        "mostly zero": np.maximum(rng.integers(-60, 40, size=1_000), 0) / 4,
        "single": np.array([7.0]),
        None: np.array([-1.0, 1.0]),
    }
    rows = [(group, value) for group, values in groups.items() for value in values] + [
        ("no values", None)
    ]
    probabilities = [0, 0.001, 0.125, 0.25, 0.5, 0.6667, 0.75, 1]
    counts_df = value_counts(
        create_dataframe(spark, rows, "g string, x double"), "x", ["g"]
    )
    actual = dict(exact_quantiles(counts_df, probabilities, ["g"]).drop("n").collect())
    assert actual == {
        group: pytest.approx(np.quantile(values, probabilities))
        for group, values in groups.items()
    }


def test_quantiles_interpolate_across_slice_boundaries(spark, monkeypatch):
    monkeypatch.setattr(quantiles, "VALUES_PER_SLICE", 1)
    monkeypatch.setattr(quantiles, "MAX_VALUES_IN_MEMORY", 0)
    actual = (
        exact_quantiles(value_counts(spark.range(8), "id"), [0.25, 0.5, 0.75])
        .first()
        .quantiles
    )
    assert actual == [1.75, 3.5, 5.25]


def test_box_plot_stats_and_outliers(spark):
    df = create_dataframe(
        spark, [("g", x) for x in (1, 2, 3, 4, 5, 100, None)], "g string, x int"
    )
    for summarise in (box_stats, summary_box_stats):
        assert_rows(summarise(df, "x", ["g"]), [("g", 6, 2.25, 3.5, 4.75, 1.0, 5.0, 1)])
    assert_rows(box_outliers(df, "x", ["g"]), [("g", 100, -1.5, 8.5)])


@pytest.mark.parametrize(
    ("values", "expected"),
    [
        (
            [0.0, 0.5, 0.6, 1.5, 3.0],
            [(0, -0.5, 0.5, 2), (1, 0.5, 1.5, 2), (2, 1.5, 2.5, 0), (3, 2.5, 3.5, 1)],
        ),
        ([0.5, 1.5, 3.5], [(0, 0.5, 1.5, 2), (1, 1.5, 2.5, 0), (2, 2.5, 3.5, 1)]),
        ([2.0, 2.0, None], [(0, 2.0, 2.0, 2)]),
        ([None], []),
    ],
)
def test_histogram(spark, values, expected):
    assert_rows(
        histogram(
            create_dataframe(spark, [(x,) for x in values], "x double"), "x", bins=4
        ),
        expected,
    )


def test_nan_counts_as_missing(spark):
    df = create_dataframe(spark, [(1.0,), (0.0,), (float("nan"),), (None,)], "x double")
    assert_rows(missing_fraction(df), [("x", 2, 0.5)])


def test_associations_for_independent_and_identical_categories(spark):
    df = spark.range(105).selectExpr(
        "id % 3 AS a", "id % 5 AS b", "id % 3 + 1 AS c", "0 AS d"
    )
    actual_df = category_associations(df, ["a", "b", "c", "d"]).filter("column_a = 'a'")
    assert_rows(
        actual_df,
        [
            ("a", "b", 105, 0.0, 0.0),
            ("a", "c", 105, 210.0, 1.0),
            ("a", "d", 105, None, None),
        ],
    )


@pytest.fixture(params=["sample_folder", "awkward_folder"])
def folder(request):
    return request.getfixturevalue(request.param)


def _panel_by_year(folder):
    panel_pdf = query_duckdb(folder, "SELECT * FROM mortality_panel")
    return {
        year or None: year_pdf
        for year, year_pdf in panel_pdf.groupby(panel_pdf.year.fillna(0))
    }


def test_approximate_quartiles_are_within_rank_tolerance(spark, folder):
    panel_by_year = _panel_by_year(folder)
    actual = profiling.approx_box_stats(spark, folder).collect()
    assert {row.year for row in actual} == set(panel_by_year)
    for row in actual:
        rates = panel_by_year[row.year].rate.dropna()
        assert (row.n, row.min_rate, row.max_rate) == (
            len(rates),
            rates.min(),
            rates.max(),
        )
        tolerance = 0.001 * row.n + 1
        for p, estimate in ((0.25, row.q1), (0.5, row["median"]), (0.75, row.q3)):
            assert (
                (rates < estimate).sum() - tolerance
                <= p * row.n
                <= (rates <= estimate).sum() + tolerance
            )


def test_approximate_distinct_counts_are_within_tolerance(spark, folder):
    panel_by_year = _panel_by_year(folder)
    actual = profiling.approx_distinct_counts(spark, folder).collect()
    assert len(actual) == 5 * len(panel_by_year)
    for row in actual:
        values = panel_by_year[row.year][row.column_name]
        assert row.n_values == values.count()
        assert (
            abs(row.approx_distinct - values.nunique()) <= 0.05 * values.nunique() + 2
        )
