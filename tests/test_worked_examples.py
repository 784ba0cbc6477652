"""Query tests on small synthetic inputs with hand-calculated expected values."""

from math import e, log, sqrt

import numpy as np
import pytest

from panelrates.panel import AGE_BANDS, SEXES
from panelrates.queries import (
    areas,
    deliveries,
    exploration,
    models,
    predictions,
    profiling,
    rows,
)
from tests.awkward_tables import write_tables
from tests.comparing import assert_rows, physical_plan

PATTERNS = [
    {"pattern_id": 1, "pattern": "^a", "country_name": "Aland", "continent": "Asia"},
    {"pattern_id": 2, "pattern": "^b", "country_name": "Bland", "continent": "Europe"},
]
# With a population of 100,000, the rate equals the case count.
ROW_DEFAULTS = {
    "area_id": 1,
    "country": "A",
    "year": 2000,
    "sex": "male",
    "age": "1",
    "population": 100_000,
    "run_id": 1,
}


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a query on the given columns and rows; other columns get defaults or null."""

    def run_query(query, columns, values, table="mortality_panel"):
        overrides = (dict(zip(columns.split(), row)) for row in values)
        records = [
            ROW_DEFAULTS | {"row_id": row_id, "log_id": row_id} | row
            for row_id, row in enumerate(overrides, 1)
        ]
        return query(
            spark,
            write_tables(tmp_path, {table: records, "country_patterns": PATTERNS}),
        )

    return run_query


def test_standardised_country_ratios(run):
    # The overall rate is 2 for the youngest age band and 30 for the oldest.
    data = [
        ("A", "1", 1, 100_000),
        ("B", "1", 3, 100_000),
        ("A", "6", 30, 200_000),
        ("B", "6", 60, 100_000),
    ]
    ratios_df = run(
        exploration.standardised_country_ratios,
        "country age cases population",
        [*data, ("B", "6", -1, 5)],
    )
    assert_rows(ratios_df, [("A", 31, 62.0, 0.5), ("B", 63, 32.0, 63 / 32)])


def test_age_standardised_rates(run):
    constant_rate = [
        ("A", age, 7 * (i + 1), 100_000 * (i + 1)) for i, age in enumerate(AGE_BANDS)
    ]
    oldest_only = [("B", str(code), 600 * (code == 6), 100_000) for code in range(1, 7)]
    incomplete = [
        ("C", "1", 5, 100_000),
        ("C", "2", 1, 0),
        ("C", "unknown", 9, 9),
        ("D", "1", None, 9),
    ]
    rates_df = run(
        exploration.age_standardised_rates,
        "country age cases population",
        constant_rate + oldest_only + incomplete,
    )
    expected = [
        ("A", 6, 7.0, 7.0),
        ("B", 6, 100.0, 600 * 3.065 / 91.175),
        ("C", 1, 6.0, None),
    ]
    assert_rows(rates_df.drop("year"), expected)


def test_rate_turning_points(run):
    data = [
        ("A", 2000, 1),
        ("A", 2002, 5),
        ("A", 2003, 5),
        ("A", 2004, 2),
        ("B", 2000, 9),
        ("B", 2001, 8),
    ]
    points_df = run(exploration.rate_turning_points, "country year cases", data)
    assert_rows(
        points_df, [("A", 2002, 4, 5.0, 2.0, -1.5), ("B", 2000, 2, 9.0, None, -1.0)]
    )


def test_sex_ratio_by_country(run):
    data = [
        ("A", "male", 10),
        ("A", "MALE", 20),
        ("A", "Female", 5),
        ("B", "male", 4),
        ("B", "female", 0),
    ]
    ratios_df = run(exploration.sex_ratio_by_country, "country sex cases", data)
    assert_rows(ratios_df, [("A", 15.0, 5.0, 3.0), ("B", 4.0, 0.0, None)])


def test_spread_outlier_countries(run):
    # The quartiles are 11 and 13.
    data = [(f"A{rate}", rate, float(rate)) for rate in (1, 11, 12, 13, 17)]
    expected = [
        (*chart, country, rate, 8.0, 16.0, side)
        for chart in (("continent", "Asia"), ("year", "2000"), ("age", "5-14 years"))
        for country, rate, side in (("A1", 1.0, "low"), ("A17", 17.0, "high"))
    ]
    assert_rows(
        run(exploration.spread_outlier_countries, "country cases rate", data), expected
    )


def test_outlier_countries_match_box_plot_outlier_counts(spark, small_folder):
    expected = [
        (chart, row[chart] and str(row[chart]), row.n_outliers)
        for chart in ("continent", "year", "age")
        for row in getattr(exploration, f"{chart}_rate_spread")(spark, small_folder)
        .filter("n_outliers > 0")
        .collect()
    ]
    assert_rows(
        exploration.spread_outlier_countries(spark, small_folder)
        .groupBy("chart", "level")
        .count(),
        expected,
    )


def test_rate_vs_wealth_fitted_values(run):
    data = [("A", 1, 1), ("B", 2, 5), ("C", 3, 3), ("D", 5, None)]
    points_df = run(exploration.rate_vs_wealth, "country gdp_per_capita cases", data)
    assert_rows(
        points_df.select("country", "fitted"),
        [("A", 2.0), ("B", 3.0), ("C", 4.0), ("D", 6.0)],
    )


def test_rate_vs_population_fitted_values(run):
    data = [("A", 1, 100_000), ("B", 10, 500_000), ("C", 9, 300_000)]
    points_df = run(exploration.rate_vs_population, "country cases population", data)
    assert_rows(
        points_df.select("rate", "fitted"),
        [(1.0, 200_000.0), (2.0, 300_000.0), (3.0, 400_000.0)],
    )


def test_incomplete_area_years(run):
    complete = [(1, sex, age, 0) for sex in SEXES for age in AGE_BANDS]
    incomplete = [
        (2, "male", "1", 0),
        (2, "male", "5-14 years", 0),
        (2, "MALE", "2", 0),
        (2, "female", "1", None),
    ]
    assert_rows(
        run(
            profiling.incomplete_area_years,
            "area_id sex age cases",
            complete + incomplete,
        ),
        [(2, 2000, 11)],
    )


def test_feature_correlations_ignore_outlier_in_incomplete_pair(run):
    data = [(1, 0.1, 3.0), (2, 0.5, 2.0), (3, 0.3, 1.0), (10**15, None, 7.0)]
    result_df = run(profiling.feature_correlations, "cases hdi_for_year rate", data)
    actual = {row[:2]: row[2:] for row in result_df.collect()}
    corr_with_outlier = np.corrcoef([row[0] for row in data], [row[2] for row in data])[
        0, 1
    ]
    assert actual["cases", "hdi_for_year"] == pytest.approx((3, 0.5), abs=1e-12)
    assert actual["rate", "hdi_for_year"] == pytest.approx((3, -0.5), abs=1e-12)
    assert actual["cases", "rate"] == pytest.approx((4, corr_with_outlier), abs=1e-12)
    assert (actual["year", "cases"], actual["cases", "gdp_for_year"], len(actual)) == (
        (4, None),
        (0, None),
        21,
    )
    assert physical_plan(result_df.select("*")).count("FileScan") == 1


def test_target_transform_skewness(run):
    # The square roots are 0, 1 and 2. The untransformed rates deviate from their mean by -5/3, -2/3 and 7/3.
    result_df = run(
        profiling.target_transform_skewness,
        "rate",
        [(0.0,), (1.0,), (4.0,), (-1.0,), (None,)],
    )
    expected = [
        ("none", 3, 5 / 3, sqrt(26 / 9), 70 / 27 / (26 / 9) ** 1.5, False),
        ("square_root", 3, 1.0, sqrt(2 / 3), 0.0, True),
    ]
    assert_rows(result_df.filter("transform IN ('none', 'square_root')"), expected)


def test_panel_quality_audit(run):
    valid_rows = [("1", 1, 300_000, 0.33)]
    invalid_rows = [
        (None, None, 0, 0.0),
        ("7", -1, 100_000, -1.0),
        ("75+ Years", 1, 100_000, 1.01),
        ("6", 0, 0, 5.0),
    ]
    audit_df = run(
        profiling.panel_quality_audit,
        "age cases population rate",
        valid_rows + invalid_rows,
    )
    assert_rows(audit_df, [("A", 5, 1, 1, 1, 2, 2, 1)])


def test_panel_grain_check(run):
    data = [(1, 5), (2, 5), (1, 5), (1, None), (None, 5), (None, 5)]
    assert_rows(
        run(profiling.panel_grain_check, "area_id cases", data),
        [(1, 2000, "male", "1", 3, 2, 1, 4)],
    )


def test_csv_type_inference(run):
    csv_lines = [
        "h" + ",h" * 11,
        '1,1,1,1,"1",NA' + "," * 6,
        '-2,2.5,2147483648,"1,000",x,' + "," * 6,
        "x,x",
        "",
    ]
    data = [("f.csv", line_no, line) for line_no, line in enumerate(csv_lines, 1)]
    types_df = run(
        deliveries.csv_type_inference,
        "file_name line_no line_text",
        data,
        "panel_csv_lines",
    )
    populated_cols = [
        (i, 2, 0, dtype)
        for i, dtype in enumerate(["integer", "double", "double", "text", "text"], 1)
    ]
    assert_rows(
        types_df.drop("file_name"),
        populated_cols + [(i, 0, 2, "unknown") for i in range(6, 13)],
    )


def test_clean_panel(run):
    data = [
        ("a", " Male", "1", 1),
        ("Z", "male", "5-14 Years ", 2),
        ("B", "male", "1", -1),
        ("B", "x", "1", None),
    ]
    cleaned_df = run(rows.clean_panel, "country sex age cases", data).select(
        "country", "sex", "age", "rate", "status"
    )
    expected = [
        ("Aland", "male", "5-14 years", None, "superseded"),
        ("Z", "male", "5-14 years", 2.0, "kept"),
        ("Bland", "male", "5-14 years", None, "bad_counts"),
        ("Bland", "x", "5-14 years", None, "bad_key"),
    ]
    assert_rows(cleaned_df, expected)


def test_fill_hdi_gaps(run):
    reported = [(1, 2000, 0.1), (1, 2000, 0.3), (1, 2010, 0.7), (None, 2000, 0.9)]
    gaps = {
        (1, 2000): (0.2, "same_year"),
        (1, 2002): (0.3, "interpolated"),
        (1, 1990): (0.2, "nearest"),
        (1, 2016): (0.7, "nearest"),
        (1, None): (None, "missing"),
        (2, 2000): (None, "missing"),
        (None, 2000): (None, "missing"),
    }
    filled_df = run(rows.fill_hdi_gaps, "area_id year hdi_for_year", [*reported, *gaps])
    assert_rows(
        filled_df.drop("row_id"),
        [(*row, "reported") for row in reported] + [(*k, *v) for k, v in gaps.items()],
    )


def test_three_rates_by_area(run):
    data = [
        (2000, 1, 100_000, 1.0),
        (2000, 15, 300_000, 5.0),
        (2001, 12, 100_000, 12.0),
    ]
    assert_rows(
        run(areas.three_rates_by_area, "year cases population rate", data),
        [(1, 5.6, 6.0, 8.0)],
    )


def test_shrunken_area_effects(run):
    effects_df = run(
        areas.shrunken_area_effects,
        "area_id rate",
        [(1, 0.0), (1, 0.0), (2, e**3 - 1), (2, -1.0)],
    )
    assert_rows(effects_df, [(1, 2, 1.0, -2 / 7), (2, 1, 1.0, 2 / 6)])


MODEL_COLUMNS = "country sex age gdp_per_capita rate"
MODEL_ROWS = [
    ("a", "male", "2", 5, e**4 - 1),
    ("B", "male", "1", 6, e - 1),
    ("A", "male", "0", 7, 0.0),
    ("on no continent", "female", "3", 8, 1.0),
]


def test_design_matrix(run):
    # Columns: intercept, Europe, population, B, a, year, the second age band, age '0', GDP per capita.
    expected = [
        (1, 4.0, 9, None, 1e5, 4, None, 2000.0, 6, 5.0),
        (2, 1.0, 9, 1, 1e5, 3, None, 2000.0, None, 6.0),
        (3, 0.0, 9, None, 1e5, None, None, 2000.0, 7, 7.0),
    ]
    assert_rows(run(models.design_matrix, MODEL_COLUMNS, MODEL_ROWS), expected)


def test_target_order_encode(run):
    expected = {
        "continent": [("Europe", 1, 1.0), ("Asia", 2, 2.0)],
        "country": [("A", 1, 0.0), ("B", 1, 1.0), ("a", 1, 4.0)],
        "sex": [("male", 3, 5 / 3)],
        "age": [("0", 1, 0.0), ("5-14 years", 1, 1.0), ("15-24 years", 1, 4.0)],
    }
    ranked_df = run(models.target_order_encode, MODEL_COLUMNS, MODEL_ROWS)
    assert_rows(
        ranked_df,
        [
            (term, *level, i)
            for term, levels in expected.items()
            for i, level in enumerate(levels, 1)
        ],
    )


LOG_COLUMNS = "log_id run_id rate lm rf"
# On the rate scale, the (lm, rf) predictions are (4, 1) and (4, null). The first entry is duplicated.
LOG_ROWS = [
    (1, 1, 3.0, log(4), 0.0),
    (1, 1, 3.0, log(4), 0.0),
    (2, 2, 11.0, log(4), None),
]


def test_unpivot_predictions(run):
    duplicate_rows = [(*LOG_ROWS[2], 50_000)] * 2
    unpivoted_df = run(
        predictions.unpivot_predictions,
        f"{LOG_COLUMNS} population",
        duplicate_rows,
        "prediction_log",
    )
    expected = [("actual", 11.0, 5.5), ("lm", 4.0, 2.0), ("rf", None, None)]
    assert_rows(unpivoted_df.select("valuetype", "rate", "implied_cases"), expected)


def test_prediction_residuals(run):
    expected = [
        (1, "lm", 4.0, 3.0, -1.0, 1.0),
        (1, "rf", 1.0, 0.0, 2.0, 4.0),
        (2, "lm", 4.0, 3.0, 7.0, 49.0),
        (2, "rf", None, None, None, None),
    ]
    assert_rows(
        run(predictions.prediction_residuals, LOG_COLUMNS, LOG_ROWS, "prediction_log"),
        expected,
    )


def test_model_comparison(run):
    expected = [("lm", 2, 5.0, sqrt(32), False), ("rf", 1, 2.0, 3.0, True)]
    assert_rows(
        run(predictions.model_comparison, LOG_COLUMNS, LOG_ROWS, "prediction_log"),
        expected,
    )


def test_rmse_by_segment(run):
    rmse_df = run(predictions.rmse_by_segment, LOG_COLUMNS, LOG_ROWS, "prediction_log")
    expected = [("lm", 2, 2, log(3) / sqrt(2)), ("rf", 2, 1, log(4))]
    assert_rows(rmse_df.select("model", "n_entries", "n_scored", "rmse_log"), expected)


def test_best_run_by_country(run):
    best_df = run(
        predictions.best_run_by_country,
        LOG_COLUMNS,
        [*LOG_ROWS, (3, 3, 3.0, log(4), log(2))],
        "prediction_log",
    )
    assert_rows(best_df, [("A", "lm", 1, 1, 0.0), ("A", "rf", 3, 1, log(2))])
