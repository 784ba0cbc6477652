"""Least squares tests against a dense linear algebra reference and known results."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from panelrates.models import linear
from panelrates.models.encoding import build_design_matrix
from panelrates.models.formula import MAX_LEVELS, Formula, TooManyLevelsError
from panelrates.models.influence import row_influence
from panelrates.models.linear import LinearModel, fit_linear, solve_least_squares
from panelrates.models.refits import group_influence
from panelrates.operators import joins
from panelrates.plans.modelling import (
    FIXED_EFFECTS_FORMULA,
    MAIN_FORMULA,
    forecast_backtest,
)
from panelrates.queries import deliveries, models
from panelrates.runtime import create_dataframe
from panelrates.sources.tables import read_panel
from tests.awkward_tables import generate_edge_case_tables, write_tables
from tests.brute_force import (
    DenseLeastSquares,
    nan_to_none,
    root_mean_square,
    split_deliveries,
    split_panel,
)
from tests.comparing import assert_rows, physical_plan


@pytest.fixture(params=["small_folder", "awkward_folder"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.mark.parametrize(
    ("query", "formula"),
    [(models.ols_fit, MAIN_FORMULA), (models.ols_fixed_effects, FIXED_EFFECTS_FORMULA)],
)
def test_coefficients(spark, folder, query, formula):
    expected = DenseLeastSquares(split_panel(folder), formula)
    assert_rows(
        query(spark, folder), expected.coefficient_rows(), relative=1e-7, absolute=0
    )


def test_standard_errors(spark, folder):
    fit = DenseLeastSquares(split_panel(folder), MAIN_FORMULA)
    variance = np.square(fit.rows.rate_log - fit.predict(fit.rows)).sum() / (
        len(fit.rows) - len(fit.kept)
    )
    errors = fit.unit_errors * np.sqrt(variance)
    actual_df = models.ols_coefficient_errors(spark, folder).select(
        "position", "std_error", "t_value"
    )
    assert_rows(
        actual_df,
        zip(range(len(errors)), nan_to_none(errors), nan_to_none(fit.values / errors)),
        1e-7,
        0,
    )


def test_holdout_predictions(spark, folder):
    panel_pdf = split_panel(folder)
    test_pdf = panel_pdf[panel_pdf.role == "test"]
    predictions = DenseLeastSquares(
        panel_pdf[panel_pdf.role == "train"], MAIN_FORMULA
    ).predict(test_pdf)
    assert_rows(
        models.ols_predict(spark, folder),
        zip(test_pdf.row_id, test_pdf.rate_log, nan_to_none(predictions)),
    )


def test_leverage_and_influence(spark, folder):
    fit = DenseLeastSquares(split_panel(folder), MAIN_FORMULA)
    residual = fit.rows.rate_log - fit.predict(fit.rows)
    leverage = np.square(fit.q).sum(axis=1)
    rank = len(fit.kept)
    variance = np.square(residual).sum() / (len(residual) - rank)
    one_minus_leverage = np.where(leverage > 1 - 1e-9, np.nan, 1 - leverage)
    cooks_distance = nan_to_none(
        residual**2 * leverage / (rank * variance * one_minus_leverage**2)
    )
    assert_rows(
        models.ols_row_leverage(spark, folder),
        zip(fit.rows.row_id, residual, leverage, cooks_distance),
    )


def test_fixed_effects_study(spark, folder):
    conditions = {
        "all": "true",
        "without_year": "year <> 2016",
        "without_year_and_country": "year <> 2016 AND country <> 'Kelvarra'",
    }
    expected = []
    for scenario, condition in conditions.items():
        pdf = split_deliveries(folder, condition)
        fit = DenseLeastSquares(pdf[pdf.role == "train"], FIXED_EFFECTS_FORMULA)
        test_pdf = pdf[pdf.role == "test"]
        errors = test_pdf.rate_log - fit.predict(test_pdf)
        expected.append(
            (scenario, len(fit.rows), int(errors.count()), root_mean_square(errors))
        )
    best = min(expected, key=lambda row: round(row[-1], 12))
    assert_rows(
        deliveries.fixed_effects_study(spark, folder),
        [(*row, row is best) for row in expected],
    )


def test_collinear_and_constant_columns_have_null_coefficients(spark):
    df = create_dataframe(
        spark,
        [(x, 2 * x, 0.1, 1 + 3 * x) for x in range(1, 6)],
        "x int, z int, c double, y int",
    )
    result_df = fit_linear(df, Formula("y", ["x", "z", "c"])).coefficient_table(spark)
    assert_rows(
        result_df.select("term", "coefficient"),
        [("intercept", 1.0), ("x", 3.0), ("z", None), ("c", None)],
    )


def test_cooks_distance_is_null_for_perfect_fit(spark):
    df = create_dataframe(
        spark, [(x, 0.1 + 0.3 * x) for x in range(5)], "x int, y double"
    )
    influence_df = row_influence(df, Formula("y", ["x"])).select(
        "x", "leverage", "cooks_distance"
    )
    assert_rows(influence_df, [(x, 0.2 + (x - 2) ** 2 / 10, None) for x in range(5)])


def test_detects_collinear_rare_level_among_billions_of_rows():
    # Columns: intercept, a continent, and its three countries, of which the last two have a few rows each.
    patterns = np.array(
        [[1, 0, 0, 0, 0], [1, 1, 1, 0, 0], [1, 1, 0, 1, 0], [1, 1, 0, 0, 1]],
        dtype=float,
    )
    counts = np.array([7e9 + 1, 3e9 + 7, 2, 1])
    basis = linear._orthonormal_basis(patterns.T @ (patterns * counts[:, None]))
    assert list(basis.diagonal() != 0) == [True, True, True, True, False]


def test_reloaded_model_preserves_predictions_and_returns_null_for_unseen_or_null_inputs(
    spark, tmp_path
):
    schema = "g string, x double, y double"
    train_df = create_dataframe(
        spark,
        [("a", 0.0, 1.0), ("a", 1.0, 3.0), ('b\n"é', 0.0, 11.0), ('b\n"é', 2.0, 15.0)],
        schema,
    )
    fit_linear(train_df, Formula("y", ["g", "x"], categories=["g"])).save(
        spark, f"{tmp_path}/model"
    )
    test_df = create_dataframe(
        spark,
        [('b\n"é', 1.0, 13.0), ("c", 1.0, None), (None, 1.0, None), ("a", None, None)],
        schema,
    )
    scored_df = LinearModel.load(spark, f"{tmp_path}/model").predict(test_df)
    assert_rows(scored_df.drop("y"), test_df.collect())


def test_fits_two_fully_crossed_800_level_categories_exactly(spark):
    df = spark.range(800**2).selectExpr(
        "id DIV 800 AS a", "id % 800 AS b", "2 * (id DIV 800) - id % 800 AS y"
    )
    model = fit_linear(df, Formula("y", ["a", "b"], categories=["a", "b"]))
    assert model.effects("a") == pytest.approx(
        {str(level): 2 * level for level in range(800)}, abs=1e-6
    )
    assert model.effects("b") == pytest.approx(
        {str(level): -level for level in range(800)}, abs=1e-6
    )


def test_falls_back_to_iterative_solver_when_too_wide_for_normal_equations(spark):
    columns = [
        "id % 5000 AS area",
        "'same' AS kind",
        "id % 7 AS x",
        "sin(id % 5000) + id % 7 / 2 AS y",
    ]
    df = spark.range(0, 20_000, 1, 2).selectExpr(*columns)
    formula = Formula("y", ["area", "kind", "x"], categories=["area", "kind"])
    with pytest.raises(TooManyLevelsError):
        solve_least_squares(df, formula)
    model = fit_linear(df, formula)
    assert (model.n_fitted, model.effects("x")) == (20_000, pytest.approx({None: 0.5}))
    assert (
        model.predict(df).selectExpr("count_if(abs(prediction - y) < 1e-4)").first()[0]
        == 20_000
    )


def test_design_matrix_supports_high_cardinality_categories(spark, data_folder):
    panel_df = read_panel(spark, f"{data_folder}/sf0.1")
    matrix_df = build_design_matrix(
        panel_df,
        Formula("rate", ["year", "area_id"], categories=["area_id"]),
        key="area_id",
    )
    area_ids = sorted(
        (row.area_id for row in matrix_df.select("area_id").distinct().collect()),
        key=str,
    )
    assert len(area_ids) > MAX_LEVELS
    expected = [
        (area_id, index + 1 if index else None, len(area_ids) + 1)
        for index, area_id in enumerate(area_ids)
    ]
    assert_rows(
        matrix_df.select("area_id", "area_id_col", "width").distinct(), expected
    )


def test_leave_one_country_out_refits(spark, awkward_folder):
    full_fit = DenseLeastSquares(split_panel(awkward_folder), MAIN_FORMULA)
    expected = []
    for country, n_rows in full_fit.rows.country.value_counts().items():
        train_pdf = full_fit.rows[full_fit.rows.country != country]
        refit = DenseLeastSquares(train_pdf, MAIN_FORMULA)
        slopes = [
            refit.values[refit.names.index((feature, None))]
            for feature in MAIN_FORMULA.numbers
        ]
        full_pred = full_fit.predict(train_pdf)
        refit_pred = refit.predict(train_pdf)
        differences = (
            train_pdf.rate_log - full_pred,
            train_pdf.rate_log - refit_pred,
            full_pred - refit_pred,
        )
        expected.append(
            (country, n_rows, *nan_to_none(slopes), *map(root_mean_square, differences))
        )
    assert_rows(
        models.country_influence_study(spark, awkward_folder),
        expected,
        relative=1e-7,
        absolute=1e-15,
    )


def test_group_influence_is_null_for_single_group(spark):
    df = create_dataframe(
        spark, [("a", 1, 1), ("a", 2, 3), (None, 3, 3)], "g string, x int, y int"
    )
    assert_rows(
        group_influence(df, Formula("y", ["x"]), by="g"),
        [("a", 2, None, None, None, None)],
    )


def test_backtest_uses_expanding_training_window(spark, tmp_path):
    tables = generate_edge_case_tables(n=1_500)
    for row in tables["mortality_panel"]:
        row["year"] = row["year"] and (
            2016 if row["country"] == "U.C.O." else 2008 + row["row_id"] % 8
        )
    folder = write_tables(tmp_path, tables)
    join_keys = ["area_id", "sex", "age"]
    pdf = split_panel(folder).dropna(subset=["rate_log", *MAIN_FORMULA.features])
    expected = []
    for year in sorted(set(pdf.year))[5:]:
        fit = DenseLeastSquares(pdf[pdf.year < year], MAIN_FORMULA)
        test_pdf = pdf[pdf.year == year]
        scored_pdf = test_pdf.assign(
            error=test_pdf.rate_log - fit.predict(test_pdf)
        ).dropna(subset="error")
        joined_pdf = scored_pdf.merge(
            pdf[pdf.year == year - 1]
            .groupby(join_keys)
            .rate_log.mean()
            .rename("naive"),
            on=join_keys,
        )
        metrics = (
            len(fit.rows),
            len(scored_pdf),
            scored_pdf.error.mean(),
            root_mean_square(scored_pdf.error),
        )
        paired_rmses = map(
            root_mean_square, (joined_pdf.error, joined_pdf.rate_log - joined_pdf.naive)
        )
        expected.append(
            (
                year,
                *metrics[:2],
                *nan_to_none(metrics[2:]),
                len(joined_pdf),
                *nan_to_none(paired_rmses),
            )
        )
    assert [row[2] > 0 for row in expected] == [True, True, True, False]
    backtest_df = models.forecast_backtest(spark, folder)
    shuffles = [
        line
        for line in physical_plan(backtest_df).splitlines()
        if "Exchange" in line and "area_id" in line
    ]
    assert len(shuffles) == 1 and "SortMergeJoin" not in physical_plan(backtest_df)
    assert_rows(backtest_df, expected, relative=1e-7)


def _make_history_df(spark, rows):
    df = create_dataframe(
        spark, rows, "area_id bigint, year int, sex string, rate_log double"
    )
    string_columns = dict.fromkeys(["age", "country", "continent"], F.lit("a"))
    return df.withColumns(
        string_columns | dict.fromkeys(["population", "gdp_per_capita"], F.lit(1))
    )


def test_salted_join_matches_hot_key_but_not_null_areas_case_mismatches_or_year_gaps(
    spark, monkeypatch
):
    monkeypatch.setattr(joins, "MIN_ROWS_PER_SALT", 20)
    history = [
        (1, 2000, "male", 1.0),
        (1, 2000, "male", 3.0),
        (None, 2000, "male", 2.0),
        (2, 2000, "MALE", 2.0),
    ]
    unmatched = [
        (None, 2001, "male", 5.0),
        (2, 2001, "male", 5.0),
        (1, 2001, None, 5.0),
        (1, 2003, "new", 5.0),
    ]
    backtest_df = forecast_backtest(
        _make_history_df(spark, history + unmatched + [(1, 2001, "male", 5.0)] * 50),
        least_history=1,
    )
    assert "_salt" in physical_plan(backtest_df)
    assert_rows(
        backtest_df,
        [
            (2001, 4, 52, 3.0, 3.0, 50, 3.0, 3.0),
            (2003, 56, 0, None, None, 0, None, None),
        ],
    )


@pytest.mark.parametrize("rows_per_salt", [2, 1_000], ids=["hot", "even"])
def test_prior_year_mean_includes_duplicates_and_skips_null_areas_and_year_gaps(
    spark, monkeypatch, rows_per_salt
):
    monkeypatch.setattr(joins, "MIN_ROWS_PER_SALT", rows_per_salt)
    history = [
        (area_id, 2000, "male", label)
        for area_id in (1, None)
        for label in (1.0, 1.0, 4.0)
    ]
    test_rows = [
        (1, 2001, "male", 6.0),
        (None, 2001, "male", 6.0),
        (1, 2003, "male", 15.0),
    ]
    backtest_df = forecast_backtest(
        _make_history_df(spark, history + test_rows), least_history=1
    )
    assert_rows(
        backtest_df,
        [(2001, 6, 2, 4.0, 4.0, 1, 4.0, 4.0), (2003, 8, 1, 1.0, 1.0, 0, None, None)],
        relative=1e-7,
    )


def test_backtest_is_empty_with_insufficient_history(spark):
    assert_rows(
        forecast_backtest(_make_history_df(spark, [(1, 2000, "male", 1.0)])), []
    )
