"""Tests for the penalised additive model and backfitting."""

import pytest

from panelrates.models import cross_products
from panelrates.models.additive import Terms, fit_additive
from panelrates.operators import joins
from panelrates.queries import models, models_sql
from panelrates.runtime import create_dataframe
from tests.brute_force import backfit, split_panel
from tests.comparing import assert_matches_sql, assert_rows

SCHEMA = "g string, h int, y double"


@pytest.fixture
def square(spark):
    return create_dataframe(
        spark,
        [("a", 1, 1.0), ("a", None, 3.0), ("b", 1, 5.0), ("b", None, 7.0)],
        SCHEMA,
    )


@pytest.mark.parametrize(
    "terms",
    [Terms("y", ["g", "h"]), Terms("y", ["g"], ["h"]), Terms("y", [], ["g", "h"])],
)
def test_effects_and_errors_match_known_values_for_coarse_and_fine_terms(
    spark, square, terms
):
    model = fit_additive(square, terms, [2, 0])
    assert_rows(model.errors(square), [(2.0, 4, 1.25**0.5), (0.0, 4, 0.0)])
    effects = [
        (1, "g", "a", 2, -1.0),
        (1, "g", "b", 2, 1.0),
        (2, "h", "1", 2, -0.5),
        (2, "h", None, 2, 0.5),
    ]
    assert_rows(model.effect_table(spark), [(0, "mean", None, 4, 4.0), *effects])


@pytest.mark.parametrize(
    "terms", [Terms("y", ["h", "g", "g"]), Terms("y", ["h"], ["g", "g"])]
)
def test_repeated_terms_accumulate_and_unseen_levels_have_zero_effect(
    spark, square, terms
):
    test_df = create_dataframe(
        spark, [("b", None, None), ("c", 1, None), (None, 2, None)], SCHEMA
    )
    scored_df = (
        fit_additive(square, terms, [2])
        .predict(test_df)
        .select("g", "prediction", "n_unseen")
    )
    assert_rows(scored_df, [("b", 6.0, 0), ("c", 3.5, 2), (None, 4.0, 3)])


def test_predictions_match_sql_above_collect_and_broadcast_limits(
    spark, awkward_folder, monkeypatch
):
    monkeypatch.setattr(cross_products, "MAX_LEVELS", 3)
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 1_500)
    monkeypatch.setattr(joins, "MIN_ROWS_PER_SALT", 20)
    scored_df = models.additive_effects_predict(spark, awkward_folder)
    assert_matches_sql(scored_df, models_sql.ADDITIVE_EFFECTS_PREDICT, awkward_folder)


@pytest.mark.parametrize("tables", ["sample_folder", "awkward_folder"])
def test_backfitting_matches_reference_implementation(spark, request, tables):
    folder = request.getfixturevalue(tables)
    panel_pdf = split_panel(folder).dropna(subset="rate_log")
    expected = backfit(
        panel_pdf,
        ["sex", "country", "year", "age", "gdp_per_capita"],
        penalty=5,
        passes=10,
    )
    assert_rows(models.additive_backfit(spark, folder), expected)
