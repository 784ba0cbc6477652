"""Fit multiple linear models from one scan. X'X is additive, so it can be summed over any subset of groups."""

import math
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelrates.functions.columns import sum_columns, as_double
from panelrates.models.cross_products import (
    GroupedCrossProducts,
    compute_grouped_cross_products,
)
from panelrates.models.formula import Formula
from panelrates.models.linear import LinearModel, solve_normal_equations
from panelrates.operators.joins import Lookup
from panelrates.runtime import create_dataframe


def group_influence(df: DataFrame, formula: Formula, by: str) -> DataFrame:
    """Run leave-one-group-out refits over ``by``, returning each group's ``n_rows`` and refit ``<number>_coefficient``.

    On the remaining rows, ``full_rmse`` and ``refit_rmse`` are the errors of the full and refitted models, and
    ``shift`` is the RMS difference between their predictions. All are null if there is no other group.
    """
    cross_products = _cross_products_by_group(df, formula, by)
    groups = set(cross_products.groups)
    full_fit = solve_normal_equations(cross_products.over(groups), formula)

    def refit_without_group(group: object) -> tuple:
        remaining = cross_products.over(groups - {group})
        refit = solve_normal_equations(remaining, formula)
        slopes = (refit.model.effects(feature)[None] for feature in formula.numbers)
        weight_delta = full_fit.weights - refit.weights
        squared_shift = max(weight_delta @ remaining.matrix @ weight_delta, 0.0)
        # The refit's residuals are orthogonal to the design matrix columns, so the sums of squares add.
        sums_of_squares = (
            refit.squared_error + squared_shift,
            refit.squared_error,
            squared_shift,
        )
        rms_values = (
            math.sqrt(total / remaining.n) if remaining.n else None
            for total in sums_of_squares
        )
        return group, full_fit.model.n_fitted - remaining.n, *slopes, *rms_values

    metric_cols = [
        *(f"{feature}_coefficient" for feature in formula.numbers),
        "full_rmse",
        "refit_rmse",
        "shift",
    ]
    schema = f"{_column_ddl(df, by)}, n_rows bigint" + "".join(
        f", `{name}` double" for name in metric_cols
    )
    return create_dataframe(
        df.sparkSession, map(refit_without_group, cross_products.groups), schema
    )


def fit_expanding_window_models(
    df: DataFrame, formula: Formula, period_col: str, min_periods: int
) -> dict[object, LinearModel]:
    """For each period with at least ``min_periods`` earlier periods, fit a model on all earlier rows."""
    cross_products = _cross_products_by_group(df, formula, period_col)
    return {
        period: solve_normal_equations(
            cross_products.over(set(cross_products.groups[:index])), formula
        ).model
        for index, period in enumerate(cross_products.groups[min_periods:], min_periods)
    }


def predict_by_group(
    df: DataFrame,
    formula: Formula,
    by: str,
    models: Mapping[object, LinearModel],
    how: str = "inner",
) -> DataFrame:
    """Score each row with its group's model, adding ``n_fitted`` and ``prediction`` (null for unseen levels).

    Rows without a model are dropped by default. With ``how="left"``, they are kept with nulls in both columns.
    """
    spark = df.sparkSession
    group_ddl = _column_ddl(df, by)
    model_parameters = [
        (
            key,
            model.n_fitted,
            [
                model.effects(term)[None] or 0.0
                for term in ("intercept", *formula.numbers)
            ],
        )
        for key, model in models.items()
    ]
    scored_df = Lookup.local(
        spark, model_parameters, f"{group_ddl}, n_fitted bigint, _line array<double>"
    ).attach_to(df, how)
    prediction_terms = [
        F.col("_line")[i] * value
        for i, value in enumerate([F.lit(1.0), *map(as_double, formula.numbers)])
    ]
    for category in formula.categories:
        effects = [
            (key, level, effect or 0.0)
            for key, model in models.items()
            for level, effect in model.effects(category).items()
        ]
        lookup = Lookup.local(
            spark,
            effects,
            f"{group_ddl}, _level string, `_effect_{category}` double",
            n_keys=2,
        )
        scored_df = lookup.attach_to(
            scored_df.withColumn("_level", F.col(category).cast("string"))
        )
        prediction_terms.append(F.col(f"_effect_{category}"))
    return scored_df.select(
        *df.columns, "n_fitted", sum_columns(prediction_terms).alias("prediction")
    )


def _cross_products_by_group(
    df: DataFrame, formula: Formula, by: str
) -> GroupedCrossProducts:
    complete_df = formula.complete(df).filter(F.col(by).isNotNull())
    return compute_grouped_cross_products(
        complete_df, formula.categories, [*formula.numbers, formula.label], F.col(by)
    )


def _column_ddl(df: DataFrame, column: str) -> str:
    return f"`{column}` {df.schema[column].dataType.simpleString()}"
