"""Per-row influence diagnostics for a linear model, computed without materializing the hat matrix.

A row's leverage is x' V x, where V is the inverse of X'X. Since x has one non-zero entry per feature, only a
few entries of V are needed, and these are joined to the row by category level.
"""

from itertools import combinations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelrates.functions.columns import sum_columns, as_double
from panelrates.models.cross_products import INTERCEPT
from panelrates.models.encoding import with_level_parameters
from panelrates.models.formula import Formula
from panelrates.models.linear import LeastSquaresFit, solve_least_squares

# A row with leverage this close to 1 determines its own fitted value, so its Cook's distance is undefined.
FULL_LEVERAGE_TOLERANCE = 1e-9


def row_influence(df: DataFrame, formula: Formula) -> DataFrame:
    """Fit the model on complete rows and return them with ``residual``, ``leverage`` and ``cooks_distance``."""
    fit = solve_least_squares(df, formula)
    intercept, *feature_coefficients = fit.model.coefficients
    prediction_terms = [F.lit(intercept.value).cast("double")]
    prediction_terms += [
        as_double(term) * (value or 0.0)
        for term, _, value in feature_coefficients
        if term in formula.numbers
    ]
    enriched_df = formula.complete(df)
    for i in range(len(formula.categories)):
        enriched_df = _with_level_details(enriched_df, fit, i)
        prediction_terms.append(F.col(f"_effect_{i}"))

    diagnostics_df = enriched_df.select(
        *df.columns,
        (F.col(formula.label) - sum_columns(prediction_terms)).alias("residual"),
        _leverage(fit).alias("leverage"),
    )
    residual = F.col("residual")
    leverage = F.col("leverage")
    cooks_distance = F.try_divide(
        residual**2 * leverage, fit.rank * fit.residual_variance * (1 - leverage) ** 2
    )
    return diagnostics_df.withColumn(
        "cooks_distance", F.when(1 - leverage > FULL_LEVERAGE_TOLERANCE, cooks_distance)
    )


def _get_numeric_columns(fit: LeastSquaresFit) -> dict[int, str]:
    numeric_features = fit.model.formula.numbers
    return {
        index: term
        for index, (term, _, _) in enumerate(fit.model.coefficients)
        if term in numeric_features
    }


def _with_level_details(df: DataFrame, fit: LeastSquaresFit, i: int) -> DataFrame:
    """For category ``i``, join each level's effect, design matrix column index and corresponding entries of V."""
    category = fit.model.formula.categories[i]
    numeric_indices = list(_get_numeric_columns(fit))
    # The baseline level has no design matrix column, so pad V with a row and column of zeros for it.
    inverse = np.pad(fit.inverse, (0, 1))
    coefficients = [
        *fit.model.coefficients,
        (category, fit.model.baselines.get(category), 0.0),
    ]
    level_parameters = [
        (
            level,
            effect or 0.0,
            index,
            weights,
            weights[index] + 2 * weights[INTERCEPT],
            *weights[numeric_indices],
        )
        for index, ((term, level, effect), weights) in enumerate(
            zip(coefficients, inverse)
        )
        if term == category
    ]
    schema = [
        f"_effect_{i} double",
        f"_at_{i} int",
        f"_weights_{i} array<double>",
        f"_own_weight_{i} double",
    ]
    schema += [f"_weight_{i}_{index} double" for index in numeric_indices]
    return with_level_parameters(df, category, level_parameters, ", ".join(schema))


def _leverage(fit: LeastSquaresFit) -> Column:
    inverse = fit.inverse
    category_indices = range(len(fit.model.formula.categories))
    centered = {
        index: as_double(name) - fit.origin[name]
        for index, name in _get_numeric_columns(fit).items()
    }
    terms = [
        F.lit(inverse.item(INTERCEPT, INTERCEPT)),
        *(F.col(f"_own_weight_{i}") for i in category_indices),
    ]
    terms += [
        2 * F.get(f"_weights_{i}", f"_at_{j}")
        for i, j in combinations(category_indices, 2)
    ]
    for index, value in centered.items():
        indicator_sum = sum(
            (F.col(f"_weight_{i}_{index}") for i in category_indices),
            inverse.item(INTERCEPT, index),
        )
        numeric_sum = sum_columns(
            other * inverse.item(index, other_index)
            for other_index, other in centered.items()
        )
        terms.append(value * (2 * indicator_sum + numeric_sum))
    return F.least(sum_columns(terms), F.lit(1.0))
