"""Ordinary least squares with categorical features, exact even when some columns are collinear.

Spark aggregates the normal equations in one scan, and only that model-sized system is solved on the driver. Spark
ML's solver cannot identify collinear columns, so it is only a fallback for models too wide to solve this way.
"""

from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass
from typing import NamedTuple, Self

import numpy as np
from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelrates.functions.columns import sum_columns, as_double, double_array_literal
from panelrates.functions.statistics import CANCELLATION_TOLERANCE
from panelrates.models.cross_products import (
    INTERCEPT,
    CrossProducts,
    compute_cross_products,
)
from panelrates.models.encoding import LevelPositions, with_level_parameters
from panelrates.models.formula import Formula, TooManyLevelsError
from panelrates.models.persistence import read_parameters, write_parameters
from panelrates.runtime import create_dataframe

# A column is redundant if earlier columns explain all but this fraction of its sum of squares.
REDUNDANCY_TOLERANCE = 1e-10
MAX_SOLVER_STEPS = 1_000


class Coefficient(NamedTuple):
    """A design matrix column's feature, level (if categorical) and fitted value (``None`` if redundant)."""

    term: str
    level: str | None
    value: float | None


@dataclass(frozen=True)
class LinearModel:
    """A fitted linear model. ``baselines`` maps each category to its first level, which has no dummy column."""

    formula: Formula
    n_fitted: int
    coefficients: Sequence[Coefficient]
    baselines: Mapping[str, str]

    def coefficient_table(self, spark: SparkSession) -> DataFrame:
        """Return one row per design matrix column, in order, starting with the intercept."""
        rows = [
            (position, *coefficient)
            for position, coefficient in enumerate(self.coefficients)
        ]
        return create_dataframe(
            spark, rows, "position int, term string, level string, coefficient double"
        )

    def effects(self, feature: str) -> dict[str | None, float | None]:
        """Return a feature's coefficients by level, including the baseline. Numeric features use the key ``None``."""
        baseline = {self.baselines[feature]: 0.0} if feature in self.baselines else {}
        return baseline | {
            level: value for term, level, value in self.coefficients if term == feature
        }

    def predict(self, rows: DataFrame, output_col: str = "prediction") -> DataFrame:
        """Add a prediction column, which is null for rows with a null feature or an unseen level."""
        scored_df = rows
        prediction_terms = [F.lit(self.coefficients[INTERCEPT].value).cast("double")]
        for feature in self.formula.features:
            effects = {
                level: value or 0.0 for level, value in self.effects(feature).items()
            }
            if feature in self.baselines:
                scored_df = with_level_parameters(
                    scored_df, feature, effects.items(), f"`_effect_{feature}` double"
                )
                prediction_terms.append(F.col(f"_effect_{feature}"))
            elif feature in self.formula.numbers:
                prediction_terms.append(as_double(feature) * effects[None])
        return scored_df.select(
            *rows.columns, sum_columns(prediction_terms).alias(output_col)
        )

    def save(self, spark: SparkSession, model_dir: str) -> None:
        """Save the model, including its category levels, to a new directory."""
        write_parameters(spark, model_dir, asdict(self))

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> Self:
        """Load a saved model."""
        parameters = read_parameters(spark, model_dir)
        coefficients = [
            Coefficient(*coefficient) for coefficient in parameters["coefficients"]
        ]
        return cls(
            Formula(**parameters["formula"]),
            parameters["n_fitted"],
            coefficients,
            parameters["baselines"],
        )


@dataclass(frozen=True)
class LeastSquaresFit:
    """A fitted model and the inputs to its diagnostics. ``inverse`` is (X'X)^-1, with X centered on ``origin``.

    ``weights`` holds the coefficients for the centered data, indexed by column of the cross-product matrix.
    """

    model: LinearModel
    weights: np.ndarray
    inverse: np.ndarray
    origin: Mapping[str, float]
    rank: int
    squared_error: float

    @property
    def residual_variance(self) -> float:
        """The residual sum of squares per residual degree of freedom, or 0 if there are none."""
        return self.squared_error / max(self.model.n_fitted - self.rank, 1)

    def standard_error_table(self, spark: SparkSession) -> DataFrame:
        """Return the coefficient table with ``std_error`` and ``t_value`` columns."""
        variances = self.inverse.diagonal().copy()
        # The intercept is the prediction when all numeric features are 0, which is -origin after centering.
        intercept_contrast = np.array(
            [
                1.0,
                *(
                    -self.origin.get(term, 0.0)
                    for term, _, _ in self.model.coefficients[1:]
                ),
            ]
        )
        variances[INTERCEPT] = intercept_contrast @ self.inverse @ intercept_contrast
        std_error = F.nullif(
            double_array_literal(np.sqrt(variances * self.residual_variance))[
                F.col("position")
            ],
            F.lit(0.0),
        )
        coefficients_df = self.model.coefficient_table(spark).withColumn(
            "std_error", std_error
        )
        return coefficients_df.withColumn(
            "t_value", F.col("coefficient") / F.col("std_error")
        )


def fit_linear(rows: DataFrame, formula: Formula) -> LinearModel:
    """Fit a linear model on complete rows, dropping columns that are linear combinations of earlier ones.

    Above ``MAX_LEVELS`` levels, use an iterative solver. Predictions match, but collinear columns share their effect.
    """
    try:
        return solve_least_squares(rows, formula).model
    except TooManyLevelsError:
        return _fit_sparse_lbfgs(formula.complete(rows), formula)


def solve_least_squares(rows: DataFrame, formula: Formula) -> LeastSquaresFit:
    """Fit like ``fit_linear`` for up to ``MAX_LEVELS`` levels, retaining the statistics needed for diagnostics."""
    cross_products = compute_cross_products(
        formula.complete(rows), formula.categories, [*formula.numbers, formula.label]
    )
    return solve_normal_equations(cross_products, formula)


def solve_normal_equations(
    cross_products: CrossProducts, formula: Formula
) -> LeastSquaresFit:
    """Fit a model from ``cross_products``, which must cover the formula's features and label."""
    term_levels, column_indices, baselines = [("intercept", None)], [INTERCEPT], {}
    for feature in formula.features:
        if feature in formula.numbers:
            term_levels.append((feature, None))
            column_indices.append(cross_products.number_columns[feature])
        elif level_indices := cross_products.level_columns[feature]:
            baselines[feature], *levels = formula.in_order(feature, level_indices)
            term_levels += [(feature, level) for level in levels]
            column_indices += [level_indices[level] for level in levels]

    label_index = cross_products.number_columns[formula.label]
    basis = _orthonormal_basis(
        cross_products.matrix[np.ix_(column_indices, column_indices)]
    )
    projection = basis @ cross_products.matrix[column_indices, label_index]
    weights = np.zeros(len(cross_products.matrix))
    weights[column_indices] = estimates = basis.T @ projection
    # Centering only affects the intercept.
    origins = [cross_products.origin.get(term, 0.0) for term, _ in term_levels[1:]]
    estimates[0] += cross_products.origin[formula.label] - estimates[1:] @ origins

    independent_mask = basis.diagonal() != 0
    coefficients = [
        Coefficient(*term_level, float(value) if is_independent else None)
        for term_level, value, is_independent in zip(
            term_levels, estimates, independent_mask
        )
    ]
    squared_error = float(
        cross_products.matrix[label_index, label_index] - projection @ projection
    )
    if (
        squared_error
        <= REDUNDANCY_TOLERANCE * cross_products.matrix[label_index, label_index]
    ):
        squared_error = 0.0
    model = LinearModel(formula, cross_products.n, coefficients, baselines)
    return LeastSquaresFit(
        model,
        weights,
        basis.T @ basis,
        cross_products.origin,
        int(independent_mask.sum()),
        squared_error,
    )


def _fit_sparse_lbfgs(rows: DataFrame, formula: Formula) -> LinearModel:
    """Fit least squares on sparse vectors with Spark ML's L-BFGS, which stores one value per column instead of X'X."""
    positions = LevelPositions.in_model_order(rows, formula)
    positions_pdf = positions.table.toArrow().sort_by("position").to_pandas()
    levels_by_term = {
        term: list(levels) for term, levels in positions_pdf.groupby("term")["level"]
    }
    input_cols, term_levels = [], []
    for feature in formula.features:
        input_col = f"_input_{feature}"
        index_col = f"_index_{feature}"
        if feature in formula.numbers:
            rows, encoded_levels = rows.withColumn(input_col, as_double(feature)), [
                None
            ]
        elif encoded_levels := levels_by_term[feature][1:]:
            # OneHotEncoder drops the last index, so assign that index to the baseline.
            indexed_df = positions.attach_to(rows, feature, index_col)
            rows = indexed_df.withColumn(
                index_col,
                F.pmod(F.col(index_col) - 2, F.lit(len(levels_by_term[feature]))),
            )
            rows = (
                OneHotEncoder(inputCol=index_col, outputCol=input_col)
                .fit(rows)
                .transform(rows)
            )
        else:
            continue
        input_cols.append(input_col)
        term_levels += [(feature, level) for level in encoded_levels]
    assembled_df = VectorAssembler(inputCols=input_cols, outputCol="_inputs").transform(
        rows
    )
    estimator = LinearRegression(
        featuresCol="_inputs",
        labelCol=formula.label,
        solver="l-bfgs",
        maxIter=MAX_SOLVER_STEPS,
        tol=CANCELLATION_TOLERANCE,
    )
    fit = estimator.fit(assembled_df)
    coefficients = [
        Coefficient(*term_level, value)
        for term_level, value in zip(term_levels, fit.coefficients.toArray().tolist())
    ]
    baselines = {term: levels[0] for term, levels in levels_by_term.items()}
    return LinearModel(
        formula,
        rows.count(),
        [Coefficient("intercept", None, fit.intercept), *coefficients],
        baselines,
    )


def _orthonormal_basis(gram: np.ndarray) -> np.ndarray:
    """Apply Gram-Schmidt to the columns of X, given the Gram matrix X'X.

    Row j holds the weights on columns 0 to j that give the component of column j orthogonal to the earlier
    columns, normalized to unit length. It is all zeros if column j is linearly dependent on them.
    """
    norms = np.sqrt(gram.diagonal())
    basis = np.zeros_like(gram)
    for j in range(len(gram)):
        projection = basis[:j, :j] @ gram[:j, j]
        weights = np.append(-projection @ basis[:j, :j], 1.0)
        residual_norm_sq = gram[j, j] - projection @ projection
        # A rare level can be a small difference of very large columns, in which case it inherits their rounding error.
        error_bound = CANCELLATION_TOLERANCE * (np.abs(weights) @ norms[: j + 1]) ** 2
        if residual_norm_sq > max(REDUNDANCY_TOLERANCE * gram[j, j], error_bound):
            basis[j, : j + 1] = weights / np.sqrt(residual_norm_sq)
    return basis
