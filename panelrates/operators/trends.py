"""Linear trends: ordinary least squares (OLS), confidence bands, and robust Huber regression."""

import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from panelrates.functions.columns import all_not_null, as_double, alias_columns
from panelrates.functions.statistics import CANCELLATION_TOLERANCE, student_t_critical
from panelrates.runtime import cached, create_dataframe

# Huber threshold in residual standard deviations; gives 95% efficiency under normal errors.
HUBER_TUNING = 1.345
MAX_HUBER_STEPS = 500

_BAND_SCHEMA = "point int, x double, fit double, band_low double, band_high double"
_HUBER_SCHEMA = "n long, ols_intercept double, ols_slope double, threshold double, intercept double, slope double"
_HUBER_TOLERANCE = 1e-10


def linear_trends(df: DataFrame, x: str, y: str, by: Sequence[str] = ()) -> DataFrame:
    """Fit an OLS regression of ``y`` on ``x`` per group, using the ``n`` rows where both are non-null.

    ``slope`` and ``intercept`` are null with fewer than two distinct x values. The other columns describe x
    (``min_x``, ``max_x``, ``mean_x``, ``sxx``) and the fit (``sse``, the sum of squared residuals).
    """
    points = df.filter(all_not_null(x, y)).select(
        *by, as_double(x).alias("_x"), as_double(y).alias("_y")
    )
    slope = F.when(F.min("_x") < F.max("_x"), F.regr_slope("_y", "_x"))
    sse = F.regr_syy("_y", "_x") - slope * F.regr_sxy("_y", "_x")
    aggregates = {
        "n": F.count("*"),
        "slope": slope,
        "intercept": F.avg("_y") - slope * F.avg("_x"),
        "min_x": F.min("_x"),
        "max_x": F.max("_x"),
        "mean_x": F.avg("_x"),
        "sxx": F.regr_sxx("_y", "_x"),
        "sse": F.when(
            sse <= CANCELLATION_TOLERANCE * F.regr_syy("_y", "_x"), 0.0
        ).otherwise(sse),
    }
    return points.groupBy(*by).agg(*alias_columns(aggregates))


def with_fitted_line(summary: DataFrame, x: str, y: str) -> DataFrame:
    """Add ``fitted``, the OLS prediction of ``y`` at each row's ``x``, to scatter plot data.

    Intended for small summaries, such as one row per country. Use ``linear_trends`` for tables that grow with the data.
    """
    global_window = Window.partitionBy()
    paired_x = F.when(F.col(y).isNotNull(), F.col(x))
    has_distinct_x = F.min(paired_x).over(global_window) < F.max(paired_x).over(
        global_window
    )
    fitted = F.regr_intercept(y, x).over(global_window) + F.regr_slope(y, x).over(
        global_window
    ) * F.col(x)
    return summary.withColumn("fitted", F.when(has_distinct_x, fitted))


def trend_band(
    df: DataFrame, x: str, y: str, points: int = 80, confidence: float = 0.95
) -> DataFrame:
    """Evaluate the OLS fit and its confidence band on an evenly spaced grid over the range of ``x``.

    The band is null with fewer than three rows. The result is empty with fewer than two distinct x values.
    """
    spark = df.sparkSession
    ols = linear_trends(df, x, y).first()
    if ols.slope is None:
        return create_dataframe(spark, [], _BAND_SCHEMA)

    dof = ols.n - 2
    scale = (
        student_t_critical(confidence, dof) * math.sqrt(ols.sse / dof) if dof else None
    )
    grid_x = ols.min_x + F.col("id") * (ols.max_x - ols.min_x) / (points - 1)
    fit = ols.intercept + ols.slope * grid_x
    margin = F.lit(scale) * F.sqrt(1 / ols.n + (grid_x - ols.mean_x) ** 2 / ols.sxx)
    band = {
        "x": grid_x,
        "fit": fit,
        "band_low": fit - margin,
        "band_high": fit + margin,
    }
    return spark.range(0, points, numPartitions=1).select(
        F.col("id").cast("int").alias("point"), *alias_columns(band)
    )


def robust_trend(
    df: DataFrame, x: str, y: str, tuning: float = HUBER_TUNING
) -> DataFrame:
    """Return a single row with the OLS and Huber regression coefficients.

    Residuals beyond ``threshold``, which is ``tuning`` times the RMSE of the OLS fit, are penalised
    linearly instead of quadratically.
    """
    complete_pairs = df.filter(all_not_null(x, y)).select(
        as_double(x).alias("x"), as_double(y).alias("y")
    )
    with cached(complete_pairs) as points:
        ols = linear_trends(points, "x", "y").first()
        threshold = None if ols.slope is None else tuning * math.sqrt(ols.sse / ols.n)
        huber_coefs = (
            _minimise_huber_loss(points, ols, threshold)
            if threshold
            else (ols.intercept, ols.slope)
        )
    result = (ols.n, ols.intercept, ols.slope, threshold, *huber_coefs)
    return create_dataframe(df.sparkSession, [result], _HUBER_SCHEMA)


def _minimise_huber_loss(
    points: DataFrame, ols: Row, threshold: float
) -> tuple[float, float]:
    """Minimise the Huber loss using Newton's method on standardised x, with one scan per iteration.

    The loss is piecewise quadratic, so this converges in a few iterations. If a step overshoots, fall back to an
    iteratively reweighted least squares (IRLS) step, which is smaller but always reduces the loss.
    """
    std_x = math.sqrt(ols.sxx / ols.n)
    standardised = points.select(((F.col("x") - ols.mean_x) / std_x).alias("x"), "y")
    coefs = np.array([ols.intercept + ols.slope * ols.mean_x, ols.slope * std_x])
    best_loss, irls_coefs = math.inf, coefs
    for _ in range(MAX_HUBER_STEPS):
        loss, neg_gradient, hessian, irls_matrix = _compute_huber_terms(
            standardised, coefs, threshold
        )
        if loss > best_loss * (1 + CANCELLATION_TOLERANCE):
            coefs, best_loss = irls_coefs, math.inf
            continue
        best_loss = loss
        irls_coefs = coefs + np.linalg.solve(irls_matrix, neg_gradient)
        is_well_conditioned = (
            np.linalg.det(hessian) > CANCELLATION_TOLERANCE * np.trace(hessian) ** 2
        )
        step = (
            np.linalg.solve(hessian, neg_gradient)
            if is_well_conditioned
            else irls_coefs - coefs
        )
        coefs = coefs + step
        if np.abs(step).max() <= _HUBER_TOLERANCE * (threshold + np.abs(coefs).max()):
            slope = float(coefs[1]) / std_x
            return float(coefs[0]) - slope * ols.mean_x, slope
    raise ArithmeticError(
        f"The Huber fit did not settle within {MAX_HUBER_STEPS} steps"
    )


def _compute_huber_terms(
    points: DataFrame, coefs: np.ndarray, threshold: float
) -> tuple[float, np.ndarray, np.ndarray, np.ndarray]:
    """Return the Huber loss, negative gradient, Hessian and IRLS matrix at ``coefs``."""
    x, residual = F.col("x"), F.col("residual")
    residuals = points.select(
        x, (F.col("y") - float(coefs[0]) - float(coefs[1]) * x).alias("residual")
    )
    weight = threshold / F.greatest(F.abs(residual), F.lit(threshold))
    is_inlier = (F.abs(residual) <= threshold).cast("double")
    clipped = weight * residual
    loss, neg_gradient, *matrices = residuals.agg(
        F.sum(clipped * (residual - clipped / 2)),
        F.array(F.sum(clipped), F.sum(clipped * x)),
        *(
            F.array(F.sum(w), F.sum(w * x), F.sum(w * x), F.sum(w * x * x))
            for w in (is_inlier, weight)
        ),
    ).first()
    return (
        loss,
        np.array(neg_gradient),
        *(np.reshape(matrix, (2, 2)) for matrix in matrices),
    )
