"""Aggregate and scalar helpers for error metrics, shrinkage and confidence intervals."""

import math

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from panelrates.functions.columns import ColumnOrName, as_column, as_double

TIE_DECIMALS = 9
# Relative tolerance for floating-point error in large sums of squares.
CANCELLATION_TOLERANCE = 1e-13


def rmse(actual: ColumnOrName, predicted: ColumnOrName) -> Column:
    """Compute the root mean squared error over the rows where both values are non-null."""
    error = as_column(actual) - as_column(predicted)
    return F.sqrt(F.avg(error * error))


def regularized_mean(
    total: ColumnOrName, count: ColumnOrName, penalty: Column | float
) -> Column:
    """Compute a mean shrunk toward zero, equivalent to adding ``penalty`` zero-valued observations."""
    return as_column(total) / (as_column(count) + penalty)


def round_half_even(column: ColumnOrName) -> Column:
    """Round to the nearest integer (ties to even) as a double. Adding zero normalizes -0.0 to 0.0."""
    return F.rint(as_double(column)) + 0.0


def rounded_sort_key(column: ColumnOrName, decimals: int = TIE_DECIMALS) -> Column:
    """Round a sort key so that doubles differing only because of summation order compare equal."""
    return F.round(column, decimals)


def student_t_critical(confidence: float, degrees_of_freedom: int) -> float:
    """Return the two-sided critical value of Student's t-distribution at the given confidence level.

    Substituting t = sqrt(df) * tan(angle) makes the density proportional to cos(angle)^(df - 1). This is smooth, so
    Gauss-Legendre quadrature integrates it to full precision. The critical angle is then found by bisection.
    """
    nodes, weights = np.polynomial.legendre.leggauss(64)

    def integrate_density(angle: float) -> float:
        tangents = np.tan((nodes + 1) * angle / 2)
        return angle * (
            weights @ np.exp(np.log1p(tangents**2) * (1 - degrees_of_freedom) / 2)
        )

    # For a narrow density, the tail mass beyond 12 standard deviations is negligible at double precision.
    low = 0.0
    high = min(math.pi / 2, 12 / math.sqrt(degrees_of_freedom))
    target_mass = confidence * integrate_density(high)
    while low < (mid := (low + high) / 2) < high:
        low, high = (mid, high) if integrate_density(mid) < target_mass else (low, mid)
    return math.sqrt(degrees_of_freedom) * math.tan(mid)
