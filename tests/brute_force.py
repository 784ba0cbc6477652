"""Naive pandas and NumPy reference implementations for logic that SQL cannot express."""

import numpy as np
import pandas as pd

from panelrates.panel import AGE_BANDS
from panelrates.queries import common_sql
from panelrates.queries.deliveries_sql import PREPARE_MODEL_INPUT
from tests.comparing import connect_duckdb


def query_duckdb(folder, sql):
    """Run a DuckDB query over the tables in ``folder`` and return a pandas DataFrame."""
    with connect_duckdb(folder) as connection:
        return connection.sql(sql).df()


def split_panel(folder):
    """Return the panel with continents, age bands, ``rate_log`` and ``role``."""
    prepared_sql = common_sql.with_bands(common_sql.with_continent("mortality_panel"))
    return query_duckdb(
        folder, f"SELECT * FROM {common_sql.split(prepared_sql, 'row_id')}"
    )


def split_deliveries(folder, condition):
    """Return the loaded CSV rows matching ``condition``, prepared like ``split_panel`` and split after filtering."""
    filtered_sql = f"(SELECT * EXCLUDE (rate_log, role) FROM ({PREPARE_MODEL_INPUT}) WHERE {condition})"
    return query_duckdb(
        folder, f"SELECT * FROM {common_sql.split(filtered_sql, 'line_id')}"
    )


def root_mean_square(values):
    """Return the root mean square, ignoring missing values."""
    return float(np.sqrt(pd.Series(np.square(np.asarray(values, dtype=float))).mean()))


def nan_to_none(values):
    """Convert values to Python floats, replacing NaN with ``None``."""
    return [None if np.isnan(value) else float(value) for value in values]


class DenseLeastSquares:
    """Least squares on a dense design matrix, dropping columns that are linearly dependent on earlier ones."""

    def __init__(self, df, formula):
        self.formula = formula
        self.rows = df.dropna(subset=[formula.label, *formula.features])
        self.levels = {
            name: sorted(set(self._text(self.rows, name)))
            for name in formula.categories
        }
        self.levels["age"].sort(
            key=lambda age: AGE_BANDS.index(age) if age in AGE_BANDS else len(AGE_BANDS)
        )
        self.names = [("intercept", None)]
        for name in formula.features:
            self.names += (
                [(name, level) for level in self.levels[name][1:]]
                if name in self.levels
                else [(name, None)]
            )

        matrix = self._matrix(self.rows)
        scale = np.linalg.norm(matrix, axis=0)
        self.kept = []
        for column in range(len(self.names)):
            if np.linalg.matrix_rank((matrix / scale)[:, [*self.kept, column]]) > len(
                self.kept
            ):
                self.kept.append(column)
        self.q, r = np.linalg.qr((matrix / scale)[:, self.kept])
        self.unit_errors = np.full(len(self.names), np.nan)
        self.unit_errors[self.kept] = (
            np.linalg.norm(np.linalg.inv(r), axis=1) / scale[self.kept]
        )
        self.values = np.full(len(self.names), np.nan)
        self.values[self.kept] = (
            np.linalg.solve(r, self.q.T @ self.rows[formula.label]) / scale[self.kept]
        )

    @staticmethod
    def _text(df, name):
        return df[name].astype("Int64").astype(str) if name == "year" else df[name]

    def _matrix(self, df):
        def encode_feature(name, level):
            return df[name] if level is None else self._text(df, name) == level

        columns = [
            encode_feature(*name).to_numpy(dtype=float, na_value=np.nan)
            for name in self.names[1:]
        ]
        return np.column_stack([np.ones(len(df)), *columns])

    def coefficient_rows(self):
        return [
            (i, *name, value)
            for i, (name, value) in enumerate(zip(self.names, nan_to_none(self.values)))
        ]

    def predict(self, df):
        is_known = np.all(
            [self._text(df, name).isin(levels) for name, levels in self.levels.items()],
            axis=0,
        )
        return np.where(is_known, self._matrix(df) @ np.nan_to_num(self.values), np.nan)


def backfit(df, terms, penalty, passes):
    """Run backfitting with effects stored per row, and return the RMSE and largest effect change for each pass."""
    residual = (df.rate_log - df.rate_log.mean()).to_numpy()
    effects = {term: np.zeros(len(df)) for term in terms}
    history = []
    for iteration in range(1, passes + 1):
        max_change = 0.0
        for term in terms:
            codes, _ = pd.factorize(df[term], use_na_sentinel=False)
            new_effects = (
                np.bincount(codes, residual + effects[term])
                / (np.bincount(codes) + penalty)
            )[codes]
            max_change = max(max_change, np.abs(new_effects - effects[term]).max())
            residual, effects[term] = (
                residual + effects[term] - new_effects,
                new_effects,
            )
        history.append((iteration, root_mean_square(residual), float(max_change)))
    return history


def fit_huber_line(x, y):
    """Compute the expected ``robust_trend`` result using iteratively reweighted least squares."""
    slope, intercept = ols_fit = np.polyfit(x, y, 1)
    threshold = 1.345 * root_mean_square(y - intercept - slope * x)
    for _ in range(2_000):
        weights = threshold / np.maximum(np.abs(y - intercept - slope * x), threshold)
        slope, intercept = np.polyfit(x, y, 1, w=np.sqrt(weights))
    return len(x), *map(float, (ols_fit[1], ols_fit[0], threshold, intercept, slope))
