"""Compute X'X for data with categorical features in a single scan, without materializing the design matrix X.

Products of indicator columns are counts per level and per level pair, and their products with a numeric column
are its sums per level. The scan is therefore a plain aggregation, whose output size depends on the number of
levels rather than the number of rows.
"""

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations, combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelrates.functions.columns import as_double
from panelrates.models.formula import MAX_LEVELS, TooManyLevelsError
from panelrates.runtime import frugally, materialize

INTERCEPT = 0
# Maximum number of entries collected to the driver: twice as many as the widest single-group matrix can have.
MAX_ENTRIES = MAX_LEVELS**2


@dataclass(frozen=True)
class CrossProducts:
    """``matrix`` is X'X, where X has an intercept, the numeric columns, and an indicator column per level.

    Each numeric column is shifted by its ``origin``, one of its observed values. This keeps the sums of squares
    numerically stable and makes a constant column exactly zero.
    """

    matrix: np.ndarray
    number_columns: Mapping[str, int]
    level_columns: Mapping[str, Mapping[str | None, int]]
    origin: Mapping[str, float]

    @property
    def n(self) -> int:
        """The number of rows."""
        return int(self.matrix[INTERCEPT, INTERCEPT])

    def mean(self, col_name: str) -> float | None:
        """Return the mean of a numeric column, or ``None`` if there are no rows."""
        total = self.matrix[INTERCEPT, self.number_columns[col_name]]
        return self.origin[col_name] + float(total) / self.n if self.n else None

    def variance(self, col_name: str) -> float:
        """Return the population variance of a numeric column, or 0 if there are no rows."""
        return float(
            self.centred_products(col_name)[self.number_columns[col_name]]
        ) / max(self.n, 1)

    def centred_products(self, col_name: str) -> np.ndarray:
        """Return X' times the mean-centred numeric column."""
        products = self.matrix[self.number_columns[col_name]]
        return products - self.matrix[INTERCEPT] * products[INTERCEPT] / max(self.n, 1)


@dataclass(frozen=True)
class GroupedCrossProducts:
    """One triangle of X'X per group, in sparse coordinate format.

    ``owners`` holds each entry's index into ``groups``, and ``places`` its row and column.
    """

    groups: list
    owners: np.ndarray
    places: np.ndarray
    values: np.ndarray
    level_columns: Mapping[str, Mapping[str | None, int]]
    origin: Mapping[str, float]

    def over(self, groups: Collection) -> CrossProducts:
        """Sum X'X over the given groups. Column indices are preserved, and levels with no rows are not listed."""
        mask = np.array([group in groups for group in self.groups], bool)[self.owners]
        size = 1 + len(self.origin) + sum(map(len, self.level_columns.values()))
        triangle = np.zeros((size, size))
        np.add.at(triangle, tuple(self.places[:, mask]), self.values[mask])
        matrix = triangle + triangle.T - np.diag(triangle.diagonal())
        observed_levels = {
            category: {
                level: column
                for level, column in levels.items()
                if matrix[column, column]
            }
            for category, levels in self.level_columns.items()
        }
        return CrossProducts(
            matrix,
            {name: i for i, name in enumerate(self.origin, 1)},
            observed_levels,
            self.origin,
        )


def compute_cross_products(
    df: DataFrame, categories: Sequence[str], numeric_cols: Sequence[str]
) -> CrossProducts:
    """Aggregate X'X. Numeric columns must not contain nulls; a null categorical value is its own level."""
    return compute_grouped_cross_products(
        df, categories, numeric_cols, by=F.lit(True)
    ).over([True])


def compute_grouped_cross_products(
    df: DataFrame, categories: Sequence[str], numeric_cols: Sequence[str], by: Column
) -> GroupedCrossProducts:
    """Aggregate X'X for each non-null value of ``by``, so that any set of groups can be fitted without another scan."""
    first_row = df.select(*map(as_double, numeric_cols)).first() or [0.0] * len(
        numeric_cols
    )
    origin = dict(zip(numeric_cols, first_row))
    # Each task shuffles partial sums for every combination of levels, which can be as large as its input.
    with frugally(df.sparkSession):
        entries_df = materialize(
            _aggregate_matrix_entries(df.withColumn("_group", by), categories, origin)
        )
    levels = (
        entries_df.filter(F.col("level").isNotNull())
        .select("level.*", "i")
        .distinct()
        .take(MAX_LEVELS + 1)
    )
    if len(levels) > MAX_LEVELS or entries_df.count() > MAX_ENTRIES:
        raise TooManyLevelsError(categories)

    keys = list(range(1 + len(numeric_cols)))
    level_columns = {category: {} for category in categories}
    for category, level, key in sorted(levels, key=str):
        level_columns[category][level] = len(keys)
        keys.append(key)
    entries = entries_df.drop("level").toArrow()
    key_order = np.argsort(keys)
    coords = key_order[
        np.searchsorted(
            keys, [entries["i"].to_numpy(), entries["j"].to_numpy()], sorter=key_order
        )
    ]
    groups, group_idx = np.unique(entries["_group"].to_numpy(), return_inverse=True)
    return GroupedCrossProducts(
        groups.tolist(),
        group_idx,
        coords,
        entries["value"].to_numpy(),
        level_columns,
        origin,
    )


def _aggregate_matrix_entries(
    df: DataFrame, categories: Sequence[str], origin: Mapping[str, float]
) -> DataFrame:
    """Aggregate the X'X entries of each ``_group`` as (``i``, ``j``, ``value``) rows.

    The intercept and numeric columns are indexed from 0, and levels by their hash. An entry on a level's diagonal
    also identifies that ``level``.
    """
    factors = [F.lit(1.0), *(as_double(name) - value for name, value in origin.items())]
    product_cols = {
        (i, j): f"_sum_{i}_{j}"
        for i, j in combinations_with_replacement(range(len(factors)), 2)
    }
    cells_df = df.groupBy("_group", *categories).agg(
        *(
            F.sum(factors[i] * factors[j]).alias(name)
            for (i, j), name in product_cols.items()
        )
    )
    grouping_sets = [
        ["_group", *subset]
        for size in (0, 1, 2)
        for subset in combinations(categories, size)
    ]
    grouped_levels = F.array(
        *(
            F.when(F.grouping(c) == 0, F.struct(F.lit(c), F.col(c).cast("string")))
            for c in categories
        )
    )
    marginals_df = cells_df.groupingSets(grouping_sets, "_group", *categories).agg(
        grouped_levels.cast("array<struct<category: string, name: string>>").alias(
            "_used"
        ),
        *(F.sum(name).alias(name) for name in product_cols.values()),
    )

    def make_entry(
        i: Column | int, j: Column | int, value_col: str, level: Column | None = None
    ) -> Column:
        coords = (
            F.lit(index).cast("long").alias(axis)
            for axis, index in (("i", i), ("j", j))
        )
        return F.struct(
            *coords, F.col(value_col).alias("value"), F.lit(level).alias("level")
        )

    levels = F.col("_levels")
    count_col = product_cols[INTERCEPT, INTERCEPT]
    first_hash, second_hash = (F.xxhash64(F.get(levels, index)) for index in (0, 1))
    numeric_entries = [make_entry(i, j, name) for (i, j), name in product_cols.items()]
    level_entries = [
        make_entry(first_hash, j, product_cols[INTERCEPT, j])
        for j in range(len(factors))
    ]
    entries = (
        F.when(F.size(levels) == 0, F.array(*numeric_entries))
        .when(
            F.size(levels) == 1,
            F.array(
                make_entry(first_hash, first_hash, count_col, levels[0]), *level_entries
            ),
        )
        .otherwise(F.array(make_entry(first_hash, second_hash, count_col)))
    )
    return marginals_df.withColumn("_levels", F.array_compact("_used")).select(
        "_group", F.inline(entries)
    )
