"""Categorical feature encoding. Levels are treated as strings, regardless of the column type."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelrates.functions.columns import as_double
from panelrates.functions.levels import level_position
from panelrates.functions.statistics import rounded_sort_key
from panelrates.models.formula import Formula
from panelrates.operators.joins import Lookup, fits_broadcast
from panelrates.operators.profiling import unpivot_levels
from panelrates.operators.ranking import with_row_number
from panelrates.runtime import materialize


def with_level_parameters(
    df: DataFrame, category: str, level_params: Iterable[Sequence], schema: str
) -> DataFrame:
    """Join a model's per-level parameters onto ``df``. Unseen levels get nulls.

    Each row of ``level_params`` is a level followed by the values of the columns in ``schema``.
    """
    lookup = Lookup.local(df.sparkSession, level_params, f"_level string, {schema}")
    return lookup.attach_to(
        df.withColumn("_level", F.col(category).cast("string"))
    ).drop("_level")


def rank_levels_by_target_mean(df: DataFrame, formula: Formula) -> DataFrame:
    """Rank each categorical feature's levels by mean label, so that a tree can split on it as an ordinal feature."""
    grouped = formula.complete(df).groupBy(*formula.categories)
    totals_df = grouped.agg(
        F.count("*").alias("_n"), F.sum(formula.label).alias("_total")
    )
    means_df = (
        unpivot_levels(totals_df, formula.categories, "term", keep=["_n", "_total"])
        .groupBy("term", "level")
        .agg(
            F.sum("_n").alias("n"), (F.sum("_total") / F.sum("_n")).alias("mean_label")
        )
    )
    ranked_df = with_row_number(
        materialize(means_df), [rounded_sort_key("mean_label"), "level"], by=["term"]
    )
    return ranked_df.withColumn("position", F.col("position").cast("int"))


@dataclass(frozen=True)
class LevelPositions:
    """A materialized lookup ``table`` from ``term`` and ``level`` to a 1-based ``position``, for any cardinality."""

    table: DataFrame
    is_small: bool

    @classmethod
    def stored(cls, table: DataFrame) -> Self:
        """Wrap an existing table, which must be cheap to re-read."""
        return cls(table, fits_broadcast(table))

    @classmethod
    def by_mean_label(cls, df: DataFrame, formula: Formula) -> Self:
        """Index the levels of the complete rows as ranked by ``rank_levels_by_target_mean``."""
        return cls.stored(
            materialize(
                rank_levels_by_target_mean(df, formula).select(
                    "term", "level", "position"
                )
            )
        )

    @classmethod
    def in_model_order(cls, df: DataFrame, formula: Formula) -> Self:
        """Index the levels of the complete rows in the order defined by the formula."""
        levels_df = unpivot_levels(
            formula.complete(df), formula.categories, "term"
        ).distinct()
        leading_sort_keys = (
            F.when(
                F.col("term") == term, level_position("level", leading_levels)
            ).asc_nulls_last()
            for term, leading_levels in formula.leading_levels.items()
        )
        return cls.stored(
            materialize(
                with_row_number(levels_df, [*leading_sort_keys, "level"], by=["term"])
            )
        )

    def counts(self) -> dict[str, int]:
        """Return the number of levels per term, omitting terms with none."""
        return dict(self.table.groupBy("term").count().collect())

    def attach_to(self, df: DataFrame, category: str, output_col: str) -> DataFrame:
        """Add the position of each row's level as ``output_col``. Unseen levels get null."""
        positions_df = (
            self.table.filter(F.col("term") == category)
            .select("level", "position")
            .toDF("_level", output_col)
        )
        keyed_df = df.withColumn("_level", F.col(category).cast("string"))
        return (
            Lookup(positions_df, ["_level"], self.is_small)
            .attach_to(keyed_df)
            .drop("_level")
        )


def build_design_matrix(df: DataFrame, formula: Formula, key: str) -> DataFrame:
    """Build the sparse design matrix of the complete rows. Categorical features may have any cardinality.

    Column 0 is the intercept. A numeric feature takes one column and keeps its value. A categorical feature is
    one-hot encoded with its first level dropped, and ``<category>_col`` holds the index of the row's active column.
    ``width`` is the total number of columns.
    """
    positions = LevelPositions.in_model_order(df, formula)
    matrix_df = formula.complete(df)
    n_levels = positions.counts()
    output_cols = []
    width = 1
    for feature in formula.features:
        if feature in formula.categories:
            matrix_df = positions.attach_to(matrix_df, feature, f"_at_{feature}")
            position = F.col(f"_at_{feature}")
            output_cols.append(
                F.when(position > 1, width + position - 2)
                .cast("int")
                .alias(f"{feature}_col")
            )
            width += n_levels.get(feature, 1) - 1
        else:
            output_cols.append(as_double(feature).alias(feature))
            width += 1
    return matrix_df.select(
        key, formula.label, F.lit(width).alias("width"), *output_cols
    )
