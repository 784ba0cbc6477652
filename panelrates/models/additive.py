"""Penalized additive model: a mean plus one regularized effect per term, fitted one term at a time.

A level's effect is the sum of its rows' residuals divided by (row count + penalty), and is subtracted from those
residuals before the next term is fitted. The order of the terms therefore matters; this is not ridge
regression. All penalties share the same scans, since every effect is an array indexed by penalty.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import partial, reduce
from itertools import groupby
from typing import Self

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelrates.functions.columns import (
    sum_columns,
    double_array_literal,
    alias_columns,
)
from panelrates.functions.statistics import CANCELLATION_TOLERANCE, regularized_mean
from panelrates.models.cross_products import (
    INTERCEPT,
    CrossProducts,
    compute_cross_products,
)
from panelrates.models.formula import TooManyLevelsError
from panelrates.models.persistence import read_parameters, write_parameters
from panelrates.operators.joins import Lookup
from panelrates.runtime import run_concurrently, create_dataframe


@dataclass(frozen=True)
class Terms:
    """The label and its terms in fitting order. Every distinct value of a term, including null, is a level.

    The ``coarse`` terms are fitted first. They have low cardinality and share one scan. The ``fine`` terms may have
    any cardinality and need one scan each. A term may be repeated, and consecutive repeats need no additional
    scan.
    """

    label: str
    coarse: Sequence[str]
    fine: Sequence[str] = ()


@dataclass(frozen=True)
class EffectTable:
    """The effects of consecutive fitting steps on one term: ``_level``, ``n`` and ``effects[step][penalty]``."""

    term: str
    n_steps: int
    lookup: Lookup

    def attach_to(self, rows: DataFrame, output_column: str) -> DataFrame:
        """Add ``output_column``, an array of the steps' total effect per penalty. It is null for unseen levels."""
        steps = (F.col("effects")[step] for step in range(self.n_steps))
        total = reduce(
            lambda acc, step: F.zip_with(acc, step, lambda a, b: a + b), steps
        )
        totals = replace(
            self.lookup,
            table=self.lookup.table.select("_level", total.alias(output_column)),
        )
        level = F.col(self.term).cast(self.lookup.table.schema["_level"].dataType)
        return totals.attach_to(rows.withColumn("_level", level)).drop("_level")


@dataclass(frozen=True)
class AdditiveModel:
    """An additive model fitted for each of ``penalties``. Methods that need a single penalty use the first."""

    label: str
    penalties: Sequence[float]
    n_fitted: int
    mean: float | None
    variance: float
    tables: Sequence[EffectTable]

    def effect_table(self, spark: SparkSession) -> DataFrame:
        """Return the effects as one row per step and level, with the mean as step 0."""
        schema = "step int, term string, level string, n bigint, effect double"
        mean_df = create_dataframe(
            spark, [(0, "mean", None, self.n_fitted, self.mean)], schema
        )
        return mean_df.union(self._steps().withColumn("effects", F.col("effects")[0]))

    def training_errors(self) -> DataFrame:
        """Compute ``errors`` on the training data without rescanning it. The result is empty if there was no data.

        Fitting an effect b to n rows reduces their squared error by b^2 * (n + 2 * penalty).
        """
        effects = self._steps().select(
            "n", F.inline(F.arrays_zip(self._penalty_array, "effects"))
        )
        gain = (
            F.sum(F.col("effects") ** 2 * (F.col("n") + 2 * F.col("penalty")))
            / self.n_fitted
        )
        mse = F.when(
            gain < self.variance * (1 - CANCELLATION_TOLERANCE), self.variance - gain
        ).otherwise(0.0)
        return effects.groupBy("penalty").agg(
            F.lit(self.n_fitted).cast("long").alias("n"), F.sqrt(mse).alias("rmse")
        )

    def predict(self, rows: DataFrame, output_column: str = "prediction") -> DataFrame:
        """Add the prediction and ``n_unseen``, the number of steps that add 0 because the row's level is unseen."""
        unseen = (
            F.col(f"_effects_{i}").isNull().cast("int") * t.n_steps
            for i, t in enumerate(self.tables)
        )
        return self._with_effects(rows).select(
            *rows.columns,
            F.expr(self._prediction_sql(0)).alias(output_column),
            sum_columns(unseen).alias("n_unseen"),
        )

    def residual_totals(
        self, rows: DataFrame, by: Sequence[Column] = (), power: int = 1
    ) -> DataFrame:
        """Return each group's labeled row count ``n`` and per-penalty ``totals`` of residuals raised to ``power``."""
        # Codegen emits a separate method for each aggregate. As projected columns, the residuals for many penalties
        # would share a single method too large for the JVM to compile.
        totals = (
            F.expr(f"sum(pow(`{self.label}` - ({self._prediction_sql(i)}), {power}))")
            for i in range(len(self.penalties))
        )
        labeled_df = self._with_effects(rows.filter(F.col(self.label).isNotNull()))
        return labeled_df.groupBy(*by).agg(
            F.count("*").alias("n"), F.array(*totals).alias("totals")
        )

    def errors(self, rows: DataFrame) -> DataFrame:
        """Return one row per ``penalty``, with the ``rmse`` over the ``n`` labeled rows."""
        squared_errors = self.residual_totals(rows, power=2)
        by_penalty = squared_errors.select(
            "n", F.inline(F.arrays_zip(self._penalty_array, "totals"))
        )
        return by_penalty.select(
            "penalty", "n", F.sqrt(F.col("totals") / F.col("n")).alias("rmse")
        )

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save the model to a new folder. The executors write each effect table directly to Parquet."""
        tables = enumerate(table.lookup.table for table in self.tables)
        run_concurrently(
            spark,
            (
                partial(table.write.parquet, f"{folder}/effects-{i}")
                for i, table in tables
            ),
        )
        write_parameters(
            spark,
            folder,
            vars(self)
            | {"tables": [(table.term, table.n_steps) for table in self.tables]},
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Self:
        """Load a saved model from its self-contained folder."""

        def read_table(i: int, term: str, n_steps: int) -> EffectTable:
            return EffectTable(
                term,
                n_steps,
                Lookup.stored(spark.read.parquet(f"{folder}/effects-{i}"), ["_level"]),
            )

        params = read_parameters(spark, folder)
        tables = run_concurrently(
            spark,
            (
                partial(read_table, i, *table)
                for i, table in enumerate(params["tables"])
            ),
        )
        return cls(**params | {"tables": tables})

    @property
    def _penalty_array(self) -> Column:
        return double_array_literal(self.penalties).alias("penalty")

    def _steps(self) -> DataFrame:
        """Return one row per ``step`` and ``level``, with its ``effects`` indexed by penalty."""
        step_dfs, first_step = [], 1
        for table in self.tables:
            steps = table.lookup.table.select(
                "_level", "n", F.posexplode("effects").alias("step", "effects")
            )
            id_columns = {"step": F.col("step") + first_step, "term": F.lit(table.term)}
            step_dfs.append(
                steps.select(
                    *alias_columns(id_columns),
                    F.col("_level").cast("string").alias("level"),
                    "n",
                    "effects",
                )
            )
            first_step += table.n_steps
        return reduce(DataFrame.union, step_dfs)

    def _with_effects(self, rows: DataFrame) -> DataFrame:
        # Join tables that are too large to broadcast first, so that rows are shuffled while they are still narrow.
        for i, table in sorted(
            enumerate(self.tables), key=lambda item: item[1].lookup.is_small
        ):
            rows = table.attach_to(rows, f"_effects_{i}")
        return rows.withColumn("_mean", F.lit(self.mean).cast("double"))

    def _prediction_sql(self, penalty_index: int) -> str:
        return " + ".join(
            [
                "_mean",
                *(
                    f"coalesce(get(_effects_{i}, {penalty_index}), 0)"
                    for i in range(len(self.tables))
                ),
            ]
        )


def fit_additive(
    rows: DataFrame, terms: Terms, penalties: Sequence[float]
) -> AdditiveModel:
    """Fit an additive model to the labeled rows in one pass over the terms, for all ``penalties`` at once."""
    rows = rows.filter(F.col(terms.label).isNotNull())
    try:
        cross_products = compute_cross_products(
            rows, list(dict.fromkeys(terms.coarse)), [terms.label]
        )
    except TooManyLevelsError:
        return fit_additive(
            rows, Terms(terms.label, (), [*terms.coarse, *terms.fine]), penalties
        )

    tables = _fit_coarse_effects(rows.sparkSession, cross_products, terms, penalties)
    model = AdditiveModel(
        terms.label,
        penalties,
        cross_products.n,
        cross_products.mean(terms.label),
        cross_products.variance(terms.label),
        tables,
    )
    for term, steps in groupby(terms.fine):
        model = replace(
            model,
            tables=[
                *model.tables,
                _fit_fine_effects(rows, model, term, len(list(steps))),
            ],
        )
    return model


def _fit_coarse_effects(
    spark: SparkSession,
    cross_products: CrossProducts,
    terms: Terms,
    penalties: Sequence[float],
) -> list[EffectTable]:
    """Fit the coarse terms, using level co-occurrence counts to update the residual totals after each term."""
    counts = cross_products.matrix[INTERCEPT]
    residual_totals = np.outer(
        cross_products.centred_products(terms.label), np.ones(len(penalties))
    )
    tables = []
    for term in terms.coarse:
        levels = cross_products.level_columns[term]
        columns = list(levels.values())
        effects = residual_totals[columns] / np.add.outer(counts[columns], penalties)
        residual_totals -= cross_products.matrix[:, columns] @ effects
        rows = [
            (level, int(n), [effect])
            for level, n, effect in zip(levels, counts[columns], effects)
        ]
        lookup = Lookup.local(
            spark, rows, "_level string, n bigint, effects array<array<double>>"
        )
        tables.append(EffectTable(term, 1, lookup))
    return tables


def _fit_fine_effects(
    rows: DataFrame, model: AdditiveModel, term: str, n_steps: int
) -> EffectTable:
    """Fit a fine term from the model's residual totals per level. Repeated steps need only the remaining totals."""
    levels = model.residual_totals(rows, by=[F.col(term).alias("_level")])
    penalties = double_array_literal(model.penalties)
    steps = [f"step_{step}" for step in range(n_steps)]
    for step in steps:
        effects = F.zip_with(
            "totals",
            penalties,
            lambda total, penalty: regularized_mean(total, "n", penalty),
        )
        remaining = F.zip_with(
            "totals", step, lambda total, effect: total - F.col("n") * effect
        )
        levels = levels.withColumn(step, effects).withColumn("totals", remaining)
    table = levels.select("_level", "n", F.array(*steps).alias("effects"))
    return EffectTable(term, n_steps, Lookup.computed(table, ["_level"]))
