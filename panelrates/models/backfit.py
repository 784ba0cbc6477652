"""Backfitting: iterate over the additive model's terms until the fit no longer depends on their order.

The input is scanned twice, regardless of the number of passes. A pass needs only the label sums per level and
the co-occurrence counts of level pairs. For the coarse terms these fit in a small matrix. For the fine term they
stay in Spark, one row per level, and each pass is a single aggregation of that table.
"""

import math

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelrates.functions.columns import double_array_literal
from panelrates.functions.statistics import regularized_mean
from panelrates.models.additive import Terms
from panelrates.models.cross_products import (
    INTERCEPT,
    CrossProducts,
    compute_cross_products,
)
from panelrates.models.encoding import with_level_parameters
from panelrates.runtime import create_dataframe, materialize

_TRACE_SCHEMA = "round_no int, rmse double, max_change double"


def backfit_trace(
    df: DataFrame, terms: Terms, penalty: float, passes: int
) -> DataFrame:
    """Run backfitting and return one row per pass with its ``rmse`` and the largest change in any effect.

    Effects are initialized to 0. Each pass refits the terms in order on the residuals from the mean and the
    latest effects of the other terms. ``terms`` must have distinct coarse terms and exactly one fine term.
    """
    if len(terms.fine) != 1 or not terms.coarse:
        raise ValueError(
            "Backfitting takes at least one coarse term and exactly one fine term"
        )
    spark = df.sparkSession
    df = df.filter(F.col(terms.label).isNotNull())
    xtx = compute_cross_products(df, terms.coarse, [terms.label])
    if not xtx.n:
        return create_dataframe(
            spark,
            [(round_no + 1, None, None) for round_no in range(passes)],
            _TRACE_SCHEMA,
        )

    fine_levels_df = materialize(_aggregate_fine_levels(df, terms, xtx))
    cooccurrence = xtx.matrix
    counts = xtx.matrix[INTERCEPT]
    totals = xtx.centred_products(terms.label)
    # Per coarse level: its effect, and the sum of the fine effects over its rows.
    coarse_effects = np.zeros(len(counts))
    fine_totals = np.zeros(len(counts))
    trace = []
    for round_no in range(1, passes + 1):
        start_effects = coarse_effects.copy()
        for term in terms.coarse:
            cols = list(xtx.level_columns[term].values())
            coarse_effects[cols] = 0.0
            coarse_effects[cols] = (
                totals[cols] - fine_totals[cols] - cooccurrence[cols] @ coarse_effects
            ) / (counts[cols] + penalty)

        prev_effects = start_effects if trace else None
        fine_totals, fine_gain, fine_change = _refit_fine_term(
            fine_levels_df, coarse_effects, prev_effects, penalty
        )
        # Gain is the reduction in mean squared error from a set of effects.
        coarse_gain = (
            coarse_effects @ (2 * totals - cooccurrence @ coarse_effects) / xtx.n
        )
        rmse = math.sqrt(max(xtx.variance(terms.label) - coarse_gain - fine_gain, 0.0))
        trace.append(
            (round_no, rmse, max(fine_change, *np.abs(coarse_effects - start_effects)))
        )
    return create_dataframe(spark, trace, _TRACE_SCHEMA)


def _aggregate_fine_levels(
    df: DataFrame, terms: Terms, xtx: CrossProducts
) -> DataFrame:
    """Aggregate each fine level's row count ``n``, centred label sum ``total`` and co-occurrence counts ``meet``.

    ``meet`` has at most one element per coarse level, regardless of the fine level's row count.
    """
    for term in terms.coarse:
        df = with_level_parameters(
            df, term, xtx.level_columns[term].items(), f"`_column_{term}` int"
        )
    exploded_df = df.select(
        F.col(terms.fine[0]).alias("level"),
        (F.col(terms.label) - xtx.mean(terms.label)).alias("centred"),
        F.explode(F.array(*(f"_column_{term}" for term in terms.coarse))).alias(
            "column"
        ),
    )
    pairs_df = exploded_df.groupBy("level", "column").agg(
        F.count("*").alias("n"), F.sum("centred").alias("total")
    )
    # The explode duplicated each row once per coarse term.
    return pairs_df.groupBy("level").agg(
        (F.sum("n") / len(terms.coarse)).alias("n"),
        (F.sum("total") / len(terms.coarse)).alias("total"),
        F.collect_list(F.struct("column", F.col("n").alias("shared"))).alias("meet"),
    )


def _refit_fine_term(
    levels_df: DataFrame,
    coarse_effects: np.ndarray,
    prev_coarse_effects: np.ndarray | None,
    penalty: float,
) -> tuple[np.ndarray, float, float]:
    """Fit the fine effects given ``coarse_effects``, recomputing the previous pass's from ``prev_coarse_effects``.

    Returns their sum over the rows of each coarse level, their reduction in mean squared error, and their
    largest absolute change.
    """

    def compute_fine_effect(effects: np.ndarray) -> Column:
        values = double_array_literal(effects)
        residual_sum = F.aggregate(
            "meet",
            F.col("total"),
            lambda acc, pair: acc - pair.shared * values[pair.column],
        )
        return regularized_mean(residual_sum, "n", penalty)

    prev_effect = (
        F.lit(0.0)
        if prev_coarse_effects is None
        else compute_fine_effect(prev_coarse_effects)
    )
    fitted_df = levels_df.withColumns(
        {"effect": compute_fine_effect(coarse_effects), "before": prev_effect}
    )
    effect = F.col("effect")
    pair_count = F.col("shared")
    by_column = fitted_df.select("n", "effect", "before", F.inline("meet")).groupBy(
        "column"
    )
    columns, row_counts, totals, gains, changes = zip(
        *by_column.agg(
            F.sum(pair_count),
            F.sum(pair_count * effect),
            F.sum(pair_count * effect * effect * (1 + 2 * penalty / F.col("n"))),
            F.max(F.abs(effect - F.col("before"))),
        ).collect()
    )
    fine_totals = np.zeros(len(coarse_effects))
    fine_totals[list(columns)] = totals
    return fine_totals, sum(gains) / sum(row_counts), max(changes)
