"""Pairwise correlations for numeric columns and association measures for categorical columns."""

import math
from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from panelrates.functions.columns import all_not_null, as_double, explode_records

_PAIR_COLUMNS = ["column_a", "column_b"]


def _pair_names(columns: Sequence[str]) -> list[Column]:
    names_by_side = zip(*combinations(columns, 2))
    return [
        F.lit(list(names))[F.col("pair")].alias(alias)
        for alias, names in zip(_PAIR_COLUMNS, names_by_side)
    ]


def _group_by_pair(df: DataFrame, columns: Sequence[str]) -> GroupedData:
    """Group by ``pair``, padding with one null row per pair so that pairs without data appear in the result."""
    all_pairs_df = df.sparkSession.range(0, math.comb(len(columns), 2), numPartitions=1)
    padding_df = all_pairs_df.select(F.col("id").cast("int").alias("pair"))
    return df.unionByName(padding_df, allowMissingColumns=True).groupBy("pair")


def correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute each column pair's Pearson correlation in one scan, over the ``n`` rows where both are non-null.

    The correlation is null if either column is constant in those rows. Each pair is centered on its own running
    means, so values in other rows cannot affect it.
    """
    pairs = explode_records(
        {"pair": pair, "a": as_double(a), "b": as_double(b)}
        for pair, (a, b) in enumerate(combinations(columns, 2))
    )
    both_vary = (F.min("a") < F.max("a")) & (F.min("b") < F.max("b"))
    correlation = F.try_divide(
        F.regr_sxy("a", "b"),
        F.sqrt(F.regr_sxx("a", "b")) * F.sqrt(F.regr_syy("a", "b")),
    )
    stats_df = _group_by_pair(
        df.select(pairs).filter(all_not_null("a", "b")), columns
    ).agg(
        F.regr_count("a", "b").alias("n"),
        F.when(both_vary, correlation).alias("correlation"),
    )
    return stats_df.select(*_pair_names(columns), "n", "correlation")


def category_associations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute each column pair's Pearson chi-square and Cramer's V, over the ``n`` rows where both are non-null.

    Rows are first aggregated into contingency tables, whose size depends only on column cardinality.
    """
    pairs = explode_records(
        {"pair": pair, "a": F.col(a).cast("string"), "b": F.col(b).cast("string")}
        for pair, (a, b) in enumerate(combinations(columns, 2))
    )
    joint_counts_df = df.groupBy(*columns).count().select(pairs, "count")
    contingency_df = (
        joint_counts_df.filter(all_not_null("a", "b"))
        .groupBy("pair", "a", "b")
        .agg(F.sum("count").alias("observed"))
    )
    marginal_keys = {"n": ["pair"], "n_a": ["pair", "a"], "n_b": ["pair", "b"]}
    contingency_df = contingency_df.withColumns(
        {
            name: F.sum("observed").over(Window.partitionBy(*keys))
            for name, keys in marginal_keys.items()
        }
    ).withColumn(
        "b_number", F.dense_rank().over(Window.partitionBy("pair").orderBy("b"))
    )

    proportion_a = F.col("n_a") / F.col("n")
    expected = proportion_a * F.col("n_b")
    nonempty_cell_contribution = F.sum((F.col("observed") - expected) ** 2 / expected)
    # An empty cell contributes exactly its expected count, so empty cells need not be materialized.
    empty_cell_contribution = proportion_a * (F.col("n") - F.sum("n_b"))
    level_contributions_df = contingency_df.groupBy("pair", "n", "a", "n_a").agg(
        (nonempty_cell_contribution + empty_cell_contribution).alias("part"),
        F.max("b_number").alias("b_number"),
    )

    min_dof = F.least(F.count("a"), F.max("b_number")) - 1
    chi_square = F.when(min_dof > 0, F.sum("part"))
    stats_df = _group_by_pair(level_contributions_df, columns).agg(
        F.coalesce(F.max("n"), F.lit(0)).alias("n"),
        chi_square.alias("chi_square"),
        F.sqrt(F.try_divide(chi_square, as_double(F.max("n")) * min_dof)).alias(
            "cramers_v"
        ),
    )
    return stats_df.select(*_pair_names(columns), "n", "chi_square", "cramers_v")
