"""Histogram and box plot statistics, and skewness comparisons across transformations."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelrates.functions.columns import as_double, alias_columns, explode_records
from panelrates.functions.levels import level_position
from panelrates.operators.joins import Lookup
from panelrates.operators.quantiles import exact_quantiles, value_counts
from panelrates.operators.ranking import flag_best

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}
# Tukey's fences lie this many interquartile ranges below Q1 and above Q3.
IQR_MULTIPLIER = 1.5
# A value within this distance of a fence, or this fraction of a bin width above an edge, is treated as on it.
FENCE_TOLERANCE = 1e-9
EDGE_TOLERANCE = 1e-8


def histogram(rows: DataFrame, value: str, bins: int = 30) -> DataFrame:
    """Count non-null values in equal-width bins centered on multiples of the bin width.

    The width is (max - min) / (bins - 1). Bins are closed on the right, the first one on both sides, and
    empty bins are kept. A constant column produces a single bin.
    """
    if bins < 2:
        raise ValueError("A histogram needs at least two bins")
    values_df = rows.select(as_double(value).alias("value")).filter(
        F.col("value").isNotNull()
    )
    min_value, max_value = values_df.agg(F.min("value"), F.max("value")).first()
    if min_value == max_value:
        origin = min_value or 0.0
        width = 0.0
        n_bins = int(min_value is not None)
        bin_index = F.lit(0)
    else:
        width = (max_value - min_value) / (bins - 1)
        origin = width / 2 + math.floor((min_value - width / 2) / width) * width
        n_bins = math.ceil((max_value - origin) / width - EDGE_TOLERANCE)
        bin_index = F.greatest(
            F.ceil((F.col("value") - origin) / width - EDGE_TOLERANCE) - 1, F.lit(0)
        )

    binned_df = values_df.select(
        bin_index.cast("int").alias("bin"), F.lit(1).alias("n")
    )
    all_bins_df = rows.sparkSession.range(0, n_bins, numPartitions=1).select(
        F.col("id").cast("int"), F.lit(0)
    )
    counts_df = binned_df.union(all_bins_df).groupBy("bin").agg(F.sum("n").alias("n"))
    lower_edge = origin + F.col("bin") * width
    return counts_df.select(
        "bin",
        lower_edge.alias("lower_edge"),
        (lower_edge + width).alias("upper_edge"),
        "n",
    )


def _quartile_columns() -> dict[str, Column]:
    return {name: F.col("quantiles")[index] for index, name in enumerate(QUARTILES)}


def _with_fences(rows: DataFrame) -> DataFrame:
    quartiles = _quartile_columns()
    fence_offset = IQR_MULTIPLIER * (quartiles["q3"] - quartiles["q1"])
    fences = {
        "lower_fence": quartiles["q1"] - fence_offset,
        "upper_fence": quartiles["q3"] + fence_offset,
    }
    return rows.withColumns(quartiles | fences).drop("quantiles")


def _is_outlier(value: str) -> Column:
    distance_beyond_fence = F.greatest(
        F.col("lower_fence") - F.col(value), F.col(value) - F.col("upper_fence")
    )
    return distance_beyond_fence > FENCE_TOLERANCE


def _build_fence_lookup(counts_df: DataFrame, by: Sequence[str]) -> Lookup:
    quartiles_df = exact_quantiles(counts_df, list(QUARTILES.values()), by).drop("n")
    return Lookup.computed(_with_fences(quartiles_df), by)


def _aggregate_box_stats(
    counts_with_fences_df: DataFrame, by: Sequence[str]
) -> DataFrame:
    is_outlier = _is_outlier("value")
    inlier_value = F.when(~is_outlier, F.col("value"))
    return counts_with_fences_df.groupBy(*by).agg(
        F.sum("frequency").alias("n"),
        *(F.min(name).alias(name) for name in QUARTILES),
        F.min(F.least(inlier_value, "q1")).alias("whisker_low"),
        F.max(F.greatest(inlier_value, "q3")).alias("whisker_high"),
        F.sum(F.when(is_outlier, F.col("frequency")).otherwise(0)).alias("n_outliers"),
    )


def box_stats(rows: DataFrame, value: str, by: Sequence[str]) -> DataFrame:
    """Compute exact quartiles, whiskers and outlier counts per group, for groups of any size."""
    counts_df = value_counts(rows, value, by)
    return _aggregate_box_stats(
        _build_fence_lookup(counts_df, by).attach_to(counts_df), by
    )


def _with_summary_fences(
    summary: DataFrame, value: str, by: Sequence[str]
) -> DataFrame:
    quantiles = F.percentile(value, list(QUARTILES.values())).over(
        Window.partitionBy(*by)
    )
    return _with_fences(
        summary.filter(F.col(value).isNotNull()).withColumn("quantiles", quantiles)
    )


def summary_box_stats(summary: DataFrame, value: str, by: Sequence[str]) -> DataFrame:
    """Compute ``box_stats`` in one shuffle, for groups known to be small (e.g. one row per country)."""
    values_df = summary.select(
        *by, as_double(value).alias("value"), F.lit(1).alias("frequency")
    )
    return _aggregate_box_stats(_with_summary_fences(values_df, "value", by), by)


def summary_box_outliers(
    summary: DataFrame, value: str, by: Sequence[str]
) -> DataFrame:
    """Compute ``box_outliers`` in one shuffle. Like ``summary_box_stats``, this assumes small groups."""
    outliers_df = _with_summary_fences(summary, value, by).filter(_is_outlier(value))
    return outliers_df.select(*summary.columns, "lower_fence", "upper_fence")


def box_outliers(rows: DataFrame, value: str, by: Sequence[str]) -> DataFrame:
    """Return the rows outside their group's Tukey fences, with ``lower_fence`` and ``upper_fence`` added."""
    with_fences_df = _build_fence_lookup(value_counts(rows, value, by), by).attach_to(
        rows, "inner"
    )
    return with_fences_df.filter(_is_outlier(value)).select(
        *rows.columns, "lower_fence", "upper_fence"
    )


def approx_quartiles(
    rows: DataFrame, value: str, by: Sequence[str], relative_error: float = 2e-4
) -> DataFrame:
    """Estimate quartiles from mergeable sketches in a single scan, with the exact count, minimum and maximum."""
    quartiles = F.percentile_approx(
        value, list(QUARTILES.values()), math.ceil(1 / relative_error)
    )
    min_col, max_col = f"min_{value}", f"max_{value}"
    aggregations = {
        "n": F.count("*"),
        min_col: F.min(value),
        "quantiles": quartiles,
        max_col: F.max(value),
    }
    summary_df = (
        rows.filter(F.col(value).isNotNull())
        .groupBy(*by)
        .agg(*alias_columns(aggregations))
    )
    return summary_df.select(
        *by, "n", min_col, *alias_columns(_quartile_columns()), max_col
    )


def compare_skewness(rows: DataFrame, transforms: Mapping[str, Column]) -> DataFrame:
    """Compute each transform's mean, standard deviation and skewness, flagging the least skewed as ``is_best``."""
    values_df = rows.select(
        *(value.alias(f"value_{i}") for i, value in enumerate(transforms.values()))
    )
    moments_df = values_df.select(
        explode_records(
            {
                "transform": name,
                "n": F.count(value),
                "mean": F.avg(value),
                "sd": F.stddev_pop(value),
                "skewness": F.when(F.min(value) < F.max(value), F.skewness(value)),
            }
            for name, value in zip(transforms, values_df.columns)
        )
    )
    return flag_best(
        moments_df, F.abs("skewness"), level_position("transform", list(transforms))
    )
