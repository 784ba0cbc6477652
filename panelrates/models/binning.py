"""Candidate split thresholds for trees, computed from exact value counts over all rows."""

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelrates.runtime import frugally, short_lived_scratch, write_scratch


def compute_bin_thresholds(
    df: DataFrame, n_features: int, n_bins: int, weight_col: str | None = None
) -> list[np.ndarray]:
    """Return ascending thresholds that divide each feature of the ``point`` array into at most ``n_bins`` bins.

    Each distinct value gets its own bin if there are few enough. Otherwise the bins are approximately
    equal-frequency. Nulls are ignored. ``weight_col``, if given, holds the number of rows each point represents.
    """
    values_df = df.select("*", F.posexplode("point").alias("feature", "value")).filter(
        F.col("value").isNotNull()
    )
    counts_df = values_df.groupBy("feature", "value").agg(
        F.sum(weight_col or F.lit(1)).alias("count")
    )
    partitioned_df = counts_df.repartitionByRange("feature", "value").withColumn(
        "slice", F.spark_partition_id()
    )
    keys = ["feature", "slice"]
    feature_window = Window.partitionBy("feature")
    with short_lived_scratch(df.sparkSession), frugally(df.sparkSession):
        staged_df = write_scratch(partitioned_df, "feature-values")
        partition_stats_df = staged_df.groupBy(*keys).agg(
            F.sum("count").alias("n_rows"), F.count("*").alias("n_values")
        )
        partition_stats_df = partition_stats_df.select(
            *keys,
            (
                F.sum("n_rows").over(feature_window.orderBy("slice")) - F.col("n_rows")
            ).alias("earlier"),
            F.sum("n_rows").over(feature_window).alias("all_rows"),
            F.sum("n_values").over(feature_window).alias("all_values"),
        )
        rank = (
            F.col("earlier")
            + F.sum("count").over(Window.partitionBy(*keys).orderBy("value"))
            - F.col("count") / 2
        )
        bin_id = F.when(F.col("all_values") <= n_bins, rank).otherwise(
            F.floor(rank * n_bins / F.col("all_rows"))
        )
        binned_df = staged_df.join(F.broadcast(partition_stats_df), keys).withColumn(
            "bin", bin_id
        )
        bins = (
            binned_df.groupBy("feature", "bin")
            .agg(F.min("value"), F.max("value"))
            .collect()
        )

    features, _, bin_min, bin_max = np.array(sorted(bins), float).reshape(-1, 4).T
    midpoints = bin_max[:-1] / 2 + bin_min[1:] / 2
    thresholds = np.where(midpoints < bin_min[1:], midpoints, bin_max[:-1])
    return [
        thresholds[(features[:-1] == feature) & (features[1:] == feature)]
        for feature in range(n_features)
    ]
