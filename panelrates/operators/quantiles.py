"""Exact quantiles for groups of any size, linearly interpolated at sorted position (n - 1) * p."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelrates.functions.columns import ColumnOrName, as_double
from panelrates.operators.joins import Lookup
from panelrates.runtime import materialize

# Spark's built-in percentile holds a group's distinct values in memory, so it is only used up to this limit.
MAX_VALUES_IN_MEMORY = 200_000
# Above the limit, values are range-partitioned and sorted, which can spill to disk.
VALUES_PER_SLICE = 100_000
MAX_SLICES = 50_000


def value_counts(
    df: DataFrame, value: ColumnOrName, by: Sequence[str] = ()
) -> DataFrame:
    """Materialize the ``frequency`` of each non-null ``value`` per group, which is enough to compute quantiles."""
    values = df.select(*by, as_double(value).alias("value")).filter(
        F.col("value").isNotNull()
    )
    return materialize(
        values.groupBy(*by, "value").agg(F.count("*").alias("frequency"))
    )


def exact_quantiles(
    counts: DataFrame, probabilities: Sequence[float], by: Sequence[str] = ()
) -> DataFrame:
    """Return each group's value count ``n`` and ``quantiles`` array, given the output of ``value_counts``."""
    max_distinct, total_distinct = (
        counts.groupBy(*by).count().agg(F.max("count"), F.sum("count")).first()
    )
    if (max_distinct or 0) > MAX_VALUES_IN_MEMORY:
        n_partitions = min(math.ceil(total_distinct / VALUES_PER_SLICE), MAX_SLICES)
        return _quantiles_from_partitions(
            counts.repartitionByRange(n_partitions, *by, "value"), probabilities, by
        )
    quantiles = F.percentile(
        "value", [float(p) for p in probabilities], F.col("frequency")
    )
    return counts.groupBy(*by).agg(
        F.sum("frequency").alias("n"), quantiles.alias("quantiles")
    )


def _quantiles_from_partitions(
    counts: DataFrame, probabilities: Sequence[float], by: Sequence[str]
) -> DataFrame:
    """Compute quantiles by sorting only the range partitions that contain one, located by cumulative size."""
    partitioned = materialize(counts.withColumn("_slice", F.spark_partition_id()))
    keys = [*by, "_slice"]
    group_window = Window.partitionBy(*by)
    partition_bounds = (
        partitioned.groupBy(*keys)
        .agg(F.sum("frequency").alias("_size"))
        .withColumn("_total", F.sum("_size").over(group_window))
        .withColumn("_end", F.sum("_size").over(group_window.orderBy("_slice")))
        .withColumn("_start", F.col("_end") - F.col("_size"))
    )
    positions = [(F.col("_total") - 1) * float(p) for p in probabilities]
    target_bounds = partition_bounds.filter(
        F.exists(
            F.array(*positions),
            lambda pos: (pos > F.col("_start") - 1) & (pos < F.col("_end")),
        )
    )
    running_count = F.col("_start") + F.sum("frequency").over(
        Window.partitionBy(*keys).orderBy("value")
    )
    ranked = (
        Lookup.computed(target_bounds, keys)
        .attach_to(partitioned, "inner")
        .withColumn("_so_far", running_count)
    )
    quantiles = F.array(*map(_interpolate_at, positions))
    return ranked.groupBy(*by).agg(
        F.max("_total").alias("n"), quantiles.alias("quantiles")
    )


def _interpolate_at(position: Column) -> Column:
    lower = F.min(F.when(F.col("_so_far") > F.floor(position), F.col("value")))
    upper = F.min(F.when(F.col("_so_far") > F.ceil(position), F.col("value")))
    return lower + F.max(position - F.floor(position)) * (upper - lower)
