"""Row numbering, top-n with ties, and best-candidate selection."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelrates.functions.columns import ColumnOrName, as_column
from panelrates.functions.levels import level_position
from panelrates.functions.statistics import rounded_sort_key
from panelrates.operators.joins import Lookup
from panelrates.runtime import materialize

_SCORE_DECIMALS = 12


def with_row_number(
    df: DataFrame,
    order: Sequence[ColumnOrName],
    by: Sequence[str] = (),
    name: str = "position",
) -> DataFrame:
    """Add a 1-based row number within each ``by`` group. ``order`` must define a total ordering.

    Rows are sorted within range partitions, so neither a large group nor a skewed leading sort key
    ends up in a single task.
    """
    sorted_df = df.repartitionByRange(*by, *order).sortWithinPartitions(*by, *order)
    # Materialize these nondeterministic IDs so they stay stable.
    id_columns = {
        "_slice": F.spark_partition_id(),
        "_serial": F.monotonically_increasing_id(),
    }
    indexed_df = materialize(sorted_df.withColumns(id_columns))
    keys = [*by, "_slice"]
    partitions = indexed_df.groupBy(*keys).agg(
        F.count("*").alias("_size"), F.max("_serial").alias("_last_serial")
    )
    last_row_number = F.sum("_size").over(Window.partitionBy(*by).orderBy("_slice"))
    offsets = partitions.select(
        *keys, (last_row_number - F.col("_last_serial")).alias("_shift")
    )
    # Without grouping there is only one offset per partition, so skip the lookup's size check.
    lookup = (
        Lookup.computed(offsets, keys) if by else Lookup(offsets, keys, is_small=True)
    )
    return lookup.attach_to(indexed_df).select(
        *df.columns, (F.col("_serial") + F.col("_shift")).alias(name)
    )


def rank_levels(
    summary: DataFrame, level: str, measure: str, descending: bool = False
) -> DataFrame:
    """Add ``position`` by ``measure`` to a summary with one row per level, breaking ties by level, nulls last.

    Intended for bounded-cardinality categories such as countries. Use ``with_row_number`` otherwise.
    """
    measure_order = (
        F.desc_nulls_last(measure) if descending else F.asc_nulls_last(measure)
    )
    position = F.row_number().over(
        Window.orderBy(measure_order, F.asc_nulls_last(level))
    )
    return summary.withColumn("position", position)


def with_level_positions(
    df: DataFrame, column: str, leading: Sequence[str], name: str
) -> DataFrame:
    """Add the position of each row's level: ``leading`` first, then the other levels in sorted order."""
    other_levels = df.select(column).filter(~F.col(column).isin(*leading)).distinct()
    positions = Lookup.computed(
        with_row_number(other_levels, [column], name=name), [column]
    )
    position = F.coalesce(level_position(column, leading), F.col(name) + len(leading))
    return positions.attach_to(df).withColumn(name, position.cast("int"))


def top_n(summary: DataFrame, measure: str, n: int, largest: bool = True) -> DataFrame:
    """Return the summary rows whose ``rank`` by ``measure`` is at most ``n``, including ties at the cutoff.

    Spark applies the limit within each partition first, then ranks only the remaining rows.
    """
    order = F.desc(measure) if largest else F.asc(measure)
    ranked = summary.filter(F.col(measure).isNotNull()).withColumn(
        "rank", F.rank().over(Window.orderBy(order))
    )
    return ranked.filter(F.col("rank") <= n)


def top_n_per_group(
    df: DataFrame, measure: str, n: int, by: Sequence[str]
) -> DataFrame:
    """Return each group's rows with ``rank`` at most ``n`` by descending ``measure``, including ties.

    Ranks distinct values rather than rows, so a large number of tied rows is never shuffled to a single task.
    """
    keys = [*by, measure]
    desc_window = Window.partitionBy(*by).orderBy(F.desc(measure))
    counts = (
        df.filter(F.col(measure).isNotNull())
        .groupBy(*keys)
        .agg(F.count("*").alias("_n"))
    )
    top_values = counts.withColumn("_place", F.row_number().over(desc_window)).filter(
        F.col("_place") <= n
    )
    ranks = top_values.select(
        *keys, (F.sum("_n").over(desc_window) - F.col("_n") + 1).alias("rank")
    )
    top_ranks = ranks.filter(F.col("rank") <= n).withColumn(
        "rank", F.col("rank").cast("int")
    )
    return Lookup.computed(top_ranks, keys).attach_to(df, "inner")


def lowest_per_group(
    df: DataFrame, score: str, tie_break: str, by: Sequence[str]
) -> DataFrame:
    """Return each group's row with the lowest non-null ``score``, breaking ties by the lowest ``tie_break``."""
    value_columns = [column for column in df.columns if column not in by]
    best_row = F.min_by(
        F.struct(*value_columns), F.struct(rounded_sort_key(score), tie_break)
    )
    scored = df.filter(F.col(score).isNotNull())
    return scored.groupBy(*by).agg(best_row.alias("_winner")).select(*by, "_winner.*")


def flag_best(
    candidates: DataFrame, score: ColumnOrName, *tie_breaks: ColumnOrName
) -> DataFrame:
    """Add ``is_best`` to a fixed list of candidates: true only for the lowest non-null ``score``."""
    window = Window.orderBy(
        rounded_sort_key(score, _SCORE_DECIMALS).asc_nulls_last(), *tie_breaks
    )
    return candidates.withColumn(
        "is_best", (F.row_number().over(window) == 1) & as_column(score).isNotNull()
    )
