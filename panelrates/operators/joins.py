"""Many-to-one joins that handle skewed join keys.

A lookup table is broadcast only after its size has been measured. Larger tables use a shuffle join, with hot
keys salted to spread their rows across tasks. Both strategies are null-safe.
"""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    NumericType,
    StringType,
    StructType,
)

from panelrates.functions.columns import all_not_null, alias_columns
from panelrates.runtime import to_arrow_table, materialize

BROADCAST_BYTES = 64 * 2**20
# A key is hot if it has more than 1 / KEY_SHARES of the rows, so there are fewer than KEY_SHARES hot keys.
KEY_SHARES = 10_000
# A single task can handle this many rows, regardless of their fraction of the total.
MIN_ROWS_PER_SALT = 50_000

# Sized so that the average hash bucket holds half the row count at which a key becomes hot.
_KEY_BUCKETS = 2 * KEY_SHARES
_FIELD_BYTES = 8
# Per-row overhead in a broadcast hash table, excluding field data.
_ROW_OVERHEAD_BYTES = 56


def _variable_width_bytes(column: Column, data_type: DataType) -> Column | None:
    if isinstance(data_type, StringType | BinaryType):
        return F.octet_length(column)
    if isinstance(data_type, ArrayType) and isinstance(
        data_type.elementType, NumericType
    ):
        return F.array_size(column) * _FIELD_BYTES
    if isinstance(data_type, ArrayType) and isinstance(
        data_type.elementType, ArrayType
    ):
        return _variable_width_bytes(
            F.flatten(F.array_compact(column)), data_type.elementType
        )
    if isinstance(data_type, ArrayType | MapType | StructType):
        return F.octet_length(F.to_json(column))
    return None


def fits_broadcast(table: DataFrame) -> bool:
    """Scan ``table`` and return whether its estimated uncompressed hash table size is within ``BROADCAST_BYTES``."""
    variable_bytes = [
        _variable_width_bytes(F.col(field.name), field.dataType)
        for field in table.schema
    ]
    fixed_bytes = F.count("*") * (
        _ROW_OVERHEAD_BYTES + _FIELD_BYTES * len(variable_bytes)
    )
    totals = table.agg(
        fixed_bytes, *(F.sum(size) for size in variable_bytes if size is not None)
    ).first()
    return sum(total or 0 for total in totals) <= BROADCAST_BYTES


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """Add a broadcast hint to ``table`` if its measured size is within the broadcast threshold."""
    return F.broadcast(table) if fits_broadcast(table) else table


def null_safe_join(
    rows: DataFrame, table: DataFrame, join_keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join using null-safe equality, keeping the key columns from ``rows`` only."""
    key_aliases = {key: f"_joined_{key}" for key in join_keys}
    join_conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in key_aliases.items()
    ]
    return rows.join(table.withColumnsRenamed(key_aliases), join_conditions, how).drop(
        *key_aliases.values()
    )


@dataclass(frozen=True)
class Lookup:
    """A lookup table with at most one row per join key. ``is_small`` marks it as safe to broadcast.

    ``has_complete_keys`` declares that the join keys contain no nulls. If there are also no hot keys, a large table
    already partitioned by its keys is joined without being reshuffled.
    """

    table: DataFrame
    keys: Sequence[str]
    is_small: bool
    has_complete_keys: bool = False

    @classmethod
    def stored(cls, table: DataFrame, join_keys: Sequence[str]) -> Self:
        """Create a lookup from a table that is cheap to scan twice: once for its size and once for the join."""
        return cls(table, join_keys, fits_broadcast(table))

    @classmethod
    def computed(cls, table: DataFrame, join_keys: Sequence[str]) -> Self:
        """Create a lookup from a query, materializing the result so that it runs only once."""
        return cls.stored(materialize(table), join_keys)

    @classmethod
    def local(
        cls, spark: SparkSession, rows: Iterable[Sequence], schema: str, n_keys: int = 1
    ) -> Self:
        """Create a lookup from model parameters, sized on the driver. The first ``n_keys`` columns are join keys."""
        table = to_arrow_table(rows, schema)
        size_bytes = table.nbytes + table.num_rows * (
            _ROW_OVERHEAD_BYTES + _FIELD_BYTES * table.num_columns
        )
        return cls(
            spark.createDataFrame(table),
            table.column_names[:n_keys],
            size_bytes <= BROADCAST_BYTES,
        )

    def attach_to(self, rows: DataFrame, how: str = "left") -> DataFrame:
        """Join the lookup's non-key columns to ``rows``. With ``how="inner"``, unmatched rows are dropped."""
        if self.is_small:
            return null_safe_join(rows, F.broadcast(self.table), self.keys, how)
        return self._salted_join(rows, how)

    def _salted_join(self, rows: DataFrame, how: str) -> DataFrame:
        hot_keys_df = F.broadcast(_find_hot_keys(rows, self.keys))
        if self.has_complete_keys and hot_keys_df.isEmpty():
            # Salting or null-safe equality would change the join keys and force Spark to reshuffle the table.
            joined_df = rows.join(self.table.hint("merge"), list(self.keys), how)
            return joined_df.select(
                *dict.fromkeys([*rows.columns, *self.table.columns])
            )
        n_salts = F.coalesce("_salts", F.lit(1))
        # Hash the row for a deterministic salt, so a retried task sends each row to the same partition.
        salted_df = null_safe_join(rows, hot_keys_df, self.keys).select(
            *rows.columns, F.pmod(F.xxhash64(*rows.columns), n_salts).alias("_salt")
        )
        replicated_df = null_safe_join(self.table, hot_keys_df, self.keys).select(
            *self.table.columns,
            F.explode(F.sequence(F.lit(0), n_salts - 1)).alias("_salt"),
        )
        # Force a sort-merge join: Spark estimates size from compressed files and might otherwise broadcast the table.
        return null_safe_join(
            salted_df, replicated_df.hint("merge"), [*self.keys, "_salt"], how
        ).drop("_salt")


def _find_hot_keys(rows: DataFrame, join_keys: Sequence[str]) -> DataFrame:
    """Return the hot keys (fewer than ``KEY_SHARES``) with the number of ``_salts`` needed to balance each one.

    To avoid shuffling every key, only keys in hash buckets above the hot key threshold are counted.
    """
    bucket = F.pmod(F.xxhash64(*join_keys), F.lit(_KEY_BUCKETS))
    bucket_counts = dict(rows.groupBy(bucket).count().collect())
    rows_per_salt = max(sum(bucket_counts.values()) / KEY_SHARES, MIN_ROWS_PER_SALT)
    candidates_df = rows.filter(
        bucket.isin(
            [bucket_id for bucket_id, n in bucket_counts.items() if n > rows_per_salt]
        )
    )
    salt_counts_df = candidates_df.groupBy(*join_keys).agg(
        F.ceil(F.count("*") / rows_per_salt).alias("_salts")
    )
    return materialize(salt_counts_df.filter(F.col("_salts") > 1))


def with_group_aggregates(
    rows: DataFrame, by: Sequence[str], aggregations: Mapping[str, Column]
) -> DataFrame:
    """Compute aggregates per group and join them back to each row.

    This is equivalent to a window partitioned by ``by``, but avoids processing a whole group in one task.
    """
    return Lookup.computed(
        rows.groupBy(*by).agg(*alias_columns(aggregations)), by
    ).attach_to(rows)


def with_lagged_mean(
    rows: DataFrame,
    value_col: str,
    series_keys: Sequence[str],
    period_col: str,
    name: str,
) -> DataFrame:
    """Add the mean of ``value_col`` for each row's series at ``period_col`` - 1, or null if any key is null.

    A window computes this in one shuffle. Hot series are salted across tasks, so no task sees a whole series;
    their means are aggregated separately and joined back.
    """
    join_keys = [*series_keys, period_col]
    period = F.col(period_col).cast("long")
    hot_key_lookup = Lookup(
        _find_hot_keys(rows, series_keys), series_keys, is_small=True
    )
    hot_rows_df = hot_key_lookup.attach_to(
        rows.filter(all_not_null(*join_keys)), "inner"
    )
    hot_means_df = materialize(
        hot_rows_df.groupBy(*series_keys, (period + 1).alias(period_col)).agg(
            F.avg(value_col).alias("_hot_mean")
        )
    )
    enriched_df = Lookup(
        hot_means_df, join_keys, fits_broadcast(hot_means_df), has_complete_keys=True
    ).attach_to(hot_key_lookup.attach_to(rows))

    salt = F.pmod(F.xxhash64(*rows.columns), F.col("_salts"))
    lag_window = (
        Window.partitionBy(*series_keys, "_salt")
        .orderBy(period_col)
        .rangeBetween(-1, -1)
    )
    window_mean = F.when(
        all_not_null(*join_keys) & F.col("_salt").isNull(),
        F.avg(value_col).over(lag_window),
    )
    salted_df = enriched_df.withColumns({"_salt": salt, period_col: period})
    result_df = salted_df.select(
        *rows.columns, F.coalesce("_hot_mean", window_mean).alias(name)
    )
    return result_df.withColumn(
        period_col, F.col(period_col).cast(rows.schema[period_col].dataType)
    )


def with_level_aggregates(
    rows: DataFrame, prefixes: Mapping[str, str], aggregations: Mapping[str, Column]
) -> DataFrame:
    """Star join per-level aggregates for each column in ``prefixes``, naming them ``<prefix>_<aggregation>``.

    The aggregates for all levels of all columns are computed in one scan.
    """
    columns = list(prefixes)
    grouped_by = F.coalesce(
        *(F.when(F.grouping(column) == 0, column) for column in columns)
    )
    aggregates_df = materialize(
        rows.groupingSets([[column] for column in columns], *columns).agg(
            grouped_by.alias("_grouped_by"), *alias_columns(aggregations)
        )
    )
    can_broadcast_all = fits_broadcast(aggregates_df)
    for column, prefix in prefixes.items():
        lookup_df = aggregates_df.filter(F.col("_grouped_by") == column).select(
            column, *(F.col(name).alias(f"{prefix}_{name}") for name in aggregations)
        )
        rows = Lookup(
            lookup_df, [column], can_broadcast_all or fits_broadcast(lookup_df)
        ).attach_to(rows)
    return rows


def _prepare_join_keys(right_df: DataFrame, key: str) -> DataFrame:
    keys_df = right_df.select(key).dropna()
    # Duplicates are harmless in a broadcast join. Deduplicate before a shuffle, where a frequent key would cause skew.
    return F.broadcast(keys_df) if fits_broadcast(keys_df) else keys_df.distinct()


def semi_join(rows: DataFrame, right_df: DataFrame, key: str) -> DataFrame:
    """Return the rows whose ``key`` has a match in ``right_df``."""
    return rows.join(_prepare_join_keys(right_df, key), key, "left_semi")


def anti_join(rows: DataFrame, right_df: DataFrame, key: str) -> DataFrame:
    """Return the rows whose ``key`` has no match in ``right_df``."""
    return rows.join(_prepare_join_keys(right_df, key), key, "left_anti")
