"""Helpers for recoding and ordering categorical levels."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from panelrates.functions.columns import ColumnOrName, as_column


def _map_lookup(column: ColumnOrName, mapping: Mapping) -> Column:
    return F.try_element_at(
        F.map_from_arrays(F.lit(list(mapping)), F.lit(list(mapping.values()))), column
    )


def recode(column: ColumnOrName, mapping: Mapping[str, str]) -> Column:
    """Replace values using ``mapping``, leaving unmapped values unchanged."""
    return F.coalesce(_map_lookup(column, mapping), as_column(column))


def level_position(column: ColumnOrName, levels: Sequence[str]) -> Column:
    """Return the value's 1-based position in ``levels``, or null if it is not found."""
    return _map_lookup(
        column, {level: position for position, level in enumerate(levels, 1)}
    )


def bucketize(column: ColumnOrName, inner_breaks: Sequence[float]) -> Column:
    """Return the 1-based bucket index, using right-closed intervals split at the ascending ``inner_breaks``."""
    column = as_column(column)
    bucket = F.when(column.isNull(), F.lit(None).cast("int"))
    for position, upper_bound in enumerate(inner_breaks, 1):
        bucket = bucket.when(column <= upper_bound, position)
    return bucket.otherwise(len(inner_breaks) + 1)
