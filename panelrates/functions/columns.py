"""Small helpers for building column expressions."""

import operator
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return F.col(value) if isinstance(value, str) else value


def as_double(value: ColumnOrName) -> Column:
    """Cast a column to double to avoid integer overflow in products and sums of large counts."""
    return as_column(value).cast("double")


def double_array_literal(values: Iterable[float]) -> Column:
    """Build a non-empty array literal of doubles. Passing it as a string takes one JVM call regardless of length."""
    return F.split(F.lit(",".join(repr(float(value)) for value in values)), ",").cast(
        "array<double>"
    )


def all_not_null(*columns: ColumnOrName) -> Column:
    """Return a predicate that is true when all columns are non-null."""
    return reduce(operator.and_, (as_column(column).isNotNull() for column in columns))


def sum_columns(columns: Iterable[Column]) -> Column:
    """Return the row-wise sum of one or more columns."""
    return reduce(operator.add, columns)


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each expression with its key, for use in ``select`` and ``agg``."""
    return [column.alias(name) for name, column in columns.items()]


def explode_records(records: Iterable[Mapping[str, object]]) -> Column:
    """Explode each input row into one output row per record. Values may be expressions or literals."""
    structs = [
        F.struct(*(F.lit(value).alias(name) for name, value in record.items()))
        for record in records
    ]
    return F.inline(F.array(*structs))
