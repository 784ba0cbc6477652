"""Data profiling: types, ranges, missing values and distinct values. Each operator scans a column only once."""

from collections import defaultdict
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, NumericType, StructField

from panelrates.functions.columns import explode_records
from panelrates.operators.ranking import with_row_number

# 2^14 registers per HyperLogLog sketch give a standard error of about 0.8%.
SKETCH_PRECISION = 14


def _filled(field: StructField) -> Column:
    """Return the column with NaN replaced by null."""
    column = F.col(field.name)
    return (
        F.when(~F.isnan(column), column)
        if isinstance(field.dataType, DoubleType | FloatType)
        else column
    )


def _profile_column(position: int, field: StructField) -> dict[str, object]:
    column = _filled(field)
    min_max = (F.min(column), F.max(column))
    nulls = (F.lit(None), F.lit(None))
    numeric_range, text_range = (
        (min_max, nulls)
        if isinstance(field.dataType, NumericType)
        else (nulls, min_max)
    )
    return {
        "column_name": field.name,
        "position": position,
        "data_type": field.dataType.simpleString(),
        "n_rows": F.count("*"),
        "n_filled": F.count(column),
        "min_number": numeric_range[0].cast("double"),
        "max_number": numeric_range[1].cast("double"),
        "min_text": text_range[0].cast("string"),
        "max_text": text_range[1].cast("string"),
    }


def table_profile(rows: DataFrame) -> DataFrame:
    """Return one row per column with its data type, non-missing count, minimum and maximum."""
    # String min/max does not support whole-stage codegen, so aggregate numeric columns separately.
    profiles_by_type = defaultdict(list)
    for position, field in enumerate(rows.schema, 1):
        profiles_by_type[isinstance(field.dataType, NumericType)].append(
            _profile_column(position, field)
        )
    return reduce(
        DataFrame.union,
        (
            rows.select(explode_records(profiles))
            for profiles in profiles_by_type.values()
        ),
    )


def missing_fraction(rows: DataFrame) -> DataFrame:
    """Return one row per column with the count and fraction of missing (null or NaN) values."""
    missing_counts = {
        field.name: F.count("*") - F.count(_filled(field)) for field in rows.schema
    }
    return rows.select(
        explode_records(
            {
                "column_name": name,
                "n_missing": count,
                "fraction": F.try_divide(count, F.count("*")),
            }
            for name, count in missing_counts.items()
        )
    )


def distinct_counts(rows: DataFrame) -> DataFrame:
    """Return the exact distinct count of each column, counting null as one value.

    Columns are unpivoted into one value column per data type, which keeps shuffled rows narrow without casting
    numbers to strings.
    """
    data_types = list(dict.fromkeys(field.dataType for field in rows.schema))
    unpivoted_df = rows.select(
        explode_records(
            {"position": position}
            | {
                f"slot_{type_index}": (
                    F.col(field.name)
                    if field.dataType == data_type
                    else F.lit(None).cast(data_type)
                )
                for type_index, data_type in enumerate(data_types)
            }
            for position, field in enumerate(rows.schema)
        )
    )
    return unpivoted_df.distinct().select(
        explode_records(
            {
                "column_name": name,
                "n_distinct": F.count_if(F.col("position") == position),
            }
            for position, name in enumerate(rows.columns)
        )
    )


def approx_distinct_counts(
    rows: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Return the exact non-null count and approximate distinct count for each group and column."""

    def estimate_distinct_count(column: str) -> Column:
        value_hash = F.when(F.col(column).isNotNull(), F.xxhash64(column))
        return F.hll_sketch_estimate(F.hll_sketch_agg(value_hash, SKETCH_PRECISION))

    return rows.groupBy(*by).agg(
        explode_records(
            {
                "column_name": column,
                "n_values": F.count(column),
                "approx_distinct": estimate_distinct_count(column),
            }
            for column in columns
        )
    )


def unpivot_levels(
    rows: DataFrame, columns: Sequence[str], variable_col: str, keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot ``columns`` to long format, with the column name in ``variable_col`` and its string value in ``level``."""
    pairs = F.array(
        *(F.struct(F.lit(column), F.col(column).cast("string")) for column in columns)
    )
    return rows.select(
        *keep,
        F.inline(pairs.cast(f"array<struct<`{variable_col}`: string, level: string>>")),
    )


def category_levels(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the distinct non-null values of each column, with their ``position`` in code point order."""
    levels_df = (
        unpivot_levels(rows, columns, "column_name")
        .filter(F.col("level").isNotNull())
        .distinct()
    )
    return with_row_number(levels_df, ["level"], by=["column_name"])
