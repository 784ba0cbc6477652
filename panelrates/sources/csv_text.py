"""Strict parsing of CSV lines into typed columns, with a rejection reason for each invalid line.

Spark's CSV reader tolerates stray quotes and padded numbers, drops some characters, and does not report which field
is invalid. These expressions accept only comma delimiters and double quotes that enclose an entire field,
with embedded quotes escaped by doubling.

Input DataFrames must have ``line_no`` and ``line_text`` columns. Line 1 is treated as the header.
"""

from collections.abc import Collection, Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelrates.functions.columns import alias_columns, explode_records

MISSING_VALUES = ("", "NA")
# Candidate types for schema inference, ordered from narrowest to widest.
INFERRED_TYPES = ("unknown", "integer", "double", "text")

# Possessive quantifiers keep matching linear in the length of the line.
_QUOTED_TEXT = '[^"]*+(?:""[^"]*+)*+'
_FIELD = f'(?:"{_QUOTED_TEXT}"|[^",]*+)'
_FIELD_CONTENT = f'"?+((?<="){_QUOTED_TEXT}|[^",]*+)"?+,'
_INTEGER = r"\A[+-]?[0-9]++\z"
_DECIMAL = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"
# Common numeric formats, limited in length so that a match cannot overflow its type.
_PLAIN_NUMBERS = {
    "int": r"-?[0-9][0-9{separator}]{{0,8}}+",
    "bigint": r"-?[0-9][0-9{separator}]{{0,17}}+",
    "double": r"-?[0-9][0-9{separator}]{{0,99}}+(?:\.[0-9]++)?",
}


def filter_data_lines(df: DataFrame) -> DataFrame:
    """Filter out headers and empty lines."""
    return df.filter((F.col("line_no") != 1) & (F.col("line_text") != ""))


def _prevent_inlining(expr: Column) -> Column:
    """Prevent the optimiser from inlining an expensive expression into downstream projections and filters."""
    return F.explode(F.array(expr))


def _matches_field_patterns(field_patterns: Iterable[str]) -> Column:
    return F.col("line_text").rlike(rf"\A{','.join(field_patterns)}\z")


def _split(n_fields: int, is_checked: Column) -> Column:
    """Split a line into an array of unquoted fields, with missing values as null. Return null for a malformed line."""
    raw_fields = F.regexp_extract_all(
        F.concat("line_text", F.lit(",")), F.lit(_FIELD_CONTENT)
    )
    fields = F.transform(
        raw_fields, lambda field: F.when(~field.isin(*MISSING_VALUES), field)
    )
    return _prevent_inlining(
        F.when(is_checked | _matches_field_patterns([_FIELD] * n_fields), fields)
    )


def _is_valid_number(text: Column, data_type: str) -> Column:
    """Check whether ``text`` is a finite number that fits in ``data_type``."""
    number = F.when(
        text.rlike(_DECIMAL if data_type == "double" else _INTEGER), text
    ).try_cast(data_type)
    if data_type == "double":
        return F.coalesce(F.abs(number) < float("inf"), F.lit(False))
    return number.isNotNull()


@dataclass(frozen=True)
class LineFormat:
    """CSV line schema. ``fields`` maps names to types in order; those in ``grouped_digits`` allow comma separators."""

    fields: Mapping[str, str]
    grouped_digits: Collection[str] = ()

    def parse(self, df: DataFrame) -> DataFrame:
        """Parse data lines in one pass. Valid lines get typed columns; invalid ones keep their text, with a reason."""
        is_valid = F.col("reason").isNull()
        values = {
            name: F.when(is_valid, self._spelling(name).try_cast(dtype))
            for name, dtype in self.fields.items()
        }
        validated_df = self._judge(filter_data_lines(df)).withColumn(
            "line_text", F.when(~is_valid, F.col("line_text"))
        )
        return validated_df.select(
            *df.columns, *alias_columns(values), "reason", "bad_column"
        )

    def accepted(self, df: DataFrame) -> DataFrame:
        """Return the valid lines with typed columns in place of the raw text."""
        return (
            self.parse(df)
            .filter(F.col("reason").isNull())
            .drop("line_text", "reason", "bad_column")
        )

    def rejected(self, df: DataFrame) -> DataFrame:
        """Return the invalid data lines with their ``reason`` and ``bad_column``.

        The reason is 'shape' for malformed quoting or an incorrect field count. It is 'value' if a numeric field
        cannot be parsed, in which case ``bad_column`` names the first such field.
        """
        candidates_df = filter_data_lines(df).filter(~self._is_plain())
        return (
            self._judge(candidates_df)
            .filter(F.col("reason").isNotNull())
            .drop("_fields")
        )

    def _is_plain(self) -> Column:
        """Match the line against a single fast-path regex so that most valid lines skip per-field validation."""

        def build_field_pattern(name: str) -> str:
            if self.fields[name] == "string":
                return _FIELD
            unquoted, quoted = (
                _PLAIN_NUMBERS[self.fields[name]].format(separator=separator)
                for separator in ("", "," if name in self.grouped_digits else "")
            )
            return f'(?:{unquoted}|"{quoted}"|NA|)'

        return _matches_field_patterns(map(build_field_pattern, self.fields))

    def _spelling(self, name: str) -> Column:
        """Return a field's text with quotes unescaped for strings, or commas removed for ``grouped_digits`` fields."""
        text = F.get("_fields", list(self.fields).index(name))
        if self.fields[name] == "string":
            return F.replace(text, F.lit('""'), F.lit('"'))
        return F.replace(text, F.lit(",")) if name in self.grouped_digits else text

    def _judge(self, df: DataFrame) -> DataFrame:
        """Validate each line, adding the ``_fields``, ``reason`` and ``bad_column`` columns."""
        invalid_fields = (
            F.when(
                self._spelling(name).isNotNull()
                & ~_is_valid_number(self._spelling(name), dtype),
                name,
            )
            for name, dtype in self.fields.items()
            if dtype != "string"
        )
        is_fast_path = F.col("_is_plain")
        bad_column = F.when(
            ~is_fast_path, F.coalesce(*invalid_fields, F.lit(None).cast("string"))
        )
        reason = F.when(F.col("_fields").isNull(), "shape").when(
            F.col("bad_column").isNotNull(), "value"
        )
        return (
            df.withColumn("_is_plain", self._is_plain())
            .withColumn("_fields", _split(len(self.fields), is_fast_path))
            .withColumn("bad_column", _prevent_inlining(bad_column))
            .select(*df.columns, "_fields", reason.alias("reason"), "bad_column")
        )


def infer_types(df: DataFrame, n_fields: int) -> DataFrame:
    """Infer the narrowest type that fits all values per ``file_name`` and field position, ignoring malformed lines."""

    def build_field_stats(position: int) -> dict[str, object]:
        text = F.get("_fields", position - 1)
        type_index = (
            F.when(text.isNull(), INFERRED_TYPES.index("unknown"))
            # Numeric strings sort before "A", so most text values skip the regex checks.
            .when(text >= "A", INFERRED_TYPES.index("text"))
            .when(_is_valid_number(text, "int"), INFERRED_TYPES.index("integer"))
            .when(_is_valid_number(text, "double"), INFERRED_TYPES.index("double"))
            .otherwise(INFERRED_TYPES.index("text"))
        )
        return {
            "position": position,
            "n_values": F.count(text),
            "n_missing": F.count("*") - F.count(text),
            "inferred_type": F.lit(list(INFERRED_TYPES))[F.max(type_index)],
        }

    fields_df = filter_data_lines(df).select(
        "file_name", _split(n_fields, is_checked=F.lit(False)).alias("_fields")
    )
    well_formed_df = fields_df.filter(F.col("_fields").isNotNull())
    return well_formed_df.groupBy("file_name").agg(
        explode_records(map(build_field_stats, range(1, n_fields + 1)))
    )
