"""Classify names using a dictionary of regular expressions.

Patterns are evaluated against distinct names rather than against every input row.
"""

import json
import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from panelrates.operators.joins import Lookup

# Maximum number of dictionary entries in a single literal or row.
ENTRIES_PER_PAGE = 2_000

# Matches everything up to the next ``$`` that is neither escaped nor inside a character class.
_UP_TO_END_ANCHOR = r"\G((?:\\.|\[(?:\\.|[^\]\\])*+\]|[^$\\\[])*+)\$"


def _to_java_pattern(pattern: str) -> Column:
    """Make the pattern Unicode case-insensitive, with ``$`` matching only at the end, not before a final newline."""
    return F.concat(
        F.lit("(?iud)"), F.regexp_replace(pattern, _UP_TO_END_ANCHOR, r"$1\\z")
    )


def match_names(
    names_df: DataFrame, name: str, dictionary_df: DataFrame, value_col: str
) -> DataFrame:
    """Add ``n_matches`` and the dictionary's ``value_col`` to a DataFrame with one row per name.

    An entry matches if its ``pattern`` is found anywhere in the name, ignoring case. The value comes from
    the matching entry, and is null unless exactly one entry matches.
    """
    entries_df = dictionary_df.select(
        _to_java_pattern("pattern").alias("pattern"), value_col
    )
    matched_entries = F.filter(
        "_page", lambda entry: F.regexp_like(F.col(name), entry["pattern"])
    )
    match_columns = {
        "n_matches": F.coalesce(F.array_size(matched_entries), F.lit(0)),
        value_col: F.get(matched_entries, 0)[value_col],
    }

    first_page = entries_df.take(ENTRIES_PER_PAGE + 1)
    if len(first_page) <= ENTRIES_PER_PAGE:
        page = F.from_json(
            F.lit(json.dumps([row.asDict() for row in first_page])),
            ArrayType(entries_df.schema),
        )
        matches_df = (
            names_df.withColumn("_page", page).withColumns(match_columns).drop("_page")
        )
    else:
        matches_df = (
            _cross_join_dictionary_pages(names_df, entries_df)
            .withColumns(match_columns)
            .groupBy(*names_df.columns)
            .agg(
                F.sum("n_matches").alias("n_matches"), F.max(value_col).alias(value_col)
            )
        )
    n_matches = F.col("n_matches").cast("long")
    return matches_df.withColumns(
        {"n_matches": n_matches, value_col: F.when(n_matches == 1, F.col(value_col))}
    )


def _cross_join_dictionary_pages(
    names_df: DataFrame, entries_df: DataFrame
) -> DataFrame:
    """Split a dictionary that is too large for a literal into pages, and join every name to every page."""
    n_pages = math.ceil(entries_df.count() / ENTRIES_PER_PAGE)
    pages_df = entries_df.groupBy(
        F.pmod(F.hash("pattern"), F.lit(n_pages)).alias("_page_no")
    ).agg(F.collect_list(F.struct(*entries_df.columns)).alias("_page"))
    page_numbers = F.explode(F.sequence(F.lit(0), F.lit(n_pages - 1)))
    return names_df.withColumn("_page_no", page_numbers).join(
        pages_df, "_page_no", "left"
    )


def build_name_lookup(
    df: DataFrame, name: str, dictionary_df: DataFrame, value_col: str
) -> Lookup:
    """Build a lookup from each distinct name in ``df`` to the dictionary's ``value_col``."""
    matches_df = match_names(df.select(name).distinct(), name, dictionary_df, value_col)
    return Lookup.computed(matches_df.select(name, value_col), [name])
