"""Constants and preprocessing steps shared by the mortality panel analyses."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelrates.functions.levels import recode
from panelrates.functions.rates import to_log_scale
from panelrates.operators.joins import Lookup
from panelrates.operators.patterns import build_name_lookup

SEXES = ("female", "male")
# The six age bands, youngest first. Some areas report them as codes 1 to 6.
AGE_BANDS = (
    "5-14 years",
    "15-24 years",
    "25-34 years",
    "35-54 years",
    "55-74 years",
    "75+ years",
)
AGE_CODES = {str(code): band for code, band in enumerate(AGE_BANDS, 1)}

# Composite key: the panel is expected to have one row per combination of these columns.
PANEL_KEYS = ("area_id", "year", "sex", "age")

# The column that the models predict: ln(1 + rate).
LABEL = "rate_log"

# Filters for ``apply_exclusions``: the year with too few observations and the country with extreme rates.
SPARSE_YEAR = {"year": 2016}
OUTLIER_COUNTRY = {"country": "Kelvarra"}
# Countries that are analysed individually.
FOCUS_COUNTRIES = ("Kelvarra", "Dravonic Federation")


def with_age_bands(rows: DataFrame) -> DataFrame:
    """Map age codes to age band names, leaving other values unchanged."""
    return rows.withColumn("age", recode("age", AGE_CODES))


def continents(rows: DataFrame, patterns: DataFrame) -> Lookup:
    """Build a ``continent`` lookup for the countries in ``rows``; null unless exactly one pattern matches the name."""
    return build_name_lookup(rows, "country", patterns, "continent")


def with_continent(rows: DataFrame, patterns: DataFrame) -> DataFrame:
    """Add a ``continent`` column without dropping or duplicating rows."""
    return continents(rows, patterns).attach_to(rows)


def with_label(rows: DataFrame) -> DataFrame:
    """Add the label column, which is null where the rate is missing or suppressed (encoded as -1)."""
    return rows.withColumn(LABEL, to_log_scale())


def stratification_key() -> Column:
    """Return the rate for labelled rows, which gives the same strata as the label without the log transform."""
    return F.when(F.col("rate") > -1, F.col("rate"))


def labelled(rows: DataFrame) -> DataFrame:
    """Filter to rows where the label is defined and add the label column."""
    return with_label(rows.filter(F.col("rate") > -1))


def apply_exclusions(rows: DataFrame, exclusions: Mapping[str, object]) -> DataFrame:
    """Drop rows where a column equals its excluded value or is null, since a null could be that value."""
    for column, value in exclusions.items():
        rows = rows.filter(F.col(column) != value)
    return rows
