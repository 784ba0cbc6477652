"""Schemas and readers for the input tables, stored in one directory as ``<table>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

# The twelve fields of a delivery, in file order.
DELIVERY_FIELDS = {
    "country": "string",
    "year": "int",
    "sex": "string",
    "age": "string",
    "cases": "bigint",
    "population": "bigint",
    "rate": "double",
    "country_year": "string",
    "hdi_for_year": "double",
    "gdp_for_year": "bigint",
    "gdp_per_capita": "bigint",
    "generation": "string",
}
TEXT_FIELDS = tuple(
    name for name, data_type in DELIVERY_FIELDS.items() if data_type == "string"
)

DELIVERY_SCHEMA = ", ".join(
    f"{name} {data_type}" for name, data_type in DELIVERY_FIELDS.items()
)
PANEL_SCHEMA = f"row_id bigint, area_id bigint, {DELIVERY_SCHEMA}"
REPORT_SCHEMA = (
    f"report_id bigint, reported_at timestamp_ntz, area_id bigint, {DELIVERY_SCHEMA}"
)
CSV_LINE_SCHEMA = "line_id bigint, file_name string, line_no bigint, line_text string"
PATTERN_SCHEMA = (
    "pattern_id bigint, pattern string, country_name string, continent string"
)
AREA_SCHEMA = "area_id bigint, area_name string, area_kind string, remarks string"
LISTED_ROW_SCHEMA = "row_id bigint, reason string"
PREDICTION_SCHEMA = (
    "log_id bigint, run_id bigint, scored_at timestamp_ntz, country string, year int, sex string, "
    "age string, population bigint, rate double, lm double, rf double"
)


def _read(spark: SparkSession, folder: str, table: str, schema: str) -> DataFrame:
    return spark.read.schema(schema).parquet(f"{folder}/{table}.parquet")


def read_panel(spark: SparkSession, folder: str) -> DataFrame:
    """Read case counts and populations by area, year, sex and age band, typed but not cleaned."""
    return _read(spark, folder, "mortality_panel", PANEL_SCHEMA)


def read_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Read the feed of corrections and late-arriving records. Rows with the same ``report_id`` are duplicates."""
    return _read(spark, folder, "panel_reports", REPORT_SCHEMA)


def read_csv_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read the archive of raw CSV deliveries, one row per line."""
    return _read(spark, folder, "panel_csv_lines", CSV_LINE_SCHEMA)


def read_patterns(spark: SparkSession, folder: str) -> DataFrame:
    """Read the lookup table that maps country name regexes to continents."""
    return _read(spark, folder, "country_patterns", PATTERN_SCHEMA)


def read_areas(spark: SparkSession, folder: str) -> DataFrame:
    """Read the reporting area dimension table, one row per ``area_id``."""
    return _read(spark, folder, "reporting_areas", AREA_SCHEMA)


def read_listed_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Read a list of panel row IDs, which may be null, unmatched or duplicated."""
    return _read(spark, folder, "listed_rows", LISTED_ROW_SCHEMA)


def read_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Read externally generated log-scale predictions. Rows with the same ``log_id`` are duplicates."""
    return _read(spark, folder, "prediction_log", PREDICTION_SCHEMA)
