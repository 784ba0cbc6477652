"""Validation and ingestion of raw CSV deliveries, and the downstream jobs that use them.

Jobs write their tables to a new folder under the session's shared folder. To choose the output folder, call the
job in ``panelrates.plans`` or use the command line.
"""

from pyspark.sql import DataFrame, SparkSession

from panelrates.plans import ingest, reporting, studies
from panelrates.runtime import scratch_folder, ensure_min_partitions
from panelrates.sources.csv_files import read_csv_folder, write_csv_files
from panelrates.sources.csv_text import infer_types
from panelrates.sources.tables import DELIVERY_FIELDS, read_csv_lines, read_patterns


def validate_panel_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Return the location and rejection reason of each invalid line, so that its sender can fix it."""
    return ingest.DELIVERY_FORMAT.rejected(read_csv_lines(spark, folder)).drop(
        "line_text"
    )


def csv_type_inference(spark: SparkSession, folder: str) -> DataFrame:
    """Infer column types per file, to show where an invalid value turns a numeric column into text."""
    return infer_types(
        ensure_min_partitions(read_csv_lines(spark, folder)), len(DELIVERY_FIELDS)
    )


def load_panel_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Restore the archived deliveries as CSV files and load them into the typed panel."""
    output_path = scratch_folder(spark, "load")
    write_csv_files(
        read_csv_lines(spark, folder),
        f"{output_path}/deliveries",
        ingest.DELIVERY_HEADER,
    )
    lines = read_csv_folder(spark, f"{output_path}/deliveries")
    return ingest.load_deliveries(lines, output_path).select(*DELIVERY_FIELDS)


def exploration_report(spark: SparkSession, folder: str) -> DataFrame:
    """Write the tables for all exploratory charts and return the rate breakdowns."""
    lines = read_csv_lines(spark, folder)
    patterns = read_patterns(spark, folder)
    return reporting.exploration_report(
        lines, patterns, scratch_folder(spark, "exploration")
    )


def prepare_model_input(spark: SparkSession, folder: str) -> DataFrame:
    """Write the training and test tables, enriched with continent, age band and log rate."""
    lines = read_csv_lines(spark, folder)
    patterns = read_patterns(spark, folder)
    return studies.prepare_model_input(
        lines, patterns, scratch_folder(spark, "model-input")
    )


def rate_prediction_study(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the linear model and random forest on the test set, with and without the suspect year and country."""
    lines = read_csv_lines(spark, folder)
    patterns = read_patterns(spark, folder)
    return studies.rate_prediction_study(
        lines, patterns, scratch_folder(spark, "prediction-study")
    )


def fixed_effects_study(spark: SparkSession, folder: str) -> DataFrame:
    """Evaluate whether dropping the sparse year, then the outlier country, improves the year fixed-effects model."""
    return studies.fixed_effects_study(
        read_csv_lines(spark, folder), scratch_folder(spark, "fixed-effects")
    )


def penalty_sweep_study(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the additive model's training RMSE for 31 penalties and flag the lowest."""
    return studies.penalty_sweep_study(
        read_csv_lines(spark, folder), scratch_folder(spark, "penalty-sweep")
    )


def full_analysis_run(spark: SparkSession, folder: str) -> DataFrame:
    """Write all 25 result tables and return their row counts.

    The first run stops after the column profile, so that it can be read early. The second run resumes from there.
    """
    lines = read_csv_lines(spark, folder)
    patterns = read_patterns(spark, folder)
    output_path = scratch_folder(spark, "full-analysis")
    reporting.full_analysis(lines, patterns, output_path, only=["table_profile"])
    return reporting.full_analysis(lines, patterns, output_path)
