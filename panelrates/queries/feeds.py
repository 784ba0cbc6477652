"""Incremental and streaming table updates from the report, delivery and prediction feeds.

Each query processes the whole archived feed, writes to a new folder under the session's shared folder, and returns
the stored result. Streaming queries replay the feed in three batches, stopping and resuming between them.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelrates.functions.rates import pooled_rate_aggregates
from panelrates.models.additive import fit_additive
from panelrates.plans import corrections
from panelrates.plans.modelling import ADDITIVE_TERMS, PENALTY, prepare_model_rows
from panelrates.plans.rate_table import RateTable
from panelrates.runtime import scratch_folder
from panelrates.sources.tables import (
    DELIVERY_FIELDS,
    read_csv_lines,
    read_panel,
    read_predictions,
    read_reports,
)
from panelrates.streaming import jobs
from panelrates.streaming.replay import replay_csv_lines, replay_rows


def _create_stream_paths(spark: SparkSession, label: str) -> tuple[str, str]:
    root = scratch_folder(spark, label)
    return f"{root}/inbox", f"{root}/output"


def merge_panel_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert corrections and late-arriving reports into the panel, leaving one current row per cell."""
    output_path = scratch_folder(spark, "merge")
    corrections.store_panel(read_panel(spark, folder), output_path)
    merged = corrections.merge_reports(read_reports(spark, folder), output_path)
    return merged.select("area_id", *DELIVERY_FIELDS, "row_id", "report_id", "action")


def refresh_country_year_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Build the country-year rate table from the panel, then apply the reports in two chronological batches."""
    rate_table = RateTable(
        spark, scratch_folder(spark, "country-year-rates"), by=["country", "year"]
    )
    rate_table.apply(read_panel(spark, folder))

    reports = read_reports(spark, folder)
    report_day = F.unix_date(F.col("reported_at").cast("date"))
    in_second_batch = F.coalesce(
        report_day > reports.agg(F.avg(report_day)).first()[0], F.lit(False)
    )
    rate_table.apply(reports.filter(~in_second_batch))
    rate_table.apply(reports.filter(in_second_batch))
    return rate_table.read()


def stream_csv_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the CSV deliveries as a stream and return the yearly totals of the resulting panel."""
    job = jobs.CsvIngest(spark, *_create_stream_paths(spark, "csv-ingest"))
    panel = replay_csv_lines(job, read_csv_lines(spark, folder))
    return panel.groupBy("year").agg(F.count("*").alias("n"), *pooled_rate_aggregates())


def stream_rate_by_year_sex(spark: SparkSession, folder: str) -> DataFrame:
    """Compute rates by year and sex from the report stream, using the latest report for each cell."""
    job = jobs.YearSexRates(spark, *_create_stream_paths(spark, "year-sex-rates"))
    return replay_rows(job, read_reports(spark, folder)).drop("cases", "population")


def stream_daily_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Count reports per country and day, and how many of them lack the data to compute a rate."""
    job = jobs.DailyCoverage(spark, *_create_stream_paths(spark, "daily-coverage"))
    return replay_rows(job, read_reports(spark, folder))


def stream_score_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Score each incoming report with the additive model fitted on the panel, and compute its residual."""
    model = fit_additive(
        prepare_model_rows(read_panel(spark, folder)), ADDITIVE_TERMS, [PENALTY]
    )
    job = jobs.ReportScoring(
        spark, *_create_stream_paths(spark, "report-scoring"), model
    )
    return replay_rows(job, read_reports(spark, folder))


def stream_model_rmse(spark: SparkSession, folder: str) -> DataFrame:
    """Track each model's daily RMSE on the rate scale as predictions are logged."""
    job = jobs.DailyModelErrors(spark, *_create_stream_paths(spark, "daily-errors"))
    return replay_rows(job, read_predictions(spark, folder))
