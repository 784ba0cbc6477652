"""Evaluation queries on the prediction log. Entries are deduplicated before evaluation."""

from pyspark.sql import DataFrame, SparkSession

from panelrates.plans import evaluation
from panelrates.sources.tables import read_predictions


def _read_distinct_predictions(
    spark: SparkSession, folder: str, *columns: str
) -> DataFrame:
    return evaluation.deduplicate_predictions(read_predictions(spark, folder), *columns)


def unpivot_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Unpivot actual and predicted rates to long format and add the implied case counts."""
    return evaluation.unpivot_rates(
        _read_distinct_predictions(spark, folder, "year", "population"), "log_id"
    )


def prediction_residuals(spark: SparkSession, folder: str) -> DataFrame:
    """Back-transform each prediction to the rate scale and compute its residual."""
    return evaluation.residuals(_read_distinct_predictions(spark, folder), "log_id")


def model_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the linear model and random forest by RMSE on the rate scale."""
    return evaluation.model_comparison(_read_distinct_predictions(spark, folder))


def rmse_by_segment(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each model's log-scale RMSE by country, sex and age."""
    segment_columns = ["country", "sex", "age"]
    return evaluation.log_scale_errors(
        _read_distinct_predictions(spark, folder, *segment_columns), by=segment_columns
    )


def predicted_vs_actual_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Compute population-weighted yearly rates from the actual values and from each model's predictions."""
    return evaluation.predicted_vs_actual_by_year(
        _read_distinct_predictions(spark, folder, "year", "population")
    )


def best_run_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """Return the scoring run with the lowest log-scale RMSE for each country and model."""
    return evaluation.best_run_by_country(
        _read_distinct_predictions(spark, folder, "country", "run_id")
    )
