"""Model evaluation. Scored rows contain the actual ``rate`` and one prediction of ln(1 + rate) per model.

Rate-scale errors come in two forms: uncorrected, using e^prediction, and corrected, using the exact inverse
e^prediction - 1. Neither is comparable with a log-scale error.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelrates.functions.columns import all_not_null, as_double, explode_records
from panelrates.functions.levels import level_position
from panelrates.functions.rates import (
    implied_cases,
    sum_complete_pairs,
    to_log_scale,
    to_rate_scale,
)
from panelrates.functions.statistics import rmse
from panelrates.operators.ranking import flag_best, lowest_per_group

# Prediction columns for the linear model and the random forest.
MODELS = ("lm", "rf")

# Maps each rate-scale error metric to whether it uses the corrected inverse.
_RATE_SCALE_ERRORS = {"rmse": False, "rmse_corrected": True}


def deduplicate_predictions(
    prediction_log: DataFrame, *columns: str, models: Sequence[str] = MODELS
) -> DataFrame:
    """Deduplicate log entries, first selecting the ID, rate, predictions and ``columns`` to minimise the shuffle."""
    return prediction_log.select("log_id", "rate", *models, *columns).distinct()


def rate_scale_errors(model: str) -> dict[str, Column]:
    """Return the ``rmse`` and ``rmse_corrected`` aggregate expressions for a model."""
    return {
        name: rmse("rate", to_rate_scale(model, corrected))
        for name, corrected in _RATE_SCALE_ERRORS.items()
    }


def errors_by_model(
    scored: DataFrame, by: Sequence[str] = (), models: Sequence[str] = MODELS
) -> DataFrame:
    """Compute rate-scale errors per group and ``model`` over the ``n`` rows with a non-null rate and prediction."""
    return scored.groupBy(*by).agg(
        explode_records(
            {"model": model, "n": F.count_if(all_not_null("rate", model))}
            | rate_scale_errors(model)
            for model in models
        )
    )


def merge_error_metrics(errors: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Merge ``errors_by_model`` results from disjoint sets of rows into overall metrics."""
    pooled = (
        F.sqrt(F.sum(F.col("n") * F.col(name) ** 2) / F.sum("n")).alias(name)
        for name in _RATE_SCALE_ERRORS
    )
    return errors.groupBy(*by, "model").agg(F.sum("n").alias("n"), *pooled)


def model_comparison(scored: DataFrame, models: Sequence[str] = MODELS) -> DataFrame:
    """Compute each model's overall errors and flag the lowest ``rmse``, breaking ties by order in ``models``."""
    return flag_best(
        errors_by_model(scored, models=models), "rmse", level_position("model", models)
    )


def residuals(scored: DataFrame, key: str, models: Sequence[str] = MODELS) -> DataFrame:
    """Return the rate-scale prediction and residual for each scored row and model."""
    predicted = to_rate_scale("value", corrected=False)
    residual = F.col("rate") - predicted
    return scored.unpivot([key, "rate"], list(models), "model", "value").select(
        key,
        "model",
        predicted.alias("predicted"),
        to_rate_scale("value").alias("predicted_corrected"),
        residual.alias("residual"),
        (residual * residual).alias("squared_residual"),
    )


def _rates(models: Sequence[str], corrected: bool) -> dict[str, Column]:
    return {"actual": F.col("rate")} | {
        model: to_rate_scale(model, corrected) for model in models
    }


def unpivot_rates(
    scored: DataFrame, key: str, models: Sequence[str] = MODELS
) -> DataFrame:
    """Unpivot actual and predicted rates to long format and add the implied case counts."""
    rates = [rate.alias(name) for name, rate in _rates(models, corrected=False).items()]
    long_df = scored.unpivot([key, "year", "population"], rates, "valuetype", "rate")
    return long_df.select(
        key,
        "valuetype",
        "year",
        "population",
        "rate",
        implied_cases().alias("implied_cases"),
    )


def predicted_vs_actual_by_year(
    scored: DataFrame, models: Sequence[str] = MODELS
) -> DataFrame:
    """Compute population-weighted actual and predicted rates per year, each over its own non-null rows."""

    def weighted_mean(rate: Column) -> Column:
        population = as_double("population")
        return F.try_divide(*sum_complete_pairs(rate * population, population))

    raw = _rates(models, corrected=False)
    corrected = _rates(models, corrected=True)
    return scored.groupBy("year").agg(
        explode_records(
            {
                "valuetype": name,
                "rate": weighted_mean(raw[name]),
                "rate_corrected": weighted_mean(corrected[name]),
            }
            for name in raw
        )
    )


def log_scale_errors(
    scored: DataFrame, by: Sequence[str], models: Sequence[str] = MODELS
) -> DataFrame:
    """Compute log-scale RMSE per group and ``model``, using the ``n_scored`` non-null pairs out of ``n_entries``."""
    return (
        scored.withColumn("_actual", to_log_scale())
        .groupBy(*by)
        .agg(
            explode_records(
                {
                    "model": model,
                    "n_entries": F.count("*"),
                    "n_scored": F.count_if(all_not_null("_actual", model)),
                    "rmse_log": rmse("_actual", model),
                }
                for model in models
            )
        )
    )


def best_run_by_country(scored: DataFrame, models: Sequence[str] = MODELS) -> DataFrame:
    """Return the run with the lowest log-scale RMSE per country and model, breaking ties by the lowest ``run_id``."""
    run_errors = log_scale_errors(scored, ["country", "run_id"], models)
    candidates = run_errors.select(
        "country", "model", "run_id", F.col("n_scored").alias("n"), "rmse_log"
    )
    return lowest_per_group(
        candidates, "rmse_log", tie_break="run_id", by=["country", "model"]
    )
