"""Modelling jobs. Each takes input data and writes its results to an output directory.

Each scenario filters out suspect rows before its own train/test split, so they are excluded from the test set too.
"""

from collections.abc import Callable, Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelrates.functions.columns import alias_columns
from panelrates.functions.levels import level_position
from panelrates.functions.statistics import rmse
from panelrates.models.forest import ForestSettings
from panelrates.models.linear import fit_linear
from panelrates.operators.ranking import flag_best
from panelrates.panel import LABEL, OUTLIER_COUNTRY, SPARSE_YEAR, apply_exclusions
from panelrates.plans.evaluation import (
    MODELS,
    predicted_vs_actual_by_year,
    rate_scale_errors,
)
from panelrates.plans.ingest import load_deliveries
from panelrates.plans.modelling import (
    FIXED_EFFECTS_FORMULA,
    SOURCE_COLUMNS,
    RateModels,
    split_train_test,
    prepare_model_rows,
    penalty_sweep,
    assign_split_roles,
)
from panelrates.runtime import run_concurrently, write_scratch
from panelrates.sources.store import stored_table, write_tables

Scenarios = Mapping[str, Mapping[str, object]]
Study = Callable[[str, DataFrame, DataFrame], DataFrame]

PREDICTION_SCENARIOS: Scenarios = {"all": {}, "trimmed": SPARSE_YEAR | OUTLIER_COUNTRY}
FIXED_EFFECTS_SCENARIOS: Scenarios = {
    "all": {},
    "without_year": SPARSE_YEAR,
    "without_year_and_country": SPARSE_YEAR | OUTLIER_COUNTRY,
}

_KEY = "line_id"


def _run_scenarios(
    panel: DataFrame,
    scenarios: Scenarios,
    study: Study,
    patterns: DataFrame | None = None,
) -> DataFrame:
    """Run ``study(name, train, test)`` for all scenarios concurrently and union the results."""

    def run_scenario(name: str) -> DataFrame:
        filtered_df = apply_exclusions(panel, scenarios[name]).select(
            _KEY, *SOURCE_COLUMNS
        )
        return study(name, *split_train_test(filtered_df, _KEY, patterns)).select(
            F.lit(name).alias("scenario"), "*"
        )

    return reduce(
        DataFrame.union,
        run_concurrently(
            panel.sparkSession, (partial(run_scenario, name) for name in scenarios)
        ),
    )


def prepare_model_input(
    lines: DataFrame, patterns: DataFrame, output: str
) -> DataFrame:
    """Ingest raw CSV, write the 'train', 'test' and 'unused' tables, and return their union."""
    prepared = assign_split_roles(load_deliveries(lines, output), _KEY, patterns)
    split_df = prepared.select(_KEY, "continent", *SOURCE_COLUMNS, LABEL, "role")
    builders = {
        role: partial(split_df.where, F.col("role") == role)
        for role in ("train", "test", "unused")
    }
    return reduce(
        DataFrame.union, write_tables(lines.sparkSession, output, builders).values()
    )


def compare_rate_models(
    panel: DataFrame,
    patterns: DataFrame,
    output: str,
    scenarios: Scenarios = PREDICTION_SCENARIOS,
    settings: ForestSettings = ForestSettings(),
) -> DataFrame:
    """Compute test errors for the linear model and the random forest in each scenario.

    Also writes the scored test rows to 'scored_<scenario>' and their actual and predicted rates by year to
    'yearly_rates_<scenario>'.
    """
    spark = panel.sparkSession

    def evaluate_scenario(
        scenario: str, train: DataFrame, test: DataFrame
    ) -> DataFrame:
        models = RateModels.fit(train, settings)
        scored = models.score(test).filter("scored").drop("scored")
        scored = stored_table(spark, output, f"scored_{scenario}").write(scored)
        stored_table(spark, output, f"yearly_rates_{scenario}").write(
            predicted_vs_actual_by_year(scored)
        )
        metrics = {
            f"{model}_{name}": metric
            for model in MODELS
            for name, metric in (
                rate_scale_errors(model) | {"rmse_log": rmse(LABEL, model)}
            ).items()
        }
        counts = {
            "n_fitted": F.lit(models.linear.n_fitted).cast("long"),
            "n_scored": F.count("*"),
        }
        return scored.agg(*alias_columns(counts | metrics))

    return _run_scenarios(panel, scenarios, evaluate_scenario, patterns)


def rate_prediction_study(
    lines: DataFrame,
    patterns: DataFrame,
    output: str,
    scenarios: Scenarios = PREDICTION_SCENARIOS,
    settings: ForestSettings = ForestSettings(),
) -> DataFrame:
    """Ingest raw CSV and compare the random forest with the linear model across exclusion scenarios."""
    metrics = compare_rate_models(
        load_deliveries(lines, output), patterns, output, scenarios, settings
    )
    return stored_table(lines.sparkSession, output, "rate_prediction_study").write(
        metrics
    )


def fixed_effects_study(
    lines: DataFrame, output: str, scenarios: Scenarios = FIXED_EFFECTS_SCENARIOS
) -> DataFrame:
    """Ingest raw CSV, evaluate the year fixed effects model in each scenario, and flag the lowest test RMSE."""

    def evaluate_scenario(_: str, train: DataFrame, test: DataFrame) -> DataFrame:
        model = fit_linear(train, FIXED_EFFECTS_FORMULA)
        return model.predict(test).agg(
            F.lit(model.n_fitted).cast("long").alias("n_fitted"),
            F.count("prediction").alias("n_scored"),
            rmse(LABEL, "prediction").alias("rmse"),
        )

    metrics = _run_scenarios(
        load_deliveries(lines, output), scenarios, evaluate_scenario
    )
    ranked = flag_best(metrics, "rmse", level_position("scenario", list(scenarios)))
    return stored_table(lines.sparkSession, output, "fixed_effects_study").write(ranked)


def training_penalty_curve(
    panel: DataFrame, exclusions: Mapping[str, object] = SPARSE_YEAR
) -> DataFrame:
    """Compute the additive model's training RMSE per penalty for a single scenario."""
    train, _ = split_train_test(
        apply_exclusions(panel, exclusions).select(_KEY, *SOURCE_COLUMNS), _KEY
    )
    return penalty_sweep(train)


def penalty_sweep_study(
    lines: DataFrame, output: str, exclusions: Mapping[str, object] = SPARSE_YEAR
) -> DataFrame:
    """Ingest raw CSV and check whether any regularization penalty lowers the additive model's training RMSE."""
    curve = training_penalty_curve(load_deliveries(lines, output), exclusions)
    return stored_table(lines.sparkSession, output, "penalty_sweep_study").write(curve)


def train_and_save(
    panel: DataFrame,
    patterns: DataFrame,
    output: str,
    settings: ForestSettings = ForestSettings(),
    key: str = "row_id",
) -> None:
    """Fit both models on the full panel and save them as a new version of 'models'."""
    models = RateModels.fit(
        prepare_model_rows(panel.select(key, *SOURCE_COLUMNS), patterns), settings
    )
    with stored_table(panel.sparkSession, output, "models").attempt() as version_path:
        models.save(panel.sparkSession, version_path)


def score_reports(reports: DataFrame, patterns: DataFrame, output: str) -> DataFrame:
    """Deduplicate reports, score them with the latest saved models, and write the result to 'scored_reports'."""
    spark = reports.sparkSession
    models = RateModels.load(
        spark, stored_table(spark, output, "models").latest_folder()
    )
    deduped_df = write_scratch(
        reports.select("report_id", *SOURCE_COLUMNS).distinct(), "reports"
    )
    scored = models.score(prepare_model_rows(deduped_df, patterns)).select(
        "report_id", "scored", *MODELS
    )
    return stored_table(spark, output, "scored_reports").write(scored)
