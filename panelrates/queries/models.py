"""Queries that split the panel into training and test sets, and fit, score and compare models of the log rate."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelrates.models import encoding
from panelrates.models.additive import fit_additive
from panelrates.models.backfit import backfit_trace
from panelrates.models.deep_forest import fit_and_predict
from panelrates.models.forest import fit_forest
from panelrates.models.influence import row_influence
from panelrates.models.linear import fit_linear, solve_least_squares
from panelrates.models.refits import group_influence
from panelrates.operators import splitting
from panelrates.operators.trends import robust_trend
from panelrates.panel import LABEL, stratification_key, labelled
from panelrates.plans import modelling, studies
from panelrates.plans.modelling import (
    ADDITIVE_TERMS,
    BACKFIT_TERMS,
    FIXED_EFFECTS_FORMULA,
    MAIN_FORMULA,
    PENALTY,
    SOURCE_COLUMNS,
)
from panelrates.runtime import scratch_folder
from panelrates.sources.tables import read_panel, read_patterns, read_reports

_KEY = "row_id"


def _read_source(spark: SparkSession, folder: str) -> DataFrame:
    return read_panel(spark, folder).select(_KEY, *SOURCE_COLUMNS)


def _read_model_rows(spark: SparkSession, folder: str) -> DataFrame:
    return modelling.prepare_model_rows(_read_source(spark, folder))


def _read_model_rows_with_continent(spark: SparkSession, folder: str) -> DataFrame:
    return modelling.prepare_model_rows(
        _read_source(spark, folder), read_patterns(spark, folder)
    )


def _split_with_continent(
    spark: SparkSession, folder: str
) -> tuple[DataFrame, DataFrame]:
    return modelling.split_train_test(
        _read_source(spark, folder), _KEY, read_patterns(spark, folder)
    )


def stratified_split(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each row a role in a deterministic 80/20 train/test split, stratified by log rate quartile."""
    return splitting.stratified_split(
        read_panel(spark, folder), stratification_key(), _KEY
    ).select(_KEY, "stratum", "role")


def approx_stratified_split(spark: SparkSession, folder: str) -> DataFrame:
    """Compute a cheaper stratified split, whose test fractions are only approximately 20%."""
    split_df = splitting.approx_stratified_split(
        labelled(read_panel(spark, folder)), "rate", _KEY
    )
    return split_df.select(_KEY, "rate", (F.col("role") == "test").alias("is_test"))


def design_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Build a sparse design matrix with the label and seven features, dropping each categorical's first level."""
    return encoding.build_design_matrix(
        _read_model_rows_with_continent(spark, folder), MAIN_FORMULA, _KEY
    )


def target_order_encode(spark: SparkSession, folder: str) -> DataFrame:
    """Rank each categorical feature's levels by mean log rate, which is the encoding the tree models use."""
    return encoding.rank_levels_by_target_mean(
        _read_model_rows_with_continent(spark, folder), MAIN_FORMULA
    )


def ols_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Fit the seven-feature linear model and return its coefficients.

    Continent is collinear with country, so some coefficients are redundant.
    """
    return fit_linear(
        _read_model_rows_with_continent(spark, folder), MAIN_FORMULA
    ).coefficient_table(spark)


def ols_coefficient_errors(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ``ols_fit`` coefficients with their standard errors, to assess significance."""
    return solve_least_squares(
        _read_model_rows_with_continent(spark, folder), MAIN_FORMULA
    ).standard_error_table(spark)


def ols_fixed_effects(spark: SparkSession, folder: str) -> DataFrame:
    """Fit the linear model with year fixed effects and no continent term, and return its coefficients."""
    return fit_linear(
        _read_model_rows(spark, folder), FIXED_EFFECTS_FORMULA
    ).coefficient_table(spark)


def ols_predict(spark: SparkSession, folder: str) -> DataFrame:
    """Fit the linear model on the training set and score the test set."""
    train, test = _split_with_continent(spark, folder)
    return (
        fit_linear(train, MAIN_FORMULA).predict(test).select(_KEY, LABEL, "prediction")
    )


def ols_row_leverage(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each row's OLS leverage and Cook's distance, to assess outliers before dropping them."""
    influence = row_influence(
        _read_model_rows_with_continent(spark, folder), MAIN_FORMULA
    )
    return influence.select(_KEY, "residual", "leverage", "cooks_distance")


def country_influence_study(spark: SparkSession, folder: str) -> DataFrame:
    """Measure each country's influence on the linear model with leave-one-country-out refits."""
    influence = group_influence(
        _read_model_rows_with_continent(spark, folder), MAIN_FORMULA, by="country"
    )
    return influence.withColumnRenamed("gdp_per_capita_coefficient", "gdp_coefficient")


def forecast_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Backtest the linear model against a previous-year baseline, predicting each year from earlier years only."""
    panel = read_panel(spark, folder).select("area_id", *SOURCE_COLUMNS)
    return modelling.forecast_backtest(
        modelling.prepare_model_rows(panel, read_patterns(spark, folder))
    )


def robust_wealth_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Fit a robust regression of rate on GDP per capita, keeping all rows and downweighting outliers."""
    return robust_trend(read_panel(spark, folder), x="gdp_per_capita", y="rate")


def additive_effects_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Fit the penalised additive model and return its global mean and all effects."""
    return fit_additive(
        _read_model_rows(spark, folder), ADDITIVE_TERMS, [PENALTY]
    ).effect_table(spark)


def additive_effects_predict(spark: SparkSession, folder: str) -> DataFrame:
    """Fit the additive model on the training set and score the test set."""
    train, test = modelling.split_train_test(_read_source(spark, folder), _KEY)
    scored = fit_additive(train, ADDITIVE_TERMS, [PENALTY]).predict(test)
    return scored.select(_KEY, LABEL, "prediction", "n_unseen")


def additive_backfit(spark: SparkSession, folder: str) -> DataFrame:
    """Trace the additive model's convergence over ten backfitting passes, after which term order matters less."""
    return backfit_trace(
        _read_model_rows(spark, folder), BACKFIT_TERMS, PENALTY, passes=10
    )


def holdout_penalty_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Evaluate 31 penalties for the additive model and flag the one with the lowest test RMSE."""
    return modelling.holdout_penalty_sweep(
        *modelling.split_train_test(_read_source(spark, folder), _KEY)
    )


def forest_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Fit a 500-tree random forest on the whole panel and return its summary."""
    return modelling.forest_summary(_read_model_rows_with_continent(spark, folder))


def forest_feature_importance(spark: SparkSession, folder: str) -> DataFrame:
    """Return the importance of each of the seven features in the 500-tree random forest."""
    return fit_forest(
        _read_model_rows_with_continent(spark, folder), MAIN_FORMULA
    ).importance_table(spark)


def forest_predict(spark: SparkSession, folder: str) -> DataFrame:
    """Fit a 500-tree random forest on the training set and score the test set."""
    train, test = _split_with_continent(spark, folder)
    scored = fit_forest(train, MAIN_FORMULA).predict(test)
    return scored.select(
        _KEY, LABEL, F.col("prediction").isNotNull().alias("scored"), "prediction"
    )


def forest_full_resolution(spark: SparkSession, folder: str) -> DataFrame:
    """Score the training and test sets with 500 trees of unlimited depth that evaluate every split threshold."""
    split_df = modelling.assign_split_roles(
        _read_source(spark, folder), _KEY, read_patterns(spark, folder)
    ).filter("role != 'unused'")
    scored = fit_and_predict(split_df, MAIN_FORMULA, is_training="role = 'train'")
    return scored.select(
        _KEY,
        "role",
        LABEL,
        F.col("prediction").isNotNull().alias("scored"),
        "prediction",
    )


def forest_tree_count_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the test error by number of trees, to assess whether 500 are needed."""
    return modelling.tree_count_sweep(*_split_with_continent(spark, folder))


def forest_tuning(spark: SparkSession, folder: str) -> DataFrame:
    """Grid search 27 combinations of features per split, leaf size and depth, and flag the lowest test error."""
    return modelling.tune_forest(*_split_with_continent(spark, folder))


def holdout_leaderboard(spark: SparkSession, folder: str) -> DataFrame:
    """Compare all model families using the same split, error scale and test rows."""
    return modelling.leaderboard(*_split_with_continent(spark, folder))


def score_with_saved_models(spark: SparkSession, folder: str) -> DataFrame:
    """Fit the linear model and random forest on the panel, save and reload them, and score every report."""
    patterns = read_patterns(spark, folder)
    output_path = scratch_folder(spark, "saved-models")
    studies.train_and_save(read_panel(spark, folder), patterns, output_path)
    return studies.score_reports(read_reports(spark, folder), patterns, output_path)
