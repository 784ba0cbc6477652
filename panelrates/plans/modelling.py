"""Train log-rate models on the panel and compare them on holdout data."""

from collections import ChainMap
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial
from itertools import product
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelrates.functions.columns import all_not_null
from panelrates.functions.levels import level_position
from panelrates.functions.statistics import rmse
from panelrates.models.additive import Terms, fit_additive
from panelrates.models.forest import (
    BinnedEncoding,
    Examples,
    ForestModel,
    ForestSettings,
    fit_forest,
    grow_forest,
)
from panelrates.models.formula import Formula
from panelrates.models.linear import LinearModel, fit_linear
from panelrates.models.refits import fit_expanding_window_models, predict_by_group
from panelrates.operators.joins import Lookup, with_lagged_mean
from panelrates.operators.ranking import flag_best
from panelrates.operators.splitting import stratified_split, train_and_test
from panelrates.panel import (
    AGE_BANDS,
    LABEL,
    continents,
    stratification_key,
    with_age_bands,
    with_continent,
    with_label,
)
from panelrates.runtime import run_concurrently, create_dataframe, write_scratch

# Panel columns needed to derive the label and all features.
SOURCE_COLUMNS = (
    "country",
    "year",
    "sex",
    "age",
    "population",
    "gdp_per_capita",
    "rate",
)
# The seven features shared by the main linear model and the random forest. Year is treated as numeric.
MAIN_FORMULA = Formula(
    LABEL,
    features=(
        "continent",
        "population",
        "country",
        "sex",
        "year",
        "age",
        "gdp_per_capita",
    ),
    categories=("continent", "country", "sex", "age"),
    leading_levels={"age": AGE_BANDS},
)
# Linear model with year fixed effects and no continent feature.
FIXED_EFFECTS_FORMULA = Formula(
    LABEL,
    features=("population", "country", "year", "sex", "age", "gdp_per_capita"),
    categories=("country", "year", "sex", "age"),
    leading_levels={"age": AGE_BANDS},
)
# The additive model fits GDP per capita twice: the second step captures part of the residual left by shrinkage.
ADDITIVE_TERMS = Terms(
    LABEL,
    coarse=("sex", "country", "year", "age"),
    fine=("gdp_per_capita", "gdp_per_capita"),
)
BACKFIT_TERMS = replace(ADDITIVE_TERMS, fine=("gdp_per_capita",))
PENALTY = 5.0
# Regularization penalties to sweep: 0 to 15 in steps of 0.5.
PENALTY_GRID = tuple(step / 2 for step in range(31))
# Random forest hyperparameters for grid search.
TUNING_GRID = {
    "features_per_split": (2, 4, 7),
    "min_leaf_rows": (5, 25, 125),
    "max_depth": (8, 10, 12),
}


def prepare_model_rows(df: DataFrame, patterns: DataFrame | None = None) -> DataFrame:
    """Prepare rows for training or scoring: add age bands, the label and, if ``patterns`` is given, the continent."""
    prepared = with_label(with_age_bands(df))
    return prepared if patterns is None else with_continent(prepared, patterns)


def assign_split_roles(
    df: DataFrame, key: str, patterns: DataFrame | None = None
) -> DataFrame:
    """Apply ``prepare_model_rows`` and add ``stratum`` and ``role`` for a stratified 20% holdout."""
    split_task = partial(
        stratified_split, prepare_model_rows(df), stratification_key(), key
    )
    if patterns is None:
        return split_task()
    # Join the continent lookup last so the scans that compute the split skip the join.
    split_df, lookup = run_concurrently(
        df.sparkSession, [split_task, partial(continents, df, patterns)]
    )
    return lookup.attach_to(split_df)


def split_train_test(
    df: DataFrame, key: str, patterns: DataFrame | None = None
) -> tuple[DataFrame, DataFrame]:
    """Apply ``prepare_model_rows`` and split the result into a training set and a stratified 20% test set.

    The split is materialized once for all subsequent fits, so pass only the columns they need. The label is not
    persisted because it is cheaper to recompute.
    """
    split_df = assign_split_roles(df, key, patterns).drop("stratum")
    return train_and_test(
        with_label(write_scratch(split_df.drop(LABEL), "split")).select(
            *split_df.columns
        )
    )


@dataclass(frozen=True)
class RateModels:
    """A linear model and a random forest, both fitted with ``MAIN_FORMULA`` on the same data."""

    linear: LinearModel
    forest: ForestModel

    @classmethod
    def fit(cls, df: DataFrame, settings: ForestSettings = ForestSettings()) -> Self:
        """Fit both models concurrently."""
        tasks = [
            partial(fit_linear, df, MAIN_FORMULA),
            partial(fit_forest, df, MAIN_FORMULA, settings),
        ]
        return cls(*run_concurrently(df.sparkSession, tasks))

    def score(self, df: DataFrame) -> DataFrame:
        """Add ``lm`` and ``rf`` predictions and a ``scored`` flag, which is false for null features or unseen levels."""
        predictions = self.linear.predict(self.forest.predict(df, "rf"), "lm")
        return predictions.select(
            *df.columns, all_not_null("lm", "rf").alias("scored"), "lm", "rf"
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save both models and their categorical encodings to a new directory."""
        self.linear.save(spark, f"{path}/linear")
        self.forest.save(spark, f"{path}/forest")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load both models from ``path``."""
        return cls(
            LinearModel.load(spark, f"{path}/linear"),
            ForestModel.load(spark, f"{path}/forest"),
        )


def forest_summary(
    df: DataFrame, settings: ForestSettings = ForestSettings()
) -> DataFrame:
    """Fit the random forest and report its training RMSE alongside the label's standard deviation."""
    train_set = BinnedEncoding.fit(df, MAIN_FORMULA).examples(df)
    (train_rmse,) = grow_forest(train_set, settings).errors(train_set)
    summary = (
        settings.n_trees,
        len(MAIN_FORMULA.features),
        train_set.n_rows,
        train_set.label_sd,
        train_rmse,
    )
    schema = "n_trees int, n_features int, n_fitted bigint, label_sd double, train_rmse double"
    return create_dataframe(df.sparkSession, [summary], schema)


def _encode_train_test(
    train: DataFrame, test: DataFrame, formula: Formula
) -> list[Examples]:
    encoding = BinnedEncoding.fit(train, formula)
    return run_concurrently(
        train.sparkSession, (partial(encoding.examples, df) for df in (train, test))
    )


def tree_count_sweep(
    train: DataFrame,
    test: DataFrame,
    tree_counts: Sequence[int] = (1, 5, 10, 25, 50, 100, 250, 500),
    base_settings: ForestSettings = ForestSettings(),
) -> DataFrame:
    """Train one forest and report the test RMSE of its first n trees for each n in ``tree_counts``."""
    train_set, test_set = _encode_train_test(train, test, MAIN_FORMULA)
    errors = grow_forest(
        train_set, replace(base_settings, n_trees=max(tree_counts))
    ).errors(test_set, tree_counts)
    curve = [
        (count, test_set.n_rows, test_set.label_sd, error)
        for count, error in zip(tree_counts, errors)
    ]
    return create_dataframe(
        train.sparkSession,
        curve,
        "n_trees int, n_scored bigint, label_sd double, rmse double",
    )


def tune_forest(
    train: DataFrame,
    test: DataFrame,
    formula: Formula = MAIN_FORMULA,
    grid: Mapping[str, Sequence[int]] = TUNING_GRID,
    trial_trees: int = 20,
    base_settings: ForestSettings = ForestSettings(),
) -> DataFrame:
    """Run a grid search and report the test ``rmse`` of each hyperparameter combination. Data is encoded only once.

    Candidates are ranked using small forests, since adding trees improves them all about equally. The best is then
    retrained with ``base_settings.n_trees`` trees to get its ``full_rmse``. A shallow tree is a truncated deep tree,
    so candidates that differ only in depth share one trained forest.
    """
    train_set, test_set = _encode_train_test(train, test, formula)

    def build_settings(values: Sequence[int], n_trees: int) -> ForestSettings:
        return replace(base_settings, n_trees=n_trees, **dict(zip(grid, values)))

    def evaluate_depths(config: ForestSettings) -> dict[ForestSettings, float | None]:
        forest = grow_forest(train_set, config)
        return {
            replace(config, max_depth=depth): forest.errors(test_set, max_depth=depth)[
                0
            ]
            for depth in depths
        }

    spark = train.sparkSession
    candidates = list(product(*grid.values()))
    trial_configs = [build_settings(values, trial_trees) for values in candidates]
    depths = {config.max_depth for config in trial_configs}
    fit_configs = dict.fromkeys(
        replace(config, max_depth=max(depths)) for config in trial_configs
    )
    rmse_by_config = ChainMap(
        *run_concurrently(
            spark, (partial(evaluate_depths, config) for config in fit_configs)
        )
    )
    errors = [rmse_by_config[config] for config in trial_configs]
    trials = [
        (*values, trial_trees, train_set.n_rows, test_set.n_rows, e)
        for values, e in zip(candidates, errors)
    ]
    schema = (
        "".join(f"{name} int, " for name in grid)
        + "n_trees int, n_fitted bigint, n_scored bigint, rmse double"
    )
    ranked = flag_best(create_dataframe(spark, trials, schema), "rmse", *grid)
    best = ranked.filter("is_best").select(*grid).first()
    full_rmse = (
        grow_forest(train_set, build_settings(best, base_settings.n_trees)).errors(
            test_set
        )[0]
        if best
        else None
    )
    return ranked.withColumn(
        "full_rmse", F.when(F.col("is_best"), F.lit(full_rmse).cast("double"))
    )


def penalty_sweep(
    train: DataFrame, penalties: Sequence[float] = PENALTY_GRID
) -> DataFrame:
    """Compute the additive model's training RMSE per penalty and flag the lowest. This favours a zero penalty."""
    return flag_best(
        fit_additive(train, ADDITIVE_TERMS, penalties).training_errors(),
        "rmse",
        "penalty",
    )


def holdout_penalty_sweep(
    train: DataFrame, test: DataFrame, penalties: Sequence[float] = PENALTY_GRID
) -> DataFrame:
    """Compute the additive model's training and test RMSE per penalty and flag the lowest test RMSE."""
    model = fit_additive(train, ADDITIVE_TERMS, penalties)
    train_errors = model.training_errors().select(
        "penalty", F.col("rmse").alias("train_rmse")
    )
    test_errors = model.errors(test).select("penalty", F.col("rmse").alias("test_rmse"))
    return flag_best(
        train_errors.join(test_errors, "penalty", "right"), "test_rmse", "penalty"
    )


def leaderboard(
    train: DataFrame, test: DataFrame, settings: ForestSettings = ForestSettings()
) -> DataFrame:
    """Return one row with the log-scale RMSE of each model family, using the same training and test sets for all."""
    train = MAIN_FORMULA.complete(train)
    rate_models, fixed_effects, additive = run_concurrently(
        train.sparkSession,
        [
            partial(RateModels.fit, train, settings),
            partial(fit_linear, train, FIXED_EFFECTS_FORMULA),
            partial(fit_additive, train, ADDITIVE_TERMS, [PENALTY]),
        ],
    )
    scored = additive.predict(
        fixed_effects.predict(rate_models.score(test), "fixed_effects"), "additive"
    )
    # Linear models predict null exactly when a feature is null or a level is unseen, so all models can score these rows.
    eval_df = scored.filter(all_not_null("lm", "fixed_effects")).withColumn(
        "mean", F.lit(additive.mean).cast("double")
    )
    return eval_df.agg(
        F.lit(additive.n_fitted).cast("long").alias("n_fitted"),
        F.count("*").alias("n_scored"),
        *(
            rmse(LABEL, name).alias(f"{name}_rmse")
            for name in ("mean", "lm", "fixed_effects", "additive", "rf")
        ),
    )


def forecast_backtest(df: DataFrame, least_history: int = 5) -> DataFrame:
    """Backtest the linear model by year, training on an expanding window of at least ``least_history`` prior years.

    ``paired_rmse`` and ``naive_rmse`` compare the model with a naive baseline: the previous year's mean label for the
    same area, sex and age. Both are computed over the ``n_paired`` rows that have both predictions.
    """
    complete_df = write_scratch(MAIN_FORMULA.complete(df), "history")
    models = fit_expanding_window_models(
        complete_df, MAIN_FORMULA, "year", least_history
    )
    backtest_df = complete_df.filter(
        F.col("year").isin(sorted({*models, *(year - 1 for year in models)}))
    )
    history = backtest_df.withColumn("sex_age", _encode_sex_age(models.values()))
    keys = ["area_id", "sex_age"]
    predictions = predict_by_group(history, MAIN_FORMULA, "year", models, how="left")
    scored = with_lagged_mean(
        predictions.select(*keys, "year", LABEL, "prediction"),
        LABEL,
        keys,
        "year",
        "naive",
    )
    paired_label = F.when(all_not_null("prediction", "naive"), F.col(LABEL))
    metrics = scored.groupBy("year").agg(
        F.count("prediction").alias("n_scored"),
        F.avg(F.col(LABEL) - F.col("prediction")).alias("bias"),
        rmse(LABEL, "prediction").alias("rmse"),
        F.count(paired_label).alias("n_paired"),
        rmse(paired_label, "prediction").alias("paired_rmse"),
        rmse(paired_label, "naive").alias("naive_rmse"),
    )
    train_sizes = [(year, model.n_fitted) for year, model in models.items()]
    train_size_lookup = Lookup.local(
        df.sparkSession, train_sizes, "year bigint, n_fitted bigint"
    )
    return train_size_lookup.attach_to(metrics, "inner").select(
        "year", "n_fitted", *metrics.columns[1:]
    )


def _encode_sex_age(models: Collection[LinearModel]) -> Column:
    """Encode (sex, age) as an integer to reduce shuffle size. Return null if either level is unknown to all models."""
    if not models:
        return F.lit(None).cast("int")
    sexes, ages = (
        sorted({level for model in models for level in model.effects(name)})
        for name in ("sex", "age")
    )
    sex = F.col("sex").cast("string")
    age = F.col("age").cast("string")
    return level_position(sex, sexes) * len(ages) + level_position(age, ages)
