"""Tests for random forest internals on synthetic rows and holdout accuracy on the generated tables."""

from functools import partial

import numpy as np
import pytest
from pyspark.sql import functions as F

from panelrates.models import binned_trees
from panelrates.models.binning import compute_bin_thresholds
from panelrates.models.formula import Formula
from panelrates.plans.modelling import (
    FIXED_EFFECTS_FORMULA,
    MAIN_FORMULA,
    prepare_model_rows,
    tune_forest,
)
from panelrates.queries import common_sql, deliveries, models
from panelrates.runtime import run_concurrently
from tests.awkward_tables import generate_edge_case_tables, write_tables
from tests.brute_force import (
    DenseLeastSquares,
    nan_to_none,
    query_duckdb,
    root_mean_square,
    split_deliveries,
    split_panel,
)
from tests.comparing import assert_rows

FORMULA = Formula("y", ["g", "x"], categories=["g"])


@pytest.fixture(scope="module")
def rows(spark):
    """Return rows whose label depends on a feature interaction that an additive model cannot capture."""
    label_expr = "IF((id % 3 = 0) = (id >= 200), 5.0D, 1.0D) + id % 7 / 100"
    return spark.range(400).selectExpr(
        "id", "concat('g', id % 3) AS g", "id AS x", f"{label_expr} AS y"
    )


def test_bins_are_per_value_at_low_cardinality_and_equal_frequency_otherwise(
    spark, many_partitions
):
    features_df = spark.range(400).selectExpr(
        "array(double(id), IF(id = 0, 1D, 3D), 7D) AS point"
    )
    assert [
        edges.tolist() for edges in compute_bin_thresholds(features_df, 3, n_bins=4)
    ] == [[99.5, 199.5, 299.5], [2.0], []]


def test_best_splits_match_exhaustive_search(monkeypatch):
    monkeypatch.setattr(binned_trees, "_DRAWS", np.ones_like(binned_trees._DRAWS))
    rng = np.random.default_rng(1)
    thresholds = [np.arange(n) + 0.5 for n in (1, 9, 127)]
    points = rng.integers(0, [2, 10, 128], (500, 3))
    labels = rng.integers(0, 1000, 500)
    block = binned_trees.BinnedRows(
        binned_trees.to_bins(points, thresholds), thresholds
    )
    tree, leaves = binned_trees.Tree(
        thresholds, 5, 0, binned_trees.make_leaf_nodes(0, [0]), np.zeros(3)
    ), np.array([0])
    for _ in range(10):
        frontier, router = binned_trees.Frontier(
            0, tree, leaves, 2
        ), binned_trees.TreeRouter(tree)
        histogram, sums = binned_trees.SplitHistogram(frontier), np.zeros(
            (2, frontier.bounds()[-1]), np.int64
        )
        histogram.add(block, np.arange(500, dtype=np.uint64), 1 + 1j * labels)
        binned_trees.add_packed_histogram(sums, *histogram.packed())
        splits = {
            name: np.array(column)
            for name, column in frontier.best_splits(sums, 2).to_pydict().items()
        }
        for node, features, gain in zip(
            leaves, frontier.options, splits["gain"], strict=True
        ):
            in_node = block.leaves(router, np.arange(500)) == node
            y, masks = labels[in_node], [
                points[in_node, j] > threshold
                for j in features
                for threshold in thresholds[j]
            ]
            errors = [
                y[m].var() * m.sum() + y[~m].var() * (~m).sum()
                for m in masks
                if 2 <= m.sum() <= len(y) - 2
            ]
            assert gain == pytest.approx(
                y.var() * len(y) - min(errors, default=y.var() * len(y)), abs=1e-6
            )
        tree, leaves = tree.deepened(splits, 4)
    leaf_ids = block.leaves(binned_trees.TreeRouter(tree), np.arange(500))
    assert tree.depth == 10
    assert [tree.predict(point) for point in points] == pytest.approx(
        [labels[leaf_ids == leaf].mean() for leaf in leaf_ids]
    )


@pytest.mark.parametrize("in_order", [False, True])
def test_histograms_of_millions_of_samples_are_exact_and_compact_in_any_row_order(
    in_order,
):
    rng = np.random.default_rng(1)
    thresholds = [np.arange(n) + 0.5 for n in (127, 0, 9, 127)]
    bins = rng.integers(0, [128, 1, 10, 128], (100_001, 4)).astype(np.uint8)
    bins = bins[np.lexsort(bins.T[[0, 3, 2]])] if in_order else bins
    labels = 2**24 - rng.integers(0, 1000, len(bins))
    hashes = rng.integers(0, 2**64, len(bins), np.uint64)
    tree = binned_trees.Tree(
        thresholds, 1, 0, binned_trees.make_leaf_nodes(0, [0]), np.zeros(4)
    )
    frontier = binned_trees.Frontier(0, tree, np.array([0]), 4)
    block = binned_trees.BinnedRows(bins, thresholds)
    histogram = binned_trees.SplitHistogram(frontier)
    sums = np.zeros((2, frontier.bounds()[-1]), np.int64)
    for _ in range(25):
        histogram.add(block, hashes, 1 + 1j * labels)
    nonempty_bins, packed_values = histogram.packed()
    binned_trees.add_packed_histogram(sums, nonempty_bins, packed_values)

    bootstrap_counts = 25 * binned_trees._DRAWS[hashes >> 48].astype(int)
    for actual, weights in zip(sums, [bootstrap_counts, bootstrap_counts * labels]):
        assert actual.tolist() == [
            total
            for j in frontier.options[0]
            for total in np.bincount(bins[:, j], weights)
        ]
    assert len(packed_values) < sums.nbytes * 0.6


@pytest.fixture(scope="module")
def awkward_results(spark, tmp_path_factory):
    """Return a larger edge-case panel with its train/test split, followed by the holdout query results."""
    folder = write_tables(
        tmp_path_factory.mktemp("forest"), generate_edge_case_tables(n=4_000)
    )
    queries = [
        models.forest_predict,
        models.forest_tree_count_sweep,
        models.forest_tuning,
        models.holdout_leaderboard,
    ]
    results = run_concurrently(
        spark, (partial(query, spark, folder) for query in queries)
    )
    return split_panel(folder), *(df.toPandas() for df in results)


def test_holdout_queries_agree_and_outperform_linear_model_on_edge_cases(
    awkward_results,
):
    panel_pdf, scored_pdf, sweep_pdf, trials_pdf, leaderboard_pdf = awkward_results
    test = panel_pdf[panel_pdf.role == "test"]
    linear_errors = test.rate_log - DenseLeastSquares(
        panel_pdf[panel_pdf.role == "train"], MAIN_FORMULA
    ).predict(test)
    forest_rmse = root_mean_square(scored_pdf.rate_log - scored_pdf.prediction)

    assert set(scored_pdf.row_id[scored_pdf.scored]) == set(
        test.row_id[linear_errors.notna()]
    )
    assert {*sweep_pdf.n_scored, *trials_pdf.n_scored, *leaderboard_pdf.n_scored} == {
        linear_errors.count()
    }
    assert [sweep_pdf.rmse.iloc[-1], leaderboard_pdf.rf_rmse[0]] == pytest.approx(
        [forest_rmse, forest_rmse]
    )
    assert max(forest_rmse, trials_pdf.rmse.min()) < root_mean_square(linear_errors)


def test_fit_summary(spark, small_folder):
    labels = (
        split_panel(small_folder)
        .dropna(subset=["rate_log", *MAIN_FORMULA.features])
        .rate_log
    )
    summary = models.forest_fit(spark, small_folder).first()
    assert summary[:4] == pytest.approx((500, 7, len(labels), labels.std(ddof=0)))
    assert summary.train_rmse < 0.6 * summary.label_sd


def test_feature_importance_ranks_age_above_year(spark, small_folder):
    importance = dict(models.forest_feature_importance(spark, small_folder).collect())
    assert list(importance) == list(MAIN_FORMULA.features)
    assert sum(importance.values()) == pytest.approx(1)
    assert importance["age"] > 5 * importance["year"]


def test_holdout_predictions(spark, small_folder):
    panel_pdf = split_panel(small_folder)
    linear_model = DenseLeastSquares(panel_pdf[panel_pdf.role == "train"], MAIN_FORMULA)
    scored_pdf = models.forest_predict(spark, small_folder).drop("rate_log").toPandas()
    test = panel_pdf[panel_pdf.role == "test"].merge(
        scored_pdf, on="row_id", how="outer", validate="1:1"
    )

    assert (
        list(test.scored)
        == list(test.prediction.notna())
        == list(~np.isnan(linear_model.predict(test)))
    )
    assert (
        test.prediction.dropna()
        .between(linear_model.rows.rate_log.min(), linear_model.rows.rate_log.max())
        .all()
    )
    assert (
        root_mean_square(test.rate_log - test.prediction)
        < 0.6 * test.rate_log[test.scored].std()
    )


def test_rmse_decreases_then_plateaus_with_tree_count(spark, small_folder):
    rmse_by_n_trees = {
        row.n_trees: row.rmse
        for row in models.forest_tree_count_sweep(spark, small_folder).collect()
    }
    assert list(rmse_by_n_trees) == [1, 5, 10, 25, 50, 100, 250, 500]
    assert rmse_by_n_trees[500] < rmse_by_n_trees[1]
    assert rmse_by_n_trees[500] == pytest.approx(rmse_by_n_trees[250], rel=0.03)


def test_tuning_selects_trial_with_lowest_rmse(spark, small_folder):
    trials = models.forest_tuning(spark, small_folder).collect()
    best = min(trials, key=lambda trial: (round(trial.rmse, 12), *trial[:3]))
    assert len({trial[:3] for trial in trials}) == 27
    assert (
        [trial for trial in trials if trial.is_best]
        == [trial for trial in trials if trial.full_rmse]
        == [best]
    )
    assert best.full_rmse == pytest.approx(best.rmse, rel=0.05)


def test_leaderboard(spark, small_folder):
    panel_pdf = split_panel(small_folder).dropna(subset=MAIN_FORMULA.features)
    train, test = (
        panel_pdf[panel_pdf.role == "train"],
        panel_pdf[panel_pdf.role == "test"],
    )
    test = test[
        np.all(
            [test[name].isin(train[name]) for name in FIXED_EFFECTS_FORMULA.categories],
            axis=0,
        )
    ]
    mean = train.rate_log.mean()
    residual, additive_preds = train.rate_log - mean, mean
    for term in common_sql.ADDITIVE_STEPS:
        effects = residual.groupby(train[term]).sum() / (train.groupby(term).size() + 5)
        residual, additive_preds = residual - train[term].map(
            effects
        ), additive_preds + test[term].map(effects).fillna(0)
    linear_preds = (
        DenseLeastSquares(train, formula).predict(test)
        for formula in (MAIN_FORMULA, FIXED_EFFECTS_FORMULA)
    )
    expected_rmses = [
        root_mean_square(test.rate_log - preds)
        for preds in (mean, *linear_preds, additive_preds)
    ]

    leaderboard = models.holdout_leaderboard(spark, small_folder).first()
    assert leaderboard[:-1] == pytest.approx(
        (len(train), len(test), *expected_rmses), rel=1e-9
    )
    assert leaderboard.rf_rmse < leaderboard.lm_rmse


def test_scores_reports_with_saved_models(spark, awkward_folder):
    prepared_sql = common_sql.with_bands(common_sql.with_continent("panel_reports"))
    reports_pdf = query_duckdb(awkward_folder, f"SELECT DISTINCT * FROM {prepared_sql}")
    linear_model = DenseLeastSquares(split_panel(awkward_folder), MAIN_FORMULA)
    expected = nan_to_none(linear_model.predict(reports_pdf))

    scored_df = models.score_with_saved_models(spark, awkward_folder)
    in_range = F.col("rf").between(
        linear_model.rows.rate_log.min(), linear_model.rows.rate_log.max()
    )
    assert_rows(
        scored_df.withColumn("rf", in_range),
        [
            (key, lm is not None, lm, lm is not None or None)
            for key, lm in zip(reports_pdf.report_id, expected)
        ],
    )


def test_saved_forest_rmse_is_at_most_five_percent_above_linear_model_on_new_reports(
    spark, sample_folder
):
    rates_pdf = query_duckdb(
        sample_folder,
        "SELECT DISTINCT report_id, rate FROM panel_reports WHERE rate > -1",
    )
    scored_pdf = (
        models.score_with_saved_models(spark, sample_folder)
        .where("scored")
        .toPandas()
        .merge(rates_pdf)
    )
    linear_rmse, forest_rmse = (
        root_mean_square(np.log1p(scored_pdf.rate) - scored_pdf[model])
        for model in ("lm", "rf")
    )
    assert len(scored_pdf) >= 500
    assert forest_rmse <= 1.05 * linear_rmse


def test_prediction_study(spark, sample_folder):
    results = {
        row.scenario: row
        for row in deliveries.rate_prediction_study(spark, sample_folder).collect()
    }
    conditions = {"all": "true", "trimmed": "year <> 2016 AND country <> 'Kelvarra'"}
    assert results.keys() == conditions.keys()
    for scenario, condition in conditions.items():
        pdf = split_deliveries(sample_folder, condition)
        linear_model = DenseLeastSquares(pdf[pdf.role == "train"], MAIN_FORMULA)
        test = pdf[pdf.role == "test"]
        preds = linear_model.predict(test)
        residuals = (
            test.rate - np.exp(preds),
            test.rate - np.expm1(preds),
            test.rate_log - preds,
        )
        expected = (
            len(linear_model.rows),
            residuals[0].count(),
            *map(root_mean_square, residuals),
        )
        assert results[scenario][1:6] == pytest.approx(expected, rel=1e-9)
        assert results[scenario].rf_rmse_log < results[scenario].lm_rmse_log
