"""Test rule statistics against a Python reference, and the held-out accuracy of both quality models."""

import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from panelrates.llm import queries
from panelrates.llm.isolation_forest import IsolationForest
from panelrates.llm.quality_classifier import (
    FourierFeatures,
    fit_quality_classifier,
    fit_isotonic_regression,
)
from panelrates.llm.quality_rules import (
    find_best_threshold_step,
    sample_training_rows,
    fit_quality_rules,
)
from panelrates.llm.statistics import count_statistics, with_statistics
from panelrates.runtime import create_dataframe, write_scratch
from tests.comparing import assert_rows
from tests.llm.brute_force import rule_statistics
from tests.llm.samples import (
    documents,
    junk,
    make_edge_case_rows,
    prose,
    read_table_rows,
)

BASE_STATISTICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)
LABEL_SCHEMA = "doc_id bigint, quality int"


def _fails_base_rules(text):
    n_words, *_, n_repeat_words = rule_statistics(text)
    return n_words < 50 or 100 * n_repeat_words > 50 * n_words


@pytest.fixture(scope="module")
def measured(spark):
    """Return documents with statistics: edge cases, then IDs 1000-1599, where multiples of 7 are low quality."""
    rows = [(i, (prose if i % 7 else junk)(i, 60 + i % 300)) for i in range(1000, 1600)]
    docs = documents(
        spark,
        make_edge_case_rows() + rows,
        "statistics",
        "quality",
        "score",
        "kept",
        "point",
        "step",
    )
    return write_scratch(with_statistics(docs), "measured")


@pytest.fixture(scope="module")
def labels(spark):
    """Return correct labels for IDs 1000-1399, plus duplicates, a null ID, a null label and an unmatched ID."""
    valid_labels = [(i, int(i % 7 > 0)) for i in range(1000, 1400)]
    return create_dataframe(
        spark,
        [*valid_labels, *valid_labels[:20], (None, 0), (1001, None), (9999, 0)],
        LABEL_SCHEMA,
    )


@given(st.lists(st.text("ab#é😀 \n\t ", max_size=40), min_size=1, max_size=5))
def test_batch_statistics_match_per_text_reference(texts):
    stats = count_statistics(pa.array(texts)).to_pylist()
    assert [tuple(row[name] for name in BASE_STATISTICS) for row in stats] == list(
        map(rule_statistics, texts)
    )


def test_statistics_match_hand_computed_values():
    (stats,) = count_statistics(pa.array(["a b c\na b c\n \n \nX! X! #"])).to_pylist()
    assert list(stats.values()) == [9, 11, 5, 1, 6, 3, 1, 1, 2, 2, 3]


def test_invalid_utf8_byte_counts_as_one_character(spark):
    # This synthetic text deliberately contains an invalid UTF-8 byte (0xFF).
    stats_df = with_statistics(
        spark.sql("SELECT CAST(X'61FF622063' AS STRING) AS text")
    )
    assert_rows(
        stats_df.select("statistics.n_words", "statistics.word_chars"), [(2, 4)]
    )


def test_isolation_forest_gives_outlier_highest_anomaly_score():
    points = np.vstack([np.random.default_rng(1).normal(size=(300, 3)), [[9, 0, -9]]])
    scores = IsolationForest.grow(
        points, np.ones(3), trees=50, points_per_tree=128, seed=1
    ).anomaly_scores(points)
    assert scores[-1] > max(scores[:-1].max(), 0.65)
    assert np.median(scores) < 0.5


def test_best_threshold_is_midpoint_between_classes():
    assert (
        find_best_threshold_step(
            np.array([5, 9, 0, 0, 0, 1]), np.array([0, 1, 0, 0, 4, 4])
        )
        == 2
    )


def test_prefiltered_sample_matches_full_sort(measured):
    stats_df = measured.select("doc_id", "statistics")
    hashed_rows = stats_df.selectExpr(
        "xxhash64(doc_id, statistics, 5)", "doc_id"
    ).collect()
    expected = [doc_id for _, doc_id in sorted(set(hashed_rows))[:40]]
    assert [
        row.doc_id
        for row in sample_training_rows(
            stats_df.repartition(7), max_rows=40, seed=5
        ).collect()
    ] == expected


def test_isolation_forest_rejects_held_out_low_quality_rows_that_pass_base_rules(
    measured, labels
):
    predictions = fit_quality_rules(measured, labels).judge(measured).collect()
    assert len(predictions) == measured.count()
    assert all(
        row.base_failed == _fails_base_rules(row.text)
        and not (row.base_failed and row.kept)
        for row in predictions
    )
    held_out = [
        row
        for row in predictions
        if row.doc_id in range(1400, 1600) and not row.base_failed
    ]
    assert sum(row.doc_id % 7 == 0 for row in held_out) > 15
    assert np.mean([row.kept == (row.doc_id % 7 > 0) for row in held_out]) > 0.97


def test_classifier_predicts_held_out_quality_and_scores_edge_case_rows(
    measured, labels
):
    predictions = fit_quality_classifier(measured, labels).classify(measured).collect()
    assert len(predictions) == measured.count()
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3)
        for row in predictions
    )
    assert len({row.score for row in predictions if not row.text}) == 1
    assert all(
        row.predicted == (row.doc_id % 7 > 0)
        for row in predictions
        if row.doc_id in range(1400, 1600)
    )


def test_only_base_rules_reject_when_labels_are_empty(measured, labels):
    assert (
        fit_quality_rules(measured, labels.limit(0))
        .judge(measured)
        .filter("kept = base_failed")
        .isEmpty()
    )
    predictions_df = fit_quality_classifier(measured, labels.limit(0)).classify(
        measured
    )
    assert_rows(predictions_df.select("score", "predicted").distinct(), [(0.5, 1)])


def test_empty_input_returns_no_rows(spark, labels):
    empty_df = with_statistics(documents(spark, []))
    assert fit_quality_rules(empty_df, labels).judge(empty_df).collect() == []
    assert fit_quality_classifier(empty_df, labels).classify(empty_df).collect() == []


def test_fourier_features_approximate_the_gaussian_kernel():
    points = np.random.default_rng(2).normal(size=(20, 3))
    bandwidths = np.array([1.0, 2.0, 4.0])
    features = FourierFeatures.draw(bandwidths, frequencies=20_000, seed=1).of(points)
    squared_distances = (((points[:, None] - points) / bandwidths) ** 2).sum(axis=2)
    assert features @ features.T == pytest.approx(
        np.exp(-squared_distances / 2), abs=0.03
    )


def test_isotonic_regression_pools_violators_by_weight():
    assert fit_isotonic_regression(
        np.array([0, 1, 0, 2, 1]), np.array([1, 1, 3, 2, 2])
    ) == pytest.approx([0, 0.25, 0.25, 0.75, 0.75])


def test_quality_verdicts_query_matches_reference_and_labels(spark, corpus_folder):
    verdicts_df = write_scratch(
        queries.quality_verdicts(spark, corpus_folder), "judged"
    )
    texts = {row["doc_id"]: row["text"] for row in read_table_rows(corpus_folder)}
    expected = [
        (doc_id, *rule_statistics(text), _fails_base_rules(text))
        for doc_id, text in texts.items()
    ]
    assert_rows(verdicts_df.select("doc_id", *BASE_STATISTICS, "base_failed"), expected)
    predictions = dict(
        verdicts_df.filter("NOT base_failed").select("doc_id", "kept").collect()
    )
    label_rows = [
        row
        for row in read_table_rows(corpus_folder, "labels")
        if row["quality"] is not None
    ]
    assert (
        np.mean(
            [
                predictions[row["doc_id"]] == row["quality"]
                for row in label_rows
                if row["doc_id"] in predictions
            ]
        )
        > 0.97
    )


def test_quality_scores_query_held_out_accuracy(spark, corpus_folder):
    predictions = {
        row.doc_id: row
        for row in queries.quality_scores(spark, corpus_folder).collect()
    }
    texts = {row["doc_id"]: row["text"] for row in read_table_rows(corpus_folder)}
    assert {i: row.held_out for i, row in predictions.items()} == {
        i: zlib.crc32(str(i).encode()) % 5 == 0 for i in texts
    }
    true_labels = {
        row["doc_id"]: row["quality"]
        for row in read_table_rows(corpus_folder, "labels")
        if texts[row["doc_id"]]
    }
    is_correct = [
        predictions[i].predicted == label
        for i, label in true_labels.items()
        if label is not None and predictions[i].held_out
    ]
    assert np.mean(is_correct) > 0.97
