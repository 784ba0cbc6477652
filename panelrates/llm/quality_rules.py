"""Quality filtering with two fixed rules, plus an isolation forest for anomalies that the rules miss.

The forest computes an anomaly score from each document's statistics. The threshold is tuned on labelled documents.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelrates.llm.corpus import join_quality_labels
from panelrates.llm.isolation_forest import IsolationForest
from panelrates.llm.statistics import statistics_to_ratios
from panelrates.runtime import write_scratch
from panelrates.tasks import apply_arrow_udf

# Thresholds are multiples of 1 / THRESHOLD_STEPS, which bounds the size of the histogram used to select them.
THRESHOLD_STEPS = 2000
_MIN_ODDS = 0.05


@dataclass(frozen=True)
class RuleSettings:
    """Rule and forest settings. The forest is fitted on a random sample of at most ``max_fit_rows`` labelled rows."""

    min_words: int = 50
    max_repeat_percent: int = 50
    trees: int = 200
    rows_per_tree: int = 256
    max_fit_rows: int = 50_000
    bad_rows_per_good: float = 0.025
    seed: int = 1

    def base_failed(self) -> Column:
        """Return whether the text is too short or too repetitive."""
        counts = F.col("statistics")
        too_repetitive = (
            100 * counts.n_repeat_words > self.max_repeat_percent * counts.n_words
        )
        return (counts.n_words < self.min_words) | too_repetitive


@dataclass(frozen=True)
class QualityRules:
    """A fitted isolation forest and the maximum accepted anomaly score."""

    settings: RuleSettings
    forest: IsolationForest
    threshold: float

    def judge(self, doc_stats: DataFrame) -> DataFrame:
        """Add ``base_failed``, ``anomaly_score`` and ``kept`` to rows with ``statistics``. Empty texts fail."""
        scored = doc_stats.withColumns(
            {
                "base_failed": self.settings.base_failed(),
                "anomaly_score": _anomaly_score(self.forest),
            }
        )
        return scored.withColumn(
            "kept", ~F.col("base_failed") & (F.col("anomaly_score") <= self.threshold)
        )


def fit_quality_rules(
    doc_stats: DataFrame, labels: DataFrame, settings: RuleSettings = RuleSettings()
) -> QualityRules:
    """Fit the isolation forest and select the threshold that minimizes misclassifications over all labelled rows.

    ``doc_stats`` must have ``doc_id`` and ``statistics``. Rows that fail a fixed rule are excluded. If no row is
    labelled bad, the forest rejects nothing.
    """
    passing = doc_stats.select("doc_id", "statistics").filter(~settings.base_failed())
    labelled = write_scratch(join_quality_labels(passing, labels), "labelled")
    sample = sample_training_rows(labelled, settings.max_fit_rows, settings.seed)
    statistics, quality = sample.select("statistics", "quality").toArrow().columns
    forest = _fit_isolation_forest(
        statistics_to_ratios(statistics.combine_chunks()),
        quality.to_numpy() < 0.5,
        settings,
    )

    scored = labelled.select(
        F.ceil(_anomaly_score(forest) * THRESHOLD_STEPS).alias("step"), "quality"
    )
    histogram = scored.groupBy("step").agg(
        F.sum("quality").alias("good"), F.sum(1 - F.col("quality")).alias("bad")
    )
    bins, good_counts, bad_counts = (
        column.to_numpy() for column in histogram.toArrow().columns
    )
    good_counts, bad_counts = (
        np.bincount(bins, weights, THRESHOLD_STEPS + 1)
        for weights in (good_counts, bad_counts)
    )
    return QualityRules(
        settings,
        forest,
        find_best_threshold_step(good_counts, bad_counts) / THRESHOLD_STEPS,
    )


def sample_training_rows(doc_stats: DataFrame, max_rows: int, seed: int) -> DataFrame:
    """Sample up to ``max_rows`` distinct rows with the lowest hashes, independent of the input partitioning.

    A limit alone would send ``max_rows`` rows from every partition to a single task, so the input is first filtered
    down to about twice the sample size.
    """
    row_hash = F.xxhash64("doc_id", "statistics", F.lit(seed))
    fraction = 2 * max_rows / max(doc_stats.count(), 1)
    return (
        doc_stats.filter(row_hash / 2.0**64 + 0.5 <= fraction)
        .distinct()
        .orderBy(row_hash)
        .limit(max_rows)
    )


def find_best_threshold_step(good_counts: np.ndarray, bad_counts: np.ndarray) -> int:
    """Return the highest score bin to accept, given label counts per bin. Accuracy ties resolve to the middle bin."""
    if not bad_counts.any():
        return len(bad_counts) - 1
    gain = np.cumsum(good_counts - bad_counts)
    best_bins = np.flatnonzero(gain == gain.max())
    return int(best_bins[len(best_bins) // 2])


def _fit_isolation_forest(
    features: np.ndarray, is_bad: np.ndarray, settings: RuleSettings
) -> IsolationForest:
    """Fit the forest with bad rows downsampled, since common defects would not otherwise look anomalous.

    Not every anomaly indicates low quality, so splits are weighted towards features that separate bad rows from good.
    """
    good = features[~is_bad]
    bad = features[is_bad]
    split_weights = np.full(features.shape[1], _MIN_ODDS)
    if len(good) and len(bad):
        split_weights += (bad.mean(axis=0) - good.mean(axis=0)) ** 2 / np.maximum(
            features.var(axis=0), np.finfo(float).eps
        )
        bad = bad[: math.ceil(len(good) * settings.bad_rows_per_good)]
    return IsolationForest.grow(
        np.vstack([good, bad]),
        split_weights,
        settings.trees,
        settings.rows_per_tree,
        settings.seed,
    )


def _anomaly_score(forest: IsolationForest) -> Column:
    return apply_arrow_udf(
        lambda counts: pa.array(forest.anomaly_scores(statistics_to_ratios(counts))),
        "double",
        "statistics",
    )
