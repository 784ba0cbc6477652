"""Score document quality from 0 to 1 using kernel ridge regression on document statistics.

Random Fourier features (Rahimi and Recht, 2007) approximate the Gaussian kernel with a fixed-size linear model. Its
normal equations are additive, so training uses every labelled row. Isotonic regression then calibrates ridge scores
into probabilities. It is fitted on leave-one-out scores, which reflect the uncertainty on unseen documents.
"""

from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelrates.llm.corpus import join_quality_labels
from panelrates.llm.statistics import count_statistics, statistics_to_ratios
from panelrates.llm.tasks import apply_to_texts, sum_over_partitions
from panelrates.runtime import write_scratch
from panelrates.tasks import apply_arrow_udf

# Ridge scores are clipped and binned to bound the size of the calibration table.
_SCORE_STEP = 0.001
_SCORE_RANGE = (-1.0, 2.0)
# Floor the standard deviation so that a near-constant training feature doesn't make every new document an outlier.
_MIN_SPREAD = 0.05
_N_INPUTS = 10


@dataclass(frozen=True)
class ClassifierSettings:
    """``bandwidth`` is the kernel width in standard deviations, and ``cutoff`` is the minimum accepted score."""

    frequencies: int = 128
    bandwidth: float = 3.0
    penalty: float = 0.03
    cutoff: float = 0.3
    seed: int = 1


@dataclass(frozen=True)
class FourierFeatures:
    """Sines and cosines of random projections, whose dot products approximate a Gaussian kernel."""

    projections: np.ndarray

    @classmethod
    def draw(cls, bandwidths: np.ndarray, frequencies: int, seed: int) -> Self:
        """Sample random projections for a kernel with the given bandwidth per input dimension."""
        return cls(
            np.random.default_rng(seed).standard_normal((len(bandwidths), frequencies))
            / bandwidths[:, None]
        )

    def of(self, inputs: np.ndarray) -> np.ndarray:
        """Transform each input row into a row of Fourier features."""
        angles = inputs @ self.projections
        return np.hstack([np.cos(angles), np.sin(angles)]) / np.sqrt(angles.shape[1])


@dataclass(frozen=True)
class QualityClassifier:
    """A ridge model centred on the mean label, with a piecewise linear calibration from scores to probabilities."""

    features: FourierFeatures
    mean_label: float
    weights: np.ndarray
    ridge_scores: np.ndarray
    probabilities: np.ndarray
    cutoff: float

    def classify(self, doc_stats: DataFrame) -> DataFrame:
        """Add ``score`` and ``predicted`` (1 or 0) to rows with ``statistics``. Null and empty texts score the same."""
        scored = doc_stats.withColumn(
            "score", apply_arrow_udf(self._score, "double", "statistics")
        )
        return scored.withColumn(
            "predicted", (F.col("score") >= self.cutoff).cast("int")
        )

    def keep_accepted(self, docs: DataFrame) -> DataFrame:
        """Return the documents whose ``text`` scores at least ``cutoff``, with all columns unchanged."""
        score = apply_to_texts(
            lambda texts: self._score(count_statistics(texts)), "double", "text"
        )
        return docs.filter(score >= self.cutoff)

    def _score(self, statistics: pa.StructArray) -> pa.Array:
        ridge_scores = (
            self.mean_label + self.features.of(_inputs(statistics)) @ self.weights
        )
        return pa.array(
            np.interp(ridge_scores, self.ridge_scores, self.probabilities).clip(0, 1)
        )


def fit_quality_classifier(
    doc_stats: DataFrame,
    labels: DataFrame,
    settings: ClassifierSettings = ClassifierSettings(),
) -> QualityClassifier:
    """Fit on all labelled rows of ``doc_stats`` (``doc_id``, ``statistics``). If there are none, every score is 0.5."""
    labelled = join_quality_labels(doc_stats.select("doc_id", "statistics"), labels)
    labelled = write_scratch(labelled.drop("doc_id"), "labelled")
    mean_label, n_rows = labelled.agg(F.avg("quality"), F.count("*")).first()
    means, mean_squares = sum_over_partitions(
        labelled, _compute_moments, (2, _N_INPUTS)
    ) / max(n_rows, 1)
    stddevs = np.sqrt(np.maximum(mean_squares - means**2, _MIN_SPREAD**2))
    features = FourierFeatures.draw(
        settings.bandwidth * stddevs, settings.frequencies, settings.seed
    )
    n_features = 2 * settings.frequencies
    if mean_label is None:
        return QualityClassifier(
            features,
            0.5,
            np.zeros(n_features),
            np.array([0.5]),
            np.array([0.5]),
            settings.cutoff,
        )

    def compute_normal_equations(batch: pa.RecordBatch) -> np.ndarray:
        design = features.of(_inputs(batch["statistics"]))
        return np.column_stack(
            [design.T @ design, design.T @ (batch["quality"].to_numpy() - mean_label)]
        )

    sums = sum_over_partitions(
        labelled, compute_normal_equations, (n_features, n_features + 1)
    )
    # Avoid LU decomposition: OpenBLAS's threaded LU can deadlock after a fork, and this process forked to start Spark.
    inverse = np.linalg.pinv(
        sums[:, :-1] + settings.penalty * np.eye(n_features), hermitian=True
    )
    weights = inverse @ sums[:, -1]

    def bin_leave_one_out_scores(statistics: pa.Array, quality: pa.Array) -> pa.Array:
        design = features.of(_inputs(statistics))
        leverage = ((design @ inverse) * design).sum(axis=1)
        residual = (quality.to_numpy() - mean_label - design @ weights) / (1 - leverage)
        return pa.array(
            np.rint(
                np.clip(quality.to_numpy() - residual, *_SCORE_RANGE) / _SCORE_STEP
            ).astype(np.int32)
        )

    scored = labelled.select(
        apply_arrow_udf(bin_leave_one_out_scores, "int", "statistics", "quality").alias(
            "step"
        ),
        "quality",
    )
    histogram = (
        scored.groupBy("step")
        .agg(F.sum("quality"), F.count("*"))
        .toArrow()
        .sort_by("step")
    )
    bins, label_sums, counts = (column.to_numpy() for column in histogram.columns)
    return QualityClassifier(
        features,
        mean_label,
        weights,
        bins * _SCORE_STEP,
        fit_isotonic_regression(label_sums, counts),
        settings.cutoff,
    )


def fit_isotonic_regression(totals: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Return the non-decreasing sequence closest to ``totals / counts``, using pool adjacent violators (PAVA)."""
    blocks: list[tuple[float, float, int]] = []
    for total, count in zip(totals, counts):
        n_bins = 1
        while blocks and blocks[-1][0] / blocks[-1][1] >= total / count:
            total, count, n_bins = (
                curr + prev for curr, prev in zip((total, count, n_bins), blocks.pop())
            )
        blocks.append((total, count, n_bins))
    return np.concatenate(
        [np.full(n_bins, total / count) for total, count, n_bins in blocks]
    )


def _inputs(statistics: pa.StructArray) -> np.ndarray:
    # The square root transform spreads out small ratios, where the decision boundary usually lies.
    return np.column_stack(
        [
            np.log1p(statistics.field("n_words").to_numpy()),
            np.sqrt(statistics_to_ratios(statistics)),
        ]
    )


def _compute_moments(batch: pa.RecordBatch) -> np.ndarray:
    inputs = _inputs(batch["statistics"])
    return np.array([inputs.sum(axis=0), (inputs**2).sum(axis=0)])
