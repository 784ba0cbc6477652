"""Language identification using a nearest-centroid classifier with multiple centroids per language.

Texts are represented as L2-normalised TF-IDF vectors of hashed character 1- to 3-grams. Each language is clustered with
spherical k-means so that different registers and scripts get their own centroids. A text is rejected if it is further
from its nearest centroid than nearly all training texts of the same language and similar length.
"""

from dataclasses import dataclass, replace
from functools import cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelrates.functions.arrays import to_list_array, to_matrix, to_struct_array
from panelrates.llm.arrays import lengths_to_offsets, segment_sums, iter_text_slices
from panelrates.llm.tasks import apply_to_texts, sum_over_partitions
from panelrates.operators.joins import broadcast_if_small
from panelrates.runtime import write_scratch
from panelrates.tasks import map_groups

UNDETERMINED = "und"
FEATURE_BITS = 15
FEATURES = 2**FEATURE_BITS
# Centroids are broadcast to every executor. This limit allows 512 languages with four centroids each.
MAX_MODEL_BYTES = 256 * 2**20
_MAX_NGRAM_LENGTH = 3
_SLICE_BYTES = 2**18
# For rejection thresholds, texts are bucketed by the bit length of their letter count, and distances are binned.
_N_LENGTH_BUCKETS = 33
_N_DISTANCE_BINS = 200


@dataclass(frozen=True)
class LanguageSettings:
    """Training settings. Centroids are fitted on a random sample of up to ``max_fit_rows`` texts per language.

    Document frequencies and rejection thresholds use all labelled texts, of which at most ``rejected_share`` exceed the
    distance threshold for their language and length. A text is rejected if it exceeds it by more than ``margin``.
    """

    centroids: int = 4
    max_fit_rows: int = 2000
    iterations: int = 8
    rejected_share: float = 0.02
    margin: float = 0.05
    seed: int = 1


@dataclass(frozen=True)
class Vectors:
    """Sparse vectors in CSR format: vector ``i`` spans ``bounds[i]:bounds[i + 1]`` of ``features`` and ``weights``."""

    features: np.ndarray
    weights: np.ndarray
    bounds: np.ndarray

    def dot(self, dense: np.ndarray) -> np.ndarray:
        """Return the dot product of each vector with each row of ``dense``."""
        return np.column_stack(
            [
                segment_sums(row[self.features] * self.weights, self.bounds, np.float32)
                for row in dense
            ]
        )

    def unit_tf_idf(self, idf: np.ndarray) -> "Vectors":
        """Convert counts to L2-normalised TF-IDF vectors with sublinear term frequency scaling."""
        weights = (1 + np.log(self.weights, dtype=np.float32)) * idf[self.features]
        norms = np.sqrt(segment_sums(weights**2, self.bounds, np.float32))
        return replace(self, weights=weights / np.repeat(norms, np.diff(self.bounds)))


@cache
def _build_lowercase_table() -> np.ndarray:
    """Build a code point lookup table that maps letters to lowercase and everything else to 0."""
    letters = np.flatnonzero(
        np.char.isalpha(np.arange(0x110000, dtype=np.uint32).view("U1"))
    )
    table = np.zeros(0x110000, np.uint32)
    table[letters] = [ord(chr(letter).lower()[0]) for letter in letters.tolist()]
    return table


def count_ngrams(texts: pa.Array) -> tuple[Vectors, np.ndarray]:
    """Return hashed n-gram counts and letter counts per text. N-grams include word boundaries but never cross them."""
    padded = [f" {text} " for text in texts.to_pylist()]
    lengths = np.fromiter(map(len, padded), np.int64, len(padded))
    letters = _build_lowercase_table()[
        np.frombuffer("".join(padded).encode("utf-32-le"), "<u4")
    ]
    key_dtype = np.min_scalar_type(max(len(padded), 2**16) << FEATURE_BITS)
    key_offsets = np.arange(len(padded) + 1, dtype=key_dtype) << FEATURE_BITS
    key_prefixes = np.repeat(key_offsets[:-1], lengths)
    is_letter = letters > 0
    ngram_masks = (is_letter, is_letter[:-1] | is_letter[1:], is_letter[1:-1])
    keys = []
    hashes = np.zeros(len(letters) + 1, np.uint32)
    for char_offset in range(_MAX_NGRAM_LENGTH):
        hashes = (hashes[:-1] + letters[char_offset:] + np.uint32(1)) * np.uint32(
            0x9E3779B1
        )
        keys.append(
            (key_prefixes[: len(hashes)] | hashes >> (32 - FEATURE_BITS))[
                ngram_masks[char_offset]
            ]
        )
    unique_keys, counts = np.unique(np.concatenate(keys), return_counts=True)
    vectors = Vectors(
        (unique_keys & (FEATURES - 1)).astype(np.intp),
        counts,
        np.searchsorted(unique_keys, key_offsets),
    )
    return vectors, segment_sums(is_letter, lengths_to_offsets(lengths))


@dataclass(frozen=True)
class LanguageModel:
    """Unit-norm ``centroids``, their indices into ``languages``, and rejection thresholds by language and length."""

    languages: list[str]
    idf: np.ndarray
    centroids: np.ndarray
    centroid_languages: np.ndarray
    max_distances: np.ndarray

    def identify(self, docs: DataFrame) -> DataFrame:
        """Add ``lang_pred``, ``score`` (cosine similarity) and ``rejected`` columns. Only ``text`` is read.

        Rejected texts still report their nearest language, with ties broken by language sort order. If a text is null
        or has no letters, or the model has no languages, it is labelled ``und`` with score 0 and rejected.
        """
        broadcast_model = docs.sparkSession.sparkContext.broadcast(self)
        fields = {"lang_pred": "string", "score": "double", "rejected": "boolean"}
        schema = ", ".join(map(" ".join, fields.items()))
        prediction = apply_to_texts(
            lambda texts: broadcast_model.value._verdicts(texts),
            schema,
            "text",
            _SLICE_BYTES,
        )
        return docs.withColumns({name: prediction[name] for name in fields})

    def nearest(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each text's nearest language index (-1 if none), length bucket and cosine similarity."""
        counts, n_letters = count_ngrams(texts)
        length_buckets = np.frexp(n_letters)[1].astype(np.int32)
        if not self.languages:
            return (
                np.full(len(texts), -1, np.int32),
                length_buckets,
                np.zeros(len(texts)),
            )
        similarities = counts.unit_tf_idf(self.idf).dot(self.centroids)
        lang_indices = np.where(
            n_letters > 0, self.centroid_languages[similarities.argmax(axis=1)], -1
        )
        return (
            lang_indices.astype(np.int32),
            length_buckets,
            similarities.max(axis=1).astype(float).clip(0, 1),
        )

    def _verdicts(self, texts: pa.Array) -> pa.StructArray:
        lang_indices, length_buckets, scores = self.nearest(texts)
        rejected = lang_indices < 0
        has_lang = lang_indices >= 0
        rejected[has_lang] = (
            1 - scores[has_lang]
            > self.max_distances[lang_indices[has_lang], length_buckets[has_lang]]
        )
        labels = pa.array([UNDETERMINED, *self.languages]).take(lang_indices + 1)
        return to_struct_array(lang_pred=labels, score=scores, rejected=rejected)


def fit_language_model(
    docs: DataFrame, settings: LanguageSettings = LanguageSettings()
) -> LanguageModel:
    """Fit a model on ``text`` and ``lang``, ignoring rows with a null language or no letters."""
    labelled = docs.filter(
        F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")
    ).select("doc_id", "lang", "text")
    lang_counts = write_scratch(labelled.groupBy("lang").count(), "language-sizes")
    n_languages, n_texts = lang_counts.agg(
        F.count("*"), F.coalesce(F.sum("count"), F.lit(0))
    ).first()
    if n_languages * settings.centroids * FEATURES * 4 > MAX_MODEL_BYTES:
        raise ValueError(
            f"{n_languages} languages of {settings.centroids} centroids exceed {MAX_MODEL_BYTES} bytes"
        )
    doc_frequencies = sum_over_partitions(
        labelled.select("text"), _document_frequencies, (64, FEATURES // 64)
    ).ravel()
    idf = (1 + np.log((1 + n_texts) / (1 + doc_frequencies))).astype(np.float32)

    centroids = _cluster_languages(
        labelled.join(broadcast_if_small(lang_counts), "lang"), idf, settings
    )
    languages, lang_indices = np.unique(
        centroids["lang"].to_numpy(), return_inverse=True
    )
    initial_thresholds = np.ones((len(languages), _N_LENGTH_BUCKETS))
    model = LanguageModel(
        languages.tolist(),
        idf,
        to_matrix(centroids["centroid"], FEATURES),
        lang_indices,
        initial_thresholds,
    )
    return replace(
        model, max_distances=_fit_rejection_thresholds(labelled, model, settings)
    )


def _document_frequencies(batch: pa.RecordBatch) -> np.ndarray:
    feature_chunks = (
        count_ngrams(texts)[0].features
        for texts in iter_text_slices(batch["text"], _SLICE_BYTES)
    )
    return sum(
        np.bincount(features, minlength=FEATURES) for features in feature_chunks
    ).reshape(64, -1)


def _cluster_languages(
    labelled: DataFrame, idf: np.ndarray, settings: LanguageSettings
) -> pa.Table:
    """Sample each language before the shuffle, then cluster each sample in a single task."""

    def vectorise(texts: pa.Array) -> pa.StructArray:
        vectors = count_ngrams(texts)[0].unit_tf_idf(idf)
        features = to_list_array(vectors.features.astype(np.int32), vectors.bounds)
        return to_struct_array(
            features=features, weights=to_list_array(vectors.weights, vectors.bounds)
        )

    vector = apply_to_texts(
        vectorise, "features array<int>, weights array<float>", "text", _SLICE_BYTES
    )
    sample_hash = F.xxhash64("doc_id", "text", F.lit(settings.seed))
    candidates = labelled.filter(
        F.pmod(sample_hash, F.col("count")) < settings.max_fit_rows
    )
    deduplicated = candidates.select(
        "lang", sample_hash.alias("draw"), vector.alias("vector")
    ).dropDuplicates(["lang", "draw"])
    ranked = deduplicated.withColumn(
        "number", F.row_number().over(Window.partitionBy("lang").orderBy("draw"))
    )
    sample = ranked.filter(F.col("number") <= settings.max_fit_rows).select(
        "lang", "number", "vector.*"
    )
    centroids = map_groups(
        sample,
        ["lang"],
        partial(_fit_spherical_kmeans, settings),
        "lang string, centroid array<float>",
    )
    return centroids.toArrow().sort_by("lang")


def _fit_spherical_kmeans(settings: LanguageSettings, sample: pa.Table) -> pa.Table:
    """Fit spherical k-means with random partition initialisation. Empty clusters are dropped."""
    sample = sample.sort_by("number")
    features, weights = (
        sample[name].combine_chunks() for name in ("features", "weights")
    )
    lengths = features.value_lengths().to_numpy()
    vectors = Vectors(
        features.flatten().to_numpy(),
        weights.flatten().to_numpy(),
        lengths_to_offsets(lengths),
    )
    assignments = np.arange(len(sample)) % settings.centroids
    for _ in range(settings.iterations):
        flat_indices = np.repeat(assignments * FEATURES, lengths) + vectors.features
        sums = np.bincount(
            flat_indices, vectors.weights, settings.centroids * FEATURES
        ).reshape(-1, FEATURES)
        sums = sums[sums.any(axis=1)]
        centroids = (sums / np.linalg.norm(sums, axis=1, keepdims=True)).astype(
            np.float32
        )
        assignments = vectors.dot(centroids).argmax(axis=1)
    centroid_array = to_list_array(
        centroids.ravel(), np.arange(len(centroids) + 1) * FEATURES
    )
    return pa.table(
        {
            "lang": pa.repeat(sample["lang"][0], len(centroids)),
            "centroid": centroid_array,
        }
    )


def _distance_histogram_index(spark: SparkSession, model: LanguageModel) -> Column:
    """Return each text's flat index into a (nearest language, length bucket, distance bin) histogram."""
    broadcast_model = spark.sparkContext.broadcast(model)

    def compute_flat_indices(texts: pa.Array) -> pa.Array:
        lang_indices, length_buckets, scores = broadcast_model.value.nearest(texts)
        distance_bins = np.ceil((1 - scores) * _N_DISTANCE_BINS).astype(np.int64)
        return pa.array(
            (lang_indices * _N_LENGTH_BUCKETS + length_buckets) * (_N_DISTANCE_BINS + 1)
            + distance_bins
        )

    return apply_to_texts(compute_flat_indices, "bigint", "text", _SLICE_BYTES)


def _fit_rejection_thresholds(
    labelled: DataFrame, model: LanguageModel, settings: LanguageSettings
) -> np.ndarray:
    binned = labelled.select(
        _distance_histogram_index(labelled.sparkSession, model).alias("cell")
    )
    flat_indices, n_texts = (
        column.to_numpy() for column in binned.groupBy("cell").count().toArrow().columns
    )
    histogram = np.zeros(
        (len(model.languages), _N_LENGTH_BUCKETS, _N_DISTANCE_BINS + 1)
    )
    histogram.ravel()[flat_indices] = n_texts
    cum_counts = histogram.cumsum(axis=2)
    thresholds = (
        cum_counts >= (1 - settings.rejected_share) * cum_counts[..., -1:]
    ).argmax(axis=2) / _N_DISTANCE_BINS
    # Forward-fill thresholds for length buckets with no training texts. The shortest bucket rejects nothing.
    thresholds[:, 0] = 1
    fill_indices = np.maximum.accumulate(
        np.where(cum_counts[..., -1] > 0, np.arange(_N_LENGTH_BUCKETS), 0), axis=1
    )
    return np.take_along_axis(thresholds, fill_indices, axis=1) + settings.margin
