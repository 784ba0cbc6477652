"""Test language identification on synthetic languages and its held-out accuracy on the generated corpus."""

import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from panelrates.llm import queries
from panelrates.llm.language_id import (
    LanguageSettings,
    count_ngrams,
    fit_language_model,
)
from panelrates.runtime import create_dataframe
from tests.comparing import assert_rows
from tests.llm.samples import documents, make_edge_case_rows, prose, read_table_rows

# The second language is written in two scripts.
LANGUAGE_SYLLABLES = [
    ("aa", ("ba", "ne", "ti", "lo", "ku", "ra")),
    ("bb", ("sch", "zw", "ög", "pf", "ück", "ey")),
    ("bb", ("ша", "жи", "ко", "мы", "дю", "ль")),
]
SCHEMA = "doc_id bigint, lang string, text string"


def _make_language_samples(ids):
    return [
        (
            i,
            LANGUAGE_SYLLABLES[i % 3][0],
            prose(i, 20 + i % 60, LANGUAGE_SYLLABLES[i % 3][1]),
        )
        for i in ids
    ]


@pytest.fixture(scope="module")
def training(spark):
    invalid_rows = [(None, None, "no language"), (7, "cc", None), (8, "dd", "123 !!")]
    return create_dataframe(
        spark, _make_language_samples([*range(150), 0, 0]) + invalid_rows, SCHEMA
    ).selectExpr("*", "0 AS count", "0 AS draw")


@pytest.fixture(scope="module")
def model(training):
    return fit_language_model(training, LanguageSettings(max_fit_rows=40))


def test_count_ngrams_uses_lowercased_space_padded_words():
    vectors, n_letters = count_ngrams(pa.array(["Ab, ab É7", "", "42"]))
    words = (" ab ", " ab ", " é ")
    ngram_counts = Counter(
        word[i : i + n]
        for word in words
        for n in (1, 2, 3)
        for i in range(len(word) - n + 1)
    )
    del ngram_counts[" "]
    assert sorted(vectors.weights) == sorted(ngram_counts.values())
    assert (list(np.diff(vectors.bounds)), list(n_letters)) == (
        [len(ngram_counts), 0, 0],
        [5, 0, 0],
    )


def test_identifies_language_written_in_two_scripts(spark, model):
    predictions = model.identify(
        create_dataframe(spark, _make_language_samples(range(200, 260)), SCHEMA)
    ).collect()
    assert model.languages == ["aa", "bb"]
    assert all(row.lang_pred == row.lang and row.score > 0.8 for row in predictions)
    assert sum(row.rejected for row in predictions) <= 1


def test_rejects_text_far_from_all_centroids(spark, model):
    (row,) = model.identify(
        documents(spark, [(1, prose(1, 50, ("κα", "λη", "μέ", "ρα", "ba")))])
    ).collect()
    assert (row.lang_pred, row.rejected) == ("aa", True)


def test_model_is_independent_of_partitioning(training, model):
    refitted_model = fit_language_model(
        training.repartition(5), LanguageSettings(max_fit_rows=40)
    )
    assert np.array_equal(refitted_model.centroids, model.centroids)


def test_only_texts_without_letters_are_undetermined(spark, model):
    predictions = model.identify(
        documents(spark, make_edge_case_rows(), "score", "lang_pred")
    ).collect()
    assert len(predictions) == len(make_edge_case_rows())
    for row in predictions:
        assert (row.lang_pred != "und") == any(map(str.isalpha, row.text or ""))
        assert 0 <= row.score <= 1


def test_fit_and_identify_handle_empty_input(spark, training, model):
    predictions_df = fit_language_model(training.limit(0)).identify(
        documents(spark, [(1, "some text")])
    )
    assert_rows(predictions_df, [(1, "some text", "und", 0.0, True)])
    assert model.identify(documents(spark, [])).collect() == []


def test_document_languages_query_held_out_accuracy(spark, corpus_folder):
    predictions = {
        row.doc_id: row
        for row in queries.document_languages(spark, corpus_folder).collect()
    }
    rows = read_table_rows(corpus_folder)
    assert all(
        predictions[row["doc_id"]].held_out
        == (zlib.crc32(b"%d" % row["doc_id"]) % 4 == 2)
        for row in rows
    )
    held_out = [
        row
        for row in rows
        if row["text"] and row["lang"] and predictions[row["doc_id"]].held_out
    ]
    assert (
        np.mean(
            [predictions[row["doc_id"]].lang_pred == row["lang"] for row in held_out]
        )
        > 0.98
    )
