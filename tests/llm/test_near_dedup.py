"""Test near-duplicate grouping against a brute-force pairwise comparison."""

import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from panelrates.functions.arrays import to_matrix
from panelrates.llm import near_dedup, queries, queries_sql
from panelrates.llm.components import connected_components
from panelrates.llm.minhash import (
    MinHashSettings,
    filter_candidates,
    build_shingle_sets,
    sketch,
)
from panelrates.llm.near_dedup import drop_near_duplicates, near_duplicates
from panelrates.runtime import create_dataframe
from tests.comparing import assert_matches_sql, assert_rows
from tests.llm.brute_force import component_minima, near_duplicate_groups, get_shingles
from tests.llm.samples import documents, make_edge_case_rows, prose


def _compute_signatures(texts, shingle_size=1):
    return to_matrix(
        sketch(MinHashSettings(shingle_words=shingle_size), pa.array(texts)).field(
            "signature"
        ),
        64,
    )


def _numbered_words(numbers):
    return " ".join(f"w{number}" for number in numbers)


def _apply_random_edits(text, n_edits, rng):
    words = text.split()
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


@settings(deadline=None)
@given(
    st.lists(st.text("aAbÉé \n", max_size=30), min_size=2, max_size=4),
    st.integers(1, 5),
)
def test_shingle_set_sizes_and_overlaps_match_reference(texts, shingle_size):
    expected = [get_shingles(text, shingle_size) for text in texts]
    actual = build_shingle_sets(pa.array(texts), shingle_size)
    shingle_counts = (
        sketch(MinHashSettings(shingle_words=shingle_size, bands=1), pa.array(texts))
        .field("n_shingles")
        .to_pylist()
    )
    assert shingle_counts == list(map(len, actual)) == list(map(len, expected))
    assert len(set(actual[0]) & set(actual[-1])) == len(expected[0] & expected[-1])


@pytest.mark.parametrize(("shared", "survivors"), [(80, 300), (60, 0)])
def test_lsh_retains_pairs_at_threshold_and_prunes_dissimilar_pairs(shared, survivors):
    texts = [
        _numbered_words(range(start, start + n))
        for start in range(0, 30_000, 100)
        for n in (100, shared)
    ]
    signatures = _compute_signatures(texts)
    min_matches = MinHashSettings().least_matches
    match_rates = (
        signatures.view(np.uint8)[0::2] == signatures.view(np.uint8)[1::2]
    ).mean(axis=1)
    assert match_rates.mean() == pytest.approx(shared / 100, abs=0.01)
    assert match_rates.std() == pytest.approx(
        np.sqrt(shared * (100 - shared) / 512) / 100, rel=0.2
    )
    candidate_pairs = np.flatnonzero((signatures[0::2] == signatures[1::2]).any(axis=1))
    assert (
        sum(
            len(
                filter_candidates(
                    signatures, 2 * pair, np.array([2 * pair + 1]), min_matches
                )
            )
            for pair in candidate_pairs
        )
        == survivors
    )


def test_lower_miss_probability_lowers_pruning_thresholds():
    aggressive, conservative = (
        MinHashSettings(miss_probability=p).least_matches for p in (1e-2, 1e-8)
    )
    assert all(
        conservative[n_hashes] < aggressive[n_hashes] < 0.8 * n_hashes
        for n_hashes in range(64, 513, 64)
    )


def test_connected_components_merges_chains_and_stars_across_blocks(spark):
    edges = (
        [(i, i + 1) for i in range(400) if i % 150]
        + [(1000, i) for i in range(1001, 1200)]
        + [(-5, -5), (3, 2)]
    )
    components_df = connected_components(
        create_dataframe(spark, edges, "a long, b long"), links_per_block=120
    )
    expected = component_minima({node for edge in edges for node in edge}, edges)
    assert_rows(
        components_df.select(
            "node", F.min("node").over(Window.partitionBy("component"))
        ),
        expected.items(),
    )


def test_groups_match_brute_force_when_hot_bucket_spans_many_tiles(spark):
    rng = random.Random(2)
    hot_bucket_texts = [
        _apply_random_edits(prose(7, 120), rng.randrange(14), rng) for _ in range(150)
    ]
    chained_texts = [
        _numbered_words(range(start, start + 100)) for start in range(0, 200, 10)
    ]
    borderline_texts = [
        _numbered_words(range(*bounds))
        for bounds in ((500, 601), (500, 581), (700, 801), (700, 780))
    ]
    other_texts = [
        "",
        None,
        " ",
        "one",
        "ONE",
        "Él va",
        "él va",
        "él  VA",
        *(prose(seed, 60) for seed in range(20, 40)),
    ]
    texts = hot_bucket_texts + chained_texts + borderline_texts + other_texts
    rows = list(zip(rng.sample(range(10**6), len(texts)), texts))
    docs = documents(spark, rows, "digest", "node", "weight", "signature", "kept")

    result_df = near_duplicates(docs, MinHashSettings(shingle_words=2, block_rows=16))
    expected = near_duplicate_groups(rows, 2)
    assert 1 < len({row[2] for row in expected[:150]}) < 100
    assert_rows(
        result_df.drop("digest"), [(*row, row[0] == row[2]) for row in expected]
    )


def test_skips_pairwise_comparison_of_texts_sharing_only_a_passage(spark, monkeypatch):
    passage = _numbered_words(range(100))
    # Texts that add at most 24 words are near-duplicates of the passage itself, but not of each other.
    rows = [
        (i, f"{passage} {_numbered_words(range(100 * i, 100 * i + 15 + i % 20))}")
        for i in range(1, 200)
    ]
    rows.append((200, passage))
    original_fn = near_dedup._mixed_cells
    captured_cells = []
    monkeypatch.setattr(
        near_dedup,
        "_mixed_cells",
        lambda *args: captured_cells.append(original_fn(*args)) or captured_cells[-1],
    )

    result_df = near_duplicates(
        documents(spark, rows), MinHashSettings(shingle_words=2, block_rows=8)
    )
    assert_rows(result_df.drop("kept", "digest"), near_duplicate_groups(rows, 2))
    assert captured_cells[0].filter("probes").select("node").distinct().count() <= 1


def test_near_duplicates_are_fetched_once_across_bands_shared_with_other_groups(
    spark, monkeypatch
):
    rng = random.Random(4)
    base_text = _numbered_words(range(200))
    rows = list(
        enumerate(
            _apply_random_edits(base_text, n_edits, rng)
            for n_edits in [1] * 150 + [11] * 10 + [14] * 10
        )
    )
    original_fn = near_dedup._mixed_cells
    captured_cells = []
    monkeypatch.setattr(
        near_dedup,
        "_mixed_cells",
        lambda *args: captured_cells.append(original_fn(*args)) or captured_cells[-1],
    )

    result_df = near_duplicates(
        documents(spark, rows), MinHashSettings(shingle_words=2)
    )
    assert_rows(result_df.drop("kept", "digest"), near_duplicate_groups(rows, 2))
    assert 150 < captured_cells[0].count() < 2 * len(rows)


def test_drop_near_duplicates_keeps_one_row_per_group_and_all_rows_without_words(spark):
    long_near_duplicate = (103, f"{prose(0, 200_000)} more")
    duplicate_id_row = (101, f"{prose(1, 80)} more")
    deduplicated_df = drop_near_duplicates(
        documents(
            spark,
            [*make_edge_case_rows(), long_near_duplicate, duplicate_id_row],
            "digest",
            "row",
        )
    )
    expected = [*range(-3, 9), 100, 101, 101, None, None, 2**62]
    assert_rows(
        deduplicated_df.drop("text"),
        [(doc_id, "extra", "extra") for doc_id in expected],
    )


def test_empty_input_returns_no_rows(spark):
    assert near_duplicates(documents(spark, [])).collect() == []


def test_near_duplicate_groups_query_matches_sql(spark, corpus_folder):
    groups_df = queries.near_duplicate_groups(spark, corpus_folder)
    assert_matches_sql(groups_df, queries_sql.NEAR_DUPLICATE_GROUPS, corpus_folder)
