"""Test that sequence packing is valid and near-optimal, and that the reported lower bounds hold."""

import math
import random
import zlib
from collections import defaultdict
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException

from panelrates.llm import queries
from panelrates.llm.bin_packing import best_fit_decreasing, lower_bound
from panelrates.llm.packing import chunk_documents, pack_pieces
from panelrates.llm.tokenizing import WORD_BPE, get_tokenizer_path
from panelrates.runtime import create_dataframe
from tests.comparing import assert_rows
from tests.llm.brute_force import min_bin_count, ids_of, packed
from tests.llm.samples import documents, make_edge_case_rows, read_table_rows


def expected_pieces(rows, capacity):
    for doc_id, text in rows:
        ids = [*ids_of(WORD_BPE, text), 1]
        for piece_index, start in enumerate(range(0, len(ids), capacity)):
            yield doc_id, piece_index, start, len(
                ids[start : start + capacity]
            ), packed(ids[start : start + capacity])


def validate_and_group_pieces(pieces, capacity):
    """Group pieces by sequence in offset order, asserting that each sequence is contiguous and within capacity."""
    sequences = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: (piece.offset, piece.length or 0)):
        sequences[piece.sequence_id].append(piece)
    for sequence in sequences.values():
        *offsets, total = accumulate(
            (piece.length or 0 for piece in sequence), initial=0
        )
        assert [piece.offset for piece in sequence] == offsets
        assert total <= capacity
    return sequences


def test_best_fit_decreasing_assigns_items_to_tightest_bin():
    bins, offsets = best_fit_decreasing(np.array([1, 8, 5, 4, 2]), capacity=10)
    assert (bins.tolist(), offsets.tolist()) == ([2, 1, 2, 2, 1], [9, 0, 0, 5, 8])


@settings(deadline=None)
@given(
    st.integers(1, 24).flatmap(
        lambda capacity: st.tuples(
            st.just(capacity), st.lists(st.integers(0, capacity), max_size=7)
        )
    )
)
def test_optimal_bin_count_is_between_lower_bound_and_best_fit(case):
    capacity = case[0]
    lengths = np.array(case[1], int)
    n_bins = len(set(best_fit_decreasing(lengths, capacity)[0]))
    assert (
        lengths.sum() / capacity
        <= lower_bound(lengths, capacity)
        <= min_bin_count(case[1], capacity)
        <= n_bins
    )


@pytest.mark.parametrize(
    ("lengths", "bins"), [([51] * 10, 10), ([34] * 10, 5), ([70] * 4 + [31] * 9, 7)]
)
def test_lower_bound_is_tighter_than_total_length_bound(lengths, bins):
    assert math.ceil(sum(lengths) / 100) < lower_bound(np.array(lengths), 100) == bins


def test_exchanges_reduce_sequence_count_regardless_of_partitioning(spark):
    rng = random.Random(3)
    rows = (
        [(i, rng.randint(1, 100)) for i in range(600)]
        + [(None, 30)] * 200
        + [(0, None)]
    )
    pieces_df = create_dataframe(spark, rows, "position int, length int").selectExpr(
        "*", "'x' AS pool", "'x' AS offset"
    )
    baseline, packing = (
        pack_pieces(pieces_df, 100, pool_size=20, exchanges=n) for n in (0, 2)
    )
    packed_rows = packing.pieces.collect()
    certificates = packing.certificates.collect()

    assert_rows(packing.pieces.select("position", "length"), rows)
    assert len(validate_and_group_pieces(packed_rows, 100)) < len(
        validate_and_group_pieces(baseline.pieces.collect(), 100)
    )
    assert sum(pool.n_sequences for pool in certificates) == len(
        validate_and_group_pieces(packed_rows, 100)
    )
    assert all(pool.lower_bound <= pool.n_sequences for pool in certificates)
    assert_rows(
        pack_pieces(pieces_df.repartition(5), 100, pool_size=20).pieces, packed_rows
    )


def test_piece_exceeding_capacity_raises(spark):
    with pytest.raises(PySparkException, match="Lengths must be 0 to 10"):
        pack_pieces(create_dataframe(spark, [(11,)], "length int"), 10)


def test_chunking_and_packing_preserve_all_tokens_of_edge_case_rows(spark):
    docs = documents(spark, make_edge_case_rows(), "ids", "piece", "length")
    packing = pack_pieces(
        chunk_documents(docs, get_tokenizer_path(WORD_BPE), end_id=1, capacity=512), 512
    )
    assert_rows(
        packing.pieces.drop("sequence_id", "offset"),
        expected_pieces(make_edge_case_rows(), 512),
    )
    sequences = validate_and_group_pieces(packing.pieces.collect(), 512)
    expected = [
        (
            sequence_id,
            b"".join(p.ids for p in pieces),
            [p.doc_id for p in pieces],
            [p.offset for p in pieces],
        )
        for sequence_id, pieces in sequences.items()
    ]
    assert_rows(packing.sequences(), expected)


def test_empty_input_returns_no_sequences(spark):
    pieces_df = chunk_documents(
        documents(spark, []), get_tokenizer_path(WORD_BPE), end_id=1, capacity=8
    )
    assert pack_pieces(pieces_df, 8).sequences().collect() == []


def test_packed_pieces_query_is_within_one_sequence_of_lower_bound(
    spark, corpus_folder
):
    result_df = queries.packed_pieces(spark, corpus_folder)
    pieces = list(
        expected_pieces(
            [(row["doc_id"], row["text"]) for row in read_table_rows(corpus_folder)],
            4096,
        )
    )
    assert_rows(
        result_df.drop("sequence_id", "offset"),
        [(*piece[:4], zlib.crc32(piece[4])) for piece in pieces],
    )
    assert (
        len(validate_and_group_pieces(result_df.collect(), 4096))
        <= math.ceil(sum(piece[3] for piece in pieces) / 4096) + 1
    )
