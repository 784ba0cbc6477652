"""Exact de-duplication against grouping in Python, with tiny buckets and colliding keys."""

import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from panelrates.llm import queries, queries_sql
from panelrates.llm.exact_dedup import (
    TextIndex,
    drop_exact_duplicates,
    exact_duplicates,
    plan_directory,
)
from panelrates.runtime import create_dataframe
from tests.comparing import assert_matches_sql, assert_rows
from tests.llm.brute_force import sha256
from tests.llm.samples import documents, make_edge_case_rows, prose

WHITESPACE_VARIANTS = [
    "a b",
    "a \t\r\n\x0b\x0cb",
    "a\nb",
    " a b",
    "\n\na b",
    "a b ",
    "A b",
    "a b",
    "ab",
]
ROWS = [
    *make_edge_case_rows(),
    *enumerate(WHITESPACE_VARIANTS, 200),
    *((i, prose(i % 70, 30)) for i in range(300, 400)),
    *((i, "a third of all rows") for i in [None, 500, *range(500, 560)]),
]


def _expected_dedup_rows(rows):
    groups = defaultdict(list)
    for doc_id, text in sorted(rows, key=lambda row: (row[0] is None, row[0] or 0)):
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(doc_id)
    return [
        (doc_id, ids[0], len(ids), rank == 0, sha256(text))
        for text, ids in groups.items()
        for rank, doc_id in enumerate(ids)
    ]


def test_directory_doubles_and_splits_only_overflowing_buckets(spark):
    loads_df = create_dataframe(
        spark,
        [(0b0000, 6), (0b0010, 6), (0b0100, 1), (0b1000, 5), (0b1111, 5)],
        "key long, load long",
    )
    directory = plan_directory(loads_df, bucket_bytes=10, key_bits=4)
    assert directory.depths.tolist() == [3, 3, 2, 2, 1, 1, 1, 1]
    assert directory.buckets(np.array([0, 2, 4, 7, 8, 15])).tolist() == [
        0b1000,
        0b1001,
        0b101,
        0b101,
        0b11,
        0b11,
    ]


def test_deep_directory_respects_bucket_capacity(spark):
    keys = np.random.default_rng(1).integers(2**62, size=5_000)
    directory = plan_directory(
        create_dataframe(spark, [(key, 1) for key in keys], "key long, load long"),
        8,
        key_bits=62,
    )
    assert directory.depth > 8
    assert max(Counter(directory.buckets(keys)).values()) == 8


@pytest.mark.parametrize("key_bits", [62, 2], ids=["distinct keys", "colliding keys"])
def test_reopened_index_with_small_buckets_groups_by_text_bytes(
    spark, tmp_path, key_bits
):
    docs = documents(spark, ROWS, "key", "bucket", "page", "members", "kept")
    TextIndex.build(docs, str(tmp_path), bucket_bytes=4_000, key_bits=key_bits)
    index = TextIndex(spark, str(tmp_path))
    assert_rows(index.documents(), _expected_dedup_rows(ROWS))
    assert (
        index.entries()
        .filter("string(text) = 'a third of all rows'")
        .select("page")
        .distinct()
        .count()
        > 1
    )
    probes_df = documents(
        spark, [(1, "a\t\tb"), (2, "new"), (3, "a third  of all rows"), (4, None)]
    )
    assert_rows(
        index.find(probes_df), [(1, 200, 3), (2, None, None), (3, 500, 62), (4, -3, 3)]
    )


def test_drop_exact_duplicates_keeps_one_row_per_group_and_all_columns(spark):
    deduplicated_df = drop_exact_duplicates(
        documents(spark, ROWS, "kept", "row", "one_stays")
    )
    assert deduplicated_df.columns == ["doc_id", "text", "kept", "row", "one_stays"]
    assert_rows(
        deduplicated_df.select("doc_id", "kept"),
        [(row[0], "extra") for row in _expected_dedup_rows(ROWS) if row[3]],
    )


def test_empty_input_returns_no_rows(spark):
    assert exact_duplicates(documents(spark, [])).collect() == []


def test_exact_duplicate_groups_query_matches_sql(spark, corpus_folder):
    groups_df = queries.exact_duplicate_groups(spark, corpus_folder)
    assert_matches_sql(groups_df, queries_sql.EXACT_DUPLICATE_GROUPS, corpus_folder)
