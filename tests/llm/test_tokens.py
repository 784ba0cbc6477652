"""Test token ID encoding, decoding and storage against the tokenizers library and with exact round trips."""

import json
import zlib
from itertools import accumulate
from pathlib import Path
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from panelrates.llm import addressable_codes, queries, tokenizing
from panelrates.llm.addressable_codes import AddressableCodes
from panelrates.llm.bpe import (
    decode_documents,
    encode_documents,
    split_words,
    word_table,
)
from panelrates.llm.token_store import Shard, TokenStore
from panelrates.llm.tokenizing import (
    BYTE_BPE,
    WORD_BPE,
    CachedEncoder,
    WordSplitter,
    broadcast_tokenizer,
    get_tokenizer_path,
)
from panelrates.runtime import create_dataframe
from tests.comparing import assert_rows, physical_plan
from tests.llm.brute_force import ids_of, packed, sha256, tokenizer
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    make_edge_case_rows,
    prose,
    read_table_rows,
)

TEXT_FRAGMENTS = [
    *"aZé1'.,!%<| \n\t\r  \x85\x1ćΣ😀à",
    "  ",
    "'s",
    "'LL",
    "the",
    "<|endoftext|>",
]


def _read_tokenizer_definition(name):
    return Path(get_tokenizer_path(name)).read_text(encoding="utf-8")


@pytest.fixture(scope="module", params=[WORD_BPE, BYTE_BPE])
def encoder(request):
    return CachedEncoder(_read_tokenizer_definition(request.param))


def _assert_matches_reference_tokenizer(encoder, texts):
    ids, offsets = encoder.encode(pa.array(texts), end_id=7)
    expected = [
        [*encoder.tokenizer.encode(text, add_special_tokens=False).ids, 7]
        for text in texts
    ]
    assert [
        token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])
    ] == expected


@settings(max_examples=400, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=25).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_chunked_encoding_matches_reference_tokenizer(encoder, texts):
    _assert_matches_reference_tokenizer(encoder, texts)


def test_encoding_is_correct_after_cache_eviction(encoder, monkeypatch):
    monkeypatch.setattr(tokenizing, "MEMO_BYTES", 2_000)
    for seed in range(4):
        _assert_matches_reference_tokenizer(encoder, [prose(seed, 500)])


def test_unsupported_pre_tokenizer_falls_back_to_whole_texts_without_truncation(spark):
    config = json.loads(_read_tokenizer_definition(BYTE_BPE))
    config["pre_tokenizer"]["add_prefix_space"] = True
    config["truncation"] = {
        "direction": "Right",
        "max_length": 3,
        "strategy": "LongestFirst",
        "stride": 0,
    }
    encoder = CachedEncoder(json.dumps(config))
    _assert_matches_reference_tokenizer(encoder, EDGE_CASE_TEXTS[1:])
    assert len(encoder.encode(pa.array([prose(1, 20)]), end_id=0)[0]) > 20
    with pytest.raises(ValueError, match="not known"):
        split_words(documents(spark, []), json.dumps(config))


def test_word_table_has_one_row_per_distinct_word(spark):
    definition = broadcast_tokenizer(spark, get_tokenizer_path(WORD_BPE))
    words_df = word_table(
        split_words(
            documents(spark, [(1, "to be, or"), (2, "to\nbe")]), definition.value
        ),
        definition,
    )
    counts = {"to": 2, "be": 2, ",": 1, "or": 1}
    assert_rows(
        words_df,
        [
            (word, count, packed(ids_of(WORD_BPE, word)))
            for word, count in counts.items()
        ],
    )


@pytest.mark.parametrize("name", [WORD_BPE, BYTE_BPE])
def test_word_splitter_matches_spark_split_words(spark, name):
    # Generate synthetic texts by concatenating random fragments.
    rng = Random(3)
    texts = [
        "",
        " ",
        *(
            "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(25)))
            for _ in range(2_000)
        ),
        "",
    ]
    spark_rows = sorted(
        split_words(
            documents(spark, list(enumerate(texts))), _read_tokenizer_definition(name)
        ).collect()
    )
    words, offsets = WordSplitter(_read_tokenizer_definition(name)).cut(pa.array(texts))
    actual = pa.ListArray.from_arrays(offsets, words.cast(pa.string())).to_pylist()
    assert actual == [[word for word in row.words if word] for row in spark_rows]


def test_blank_texts_are_encoded_without_word_splitting_in_spark(spark):
    encoded_df = encode_documents(
        documents(spark, [(1, ""), (2, None), (3, " \n")]), get_tokenizer_path(WORD_BPE)
    )
    assert "words#" not in physical_plan(encoded_df)
    assert sorted(encoded_df.collect()) == [(doc_id, [], b"") for doc_id in (1, 2, 3)]


@pytest.mark.parametrize(
    ("name", "common_word_bytes"), [(WORD_BPE, 50_000), (BYTE_BPE, 0)]
)
def test_edge_case_round_trip_matches_reference_tokenizer(
    spark, name, common_word_bytes
):
    docs = documents(spark, make_edge_case_rows(), "word", "ids", "position")
    path = get_tokenizer_path(name)
    decoded_df = decode_documents(encode_documents(docs, path, common_word_bytes), path)
    encoded_rows = [
        (doc_id, list(ids_of(name, text))) for doc_id, text in make_edge_case_rows()
    ]
    expected = [
        (doc_id, packed(ids), tokenizer(name).decode(ids, skip_special_tokens=False))
        for doc_id, ids in encoded_rows
    ]
    assert_rows(decoded_df, expected)
    assert name == WORD_BPE or [row[2] for row in expected] == [
        text or "" for _, text in make_edge_case_rows()
    ]


def test_decoding_joins_without_a_shuffle_and_skips_unknown_ids(spark):
    rows = [
        ([64, 99_999, 65, 64], "kept", "old"),
        (None, None, "old"),
        ([None, 99_999], "", None),
    ]
    rows.append((list(range(200_000)), "spans several batches", None))
    encoded_df = create_dataframe(
        spark, rows, "ids array<int>, row string, text string"
    )
    decoded_df = decode_documents(encoded_df, get_tokenizer_path(BYTE_BPE))
    assert "BroadcastHashJoin" in physical_plan(decoded_df)
    assert "Exchange" not in physical_plan(decoded_df).replace("BroadcastExchange", "")
    decoded_vocabulary = tokenizer(BYTE_BPE).decode(
        rows[3][0], skip_special_tokens=False
    )
    assert_rows(
        decoded_df,
        [
            ("kept", "aba"),
            (None, ""),
            ("", ""),
            ("spans several batches", decoded_vocabulary),
        ],
    )


def test_bpe_round_trip_query_matches_reference(spark, corpus_folder):
    ids_by_doc = {
        row["doc_id"]: list(ids_of(WORD_BPE, row["text"]))
        for row in read_table_rows(corpus_folder)
    }
    texts = {
        doc_id: tokenizer(WORD_BPE).decode(ids, skip_special_tokens=False)
        for doc_id, ids in ids_by_doc.items()
    }
    expected = [
        (doc_id, len(ids), sha256(packed(ids)), sha256(texts[doc_id]))
        for doc_id, ids in ids_by_doc.items()
    ]
    assert_rows(queries.bpe_round_trip(spark, corpus_folder), expected)


@pytest.mark.parametrize("length", [1, 2, 511, 512, 513, 150_000])
def test_addressable_codes_support_random_access_and_range_reads(length):
    rng = np.random.default_rng(length)
    ids = (rng.zipf(1.02, length) % 200_000).astype(np.uint32)
    codes = AddressableCodes(*addressable_codes.encode(ids))
    positions = rng.permutation(length)
    assert np.array_equal(codes.at(positions), ids[positions])
    for start in positions[:20].tolist():
        assert np.array_equal(
            codes.run(start, min(700, length - start)), ids[start : start + 700]
        )


@pytest.fixture(scope="module")
def stored_rows():
    return make_edge_case_rows() + [(i, prose(i, 40)) for i in range(400, 200, -1)]


@pytest.fixture(scope="module")
def store(spark, stored_rows, tmp_path_factory):
    folder = tmp_path_factory.mktemp("tokens") / "a störe"
    docs = documents(spark, stored_rows, "start", "shard", "range")
    return TokenStore.write(
        docs, str(folder), get_tokenizer_path(BYTE_BPE), end_id=0, shard_tokens=1_000
    )


def test_store_writes_all_rows_contiguously_in_doc_id_order(store, stored_rows):
    actual_rows = sorted(store.documents().collect(), key=lambda row: row.start)
    assert store.manifest().count() > 8
    assert [row.doc_id for row in actual_rows] == [
        None,
        None,
        *sorted(i for i, _ in stored_rows if i is not None),
    ]
    assert [row.start for row in actual_rows] == [
        0,
        *accumulate(row.n_tokens for row in actual_rows[:-1]),
    ]
    expected = [
        (doc_id, packed([*ids_of(BYTE_BPE, text), 0])) for doc_id, text in stored_rows
    ]
    assert_rows(store.documents().select("doc_id", "ids"), expected)


def test_store_reads_tokens_by_position_from_compressed_shards(spark, store):
    stream = np.frombuffer(
        b"".join(row.ids for row in store.documents().orderBy("start").collect()), "<u4"
    )
    valid_positions = [0, 0, len(stream) - 1, *range(1, len(stream), 997)]
    positions_df = create_dataframe(
        spark,
        [(i,) for i in [*valid_positions, -1, len(stream), None]],
        "position bigint",
    )
    assert_rows(
        store.tokens_at(positions_df), [(i, int(stream[i])) for i in valid_positions]
    )
    assert sum(
        file.stat().st_size for file in Path(store.folder, "shards").iterdir()
    ) < 1.5 * len(stream)


def test_truncated_shard_from_failed_task_is_ignored_and_raises_on_open(
    store, stored_rows
):
    shards_dir = Path(store.folder, "shards")
    (shards_dir / "lost.dac").write_bytes(next(shards_dir.iterdir()).read_bytes()[:-8])
    assert store.documents().count() == len(stored_rows)
    with pytest.raises(ValueError, match="bytes instead of"):
        Shard.open((shards_dir / "lost.dac").as_uri())


def test_empty_input_returns_no_rows(spark, tmp_path):
    empty_df = documents(spark, [])
    path = get_tokenizer_path(BYTE_BPE)
    assert decode_documents(encode_documents(empty_df, path), path).collect() == []
    assert (
        TokenStore.write(empty_df, f"{tmp_path}/store", path, end_id=0)
        .documents()
        .collect()
        == []
    )


def test_stored_token_ids_query_matches_reference(
    spark, corpus_folder, many_partitions
):
    ids_by_doc = {
        row["doc_id"]: [*ids_of(BYTE_BPE, row["text"]), 0]
        for row in read_table_rows(corpus_folder)
    }
    offsets = accumulate(
        (len(ids_by_doc[doc_id]) for doc_id in sorted(ids_by_doc)), initial=0
    )
    expected = [
        (i, start, len(ids_by_doc[i]), zlib.crc32(packed(ids_by_doc[i])))
        for i, start in zip(sorted(ids_by_doc), offsets)
    ]
    assert_rows(queries.stored_token_ids(spark, corpus_folder), expected)
