"""Test secret scanning against a plain regex reference. All credentials in this file are fake."""

import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from panelrates.llm import queries
from panelrates.llm.secret_scan import (
    BASE_RULES,
    RULES,
    SecretRule,
    candidate_texts,
    find_secrets,
    mask_secrets,
    build_trigram_index,
)
from panelrates.llm.trigram_query import MATCH_ALL, AllOf, AnyOf, build_trigram_query
from panelrates.runtime import create_dataframe
from tests.comparing import assert_rows, physical_plan
from tests.llm.brute_force import find_base_secrets, sha256
from tests.llm.samples import documents, make_edge_case_rows, read_table_rows

HEX = "0123456789abcdef" * 2
EXAMPLES = {
    "private_key": "-----BEGIN RSA PRIVATE KEY-----\nbWFkZSB1cA==\n-----END RSA PRIVATE KEY-----",
    "github": "ghp_" + "X" * 36,
    "slack": "xoxb-" + "X" * 12,
    "stripe": "sk_live_" + "X" * 24,
    "google": "AIza" + "X" * 35,
    "jwt": "eyJXXXXXXXXX.eyJXXXXXXXXX.XXXXXXXXX",
    "bearer": "Bearer " + "X" * 40,
    "url_password": "postgres://nobody:madeup@",
}


def _matches_query(query, text):
    if isinstance(query, str):
        return query in text.lower()
    return (all if isinstance(query, AllOf) else any)(
        _matches_query(part, text) for part in query.parts
    )


def _spans(row):
    return [(span.kind, span.start, span.end) for span in row.secrets]


@pytest.mark.parametrize(
    ("pattern", "query"),
    [
        ("AKIA[A-Z0-9]+", AllOf(frozenset({"aki", "kia"}))),
        ("ab[cd]", AnyOf(frozenset({"abc", "abd"}))),
        (r"\b(key|pin)\s*=", AnyOf(frozenset({"key", "pin"}))),
        ("(abc)+.*(xyz)?", "abc"),
        ("[0-9a-f]{32,}", MATCH_ALL),
        ("abc|d", MATCH_ALL),
        (r"key\p{L}", MATCH_ALL),
        ("[a[b]]cd", MATCH_ALL),
        ("(?iu)secret", MATCH_ALL),
    ],
)
def test_builds_expected_trigram_query(pattern, query):
    assert build_trigram_query(pattern) == query


COMBINATIONS = st.sampled_from(
    ["{}{}", "(?:{}|{})", "(?:{})?{}", "{}(?:{}){{1,2}}", "(?i:{}){}"]
)
PATTERNS = st.recursive(
    st.sampled_from(["a", "B", "ab", "abc", "cab", "é", ".", "[ab]", "[^a]", "[a-c]"]),
    lambda subpatterns: st.builds(str.format, COMBINATIONS, subpatterns, subpatterns),
    max_leaves=8,
)


@settings(max_examples=200, deadline=None)
@given(PATTERNS, st.data())
def test_trigram_query_has_no_false_negatives(pattern, data):
    text = data.draw(
        st.from_regex(re.compile(pattern), fullmatch=True, alphabet="abcABCéÉ")
    )
    assert _matches_query(build_trigram_query(pattern), text)


def test_only_hex_rule_requires_full_scan():
    assert [
        rule.kind for rule in RULES if build_trigram_query(rule.pattern) == MATCH_ALL
    ] == ["hex"]


def test_only_texts_with_all_trigrams_are_candidates(spark):
    docs = documents(
        spark, enumerate(["AKIA", "kia aki", "aki only", "TOKEN akia", "ak", None])
    )
    candidates_df = candidate_texts(
        build_trigram_index(docs),
        {7: build_trigram_query("AKIA"), 8: build_trigram_query("token|secret")},
    )
    assert_rows(candidates_df.select("rules"), [([7],), ([7],), ([7, 8],)])


def test_spans_match_full_scan_with_or_without_prebuilt_index(spark):
    rng = random.Random(5)
    fragments = ["token", "API_Key", "passwd", "ſecret", "=", ": ", " ", '"']
    fragments += ["abcd", "12345678", "AKIA", "XYZ999", HEX, "😀İ"]
    rows = [(i, "".join(rng.choices(fragments, k=30))) for i in range(1000, 1300)]
    rows += [(1, "token=token: abcdefghi"), (2, f"é {HEX} " * 20_000)]
    docs = documents(
        spark, make_edge_case_rows() + rows, "rules", "row", "text_key", "secrets"
    )
    for postings in (None, build_trigram_index(docs)):
        scanned_rows = find_secrets(docs, BASE_RULES, postings).collect()
        assert len(scanned_rows) == len(make_edge_case_rows() + rows)
        assert all(
            _spans(row) == find_base_secrets(row.text) and row.rules == "extra"
            for row in scanned_rows
        )
    assert {span.kind for row in scanned_rows for span in row.secrets} == {
        "assign",
        "access",
        "hex",
    }


def test_detects_well_known_secret_formats(spark):
    expected = {
        f"see {example} here": [(kind, 4, 4 + len(example))]
        for kind, example in EXAMPLES.items()
    }
    assert {
        row.text: _spans(row)
        for row in find_secrets(documents(spark, enumerate(expected))).collect()
    } == expected


def test_rules_without_trigrams_do_not_require_index(spark):
    (row,) = find_secrets(
        documents(spark, [(1, "pin 1234")]), [SecretRule("pin", r"\d{4}")]
    ).collect()
    assert _spans(row) == [("pin", 4, 8)]


def test_masking_replaces_only_secrets_without_python_udfs(spark):
    masked_by_text = {
        f'﻿😀 token = "{HEX}"﻿ and {HEX}': '﻿😀 [SECRET]"﻿ and [SECRET]',
        f"{HEX}AKIA{'X' * 16} é": "[SECRET][SECRET] é",
        f"secret={HEX}-{HEX}-x, y": "[SECRET], y",
    }
    unchanged_rows = [(None, 7), ("", None), ("token: short", 7)]
    docs = create_dataframe(
        spark,
        [(text, 7) for text in masked_by_text] + unchanged_rows,
        "text string, n_chars bigint",
    )
    result_df = mask_secrets(
        docs.selectExpr("*", "1 AS secrets", "2 AS document"), length_column="n_chars"
    )
    assert not re.search("Python|Arrow|Pandas", physical_plan(result_df))
    assert_rows(
        result_df,
        [
            (*row, 1, 2)
            for row in [(text, len(text)) for text in masked_by_text.values()]
            + unchanged_rows
        ],
    )


def test_empty_input_returns_no_rows(spark):
    assert mask_secrets(documents(spark, [])).collect() == []


def test_secret_findings_query_matches_reference(spark, corpus_folder):
    expected = []
    for row in read_table_rows(corpus_folder):
        spans = find_base_secrets(row["text"])
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        counts = (sum(span[0] == rule.kind for span in spans) for rule in BASE_RULES)
        expected.append(
            (row["doc_id"], *counts, sha256(serialized_spans), serialized_spans)
        )
    assert any(row[-1] for row in expected)
    assert_rows(queries.secret_findings(spark, corpus_folder), expected)
