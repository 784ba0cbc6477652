"""Test that license matching ignores formatting but rejects modified terms. Copyright holders are fictional."""

import textwrap

from panelrates.llm import queries
from panelrates.llm.known_licenses import LICENSE_TEXTS
from panelrates.llm.license_scan import find_licenses, read_license_files
from tests.comparing import assert_rows
from tests.llm.samples import documents, make_edge_case_rows, prose, read_table_rows

MIT = LICENSE_TEXTS["MIT"]
BSD = LICENSE_TEXTS["BSD-3-Clause"]
RESERVED = "LicenseRef-All-Rights-Reserved"


def test_matches_licenses_at_document_paragraph_and_line_level(spark):
    commented = textwrap.indent(textwrap.fill(MIT.upper(), 40), " * ")
    respelled = (
        MIT.replace("sublicense", "sub-licence")
        .replace("HOLDERS", "OWNERS")
        .replace('"', "”")
    )
    bulleted = (
        BSD.replace("1. ", "(a) ")
        .replace("2. ", " * ")
        .replace("3. ", "iii. ")
        .replace(" and ", " & ")
    )
    cases = {
        **{text: (name, [name]) for name, text in LICENSE_TEXTS.items()},
        f"/* Copyright (c) 2031 Nobody Ltd.\r\n{commented}\r\n */": ("MIT", ["MIT"]),
        f"The MIT Licence\n\n© Nobody\n(C) 2031 Another\n\n{respelled}": (
            "MIT",
            ["MIT"],
        ),
        f"Copyright 2031 Nobody\nAll rights reserved.\n\n{bulleted}": (
            "BSD-3-Clause",
            ["BSD-3-Clause"],
        ),
        MIT.replace("free of charge", "for a fee"): (None, []),
        f"{MIT} Not for commercial use.": (None, []),
        f"{prose(1, 50)}\n\n{MIT}\n\n{prose(2, 50)}\n# SPDX-License-Identifier: ISC": (
            None,
            ["ISC", "MIT"],
        ),
        f"{prose(1, 50)}\nLICENCED under CC BY-NC 4.0!\nAll rights reserved.": (
            None,
            ["CC-BY-NC-4.0", RESERVED],
        ),
        "This is not released under the MIT License.": (None, []),
        "Copyright 2031 Nobody": (None, []),
    }
    rows = [*enumerate(cases, 1000), *make_edge_case_rows()]
    result_df = find_licenses(
        documents(spark, rows, "license", "digest", "row", "text_key")
    )
    expected = [
        (doc_id, "extra", *cases.get(text, (None, []))) for doc_id, text in rows
    ]
    assert_rows(result_df.select("doc_id", "digest", "license", "licenses"), expected)


def test_catalog_from_files_handles_duplicate_license_texts(spark, tmp_path):
    for name, text in {
        "Mine-2.txt": "Do as you like.\n",
        "Mine-1.txt": "DO AS\nYOU LIKE",
        "Blank.txt": "--",
    }.items():
        (tmp_path / name).write_text(text)
    catalog = read_license_files(spark, str(tmp_path))
    result_df = find_licenses(
        documents(spark, [(1, "Do as you like!"), (2, ""), (3, MIT)]), catalog
    )
    assert_rows(
        result_df.drop("text"),
        [(1, "Mine-1", ["Mine-1", "Mine-2"]), (2, None, []), (3, None, [])],
    )
    assert find_licenses(documents(spark, []), catalog).collect() == []


def test_license_findings_query_detects_corpus_notices(spark, corpus_folder):
    notices = {
        "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
        "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
        "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0-only",
        "All rights reserved.": RESERVED,
        "Released under the MIT License.": "MIT",
    }

    def normalize_line(line):
        return "".join(filter(str.isalnum, line.lower()))

    expected = []
    for row in read_table_rows(corpus_folder):
        lines = set(map(normalize_line, (row["text"] or "").split("\n")))
        names = [
            name for notice, name in notices.items() if normalize_line(notice) in lines
        ]
        expected.append((row["doc_id"], None, len(names), ",".join(names)))
    assert {row[-1] for row in expected} >= set(notices.values())
    assert_rows(queries.license_findings(spark, corpus_folder), expected)
