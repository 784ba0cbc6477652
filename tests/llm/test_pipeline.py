"""Test each pipeline stage with rows designed to trigger it. The texts and the credential are synthetic."""

import corpus_pipeline
from panelrates.llm.corpus import read_documents
from panelrates.runtime import create_dataframe, write_scratch
from tests.comparing import assert_rows
from tests.llm.samples import junk, prose
from tests.llm.test_packing import validate_and_group_pieces, expected_pieces

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, score string, kept string, row string"


def _write_tables(spark, folder, rows, labels):
    document_rows = [
        (doc_id, text, None, "web", len(text or ""), "a", "b", "c")
        for doc_id, text in rows
    ]
    create_dataframe(spark, document_rows, SCHEMA).write.parquet(
        f"{folder}/documents.parquet"
    )
    create_dataframe(spark, labels, "doc_id bigint, quality int").write.parquet(
        f"{folder}/labels.parquet"
    )
    return str(folder)


def test_each_stage_affects_only_its_target_rows(spark, tmp_path):
    clean = {i: prose(i, 100 + 3 * i) for i in range(100)} | {
        100: prose(100, 6_000),
        None: prose(101, 200),
    }
    low_quality = {i: junk(i, 200) for i in range(200, 240)} | {240: None, 241: ""}
    duplicates = [(300, clean[1]), (301, clean[2].replace(" ", "  ")), (3, clean[3])]
    near_duplicates = [
        (400, f"{clean[50]} and more"),
        (401, clean[60].replace("ba", "Ba", 1)),
    ]
    secret_row = (500, f"{prose(500, 300)} password=madeup123 {prose(501, 50)}")
    labels = [
        (i, int(i in clean))
        for i in [*clean, *low_quality]
        if i not in range(10, 20) and i not in range(210, 220)
    ]
    folder = _write_tables(
        spark,
        tmp_path,
        [
            *clean.items(),
            *low_quality.items(),
            *duplicates,
            *near_duplicates,
            secret_row,
        ],
        labels,
    )

    masked_rows = [
        *clean.items(),
        (500, secret_row[1].replace("password=madeup123", "[SECRET]")),
    ]
    expected_by_stage = [
        [*clean.items(), secret_row, *rest]
        for rest in (near_duplicates + duplicates, near_duplicates, [])
    ] + [masked_rows]
    docs = read_documents(spark, folder)
    for (name, stage), expected in zip(corpus_pipeline.STAGES, expected_by_stage):
        docs = write_scratch(stage(spark, docs, folder), name)
        assert docs.dtypes == read_documents(spark, folder).dtypes
        assert_rows(
            docs,
            [
                (doc_id, text, None, "web", len(text), "a", "b", "c")
                for doc_id, text in expected
            ],
        )

    pieces_df = corpus_pipeline.STAGES[-1][1](spark, docs, folder)
    assert_rows(
        pieces_df.select("doc_id", "piece", "start", "length", "ids"),
        expected_pieces(masked_rows, 4096),
    )
    validate_and_group_pieces(pieces_df.collect(), 4096)


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, _write_tables(spark, tmp_path, [], [])).collect()
        == []
    )


def test_null_and_blank_texts_reach_every_stage_without_labels(spark, tmp_path):
    rows = [(1, None), (2, ""), (3, " "), (4, "\n"), (None, "word"), (None, "word")]
    pieces_df = corpus_pipeline.run(spark, _write_tables(spark, tmp_path, rows, []))
    assert_rows(
        pieces_df.select("doc_id", "piece", "start", "length", "ids"),
        expected_pieces(rows[0::2], 4096),
    )
