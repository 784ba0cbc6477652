"""Tests for strict CSV parsing. All malformed lines are synthetic."""

import csv
import gzip
import io
import random

from panelrates.plans.ingest import DELIVERY_FORMAT, load_deliveries
from panelrates.runtime import create_dataframe
from panelrates.sources.csv_files import read_csv_folder, write_csv_files
from panelrates.sources.csv_text import LineFormat
from panelrates.sources.store import stored_table
from panelrates.sources.tables import read_csv_lines
from panelrates.streaming.jobs import CsvIngest
from panelrates.streaming.replay import replay_csv_lines
from tests.comparing import assert_rows


def _make_lines_df(spark, lines):
    return create_dataframe(
        spark, enumerate(["header", *lines], 1), "line_no bigint, line_text string"
    )


def test_parses_valid_lines_and_rejects_invalid_lines_with_reason(spark):
    accepted = {
        'a,"1,200",1e2': ("a", 1200, 100.0),
        '" a ""b"", c",-5,.5': (' a "b", c', -5, 0.5),
        'NA,"",': (None, None, None),
        "na,+2147483647,-0.": ("na", 2147483647, 0.0),
        "\\,1,1": ("\\", 1, 1.0),
        "a\r\nb,0000000000001,1": ("a\r\nb", 1, 1.0),
    }
    rejected = {
        "a,1": ("shape", None),
        "a,1,1,": ("shape", None),
        '"a,1,1': ("shape", None),
        'a"",1,1': ("shape", None),
        '"a"b,1,1': ("shape", None),
        " ": ("shape", None),
        "a,2147483648,x": ("value", "n"),
        "a,1 ,1": ("value", "n"),
        "a,١,1": ("value", "n"),
        "a,-,1": ("value", "n"),
        "a,1,Infinity": ("value", "x"),
        "a,1,0x1p3": ("value", "x"),
        "a,1,1e": ("value", "x"),
        "a,1,1\n": ("value", "x"),
    }
    fields = {"text": "string", "n": "int", "x": "double"}
    lines_df = _make_lines_df(spark, [*accepted, "", *rejected])
    line_format = LineFormat(fields, grouped_digits=["n"])
    accepted_df = line_format.accepted(lines_df)
    rejected_df = line_format.rejected(lines_df)
    assert_rows(
        accepted_df,
        [(line_no, *values) for line_no, values in enumerate(accepted.values(), 2)],
    )
    assert_rows(
        rejected_df.select("line_text", "reason", "bad_column"),
        [(line, *error) for line, error in rejected.items()],
    )


def test_arbitrary_text_round_trips_through_csv(spark):
    rng = random.Random(1)
    alphabet = '",\\ \t\x00#aé\ufeff\uffff\U0001f600'
    rows = [
        ["".join(rng.choices(alphabet, k=rng.randrange(1, 7))) for _ in "abc"]
        for _ in range(3_000)
    ]
    rows.append(['"' * 100_000, "x," * 100_000, "y" * 100_000])
    buffer = io.StringIO()
    for row in rows:
        csv.writer(
            buffer,
            quoting=rng.choice([csv.QUOTE_ALL, csv.QUOTE_MINIMAL]),
            lineterminator="\n",
        ).writerow(row)
    parsed_df = LineFormat(dict.fromkeys("abc", "string")).accepted(
        _make_lines_df(spark, buffer.getvalue().split("\n"))
    )
    assert_rows(parsed_df.select(*"abc"), rows)


def test_preserves_line_numbers_across_input_splits(spark, configure, tmp_path):
    configure(
        {"spark.sql.files.maxPartitionBytes": 300, "spark.sql.files.openCostInBytes": 1}
    )
    lines = [
        "" if i % 9 == 0 else f"line {i}" * (1 + i % 50 // 49 * 99) for i in range(200)
    ]
    (tmp_path / "nested").mkdir()
    (tmp_path / "nested" / "large.csv").write_bytes("\r\n".join(lines).encode())
    (tmp_path / "small.csv").write_text("\n".join(lines[:3]))
    (tmp_path / "packed.csv.gz").write_bytes(gzip.compress("\n".join(lines).encode()))

    lines_df = read_csv_folder(spark, str(tmp_path))
    line_counts = {"large.csv": 200, "small.csv": 3, "packed.csv.gz": 200}
    expected = [
        (name, i + 1, lines[i])
        for name, n_lines in line_counts.items()
        for i in range(n_lines)
    ]
    assert_rows(
        lines_df.selectExpr(
            "substring_index(file_name, '/', -1)", "line_no", "line_text"
        ),
        expected,
    )
    assert lines_df.select("line_id").distinct().count() == len(expected)


def test_large_delivery_round_trips_through_part_files_with_headers(
    spark, awkward_folder, tmp_path
):
    lines_df = read_csv_lines(spark, awkward_folder)
    write_csv_files(
        lines_df, f"{tmp_path}/files", "header", batches=2, lines_per_file=100
    )
    assert (
        max(file.read_bytes().count(b"\n") for file in tmp_path.rglob("part-*.txt"))
        == 101
    )
    expected = [
        (name, line_no, text.removeprefix("\ufeff"))
        for _, name, line_no, text in lines_df.collect()
    ]
    assert_rows(read_csv_folder(spark, f"{tmp_path}/files").drop("line_id"), expected)


def test_streaming_ingest_matches_validation_for_part_files_long_names_and_carriage_returns(
    spark, tmp_path
):
    shared_fields = ",1990,male,1,1,100,1000,x,,5,5,"
    lines = [
        "header",
        f"B\rC{shared_fields}g\r",
        *[f"A{shared_fields}g"] * 27,
        "cut short",
        f'A{shared_fields}"g"\r',
    ]
    file_names = [f"{prefix}/{'é x:' * 100}.csv" for prefix in "ab"]
    rows = [
        (name, line_no, text)
        for name in file_names
        for line_no, text in enumerate(lines, 1)
    ]
    lines_df = create_dataframe(
        spark, rows, "file_name string, line_no bigint, line_text string"
    )
    job = CsvIngest(spark, f"{tmp_path}/inbox", f"{tmp_path}/output")

    loaded_df = replay_csv_lines(job, lines_df)
    assert_rows(
        loaded_df.groupBy("country", "generation").count(),
        [("B\rC", "g\r", 2), ("A", "g", 54)],
    )
    quarantine_df = stored_table(spark, job.output, "quarantine").read_batches(
        "file_name string, line_no bigint"
    )
    for actual_df in (
        quarantine_df,
        DELIVERY_FORMAT.rejected(lines_df).select(*quarantine_df.columns),
    ):
        assert_rows(
            actual_df, [(name, line_no) for name in file_names for line_no in (30, 31)]
        )


def test_load_is_idempotent_and_accounts_for_every_line(
    spark, awkward_folder, tmp_path
):
    lines_df = read_csv_lines(spark, awkward_folder)
    loaded_dfs = [load_deliveries(lines_df, str(tmp_path)) for _ in range(2)]
    panel_df, quarantine_df = (
        stored_table(spark, str(tmp_path), name).read_latest()
        for name in ("panel", "quarantine")
    )
    skipped_df = lines_df.filter("line_no = 1 OR line_text = ''")
    assert_rows(panel_df, loaded_dfs[0].collect())
    line_ids_df = (
        panel_df.select("line_id")
        .union(quarantine_df.select("line_id"))
        .union(skipped_df.select("line_id"))
    )
    assert_rows(line_ids_df, lines_df.select("line_id").collect())
