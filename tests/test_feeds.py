"""Tests that corrections and streaming jobs produce the same tables despite reordering, duplicates and failures."""

from collections import Counter
from datetime import datetime

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrameWriter

from panelrates.models.additive import fit_additive
from panelrates.plans import cell_table
from panelrates.plans.cell_table import CellTable
from panelrates.plans.corrections import merge_reports, store_panel
from panelrates.plans.modelling import ADDITIVE_TERMS, PENALTY, prepare_model_rows
from panelrates.plans.rate_table import RateTable
from panelrates.queries import deliveries_sql, feeds_sql
from panelrates.runtime import create_dataframe
from panelrates.sources import store
from panelrates.sources.tables import (
    DELIVERY_FIELDS,
    read_csv_lines,
    read_panel,
    read_predictions,
    read_reports,
)
from panelrates.streaming import jobs
from panelrates.streaming.replay import replay_csv_lines, replay_rows
from tests.comparing import assert_matches_sql, assert_rows, physical_plan


def _overlapping_batches(feed_df):
    return [
        feed_df.filter(f"{feed_df.columns[0]} {condition}")
        for condition in (">= 200", "< 400")
    ]


def test_merge_is_order_independent_and_idempotent(spark, awkward_folder, tmp_path):
    panel_df = read_panel(spark, awkward_folder)
    reports_df = read_reports(spark, awkward_folder)
    store_panel(panel_df, str(tmp_path))
    for batch_df in _overlapping_batches(reports_df):
        merged_df = merge_reports(batch_df, str(tmp_path))
    columns = ["area_id", *DELIVERY_FIELDS, "row_id", "report_id", "action"]
    assert_matches_sql(
        merged_df.select(*columns), feeds_sql.MERGE_PANEL_REPORTS, awkward_folder
    )
    null_keys_df = panel_df.filter(
        "area_id IS NULL OR year IS NULL OR sex IS NULL OR age IS NULL"
    )
    assert_rows(
        store.stored_table(spark, str(tmp_path), "quarantine_panel").read_latest(),
        null_keys_df.collect(),
    )


def test_correction_reassigns_cell_and_drops_empty_group(spark, tmp_path):
    cell_schema = "area_id bigint, year int, sex string, age string, country string, cases bigint, population bigint"
    key = (1, 2000, "male", "1")
    report_schema = f"{cell_schema}, report_id bigint, reported_at timestamp_ntz"
    rate_table = RateTable(spark, f"{tmp_path}/rates", by=["country"])

    rate_table.apply(
        create_dataframe(
            spark, [(*key, "Old", 1, 1_000, 7)], f"{cell_schema}, row_id bigint"
        )
    )
    assert_rows(rate_table.read(), [("Old", 1, 1, 1_000, 100.0)])
    rate_table.apply(
        create_dataframe(
            spark, [(*key, None, None, 5, 1, datetime(2018, 1, 2))], report_schema
        )
    )
    rate_table.apply(
        create_dataframe(spark, [(*key, "Outdated", 9, 9, 2, None)], report_schema)
    )
    assert_rows(rate_table.read(), [(None, 1, None, None, None)])


def test_rates_match_sql_with_bucket_splits_and_panel_applied_after_reports(
    spark, awkward_folder, monkeypatch, tmp_path
):
    monkeypatch.setattr(cell_table, "CELLS_PER_PART", 70)
    reports_df = read_reports(spark, awkward_folder)
    rate_table = RateTable(spark, f"{tmp_path}/rates", by=["country", "year"])
    for batch_df in (
        *_overlapping_batches(reports_df),
        read_panel(spark, awkward_folder),
        reports_df,
    ):
        rate_table.apply(batch_df)
    assert_matches_sql(
        rate_table.read(), feeds_sql.REFRESH_COUNTRY_YEAR_RATES, awkward_folder
    )


def test_single_cell_upsert_reads_and_rewrites_only_its_partition(
    spark, awkward_folder, monkeypatch, tmp_path
):
    monkeypatch.setattr(cell_table, "CELLS_PER_PART", 60)
    table = CellTable(spark, str(tmp_path))
    table.upsert(read_panel(spark, awkward_folder))
    report_df = (
        cell_table.get_latest_cells(read_reports(spark, awkward_folder))
        .filter("area_id = 2 AND year = 1990")
        .limit(1)
    )
    with table.upserting(report_df) as upsert:
        (old_file,), (new_file,) = upsert.before.inputFiles(), upsert.after.inputFiles()
    assert old_file.split("/")[-2] == new_file.split("/")[-2]
    assert (
        len([file for file in table.read().inputFiles() if "part=1990_" in file]) == 2
    )


def test_merge_scans_and_shuffles_stored_cells_once(
    spark, awkward_folder, many_partitions, monkeypatch, tmp_path
):
    store_panel(read_panel(spark, awkward_folder), str(tmp_path))
    original_merge = cell_table._merged
    merged_dfs = []
    monkeypatch.setattr(
        cell_table,
        "_merged",
        lambda *args: merged_dfs.append(original_merge(*args)) or merged_dfs[-1],
    )
    reports_df = read_reports(spark, awkward_folder)
    merge_reports(
        spark.createDataFrame(reports_df.toArrow(), reports_df.schema), str(tmp_path)
    )
    (plan,) = map(physical_plan, merged_dfs)
    assert (
        plan.count("FileScan") == plan[: plan.index("FileScan")].count("Exchange") == 1
    )


@pytest.fixture
def cell_scans(spark, monkeypatch):
    """Count the Parquet writes and collect calls that read each cell table file."""
    scan_counts = Counter()
    df_class = type(spark.range(0))
    collect = df_class.collect
    write = DataFrameWriter.parquet

    def record_scans(df):
        scan_counts.update(file for file in df.inputFiles() if "/cells/part=" in file)

    monkeypatch.setattr(df_class, "collect", lambda df: record_scans(df) or collect(df))
    monkeypatch.setattr(
        DataFrameWriter,
        "parquet",
        lambda writer, path: record_scans(writer._df) or write(writer, path),
    )
    return scan_counts


def test_rate_update_scans_old_and_new_cell_files_once(
    spark, awkward_folder, cell_scans, tmp_path
):
    rate_table = RateTable(spark, str(tmp_path), by=["country", "year"])
    rate_table.apply(read_panel(spark, awkward_folder))
    assert not cell_scans
    rate_table.apply(read_reports(spark, awkward_folder))
    assert_matches_sql(
        rate_table.read(), feeds_sql.REFRESH_COUNTRY_YEAR_RATES, awkward_folder
    )
    assert set(cell_scans.values()) == {1}


def test_rates_ignore_empty_batches_duplicates_and_null_keys(
    spark, awkward_folder, tmp_path
):
    panel_df = read_panel(spark, awkward_folder)
    reports_df = read_reports(spark, awkward_folder)
    rate_table = RateTable(spark, str(tmp_path), by=["country", "year"])
    rate_table.apply(panel_df.limit(0))
    assert_rows(rate_table.read(), [])
    for batch_df in (
        panel_df.union(panel_df),
        reports_df.union(reports_df),
        reports_df.filter("sex IS NULL"),
    ):
        rate_table.apply(batch_df)
    assert_matches_sql(
        rate_table.read(), feeds_sql.REFRESH_COUNTRY_YEAR_RATES, awkward_folder
    )


def _make_area_cells_df(spark, area_ids, year=2000, cases=1):
    schema = "area_id bigint, year int, sex string, age string, cases bigint, population bigint, row_id bigint"
    return create_dataframe(
        spark,
        [(area_id, year, "male", "1", cases, 1_000, cases) for area_id in area_ids],
        schema,
    )


def test_partition_splits_on_inserts_but_not_updates(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(cell_table, "CELLS_PER_PART", 30)
    table = CellTable(spark, str(tmp_path))
    for area_ids in (range(20), range(10), range(10)):
        table.upsert(_make_area_cells_df(spark, area_ids))
    assert len(table.read().inputFiles()) == 1
    table.upsert(_make_area_cells_df(spark, range(20, 31)))
    assert (len(table.read().inputFiles()), table.read().count()) == (2, 31)


def test_rate_table_resumes_from_cell_table_without_partition_totals(spark, tmp_path):
    cells_df = _make_area_cells_df(spark, [1]).union(
        _make_area_cells_df(spark, [1], year=2001)
    )
    CellTable(spark, str(tmp_path)).upsert(cells_df)
    rate_table = RateTable(spark, str(tmp_path), by=["sex"])
    assert_rows(rate_table.read(), [("male", 2, 2, 2_000, 100.0)])
    rate_table.apply(_make_area_cells_df(spark, [1], cases=3))
    assert_rows(rate_table.read(), [("male", 2, 4, 2_000, 200.0)])


def test_scoring_resumes_from_output_folder_with_original_model(
    spark, awkward_folder, tmp_path
):
    panel_df = prepare_model_rows(read_panel(spark, awkward_folder))
    folders = (f"{tmp_path}/inbox", f"{tmp_path}/output")
    fitted, refitted = (
        fit_additive(df, ADDITIVE_TERMS, [PENALTY])
        for df in (panel_df, panel_df.filter("year = 1990"))
    )
    for batch_id, model in enumerate([fitted, None, refitted]):
        read_reports(spark, awkward_folder).filter(
            f"report_id % 3 = {batch_id}"
        ).write.parquet(f"{folders[0]}/{batch_id}")
        jobs.ReportScoring(spark, *folders, model).catch_up()
    assert_matches_sql(
        jobs.ReportScoring(spark, *folders).result(),
        feeds_sql.STREAM_SCORE_REPORTS,
        awkward_folder,
    )


@pytest.fixture
def crash_after_next_write(monkeypatch):
    """Return a function that injects one failure after a batch is written but before its checkpoint commit."""

    def inject_failure():
        def create_marker_and_fail(spark, path):
            monkeypatch.undo()
            store.create_marker(spark, path)
            raise InterruptedError

        monkeypatch.setattr(store, "create_marker", create_marker_and_fail)

    return inject_failure


@pytest.mark.parametrize(
    ("kind", "sql"),
    [
        (jobs.YearSexRates, feeds_sql.STREAM_RATE_BY_YEAR_SEX),
        (jobs.DailyCoverage, feeds_sql.STREAM_DAILY_COVERAGE),
        (jobs.ReportScoring, feeds_sql.STREAM_SCORE_REPORTS),
        (jobs.DailyModelErrors, feeds_sql.STREAM_MODEL_RMSE),
    ],
    ids=["rates", "coverage", "scoring", "errors"],
)
def test_processes_reports_exactly_once_after_crash(
    spark, awkward_folder, tmp_path, crash_after_next_write, kind, sql
):
    panel_df = prepare_model_rows(read_panel(spark, awkward_folder))
    extra_args = (
        [fit_additive(panel_df, ADDITIVE_TERMS, [PENALTY])]
        if kind is jobs.ReportScoring
        else []
    )
    read_feed = read_predictions if kind is jobs.DailyModelErrors else read_reports
    job = kind(spark, f"{tmp_path}/inbox", f"{tmp_path}/output", *extra_args)
    first_batch_df, second_batch_df = _overlapping_batches(
        read_feed(spark, awkward_folder)
    )

    first_batch_df.write.parquet(f"{job.inbox}/first")
    job.catch_up()
    second_batch_df.write.parquet(f"{job.inbox}/second")
    crash_after_next_write()
    with pytest.raises(StreamingQueryException):
        job.catch_up()
    job.catch_up()
    assert_matches_sql(job.result().drop("cases", "population"), sql, awkward_folder)


def test_stream_sizes_state_partitions_and_preserves_session_config(
    spark, awkward_folder, configure, tmp_path
):
    configure({"spark.sql.shuffle.partitions": 200})
    original_conf = spark.conf.getAll
    job = jobs.DailyCoverage(spark, f"{tmp_path}/inbox", f"{tmp_path}/output")
    replay_rows(job, read_reports(spark, awkward_folder), batches=1)
    assert (
        len(list(tmp_path.glob("output/checkpoint/state/0/[0-9]*")))
        == spark.sparkContext.defaultParallelism
    )
    assert spark.conf.getAll == original_conf


def test_ingests_csv_lines_exactly_once_after_crash(
    spark, awkward_folder, tmp_path, crash_after_next_write
):
    job = jobs.CsvIngest(spark, f"{tmp_path}/inbox", f"{tmp_path}/output")
    crash_after_next_write()
    with pytest.raises(StreamingQueryException):
        replay_csv_lines(job, read_csv_lines(spark, awkward_folder), batches=1)

    query = job.start(interval="1 second")
    query.processAllAvailable()
    query.stop()
    assert_matches_sql(job.result(), deliveries_sql.LOAD_PANEL_CSV, awkward_folder)
    quarantine = store.stored_table(spark, job.output, "quarantine")
    sql = (
        f"SELECT file_name, line_no, reason FROM ({deliveries_sql.VALIDATE_PANEL_CSV})"
    )
    assert_matches_sql(
        quarantine.read_batches("file_name string, line_no bigint, reason string"),
        sql,
        awkward_folder,
    )
