"""Tests for batch job output tables."""

import os

import numpy as np
import pytest
from panelrates.plans import studies
from panelrates.queries import (
    deliveries,
    deliveries_sql,
    exploration_sql,
    profiling_sql,
)
from panelrates.sources.store import stored_table
from panelrates.sources.tables import read_csv_lines, read_patterns
from tests.brute_force import query_duckdb
from tests.comparing import assert_matches_sql

EXPECTED_ROW_COUNTS_WITHOUT_SQL = {
    "population_trend_band": 80,
    "wealth_trend_band": 80,
    "rate_prediction_study": 2,
}


@pytest.fixture
def inputs(spark, awkward_folder):
    return read_csv_lines(spark, awkward_folder), read_patterns(spark, awkward_folder)


@pytest.fixture
def stored(spark, tmp_path):
    return lambda table_name: stored_table(
        spark, str(tmp_path), table_name
    ).read_latest()


def _sql_over_deliveries(query_name):
    """Return the query's reference SQL, with the loaded CSV rows in place of the panel table."""
    load_sql = f"SELECT row_number() OVER () AS row_id, * FROM ({deliveries_sql.LOAD_PANEL_CSV})"
    sql_by_name = vars(exploration_sql) | vars(profiling_sql) | vars(deliveries_sql)
    return f"WITH mortality_panel AS MATERIALIZED ({load_sql}) SELECT * FROM ({sql_by_name[query_name.upper()]})"


def test_writes_train_and_test_sets_to_separate_tables(
    awkward_folder, inputs, stored, tmp_path
):
    studies.prepare_model_input(*inputs, str(tmp_path))
    for role in ("train", "test"):
        sql = f"SELECT * FROM ({deliveries_sql.PREPARE_MODEL_INPUT}) WHERE role = '{role}'"
        assert_matches_sql(stored(role), sql, awkward_folder)


def test_full_analysis_returns_row_counts_for_all_tables(spark, awkward_folder):
    row_counts = dict(deliveries.full_analysis_run(spark, awkward_folder).collect())
    tables_with_sql = row_counts.keys() - EXPECTED_ROW_COUNTS_WITHOUT_SQL.keys()
    expected = {
        name: len(query_duckdb(awkward_folder, _sql_over_deliveries(name)))
        for name in tables_with_sql
    }
    assert len(row_counts) == 25
    assert row_counts == expected | EXPECTED_ROW_COUNTS_WITHOUT_SQL
