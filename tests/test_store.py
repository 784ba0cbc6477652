"""Tests that stored table writes are atomic and idempotent."""

from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from panelrates.sources import store
from panelrates.sources.store import StoredTable
from tests.comparing import assert_rows


def test_uncommitted_version_is_never_read(spark, tmp_path):
    table = StoredTable(spark, f"{tmp_path}/table")
    assert_rows(table.read_latest("id bigint"), [])
    table.write(spark.range(1))
    with pytest.raises(InterruptedError), table.attempt() as folder:
        spark.range(5, 6).write.parquet(folder)
        raise InterruptedError
    assert_rows(table.read_latest(), [(0,)])
    table.write(table.read_latest().selectExpr("id + 1 AS id"))
    assert_rows(table.read_latest(), [(1,)])


def test_batch_writes_are_idempotent(spark, tmp_path):
    table = StoredTable(spark, f"{tmp_path}/table")
    for batch_id in (0, 1, 1):
        table.write(spark.range(batch_id, batch_id + 1), batch_id)
    assert_rows(table.read_batches("id bigint"), [(0,), (1,)])
    assert_rows(table.read_before(1, "id bigint"), [(0,)])


def test_finds_latest_version_with_few_directory_listings(spark, monkeypatch, tmp_path):
    table = StoredTable(spark, f"{tmp_path}/table")
    list_names_spy = Mock(wraps=store.list_names)
    for version in range(70):
        assert table.n_finished() == version
        with table.attempt(version) as folder:
            pass
    monkeypatch.setattr(store, "list_names", list_names_spy)
    assert table.latest_folder() == folder
    assert list_names_spy.call_count < 20
    with pytest.raises(ValueError, match="lacks write 70"):
        table.write(spark.range(1), 71)


def test_routes_rows_to_tables_with_per_table_columns(spark, tmp_path):
    df = spark.range(3).selectExpr("id", "-id AS other")
    columns = {"low": ["id"], "high": ["other"], "none": ["id"]}
    store.route_and_write_tables(
        df, str(tmp_path), F.expr("IF(id < 2, 'low', 'high')"), columns
    )
    for name, expected in {"low": [(0,), (1,)], "high": [(-2,)], "none": []}.items():
        assert_rows(
            store.stored_table(spark, str(tmp_path), name).read_latest(), expected
        )
