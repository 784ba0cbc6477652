"""Tests for broadcast and shuffle lookup joins, and for matching names against patterns."""

import pytest
from pyspark.sql import functions as F

from panelrates.operators import joins, patterns
from panelrates.operators.joins import Lookup, fits_broadcast
from panelrates.operators.patterns import match_names
from panelrates.queries import feeds, feeds_sql, rows, rows_sql
from panelrates.runtime import create_dataframe
from tests.comparing import assert_matches_sql, assert_rows, physical_plan


@pytest.fixture
def nothing_fits(monkeypatch, many_partitions):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(joins, "MIN_ROWS_PER_SALT", 20)


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (rows.attach_area_details, rows_sql.ATTACH_AREA_DETAILS),
        (rows.attach_level_means, rows_sql.ATTACH_LEVEL_MEANS),
        (rows.group_rate_on_rows, rows_sql.GROUP_RATE_ON_ROWS),
        (rows.top_rows_per_year, rows_sql.TOP_ROWS_PER_YEAR),
        (rows.drop_listed_rows, rows_sql.DROP_LISTED_ROWS),
        (feeds.merge_panel_reports, feeds_sql.MERGE_PANEL_REPORTS),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_results_match_sql_with_broadcast_disabled(
    spark, awkward_folder, nothing_fits, query, sql
):
    assert_matches_sql(query(spark, awkward_folder), sql, awkward_folder)


@pytest.mark.parametrize("hot_key", ["0", "NULL"])
def test_skewed_join_key_is_balanced_across_partitions(spark, nothing_fits, hot_key):
    facts_df = spark.range(16_000).selectExpr(
        "id", f"IF(id < 8000, {hot_key}, id) AS key"
    )
    joined_df = Lookup.stored(
        spark.range(16_000).selectExpr("id AS key", "-id AS value"), ["key"]
    ).attach_to(facts_df)
    partition_sizes = [
        row["count"]
        for row in joined_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert "SortMergeJoin" in physical_plan(joined_df)
    assert sum(partition_sizes) == 16_000
    assert max(partition_sizes) < 1.5 * 16_000 / 8


@pytest.mark.parametrize(
    ("how", "unmatched"), [("left", [(0, None, None), (3, 3, None)]), ("inner", [])]
)
def test_aggregated_lookup_with_complete_keys_avoids_extra_shuffle(
    spark, how, unmatched
):
    facts_df = spark.range(4).selectExpr("id", "nullif(id, 0) AS key")
    counts_df = spark.range(6).groupBy((F.col("id") % 3).alias("key")).count()
    joined_df = Lookup(
        counts_df, ["key"], is_small=False, has_complete_keys=True
    ).attach_to(facts_df, how)
    assert physical_plan(joined_df).count("Exchange") == 2
    assert_rows(joined_df, [(1, 1, 2), (2, 2, 2), *unmatched])


@pytest.mark.parametrize(
    "value",
    ["repeat('x', 900)", "sequence(1, 120)", "array(array_repeat(0.123456789D, 120))"],
)
def test_broadcast_threshold_uses_bytes_not_row_count(spark, monkeypatch, value):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 5_000)
    assert fits_broadcast(spark.range(2).selectExpr("id", f"{value} AS value"))
    assert not fits_broadcast(spark.range(6).selectExpr("id", f"{value} AS value"))


@pytest.mark.parametrize("entries_per_page", [2, 100])
def test_match_names_returns_value_only_for_unique_match(
    spark, monkeypatch, entries_per_page
):
    monkeypatch.setattr(patterns, "ENTRIES_PER_PAGE", entries_per_page)
    entries = [
        ("île", "A"),
        ("^end$", "B"),
        (r"a\$[$]$", "C"),
        ("twin", "D"),
        ("win", "D"),
        ("nowhere", None),
    ]
    expected = [
        ("Grande ÎLE", 1, "A"),
        ("I\u0302le", 0, None),
        ("End", 1, "B"),
        ("end\n", 0, None),
        ("a$$", 1, "C"),
        ("Twin", 2, None),
        ("Nowhere", 1, None),
        (None, 0, None),
    ]
    names_df = create_dataframe(spark, [row[:1] for row in expected], "name string")
    patterns_df = create_dataframe(spark, entries, "pattern string, zone string")
    assert_rows(match_names(names_df, "name", patterns_df, "zone"), expected)
