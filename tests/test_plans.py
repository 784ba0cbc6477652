"""Tests for physical plan properties that affect performance at scale."""

import pytest

from panelrates.plans.cell_table import get_latest_cells
from panelrates.queries import exploration, models, rows
from panelrates.sources.tables import read_reports
from tests.comparing import physical_plan


@pytest.fixture(autouse=True)
def whole_plan_text(configure, many_partitions):
    configure({"spark.sql.maxMetadataStringLength": 1_000})


def test_top_countries_prunes_columns_and_limits_before_ranking(spark, small_folder):
    plan = physical_plan(exploration.top_countries_by_rate(spark, small_folder))
    assert "ReadSchema: struct<country:string,cases:bigint,population:bigint>" in plan
    assert "partial_sum" in plan
    assert "25, Partial" in plan


def test_filters_are_pushed_down_to_scan(spark, small_folder):
    assert "In(country, [Dravonic Federation,Kelvarra])" in physical_plan(
        rows.country_extract(spark, small_folder)
    )
    assert "Not(EqualTo(year,2016))" in physical_plan(
        rows.trimmed_panel(spark, small_folder)
    )


def test_cells_are_partially_deduplicated_before_shuffle(spark, small_folder):
    plan = physical_plan(get_latest_cells(read_reports(spark, small_folder)))
    assert plan.index("Exchange") < plan.index("row_number(), 1, Partial")


@pytest.mark.parametrize(
    "query",
    [
        rows.continent_lookup,
        rows.attach_area_details,
        rows.attach_level_means,
        rows.year_size_on_rows,
        rows.group_rate_on_rows,
        rows.top_rows_per_year,
        rows.select_listed_rows,
        rows.fill_hdi_gaps,
        models.stratified_split,
        models.ols_predict,
        models.additive_effects_predict,
    ],
)
def test_panel_enrichment_avoids_shuffles_and_expensive_operators(
    spark, small_folder, query
):
    plan = physical_plan(query(spark, small_folder)).replace("BroadcastExchange", "")
    for operator in ("Exchange", "Window", "Cartesian", "NestedLoop", "Python"):
        assert operator not in plan
