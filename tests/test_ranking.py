"""Tests for row numbering and ranking, across partitions and with ties."""

from pyspark.sql import functions as F

from panelrates.operators.ranking import (
    flag_best,
    lowest_per_group,
    with_row_number,
    top_n,
    top_n_per_group,
)
from panelrates.runtime import create_dataframe
from tests.comparing import assert_rows


def test_rows_are_numbered_across_partitions(spark, many_partitions):
    rows = [(i, None if i % 10 == 0 else min(i % 17, 5)) for i in range(2_000)]
    numbered_df = with_row_number(
        create_dataframe(spark, rows, "id int, x int"), [F.desc_nulls_last("x"), "id"]
    )
    sorted_rows = sorted(rows, key=lambda row: (row[1] is None, -(row[1] or 0), row[0]))
    assert numbered_df.rdd.getNumPartitions() == 8
    assert_rows(
        numbered_df, [(*row, position) for position, row in enumerate(sorted_rows, 1)]
    )


def test_row_numbers_restart_per_group(spark, many_partitions):
    group_sizes = {None: 300, "large": 1_500, "one": 1, "small": 20}
    expected = [
        (group, -i, size - i)
        for group, size in group_sizes.items()
        for i in range(size)
    ]
    df = create_dataframe(spark, [row[:2] for row in expected], "g string, x int")
    assert_rows(with_row_number(df, ["x"], by=["g"]), expected)


def test_top_n_includes_ties_at_cutoff(spark):
    df = create_dataframe(spark, [(5,), (4,), (4,), (3,), (None,)], "x int")
    assert_rows(top_n(df, "x", 2), [(5, 1), (4, 2), (4, 2)])
    assert_rows(top_n(df, "x", 1, largest=False), [(3, 1)])
    assert_rows(top_n_per_group(df, "x", 3, by=[]), [(5, 1), (4, 2), (4, 2)])


def test_best_score_selects_first_tied_row_and_ignores_nulls(spark):
    schema = "g string, run int, score double"
    df = create_dataframe(
        spark,
        [("a", 1, None), ("a", 2, 0.1 + 0.2), ("a", 3, 0.3), ("b", 4, None)],
        schema,
    )
    assert_rows(lowest_per_group(df, "score", "run", by=["g"]), [("a", 2, 0.3)])
    assert_rows(flag_best(df, "score", "run").filter("is_best").select("run"), [(2,)])
    assert_rows(
        flag_best(df.filter("g = 'b'"), "score", "run").select("is_best"), [(False,)]
    )
