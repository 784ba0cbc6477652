"""Tests for column expressions and scalar helpers."""

import math

import pytest

from panelrates.functions.levels import bucketize, level_position, recode
from panelrates.functions.rates import pooled_rate, to_log_scale, to_rate_scale
from panelrates.functions.statistics import rmse, round_half_even, student_t_critical
from panelrates.runtime import create_dataframe
from tests.comparing import assert_rows


def test_pooled_rate_weights_by_population_and_handles_zeros_nulls_and_large_counts(
    spark,
):
    counts = {
        "weighted": [(1, 1_000), (9, 99_000)],
        "nobody": [(5, 0)],
        "huge": [(2**62, 2**62), (2**62, 2**62)],
        "partial": [(1, 1_000), (None, 5), (7, None)],
    }
    schema = "g string, cases bigint, population bigint"
    df = create_dataframe(
        spark,
        [(name, *pair) for name, pairs in counts.items() for pair in pairs],
        schema,
    )
    assert_rows(
        df.groupBy("g").agg(pooled_rate(), pooled_rate(skip_missing=False)),
        [
            ("weighted", 10.0, 10.0),
            ("nobody", None, None),
            ("huge", 1e5, 1e5),
            ("partial", 100.0, None),
        ],
    )


def test_log_transform_round_trips_only_with_corrected_inverse(spark):
    df = create_dataframe(spark, [(0.0,), (12.5,), (-1.0,), (None,)], "rate double")
    rmse_exprs = (
        rmse("rate", to_rate_scale(to_log_scale(), corrected))
        for corrected in (True, False)
    )
    assert_rows(df.agg(*rmse_exprs), [(0.0, 1.0)])


def test_rounds_ties_to_even(spark):
    df = create_dataframe(spark, [(0.5,), (1.5,), (2.5,), (-0.3,)], "x double")
    assert [str(row[0]) for row in df.select(round_half_even("x")).collect()] == [
        "0.0",
        "2.0",
        "2.0",
        "0.0",
    ]


def test_recode_preserves_unmapped_values(spark):
    df = create_dataframe(spark, [("1",), ("high",), (" 1",), (None,)], "x string")
    recoded = recode("x", {"1": "low", "2": "high"})
    expected = [("low", 1), ("high", 2), (" 1", None), (None, None)]
    assert_rows(df.select(recoded, level_position(recoded, ["low", "high"])), expected)


def test_bucketize_uses_right_closed_intervals(spark):
    df = create_dataframe(spark, [(1,), (2,), (3,), (4,), (None,)], "x int")
    bucketized_df = df.select("x", bucketize("x", [1, 3]), bucketize("x", []))
    assert_rows(
        bucketized_df, [(1, 1, 1), (2, 2, 1), (3, 2, 1), (4, 3, 1), (None, None, None)]
    )


@pytest.mark.parametrize(
    ("freedom", "expected"),
    [
        (1, math.tan(0.475 * math.pi)),
        (2, math.sqrt(2 * 0.95**2 / (1 - 0.95**2))),
        (3, 3.182446305284),
        (10, 2.228138851986),
        (100, 1.983971518524),
        (1_000, 1.962339080826),
        (10**13, 1.959963984540),
    ],
)
def test_student_t_matches_published_values(freedom, expected):
    assert student_t_critical(0.95, freedom) == pytest.approx(expected, rel=1e-10)
