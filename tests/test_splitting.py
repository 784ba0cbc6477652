"""Tests that stratified splits are correctly sized, deterministic and unbiased."""

import hashlib
import math

import pytest
from panelrates.queries import models
from tests.brute_force import split_panel
from tests.comparing import assert_rows


def _digest(seed, key):
    return hashlib.md5(f"{seed}|{key}".encode()).hexdigest()


@pytest.mark.parametrize("tables", ["sample_folder", "awkward_folder"])
def test_approx_split_is_within_tolerance_and_unbiased(spark, request, tables):
    folder = request.getfixturevalue(tables)
    split_df = models.approx_stratified_split(spark, folder)
    labelled_pdf = split_panel(folder).dropna(subset="stratum")
    joined_pdf = labelled_pdf.merge(
        split_df.toPandas(), on=["row_id", "rate"], validate="1:1"
    )
    assert len(joined_pdf) == len(labelled_pdf) == split_df.count()
    for _, is_test in joined_pdf.groupby("stratum").is_test:
        assert abs(is_test.sum() - len(is_test) / 5) <= 0.002 * len(is_test) + 1
    for column in ("country", "year"):
        for _, is_test in joined_pdf.groupby(column).is_test:
            assert abs(is_test.sum() - len(is_test) / 5) <= 2 * math.sqrt(len(is_test))
    assert_rows(models.approx_stratified_split(spark, folder), split_df.collect())
