"""Tests for the disk usage of model fitting, using synthetic data."""

import time
from pathlib import Path

import numpy as np
import pytest
from panelrates.models.formula import Formula
from panelrates.models.linear import fit_linear
from panelrates.plans.modelling import split_train_test, assign_split_roles

FORMULA = Formula("y", ["g", "x"], categories=["g"])


def test_linear_fit_cleans_up_shuffle_files(spark):
    local_dirs = list(
        spark.sparkContext._jsc.sc()
        .env()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )

    def list_shuffle_files():
        return {
            path
            for local_dir in local_dirs
            for path in Path(local_dir).glob("*/shuffle_*.data")
        }

    df = spark.range(60_000).selectExpr(
        "id % 41 AS a", "id % 37 AS b", "id % 43 AS c", "sin(id) AS y"
    )
    existing_files = list_shuffle_files()
    assert (
        fit_linear(
            df, Formula("y", ["a", "b", "c"], categories=["a", "b", "c"])
        ).n_fitted
        == 60_000
    )
    # Spark deletes shuffle files in the background.
    time.sleep(1)
    assert (
        sum(path.stat().st_size for path in list_shuffle_files() - existing_files)
        < 100_000
    )
