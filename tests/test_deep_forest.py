"""Tests for the training and holdout error of the unlimited-depth random forest."""

from dataclasses import replace
from fractions import Fraction

import numpy as np
from panelrates.queries import models
from tests.brute_force import root_mean_square


def _squared_error(labels):
    return int((labels**2).sum()) - Fraction(int(labels.sum()) ** 2, len(labels))


def test_deep_forest_outperforms_linear_model_with_train_rmse_below_test_rmse(
    spark, sample_folder
):
    forest_pdf = models.forest_full_resolution(spark, sample_folder).toPandas()
    linear_pdf = models.ols_predict(spark, sample_folder).toPandas().dropna()
    train, test = (
        forest_pdf[forest_pdf.scored & (forest_pdf.role == role)]
        for role in ("train", "test")
    )
    train_rmse, test_rmse, linear_rmse = (
        root_mean_square(pdf.rate_log - pdf.prediction)
        for pdf in (train, test, linear_pdf)
    )
    assert set(test.row_id) == set(linear_pdf.row_id)
    assert (
        forest_pdf.prediction.dropna()
        .between(train.rate_log.min(), train.rate_log.max())
        .all()
    )
    assert test_rmse < 0.9 * linear_rmse
    assert train_rmse < 0.85 * test_rmse
