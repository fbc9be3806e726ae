"""Test accuracy metrics and RMSE confidence intervals."""

import math

import numpy as np
import pytest

from starcast.operators import evaluation
from tests.helpers import assert_rows

ERRORS = [0, 1, 1.5, 2, 4, 6]


@pytest.fixture
def with_errors(table):
    def build_scores_and_targets(errors):
        scores = [(f"u{n}", "b", "model", 3 + error) for n, error in enumerate(errors)]
        targets = [(f"u{n}", "b", 3.0) for n in range(len(errors))]
        return table(
            [*scores, ("unmatched", "b", "model", 9.0)], "stored_scores"
        ), table(targets)

    return build_scores_and_targets


def test_rmse_and_error_bands_exclude_unmatched_scores(with_errors):
    scores, targets = with_errors(ERRORS)
    rmse = math.sqrt(59.25 / 6)
    assert_rows(evaluation.rmse_by_predictor(scores, targets), [("model", 6, rmse)])
    bands = evaluation.error_distribution(scores, targets).select("band", "n")
    assert_rows(bands, enumerate([2, 2, 0, 1, 1], 1))
    report = evaluation.accuracy_report(scores, targets, {"only": "score"})
    assert_rows(report, [("only", 6, rmse, 2, 2, 0, 1, 1)])


def test_duplicate_join_keys_are_weighted_by_product_of_counts(spark):
    duplicates = spark.range(300_000).selectExpr("'u' AS user_id", "'b' AS business_id")
    scores = duplicates.selectExpr("*", "'model' AS predictor", "5D AS score")
    result = evaluation.rmse_by_predictor(
        scores, duplicates.selectExpr("*", "3D AS stars")
    )
    assert_rows(result, [("model", 300_000**2, 2.0)])


def test_rmse_confidence_interval_matches_bootstrap(with_errors):
    rng = np.random.default_rng(0)
    errors = rng.laplace(size=3000)
    bootstrap_rmses = np.sqrt(
        (rng.choice(errors, (2000, errors.size)) ** 2).mean(axis=1)
    )
    low, high = np.percentile(bootstrap_rmses, [2.5, 97.5])
    interval = evaluation.rmse_interval(*with_errors(errors.tolist())).first()
    assert interval.rmse == pytest.approx(np.sqrt((errors**2).mean()))
    bounds = interval.rmse_low, interval.rmse_high
    assert bounds == pytest.approx((low, high), abs=(high - low) / 10)


def test_equal_absolute_errors_give_zero_width_interval(with_errors):
    assert_rows(
        evaluation.rmse_interval(*with_errors([0, 0])), [("model", 2, 0.0, 0.0, 0.0)]
    )
    assert_rows(
        evaluation.rmse_interval(*with_errors([2, -2])), [("model", 2, 2.0, 2.0, 2.0)]
    )
