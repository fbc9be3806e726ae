"""Queries that evaluate stored predictions and tune blend weights."""

from pyspark.sql import DataFrame, SparkSession

from starcast.operators import blending, evaluation
from starcast.queries.common import (
    load_scores_and_targets,
    load_training_ratings,
    load_users_and_businesses,
)
from starcast.session import run_concurrently
from starcast.sources import csv_files
from starcast.sources.scratch import new_scratch_path


def _roundtrip_through_csv(spark: SparkSession, folder: str) -> list[DataFrame]:
    """Write scores and targets to CSV and read them back as a downstream consumer would."""
    scores, targets = load_scores_and_targets(spark, folder)

    def roundtrip_scores() -> DataFrame:
        path = new_scratch_path(spark, "predictions")
        predictions = scores.withColumnRenamed("score", "prediction")
        csv_files.write_predictions_by_predictor(predictions, path)
        reloaded = csv_files.read_predictions_by_predictor(spark, path)
        return reloaded.withColumnRenamed("prediction", "score")

    def roundtrip_targets() -> DataFrame:
        path = new_scratch_path(spark, "targets")
        csv_files.write_ratings(targets, path)
        return csv_files.read_ratings(spark, path)

    return run_concurrently(spark, roundtrip_scores, roundtrip_targets)


def rmse(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each predictor's RMSE against the actual ratings, after a CSV round trip."""
    return evaluation.rmse_by_predictor(*_roundtrip_through_csv(spark, folder))


def error_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Count each predictor's absolute errors in five one-star bands, after a CSV round trip."""
    return evaluation.error_distribution(*_roundtrip_through_csv(spark, folder))


def rmse_confidence_interval(spark: SparkSession, folder: str) -> DataFrame:
    """Compute a 95% RMSE confidence interval per predictor to separate real gaps from noise."""
    return evaluation.rmse_interval(*load_scores_and_targets(spark, folder))


def error_by_history_size(spark: SparkSession, folder: str) -> DataFrame:
    """Compute prediction error by the number of training ratings per user or business."""
    scores, targets = load_scores_and_targets(spark, folder)
    return evaluation.error_by_history_size(
        scores, targets, load_training_ratings(spark, folder)
    )


def worst_predicted_businesses(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 20 businesses with the highest RMSE for each predictor."""
    return evaluation.worst_businesses(*load_scores_and_targets(spark, folder))


def score_calibration(spark: SparkSession, folder: str) -> DataFrame:
    """Compare predicted and actual ratings in half-star bins to show each predictor's bias."""
    return evaluation.calibration(*load_scores_and_targets(spark, folder))


def ranking_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each predictor's mean NDCG@5 over per-user business rankings."""
    return evaluation.ranking_quality(*load_scores_and_targets(spark, folder))


def blend_weight_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the RMSE of fixed-weight blends of the two stored predictors, in 5% steps."""
    return blending.weight_sweep(*load_scores_and_targets(spark, folder))


def blend_weights_by_history(spark: SparkSession, folder: str) -> DataFrame:
    """Fit a blend weight per user history size and compare its RMSE with the fixed weight's."""
    scores, targets = load_scores_and_targets(spark, folder)
    return blending.weights_by_history(
        scores, targets, load_training_ratings(spark, folder)
    )


def feature_weighted_blend(spark: SparkSession, folder: str) -> DataFrame:
    """Blend predictions using per-pair weights learned from user and business features."""
    return blending.feature_weighted_blend(
        *load_scores_and_targets(spark, folder),
        load_training_ratings(spark, folder),
        *load_users_and_businesses(spark, folder),
    )
