"""Queries for user and business features, feature statistics and input validation."""

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, max_by

from starcast.operators import attributes, checkins, features, scaling, validation
from starcast.operators.encoding import FeatureEncoder
from starcast.operators.ratings import aggregate_targets
from starcast.queries.common import catalogs, target_pairs, load_training_ratings
from starcast.session import run_concurrently
from starcast.sources.scratch import stage
from starcast.sources.tables import read_table, read_tables

log = logging.getLogger(__name__)


def _load_all_pairs(spark: SparkSession, folder: str) -> DataFrame:
    targets = aggregate_targets(read_table(spark, folder, "target_pairs"))
    return features.union_train_and_targets(
        load_training_ratings(spark, folder), targets
    )


def _fit_encoder(spark: SparkSession, folder: str) -> FeatureEncoder:
    return FeatureEncoder.fit(catalogs(spark, folder), target_pairs(spark, folder))


def checkins_by_weekday(spark: SparkSession, folder: str) -> DataFrame:
    """Sum check-ins per business and weekday, logging a warning for unknown weekdays."""
    checkins_df = read_table(spark, folder, "checkins")
    unknown_days = checkins.unknown_weekdays(checkins_df)
    entry_count, example = unknown_days.agg(
        F.sum("entries"), max_by("day_name", "entries")
    ).first()
    if entry_count:
        log.warning(
            "Ignoring %d check-in entries of unknown weekdays like %r",
            entry_count,
            example,
        )
    return checkins.weekday_totals(checkins_df)


def unknown_checkin_weekdays(spark: SparkSession, folder: str) -> DataFrame:
    """Count the check-in entries and visits dropped for each misspelt or unknown weekday."""
    return checkins.unknown_weekdays(read_table(spark, folder, "checkins"))


def peak_weekday(spark: SparkSession, folder: str) -> DataFrame:
    """Return the weekday with the most check-ins for each business."""
    return checkins.peak_weekdays(read_table(spark, folder, "checkins")).drop("total")


def flatten_attributes(spark: SparkSession, folder: str) -> DataFrame:
    """Explode business attributes into name-value rows, flattening one level of nesting."""
    return attributes.flatten_attributes(read_table(spark, folder, "businesses"))


def attribute_vocabulary(spark: SparkSession, folder: str) -> DataFrame:
    """Return the name and index of each boolean attribute used as a feature."""
    return attributes.attribute_vocabulary(read_table(spark, folder, "businesses"))


def attribute_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Encode each business's boolean attributes as 1, 0 or -1 using the shared vocabulary."""
    businesses = read_table(spark, folder, "businesses")
    return attributes.attribute_flags(
        businesses, attributes.attribute_vocabulary(businesses)
    )


def business_features(spark: SparkSession, folder: str) -> DataFrame:
    """Return numeric catalog fields, peak weekday and flags for businesses that have them all."""
    businesses, checkins_df = read_tables(spark, folder, "businesses", "checkins")
    peaks = checkins.peak_weekdays(checkins_df)
    vocabulary = attributes.fit_vocabulary(businesses)
    return features.build_business_features(businesses, peaks, vocabulary)


def user_social_features(spark: SparkSession, folder: str) -> DataFrame:
    """Return friend and compliment counts for each user."""
    users = features.with_social_counts(read_table(spark, folder, "user_profiles"))
    return users.select("user_id", *features.SOCIAL_NUMERIC_COLUMNS)


def enrich_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Join user averages and business features to training and target pairs, without imputation."""
    users = read_table(spark, folder, "user_profiles")
    business_features_df = stage(business_features(spark, folder))
    return features.enrich_pairs(
        _load_all_pairs(spark, folder), users, business_features_df
    )


def imputation_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Compute business feature imputation values separately for the target and training sets."""
    business_features_df = stage(business_features(spark, folder))

    def compute_stats(dataset: str, pairs: DataFrame) -> DataFrame:
        return features.compute_imputation_values(pairs, business_features_df).select(
            lit(dataset).alias("dataset"), "*"
        )

    target_stats = compute_stats("target", target_pairs(spark, folder))
    return target_stats.union(
        compute_stats("train", load_training_ratings(spark, folder))
    )


def feature_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Report how many training and target pairs are missing business features, by reason."""
    return features.compute_feature_coverage(
        _load_all_pairs(spark, folder), *catalogs(spark, folder)
    )


def scaler_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the exact median and quartiles of each feature over the training pairs."""
    encoder, ratings = run_concurrently(
        spark,
        partial(_fit_encoder, spark, folder),
        partial(stage, load_training_ratings(spark, folder)),
    )
    return encoder.quartiles(ratings)


def approx_scaler_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the median and quartiles of each feature from per-task quantile sketches."""
    encoder = _fit_encoder(spark, folder)
    values = encoder.weighted_values(load_training_ratings(spark, folder))
    return scaling.compute_approximate_quartiles(values, encoder.space.names)


def robust_scale(spark: SparkSession, folder: str) -> DataFrame:
    """Centre and scale training and target features using the training median and IQR."""
    encoder, pairs = run_concurrently(
        spark,
        partial(_fit_encoder, spark, folder),
        partial(stage, _load_all_pairs(spark, folder)),
    )
    scaled = encoder.scaled_to(pairs.filter("dataset = 'train'")).encode(pairs)
    return scaled.withColumnRenamed("features", "scaled").drop("imputed")


def feature_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile each feature's correlation with ratings and its drift from training to targets."""
    encoder = _fit_encoder(spark, folder)
    return scaling.profile_features(
        encoder.encode(_load_all_pairs(spark, folder)), encoder.space.names
    )


def input_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Count the input rows that a job will drop, deduplicate or handle with a fallback."""
    training, targets = read_tables(spark, folder, "train_ratings", "target_pairs")
    return validation.validate_inputs(training, targets, catalogs(spark, folder))


def approx_matrix_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct user, business and pair counts, and the density of the rating matrix."""
    training, targets = read_tables(spark, folder, "train_ratings", "target_pairs")
    return validation.profile_rating_matrix({"train": training, "target": targets})
