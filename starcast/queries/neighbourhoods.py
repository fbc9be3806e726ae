"""Baselines, similarities and collaborative filtering."""

from pyspark.sql import DataFrame, SparkSession

from starcast.operators import audiences, baseline, clusters, ratings, similarity
from starcast.operators.co_ratings import (
    MIN_CO_RATERS,
    TILE_ROWS,
    RatingMatrix,
    co_rating_sums,
)
from starcast.operators.neighbourhood import NeighbourhoodModel, fit_predict
from starcast.operators.neighbourhood_tuning import (
    LABEL_COLUMNS,
    aggregate_pair_labels,
    run_parameter_sweep,
    compute_path_coverage,
)
from starcast.operators.ratings import PAIR_KEY
from starcast.operators.recommendation import recommend
from starcast.queries.common import (
    target_pairs,
    load_training_ratings,
    load_training_rows,
    load_users_and_businesses,
)
from starcast.sources.tables import read_table


def _load_deviation_matrix(
    spark: SparkSession, folder: str, tile_rows: int = TILE_ROWS
) -> RatingMatrix:
    businesses = read_table(spark, folder, "businesses")
    return similarity.build_deviation_matrix(
        load_training_ratings(spark, folder), businesses, tile_rows
    )


def _fit_model(spark: SparkSession, folder: str) -> NeighbourhoodModel:
    return NeighbourhoodModel.fit(
        load_training_rows(spark, folder),
        *load_users_and_businesses(spark, folder),
        raw=True,
    )


def _predictions(spark: SparkSession, folder: str) -> DataFrame:
    train_df = load_training_rows(spark, folder)
    targets_df = target_pairs(spark, folder)
    return fit_predict(
        train_df, targets_df, *load_users_and_businesses(spark, folder), raw=True
    )


def user_histories(spark: SparkSession, folder: str) -> DataFrame:
    """Collect each user's ratings into a single array."""
    return ratings.build_user_histories(load_training_ratings(spark, folder))


def user_history_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Return each user's ratings in pages of 1,000, bounding row size for very active users."""
    return ratings.paginate_user_histories(load_training_ratings(spark, folder))


def business_raters(spark: SparkSession, folder: str) -> DataFrame:
    """Return each business's raters and their ratings in pages of 1,000."""
    return ratings.paginate_business_raters(load_training_ratings(spark, folder))


def global_means(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the catalog-wide means used as fallbacks for unknown users and businesses."""
    return baseline.global_means(*load_users_and_businesses(spark, folder))


def baseline_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each target pair as the mean of the user and business catalog averages."""
    df = baseline.with_baseline(
        target_pairs(spark, folder), *load_users_and_businesses(spark, folder)
    )
    return df.withColumnRenamed("baseline", "prediction")


def bias_baseline(spark: SparkSession, folder: str) -> DataFrame:
    """Predict from user and business biases fitted to the ratings, without using the catalogs."""
    return baseline.bias_predictions(
        load_training_ratings(spark, folder), target_pairs(spark, folder)
    )


def co_rater_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count co-raters per business pair, keeping pairs with at least three."""
    return co_rating_sums(
        RatingMatrix.of(load_training_ratings(spark, folder).select(PAIR_KEY))
    )


def item_similarity(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the similarity and amplified weight of each business pair, where defined."""
    return similarity.compute_item_similarity(_load_deviation_matrix(spark, folder))


def approx_item_similarity(
    spark: SparkSession, folder: str, min_support: int = 10
) -> DataFrame:
    """Compute similarities, pruning some low-support pairs made expensive by very active users.

    Every returned row is exact. Where long histories dominate the cost, each business's
    ``min_support - 1`` most active raters are excluded from candidate generation and only looked
    up for candidates generated by other raters. A pair can be missed only in that case, and only
    if it has fewer than ``min_support`` co-raters, all with long histories. Lower values improve
    recall at a higher cost; 3 gives full recall.
    """
    deviations = _load_deviation_matrix(spark, folder, tile_rows=128)
    return similarity.compute_item_similarity(deviations, min_support=min_support).drop(
        "co_raters"
    )


def approx_shared_audiences(spark: SparkSession, folder: str) -> DataFrame:
    """Find business pairs with rater Jaccard similarity >= 0.3, without an all-pairs comparison."""
    return audiences.find_audience_overlaps(
        load_training_ratings(spark, folder).select(PAIR_KEY)
    )


def top_similar_businesses(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ten most similar businesses for each business."""
    return similarity.get_most_similar(item_similarity(spark, folder)).select(
        "business_id", "place", "similar_id", "co_raters", "similarity"
    )


def similarity_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Find the connected components of the graph of strongly similar businesses."""
    return clusters.similarity_clusters(item_similarity(spark, folder))


def item_cf_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Return the neighbourhood prediction and prediction path for each target pair."""
    return _predictions(spark, folder).drop("baseline")


def item_cf_skip_undefined(spark: SparkSession, folder: str) -> DataFrame:
    """Predict ratings, skipping only the neighbours with undefined similarity."""
    return _fit_model(spark, folder).predict_skipping_undefined(
        target_pairs(spark, folder)
    )


def item_cf_nearest_positive(spark: SparkSession, folder: str) -> DataFrame:
    """Predict ratings from the ten nearest neighbours with positive similarity."""
    return _fit_model(spark, folder).predict_from_nearest(target_pairs(spark, folder))


def target_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Return each target's neighbours with their weights and contributions to the prediction."""
    return _fit_model(spark, folder).explain(target_pairs(spark, folder))


def cf_path_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Report coverage and error for each prediction path, including each fallback reason."""
    train_df = load_training_rows(spark, folder)
    catalog_dfs = load_users_and_businesses(spark, folder)
    targets_df = aggregate_pair_labels(read_table(spark, folder, "target_pairs"))
    return compute_path_coverage(
        fit_predict(train_df, targets_df, *catalog_dfs, raw=True, carried=LABEL_COLUMNS)
    )


def cf_parameter_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Evaluate the neighbourhood model's error and coverage for 18 parameter combinations."""
    return run_parameter_sweep(
        load_training_ratings(spark, folder),
        read_table(spark, folder, "target_pairs"),
        *load_users_and_businesses(spark, folder),
    )


def top_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    """Recommend ten unrated businesses per user from the nearest neighbours of those they rated."""
    return recommend(_fit_model(spark, folder))
