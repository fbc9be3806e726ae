"""Queries that ingest delivered files and merge deliveries and events into stored tables."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, explode, map_entries, sort_array

from starcast.functions.numbers import EPSILON, is_finite
from starcast.operators.co_ratings import BUSINESS_PAIR
from starcast.operators.ratings import PAIR_KEY
from starcast.plans.deliveries import BusinessCatalog, CheckinTotals
from starcast.plans.refresh import PredictionStore, RatingStore, SimilarityStore
from starcast.queries.common import (
    target_pairs,
    load_training_ratings,
    load_users_and_businesses,
)
from starcast.session import run_concurrently
from starcast.sources import csv_files, json_files
from starcast.sources.lines import LineParser, load_deliveries, write_lines
from starcast.sources.scratch import new_scratch_path
from starcast.sources.tables import read_table


def _write_delivery_files(spark: SparkSession, folder: str, table: str) -> str:
    delivery_folder = new_scratch_path(spark, table)
    write_lines(read_table(spark, folder, table), delivery_folder)
    return delivery_folder


def _load_delivery_table(
    spark: SparkSession, folder: str, table: str, parser: LineParser
) -> DataFrame:
    delivery_folder = _write_delivery_files(spark, folder, table)
    return load_deliveries(
        spark, delivery_folder, parser, new_scratch_path(spark, "quarantine")
    )


def read_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Read valid records from delivered CSV rating files and quarantine invalid lines."""
    records = _load_delivery_table(
        spark, folder, "rating_lines", csv_files.parse_rating_lines
    )
    return records.select("file_name", *PAIR_KEY, "stars")


def read_businesses(spark: SparkSession, folder: str) -> DataFrame:
    """Read valid records from delivered business files, with attributes sorted by name."""
    records = _load_delivery_table(
        spark, folder, "business_lines", json_files.parse_business_lines
    )
    entries = sort_array(coalesce(map_entries("attributes"), array()))
    attributes = entries.cast("array<struct<name: string, value: string>>").alias(
        "attributes"
    )
    return records.select(
        "file_name", "business_id", "stars", "review_count", "is_open", attributes
    )


def read_users(spark: SparkSession, folder: str) -> DataFrame:
    """Read the user ID and average rating from each valid record in delivered user files."""
    records = _load_delivery_table(
        spark, folder, "user_lines", json_files.parse_user_lines
    )
    return records.select("file_name", "user_id", "average_stars")


def read_checkins(spark: SparkSession, folder: str) -> DataFrame:
    """Read valid records from delivered check-in files, exploded to one row per time slot."""
    records = _load_delivery_table(
        spark, folder, "checkin_lines", json_files.parse_checkin_lines
    )
    return records.select(
        "file_name", "business_id", explode("slots").alias("slot", "visits")
    )


def predictions_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """Write valid stored scores to one CSV file per predictor and read them back."""
    scores = read_table(spark, folder, "stored_scores").withColumnRenamed(
        "score", "prediction"
    )
    valid_scores = scores.filter("user_id != '' AND business_id != ''").filter(
        is_finite("prediction")
    )
    path = new_scratch_path(spark, "predictions")
    csv_files.write_predictions_by_predictor(valid_scores, path)
    return csv_files.read_predictions_by_predictor(spark, path)


def business_catalog_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert delivered business records into the stored catalog and return the result."""
    catalog = BusinessCatalog(spark, new_scratch_path(spark, "catalog"))
    _, delivery_folder = run_concurrently(
        spark,
        partial(catalog.initialize, read_table(spark, folder, "businesses")),
        partial(_write_delivery_files, spark, folder, "business_lines"),
    )
    catalog.merge(delivery_folder)
    attribute_count = "coalesce(array_size(map_keys(attributes)), 0) AS attribute_count"
    return catalog.read().selectExpr(
        "business_id",
        "stars",
        "review_count",
        "is_open",
        attribute_count,
        "outcome",
        "file_name",
    )


def checkin_totals_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Return the stored weekday totals after merging each delivered check-in file exactly once."""
    totals = CheckinTotals(spark, new_scratch_path(spark, "totals"))
    _, delivery_folder = run_concurrently(
        spark,
        partial(totals.initialize, read_table(spark, folder, "checkins")),
        partial(_write_delivery_files, spark, folder, "checkin_lines"),
    )
    totals.merge(delivery_folder)
    return totals.read()


def ratings_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the rating feed into the stored training ratings and return the result."""
    store = RatingStore(spark, new_scratch_path(spark, "store"))
    store.initialize(load_training_ratings(spark, folder))
    store.merge(read_table(spark, folder, "rating_feed"))
    return store.read().drop("rated_at")


def similarity_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Refresh stored similarities from the rating feed and return the new and previous values."""
    businesses = read_table(spark, folder, "businesses")
    store = SimilarityStore(spark, new_scratch_path(spark, "store"), businesses)
    store.initialize(load_training_ratings(spark, folder))
    previous = store.read().selectExpr(
        *BUSINESS_PAIR, "similarity AS previous_similarity"
    )
    store.refresh(read_table(spark, folder, "rating_feed"))
    return store.read().join(previous, BUSINESS_PAIR, "left")


def prediction_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Return the old and new values of neighbourhood predictions changed by the rating feed."""
    store = PredictionStore(
        spark,
        new_scratch_path(spark, "store"),
        *load_users_and_businesses(spark, folder),
    )
    store.initialize(load_training_ratings(spark, folder), target_pairs(spark, folder))
    previous = store.read().selectExpr(
        *PAIR_KEY, "prediction AS old_prediction", "path AS old_path"
    )
    store.refresh(read_table(spark, folder, "rating_feed"))
    has_changed = f"path != old_path OR abs(prediction - old_prediction) > {EPSILON}"
    return previous.join(store.read(), PAIR_KEY).filter(has_changed)
