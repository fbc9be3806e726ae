"""Input loaders shared by most queries."""

from pyspark.sql import DataFrame, SparkSession

from starcast.operators.encoding import Catalogs
from starcast.operators.ratings import (
    get_distinct_pairs,
    aggregate_ratings,
    filter_valid_ratings,
)
from starcast.sources.tables import read_table, read_tables


def load_training_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Load the valid training ratings, aggregated to one row per pair."""
    return aggregate_ratings(read_table(spark, folder, "train_ratings"))


def load_training_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Load the valid training rows, including duplicate pairs."""
    return filter_valid_ratings(read_table(spark, folder, "train_ratings"))


def target_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Load the distinct pairs to predict, without their stars."""
    return get_distinct_pairs(read_table(spark, folder, "target_pairs"))


def load_users_and_businesses(spark: SparkSession, folder: str) -> list[DataFrame]:
    """Load the user and business catalogs."""
    return read_tables(spark, folder, "user_profiles", "businesses")


def catalogs(spark: SparkSession, folder: str) -> Catalogs:
    """Load the user catalog, business catalog and check-ins."""
    return Catalogs(
        *read_tables(spark, folder, "user_profiles", "businesses", "checkins")
    )


def load_scores_and_targets(spark: SparkSession, folder: str) -> list[DataFrame]:
    """Load the stored scores and target rows, including duplicates."""
    return read_tables(spark, folder, "stored_scores", "target_pairs")
