"""Queries that run each streaming job over a stored table until all input is processed."""

from pyspark.sql import DataFrame, SparkSession

from starcast.operators.neighbourhood import NeighbourhoodModel
from starcast.operators.ratings import PAIR_KEY
from starcast.queries.common import (
    catalogs,
    load_training_ratings,
    load_training_rows,
    load_users_and_businesses,
)
from starcast.sources.lines import stream_lines, write_lines
from starcast.sources.scratch import new_scratch_path, stage
from starcast.sources.tables import read_table
from starcast.streaming.ingest import RatingIngest
from starcast.streaming.scoring import HybridScoring, NeighbourhoodScoring
from starcast.streaming.sources import replay_table
from starcast.streaming.statistics import (
    BusinessAverages,
    IncrementalCoRaterCounts,
    DailyError,
    PeakWeekdays,
)


def stream_rating_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Stream rating files from a landing folder and return per-file ingestion statistics."""
    landing_folder = new_scratch_path(spark, "landing")
    write_lines(read_table(spark, folder, "rating_lines"), landing_folder)
    job = RatingIngest(spark, new_scratch_path(spark, "stream"))
    return job.catch_up(stream_lines(spark, landing_folder))


def stream_cf_scoring(spark: SparkSession, folder: str) -> DataFrame:
    """Score streamed targets, returning one neighbourhood prediction and request count per pair."""
    train_df = load_training_rows(spark, folder)
    model = NeighbourhoodModel.fit(
        train_df, *load_users_and_businesses(spark, folder), raw=True
    )
    job = NeighbourhoodScoring(spark, new_scratch_path(spark, "stream"), model)
    return replay_table(job, folder, "target_pairs")


def stream_hybrid_scoring(spark: SparkSession, folder: str) -> DataFrame:
    """Score streamed targets with a saved model, returning one blended prediction per pair."""
    ratings = stage(load_training_ratings(spark, folder))
    job = HybridScoring.prepare(
        new_scratch_path(spark, "stream"), ratings, catalogs(spark, folder)
    )
    return replay_table(job, folder, "target_pairs")


def stream_peak_weekday(spark: SparkSession, folder: str) -> DataFrame:
    """Incrementally compute each business's busiest weekday from a stream of check-ins."""
    job = PeakWeekdays(spark, new_scratch_path(spark, "stream"))
    return replay_table(job, folder, "checkins")


def stream_business_averages(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each business's running average from the latest rating per user."""
    job = BusinessAverages(spark, new_scratch_path(spark, "stream"))
    return replay_table(job, folder, "rating_feed")


def stream_co_rater_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Return initial and updated co-rater counts for pairs that gained co-raters in the stream."""
    job = IncrementalCoRaterCounts(spark, new_scratch_path(spark, "stream"))
    job.initialize(load_training_ratings(spark, folder).select(PAIR_KEY))
    return replay_table(job, folder, "rating_feed")


def stream_daily_error(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the baseline's daily prediction error on incoming ratings."""
    job = DailyError(
        spark,
        new_scratch_path(spark, "stream"),
        *load_users_and_businesses(spark, folder)
    )
    return replay_table(job, folder, "rating_feed")
