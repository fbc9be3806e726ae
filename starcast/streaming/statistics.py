"""Streaming aggregations over check-ins and rating events.

Late events must always be processed, so none of these jobs sets a watermark.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, expr, lit, struct, to_date

from starcast.functions.numbers import round_float_noise, weighted_mean
from starcast.operators.baseline import with_baseline
from starcast.operators.checkins import peak_weekdays
from starcast.operators.co_ratings import BUSINESS_PAIR
from starcast.operators.feed import latest_events, usable_events
from starcast.operators.ratings import PAIR_KEY, filter_valid_ratings
from starcast.operators.recount import recompute_co_rating_sums
from starcast.sources.tables import SCHEMAS
from starcast.streaming.job import StreamJob


class PeakWeekdays(StreamJob):
    """Maintains each business's busiest weekday. State holds seven weekday totals per business."""

    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        schema = "business_id string, peak_weekday int, peak_total bigint, total bigint"
        self.peaks = self._table("peaks", schema, ["business_id"])

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return peak_weekdays(stream_df)

    def apply(self, batch_df: DataFrame, commit_id: int) -> None:
        self.peaks.write(commit_id, batch_df)

    def read(self) -> DataFrame:
        return self.peaks.read()


class BusinessAverages(StreamJob):
    """Maintains each business's rating count and mean, using the latest rating per user.

    State holds the latest event per pair, and a table stores rating counts by business and star
    value. Each micro-batch decrements the counts for superseded ratings and increments them for
    new ones, so it reads no other ratings and updates do not accumulate floating-point error.
    """

    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.ratings = self._table("ratings", SCHEMAS["train_ratings"], PAIR_KEY)
        schema = "stars double, business_id string, ratings bigint"
        self.tallies = self._table("tallies", schema, ["stars", "business_id"])
        schema = "business_id string, rating_count bigint, mean_stars double"
        self.averages = self._table("averages", schema, ["business_id"])

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return latest_events(stream_df)

    def apply(self, batch_df: DataFrame, commit_id: int) -> None:
        self.ratings.write(commit_id, batch_df)
        new_df = self.ratings.changes(commit_id)
        key = self.tallies.key
        counts_df = (
            new_df.select(*key, lit(1).alias("ratings"))
            .union(self.ratings.lookup(new_df, before=commit_id).select(*key, lit(-1)))
            .union(
                self.tallies.lookup(
                    new_df.select("business_id").distinct(), before=commit_id
                )
            )
        )
        self.tallies.write(
            commit_id, counts_df.groupBy(key).agg(F.sum("ratings").alias("ratings"))
        )
        averages_df = (
            self.tallies.changes(commit_id)
            .groupBy("business_id")
            .agg(
                F.sum("ratings").alias("rating_count"),
                weighted_mean("stars", "ratings").alias("mean_stars"),
            )
        )
        self.averages.write(commit_id, averages_df)

    def read(self) -> DataFrame:
        return self.averages.read()


class DailyError(StreamJob):
    """Maintains the baseline's prediction error on rating events, aggregated by event date.

    State holds event IDs for deduplication. A late event updates the totals for its event date.
    """

    SUMS = ["n", "squared_error", "within_one_star"]

    def __init__(
        self, spark: SparkSession, folder: str, users: DataFrame, businesses: DataFrame
    ):
        super().__init__(spark, folder)
        self.users, self.businesses = users, businesses
        schema = "rated_on date, n bigint, squared_error double, within_one_star bigint"
        self.days = self._table("days", schema, ["rated_on"])

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return usable_events(stream_df).dropDuplicates(["event_id"])

    def apply(self, batch_df: DataFrame, commit_id: int) -> None:
        abs_error = expr("abs(baseline - stars)")
        delta_df = (
            with_baseline(self._settled(batch_df), self.users, self.businesses)
            .groupBy(to_date("rated_at").alias("rated_on"))
            .agg(
                count("*").alias("n"),
                F.sum(abs_error * abs_error).alias("squared_error"),
                count_if(round_float_noise(abs_error) <= 1).alias("within_one_star"),
            )
        )
        old_df = self.days.read(before=commit_id).select(
            "rated_on", struct(self.SUMS).alias("old")
        )
        sum_exprs = [
            f"{name} + coalesce(old.{name}, 0) AS {name}" for name in self.SUMS
        ]
        updated_df = delta_df.join(old_df, "rated_on", "left").selectExpr(
            "rated_on", *sum_exprs
        )
        self.days.write(commit_id, updated_df)

    def read(self) -> DataFrame:
        rmse_expr = "sqrt(squared_error / n) AS rmse"
        return self.days.read().selectExpr(
            "rated_on", "n", rmse_expr, "within_one_star"
        )


class IncrementalCoRaterCounts(StreamJob):
    """Maintains the co-rater counts that the feed has increased relative to the training ratings.

    Business pairs below the co-rater threshold far outnumber the rest, so they are not stored.
    Instead, each micro-batch recomputes the counts for the pairs affected by its new ratings.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        # ``batch`` is the ID of the commit that inserted the pair; null for training ratings.
        schema = "user_id string, business_id string, batch bigint"
        self.rated = self._table("rated", schema, PAIR_KEY, insert_only=True)
        schema = "business_a string, business_b string, previous_co_raters bigint, co_raters bigint"
        self.counts = self._table("counts", schema, BUSINESS_PAIR)

    def initialize(self, pairs_df: DataFrame) -> None:
        """Seed the ``rated`` table with the distinct training pairs, unless already seeded."""
        self.rated.initialize(pairs_df.withColumn("batch", lit(None).cast("bigint")))

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return filter_valid_ratings(stream_df).select(PAIR_KEY)

    def apply(self, batch_df: DataFrame, commit_id: int) -> None:
        pairs_df = self._settled(batch_df)
        unseen_df = pairs_df.distinct().join(
            self.rated.lookup(pairs_df, commit_id), PAIR_KEY, "left_anti"
        )
        self.rated.write(
            commit_id, unseen_df.withColumn("batch", lit(commit_id).cast("bigint"))
        )
        terms = {
            "previous_co_raters": expr("int(batch_a IS NULL AND batch_b IS NULL)"),
            "gained": expr(f"int(greatest(batch_a, batch_b) = {commit_id})"),
        }
        lookup = partial(self.rated.lookup, before=commit_id + 1)
        new_df = self.rated.changes(commit_id)
        old_df = self.rated.read(before=commit_id)
        counts_df = recompute_co_rating_sums(
            new_df, lookup, terms, earlier=old_df, only_new=True
        )
        self.counts.write(commit_id, counts_df.filter("gained > 0"))

    def read(self) -> DataFrame:
        return self.counts.read()
