"""Incremental refresh of stored ratings, similarities and predictions from an event feed.

All three tables share commit numbers, and the ratings are committed last. A partially completed
refresh is therefore invisible to readers, and a retry rewrites the same commit.
Replaying events that are already merged is a no-op.
"""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, explode, struct

from starcast.operators.co_ratings import BUSINESS_PAIR, RatingMatrix
from starcast.operators.feed import latest_events, unusable_events
from starcast.operators.neighbourhood import NeighbourhoodModel
from starcast.operators.numbering import Numbering, with_hashed_ids
from starcast.operators.ratings import PAIR_KEY
from starcast.operators.recount import recompute_co_rating_sums
from starcast.operators.similarity import (
    cosine_terms,
    compute_cosine_similarity,
    compute_deviations,
    compute_item_similarity,
)
from starcast.session import run_concurrently
from starcast.sources.keyed_table import KeyedTable
from starcast.sources.scratch import scratch_scope, stage
from starcast.sources.tables import SCHEMAS

# Differences from a stored value within this tolerance are float noise from summation order.
_CHANGE_TOLERANCE = 1e-13


def _pack_old_values(df: DataFrame, key_cols: list[str]) -> DataFrame:
    """Pack the non-key columns into an ``old`` struct, for comparison with newer rows in a join."""
    return df.select(*key_cols, struct(df.drop(*key_cols).columns).alias("old"))


@dataclass(frozen=True)
class RatingUpdate:
    """Pending changes to the stored ratings, derived from a feed."""

    table: KeyedTable
    commit: int
    # The rows to upsert. ``stars_changed`` is false where only the event metadata changed.
    changes: DataFrame

    @property
    def changed_ratings(self) -> DataFrame:
        """The ratings that are new or have different stars."""
        return self.changes.filter("stars_changed")

    def ratings_of(self, ids: DataFrame) -> DataFrame:
        """Return the post-update ratings for a staged table of user ids or business ids."""
        unchanged = self.table.lookup(ids, before=self.commit).join(
            self.changes, PAIR_KEY, "left_anti"
        )
        upserts = self.changes.join(ids, ids.columns, "left_semi")
        return unchanged.select(*PAIR_KEY, "stars").union(
            upserts.select(*PAIR_KEY, "stars")
        )


class RatingStore:
    """Stores one rating per pair, with its source event and ``outcome`` since the initial load."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        schema = f"{SCHEMAS['train_ratings']}, event_id bigint, rated_at timestamp_ntz, outcome string"
        self.table = KeyedTable(spark, f"{folder}/ratings", schema, PAIR_KEY)
        self.quarantine = KeyedTable(
            spark,
            f"{folder}/quarantine",
            f"{SCHEMAS['rating_feed']}, defect string",
            ["event_id"],
        )

    def initialize(self, ratings: DataFrame) -> None:
        """Write the initial ratings, one row per pair, unless already initialized."""
        self.table.initialize(
            ratings.selectExpr(
                "*",
                "CAST(NULL AS bigint) AS event_id",
                "CAST(NULL AS timestamp_ntz) AS rated_at",
                "'kept' AS outcome",
            )
        )

    def merge(self, feed: DataFrame) -> None:
        """Upsert each pair's rating from its latest event, unless a newer one is already stored."""
        with scratch_scope(self.spark):
            self.commit(self.prepare(feed))

    def prepare(self, feed: DataFrame) -> RatingUpdate:
        """Compute a feed's changes without committing them, and quarantine its invalid events."""
        commit = self.table.next_commit()
        events = stage(latest_events(feed))
        changes = (
            events.join(
                _pack_old_values(self.table.lookup(events, before=commit), PAIR_KEY),
                PAIR_KEY,
                "left",
            )
            .filter(
                "old.event_id IS NULL OR (rated_at, event_id) > (old.rated_at, old.event_id)"
            )
            .selectExpr(
                "* EXCEPT (old)",
                "if(old.outcome != 'inserted', 'updated', 'inserted') AS outcome",
                "NOT stars <=> old.stars AS stars_changed",
            )
        )
        changes, _ = run_concurrently(
            self.spark,
            partial(stage, changes),
            partial(self.quarantine.write, commit, unusable_events(feed).distinct()),
        )
        return RatingUpdate(self.table, commit, changes)

    def commit(self, update: RatingUpdate) -> None:
        """Commit a prepared update."""
        self.table.write(update.commit, update.changes)

    def read(self) -> DataFrame:
        """Return the current ratings."""
        return self.table.read()


class SimilarityStore:
    """Maintains item similarities for the stored ratings, using a fixed business catalog."""

    def __init__(self, spark: SparkSession, folder: str, businesses: DataFrame):
        self.spark = spark
        self.businesses = businesses
        self.ratings = RatingStore(spark, folder)
        schema = (
            "business_a string, business_b string, co_raters bigint, similarity double, "
            "weight double"
        )
        self.table = KeyedTable(spark, f"{folder}/similarity", schema, BUSINESS_PAIR)

    def initialize(self, ratings: DataFrame) -> None:
        """Write the initial ratings and their similarities, unless already initialized."""
        self.ratings.initialize(ratings)
        if not self.table.is_initialized():
            with scratch_scope(self.spark):
                initial_ratings = with_hashed_ids(
                    self.ratings.table.read(before=0), "user_id"
                )
                id_encoder = Numbering.of("business_id", initial_ratings)
                deviations = id_encoder.encode(
                    compute_deviations(initial_ratings, self.businesses), "business_id"
                )
                similarity = compute_item_similarity(RatingMatrix.of(deviations))
                self.table.initialize(id_encoder.decode(similarity, *BUSINESS_PAIR))

    def refresh(self, feed: DataFrame) -> None:
        """Merge a feed into the ratings and update the similarities."""
        with scratch_scope(self.spark):
            update = self.ratings.prepare(feed)
            self.follow(update)
            self.ratings.commit(update)

    def follow(self, update: RatingUpdate) -> None:
        """Recompute the similarities that an update may affect, and commit those that changed."""
        centre_ratings = partial(compute_deviations, businesses=self.businesses)
        old_ratings = update.table.read(before=update.commit).select(*PAIR_KEY, "stars")
        sums = recompute_co_rating_sums(
            update.changed_ratings,
            update.ratings_of,
            cosine_terms(),
            centre_ratings,
            earlier=old_ratings,
        )
        recomputed = stage(compute_cosine_similarity(sums))
        existing = self.table.lookup(recomputed, before=update.commit)
        within_tolerance = f"abs(similarity - old.similarity) <= {_CHANGE_TOLERANCE}"
        changes = stage(
            recomputed.join(
                _pack_old_values(existing, BUSINESS_PAIR), BUSINESS_PAIR, "left"
            )
            .filter("similarity IS NOT NULL OR old IS NOT NULL")
            .filter(f"(co_raters = old.co_raters AND {within_tolerance}) IS NOT TRUE")
            .drop("old")
        )
        self.table.write(
            update.commit,
            upserts=changes.filter("similarity IS NOT NULL"),
            deletes=changes.filter("similarity IS NULL"),
        )

    def read(self) -> DataFrame:
        """Return the similarities as of the last completed refresh."""
        return self.table.read(before=self.ratings.table.next_commit())


class PredictionStore:
    """Maintains neighbourhood predictions for fixed target pairs, matching a full recompute."""

    def __init__(
        self, spark: SparkSession, folder: str, users: DataFrame, businesses: DataFrame
    ):
        self.spark = spark
        self.users, self.businesses = users, businesses
        self.similarities = SimilarityStore(spark, folder, businesses)
        self.ratings = self.similarities.ratings
        schema = "user_id string, business_id string, prediction double, path string"
        self.table = KeyedTable(spark, f"{folder}/predictions", schema, PAIR_KEY)

    def initialize(self, ratings: DataFrame, target_pairs: DataFrame) -> None:
        """Write the initial ratings, similarities and predictions, unless already initialized."""
        self.ratings.initialize(ratings)
        if not self.table.is_initialized():
            with scratch_scope(self.spark):
                initial_ratings = self.ratings.table.read(before=0)
                model = NeighbourhoodModel.fit(
                    initial_ratings, self.users, self.businesses
                )
                self.similarities.table.initialize(model.similarity)
                self.table.initialize(model.predict(target_pairs))

    def refresh(self, feed: DataFrame) -> None:
        """Merge a feed and rescore the pairs whose user ratings or business weights changed."""
        with scratch_scope(self.spark):
            update = self.ratings.prepare(feed)
            self.similarities.follow(update)
            self._rescore(update)
            self.ratings.commit(update)

    def read(self) -> DataFrame:
        """Return the predictions as of the last completed refresh."""
        return self.table.read(before=self.ratings.table.next_commit())

    def _stale(self, update: RatingUpdate) -> DataFrame:
        similarity_changes = self.similarities.table.changes(update.commit)
        business_ids = similarity_changes.select(
            explode(array(BUSINESS_PAIR)).alias("business_id")
        )
        user_ids = update.changed_ratings.select("user_id")

        def lookup_predictions(ids: DataFrame) -> DataFrame:
            return self.table.lookup(stage(ids.distinct()), before=update.commit)

        lookups = (partial(lookup_predictions, ids) for ids in (user_ids, business_ids))
        return DataFrame.union(*run_concurrently(self.spark, *lookups)).distinct()

    def _rescore(self, update: RatingUpdate) -> None:
        stale = stage(self._stale(update))
        user_ratings = stage(
            update.ratings_of(stage(stale.select("user_id").distinct()))
        )
        similarity = stage(self.similarities.table.read(before=update.commit + 1))
        model = NeighbourhoodModel.restore(
            user_ratings, similarity, self.users, self.businesses
        )
        changes = (
            model.predict(stale)
            .join(_pack_old_values(stale, PAIR_KEY), PAIR_KEY)
            .filter(
                f"path != old.path OR abs(prediction - old.prediction) > {_CHANGE_TOLERANCE}"
            )
        )
        self.table.write(update.commit, changes)
