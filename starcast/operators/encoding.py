"""Feature vector assembly for (user, business) pairs.

Every feature depends only on the user or only on the business. Values are therefore encoded,
imputed and scaled once per id, statistics weight each id by its pair count, and the only work per
pair is two lookups and a concatenation.
"""

import json
from bisect import bisect_left
from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace
from functools import cached_property, partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    concat,
    isnull,
    lit,
    posexplode,
)

from starcast.functions.arrays import constant_array
from starcast.functions.numbers import finite_or_null
from starcast.operators.attributes import UNKNOWN_FLAG, fit_vocabulary
from starcast.operators.checkins import peak_weekdays
from starcast.operators.examples import with_bins
from starcast.operators.features import (
    BUSINESS_NUMERIC_COLUMNS,
    SOCIAL_NUMERIC_COLUMNS,
    build_business_features,
    compute_imputation_values,
    with_social_counts,
)
from starcast.operators.numbering import build_collision_free_hash
from starcast.operators.ratings import count_ratings
from starcast.operators.scaling import Scaler, exact_quartiles
from starcast.session import run_concurrently
from starcast.sources.scratch import stage


class Catalogs(NamedTuple):
    """User and business reference data, excluding ratings. Catalog ids are unique."""

    users: DataFrame
    businesses: DataFrame
    checkins: DataFrame


@dataclass(frozen=True)
class FeatureSpace:
    """Fitted encoding parameters: a few values per feature, persisted with the model."""

    vocabulary: Sequence[str]
    # Imputation value for a missing user average.
    user_mean: float | None
    # Imputation values for the ``BUSINESS_NUMERIC_COLUMNS`` of a business without features.
    business_fill: Sequence[float | None]
    social: bool = False
    scaler: Scaler | None = None

    @property
    def user_names(self) -> list[str]:
        """The names of the user features."""
        return ["user_average", *(SOCIAL_NUMERIC_COLUMNS if self.social else [])]

    @property
    def names(self) -> list[str]:
        """All feature names, in vector order."""
        return [*self.user_names, *BUSINESS_NUMERIC_COLUMNS, *self.vocabulary]

    def to_json(self) -> str:
        """Serialize the feature space to JSON that ``from_json`` restores losslessly."""
        return json.dumps(asdict(self), indent=2)

    @classmethod
    def from_json(cls, text: str) -> "FeatureSpace":
        """Deserialize the output of ``to_json``."""
        fields = json.loads(text)
        scaler = fields.pop("scaler")
        return cls(**fields, scaler=Scaler(**scaler) if scaler else None)


class EntityStats(NamedTuple):
    """The pair count (``rows``) and ``features`` of each user and business in a set of pairs."""

    users: DataFrame
    businesses: DataFrame


class _FeatureLookup(NamedTuple):
    """User or business features: ``column`` of ``table`` by ``key``, defaulting to ``fill``."""

    key: str
    column: str
    table: DataFrame
    fill: Sequence[float | None]

    def join(self, df: DataFrame) -> DataFrame:
        return df.join(self.table, self.key, "left")

    def values(self) -> Column:
        return coalesce(self.column, constant_array(self.fill, "double"))

    def tally(self, pairs: DataFrame) -> DataFrame:
        counts = self.join(count_ratings(pairs, self.key, "rows"))
        return counts.select(self.key, "rows", self.values().alias("features"))

    def bins(self, cuts: Sequence[Sequence[float]]) -> Column:
        return coalesce(self.column, lit(bytes(map(bisect_left, cuts, self.fill))))


@dataclass(frozen=True)
class FeatureEncoder:
    """Applies a feature space to a user catalog and staged ``build_business_features`` output.

    With social features enabled, users are staged with their ``SOCIAL_NUMERIC_COLUMNS``.
    """

    space: FeatureSpace
    users: DataFrame
    businesses: DataFrame

    @classmethod
    def fit(
        cls, catalogs: Catalogs, imputation_pairs: DataFrame, *, social: bool = False
    ) -> "FeatureEncoder":
        """Fit the vocabulary on the catalog and imputation values on distinct ``imputation_pairs``.

        If ``social`` is set, friend and compliment counts are included as features.
        """
        spark = imputation_pairs.sparkSession
        users, vocabulary, (user_mean,) = run_concurrently(
            spark,
            partial(_user_numeric_features, catalogs.users, social),
            partial(fit_vocabulary, catalogs.businesses),
            catalogs.users.agg(avg(finite_or_null("average_stars"))).first,
        )
        peaks = peak_weekdays(catalogs.checkins)
        features = stage(
            build_business_features(catalogs.businesses, peaks, vocabulary)
        )
        _, *fill = compute_imputation_values(imputation_pairs, features).first()
        return cls(FeatureSpace(vocabulary, user_mean, fill, social), users, features)

    @classmethod
    def restore(cls, space: FeatureSpace, catalogs: Catalogs) -> "FeatureEncoder":
        """Apply a fitted feature space to possibly newer catalogs without refitting."""
        peaks = peak_weekdays(catalogs.checkins)
        features = build_business_features(catalogs.businesses, peaks, space.vocabulary)
        return cls(
            space, _user_numeric_features(catalogs.users, space.social), stage(features)
        )

    def encode(self, pairs: DataFrame) -> DataFrame:
        """Add the ``features`` array and an ``imputed`` flag for businesses without features."""
        user, business = self._lookups
        return business.join(user.join(pairs)).select(
            *pairs.columns,
            concat(user.values(), business.values()).alias("features"),
            isnull(business.column).alias("imputed"),
        )

    def tallies(self, pairs: DataFrame) -> EntityStats:
        """Stage the unscaled ``EntityStats`` of ``pairs`` for reuse in statistics and binning."""
        jobs = (
            partial(stage, lookup.tally(pairs))
            for lookup in self.scaled_by(None)._lookups
        )
        return EntityStats(*run_concurrently(pairs.sparkSession, *jobs))

    def binned(
        self,
        pairs: DataFrame,
        cuts: Sequence[Sequence[float]],
        stats: EntityStats | None = None,
    ) -> DataFrame:
        """Add the ``bins`` that ``with_bins`` would give for encoded pairs, computed once per id.

        The join keys are id hashes, so ids that the caller drops are never shuffled.
        """
        (user, business), offset = self._lookups, len(self.space.user_names)
        stats = stats or self.tallies(pairs)
        user_hash, business_hash = run_concurrently(
            pairs.sparkSession,
            partial(build_collision_free_hash, stats.users, user.key),
            partial(build_collision_free_hash, stats.businesses, business.key),
        )
        users, businesses = map(
            with_bins, self._scaled(stats), (cuts[:offset], cuts[offset:])
        )
        users = users.select(user_hash, "bins").toDF("_user", user.column)
        businesses = businesses.select(business_hash, "bins").toDF(
            "_business", business.column
        )
        bins = concat(user.bins(cuts[:offset]), business.bins(cuts[offset:]))
        return (
            pairs.withColumns({"_user": user_hash, "_business": business_hash})
            .join(users.hint("shuffle_hash"), "_user", "left")
            .join(businesses, "_business", "left")
            .select(*pairs.columns, bins.alias("bins"))
        )

    def weighted_values(
        self, pairs: DataFrame, stats: EntityStats | None = None
    ) -> DataFrame:
        """Return the ``value`` per id and ``feature_index``, with its pair count as ``rows``."""

        def explode_features(df: DataFrame, first_feature: int) -> DataFrame:
            values = df.select("rows", posexplode("features").alias("index", "value"))
            return values.withColumn("feature_index", col("index") + first_feature)

        recomputed_stats = (lookup.tally(pairs) for lookup in self._lookups)
        users, businesses = self._scaled(stats) if stats else recomputed_stats
        return explode_features(users, 0).union(
            explode_features(businesses, len(self.space.user_names))
        )

    def quartiles(
        self, pairs: DataFrame, bins: int = 0, stats: EntityStats | None = None
    ) -> DataFrame:
        """Compute each feature's ``exact_quartiles`` over ``pairs`` without assembling vectors."""
        grouped = self.weighted_values(pairs, stats).groupBy("feature_index", "value")
        return exact_quartiles(
            grouped.agg(F.sum("rows").alias("rows")), self.space.names, bins
        )

    def without_nulls(self) -> "FeatureEncoder":
        """Return an encoder that imputes 0 where there was no data to fit an imputation value."""
        fill = [value or 0 for value in self.space.business_fill]
        space = replace(
            self.space, user_mean=self.space.user_mean or 0.0, business_fill=fill
        )
        return replace(self, space=space)

    def scaled_to(self, pairs: DataFrame) -> "FeatureEncoder":
        """Return an encoder with a robust scaler fitted on the feature quartiles of ``pairs``."""
        return self.scaled_by(
            Scaler.from_quartiles(self.scaled_by(None).quartiles(pairs))
        )

    def scaled_by(self, scaler: Scaler | None) -> "FeatureEncoder":
        """Return an encoder that uses ``scaler``, or no scaling if it is None."""
        return replace(self, space=replace(self.space, scaler=scaler))

    def _scaled(self, stats: EntityStats) -> EntityStats:
        if not (scaler := self.space.scaler):
            return stats
        values = col("features")
        offset = len(self.space.user_names)
        return EntityStats(
            stats.users.withColumn("features", scaler.scale(values)),
            stats.businesses.withColumn("features", scaler.scale(values, offset)),
        )

    @cached_property
    def _lookups(self) -> tuple[_FeatureLookup, _FeatureLookup]:
        space = self.space
        social_names = space.user_names[1:]
        average = coalesce(finite_or_null("average_stars"), lit(space.user_mean))
        user = self._lookup(
            self.users,
            "user",
            values=array(average, *social_names),
            fill=[space.user_mean] + [0] * len(social_names),
            first_feature=0,
        )
        business = self._lookup(
            self.businesses.withColumnRenamed("stars", "business_stars"),
            "business",
            values=concat(
                array(*BUSINESS_NUMERIC_COLUMNS), col("flags").cast("array<double>")
            ),
            fill=[*space.business_fill] + [UNKNOWN_FLAG] * len(space.vocabulary),
            first_feature=len(space.user_names),
        )
        return user, business

    def _lookup(
        self,
        table: DataFrame,
        entity: str,
        values: Column,
        fill: list,
        first_feature: int,
    ) -> _FeatureLookup:
        if scaler := self.space.scaler:
            values = scaler.scale(values, first_feature)
            # Scale the fill values once on the driver so they are literals in the per-pair code.
            fill = [
                scaler.scale_value(x, index)
                for index, x in enumerate(fill, first_feature)
            ]
        join_key = f"{entity}_id"
        column = f"{entity}_features"
        lookup_df = table.select(join_key, values.alias(column))
        return _FeatureLookup(join_key, column, lookup_df, fill)


def _user_numeric_features(users: DataFrame, social: bool) -> DataFrame:
    """Stage users with their social counts if ``social`` is set, otherwise return them unchanged.

    Friend lists make up most of the user catalog, so they are read and counted only once.
    """
    if not social:
        return users
    return stage(
        with_social_counts(users).select(
            "user_id", "average_stars", *SOCIAL_NUMERIC_COLUMNS
        )
    )
