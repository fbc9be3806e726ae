"""Item-based collaborative filtering.

A prediction is the baseline plus an adjustment: the weighted mean deviation of the user's ratings
of similar businesses (the neighbours) from those businesses' catalog stars.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import partial, wraps

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    collect_list,
    count_if,
    desc,
    every,
    explode,
    expr,
    greatest,
    inline,
    isnotnull,
    least,
    lit,
    map_from_entries,
    min_by,
    struct,
    try_divide,
    try_element_at,
    when,
)

from starcast.functions.numbers import clip, round_float_noise, snap_to_zero, total
from starcast.operators.baseline import STAR_RANGE, with_baseline
from starcast.operators.co_ratings import (
    BUSINESS_PAIR,
    MIN_CO_RATERS,
    TILE_ROWS,
    RatingMatrix,
)
from starcast.operators.numbering import PairNumbering
from starcast.operators.ratings import PAIR_KEY, count_ratings
from starcast.operators.similarity import (
    AMPLIFICATION,
    symmetrize_pairs,
    build_deviation_matrix,
    compute_item_similarity,
)
from starcast.operators.skew import prepare_skew_join_lookup, tiled_join, top_per_group
from starcast.session import run_concurrently
from starcast.sources.scratch import stage, stage_with_metrics

# Possible values of a prediction's ``path``. All but the last fall back to the baseline.
PREDICTION_PATHS = ("cold_user", "undefined_neighbour", "zero_weight", "neighbours")

# Above this ratio of pairs to ratings, the pairs cover most businesses and pruning saves nothing.
_PRUNING_PAIR_RATIO = 0.02


def weighted_mean_deviation(weight: Column) -> Column:
    """Aggregate the neighbours' deviations into a weighted mean, null if no weight is non-zero."""
    return try_divide(F.sum(weight * col("deviation")), F.sum(F.abs(weight)))


def adjusted_baseline(adjustment: Column) -> Column:
    """Return ``baseline`` plus the adjustment (zero if null), clipped to the star range."""
    adjusted = col("baseline") + coalesce(adjustment, lit(0.0))
    return snap_to_zero(clip(adjusted, *STAR_RANGE))


def _rename_to_neighbour_id(ratings: DataFrame) -> DataFrame:
    return ratings.withColumnRenamed("business_id", "neighbour_id")


def _get_least_rated_neighbours(ratings: DataFrame) -> DataFrame:
    """Return each user's neighbour with the fewest raters, the likeliest to lack a similarity."""
    rater_counts = stage(count_ratings(ratings, "business_id", "raters"))
    least_rated = min_by("business_id", "raters").alias("neighbour_id")
    return (
        ratings.join(rater_counts.hint("shuffle_hash"), "business_id")
        .groupBy("user_id")
        .agg(least_rated)
    )


def _with_id_encoding(method: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Wrap a model method to encode its input ids as integers and decode its output."""

    @wraps(method)
    def wrapper(
        model: "NeighbourhoodModel", pairs: DataFrame, *args, **kwargs
    ) -> DataFrame:
        if model.ids is None:
            return method(model, pairs, *args, **kwargs)
        pairs = model.ids.of_pairs(pairs)
        result = method(model.numbered, pairs.numbers, *args, **kwargs)
        if "neighbour_id" in result.columns:
            result = model.ids.businesses.decode(result, "neighbour_id")
        return pairs.decode(result)

    return wrapper


@dataclass(frozen=True)
class NeighbourhoodModel:
    """Item-based model backed by DataFrames of deviations, similarities, users and businesses.

    Methods take ``pairs``: distinct (``user_id``, ``business_id``) rows without nulls.
    """

    deviations: RatingMatrix
    weights: DataFrame
    users: DataFrame
    businesses: DataFrame
    # Id encoding of the tables above. If None, input pairs must use the same ids as the tables.
    ids: PairNumbering | None = None
    # Each user's neighbour with the fewest raters, if precomputed by ``for_serving``.
    rarest: DataFrame | None = None

    @classmethod
    def fit(
        cls,
        ratings: DataFrame,
        users: DataFrame,
        businesses: DataFrame,
        min_co_raters: int = MIN_CO_RATERS,
        amplification: float = AMPLIFICATION,
        tile_rows: int = TILE_ROWS,
        *,
        raw: bool = False,
    ) -> "NeighbourhoodModel":
        """Fit the model on ratings with one row per pair, computing each similarity once.

        If ``raw`` is set, ``aggregate_ratings`` is applied after id encoding, where it is cheaper.
        """
        ids = PairNumbering.of(ratings, users, businesses)
        ratings, users, businesses = ids.stage_with_catalogs(
            ratings, users, businesses, raw=raw
        )
        deviations = build_deviation_matrix(ratings, businesses, tile_rows)
        similarity = stage(
            compute_item_similarity(deviations, min_co_raters, amplification)
        )
        return cls(deviations, similarity, users, businesses, ids)

    @classmethod
    def restore(
        cls,
        ratings: DataFrame,
        similarity: DataFrame,
        users: DataFrame,
        businesses: DataFrame,
    ) -> "NeighbourhoodModel":
        """Build a model from precomputed similarities for the users in ``ratings``.

        Callers should stage both ``ratings`` and ``similarity``.
        """
        business_ids = similarity.select(
            explode(array(BUSINESS_PAIR)).alias("business_id")
        )
        ids = PairNumbering.of(ratings, users, businesses, business_ids)
        ratings, users, businesses = ids.stage_with_catalogs(ratings, users, businesses)
        similarity = stage(ids.businesses.encode(similarity, *BUSINESS_PAIR))
        return cls(
            build_deviation_matrix(ratings, businesses),
            similarity,
            users,
            businesses,
            ids,
        )

    def for_serving(self) -> "NeighbourhoodModel":
        """Return a copy with the least-rated neighbours staged for reuse by ``predict`` calls."""
        return replace(
            self, rarest=stage(_get_least_rated_neighbours(self.deviations.ratings))
        )

    @property
    def numbered(self) -> "NeighbourhoodModel":
        """A copy of the model that accepts and returns encoded ids."""
        return replace(self, ids=None)

    @property
    def similarity(self) -> DataFrame:
        """The similarity table, with ids decoded if the model has an id encoding."""
        if self.ids is None:
            return self.weights
        return self.ids.businesses.decode(self.weights, *BUSINESS_PAIR)

    @_with_id_encoding
    def predict(self, pairs: DataFrame) -> DataFrame:
        """Return the ``prediction``, ``path`` and ``baseline`` for each pair.

        A pair falls back to the baseline if any neighbour lacks a similarity. The neighbour with
        the fewest raters is checked first, and the full history is joined only if it passes.
        """
        prechecked = stage(self._probed(pairs))
        needs_full_history = expr("has_history AND NOT is_undefined")
        summary = (
            self.neighbours(prechecked.filter(needs_full_history).select(PAIR_KEY))
            .groupBy(PAIR_KEY)
            .agg(
                bool_or("has_history").alias("has_history"),
                bool_or("is_undefined").alias("is_undefined"),
                weighted_mean_deviation(col("weight")).alias("adjustment"),
            )
            .unionByName(
                prechecked.filter(~needs_full_history), allowMissingColumns=True
            )
        )
        cold_user, undefined_neighbour, zero_weight, neighbours = PREDICTION_PATHS
        path = (
            when(~col("has_history"), cold_user)
            .when(col("is_undefined"), undefined_neighbour)
            .when(col("adjustment").isNull(), zero_weight)
            .otherwise(neighbours)
        )
        prediction = adjusted_baseline(when(~col("is_undefined"), col("adjustment")))
        return self._with_baseline(summary).select(
            *PAIR_KEY, prediction.alias("prediction"), path.alias("path"), "baseline"
        )

    @_with_id_encoding
    def predict_skipping_undefined(self, pairs: DataFrame) -> DataFrame:
        """Predict from the neighbours with a non-zero weight, and report how many were used."""
        return self._predict_from(
            self.neighbours(pairs).filter("weight != 0 OR NOT has_history")
        )

    @_with_id_encoding
    def predict_from_nearest(self, pairs: DataFrame, count: int = 10) -> DataFrame:
        """Predict from the top ``count`` most similar neighbours with a positive weight."""
        # The placeholder row sorts last and ensures that pairs without neighbours are retained.
        candidates = self.neighbours(pairs).filter("weight > 0 OR NOT has_history")
        order_by = [
            round_float_noise("similarity").desc(),
            desc("co_raters"),
            "neighbour_id",
        ]
        return self._predict_from(top_per_group(candidates, PAIR_KEY, order_by, count))

    def explain(self, pairs: DataFrame) -> DataFrame:
        """Return every neighbour of each pair with its ``contribution`` to the adjustment."""
        encoded_pairs = self.ids and self.ids.of_pairs(pairs)
        pairs = encoded_pairs.numbers if encoded_pairs else pairs.select(PAIR_KEY)
        long_histories = self.deviations.long

        def decode_ids(df: DataFrame) -> DataFrame:
            return encoded_pairs.decode(df) if encoded_pairs else df

        neighbours = self._unfolded(decode_ids(self._with_weight_maps(pairs)))
        if long_histories is not None:
            # Collecting a long history would put it in one task, so aggregate and join back.
            long_pairs = stage(pairs.join(long_histories.users, "user_id", "left_semi"))
            other_ratings = self._beside_long_histories(long_pairs).filter(
                "neighbour_id != business_id"
            )
            long_neighbours = stage(
                self._with_neighbour_ids(self._with_similarity(other_ratings))
            )
            weight_totals = long_neighbours.groupBy(PAIR_KEY).agg(
                every(isnotnull("weight")).alias("is_complete"),
                F.sum(F.abs("weight")).alias("weights"),
            )
            neighbours = neighbours.union(
                decode_ids(long_neighbours.join(stage(weight_totals), PAIR_KEY)).select(
                    neighbours.columns
                )
            )
        contribution = expr(
            "if(is_complete, try_divide(weight * deviation, weights), NULL)"
        )
        return neighbours.select(
            *PAIR_KEY,
            "neighbour_id",
            "deviation",
            "weight",
            contribution.alias("contribution"),
        )

    @_with_id_encoding
    def neighbours(self, pairs: DataFrame) -> DataFrame:
        """Return neighbour rows that a single aggregation by pair turns into predictions.

        Every neighbour with a similarity has a row with its ``deviation``, ``co_raters``,
        ``similarity`` and ``weight``. If any neighbour lacks a similarity, at least one row has
        ``is_undefined`` set. Each pair also gets a placeholder row, the only one with
        ``has_history`` false, so that no pair is dropped.
        """
        pairs = pairs.select(PAIR_KEY)
        neighbours = self._with_similarity(self._beside_short_histories(pairs))
        if self.deviations.long is not None:
            neighbours = neighbours.unionByName(
                self._of_long_histories(pairs), allowMissingColumns=True
            )
        is_undefined = expr("weight IS NULL AND NOT neighbour_id <=> business_id")
        neighbours = neighbours.withColumns(
            {"has_history": lit(True), "is_undefined": is_undefined}
        )
        placeholders = pairs.withColumns(
            {"has_history": lit(False), "is_undefined": lit(False)}
        )
        return neighbours.unionByName(placeholders, allowMissingColumns=True)

    def _with_weight_maps(self, pairs: DataFrame) -> DataFrame:
        """Add the ``weight_of`` map of short-history neighbours and its absolute sum, ``weights``."""
        neighbours = self._with_similarity(self._beside_short_histories(pairs))
        entries = collect_list(struct("neighbour_id", "weight"))
        weight_maps = (
            neighbours.filter("weight IS NOT NULL")
            .repartition(*PAIR_KEY)
            .groupBy(PAIR_KEY)
            .agg(
                map_from_entries(entries).alias("weight_of"),
                F.sum(F.abs("weight")).alias("weights"),
            )
        )
        key_aliases = ["user_id AS user", "business_id AS business"]
        return pairs.join(weight_maps, PAIR_KEY, "left").selectExpr("*", *key_aliases)

    def _unfolded(self, pairs: DataFrame) -> DataFrame:
        """Return one row per short-history neighbour, exploding last to avoid shuffling them."""
        ratings = self.deviations.short_ratings.selectExpr(
            "user_id AS user",
            "business_id AS key",
            "business_id AS neighbour_id",
            "deviation",
        )
        history = collect_list(struct("key", "neighbour_id", "deviation")).alias(
            "history"
        )
        histories = (
            self._with_neighbour_ids(ratings)
            .repartition("user")
            .groupBy("user")
            .agg(history)
        )
        is_complete = expr(
            "size(array_remove(history.key, business)) = size(weight_of)"
        )
        return (
            pairs.join(histories, "user")
            .withColumn("is_complete", is_complete)
            .select("*", inline("history"))
            .filter("key != business")
            .withColumn("weight", try_element_at("weight_of", "key"))
            .select(
                *PAIR_KEY,
                "neighbour_id",
                "deviation",
                "weight",
                "is_complete",
                "weights",
            )
        )

    def _with_neighbour_ids(self, df: DataFrame) -> DataFrame:
        return self.ids.businesses.decode(df, "neighbour_id") if self.ids else df

    def _probed(self, pairs: DataFrame) -> DataFrame:
        """Add ``has_history`` and ``is_undefined``, checking only the least-rated neighbour."""
        least_rated = (
            _get_least_rated_neighbours(self.deviations.ratings)
            if self.rarest is None
            else self.rarest
        )
        return self._with_similarity(
            pairs.select(PAIR_KEY).join(least_rated, "user_id", "left")
        ).selectExpr(
            *PAIR_KEY,
            "neighbour_id IS NOT NULL AS has_history",
            "(weight IS NULL AND neighbour_id != business_id) IS TRUE AS is_undefined",
        )

    def _of_long_histories(self, pairs: DataFrame) -> DataFrame:
        """Join long histories in full, unless the output would have more rows than the ratings."""
        long_pairs, metrics = stage_with_metrics(
            pairs.join(self.deviations.long.users, "user_id"),
            rows=total(col("history_size").cast("double")),
        )
        if metrics["rows"] > self.deviations.size:
            return self._from_shorter_side(long_pairs)
        return self._with_similarity(
            self._beside_long_histories(long_pairs.select(PAIR_KEY))
        )

    def _from_shorter_side(self, pairs: DataFrame) -> DataFrame:
        """Limit join fan-out for users with both many ratings and many targets.

        If the business has fewer similarities than the user has other ratings, the pair is
        joined to the similarities first instead of the user's history.
        """
        long_histories = self.deviations.long
        tile_rows = self.deviations.tile_rows
        target_businesses = prepare_skew_join_lookup(
            pairs.select("business_id").distinct()
        )
        similarities = symmetrize_pairs(self.similarity, "neighbour_id")
        similarities = stage(
            similarities.join(target_businesses, "business_id", "left_semi")
        )
        similarity_counts = stage(
            similarities.groupBy("business_id").agg(F.count("*").alias("similar_count"))
        )
        pairs = pairs.join(similarity_counts, "business_id", "left")
        has_fewer_similarities = expr("history_size - 1 > coalesce(similar_count, 0)")
        similarity_first_pairs = pairs.filter(has_fewer_similarities).select(PAIR_KEY)
        history_first_pairs = pairs.filter(~has_fewer_similarities).select(PAIR_KEY)
        row_ids = ["user_id", "neighbour_id"]
        candidates = tiled_join(
            similarity_first_pairs, similarities, "business_id", row_ids, tile_rows
        )
        return (
            self._with_similarity(
                self._beside_long_histories(history_first_pairs)
            ).unionByName(
                candidates.join(
                    _rename_to_neighbour_id(long_histories.ratings),
                    ["user_id", "neighbour_id"],
                )
            )
            # One key-only row per pair represents its neighbours that lack a similarity.
            .unionByName(similarity_first_pairs, allowMissingColumns=True)
        )

    def _beside_short_histories(self, pairs: DataFrame) -> DataFrame:
        return pairs.join(
            _rename_to_neighbour_id(self.deviations.short_ratings), "user_id"
        )

    def _beside_long_histories(self, pairs: DataFrame) -> DataFrame:
        history = _rename_to_neighbour_id(self.deviations.long.ratings)
        tile_rows = self.deviations.tile_rows
        return tiled_join(
            pairs, history, "user_id", ["business_id", "neighbour_id"], tile_rows
        )

    def _with_similarity(self, df: DataFrame) -> DataFrame:
        id_columns = ("business_id", "neighbour_id")
        keyed = df.withColumns(
            {"business_a": least(*id_columns), "business_b": greatest(*id_columns)}
        )
        return keyed.join(self.weights, BUSINESS_PAIR, "left").drop(*BUSINESS_PAIR)

    def _with_baseline(self, df: DataFrame) -> DataFrame:
        return with_baseline(df, self.users, self.businesses)

    def _predict_from(self, neighbours: DataFrame) -> DataFrame:
        summary = neighbours.groupBy(PAIR_KEY).agg(
            count_if(col("weight") != 0).alias("neighbours_used"),
            weighted_mean_deviation(col("weight")).alias("adjustment"),
        )
        return self._with_baseline(summary).select(
            *PAIR_KEY,
            "neighbours_used",
            adjusted_baseline(col("adjustment")).alias("prediction"),
        )


def fit_predict(
    ratings: DataFrame,
    pairs: DataFrame,
    users: DataFrame,
    businesses: DataFrame,
    *,
    raw: bool = False,
    carried: Sequence[str] = (),
) -> DataFrame:
    """Fit a temporary model and run ``NeighbourhoodModel.predict`` on one set of pairs.

    If there are few pairs relative to ratings, only their businesses' similarities are computed.
    The ratings are read more than once, so stage them if they are expensive to compute. For
    ``raw``, see ``NeighbourhoodModel.fit``. The ``carried`` columns of the pairs are passed through
    to the output, which saves the caller a join on the ids.
    """
    ids = PairNumbering.of(ratings, users, businesses)
    (ratings, users, businesses), pairs = run_concurrently(
        ratings.sparkSession,
        partial(ids.stage_with_catalogs, ratings, users, businesses, raw=raw),
        partial(ids.of_pairs, pairs, carried),
    )
    deviations = build_deviation_matrix(ratings, businesses)
    target_businesses = None
    if pairs.numbers.count() < deviations.size * _PRUNING_PAIR_RATIO:
        target_businesses = stage(pairs.numbers.select("business_id").distinct())
    similarity = stage(compute_item_similarity(deviations, involving=target_businesses))
    model = NeighbourhoodModel(deviations, similarity, users, businesses)
    return pairs.decode(model.predict(pairs.numbers))
