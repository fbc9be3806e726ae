"""Feature engineering for users and businesses, including imputation of missing values."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_distinct,
    array_remove,
    array_size,
    col,
    count,
    count_if,
    expr,
    isnotnull,
    isnull,
    lit,
    map_values,
    try_divide,
    when,
)

from starcast.functions.numbers import finite_or_null, round_half_even, total
from starcast.operators.attributes import encode_flags, has_flags
from starcast.operators.checkins import valid_visits
from starcast.operators.ratings import PAIR_KEY, count_ratings

BUSINESS_NUMERIC_COLUMNS = ["business_stars", "review_count", "is_open", "peak_weekday"]
SOCIAL_NUMERIC_COLUMNS = ["friend_count", "compliment_count"]


def has_numeric_features() -> Column:
    """Check that a business has finite stars and non-null ``review_count`` and ``is_open``."""
    return (
        finite_or_null("stars").isNotNull()
        & isnotnull("review_count")
        & isnotnull("is_open")
    )


def build_business_features(
    businesses: DataFrame, peak_weekdays: DataFrame, vocabulary: Sequence[str]
) -> DataFrame:
    """Return numeric features, ``peak_weekday`` and ``flags`` for businesses that have them all.

    ``peak_weekdays`` holds each business's busiest check-in weekday.
    """
    return (
        businesses.filter(has_numeric_features() & has_flags())
        .withColumn("flags", encode_flags(vocabulary))
        .join(peak_weekdays, "business_id")
        .select(
            "business_id", "stars", "review_count", "is_open", "peak_weekday", "flags"
        )
    )


def with_social_counts(users: DataFrame) -> DataFrame:
    """Add ``friend_count`` (distinct, excluding self) and ``compliment_count`` (all types)."""
    friend_ids = array_remove(array_compact(array_distinct("friends")), col("user_id"))
    compliment_count = aggregate(
        array_compact(map_values("compliments")),
        lit(0).cast("bigint"),
        lambda acc, x: acc + x,
    )
    counts = {
        "friend_count": array_size(friend_ids).cast("bigint"),
        "compliment_count": compliment_count,
    }
    return users.withColumns(counts).fillna(0, SOCIAL_NUMERIC_COLUMNS)


def union_train_and_targets(ratings: DataFrame, targets: DataFrame) -> DataFrame:
    """Union the training and target pairs, tagging each row's source in ``dataset``."""
    training = ratings.select(lit("train").alias("dataset"), *PAIR_KEY, "stars")
    return training.union(targets.select(lit("target"), *PAIR_KEY, "stars"))


def enrich_pairs(pairs: DataFrame, users: DataFrame, features: DataFrame) -> DataFrame:
    """Left join the user's average rating and the business features onto each pair."""
    user_averages = users.select(
        "user_id", finite_or_null("average_stars").alias("user_average")
    )
    return (
        pairs.join(user_averages, "user_id", "left")
        .join(
            features.withColumnRenamed("stars", "business_stars"), "business_id", "left"
        )
        .select(*pairs.columns, "user_average", *BUSINESS_NUMERIC_COLUMNS, "flags")
    )


def compute_imputation_values(pairs: DataFrame, features: DataFrame) -> DataFrame:
    """Compute one row of fill values for missing business features from the pairs that have them.

    Stars and review count use the rounded mean; the open flag and weekday use the mode, with ties
    going to the lowest value. Pairs are pre-aggregated by business before joining the features.
    """
    id_columns = ["stars", "review_count", "rating_count"]
    totals_by_value = (
        features.join(count_ratings(pairs, "business_id"), "business_id")
        .unpivot(id_columns, ["is_open", "peak_weekday"], "of", "value")
        .groupBy("of", "value")
        .agg(
            expr("sum(rating_count) AS pairs"),
            expr("sum(stars * rating_count) AS stars"),
            expr("sum(double(review_count) * rating_count) AS review_count"),
        )
    )

    def grand_total(name: str) -> Column:
        # Each unpivoted feature covers every matched pair once, so sum only one of them.
        return total(when(col("of") == "is_open", col(name)))

    def weighted_mean(name: str, decimals: int) -> Column:
        return round_half_even(
            try_divide(grand_total(name), grand_total("pairs")), decimals
        )

    def weighted_mode(name: str) -> Column:
        return expr(f"min_by(value, (-pairs, value)) FILTER (WHERE of = '{name}')")

    return totals_by_value.agg(
        grand_total("pairs").alias("matched_pairs"),
        weighted_mean("stars", 1).alias("fill_stars"),
        weighted_mean("review_count", 0).cast("bigint").alias("fill_review_count"),
        weighted_mode("is_open").alias("fill_is_open"),
        weighted_mode("peak_weekday").alias("fill_peak_weekday"),
    )


def compute_feature_coverage(
    pairs: DataFrame, users: DataFrame, businesses: DataFrame, checkins: DataFrame
) -> DataFrame:
    """Count each ``dataset``'s pairs by the first reason their business has no features."""
    visited_businesses = (
        valid_visits(checkins).selectExpr("business_id", "true AS visited").distinct()
    )
    reason = (
        when(~has_numeric_features(), "missing_number")
        .when(isnull("visited"), "no_checkins")
        .when(~has_flags(), "no_flags")
        .otherwise("complete")
    )
    reasons = businesses.join(visited_businesses, "business_id", "left").select(
        "business_id", reason.alias("reason")
    )
    return (
        pairs.join(users.select("user_id", "average_stars"), "user_id", "left")
        .groupBy("dataset", "business_id")
        .agg(
            count("*").alias("pairs"),
            count_if(finite_or_null("average_stars").isNull()).alias("without_user"),
        )
        .join(reasons, "business_id", "left")
        .fillna("not_in_catalog", "reason")
        .groupBy("dataset", "reason")
        .agg(
            F.sum("pairs").alias("pair_count"),
            count("*").alias("business_count"),
            F.sum("without_user").alias("pairs_without_user"),
        )
    )
