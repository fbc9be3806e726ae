"""Find businesses with similar sets of raters without comparing every pair.

This is a set-similarity join with a prefix filter (Bayardo, Ma and Srikant, "Scaling Up All Pairs
Similarity Search", 2007). A business must share a minimum number of raters to qualify, so fewer
than that can safely be withheld from candidate generation. The most active raters are withheld,
since they generate most of the pairs. The filter is lossless: no qualifying pair is missed.
"""

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, lit

from starcast.operators.co_ratings import (
    BUSINESS_PAIR,
    MIN_CO_RATERS,
    TILE_ROWS,
    RatingMatrix,
    alias_for_side,
    co_rating_sums,
)
from starcast.operators.ratings import PAIR_KEY, count_ratings
from starcast.operators.skew import tiled_join
from starcast.sources.scratch import stage


def find_audience_overlaps(
    pairs: DataFrame,
    min_overlap: Fraction = Fraction(3, 10),
    min_co_raters: int = MIN_CO_RATERS,
) -> DataFrame:
    """Find business pairs whose ``co_raters`` give an ``overlap`` of at least ``min_overlap``.

    The overlap is the Jaccard similarity of the two rater sets. ``pairs`` must be distinct.
    """
    pairs = stage(pairs)
    ratings = pairs.join(stage(count_ratings(pairs, "user_id", "activity")), "user_id")
    cutoffs = stage(_compute_activity_cutoffs(ratings, min_overlap, min_co_raters))
    ratings = stage(
        ratings.join(cutoffs, "business_id").selectExpr(
            *PAIR_KEY, "raters", "activity > cutoff AS is_withheld"
        )
    )
    prefix_matrix = RatingMatrix.of_staged(
        ratings.filter("NOT is_withheld").drop("is_withheld")
    )
    numerator, denominator = min_overlap.as_integer_ratio()
    # Rater sets of very different sizes cannot reach the threshold, even if one contains the other.
    size_filter = f"least(raters_a, raters_b) * {denominator} >= greatest(raters_a, raters_b) * {numerator}"

    # Any co-rater missed by the prefix join was withheld by the business with the lower cutoff.
    prefix_matches = (
        co_rating_sums(prefix_matrix, min_co_raters=1, where=size_filter)
        .join(alias_for_side(cutoffs, "a"), "business_a")
        .join(alias_for_side(cutoffs, "b"), "business_b")
        .withColumn("by_a", expr("cutoff_a <= cutoff_b"))
        .selectExpr(
            *BUSINESS_PAIR,
            "raters_a + raters_b AS raters",
            "co_raters",
            "if(by_a, business_a, business_b) AS business_id",
            "if(by_a, business_b, business_a) AS other_id",
            "least(co_raters + if(by_a, withheld_a, withheld_b), raters_a, raters_b) AS at_most",
        )
    )

    def meets_thresholds(count_col: str) -> str:
        return f"{count_col} >= {min_co_raters} AND {count_col} * {denominator} >= (raters - {count_col}) * {numerator}"

    candidates = stage(prefix_matches.filter(meets_thresholds("at_most")))
    withheld_ratings = ratings.filter("is_withheld").select(PAIR_KEY)
    withheld_matches = (
        tiled_join(
            candidates,
            withheld_ratings,
            "business_id",
            ["other_id", "user_id"],
            TILE_ROWS,
        )
        .join(
            pairs.withColumnRenamed("business_id", "other_id"), ["user_id", "other_id"]
        )
        .withColumn("co_raters", lit(1))
    )
    return (
        candidates.union(withheld_matches.select(candidates.columns))
        .groupBy(*BUSINESS_PAIR, "raters")
        .agg(F.sum("co_raters").alias("co_raters"))
        .filter(meets_thresholds("co_raters"))
        .selectExpr(
            *BUSINESS_PAIR, "co_raters", "co_raters / (raters - co_raters) AS overlap"
        )
    )


def _compute_activity_cutoffs(
    ratings: DataFrame, min_overlap: Fraction, min_co_raters: int
) -> DataFrame:
    """Compute each business's ``raters`` count, activity ``cutoff`` and count ``withheld`` above it.

    Businesses with too few raters to qualify are dropped, excluding them from candidate generation.
    The window runs over a business's distinct activity levels, which are few even for a hot key.
    """
    numerator, denominator = min_overlap.as_integer_ratio()
    business_window = Window.partitionBy("business_id")
    more_active_count = F.sum("count").over(
        business_window.orderBy(desc("activity"))
    ) - col("count")
    return (
        ratings.groupBy("business_id", "activity")
        .count()
        .withColumns(
            {
                "raters": F.sum("count").over(business_window),
                "more_active": more_active_count,
            }
        )
        .filter(f"raters >= {min_co_raters}")
        .filter(
            f"more_active < {min_co_raters} OR more_active * {denominator} < raters * {numerator}"
        )
        .groupBy("business_id", "raters")
        .agg(F.min("activity").alias("cutoff"), F.max("more_active").alias("withheld"))
    )
