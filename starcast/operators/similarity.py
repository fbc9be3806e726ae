"""Item-item cosine similarity between businesses, computed over the users who rated both."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, desc, expr, inline, struct

from starcast.functions.numbers import round_float_noise, signed_power, snap_to_zero
from starcast.operators.baseline import with_business_average
from starcast.operators.co_ratings import (
    BUSINESS_PAIR,
    MIN_CO_RATERS,
    TILE_ROWS,
    RatingMatrix,
    co_rating_sums,
)
from starcast.operators.ratings import PAIR_KEY
from starcast.operators.skew import top_per_group

# Weights are similarities raised to this power, which favours strong similarities over weak ones.
AMPLIFICATION = 1.5


def compute_deviations(ratings: DataFrame, businesses: DataFrame) -> DataFrame:
    """Compute each rating's ``deviation`` from the business's average stars in the catalog."""
    with_averages = with_business_average(ratings, businesses)
    return with_averages.selectExpr(*PAIR_KEY, "stars - business_average AS deviation")


def build_deviation_matrix(
    ratings: DataFrame, businesses: DataFrame, tile_rows: int = TILE_ROWS
) -> RatingMatrix:
    """Build a staged matrix of rating deviations. ``ratings`` must have one row per pair."""
    return RatingMatrix.of(compute_deviations(ratings, businesses), tile_rows)


def compute_item_similarity(
    deviations: RatingMatrix,
    min_co_raters: int = MIN_CO_RATERS,
    amplification: float = AMPLIFICATION,
    *,
    involving: DataFrame | None = None,
    min_support: int = 0,
) -> DataFrame:
    """Compute each business pair's cosine similarity and ``weight`` from co-rater deviations.

    A pair is omitted if it has too few co-raters, or if all of them gave one business exactly
    its catalog stars (a zero norm). See ``co_rating_sums`` for ``involving`` and ``min_support``.
    """
    sums = co_rating_sums(
        deviations,
        cosine_terms(),
        min_co_raters,
        involving=involving,
        min_support=min_support,
    )
    return compute_cosine_similarity(sums, amplification).filter(
        "similarity IS NOT NULL"
    )


def cosine_terms() -> dict[str, Column]:
    """Return the dot product and squared norm terms to sum over a business pair's co-raters."""
    a, b = col("deviation_a"), col("deviation_b")
    return {"products": a * b, "squares_a": a * a, "squares_b": b * b}


def compute_cosine_similarity(
    sums: DataFrame, amplification: float = AMPLIFICATION
) -> DataFrame:
    """Compute ``similarity`` and ``weight`` from summed ``cosine_terms``; null for a zero norm."""
    similarity = snap_to_zero(expr("try_divide(products, sqrt(squares_a * squares_b))"))
    return sums.select(
        *BUSINESS_PAIR, "co_raters", similarity.alias("similarity")
    ).withColumn("weight", signed_power("similarity", amplification))


def symmetrize_pairs(pairs: DataFrame, other_col: str) -> DataFrame:
    """Emit each business pair in both directions, as ``business_id`` and ``other_col``."""
    directions = array(
        struct(
            col("business_a").alias("business_id"), col("business_b").alias(other_col)
        ),
        struct(
            col("business_b").alias("business_id"), col("business_a").alias(other_col)
        ),
    )
    return pairs.select(inline(directions), "*").drop(*BUSINESS_PAIR)


def get_most_similar(similarity: DataFrame, k: int = 10) -> DataFrame:
    """Return each business's top ``k`` neighbours with positive similarity, ranked in ``place``."""
    return top_per_group(
        symmetrize_pairs(similarity.filter("similarity > 0"), "similar_id"),
        ["business_id"],
        [round_float_noise("similarity").desc(), desc("co_raters"), "similar_id"],
        k,
    )
