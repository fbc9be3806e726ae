"""Top-N recommendations of businesses that a user has not rated but is likely to rate highly."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    desc,
    inline,
    isnull,
    lit,
    struct,
)

from starcast.functions.numbers import round_float_noise
from starcast.operators.baseline import (
    baseline_score,
    with_business_average,
    with_user_average,
)
from starcast.operators.neighbourhood import NeighbourhoodModel, weighted_mean_deviation
from starcast.operators.ratings import PAIR_KEY
from starcast.operators.similarity import get_most_similar
from starcast.operators.skew import top_per_group
from starcast.sources.scratch import stage

_CANDIDATE_COLUMNS = ["business_id", "weight", "business_average"]


def recommend(
    model: NeighbourhoodModel, top_n: int = 10, max_similar: int = 10
) -> DataFrame:
    """Return each user's ``top_n`` unrated businesses, with ``place``, ``support`` and ``score``.

    Each rating generates the ``max_similar`` most similar businesses as candidates, so the cost
    scales with the number of ratings rather than users times businesses. The score is the baseline
    plus the weighted mean deviation of the supporting ratings, unclipped.
    """
    if model.ids is not None:
        return model.ids.decode(recommend(model.numbered, top_n, max_similar))
    candidate_lists = stage(_build_candidate_lists(model, max_similar))

    def with_candidates(ratings: DataFrame) -> DataFrame:
        return with_user_average(ratings, model.users).join(
            candidate_lists, "business_id", "left"
        )

    # Repartition short histories by user before exploding, so candidate rows are never shuffled.
    recommendations = _select_top_candidates(
        with_candidates(model.deviations.short_ratings).repartition("user_id"), top_n
    )
    if model.deviations.long is None:
        return recommendations
    return recommendations.union(
        _select_top_candidates(
            stage(with_candidates(model.deviations.long.ratings)), top_n
        )
    )


def _build_candidate_lists(model: NeighbourhoodModel, max_similar: int) -> DataFrame:
    """Collect up to ``max_similar`` candidates per business, with the columns needed for scoring.

    Candidates are stored as a struct of arrays, which is far smaller to shuffle than an array of
    structs.
    """
    most_similar = get_most_similar(model.similarity, max_similar).selectExpr(
        "business_id AS rated_id", "similar_id AS business_id", "weight"
    )
    array_columns = [col("entries")[name].alias(name) for name in _CANDIDATE_COLUMNS]
    return (
        with_business_average(most_similar, model.businesses)
        .groupBy(col("rated_id").alias("business_id"))
        .agg(collect_list(struct(_CANDIDATE_COLUMNS)).alias("entries"))
        .select("business_id", struct(array_columns).alias("supported"))
    )


def _select_top_candidates(ratings: DataFrame, top_n: int) -> DataFrame:
    # Add the rated business to its own list with a null weight, to exclude it without an anti join.
    null_double = lit(None).cast("double")
    rated_entry = struct(
        "business_id",
        null_double.alias("weight"),
        null_double.alias("business_average"),
    )
    candidate_entries = arrays_zip(
        *(col("supported")[name].alias(name) for name in _CANDIDATE_COLUMNS)
    )
    entries = concat(array(rated_entry), coalesce(candidate_entries, array()))
    candidates = (
        ratings.select("user_id", "user_average", "deviation", inline(entries))
        .groupBy(PAIR_KEY)
        .agg(
            bool_or(isnull("weight")).alias("is_rated"),
            count("*").alias("support"),
            (F.max(baseline_score()) + weighted_mean_deviation(col("weight"))).alias(
                "score"
            ),
        )
        .filter("NOT is_rated")
    )
    order_by = [round_float_noise("score").desc(), desc("support"), "business_id"]
    top_candidates = top_per_group(candidates, ["user_id"], order_by, top_n)
    return top_candidates.select("user_id", "place", "business_id", "support", "score")
