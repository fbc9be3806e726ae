"""Metrics that evaluate predictions against actual star ratings.

``scores`` has columns (``predictor``, ``user_id``, ``business_id``, ``score``) and ``targets`` has
columns (``user_id``, ``business_id``, ``stars``). Either may contain duplicate pairs, in which case
each score row matches every target row for that pair. Duplicate rows are counted before the join
and applied as weights to avoid row explosion.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    desc,
    explode,
    expr,
    get,
    greatest,
    isnotnull,
    lit,
    posexplode,
    try_divide,
    when,
)

from starcast.functions.arrays import named_map
from starcast.functions.buckets import (
    ERROR_BANDS,
    error_band,
    half_star_floor,
    rating_count_bucket,
)
from starcast.functions.numbers import (
    round_float_noise,
    is_finite,
    root_mean_square,
    total,
    weighted_mean,
)
from starcast.operators.ratings import (
    PAIR_KEY,
    aggregate_ratings,
    count_ratings,
    filter_valid_ratings,
    drop_null_ids,
)
from starcast.operators.skew import top_per_group
from starcast.session import run_concurrently
from starcast.sources.scratch import stage
from starcast.sources.tables import create_local_dataframe

# The 97.5th percentile of the standard normal distribution.
_Z_95 = 1.96


def _error() -> Column:
    return expr("score - stars")


def _size_and_rmse() -> list[Column]:
    return [
        total("matches").alias("n"),
        root_mean_square(_error(), "matches").alias("rmse"),
    ]


def _means() -> list[Column]:
    return [
        weighted_mean(name, "matches").alias(f"mean_{name}")
        for name in ("score", "stars")
    ]


def _band_counts(band: Column, weight_col: str) -> list[Column]:
    band_ids = range(1, len(ERROR_BANDS) + 1)
    return [total(when(band == band_id, col(weight_col))) for band_id in band_ids]


def _count_by_row(df: DataFrame, count_col: str) -> DataFrame:
    return df.groupBy(df.columns).agg(F.count("*").alias(count_col))


def label_counts(targets: DataFrame) -> DataFrame:
    """Return the distinct labelled target rows, with their occurrence counts in ``copies``."""
    return _count_by_row(
        filter_valid_ratings(targets).select(*PAIR_KEY, "stars"), "copies"
    )


def join_scores_to_labels(
    scores: DataFrame, targets: DataFrame, *, finite_only: bool = True
) -> DataFrame:
    """Join scores to labels on the pair key; ``matches`` holds each row's multiplicity."""
    is_valid = is_finite if finite_only else isnotnull
    scored = (
        drop_null_ids(scores)
        .filter(is_valid("score"))
        .select("predictor", *PAIR_KEY, "score")
    )
    labelled = (
        drop_null_ids(targets).filter(is_valid("stars")).select(*PAIR_KEY, "stars")
    )
    return (
        _count_by_row(scored, "score_rows")
        .join(_count_by_row(labelled, "target_rows"), PAIR_KEY)
        .selectExpr(
            "predictor",
            *PAIR_KEY,
            "score",
            "stars",
            "score_rows * target_rows AS matches",
        )
    )


def _pad_missing_predictors(df: DataFrame, scores: DataFrame) -> DataFrame:
    """Append null rows so that predictors without matches still appear after aggregation."""
    return df.unionByName(scores.select("predictor"), allowMissingColumns=True)


def rmse_by_predictor(scores: DataFrame, targets: DataFrame) -> DataFrame:
    """Return the match count and root mean squared error for each predictor."""
    matches = _pad_missing_predictors(join_scores_to_labels(scores, targets), scores)
    return matches.groupBy("predictor").agg(*_size_and_rmse())


def error_distribution(scores: DataFrame, targets: DataFrame) -> DataFrame:
    """Count each predictor's matches in five absolute error bands, including empty bands.

    Matches with non-finite scores or stars are counted in the last band.
    """
    matches = join_scores_to_labels(scores, targets, finite_only=False)
    banded = matches.select(
        "predictor", "matches", error_band(F.abs(_error())).alias("band")
    )
    counts = (
        _pad_missing_predictors(banded, scores)
        .groupBy("predictor")
        .agg(
            array(_band_counts(col("band"), "matches")).alias("counts"),
            F.sum("matches").alias("matches"),
        )
    )
    return counts.select("*", posexplode("counts").alias("index", "n")).select(
        "predictor",
        (col("index") + 1).alias("band"),
        get(lit(list(ERROR_BANDS)), "index").alias("label"),
        "n",
        try_divide("n", "matches").alias("share"),
    )


def rmse_interval(scores: DataFrame, targets: DataFrame) -> DataFrame:
    """Return each predictor's RMSE with a 95% confidence interval.

    The sampling distribution of the MSE is approximately normal, and the delta method converts its
    standard error to that of the RMSE. This takes one pass, whereas a bootstrap takes hundreds.
    """
    moments = (
        join_scores_to_labels(scores, targets)
        .groupBy("predictor")
        .agg(
            *_size_and_rmse(),
            weighted_mean(F.pow(_error(), 4), "matches").alias("mean_fourth"),
        )
    )
    standard_error = expr(
        "if(rmse > 0, sqrt(greatest(mean_fourth - pow(rmse, 4), 0) / n) / (2 * rmse), 0)"
    )
    margin = _Z_95 * standard_error
    return moments.select(
        "predictor",
        "n",
        "rmse",
        greatest(col("rmse") - margin, lit(0.0)).alias("rmse_low"),
        (col("rmse") + margin).alias("rmse_high"),
    )


def error_by_history_size(
    scores: DataFrame, targets: DataFrame, ratings: DataFrame
) -> DataFrame:
    """Compute error metrics by user and business rating count; ``ratings`` has one row per pair."""
    rated_pairs = stage(ratings.select(PAIR_KEY))
    user_counts, business_counts = run_concurrently(
        ratings.sparkSession,
        lambda: stage(count_ratings(rated_pairs, "user_id", "user")),
        lambda: stage(count_ratings(rated_pairs, "business_id", "business")),
    )
    return (
        join_scores_to_labels(scores, targets)
        .join(user_counts, "user_id", "left")
        .join(business_counts, "business_id", "left")
        .unpivot(
            ["predictor", "score", "stars", "matches"],
            ["user", "business"],
            "side",
            "size",
        )
        .groupBy("predictor", "side", rating_count_bucket("size").alias("history_size"))
        .agg(
            *_size_and_rmse(),
            weighted_mean(F.abs(_error()), "matches").alias("mean_absolute_error"),
        )
    )


def worst_businesses(
    scores: DataFrame, targets: DataFrame, top_n: int = 20, min_matches: int = 10
) -> DataFrame:
    """Return each predictor's ``top_n`` highest-RMSE businesses with at least ``min_matches``."""
    business_metrics = (
        join_scores_to_labels(scores, targets)
        .groupBy("predictor", "business_id")
        .agg(*_size_and_rmse(), *_means())
        .filter(col("n") >= min_matches)
    )
    order_by = [round_float_noise("rmse").desc(), "business_id"]
    return top_per_group(business_metrics, ["predictor"], order_by, top_n).select(
        "predictor", "place", "business_id", "n", "rmse", "mean_score", "mean_stars"
    )


def calibration(scores: DataFrame, targets: DataFrame) -> DataFrame:
    """Return the mean score and mean stars for each predictor and half-star score bin."""
    return (
        join_scores_to_labels(scores, targets)
        .groupBy("predictor", half_star_floor(col("score")).alias("bin_start"))
        .agg(total("matches").alias("n"), *_means())
    )


def ranking_quality(scores: DataFrame, targets: DataFrame, k: int = 5) -> DataFrame:
    """Return each predictor's mean NDCG@k over users with at least two pairs."""
    mean_scores = (
        drop_null_ids(scores)
        .filter(is_finite("score"))
        .groupBy("predictor", *PAIR_KEY)
        .agg(round_float_noise(avg("score")).alias("predicted"))
    )
    orderings = (
        mean_scores.join(aggregate_ratings(targets), PAIR_KEY)
        .withColumn("ideal", col("stars"))
        .unpivot(
            ["predictor", *PAIR_KEY, "stars"],
            ["predicted", "ideal"],
            "ordering",
            "merit",
        )
    )
    # Keep two rows even when k is 1, to identify users with at least two pairs.
    group_cols = ["predictor", "user_id", "ordering"]
    order_by = [desc("merit"), "business_id"]
    top_ranked = top_per_group(orderings, group_cols, order_by, max(k, 2))

    def compute_dcg(ordering: str) -> Column:
        in_top_k = (col("ordering") == ordering) & (col("place") <= k)
        return F.sum(when(in_top_k, expr("stars / log2(place + 1)"))).alias(ordering)

    user_ndcg = (
        top_ranked.groupBy("predictor", "user_id")
        .agg(
            compute_dcg("predicted"),
            compute_dcg("ideal"),
            F.max("place").alias("pairs"),
        )
        .filter("pairs >= 2 AND ideal > 0")
        .selectExpr("predictor", "predicted / ideal AS ndcg")
    )
    return (
        _pad_missing_predictors(user_ndcg, scores)
        .groupBy("predictor")
        .agg(F.count("ndcg").alias("user_count"), avg("ndcg").alias("ndcg"))
    )


def accuracy_report(
    predictions: DataFrame, targets: DataFrame, predictor_cols: Mapping[str, str]
) -> DataFrame:
    """Compute ``n``, ``rmse`` and ``band_1`` to ``band_5`` for each prediction column.

    ``predictor_cols`` maps each predictor name to its prediction column. ``predictions`` has one
    row per pair, so target rows are joined to it directly, without pre-aggregation.
    """
    labels = filter_valid_ratings(targets).select(*PAIR_KEY, "stars")
    matched = labels.join(predictions, PAIR_KEY).withColumn(
        "copies", lit(1).cast("bigint")
    )
    score_map = named_map(predictor_cols)
    errors = (
        matched.select(
            "stars", "copies", explode(score_map).alias("predictor", "score")
        )
        .filter("score IS NOT NULL")
        .withColumnRenamed("copies", "matches")
        .withColumn("band", error_band(round_float_noise(F.abs(_error()))))
    )
    predictors = create_local_dataframe(
        predictions.sparkSession, list(zip(predictor_cols)), "predictor string"
    )
    band_counts = _band_counts(col("band"), "matches")
    return (
        _pad_missing_predictors(errors, predictors)
        .groupBy("predictor")
        .agg(
            *_size_and_rmse(),
            *(count.alias(f"band_{i}") for i, count in enumerate(band_counts, 1)),
        )
    )
