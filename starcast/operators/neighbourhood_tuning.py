"""Fallback diagnostics and hyperparameter tuning for the neighbourhood model."""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    explode,
    expr,
    inline,
    lit,
    stddev_pop,
    struct,
    try_divide,
    when,
)

from starcast.functions.numbers import (
    finite_or_null,
    root_mean_square,
    signed_power,
    total,
)
from starcast.operators.baseline import with_baseline
from starcast.operators.evaluation import label_counts
from starcast.operators.neighbourhood import (
    PREDICTION_PATHS,
    NeighbourhoodModel,
    adjusted_baseline,
    weighted_mean_deviation,
)
from starcast.operators.ratings import PAIR_KEY, drop_null_ids
from starcast.sources.scratch import stage
from starcast.sources.tables import create_local_dataframe

LABEL_COLUMNS = ("copies", "stars", "stars_stddev")


def aggregate_pair_labels(targets: DataFrame) -> DataFrame:
    """Return the count, mean and standard deviation of finite stars per pair, dropping null ids."""
    aggregates = (
        agg_func(finite_or_null("stars")) for agg_func in (count, avg, stddev_pop)
    )
    return (
        drop_null_ids(targets)
        .groupBy(PAIR_KEY)
        .agg(*aggregates)
        .toDF(*PAIR_KEY, *LABEL_COLUMNS)
    )


def compute_path_coverage(predictions: DataFrame) -> DataFrame:
    """Compute the pair count, model RMSE and baseline RMSE for each prediction path.

    ``predictions`` must be for pairs from ``aggregate_pair_labels`` and include ``LABEL_COLUMNS``.
    """
    # A pair's MSE is the squared error against its mean label plus the variance of its labels.
    errors = predictions.selectExpr(
        "path",
        "copies",
        "hypot(prediction - stars, stars_stddev) AS error",
        "hypot(baseline - stars, stars_stddev) AS baseline_error",
    )
    # Placeholder rows ensure that paths with no pairs still appear in the output.
    all_paths = create_local_dataframe(
        predictions.sparkSession, [(path,) for path in PREDICTION_PATHS], "path string"
    )
    path_metrics = stage(
        errors.unionByName(all_paths, allowMissingColumns=True)
        .groupBy("path")
        .agg(
            count("copies").alias("targets"),
            total("copies").alias("n"),
            root_mean_square(col("error"), "copies").alias("rmse"),
            root_mean_square(col("baseline_error"), "copies").alias("baseline_rmse"),
        )
    )
    share = try_divide(col("targets"), path_metrics.agg(F.sum("targets")).scalar())
    return path_metrics.select(
        "path", "targets", share.alias("share"), "n", "rmse", "baseline_rmse"
    )


def run_parameter_sweep(
    ratings: DataFrame,
    targets: DataFrame,
    users: DataFrame,
    businesses: DataFrame,
    co_rater_thresholds: Sequence[int] = (2, 3, 5),
    exponents: Sequence[float] = (1.0, 1.5, 2.5),
) -> DataFrame:
    """Compute RMSE and coverage for each co-rater threshold, exponent and fallback strategy.

    Only labelled targets are evaluated. Similarities are computed once, at the lowest threshold,
    and all combinations are evaluated in a single pass over the neighbours.
    """
    model = NeighbourhoodModel.fit(ratings, users, businesses, min(co_rater_thresholds))
    labels = stage(label_counts(targets))
    param_grid = list(product(co_rater_thresholds, map(float, exponents)))

    def aggregate_outcome(min_co_raters: int, exponent: float) -> Column:
        meets_threshold = col("co_raters") >= min_co_raters
        return struct(
            lit(min_co_raters).alias("min_co_raters"),
            lit(exponent).alias("exponent"),
            (count_if(col("is_undefined") | ~meets_threshold) > 0).alias(
                "is_undefined"
            ),
            weighted_mean_deviation(
                when(meets_threshold, signed_power("similarity", exponent))
            ).alias("adjustment"),
        )

    pairs = model.ids.of_pairs(labels.select(PAIR_KEY).distinct())
    outcomes = pairs.decode(
        model.numbered.neighbours(pairs.numbers)
        .groupBy(PAIR_KEY)
        .agg(
            array([aggregate_outcome(*params) for params in param_grid]).alias(
                "outcomes"
            )
        )
    )
    fallback_strategies = ["baseline", "skip"]
    param_columns = ["min_co_raters", "exponent", "on_undefined"]
    adjustment = expr(
        "if(is_undefined AND on_undefined = 'baseline', NULL, adjustment)"
    )
    errors = (
        with_baseline(outcomes.join(labels, PAIR_KEY), users, businesses)
        .select("baseline", "stars", "copies", inline("outcomes"))
        .withColumn("on_undefined", explode(lit(fallback_strategies)))
        .select(
            *param_columns,
            "copies",
            when(adjustment.isNotNull(), col("copies")).alias("adjusted_copies"),
            (adjusted_baseline(adjustment) - col("stars")).alias("error"),
        )
    )
    all_combinations = create_local_dataframe(
        ratings.sparkSession,
        [
            (*params, strategy)
            for params, strategy in product(param_grid, fallback_strategies)
        ],
        "min_co_raters int, exponent double, on_undefined string",
    )
    return (
        errors.unionByName(all_combinations, allowMissingColumns=True)
        .groupBy(param_columns)
        .agg(
            total("copies").alias("n"),
            total("adjusted_copies").alias("from_neighbours"),
            root_mean_square(col("error"), "copies").alias("rmse"),
        )
    )
