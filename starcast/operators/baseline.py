"""Baseline predictors that use averages and biases rather than neighbours or features."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, expr, lit

from starcast.functions.numbers import clip, finite_or_null
from starcast.operators.numbering import PairNumbering
from starcast.operators.ratings import PAIR_KEY
from starcast.operators.skew import prepare_skew_join_lookup
from starcast.sources.scratch import stage, stage_with_metrics

# Lower and upper bounds for clipping predicted star ratings.
STAR_RANGE = (0.0, 5.0)


def _catalog_mean(catalog: DataFrame, column: str) -> Column:
    return catalog.agg(avg(finite_or_null(column))).scalar()


def global_means(users: DataFrame, businesses: DataFrame) -> DataFrame:
    """Return one row with the unweighted mean and count of the finite averages in each catalog."""
    averages = businesses.select(finite_or_null("stars").alias("business")).unionByName(
        users.select(finite_or_null("average_stars").alias("user")),
        allowMissingColumns=True,
    )
    return averages.agg(
        avg("business").alias("business_mean"),
        count("business").alias("business_count"),
        avg("user").alias("user_mean"),
        count("user").alias("user_count"),
    )


def _with_average(
    df: DataFrame, catalog: DataFrame, join_key: str, source_col: str, output_col: str
) -> DataFrame:
    averages = catalog.select(join_key, finite_or_null(source_col).alias(output_col))
    imputed_average = coalesce(output_col, _catalog_mean(catalog, source_col))
    return df.join(averages, join_key, "left").select(
        *df.columns, imputed_average.alias(output_col)
    )


def with_user_average(df: DataFrame, users: DataFrame) -> DataFrame:
    """Add ``user_average``, imputing missing values with the catalog mean."""
    return _with_average(df, users, "user_id", "average_stars", "user_average")


def with_business_average(df: DataFrame, businesses: DataFrame) -> DataFrame:
    """Add ``business_average``, imputing missing values with the catalog mean."""
    return _with_average(df, businesses, "business_id", "stars", "business_average")


def baseline_score() -> Column:
    """Return the mean of ``user_average`` and ``business_average``."""
    return expr("(user_average + business_average) / 2")


def with_baseline(df: DataFrame, users: DataFrame, businesses: DataFrame) -> DataFrame:
    """Add ``user_average``, ``business_average`` and their mean, ``baseline``."""
    with_averages = with_business_average(with_user_average(df, users), businesses)
    return with_averages.withColumn("baseline", baseline_score())


def fit_biases(
    ratings: DataFrame, sweeps: int = 10, damping: float = 5.0, stage_every: int = 5
) -> tuple[float | None, DataFrame, DataFrame]:
    """Fit ``stars ~ mean + user_bias + business_bias`` by alternating damped means.

    Returns the global mean and the user and business bias tables. ``damping`` acts like that many
    zero-residual ratings, shrinking the bias of an id with few ratings towards zero.

    The biases are staged every ``stage_every`` sweeps to truncate lineage. The sweeps in between
    reuse the same two ratings shuffles, so only the biases are shuffled, keyed by numeric ids.
    """
    if sweeps < 1:
        raise ValueError("At least one sweep is needed.")
    id_encoder = PairNumbering.of(ratings)
    ratings, metrics = stage_with_metrics(id_encoder.encode(ratings), mean=avg("stars"))
    centred_stars = col("stars") - lit(metrics["mean"])

    def update_biases(
        group_key: str, bias_col: str, fixed_biases: DataFrame | None
    ) -> DataFrame:
        df, residual = ratings, centred_stars
        if fixed_biases is not None:
            join_key, fixed_bias_col = fixed_biases.columns
            df = ratings.join(fixed_biases, join_key, "left")
            residual = centred_stars - col(fixed_bias_col)
        bias = F.sum(residual) / (count("*") + damping)
        return df.groupBy(group_key).agg(bias.alias(bias_col))

    user_biases = None
    for sweep in range(1, sweeps + 1):
        prepare_biases = (
            stage
            if sweep == sweeps or sweep % stage_every == 0
            else prepare_skew_join_lookup
        )
        business_biases = prepare_biases(
            update_biases("business_id", "business_bias", user_biases)
        )
        user_biases = prepare_biases(
            update_biases("user_id", "user_bias", business_biases)
        )
    user_biases = id_encoder.users.decode(user_biases, "user_id")
    return (
        metrics["mean"],
        user_biases,
        id_encoder.businesses.decode(business_biases, "business_id"),
    )


def bias_predictions(
    ratings: DataFrame, pairs: DataFrame, sweeps: int = 10, damping: float = 5.0
) -> DataFrame:
    """Predict ratings for ``pairs`` using biases fitted on ``ratings``. Unseen ids get bias 0."""
    mean, user_biases, business_biases = fit_biases(ratings, sweeps, damping)
    raw_prediction = lit(mean) + col("user_bias") + col("business_bias")
    return (
        pairs.join(user_biases, "user_id", "left")
        .join(business_biases, "business_id", "left")
        .fillna(0.0, ["user_bias", "business_bias"])
        .select(*PAIR_KEY, "user_bias", "business_bias")
        .withColumn("prediction", clip(raw_prediction, *STAR_RANGE))
    )
