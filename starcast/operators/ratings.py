"""Clean and aggregate raw ratings, and build rating histories and counts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    avg,
    collect_list,
    count,
    expr,
    lit,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from starcast.functions.numbers import finite_or_null, is_finite
from starcast.operators.skew import with_running_totals

PAIR_KEY = ["user_id", "business_id"]
PAGE_SIZE = 1000

_HASH_RANGE = 1_000_000


def deterministic_pair_rand(salt: str, seed: int) -> Column:
    """Hash each pair to a pseudo-random value in [0, 1) that is stable across retries and reruns."""
    return (
        pmod(xxhash64(*PAIR_KEY, lit(f"{salt}:{seed}")), lit(_HASH_RANGE)) / _HASH_RANGE
    )


def drop_null_ids(df: DataFrame) -> DataFrame:
    """Drop rows with a null ``user_id`` or ``business_id``."""
    return df.filter("user_id IS NOT NULL AND business_id IS NOT NULL")


def filter_valid_ratings(df: DataFrame) -> DataFrame:
    """Keep rows with non-null ids and finite stars, without deduplicating."""
    return drop_null_ids(df).filter(is_finite("stars"))


def aggregate_ratings(df: DataFrame) -> DataFrame:
    """Return one rating per pair by averaging the stars of its valid rows."""
    return filter_valid_ratings(df).groupBy(PAIR_KEY).agg(avg("stars").alias("stars"))


def get_distinct_pairs(df: DataFrame) -> DataFrame:
    """Return the distinct (``user_id``, ``business_id``) pairs, dropping null ids."""
    return drop_null_ids(df).select(PAIR_KEY).distinct()


def aggregate_targets(df: DataFrame) -> DataFrame:
    """Average the finite stars per pair, dropping null ids. Unlabelled pairs get null stars."""
    return (
        drop_null_ids(df)
        .groupBy(PAIR_KEY)
        .agg(avg(finite_or_null("stars")).alias("stars"))
    )


def count_ratings(
    ratings: DataFrame, key: str, output_column: str = "rating_count"
) -> DataFrame:
    """Count the rows per user or per business, depending on ``key``."""
    return ratings.groupBy(key).agg(count("*").alias(output_column))


def build_user_histories(ratings: DataFrame) -> DataFrame:
    """Collect each user's ratings into an array sorted by business id.

    The array must fit in one row. If a user may have millions of ratings, use
    ``paginate_user_histories``. The predictors need neither, as they work directly on rating rows.
    """
    return ratings.groupBy("user_id").agg(
        count("*").alias("rating_count"),
        sort_array(collect_list(struct("business_id", "stars"))).alias("history"),
    )


def _paginate_ratings(
    ratings: DataFrame, group_key: str, sort_key: str, page_size: int
) -> DataFrame:
    page_no = expr(f"CAST(preceding DIV {page_size} + 1 AS int)")
    return (
        with_running_totals(ratings, [group_key], [sort_key])
        .groupBy(group_key, page_no.alias("page_no"), "group_total")
        .agg(sort_array(collect_list(struct(sort_key, "stars"))))
    )


def paginate_user_histories(
    ratings: DataFrame, page_size: int = PAGE_SIZE
) -> DataFrame:
    """Paginate each user's ratings, sorted by business id. Page numbers start at 1."""
    pages = _paginate_ratings(ratings, "user_id", "business_id", page_size)
    return pages.toDF("user_id", "page_no", "rating_count", "history")


def paginate_business_raters(
    ratings: DataFrame, page_size: int = PAGE_SIZE
) -> DataFrame:
    """Paginate each business's raters, sorted by user id. Page numbers start at 1."""
    pages = _paginate_ratings(ratings, "business_id", "user_id", page_size)
    return pages.toDF("business_id", "page_no", "rater_count", "raters")
