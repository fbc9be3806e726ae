"""Data quality checks and cardinality estimates to run on the inputs before a job."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    count_if,
    exists,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnull,
    lit,
    map_keys,
    map_values,
    xxhash64,
)

from starcast.functions.arrays import named_map
from starcast.functions.buckets import weekday_of
from starcast.functions.numbers import finite_or_null, total
from starcast.operators.encoding import Catalogs
from starcast.operators.features import has_numeric_features
from starcast.operators.ratings import PAIR_KEY, get_distinct_pairs, drop_null_ids

# HyperLogLog sketches with 2**14 registers estimate distinct counts with a 0.8% standard error.
_SKETCH_BITS = 14


def _run_checks(
    df: DataFrame, table_name: str, row_count: Column, checks: Mapping[str, Column]
) -> DataFrame:
    """Evaluate a table's checks, given as aggregate expressions, in a single pass."""
    return df.agg(
        named_map(checks).alias("results"), row_count.alias("total_rows")
    ).select(
        lit(table_name).alias("table_name"),
        explode("results").alias("check_name", "failing_rows"),
        "total_rows",
    )


def _check_ratings(
    ratings: DataFrame,
    table_name: str,
    catalogs: Catalogs,
    training: DataFrame | None = None,
) -> DataFrame:
    def with_flag(keys: DataFrame, flag_col: str) -> DataFrame:
        return keys.withColumn(flag_col, lit(True))

    def count_rows_where(condition: str, count_expr: str = "copies") -> Column:
        return total(expr(f"if({condition}, {count_expr}, 0)"))

    pairs = (
        ratings.groupBy(PAIR_KEY)
        .agg(
            count("*").alias("copies"),
            expr("count_if(stars BETWEEN 1 AND 5) AS in_range"),
        )
        .join(
            with_flag(catalogs.users.select("user_id"), "listed_user"),
            "user_id",
            "left",
        )
        .join(
            with_flag(catalogs.businesses.select("business_id"), "listed"),
            "business_id",
            "left",
        )
    )
    has_ids = "(user_id IS NOT NULL AND business_id IS NOT NULL)"
    checks = {
        "null_id": count_rows_where(f"NOT {has_ids}"),
        "bad_stars": total(expr("copies - in_range")),
        "repeated_pair": count_rows_where(has_ids, "copies - 1"),
        "unknown_user": count_rows_where("user_id IS NOT NULL AND listed_user IS NULL"),
        "unknown_business": count_rows_where(
            "business_id IS NOT NULL AND listed IS NULL"
        ),
    }
    if training is not None:
        pairs = pairs.join(
            with_flag(get_distinct_pairs(training), "trained"), PAIR_KEY, "left"
        )
        checks["in_training"] = count_rows_where("trained")
    return _run_checks(pairs, table_name, total("copies"), checks)


def validate_inputs(
    training: DataFrame, targets: DataFrame, catalogs: Catalogs
) -> DataFrame:
    """Count the raw input rows that a job will ignore, deduplicate or handle with a fallback."""
    row_count = count("*")
    has_unknown_weekday = exists(
        map_keys("slots"), lambda slot: weekday_of(slot).isNull()
    )
    has_null_count = exists(map_values("slots"), isnull)
    user_checks = {"missing_number": count_if(finite_or_null("average_stars").isNull())}
    business_checks = {"missing_number": count_if(~has_numeric_features())}
    checkin_checks = {
        "null_id": count_if(isnull("business_id")),
        "bad_slot": count_if(has_unknown_weekday | has_null_count),
    }
    reports = [
        _check_ratings(training, "train_ratings", catalogs),
        _check_ratings(targets, "target_pairs", catalogs, training),
        _run_checks(catalogs.users, "user_profiles", row_count, user_checks),
        _run_checks(catalogs.businesses, "businesses", row_count, business_checks),
        _run_checks(catalogs.checkins, "checkins", row_count, checkin_checks),
    ]
    return reduce(DataFrame.union, reports)


def profile_rating_matrix(datasets: Mapping[str, DataFrame]) -> DataFrame:
    """Estimate distinct users, businesses, pairs and density for each dataset and for ``all``.

    Each dataset is scanned once. Its sketches are merged for ``all``; no input rows are shuffled.
    """
    distinct_keys = {
        "user_count": ["user_id"],
        "business_count": ["business_id"],
        "pair_count": PAIR_KEY,
    }
    sketch_exprs = [
        hll_sketch_agg(xxhash64(*id_cols), _SKETCH_BITS).alias(name)
        for name, id_cols in distinct_keys.items()
    ]
    dataset_sketches = [
        drop_null_ids(df)
        .agg(count("*").alias("row_count"), *sketch_exprs)
        .withColumn("dataset", explode(lit([name, "all"])))
        for name, df in datasets.items()
    ]
    estimates = [
        hll_sketch_estimate(hll_union_agg(name)).alias(name) for name in distinct_keys
    ]
    return (
        reduce(DataFrame.union, dataset_sketches)
        .groupBy("dataset")
        .agg(F.sum("row_count").alias("row_count"), *estimates)
        .selectExpr(
            "*",
            "try_divide(pair_count, double(user_count) * business_count) AS density",
        )
    )
