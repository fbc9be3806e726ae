"""Incrementally recompute co-rating sums for business pairs affected by new or updated ratings.

A changed rating affects only the pairs between its business and the others that its user rated.
Each pair is recomputed by scanning the raters of the business with fewer ratings and looking up
their ratings of the other. A change to the most popular business therefore never triggers a
self-join over its other raters' histories.

A large batch affects so many pairs that one self-join of the related histories is cheaper than the
lookups, and is used instead. Both strategies give exactly the sums of a full run, so no rounding
error accumulates and no state is needed for pairs with too few co-raters. A batch that changes
several percent of the ratings affects nearly all others, so the affected set is not looked up.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, struct

from starcast.functions.numbers import total
from starcast.operators.co_ratings import (
    BUSINESS_PAIR,
    MIN_CO_RATERS,
    RatingMatrix,
    alias_for_side,
    co_rating_sums,
)
from starcast.operators.numbering import Numbering, with_hashed_ids
from starcast.operators.ratings import PAIR_KEY, count_ratings
from starcast.sources.scratch import stage, stage_with_metrics

# Approximate cost of the self-join strategy, in lookups per affected rating.
PAIRING_COST = 10
# Estimated lookups per changed rating, used before the affected set is known.
_LOOKUPS_PER_CHANGE = 500


def recompute_co_rating_sums(
    changed: DataFrame,
    load_ratings: Callable[[DataFrame], DataFrame],
    terms: Mapping[str, Column],
    prepare: Callable[[DataFrame], DataFrame] = lambda ratings: ratings,
    *,
    earlier: DataFrame | None = None,
    only_new: bool = False,
) -> DataFrame:
    """Recompute ``co_rating_sums`` for at least all pairs affected by the ``changed`` ratings.

    ``load_ratings`` takes a staged table of distinct user or business ids and returns their current
    ratings, including the changes. ``prepare`` transforms those into the input rows for ``terms``.

    ``earlier`` holds all ratings before the change, and lets a large batch skip the lookups. Its
    columns must also exist in ``changed``. Set ``only_new`` only if the batch is insert-only.
    """
    if earlier is not None:
        if changed.count() * _LOOKUPS_PER_CHANGE > PAIRING_COST * earlier.count():
            return _recompute_by_self_join(earlier, changed, terms, prepare, only_new)
    change_flags = changed.select(*PAIR_KEY, lit(True).alias("is_changed"))
    histories = load_ratings(stage(changed.select("user_id").distinct())).select(
        PAIR_KEY
    )
    histories = stage(histories.join(change_flags, PAIR_KEY, "left"))
    affected_ratings = stage(
        prepare(load_ratings(stage(histories.select("business_id").distinct())))
    )
    rater_counts, metrics = stage_with_metrics(
        count_ratings(affected_ratings, "business_id", "raters"), size=total("raters")
    )
    histories = histories.join(rater_counts, "business_id")
    if _estimate_max_lookups(histories) <= PAIRING_COST * metrics["size"]:
        return _recompute_by_lookup(histories, affected_ratings, terms)
    changed_businesses = stage(changed.select("business_id").distinct())
    return co_rating_sums(
        RatingMatrix.of_staged(affected_ratings), terms, involving=changed_businesses
    )


def _recompute_by_self_join(
    earlier: DataFrame,
    changed: DataFrame,
    terms: Mapping[str, Column],
    prepare: Callable[[DataFrame], DataFrame],
    only_new: bool,
) -> DataFrame:
    """Self-join the ratings using encoded ids, and decode only the pairs affected by a change."""
    existing, updates = (
        df.select(*earlier.columns, lit(is_changed).alias("is_changed"))
        for df, is_changed in ((earlier, False), (changed, True))
    )
    encoder = Numbering.of("business_id", existing, updates)
    hashed = with_hashed_ids(existing.union(updates), "user_id")
    existing, updates = (
        prepare(hashed.filter(col("is_changed") == is_changed)).withColumn(
            "is_changed", lit(is_changed)
        )
        for is_changed in (False, True)
    )
    existing = encoder.encode(existing, "business_id")
    updates = stage(encoder.encode(updates, "business_id"))
    unchanged = (
        existing
        if only_new
        else existing.join(updates.hint("shuffle_hash"), PAIR_KEY, "left_anti")
    )
    change_flag = expr("int(is_changed_a OR is_changed_b)")
    sums = co_rating_sums(
        RatingMatrix.of(unchanged.unionByName(updates)),
        {**terms, "_changes": change_flag},
    )
    return encoder.decode(sums.filter("_changes > 0").drop("_changes"), *BUSINESS_PAIR)


def _estimate_max_lookups(histories: DataFrame) -> float:
    """Return an upper bound on the number of rater lookups, without generating any pairs."""
    history_side_bound = "count(is_changed) * sum(double(raters))"
    changed_side_bound = "count(*) * sum(double(raters)) FILTER (WHERE is_changed)"
    user_bounds = histories.groupBy("user_id").agg(
        expr(f"least({history_side_bound}, {changed_side_bound}) AS n")
    )
    return user_bounds.agg(total("n")).first()[0]


def _recompute_by_lookup(
    histories: DataFrame, ratings: DataFrame, terms: Mapping[str, Column]
) -> DataFrame:
    affected_pairs = alias_for_side(histories.filter("is_changed"), "a").join(
        alias_for_side(histories, "b"), "user_id"
    )
    business_structs = (
        "(raters_a AS raters, business_a AS id), (raters_b AS raters, business_b AS id)"
    )
    pairs = affected_pairs.filter("business_a != business_b").selectExpr(
        f"least({business_structs}).id AS walked",
        f"greatest({business_structs}).id AS looked_up",
    )
    value_columns = [name for name in ratings.columns if name not in PAIR_KEY]

    def select_side(name: str) -> DataFrame:
        rating = struct(col("business_id").alias("business"), *value_columns).alias(
            f"{name}_rating"
        )
        return ratings.select("user_id", col("business_id").alias(name), rating)

    co_ratings = stage(pairs.distinct()).join(select_side("walked"), "walked")
    co_ratings = co_ratings.join(select_side("looked_up"), ["user_id", "looked_up"])
    side_exprs = [
        f"{sql_func}(walked_rating, looked_up_rating).{name} AS {name}_{side}"
        for side, sql_func in (("a", "least"), ("b", "greatest"))
        for name in ("business", *value_columns)
    ]
    sums = [F.sum(term).alias(name) for name, term in terms.items()]
    by_pair = co_ratings.selectExpr(*side_exprs).groupBy(BUSINESS_PAIR)
    totals = by_pair.agg(count("*").alias("co_raters"), *sums)
    return totals.filter(col("co_raters") >= MIN_CO_RATERS)
