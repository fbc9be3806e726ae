"""Aggregations over the users who rated both businesses of a pair.

Pairing a user's ratings is quadratic in the size of their history, so pairs are not shuffled
individually. Instead, ids are encoded as integers, each rating is shuffled to its business's
partition with an array of the ratings it pairs with, and the pairs are generated and aggregated
there. Two further optimizations, both exact, handle the skew from long histories:

* They are paired in tiles, which spreads one user over many tasks.
* When they dominate the cost, a prefix filter excludes most of their ratings from pair generation
  (Chaudhuri, Ganti and Kaushik, "A Primitive Operator for Similarity Joins in Data Cleaning",
  2006). A pair qualifies only if ``t`` users rated both businesses, and the least active of those
  is not among the ``t - 1`` most active raters of either. So each business's ``t - 1`` most active
  raters can be deferred: they generate no candidate pairs, and are looked up for the candidates
  that others generate. The cost of an account that rated everything is then linear in the number
  of candidate pairs rather than quadratic in its history size.
"""

from collections.abc import Mapping
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    ceil,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    inline,
    lit,
    sort_array,
    struct,
    when,
)

from starcast.functions.numbers import total
from starcast.operators.numbering import Numbering
from starcast.operators.ratings import PAIR_KEY, count_ratings
from starcast.operators.skew import tiled_join, top_per_group
from starcast.session import compute_task_count
from starcast.sources.scratch import stage, stage_with_metrics

BUSINESS_PAIR = ["business_a", "business_b"]
MIN_CO_RATERS = 3
TILE_ROWS = 512

# Bounds on the cost per task, in squared history sizes. Up to the maximum, its sums fit in memory.
_MIN_TASK_COST = 100_000
_MAX_TASK_COST = 4_000_000
# Approximate cost of looking up deferred ratings for a candidate pair, relative to generating it.
_LOOKUP_COST = 10


@dataclass(frozen=True)
class LongHistories:
    """The users with more ratings than fit in one tile."""

    # Columns: ``user_id`` and ``history_size``.
    users: DataFrame
    # These users' rows of the rating matrix.
    ratings: DataFrame
    # Whether pairing these ratings would cost more than pairing all other ratings.
    dominate: bool
    # Whether it would also cost more than looking them up for the other users' candidate pairs.
    worth_deferring: bool


@dataclass(frozen=True)
class RatingMatrix:
    """Staged ratings, one row per (user, business), with any long histories split out."""

    ratings: DataFrame
    size: int
    tile_rows: int
    # Ratings from users with at most ``tile_rows`` ratings, which are safe to join on user_id.
    short_ratings: DataFrame
    long: LongHistories | None
    # The sum of the squared history sizes.
    cost: float

    @classmethod
    def of(cls, ratings: DataFrame, tile_rows: int = TILE_ROWS) -> "RatingMatrix":
        """Stage ratings and build a matrix from them."""
        return cls.of_staged(stage(ratings), tile_rows)

    @classmethod
    def of_staged(
        cls, ratings: DataFrame, tile_rows: int = TILE_ROWS
    ) -> "RatingMatrix":
        """Build a matrix from already staged ratings, splitting users by history size."""
        is_long = col("history_size") > tile_rows
        cost = F.pow("history_size", 2)
        users, metrics = stage_with_metrics(
            count_ratings(ratings, "user_id", "history_size"),
            keep=is_long,
            size=total("history_size"),
            long_cost=total(when(is_long, cost)),
            short_cost=total(when(~is_long, cost)),
        )
        long_cost = metrics["long_cost"]
        short_cost = metrics["short_cost"]
        if not long_cost:
            return cls(ratings, metrics["size"], tile_rows, ratings, None, short_cost)
        long_dominates = long_cost > short_cost
        long_df, short_df = (
            ratings.join(users, "user_id", how) for how in ("semi", "anti")
        )
        if long_dominates:
            # Without staging, a later join on user_id would shuffle a huge history to one task.
            short_df = stage(short_df)
        long = LongHistories(
            users, stage(long_df), long_dominates, long_cost > _LOOKUP_COST * short_cost
        )
        return cls(
            ratings, metrics["size"], tile_rows, short_df, long, long_cost + short_cost
        )

    def encoded(self, businesses: Numbering) -> "RatingMatrix":
        """Return a copy of the matrix with business ids encoded as integers."""

        def encode(df: DataFrame) -> DataFrame:
            return businesses.encode(df, "business_id")

        long = self.long and replace(
            self.long, ratings=stage(encode(self.long.ratings))
        )
        ratings = encode(self.ratings)
        short_ratings = encode(self.short_ratings)
        return replace(self, ratings=ratings, short_ratings=short_ratings, long=long)


def co_rating_sums(
    matrix: RatingMatrix,
    terms: Mapping[str, Column] | None = None,
    min_co_raters: int = MIN_CO_RATERS,
    *,
    involving: DataFrame | None = None,
    where: str = "true",
    min_support: int = 0,
) -> DataFrame:
    """Count ``co_raters`` and sum ``terms`` for business pairs with at least ``min_co_raters``.

    The result has one row per ``business_a`` < ``business_b``. Terms can reference each non-key
    column of the matrix with the suffixes ``_a`` and ``_b``.

    ``involving`` is a table of distinct ``business_id``; only pairs with one of them are computed.
    ``where`` is a predicate on columns that describe the two businesses, and must be symmetric.
    Pairs that fail it are dropped as they are generated, before any shuffle.

    When long histories dominate, setting ``min_support`` above ``min_co_raters`` defers more of
    their ratings. A pair is then missed if every co-rater was deferred for one of its businesses,
    which can only happen with fewer than ``min_support`` co-raters. All other sums are exact.
    """
    if dict(matrix.ratings.dtypes)["business_id"] == "string":
        numbering = Numbering.of("business_id", matrix.ratings)
        if involving is not None:
            involving = numbering.encode(involving, "business_id")
        options = {"involving": involving, "where": where, "min_support": min_support}
        sums = co_rating_sums(
            matrix.encoded(numbering), terms, min_co_raters, **options
        )
        return numbering.decode(sums, *BUSINESS_PAIR)
    terms = dict(terms or {})
    long = matrix.long
    support = max(min_support, min_co_raters)
    should_defer = long and (
        long.dominate if support > min_co_raters else long.worth_deferring
    )
    if should_defer and support > 1:
        sums = _sums_with_deferred_lookup(matrix, terms, involving, where, support - 1)
    else:
        sums = _sums_by_business(matrix, terms, involving, where)
    return sums.filter(col("co_raters") >= min_co_raters)


def alias_for_side(df: DataFrame, side: str) -> DataFrame:
    """Rename the business id and value columns for side ``a`` or ``b`` of a business pair."""
    renames = {name: f"{name}_{side}" for name in df.columns if name not in PAIR_KEY}
    return df.withColumnsRenamed({"business_id": f"business_{side}", **renames})


def _sums_by_business(
    matrix: RatingMatrix,
    terms: Mapping[str, Column],
    involving: DataFrame | None,
    where: str,
) -> DataFrame:
    """Aggregate pairs partitioned by ``owner``: the lower business id, or the involved one."""
    num_partitions = compute_task_count(
        matrix.ratings.sparkSession, matrix.cost, _MIN_TASK_COST, _MAX_TASK_COST
    )
    tiles = _build_tiles(matrix, involving, num_partitions)
    fields = tiles.schema["own"].dataType.elementType.names
    value_fields = [name for name in fields if name != "business_id"]
    exploded = tiles.select(explode("own").alias("a"), "others")
    pair_filter = "b.business_id > a.business_id"
    if involving is not None:
        exploded = exploded.filter("a.involved")
        pair_filter = f"{pair_filter} OR b.involved IS NULL"
    # One array per column shuffles far less data than an array of structs.
    packed = exploded.selectExpr(
        "a", f"filter(others, b -> {pair_filter}) AS b"
    ).selectExpr(
        "a.business_id AS owner",
        f"CAST(b.business_id AS array<{_narrowest_index_type(tiles)}>) AS business_b",
        *(f"{side}.{name} AS {name}_{side}" for name in value_fields for side in "ab"),
    )

    def aggregate_pairs(df: DataFrame) -> DataFrame:
        b_cols = inline(
            arrays_zip("business_b", *(f"{name}_b" for name in value_fields))
        )
        a_cols = [
            col("owner").alias("business_a"),
            *(f"{name}_a" for name in value_fields),
        ]
        widened_id = col("business_b").cast(df.schema["owner"].dataType)
        pairs = df.select("owner", *a_cols, b_cols).withColumn("business_b", widened_id)
        pairs = _dedup_co_ratings(pairs).filter(where)
        sums = [F.sum(term).alias(name) for name, term in terms.items()]
        totals = pairs.groupBy("owner", *BUSINESS_PAIR).agg(
            count("*").alias("co_raters"), *sums
        )
        return totals.drop("owner")

    hot_keys = _find_skewed_businesses(exploded) if matrix.cost > _MAX_TASK_COST else []
    is_hot_key = col("owner").isin(hot_keys)
    sums = aggregate_pairs(
        packed.filter(~is_hot_key).repartition(num_partitions, "owner")
    )
    # Hot keys would overload one task, so partially aggregate them in their existing partitions.
    return sums.union(aggregate_pairs(packed.filter(is_hot_key))) if hot_keys else sums


def _narrowest_index_type(tiles: DataFrame) -> str:
    """Return int if all encoded ids fit, else bigint. An int saves space in arrays, not in rows."""
    fits_int = f"array_min(own.business_id) >= {-(2**31)} AND array_max(own.business_id) < {2**31}"
    return "bigint" if tiles.filter(f"NOT ({fits_int})").count() else "int"


def _find_skewed_businesses(exploded: DataFrame) -> list[int]:
    """Collect the businesses that exceed the maximum task cost. There are fewer than tasks."""
    costs = exploded.groupBy("a.business_id").agg(F.sum(F.size("others")).alias("cost"))
    return [
        row.business_id for row in costs.filter(col("cost") > _MAX_TASK_COST).collect()
    ]


def _build_tiles(
    matrix: RatingMatrix, involving: DataFrame | None, num_partitions: int
) -> DataFrame:
    """Build ``own`` and ``others`` arrays whose cross products cover each user's rating pairs."""

    def collect_ratings(ratings: DataFrame, *group_cols: str) -> DataFrame:
        if involving is not None:
            ratings = _with_involved_flag(ratings, involving)
        # Sorting by the low-cardinality values first produces runs that compress well in a shuffle.
        rating = struct(
            *ratings.drop(*group_cols, "business_id").columns, "business_id"
        )
        sorted_ratings = sort_array(collect_list(rating)).alias("others")
        return (
            ratings.repartition(num_partitions, *group_cols)
            .groupBy(*group_cols)
            .agg(sorted_ratings)
        )

    histories = collect_ratings(matrix.short_ratings, "user_id").filter(
        "size(others) > 1"
    )
    tiles = stage(histories.select("others")).selectExpr("others AS own", "others")
    if matrix.long is None:
        return tiles
    sliced = (
        matrix.long.ratings.join(matrix.long.users, "user_id")
        .withColumn("slices", ceil(col("history_size") / matrix.tile_rows))
        .withColumn("slice", expr("pmod(hash(business_id), slices)"))
        .drop("history_size")
    )
    slices = stage(collect_ratings(sliced, "user_id", "slices", "slice"))
    join_keys = ["user_id", "slice"]
    replicated = slices.selectExpr(
        "user_id", "others AS own", "explode(sequence(0, slices - 1)) AS slice"
    )
    long_tiles = replicated.repartition(num_partitions, *join_keys).join(
        slices, join_keys
    )
    return tiles.union(long_tiles.select("own", "others"))


def _sums_with_deferred_lookup(
    matrix: RatingMatrix,
    terms: Mapping[str, Column],
    involving: DataFrame | None,
    where: str,
    top_n: int,
) -> DataFrame:
    """Aggregate pairs, deferring each business's ``top_n`` most active raters to a later lookup."""
    deferred = _most_active_raters(matrix.long, top_n)
    non_deferred = stage(matrix.long.ratings.join(deferred, PAIR_KEY, "left_anti"))
    left, right = _sides(matrix.short_ratings, involving)
    tiles = tiled_join(
        *_sides(non_deferred, involving), "user_id", BUSINESS_PAIR, matrix.tile_rows
    )
    short, long = (
        _contributions(_dedup_co_ratings(joined).filter(where), terms)
        for joined in (left.join(right, "user_id"), tiles)
    )
    candidates = stage(_sum_contributions(short.union(long)))
    deferred_co_ratings = _lookup_deferred_co_ratings(
        candidates.select(BUSINESS_PAIR), deferred, non_deferred
    )
    return _sum_contributions(
        candidates.union(_contributions(deferred_co_ratings, terms))
    )


def _contributions(co_ratings: DataFrame, terms: Mapping[str, Column]) -> DataFrame:
    term_cols = [term.alias(name) for name, term in terms.items()]
    return co_ratings.select(
        *BUSINESS_PAIR, lit(1).cast("bigint").alias("co_raters"), *term_cols
    )


def _sum_contributions(contributions: DataFrame) -> DataFrame:
    sums = [
        F.sum(name).alias(name) for name in contributions.columns[len(BUSINESS_PAIR) :]
    ]
    return contributions.groupBy(BUSINESS_PAIR).agg(*sums)


def _sides(
    ratings: DataFrame, involving: DataFrame | None
) -> tuple[DataFrame, DataFrame]:
    """Return both sides of the self-join, with the left filtered to ``involving`` if given."""
    if involving is None:
        return alias_for_side(ratings, "a"), alias_for_side(ratings, "b")
    flagged = _with_involved_flag(ratings, involving)
    return alias_for_side(flagged.filter("involved"), "a"), alias_for_side(flagged, "b")


def _with_involved_flag(ratings: DataFrame, involving: DataFrame) -> DataFrame:
    return ratings.join(
        involving.withColumn("involved", lit(True)), "business_id", "left"
    )


def _dedup_co_ratings(joined: DataFrame) -> DataFrame:
    """Keep one row per user and business pair, with the lower id on side ``a``."""
    is_ordered = col("business_a") < col("business_b")
    if "involved_b" not in joined.columns:
        return joined.filter(is_ordered)
    swapped = {}
    for name in (column[:-2] for column in joined.columns if column.endswith("_a")):
        a, b = col(f"{name}_a"), col(f"{name}_b")
        swapped[f"{name}_a"] = when(is_ordered, a).otherwise(b)
        swapped[f"{name}_b"] = when(is_ordered, b).otherwise(a)
    return joined.filter(is_ordered | col("involved_b").isNull()).withColumns(swapped)


def _most_active_raters(long: LongHistories, top_n: int) -> DataFrame:
    """Return each business's ratings from its ``top_n`` most active long-history users."""
    with_sizes = long.ratings.join(long.users, "user_id")
    top = top_per_group(
        with_sizes, ["business_id"], [desc("history_size"), "user_id"], top_n
    )
    return stage(top.select(long.ratings.columns))


def _lookup_deferred_co_ratings(
    pairs: DataFrame, deferred: DataFrame, non_deferred: DataFrame
) -> DataFrame:
    """Return the co-ratings of ``pairs`` in which at least one rating was deferred."""

    def join_deferred(side: str, other: str, other_ratings: DataFrame) -> DataFrame:
        with_rater = pairs.join(alias_for_side(deferred, side), f"business_{side}")
        return with_rater.join(
            alias_for_side(other_ratings, other), ["user_id", f"business_{other}"]
        )

    deferred_on_a = join_deferred("a", "b", non_deferred.unionByName(deferred))
    return deferred_on_a.unionByName(join_deferred("b", "a", non_deferred))
