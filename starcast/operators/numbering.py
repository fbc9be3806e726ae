"""Encode ids as consecutive integer indices to reduce the cost of repeated shuffles.

A random string id is several times larger than a small integer and does not compress. The encoding
preserves order, so comparisons and tie-breaks give the same results as on the original ids.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property, partial, reduce
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    isnotnull,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from starcast.functions.arrays import constant_array
from starcast.operators.ratings import PAIR_KEY, aggregate_ratings
from starcast.session import run_concurrently
from starcast.sources.scratch import stage


def _hashed(column: str, seed: int) -> Column:
    return when(isnotnull(column), xxhash64(lit(seed), column))


def _find_collision_free_seed(ids: DataFrame, column: str) -> int:
    """Return the first seed that hashes the given distinct ids without collisions."""

    def count_collisions(seed: int) -> int:
        return ids.groupBy(_hashed(column, seed)).count().filter("count > 1").count()

    return next(seed for seed in count() if not count_collisions(seed))


def build_collision_free_hash(ids: DataFrame, column: str) -> Column:
    """Build a null-preserving hash of the column, verified collision-free on distinct ``ids``."""
    return _hashed(column, _find_collision_free_seed(ids, column))


def with_hashed_ids(df: DataFrame, column: str) -> DataFrame:
    """Replace ids with collision-free hashes. Use only for ids that are compared for equality."""
    seed = _find_collision_free_seed(df.select(column).distinct(), column)
    return df.withColumn(column, _hashed(column, seed))


@dataclass(frozen=True)
class Numbering:
    """A staged lookup table mapping each ``_id`` to its zero-based index, ``_number``."""

    table: DataFrame

    @classmethod
    def of(cls, column: str, *dfs: DataFrame) -> "Numbering":
        """Index the non-null ids in ``column``, skipping DataFrames that lack the column."""
        ids = [
            df.select(col(column).alias("_id")) for df in dfs if column in df.columns
        ]
        # Deduplicating each input separately lets the optimizer skip its upstream aggregation.
        ids = reduce(DataFrame.union, [id_df.distinct() for id_df in ids])
        sorted_ids = ids.dropna().distinct().orderBy("_id")
        position_columns = {
            "part": spark_partition_id(),
            "mark": monotonically_increasing_id(),
        }
        staged_ids = stage(sorted_ids.withColumns(position_columns))
        partition_stats = sorted(
            staged_ids.groupBy("part").agg(F.min("mark"), F.count("*")).collect()
        )
        offsets = [0] * (partition_stats[-1].part + 1 if partition_stats else 0)
        start_index = 0
        for partition_id, min_row_id, row_count in partition_stats:
            offsets[partition_id], start_index = (
                start_index - min_row_id,
                start_index + row_count,
            )
        index = col("mark") + constant_array(offsets, "bigint")[col("part")]
        return cls(staged_ids.select("_id", index.alias("_number")))

    def encode(self, df: DataFrame, *columns: str) -> DataFrame:
        """Replace the ids in ``columns`` with their indices. Unknown ids become null."""
        return reduce(partial(self._replace, "_id", "_number"), columns, df)

    def decode(self, df: DataFrame, *columns: str) -> DataFrame:
        """Replace the indices in ``columns`` with the original ids."""
        return reduce(partial(self._replace, "_number", "_id"), columns, df)

    def hashed(self, df: DataFrame, column: str) -> DataFrame:
        """Replace ids with hashes that ``by_hash`` can encode. All ids must be indexed."""
        return df.withColumn(column, _hashed(column, self._seed))

    @property
    def by_hash(self) -> "Numbering":
        """The same mapping, keyed by the ``hashed`` ids."""
        return Numbering(self.hashed(self.table, "_id"))

    @cached_property
    def _seed(self) -> int:
        return _find_collision_free_seed(self.table, "_id")

    def _replace(
        self, key_column: str, value_column: str, df: DataFrame, column: str
    ) -> DataFrame:
        lookup = self.table.withColumnRenamed(key_column, column).hint("shuffle_hash")
        joined = df.join(lookup, column, "left")
        return joined.withColumn(column, col(value_column)).select(df.columns)


@dataclass(frozen=True)
class EncodedPairs:
    """Staged encoded pairs with their original ``_ids`` and ``carried`` passthrough columns."""

    table: DataFrame
    carried: Sequence[str] = ()

    @property
    def numbers(self) -> DataFrame:
        """The encoded key columns of the pairs."""
        return self.table.select(PAIR_KEY)

    def decode(self, df: DataFrame) -> DataFrame:
        """Restore the original ids and passthrough columns on rows keyed by these pairs."""
        joined = df.join(self.table.hint("merge"), PAIR_KEY)
        decoded = joined.withColumns({key: col("_ids")[key] for key in PAIR_KEY})
        return decoded.select(*df.columns, *self.carried)


@dataclass(frozen=True)
class PairNumbering:
    """Integer encodings for user ids and business ids."""

    users: Numbering
    businesses: Numbering

    @classmethod
    def of(cls, *dfs: DataFrame) -> "PairNumbering":
        """Index every ``user_id`` and ``business_id`` in the given DataFrames."""
        tasks = (partial(Numbering.of, key, *dfs) for key in PAIR_KEY)
        return cls(*run_concurrently(dfs[0].sparkSession, *tasks))

    def encode(self, df: DataFrame) -> DataFrame:
        """Replace user and business ids with their indices. Unknown ids become null."""
        return self.businesses.encode(self.users.encode(df, "user_id"), "business_id")

    def decode(self, df: DataFrame) -> DataFrame:
        """Replace user and business indices with the original ids."""
        return self.users.decode(self.businesses.decode(df, "business_id"), "user_id")

    def stage_with_catalogs(
        self,
        ratings: DataFrame,
        users: DataFrame,
        businesses: DataFrame,
        *,
        raw: bool = False
    ) -> list[DataFrame]:
        """Encode and stage the ratings, user averages and business averages.

        All ids must be indexed. They are shuffled as hashes until they are encoded. If ``raw`` is
        set, ``aggregate_ratings`` is then applied to the ratings.
        """
        ratings = self.businesses.hashed(
            self.users.hashed(ratings, "user_id"), "business_id"
        )
        users = self.users.hashed(users.select("user_id", "average_stars"), "user_id")
        hash_encoder = PairNumbering(self.users.by_hash, self.businesses.by_hash)
        ratings = hash_encoder.encode(ratings.select(*PAIR_KEY, "stars"))
        encoded_dfs = (
            aggregate_ratings(ratings) if raw else ratings,
            hash_encoder.users.encode(users, "user_id"),
            self.businesses.encode(
                businesses.select("business_id", "stars"), "business_id"
            ),
        )
        return run_concurrently(
            ratings.sparkSession, *(partial(stage, df) for df in encoded_dfs)
        )

    def of_pairs(self, pairs: DataFrame, carried: Sequence[str] = ()) -> EncodedPairs:
        """Encode distinct pairs. An unknown id gets a negative index unique to its pair."""
        fallback_index = -1 - monotonically_increasing_id()
        encoded = self.encode(
            pairs.select(*PAIR_KEY, *carried, struct(PAIR_KEY).alias("_ids"))
        )
        filled = encoded.withColumns(
            {key: coalesce(key, fallback_index) for key in PAIR_KEY}
        )
        return EncodedPairs(stage(filled), carried)
