"""Latent factors fitted to the baseline's residuals by alternating least squares (ALS).

With one side's factors fixed, each id on the other side has a small linear system whose terms are
sums over its ratings. These sums are an ordinary aggregation, so even an id with a third of all
ratings is partially aggregated across many tasks and solved like any other. A partial aggregate is
several times larger than a vector, so all other (non-hot) ids are repartitioned by key first.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrow_udf,
    coalesce,
    col,
    expr,
    lit,
    zip_with,
)

from starcast.operators.baseline import with_baseline
from starcast.operators.numbering import PairNumbering
from starcast.operators.ratings import PAIR_KEY, count_ratings
from starcast.sources.scratch import stage

_HOT_KEY_THRESHOLD = 100_000


@dataclass(frozen=True)
class FactorSettings:
    """Settings for alternating least squares."""

    rank: int = 8
    sweeps: int = 5
    # L2 penalty on each factor vector, scaled by its id's rating count.
    regularization: float = 0.3
    seed: int = 0


@dataclass(frozen=True)
class FactorModel:
    """User and business factors keyed by id, and the catalogs used to compute the baseline."""

    user_factors: DataFrame
    business_factors: DataFrame
    users: DataFrame
    businesses: DataFrame

    @classmethod
    def fit(
        cls,
        ratings: DataFrame,
        users: DataFrame,
        businesses: DataFrame,
        settings: FactorSettings | None = None,
    ) -> "FactorModel":
        """Fit factor vectors whose dot product approximates stars minus baseline."""
        settings = settings or FactorSettings()
        residual_expr = "coalesce(stars - baseline, 0) AS residual"
        indexer = PairNumbering.of(ratings, users, businesses)
        indexed = indexer.stage_with_catalogs(ratings, users, businesses)
        residuals = stage(with_baseline(*indexed).selectExpr(*PAIR_KEY, residual_expr))
        hot_keys = {
            side: _find_skewed_keys(residuals, f"{side}_id")
            for side in ("user", "business")
        }
        factors = {"business": _init_factor_vectors(indexer.businesses.table, settings)}
        for side, fixed_side in [
            ("user", "business"),
            ("business", "user"),
        ] * settings.sweeps:
            solved = solve_factors(
                residuals, factors[fixed_side], side, settings, hot_keys[side]
            )
            factors[side] = stage(solved)
        user_factors = indexer.users.decode(factors["user"], "user_id")
        business_factors = indexer.businesses.decode(factors["business"], "business_id")
        return cls(user_factors, business_factors, users, businesses)

    def predict(self, pairs: DataFrame) -> DataFrame:
        """Predict each pair as its baseline plus the dot product if both ids are ``known``.

        Predictions are not clipped.
        """
        products = zip_with("user_factors", "business_factors", lambda a, b: a * b)
        dot_product = aggregate(products, lit(0.0), lambda acc, x: acc + x)
        # Alternate the join keys: adaptive query execution cannot split a skewed partition in
        # either of two consecutive joins on the same key.
        baselines = with_baseline(pairs, self.users, self.businesses)
        with_user_factors = baselines.join(self.user_factors, "user_id", "left")
        return with_user_factors.join(
            self.business_factors, "business_id", "left"
        ).select(
            *PAIR_KEY,
            expr("user_factors IS NOT NULL AND business_factors IS NOT NULL AS known"),
            "baseline",
            "user_factors",
            "business_factors",
            (col("baseline") + coalesce(dot_product, lit(0.0))).alias("prediction"),
        )


def solve_factors(
    residuals: DataFrame,
    fixed_factors: DataFrame,
    side: str,
    settings: FactorSettings,
    hot: Sequence | None = None,
) -> DataFrame:
    """Solve for the least-squares factors of ``side``, given the other side's (id, vector) rows.

    The ``hot`` ids (all ids by default) are partially aggregated before the shuffle.
    """
    rank, (fixed_key, fixed_col) = settings.rank, fixed_factors.columns
    triu_indices = list(combinations_with_replacement(range(rank), 2))
    sum_exprs = [
        *(
            f"sum({fixed_col}[{i}] * {fixed_col}[{j}] + {settings.regularization * (i == j)}D)"
            for i, j in triu_indices
        ),
        *(f"sum({fixed_col}[{i}] * residual)" for i in range(rank)),
    ]

    @arrow_udf("array<double>")
    def solve(systems: pa.Array) -> pa.Array:
        terms = systems.flatten().to_numpy().reshape(len(systems), -1)
        matrices, (rows, cols) = np.empty((len(systems), rank, rank)), zip(
            *triu_indices, strict=True
        )
        matrices[:, rows, cols] = matrices[:, cols, rows] = terms[:, :-rank]
        vectors = np.linalg.solve(matrices, terms[:, -rank:, None])
        return pa.FixedSizeListArray.from_arrays(vectors.ravel(), rank).cast(
            pa.list_(pa.float64())
        )

    vector = solve(expr(f"array({', '.join(sum_exprs)})")).alias(f"{side}_factors")
    key = f"{side}_id"
    joined = residuals.join(fixed_factors, fixed_key)
    if hot is None:
        return joined.groupBy(key).agg(vector)
    is_hot = col(key).isin(list(hot))
    repartitioned = (
        joined.filter(~is_hot).select(key, fixed_col, "residual").repartition(key)
    )
    solved = repartitioned.groupBy(key).agg(vector)
    return (
        solved.union(joined.filter(is_hot).groupBy(key).agg(vector)) if hot else solved
    )


def _find_skewed_keys(residuals: DataFrame, key: str) -> list[int]:
    hot_keys = count_ratings(residuals, key).filter(
        col("rating_count") > _HOT_KEY_THRESHOLD
    )
    return [row[key] for row in hot_keys.collect()]


def _init_factor_vectors(id_mapping: DataFrame, settings: FactorSettings) -> DataFrame:
    """Initialize each business's factors in [-1, 1), deterministically from its id and the seed."""
    values = [
        F.hash("_id", lit(settings.seed), lit(i)) / 2**31 for i in range(settings.rank)
    ]
    return id_mapping.select("_number", array(*values)).toDF(
        "business_id", "business_factors"
    )
