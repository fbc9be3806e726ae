"""Robust scaling: centre each feature on its median and divide by its interquartile range (IQR).

Spark ML's ``RobustScaler`` approximates the quartiles and zeroes out features with a zero IQR,
which would erase every sparse binary feature. Here such features are centred but not scaled.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, expr, posexplode, stddev_pop, transform, when

from starcast.functions.arrays import constant_array
from starcast.functions.numbers import EPSILON, clip, snap_to_zero
from starcast.operators.skew import with_running_totals
from starcast.sources.tables import create_local_dataframe

_QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}
# Number of Arrow batches a task summarizes at once: a million values at the default batch size.
_SUMMARY_BATCHES = 100


def _with_feature_names(stats: DataFrame, names: Sequence[str]) -> DataFrame:
    """Return one row per feature with its name and statistics, which are null if missing."""
    schema = "feature_index int, feature_name string"
    features = create_local_dataframe(
        stats.sparkSession, list(enumerate(names)), schema
    )
    return features.join(stats, "feature_index", "left")


def _with_divisor(quartiles: DataFrame) -> DataFrame:
    iqr = expr("q3 - q1")
    return quartiles.withColumn("divisor", when(iqr >= EPSILON, iqr).otherwise(1.0))


def exact_quartiles(
    value_counts: DataFrame, names: Sequence[str], bins: int = 0
) -> DataFrame:
    """Compute linearly interpolated ``q1``, ``median`` and ``q3``, and a ``divisor``, per feature.

    ``value_counts`` holds the number of ``rows`` for each ``feature_index`` and distinct ``value``.
    Ranks come from a distributed running total, so a feature's values never have to fit in memory.
    If ``bins`` is set, ``cuts`` holds the minimum and the upper edge of each equal-frequency bin.
    """
    counts = value_counts.where("value IS NOT NULL")
    ranked = with_running_totals(counts, ["feature_index"], ["value"], "rows")

    def quantile(probability: float) -> Column:
        position = f"{probability} * (group_total - 1)"
        lower = f"max(if(preceding <= floor({position}), value, NULL))"
        upper = f"max(if(preceding <= ceil({position}), value, NULL))"
        return expr(f"{lower} + ({upper} - {lower}) * max(({position}) % 1)")

    agg_exprs = [
        quantile(probability).alias(name) for name, probability in _QUARTILES.items()
    ]
    if bins:
        to_bin = f"* {bins} DIV group_total"
        is_bin_edge = (
            f"preceding = 0 OR preceding {to_bin} < (preceding + rows) {to_bin}"
        )
        agg_exprs.append(
            expr(f"collect_set(value) FILTER (WHERE {is_bin_edge}) AS cuts")
        )
    return _with_divisor(
        _with_feature_names(ranked.groupBy("feature_index").agg(*agg_exprs), names)
    )


def compute_approximate_quartiles(
    value_counts: DataFrame, names: Sequence[str], accuracy: int = 2_000
) -> DataFrame:
    """Approximate ``exact_quartiles`` for inputs too large to shuffle and rank.

    ``value_counts`` may contain duplicate values. Each task splits its local values of a feature
    into ``accuracy`` equal-weight buckets and emits only the maximum of each. The rank error is
    therefore at most the row count divided by ``accuracy``.
    """
    non_null = value_counts.where("value IS NOT NULL").select(
        "feature_index", "value", "rows"
    )

    def summarize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        while chunk := list(islice(batches, _SUMMARY_BATCHES)):
            keys = ["feature_index", "value"]
            counts = (
                pa.Table.from_batches(chunk)
                .to_pandas()
                .groupby(keys, as_index=False)
                .sum()
            )
            weights = counts.groupby("feature_index")["rows"]
            bucket_ids = (
                (weights.cumsum() - counts["rows"])
                * accuracy
                // weights.transform("sum")
            )
            buckets = counts.groupby(
                ["feature_index", bucket_ids.rename("part")], as_index=False
            )
            summary = buckets.agg({"value": "max", "rows": "sum"})
            yield pa.RecordBatch.from_pandas(summary, chunk[0].schema)

    summaries = non_null.mapInArrow(summarize_partition, non_null.schema).groupBy(
        "feature_index", "value"
    )
    return exact_quartiles(summaries.agg(F.sum("rows").alias("rows")), names)


def profile_features(feature_matrix: DataFrame, names: Sequence[str]) -> DataFrame:
    """Compute each feature's training mean, stddev, correlation with stars, and target-set mean."""
    exploded = feature_matrix.select(
        "*", posexplode("features").alias("feature_index", "value")
    )
    grouped = (
        exploded.where("value IS NOT NULL")
        .selectExpr(
            "feature_index",
            "if(dataset = 'train', value, NULL) AS train",
            "if(dataset = 'train', stars, NULL) AS stars",
            "if(dataset = 'target', value, NULL) AS target",
        )
        .groupBy("feature_index")
    )
    values_vary = expr("min(train) < max(train)")
    stars_vary = expr("min(stars) < max(stars)")
    correlation = expr(
        "try_divide(covar_pop(train, stars), stddev_pop(train) * stddev_pop(stars))"
    )
    profile = grouped.agg(
        avg("train").alias("train_mean"),
        when(values_vary, stddev_pop("train"))
        .when(~values_vary, 0.0)
        .alias("train_stddev"),
        avg("target").alias("target_mean"),
        when(values_vary & stars_vary, clip(correlation, -1.0, 1.0)).alias(
            "correlation"
        ),
    )
    return _with_feature_names(profile, names)


@dataclass(frozen=True)
class Scaler:
    """A fitted robust scaler holding each feature's median and divisor, in feature order."""

    medians: Sequence[float | None]
    divisors: Sequence[float]

    @classmethod
    def from_quartiles(cls, quartiles: DataFrame) -> "Scaler":
        """Build a scaler from exact or approximate quartiles with one row per feature."""
        return cls.from_rows(sorted(quartiles.collect()))

    @classmethod
    def from_rows(cls, rows: Sequence[Row]) -> "Scaler":
        """Build a scaler from quartile rows already collected in feature order."""
        return cls([row["median"] for row in rows], [row["divisor"] for row in rows])

    def scale_value(self, value: float | None, feature: int) -> float | None:
        """Scale a single value, matching the result of ``scale`` exactly."""
        if value is None or self.medians[feature] is None:
            return None
        scaled = (value - self.medians[feature]) / self.divisors[feature]
        return 0.0 if abs(scaled) < EPSILON else scaled

    def scale(self, values: Column, first_feature: int = 0) -> Column:
        """Scale an array column of features starting at feature index ``first_feature``."""
        medians = constant_array(self.medians[first_feature:], "double")
        divisors = constant_array(self.divisors[first_feature:], "double")
        return transform(
            values, lambda x, i: snap_to_zero((x - medians[i]) / divisors[i])
        )
