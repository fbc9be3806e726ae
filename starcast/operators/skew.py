"""Skew-resistant ranking, row numbering and many-to-many joins.

Aggregations already handle skew through partial aggregation before the shuffle, and adaptive
query execution (AQE) splits the hot keys of lookup joins. This module covers the remaining cases,
where Spark would send all rows for a key to a single task.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    count_if,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
)

from starcast.session import compute_task_count
from starcast.sources.scratch import stage, stage_with_metrics

_MAX_TASK_OUTPUT = 50_000_000


def prepare_skew_join_lookup(aggregated: DataFrame) -> DataFrame:
    """Prepare a per-key aggregate as the lookup side of a skewed join, without staging it.

    AQE splits a hot key only if both sides come directly from a shuffle. Without this hint the
    join would reuse the aggregate's partitioning, and the hot key would not be split.
    """
    return aggregated.hint("rebalance")


def top_per_group(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the top ``k`` rows of each group, with their 1-based rank in ``place``.

    This form lets Spark apply the window group limit within each task before the shuffle.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(col("place") <= k)


def with_running_totals(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str],
    weight_col: str | None = None,
    window_rows: int = 10_000,
) -> DataFrame:
    """Add ``preceding``, the total weight of earlier rows in the group, and ``group_total``.

    The default weight is 1, which makes ``preceding`` a 0-based row number. If ``group_by`` is
    empty, all rows form one group. Inputs over ``window_rows`` rows are range-partitioned and
    summed per partition, so only the partition subtotals pass through a group-wide window.
    """
    weights = col(weight_col) if weight_col else lit(1)
    df, metrics = stage_with_metrics(df, size=count("*"))
    if metrics["size"] <= window_rows:
        return df.select("*", *_window_totals(weights, group_by, order_by))
    # Range boundaries are sampled, so stage the result to keep them stable for downstream reads.
    partitioned = stage(
        df.repartitionByRange(*group_by, *order_by).withColumn(
            "_range", spark_partition_id()
        )
    )
    range_key = [*group_by, "_range"]
    subtotals = partitioned.groupBy(range_key).agg(F.sum(weights).alias("_subtotal"))
    offsets = subtotals.select(
        *range_key, *_window_totals(col("_subtotal"), group_by, ["_range"])
    )
    local_preceding, _ = _window_totals(weights, range_key, order_by)
    return partitioned.join(offsets, range_key).select(
        *df.columns,
        (col("preceding") + local_preceding).alias("preceding"),
        "group_total",
    )


def _window_totals(
    weights: Column, group_by: Sequence[str], order_by: Sequence[str]
) -> list[Column]:
    group_window = Window.partitionBy(*group_by)
    running_window = group_window.orderBy(*order_by).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    preceding = F.sum(weights).over(running_window) - weights
    return [
        preceding.alias("preceding"),
        F.sum(weights).over(group_window).alias("group_total"),
    ]


def tiled_join(
    left: DataFrame,
    right: DataFrame,
    join_key: str,
    id_cols: Sequence[str],
    tile_rows: int,
) -> DataFrame:
    """Inner join with hot keys salted into tiles of roughly ``tile_rows`` rows per side.

    AQE detects skew by input bytes, so it misses keys with a modest input but a huge join output.
    Each side of such a key is salted with a hash of its column in ``id_cols`` and replicated across
    the other side's salts, so every combination of salts (a tile) has its own join key.
    """
    tagged_keys = left.select(join_key, lit(True).alias("_left")).union(
        right.select(join_key, lit(False))
    )
    left_count = count_if(col("_left"))
    right_count = count_if(~col("_left"))
    key_stats = tagged_keys.groupBy(join_key).agg(
        ceil(left_count / tile_rows).cast("int").alias("_left_slices"),
        ceil(right_count / tile_rows).cast("int").alias("_right_slices"),
        (left_count.cast("double") * right_count).alias("_output"),
    )
    hot_keys, metrics = stage_with_metrics(
        key_stats,
        keep="_output > 0 AND _left_slices + _right_slices > 2",
        output=F.sum("_output"),
    )
    if (metrics["output"] or 0) <= tile_rows**2:
        return left.join(right, join_key)
    # An explicit partition count stops AQE from coalescing tiles because their input is small.
    num_partitions = compute_task_count(
        left.sparkSession, metrics["output"], tile_rows**2, _MAX_TASK_OUTPUT
    )
    salted_key = [join_key, "_left", "_right"]

    def salt_and_replicate(
        df: DataFrame, id_col: str, side: str, other_side: str
    ) -> DataFrame:
        return (
            df.join(hot_keys, join_key, "left")
            .fillna(1, ["_left_slices", "_right_slices"])
            .select(
                *df.columns,
                pmod(F.hash(id_col), col(f"{side}_slices")).alias(side),
                explode(sequence(lit(0), col(f"{other_side}_slices") - 1)).alias(
                    other_side
                ),
            )
            .repartition(num_partitions, *salted_key)
        )

    salted_left = salt_and_replicate(left, id_cols[0], "_left", "_right")
    salted_right = salt_and_replicate(right, id_cols[1], "_right", "_left")
    # Force a sort-merge join: a broadcast would leave a key's tiles in the task that created them.
    return (
        salted_left.hint("merge").join(salted_right, salted_key).drop("_left", "_right")
    )
