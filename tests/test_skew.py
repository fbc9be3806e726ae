"""Skew-handling operators match their naive equivalents and distribute hot keys across tasks."""

from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from starcast.operators.ratings import paginate_business_raters, count_ratings
from starcast.operators.skew import (
    prepare_skew_join_lookup,
    with_running_totals,
    tiled_join,
    top_per_group,
)
from starcast.session import SKEW_SETTINGS
from starcast.sources.scratch import stage
from starcast.sources.tables import read_table
from tests.helpers import assert_rows, get_final_plan, collect_sorted_rows

# Lower the thresholds so a few thousand rows are planned like terabytes under the usual settings.
LARGE_DATA_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
}


@pytest.fixture(scope="module")
def hot_ratings(spark):
    """Return 30,000 ratings, half of them for a single business."""
    return spark.range(0, 30_000, numPartitions=8).selectExpr(
        "md5(string(id)) AS user_id",
        "if(id % 2 = 0, 'hot', string(id % 999)) AS business_id",
        "double(id % 5) AS stars",
    )


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(
    st.dictionaries(
        st.tuples(st.sampled_from("aab"), st.integers(0, 99)), st.integers(1, 9)
    )
)
def test_running_totals_match_python_reference(table, weights):
    rows = sorted((*key, weight) for key, weight in weights.items())
    prefix_sums, totals = [], Counter()
    for group, _, weight in rows:
        prefix_sums.append(totals[group])
        totals[group] += weight
    df = table(rows, "grp string, pos int, weight bigint")
    assert_rows(
        with_running_totals(df, ["grp"], ["pos"], "weight", window_rows=2),
        [
            (*row, prefix_sum, totals[row[0]])
            for row, prefix_sum in zip(rows, prefix_sums)
        ],
    )


def test_ungrouped_running_totals_assign_global_row_numbers(spark):
    numbered = with_running_totals(
        spark.range(500).repartition(3), [], ["id"], window_rows=10
    )
    assert_rows(numbered, [(n, n, 500) for n in range(500)])


def test_paginating_hot_business_returns_all_raters_in_order(hot_ratings):
    pages = collect_sorted_rows(
        paginate_business_raters(hot_ratings, 700).filter("business_id = 'hot'")
    )
    assert [page[1:3] for page in pages] == [
        (page_no, 15_000) for page_no in range(1, 23)
    ]
    assert [len(page[3]) for page in pages] == [700] * 21 + [300]
    raters = collect_sorted_rows(
        hot_ratings.filter("business_id = 'hot'").drop("business_id")
    )
    assert [rater for page in pages for rater in page[3]] == raters


def test_tiled_join_matches_inner_join_and_distributes_hot_key(spark):
    left = spark.range(300).selectExpr("if(id < 200, 0, id % 40) AS key", "id AS a")
    right = spark.range(200).selectExpr("if(id < 150, 0, id % 60) AS key", "id AS b")
    joined = tiled_join(left, right, "key", ["a", "b"], tile_rows=16)
    assert_rows(joined, collect_sorted_rows(left.join(right, "key")))
    partition_sizes = [
        count
        for _, count in collect_sorted_rows(
            joined.groupBy(spark_partition_id()).count()
        )
    ]
    assert (
        max(partition_sizes)
        < 2 * sum(partition_sizes) / spark.sparkContext.defaultParallelism
    )


def test_top_per_group_applies_partial_limit_before_shuffle(hot_ratings):
    plan = get_final_plan(top_per_group(hot_ratings, ["business_id"], ["user_id"], 10))
    assert "Partial" in plan.split("Exchange")[1]


@pytest.mark.parametrize("prepare", [stage, prepare_skew_join_lookup])
def test_lookup_too_large_to_broadcast_uses_skew_join(hot_ratings, configure, prepare):
    configure(LARGE_DATA_SETTINGS)
    counts = prepare(count_ratings(hot_ratings, "business_id"))
    assert "skew=true" in get_final_plan(
        hot_ratings.join(counts, "business_id", "left")
    )


def test_read_table_applies_skew_settings_to_external_session(
    spark, hot_ratings, configure, small_tables
):
    configure(LARGE_DATA_SETTINGS | SKEW_SETTINGS)
    for config_key in SKEW_SETTINGS:
        spark.conf.unset(config_key)

    def get_join_plan():
        counts = stage(count_ratings(hot_ratings, "business_id"))
        return get_final_plan(
            hot_ratings.join(counts, "business_id")
            .groupBy("business_id")
            .agg(F.max("user_id"))
        )

    assert "skew=true" not in get_join_plan()
    read_table(spark, small_tables, "train_ratings")
    assert "skew=true" in get_join_plan()
