"""Test the Bloom filter applied before a join, using synthetic join keys."""

import pytest

from starcast.llm.sieve import bloom_prefilter


@pytest.mark.parametrize("key_count, most", [(1000, 4500), (0, 20_000), (10**12, 1010)])
def test_keeps_each_matching_row_exactly_once_for_any_filter_size(
    spark, key_count, most
):
    probe_df = spark.range(-10_000, 10_000).selectExpr("id * 64 AS key", "id")
    build_df = probe_df.filter("id % 20 = 0")
    filtered_df = bloom_prefilter(probe_df, build_df.union(build_df), "key", key_count)
    assert filtered_df.columns == probe_df.columns
    ids = sorted(row.id for row in filtered_df.collect())
    assert [n for n in ids if n % 20 == 0] == list(range(-10_000, 10_000, 20))
    assert len(ids) <= most


def test_empty_build_side_filters_out_all_rows(spark):
    assert bloom_prefilter(spark.range(100), spark.range(0), "id", 0).isEmpty()
