"""Merges produce the same tables regardless of batching, failures or retries."""

import json
from datetime import datetime
from unittest.mock import patch

import pytest
from pyspark.sql.functions import expr

from starcast.operators import recount
from starcast.plans.deliveries import CheckinTotals
from starcast.plans.refresh import PredictionStore, SimilarityStore
from starcast.queries import deliveries, deliveries_sql, neighbourhoods_sql
from starcast.queries.common import (
    target_pairs,
    load_training_ratings,
    load_users_and_businesses,
)
from starcast.sources.tables import read_table
from tests.helpers import (
    assert_matches_sql,
    assert_rows,
    sum_operator_metric,
    inject_failure,
)

NOON = datetime(2024, 1, 1, 12)


def deliver(folder, filename, records):
    """Write records to a JSON Lines file that ends with a deliberately truncated line."""
    folder.mkdir(exist_ok=True)
    (folder / filename).write_text(
        "".join(f"{json.dumps(record)}\n" for record in records) + '{"bus'
    )
    return str(folder)


def make_business(business_id, stars):
    return {"business_id": business_id, "stars": stars, "review_count": 1, "is_open": 1}


def test_checkin_file_is_merged_exactly_once_after_failure(spark, table, tmp_path):
    totals = CheckinTotals(spark, f"{tmp_path}/store")
    totals.initialize(table([("b", {"Mon-1": 100})], "checkins"))
    input_dir = deliver(
        tmp_path / "in", "1.json", [{"business_id": "b", "time": {"Mon-2": 1}}] * 2
    )
    with inject_failure(totals.merged_files, "write"):
        totals.merge(input_dir)
    assert_rows(totals.read(), [("b", 1, 0, 100)])
    totals.merge(input_dir)
    deliver(
        tmp_path / "in", "2.json", [{"business_id": "b", "time": {"Mon": 10, "Sun": 5}}]
    )
    totals.merge(input_dir)
    totals.merge(input_dir)
    assert_rows(totals.read(), [("b", 0, 5, 5), ("b", 1, 12, 112)])


def test_refresh_inserts_and_deletes_similarities(spark, table, tmp_path):
    businesses = table(
        [(business, 3.0, 1, 1, None) for business in "abc"], "businesses"
    )
    store = SimilarityStore(spark, str(tmp_path), businesses)
    store.initialize(
        table([(user, business, 5.0) for user in "xyz" for business in "ab"])
    )
    assert_rows(store.read(), [("a", "b", 3, 1.0, 1.0)])
    events = [(user, *rating) for user in "xyz" for rating in [("b", 3.0), ("c", 1.0)]]
    store.refresh(
        table(
            [(n, *event, NOON, NOON) for n, event in enumerate(events)], "rating_feed"
        )
    )
    assert_rows(store.read(), [("a", "c", 3, -1.0, -1.0)])


def test_small_update_to_hot_business_does_not_pair_unchanged_raters(spark):
    ratings = spark.range(60_000).selectExpr(
        "string(id DIV 3) AS user_id",
        "if(id % 3 = 0, 'hot', string(id % 3000)) AS business_id",
    )
    changed_ratings = ratings.filter("business_id = 'hot' AND int(user_id) < 10")
    expected = [(str(n), "hot", 20) for n in range(30) if n % 3]

    def recompute_sums():
        return recount.recompute_co_rating_sums(
            changed_ratings, lambda ids: ratings.join(ids, ids.columns, "semi"), {}
        )

    sums = recompute_sums()
    assert_rows(sums, expected)
    assert sum_operator_metric(sums, "Join") <= 2 * 20 * len(expected)
    with patch.object(recount, "PAIRING_COST", 0):
        assert_rows(recompute_sums(), expected)


@pytest.mark.parametrize("pairing_cost", [0, 10**9])
def test_both_recompute_strategies_match_full_refresh(
    spark, awkward_tables, pairing_cost
):
    with patch.object(recount, "PAIRING_COST", pairing_cost):
        refreshed = deliveries.similarity_refresh(spark, awkward_tables)
    assert_matches_sql(refreshed, deliveries_sql.REFRESHED_SIMILARITY, awkward_tables)


def test_split_interrupted_and_replayed_feed_matches_full_refresh(
    spark, awkward_tables, tmp_path
):
    data_dir = awkward_tables
    feed = read_table(spark, data_dir, "rating_feed")
    store = PredictionStore(
        spark, str(tmp_path), *load_users_and_businesses(spark, data_dir)
    )
    store.initialize(
        load_training_ratings(spark, data_dir), target_pairs(spark, data_dir)
    )
    with inject_failure(store.ratings, "commit"):
        store.refresh(feed)
    assert_matches_sql(store.read(), neighbourhoods_sql.ITEM_CF_PREDICTIONS, data_dir)

    store.refresh(feed.filter("event_id > 900"))
    store.refresh(feed.filter("event_id <= 900"))
    store.refresh(feed)
    for keyed_table in (store.table, store.similarities.table, store.ratings.table):
        assert keyed_table.changes(2).isEmpty()

    merged_sql = deliveries_sql.MERGED_RATINGS
    full_refresh_ctes = (
        f"WITH ratings AS ({merged_sql}), {neighbourhoods_sql.PREDICTIONS}"
    )
    assert_matches_sql(store.ratings.read().drop("rated_at"), merged_sql, data_dir)
    assert_matches_sql(
        store.similarities.read(), f"{full_refresh_ctes} FROM similarities", data_dir
    )
    predictions_sql = f"{full_refresh_ctes} SELECT user_id, business_id, prediction, path FROM predictions"
    assert_matches_sql(store.read(), predictions_sql, data_dir)
    invalid_events_sql = """
        SELECT DISTINCT * FROM rating_feed
        WHERE user_id || business_id || rated_at IS NULL OR isfinite(stars) IS NOT TRUE"""
    assert_matches_sql(
        store.ratings.quarantine.read().drop("defect"), invalid_events_sql, data_dir
    )


@pytest.mark.parametrize("only_new", [False, True])
def test_large_update_is_recomputed_without_lookups(table, only_new):
    new_ratings = [(user, "c", 1.0) for user in "xyz"]
    old_ratings = [
        (user, business, 5.0)
        for user in "xyz"
        for business in ("ab" if only_new else "abc")
    ]
    terms = {"stars": expr("stars_a + stars_b")}
    sums = recount.recompute_co_rating_sums(
        table(new_ratings), None, terms, earlier=table(old_ratings), only_new=only_new
    )
    assert_rows(sums, [("a", "c", 3, 18.0), ("b", "c", 3, 18.0)])


def test_large_feed_replaces_ratings_without_looking_up_affected_rows(
    spark, table, tmp_path
):
    businesses = table(
        [(business, 3.0, 1, 1, None) for business in "abc"], "businesses"
    )
    store = SimilarityStore(spark, str(tmp_path), businesses)
    store.initialize(
        table([(user, business, 5.0) for user in "xyz" for business in "abc"])
    )
    feed = table(
        [(n, user, "c", 1.0, NOON, NOON) for n, user in enumerate("xyz")], "rating_feed"
    )
    with patch(
        "starcast.plans.refresh.RatingUpdate.ratings_of", side_effect=AssertionError
    ):
        store.refresh(feed)
    negative_similarities = [(business, "c", 3, -1.0, -1.0) for business in "ab"]
    assert_rows(store.read(), [("a", "b", 3, 1.0, 1.0), *negative_similarities])
