"""Tests for rescoring stored predictions, using synthetic ratings."""

from datetime import datetime
from unittest.mock import patch

from starcast.operators.neighbourhood import NeighbourhoodModel
from starcast.plans.refresh import PredictionStore
from tests.helpers import assert_rows


def test_rescoring_uses_integer_ids_and_resolves_business_found_only_in_similarities(
    spark, table, tmp_path
):
    users = table([("any", 3.0)], "user_id string, average_stars double")
    businesses = table([("any", 3.0)], "business_id string, stars double")
    store = PredictionStore(spark, str(tmp_path), users, businesses)
    ratings = table([(user, business, 5.0) for user in "xyz" for business in "ab"])
    store.initialize(
        ratings, table([("ann", "a")], "user_id string, business_id string")
    )
    feed = table([(1, "ann", "b", 4.0, *[datetime(2024, 1, 5)] * 2)], "rating_feed")
    original_neighbours = NeighbourhoodModel.neighbours
    with patch.object(
        NeighbourhoodModel, "neighbours", autospec=True, side_effect=original_neighbours
    ) as neighbours_spy:
        store.refresh(feed)
    assert {
        dtype
        for call in neighbours_spy.call_args_list
        for _, dtype in call.args[1].dtypes
    } == {"bigint"}
    assert_rows(store.read(), [("ann", "a", 4.0, "neighbours")])
