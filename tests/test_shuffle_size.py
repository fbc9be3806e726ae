"""Shuffle size of the predictors, using synthetic ratings and long string ids."""

from itertools import combinations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import xxhash64

from starcast.operators.co_ratings import RatingMatrix, co_rating_sums
from starcast.operators.neighbourhood import NeighbourhoodModel
from starcast.operators.numbering import Numbering, PairNumbering
from starcast.operators.ratings import PAIR_KEY, aggregate_ratings
from starcast.operators.recommendation import recommend
from starcast.sources.scratch import stage
from starcast.streaming.scoring import NeighbourhoodScoring
from tests.helpers import (
    assert_rows,
    capture_executed_plans,
    sum_operator_metric,
    collect_sorted_rows,
)


@pytest.fixture(scope="module")
def ratings(spark):
    """Return ratings from 200 users who each rate 50 of 101 businesses."""
    df = spark.range(10_000).selectExpr(
        "sha2(string(id DIV 50), 512) AS user_id",
        "sha2(string((id DIV 50 + id % 50 * (id DIV 50 % 100 + 1)) % 101), 512) AS business_id",
        "double(pmod(hash(id), 5) + 1) AS stars",
    )
    return stage(df)


@pytest.fixture(scope="module")
def catalogs(table):
    return (
        table([("any", 3.0)], "user_id string, average_stars double"),
        table([("any", 2.5)], "business_id string, stars double"),
    )


def test_encoded_ids_are_consecutive_and_preserve_sort_order(table, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    names = sorted(
        ["", " a", "A", "a", "é", "\uffff", "\U0001f600", *map(str, range(40))]
    )
    df = table([(name, name) for name in [*names, None] * 2], "id string, name string")
    numbering = Numbering.of("id", df)
    encoded = numbering.encode(df, "id")
    assert_rows(encoded, [*enumerate(names), (None, None)] * 2)
    assert_rows(numbering.decode(encoded, "id"), collect_sorted_rows(df))


def test_co_rating_shuffle_records_are_linear_in_rating_count(spark):
    ratings = spark.range(4000).selectExpr("id DIV 200 AS user_id", "id AS business_id")
    sums = co_rating_sums(RatingMatrix.of(ratings))
    assert sum_operator_metric(sums, "Exchange", "shuffleRecordsWritten") <= 4000


def test_co_rating_sums_are_correct_when_business_exceeds_max_task_cost(
    spark, monkeypatch
):
    monkeypatch.setattr("starcast.operators.co_ratings._MAX_TASK_COST", 1000)
    ratings = spark.range(2000).selectExpr(
        "id DIV 2 AS user_id", "if(id % 2 = 0, 0, id % 20) AS business_id"
    )
    sums = co_rating_sums(RatingMatrix.of(ratings))
    assert_rows(sums, [(0, business, 100) for business in range(1, 20, 2)])
    assert sum_operator_metric(sums, "Exchange", "shuffleRecordsWritten") < 1500


def test_recommend_does_not_shuffle_an_id_list_per_rating(ratings, catalogs):
    recommendations = recommend(NeighbourhoodModel.fit(ratings, *catalogs))
    max_bytes_per_rating = 10 * len(ratings.first().business_id)
    assert (
        sum_operator_metric(recommendations, "Exchange", "dataSize")
        < max_bytes_per_rating * ratings.count()
    )


def test_undefined_neighbour_short_circuits_history_join(ratings, catalogs):
    users = ratings.select("user_id").distinct()
    single_rater_ratings = users.selectExpr("user_id", "user_id || '!'", "4D")
    model = NeighbourhoodModel.fit(ratings.union(single_rater_ratings), *catalogs)
    predictions = model.predict(ratings.select("user_id", "business_id"))
    assert_rows(predictions.groupBy("path").count(), [("undefined_neighbour", 10_000)])
    assert sum_operator_metric(predictions, "Join") < 5 * 10_000


@pytest.mark.parametrize(("first", "bytes_per_pair"), [(0, 5), (2**31 - 100, 9)])
def test_co_rated_ids_are_shuffled_as_narrowest_integer_type(
    spark, first, bytes_per_pair
):
    ratings = spark.range(600).selectExpr(
        "id % 3 AS user_id", f"{first} + id DIV 3 AS business_id"
    )
    sums = co_rating_sums(RatingMatrix.of(ratings))
    expected = [(a, b, 3) for a, b in combinations(range(first, first + 200), 2)]
    assert_rows(sums, expected)
    assert sum_operator_metric(sums, "Exchange", "dataSize") < bytes_per_pair * 3 * len(
        expected
    )


def test_id_encoding_shuffles_hashes_and_resolves_collisions(
    ratings, catalogs, monkeypatch
):
    def hash_with_initial_collisions(column, seed):
        return xxhash64(column) if seed else xxhash64(column) % 3

    numbering = PairNumbering.of(ratings, *catalogs)
    monkeypatch.setattr(
        "starcast.operators.numbering._hashed", hash_with_initial_collisions
    )
    monkeypatch.setattr("starcast.operators.numbering.stage", lambda df: df)
    encoded, *_ = numbering.stage_with_catalogs(ratings, *catalogs)
    assert_rows(numbering.decode(encoded), collect_sorted_rows(ratings))
    id_bytes = len(ratings.first().user_id)
    assert (
        sum_operator_metric(encoded, "Exchange", "shuffleBytesWritten")
        < id_bytes / 2 * ratings.count()
    )


def test_aggregating_raw_ratings_by_encoded_ids_matches_string_ids(table, catalogs):
    stars = [1.0, 2.0, 2.0, None, float("nan")]
    raw_ratings = table(
        [(user, "b", value) for user in ("u", "U", None) for value in stars]
    )
    numbering = PairNumbering.of(raw_ratings, *catalogs)
    encoded, *_ = numbering.stage_with_catalogs(raw_ratings, *catalogs, raw=True)
    assert_rows(
        numbering.decode(encoded).select(*PAIR_KEY, "stars"),
        collect_sorted_rows(aggregate_ratings(raw_ratings)),
    )


def test_stream_computes_rarest_businesses_once_across_batches(
    spark, ratings, catalogs, tmp_path
):
    model = NeighbourhoodModel.fit(ratings, *catalogs)
    with capture_executed_plans() as plans:
        job = NeighbourhoodScoring(spark, str(tmp_path), model)
        for commit in range(2):
            job.apply(job.transform(ratings.limit(5)), commit)
    assert sum("min_by" in plan for plan in plans) == 1


def test_explain_does_not_shuffle_a_string_id_per_neighbour(ratings, catalogs):
    explanations = NeighbourhoodModel.fit(ratings, *catalogs).explain(
        ratings.select(PAIR_KEY)
    )
    assert explanations.count() == 49 * ratings.count()
    id_bytes = len(ratings.first().business_id)
    totals = explanations.agg(F.max("neighbour_id"), F.sum("contribution"))
    assert (
        sum_operator_metric(totals, "Exchange", "dataSize")
        < id_bytes * 49 * ratings.count()
    )
