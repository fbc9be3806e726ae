"""Test business features, imputation and scaling against worked examples."""

import math
from bisect import bisect_left, bisect_right
from unittest.mock import patch

import pytest
from pyspark.sql.functions import col

from starcast.operators import scaling
from starcast.operators.attributes import (
    attribute_flags,
    attribute_vocabulary,
    fit_vocabulary,
    flatten_attributes,
)
from starcast.operators.checkins import peak_weekdays
from starcast.operators.encoding import Catalogs, FeatureEncoder, FeatureSpace
from starcast.operators.features import (
    build_business_features,
    compute_imputation_values,
)
from starcast.operators.scaling import (
    Scaler,
    compute_approximate_quartiles,
    exact_quartiles,
)
from starcast.operators.validation import profile_rating_matrix
from starcast.queries import features
from tests.helpers import NAN, assert_rows, collect_sorted_rows

PAIR_SCHEMA = "user_id string, business_id string"
BUSINESS_FEATURE_SCHEMA = "business_id string, stars double, review_count bigint, is_open int, peak_weekday int"


@pytest.fixture(scope="module")
def catalogs(table):
    businesses = [
        ("a", 3.0, 2, 1, {"Cards": "True", "Kids": "False", "AlwaysOn": "True"}),
        ("b", 3.5, 3, 0, {"Cards": "False", "Seating": '{"patio":"False"}'}),
        ("c", 4.0, 9, 1, {"Noise": "loud", "Parking": "{'garage': False}"}),
        ("d", 4.0, 9, 1, None),
        ("e", 4.0, 9, 1, {"Kids": "True"}),
    ]
    checkins = [
        ("a", {"Fri-18": 3, "Fri-19": 1, "Sun-9": 4}),
        ("b", {"Mon-8": 2, "Mon-9": 2, "Sat-20": 3}),
        ("c", {"Tue-1": 1}),
        ("d", {"Wed-1": 1}),
        ("e", {}),
    ]
    users = [
        ("ann", 2.0, ["bob", "bob", "ann", None], {"kind": 3, "odd": None}),
        ("bob", 5.0, None, None),
        ("cy", NAN, [], {}),
    ]
    return Catalogs(
        table(users, "user_profiles"),
        table(businesses, "businesses"),
        table(checkins, "checkins"),
    )


def test_flags_cover_attributes_with_at_least_one_false_value(catalogs):
    vocabulary = fit_vocabulary(catalogs.businesses)
    assert vocabulary == ["Cards", "Kids", "patio"]
    assert_rows(
        attribute_flags(catalogs.businesses, attribute_vocabulary(catalogs.businesses)),
        [("a", [1, 0, -1]), ("b", [0, -1, -1]), ("e", [-1, 1, -1])],
    )


def test_supports_large_vocabulary(spark):
    names_sql = "transform(sequence(1000000, 1100000), n -> string(n))"
    attributes_sql = (
        f"map_from_arrays({names_sql}, array_repeat('False', 100001)) AS attributes"
    )
    businesses = spark.range(1).selectExpr("'b' AS business_id", attributes_sql)
    assert len(fit_vocabulary(businesses)) == 100_001
    assert_rows(
        attribute_flags(businesses, attribute_vocabulary(businesses)),
        [("b", [0] * 100_001)],
    )


def test_business_features_require_flags_and_checkins(catalogs):
    assert_rows(
        build_business_features(
            catalogs.businesses, peak_weekdays(catalogs.checkins), []
        ),
        [("a", 3.0, 2, 1, 0, []), ("b", 3.5, 3, 0, 1, [])],
    )


def test_flattens_only_single_valid_json_objects(table):
    attributes = {
        "repeated": '{"x":"1","x":"2","gone":"here","gone":null}',
        "typed": '{"flag": false, "deep": {"b": 1, "a": [1, 2]}, "text": "caf\\u00e9"}',
        "twice": '{"x":"1"}{"x":"2"}',
        "listed": '[{"x":"1"}]',
        "empty": "{}",
    }
    assert_rows(
        flatten_attributes(table([("a", 1.0, 1, 1, attributes)], "businesses")).drop(
            "business_id"
        ),
        [
            ("x", "2"),
            ("flag", "false"),
            ("deep", '{"b":1,"a":[1,2]}'),
            ("text", "café"),
            ("twice", attributes["twice"]),
            ("listed", attributes["listed"]),
        ],
    )


@pytest.mark.parametrize(
    ("pair_counts", "expected"),
    [
        ({"a": 1, "b": 1, "unknown": 9}, (2, 3.2, 2, 0, 2)),
        ({"b": 9, "c": 1}, (10, 3.6, 4, 0, 2)),
        ({"a": 1, "b": 9}, (10, 3.4, 3, 0, 2)),
        ({"a": 2, "b": 3, "c": 2}, (7, 3.5, 4, 1, 2)),
        ({"unknown": 1}, (0, None, None, None, None)),
    ],
)
def test_imputation_rounds_half_to_even_and_breaks_ties_by_lowest_value(
    table, pair_counts, expected
):
    business_features = table(
        [("a", 3.0, 2, 1, 5), ("b", 3.5, 3, 0, 2), ("c", 4.0, 8, 1, 6)],
        BUSINESS_FEATURE_SCHEMA,
    )
    pairs = [
        (f"u{n}", business_id)
        for business_id, count in pair_counts.items()
        for n in range(count)
    ]
    assert_rows(
        compute_imputation_values(table(pairs, PAIR_SCHEMA), business_features),
        [expected],
    )


def test_imputes_features_for_unknown_ids(table, catalogs):
    pairs = table([("ann", "a"), ("cy", "b"), ("nobody", "c")], PAIR_SCHEMA)
    encoder = FeatureEncoder.fit(catalogs, pairs, social=True)
    assert_rows(
        encoder.encode(pairs),
        [
            ("ann", "a", [2.0, 1, 3, 3.0, 2, 1, 0, 1, 0, -1], False),
            ("cy", "b", [3.5, 0, 0, 3.5, 3, 0, 1, 0, -1, -1], False),
            ("nobody", "c", [3.5, 0, 0, 3.2, 2, 0, 0, -1, -1, -1], True),
        ],
    )
    scaled_space = encoder.scaled_to(pairs).space
    assert FeatureSpace.from_json(scaled_space.to_json()) == scaled_space


def test_scaling_interpolates_quartiles_and_preserves_rare_flags(table):
    counts = [
        (0, 1.0, 1),
        (0, 2.0, 1),
        (0, 4.0, 1),
        (0, 10.0, 1),
        (1, -1.0, 4),
        (1, 1.0, 1),
    ]
    value_counts = table(
        [*counts, (2, None, 5)], "feature_index int, value double, rows bigint"
    )
    quartiles = exact_quartiles(value_counts, ["spread", "rare", "absent"])
    assert_rows(
        quartiles.drop("feature_name"),
        [
            (0, 1.75, 3.0, 5.5, 3.75),
            (1, -1.0, -1.0, -1.0, 1.0),
            (2, None, None, None, 1.0),
        ],
    )
    df = table([([10.0, 1.0, 7.0],), ([None, -1.0, None],)], "features array<double>")
    assert_rows(
        df.select(Scaler.from_quartiles(quartiles).scale(col("features"))),
        [([7 / 3.75, 2.0, None],), ([None, 0.0, None],)],
    )


def test_approximate_quartiles_are_within_rank_error_tolerance(spark):
    value_counts = spark.range(0, 60_000, numPartitions=5).selectExpr(
        "0 AS feature_index", "exp(sin(id) * 9) AS value", "1 + id % 3 AS rows"
    )
    values = [
        value
        for _, value, count in collect_sorted_rows(value_counts)
        for _ in range(count)
    ]
    values.sort()
    with patch.object(
        scaling, "exact_quartiles", wraps=exact_quartiles
    ) as exact_quartiles_spy:
        estimates = compute_approximate_quartiles(value_counts, ["only"]).first()
    assert exact_quartiles_spy.call_args.args[0].count() <= value_counts.count() / 6
    for name, quantile in [("q1", 0.25), ("median", 0.5), ("q3", 0.75)]:
        assert bisect_right(values, estimates[name]) >= (quantile - 0.001) * len(values)
        assert bisect_left(values, estimates[name]) <= (quantile + 0.001) * len(values)


def test_approximate_scaler_stats_are_close_to_exact_stats(spark, medium_tables):
    exact_stats = collect_sorted_rows(features.scaler_stats(spark, medium_tables))
    approx_stats = collect_sorted_rows(
        features.approx_scaler_stats(spark, medium_tables)
    )
    for expected, actual in zip(exact_stats, approx_stats, strict=True):
        assert actual[:2] == expected[:2]
        assert actual[2:5] == pytest.approx(expected[2:5], rel=0.02)


def test_rating_matrix_profile_estimates_distinct_counts(spark, table):
    ratings = spark.range(90_000).selectExpr(
        "string(id % 15000) AS user_id", "nullif(string(id % 9), '0') AS business_id"
    )
    profile = {
        row[0]: row[1:]
        for row in collect_sorted_rows(
            profile_rating_matrix({"a": ratings, "b": table([])})
        )
    }
    assert profile["b"] == (0, 0, 0, 0, None)
    for num_rows, num_users, num_businesses, num_pairs, density in (
        profile["a"],
        profile["all"],
    ):
        assert (num_rows, num_businesses) == (80_000, 8)
        assert (num_users, num_pairs) == pytest.approx((15_000, 40_000), rel=0.05)
        assert math.isclose(density, num_pairs / num_users / num_businesses)
