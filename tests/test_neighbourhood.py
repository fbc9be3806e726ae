"""Check similarities and collaborative filtering against worked examples and brute-force results."""

import math
import random
from collections import defaultdict
from fractions import Fraction
from itertools import combinations

import pytest

from starcast.operators.audiences import find_audience_overlaps
from starcast.operators.baseline import fit_biases
from starcast.operators.clusters import connected_components
from starcast.operators.co_ratings import RatingMatrix, co_rating_sums
from starcast.operators.neighbourhood import NeighbourhoodModel, fit_predict
from starcast.operators.recommendation import recommend
from starcast.operators.similarity import (
    build_deviation_matrix,
    compute_item_similarity,
)
from starcast.queries import neighbourhoods, neighbourhoods_sql
from starcast.queries.common import (
    target_pairs,
    load_training_ratings,
    load_users_and_businesses,
)
from starcast.sources.tables import SCHEMAS, read_table
from tests.helpers import (
    assert_matches_sql,
    assert_rows,
    collect_sorted_rows,
    run_sql,
    write_parquet,
)

PAIR_SCHEMA = "user_id string, business_id string"

BUSINESS_STARS = {"A": 3, "B": 3, "C": 3, "D": 4, "E": 2, "F": 3}
USER_STARS = dict(u1=3, u2=3, u3=3, p1=3, p2=4, p3=2, p4=3, p5=5, p6=1, p7=4)
HISTORIES = {
    "u1": dict(A=5, B=4, C=1, D=5, E=2, F=3),
    "u2": dict(A=3, B=4, C=3, D=3, E=2, F=5),
    "u3": dict(A=1, B=1, C=5, E=2, F=3),
    "p1": dict(B=5, C=2),
    "p2": dict(B=5, D=4),
    "p3": dict(E=4),
    "p4": dict(F=5),
    "p5": dict(B=5),
    "p6": dict(C=5),
    "p8": dict(A=5),
}
WEIGHT_AB = (6 / math.sqrt(48)) ** 1.5


def flatten_histories(histories):
    return [
        (user, *rating)
        for user, history in histories.items()
        for rating in history.items()
    ]


def generate_histories(seed, sizes, businesses=30):
    rng = random.Random(seed)
    return {
        f"u{user}": {
            f"b{n:02}": rng.randint(1, 5) for n in rng.sample(range(businesses), size)
        }
        for user, size in enumerate(sizes)
    }


def brute_force_similarity(histories, centre, min_co_raters):
    deviations_by_pair = defaultdict(list)
    for history in histories.values():
        for a, b in combinations(sorted(history), 2):
            deviations_by_pair[a, b].append((history[a] - centre, history[b] - centre))
    for pair, deviations in deviations_by_pair.items():
        norm_product = math.prod(math.hypot(*vector) for vector in zip(*deviations))
        if len(deviations) >= min_co_raters and norm_product:
            yield (
                *pair,
                len(deviations),
                sum(x * y for x, y in deviations) / norm_product,
            )


@pytest.fixture(scope="module")
def worked_model(table):
    users = table(USER_STARS.items(), "user_id string, average_stars double")
    businesses = table(BUSINESS_STARS.items(), "business_id string, stars double")
    return NeighbourhoodModel.fit(
        table(flatten_histories(HISTORIES)), users, businesses
    )


@pytest.fixture(scope="module")
def three_star_catalog(table):
    return table([("any", 3.0)], "business_id string, stars double")


def test_similarity_requires_three_co_raters_and_nonzero_deviation(worked_model):
    assert_rows(
        worked_model.similarity.where("business_a = 'A'").drop("business_a"),
        [
            ("B", 3, 6 / math.sqrt(48), WEIGHT_AB),
            ("C", 3, -1.0, -1.0),
            ("F", 3, 0.0, 0.0),
        ],
    )


def test_each_prediction_path_returns_expected_value(worked_model, table):
    expected = [
        ("p1", "A", 3 + (2 * WEIGHT_AB + 1) / (WEIGHT_AB + 1), "neighbours"),
        ("p2", "A", 3.5, "undefined_neighbour"),
        ("p3", "A", 2.5, "undefined_neighbour"),
        ("p4", "A", 3.0, "zero_weight"),
        ("p5", "A", 5.0, "neighbours"),
        ("p6", "A", 0.0, "neighbours"),
        ("p7", "A", 3.5, "cold_user"),
        ("p8", "A", 3.05, "zero_weight"),
        ("p1", "Z", 3.0, "undefined_neighbour"),
        ("p9", "Z", 3.05, "cold_user"),
    ]
    pairs = table([row[:2] for row in expected], PAIR_SCHEMA)
    assert_rows(worked_model.predict(pairs).drop("baseline"), expected)


def test_predict_skipping_undefined_uses_defined_neighbours(worked_model, table):
    pairs = table([("p2", "A"), ("p3", "A"), ("p4", "A")], PAIR_SCHEMA)
    assert_rows(
        worked_model.predict_skipping_undefined(pairs),
        [("p2", "A", 1, 5.0), ("p3", "A", 0, 2.5), ("p4", "A", 0, 3.0)],
    )


@pytest.mark.parametrize(
    ("sizes", "dominate", "min_co_raters"),
    [
        ([5] * 60 + [14, 9], False, 3),
        ([4] * 25 + [30, 30, 22, 15, 15, 9], True, 3),
        ([3] * 10 + [28, 25, 25, 20, 20, 18, 12], True, 5),
        ([3] * 10 + [30, 12], True, 1),
    ],
)
def test_similarity_with_tiling_and_deferred_raters_matches_brute_force(
    table, three_star_catalog, sizes, dominate, min_co_raters
):
    histories = generate_histories(len(sizes), sizes)
    matrix = build_deviation_matrix(
        table(flatten_histories(histories)), three_star_catalog, tile_rows=5
    )
    assert matrix.long.dominate == dominate
    expected = list(brute_force_similarity(histories, 3, min_co_raters))
    assert_rows(compute_item_similarity(matrix, min_co_raters).drop("weight"), expected)

    selected_ids = {"b03", "b04", "b20"}
    selected_df = table(zip(selected_ids), "business_id string")
    assert_rows(
        compute_item_similarity(matrix, min_co_raters, involving=selected_df).drop(
            "weight"
        ),
        [row for row in expected if selected_ids & set(row[:2])],
    )


def test_long_history_handling_preserves_predictions(spark, awkward_tables):
    data_dir, sql = awkward_tables, neighbourhoods_sql
    model = NeighbourhoodModel.fit(
        load_training_ratings(spark, data_dir),
        *load_users_and_businesses(spark, data_dir),
        tile_rows=4,
    )
    pairs = target_pairs(spark, data_dir)
    null_neighbours = model.neighbours(pairs).where(
        "has_history AND neighbour_id IS NULL"
    )
    assert not null_neighbours.isEmpty()
    assert_matches_sql(
        model.predict(pairs).drop("baseline"), sql.ITEM_CF_PREDICTIONS, data_dir
    )
    assert_matches_sql(
        model.predict_skipping_undefined(pairs), sql.ITEM_CF_SKIP_UNDEFINED, data_dir
    )
    assert_matches_sql(
        model.predict_from_nearest(pairs), sql.ITEM_CF_NEAREST_POSITIVE, data_dir
    )
    assert_matches_sql(model.explain(pairs), sql.TARGET_NEIGHBOURS, data_dir)
    assert_matches_sql(recommend(model), sql.TOP_RECOMMENDATIONS, data_dir)


def test_subset_predictions_match_full_batch_predictions(spark, table, small_tables):
    all_predictions = run_sql(
        neighbourhoods_sql.ITEM_CF_PREDICTIONS, small_tables
    ).to_pylist()
    expected = sorted(tuple(row.values()) for row in all_predictions)[:12]
    predictions = fit_predict(
        load_training_ratings(spark, small_tables),
        table([row[:2] for row in expected], PAIR_SCHEMA),
        *load_users_and_businesses(spark, small_tables),
    )
    assert_rows(predictions.drop("baseline"), expected)


def test_bot_accounts_are_counted_without_pair_explosion(spark, table):
    # Self-joining these two histories would produce ten billion pairs.
    bot_ratings = spark.range(200_000).selectExpr(
        "concat('bot', id % 2)", "concat('b', id DIV 2)"
    )
    pairs = table(
        [("ann", "b1"), ("ann", "b2"), ("bob", "b2"), ("bob", "zz")], PAIR_SCHEMA
    )
    assert_rows(
        co_rating_sums(RatingMatrix.of(pairs.union(bot_ratings))), [("b1", "b2", 3)]
    )
    assert_rows(
        find_audience_overlaps(pairs.union(bot_ratings)), [("b1", "b2", 3, 0.75)]
    )


def test_approx_similarity_retains_high_support_pairs_under_user_skew(
    spark, medium_tables, tmp_path
):
    for name in SCHEMAS.keys() - {"train_ratings"}:
        (tmp_path / f"{name}.parquet").symlink_to(f"{medium_tables}/{name}.parquet")
    rng = random.Random(0)
    catalog = collect_sorted_rows(read_table(spark, medium_tables, "businesses"))
    # Ten synthetic users who each rate most businesses.
    synthetic_ratings = [
        (f"keen{user}", business, (stars or 3) + rng.gauss(0, 1))
        for user in range(10)
        for business, stars, *_ in rng.sample(catalog, 400)
    ]
    ratings = collect_sorted_rows(read_table(spark, medium_tables, "train_ratings"))
    write_parquet(
        tmp_path / "train_ratings.parquet", "train_ratings", ratings + synthetic_ratings
    )
    high_support_sql = f"""
        SELECT * EXCLUDE (co_raters) FROM ({neighbourhoods_sql.ITEM_SIMILARITY})
        WHERE co_raters >= 10"""
    result = neighbourhoods.approx_item_similarity(spark, str(tmp_path))
    key_cols = ["business_a", "business_b"]
    result_pdf = result.toPandas()
    high_support_pdf = run_sql(high_support_sql, str(tmp_path)).to_pandas()
    assert list(result_pdf) == list(high_support_pdf)
    approx_by_pair = result_pdf.set_index(key_cols)
    assert approx_by_pair.index.is_unique and set(
        high_support_pdf.set_index(key_cols).index
    ) < set(approx_by_pair.index)
    exact_by_pair = (
        run_sql(neighbourhoods_sql.ITEM_SIMILARITY, str(tmp_path))
        .to_pandas()
        .set_index(key_cols)
    )
    assert_rows(
        result,
        exact_by_pair.loc[approx_by_pair.index, approx_by_pair.columns]
        .reset_index()
        .to_dict("records"),
    )


def test_approx_similarity_is_exact_unless_long_histories_dominate(spark, small_tables):
    exact_sql = (
        f"SELECT * EXCLUDE (co_raters) FROM ({neighbourhoods_sql.ITEM_SIMILARITY})"
    )
    result = neighbourhoods.approx_item_similarity(spark, small_tables)
    assert_matches_sql(result, exact_sql, small_tables)


@pytest.mark.parametrize("share", [Fraction(1, 5), Fraction(3, 10), Fraction(1, 2)])
def test_audience_overlaps_match_brute_force_jaccard(table, share):
    histories = generate_histories(7, [2, 3, 4, 6, 9, 14] * 4, businesses=16)
    raters = defaultdict(set)
    for user, business, _ in flatten_histories(histories):
        raters[business].add(user)
    expected = []
    for a, b in combinations(sorted(raters), 2):
        intersection_size = len(raters[a] & raters[b])
        union_size = len(raters[a] | raters[b])
        if intersection_size >= 3 and Fraction(intersection_size, union_size) >= share:
            expected.append((a, b, intersection_size, intersection_size / union_size))
    assert expected
    assert_rows(
        find_audience_overlaps(
            table(flatten_histories(histories)).drop("stars"), share
        ),
        expected,
    )


def test_connected_components_handles_chain_and_star_graphs(table):
    chain = [f"c{n:03}" for n in random.Random(3).sample(range(100), 100)]
    edges = [*zip(chain, chain[1:]), *(("hub", f"g{n:02}") for n in range(50))]
    ordered_edges = [(max(edge), min(edge)) for edge in edges]
    components = connected_components(table(ordered_edges, "high string, low string"))
    non_root_nodes = {node for edge in edges for node in edge} - {"c000", "g00"}
    assert_rows(
        components,
        [(node, "c000" if node in chain else "g00") for node in non_root_nodes],
    )


def test_biases_are_independent_of_staging_interval(table):
    ratings = table(flatten_histories(HISTORIES))
    _, expected_user_biases, expected_business_biases = fit_biases(
        ratings, sweeps=3, stage_every=1
    )
    _, user_biases, business_biases = fit_biases(ratings, sweeps=3, stage_every=2)
    assert_rows(user_biases, collect_sorted_rows(expected_user_biases))
    assert_rows(business_biases, collect_sorted_rows(expected_business_biases))
