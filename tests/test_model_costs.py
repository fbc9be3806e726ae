"""Execution cost of training, scoring and reporting, using synthetic ratings and ids."""

from unittest.mock import patch

import pytest

from starcast.operators import boosting
from starcast.operators.encoding import Catalogs
from starcast.operators.evaluation import accuracy_report
from starcast.operators.examples import with_bins
from starcast.operators.feature_model import Trainer
from starcast.queries.neighbourhoods import cf_path_coverage
from starcast.sources.scratch import stage
from tests.helpers import (
    assert_rows,
    capture_executed_plans,
    get_final_plan,
    sum_operator_metric,
    collect_sorted_rows,
    write_parquet,
)


@pytest.fixture(scope="module")
def ratings(spark):
    df = spark.range(4000).selectExpr(
        "sha2(string(id DIV 2), 512) AS user_id",
        "sha2(string(id % 1999), 512) AS business_id",
        "double(pmod(hash(id), 5) + 1) AS stars",
    )
    return stage(df)


@pytest.fixture(scope="module")
def catalogs(ratings, table):
    users, businesses, _ = (
        sorted(set(ids))[5:] for ids in zip(*collect_sorted_rows(ratings))
    )
    users = [
        (user, 1 + n % 40 / 10, users[: n % 3], {"thanks": n})
        for n, user in enumerate(users)
    ]
    checkins = [
        (business, {"Mon-1": 1, "Tue-1": n % 3})
        for n, business in enumerate(businesses)
    ]
    businesses = [
        (business, n % 9 / 2, n, 1, {"Quiet": "False"})
        for n, business in enumerate(businesses)
    ]
    tables = users, businesses, checkins
    return Catalogs(
        *map(stage, map(table, tables, ("user_profiles", "businesses", "checkins")))
    )


def test_joining_ratings_to_bins_does_not_shuffle_string_ids(
    ratings, catalogs, configure
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    with patch.object(boosting, "stage", side_effect=stage) as stage_spy:
        trainer = Trainer.prepare(ratings, catalogs)
    shuffle_bytes = sum_operator_metric(
        stage_spy.call_args.args[0], "Exchange", "dataSize"
    )
    assert shuffle_bytes < 128 * ratings.count()
    expected = with_bins(trainer.encoder.encode(ratings), trainer.cuts)
    assert_rows(
        trainer.examples.selectExpr("hex(key)", "stars", "hex(bins)"),
        collect_sorted_rows(
            expected.selectExpr(
                "hex(xxhash64(user_id, business_id))", "stars", "hex(bins)"
            )
        ),
    )


def test_accuracy_report_shuffles_each_target_row_once(ratings, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    predictions = ratings.selectExpr("user_id", "business_id", "stars + 1.5 AS guess")
    targets = stage(ratings.union(ratings.limit(10)))
    report = accuracy_report(predictions, targets, {"model": "guess"})
    assert_rows(report, [("model", 4010, 1.5, 0, 4010, 0, 0, 0)])
    assert sum_operator_metric(report, "Exchange", "shuffleRecordsWritten") < 8100


def test_path_coverage_counts_every_label_without_joining_ids(spark, tmp_path):
    labels = [("new", "b", stars) for stars in (1.0, 1.0, 5.0, None, float("nan"))]
    tables = {
        "train_ratings": [("u", "a", 4.0)],
        "target_pairs": [
            *labels,
            ("new", "c", None),
            ("u", "b", None),
            (None, "b", 2.0),
        ],
        "user_profiles": [("u", 4.0, None, None)],
        "businesses": [("b", 4.0, 1, 1, None)],
    }
    for name, rows in tables.items():
        write_parquet(tmp_path / f"{name}.parquet", name, rows)
    with capture_executed_plans() as plans:
        coverage = cf_path_coverage(spark, str(tmp_path))
    rmse = (19 / 3) ** 0.5
    assert_rows(
        coverage.filter("targets > 0"),
        [
            ("cold_user", 2, 2 / 3, 3, rmse, rmse),
            ("undefined_neighbour", 1, 1 / 3, 0, None, None),
        ],
    )
    assert "user_id:string" not in plans[-1]


def test_friend_counts_are_computed_once_for_training_and_scoring(ratings, catalogs):
    with capture_executed_plans() as plans:
        encoder = Trainer.prepare(ratings, catalogs, social=True).encoder
    encoded = encoder.scaled_by(None).encode(ratings)
    assert sum("friends" in plan for plan in [*plans, get_final_plan(encoded)]) == 1
    assert_rows(encoded.selectExpr("features[1]").distinct(), [(0.0,), (1.0,), (2.0,)])
