"""Trained models: accuracy on held-out targets and invariants that hold for any fit."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, desc, lit

from starcast.operators.annealing import Annealing
from starcast.operators.boosting import Schedule
from starcast.operators.examples import with_bins
from starcast.operators.factors import FactorModel, FactorSettings, solve_factors
from starcast.operators.feature_model import FeatureModel, Trainer
from starcast.operators.ratings import PAIR_KEY, filter_valid_ratings
from starcast.queries import models, neighbourhoods_sql
from starcast.queries.common import (
    catalogs,
    target_pairs,
    load_training_ratings,
    load_users_and_businesses,
)
from starcast.sources.scratch import stage
from starcast.sources.tables import read_table
from starcast.sources.versions import VersionedFolder
from tests.helpers import (
    assert_rows,
    sum_operator_metric,
    collect_sorted_rows,
    run_sql,
    inject_failure,
)


@pytest.fixture(scope="module")
def ratings(spark, medium_tables):
    return stage(load_training_ratings(spark, medium_tables))


@pytest.fixture(scope="module")
def known(spark, medium_tables):
    return catalogs(spark, medium_tables)


@pytest.fixture(scope="module")
def labelled(spark, medium_tables):
    return filter_valid_ratings(read_table(spark, medium_tables, "target_pairs"))


@pytest.fixture(scope="module")
def trainer(ratings, known):
    return Trainer.prepare(ratings, known)


@pytest.fixture(scope="module")
def model(trainer):
    return trainer.fit()


@pytest.fixture(scope="module")
def good_rmse(ratings, labelled):
    """Return a threshold 7% below the RMSE of always predicting the mean training rating."""
    mean = ratings.agg(avg("stars")).first()[0]
    return 0.93 * rmse(labelled.withColumn("prediction", lit(mean)))


def rmse(df, prediction_col="prediction"):
    return df.selectExpr(f"sqrt(avg(pow({prediction_col} - stars, 2)))").first()[0]


def test_model_beats_mean_baseline_on_held_out_targets(model, labelled, good_rmse):
    assert rmse(model.predict(labelled)) < good_rmse


def test_model_with_social_features_meets_rmse_threshold(
    spark, medium_tables, labelled, good_rmse
):
    predictions = models.boosted_social_model(spark, medium_tables)
    assert rmse(predictions.join(labelled, PAIR_KEY)) < good_rmse


def test_model_is_independent_of_row_order_and_partitioning(
    ratings, known, model, labelled
):
    shuffled = stage(ratings.repartition(5).sortWithinPartitions(desc("stars")))
    retrained_model = Trainer.prepare(shuffled, known).fit()
    assert_rows(
        retrained_model.predict(labelled), collect_sorted_rows(model.predict(labelled))
    )


def test_node_table_reproduces_predictions(model, labelled):
    nodes = {(row.tree_no, row.node_no): row for row in model.nodes().collect()}

    def get_leaf_value(tree_no, features):
        node = nodes[tree_no, 0]
        while node.leaf_value is None:
            goes_left = features[node.feature_index] <= node.threshold
            node = nodes[tree_no, node.left_node if goes_left else node.right_node]
        return node.leaf_value

    for row in model.encoder.encode(model.predict(labelled).drop("imputed")).collect():
        leaf_values = [
            get_leaf_value(tree_no, row.features) for tree_no in range(len(model.trees))
        ]
        assert sum(leaf_values) == pytest.approx(row.prediction)


def test_base_value_plus_contributions_equals_prediction(model, ratings, labelled):
    pdf = model.encoder.encode(model.explain(labelled)).toPandas()
    contributions = np.stack(pdf.contributions)
    features = np.stack(pdf.features)
    assert np.allclose(
        pdf.base_value + contributions.sum(axis=1), pdf.prediction, rtol=0, atol=1e-9
    )
    assert np.allclose(pdf.base_value, ratings.agg(avg("stars")).first()[0], atol=0.05)
    assert all(
        np.corrcoef(contributions[:, i], features[:, i])[0, 1] > 0.7 for i in (0, 1)
    )


def test_accuracy_report_evaluates_all_three_predictors(
    spark, medium_tables, good_rmse
):
    hybrid_row, item_cf_row, model_row = collect_sorted_rows(
        models.hybrid_accuracy_report(spark, medium_tables)
    )
    (expected,) = run_sql(
        f"""SELECT count(*), sqrt(avg((prediction - stars) ^ 2)),
            count_if(round(abs(prediction - stars), 9) <= 1)::BIGINT
        FROM ({neighbourhoods_sql.ITEM_CF_PREDICTIONS})
        JOIN target_pairs USING (user_id, business_id) WHERE isfinite(stars)""",
        medium_tables,
    ).to_pylist()
    assert item_cf_row[1:4] == pytest.approx(tuple(expected.values()))
    assert all(
        row[1] == item_cf_row[1] == sum(row[3:])
        for row in (hybrid_row, item_cf_row, model_row)
    )
    assert hybrid_row[2] <= 0.05 * item_cf_row[2] + 0.95 * model_row[2] < good_rmse


def test_learning_curve_decreases_and_flags_one_best_round(trainer):
    curve = collect_sorted_rows(
        trainer.learning_curve(Schedule(max_rounds=5, patience=2))
    )
    assert [row[0] for row in curve] == [1, 2, 3, 4, 5]
    assert curve[-1][1] < curve[0][1]
    assert [row for row in curve if row[3]] == [min(curve, key=lambda row: row[2])]


def test_feature_importances_sum_to_one_and_rank_an_average_rating_first(model):
    importances = {
        name: importance
        for _, name, importance in collect_sorted_rows(model.feature_importance())
    }
    assert (
        sum(importances.values()) == pytest.approx(1) and min(importances.values()) >= 0
    )
    assert max(importances, key=importances.get) in ("user_average", "business_stars")


def test_grid_search_scores_every_example_for_each_configuration(trainer, good_rmse):
    results = collect_sorted_rows(trainer.search(schedule=Schedule(max_rounds=4)))
    assert [row[:2] for row in results] == [
        (100, 50),
        (100, 100),
        (700, 50),
        (700, 100),
    ]
    assert {row[2] for row in results} == {trainer.examples.count()}
    best = min(results, key=lambda row: row[3])
    assert [row for row in results if row[4]] == [best] and best[3] < good_rmse


def test_annealing_decays_learning_rate_and_stops_on_plateau(
    trainer, labelled, good_rmse
):
    annealed_model, history = trainer.fit_with_annealing(
        Annealing(), Schedule(max_rounds=50)
    )
    _, learning_rates, min_gains, gains, _ = zip(*collect_sorted_rows(history))
    assert (
        list(learning_rates) == sorted(set(learning_rates), reverse=True)
        and len(learning_rates) < 50
    )
    assert all(gain <= min_gain for gain, min_gain in zip(gains[-3:], min_gains[-3:]))
    assert rmse(annealed_model.predict(labelled)) < good_rmse


def test_load_ignores_partially_saved_models(trainer, model, known, labelled, tmp_path):
    model_dir = str(tmp_path)
    other_model = trainer.fit(Schedule(max_rounds=1))
    with inject_failure(VersionedFolder, "mark_complete"):
        other_model.save(model_dir)
    with pytest.raises(FileNotFoundError):
        FeatureModel.load(model_dir, known)
    model.save(model_dir)
    with inject_failure(VersionedFolder, "mark_complete"):
        other_model.save(model_dir)
    reloaded_model = FeatureModel.load(model_dir, known)
    assert_rows(
        reloaded_model.predict(labelled), collect_sorted_rows(model.predict(labelled))
    )


def test_factors_match_closed_form_solution_for_hot_and_rare_keys(spark):
    residuals = spark.range(0, 150_000, numPartitions=4).selectExpr(
        "string(id) AS user_id",
        "if(id < 9, 'rare', 'hot') AS business_id",
        "sin(id) AS residual",
    )
    user_factors = residuals.selectExpr(
        "user_id", "array(residual + cos(user_id), 1D) AS user_factors"
    )
    business_factors = dict(
        collect_sorted_rows(
            solve_factors(residuals, user_factors, "business", FactorSettings(rank=2))
        )
    )
    joined_pdf = residuals.join(user_factors, "user_id").toArrow().to_pandas()
    for business, group in joined_pdf.groupby("business_id"):
        x = np.stack(group.user_factors)
        expected = np.linalg.solve(
            x.T @ x + 0.3 * len(x) * np.eye(2), x.T @ group.residual
        )
        assert business_factors[business] == pytest.approx(expected, rel=1e-9)


def test_factor_model_beats_baseline(ratings, known, labelled):
    factor_model = FactorModel.fit(ratings, known.users, known.businesses)
    assert (
        factor_model.business_factors.count()
        == ratings.select("business_id").distinct().count()
    )
    scored = stage(
        factor_model.predict(labelled.select(PAIR_KEY).distinct()).join(
            labelled, PAIR_KEY
        )
    )
    assert rmse(scored) < rmse(scored, "baseline")


def test_factors_exist_for_exactly_the_ids_with_ratings(spark, awkward_tables):
    data_dir = awkward_tables
    user_ids, business_ids, _ = map(
        set, zip(*collect_sorted_rows(load_training_ratings(spark, data_dir)))
    )
    training_inputs = load_training_ratings(
        spark, data_dir
    ), *load_users_and_businesses(spark, data_dir)
    factor_model = FactorModel.fit(*training_inputs, FactorSettings(sweeps=1))
    rows = factor_model.predict(target_pairs(spark, data_dir)).collect()
    assert len(rows) == target_pairs(spark, data_dir).count()
    for row in rows:
        assert len(row.user_factors or []) == 8 * (row.user_id in user_ids)
        assert len(row.business_factors or []) == 8 * (row.business_id in business_ids)
        dot = (
            sum(a * b for a, b in zip(row.user_factors, row.business_factors))
            if row.known
            else 0
        )
        assert row.prediction == pytest.approx(row.baseline + dot)


def test_bins_are_computed_once_per_id_and_match_per_pair_binning(
    trainer, ratings, known
):
    binned_per_id = trainer.encoder.binned(ratings, trainer.cuts)
    binned_per_pair = with_bins(trainer.encoder.encode(ratings), trainer.cuts)
    comparison_cols = [*PAIR_KEY, F.hex("bins")]
    assert_rows(
        binned_per_id.select(comparison_cols),
        collect_sorted_rows(binned_per_pair.select(comparison_cols)),
    )
    num_ids = known.users.count() + known.businesses.count()
    assert (
        0
        < sum_operator_metric(binned_per_id, "EvalPython", "pythonNumRowsReceived")
        <= num_ids
    )
