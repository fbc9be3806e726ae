"""Test gradient boosting on synthetic data: training rules and determinism for a fixed seed."""

import pickle
from dataclasses import replace
from unittest.mock import patch

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from starcast.operators import boosting
from starcast.operators.boosting import (
    UNLIMITED_DEPTH,
    Schedule,
    TrainingSet,
    best_round,
    boost,
    rounds_to_json,
)
from starcast.operators.examples import FITTED, HELD_OUT, Block, Examples, with_bins
from starcast.operators.trees import LEAF_MARKER, prediction
from starcast.sources.scratch import RollingCheckpoint, stage
from tests.helpers import collect_sorted_rows

BIN_EDGES = [list(range(10))] * 6
SHORT_SCHEDULE = Schedule(max_rounds=2, max_depth=2, min_leaf_rows=50)


@pytest.fixture(scope="module")
def examples(spark):
    features_sql = ", ".join(
        f"double(pmod(hash(id, {n}), 10))" for n in range(len(BIN_EDGES))
    )
    df = spark.range(4000).selectExpr(
        "xxhash64(id) AS key", f"array({features_sql}) AS features"
    )
    stars_sql = "aggregate(features, sin(key), (total, x) -> total + x / 9) AS stars"
    return stage(with_bins(df.selectExpr("key", stars_sql, "features"), BIN_EDGES))


def run(examples, schedule, **options):
    return boost(TrainingSet.split(examples, BIN_EDGES, schedule), schedule, **options)


def run_on_one_block(examples, schedule):
    training = TrainingSet.split(examples, BIN_EDGES, schedule)
    df = training.rows.selectExpr("key", "stars", "role", "bins", "0D AS prediction")
    (batch,) = df.toArrow().combine_chunks().to_batches()
    builder = boosting._TreeBuilder(schedule, schedule, training.binning)
    return builder.rounds(Block(batch, training.binning), [], schedule.max_rounds)


@pytest.mark.parametrize(
    "setting", [{"max_depth": 0}, {"holdout_share": 0}, {"holdout_share": 1}]
)
def test_rejects_invalid_schedule(setting):
    with pytest.raises(ValueError, match=next(iter(setting))):
        Schedule(**setting)


@pytest.mark.parametrize(("share", "held_out"), [(1e-9, 1), (1 - 1e-9, 4)])
def test_tiny_dataset_has_nonempty_train_and_holdout_splits(examples, share, held_out):
    training = TrainingSet.split(
        examples.orderBy("key").limit(5), BIN_EDGES, Schedule(holdout_share=share)
    )
    counts = collect_sorted_rows(training.rows.groupBy("role").count())
    assert counts == [(FITTED, 5 - held_out), (HELD_OUT, held_out)]


def test_first_tree_uses_best_residual_split_and_applies_learning_rate(examples):
    schedule = Schedule(
        rate=0.01, max_rounds=1, max_depth=1, row_share=1, feature_share=1
    )
    training = TrainingSet.split(examples, BIN_EDGES, schedule)
    base_round, first_round = boost(training, schedule)
    train_pdf = training.rows.where(f"role = {FITTED}").toPandas()
    features = np.stack(train_pdf.features)
    residuals = train_pdf.stars - train_pdf.stars.mean()
    assert base_round.tree.value == pytest.approx([train_pdf.stars.mean()])

    def split_residuals(split):
        return [
            residuals[(features[:, split[0]] > split[1]) == is_right]
            for is_right in (False, True)
        ]

    splits = [(feature, threshold) for feature in range(6) for threshold in range(2, 7)]
    best_split = max(
        splits,
        key=lambda split: sum(
            r.sum() ** 2 / (len(r) + 1) for r in split_residuals(split)
        ),
    )
    assert (first_round.tree.feature[0], first_round.tree.threshold[0]) == best_split
    expected = [0.01 * r.sum() / (len(r) + 1) for r in split_residuals(best_split)]
    assert first_round.tree.value[1:] == pytest.approx(expected, rel=1e-5)


def test_training_respects_subsampling_and_early_stopping(examples):
    schedule = Schedule(
        rate=0.5, max_depth=UNLIMITED_DEPTH, max_rounds=500, min_leaf_rows=20
    )
    training = TrainingSet.split(examples, BIN_EDGES, schedule)
    rounds = boost(training, schedule)
    assert len(rounds) - 1 == best_round(rounds) + schedule.patience
    assert max(round_.depth for round_ in rounds) > 5
    assert len({tuple(round_.tree.drawn) for round_ in rounds}) > 5
    for tree, *_ in rounds[1:]:
        is_split = tree.feature != LEAF_MARKER
        assert len(tree.drawn) == 3 and set(tree.feature[is_split]) <= set(tree.drawn)
        assert tree.rows.min() >= 20 and tree.gain[is_split].min(initial=1) >= 1
        assert (
            tree.rows[0]
            == tree.rows[~is_split].sum()
            == pytest.approx(0.7 * 3600, rel=0.06)
        )
    scored = training.rows.withColumn(
        "guess", prediction([round_.tree for round_ in rounds], "features")
    )
    mse_by_role = scored.groupBy("role").agg(expr("avg(pow(guess - stars, 2))"))
    assert [mse**0.5 for _, mse in collect_sorted_rows(mse_by_role)] == pytest.approx(
        rounds[-1][2:4], rel=1e-9
    )


@pytest.mark.parametrize("partitions", [1, 4, 8])
def test_distributed_training_matches_single_block_for_any_partitioning(
    examples, partitions
):
    distributed_rounds = run(examples.repartition(partitions), SHORT_SCHEDULE)
    assert rounds_to_json(distributed_rounds) == rounds_to_json(
        run_on_one_block(examples, SHORT_SCHEDULE)
    )


def test_small_dataset_uses_distributed_histograms_and_reports_progress_each_round(
    examples,
):
    reported_counts = []
    histograms_patch = patch.object(
        Examples, "histograms", autospec=True, side_effect=Examples.histograms
    )
    with histograms_patch as histograms_spy:
        run(
            examples,
            SHORT_SCHEDULE,
            progress_rounds=1,
            on_progress=lambda rounds: reported_counts.append(len(rounds)),
        )
    assert histograms_spy.call_count == 1 + 2 * 2
    assert reported_counts == [2, 3]


def test_resumed_training_does_not_refit_trees(examples):
    long_schedule = replace(SHORT_SCHEDULE, max_rounds=11, patience=99)
    full_rounds = run(examples, long_schedule, progress_rounds=4)
    assert rounds_to_json(full_rounds) == rounds_to_json(
        run_on_one_block(examples, long_schedule)
    )
    histograms_patch = patch.object(
        Examples, "histograms", autospec=True, side_effect=Examples.histograms
    )
    with histograms_patch as histograms_spy, patch.object(
        boosting, "_NODES_PER_PASS", 1
    ):
        resumed_rounds = run(examples, long_schedule, earlier=full_rounds[:9])
    assert rounds_to_json(resumed_rounds) == rounds_to_json(full_rounds)
    assert histograms_spy.call_count == 3 * 3


def test_runs_one_job_per_tree_level_plus_one_for_final_errors(spark, examples):
    training = TrainingSet.split(examples, BIN_EDGES, SHORT_SCHEDULE)
    sc = spark.sparkContext
    sc.setLocalProperty("spark.jobGroup.id", "levels")
    try:
        boost(training, SHORT_SCHEDULE)
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert len(sc.statusTracker().getJobIdsForGroup("levels")) <= 1 + 2 * 2 + 1


def test_training_across_many_blocks_and_tasks_matches_single_block(
    examples, configure
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": 100})
    long_schedule = replace(SHORT_SCHEDULE, max_rounds=21, patience=99)
    with patch("starcast.operators.examples._BLOCK_ROWS", 250):
        distributed_rounds = run(examples.repartition(4), long_schedule)
    assert rounds_to_json(distributed_rounds) == rounds_to_json(
        run_on_one_block(examples, long_schedule)
    )


def run_in_job_group(spark, group_id, action):
    sc = spark.sparkContext
    sc.setLocalProperty("spark.jobGroup.id", group_id)
    try:
        return action(), sc.statusTracker().getJobIdsForGroup(group_id)
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)


def test_levels_precomputed_by_all_blocks_need_no_extra_job(spark, examples):
    deep_schedule = replace(SHORT_SCHEDULE, max_depth=UNLIMITED_DEPTH)
    training = TrainingSet.split(examples, BIN_EDGES, deep_schedule)
    rounds, job_ids = run_in_job_group(
        spark, "foreseen", lambda: boost(training, deep_schedule)
    )
    assert rounds_to_json(rounds) == rounds_to_json(
        run_on_one_block(examples, deep_schedule)
    )
    assert rounds[1].depth > 3 and len(job_ids) == 1 + 2 + 1


def test_reported_rmse_matches_predictions_for_large_trees(examples):
    large_tree_schedule = Schedule(
        max_rounds=2, max_depth=9, min_leaf_rows=2, min_gain=0, feature_share=1
    )
    training = TrainingSet.split(examples, BIN_EDGES, large_tree_schedule)
    rounds = boost(training, large_tree_schedule)
    assert len(rounds[1].tree.feature) > 256
    error = prediction([round_.tree for round_ in rounds], "features") - col("stars")
    train_errors = training.rows.where(f"role = {FITTED}").select(error.alias("error"))
    rmse = train_errors.selectExpr("sqrt(avg(error * error))").first()[0]
    assert rounds[-1].train_rmse == pytest.approx(rmse, rel=1e-9)


def test_concurrent_fits_launch_fewer_tasks(spark, examples):
    training = TrainingSet.split(
        stage(examples.repartition(4)), BIN_EDGES, SHORT_SCHEDULE
    )
    with patch("starcast.operators.examples._BLOCK_ROWS", 500):
        rounds, job_ids = run_in_job_group(
            spark, "shared", lambda: boost(training, SHORT_SCHEDULE, side_by_side=8)
        )
    assert rounds_to_json(rounds) == rounds_to_json(
        run_on_one_block(examples, SHORT_SCHEDULE)
    )
    tracker = spark.sparkContext.statusTracker()
    stage_ids = [
        stage_id
        for job_id in job_ids
        for stage_id in tracker.getJobInfo(job_id).stageIds
    ]
    assert {tracker.getStageInfo(stage_id).numTasks for stage_id in stage_ids} == {1}


def test_new_block_does_not_serialize_predictions(examples):
    training = TrainingSet.split(
        examples.withColumn("stars", F.round("stars")), BIN_EDGES, SHORT_SCHEDULE
    )
    rule = boosting._TreeBuilder(SHORT_SCHEDULE, SHORT_SCHEDULE, training.binning).rule
    with Examples(
        training.rows, training.binning, training.size, rule
    ) as packed_examples:
        assert len(pickle.dumps(packed_examples.blocks.collect())) < 16 * training.size


@pytest.mark.parametrize(("depth", "copies"), [(4, 0), (7, 2)])
def test_blocks_are_checkpointed_again_only_for_large_trees(
    examples, configure, depth, copies
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": 100})
    schedule = Schedule(
        max_rounds=21, patience=99, max_depth=depth, min_leaf_rows=5, min_gain=0
    )
    checkpoint_patch = patch.object(
        RollingCheckpoint,
        "replace",
        autospec=True,
        side_effect=RollingCheckpoint.replace,
    )
    with checkpoint_patch as checkpoint_spy, patch(
        "starcast.operators.examples._BLOCK_ROWS", 1500
    ):
        rounds = run(examples, schedule)
    assert rounds_to_json(rounds) == rounds_to_json(
        run_on_one_block(examples, schedule)
    )
    assert checkpoint_spy.call_count == copies
