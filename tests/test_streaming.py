"""A stream restarted after a failure produces the same tables as an uninterrupted run."""

from unittest.mock import patch

import pyarrow.parquet as pq
import pytest

from starcast.operators.boosting import Schedule
from starcast.operators.feature_model import Trainer
from starcast.operators.neighbourhood import NeighbourhoodModel
from starcast.operators.ratings import PAIR_KEY
from starcast.queries import streams_sql
from starcast.queries.common import (
    catalogs,
    target_pairs,
    load_training_ratings,
    load_users_and_businesses,
)
from starcast.sources.scratch import stage
from starcast.streaming.scoring import HybridScoring, NeighbourhoodScoring
from starcast.streaming.sources import stream_table
from starcast.streaming.statistics import (
    BusinessAverages,
    IncrementalCoRaterCounts,
    DailyError,
    PeakWeekdays,
)
from tests.helpers import assert_matches_sql, assert_rows, collect_sorted_rows


def fail_before_checkpoint(job, stream):
    """Fail the job after a micro-batch is written to its tables but before it is checkpointed."""
    original_apply = job.apply

    def apply_then_fail(batch, commit):
        original_apply(batch, commit)
        raise RuntimeError("stopped by the test")

    with patch.object(job, "apply", apply_then_fail):
        with pytest.raises(Exception, match="stopped by the test"):
            job.catch_up(stream)


def run_with_restart(spark, make_job, source, table_name, landing_dir):
    """Stream a table's second half first, then fail and restart while processing its first half."""
    arrow_table = pq.read_table(f"{source}/{table_name}.parquet")
    landing_dir.mkdir()
    stream = stream_table(spark, str(landing_dir), table_name)
    pq.write_table(arrow_table.slice(len(arrow_table) // 2), landing_dir / "1.parquet")
    job = make_job()
    job.catch_up(stream)
    pq.write_table(
        arrow_table.slice(0, len(arrow_table) // 2), landing_dir / "2.parquet"
    )
    fail_before_checkpoint(job, stream)
    return make_job().catch_up(stream)


def make_peak_weekdays_job(spark, store, source):
    return PeakWeekdays(spark, store)


def make_business_averages_job(spark, store, source):
    return BusinessAverages(spark, store)


def make_daily_error_job(spark, store, source):
    return DailyError(spark, store, *load_users_and_businesses(spark, source))


def make_co_rater_growth_job(spark, store, source):
    job = IncrementalCoRaterCounts(spark, store)
    job.initialize(load_training_ratings(spark, source).select(PAIR_KEY))
    return job


def make_neighbourhood_scoring_job(spark, store, source):
    training_inputs = load_training_ratings(spark, source), *load_users_and_businesses(
        spark, source
    )
    return NeighbourhoodScoring(spark, store, NeighbourhoodModel.fit(*training_inputs))


@pytest.mark.parametrize(
    ("build", "name", "statement"),
    [
        (make_peak_weekdays_job, "checkins", streams_sql.PEAKS_AND_TOTALS),
        (make_business_averages_job, "rating_feed", streams_sql.LIVE_BUSINESS_AVERAGES),
        (make_daily_error_job, "rating_feed", streams_sql.DAILY_ERROR),
        (
            make_co_rater_growth_job,
            "rating_feed",
            streams_sql.INCREASED_CO_RATER_COUNTS,
        ),
        (
            make_neighbourhood_scoring_job,
            "target_pairs",
            streams_sql.REQUESTED_PREDICTIONS,
        ),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_restarted_stream_has_exactly_once_semantics(
    spark, awkward_tables, tmp_path, build, name, statement
):
    def make_job():
        return build(spark, f"{tmp_path}/store", awkward_tables)

    result = run_with_restart(
        spark, make_job, awkward_tables, name, tmp_path / "landing"
    )
    assert_matches_sql(result, statement, awkward_tables)
    assert (
        "RocksDBStateStoreProvider"
        in (tmp_path / "store/checkpoint/offsets/0").read_text()
    )


def test_hybrid_scoring_trains_once_and_matches_batch_predictions(
    spark, awkward_tables, tmp_path
):
    ratings = stage(load_training_ratings(spark, awkward_tables))
    catalog_tables = catalogs(spark, awkward_tables)
    schedule = Schedule(max_rounds=2, min_leaf_rows=10)
    jobs = []

    def make_job():
        jobs.append(
            HybridScoring.prepare(
                f"{tmp_path}/store", ratings, catalog_tables, schedule
            )
        )
        return jobs[-1]

    with patch.object(Trainer, "prepare", wraps=Trainer.prepare) as prepare_spy:
        result = run_with_restart(
            spark, make_job, awkward_tables, "target_pairs", tmp_path / "in"
        )
    assert prepare_spy.call_count == 1
    assert_rows(
        result,
        collect_sorted_rows(jobs[0].model.predict(target_pairs(spark, awkward_tables))),
    )
