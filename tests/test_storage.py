"""Tests for scratch storage and keyed tables."""

from unittest.mock import MagicMock

import pytest

from starcast.session import run_concurrently
from starcast.sources import filesystem
from starcast.sources.keyed_table import KeyedTable
from starcast.sources.scratch import (
    CHECKPOINT_SETTING,
    scratch_scope,
    get_checkpoint_folder,
    stage,
)
from starcast.sources.versions import VersionedFolder
from tests.helpers import assert_rows, sum_operator_metric, inject_failure

SCHEMA = "name string, amount int"


def test_scratch_scope_deletes_only_its_own_staged_data(spark):
    unscoped_df = stage(spark.range(3))
    with scratch_scope(spark):
        (scoped_df,) = run_concurrently(spark, lambda: stage(spark.range(3)))
        path = scoped_df.inputFiles()[0]
        assert get_checkpoint_folder(spark).removeprefix("file:") in path
        assert filesystem.exists(spark, path)
    assert not filesystem.exists(spark, path)
    assert unscoped_df.count() == 3


def test_cluster_requires_shared_checkpoint_folder():
    mock_spark = MagicMock()
    mock_spark.sparkContext.master = "yarn"
    mock_spark.sparkContext.getCheckpointDir.return_value = None
    mock_spark.conf.get.return_value = None
    with pytest.raises(ValueError, match=CHECKPOINT_SETTING):
        get_checkpoint_folder(mock_spark)
    mock_spark.conf.get.return_value = "hdfs:///shared/"
    assert get_checkpoint_folder(mock_spark) == "hdfs:///shared"


def test_upserts_deletes_and_snapshots_are_preserved_across_compactions(
    spark, table, tmp_path
):
    keyed_table = KeyedTable(spark, str(tmp_path), SCHEMA, ["name"], compact_every=2)
    assert_rows(keyed_table.read(), [])
    keyed_table.initialize(table([("a", 0), ("b", 0)], SCHEMA))
    keyed_table.initialize(table([("ignored", 0)], SCHEMA))
    snapshots = [{"a": 0, "b": 0}]
    for commit, (upserted, deleted) in enumerate(
        [("ac", "b"), ("b", "c"), ("", "a"), ("ab", "z")]
    ):
        changes = {name: commit + 1 for name in upserted}
        keyed_table.write(
            commit, table(changes.items(), SCHEMA), table(zip(deleted), "name string")
        )
        snapshots.append(
            {k: v for k, v in (snapshots[-1] | changes).items() if k not in deleted}
        )
        assert_rows(keyed_table.read(), snapshots[-1].items())
    for commit, snapshot in enumerate(snapshots):
        assert_rows(keyed_table.read(before=commit), snapshot.items())


def test_incomplete_commit_is_ignored_and_overwritten_on_retry(spark, table, tmp_path):
    keyed_table = KeyedTable(spark, str(tmp_path), SCHEMA, ["name"])
    with inject_failure(VersionedFolder, "mark_complete"):
        keyed_table.write(0, table([("lost", 1)], SCHEMA))
    assert keyed_table.next_commit() == 0
    assert_rows(keyed_table.read(), [])
    keyed_table.write(0, table([("kept", 2)], SCHEMA))
    assert_rows(keyed_table.read(), [("kept", 2)])


def test_lookup_by_either_key_column_avoids_full_scan(spark, table, tmp_path):
    keyed_table = KeyedTable(
        spark, str(tmp_path), "a bigint, b bigint, amount int", ["a", "b"]
    )
    keyed_table.initialize(
        spark.range(600_000).selectExpr(
            "id DIV 2 AS a", "id % 300000 AS b", "0 AS amount"
        )
    )
    keyed_table.write(
        0,
        table([(7, 14, 1)], keyed_table.schema),
        table([(7, 15)], "a bigint, b bigint"),
    )
    expected = {("a", 7): [(7, 14, 1)], ("b", 14): [(7, 14, 1), (150_007, 14, 0)]}
    for (key_col, value), rows in expected.items():
        result = keyed_table.lookup(table([(value,)], f"{key_col} bigint"))
        assert_rows(result, rows)
        assert sum_operator_metric(result, "Scan parquet") < 300_000
