"""Test building connected components from buckets, using synthetic edges."""

from unittest.mock import patch

from starcast.llm import linking
from starcast.operators.clusters import connected_components
from tests.helpers import assert_rows, sum_operator_metric


def test_later_edges_relink_only_component_roots(table):
    entries = table([(0, node) for node in range(62)], "bucket bigint, node bigint")
    initial_edges = [(node, node // 15 * 15) for node in range(60) if node % 15]
    later_edges = [(20, 7), (21, 8), (44, 29), (60, 31)]
    edge_batches = (
        table(rows, "high bigint, low bigint") for rows in (initial_edges, later_edges)
    )
    with patch.object(
        linking, "connected_components", side_effect=connected_components
    ) as components_spy:
        components = linking.link_buckets(
            linking.find_candidate_buckets(entries), lambda _: next(edge_batches)
        )
    merged_nodes = [*range(1, 45), 60]
    unmerged_nodes = range(46, 60)
    assert_rows(
        components,
        [
            *((node, 0) for node in merged_nodes),
            *((node, 45) for node in unmerged_nodes),
        ],
    )
    assert_rows(components_spy.call_args.args[0], [(15, 0), (30, 15), (60, 30)])


def test_most_singleton_buckets_are_not_reshuffled(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    entries = spark.range(20_000).selectExpr("id % 19900 AS bucket", "id AS node")
    with patch.object(linking, "stage", side_effect=linking.stage) as stage_spy:
        members = linking.find_candidate_buckets(entries)
    assert_rows(
        members, [(n, node, 2, 2) for n in range(100) for node in (n, n + 19_900)]
    )
    assert (
        sum_operator_metric(
            stage_spy.call_args.args[0], "Exchange", "shuffleRecordsWritten"
        )
        < 5000
    )
