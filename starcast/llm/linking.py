"""Find connected components of similar items in candidate buckets without enumerating all pairs.

A bucket of n near-duplicates has n(n-1)/2 similar pairs, but n-1 edges are enough to connect it.
Each member is therefore compared with a single hub node in its bucket first. After that, only pairs
that are not yet connected are compared. The result is identical to an all-pairs comparison.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, expr

from starcast.llm.sieve import bloom_prefilter
from starcast.operators.clusters import connected_components
from starcast.operators.skew import prepare_skew_join_lookup
from starcast.sources.scratch import stage, stage_with_metrics


def find_candidate_buckets(entries: DataFrame) -> DataFrame:
    """Filter distinct (``bucket``, ``node``) entries to buckets with more than one member.

    Adds the bucket's ``size`` and the node's ``reach``, the total size of its buckets. ``reach`` is
    highest for the item the others were derived from, which makes the best hub.
    """
    counts = entries.groupBy("bucket").agg(count("*").alias("size"))
    bucket_sizes, metrics = stage_with_metrics(
        counts.filter("size > 1"), rows=count("*")
    )
    prefiltered = bloom_prefilter(entries, bucket_sizes, "bucket", metrics["rows"])
    members = prefiltered.join(bucket_sizes.hint("shuffle_hash"), "bucket")
    return stage(
        members.withColumn("reach", F.sum("size").over(Window.partitionBy("node")))
    )


def link_buckets(
    members: DataFrame, verify: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Map each non-root node (``high``) to its root (``low``), the lowest node in its component.

    ``members`` is the output of ``find_candidate_buckets``. ``verify`` receives rows of (``group``,
    ``bucket``, ``node``, ``component``, ``settled``), where ``bucket`` is null if the group is not a
    bucket. Within each group it must compare the unsettled rows with all rows in other components,
    and return distinct edges (``high`` > ``low``) that connect all similar pairs.
    """
    hubs = stage(
        members.groupBy("bucket").agg(expr("min_by(node, (-reach, node)) AS hub"))
    )
    stars = connected_components(verify(stage(_group_by_hub(members, hubs))))
    unresolved, metrics = stage_with_metrics(
        _find_unresolved_buckets(members, hubs, stars), rows=count("*")
    )
    if not metrics["rows"]:
        return stars
    edges, metrics = stage_with_metrics(verify(unresolved), rows=count("*"))
    return _merged(stars, edges) if metrics["rows"] else stars


def _group_by_hub(members: DataFrame, hubs: DataFrame) -> DataFrame:
    """Build one comparison group per hub, marking every node except the hub as ``settled``."""
    hub_members = members.join(hubs, "bucket").select("hub", "node").distinct()
    return hub_members.selectExpr(
        "hub AS group",
        "bigint(NULL) AS bucket",
        "node",
        "node AS component",
        "node != hub AS settled",
    )


def _find_unresolved_buckets(
    members: DataFrame, hubs: DataFrame, stars: DataFrame
) -> DataFrame:
    """Return the members of buckets that still span multiple components.

    Hubs are excluded because they have already been compared with every member.
    """
    labelled = stage(
        _with_component(members.filter("size > 2"), stars, "node", "component")
        .join(_with_component(hubs, stars, "hub", "hub_component"), "bucket")
        .filter("node != hub")
        .selectExpr(
            "bucket", "node", "component", "component = hub_component AS settled"
        )
    )
    unresolved = prepare_skew_join_lookup(
        labelled.filter("NOT settled").select("bucket").distinct()
    )
    return labelled.join(unresolved, "bucket").selectExpr("bucket AS group", "*")


def _merged(stars: DataFrame, edges: DataFrame) -> DataFrame:
    """Merge star graphs along new edges by connecting their roots, then relabelling leaves once."""
    endpoints = edges.selectExpr("high AS a", "low AS b")
    roots = _with_component(
        _with_component(endpoints, stars, "a", "a"), stars, "b", "b"
    )
    root_edges = roots.filter("a != b").selectExpr(
        "greatest(a, b) AS high", "least(a, b) AS low"
    )
    root_map = connected_components(root_edges.distinct())
    leaves = _with_component(
        stars.selectExpr("high", "low AS centre"), root_map, "centre", "centre"
    )
    return stage(leaves.selectExpr("high", "centre AS low").unionByName(root_map))


def _with_component(
    rows: DataFrame, stars: DataFrame, node: str, name: str
) -> DataFrame:
    joined = rows.join(stars.selectExpr(f"high AS {node}", "low"), node, "left")
    return joined.withColumn(name, coalesce("low", node)).drop("low")
