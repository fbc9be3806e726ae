"""Business clusters, computed as connected components of the thresholded similarity graph."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from starcast.functions.numbers import round_float_noise
from starcast.operators.skew import prepare_skew_join_lookup
from starcast.sources.scratch import stage, stage_with_metrics


def similarity_clusters(
    similarity: DataFrame, min_similarity: float = 0.8, min_co_raters: int = 5
) -> DataFrame:
    """Return each linked business with ``cluster_id`` (lowest member id) and ``cluster_size``."""
    is_edge = (col("co_raters") >= min_co_raters) & (
        round_float_noise("similarity") >= min_similarity
    )
    links = similarity.filter(is_edge).selectExpr(
        "business_b AS high", "business_a AS low"
    )
    components = connected_components(links)
    sizes = stage(components.groupBy("low").agg((count("*") + 1).alias("cluster_size")))
    members = components.join(sizes, "low").select("high", "low", "cluster_size")
    roots = sizes.select("low", "low", "cluster_size")
    return members.union(roots).toDF("business_id", "cluster_id", "cluster_size")


def connected_components(links: DataFrame) -> DataFrame:
    """Reduce distinct edges (``high`` > ``low``) to a star per component, rooted at its lowest id.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014), so the number of iterations is logarithmic in path length. Each
    step is a per-node minimum and a join, so a high-degree node's neighbours are never collected.
    """
    links = stage(links)
    while True:
        min_neighbours, unconverged_count = _lowest_neighbours(links)
        if not unconverged_count:
            return links
        links = stage(_small_star(_large_star(links, min_neighbours)))


def _lowest_neighbours(links: DataFrame) -> tuple[DataFrame, int]:
    """Return each node's lowest neighbour (or itself) and the count of non-root, non-leaf nodes."""
    endpoints = links.selectExpr("stack(2, high, low, low, low) AS (node, neighbour)")
    nodes = endpoints.groupBy("node").agg(
        F.min("neighbour").alias("lowest"), count("*").alias("degree")
    )
    unconverged_count = expr("count_if(lowest < node AND degree > 1)")
    nodes, metrics = stage_with_metrics(nodes, unsettled=unconverged_count)
    return nodes.selectExpr("node AS low", "lowest"), metrics["unsettled"]


def _large_star(links: DataFrame, min_neighbours: DataFrame) -> DataFrame:
    """Connect each node's higher neighbours to its lowest neighbour (or itself)."""
    return links.join(min_neighbours, "low").selectExpr("high", "lowest AS low")


def _small_star(links: DataFrame) -> DataFrame:
    """Connect each node and all of its lower neighbours to the lowest of them."""
    min_neighbours = prepare_skew_join_lookup(
        links.groupBy("high").agg(F.min("low").alias("lowest"))
    )
    joined = links.join(min_neighbours, "high")
    return joined.selectExpr(
        "if(low = lowest, high, low) AS high", "lowest AS low"
    ).distinct()
