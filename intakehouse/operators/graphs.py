"""Iterative graph algorithms built on joins and aggregations.

Each algorithm checkpoints its state to shared scratch storage. This truncates lineage and limits
recomputation after an executor failure to the current step.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from intakehouse.operators.joins import lookup, union_all
from intakehouse.sources.scratch import materialize

_CONVERGENCE_CHECK_INTERVAL = 12


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``component``, identified by the component's minimum node.

    Takes a two-column edge list. The minimum nodes themselves are omitted from the output.
    Large-star and small-star steps (Kiveris et al., "Connected Components in MapReduce and Beyond",
    2014) roughly halve every path and only need each node's minimum neighbour.
    """
    endpoint_cols = input_edges.columns
    edges = materialize(
        input_edges.select(
            F.greatest(*endpoint_cols).alias("high"),
            F.least(*endpoint_cols).alias("low"),
        )
        .filter(F.col("high") != F.col("low"))
        .distinct()
    )
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)))
    return edges.toDF("node", "component")


def _lowest_neighbours(edges: DataFrame, node_col: str) -> DataFrame:
    return edges.groupBy(F.col("high").alias(node_col)).agg(
        F.min("low").alias("lowest")
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's lower endpoint with that node's minimum neighbour, if lower."""
    return lookup(edges, _lowest_neighbours(edges, "low"), ["low"]).select(
        "high", F.coalesce("lowest", "low").alias("low")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its lower neighbours to its minimum neighbour."""
    high = F.when(F.col("low") == F.col("lowest"), F.col("high")).otherwise(
        F.col("low")
    )
    return (
        lookup(edges, _lowest_neighbours(edges, "high"), ["high"])
        .select(high.alias("high"), F.col("lowest").alias("low"))
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether the higher endpoint of every edge has degree 1."""
    endpoints = edges.unpivot([], ["high", "low"], "end", "node")
    degrees = endpoints.groupBy("node").agg(
        F.bool_or(F.col("end") == "high").alias("is_high"), F.count("*").alias("edges")
    )
    return degrees.filter(F.col("is_high") & (F.col("edges") > 1)).isEmpty()


def page_rank(
    nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-9
) -> DataFrame:
    """Compute weighted PageRank, returning columns ``node`` and ``rank``. Ranks sum to 1.

    Args:
        nodes: The distinct, non-null nodes, in a column ``node``.
        edges: One row per ``node`` and ``target``, with a positive ``weight``.
        damping: Fraction of a node's rank passed along its outgoing edges. The remainder, or the
            entire rank of a dangling node, is distributed evenly over all nodes.
        tolerance: Convergence threshold for the total absolute change in ranks (L1 norm) between
            consecutive checks.
    """
    nodes = materialize(nodes)
    node_count = nodes.count()
    if node_count == 0:
        return nodes.withColumn("rank", F.lit(0.0))
    transitions = materialize(_build_transitions(nodes, node_count, edges, damping))
    ranks = nodes.withColumn("rank", F.lit(1 / node_count))
    residual = 1.0
    while residual > tolerance:
        previous_ranks = ranks
        for _ in range(_CONVERGENCE_CHECK_INTERVAL):
            ranks = (
                lookup(transitions, ranks, ["node"], "inner")
                .groupBy(F.col("target").alias("node"))
                .agg(F.sum(F.col("rank") * F.col("share")).alias("rank"))
            )
        ranks = materialize(ranks)
        changes = ranks.union(
            previous_ranks.withColumn("rank", -F.col("rank"))
        ).groupBy("node")
        residual = (
            changes.agg(F.abs(F.sum("rank")).alias("by")).agg(F.sum("by")).first()[0]
        )
    ranks = ranks.filter(F.col("node").isNotNull())
    return ranks.withColumn("rank", F.col("rank") / ranks.agg(F.sum("rank")).first()[0])


def _build_transitions(
    nodes: DataFrame, node_count: int, edges: DataFrame, damping: float
) -> DataFrame:
    """Build the transition probabilities (``share``) from each ``node`` to each ``target``.

    Teleportation goes through a virtual hub node, represented by null, to avoid a global sum in
    each iteration. The hub has a self-loop with probability 0.5 to prevent oscillation.
    """
    hub = F.lit(None).cast(nodes.schema["node"].dataType)
    out_weights = edges.groupBy("node").agg(F.sum("weight").alias("total"))
    edge_transitions = lookup(edges, out_weights, ["node"]).select(
        "node", "target", damping * F.col("weight") / F.col("total")
    )
    to_hub = lookup(nodes, out_weights, ["node"]).select(
        "node", hub, F.when(F.col("total").isNull(), 1.0).otherwise(1 - damping)
    )
    from_hub = nodes.select(hub, "node", F.lit(0.5 / node_count))
    hub_self_loop = nodes.sparkSession.range(1).select(hub, hub, F.lit(0.5))
    return union_all(
        df.toDF("node", "target", "share")
        for df in (edge_transitions, to_hub, from_hub, hub_self_loop)
    )
