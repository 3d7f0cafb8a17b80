"""Graph algorithms implemented as iterative joins.

Each algorithm materializes its state to shared storage, which truncates the query plan and limits
recomputation after an executor failure to one iteration. Joins use ``join_lookup_table`` to avoid
skew from high-degree nodes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedtide.operators.skew import fits_broadcast, join_lookup_table
from feedtide.scratch import materialize

_CHECKPOINT_INTERVAL = 5


def find_roots(links: DataFrame) -> DataFrame:
    """Find the root ancestor of each node in ``links`` (``id``, ``parent``; one row per id).

    Returns ``id``, ``root_id`` and ``depth``; the last two are null if the chain reaches a cycle.
    Uses pointer jumping, so a chain of n links takes about log2(n) iterations.
    """
    initial = links.select(
        "id", F.col("parent").alias("ancestor"), F.lit(1).cast("bigint").alias("depth")
    )
    unresolved = materialize(initial.withColumn("settled", F.lit(False)), "chains")
    resolved = unresolved.limit(0)
    remaining = unresolved.count()
    use_broadcast = fits_broadcast(unresolved)
    while remaining:
        hop = F.struct("ancestor", "depth", "settled").alias("hop")
        ancestor_lookup = resolved.union(unresolved).select(
            F.col("id").alias("ancestor"), hop
        )
        updated = join_lookup_table(
            unresolved, ancestor_lookup, ["ancestor"], "left", use_broadcast
        ).select(
            "id",
            F.coalesce("hop.ancestor", "ancestor").alias("ancestor"),
            (F.col("depth") + F.coalesce("hop.depth", F.lit(0))).alias("depth"),
            F.coalesce("hop.settled", F.lit(True)).alias("settled"),
        )
        updated = materialize(updated, "chains")
        resolved = resolved.union(updated.filter("settled"))
        unresolved = updated.filter(~F.col("settled"))
        previous_remaining = remaining
        remaining = unresolved.count()
        # Each iteration resolves at least the shortest acyclic chain, so no progress means only cycles remain.
        if remaining == previous_remaining:
            break
    roots = resolved.select("id", F.col("ancestor").alias("root_id"), "depth")
    return roots.unionByName(unresolved.select("id"), allowMissingColumns=True)


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each non-isolated ``node`` in ``edges`` (``a``, ``b``) with the minimum node of its ``component``.

    Uses randomised contraction (Boegeholz, Brand and Todor, 2020). Each node is merged into the
    neighbour with the lowest hash, and the hash is reseeded on every iteration. The graph never
    grows and is fully contracted in a logarithmic number of iterations, regardless of its diameter.
    """
    edges = materialize(_simplify_graph(edges), "components")
    use_broadcast = fits_broadcast(edges.union(edges))
    mappings = []
    while not mappings or not edges.isEmpty():
        hashed_nodes = (
            F.struct(
                F.xxhash64(F.lit(len(mappings)), endpoint).alias("lot"),
                F.col(endpoint).alias("node"),
            )
            for endpoint in "ab"
        )
        mapping = (
            edges.select(
                F.explode(F.array("a", "b")).alias("node"),
                F.least(*hashed_nodes).alias("drawn"),
            )
            .groupBy("node")
            .agg(F.min("drawn")["node"].alias("label"))
        )
        mappings.append(materialize(mapping, "components"))
        for endpoint in "ab":
            relabelled = join_lookup_table(
                edges.withColumnRenamed(endpoint, "node"),
                mappings[-1],
                ["node"],
                small=use_broadcast,
            )
            edges = relabelled.withColumnsRenamed(
                {"label": endpoint, "node": f"was_{endpoint}"}
            )
        edges = materialize(_simplify_graph(edges), "components")

    labels = mappings.pop()
    for mapping in reversed(mappings):
        joined = join_lookup_table(
            mapping, labels.toDF("label", "final"), ["label"], "left", use_broadcast
        )
        labels = joined.select("node", F.coalesce("final", "label").alias("label"))
    labels = materialize(labels, "components")
    component_ids = labels.groupBy("label").agg(F.min("node").alias("component"))
    return join_lookup_table(
        labels, component_ids, ["label"], small=use_broadcast
    ).select("node", "component")


def _simplify_graph(edges: DataFrame) -> DataFrame:
    """Deduplicate undirected edges and remove self-loops."""
    endpoints = F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    return edges.filter(F.col("a") != F.col("b")).select(*endpoints).distinct()


def page_rank(
    nodes: DataFrame, edges: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Run PageRank and return ``rank``, ``in_weight`` and ``out_weight`` for each distinct string ``node``.

    ``edges`` (``source``, ``target``, positive ``weight``) is read several times. Dangling nodes (no
    outgoing edges) distribute their rank uniformly. Their total rank is tracked in one virtual node
    (Ipsen and Selee, 2007), so each iteration needs one join and one sum, with no global aggregate.
    """
    weights = (
        nodes.select("node", F.lit(0).alias("in_weight"), F.lit(0).alias("out_weight"))
        .union(edges.select("target", "weight", F.lit(0)))
        .union(edges.select("source", F.lit(0), "weight"))
        .groupBy("node")
        .agg(
            F.sum("in_weight").alias("in_weight"),
            F.sum("out_weight").alias("out_weight"),
        )
    )
    weights = materialize(weights, "ranks")
    num_nodes, num_dangling = weights.agg(
        F.count("*"), F.count_if(F.col("out_weight") == 0)
    ).first()
    if not num_nodes:
        return weights.withColumn("rank", F.lit(0.0))
    use_broadcast = fits_broadcast(weights)

    # Prefix real node IDs to reserve the empty string for the virtual node.
    virtual_node = F.lit("")
    prefixed_ids = {
        name: F.concat(F.lit("+"), name) for name in ("node", "source", "target")
    }
    edge_transitions = join_lookup_table(
        edges,
        weights.withColumnRenamed("node", "source"),
        ["source"],
        small=use_broadcast,
    ).select(
        prefixed_ids["source"].alias("source"),
        F.col("target").alias("node"),
        (damping * F.col("weight") / F.col("out_weight")).alias("share"),
        F.lit(0.0).alias("bonus"),
    )
    incoming = edge_transitions.union(
        weights.select(
            virtual_node,
            "node",
            F.lit(damping / num_nodes),
            F.lit((1 - damping) / num_nodes),
        )
    )
    targets = F.array(
        prefixed_ids["node"], F.when(F.col("out_weight") == 0, virtual_node)
    )
    transitions = (
        join_lookup_table(incoming, weights, ["node"], small=use_broadcast)
        .withColumn("target", F.explode(F.array_compact(targets)))
        .groupBy("source", "target")
        .agg(F.sum("share").alias("share"), F.sum("bonus").alias("bonus"))
    )
    transitions = materialize(transitions, "ranks")

    ranks = weights.select(
        prefixed_ids["node"].alias("source"), F.lit(1 / num_nodes).alias("rank")
    )
    ranks = ranks.union(
        nodes.sparkSession.range(0, 1, 1, 1).select(
            virtual_node, F.lit(num_dangling / num_nodes)
        )
    )
    # A zero-weight self-loop preserves the virtual node and its teleport term when there are no dangling nodes.
    transitions = transitions.union(
        nodes.sparkSession.range(0, 1, 1, 1).select(
            virtual_node, virtual_node, F.lit(0.0), F.lit(0.0)
        )
    )
    for iteration in range(1, iterations + 1):
        ranks = (
            join_lookup_table(transitions, ranks, ["source"], small=use_broadcast)
            .groupBy(F.col("target").alias("source"))
            .agg(F.sum(F.col("share") * F.col("rank") + F.col("bonus")).alias("rank"))
        )
        if iteration % _CHECKPOINT_INTERVAL == 0:
            ranks = materialize(ranks, "ranks")
    return weights.join(ranks, prefixed_ids["node"] == F.col("source")).drop("source")
