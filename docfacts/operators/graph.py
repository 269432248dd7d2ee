"""Iterative graph algorithms on DataFrames. Each runs to convergence, with no depth limit."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docfacts.operators.joins import lookup_join, filter_new_rows
from docfacts.operators.partitions import shuffle_partitions
from docfacts.sources.scratch import bucketed, checkpoint, new_folder
from docfacts.sources.tables import Table, TableSpec

_HOPS_PER_PASS = 5


def connected_components(edges: DataFrame) -> DataFrame:
    """Compute the connected components of undirected edges ``(a, b)`` as ``(node, root)`` rows.

    The root is the minimum node in its component and has no row of its own. Uses the alternating
    star algorithm from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014): the
    edge count never grows, and the iteration count is roughly logarithmic in the longest path length.
    """
    links = edges.select(
        F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")
    )
    links = checkpoint(links.filter(F.col("high") != F.col("low")).distinct())
    n_links = links.count()

    def with_min_neighbour(pairs: DataFrame, join_key: str) -> DataFrame:
        min_neighbours = pairs.groupBy(F.col("high").alias(join_key)).agg(
            F.min("low").alias("least")
        )
        return lookup_join(pairs, min_neighbours, [join_key], n_rows=n_links)

    while not _is_star_forest(links):
        # Small-star: connect each node and its smaller neighbours to its minimum neighbour.
        small_star = with_min_neighbour(links, "high").select(
            F.when(F.col("low") == F.col("least"), F.col("high")).otherwise(
                F.col("low")
            ),
            "least",
        )
        small_star = checkpoint(small_star.toDF("high", "low").distinct())
        # Large-star: connect each node's larger neighbours to the minimum of its neighbourhood.
        large_star = with_min_neighbour(small_star, "low").select(
            "high", F.coalesce("least", "low")
        )
        links = checkpoint(large_star.toDF("high", "low").distinct())
    return links.toDF("node", "root")


def _is_star_forest(links: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = links.select(
        F.posexplode(F.array("low", "high")).alias("is_high", "node")
    )
    nodes = endpoints.groupBy("node").agg(
        F.max("is_high").alias("is_high"), F.count("*").alias("degree")
    )
    return nodes.filter((F.col("is_high") == 1) & (F.col("degree") > 1)).isEmpty()


def breadth_first(start_nodes: DataFrame, adjacency: DataFrame) -> DataFrame:
    """Return ``(node, depth)`` for every node reachable from the ``node`` values in ``start_nodes``.

    ``adjacency`` has one ``(node, targets)`` row per node. It is bucketed once to avoid further
    shuffles. Each iteration expands the frontier by several hops and writes only newly visited nodes.
    """
    is_frontier = F.col("newest")
    discovered = start_nodes.select(
        "node", F.lit(0).alias("depth"), F.lit(True).alias("newest")
    ).distinct()
    # On each hop, every node emits itself at position 0, and frontier nodes also emit their targets.
    frontier_targets = F.coalesce(F.when(is_frontier, F.col("targets")), F.array())
    expanded_nodes = F.posexplode(
        F.array_prepend(frontier_targets, F.col("node"))
    ).alias("position", "node")
    is_target = F.col("position") > 0
    hop_updates = {"depth": F.col("depth") + is_target.cast("int"), "newest": is_target}

    spark = start_nodes.sparkSession
    visited = Table.create(
        spark,
        new_folder(spark, "walk"),
        TableSpec("reached", discovered.schema.toNullable()),
    )
    with bucketed(
        adjacency, "node", shuffle_partitions(adjacency)
    ) as bucketed_adjacency:
        while not (
            discovered := visited.read_load(visited.append(discovered)).filter(
                is_frontier
            )
        ).isEmpty():
            for _ in range(_HOPS_PER_PASS):
                visits = discovered.join(bucketed_adjacency, "node", "left").select(
                    "depth", expanded_nodes
                )
                discovered = _aggregate_visits(visits.withColumns(hop_updates))
            discovered = filter_new_rows(discovered, visited.read(), ["node"])
    return visited.read().drop("newest")


def _aggregate_visits(visits: DataFrame) -> DataFrame:
    return visits.groupBy("node").agg(
        F.min("depth").alias("depth"), F.bool_and("newest").alias("newest")
    )


def resolve_chains(pointers: DataFrame) -> DataFrame:
    """Resolve ``(node, target)`` pointers, one per node, to their final targets: ``(node, target, hops)``.

    ``target`` and ``hops`` are null if the chain forms or enters a cycle. Uses pointer jumping, so
    each iteration doubles the distance covered.
    """
    chains = checkpoint(
        pointers.select(
            "node",
            "target",
            F.lit(1).cast("long").alias("hops"),
            F.lit(False).alias("ended"),
        )
    )
    is_resolved = F.col("ended")
    n_unresolved = chains.count()
    while n_unresolved:
        successors = chains.toDF("target", "next_target", "next_hops", "next_ended")
        advanced = lookup_join(
            chains.filter(~is_resolved), successors, ["target"], n_rows=n_unresolved
        ).select(
            "node",
            F.coalesce("next_target", "target"),
            F.col("hops") + F.coalesce("next_hops", F.lit(0)),
            F.coalesce("next_ended", F.lit(True)),
        )
        chains = checkpoint(
            chains.filter(is_resolved).union(advanced).hint("rebalance", "node")
        )
        prev_n_unresolved = n_unresolved
        n_unresolved = chains.filter(~is_resolved).count()
        # A terminating chain contains chains of every shorter length, so if this iteration resolved
        # nothing, all remaining chains lead to cycles.
        if n_unresolved == prev_n_unresolved:
            break
    return chains.select(
        "node",
        F.when(is_resolved, F.col("target")).alias("target"),
        F.when(is_resolved, F.col("hops")).cast("int").alias("hops"),
    )
