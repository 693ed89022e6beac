"""Graph operators for networks of any size and depth. Node IDs are bigints.

Each operator runs Spark jobs until convergence and materialises every iteration to the shared scratch directory.
Functions that run inside tasks are nested so that they are serialised by value and executors need only NumPy and Arrow.
"""

import functools
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wildgrid.sources.scratch import materialise, materialise_with_metric

_JUMPS_PER_STEP = 3


def connected_components(
    edges: DataFrame, edges_per_task: int = 1_000_000
) -> DataFrame:
    """Label each ``node`` in the ``a``-``b`` edge list with the minimum node ID of its ``component``.

    Each task contracts its edges to one root per local component. Nodes that appear in several tasks link their
    roots, and those links form the next, smaller graph. Roots are chosen by a hash that changes every iteration, so
    the expected number of iterations is logarithmic even for a single long chain (Boegeholz, Brand and Todor 2020).
    """
    root_mappings = []
    edges = edges.select("a", "b")
    while True:
        contracted = edges.mapInArrow(
            _make_partition_contractor(len(root_mappings), edges_per_task),
            "node long, root long",
        )
        node_roots = contracted.groupBy("node").agg(
            F.sort_array(F.collect_set("root")).alias("roots")
        )
        node_roots, link_count = materialise_with_metric(
            node_roots, F.sum(F.size("roots") - 1)
        )
        root_mappings.append(node_roots.selectExpr("node", "roots[0] AS root"))
        if not link_count:
            break
        edges = node_roots.selectExpr(
            "roots[0] AS a", "explode(slice(roots, 2, size(roots))) AS b"
        )
        if link_count <= edges_per_task:
            edges = edges.coalesce(1)
        else:
            symmetric_edges = edges.selectExpr(
                "inline(array(struct(a, b), struct(b AS a, a AS b)))"
            )
            edges = symmetric_edges.distinct().repartition(
                1 + 2 * link_count // edges_per_task, "a"
            )

    # Compose the mappings starting from the last and smallest, so the full node set is joined only once.
    first_mapping, *later_mappings = root_mappings
    roots = first_mapping.groupBy("root").agg(F.min("node").alias("component"))
    if later_mappings:
        final_roots = functools.reduce(
            _compose_root_mappings, reversed(later_mappings)
        ).toDF("root", "final")
        roots = materialise(
            roots.join(final_roots, "root", "left").withColumn(
                "final", F.coalesce("final", "root")
            )
        )
        component_ids = materialise(
            roots.groupBy("final").agg(F.min("component").alias("component"))
        )
        roots = roots.drop("component").join(component_ids, "final")
    # Materialise so that adaptive query execution can split the skewed join key of a giant component.
    return first_mapping.join(materialise(roots), "root").select("node", "component")


def find_nearest_sources(
    nodes: DataFrame,
    edges: DataFrame,
    locality: Sequence[str],
    edges_per_task: int = 1_000_000,
) -> DataFrame:
    """Return the nearest ``source`` and its path ``cost`` for each ``node`` that can reach a labelled source node.

    Ties go to the smallest source label. Edges ``a``-``b`` must have a positive integer ``cost``, and ``a`` must be
    present in ``nodes``. Edges are range-partitioned into equal blocks by the ``locality`` columns of ``a``, which
    bounds task size regardless of degree skew. Each task searches its block to convergence before exchanging results,
    so the number of Spark jobs depends on the number of blocks crossed rather than on path length.
    """
    located_edges = edges.join(nodes.select(F.col("node").alias("a"), *locality), "a")
    located_edges, edge_count = materialise_with_metric(located_edges, F.count("*"))
    partitioned_edges = located_edges.repartitionByRange(
        1 + edge_count // edges_per_task, *locality, "a", "b"
    )
    edges = materialise(
        partitioned_edges.selectExpr(
            "a", "b", "cost AS edge_cost", "spark_partition_id() AS edge_block"
        )
    )
    node_blocks = materialise(
        edges.selectExpr(
            "explode(array(a, b)) AS node", "edge_block AS block"
        ).distinct()
    )

    # found_in is the block that just improved the label and needs no update for it, or null if the label is unchanged.
    best_labels = nodes.filter("source IS NOT NULL").selectExpr(
        "node", "0L AS cost", "source", "-1 AS found_in"
    )
    while True:
        seeds = (
            best_labels.join(node_blocks, "node")
            .filter("block != found_in")
            .drop("found_in")
        )
        if seeds.isEmpty():
            return best_labels.drop("found_in")
        # Safe to broadcast: there is at most one ID per block.
        active_edges = edges.join(
            F.broadcast(seeds.selectExpr("block AS edge_block").distinct()),
            "edge_block",
            "left_semi",
        )
        candidate_labels = (
            seeds.groupBy("block")
            .cogroup(active_edges.groupBy("edge_block"))
            .applyInArrow(
                _make_block_search(), "node long, cost long, source long, block int"
            )
        )
        merged = (
            best_labels.withColumn("found_in", F.lit(None))
            .union(candidate_labels)
            .groupBy("node")
            .agg(F.min(F.struct("cost", "source", "found_in")).alias("label"))
        )
        best_labels = materialise(merged.select("node", "label.*"))


def resolve_chains(links: DataFrame) -> DataFrame:
    """Follow ``next`` pointers from each ``node`` until reaching null, summing ``weight`` along the path.

    Returns the ``end`` node, the number of ``hops`` to it and the ``total`` weight, including both endpoints. Nodes
    in or upstream of a cycle are dropped. Pointer jumping multiplies the distance covered in each iteration, so deep
    chains need few iterations.
    """
    paths = links.selectExpr(
        "node", "next", "node AS end", "0L AS hops", "weight AS total"
    )
    unresolved_metric = F.count("next")
    paths, unresolved_count = materialise_with_metric(paths, unresolved_metric)
    previous_count = None
    while unresolved_count not in (0, previous_count):
        successors = paths.selectExpr(
            "node AS next", "struct(next, end, hops, total) AS onward"
        )
        active_paths = paths.filter("next IS NOT NULL")
        for _ in range(_JUMPS_PER_STEP):
            # Completed paths join on their own node ID to avoid skew on the null join key.
            active_paths = active_paths.selectExpr(
                "*", "next IS NULL AS ended"
            ).withColumn("next", F.coalesce("next", "node"))
            active_paths = active_paths.join(successors, "next").selectExpr(
                "node",
                "IF(ended, NULL, onward.next) AS next",
                "IF(ended, end, onward.end) AS end",
                "IF(ended, hops, hops + 1 + onward.hops) AS hops",
                "IF(ended, total, total + onward.total) AS total",
            )
        previous_count = unresolved_count
        paths, unresolved_count = materialise_with_metric(
            paths.filter("next IS NULL").unionByName(active_paths), unresolved_metric
        )
    return paths.filter("next IS NULL").drop("next")


def _compose_root_mappings(later: DataFrame, earlier: DataFrame) -> DataFrame:
    joined = earlier.join(later.toDF("root", "onward"), "root", "left")
    return joined.selectExpr("node", "coalesce(onward, root) AS root")


def _make_partition_contractor(
    iteration: int, edges_per_task: int
) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def contract_edges(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
        endpoints = np.concatenate(
            [batch[column].to_numpy() for column in "ab" for batch in batches]
        )
        nodes, endpoint_indices = np.unique(endpoints, return_inverse=True)
        hashes = nodes.astype(np.uint64) + np.uint64(iteration)
        for _ in range(2):
            hashes = (hashes ^ (hashes >> np.uint64(31))) * np.uint64(
                0x9E3779B97F4A7C15
            )
        hash_order = np.argsort(hashes)
        a, b = np.split(np.argsort(hash_order)[endpoint_indices], 2)
        root = np.arange(len(nodes))
        while (a != b).any():
            np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
            while (root[root] != root).any():
                root = root[root]
            a, b = root[a], root[b]
        return pa.record_batch({"a": nodes[hash_order], "b": nodes[hash_order][root]})

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        """Contract a partition incrementally, buffering one edge per node plus one chunk of input.

        The result does not depend on edge order, so task retries are deterministic.
        """
        buffered = []
        for batch in batches:
            buffered.append(batch)
            if sum(map(len, buffered[1:])) >= edges_per_task:
                buffered = [contract_edges(buffered)]
        if buffered:
            yield contract_edges(buffered).rename_columns(["node", "root"])

    return contract_partition


def _make_block_search() -> Callable[[pa.Table, pa.Table], pa.Table]:
    def search_block(seeds: pa.Table, edges: pa.Table) -> pa.Table:
        nodes, tails = np.unique(
            np.concatenate([edges["a"].to_numpy(), edges["b"].to_numpy()]),
            return_inverse=True,
        )
        tail_order = np.argsort(tails)
        heads = np.roll(tails, len(edges))[tail_order]
        degrees = np.bincount(tails)
        end_offsets = np.cumsum(degrees)

        # Encode each label as a single integer that sorts by cost, then by source.
        sources, source_ranks = np.unique(
            seeds["source"].to_numpy(), return_inverse=True
        )
        edge_weights = np.tile(edges["edge_cost"].to_numpy().astype(np.int64), 2)[
            tail_order
        ] * len(sources)
        unreached_label = np.iinfo(np.int64).max
        labels = np.full(len(nodes), unreached_label)
        frontier = np.searchsorted(nodes, seeds["node"].to_numpy())
        labels[frontier] = seeds["cost"].to_numpy() * len(sources) + source_ranks
        while len(frontier):
            out_degrees = degrees[frontier]
            out_edges = np.repeat(
                end_offsets[frontier] - np.cumsum(out_degrees), out_degrees
            ) + np.arange(out_degrees.sum())
            candidate_labels = (
                np.repeat(labels[frontier], out_degrees) + edge_weights[out_edges]
            )
            targets = heads[out_edges]
            frontier = np.unique(targets[candidate_labels < labels[targets]])
            np.minimum.at(labels, targets, candidate_labels)

        is_reached = labels < unreached_label
        cost, source_rank = np.divmod(labels[is_reached], len(sources))
        block = pa.repeat(seeds["block"][0], len(cost))
        return pa.table(
            {
                "node": nodes[is_reached],
                "cost": cost,
                "source": sources[source_rank],
                "block": block,
            }
        )

    return search_block
