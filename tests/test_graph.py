"""Tests for the graph operators, using small task sizes to force multiple iterations."""

import random

import numpy as np

from tests.support.frames import create_dataframe, layer
from tests.support.shapes import box
from wildgrid.operators.clusters import density_clusters
from wildgrid.operators.communities import detect_communities
from wildgrid.operators.complementarity import select_complementary_cells
from wildgrid.operators.crowds import HOP_COST, build_hop_edges, proximity_components
from wildgrid.operators.graph import (
    find_nearest_sources,
    connected_components,
    resolve_chains,
)


def test_connected_components_on_long_chain_and_star(spark):
    chain = [(n, n + 1) for n in range(-1500, 1500)]
    star = [(5000 + n, 9000) for n in range(1500)]
    edges = create_dataframe(
        spark, "a bigint, b bigint", [*chain, *star, (2**62, 2**62 + 1), (7000, 7000)]
    ).repartition(4)
    expected = dict.fromkeys(range(-1500, 1501), -1500) | dict.fromkeys(
        [*range(5000, 6500), 9000], 5000
    )
    expected |= {2**62: 2**62, 2**62 + 1: 2**62, 7000: 7000}
    assert dict(connected_components(edges, edges_per_task=500).collect()) == expected
    assert connected_components(edges.limit(0)).collect() == []


def test_nearest_sources_handles_paths_that_reenter_blocks(spark):
    rng = random.Random(3)
    edges = [(rng.randrange(60), rng.randrange(60)) for _ in range(75)]
    sources = {n: 100 - n for n in range(0, 60, 15)}
    expected = {}
    frontier = sorted((0, label, node) for node, label in sources.items())
    for hops, label, node in frontier:
        if node not in expected:
            expected[node] = (hops, label)
            frontier += [
                (hops + 1, label, a + b - node) for a, b in edges if node in (a, b)
            ]
    nodes = create_dataframe(
        spark, "node bigint, source bigint", [(n, sources.get(n)) for n in range(60)]
    )
    hops = create_dataframe(
        spark, "a bigint, b bigint, cost int", [(a, b, 1) for a, b in edges]
    )
    result_df = find_nearest_sources(nodes, hops, locality=[], edges_per_task=13)
    assert {row.node: (row.cost, row.source) for row in result_df.collect()} == expected


def test_overlapping_geometries_yield_sparse_edges_and_exact_hop_counts(spark):
    """A naive self-join of the 2,000 overlapping boxes yields two million pairs. The rest are scattered around them."""
    rng = np.random.default_rng(5)
    max_distance = 1 / 64
    corners = np.concatenate(
        [rng.uniform(0, 0.2, (2000, 2)), rng.uniform(-1.2, 1.4, (250, 2))]
    )
    sides = np.concatenate([np.full(2000, 0.25), rng.uniform(0.02, 0.3, 250)])[:, None]
    low, high = corners, corners + sides
    adjacency = (
        np.hypot(*np.maximum(np.maximum(low[:, None] - high, low - high[:, None]), 0).T)
        <= max_distance
    )
    expected_hops, frontier = {}, {2000}
    for step in range(len(adjacency)):
        expected_hops |= dict.fromkeys(frontier, step)
        frontier = (
            set(np.flatnonzero(adjacency[sorted(frontier)].any(0)).tolist())
            - expected_hops.keys()
        )

    boxes_df = layer(
        spark,
        "node",
        [box(*start, *end) for start, end in zip(low.tolist(), high.tolist())],
    )
    edges = build_hop_edges(boxes_df, max_distance)
    assert edges.count() < 40 * len(adjacency)
    result_df = find_nearest_sources(
        boxes_df.selectExpr("node", "IF(node = 2000, node, NULL) AS source"),
        edges,
        locality=[],
    )
    assert {
        row.node: row.cost / HOP_COST
        for row in result_df.collect()
        if 0 <= row.node < len(adjacency)
    } == expected_hops
    components = dict(proximity_components(boxes_df, max_distance).collect())
    assert {
        node for node in components if components[node] == 0
    } == expected_hops.keys()


def test_resolve_chains_handles_deep_chain_and_drops_cycles(spark):
    chain = [(n, n - 1 if n else None, 0.5) for n in range(1100)]
    cycle = [(-1, -2, 1.0), (-2, -3, 1.0), (-3, -1, 1.0), (-4, -1, 1.0)]
    result_df = resolve_chains(
        create_dataframe(
            spark, "node bigint, next bigint, weight double", chain + cycle
        )
    )
    assert sorted(result_df.collect()) == [(n, 0, n, (n + 1) / 2) for n in range(1100)]


def test_dense_points_form_one_cluster_without_enumerating_pairs(spark):
    """All 60,000 dense points are neighbours, so a naive self-join yields 3.6 billion pairs."""
    dense_df = spark.range(60_000).selectExpr(
        "id", "1L AS kind", "id % 250 / 1e5 AS lon", "id DIV 250 / 1e5 AS lat"
    )
    noise_df = create_dataframe(
        spark,
        "id bigint, kind bigint, lon double, lat double",
        [(-1, 1, 1.0, 1.0), (-2, 2, 0.0, 0.0)],
    )
    result_df = density_clusters(
        dense_df.union(noise_df), "id", "kind", radius=1 / 128, min_points=5
    )
    assert sorted(result_df.groupBy("role", "cluster_id").count().collect()) == [
        ("core", 0, 60_000),
        ("noise", None, 2),
    ]


def test_selected_cells_are_independent_of_shortlist_size(spark):
    rng = random.Random(2)
    rows = {
        (rng.randrange(60), rng.randrange(-3, 3), rng.randrange(-2, 2))
        for _ in range(150)
    }
    presence_df = create_dataframe(spark, "id_no bigint, cell_x int, cell_y int", rows)
    baseline, *others = (
        select_complementary_cells(presence_df, 6, size).collect()
        for size in (1, 4, 24)
    )
    assert len(baseline) == 6 and others == [baseline] * 2


def test_detects_planted_communities_despite_widespread_species(spark):
    rng = random.Random(4)
    local = {
        (place, 100 * (place // 30) + rng.randrange(40))
        for place in range(120)
        for _ in range(12)
    }
    widespread = {(place, -1 - rng.randrange(2)) for place in range(120)}
    result = detect_communities(
        create_dataframe(spark, "place bigint, member bigint", local | widespread)
    ).collect()
    assert len(result) == 120
    assert (
        len({(row.place // 30, row.community) for row in result})
        == len({row.community for row in result})
        == 4
    )
