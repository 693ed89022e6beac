"""Tests for graph jobs on parcels, sightings and rivers, checked against in-memory graph traversals."""

import math
from collections import Counter, defaultdict

import numpy as np

from tests.support import plane
from tests.support.compare import assert_rows
from tests.support.world import Row, candidate_pairs, group_rows, is_disjoint, matrix_of
from wildgrid.plans import networks


def parcel_neighbours(world, max_distance: float) -> dict[int, list[int]]:
    def is_within_distance(a: Row, b: Row) -> bool:
        distance = min(
            plane.distances_to_segments(a.edges[:, 0], b.edges).min(),
            plane.distances_to_segments(b.edges[:, 0], a.edges).min(),
        )
        return distance <= max_distance or not is_disjoint(matrix_of(a, b))

    neighbours = {row.parcel_id: [] for row in world.parcels}
    for a, b in candidate_pairs(world.parcels, world.parcels, 2 * max_distance):
        if a.parcel_id < b.parcel_id and is_within_distance(a, b):
            neighbours[a.parcel_id].append(b.parcel_id)
            neighbours[b.parcel_id].append(a.parcel_id)
    return neighbours


def min_component_labels(neighbours: dict[int, list[int]]) -> dict[int, int]:
    labels = {}
    for root in sorted(neighbours):
        stack = [root]
        while stack:
            node = stack.pop()
            if node in neighbours and node not in labels:
                labels[node] = root
                stack += neighbours[node]
    return labels


def test_protected_networks(run, world):
    labels = min_component_labels(parcel_neighbours(world, 1 / 512))
    sites = defaultdict(list)
    for row in world.parcels:
        sites[labels[row.parcel_id]].append(row.wdpa_id)
    expected = {
        key: (label, len(sites[label]), len(set(sites[label])))
        for key, label in labels.items()
    }
    assert_rows(
        run(networks.protected_networks),
        "parcel_id",
        "network_id parcels sites",
        expected,
    )


def test_stepping_stones(run, world):
    neighbours = parcel_neighbours(world, 1 / 64)
    reserve_ids = [
        row.parcel_id
        for row in world.parcels
        if (row.category or "").strip(" ").upper() in ("IA", "IB")
    ]
    visited = {}
    frontier = [(0, parcel, parcel) for parcel in sorted(reserve_ids)]
    for hops, reserve, parcel in frontier:
        if parcel not in visited:
            visited[parcel] = (hops, reserve)
            frontier += [
                (hops + 1, reserve, neighbour) for neighbour in neighbours[parcel]
            ]
    expected = dict.fromkeys(neighbours, (None, None)) | visited
    assert_rows(run(networks.stepping_stones), "parcel_id", "hops reserve_id", expected)


def test_occurrence_clusters(run, world):
    expected = {}
    for species, rows in group_rows(
        (row for row in world.sightings if row.id_no is not None), "id_no"
    ).items():
        ids, coords = np.array([row.occurrence_id for row in rows]), np.array(
            [(row.lon, row.lat) for row in rows]
        )
        adjacency = {
            int(key): ids[np.hypot(*(coords - xy).T) <= 1 / 128].tolist()
            for key, xy in zip(ids, coords)
        }
        cores = min_component_labels(
            {
                key: neighbours
                for key, neighbours in adjacency.items()
                if len(neighbours) >= 5
            }
        )
        for key, neighbours in adjacency.items():
            cluster = min(
                (cores[neighbour] for neighbour in neighbours if neighbour in cores),
                default=None,
            )
            expected[key] = (
                species,
                "core" if key in cores else "noise" if cluster is None else "border",
                cluster,
            )
    assert_rows(
        run(networks.occurrence_clusters),
        "occurrence_id",
        "id_no role cluster_id",
        expected,
    )


def test_river_basins(run, world):
    reaches = sorted(world.lines("river"), key=lambda row: row.line_id)
    by_start = defaultdict(list)
    for reach in reaches:
        by_start[reach.figure.vertices[0][:2]].append(reach)
    downstream = {
        a: next((b for b in by_start[a.figure.vertices[-1][:2]] if b is not a), None)
        for a in reaches
    }
    lengths = {reach: reach.figure.length for reach in reaches}
    path_stats = {}
    for reach in reaches:
        path = [reach]
        while downstream[path[-1]] is not None and len(path) <= len(reaches):
            path.append(downstream[path[-1]])
        if downstream[path[-1]] is None:
            path_stats[reach.line_id] = (
                path[-1].line_id,
                len(path) - 1,
                math.fsum(map(lengths.get, path)),
            )
    basin_sizes = Counter(outlet for outlet, *_ in path_stats.values())
    expected = {row.line_id: (None,) * 4 for row in reaches}
    expected |= {
        key: (*stats, basin_sizes[stats[0]]) for key, stats in path_stats.items()
    }
    assert_rows(
        run(networks.river_basins),
        "line_id",
        "outlet_id hops downstream_deg basin_reaches",
        expected,
    )
