"""Exact brute-force planar geometry, sharing no code or algorithms with the library under test.

All edges are noded (split at their intersections) in rational arithmetic, and ray casting finds the shapes on either
side of each noded edge. Areas, boundaries and spatial relations of any combination of shapes are derived from that.
"""

import math
from collections import Counter, defaultdict
from collections.abc import Callable, Hashable
from fractions import Fraction
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from tests.support.shapes import Shape, box

RADIUS_M = 6378137.0
WINDOW = ("window", None)

type Point = tuple[float | Fraction, float | Fraction]
type Segment = tuple[Point, Point]


class NodedEdge(NamedTuple):
    start: Point
    end: Point
    along: frozenset
    left: frozenset
    right: frozenset


def orientation(a: Point, b: Point, c: Point) -> int:
    """Return 1 if c is left of the line from a to b, -1 if it is right of it, and 0 if the points are collinear."""
    if c in (a, b):
        return 0
    ax, ay, bx, by, cx, cy = map(float, (*a, *b, *c))
    cross = (bx - ax) * (cy - ay) - (by - ay) * (cx - ax)
    if abs(cross) < 1e-13 * (abs(ax) + abs(ay) + 1) * (
        abs(bx - ax) + abs(by - ay) + abs(cx - ax) + abs(cy - ay)
    ):
        ax, ay, bx, by, cx, cy = map(Fraction, (*a, *b, *c))
        cross = (bx - ax) * (cy - ay) - (by - ay) * (cx - ax)
    return (cross > 0) - (cross < 0)


def intersection_points(first: Segment, second: Segment) -> list[Point]:
    (a, b), (c, d) = first, second
    sides = (
        orientation(a, b, c),
        orientation(a, b, d),
        orientation(c, d, a),
        orientation(c, d, b),
    )
    if sides[0] * sides[1] < 0 and sides[2] * sides[3] < 0:
        ax, ay, bx, by, cx, cy, dx, dy = map(Fraction, (*a, *b, *c, *d))
        t = ((cx - ax) * (dy - cy) - (cy - ay) * (dx - cx)) / (
            (bx - ax) * (dy - cy) - (by - ay) * (dx - cx)
        )
        return [(ax + t * (bx - ax), ay + t * (by - ay))]
    candidates = zip(sides, (c, d, a, b), (first, first, second, second))
    return [
        endpoint
        for side, endpoint, other in candidates
        if side == 0 and min(other) <= endpoint <= max(other)
    ]


def build_arrangement(
    shapes: dict[Hashable, Shape], window: tuple | None = None
) -> list[NodedEdge]:
    """Return the shapes' noded edges, optionally clipped to a bounding box that is added as the shape ``WINDOW``.

    A point is inside a polygon if its winding number is nonzero for the exterior ring and zero for every hole,
    so invalid polygons need no repair.
    """
    if window is not None:
        shapes = shapes | {WINDOW: box(*window)}
    paths, edges, path_ids = [], [], []
    for label, shape in shapes.items():
        for part_idx, part in enumerate(shape.singles):
            for ring_idx, path in enumerate(part.runs):
                segments = [
                    (a[:2], b[:2])
                    for a, b in pairwise(path)
                    if a[:2] != b[:2] and _overlaps_window_y_range(a, b, window)
                ]
                edges += segments
                path_ids += [len(paths)] * len(segments)
                paths.append((label, part_idx, ring_idx, part.kind == "POLYGON"))
    edge_coords = np.array(edges, dtype=float).reshape(-1, 4)

    def get_covering_labels(windings: Counter) -> frozenset:
        enclosing_rings = [
            paths[path_id]
            for path_id, count in windings.items()
            if count and paths[path_id][3]
        ]
        in_hole = {
            (label, part_idx)
            for label, part_idx, ring_idx, _ in enclosing_rings
            if ring_idx
        }
        return frozenset(
            label
            for label, part_idx, *_ in enclosing_rings
            if (label, part_idx) not in in_hole
        )

    noded_edges = []
    for (start, end), source_edges in _split_at_intersections(
        edges, edge_coords, window
    ).items():
        east_windings = Counter()
        for edge_idx, direction in _cast_ray_east(
            start, end, edges, edge_coords, source_edges
        ):
            east_windings[path_ids[edge_idx]] += direction
        east_is_right = end[1] > start[1]
        west_windings = east_windings.copy()
        for edge_idx, direction in source_edges.items():
            west_windings[path_ids[edge_idx]] += (
                direction if east_is_right else -direction
            )
        left, right = (
            (west_windings, east_windings)
            if east_is_right
            else (east_windings, west_windings)
        )
        source_labels = frozenset(
            paths[path_ids[edge_idx]][0] for edge_idx in source_edges
        )
        noded_edges.append(
            NodedEdge(
                start,
                end,
                source_labels,
                get_covering_labels(left),
                get_covering_labels(right),
            )
        )
    return noded_edges


def outline(
    noded_edges: list[NodedEdge], is_inside: Callable[[frozenset], bool]
) -> list[Segment]:
    """Return the boundary of the region whose labels satisfy ``is_inside``, oriented with the interior on the left."""
    sides = (
        (edge, bool(is_inside(edge.left)), bool(is_inside(edge.right)))
        for edge in noded_edges
    )
    return [
        (edge.start, edge.end) if left else (edge.end, edge.start)
        for edge, left, right in sides
        if left != right
    ]


def build_rings(segments: list[Segment]) -> list[list[Point]]:
    """Assemble boundary segments into simple closed rings: counter-clockwise shells and clockwise holes."""
    successors = defaultdict(list)
    for start, end in segments:
        successors[start].append(end)

    def get_next_vertex(previous: Point, current: Point) -> Point:
        back_angle = math.atan2(previous[1] - current[1], previous[0] - current[0])
        return min(
            successors[current],
            key=lambda v: (
                back_angle - math.atan2(v[1] - current[1], v[0] - current[0])
            )
            % math.tau,
        )

    unvisited, rings = dict.fromkeys(segments), []
    while unvisited:
        segment = next(iter(unvisited))
        path = {segment[0]: None}
        while segment in unvisited:
            del unvisited[segment]
            vertex = segment[1]
            if vertex in path:
                ring = [vertex]
                while vertex in path:
                    ring.append(path.popitem()[0])
                rings.append(ring[::-1])
            path[vertex] = None
            segment = (vertex, get_next_vertex(*segment))
    return rings


def drop_collinear_vertices(ring: list[Point], tolerance: float = 0.0) -> list[Point]:
    """Remove the vertices of a closed ring that are collinear with their neighbours, within ``tolerance``."""
    vertices = ring[:-1]
    for i in reversed(range(len(vertices))):
        triple = vertices[i - 1], vertices[i], vertices[(i + 1) % len(vertices)]
        (ax, ay), (bx, by), (cx, cy) = triple
        abs_cross = abs(float((bx - ax) * (cy - ay) - (by - ay) * (cx - ax)))
        if (
            abs_cross < tolerance * math.dist(triple[0], triple[2])
            or orientation(*triple) == 0
        ):
            del vertices[i]
    return vertices + vertices[:1]


def matrix(a: Shape, b: Shape) -> str:
    """Return the DE-9IM matrix of two polygonal shapes."""
    dimensions = {(2, 2): 2}
    edges = build_arrangement(
        {"a": a, "b": b}, _padded_bounds(b) if _can_clip_to_window(a, b) else None
    )
    if _can_clip_to_window(a, b):
        dimensions |= {(0, 2): 2, (1, 2): 1}
        edges = [edge for edge in edges if WINDOW not in edge.along]
    for edge in edges:
        for labels in (edge.left, edge.right):
            dimensions[tuple(2 * (label not in labels) for label in "ab")] = 2
        dimensions.setdefault(
            tuple(
                (label not in edge.left) + (label not in edge.right) for label in "ab"
            ),
            1,
        )
    if segment_endpoints(
        outline(edges, lambda labels: "a" in labels)
    ) & segment_endpoints(outline(edges, lambda labels: "b" in labels)):
        dimensions.setdefault((1, 1), 0)
    return "".join(
        str(dimensions.get((row, column), "F"))
        for row in range(3)
        for column in range(3)
    )


def segment_endpoints(segments) -> set[Point]:
    return {endpoint for segment in segments for endpoint in segment[:2]}


def convex_hull(points) -> list[Point]:
    """Return the convex hull of the points as a closed, counter-clockwise ring."""

    def build_half_hull(sorted_points: list[Point]) -> list[Point]:
        chain = []
        for vertex in sorted_points:
            while len(chain) > 1 and orientation(chain[-2], chain[-1], vertex) <= 0:
                chain.pop()
            chain.append(vertex)
        return chain

    sorted_points = sorted(set(points))
    return build_half_hull(sorted_points) + build_half_hull(sorted_points[::-1])[1:]


def centroid(segments: list[Segment]) -> tuple[float, float]:
    origin = np.array(segments[0][0], dtype=float)
    a, b = (np.array(segments, dtype=float) - origin).transpose(1, 0, 2)
    weights = a[:, 0] * b[:, 1] - a[:, 1] * b[:, 0]
    return tuple(
        map(float, origin + ((a + b) * weights[:, None]).sum(0) / (3 * weights.sum()))
    )


def distances_to_segments(points, segments: np.ndarray) -> np.ndarray:
    """Return each point's distance to the nearest of ``segments``, an array of shape (n, 2, 2)."""
    start = segments[:, 0]
    delta = segments[:, 1] - segments[:, 0]
    points = np.array(points, dtype=float).reshape(-1, 1, 2)
    min_distances = []
    for batch in np.array_split(points, 1 + len(points) * len(segments) // 1_000_000):
        t = np.clip(
            ((batch - start) * delta).sum(2)
            / np.maximum((delta * delta).sum(1), 1e-300),
            0,
            1,
        )
        min_distances.append(
            np.linalg.norm(batch - start - t[..., None] * delta, axis=2).min(1)
        )
    return np.concatenate(min_distances)


def sphere_km2(segments, base_latitude: float = 0.0) -> float:
    """Return the spherical area to the left of a boundary, using Gauss-Legendre quadrature along each segment."""
    if not segments:
        return 0.0
    deltas, latitudes, weights = _quadrature(segments)
    heights = (np.sin(latitudes) - math.sin(math.radians(base_latitude))) @ weights
    return -math.fsum(deltas[:, 0] * heights) * (RADIUS_M / 1000) ** 2


def sphere_km(segments) -> float:
    if not segments:
        return 0.0
    deltas, latitudes, weights = _quadrature(segments)
    return (
        float(
            (np.hypot(deltas[:, :1] * np.cos(latitudes), deltas[:, 1:]) @ weights).sum()
        )
        * RADIUS_M
        / 1000
    )


def mollweide(points) -> list[Point]:
    """Project lon/lat points to Mollweide, solving for the auxiliary angle by bisection."""
    lon, lat = np.radians(
        np.array([vertex[:2] for vertex in points], dtype=float).reshape(-1, 2)
    ).T
    low = np.zeros_like(lat)
    high = np.full_like(lat, math.pi / 2)
    for _ in range(60):
        mid = (low + high) / 2
        below_root = 2 * mid + np.sin(2 * mid) < math.pi * np.sin(abs(lat))
        low = np.where(below_root, mid, low)
        high = np.where(below_root, high, mid)
    at_pole = abs(lat) == math.pi / 2
    x = np.where(at_pole, 0, 2 * math.sqrt(2) / math.pi * RADIUS_M * lon * np.cos(low))
    y = math.sqrt(2) * RADIUS_M * np.where(at_pole, 1, np.sin(low)) * np.sign(lat)
    return list(zip(x.tolist(), y.tolist()))


_ABSCISSAS, _WEIGHTS = np.polynomial.legendre.leggauss(8)


def _quadrature(segments) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    endpoints = np.array(segments, dtype=float)
    deltas = np.radians(endpoints[:, 1] - endpoints[:, 0])
    return (
        deltas,
        np.radians(endpoints[:, 0, 1:]) + deltas[:, 1:] * (_ABSCISSAS + 1) / 2,
        _WEIGHTS / 2,
    )


def _can_clip_to_window(a: Shape, b: Shape) -> bool:
    """Return whether ``a`` has many vertices and a larger area than the bounding box of ``b``.

    Its interior and boundary must then extend outside ``b``, so only the region around ``b`` needs to be computed.
    """
    west, south, east, north = b.bounds
    return len(a.runs[0]) > 500 and a.area > (east - west) * (north - south)


def _padded_bounds(shape: Shape) -> tuple[float, float, float, float]:
    west, south, east, north = shape.bounds
    return west - 0.001, south - 0.001, east + 0.001, north + 0.001


def _overlaps_window_y_range(a: Point, b: Point, window: tuple | None) -> bool:
    return window is None or not (a[1] < window[1] > b[1] or a[1] > window[3] < b[1])


def _split_at_intersections(
    edges: list[Segment], edge_coords: np.ndarray, window: tuple | None
) -> dict[Segment, dict[int, int]]:
    """Map each noded segment to its source edge indices and their relative direction (1 if same, -1 if opposite)."""
    mins = np.minimum(edge_coords[:, :2], edge_coords[:, 2:])
    maxs = np.maximum(edge_coords[:, :2], edge_coords[:, 2:])
    sweep_order = np.argsort(mins[:, 0])
    if window is not None:
        sweep_order = sweep_order[
            (mins[sweep_order, 0] <= window[2]) & (maxs[sweep_order, 0] >= window[0])
        ]
    split_points = {edge_idx: set(edges[edge_idx]) for edge_idx in sweep_order.tolist()}
    sweep_ends = np.searchsorted(
        mins[sweep_order, 0], maxs[sweep_order, 0], side="right"
    )
    for i, edge_idx in enumerate(split_points):
        candidates = sweep_order[i + 1 : sweep_ends[i]]
        for other_idx in candidates[
            (mins[candidates, 1] <= maxs[edge_idx, 1])
            & (maxs[candidates, 1] >= mins[edge_idx, 1])
        ].tolist():
            intersections = intersection_points(edges[edge_idx], edges[other_idx])
            split_points[edge_idx].update(intersections)
            split_points[other_idx].update(intersections)
    source_edges = defaultdict(dict)
    for edge_idx, points in split_points.items():
        for segment in pairwise(sorted(points)):
            if window is None or all(
                window[0] <= x <= window[2] and window[1] <= y <= window[3]
                for x, y in segment
            ):
                source_edges[segment][edge_idx] = (
                    1 if edges[edge_idx][0] < edges[edge_idx][1] else -1
                )
    return source_edges


def _cast_ray_east(
    start: Point,
    end: Point,
    edges: list[Segment],
    edge_coords: np.ndarray,
    source_edges: dict[int, int],
):
    """Yield the index and direction (1 north, -1 south) of each edge strictly east of a segment's midpoint."""
    x = (float(start[0]) + float(end[0])) / 2
    y = (float(start[1]) + float(end[1])) / 2
    epsilon = 1e-13 * (abs(x) + abs(y) + 1)
    spans_y = (edge_coords[:, 1] - y) * (edge_coords[:, 3] - y) <= epsilon * abs(
        edge_coords[:, 1] + edge_coords[:, 3] - 2 * y
    )
    for edge_idx in np.flatnonzero(spans_y).tolist():
        a, b = edges[edge_idx]
        if edge_idx in source_edges or (a[0] < x - epsilon and b[0] < x - epsilon):
            continue
        direction = 1 if b[1] > a[1] else -1
        fully_east = a[0] > x + epsilon and b[0] > x + epsilon
        midpoint = (x, y)
        if not fully_east or abs(a[1] - y) <= epsilon or abs(b[1] - y) <= epsilon:
            midpoint = tuple(
                (Fraction(start[axis]) + Fraction(end[axis])) / 2 for axis in (0, 1)
            )
        if (a[1] > midpoint[1]) != (b[1] > midpoint[1]) and (
            fully_east or orientation(a, b, midpoint) == direction
        ):
            yield edge_idx, direction
