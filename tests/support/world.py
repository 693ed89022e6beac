"""In-memory input tables and the brute-force reference results shared across tests."""

import math
from collections import defaultdict
from collections.abc import Callable, Hashable, Iterable
from functools import cache, cached_property
from itertools import pairwise, product
from pathlib import Path
from types import SimpleNamespace

import numpy as np
import pyarrow.parquet as pq

from tests.support import plane
from tests.support.shapes import Shape, bounds_of, box, read, signed_area

type Cell = tuple[int, int]


class Row(SimpleNamespace):
    """A table row with a lazily parsed geometry, if it has one. Rows are compared and hashed by identity."""

    __hash__ = object.__hash__
    __eq__ = object.__eq__

    @cached_property
    def figure(self) -> Shape | None:
        return read(getattr(self, "shape", None) or getattr(self, "geom", None))

    @cached_property
    def outline(self) -> list[plane.Segment]:
        """The boundary of the polygon's interior; empty for non-polygons and input rows outside the lon/lat range."""
        if self.figure is None or not self.figure.kind.endswith("POLYGON"):
            return []
        if hasattr(self, "table") and not self.figure.on_globe:
            return []
        return plane.outline(plane.build_arrangement({self: self.figure}), bool)

    @cached_property
    def edges(self) -> np.ndarray:
        return np.array(self.outline or self.figure.segments, dtype=float)

    @cached_property
    def bounds(self) -> tuple[float, float, float, float]:
        return bounds_of(self.edges.reshape(-1, 2))

    @cached_property
    def cells(self) -> set[Cell]:
        part_bounds = (part.bounds for part in self.figure.singles)
        return {
            cell
            for west, south, east, north in part_bounds
            for cell in product(
                range(math.floor(west), math.ceil(east)),
                range(math.floor(south), math.ceil(north)),
            )
        }

    @cached_property
    def polygons_and_holes(self) -> tuple[int, int]:
        is_shell = [
            signed_area(pairwise(ring)) > 0 for ring in plane.build_rings(self.outline)
        ]
        return is_shell.count(True), is_shell.count(False)

    def locate(self, x: float, y: float) -> str:
        west, south, east, north = self.bounds
        if not (west <= x <= east and south <= y <= north):
            return "outside"
        edges_at_y = [
            self.outline[i]
            for i in np.flatnonzero((self.edges[:, :, 1] - y).prod(1) <= 1e-12)
        ]
        if any(
            plane.orientation(a, b, (x, y)) == 0 and min(a, b) <= (x, y) <= max(a, b)
            for a, b in edges_at_y
        ):
            return "boundary"
        crossings = sum(
            (a[1] > y) != (b[1] > y)
            and (plane.orientation(a, b, (x, y)) > 0) == (b[1] > y)
            for a, b in edges_at_y
        )
        return "inside" if crossings % 2 else "outside"

    def holds(self, x: float, y: float) -> bool:
        return self.locate(x, y) != "outside"

    def distance_to(self, x: float, y: float) -> float:
        return (
            0.0
            if self.holds(x, y)
            else float(plane.distances_to_segments([(x, y)], self.edges)[0])
        )


class Piece:
    """The union of the rows' polygons, clipped to one grid cell."""

    def __init__(self, rows: Iterable[Row], cell: Cell):
        noded_edges = plane.build_arrangement(
            {row: row.figure for row in rows}, (*cell, cell[0] + 1, cell[1] + 1)
        )
        self.outline = plane.outline(
            noded_edges, lambda labels: plane.WINDOW in labels and len(labels) > 1
        )
        self.fills_cell = not plane.outline(
            noded_edges, lambda labels: labels == {plane.WINDOW}
        )
        self._rings = [
            plane.drop_collinear_vertices(ring, 1e-11)
            for ring in plane.build_rings(self.outline)
        ]

    @cached_property
    def figure(self) -> Shape:
        return self._nested(lambda ring: ring)

    @cached_property
    def bounds(self) -> tuple[float, float, float, float]:
        return bounds_of(plane.segment_endpoints(self.outline))

    @cached_property
    def projected(self) -> Shape:
        return self._nested(plane.mollweide)

    @cached_property
    def square_metres(self) -> float:
        return signed_area(
            plane.outline(plane.build_arrangement({0: self.projected}), bool)
        )

    def overlap_km2(self, other: "Piece") -> float | None:
        """Return the projected intersection area, or None if the pieces are disjoint."""
        if self.fills_cell or other.fills_cell:
            return (other if self.fills_cell else self).square_metres / 1e6
        if not boxes_intersect(self.bounds, other.bounds) or is_disjoint(
            plane.matrix(self.figure, other.figure)
        ):
            return None
        noded_edges = plane.build_arrangement({0: self.projected, 1: other.projected})
        return (
            signed_area(plane.outline(noded_edges, lambda labels: len(labels) == 2))
            / 1e6
        )

    def _nested(self, transform: Callable) -> Shape:
        sorted_rings = sorted(
            (ring for ring in self._rings if len(ring) > 3),
            key=lambda ring: signed_area(pairwise(ring)),
        )
        polygons = [[ring] for ring in sorted_rings if signed_area(pairwise(ring)) > 0]
        for hole in sorted_rings[: len(sorted_rings) - len(polygons)]:
            x, y = np.array(hole[:2], dtype=float).mean(0)
            shells = (
                (Row(outline=list(pairwise(rings[0]))), rings) for rings in polygons
            )
            next(
                rings for shell, rings in shells if shell.holds(float(x), float(y))
            ).append(hole)
        return Shape(
            "MULTIPOLYGON",
            [
                Shape("POLYGON", [transform(ring) for ring in rings])
                for rings in polygons
            ],
        )


class ReferenceDataset:
    def __init__(self, folder: Path):
        self.folder = str(folder)

    @cache
    def table(self, name: str) -> list[Row]:
        return [
            Row(table=name, **row)
            for row in pq.read_table(f"{self.folder}/{name}.parquet").to_pylist()
        ]

    def polygons(self, table_name: str) -> list[Row]:
        return [row for row in self.table(table_name) if row.outline]

    def ranges(self, table_name: str = "species_ranges") -> list[Row]:
        return [row for row in self.polygons(table_name) if is_current(row)]

    def species(self, table_name: str = "species_ranges") -> dict[int, list[Row]]:
        return group_rows(
            (row for row in self.ranges(table_name) if row.id_no is not None), "id_no"
        )

    @cached_property
    def parcels(self) -> list[Row]:
        return self.polygons("protected_areas")

    @cached_property
    def threatened(self) -> set[int]:
        return {
            row.id_no for row in self.table("taxa") if row.threat in ("VU", "EN", "CR")
        }

    @cached_property
    def sightings(self) -> list[Row]:
        return list(
            {
                row.occurrence_id: row
                for row in self.table("occurrences")
                if is_placed(row)
            }.values()
        )

    @cached_property
    def fixes_by_tag(self) -> dict[int, list[Row]]:
        fixes = {
            row.fix_id: row for row in self.table("track_fixes") if is_placed(row)
        }.values()
        return group_rows(
            sorted(fixes, key=lambda row: (row.fixed_at, row.fix_id)), "tag_id"
        )

    @cached_property
    def edits(self) -> list[Row]:
        """The deduplicated upserts and deletes, in the order they are applied."""
        changes = {
            row.change_id: row
            for row in self.table("area_changes")
            if row.change_kind in ("upsert", "delete")
        }
        return sorted(changes.values(), key=lambda row: (row.changed_at, row.change_id))

    @cached_property
    def edited_parcels(self) -> list[Row]:
        latest = {
            row.parcel_id: row for row in self.table("protected_areas") + self.edits
        }
        return [
            row
            for row in latest.values()
            if getattr(row, "change_kind", None) != "delete" and row.outline
        ]

    def lines(self, *kinds: str) -> list[Row]:
        rows = (
            row
            for row in self.table("line_features")
            if row.figure and (not kinds or row.kind in kinds)
        )
        return [
            row
            for row in rows
            if row.figure.kind.endswith("STRING")
            and row.figure.on_globe
            and row.figure.length
        ]

    @cached_property
    def tiles(self) -> list[Row]:
        """One row per valid quadkey, with its source ``rows`` and its bounding box."""
        groups = group_rows(self.table("cover_tiles"), "quadkey").items()
        return [
            tile(key, rows)
            for key, rows in groups
            if key and len(key) <= 23 and set(key) <= set("0123")
        ]

    @cached_property
    def faces(self) -> list[SimpleNamespace]:
        """The overlay faces of ranges and parcels, split by grid cell and by the covering rows of each layer."""
        rows_by_cell = defaultdict(list)
        for row in (
            self.polygons("species_ranges")
            + self.ranges("merged_ranges")
            + self.parcels
        ):
            for cell in row.cells:
                rows_by_cell[cell].append(row)
        for row in self.table("territories") + self.tiles:
            for cell in row.cells & rows_by_cell.keys():
                rows_by_cell[cell].append(row)
        return [
            face
            for cell, rows in rows_by_cell.items()
            for face in _overlay_faces(cell, rows)
        ]

    def areas(
        self,
        get_keys: Callable[[SimpleNamespace], Iterable[Hashable]],
        unit: str = "km2",
    ) -> dict:
        """Sum face areas by each key that ``get_keys`` returns for a face, dropping negligible totals."""
        totals = defaultdict(float)
        for face in self.faces:
            for key in set(get_keys(face)):
                totals[key] += getattr(face, unit)
        return {
            key: area
            for key, area in totals.items()
            if area >= {"km2": 1e-6, "deg2": 1e-10}[unit]
        }


def tile(quadkey: str, rows: Iterable[Row] = ()) -> Row:
    x = y = 0
    for digit in map(int, quadkey):
        x, y = 2 * x + digit % 2, 2 * y + digit // 2
    west, east = (360 * column / 2 ** len(quadkey) - 180 for column in (x, x + 1))
    north, south = (
        math.degrees(
            2 * math.atan(math.tanh(math.pi * (0.5 - row / 2 ** len(quadkey))))
        )
        for row in (y, y + 1)
    )
    return Row(
        table="tiles",
        quadkey=quadkey,
        x=x,
        y=y,
        rows=rows,
        figure=box(west, south, east, north),
    )


def is_current(row: Row) -> bool:
    return row.presence in (1, 2) and row.origin in (1, 2) and row.seasonal in (1, 2, 3)


def is_placed(row: Row) -> bool:
    return None not in (row.lon, row.lat) and abs(row.lon) <= 180 and abs(row.lat) <= 90


def is_disjoint(matrix: str) -> bool:
    return matrix[:2] == matrix[3:5] == "FF"


def group_rows(rows: Iterable, *columns: str) -> dict:
    groups = defaultdict(list)
    for row in rows:
        key = tuple(getattr(row, column) for column in columns)
        groups[key if len(columns) > 1 else key[0]].append(row)
    return dict(groups)


def boxes_intersect(a: tuple, b: tuple, reach: float = 0.0) -> bool:
    return (
        a[0] - reach <= b[2]
        and b[0] - reach <= a[2]
        and a[1] - reach <= b[3]
        and b[1] - reach <= a[3]
    )


def candidate_pairs(
    left: list[Row], right: list[Row], reach: float = 0.0
) -> list[tuple[Row, Row]]:
    return [
        (a, b)
        for a in left
        for b in right
        if boxes_intersect(a.bounds, b.bounds, reach)
    ]


def points_near(
    shapes: list[Row], points: list[Row], reach: float = 0.0
) -> list[tuple[Row, Row]]:
    coords = np.array([(row.lon, row.lat) for row in points]).reshape(-1, 2)
    masks = (
        ((coords + reach >= row.bounds[:2]) & (coords - reach <= row.bounds[2:])).all(1)
        for row in shapes
    )
    return [
        (row, points[i])
        for row, mask in zip(shapes, masks)
        for i in np.flatnonzero(mask)
    ]


def points_in_polygons(polygons: list[Row], points: list[Row]) -> list[tuple[Row, Row]]:
    return [
        (row, point)
        for row, point in points_near(polygons, points)
        if row.holds(point.lon, point.lat)
    ]


@cache
def matrix_of(a: Row, b: Row) -> str:
    return (
        plane.matrix(a.figure, b.figure)
        if boxes_intersect(a.bounds, b.bounds)
        else "FF2FF1212"
    )


@cache
def pieces_of(*rows: Row) -> dict[Cell, Piece]:
    """Return the union of the rows' polygons, split into one-degree grid cells."""
    cells = {cell for row in rows for cell in row.cells}
    pieces = {
        cell: Piece((row for row in rows if cell in row.cells), cell) for cell in cells
    }
    return {cell: piece for cell, piece in pieces.items() if piece.outline}


def _overlay_faces(cell: Cell, rows: list[Row]) -> list[SimpleNamespace]:
    segments_by_labels = defaultdict(list)
    for edge in plane.build_arrangement(
        {row: row.figure for row in rows}, (*cell, cell[0] + 1, cell[1] + 1)
    ):
        segments_by_labels[edge.left].append((edge.start, edge.end))
        segments_by_labels[edge.right].append((edge.end, edge.start))
    faces = []
    for labels, segments in segments_by_labels.items():
        if plane.WINDOW in labels:
            layers = defaultdict(list, group_rows(labels - {plane.WINDOW}, "table"))
            ranges = [row for row in layers["species_ranges"] if is_current(row)]
            face = SimpleNamespace(
                cell=cell,
                deg2=signed_area(segments),
                km2=plane.sphere_km2(segments, cell[1]),
                all_ranges=layers["species_ranges"],
                ranges=ranges,
                species={row.id_no for row in ranges} - {None},
                earlier_species={row.id_no for row in layers["merged_ranges"]} - {None},
                parcels=layers["protected_areas"],
                sites={row.wdpa_id for row in layers["protected_areas"]},
                territories=layers["territories"],
                tiles=layers["tiles"],
            )
            faces.append(face)
    return faces
