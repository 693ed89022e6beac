"""Test geometries stored as nested lists, with standalone parsers and a WKB writer."""

import json
import math
import re
import struct
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

KINDS = (
    "POINT",
    "LINESTRING",
    "POLYGON",
    "MULTIPOINT",
    "MULTILINESTRING",
    "MULTIPOLYGON",
    "GEOMETRYCOLLECTION",
)


@dataclass
class Shape:
    """A geometry whose ``parts`` are vertices (point, line), rings (polygon) or members (multi-geometry, collection)."""

    kind: str
    parts: list
    z: bool = False
    m: bool = False

    @property
    def members(self) -> list["Shape"]:
        return self.parts if self.kind in KINDS[3:] else [self] * bool(self.parts)

    @property
    def singles(self) -> list["Shape"]:
        return (
            [part for member in self.parts for part in member.singles]
            if self.kind in KINDS[3:]
            else self.members
        )

    @property
    def runs(self) -> list[list[tuple]]:
        return [
            path
            for part in self.singles
            for path in (part.parts if part.kind == "POLYGON" else [part.parts])
        ]

    @property
    def vertices(self) -> list[tuple]:
        return [vertex for path in self.runs for vertex in path]

    @property
    def polygons(self) -> list[list[list[tuple]]]:
        return [part.flat().parts for part in self.singles if part.kind == "POLYGON"]

    @property
    def holes(self) -> int:
        return sum(len(rings) - 1 for rings in self.polygons)

    @property
    def segments(self) -> list[tuple]:
        return [(a[:2], b[:2]) for path in self.runs for a, b in pairwise(path)]

    @property
    def bounds(self) -> tuple[float, float, float, float]:
        return bounds_of(self.vertices)

    @property
    def on_globe(self) -> bool:
        return all(abs(x) <= 180 and abs(y) <= 90 for x, y, *_ in self.vertices)

    @cached_property
    def area(self) -> float:
        ring_areas = (
            [abs(signed_area(pairwise(ring))) for ring in rings]
            for rings in self.polygons
        )
        return sum(
            (shell_area - sum(hole_areas) for shell_area, *hole_areas in ring_areas),
            0.0,
        )

    @property
    def length(self) -> float:
        return total_length(self.segments)

    def flat(self) -> "Shape":
        if self.kind in KINDS[3:]:
            return Shape(self.kind, [member.flat() for member in self.parts])
        if self.kind == "POLYGON":
            return Shape(
                self.kind, [[vertex[:2] for vertex in ring] for ring in self.parts]
            )
        return Shape(self.kind, [vertex[:2] for vertex in self.parts])

    def wkb(self, byte_order: str = "<") -> bytes:
        def prefix_with_count(items: list[bytes]) -> bytes:
            return struct.pack(byte_order + "I", len(items)) + b"".join(items)

        def pack_vertices(vertices: list[tuple]) -> list[bytes]:
            return [
                struct.pack(f"{byte_order}{len(vertex)}d", *vertex)
                for vertex in vertices
            ]

        header = struct.pack(
            byte_order + "BI",
            byte_order == "<",
            KINDS.index(self.kind) + 1 + 1000 * self.z + 2000 * self.m,
        )
        if self.kind == "POINT":
            return (
                header
                + pack_vertices(self.parts or [(math.nan,) * (2 + self.z + self.m)])[0]
            )
        if self.kind == "LINESTRING":
            return header + prefix_with_count(pack_vertices(self.parts))
        if self.kind == "POLYGON":
            return header + prefix_with_count(
                [prefix_with_count(pack_vertices(ring)) for ring in self.parts]
            )
        return header + prefix_with_count(
            [member.wkb(byte_order) for member in self.parts]
        )


def point(*ordinates: float, z: bool = False, m: bool = False) -> Shape:
    return Shape("POINT", [ordinates] * bool(ordinates), z, m)


def line(*vertices: tuple, z: bool = False, m: bool = False) -> Shape:
    return Shape("LINESTRING", list(vertices), z, m)


def polygon(*vertices: tuple, holes: tuple[Shape, ...] = ()) -> Shape:
    return Shape(
        "POLYGON",
        (
            [[*vertices, vertices[0]], *(hole.parts[0] for hole in holes)]
            if vertices
            else []
        ),
    )


def box(west: float, south: float, east: float, north: float, *holes: Shape) -> Shape:
    return polygon(
        (west, south), (east, south), (east, north), (west, north), holes=holes
    )


def multi(*members: Shape) -> Shape:
    return Shape("MULTI" + members[0].kind, list(members), members[0].z, members[0].m)


def wavy_polygon(
    x: float, y: float, radius: float, num_vertices: int, *holes: Shape
) -> Shape:
    """Build a wavy polygon whose decimal coordinates are not exactly representable in binary floating point."""
    angles = [2 * math.pi * i / num_vertices for i in range(num_vertices)]
    radii = [
        radius * (1 + 0.2 * math.sin(5 * angle + x) + 0.03 * math.sin(61 * angle))
        for angle in angles
    ]
    ring = [
        (round(x + r * math.cos(a), 6), round(y + r * math.sin(a), 6))
        for a, r in zip(angles, radii)
    ]
    return polygon(*ring, holes=holes)


def bounds_of(points) -> tuple[float, float, float, float]:
    xs, ys = zip(*((float(p[0]), float(p[1])) for p in points))
    return min(xs), min(ys), max(xs), max(ys)


def signed_area(segments) -> float:
    """Return the area enclosed by the segments, positive if they run counter-clockwise."""
    segments = list(segments)
    base_y = segments[0][0][1] if segments else 0
    return math.fsum(
        float(a[0] - b[0]) * float(a[1] - base_y + b[1] - base_y) / 2
        for a, b in segments
    )


def total_length(segments) -> float:
    return math.fsum(math.dist(a, b) for a, b in segments)


def read(payload: bytes | str | None, encoding: str = "wkb") -> Shape | None:
    """Parse a payload, returning None unless it holds exactly one complete geometry with closed rings."""
    parsers = {
        "wkb": _parse_complete_wkb,
        "wkt": _parse_wkt,
        "geojson": _parse_geojson,
        "esri_json": _parse_esri_json,
    }
    try:
        shape = parsers[encoding](payload)
        rings_closed = all(
            len(ring) >= 4 and ring[0] == ring[-1]
            for rings in shape.polygons
            for ring in rings
        )
    except (ValueError, LookupError, TypeError, AttributeError, struct.error):
        return None
    return shape if rings_closed else None


def _parse_complete_wkb(data: bytes) -> Shape:
    offset = 0

    def unpack_next(fmt: str) -> tuple:
        nonlocal offset
        values = struct.unpack_from(fmt, data, offset)
        offset += struct.calcsize(fmt)
        return values

    def read_shape() -> Shape:
        byte_order = "><"[unpack_next("B")[0]]
        (type_code,) = unpack_next(byte_order + "I")
        if type_code & 0x20000000:
            unpack_next(byte_order + "I")
        iso_dims, base_type = divmod(type_code & 0xFFFF, 1000)
        kind = KINDS[base_type - 1]
        z = bool(iso_dims & 1 or type_code & 0x80000000)
        m = bool(iso_dims & 2 or type_code & 0x40000000)

        def read_vertex() -> tuple:
            return unpack_next(f"{byte_order}{2 + z + m}d")

        def read_list(read_item) -> list:
            return [read_item() for _ in range(unpack_next(byte_order + "I")[0])]

        if kind == "POINT":
            return Shape(
                kind,
                [vertex for vertex in [read_vertex()] if not math.isnan(vertex[0])],
                z,
                m,
            )
        read_part = {
            "LINESTRING": read_vertex,
            "POLYGON": lambda: read_list(read_vertex),
        }.get(kind, read_shape)
        return Shape(kind, read_list(read_part), z, m)

    result = read_shape()
    if offset != len(data):
        raise ValueError("bytes after the shape")
    return result


def _nested(kind: str, coords: list, z: bool, m: bool) -> Shape:
    if kind.startswith("MULTI"):
        return Shape(kind, [_nested(kind[5:], member, z, m) for member in coords], z, m)
    part_builders = {
        "POINT": lambda: [tuple(map(float, coords))] * bool(coords),
        "LINESTRING": lambda: [tuple(map(float, vertex)) for vertex in coords],
        "POLYGON": lambda: [
            [tuple(map(float, vertex)) for vertex in ring] for ring in coords
        ],
    }
    return Shape(kind, part_builders[kind](), z, m)


def _parse_wkt(text: str) -> Shape:
    pattern = rf"\s*({'|'.join(KINDS)})\s*(Z?M?)\s*(EMPTY|\(.*\))\s*"
    kind, dimension_tags, body = re.fullmatch(pattern, text.upper(), re.S).groups()
    z = "Z" in dimension_tags
    m = "M" in dimension_tags
    if body == "EMPTY":
        return Shape(kind, [], z, m)
    if kind == "GEOMETRYCOLLECTION":
        return Shape(
            kind,
            [_parse_wkt(member) for member in re.split(r",(?=\s*[A-Z])", body[1:-1])],
            z,
            m,
        )
    coords_text = re.sub(
        r"[-\d][^(),]*",
        lambda match: str([float(number) for number in match[0].split()]),
        body,
    )
    coords = json.loads(coords_text.replace("(", "[").replace(")", "]"))
    if kind == "MULTIPOINT":
        coords = [member[0] if len(member) == 1 else member for member in coords]
    return _nested(kind, coords[0] if kind == "POINT" else coords, z, m)


def _parse_geojson(text: str) -> Shape:
    def parse_geometry(node: dict) -> Shape:
        if node["type"] == "GeometryCollection":
            members = [parse_geometry(member) for member in node["geometries"]]
            return Shape(
                "GEOMETRYCOLLECTION", members, any(member.z for member in members)
            )
        kind = node["type"].upper()
        coords = node["coordinates"]
        return _nested(
            kind,
            coords,
            any(len(v) > 2 for v in _nested(kind, coords, False, False).vertices),
            False,
        )

    root = json.loads(text)
    return parse_geometry(root["geometry"] if root["type"] == "Feature" else root)


def _parse_esri_json(text: str) -> Shape:
    node = json.loads(text)
    z = node.get("hasZ", "z" in node)
    m = node.get("hasM", "m" in node)
    if "x" in node:
        return _nested(
            "POINT",
            [node[key] for key in "xy" + "z" * z + "m" * m if node["x"] is not None],
            z,
            m,
        )
    if "points" in node:
        return _nested("MULTIPOINT", node["points"], z, m)
    if "paths" in node:
        kind, members = "LINESTRING", node["paths"]
    else:
        kind, members = "POLYGON", [
            [ring] for ring in node["rings"] if signed_area(pairwise(ring)) < 0
        ]
        for hole in (
            ring for ring in node["rings"] if signed_area(pairwise(ring)) >= 0
        ):
            enclosing = [
                rings
                for rings in members
                if bounds_of(rings[0] + hole) == bounds_of(rings[0])
            ]
            max(
                enclosing or members, key=lambda rings: signed_area(pairwise(rings[0]))
            ).append(hole)
    return (
        _nested(kind, members[0], z, m)
        if len(members) == 1
        else _nested("MULTI" + kind, members, z, m)
    )
