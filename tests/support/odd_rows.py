"""Edge-case rows appended to the smallest input tables. All are synthetic, including the deliberately corrupt payloads."""

import math
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.support.frames import create_arrow_table
from tests.support.shapes import Shape, wavy_polygon, box, line, multi, point, polygon

NAN = math.nan
FIRST_ID = 9_000_000_000

BOWTIE_POLYGON = polygon((20.25, 0.25), (20.75, 0.75), (20.75, 0.25), (20.25, 0.75))
SPIKED_POLYGON = polygon(
    (21.25, 0.25), (21.5, 0.25), (22.5, 0.125), (21.5, 0.25), (21.5, 0.5), (21.25, 0.5)
)
DOUBLE_WOUND_POLYGON = polygon(
    (23.5, 0.9), (23.25, 0.1), (23.9, 0.6), (23.1, 0.6), (23.75, 0.1)
)
HOLE_OUTSIDE_SHELL = box(
    24.25,
    0.25,
    24.5,
    0.5,
    box(24.4375, 0.3125, 24.75, 0.375),
    box(24.8125, 0.75, 24.875, 0.875),
)
OVERLAPPING_MEMBERS = multi(
    box(25.125, 0.125, 25.5, 0.5), box(25.25, 0.25, 25.75, 0.75)
)
ACROSS_ANTIMERIDIAN = multi(
    box(179.5, 10.25, 180, 10.75), box(-180, 10.25, -179.75, 10.75)
)
DETAILED_POLYGON = wavy_polygon(60.3, 20.3, 2.4, 700, wavy_polygon(60.3, 20.3, 0.4, 12))
SHARED_BOUNDARY = DETAILED_POLYGON.parts[0][100:106]
EQUIVALENT_BOX = multi(
    polygon(
        (59.25, 20.25),
        (59.25, 20.1875),
        (59.25, 20.125),
        (59.125, 20.125),
        (59.125, 20.25),
    )
)
SMALL_DISJOINT_BOXES = [
    box(30 + i / 32, 5, 30.015625 + i / 32, 5.01) for i in range(40)
]
UNUSABLE_GEOMETRIES = [
    None,
    b"",
    b"\x01\n\r\t\x01\\N",
    box(0, 0, 1, 1).wkb()[:-5],
    box(0, 0, 1, 1).wkb() + b"\x00",
    Shape("POLYGON", [[(0, 0), (1, 0), (1, 1), (0, 1)]]),
    polygon(),
    polygon((0.25, 0.25), (0.5, 0.5), (0.75, 0.75)),
    box(179.5, 0, 180.5, 1),
    point(20.5, 0.5),
    line((20.25, 0.25), (20.5, 0.5)),
    Shape("GEOMETRYCOLLECTION", [point(1, 1), box(0, 0, 1, 1)]),
]
REPAIRABLE_GEOMETRIES = [
    BOWTIE_POLYGON,
    SPIKED_POLYGON,
    DOUBLE_WOUND_POLYGON,
    HOLE_OUTSIDE_SHELL,
    OVERLAPPING_MEMBERS,
]


def at(hours: float) -> datetime:
    return datetime(2024, 12, 31, 12, tzinfo=UTC) + timedelta(hours=hours)


def _species_ranges() -> list[tuple]:
    """Return rows of (species, presence, origin, season, geometry)."""
    return [
        (1, 1, 1, 1, box(109.5, -0.5, 113.5, 2.5)),
        (1, 2, 2, 3, box(112.5, 0.5, 114.5, 1.5)),
        (2, 1, 1, 2, box(110.25, 0.25, 110.75, 0.75)),
        *(
            (3, *codes, box(110.25, 0.25, 110.75, 0.75))
            for codes in ((3, 1, 1), (1, 3, 1), (1, 1, 4), (None, 1, 1))
        ),
        *((4, 1, 1, 1, shape) for shape in UNUSABLE_GEOMETRIES),
        *((5, 1, 1, 1, shape) for shape in REPAIRABLE_GEOMETRIES),
        (6, 1, 1, 2, polygon((-31, -6), (-30, -6), (-30, -5))),
        (6, 1, 1, 3, polygon((-31, -6), (-31, -5), (-30, -5)).wkb(">")),
        (7, 1, 1, 1, box(-33, -8, -28, -3, box(-31.5, -6.5, -29.5, -4.5))),
        (8, 1, 1, 1, ACROSS_ANTIMERIDIAN),
        (8, 1, 1, 2, box(10.5, 88.5, 12, 90)),
        (10, 1, 1, 2, DETAILED_POLYGON),
        (10, 1, 1, 3, wavy_polygon(62.2, 20.9, 1.4, 40)),
        (10, 1, 1, 3, polygon(*SHARED_BOUNDARY, (61.2, 21.2))),
        *((10, 1, 1, 3, box(59.125, 20.125, 59.25, 20.25)) for _ in range(3)),
        (None, 1, 1, 1, EQUIVALENT_BOX),
        (None, 1, 1, 1, box(110.5, 0.5, 111.5, 1.5)),
        (11, 1, 1, 1, polygon((40, 40), (46, 42), (40, 42))),
    ]


def _parcels() -> list[tuple]:
    """Return rows of (site, name, category, year, reported area, geometry)."""
    return [
        (
            10,
            'a "quoted"\tname\r\nover two lines, ñ ',
            " ia ",
            1990,
            100.0,
            box(109.75, -0.25, 111.25, 1.25),
        ),
        (11, "", "II", 0, NAN, box(112.625, 0.625, 112.875, 0.875)),
        (11, " ", "Ib", 1980, math.inf, box(112.625, 0.625, 112.875, 0.875)),
        (12, None, None, None, -1.0, box(113.75, 2.125, 113.875, 2.25)),
        (13, "null", "", -5, 0.0, box(109.25, 1.625, 109.5, 1.875)),
        (
            14,
            "ring",
            "V",
            2001,
            5.0,
            box(110.125, 0.125, 110.875, 0.875, box(110.25, 0.25, 110.75, 0.75)),
        ),
        (14, "filling", "IV", 1970, 7.0, box(110.25, 0.25, 110.75, 0.75)),
        (15, "corner", "VI", 2010, None, box(111.25, 1.25, 111.5, 1.5)),
        (16, "over the copies", "III", 1999, None, box(112.75, 0.75, 113, 1)),
        (16, "east of a grid line", "III", 1999, None, box(113, 0.75, 113.25, 1)),
        (17, "a later copy", "II", 1975, None, box(112.625, 0.625, 112.875, 0.875)),
        *((18, "unusable", "Ia", 2000, 1.0, shape) for shape in UNUSABLE_GEOMETRIES),
        *(
            (19, "repairable", "Not Reported", 2005, 2.0, shape)
            for shape in REPAIRABLE_GEOMETRIES
        ),
        (20, "whole cell", "II", 1960, None, box(-31, -6, -30, -5)),
        (21, "date line", "II", 1960, None, ACROSS_ANTIMERIDIAN),
        (22, "pole", "II", 1960, None, box(11.25, 89.25, 11.75, 90)),
        (
            23,
            "behind the shore",
            "II",
            1960,
            None,
            polygon(*SHARED_BOUNDARY, (61.2, 21.2)),
        ),
        (
            24,
            "off the shore",
            "II",
            1960,
            None,
            polygon(*SHARED_BOUNDARY, (62.9, 23.6)),
        ),
        (25, "in the lake", "II", 1960, None, wavy_polygon(60.3, 20.3, 0.1, 7)),
        (26, "the lake", "II", 1960, None, wavy_polygon(60.3, 20.3, 0.4, 12)),
        (27, "vast", "VI", 2020, None, wavy_polygon(58.9, 19.2, 1.3, 600)),
        *(
            (28, "chain", "IV" if i else "Ia", 2015, None, shape)
            for i, shape in enumerate(SMALL_DISJOINT_BOXES)
        ),
    ]


def _area_changes() -> list[tuple]:
    """Return rows of (parcel, site, change type, category, geometry, effective time, arrival time)."""
    moved_shape = box(110.5, 0.5, 112.25, 0.875)
    new_id = FIRST_ID + 500
    return [
        (FIRST_ID, 99, "upsert", "II", moved_shape, at(10), at(11)),
        (FIRST_ID, 10, "delete", None, None, at(5), at(5000)),
        (FIRST_ID + 1, 11, "delete", None, None, at(30), at(-5000)),
        (FIRST_ID + 1, 11, "upsert", "V", moved_shape, at(20), at(5000)),
        (FIRST_ID + 5, 14, "upsert", None, b"\x01\x03", at(2), at(3)),
        (FIRST_ID + 6, 14, "Delete", None, None, at(1), at(2)),
        (new_id, 98, "delete", None, None, at(1), at(2)),
        (
            new_id,
            98,
            "upsert",
            "III",
            box(110.125, 0.125, 110.625, 0.625),
            at(1),
            at(1),
        ),
        (new_id + 1, 97, "delete", None, None, at(1), at(1)),
    ]


def _occurrences() -> list[tuple]:
    """Return rows of (species, lon, lat, elevation, individual count, event time, arrival time, remarks)."""
    positions = [
        *(
            (110.5, 0.5),
            (110.25, 0.5),
            (110.25, 0.25),
            (111, 1),
            (113, 0.875),
            (112.75, 0.75),
            (20.5, 0.5),
        ),
        *(
            (0, 0),
            (-0.0, -0.0),
            (180, 10.5),
            (-180, -90),
            (11.5, 90),
            (-30.5, -5.5),
            (-0.125, 85.06),
        ),
        *(
            (60.3, 20.3),
            (60.9, 20.3),
            (63.4, 20.1),
            *SHARED_BOUNDARY[:2],
            DETAILED_POLYGON.parts[0][400],
        ),
        *((None, 1), (1, None), (NAN, 1), (999, 0), (0, -90.5), (math.inf, 0)),
    ]
    elevations = [None, NAN, math.inf, -12.5, 300.0]
    rows = [
        (
            species,
            lon,
            lat,
            elevations[i % 5],
            [None, 0, 3][i % 3],
            at(hours),
            at(hours + 100 * (i % 2)),
            None,
        )
        for i, (lon, lat) in enumerate(positions)
        for species, hours in ((1, 0), (10, 10), (None, 25))
    ]
    cluster = (
        [(70 + i / 256, 7) for i in range(12)]
        + [(70 - 1 / 128, 7), (70.2, 7), (70.0625, 7)]
        + [(70.07, 7)] * 6
    )
    return rows + [
        (2, *position, 10.0, 1, at(i) if i % 7 else None, at(i), "x")
        for i, position in enumerate(cluster)
    ]


def _track_fixes() -> list[tuple]:
    """Return rows of (tag, species, lon, lat, altitude, event time, arrival time)."""
    inside, outside = (110.5, 0.5), (108, 0.5)
    on_time_fixes = [
        (0, inside),
        (6, inside),
        (6, outside),
        (12.5, inside),
        (13, (None, None)),
        (40, inside),
        (900, inside),
    ]
    late_fixes = [
        (20, outside),
        (1500, inside),
        (1500.5, (110.25, 0.25)),
        (1501, (110.2, 0.2)),
        (1600, (200, 0)),
    ]
    return [
        *(
            (1, 1, *position, None, at(hours), at(hours))
            for hours, position in on_time_fixes
        ),
        *(
            (1, 1, *position, None, at(hours), at(9000))
            for hours, position in late_fixes
        ),
        *((2, None, 179.999, 10.5, 5.0, at(0), at(0)) for _ in range(2)),
        (3, None, -179.999, 10.5, 5.0, at(0.25), at(1)),
        (3, None, -179.999, 10.5, 5.0, at(0.2501), at(1)),
        (4, 8, 0, 89.999, 5.0, at(0), at(0)),
        (5, 8, 180, 89.999, 5.0, at(0), at(0)),
    ]


def _lines() -> list[tuple]:
    """Return rows of (feature type, geometry)."""
    chain = [line((80 + i / 64, 3), (80 + (i + 1) / 64, 3)) for i in range(70)]
    loop = [
        line((82, 4), (82.5, 4)),
        line((82.5, 4), (82.5, 4.5), (82, 4)),
        line((81.5, 4), (82, 4)),
    ]
    closed_line = line((83, 4), (83.5, 4), (83.5, 4.5), (83, 4))
    fork = [line((83, 4), (83, 5)), line((83, 4), (82.75, 5))]
    roadside_river = line(
        (110, 0.5), (110.25, 0.5), (110.5, 0.375), (110.625, 0.625), (110.75, 0.5)
    )
    rivers = [*chain, *loop, closed_line, *fork, roadside_river]
    xym_parts = [
        [(112.5, 0.875, 7), (113.5, 0.875, 9)],
        [],
        [(20, 0.5, 1), (21, 0.5, 2)],
    ]
    roads = [
        line((109, 0.5), (114, 0.5)),
        line((114, 0.5, 1, 2), (109, 0.5, NAN, 3), z=True, m=True),
        line((113, 0.5), (113, 1.5), (113, 0.875)),
        multi(*(line(*vertices, m=True) for vertices in xym_parts)),
        line((5, 5), (5, 5)),
        line(z=True),
        line((179, 0), (181, 0)),
        line((0, 0), (1, 1)).wkb()[:-1],
        None,
    ]
    other_features = [
        ("fence", line(*box(110.25, 0.25, 110.75, 0.75).parts[0])),
        ("fence", line(*BOWTIE_POLYGON.parts[0])),
        (None, line(*SHARED_BOUNDARY)),
        ("Road", point(1, 2, 3, z=True)),
    ]
    return [
        *(("river", shape) for shape in rivers),
        *(("road", shape) for shape in roads),
        *other_features,
    ]


def _uploads() -> list[tuple]:
    """Return rows of (encoding, declared geometry type, SRID, payload)."""
    shell = "[0,0],[0,9],[9,9],[9,0],[0,0]"
    hole = "[1,1],[8,1],[8,8],[1,8],[1,1]"
    island = "[3,3],[3,4],[4,4],[3,3]"
    oversized_count_wkb = b"\x01\x02\x00\x00\x00\xff\xff\xff\x7f"
    text_payloads = {
        "wkt": [
            "point m (1 2 3)",
            "POINT (1 2) x",
            "POINT (1 2))",
            "POLYGON ((0 0, 1 0, 1 1, 0 1))",
            "POINT EMPTY\n",
        ],
        "geojson": [
            '{"geometry": {"coordinates": [1, 2, 3], "type": "Point"}, "type": "Feature"}',
            '{"type": "Feature", "geometry": null}',
            '{"type": "Point", "coordinates": [1, 2]} 3',
            '{"type": "Polygon", "coordinates": [[[0, 0], [1, 0], [1, 1], [0, 1]]]}',
            '{"type": "MultiPoint", "coordinates": []}',
        ],
        "esri_json": [
            f'{{"rings": [[{hole}], [{island}], [{shell}]]}}',
            '{"hasM": true, "paths": [[[0, 0, 5], [1, 1, 6]]]}',
            '{"x": null}',
            '{"rings": []}',
            '{"x": 1}',
        ],
    }
    return [
        *(
            ("wkb", None, None, shape)
            for shape in [
                *UNUSABLE_GEOMETRIES,
                oversized_count_wkb,
                point(),
                point(1, 2, 3, m=True).wkb(">"),
            ]
        ),
        *(
            (encoding, None, 4326, text)
            for encoding, texts in text_payloads.items()
            for text in [*texts, None, " \t\n", "null"]
        ),
        ("wkt", "point", 4326, "POINT (1 2)"),
        (
            "wkt",
            "MULTIPOINT",
            54009,
            "MULTIPOINT Z ((11023467.147 123642.461 8), (0 0 9))",
        ),
        ("wkt", None, 54009, "POINT (18000000 1000000)"),
        ("wkt", None, 3857, "POINT (1 2)"),
        ("kml", None, 4326, None),
    ]


def _plot_corners() -> list[tuple]:
    def build_ring_rows(
        plot_id: int, member: int, ring_index: int, shape: Shape, closed: bool = False
    ) -> list[tuple]:
        vertices = shape.runs[0] if closed else shape.runs[0][:-1]
        return [
            (plot_id, member, ring_index, 10 * i, *vertex, at(0))
            for i, vertex in enumerate(vertices)
        ]

    return [
        *build_ring_rows(1, 1, 0, box(0, 0, 4, 4), closed=True),
        *build_ring_rows(1, 1, 2, box(1, 1, 2, 2)),
        *build_ring_rows(1, 2, 1, box(7, 7, 8, 8)),
        *[
            (1, 1, 0, 20, 5, 4, at(1)),
            (1, 1, 0, 20, 5, 5, at(1)),
            (1, 1, 0, 20, None, 9, at(2)),
        ],
        *build_ring_rows(2, 3, 0, BOWTIE_POLYGON),
        *build_ring_rows(2, 1, 0, box(0, 0, 1, 1)),
        *build_ring_rows(3, 1, 0, line((0, 0), (1, 1), (-0.0, 0), (1, 1)), closed=True),
    ]


def _cover_tiles() -> list[tuple]:
    """Return rows for a tile near (110.5, 0.5), tiles nested within it, and malformed quadkeys."""
    quadkey = "1322333232"
    nested = [
        (quadkey, 40, 100, 1),
        (quadkey, 255, 900, 1),
        (quadkey + "0", 90, 900, 1),
        (quadkey + "03", 30, 150, 1),
    ]
    unforested = [(quadkey + "1", 29, 900, 1), (quadkey + "2" * 13, None, None, None)]
    malformed_keys = [None, "", quadkey + " ", quadkey + "\n", "0" * 24, "0124"]
    return [
        *nested,
        nested[0],
        *unforested,
        *((key, 50, 1, 1) for key in malformed_keys),
    ]


def _add_row_ids(rows: list[tuple], repeat_first: int = 0) -> list[tuple]:
    rows_with_ids = [(FIRST_ID + i, *row) for i, row in enumerate(rows)]
    return rows_with_ids + rows_with_ids[:repeat_first]


def _edge_case_tables() -> dict[str, list[tuple]]:
    uploads = [
        (
            1 + i % 3,
            encoding,
            geom_type,
            srid,
            *((payload, None) if encoding == "wkb" else (None, payload)),
            at(i),
        )
        for i, (encoding, geom_type, srid, payload) in enumerate(_uploads())
    ]
    previous_ranges = [
        (1, box(109, 0, 111, 1)),
        (1, box(110, 0.5, 112, 3)),
        (9, BOWTIE_POLYGON),
        (10, DETAILED_POLYGON),
    ]
    previous_ranges.append((None, box(110, 0, 111, 1)))
    threat_categories = (None, "EN", "LC")
    elevation_limits = {
        1: (None, 200),
        2: (800, None),
        5: (500, 100),
        6: (None, None),
        7: (0, 0),
        10: (0, 5000),
        12: (1, 2),
    }
    return {
        "species_ranges": _add_row_ids(_species_ranges()),
        "merged_ranges": _add_row_ids(
            [(species, 1, 1, 1, shape) for species, shape in previous_ranges]
        ),
        "protected_areas": _add_row_ids(_parcels()),
        "area_changes": _add_row_ids(_area_changes(), repeat_first=2),
        "taxa": [
            (n, f"Fictus {n}", "Fictus", None, threat_categories[n % 3], NAN, *bounds)
            for n, bounds in elevation_limits.items()
        ],
        "occurrences": _add_row_ids(_occurrences(), repeat_first=70),
        "track_fixes": _add_row_ids(_track_fixes(), repeat_first=3),
        "line_features": _add_row_ids(
            [(feature_type, None, shape) for feature_type, shape in _lines()]
        ),
        "shape_uploads": _add_row_ids(uploads),
        "survey_vertices": _plot_corners(),
        "cover_tiles": _cover_tiles(),
        "territories": [],
    }


def write_tables(source_dir: Path, target_dir: Path) -> None:
    """Copy the input tables to ``target_dir`` with the edge-case rows appended."""
    for name, rows in _edge_case_tables().items():
        base_table = pq.read_table(source_dir / f"{name}.parquet")
        pq.write_table(
            pa.concat_tables([base_table, create_arrow_table(base_table.schema, rows)]),
            target_dir / f"{name}.parquet",
        )
