"""Tests for jobs that aggregate multiple rows into a single geometry."""

import math
from datetime import timedelta
from itertools import groupby, pairwise

from tests.support import plane
from tests.support.compare import assert_valid_polygons, assert_rows, is_valid
from tests.support.shapes import (
    Shape,
    bounds_of,
    total_length,
    line,
    multi,
    signed_area,
)
from tests.support.uploads import shape_of, expected_status
from tests.support.world import Row, group_rows, is_placed
from wildgrid.plans import assembly, indexes


def test_dissolve_ranges(run, world):
    expected = {}
    for species, rows in group_rows(world.ranges(), "id_no").items():
        union = Row(
            outline=plane.outline(
                plane.build_arrangement({row: row.figure for row in rows}), bool
            )
        )
        expected[species] = (
            len(rows),
            union.polygons_and_holes[0],
            signed_area(union.outline),
            *union.bounds,
        )
    rows = run(indexes.dissolve_ranges)
    assert_rows(
        rows,
        "id_no",
        "shapes polygons area_deg2 xmin ymin xmax ymax",
        expected,
        1e-9,
        1e-12,
    )
    assert_valid_polygons(rows, "area_deg2")


def test_range_hulls(run, world):
    areas = world.areas(lambda face: face.species, "deg2")
    expected = {}
    for species, rows in world.species().items():
        hull = list(
            pairwise(
                plane.convex_hull(start for row in rows for start, _ in row.outline)
            )
        )
        hull_area = signed_area(hull)
        expected[species] = (
            hull_area,
            total_length(hull),
            *plane.centroid(hull),
            areas[species] / hull_area,
        )
    rows = run(assembly.range_hulls)
    assert_rows(
        rows, "id_no", "hull_deg2 perimeter_deg centre_x centre_y fill", expected
    )
    assert_valid_polygons(rows, "hull_deg2")


def test_year_round_range(run, world):
    seasons = {
        species: {row.seasonal for row in rows}
        for species, rows in world.species().items()
    }

    def year_round_species(face):
        ranges = group_rows(face.ranges, "id_no")
        return (
            species
            for species in face.species
            if {row.seasonal for row in ranges[species]} == seasons[species]
        )

    common = world.areas(year_round_species, "deg2")
    total = world.areas(lambda face: face.species, "deg2")
    expected = {
        key: (len(codes), common.get(key, 0), total[key])
        for key, codes in seasons.items()
        if len(codes) > 1
    }
    rows = run(assembly.year_round_range)
    assert_rows(rows, "id_no", "seasons common_deg2 any_deg2", expected, near=1e-12)
    assert {
        row.id_no for row in rows if row.geom is not None
    } == common.keys() & expected.keys()
    assert_valid_polygons(rows, "common_deg2")


def test_assemble_tracks(run, world, stored):
    expected = {}
    for tag, fixes in world.fixes_by_tag.items():
        tracks = [[fixes[0]]]
        for prev_fix, fix in pairwise(fixes):
            if fix.fixed_at - prev_fix.fixed_at > timedelta(hours=6):
                tracks.append([])
            tracks[-1].append(fix)
        for track_no, track in enumerate(
            (track for track in tracks if len(track) > 1), start=1
        ):
            shape = line(
                *((fix.lon, fix.lat, fix.fixed_at.timestamp()) for fix in track), m=True
            )
            net_deg = math.dist(shape.parts[0][:2], shape.parts[-1][:2])
            expected[tag, track_no] = (
                len(track),
                track[0].fixed_at,
                track[-1].fixed_at,
                shape.length,
                net_deg,
                shape,
            )
    value_cols = "fixes started_at ended_at length_deg net_deg figure"
    assert_rows(run(assembly.assemble_tracks), "tag_id track_no", value_cols, expected)
    per_tag = {
        tag: multi(*(expected[key][-1] for key in keys))
        for tag, keys in groupby(expected, lambda key: key[0])
    }
    assert_rows(stored("tag_tracks"), "tag_id", "figure", per_tag)


def test_assemble_plots(run, world):
    surveyed = sorted(
        filter(is_placed, world.table("survey_vertices")),
        key=lambda r: (r.measured_at, r.lon, r.lat),
    )
    by_vertex = group_rows(surveyed, "plot_id", "polygon_no", "ring_no", "vertex_no")
    expected = {}
    for plot, plot_rows in group_rows(
        (by_vertex[key][-1] for key in sorted(by_vertex)), "plot_id"
    ).items():
        polygons = []
        for poly_rows in group_rows(plot_rows, "polygon_no").values():
            rings = {
                n: [(row.lon, row.lat) for row in rows]
                for n, rows in group_rows(poly_rows, "ring_no").items()
            }
            rings = {
                n: ring + ring[:1] * (ring[0] != ring[-1])
                for n, ring in rings.items()
                if len(set(ring)) > 2
            }
            if 0 in rings:
                polygons.append(Shape("POLYGON", list(rings.values())))
        if polygons:
            shape = multi(*polygons) if len(polygons) > 1 else polygons[0]
            counts = (len(polygons), shape.holes, len(shape.vertices))
            expected[plot] = (
                shape.kind,
                *counts,
                is_valid(shape),
                shape.area if is_valid(shape) else None,
                shape,
            )
    value_cols = "kind polygons holes vertices is_valid area_deg2 figure"
    assert_rows(
        run(assembly.assemble_plots), "plot_id", value_cols, expected, near=1e-14
    )


def test_assemble_collections(run, world):
    valid = (
        row
        for row in world.table("shape_uploads")
        if row.srid in (4326, None) and expected_status(row) == "ok"
    )
    expected = {}
    for batch, rows in group_rows(
        sorted(valid, key=lambda row: row.upload_id), "batch_id"
    ).items():
        members = [part.flat() for row in rows for part in shape_of(row).singles]
        kinds = [member.kind for member in members]
        shape = (
            multi(*members)
            if len(set(kinds)) == 1
            else Shape("GEOMETRYCOLLECTION", members)
        )
        counts = (kinds.count(kind) for kind in ("POINT", "LINESTRING", "POLYGON"))
        expected[batch] = (
            shape.kind,
            len(rows),
            *counts,
            *bounds_of(shape.vertices),
            shape,
        )
    value_cols = "kind uploads points linestrings polygons xmin ymin xmax ymax figure"
    assert_rows(run(assembly.assemble_collections), "batch_id", value_cols, expected)
