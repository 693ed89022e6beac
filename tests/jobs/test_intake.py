"""Tests for jobs that ingest, repair, reproject and export layers."""

import json
import math
import re

import pytest

from tests.support import plane
from tests.support.compare import assert_valid_polygons, assert_rows, is_valid
from tests.support.shapes import Shape, bounds_of, point, signed_area
from tests.support.uploads import shape_of, expected_status
from tests.support.world import group_rows, is_placed
from wildgrid.plans import intake
from wildgrid.sources.workspace import Workspace
from wildgrid.streaming import layers

BOUNDS = "xmin ymin xmax ymax"


@pytest.mark.parametrize("encoding", ["wkb", "wkt", "geojson", "esri_json"])
def test_ingest(run, world, stored, encoding):
    expected, accepted, rejected = {}, {}, {}
    for row in group_rows(world.table("shape_uploads"), "encoding")[encoding]:
        shape = shape_of(row)
        status = expected_status(row)
        if status == "ok" and row.declared_kind not in (None, shape.kind):
            status = "wrong_kind"
        if status == "ok":
            summary = (
                shape.kind,
                len(shape.vertices),
                shape.z,
                shape.m,
                *shape.bounds,
                shape.area,
            )
            expected[row.upload_id], accepted[row.upload_id] = (
                "ok",
                *summary,
                shape,
            ), (row.srid, shape)
        else:
            expected[row.upload_id] = (status, *[None] * 10)
            rejected[row.upload_id] = (status, row.payload_bytes, row.payload_text)
    value_cols = f"status kind vertices has_z has_m {BOUNDS} area figure"
    assert_rows(
        run(getattr(intake, f"ingest_{encoding}")), "upload_id", value_cols, expected
    )
    assert_rows(stored(f"{encoding}_uploads"), "upload_id", "srid figure", accepted)
    assert_rows(
        stored(f"{encoding}_uploads_quarantine"),
        "upload_id",
        "status payload_bytes payload_text",
        rejected,
    )


def test_uploads_to_degrees(run, world, stored):
    def get_status(row) -> str:
        if expected_status(row) != "ok":
            return "unreadable"
        if row.srid == 54009:
            inside = all(
                math.hypot(x / 2, y) <= math.sqrt(2) * plane.RADIUS_M
                for x, y, *_ in shape_of(row).vertices
            )
            return "converted" if inside else "off_globe"
        return (
            "unsupported"
            if row.srid not in (4326, None)
            else "kept" if shape_of(row).on_globe else "off_globe"
        )

    uploads = {row.upload_id: row for row in world.table("shape_uploads")}
    rows = run(intake.uploads_to_degrees)
    assert_rows(
        rows,
        "upload_id",
        "status",
        {key: get_status(row) for key, row in uploads.items()},
    )
    for row in rows:
        original = shape_of(uploads[row.upload_id])
        assert (row.xmin, row.ymin, row.xmax, row.ymax) == (
            row.figure.bounds if row.geom else (None,) * 4
        )
        if row.status == "converted":
            round_trip = zip(
                plane.mollweide(row.figure.vertices),
                row.figure.vertices,
                original.vertices,
                strict=True,
            )
            assert all(
                math.dist(projected, src[:2]) < 1e-5 and dst[2:] == src[2:]
                for projected, dst, src in round_trip
            )
        else:
            assert row.figure == (original if row.status == "kept" else None)
    assert {row.upload_id for row in stored("uploads_in_degrees")} == {
        row.upload_id for row in rows if row.geom
    }
    assert len(stored("uploads_in_degrees_quarantine")) == sum(
        row.geom is None for row in rows
    )


def test_streaming_upload_counts(run, world):
    expected = {}
    for batch, rows in group_rows(world.table("shape_uploads"), "batch_id").items():
        statuses = [expected_status(row) for row in rows]
        counts = (
            statuses.count(status) for status in ("ok", "missing", "malformed", "empty")
        )
        vertex_count = sum(
            len(shape_of(row).vertices) for row in rows if expected_status(row) == "ok"
        )
        expected[batch] = (*counts, vertex_count, max(row.received_at for row in rows))
    value_cols = "accepted missing malformed empties vertices last_received_at"
    assert_rows(run(layers.stream_upload_intake), "batch_id", value_cols, expected)


def test_repair_ranges(run, world, stored):
    def get_status(row) -> str:
        if row.figure is None:
            return "missing" if row.shape is None else "unreadable"
        if not row.figure.vertices or not row.figure.kind.endswith("POLYGON"):
            return "wrong_kind" if row.figure.vertices else "empty"
        if not row.outline:
            return "collapsed" if row.figure.on_globe else "off_globe"
        return "valid" if is_valid(row.figure) else "repaired"

    def get_polygon_stats(row) -> tuple:
        return (
            (*row.polygons_and_holes, signed_area(row.outline))
            if row.outline
            else (None, None, None)
        )

    ranges = world.table("species_ranges")
    expected = {
        row.objectid: (get_status(row), *get_polygon_stats(row)) for row in ranges
    }
    rows = run(intake.repair_ranges)
    assert_rows(
        rows, "objectid", "status polygons holes area_deg2", expected, near=1e-13
    )
    assert_valid_polygons(
        (row for row in rows if row.status == "repaired"), "area_deg2"
    )
    clean = {row.objectid: (row.id_no, row.seasonal) for row in ranges if row.outline}
    assert_rows(stored("clean_ranges"), "objectid", "id_no seasonal", clean)
    rejected = {row.objectid: row.shape for row in ranges if not row.outline}
    assert {
        row.objectid: row.shape for row in stored("clean_ranges_quarantine")
    } == rejected


def test_occurrence_point_layer(run, world, stored):
    expected = {}
    for row in world.sightings:
        z = (
            row.elevation_m
            if row.elevation_m is not None and math.isfinite(row.elevation_m)
            else None
        )
        m = row.observed_at and row.observed_at.timestamp()
        ordinates = [value for value in (row.lon, row.lat, z, m) if value is not None]
        shape = point(*ordinates, z=z is not None, m=m is not None)
        expected[row.occurrence_id] = (
            row.id_no,
            row.lon,
            row.lat,
            z,
            m,
            len(ordinates),
            4326,
            shape,
        )
    assert_rows(
        run(intake.occurrence_point_layer),
        "occurrence_id",
        "id_no x y z m coord_dim srid figure",
        expected,
    )
    rejected = {
        row.occurrence_id for row in world.table("occurrences") if not is_placed(row)
    }
    assert sorted(
        row.occurrence_id
        for row in stored("occurrence_points_quarantine")
        if row.reason
    ) == sorted(rejected)


def test_quadkey_tile_layer(run, world, stored):
    expected = {}
    for tile in world.tiles:
        cover = max(
            (
                row.tree_cover_pct
                for row in tile.rows
                if row.tree_cover_pct in range(101)
            ),
            default=None,
        )
        expected[tile.quadkey] = (
            len(tile.quadkey),
            tile.x,
            tile.y,
            *tile.figure.bounds,
            len(tile.rows),
            cover,
        )
    rows = run(intake.quadkey_tile_layer)
    assert_rows(
        rows,
        "quadkey",
        f"zoom tile_x tile_y {BOUNDS} source_rows tree_cover_pct",
        expected,
        1e-13,
        1e-13,
    )
    assert all(
        row.figure.bounds == (row.xmin, row.ymin, row.xmax, row.ymax) for row in rows
    )
    malformed = [
        row
        for row in world.table("cover_tiles")
        if not re.fullmatch("[0-3]{1,23}", row.quadkey or "")
    ]
    assert len(stored("cover_tile_layer_quarantine")) == len(malformed)


def test_reproject_parcels(run, world):
    expected = {}
    for row in world.table("protected_areas"):
        if row.figure and row.figure.vertices and row.figure.on_globe:
            projected = plane.mollweide(row.figure.vertices)
            polygons = [
                Shape("POLYGON", [plane.mollweide(ring) for ring in rings])
                for rings in row.figure.polygons
            ]
            area = (
                Shape("MULTIPOLYGON", polygons).area
                if row.outline and is_valid(row.figure)
                else None
            )
            ordinates = tuple(value for vertex in projected for value in vertex)
            expected[row.parcel_id] = (
                54009,
                len(projected),
                *bounds_of(projected),
                area,
                row.figure.kind,
                ordinates,
            )
    rows = run(intake.reproject_parcels)
    for row in rows:
        row.kind, row.ordinates = row.figure.kind, tuple(
            value for vertex in row.figure.vertices for value in vertex
        )
    assert_rows(
        rows,
        "parcel_id",
        f"srid vertices {BOUNDS} area_m2 kind ordinates",
        expected,
        1e-9,
        1e-5,
    )


def test_reproject_rejects_unsupported_crs_before_reading_input(spark):
    with pytest.raises(ValueError, match="unsupported coordinate system"):
        intake.reproject_parcels(spark, "no such folder", target="EPSG:3857")


def test_export_layer_formats(spark, run, world):
    expected = {
        (row.parcel_id, fmt): (
            row.wdpa_id,
            row.name,
            *row.polygons_and_holes,
            signed_area(row.outline),
            *row.bounds,
        )
        for row in world.parcels
        for fmt in ("wkb", "wkt", "geojson", "esri_json")
    }
    rows = run(intake.export_layer_formats)
    assert_rows(
        rows,
        "parcel_id format",
        f"wdpa_id name polygons holes area_deg2 {BOUNDS}",
        expected,
        1e-9,
        1e-13,
    )
    assert len(
        {(row.parcel_id, row.xmin, row.ymin, row.xmax, row.ymax) for row in rows}
    ) == len(world.parcels)
    export_path = (
        f"{Workspace.for_input(spark, world.folder).root}/exports/parcels_as_geojson"
    )
    features_df = spark.read.text(export_path)
    assert all(file.endswith(".gz") for file in features_df.inputFiles())
    assert {json.loads(row.value)["type"] for row in features_df.collect()} == {
        "Feature"
    }


def test_repeated_exports_leave_one_folder_per_format(run, tmp_path):
    for _ in range(3):
        run(intake.export_layer_formats, folder=str(tmp_path))
    folders = {
        str(file.parent.relative_to(tmp_path)) for file in tmp_path.rglob("part-*")
    }
    assert folders == {
        f"parcels_as_{fmt}" for fmt in ("wkb", "wkt", "geojson", "esri_json")
    }
