"""Tests for column functions that operate on a single geometry."""

import json
import math
from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from tests.support import odd_rows, plane
from tests.support.frames import create_dataframe, layer
from tests.support.shapes import (
    Shape,
    wavy_polygon,
    box,
    line,
    multi,
    point,
    polygon,
    read,
    signed_area,
)
from tests.support.world import tile
from wildgrid.functions import adapter, quadkeys, relations
from wildgrid.functions import geometry as geo


def applied(spark, shapes, expression) -> list:
    return [
        row[0]
        for row in layer(spark, "n", shapes).orderBy("n").select(expression).collect()
    ]


def shapes_with_ordinates(z: bool, m: bool) -> list[Shape]:
    """Return one shape of each geometry type, with coordinates that need 17 significant digits to round-trip."""
    a, b, c = (
        (x, y, *[7 / 3] * z, *[-1e22] * m)
        for x, y in ((0.1 + 0.2, 1e-17 / 3), (179.99999999999997, 0), (1, 2))
    )
    primitives = [
        point(*a, z=z, m=m),
        line(a, b, z=z, m=m),
        Shape("POLYGON", [[a, c, b, a]], z, m),
    ]
    return [
        *primitives,
        *(multi(shape, shape) for shape in primitives),
        Shape("GEOMETRYCOLLECTION", primitives, z, m),
    ]


def test_packaged_jar_is_up_to_date():
    assert adapter.is_jar_up_to_date()


@pytest.mark.parametrize(
    ("z", "m"), [(False, False), (True, False), (False, True), (True, True)]
)
def test_round_trips_preserve_ordinates(spark, z, m):
    shapes = shapes_with_ordinates(z, m)
    expected_wkb = [shape.wkb() for shape in shapes]
    assert (
        applied(spark, [shape.wkb(">") for shape in shapes], geo.from_wkb("geom"))
        == expected_wkb
    )
    assert applied(spark, shapes, geo.from_wkt(geo.as_wkt("geom"))) == expected_wkb
    assert applied(spark, shapes, geo.from_esri_json(geo.as_esri_json("geom"))) == [
        *expected_wkb[:-1],
        None,
    ]
    geojson_results = map(
        read, applied(spark, shapes, geo.from_geojson(geo.as_geojson("geom")))
    )
    for actual, shape in zip(geojson_results, shapes):
        assert (actual.kind, sorted(actual.vertices)) == (
            shape.kind,
            sorted(vertex[: 2 + z] for vertex in shape.vertices),
        )


def test_exterior_rings_are_counter_clockwise_in_geojson_and_clockwise_in_esri_json(
    spark,
):
    shapes = [box(0, 0, 3, 3, box(1, 1, 2, 2))]
    geojson_rings = json.loads(applied(spark, shapes, geo.as_geojson("geom"))[0])[
        "coordinates"
    ]
    esri_rings = json.loads(applied(spark, shapes, geo.as_esri_json("geom"))[0])[
        "rings"
    ]
    assert [signed_area(pairwise(ring)) for ring in geojson_rings + esri_rings] == [
        9,
        -1,
        -9,
        1,
    ]


def test_corrupt_wkb_does_not_fail_job(spark):
    # Deliberately corrupt the WKB: truncate it at every length, and overwrite each byte in turn.
    valid_wkb = Shape(
        "GEOMETRYCOLLECTION", [point(1, 2), multi(box(0, 0, 3, 3, box(1, 1, 2, 2)))]
    ).wkb()
    truncated = [valid_wkb[:length] for length in range(len(valid_wkb))]
    overwritten = [
        valid_wkb[:i] + b"\x7f" + valid_wkb[i + 1 :] for i in range(len(valid_wkb))
    ]
    assert set(applied(spark, truncated, geo.from_wkb("geom"))) == {None}
    assert len(
        applied(spark, overwritten, F.struct(geo.describe("geom"), geo.ground("geom")))
    ) == len(valid_wkb)


def test_from_wkt_returns_null_for_malformed_input(spark):
    texts = [
        "POINT EMPTY)",
        "point empty,",
        "LINEARRING (0 0, 1 0, 1 1, 0 0)",
        "POINT (1 # note\n 2)",
    ]
    texts += ["POINT EMPTY \n", "GEOMETRYCOLLECTION (POINT EMPTY)"]
    is_parsed_df = create_dataframe(
        spark, "text string", [(text,) for text in texts]
    ).select(geo.from_wkt("text").isNotNull())
    assert [row[0] for row in is_parsed_df.collect()] == [False] * 4 + [True] * 2


def test_esri_json_preserves_declared_dimensions_with_null_values(spark):
    text = F.lit('{"hasM":true,"paths":[[[0,0,null],[1,1,null]]]}')
    (metadata,) = spark.range(1).select(geo.describe(geo.from_esri_json(text))).first()
    assert (metadata.has_z, metadata.has_m) == (False, True)


def test_repair_preserves_enclosed_area_and_is_idempotent(spark):
    repaired = applied(spark, odd_rows.REPAIRABLE_GEOMETRIES, geo.ground("geom"))
    expected_areas = [
        signed_area(plane.outline(plane.build_arrangement({0: shape}), bool))
        for shape in odd_rows.REPAIRABLE_GEOMETRIES
    ]
    assert [read(shape).area for shape in repaired] == pytest.approx(
        expected_areas, rel=1e-12
    )
    assert applied(spark, repaired, geo.ground("geom")) == repaired


def test_repair_is_deterministic(spark):
    """Geometries are used as shuffle keys, so a retried task must send each one to the same partition."""
    assert len(
        set(applied(spark, odd_rows.REPAIRABLE_GEOMETRIES * 20, geo.ground("geom")))
    ) == len(odd_rows.REPAIRABLE_GEOMETRIES)


def test_simplification_skips_only_rings_that_would_break_topology(spark):
    """Simplifying the bump away would leave the hole outside its shell."""
    hole = polygon((0.499, 1.002), (0.5, 1.004), (0.501, 1.002))
    bumpy = polygon(
        (0, 0),
        (1, 0),
        (1, 1),
        (0.51, 1),
        (0.5, 1.004),
        (0.49, 1),
        (0, 1),
        holes=(hole,),
    )
    island = wavy_polygon(5, 5, 0.5, 400)
    simplified_multi, simplified_island = map(
        read,
        applied(spark, [multi(bumpy, island), island], geo.generalise("geom", 0.005)),
    )
    assert [member.vertices for member in simplified_multi.members] == [
        bumpy.vertices,
        simplified_island.vertices,
    ]
    assert len(simplified_island.vertices) < 300


def test_mollweide_matches_reference_values_and_round_trips(spark):
    reference = {
        (0, 0): (0, 0),
        (180, 0): (18040095.696, 0),
        (0, 90): (0, 9020047.848),
        (110, 1): (11023467.147, 123642.461),
        (-75, 45): (-6057768.627, 5340244.912),
    }
    coords = [
        *reference,
        *((-180, lat) for lat in (-89.99, -89.9, -89.7, -89, -46, -45, 1e-9, 70)),
    ]
    points = [point(*coord) for coord in coords]
    projected = [
        read(wkb).parts[0] for wkb in applied(spark, points, geo.to_mollweide("geom"))
    ]
    assert all(
        math.dist(actual, expected) < 1e-3
        for actual, expected in zip(projected, reference.values())
    )
    assert all(
        math.dist(actual, expected) < 1e-3
        for actual, expected in zip(projected, plane.mollweide(coords))
    )
    round_tripped = applied(spark, points, geo.from_mollweide(geo.to_mollweide("geom")))
    assert all(
        math.dist(read(wkb).parts[0], coord) < 1e-7
        for wkb, coord in zip(round_tripped, coords)
    )


def test_geodesic_length_matches_reference_values_including_antipodes(spark):
    """The last case is the worked example from Karney (2013), "Algorithms for geodesics"."""
    reference = {
        ((0, 0), (1, 0)): 111319.4908,
        ((0, 0), (0, 90)): 10001965.7293,
        ((-180, 5), (180, 5)): 0,
        ((0, 0), (180, 0)): 20003931.4586,
        ((0, -90), (0, 90)): 20003931.4586,
        ((0, -30), (179.8, 29.9)): 19989832.8276,
    }
    lengths = applied(
        spark, [line(*endpoints) for endpoints in reference], geo.geodesic_m("geom")
    )
    assert lengths == pytest.approx(list(reference.values()), abs=2e-3)


def test_global_extent_area_equals_sphere_surface_area(spark):
    (area_km2,) = applied(spark, [box(-180, -90, 180, 90)], geo.sphere_km2("geom"))
    assert area_km2 == pytest.approx(4 * math.pi * 6378.137**2)


def test_collinear_vertices_do_not_change_projected_area(spark):
    triangle = polygon((100, 60), (101, 60), (101, 61))
    densified = polygon((100, 60), (101, 60), (101, 60.3), (101, 61), (100.1, 60.1))
    assert (
        len(set(applied(spark, [triangle, densified], geo.projected_m2("geom")))) == 1
    )


def test_point_on_tile_boundary_maps_to_southeast_tile(spark):
    coords = [
        (0.0, 0.0),
        (-1e-300, 1e-300),
        (180.0, -85.0),
        (-180.0, 85.0),
        (0.0, 85.06),
        (0.0, -90.0),
        (110.5, 0.5),
    ]
    points_df = create_dataframe(spark, "x double, y double", coords)
    keys = [
        row[0] for row in points_df.select(quadkeys.quadkey_at("x", "y", 23)).collect()
    ]
    assert [key and key[:3] for key in keys[:-1]] == [
        "300",
        "033",
        "333",
        "000",
        None,
        None,
    ]
    assert tile(keys[-1]).holds(110.5, 0.5)


def test_unknown_relation_raises_value_error():
    with pytest.raises(ValueError, match="DE-9IM"):
        relations.relation_regex("near")
