"""Tests for layer operator options that are not exercised by any job."""

import pytest
from pyspark.sql import functions as F

from tests.support.frames import create_dataframe, layer
from tests.support.shapes import box, line, multi, point, read
from wildgrid.functions import crs
from wildgrid.operators import ingest, layers
from wildgrid.operators.aggregates import assemble_geometries, group_intersection
from wildgrid.sources.exchange import export_layer


@pytest.fixture
def kinds(spark):
    rows = [
        ("a", box(0, 0, 1, 2)),
        ("a", box(3, 3, 4, 4)),
        (None, line((0, 0, 5), (3, 4, 6), m=True)),
        (None, None),
    ]
    return create_dataframe(spark, "kind string, geom binary", rows)


def test_computes_measures_and_extents_per_group(kinds):
    measures_df = layers.measure_layer(kinds, by=["kind"]).select(
        "kind", "area_deg2", "length_deg"
    )
    assert set(measures_df.collect()) == {("a", 3, 10), (None, 0, 5)}
    extents_df = layers.layer_extent(kinds, by=["kind"])
    assert set(extents_df.collect()) == {
        ("a", 0, 0, 4, 4, None, None, None, None),
        (None, 0, 0, 3, 4, None, None, 5, 6),
    }


def test_explode_and_assemble_round_trip(spark):
    multipoint = multi(point(3, 3), point(1, 1), point(2, 2))
    members_df = layers.explode_layer(
        layer(spark, "n", [multipoint]), "member"
    ).repartition(3)
    assert (
        read(
            assemble_geometries(members_df, ["n"], ["member_no"], "multi").first().geom
        )
        == multipoint
    )


def test_reproject_layer_round_trip(spark):
    projected_df = layers.reproject_layer(
        layer(spark, "n", [point(110, 1, 9, z=True)]), "epsg:4326", "EPSG:54009"
    )
    result = layers.reproject_layer(projected_df, crs.MOLLWEIDE, crs.WGS84).first()
    assert (result.srid, read(result.geom).vertices[0]) == (
        4326,
        pytest.approx((110, 1, 9)),
    )


def test_group_intersection_of_single_member_returns_that_member(kinds):
    result = group_intersection(
        kinds.filter("kind = 'a'").withColumn("season", F.lit(1)), ["kind"], "season"
    ).first()
    assert (result.members, read(result.geom).area, result.any_area) == (1, 3, 3)


@pytest.mark.parametrize(
    "misuse",
    [
        lambda df: layers.derive_layer(df, "buffer"),
        lambda df: layers.explode_layer(df, "segment"),
        lambda df: ingest.ingest_json(df, "kind", "topojson"),
        lambda df: assemble_geometries(df, [], [], "circle"),
        lambda df: export_layer(df, "unused", "kml"),
    ],
)
def test_unknown_option_raises_error_listing_valid_options(kinds, misuse):
    with pytest.raises(ValueError, match="use "):
        misuse(kinds)
