"""Single-layer jobs that measure, profile, explode and derive geometries."""

import functools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wildgrid.functions import geometry as geo
from wildgrid.functions.boxes import BOUNDS
from wildgrid.functions.measures import is_finite, total_km2
from wildgrid.operators.copies import with_geometry_digest
from wildgrid.operators.grid import dissolve_cells
from wildgrid.operators.layers import (
    EXTENT_COLUMNS,
    derive_layer,
    explode_layer,
    layer_extent,
    measure_layer,
    profile_layer,
    extent_aggregates,
)
from wildgrid.operators.rows import described, facts, with_costly, with_geometry
from wildgrid.plans.inputs import Inputs
from wildgrid.sources.scratch import materialise
from wildgrid.sources.tables import read_table

_SHAPE_COLUMNS = {
    "species_ranges": "shape",
    "merged_ranges": "shape",
    "protected_areas": "geom",
    "line_features": "geom",
}


def measure_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each protected site's mapped area and perimeter, and compare the area with the reported one."""
    parcels = materialise(Inputs(spark, data_dir).parcels("reported_km2"))
    dissolved = dissolve_cells(parcels, ["wdpa_id"]).select(
        "wdpa_id", geo.sphere_km2("geom").alias("united_km2")
    )
    valid_reported_km2 = F.when(
        (F.col("reported_km2") > 0) & is_finite("reported_km2"), F.col("reported_km2")
    )
    return (
        measure_layer(parcels)
        .unionByName(dissolved, allowMissingColumns=True)
        .groupBy("wdpa_id")
        .agg(
            F.count("parcel_id").alias("parcels"),
            total_km2("area_km2").alias("parcel_km2"),
            F.least(total_km2("united_km2"), total_km2("area_km2")).alias("site_km2"),
            F.sum("length_deg").alias("outline_deg"),
            F.sum(valid_reported_km2).alias("reported_km2"),
        )
        .withColumn("reported_ratio", F.try_divide("reported_km2", "site_km2"))
    )


def line_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each line's segment count and planar and geodesic length; null for non-line or out-of-bounds geometry."""
    is_line = F.col("facts.kind").isin(*geo.LINE_KINDS) & F.col("facts.on_globe")
    lines = described(read_table(spark, data_dir, "line_features")).select(
        "line_id",
        "kind",
        F.when(is_line, F.col("facts.vertices") - F.col("facts.linestrings")).alias(
            "segments"
        ),
        F.when(is_line, F.col("geom")).alias("geom"),
    )
    return measure_layer(lines).select(
        "line_id", "kind", "segments", "length_deg", "length_m"
    )


def profile_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the four raw geometry layers by geometry type, as a first data quality check on new input."""
    layers = (
        read_table(spark, data_dir, table).select(
            F.lit(table).alias("layer"), F.col(column).alias("geom")
        )
        for table, column in _SHAPE_COLUMNS.items()
    )
    return profile_layer(functools.reduce(DataFrame.unionByName, layers), by=["layer"])


def line_extents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the X, Y, Z and M bounds per line and per line kind, for catalogues and search."""
    level = F.when(F.grouping("line_id") == 0, "line").otherwise("kind")
    return (
        layer_extent(read_table(spark, data_dir, "line_features"))
        .groupingSets([["kind", "line_id"], ["kind"]], "kind", "line_id")
        .agg(level.alias("level"), *extent_aggregates())
        .select("level", "kind", "line_id", *EXTENT_COLUMNS)
    )


def explode_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the raw, unrepaired protected areas into one row per exterior or interior ring."""
    areas = described(
        read_table(spark, data_dir, "protected_areas").select(
            "parcel_id", "wdpa_id", "geom"
        )
    )
    rings = explode_layer(
        areas.filter(F.col("facts.kind").isin(*geo.POLYGON_KINDS)), "ring"
    )
    return with_costly(rings, "corners", geo.vertices("geom")).select(
        "parcel_id",
        F.col("member_no").alias("polygon_no"),
        "ring_no",
        "wdpa_id",
        F.size("corners").alias("vertices"),
        F.get("corners", 0)["x"].alias("start_x"),
        F.get("corners", 0)["y"].alias("start_y"),
        geo.length("geom").alias("length_deg"),
        "geom",
    )


def explode_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each line into one row per stored vertex, with its index and coordinates."""
    lines = described(
        read_table(spark, data_dir, "line_features").select("line_id", "geom")
    )
    return explode_layer(
        lines.filter(F.col("facts.kind").isin(*geo.LINE_KINDS)), "vertex"
    )


def derive_range_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each range polygon's centroid, envelope, convex hull and boundary, for labels and cheaper joins."""
    ranges = Inputs(spark, data_dir).all_range_polygons()
    derived = measure_layer(
        described(derive_layer(ranges, "centroid", "envelope", "hull", "boundary"))
    )
    return derived.select(
        "objectid",
        "derived",
        "id_no",
        *facts(*BOUNDS),
        "area_deg2",
        "length_deg",
        "geom"
    )


def buffer_parcels(
    spark: SparkSession, data_dir: str, distance: float = 0.05
) -> DataFrame:
    """Buffer every parcel, including point-only parcels, by a planar ``distance`` in degrees."""
    is_point = F.expr("facts.kind = 'POINT' AND facts.vertices = 1 AND facts.on_globe")
    areas = described(read_table(spark, data_dir, "protected_areas"))
    parcels = with_geometry(
        areas, F.when(is_point, geo.flat("geom")).otherwise(geo.ground("geom"))
    )
    buffers = derive_layer(parcels, "buffer", distance=distance)
    return buffers.select(
        "parcel_id", "wdpa_id", geo.area("geom").alias("buffer_deg2"), "geom"
    )


def generalise_ranges(
    spark: SparkSession, data_dir: str, tolerance: float = 0.005
) -> DataFrame:
    """Simplify range polygons for web maps, preserving validity and all parts and holes."""
    simplified = with_costly(
        Inputs(spark, data_dir).all_range_polygons(),
        "geom",
        geo.generalise("geom", tolerance),
    )
    return described(simplified).select(
        "objectid", "id_no", *facts("polygons", "holes", "vertices"), "geom"
    )


def duplicate_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find valid range polygons that are spatially equal to another, regardless of their representation."""
    is_comparable = F.col("facts.kind").isin(*geo.POLYGON_KINDS) & F.expr(
        "facts.vertices > 0 AND facts.on_globe"
    )
    ranges = described(read_table(spark, data_dir, "species_ranges"), "shape")
    valid_ranges = with_geometry(
        ranges, F.when(is_comparable, F.when(geo.is_valid("shape"), F.col("shape")))
    )
    digests = materialise(
        with_geometry_digest(valid_ranges).select("objectid", "id_no", "digest")
    )
    groups = digests.groupBy("digest").agg(
        F.min("objectid").alias("first_objectid"),
        F.count("*").alias("copies"),
        F.count_distinct("id_no").alias("species"),
    )
    return digests.join(groups.filter("copies > 1"), "digest").select(
        "objectid", "first_objectid", "copies", "species"
    )
