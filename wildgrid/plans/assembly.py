"""Jobs that aggregate many rows into one geometry: tracks, plots, collections, convex hulls and intersections."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wildgrid.functions import crs
from wildgrid.functions import geometry as geo
from wildgrid.functions.boxes import BOUNDS
from wildgrid.functions.measures import MIN_AREA_DEG2, on_globe, zero_below
from wildgrid.operators.aggregates import (
    assemble_geometries,
    group_convex_hull,
    group_intersection,
)
from wildgrid.operators.ingest import ingest_mixed
from wildgrid.operators.layers import point_layer
from wildgrid.operators.rows import described, facts, with_costly
from wildgrid.operators.tracks import tracks
from wildgrid.plans.inputs import Inputs
from wildgrid.sources.scratch import materialise
from wildgrid.sources.tables import read_table
from wildgrid.sources.workspace import Workspace


def assemble_tracks(
    spark: SparkSession, data_dir: str, max_gap_s: int = 6 * 3600
) -> DataFrame:
    """Build each animal's tracks as linestrings with time as M, split at long gaps.

    Also writes one multilinestring per tag to the workspace.
    """
    lines = materialise(tracks(Inputs(spark, data_dir).fixes(), max_gap_s))
    tag_tracks = assemble_geometries(
        lines, ["tag_id"], ["track_no"], "multi", F.count("*").alias("tracks")
    )
    Workspace.for_input(spark, data_dir).replace("tag_tracks", tag_tracks)
    return lines.select(
        "tag_id",
        "track_no",
        "fixes",
        F.col("first.fixed_at").alias("started_at"),
        F.col("last.fixed_at").alias("ended_at"),
        geo.length("geom").alias("length_deg"),
        F.expr("hypot(last.lon - first.lon, last.lat - first.lat) AS net_deg"),
        "geom",
    )


def assemble_plots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build field plots as unrepaired (multi)polygons from the latest measurement of each vertex."""
    ring_keys = ["plot_id", "polygon_no", "ring_no"]
    vertices = (
        read_table(spark, data_dir, "survey_vertices")
        .filter(on_globe())
        .groupBy(*ring_keys, "vertex_no")
        .agg(F.max(F.struct("measured_at", "lon", "lat")).alias("latest"))
        .select(*ring_keys, "vertex_no", "latest.lon", "latest.lat")
    )
    distinct_point_count = F.expr(
        "size(collect_set(struct(lon + 0D, lat + 0D))) AS places"
    )
    rings = assemble_geometries(
        point_layer(vertices, "lon", "lat"),
        ring_keys,
        ["vertex_no"],
        "linestring",
        distinct_point_count,
    )
    rings = rings.filter("places >= 3").withColumn("is_hole", F.col("ring_no") != 0)
    has_outer_ring = F.expr("bool_or(NOT is_hole) AS has_outer_ring")
    polygons = assemble_geometries(
        rings, ring_keys[:2], ["is_hole", "ring_no"], "polygon", has_outer_ring
    )
    plots = assemble_geometries(
        polygons.filter("has_outer_ring"),
        ["plot_id"],
        ["polygon_no"],
        "multi",
        F.count("*").alias("members"),
    )
    geometry = F.when(F.col("members") == 1, geo.members("geom")[0]).otherwise(
        F.col("geom")
    )
    validated = with_costly(
        described(with_costly(plots, "geom", geometry)),
        "is_valid",
        geo.is_valid("geom"),
    )
    area = F.when(F.col("is_valid"), geo.area("geom")).alias("area_deg2")
    return validated.select(
        "plot_id",
        *facts("kind", "polygons", "holes", "vertices"),
        "is_valid",
        area,
        "geom",
    )


def assemble_collections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect the parseable WGS84 geometries of each upload batch into one flat multi-geometry or collection."""
    uploads = read_table(spark, data_dir, "shape_uploads").filter(
        f"srid = {crs.WGS84} OR srid IS NULL"
    )
    members = (
        ingest_mixed(uploads)
        .filter("status = 'ok'")
        .select(
            "batch_id",
            "upload_id",
            F.posexplode(geo.singles(geo.flat("geom"))).alias("position", "geom"),
        )
    )
    upload_count = F.count_if(F.col("position") == 0).alias("uploads")
    batches = described(
        assemble_geometries(
            members, ["batch_id"], ["upload_id", "position"], "multi", upload_count
        )
    )
    counts = (
        f"bigint(facts.{name}) AS {name}"
        for name in ("points", "linestrings", "polygons")
    )
    return batches.selectExpr(
        "batch_id", *facts("kind"), "uploads", *counts, *facts(*BOUNDS), "geom"
    )


def range_hulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the convex hull of each species' range and the fraction of the hull that the range covers."""
    range_area = F.sum(geo.area("geom")).alias("range_deg2")
    hulls = group_convex_hull(
        Inputs(spark, data_dir).range_cells(), ["id_no"], range_area
    )
    return with_costly(hulls, "centre", geo.vertices(geo.centroid("geom"))[0]).select(
        "id_no",
        geo.area("geom").alias("hull_deg2"),
        geo.length("geom").alias("perimeter_deg"),
        F.col("centre.x").alias("centre_x"),
        F.col("centre.y").alias("centre_y"),
        F.try_divide("range_deg2", geo.area("geom")).alias("fill"),
        "geom",
    )


def year_round_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the intersection of the seasonal ranges of each species mapped in at least two seasons."""
    intersections = group_intersection(
        Inputs(spark, data_dir).species_polygons(),
        ["id_no"],
        "seasonal",
        least_members=2,
    )
    return with_costly(
        intersections,
        "area",
        zero_below(F.coalesce(geo.area("geom"), F.lit(0.0)), MIN_AREA_DEG2),
    ).select(
        "id_no",
        F.col("members").cast("int").alias("seasons"),
        F.col("area").alias("common_deg2"),
        zero_below("any_area", MIN_AREA_DEG2).alias("any_deg2"),
        F.when(F.col("area") > 0, F.col("geom")).alias("geom"),
    )
