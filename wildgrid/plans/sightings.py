"""Spatial joins, proximity searches and map aggregations for sightings and animal tracking data."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wildgrid.functions import boxes, quadkeys
from wildgrid.functions import geometry as geo
from wildgrid.functions.measures import (
    MIN_LENGTH_DEG,
    MIN_AREA_KM2,
    is_finite,
    utc_date,
    zero_below,
)
from wildgrid.operators.aggregates import group_convex_hull
from wildgrid.operators.as_of import point_join_as_of
from wildgrid.operators.edits import build_parcel_versions
from wildgrid.operators.grid import CELL_COLUMNS, bin_aggregate, dissolve_cells
from wildgrid.operators.hotspots import neighbourhood_scores
from wildgrid.operators.joins import envelope_join, point_join
from wildgrid.operators.layers import point_layer
from wildgrid.operators.nearest import nearest_join
from wildgrid.operators.overlay import explode_polygons
from wildgrid.operators.rows import polygon_layer, with_box, with_costly
from wildgrid.operators.tracks import contacts
from wildgrid.plans.inputs import Inputs
from wildgrid.sources.scratch import materialise, run_concurrently
from wildgrid.sources.tables import read_table
from wildgrid.sources.workspace import Workspace

_ROUNDING_TOLERANCE_DEG = 1e-12
_SEGMENTS_PER_CHUNK = 16
_OCCUPANCY_SQUARE_M = 2000

# 2 ** 14 registers: at most 16 KB per sketch, with a standard error under 1%.
_SKETCH_LOG_SIZE = 14

# DuckDB reference queries for independently validating tile_pyramid and tag_encounters.
SIGHTINGS_PER_TILE_SQL = """
WITH tiles AS (
  SELECT DISTINCT occurrence_id, id_no,
         CAST(least(floor((lon + 180) / 360 * 4096), 4095) AS INTEGER) AS x,
         CAST(floor((1 - asinh(tan(radians(lat))) / pi()) * 2048) AS INTEGER) AS y
  FROM occurrences
  WHERE lon BETWEEN -180 AND 180 AND lat BETWEEN -85.0511 AND 85.0511 AND isfinite(lon + lat)
), keyed AS (
  SELECT id_no, array_to_string([((x >> i) & 1) + 2 * ((y >> i) & 1) FOR i IN range(11, -1, -1)], '') AS finest
  FROM tiles
)
SELECT left(finest, zoom) AS quadkey, CAST(zoom AS INTEGER) AS zoom,
       count(*) AS records, count(DISTINCT id_no) AS species
FROM (SELECT *, unnest(range(1, 13)) AS zoom FROM keyed)
GROUP BY ALL
"""

TAG_ENCOUNTERS_SQL = """
WITH fixes AS (
  SELECT DISTINCT fix_id, tag_id, fixed_at, radians(lon) AS x, radians(lat) AS y
  FROM track_fixes
  WHERE lon BETWEEN -180 AND 180 AND lat BETWEEN -90 AND 90 AND isfinite(lon + lat)
), close_in_time AS (
  SELECT a.tag_id AS tag_a, b.tag_id AS tag_b, a.fixed_at,
         2 * 6378137 * asin(least(1, sqrt(
           pow(sin((b.y - a.y) / 2), 2) + cos(a.y) * cos(b.y) * pow(sin((b.x - a.x) / 2), 2)))) AS metres
  FROM fixes a
  JOIN fixes b ON b.fixed_at BETWEEN a.fixed_at - INTERVAL 15 MINUTE AND a.fixed_at + INTERVAL 15 MINUTE
)
SELECT tag_a, tag_b, count(*) AS contacts, min(fixed_at) AS first_at, max(fixed_at) AS last_at,
       CASE WHEN min(metres) < 0.001 THEN 0 ELSE min(metres) END AS nearest_m
FROM close_in_time
WHERE tag_a < tag_b AND metres <= 500
GROUP BY ALL
"""


def occurrences_in_parcels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each sighting to every protected parcel that covers it, including points on the boundary."""
    inputs = Inputs(spark, data_dir)
    matches = point_join(inputs.parcels(), inputs.sightings())
    return matches.select(
        "occurrence_id", "parcel_id", "wdpa_id", "id_no", "on_boundary"
    )


def occurrences_protected_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each sighting to the parcels that covered it as of its observation time, using the boundary edit history."""
    inputs = Inputs(spark, data_dir)
    versions = polygon_layer(
        build_parcel_versions(
            inputs.table("protected_areas"), inputs.table("area_changes")
        )
    )
    dated_sightings = inputs.sightings("observed_at").filter("observed_at IS NOT NULL")
    matches = point_join_as_of(versions, dated_sightings, "parcel_id", "observed_at")
    return matches.select("occurrence_id", "parcel_id", "wdpa_id", "change_id")


def occurrences_near_roads(
    spark: SparkSession, data_dir: str, max_distance: float = 1 / 128
) -> DataFrame:
    """Join each sighting to every road within ``max_distance`` (planar, in degrees), to show roadside sampling bias.

    Roads are split into short chunks, whose bounding boxes are much tighter than that of a whole road.
    """
    inputs = Inputs(spark, data_dir)
    road_chunks = inputs.lines("road").withColumn(
        "geom", F.explode(geo.stretches("geom", _SEGMENTS_PER_CHUNK))
    )
    candidate_pairs = envelope_join(
        with_box(road_chunks).withColumn(
            "box", boxes.expand("box", max_distance + MIN_LENGTH_DEG)
        ),
        inputs.sightings().withColumn("box", boxes.from_point("lon", "lat")),
    )
    return (
        with_costly(
            candidate_pairs,
            "distance",
            geo.distance_to_point("left_geom", "lon", "lat"),
        )
        .filter(F.col("distance") <= max_distance)
        .groupBy("occurrence_id", "line_id", "id_no")
        .agg(zero_below(F.min("distance"), MIN_LENGTH_DEG).alias("distance_deg"))
    )


def nearest_parcel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the nearest protected parcel to each sighting, with no distance limit. Break ties by lowest parcel id."""
    inputs = Inputs(spark, data_dir)
    sightings = materialise(inputs.sightings().drop("id_no"))
    min_parcel_aggs = F.min("parcel_id").alias("parcel_id"), F.min_by(
        "wdpa_id", "parcel_id"
    ).alias("wdpa_id")
    deduplicated_parcels = inputs.parcels().groupBy("geom").agg(*min_parcel_aggs)
    nearest = (
        nearest_join(sightings, deduplicated_parcels, tie=_ROUNDING_TOLERANCE_DEG)
        .groupBy("lon", "lat")
        .agg(
            *min_parcel_aggs,
            zero_below(F.min("distance"), MIN_LENGTH_DEG).alias("distance_deg"),
        )
    )
    return sightings.join(nearest, ["lon", "lat"]).select(
        "occurrence_id", "parcel_id", "wdpa_id", "distance_deg"
    )


def occurrences_outside_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sightings outside their species' mapped range, with the distance to that range.

    The point-in-polygon test uses the original polygons, because clipping or dissolving adds rounding error to their
    edges. Distances are measured to the dissolved range, which is a single geometry however many polygons overlap.
    """
    inputs = Inputs(spark, data_dir)
    keys = ["id_no", "lon", "lat"]
    polygons, sightings = run_concurrently(
        spark,
        lambda: materialise(
            inputs.species_polygons().select("id_no", "geom").distinct()
        ),
        lambda: materialise(inputs.sightings().filter("id_no IS NOT NULL")),
    )
    inside = (
        point_join(polygons, sightings.select(*keys).distinct(), on=["id_no"])
        .select(*keys)
        .distinct()
    )
    outside, ranges = run_concurrently(
        spark,
        lambda: materialise(sightings.join(inside, keys, "left_anti")),
        lambda: materialise(
            explode_polygons(dissolve_cells(polygons, ["id_no"])).drop("box")
        ),
    )
    distances = (
        nearest_join(outside, ranges, on=["id_no"])
        .groupBy(*keys)
        .agg(F.min("distance").alias("distance_deg"))
    )
    return outside.join(distances, keys).select(
        "occurrence_id", "id_no", "distance_deg"
    )


def tag_encounters(
    spark: SparkSession, data_dir: str, max_metres: float = 500, max_seconds: int = 900
) -> DataFrame:
    """Count contacts per pair of tagged animals, defined as fixes within ``max_metres`` and ``max_seconds``."""
    return (
        contacts(Inputs(spark, data_dir).fixes(), max_metres, max_seconds)
        .groupBy(F.col("a_tag_id").alias("tag_a"), F.col("b_tag_id").alias("tag_b"))
        .agg(
            F.sum("pairs").alias("contacts"),
            F.min("a_fixed_at").alias("first_at"),
            F.max("a_fixed_at").alias("last_at"),
            zero_below(F.min("metres"), 0.001).alias("nearest_m"),
        )
    )


def occurrence_bins(
    spark: SparkSession, data_dir: str, size: float = 0.125
) -> DataFrame:
    """Count sightings, species and individuals per square bin, with each bin's geometry, for density maps."""
    return bin_aggregate(
        Inputs(spark, data_dir).sightings("individuals"), size, *sighting_aggregates()
    )


def sighting_hotspots(
    spark: SparkSession, data_dir: str, size: float = 0.125, hot_above: float = 1.96
) -> DataFrame:
    """Compute a neighbourhood z-score per non-empty bin and month, and flag scores over ``hot_above`` as hotspots."""
    month = F.trunc(utc_date("observed_at"), "month").alias("month")
    counts = (
        Inputs(spark, data_dir)
        .sightings("observed_at")
        .filter("observed_at IS NOT NULL")
        .groupBy(
            F.expr(f"int(floor(lon / {size}D)) AS bin_x"),
            F.expr(f"int(floor(lat / {size}D)) AS bin_y"),
            month,
        )
        .agg(F.count("*").alias("records"))
    )
    return neighbourhood_scores(counts).withColumn(
        "is_hot", F.coalesce(F.col("z_score") > hot_above, F.lit(False))
    )


def sighting_aggregates() -> list[Column]:
    """Return aggregate expressions for the ``records`` count, distinct non-null ``species`` and total ``individuals``."""
    return [
        F.count("*").alias("records"),
        F.count_distinct("id_no").alias("species"),
        F.coalesce(F.sum("individuals"), F.lit(0)).alias("individuals"),
    ]


def tile_pyramid(spark: SparkSession, data_dir: str, max_zoom: int = 12) -> DataFrame:
    """Write exact sighting and species counts per web map tile, partitioned by zoom level.

    Sightings are pre-aggregated by tile and species at ``max_zoom``, so only those counts are exploded to lower zooms.
    """
    max_zoom_counts = (
        Inputs(spark, data_dir)
        .sightings()
        .filter(F.abs("lat") <= quadkeys.MAX_LATITUDE)
        .groupBy(quadkeys.quadkey_at("lon", "lat", max_zoom).alias("finest"), "id_no")
        .agg(F.count("*").alias("records"))
    )
    tiles = (
        max_zoom_counts.withColumn(
            "zoom", F.explode(F.sequence(F.lit(1), F.lit(max_zoom)))
        )
        .groupBy(F.left("finest", "zoom").alias("quadkey"), "zoom")
        .agg(
            F.sum("records").alias("records"),
            F.count_distinct("id_no").alias("species"),
        )
    )
    return Workspace.for_input(spark, data_dir).replace(
        "tile_pyramid", tiles, partition_by="zoom"
    )


def occurrence_extent_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each species' extent of occurrence (convex hull of its sightings) and area of occupancy (2 km grid)."""
    locations = (
        Inputs(spark, data_dir)
        .sightings()
        .filter("id_no IS NOT NULL")
        .groupBy("id_no", "lon", "lat")
        .agg(F.count("*").alias("records"), F.lit(1).alias("places"))
        .select("*", F.inline(F.array(geo.mollweide_xy("lon", "lat"))))
        .withColumns(
            {
                f"square_{axis}": F.floor(F.col(axis) / _OCCUPANCY_SQUARE_M)
                for axis in "xy"
            }
        )
    )
    count_aggs = F.sum("records").alias("records"), F.sum("places").alias("places")
    square_hulls = group_convex_hull(
        point_layer(locations, "x", "y"), ["id_no", "square_x", "square_y"], *count_aggs
    )
    occupancy = (F.count("*") * (_OCCUPANCY_SQUARE_M / 1000) ** 2).alias(
        "occupancy_km2"
    )
    extent = zero_below(geo.area("geom") / 1e6, MIN_AREA_KM2).alias("extent_km2")
    species_hulls = group_convex_hull(square_hulls, ["id_no"], *count_aggs, occupancy)
    return species_hulls.select("id_no", "records", "places", extent, "occupancy_km2")


def approx_cell_species(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct species per cell and year, and per cell over all years, from stored HyperLogLog sketches."""
    sketches = (
        Inputs(spark, data_dir)
        .sightings("observed_at")
        .filter("id_no IS NOT NULL AND observed_at IS NOT NULL")
        .groupBy(
            F.expr("int(floor(lon)) AS cell_x"),
            F.expr("int(floor(lat)) AS cell_y"),
            F.year(utc_date("observed_at")).alias("observed_year"),
        )
        .agg(
            F.count("*").alias("records"),
            F.hll_sketch_agg("id_no", _SKETCH_LOG_SIZE).alias("sketch"),
        )
    )
    by_year = Workspace.for_input(spark, data_dir).replace(
        "cell_year_species_sketches", sketches
    )
    all_years = by_year.groupBy(*CELL_COLUMNS).agg(
        F.sum("records").alias("records"), F.hll_union_agg("sketch").alias("sketch")
    )
    return by_year.unionByName(all_years, allowMissingColumns=True).select(
        *CELL_COLUMNS,
        "observed_year",
        "records",
        F.hll_sketch_estimate("sketch").alias("species"),
    )


def approx_elevation_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 5th, 50th and 95th percentiles of sighting elevation per species, with at most 0.1% rank error."""
    percentiles = F.percentile_approx("elevation_m", [0.05, 0.5, 0.95], 1000)
    return (
        read_table(spark, data_dir, "occurrences")
        .filter(F.isnotnull("id_no") & is_finite("elevation_m"))
        .select("occurrence_id", "id_no", "elevation_m")
        .dropDuplicates(["occurrence_id"])
        .groupBy("id_no")
        .agg(F.count("*").alias("records"), percentiles.alias("metres"))
        .selectExpr(
            "id_no",
            "records",
            "metres[0] AS low_m",
            "metres[1] AS median_m",
            "metres[2] AS high_m",
        )
    )
