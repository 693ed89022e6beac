"""Jobs that compute forest cover and road metrics for protected sites and species ranges."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wildgrid.functions import boxes, quadkeys, relations
from wildgrid.functions import geometry as geo
from wildgrid.functions.measures import total_km2
from wildgrid.operators.graph import connected_components
from wildgrid.operators.grid import (
    CELL_COLUMNS,
    grid_pieces,
    prune_to_cells,
    quadkey_tiles,
)
from wildgrid.operators.joins import envelope_join, intersecting_pairs
from wildgrid.operators.overlay import (
    FINE_CELL,
    erase,
    flatten,
    explode_polygons,
    with_covered_parts,
)
from wildgrid.operators.patches import label_tile_patches
from wildgrid.operators.rows import with_box, with_costly
from wildgrid.plans.inputs import Inputs
from wildgrid.sources.scratch import materialise

FOREST_COVER_PCT = 30

_MIN_ROAD_KM = 0.001
_SEGMENTS_PER_CHUNK = 64


def site_tree_cover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute zonal statistics per site: mean tree cover, weighted by tile intersection area, and forest area."""
    inputs = Inputs(spark, data_dir)
    valid_cover = inputs.table("cover_tiles").filter("tree_cover_pct BETWEEN 0 AND 100")
    tiles = valid_cover.groupBy("quadkey").agg(F.max("tree_cover_pct").alias("cover"))
    return (
        _overlay_on_tiles(inputs.site_cells(), tiles)
        .groupBy("wdpa_id", "quadkey", "cover")
        .agg(total_km2("km2").alias("km2"))
        .filter("km2 > 0")
        .groupBy("wdpa_id")
        .agg(
            F.count("*").alias("tiles"),
            F.sum("km2").alias("mapped_km2"),
            F.expr("sum(km2 * cover) / sum(km2) AS mean_cover_pct"),
            F.expr(f"sum(IF(cover >= {FOREST_COVER_PCT}, km2, 0D)) AS forest_km2"),
        )
    )


def area_of_habitat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the forest area within each species' range and elevation limits, and how much of it is protected."""
    inputs = Inputs(spark, data_dir)
    elevation_limits = inputs.table("taxa").select("id_no", "elev_min_m", "elev_max_m")
    range_pieces = with_covered_parts(
        inputs.range_cells().join(elevation_limits, "id_no", "left"), inputs.parcels()
    )
    is_suitable = "metres -> metres >= coalesce(elev_min_m, metres) AND metres <= coalesce(elev_max_m, metres)"
    # Tiles are either nested or disjoint, so the suitable tiles with no suitable ancestor make up the full union.
    is_outermost_suitable = f"exists(elevations, {is_suitable}) AND NOT exists(enclosing_elevations, {is_suitable})"
    return (
        _overlay_on_tiles(
            range_pieces,
            _forest_tiles(inputs.table("cover_tiles")),
            is_outermost_suitable,
        )
        .select("id_no", "covered", "km2")
        .union(range_pieces.filter("NOT covered").selectExpr("id_no", "covered", "0D"))
        .groupBy("id_no")
        .agg(
            total_km2(F.expr("IF(covered, 0D, km2)")).alias("habitat_km2"),
            total_km2(F.expr("IF(covered, km2, 0D)")).alias("protected_km2"),
        )
    )


def forest_patches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group edge-adjacent forest tiles into patches, and compute each patch's area, perimeter and protected area.

    A patch is keyed by its minimum quadkey. Nested tiles are included in the tile count but add no area.
    """
    inputs = Inputs(spark, data_dir)
    forest = inputs.table("cover_tiles").filter(
        f"tree_cover_pct BETWEEN {FOREST_COVER_PCT} AND 100"
    )
    tiles = materialise(label_tile_patches(forest))
    protected = _overlay_on_tiles(
        flatten(inputs.parcels()), tiles.select("quadkey", "patch")
    ).select("patch", "km2")
    return (
        tiles.unionByName(protected, allowMissingColumns=True)
        .groupBy("patch")
        .agg(
            F.min("quadkey").alias("patch_key"),
            F.sum("tiles").alias("tiles"),
            F.sum("outline_deg").alias("outline_deg"),
            total_km2(geo.sphere_km2("geom")).alias("patch_km2"),
            total_km2("km2").alias("protected_km2"),
        )
        .drop("patch")
    )


def site_road_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each site's road density in kilometres per square kilometre.

    Each road is clipped to the union of only those parcels of the site that it intersects. The parcels are not split
    by the grid, so a segment along a boundary or a grid line is counted exactly once.
    """
    inputs = Inputs(spark, data_dir)
    road_lengths = (
        intersecting_pairs(inputs.lines("road"), inputs.site_outlines())
        .groupBy("wdpa_id", "line_id")
        .agg(
            geo.sphere_km(
                geo.intersection(F.first("left_geom"), geo.union_agg("right_geom"))
            ).alias("km")
        )
    )
    return (
        inputs.site_cells()
        .select("wdpa_id", geo.sphere_km2("geom").alias("km2"))
        .unionByName(road_lengths, allowMissingColumns=True)
        .groupBy("wdpa_id")
        .agg(
            total_km2("km2").alias("site_km2"),
            F.count_if(F.col("km") > _MIN_ROAD_KM).alias("roads"),
            F.coalesce(F.sum("km"), F.lit(0.0)).alias("road_km"),
        )
        .withColumn("km_per_km2", F.try_divide("road_km", "site_km2"))
    )


def roadless_fragments(
    spark: SparkSession, data_dir: str, buffer_deg: float = 0.01
) -> DataFrame:
    """Compute each site's area outside a planar buffer of ``buffer_deg`` around all roads, and its largest fragment.

    Road buffers are erased per grid cell. Pieces that share a segment of a cell boundary are then grouped into
    connected components, so no site is ever dissolved into a single geometry.
    """
    inputs = Inputs(spark, data_dir)
    sites = materialise(inputs.site_cells(FINE_CELL))
    road_chunks = inputs.lines("road").select(
        F.explode(geo.stretches("geom", _SEGMENTS_PER_CHUNK)).alias("geom")
    )
    road_buffers = grid_pieces(
        road_chunks.withColumn("geom", geo.buffer("geom", buffer_deg)), FINE_CELL
    )
    cell_buffers = (
        prune_to_cells(road_buffers, sites, FINE_CELL)
        .groupBy(*CELL_COLUMNS)
        .agg(geo.union_agg("geom").alias("geom"))
    )
    pieces = materialise(
        with_box(
            erase(sites, cell_buffers).withColumn(
                "geom", F.explode(geo.singles("geom"))
            )
        ).withColumns(
            {"km2": geo.sphere_km2("geom"), "node": F.monotonically_increasing_id()}
        )
    )
    fragments = (
        pieces.join(connected_components(_cross_cell_edges(pieces)), "node", "left")
        .groupBy("wdpa_id", F.coalesce("component", "node").alias("fragment"))
        .agg(total_km2("km2").alias("fragment_km2"))
    )
    return (
        sites.select("wdpa_id", geo.sphere_km2("geom").alias("km2"))
        .unionByName(fragments, allowMissingColumns=True)
        .groupBy("wdpa_id")
        .agg(
            total_km2("km2").alias("site_km2"),
            total_km2("fragment_km2").alias("roadless_km2"),
            F.coalesce(F.max("fragment_km2"), F.lit(0.0)).alias("largest_km2"),
        )
    )


def _overlay_on_tiles(
    pieces: DataFrame, tiles: DataFrame, condition: str = "true"
) -> DataFrame:
    """Join pieces to quadkey tiles by bounding box, adding the intersection area ``km2`` where ``condition`` is true."""
    pairs = envelope_join(
        explode_polygons(pieces), quadkey_tiles(tiles).select(*tiles.columns, "box")
    )
    return pairs.withColumn(
        "km2",
        F.when(F.expr(condition), geo.sphere_km2_within("left_geom", "right_box")),
    )


def _forest_tiles(cover_tiles: DataFrame) -> DataFrame:
    """Return each forest tile with its distinct elevations and those of the forest tiles that enclose it."""
    forest = materialise(
        cover_tiles.filter(
            f"tree_cover_pct BETWEEN {FOREST_COVER_PCT} AND 100 AND elevation_m IS NOT NULL"
        )
        .filter(quadkeys.is_quadkey_sql("quadkey"))
        .groupBy("quadkey")
        .agg(F.collect_set("elevation_m").alias("elevations"))
    )
    zoom_levels = forest.agg(F.collect_set(F.length("quadkey"))).scalar()
    ancestor_elevations = (
        forest.withColumn("zooms", zoom_levels)
        .select("quadkey", F.explode("zooms").alias("zoom"))
        .filter("zoom < length(quadkey)")
        .select("quadkey", F.left("quadkey", "zoom").alias("prefix"))
        .join(forest.toDF("prefix", "elevations"), "prefix")
        .groupBy("quadkey")
        .agg(F.flatten(F.collect_list("elevations")).alias("enclosing_elevations"))
    )
    return forest.join(ancestor_elevations, "quadkey", "left").withColumn(
        "enclosing_elevations", F.coalesce("enclosing_elevations", F.array())
    )


def _cross_cell_edges(pieces: DataFrame) -> DataFrame:
    """Return graph edges ``a``-``b`` between pieces of the same site that were split by a grid line."""
    boundary_pieces = (
        pieces.withColumn("cell", boxes.from_cell(*CELL_COLUMNS, FINE_CELL))
        .filter(" OR ".join(f"box.{bound} = cell.{bound}" for bound in boxes.BOUNDS))
        .select("wdpa_id", "node", "geom", "box")
    )
    join_sides = (boundary_pieces.withColumnRenamed("node", name) for name in "ab")
    pairs = envelope_join(*join_sides, on=["wdpa_id"]).filter("a < b")
    shares_boundary_segment = relations.holds("matrix", "****1****")
    return with_costly(pairs, "matrix", geo.relate("left_geom", "right_geom")).filter(
        shares_boundary_segment
    )
