"""Jobs that spatially join two layers, or self-join one layer, and compute topological relations and overlays."""

from collections.abc import Collection
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wildgrid.functions import boxes
from wildgrid.functions import geometry as geo
from wildgrid.functions.measures import MIN_LENGTH_DEG, MIN_AREA_DEG2, zero_below
from wildgrid.functions.relations import (
    DISJOINT,
    INTERIORS_INTERSECT,
    first_matching_relation,
    holds,
)
from wildgrid.operators import joins
from wildgrid.operators.copies import distinct_shapes
from wildgrid.operators.edits import get_latest_edits
from wildgrid.operators.overlay import polygon_difference
from wildgrid.operators.rows import (
    BREEDING,
    NON_BREEDING,
    described,
    facts,
    line_layer,
    polygon_layer,
    with_costly,
)
from wildgrid.plans.inputs import TERRITORY_TILE_SIZE, Inputs
from wildgrid.sources.scratch import materialise, run_concurrently
from wildgrid.sources.workspace import Workspace

_POLYGON_RELATIONS = ("equals", "within", "contains", "touches", "disjoint")


def envelope_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the range-parcel pairs whose stored geometries' bounding boxes intersect, as candidates for exact tests."""
    inputs = Inputs(spark, data_dir)

    def read_bounding_boxes(table: str, id_column: str, geom_column: str) -> DataFrame:
        features = described(inputs.table(table), geom_column).filter(
            "facts.vertices > 0 AND facts.on_globe"
        )
        return features.select(id_column, boxes.box(*facts(*boxes.BOUNDS)).alias("box"))

    pairs = joins.envelope_join(
        read_bounding_boxes("species_ranges", "objectid", "shape"),
        read_bounding_boxes("protected_areas", "parcel_id", "geom"),
    )
    intersections = pairs.withColumn("shared", boxes.shared("left_box", "right_box"))
    return intersections.select(
        "objectid", "parcel_id", boxes.area("shared").alias("box_deg2")
    )


def range_parcel_relations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each intersecting pair of a current range polygon and a parcel, with the range's relation to the parcel."""
    inputs = Inputs(spark, data_dir)
    relation = first_matching_relation(
        "matrix", *_POLYGON_RELATIONS, otherwise="overlaps"
    )
    pairs = joins.spatial_join(inputs.range_polygons(), inputs.parcels())
    return pairs.select(
        "objectid", "parcel_id", "id_no", "wdpa_id", relation.alias("relation")
    )


def range_parcel_overlay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Intersect range polygons with parcels, and compute each intersection's share of the range and of the parcel."""
    inputs = Inputs(spark, data_dir)
    ranges = with_costly(inputs.range_polygons(), "range_deg2", geo.area("geom"))
    parcels = with_costly(inputs.parcels(), "parcel_deg2", geo.area("geom"))
    share_exprs = (
        "area_deg2 / range_deg2 AS range_share",
        "area_deg2 / parcel_deg2 AS parcel_share",
    )
    pieces = _with_area(joins.intersection_join(ranges, parcels))
    return pieces.selectExpr(
        "objectid", "parcel_id", "id_no", "wdpa_id", "area_deg2", *share_exprs, "geom"
    )


def regional_extracts(
    spark: SparkSession, data_dir: str, territory_ids: Collection[int] | None = None
) -> DataFrame:
    """Clip ranges and parcels to each territory and write them partitioned by territory, so each can be read alone.

    If ``territory_ids`` is given, only those partitions are overwritten. Returns the rows of all stored territories.
    """
    inputs = Inputs(spark, data_dir)
    workspace = Workspace.for_input(spark, data_dir)
    territories = inputs.territories()
    if territory_ids is not None:
        territories = territories.filter(F.col("territory_id").isin(*territory_ids))

    def write_extract(
        table: str, geom_column: str, feature_id_column: str, owner_id_column: str
    ) -> DataFrame:
        features = with_costly(
            polygon_layer(inputs.table(table), geom_column),
            "whole_deg2",
            geo.area("geom"),
        )
        clipped = _with_area(
            joins.intersection_join(features, territories, TERRITORY_TILE_SIZE)
        )
        clipped = clipped.withColumnRenamed("geom", geom_column)
        if territory_ids is None:
            workspace.replace(f"regional_{table}", clipped, partition_by="territory_id")
        else:
            workspace.replace_partitions(
                f"regional_{table}", clipped, "territory_id", territory_ids
            )
        return workspace.read(f"regional_{table}").selectExpr(
            "territory_id",
            f"'{table}' AS layer",
            f"{feature_id_column} AS feature_id",
            f"{owner_id_column} AS owner_id",
            "area_deg2",
            "area_deg2 / whole_deg2 AS share",
            f"{geom_column} AS geom",
        )

    ranges, parcels = run_concurrently(
        spark,
        lambda: write_extract("species_ranges", "shape", "objectid", "id_no"),
        lambda: write_extract("protected_areas", "geom", "parcel_id", "wdpa_id"),
    )
    return ranges.unionByName(parcels)


def seasonal_range_relations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each species' pairs of breeding and non-breeding polygons by DE-9IM matrix, as a topology check."""
    ranges = Inputs(spark, data_dir).species_polygons()
    seasonal_ranges = (
        ranges.filter(F.col("seasonal") == season)
        for season in (BREEDING, NON_BREEDING)
    )
    relation_flags = {
        "disjoint": holds("matrix", DISJOINT),
        "interiors_meet": holds("matrix", INTERIORS_INTERSECT),
    }
    return joins.relation_counts(*seasonal_ranges, on=["id_no"]).withColumns(
        relation_flags
    )


def adjacent_parcels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pairs of parcels that touch without overlapping, with the length of their shared boundary."""
    shapes, parcels = distinct_shapes(Inputs(spark, data_dir).parcels(), "parcel_id")
    touching = joins.spatial_join(
        shapes.toDF("a", "geom"), shapes.toDF("b", "geom"), "touches", where="a < b"
    )
    borders = touching.select(
        "a",
        "b",
        geo.length(geo.intersection("left_geom", "right_geom")).alias("border_deg"),
    )
    return _expand_to_duplicate_parcels(borders, parcels).selectExpr(
        "least(a_parcel, b_parcel) AS parcel_a",
        "greatest(a_parcel, b_parcel) AS parcel_b",
        "a_site = b_site AS same_site",
        "border_deg",
    )


def overlapping_parcels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the intersection, union, difference and symmetric difference of each partly overlapping parcel pair."""
    shapes, parcels = distinct_shapes(Inputs(spark, data_dir).parcels(), "parcel_id")
    max_parcel_ids = parcels.groupBy("shape_id").agg(F.max("parcel_id").alias("b_last"))
    # Difference is not commutative, so also join two geometries in reverse order if any of their duplicates need it.
    right_shapes = shapes.join(max_parcel_ids, "shape_id").withColumnRenamed(
        "shape_id", "b"
    )
    overlays = joins.overlay_join(
        shapes.toDF("a", "geom"),
        right_shapes,
        predicate="overlaps",
        where="a != b AND a < b_last",
    )
    polygonal_geom = F.coalesce(
        geo.of_dimension("geom", 2), geo.from_wkt(F.lit("POLYGON EMPTY"))
    )
    overlay_areas = with_costly(overlays, "geom", polygonal_geom).withColumn(
        "area_deg2", zero_below(geo.area("geom"), MIN_AREA_DEG2)
    )
    return (
        _expand_to_duplicate_parcels(overlay_areas, parcels)
        .filter("a_parcel < b_parcel")
        .selectExpr(
            "a_parcel AS parcel_a",
            "b_parcel AS parcel_b",
            "operation",
            "area_deg2",
            "geom",
        )
    )


def boundary_edit_relations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each parcel's latest geometry with the snapshot, returning their relation and the area gained and lost.

    A new geometry that is disjoint from the old one is more often a data-entry error than an intended change, so review
    these before merging a change feed. Also review rows whose ``status`` is not ``compared``, where the new geometry,
    the old one or both are unusable. Their relation is null, and an unusable geometry is treated as empty.
    """
    inputs = Inputs(spark, data_dir)
    latest_upserts = get_latest_edits(inputs.table("area_changes")).filter(
        "change_kind = 'upsert'"
    )
    snapshot = inputs.table("protected_areas").selectExpr("parcel_id", "geom AS old")
    polygon_columns = geo.ground("geom").alias("new"), geo.ground("old").alias("old")
    edits = materialise(
        latest_upserts.join(snapshot, "parcel_id").select(
            "parcel_id", "change_id", *polygon_columns
        )
    )
    join_sides = (
        edits.selectExpr("parcel_id", f"{side} AS geom").dropna()
        for side in ("new", "old")
    )
    relation = first_matching_relation(
        "matrix", *_POLYGON_RELATIONS, otherwise="overlaps"
    ).alias("relation")
    edit_relations = joins.relate_join(*join_sides, ["parcel_id"], "*********").select(
        "parcel_id", relation
    )
    status = """CASE WHEN new IS NULL AND old IS NULL THEN 'both_unusable' WHEN new IS NULL THEN 'new_unusable'
                     WHEN old IS NULL THEN 'old_unusable' ELSE 'compared' END AS status"""
    return edits.join(edit_relations, "parcel_id", "left").select(
        "parcel_id",
        "change_id",
        F.expr(status),
        "relation",
        F.coalesce(geo.sphere_km2(polygon_difference("new", "old")), F.lit(0.0)).alias(
            "gained_km2"
        ),
        F.coalesce(geo.sphere_km2(polygon_difference("old", "new")), F.lit(0.0)).alias(
            "lost_km2"
        ),
    )


def lines_crossing_parcels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lines that cross, lie within or touch each parcel, with their length inside it."""
    inputs = Inputs(spark, data_dir)
    lines = line_layer(inputs.table("line_features").select("line_id", "kind", "geom"))
    relation = first_matching_relation(
        "matrix", "touches", "within", otherwise="crosses"
    )
    inside_length = zero_below(
        geo.length(geo.intersection("left_geom", "right_geom")), MIN_LENGTH_DEG
    )
    return joins.spatial_join(lines, inputs.parcels()).select(
        "line_id",
        "parcel_id",
        "kind",
        "wdpa_id",
        relation.alias("relation"),
        inside_length.alias("inside_deg"),
    )


def road_river_crossings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the points where roads intersect rivers. Overlapping segments do not count as crossings."""
    inputs = Inputs(spark, data_dir)
    (road_shapes, roads), (river_shapes, rivers) = run_concurrently(
        spark,
        *(
            partial(distinct_shapes, inputs.lines(kind), "line_id")
            for kind in ("road", "river")
        ),
    )
    points = F.sort_array(
        geo.vertices(geo.of_dimension(geo.intersection("left_geom", "right_geom"), 0))
    )
    return (
        joins.candidate_pairs(
            road_shapes.toDF("road", "geom"), river_shapes.toDF("river", "geom")
        )
        .select("road", "river", F.posexplode(points).alias("position", "point"))
        .join(roads.selectExpr("shape_id AS road", "line_id AS road_id"), "road")
        .join(rivers.selectExpr("shape_id AS river", "line_id AS river_id"), "river")
        .selectExpr(
            "road_id",
            "river_id",
            "position + 1 AS crossing_no",
            "point.x AS lon",
            "point.y AS lat",
        )
    )


def _with_area(pieces: DataFrame) -> DataFrame:
    return with_costly(pieces, "area_deg2", geo.area("geom")).filter(
        F.col("area_deg2") >= MIN_AREA_DEG2
    )


def _expand_to_duplicate_parcels(pairs: DataFrame, parcels: DataFrame) -> DataFrame:
    """Expand pairs of deduplicated geometries ``a`` and ``b`` to all pairs of parcels with those geometries."""
    for side in "ab":
        select_exprs = (
            f"shape_id AS {side}",
            f"parcel_id AS {side}_parcel",
            f"wdpa_id AS {side}_site",
        )
        pairs = pairs.join(parcels.selectExpr(*select_exprs), side)
    return pairs
