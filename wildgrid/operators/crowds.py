"""Proximity graphs of geometries that avoid a quadratic number of edges in dense clusters.

Geometries within half the maximum distance of a common point are all within that distance of each other. When many
share such a point, it becomes a *hub* node that replaces their pairwise edges. Geometries are grouped by their
highest-degree hub (the ``crowd`` column), and a geometry with no hub forms a singleton group. Input rows have ``node``
and ``geom`` columns.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wildgrid.functions import boxes
from wildgrid.functions import geometry as geo
from wildgrid.operators.graph import connected_components
from wildgrid.operators.joins import distance_join
from wildgrid.operators.rows import with_box, with_costly
from wildgrid.sources.scratch import materialise

# A direct hop costs 2 so that it equals a path through a hub, which uses two edges of cost 1.
HOP_COST = 2

_MIN_SHAPES_PER_HUB = 8


def proximity_components(shapes: DataFrame, max_distance: float) -> DataFrame:
    """Label each ``node`` with its ``component``: the minimum node reachable in hops of at most ``max_distance``."""
    members, groups = _group_by_hubs(materialise(shapes), max_distance)
    join_sides = (
        groups.select(F.col("least").alias(endpoint), "geom") for endpoint in "ab"
    )
    components = connected_components(
        distance_join(*join_sides, max_distance, where="a < b")
    ).withColumnRenamed("node", "least")
    labelled = members.join(groups.drop("geom"), "crowd").join(
        components, "least", "left"
    )
    return labelled.select("node", F.coalesce("component", "least").alias("component"))


def build_hop_edges(shapes: DataFrame, max_distance: float) -> DataFrame:
    """Build edges (``a``, ``b``, ``cost``) over geometries and hubs, so each hop between geometries costs ``HOP_COST``.

    Two geometries get a direct edge only if they are within ``max_distance`` and share no hub. A geometry is compared
    with the members of another group only if it is within ``max_distance`` of that group's union.
    """
    members, groups = _group_by_hubs(materialise(shapes), max_distance)
    hub_edges = members.selectExpr(
        "node AS a", "explode(hubs) AS b", f"{HOP_COST // 2} AS cost"
    )
    source_nodes = members.selectExpr("node AS a", "crowd AS own_crowd", "geom")
    nearby_groups = materialise(
        distance_join(source_nodes, groups, max_distance, where="own_crowd < crowd")
    )
    singleton_edges = nearby_groups.filter("size = 1").selectExpr(
        "a", "least AS b", f"{HOP_COST} AS cost"
    )
    candidates = (
        nearby_groups.filter("size > 1")
        .join(
            members.selectExpr("node AS a", "hubs AS own_hubs", "geom AS own_geom"), "a"
        )
        .join(members, "crowd")
        .filter(~F.arrays_overlap("own_hubs", "hubs"))
    )
    distances = with_costly(candidates, "distance", geo.distance("own_geom", "geom"))
    member_edges = distances.filter(F.col("distance") <= max_distance).selectExpr(
        "a", "node AS b", f"{HOP_COST} AS cost"
    )
    return hub_edges.union(singleton_edges).union(member_edges)


def _group_by_hubs(
    shapes: DataFrame, max_distance: float
) -> tuple[DataFrame, DataFrame]:
    """Group geometries by their highest-degree hub.

    Returns the geometries with their ``hubs`` and group id (``crowd``), and one row per group with its union, ``size``
    and minimum node (``least``).
    """
    hub_candidates = materialise(_lattice_points(shapes, max_distance))
    hubs = materialise(
        hub_candidates.groupBy("hub")
        .count()
        .filter(F.col("count") >= _MIN_SHAPES_PER_HUB)
    )
    top_hub = F.max(F.struct("count", "hub")).hub.alias("crowd")
    node_hubs = (
        hub_candidates.join(hubs, "hub")
        .groupBy("node")
        .agg(F.collect_list("hub").alias("hubs"), top_hub)
    )
    singleton_defaults = {
        "hubs": F.coalesce("hubs", F.array()),
        "crowd": F.coalesce("crowd", "node"),
    }
    members = materialise(
        shapes.join(node_hubs, "node", "left").withColumns(singleton_defaults)
    )
    aggregates = (
        geo.union_agg("geom").alias("geom"),
        F.count("*").alias("size"),
        F.min("node").alias("least"),
    )
    return members, materialise(members.groupBy("crowd").agg(*aggregates))


def _lattice_points(shapes: DataFrame, max_distance: float) -> DataFrame:
    """Return the lattice points within half of ``max_distance`` of each geometry, as candidate hubs.

    Each lattice has four to eight points across the geometry's expanded bounding box. Step sizes are powers of two, so
    geometries of different sizes share lattice points.
    """
    radius = max_distance / 2 * (1 - 1e-9)
    lattice = with_box(shapes).withColumn("box", boxes.expand("box", radius))
    lattice = lattice.withColumn(
        "step", F.pow(2, F.floor(F.log2(boxes.max_side_length("box") / 4)))
    )
    for axis in "xy":
        indices = f"sequence(ceil(box.{axis}min / step), floor(box.{axis}max / step))"
        lattice = lattice.withColumn(axis, F.expr(f"explode({indices})")).withColumn(
            axis, F.col(axis) * F.col("step")
        )
    nearby_points = with_costly(
        lattice, "distance", geo.distance_to_point("geom", "x", "y")
    ).filter(F.col("distance") <= radius)
    return nearby_points.select("node", F.xxhash64("x", "y").alias("hub"))
