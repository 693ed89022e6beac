"""Grid-based DBSCAN clustering that avoids enumerating point pairs in dense regions (Gan and Tao 2015)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wildgrid.functions import boxes
from wildgrid.functions import geometry as geo
from wildgrid.operators.graph import connected_components
from wildgrid.operators.joins import envelope_join
from wildgrid.operators.rows import prefix_columns, with_costly
from wildgrid.sources.scratch import materialise

_MAX_POINTS_PER_MULTIPOINT = 2048


def density_clusters(
    points: DataFrame, point_id: str, key: str, radius: float, min_points: int
) -> DataFrame:
    """Run DBSCAN within each key, assigning every point a ``role`` (core, border or noise) and a ``cluster_id``.

    A core point has at least ``min_points`` within ``radius``, including itself. Connected core points form a cluster,
    identified by its minimum core id. A border point takes the minimum cluster id among its neighbouring core points.

    Points in the same grid cell, whose side is half the radius, are all neighbours. Points in a dense cell are
    therefore core without a search, only the few locations in each sparse cell need a neighbour search, and clusters
    are linked at the cell level.
    """
    location_columns = [key, "lon", "lat"]
    cell_columns = [key, "square_x", "square_y"]
    points = materialise(points.select(point_id, *location_columns))
    locations = (
        points.groupBy(*location_columns)
        .agg(F.count("*").alias("weight"), F.min(point_id).alias("first_id"))
        .selectExpr(
            "*",
            f"floor(lon / {radius / 2}D) AS square_x",
            f"floor(lat / {radius / 2}D) AS square_y",
        )
    )
    cell_counts = locations.groupBy(*cell_columns).agg(
        F.sum("weight").alias("in_square"), F.count("*").alias("places_in_square")
    )
    locations = materialise(locations.join(cell_counts, cell_columns))

    sparse_locations = locations.filter(F.col("in_square") < min_points)
    neighbours = materialise(
        _find_sparse_neighbours(sparse_locations, locations, key, radius)
    )
    neighbour_counts = neighbours.groupBy("first_id").agg(
        F.sum("near_weight").alias("nearby")
    )
    core_locations = locations.join(neighbour_counts, "first_id", "left").filter(
        F.coalesce("nearby", "in_square") >= min_points
    )
    core_groups = materialise(_group_core_points(core_locations, cell_columns))

    components = connected_components(_link_core_groups(core_groups, key, radius))
    core_clusters = materialise(
        core_groups.join(components, "node", "left").selectExpr(
            "explode(first_ids) AS first_id", "coalesce(component, node) AS cluster_id"
        )
    )
    border_clusters = (
        neighbours.join(
            core_clusters.toDF("near_first_id", "near_cluster"), "near_first_id"
        )
        .groupBy("first_id")
        .agg(F.min("near_cluster").alias("near_cluster"))
    )
    roles = (
        locations.join(core_clusters, "first_id", "left")
        .join(border_clusters, "first_id", "left")
        .selectExpr(
            *location_columns,
            "CASE WHEN cluster_id IS NOT NULL THEN 'core' WHEN near_cluster IS NOT NULL THEN 'border' ELSE 'noise' END"
            " AS role",
            "coalesce(cluster_id, near_cluster) AS cluster_id",
        )
    )
    return points.join(roles, location_columns).select(
        point_id, key, "role", "cluster_id"
    )


def _find_sparse_neighbours(
    sparse_locations: DataFrame, locations: DataFrame, key: str, radius: float
) -> DataFrame:
    """Pair each location in a sparse cell with every location within ``radius``.

    Join fan-out is limited because any location has a bounded number of neighbours in sparse cells.
    """
    point_box = boxes.from_point("lon", "lat").alias("box")
    search_boxes = sparse_locations.select(
        key, "first_id", "lon", "lat", point_box
    ).withColumn("box", boxes.expand("box", radius * 1.001))
    candidates = prefix_columns(
        locations.select(key, "first_id", "lon", "lat", "weight", point_box),
        "near_",
        [key, "box"],
    )
    return (
        envelope_join(search_boxes, candidates, size=4 * radius, on=[key], grids=1)
        .filter(f"hypot(lon - near_lon, lat - near_lat) <= {radius}D")
        .select("first_id", "near_first_id", "near_weight")
    )


def _group_core_points(core_locations: DataFrame, cell_columns: list[str]) -> DataFrame:
    """Group each cell's core locations into multipoints of bounded size, using the minimum id as the ``node`` id."""
    bucket = F.expr(
        f"pmod(xxhash64(first_id), 1 + places_in_square DIV {_MAX_POINTS_PER_MULTIPOINT}) AS pack"
    )
    return (
        core_locations.withColumn("box", boxes.from_point("lon", "lat"))
        .groupBy(*cell_columns, bucket)
        .agg(
            F.min("first_id").alias("node"),
            F.collect_list("first_id").alias("first_ids"),
            geo.multi(F.collect_list(geo.point("lon", "lat"))).alias("geom"),
            boxes.envelope_agg("box").alias("box"),
        )
    )


def _link_core_groups(core_groups: DataFrame, key: str, radius: float) -> DataFrame:
    left = core_groups.select(
        key,
        F.col("node").alias("a"),
        "geom",
        boxes.expand("box", radius * 1.001).alias("box"),
    )
    right = core_groups.select(key, F.col("node").alias("b"), "geom", "box")
    pairs = envelope_join(left, right, size=4 * radius, on=[key], grids=1).filter(
        "a < b"
    )
    return with_costly(pairs, "apart", geo.distance("left_geom", "right_geom")).filter(
        F.col("apart") <= radius
    )
