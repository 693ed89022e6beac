"""Nearest-neighbour join with no maximum search distance."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wildgrid.functions import boxes
from wildgrid.functions import geometry as geo
from wildgrid.operators.grid import grid_pieces
from wildgrid.operators.joins import envelope_join
from wildgrid.operators.overlay import explode_polygons
from wildgrid.operators.rows import prefix_columns, with_costly
from wildgrid.sources.scratch import materialise, run_concurrently

# Tile sizes in degrees, starting from a single global tile. At the finest level, polygon pieces replace polygon tiles.
_TILE_SIZES = (512, 32, 4, 1, 1 / 4, 1 / 16, 1 / 64)
_FINEST_LEVEL = len(_TILE_SIZES) - 1
_ROUNDING_TOLERANCE = 1e-9
_INITIAL_SEARCH_RADIUS = 1 / 32


def nearest_join(
    points: DataFrame, polygons: DataFrame, on: Sequence[str] = (), tie: float = 0.0
) -> DataFrame:
    """Join each distinct ``lon``, ``lat`` and key to that key's polygons within ``tie`` of the minimum ``distance``.

    An initial join resolves the points that have a polygon within a small search radius. For the rest, both sides are
    aggregated into a tile pyramid and tile pairs are refined level by level. A polygon tile is pruned for a point tile
    once its bounding box is farther from all of those points than some known vertex is. Each point is therefore
    compared with only a few tiles per level and a few polygons, however distant the nearest one is.

    A polygon may appear more than once per point. All coordinates must be within valid longitude and latitude bounds.
    """
    point_keys = [*on, "lon", "lat"]
    distinct_points, pieces = run_concurrently(
        points.sparkSession,
        lambda: materialise(points.select(*point_keys).distinct()),
        lambda: materialise(_split_polygons_with_ids(polygons)),
    )
    search_boxes = pieces.drop("node", "x", "y").withColumn(
        "box", boxes.expand("box", _INITIAL_SEARCH_RADIUS + tie + _ROUNDING_TOLERANCE)
    )
    nearby_pairs = envelope_join(
        search_boxes,
        distinct_points.withColumn("box", boxes.from_point("lon", "lat")),
        on=on,
    )
    nearby_pairs = nearby_pairs.withColumnRenamed("left_geom", "geom").drop(
        "left_box", "right_box"
    )
    nearby_matches, piece_tiles = run_concurrently(
        points.sparkSession,
        lambda: materialise(
            _keep_nearest(nearby_pairs, point_keys, tie).filter(
                F.col("distance") <= _INITIAL_SEARCH_RADIUS
            )
        ),
        lambda: materialise(_build_tile_pyramid(pieces, on, _FINEST_LEVEL - 1)),
    )

    unmatched_points = distinct_points.join(
        nearby_matches, point_keys, "left_anti"
    ).select(*point_keys)
    point_boxes = unmatched_points.toDF(*on, "x", "y").withColumn(
        "box", boxes.from_point("x", "y")
    )
    point_tiles = materialise(_build_tile_pyramid(point_boxes, on, _FINEST_LEVEL))
    leaves = pieces.select(
        *on,
        F.lit(_FINEST_LEVEL).alias("level"),
        "node",
        _tile(_FINEST_LEVEL - 1).alias("parent"),
        "box",
        "x",
        "y",
    )
    distant_pairs = (
        _nearest_candidates(point_tiles, piece_tiles.unionByName(leaves), on, tie)
        .join(
            pieces.drop("box", "x", "y").withColumnRenamed("node", "to_node"),
            [*on, "to_node"],
        )
        .join(
            unmatched_points.withColumn(
                "from_node", _tile(_FINEST_LEVEL, "lon", "lat")
            ),
            [*on, "from_node"],
        )
    )
    return nearby_matches.unionByName(
        _keep_nearest(distant_pairs.drop("from_node", "to_node"), point_keys, tie)
    )


def _keep_nearest(pairs: DataFrame, point_keys: Sequence[str], tie: float) -> DataFrame:
    return (
        pairs.withColumn("_apart", geo.distance_to_point("geom", "lon", "lat"))
        .drop("geom")
        .withColumn("distance", F.min("_apart").over(Window.partitionBy(*point_keys)))
        .filter(F.col("_apart") <= F.col("distance") + tie)
        .drop("_apart")
    )


def _split_polygons_with_ids(polygons: DataFrame) -> DataFrame:
    """Split polygons into single-part pieces on a one-degree grid, each with an ID and one vertex as ``x``/``y``."""
    pieces = with_costly(
        explode_polygons(grid_pieces(polygons)), "_vertex", geo.vertices("geom")[0]
    )
    return pieces.selectExpr(
        "*", "_vertex.x", "_vertex.y", "monotonically_increasing_id() AS node"
    ).drop("_vertex")


def _tile(level: int, x: str = "x", y: str = "y") -> Column:
    size = _TILE_SIZES[level]
    return F.expr(
        f"shiftleft(floor(({x} + 256) / {size}D), 32) + floor(({y} + 256) / {size}D)"
    )


def _build_tile_pyramid(df: DataFrame, on: Sequence[str], depth: int) -> DataFrame:
    """Return the non-empty tiles at levels 1 to ``depth``, each with its rows' bounding box and one row's position."""
    levels = (
        F.struct(
            F.lit(level).alias("level"),
            _tile(level).alias("node"),
            _tile(level - 1).alias("parent"),
        )
        for level in range(1, depth + 1)
    )
    return (
        df.select(*on, "box", "x", "y", F.inline(F.array(*levels)))
        .groupBy(*on, "level", "node", "parent")
        .agg(
            boxes.envelope_agg("box").alias("box"),
            F.first("x").alias("x"),
            F.first("y").alias("y"),
        )
    )


def _nearest_candidates(
    point_tiles: DataFrame, piece_tiles: DataFrame, on: Sequence[str], tie: float
) -> DataFrame:
    """Pair each finest-level point tile (``from_node``) with its candidate nearest pieces (``to_node``)."""
    sources = prefix_columns(point_tiles.drop("x", "y"), "from_", on)
    targets = prefix_columns(piece_tiles, "to_", on)
    distance_bounds = [
        boxes.min_distance("from_box", "to_box").alias("at_least"),
        boxes.max_distance("from_box", "to_x", "to_y").alias("at_most"),
    ]
    # Including the parent lets the window reuse the join's partitioning, so pairs are pruned before any shuffle.
    distance_limit = F.min("at_most").over(
        Window.partitionBy(*on, "from_parent", "from_node")
    ) + (tie + _ROUNDING_TOLERANCE)
    pairs = None
    for level in range(1, _FINEST_LEVEL + 1):
        level_sources = sources.filter(f"from_level = {level}")
        level_targets = targets.filter(f"to_level = {level}")
        if pairs is None:
            child_pairs = level_sources.join(
                level_targets.withColumnRenamed("to_parent", "from_parent"),
                [*on, "from_parent"],
            )
        else:
            parent_pairs = pairs.toDF(*on, "from_parent", "to_parent")
            child_pairs = parent_pairs.join(level_targets, [*on, "to_parent"]).join(
                level_sources, [*on, "from_parent"]
            )
        pairs = (
            child_pairs.select(
                *on, "from_parent", "from_node", "to_node", *distance_bounds
            )
            .withColumn("limit", distance_limit)
            .filter("at_least <= limit")
            .select(*on, "from_node", "to_node")
        )
        # Truncate the lineage: adaptive query execution replans after every stage, which is slow for deep plans.
        if level % 2 == 0:
            pairs = materialise(pairs)
    return pairs
