"""Spatial joins, each run as one equi-join on grid tiles (see ``tiling``) with complex polygons replaced by ``views``.

Apart from the join keys in ``on``, the two sides must have distinct column names. Their ``geom`` and ``box`` columns
are prefixed with ``left_`` and ``right_`` in the output. ``size`` is the side length of the coarsest tiles and affects
only performance.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wildgrid.functions import boxes, relations
from wildgrid.functions import geometry as geo
from wildgrid.operators.grid import CELL_COLUMNS
from wildgrid.operators.rows import with_box, with_costly, with_geometry
from wildgrid.operators.tiling import GRID_LEVELS, join_tiled, assign_tiles
from wildgrid.operators.views import (
    deduplicate_view_pairs,
    views_for_points,
    views_for_shapes,
    with_de9im_matrix,
)

_PAIR_GEOMETRY_COLUMNS = ("left_geom", "right_geom", "left_partial", "right_partial")
_MAX_BROADCAST_POINTS = 500_000

OVERLAYS = {
    "intersection": geo.intersection,
    "union": geo.union,
    "difference": geo.difference,
    "symmetric_difference": geo.symmetric_difference,
}


def envelope_join(
    left: DataFrame,
    right: DataFrame,
    size: float = 1.0,
    on: Sequence[str] = (),
    grids: int = GRID_LEVELS,
) -> DataFrame:
    """Return each pair of rows whose ``box`` columns intersect, once. One grid level suits boxes of similar size."""
    return join_tiled(
        assign_tiles(left, "left", size, grids),
        assign_tiles(right, "right", size, grids),
        size,
        on,
    )


def cell_join(
    left: DataFrame, right: DataFrame, size: float = 1.0, on: Sequence[str] = ()
) -> DataFrame:
    """Join like ``envelope_join`` for pieces clipped to the same grid of ``size``, matching only within each cell."""
    in_own_cell = (
        "shiftright(_x, 2 * _grid) <= cell_x AND shiftright(_y, 2 * _grid) <= cell_y"
    )
    tiled_sides = (
        assign_tiles(df, side, size, keep=in_own_cell)
        for df, side in ((left, "left"), (right, "right"))
    )
    return join_tiled(*tiled_sides, size, [*on, *CELL_COLUMNS])


def candidate_pairs(
    left: DataFrame,
    right: DataFrame,
    size: float = 1.0,
    on: Sequence[str] = (),
    reach: float = 0.0,
) -> DataFrame:
    """Return each pair of rows whose bounding boxes are within ``reach`` of each other, once.

    ``left_geom`` and ``right_geom`` may be views, as flagged by ``left_partial`` and ``right_partial``. A view matches
    the full geometry wherever the other geometry could be within ``reach``, so intersections, distances up to
    ``reach`` and spatial relations are exact. Pairs whose boxes overlap by more than a tile are rare, and are joined
    as full geometries on a much coarser grid.
    """
    tiled_sides = (
        _tiled_views(layer, side, size, reach)
        for layer, side in ((left, "left"), (right, "right"))
    )
    return deduplicate_view_pairs(
        join_tiled(*tiled_sides, _tile_size(size), [*on, "_vast"]), size
    )


def estimate_right_side_bytes(layer: DataFrame, size: float) -> int:
    """Estimate a layer's size in bytes as the right side of ``candidate_pairs``, including all replicated views."""
    return (
        _tiled_views(layer, "right", size, 0.0)
        .agg(F.sum(F.octet_length("right_geom") + 128))
        .first()[0]
        or 0
    )


def intersecting_pairs(
    left: DataFrame, right: DataFrame, size: float = 1.0
) -> DataFrame:
    """Return the candidate pairs that intersect. Cheaper than ``spatial_join``, as no DE-9IM matrix is computed."""
    pairs = with_costly(
        candidate_pairs(left, right, size),
        "_meet",
        geo.intersects("left_geom", "right_geom"),
    )
    return pairs.filter("_meet").drop("_meet")


def spatial_join(
    left: DataFrame,
    right: DataFrame,
    predicate: str = "intersects",
    size: float = 1.0,
    on: Sequence[str] = (),
    where: Column | str = "true",
) -> DataFrame:
    """Return the candidate pairs that satisfy ``where`` and the spatial ``predicate``, with their DE-9IM ``matrix``."""
    if predicate == "disjoint":
        raise ValueError(
            "a grid cannot find disjoint pairs; use relate_join with a key"
        )
    matches_predicate = relations.holds("matrix", predicate) & relations.holds(
        "matrix", "intersects"
    )
    return with_de9im_matrix(
        candidate_pairs(left, right, size, on).filter(where)
    ).filter(matches_predicate)


def distance_join(
    left: DataFrame,
    right: DataFrame,
    max_distance: float,
    size: float = 1.0,
    where: Column | str = "true",
) -> DataFrame:
    """Return the pairs that satisfy ``where`` and are within ``max_distance``, with their planar ``distance``."""
    pairs = candidate_pairs(
        left, right, max(size, 4 * max_distance), reach=max_distance
    ).filter(where)
    pairs_with_distance = with_costly(
        pairs, "distance", geo.distance("left_geom", "right_geom")
    )
    return pairs_with_distance.filter(F.col("distance") <= max_distance).drop(
        *_PAIR_GEOMETRY_COLUMNS
    )


def intersection_join(
    left: DataFrame, right: DataFrame, size: float = 1.0
) -> DataFrame:
    """Return a layer with the polygonal intersection of each pair of polygons, dropping pairs that only touch."""
    pairs = candidate_pairs(left, right, size)
    return with_geometry(pairs, geo.shared_ground("left_geom", "right_geom")).drop(
        *_PAIR_GEOMETRY_COLUMNS
    )


def overlay_join(
    left: DataFrame,
    right: DataFrame,
    operations: Sequence[str] = tuple(OVERLAYS),
    predicate: str = "intersects",
    size: float = 1.0,
    where: Column | str = "true",
) -> DataFrame:
    """Return one row per matching pair and overlay ``operation``, with the result as ``geom``.

    Views are not used here because unions and differences need the full geometries.
    """
    overlay_structs = [
        F.struct(F.lit(name).alias("operation"), _overlay(name).alias("geom"))
        for name in operations
    ]
    pairs = envelope_join(with_box(left), with_box(right), size).filter(where)
    return (
        with_costly(pairs, "matrix", geo.relate("left_geom", "right_geom"))
        .filter(relations.holds("matrix", predicate))
        .select("*", F.inline(F.array(*overlay_structs)))
        .drop(*_PAIR_GEOMETRY_COLUMNS, "left_box", "right_box", "matrix")
    )


def point_join(
    polygons: DataFrame, points: DataFrame, size: float = 1.0, on: Sequence[str] = ()
) -> DataFrame:
    """Join each polygon to the ``lon``/``lat`` points it covers; ``on_boundary`` flags points that lie on a ring."""
    return join_points_to_tiles(tile_for_point_join(polygons, size), points, size, on)


def tile_for_point_join(polygons: DataFrame, size: float = 1.0) -> DataFrame:
    """Tile the polygon side of ``point_join``. The result can be persisted and reused across batches of points."""
    return assign_tiles(views_for_points(polygons, size), "left", size)


def join_points_to_tiles(
    tiles: DataFrame, points: DataFrame, size: float = 1.0, on: Sequence[str] = ()
) -> DataFrame:
    """Run ``point_join`` on polygons already tiled by ``tile_for_point_join`` with the same ``size``."""
    return (
        join_tiled(
            tiles,
            assign_tiles(
                points.withColumn("box", boxes.from_point("lon", "lat")), "right", size
            ),
            size,
            on,
        )
        .filter(~F.col("partial") | boxes.min_corner_in("right_box", "left_box"))
        .transform(with_costly, "_location", geo.locate("left_geom", "lon", "lat"))
        .filter(F.col("_location") != geo.EXTERIOR)
        .withColumn("on_boundary", F.col("_location") == geo.BOUNDARY)
        .drop("left_geom", "left_box", "right_box", "partial", "_location")
    )


def prune_tiles_to_points(
    tiles: DataFrame, points: DataFrame, size: float = 1.0
) -> DataFrame:
    """Filter prepared tiles to those containing a point, so that the other tiles are never shuffled.

    Triggers a count of ``points``, and returns the tiles unchanged if there are too many points to broadcast.
    """
    point_tiles = (
        assign_tiles(
            points.select(boxes.from_point("lon", "lat").alias("box")), "right", size
        )
        .select("_tile")
        .distinct()
    )
    return (
        tiles.join(F.broadcast(point_tiles), "_tile", "left_semi")
        if points.count() <= _MAX_BROADCAST_POINTS
        else tiles
    )


def relate_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], pattern: str
) -> DataFrame:
    """Join on keys and keep the pairs that match a named relation or DE-9IM pattern, including disjoint ones.

    Every pair with equal keys is tested, so this suits keys with few geometries each. To count the pairs in large
    groups, use ``relation_counts``.
    """
    pairs = left.withColumnRenamed("geom", "left_geom").join(
        right.withColumnRenamed("geom", "right_geom"), list(on)
    )
    return with_costly(pairs, "matrix", geo.relate("left_geom", "right_geom")).filter(
        relations.holds("matrix", pattern)
    )


def relation_counts(
    left: DataFrame, right: DataFrame, on: Sequence[str], size: float = 1.0
) -> DataFrame:
    """Count polygon ``pairs`` per join key and DE-9IM ``matrix``.

    Geometries are deduplicated first and only intersecting pairs are generated. The disjoint count is derived by
    subtracting those pairs from the size of each key's Cartesian product.
    """
    left_geom_counts = left.groupBy(*on, "geom").agg(F.count("*").alias("_left"))
    right_geom_counts = right.groupBy(*on, "geom").agg(F.count("*").alias("_right"))
    disjoint_matrix_sql = "'FF2FF1212' AS matrix"
    intersecting_counts = spatial_join(
        left_geom_counts, right_geom_counts, size=size, on=on
    ).selectExpr(
        *on,
        f"inline(array(struct(matrix, _left * _right AS pairs), struct({disjoint_matrix_sql}, -_left * _right AS pairs)))",
    )
    total_counts = (
        left_geom_counts.groupBy(*on)
        .agg(F.sum("_left").alias("_left"))
        .join(
            right_geom_counts.groupBy(*on).agg(F.sum("_right").alias("_right")),
            list(on),
        )
        .selectExpr(*on, disjoint_matrix_sql, "_left * _right AS pairs")
    )
    return (
        intersecting_counts.unionByName(total_counts)
        .groupBy(*on, "matrix")
        .agg(F.sum("pairs").alias("pairs"))
        .filter("pairs > 0")
    )


def _tiled_views(layer: DataFrame, side: str, size: float, reach: float) -> DataFrame:
    return assign_tiles(
        views_for_shapes(layer, side, size, reach), side, _tile_size(size)
    )


def _tile_size(size: float) -> str:
    return f"IF(_vast, {64 * size}D, {size}D)"


def _overlay(operation: str) -> Column:
    if operation not in OVERLAYS:
        raise ValueError(
            f"unknown overlay {operation!r}; use one of {', '.join(OVERLAYS)}"
        )
    return OVERLAYS[operation]("left_geom", "right_geom")
