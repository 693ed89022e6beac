"""Split large polygons into lightweight views for joins that need exact topology.

Clipping a polygon to a grid rounds the new vertices, which breaks exact predicates such as touches and equals. A *view*
is a part of the polygon that preserves all original edges in and around a *zone*, and is valid only for join candidates
that start in that zone. This distributes the candidates of a very large polygon across the cluster without pairing any
of them with its full geometry.

In the output, ``geom`` is the view and ``box`` is its zone. A small geometry is its own single view and is not marked
``partial``. Views of a long line are not partial either: the whole line is replicated, but only to the zones it passes
through rather than across its entire bounding box.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wildgrid.functions import boxes
from wildgrid.functions import geometry as geo
from wildgrid.operators.rows import with_box, with_costly

_MAX_VERTICES = 512
_BYTES_PER_VERTEX = 16
_MAX_TILES_ACROSS = 4


def views_for_points(layer: DataFrame, tile_size: float) -> DataFrame:
    """Split a layer into views for a join with points.

    Points have no extent, so zones need no margin and can be as small as the vertex density requires.
    """
    views = geo.views(
        "geom",
        max_vertices=_MAX_VERTICES,
        smallest_zone=tile_size / 64,
        largest_zone=_MAX_TILES_ACROSS * tile_size,
        margin=0,
        reach=0,
    )
    return _explode_views(with_box(layer), _is_large_geometry(tile_size), views)


def views_for_shapes(
    layer: DataFrame, side: str, tile_size: float, max_distance: float
) -> DataFrame:
    """Split a layer into views for a join with arbitrary geometries.

    Views serve candidates whose bounding-box overlap spans at most ``tile_size``. Larger overlaps use an extra row with
    the whole geometry, flagged ``_vast``. Each side's boxes are padded by half of ``max_distance``, plus an epsilon for
    rounding error.
    """
    padding = max_distance / 2 + 1e-12 * tile_size if max_distance else 0.0
    views = geo.views(
        "geom",
        max_vertices=_MAX_VERTICES,
        smallest_zone=2 * tile_size,
        largest_zone=_MAX_TILES_ACROSS * tile_size,
        margin=tile_size,
        reach=padding,
    )
    large_overlap_flags = F.when(
        boxes.max_side_length("box") > tile_size, F.lit([False, True])
    ).otherwise(F.lit([False]))
    return (
        with_box(layer)
        .withColumn("box", boxes.expand("box", padding))
        .select(
            "*",
            F.col("box").alias(f"_{side}_whole"),
            F.explode(large_overlap_flags).alias("_vast"),
        )
        .transform(
            _explode_views, ~F.col("_vast") & _is_large_geometry(tile_size), views
        )
        .withColumnRenamed("partial", f"{side}_partial")
    )


def deduplicate_view_pairs(pairs: DataFrame, tile_size: float) -> DataFrame:
    """Deduplicate joined ``views_for_shapes`` rows, keeping the one whose views are valid for each geometry pair."""
    is_canonical = F.col("_vast") == (boxes.max_side_length("_shared") > tile_size)
    for side in ("left", "right"):
        is_canonical &= boxes.min_corner_in("_shared", f"{side}_box") | (
            F.col(f"{side}_box") == F.col(f"_{side}_whole")
        )
    return (
        pairs.withColumn("_shared", boxes.shared("_left_whole", "_right_whole"))
        .filter(is_canonical)
        .drop(
            "_vast", "_shared", "_left_whole", "_right_whole", "left_box", "right_box"
        )
    )


def with_de9im_matrix(pairs: DataFrame) -> DataFrame:
    """Add the DE-9IM ``matrix`` of the full geometries to candidate pairs.

    A polygon with a partial view extends beyond the other geometry's bounding box, so both its interior and its
    boundary intersect that geometry's exterior. Those entries override the ones computed from the view.
    """
    corrected_matrix_sql = """concat(
        substr(matrix, 1, 2), IF(left_partial, '2', substr(matrix, 3, 1)),
        substr(matrix, 4, 2), IF(left_partial, '1', substr(matrix, 6, 1)),
        IF(right_partial, '212', substr(matrix, 7)))"""
    return with_costly(
        pairs, "matrix", geo.relate("left_geom", "right_geom")
    ).withColumn("matrix", F.expr(corrected_matrix_sql))


def _is_large_geometry(tile_size: float) -> Column:
    return (F.octet_length("geom") > _MAX_VERTICES * _BYTES_PER_VERTEX) | (
        boxes.max_side_length("box") > _MAX_TILES_ACROSS * tile_size
    )


def _explode_views(layer: DataFrame, needs_views: Column, views: Column) -> DataFrame:
    full_view = F.expr(
        "array(named_struct('zone', box, 'view', geom, 'partial', false))"
    )
    exploded = layer.select(
        "*", F.inline(F.when(needs_views, views).otherwise(full_view))
    )
    return exploded.drop("geom", "box").withColumnsRenamed(
        {"view": "geom", "zone": "box"}
    )
