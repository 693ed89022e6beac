"""Geometry aggregations by group: unions, intersections, convex hulls, and geometries assembled from parts."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wildgrid.functions import geometry as geo
from wildgrid.operators.grid import CELL_COLUMNS, coarsen_cells, dissolve_cells
from wildgrid.operators.rows import with_box
from wildgrid.sources.scratch import materialise

_BLOCK_CELLS = 8

_GEOMETRY_BUILDERS = {
    "linestring": geo.linestring,
    "polygon": geo.polygon,
    "multi": geo.multi,
}


def dissolve(
    layer: DataFrame, keys: Sequence[str], cell_size: float = 1.0
) -> DataFrame:
    """Union each key's polygons into one geometry, with the number of input polygons in ``shapes``.

    Nearby polygons are unioned first, by cell and then by block, which distributes a large group across the cluster
    and removes its interior edges early. Nothing is clipped, so the result has no seams. If one row per key is not
    required, ``grid.dissolve_cells`` is cheaper and its row size does not grow with the group.
    """
    by_cell = (
        with_box(layer)
        .groupBy(
            *keys,
            F.expr(f"floor(box.xmin / {cell_size}D) AS cell_x"),
            F.expr(f"floor(box.ymin / {cell_size}D) AS cell_y"),
        )
        .agg(geo.union_agg("geom").alias("geom"), F.count("*").alias("shapes"))
    )
    return merge_cell_pieces(by_cell, keys, ["shapes"])


def merge_cell_pieces(
    pieces: DataFrame, keys: Sequence[str], sum_columns: Sequence[str] = ()
) -> DataFrame:
    """Union each key's cell pieces into one geometry and sum ``sum_columns``, pre-aggregating by blocks of cells."""
    aggregates = [
        geo.union_agg("geom").alias("geom"),
        *(F.sum(name).alias(name) for name in sum_columns),
    ]
    return (
        coarsen_cells(pieces, _BLOCK_CELLS)
        .groupBy(*keys, *CELL_COLUMNS)
        .agg(*aggregates)
        .groupBy(*keys)
        .agg(*aggregates)
    )


def group_intersection(
    layer: DataFrame,
    keys: Sequence[str],
    member_column: str,
    least_members: int = 1,
    cell_size: float = 1.0,
) -> DataFrame:
    """Intersect all members of each non-null key, where a member is the union of rows with the same ``member_column``.

    Returns the number of ``members``, the intersection as ``geom`` (null if empty) and ``any_area``, the planar area of
    the members' union. Intersections are computed per cell, and only the intersection is merged across cells.
    """
    member_cells = materialise(dissolve_cells(layer, [*keys, member_column], cell_size))
    member_counts = member_cells.groupBy(*keys).agg(
        F.count_distinct(F.struct(member_column)).alias("members")
    )
    cells = member_cells.groupBy(*keys, *CELL_COLUMNS).agg(
        F.count("*").alias("_present"),
        F.when(
            F.count("*") >= least_members,
            geo.of_dimension(geo.intersection_agg("geom"), 2),
        ).alias("geom"),
        geo.area(geo.union_agg("geom")).alias("any_area"),
    )
    eligible_groups = member_counts.filter(F.col("members") >= least_members)
    intersections = cells.join(eligible_groups, list(keys)).withColumn(
        "geom", F.expr("IF(_present = members, geom, NULL)")
    )
    return merge_cell_pieces(intersections, [*keys, "members"], ["any_area"])


def group_convex_hull(
    layer: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return the convex hull of each key's geometries. Map tasks shuffle only their partial hulls."""
    return layer.groupBy(*keys).agg(geo.hull_agg("geom").alias("geom"), *aggregates)


def assemble_geometries(
    parts: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    geometry_type: str,
    *aggregates: Column,
) -> DataFrame:
    """Build one geometry per key from the parts in ``geom``, sorted by ``order_by``.

    A ``linestring`` is built from points or lines, a ``polygon`` from its rings, and a ``multi`` geometry or collection
    from single geometries. Each group is collected in one task, because the result is a single value with all parts.
    """
    if geometry_type not in _GEOMETRY_BUILDERS:
        raise ValueError(
            f"cannot assemble a {geometry_type!r}; use one of {', '.join(_GEOMETRY_BUILDERS)}"
        )
    sorted_parts = F.sort_array(F.collect_list(F.struct(*order_by, "geom")))["geom"]
    return parts.groupBy(*keys).agg(
        _GEOMETRY_BUILDERS[geometry_type](sorted_parts).alias("geom"), *aggregates
    )
