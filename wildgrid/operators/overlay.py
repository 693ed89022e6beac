"""Overlay operations on grid-clipped layers, where each cell can be processed independently."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wildgrid.functions import geometry as geo
from wildgrid.operators.grid import CELL_COLUMNS, dissolve_cells
from wildgrid.operators.joins import envelope_join
from wildgrid.operators.rows import with_box, with_geometry
from wildgrid.sources.scratch import materialise, run_concurrently

# Layers dissolved without a grouping key use this finer grid to keep each union small.
FINE_CELLS_PER_DEGREE = 4
FINE_CELL = 1 / FINE_CELLS_PER_DEGREE


def explode_polygons(pieces: DataFrame) -> DataFrame:
    """Return one row per member polygon, with its ``box``. Scattered members have much tighter boxes than their union."""
    return with_box(
        pieces.drop(*CELL_COLUMNS).withColumn("geom", F.explode(geo.singles("geom")))
    )


def flatten(layer: DataFrame) -> DataFrame:
    """Dissolve an entire layer into one row per fine cell, so that overlapping areas are counted once."""
    return dissolve_cells(layer, [], FINE_CELL)


def intersect_pieces(
    left: DataFrame, right: DataFrame, on: Sequence[str] = (), where: str = "true"
) -> DataFrame:
    """Return the polygonal intersections of two clipped layers, without dissolving them. The grids may differ."""
    pairs = envelope_join(
        explode_polygons(left), explode_polygons(right), on=on
    ).filter(where)
    return with_geometry(pairs, geo.shared_ground("left_geom", "right_geom")).drop(
        "left_geom", "right_geom", "left_box", "right_box"
    )


def with_covered_parts(pieces: DataFrame, cover_layer: DataFrame) -> DataFrame:
    """Append to a clipped layer's pieces their intersections with ``cover_layer``, flagged as ``covered``.

    This lets a downstream overlay or aggregation process the total and covered areas in a single pass.
    """
    pieces, dissolved_cover = run_concurrently(
        pieces.sparkSession,
        lambda: materialise(pieces),
        lambda: materialise(flatten(cover_layer)),
    )
    covered_parts = intersect_pieces(pieces, dissolved_cover).withColumn(
        "covered", F.lit(True)
    )
    return (
        pieces.drop(*CELL_COLUMNS)
        .withColumn("covered", F.lit(False))
        .unionByName(covered_parts)
    )


def polygon_difference(geom_col: str, mask_col: str) -> Column:
    """Subtract ``mask_col`` from ``geom_col``, keeping only polygons. Null means empty in both inputs and result."""
    return F.when(F.isnull(mask_col), F.col(geom_col)).otherwise(
        geo.of_dimension(geo.difference(geom_col, mask_col), 2)
    )


def erase(pieces: DataFrame, mask: DataFrame) -> DataFrame:
    """Subtract a mask from each piece. The mask must use the same grid and have at most one row per cell."""
    pieces_with_mask = pieces.join(
        mask.select(*CELL_COLUMNS, F.col("geom").alias("_mask")),
        list(CELL_COLUMNS),
        "left",
    )
    return with_geometry(pieces_with_mask, polygon_difference("geom", "_mask")).drop(
        "_mask"
    )


def resolve_overlaps_by_rank(layer: DataFrame, rank_col: str) -> DataFrame:
    """Remove overlaps between ranks by assigning each overlapping area to the smallest rank value that covers it.

    Geometries are first dissolved per rank and fine cell, so each window partition has one row per rank regardless of
    how many geometries overlap.
    """
    preceding_ranks_window = (
        Window.partitionBy(*CELL_COLUMNS)
        .orderBy(rank_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    ranked = dissolve_cells(layer, [rank_col], FINE_CELL).withColumn(
        "_taken", geo.union_agg("geom").over(preceding_ranks_window)
    )
    return with_geometry(ranked, polygon_difference("geom", "_taken")).drop("_taken")
