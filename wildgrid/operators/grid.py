"""Operators that clip polygon layers to a square grid.

Clipping limits the work on each piece to one cell, regardless of geometry or group size, and provides an equi-join key.
Cell (x, y) spans (x * size, y * size) to ((x + 1) * size, (y + 1) * size).
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wildgrid.functions import boxes, crs, quadkeys
from wildgrid.functions import geometry as geo
from wildgrid.operators.rows import with_costly

CELL_COLUMNS = ("cell_x", "cell_y")

_MAX_BROADCAST_CELLS = 1 << 20


def grid_clip(layer: DataFrame, size: float = 1.0) -> DataFrame:
    """Clip a layer to the grid, returning one row per geometry and cell that overlap with non-zero area.

    ``geom`` is the clipped piece, or null if the cell is fully covered. Geometries are subdivided recursively, so each
    vertex is processed a logarithmic number of times, and fully covered blocks are expanded to cells without any
    geometry operations.
    """
    if not size > 0:
        raise ValueError(f"the cell size must be positive, not {size}")
    return (
        layer.withColumn("_block", F.explode(geo.cells("geom", size)))
        .withColumn("geom", F.col("_block.piece"))
        .withColumn("cell_x", F.expr("explode(sequence(_block.west, _block.east))"))
        .withColumn("cell_y", F.expr("explode(sequence(_block.south, _block.north))"))
        .drop("_block")
    )


def grid_cover(layer: DataFrame, size: float = 1.0) -> DataFrame:
    """Return the cells each geometry overlaps with non-zero area, replacing ``geom`` with a ``fully_covered`` flag."""
    return (
        grid_clip(layer, size)
        .withColumn("fully_covered", F.isnull("geom"))
        .drop("geom")
    )


def grid_pieces(layer: DataFrame, size: float = 1.0) -> DataFrame:
    """Clip like ``grid_clip``, but give fully covered cells their square as ``geom`` so the result is a valid layer."""
    return grid_clip(layer, size).withColumn(
        "geom", F.coalesce("geom", cell_square(size))
    )


def dissolve_cells(
    layer: DataFrame, keys: Sequence[str], size: float = 1.0
) -> DataFrame:
    """Union polygons into one row per key and cell, which limits each group to the extent of a cell."""
    return (
        grid_pieces(layer.select(*keys, "geom"), size)
        .groupBy(*keys, *CELL_COLUMNS)
        .agg(geo.union_agg("geom").alias("geom"))
    )


def prune_to_cells(
    large_index: DataFrame, small_index: DataFrame, size: float = 1.0
) -> DataFrame:
    """Filter a large index to the cells present in a small one, so that joining them shuffles only those rows.

    The cell list is broadcast when the grid is coarse enough that even a global list would be small.
    """
    cells = small_index.select(*CELL_COLUMNS).distinct()
    can_broadcast = 360 * 180 / size**2 <= _MAX_BROADCAST_CELLS
    return large_index.join(
        F.broadcast(cells) if can_broadcast else cells, list(CELL_COLUMNS), "left_semi"
    )


def coarsen_cells(pieces: DataFrame, factor: int) -> DataFrame:
    """Map cell coordinates to a grid that is ``factor`` times coarser."""
    return pieces.withColumns(
        {name: F.expr(f"int(floor({name} / {factor}))") for name in CELL_COLUMNS}
    )


def cell_square(size: float) -> Column:
    return geo.rectangle(boxes.from_cell(*CELL_COLUMNS, size))


def piece_area(piece: Column | str, target_crs: crs.Crs = crs.MOLLWEIDE) -> Column:
    """Return a piece's area in the target CRS: square metres for Mollweide, otherwise planar square degrees."""
    return (
        geo.projected_m2(piece)
        if crs.resolve_srid(target_crs) == crs.MOLLWEIDE
        else geo.area(piece)
    )


def cell_area(size: float = 1.0, target_crs: crs.Crs = crs.MOLLWEIDE) -> Column:
    """Return the area of a row's entire cell, computed from its four corners."""
    return piece_area(cell_square(size), target_crs)


def grid_index(
    layer: DataFrame, size: float = 1.0, target_crs: crs.Crs = crs.MOLLWEIDE
) -> DataFrame:
    """Build a layer's cell index: ``cell_x``, ``cell_y``, ``fully_covered``, ``cell_intersect`` and ``area``.

    Fully covered cells store no geometry and every row has a precomputed area, so most overlaps can be computed
    without geometry operations.
    """
    return _to_cell_index(grid_clip(layer, size), size, target_crs)


def index_pieces(
    pieces: DataFrame, size: float = 1.0, target_crs: crs.Crs = crs.MOLLWEIDE
) -> DataFrame:
    """Build the cell index for geometries already clipped to the grid, such as the output of ``dissolve_cells``."""
    partial_geom = F.when(~geo.fills_cell("geom", size), F.col("geom"))
    return _to_cell_index(with_costly(pieces, "geom", partial_geom), size, target_crs)


def bin_aggregate(points: DataFrame, size: float, *aggregates: Column) -> DataFrame:
    """Aggregate ``lon``/``lat`` points into square bins, adding each bin's bounds and geometry."""
    bin_box = boxes.from_cell("bin_x", "bin_y", size)
    return (
        points.groupBy(
            F.expr(f"int(floor(lon / {size}D)) AS bin_x"),
            F.expr(f"int(floor(lat / {size}D)) AS bin_y"),
        )
        .agg(*aggregates)
        .withColumns(
            {bound: bin_box[bound] for bound in boxes.BOUNDS}
            | {"geom": geo.rectangle(bin_box)}
        )
    )


def quadkey_tiles(df: DataFrame, quadkey_col: str = "quadkey") -> DataFrame:
    """Return the rows with a valid quadkey as a layer with ``zoom``, ``tile_x``, ``tile_y`` and ``box``."""
    return (
        df.filter(quadkeys.is_quadkey_sql(quadkey_col))
        .selectExpr(
            "*",
            f"length({quadkey_col}) AS zoom",
            f"{quadkeys.tile_column_sql(quadkey_col)} AS tile_x",
            f"{quadkeys.tile_row_sql(quadkey_col)} AS tile_y",
        )
        .transform(
            with_costly,
            "box",
            F.expr(quadkeys.tile_bounds_sql(quadkey_col, "tile_x", "tile_y")),
        )
        .withColumn("geom", geo.rectangle("box"))
    )


def _to_cell_index(clipped: DataFrame, size: float, target_crs: crs.Crs) -> DataFrame:
    area = F.when(F.isnull("geom"), cell_area(size, target_crs)).otherwise(
        piece_area("geom", target_crs)
    )
    columns = {
        "fully_covered": F.isnull("geom"),
        "cell_intersect": F.col("geom"),
        "area": area,
    }
    return clipped.withColumns(columns).drop("geom")
