"""Express a bounding-box intersection join as an equi-join on grid tiles.

There are three grid levels, each four times as fine as the previous one, and a pair of boxes is joined at the level
that suits the larger box. This keeps the number of comparisons proportional to the number of matches, and spreads a
dense area over many join keys. Remaining hot keys, such as many records at one location, are split by adaptive query
execution.

A pair is kept only in the tile containing the south-west corner of the boxes' intersection (the reference point method
of Dittrich and Seeger 2000), which removes duplicates without a second shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wildgrid.functions import boxes

GRID_LEVELS = 3

_MAX_REPLICATED_BYTES = 128 << 10


def assign_tiles(
    df: DataFrame,
    side: str,
    tile_size: float | str,
    num_levels: int = GRID_LEVELS,
    keep: str = "true",
) -> DataFrame:
    """Explode the left or right ``side`` of a join into one row per ``_tile`` key where its ``box`` may have a match.

    ``tile_size`` is the side length of the coarsest tiles, as a number or SQL expression. ``keep`` is a SQL predicate
    that can filter tiles by their level ``_grid`` (0 is the coarsest) and their column ``_x`` and row ``_y``.

    A box is the *host* at its own level and is replicated to the coarser levels. The join key includes a tag encoding
    both the level and the host side, so those replicas are never compared with each other. When both boxes belong to
    the same level, the left side is the host.

    Large boxes have the most matches, and matches add run time without adding to the shuffle bytes that Spark uses to
    detect skew. Large boxes are therefore moved off the coarsest level whenever they are cheap to replicate, which
    spreads their matches over sixteen keys.
    """
    if not 1 <= num_levels <= 4:
        raise ValueError(f"there can be one to four grids, not {num_levels}")

    def build_tags_sql(box_level: int) -> str:
        if side == "left":
            tags = [(level, "right") for level in range(box_level)] + [
                (box_level, "left")
            ]
        else:
            tags = [(level, "left") for level in range(box_level + 1)] + [
                (box_level, "right")
            ] * (box_level < num_levels - 1)
        return f"array({', '.join(str(2 * level + (host == 'left')) for level, host in tags)})"

    binary_sizes = (
        f"coalesce(octet_length(`{name}`), 0)"
        for name, dtype in df.dtypes
        if dtype == "binary"
    )
    row_bytes = " + ".join(["100", *binary_sizes])
    tags_sql = build_tags_sql(0)
    for level in range(1, num_levels):
        tile_span = f"greatest(box.xmax - box.xmin, box.ymax - box.ymin) * {4**level} / double({tile_size})"
        cheap_to_replicate = (
            f"pow({tile_span} + 1, 2) * ({row_bytes}) <= {_MAX_REPLICATED_BYTES}"
            if level == 1
            else "false"
        )
        tags_sql = f"IF({tile_span} <= 1 OR {cheap_to_replicate}, {build_tags_sql(level)}, {tags_sql})"
    x_range, y_range = (
        f"{_tile_index_sql(f'box.{axis}min', tile_size)}, {_tile_index_sql(f'box.{axis}max', tile_size)}"
        for axis in "xy"
    )
    output_columns = (
        f"{name} AS {side}_{name}" if name in ("geom", "box") else f"`{name}`"
        for name in df.columns
    )
    return (
        df.selectExpr("*", f"explode({tags_sql}) AS _place")
        .selectExpr("*", "shiftright(_place, 1) AS _grid")
        .selectExpr("*", f"explode(sequence({x_range})) AS _x")
        .selectExpr("*", f"explode(sequence({y_range})) AS _y")
        .filter(keep)
        .selectExpr(*output_columns, f"{_tile_key_sql('_x', '_y')} AS _tile")
    )


def join_tiled(
    left: DataFrame, right: DataFrame, tile_size: float | str, on: Sequence[str]
) -> DataFrame:
    """Join two tiled DataFrames on intersecting boxes and equal ``on`` keys, returning each pair once."""
    reference_tile = (
        _tile_index_sql(f"greatest(left_box.{bound}, right_box.{bound})", tile_size)
        for bound in ("xmin", "ymin")
    )
    return (
        left.join(right, ["_tile", *on])
        .selectExpr(
            "*", "int(_tile & 7) AS _place", "shiftright(int(_tile & 7), 1) AS _grid"
        )
        .filter(
            boxes.intersects("left_box", "right_box")
            & F.expr(f"_tile = {_tile_key_sql(*reference_tile)}")
        )
        .drop("_tile", "_place", "_grid")
    )


def _tile_index_sql(ordinate: str, tile_size: float | str) -> str:
    return f"floor({ordinate} / double({tile_size}) * shiftleft(1, 2 * _grid))"


def _tile_key_sql(x: str, y: str) -> str:
    """Pack the tile indices and the tag into one integer, which sorts and hashes much faster than a composite key."""
    return f"shiftleft({x}, 33) ^ shiftleft({y} & {2**30 - 1}, 3) ^ _place"
