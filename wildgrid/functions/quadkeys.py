"""Web Mercator tiles and their quadkeys.

A quadkey has one digit per zoom level: 0 north-west, 1 north-east, 2 south-west, 3 south-east. The digits' low
bits encode the tile's column and their high bits its row, both counted from the map's north-west corner.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

MAX_ZOOM = 23
MAX_LATITUDE = 85.0511


def is_quadkey_sql(key: str) -> str:
    """Return a SQL predicate that checks whether a quadkey is well-formed. It never evaluates to null."""
    return f"coalesce(length({key}) BETWEEN 1 AND {MAX_ZOOM} AND translate({key}, '0123', '') = '', false)"


def tile_column_sql(key: str) -> str:
    return f"int(conv(translate({key}, '0123', '0101'), 2, 10))"


def tile_row_sql(key: str) -> str:
    return f"int(conv(translate({key}, '0123', '0011'), 2, 10))"


def tile_bounds_sql(
    key: str, tile_x: str | None = None, tile_y: str | None = None
) -> str:
    """Return a SQL expression for a tile's bounds in degrees, reusing its precomputed column and row if given."""
    tile_x, tile_y, tiles_per_axis = (
        tile_x or tile_column_sql(key),
        tile_y or tile_row_sql(key),
        f"shiftleft(1, length({key}))",
    )
    west, east = (
        f"({tile_x} + {offset}) * 360D / {tiles_per_axis} - 180" for offset in (0, 1)
    )
    north, south = (
        f"degrees(atan(sinh(pi() * (1 - ({tile_y} + {offset}) * 2D / {tiles_per_axis}))))"
        for offset in (0, 1)
    )
    return f"named_struct('xmin', {west}, 'ymin', {south}, 'xmax', {east}, 'ymax', {north})"


def quadkey_at(lon: str, lat: str, zoom: int) -> Column:
    """Return the quadkey of the tile containing a point, or null outside the Web Mercator latitude range.

    Tiles include their west and north edges. Indices are computed from the map's centre so that rounding cannot move
    a point across the equator or the prime meridian.
    """
    half_tiles = 2 ** (zoom - 1)
    tile_x = F.expr(
        f"least({half_tiles} + floor({lon} * {half_tiles} / 180), {2 * half_tiles - 1})"
    )
    tile_y = F.expr(
        f"{half_tiles} + floor(-atanh(sin(radians(greatest(-89, least({lat}, 89))))) * {half_tiles} / pi())"
    )
    interleaved = F.conv(F.bin(tile_x), 4, 10).cast("long") + 2 * F.conv(
        F.bin(tile_y), 4, 10
    ).cast("long")
    return F.when(
        tile_y.between(0, 2 * half_tiles - 1),
        F.lpad(F.conv(interleaved.cast("string"), 10, 4), zoom, "0"),
    )
