"""Connected components (patches) of mixed-zoom Web Mercator tiles, computed from tile coordinates.

Any two tiles are either nested or non-overlapping. When two tiles share an edge, the larger one is an ancestor of the
smaller one's same-zoom neighbour, so each tile needs only a few key lookups and no pairwise comparison.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wildgrid.operators.graph import connected_components
from wildgrid.operators.grid import quadkey_tiles
from wildgrid.sources.scratch import materialise

_NEIGHBOUR_OFFSETS_SQL = (
    "array(struct(1, 0), struct(-1, 0), struct(0, 1), struct(0, -1))"
)


def label_tile_patches(quadkeys: DataFrame) -> DataFrame:
    """Label each distinct ``quadkey`` that is not nested in another with the id of its connected ``patch``.

    ``tiles`` counts the input tiles it contains, including itself, and ``geom`` is the tile polygon. Summing
    ``outline_deg`` over a patch gives its perimeter. Tiles that touch only at a corner are not adjacent.
    """
    tiles = quadkey_tiles(quadkeys.select("quadkey").distinct())
    tiles = materialise(
        tiles.withColumn("node", F.expr(_tile_id_sql("zoom", "tile_x", "tile_y")))
    )
    zooms = [row.zoom for row in tiles.select("zoom").distinct().collect()]

    ancestors = _join_enclosing_tiles(
        tiles.select("node", "zoom", "tile_x", "tile_y"), tiles, zooms
    )
    root_ids = ancestors.groupBy("node").agg(F.min("found").alias("owner"))
    counts = root_ids.groupBy(F.col("owner").alias("node")).agg(
        F.count("*").alias("tiles")
    )
    root_tiles = materialise(tiles.join(counts, "node"))

    neighbours = (
        root_tiles.selectExpr("*", f"inline({_NEIGHBOUR_OFFSETS_SQL}) AS (dx, dy)")
        .withColumns({"tile_x": F.expr("tile_x + dx"), "tile_y": F.expr("tile_y + dy")})
        .filter(
            "least(tile_x, tile_y) >= 0 AND greatest(tile_x, tile_y) < shiftleft(1, zoom)"
        )
        .selectExpr(
            "node",
            "zoom",
            "tile_x",
            "tile_y",
            "IF(dx = 0, box.xmax - box.xmin, box.ymax - box.ymin) AS side",
        )
    )
    # Coarser tiles have lower ids, so this filter only drops the duplicate edge between same-zoom neighbours.
    edges = materialise(
        _join_enclosing_tiles(neighbours, root_tiles, zooms)
        .filter("found < node")
        .select("node", "found", "side")
    )
    components = connected_components(edges.selectExpr("node AS a", "found AS b"))
    shared_lengths = edges.groupBy("node").agg(F.sum("side").alias("hidden"))
    return (
        root_tiles.join(components, "node", "left")
        .join(shared_lengths, "node", "left")
        .selectExpr(
            "quadkey",
            "coalesce(component, node) AS patch",
            "tiles",
            "2 * (box.xmax - box.xmin + box.ymax - box.ymin - coalesce(hidden, 0D)) AS outline_deg",
            "geom",
        )
    )


def _tile_id_sql(zoom: str, x: str, y: str) -> str:
    return f"shiftleft(bigint({zoom}), 48) + shiftleft(bigint({x}), 24) + {y}"


def _join_enclosing_tiles(
    query_tiles: DataFrame, tiles: DataFrame, zooms: list[int]
) -> DataFrame:
    """Join each query tile to every tile in ``tiles`` that equals or contains it, adding that tile's id as ``found``."""
    ancestor_id_sql = _tile_id_sql(
        "level", "shiftright(tile_x, zoom - level)", "shiftright(tile_y, zoom - level)"
    )
    return (
        query_tiles.withColumn("level", F.explode(F.lit(zooms).cast("array<int>")))
        .filter("level <= zoom")
        .withColumn("found", F.expr(ancestor_id_sql))
        .join(tiles.selectExpr("node AS found"), "found", "left_semi")
    )
