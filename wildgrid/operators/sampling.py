"""Estimate how much of one layer is covered by another using a grid of sample points instead of an overlay.

The sample points inside a polygon are encoded as bitmasks. Overlapping polygons set the same bits, so a bitwise OR
counts their shared area once without computing a geometric union.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wildgrid.functions import boxes
from wildgrid.functions import geometry as geo
from wildgrid.operators.joins import envelope_join
from wildgrid.operators.rows import with_box, with_costly
from wildgrid.sources.scratch import materialise

_PATCH_SIDE, _WORDS = 32, 16
_PATCH_COLUMNS = ("spacing", "patch_x", "patch_y")
_STEPS_PER_OUTLINE = 100_000
_MIN_EXTENT_DEG = 1e-12


def estimate_covered_share(
    layer: DataFrame, key: str, cover: DataFrame, num_points: int
) -> DataFrame:
    """Estimate the ``share`` of each key's spherical area that is covered by ``cover``.

    All polygons of a key are sampled on the same grid, spaced so that about ``num_points`` fall in the largest one.
    Each key also gets a fallback point of negligible weight inside that polygon, so that even a sliver that misses
    every grid point has an estimate.
    """
    layer = materialise(
        layer.select(
            key,
            "geom",
            geo.area("geom").alias("area"),
            geo.length("geom").alias("length"),
        )
    )
    spacing = F.greatest(
        F.sqrt(F.max("area") / num_points), F.max("length") / _STEPS_PER_OUTLINE
    )
    sample_grids = layer.groupBy(key).agg(
        spacing.alias("spacing"), F.max("area").alias("largest")
    )
    polygons = layer.join(sample_grids, key).selectExpr(
        "*", "explode(sequence(0, int(area = largest))) AS is_speck"
    )

    is_fallback = F.col("is_speck") == 1
    polygons = with_costly(
        polygons, "inner", F.when(is_fallback, geo.box(geo.interior_point("geom")))
    )
    geometry = F.when(
        is_fallback, geo.rectangle(boxes.expand("inner", _MIN_EXTENT_DEG))
    ).otherwise(F.col("geom"))
    polygons = polygons.withColumn(
        "spacing", F.when(is_fallback, _MIN_EXTENT_DEG).otherwise(F.col("spacing"))
    )
    patches = materialise(
        polygons.select(
            key, "spacing", F.inline(geo.sample_patches(geometry, "spacing"))
        )
    )

    bounds = (
        f"(patch_{axis} + {offset}) * {_PATCH_SIDE} * spacing"
        for offset in (0, 1)
        for axis in "xy"
    )
    patch_boxes = (
        patches.select(key, *_PATCH_COLUMNS)
        .distinct()
        .withColumn("box", boxes.box(*bounds))
    )
    pairs = envelope_join(patch_boxes, with_box(cover.select("geom")))
    cover_masks = pairs.select(
        key,
        *_PATCH_COLUMNS,
        geo.sample_bits("right_geom", *_PATCH_COLUMNS).alias("covering"),
    )
    return (
        cover_masks.unionByName(patches, allowMissingColumns=True)
        .groupBy(key, *_PATCH_COLUMNS)
        .agg(
            _bitwise_or_agg("bits").alias("bits"),
            _bitwise_or_agg("covering").alias("covering"),
        )
        .withColumn(
            "covering", F.expr("zip_with(bits, covering, (own, other) -> own & other)")
        )
        .groupBy(key)
        .agg(
            F.round(
                F.sum(_sample_area_weight("covering"))
                / F.sum(_sample_area_weight("bits")),
                4,
            ).alias("share")
        )
    )


def _bitwise_or_agg(mask_col: str) -> Column:
    """Aggregate bitmask arrays with an element-wise bitwise OR."""
    return F.expr(
        f"array({', '.join(f'coalesce(bit_or({mask_col}[{word}]), 0L)' for word in range(_WORDS))})"
    )


def _sample_area_weight(mask_col: str) -> Column:
    """Return a weight proportional to the spherical area represented by the set bits of a patch."""
    latitude = f"radians((patch_y * {_PATCH_SIDE} + 2 * place + 1) * spacing)"
    word_weights = f"transform({mask_col}, (word, place) -> bit_count(word) * abs(cos({latitude})))"
    return F.expr(
        f"spacing * spacing * aggregate({word_weights}, 0D, (total, part) -> total + part)"
    )
