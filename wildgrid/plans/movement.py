"""Jobs that analyse the movement of tagged animals: barrier crossings and home ranges."""

import math
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wildgrid.functions import geometry as geo
from wildgrid.functions.measures import period_index, zero_below
from wildgrid.functions.sql import spatial_sql
from wildgrid.operators.joins import intersecting_pairs, point_join
from wildgrid.operators.rows import line_layer, with_costly
from wildgrid.plans.inputs import Inputs
from wildgrid.sources.scratch import materialise

MOVES_SQL = Path(__file__).with_name("animal_moves.sql").read_text()
BARRIER_KINDS = ("road", "fence")
HOME_SHARE, CORE_SHARE = 0.95, 0.5

_SQUARE_COLUMNS = ("square_x", "square_y")
_LEVELS_PER_DOUBLING = 16


def barrier_crossings(
    spark: SparkSession, data_dir: str, max_gap_s: int = 6 * 3600
) -> DataFrame:
    """Count each tagged animal's moves that intersect each road or fence, with the first and last timestamps.

    A move is the straight line between consecutive fixes at most ``max_gap_s`` seconds apart. Touching a barrier counts
    as a crossing. A tag with no crossings gets one row with zero moves.
    """
    inputs = Inputs(spark, data_dir)
    with spatial_sql(spark) as session:
        fixes = (
            Inputs(session, data_dir)
            .fixes()
            .withColumn("slot", period_index("fixed_at", max_gap_s))
        )
        fixes.createOrReplaceTempView("fixes")
        moves = materialise(session.sql(MOVES_SQL, {"max_gap_s": max_gap_s}), spark)
    barriers = (
        inputs.table("line_features")
        .filter(F.col("kind").isin(*BARRIER_KINDS))
        .select("line_id", "kind", "geom")
    )
    crossings = materialise(
        intersecting_pairs(moves, line_layer(barriers))
        .groupBy("tag_id", "line_id", "kind")
        .agg(
            F.count("*").alias("moves"),
            F.min("fixed_at").alias("first_at"),
            F.max("fixed_at").alias("last_at"),
        )
    )
    unmatched_tags = (
        inputs.fixes()
        .select("tag_id")
        .distinct()
        .join(crossings, "tag_id", "left_anti")
    )
    return crossings.unionByName(
        unmatched_tags.selectExpr("tag_id", "0L AS moves"), allowMissingColumns=True
    )


def home_ranges(
    spark: SparkSession, data_dir: str, radius_m: float = 1000, square_m: float = 250
) -> DataFrame:
    """Estimate each tagged animal's home range, core area and protected share of space use by kernel density.

    A quartic kernel around each fix is evaluated on the squares of an equal-area grid. The home range is the smallest
    set of squares that contains 95% of a tag's density, and the core area is the smallest that contains 50%.
    """
    inputs = Inputs(spark, data_dir)
    locations = materialise(
        inputs.fixes().groupBy("tag_id", "lon", "lat").agg(F.count("*").alias("fixes"))
    )
    squares = materialise(_kernel_density(locations, radius_m, square_m))
    protected = materialise(_protected_squares(squares, inputs.parcels(), square_m))
    protected_share = F.sum(
        F.when(F.col("protected"), F.col("density")).otherwise(0.0)
    ) / F.sum("density")
    shares = squares.join(protected, list(_SQUARE_COLUMNS), "left").groupBy("tag_id")
    shares = shares.agg(zero_below(protected_share, 1e-9).alias("protected_share"))

    def isopleth_km2(share: float) -> Column:
        return (
            F.sum(F.when(F.col("held") == share, F.col("squares")))
            * (square_m / 1000) ** 2
        )

    areas = _count_isopleth_squares(squares, [HOME_SHARE, CORE_SHARE]).groupBy("tag_id")
    areas = areas.agg(
        isopleth_km2(HOME_SHARE).alias("home_km2"),
        isopleth_km2(CORE_SHARE).alias("core_km2"),
    )
    return (
        locations.groupBy("tag_id")
        .agg(F.sum("fixes").alias("fixes"))
        .join(areas, "tag_id")
        .join(shares, "tag_id")
    )


def _kernel_density(
    locations: DataFrame, radius_m: float, square_m: float
) -> DataFrame:
    max_offset = math.floor(radius_m / square_m + 0.5)
    df = locations.select(
        "tag_id", "fixes", F.inline(F.array(geo.mollweide_xy("lon", "lat")))
    )
    for axis in "xy":
        square_index = F.floor(F.col(axis) / square_m)
        df = df.withColumn(
            f"square_{axis}",
            F.explode(F.sequence(square_index - max_offset, square_index + max_offset)),
        )
    dx, dy = (
        ((F.col(f"square_{axis}") + 0.5) * square_m - F.col(axis)) / radius_m
        for axis in "xy"
    )
    kernel_term = 1 - dx * dx - dy * dy
    density = F.sum(F.col("fixes") * kernel_term * kernel_term).alias("density")
    return df.filter(kernel_term > 0).groupBy("tag_id", *_SQUARE_COLUMNS).agg(density)


def _protected_squares(
    squares: DataFrame, parcels: DataFrame, square_m: float
) -> DataFrame:
    centre = geo.point(*((F.col(name) + 0.5) * square_m for name in _SQUARE_COLUMNS))
    centres = with_costly(
        squares.select(*_SQUARE_COLUMNS).distinct(),
        "centre",
        geo.box(geo.from_mollweide(centre)),
    )
    centres = centres.filter("centre IS NOT NULL").selectExpr(
        *_SQUARE_COLUMNS, "centre.xmin AS lon", "centre.ymin AS lat"
    )
    return (
        point_join(parcels.select("geom"), centres)
        .selectExpr(*_SQUARE_COLUMNS, "true AS protected")
        .distinct()
    )


def _count_isopleth_squares(squares: DataFrame, shares: list[float]) -> DataFrame:
    """Return partial counts of the fewest squares that contain each share of a tag's density.

    Sum ``squares`` per tag and share (``held``) to get the totals. Squares are bucketed by density level, so only those
    in the bucket where a share is reached need to be sorted.
    """

    def sum_preceding_density(*partition_by: str, order_by: str) -> Column:
        window = (
            Window.partitionBy(*partition_by)
            .orderBy(F.desc(order_by))
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return F.coalesce(F.sum("density").over(window), F.lit(0.0))

    squares = squares.withColumn(
        "level", F.floor(F.log2("density") * _LEVELS_PER_DOUBLING)
    )
    levels = materialise(
        squares.groupBy("tag_id", "level")
        .agg(F.sum("density").alias("density"), F.count("*").alias("squares"))
        .withColumn("total", F.sum("density").over(Window.partitionBy("tag_id")))
        .withColumn("before", sum_preceding_density("tag_id", order_by="level"))
        .withColumn("held", F.explode(F.lit(shares)))
        .withColumn("lacking", F.expr("total * (held - 1e-12) - before"))
        .filter("lacking > 0")
    )
    cutoff_squares = squares.join(
        levels.filter("lacking < density").drop("density"), ["tag_id", "level"]
    )
    included_squares = cutoff_squares.withColumn(
        "before", sum_preceding_density("tag_id", "held", order_by="density")
    ).filter("before < lacking")
    full_levels = levels.filter("lacking >= density").select(
        "tag_id", "held", "squares"
    )
    return full_levels.union(included_squares.selectExpr("tag_id", "held", "1L"))
