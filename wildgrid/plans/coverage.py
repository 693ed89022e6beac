"""Gap analysis: protected-area coverage of species ranges and territories, with overlaps counted once.

Areas are in square kilometres on the sphere. Unions are computed per grid cell, and only areas are summed across cells.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wildgrid.functions import geometry as geo
from wildgrid.functions.measures import MIN_AREA_KM2, total_km2, zero_below
from wildgrid.operators.grid import (
    CELL_COLUMNS,
    cell_square,
    coarsen_cells,
    dissolve_cells,
    grid_pieces,
)
from wildgrid.operators.joins import intersection_join
from wildgrid.operators.overlay import (
    FINE_CELL,
    FINE_CELLS_PER_DEGREE,
    erase,
    flatten,
    resolve_overlaps_by_rank,
    with_covered_parts,
)
from wildgrid.operators.rows import with_costly
from wildgrid.operators.sampling import estimate_covered_share
from wildgrid.plans.inputs import TERRITORY_TILE_SIZE, Inputs
from wildgrid.sources.scratch import materialise
from wildgrid.sources.workspace import Workspace

# Management categories from most to least strict; OTHER is the fallback for any other value.
CATEGORIES = ("IA", "IB", "II", "III", "IV", "V", "VI", "OTHER")

_ENDEMIC_SHARE = 0.99


def flatten_protected_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dissolve all protected areas into a non-overlapping layer and write it with one row per one-degree cell."""
    pieces = materialise(grid_pieces(Inputs(spark, data_dir).parcels().select("geom")))
    counts = pieces.groupBy(*CELL_COLUMNS).agg(
        F.count_if(geo.sphere_km2("geom") >= MIN_AREA_KM2).alias("parcels")
    )
    dissolved = (
        coarsen_cells(flatten(pieces), FINE_CELLS_PER_DEGREE)
        .groupBy(*CELL_COLUMNS)
        .agg(geo.union_agg("geom").alias("geom"))
    )
    share = F.col("protected_km2") / geo.sphere_km2(cell_square(1.0))
    layer = (
        with_costly(dissolved, "protected_km2", geo.sphere_km2("geom"))
        .filter(F.col("protected_km2") >= MIN_AREA_KM2)
        .join(counts, list(CELL_COLUMNS))
        .select(
            *CELL_COLUMNS, "parcels", "protected_km2", share.alias("cell_share"), "geom"
        )
    )
    return Workspace.for_input(spark, data_dir).replace("flat_protected_layer", layer)


def species_protected_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the protected share of each species' range, flagging species with no protection as gap species."""
    inputs = Inputs(spark, data_dir)
    return (
        with_covered_parts(inputs.range_cells(), inputs.parcels())
        .groupBy("id_no")
        .agg(
            F.sum(_km2_if("NOT covered")).alias("range_km2"),
            F.sum(_km2_if("covered")).alias("protected_km2"),
        )
        .withColumns(
            {
                name: zero_below(name, MIN_AREA_KM2)
                for name in ("range_km2", "protected_km2")
            }
        )
        .filter("range_km2 > 0")
        .selectExpr(
            "*",
            "least(protected_km2 / range_km2, 1D) AS share",
            "protected_km2 = 0 AS is_gap",
        )
    )


def approx_protected_share(
    spark: SparkSession, data_dir: str, points: int = 1024
) -> DataFrame:
    """Estimate each species' protected share by point sampling, for quick screening before the exact overlay.

    ``points`` is the approximate number of samples in a species' largest polygon. At 1,024, most estimates are within
    0.01 of the exact share, and quadrupling it at least halves the error.
    """
    inputs = Inputs(spark, data_dir)
    return estimate_covered_share(
        inputs.species_polygons(), "id_no", inputs.parcels(), points
    )


def species_by_territory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each species' total and protected range area per territory, flagging species endemic to one territory."""
    inputs = Inputs(spark, data_dir)
    range_parts = with_covered_parts(inputs.range_cells(), inputs.parcels())
    range_totals = (
        range_parts.filter("NOT covered")
        .groupBy("id_no")
        .agg(total_km2(geo.sphere_km2("geom")).alias("whole_km2"))
    )
    return (
        intersection_join(range_parts, inputs.territories(), TERRITORY_TILE_SIZE)
        .groupBy("id_no", "territory_id")
        .agg(
            total_km2(_km2_if("NOT covered")).alias("range_km2"),
            total_km2(_km2_if("covered")).alias("protected_km2"),
        )
        .filter("range_km2 > 0")
        .join(range_totals, "id_no")
        .withColumn("share", F.try_divide("range_km2", "whole_km2"))
        .withColumn("is_endemic", F.col("share") >= _ENDEMIC_SHARE)
        .select(
            "id_no", "territory_id", "range_km2", "share", "is_endemic", "protected_km2"
        )
    )


def territory_coverage_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each territory's protected area by management category, assigning overlaps to the strictest one."""
    inputs = Inputs(spark, data_dir)
    categories = F.lit(list(CATEGORIES))
    rank = F.coalesce(
        F.nullif(F.array_position(categories, F.upper(F.trim("category"))), F.lit(0)),
        F.lit(len(CATEGORIES)),
    )
    return _territory_area_by_rank(
        inputs, inputs.parcels("category").withColumn("rank", rank.cast("int"))
    ).select(
        "territory_id",
        F.element_at(categories, F.col("rank")).alias("category"),
        F.col("km2").alias("protected_km2"),
        F.expr("km2 / territory_km2 AS share"),
    )


def territory_coverage_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each territory's new and cumulative protected area by year of first protection (0 if unknown)."""
    inputs = Inputs(spark, data_dir)
    parcels = inputs.parcels("status_year").withColumn(
        "rank", F.expr("greatest(status_year, 0)")
    )
    cumulative_km2 = F.sum("km2").over(
        Window.partitionBy("territory_id").orderBy("rank")
    )
    return _territory_area_by_rank(inputs, parcels).select(
        "territory_id",
        F.col("rank").alias("first_year"),
        F.col("km2").alias("new_km2"),
        cumulative_km2.alias("total_km2"),
        (cumulative_km2 / F.col("territory_km2")).alias("share"),
    )


def unprotected_threatened_ground(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the unprotected parts of threatened species' ranges per one-degree cell, as candidates for new reserves."""
    inputs = Inputs(spark, data_dir)
    ranges = inputs.species_polygons().join(
        inputs.threatened_species(), "id_no", "left_semi"
    )
    # A null id_no is the rollup of all species, so their union is computed before the erase, which avoids slivers.
    ranges_with_rollup = ranges.withColumn(
        "id_no", F.expr("explode(array(id_no, NULL))")
    )
    unprotected = erase(
        dissolve_cells(ranges_with_rollup, ["id_no"], FINE_CELL),
        flatten(inputs.parcels()),
    )
    return (
        coarsen_cells(unprotected, FINE_CELLS_PER_DEGREE)
        .groupBy("id_no", *CELL_COLUMNS)
        .agg(
            total_km2(geo.sphere_km2("geom")).alias("km2"),
            geo.union_agg(F.expr("IF(id_no IS NULL, geom, NULL)")).alias("geom"),
        )
        .filter("km2 > 0")
        .groupBy(*CELL_COLUMNS)
        .agg(
            F.count("id_no").alias("species"),
            F.max("km2").alias("exposed_km2"),
            F.max("geom").alias("geom"),
        )
    )


def _km2_if(condition: str) -> Column:
    return F.when(F.expr(condition), geo.sphere_km2("geom")).otherwise(0.0)


def _territory_area_by_rank(inputs: Inputs, ranked_parcels: DataFrame) -> DataFrame:
    """Return the area in ``km2`` assigned to each ``rank`` in each territory, along with the territory's total area."""
    territories = with_costly(
        inputs.territories(), "territory_km2", geo.sphere_km2("geom")
    )
    return (
        intersection_join(
            resolve_overlaps_by_rank(ranked_parcels, "rank"),
            territories,
            TERRITORY_TILE_SIZE,
        )
        .groupBy("territory_id", "territory_km2", "rank")
        .agg(total_km2(geo.sphere_km2("geom")).alias("km2"))
        .filter("km2 > 0")
    )
