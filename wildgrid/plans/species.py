"""Jobs that compare species ranges with sites, grid cells, other ranges and the previous range map version."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wildgrid.functions import geometry as geo
from wildgrid.functions.measures import MIN_AREA_DEG2, MIN_AREA_KM2, on_globe, total_km2
from wildgrid.operators.complementarity import select_complementary_cells
from wildgrid.operators.grid import (
    CELL_COLUMNS,
    cell_square,
    dissolve_cells,
    grid_cover,
    grid_pieces,
)
from wildgrid.operators.joins import intersecting_pairs, point_join
from wildgrid.operators.overlay import intersect_pieces, polygon_difference
from wildgrid.operators.rows import with_costly
from wildgrid.plans.inputs import Inputs
from wildgrid.sources.scratch import materialise, run_concurrently
from wildgrid.sources.workspace import Workspace


def site_species_richness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each site's species count, threatened species count and irreplaceability (sum of range shares)."""
    inputs = Inputs(spark, data_dir)
    range_shares, site_ids = _range_shares_in_sites(inputs)
    return (
        range_shares.join(inputs.threatened_species(), "id_no", "left")
        .unionByName(site_ids, allowMissingColumns=True)
        .groupBy("wdpa_id")
        .agg(
            F.count("id_no").alias("species"),
            F.count("is_threatened").alias("threatened"),
            F.coalesce(F.sum("range_share"), F.lit(0.0)).alias("irreplaceability"),
        )
    )


def top_sites_per_species(
    spark: SparkSession, data_dir: str, places: int = 3
) -> DataFrame:
    """Return the top ``places`` sites per species by overlap area, rounded to 0.01 km2. Break ties by site id."""
    range_shares, _ = _range_shares_in_sites(Inputs(spark, data_dir))
    # Filtering on the rank lets Spark keep only the top N rows per species in each task before the shuffle.
    rank_window = Window.partitionBy("id_no").orderBy(
        F.round("overlap_km2", 2).desc(), "wdpa_id"
    )
    ranked = range_shares.withColumn("place", F.row_number().over(rank_window)).filter(
        F.col("place") <= places
    )
    return ranked.select("id_no", "place", "wdpa_id", "overlap_km2", "range_share")


def site_species_confirmed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare, per site, the species expected from range maps with the species observed in sightings."""
    inputs = Inputs(spark, data_dir)
    parcels = materialise(inputs.site_outlines())
    expected = intersecting_pairs(
        inputs.species_polygons().select("id_no", "geom"), parcels
    )
    valid_sightings = inputs.table("occurrences").filter(
        on_globe() & F.isnotnull("id_no")
    )
    observed = point_join(
        parcels, valid_sightings.select("id_no", "lon", "lat").distinct()
    )
    return (
        expected.selectExpr("wdpa_id", "id_no", "true AS mapped", "false AS sighted")
        .union(observed.selectExpr("wdpa_id", "id_no", "false", "true"))
        .union(parcels.selectExpr("wdpa_id", "NULL", "false", "false"))
        .groupBy("wdpa_id", "id_no")
        .agg(F.bool_or("mapped").alias("mapped"), F.bool_or("sighted").alias("sighted"))
        .groupBy("wdpa_id")
        .agg(
            F.expr("count_if(mapped) AS expected"),
            F.expr("count_if(sighted) AS observed"),
            F.expr("count_if(sighted AND mapped) AS confirmed"),
            F.expr("count_if(sighted AND NOT mapped) AS unexpected"),
        )
        .withColumn("confirmed_share", F.try_divide("confirmed", "expected"))
    )


def cell_richness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute species richness, threatened species count and range-size rarity per one-degree cell."""
    inputs = Inputs(spark, data_dir)
    # Each window partition holds one value per cell of a range, so its size is bounded by the global cell count.
    range_km2 = F.sum("km2").over(Window.partitionBy("id_no"))
    return (
        inputs.range_cells()
        .select("id_no", *CELL_COLUMNS, geo.sphere_km2("geom").alias("km2"))
        .withColumn("share", F.try_divide("km2", range_km2))
        .filter(F.col("km2") >= MIN_AREA_KM2)
        .join(inputs.threatened_species(), "id_no", "left")
        .groupBy(*CELL_COLUMNS)
        .agg(
            F.count("*").alias("species"),
            F.count("is_threatened").alias("threatened"),
            F.sum("share").alias("rarity"),
        )
    )


def range_cell_footprints(
    spark: SparkSession, data_dir: str, size: float = 0.25
) -> DataFrame:
    """Count the grid cells that each species' range intersects and those that it fully covers.

    Several polygons may cover a cell jointly. The spherical areas of the two sets of cells are upper and lower bounds
    on the range area.
    """
    dissolved = dissolve_cells(
        Inputs(spark, data_dir).species_polygons(), ["id_no"], size
    ).drop(*CELL_COLUMNS)
    cells = (
        grid_cover(dissolved, size)
        .groupBy("id_no", *CELL_COLUMNS)
        .agg(F.bool_or("fully_covered").alias("filled"))
    )
    return (
        with_costly(cells, "km2", geo.sphere_km2(cell_square(size)))
        .groupBy("id_no")
        .agg(
            F.count("*").alias("cells"),
            F.count_if("filled").alias("filled_cells"),
            F.sum("km2").alias("cells_km2"),
            F.expr("sum(IF(filled, km2, 0D)) AS filled_km2"),
        )
    )


def priority_cells(spark: SparkSession, data_dir: str, picks: int = 25) -> DataFrame:
    """Select reserve cells by complementarity, greedily picking the cell that adds the most uncovered species."""
    return select_complementary_cells(species_presence(Inputs(spark, data_dir)), picks)


def congener_range_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute range overlap between species of the same genus. The spatial join avoids comparing distant pairs."""
    inputs = Inputs(spark, data_dir)
    genera = inputs.table("taxa").filter("genus IS NOT NULL").select("id_no", "genus")
    ranges = materialise(inputs.range_cells().join(genera, "id_no"))
    range_sizes = _range_sizes(ranges)
    join_sides = (
        ranges.withColumnRenamed("id_no", id_column) for id_column in ("id_a", "id_b")
    )
    return (
        intersect_pieces(*join_sides, on=["genus"], where="id_a < id_b")
        .groupBy("id_a", "id_b", "genus")
        .agg(total_km2(geo.sphere_km2("geom")).alias("shared_km2"))
        .filter("shared_km2 > 0")
        .join(range_sizes.toDF("id_a", "a_km2"), "id_a")
        .join(range_sizes.toDF("id_b", "b_km2"), "id_b")
        .withColumn("jaccard", F.expr("shared_km2 / (a_km2 + b_km2 - shared_km2)"))
        .withColumn("smaller_share", F.expr("shared_km2 / least(a_km2, b_km2)"))
        .select("id_a", "id_b", "genus", "shared_km2", "jaccard", "smaller_share")
    )


def range_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the area that each species retained, lost and gained between the two range map versions.

    The lost and gained geometries are also written as a polygon layer, with one row per species, change type and cell.
    """
    inputs = Inputs(spark, data_dir)
    old_ranges = inputs.species_polygons("merged_ranges").selectExpr(
        "id_no", "geom", "false AS is_new"
    )
    new_ranges = inputs.species_polygons().selectExpr("id_no", "geom", "true AS is_new")
    cells = materialise(
        grid_pieces(old_ranges.union(new_ranges))
        .groupBy("id_no", *CELL_COLUMNS)
        .agg(
            geo.union_agg(F.expr("IF(is_new, NULL, geom)")).alias("old"),
            geo.union_agg(F.expr("IF(is_new, geom, NULL)")).alias("new"),
        )
        .select(
            "id_no",
            *CELL_COLUMNS,
            F.isnotnull("old").alias("in_old"),
            F.isnotnull("new").alias("in_new"),
            geo.sphere_km2(geo.shared_ground("old", "new")).alias("kept_km2"),
            polygon_difference("old", "new").alias("lost"),
            polygon_difference("new", "old").alias("gained"),
        )
    )
    changes = cells.unpivot(
        ["id_no", *CELL_COLUMNS], ["lost", "gained"], "change", "geom"
    ).filter("geom IS NOT NULL")
    Workspace.for_input(spark, data_dir).replace("range_changes", changes)
    return cells.groupBy("id_no").agg(
        F.when(~F.bool_or("in_old"), "added")
        .when(~F.bool_or("in_new"), "dropped")
        .otherwise("both")
        .alias("status"),
        total_km2("kept_km2").alias("kept_km2"),
        total_km2(geo.sphere_km2("lost")).alias("lost_km2"),
        total_km2(geo.sphere_km2("gained")).alias("gained_km2"),
    )


def species_presence(inputs: Inputs) -> DataFrame:
    """Return one row per species and one-degree cell where the range area exceeds ``MIN_AREA_DEG2``."""
    occupied_cells = with_costly(inputs.range_cells(), "area", geo.area("geom")).filter(
        F.col("area") > MIN_AREA_DEG2
    )
    return occupied_cells.select("id_no", *CELL_COLUMNS)


def _range_sizes(range_cells: DataFrame) -> DataFrame:
    return range_cells.groupBy("id_no").agg(
        F.sum(geo.sphere_km2("geom")).alias("range_km2")
    )


def _range_shares_in_sites(inputs: Inputs) -> tuple[DataFrame, DataFrame]:
    """Return ``overlap_km2`` and ``range_share`` per overlapping species and site, and a DataFrame of all site ids."""
    ranges, sites = run_concurrently(
        inputs.spark,
        lambda: materialise(inputs.range_cells()),
        lambda: materialise(inputs.site_cells()),
    )
    range_shares = (
        intersect_pieces(ranges.join(_range_sizes(ranges), "id_no"), sites)
        .groupBy("id_no", "wdpa_id")
        .agg(
            total_km2(geo.sphere_km2("geom")).alias("overlap_km2"),
            F.first("range_km2").alias("range_km2"),
        )
        .filter("overlap_km2 > 0")
        .selectExpr(
            "id_no", "wdpa_id", "overlap_km2", "overlap_km2 / range_km2 AS range_share"
        )
    )
    return range_shares, sites.select("wdpa_id")
