"""Jobs that write the layers and cell indexes read by overlap runs and by other teams' jobs."""

from pyspark.sql import DataFrame, SparkSession

from wildgrid.functions import geometry as geo
from wildgrid.functions.boxes import BOUNDS
from wildgrid.operators.aggregates import dissolve
from wildgrid.operators.grid import dissolve_cells, grid_index, index_pieces
from wildgrid.operators.rows import described, facts, filter_by_status
from wildgrid.plans.inputs import Inputs
from wildgrid.sources.catalog import (
    hive_session,
    land_as_avro,
    rcfile_sink,
    sequencefile_sink,
    workspace_database,
)
from wildgrid.sources.indexes import write_index, get_or_build_index
from wildgrid.sources.scratch import run_concurrently
from wildgrid.sources.tables import read_table
from wildgrid.sources.workspace import Workspace

CELL_SIZE = 1.0
AREA_INDEX = "protected_area_index"
RANGE_INDEX = "dissolved_range_index"

# DuckDB reference queries for independently verifying the output of sequencefile_stage and avro_layer_tables.
CURRENT_RANGE_ROWS_SQL = """
SELECT objectid, id_no, presence, origin, seasonal, shape
FROM species_ranges
WHERE presence IN (1, 2) AND origin IN (1, 2) AND seasonal IN (1, 2, 3)
"""

BOTH_LAYERS_SQL = """
SELECT 'species_ranges' AS layer, objectid AS feature_id, id_no AS owner_id, presence, origin, seasonal,
       CAST(NULL AS VARCHAR) AS name, shape AS geom
FROM species_ranges
UNION ALL
SELECT 'protected_areas', parcel_id, wdpa_id, NULL, NULL, NULL, name, geom FROM protected_areas
"""


def build_polygon_index(
    inputs: Inputs, table_name: str = "species_ranges"
) -> DataFrame:
    """Build the cell index of the current range polygons in the given table, without dissolving them."""
    return grid_index(
        inputs.range_polygons(table_name).select("objectid", "id_no", "geom"), CELL_SIZE
    )


def build_dissolved_index(inputs: Inputs) -> DataFrame:
    """Build the cell index of each species' dissolved range. Polygons with a null species id form one range."""
    return index_pieces(
        dissolve_cells(inputs.range_polygons(), ["id_no"], CELL_SIZE), CELL_SIZE
    )


def get_or_build_area_index(inputs: Inputs, workspace: Workspace) -> DataFrame:
    """Return the stored protected-area index, building it first if it is missing or its input has changed."""
    source_metadata = inputs.index_source("protected_areas")
    return get_or_build_index(
        workspace,
        AREA_INDEX,
        lambda: grid_index(inputs.parcels(), CELL_SIZE),
        CELL_SIZE,
        *source_metadata,
    )


def protected_area_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the cell index of protected parcels that all overlap runs read."""
    inputs = Inputs(spark, data_dir)
    workspace = Workspace.for_input(spark, data_dir)
    index = grid_index(inputs.parcels(), CELL_SIZE)
    return write_index(
        workspace, AREA_INDEX, index, CELL_SIZE, *inputs.index_source("protected_areas")
    )


def dissolved_range_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the cell index of dissolved ranges. A cell is fully covered if a species' polygons jointly cover it."""
    inputs = Inputs(spark, data_dir)
    workspace = Workspace.for_input(spark, data_dir)
    index = build_dissolved_index(inputs)
    return write_index(
        workspace, RANGE_INDEX, index, CELL_SIZE, *inputs.index_source("species_ranges")
    )


def dissolve_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dissolve each species' current native polygons into one valid geometry without overlaps, and write the result."""
    dissolved = described(
        dissolve(Inputs(spark, data_dir).range_polygons(), ["id_no"])
    ).select(
        "id_no",
        "shapes",
        *facts("polygons"),
        geo.area("geom").alias("area_deg2"),
        *facts(*BOUNDS),
        "geom",
    )
    return Workspace.for_input(spark, data_dir).replace("dissolved_ranges", dissolved)


def avro_layer_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write both input layers unchanged as external Avro tables, and return the union of their rows."""
    workspace = Workspace.for_input(spark, data_dir)

    def land_table(
        table_name: str, feature_id_col: str, owner_id_col: str, *extra_columns: str
    ) -> DataFrame:
        df = land_as_avro(
            workspace, table_name, read_table(spark, data_dir, table_name)
        )
        return df.selectExpr(
            f"'{table_name}' AS layer",
            f"{feature_id_col} AS feature_id",
            f"{owner_id_col} AS owner_id",
            *extra_columns,
        )

    status_columns = ("presence", "origin", "seasonal")
    ranges, areas = run_concurrently(
        spark,
        lambda: land_table(
            "species_ranges",
            "objectid",
            "id_no",
            *status_columns,
            "string(NULL) AS name",
            "shape AS geom",
        ),
        lambda: land_table("protected_areas", "parcel_id", "wdpa_id", "name", "geom"),
    )
    return ranges.unionByName(areas, allowMissingColumns=True)


def sequencefile_stage(
    spark: SparkSession, data_dir: str, database: str | None = None
) -> DataFrame:
    """Overwrite the SequenceFile table of current ranges for legacy warehouse jobs. Geometries are not validated."""
    hive = hive_session(spark)
    database = database or workspace_database(
        hive, Workspace.for_input(spark, data_dir)
    )
    return sequencefile_sink(
        filter_by_status(read_table(hive, data_dir, "species_ranges")),
        f"{database}.current_ranges",
    )


def rcfile_range_index(
    spark: SparkSession, data_dir: str, database: str | None = None
) -> DataFrame:
    """Overwrite the RCFile table that holds the cell index of individual range polygons."""
    hive = hive_session(spark)
    database = database or workspace_database(
        hive, Workspace.for_input(spark, data_dir)
    )
    return rcfile_sink(
        build_polygon_index(Inputs(hive, data_dir)), f"{database}.range_polygon_index"
    )
