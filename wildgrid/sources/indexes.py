"""Stored cell indexes. Each records its grid, since joining indexes on different grids would silently be wrong.

The index of a large layer is partitioned into square blocks of cells, so a query on a few cells can prune partitions.
"""

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wildgrid.functions import crs
from wildgrid.operators.grid import prune_to_cells
from wildgrid.sources.workspace import Properties, Workspace

BLOCK_BYTES_SETTING = "spark.wildgrid.index.blockBytes"

_MIN_BLOCK_DEG = 4


def block_degrees(spark: SparkSession, layer_bytes: int) -> int | None:
    """Return the block width in degrees, targeting 1 GiB per block by default, or None if the layer fits in one."""
    num_blocks = layer_bytes / int(spark.conf.get(BLOCK_BYTES_SETTING, str(1 << 30)))
    return (
        max(_MIN_BLOCK_DEG, math.ceil(math.sqrt(360 * 180 / num_blocks)))
        if num_blocks > 1
        else None
    )


def write_index(
    workspace: Workspace,
    name: str,
    index_df: DataFrame,
    cell_size: float,
    source: str,
    block_deg: int | None = None,
) -> DataFrame:
    """Write an index and read it back. ``source`` identifies the data it was built from."""
    properties = _index_properties(cell_size, source, block_deg)
    if block_deg is None:
        return workspace.replace(name, index_df, properties=properties)
    with_block_df = index_df.withColumn("_block", _block(cell_size, block_deg))
    return workspace.replace(
        name, with_block_df, partition_by="_block", properties=properties
    ).drop("_block")


def get_or_build_index(
    workspace: Workspace,
    name: str,
    build: Callable[[], DataFrame],
    cell_size: float,
    source: str,
    block_deg: int | None = None,
) -> DataFrame:
    """Read an index, building it first if none is stored for this source and grid."""
    if workspace.properties(name) == _index_properties(cell_size, source, block_deg):
        return workspace.read(name).drop("_block")
    return write_index(workspace, name, build(), cell_size, source, block_deg)


def read_index_for_cells(
    workspace: Workspace, name: str, cells_df: DataFrame
) -> DataFrame:
    """Read the index rows for the cells in ``cells_df``. The global grid bounds the number of block IDs collected."""
    properties = workspace.properties(name)
    cell_size = properties["cell_size"]
    block_ids = None
    if block_deg := properties.get("block_deg"):
        block_ids = [
            row[0]
            for row in cells_df.select(_block(cell_size, block_deg))
            .distinct()
            .collect()
        ]
    return prune_to_cells(
        workspace.read(name, block_ids).drop("_block"), cells_df, cell_size
    )


def common_cell_size(workspace: Workspace, *names: str) -> float:
    """Return the cell size shared by the named indexes. Raises ``ValueError`` if their grids or projections differ."""
    properties_by_name = {name: workspace.properties(name) for name in names}
    if missing := [
        name for name, properties in properties_by_name.items() if properties is None
    ]:
        raise LookupError(f"no stored index {', '.join(missing)} in {workspace.root}")
    grids = {
        name: (properties["cell_size"], properties["area_srid"])
        for name, properties in properties_by_name.items()
    }
    if len(set(grids.values())) > 1:
        raise ValueError(
            f"indexes with different cell sizes or projections cannot be joined: {grids}"
        )
    return grids[names[0]][0]


def _index_properties(
    cell_size: float, source: str, block_deg: int | None
) -> Properties:
    grid = {"cell_size": cell_size, "shape_srid": crs.WGS84, "area_srid": crs.MOLLWEIDE}
    return grid | {"source": source, "block_deg": block_deg}


def _block(cell_size: float, block_deg: int) -> Column:
    block_x, block_y = (
        f"floor((cell_{axis} * {cell_size}D + 180) / {block_deg})" for axis in "xy"
    )
    return F.expr(f"int({block_y} * 1000 + {block_x})")
