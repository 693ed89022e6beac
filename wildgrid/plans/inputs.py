"""Readers that filter, repair and deduplicate the input tables for the batch jobs."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wildgrid.operators.grid import dissolve_cells
from wildgrid.operators.joins import estimate_right_side_bytes
from wildgrid.operators.rows import (
    line_layer,
    deduplicate_located_records,
    polygon_layer,
    filter_by_status,
)
from wildgrid.sources.indexes import block_degrees
from wildgrid.sources.tables import read_table, table_bytes, table_fingerprint

THREATENED_CATEGORIES = ("VU", "EN", "CR")
NOT_THREATENED_CATEGORIES = ("LC", "NT")

# Side length in degrees of the coarsest tiles in joins with territories. Few territories are larger than this.
TERRITORY_TILE_SIZE = 64.0

_MAX_BROADCAST_BYTES = 32 << 20


@dataclass(frozen=True)
class Inputs:
    spark: SparkSession
    data_dir: str

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)

    def fingerprint(self, name: str) -> str:
        """Return a fingerprint of the table's files, used to detect stale derived data."""
        return table_fingerprint(self.spark, self.data_dir, name)

    def index_source(self, name: str) -> tuple[str, int | None]:
        """Return the table's fingerprint and an index block size, in degrees, suited to the size of the table."""
        return self.fingerprint(name), block_degrees(
            self.spark, table_bytes(self.spark, self.data_dir, name)
        )

    def all_range_polygons(self) -> DataFrame:
        """Return every usable range polygon, regardless of its status codes."""
        return polygon_layer(self.table("species_ranges"), "shape")

    def range_polygons(self, table_name: str = "species_ranges") -> DataFrame:
        """Return the current native range polygons, including those with a null species id."""
        return polygon_layer(filter_by_status(self.table(table_name)), "shape")

    def species_polygons(self, table_name: str = "species_ranges") -> DataFrame:
        """Return the current native range polygons that have a species id."""
        return self.range_polygons(table_name).filter("id_no IS NOT NULL")

    def range_cells(self) -> DataFrame:
        """Return each known species' dissolved range, with one row per one-degree cell."""
        return dissolve_cells(self.species_polygons(), ["id_no"])

    def parcels(self, *extra_columns: str) -> DataFrame:
        """Return the protected parcels that have a usable polygon, with their ids and any extra columns."""
        return polygon_layer(
            self.table("protected_areas").select(
                "parcel_id", "wdpa_id", *extra_columns, "geom"
            )
        )

    def site_outlines(self) -> DataFrame:
        """Return each site's distinct, unclipped parcel geometries, for jobs that test what a site intersects."""
        return self.parcels().select("wdpa_id", "geom").distinct()

    def site_cells(self, cell_size: float = 1.0) -> DataFrame:
        """Return the union of each protected site's parcels, with one row per cell."""
        return dissolve_cells(self.parcels(), ["wdpa_id"], cell_size)

    def territories(self) -> DataFrame:
        """Return the territories, with a broadcast hint to avoid a shuffle if their estimated tiled size is small."""
        layer = polygon_layer(self.table("territories").select("territory_id", "geom"))
        return (
            F.broadcast(layer)
            if estimate_right_side_bytes(layer, TERRITORY_TILE_SIZE)
            <= _MAX_BROADCAST_BYTES
            else layer
        )

    def lines(self, kind: str) -> DataFrame:
        return line_layer(
            self.table("line_features")
            .filter(F.col("kind") == kind)
            .select("line_id", "geom")
        )

    def sightings(self, *extra_columns: str) -> DataFrame:
        """Return the deduplicated sightings with valid coordinates: id, species, position and any extra columns."""
        columns = ("occurrence_id", "id_no", "lon", "lat", *extra_columns)
        return deduplicate_located_records(
            self.table("occurrences").select(*columns), "occurrence_id"
        )

    def fixes(self) -> DataFrame:
        return deduplicate_located_records(
            self.table("track_fixes").select(
                "fix_id", "tag_id", "lon", "lat", "fixed_at"
            ),
            "fix_id",
        )

    def threatened_species(self) -> DataFrame:
        return (
            self.table("taxa")
            .filter(F.col("threat").isin(*THREATENED_CATEGORIES))
            .selectExpr("id_no", "true AS is_threatened")
        )
