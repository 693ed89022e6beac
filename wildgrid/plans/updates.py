"""Incrementally update stored tables from the protected-area change feed.

Each table tracks the latest edit applied to each parcel, including deletes. Stale or duplicate edits are therefore
no-ops, and an interrupted job can be recovered by rerunning it. ``load`` performs the initial load unless the table
already exists. Jobs start from scratch, or resume from the tables of the given ``run``.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wildgrid.operators.edits import get_latest_edits, is_upsert_or_delete
from wildgrid.operators.grid import grid_index
from wildgrid.operators.overlap import (
    SPECIES_AND_SITE,
    cell_pairs,
    overlap_sum,
    without_slivers,
)
from wildgrid.operators.rows import polygon_layer
from wildgrid.plans.indexes import CELL_SIZE, RANGE_INDEX, build_dissolved_index
from wildgrid.plans.inputs import Inputs
from wildgrid.sources.feed import replay_table
from wildgrid.sources.indexes import read_index_for_cells, write_index
from wildgrid.sources.keyed import KeyedTable
from wildgrid.sources.scratch import materialise, run_concurrently
from wildgrid.sources.tables import read_table
from wildgrid.sources.workspace import Workspace


@dataclass(frozen=True)
class ParcelRegister:
    """Protected-area table maintained by merging batches of edits. Deleted parcels are kept as tombstones."""

    workspace: Workspace

    def load(self, snapshot: DataFrame) -> None:
        change_defaults = (
            "bigint(NULL) AS change_id",
            "timestamp(NULL) AS changed_at",
            "false AS deleted",
        )
        if not self._parcels.exists():
            self._parcels.put(
                snapshot.selectExpr("*", *change_defaults, "true AS in_snapshot")
            )

    def merge(self, batch: DataFrame) -> None:
        """Merge a batch of edits, writing only the affected parcels, and quarantine edits of unknown kinds."""

        def apply_edits() -> None:
            edits = materialise(get_latest_edits(batch))
            self._parcels.put(
                _merge_edits(self._parcels.rows_for(edits.select("parcel_id")), edits)
            )

        def quarantine_invalid_edits() -> None:
            self._quarantine.put(
                batch.filter(~is_upsert_or_delete()).dropDuplicates(["change_id"])
            )

        run_concurrently(self.workspace.spark, apply_edits, quarantine_invalid_edits)

    def read(self) -> DataFrame:
        outcome = "CASE WHEN change_id IS NULL THEN 'unchanged' WHEN in_snapshot THEN 'updated' ELSE 'inserted' END"
        current = self._parcels.read().filter("NOT deleted")
        return current.withColumn("outcome", F.expr(outcome)).drop(
            "changed_at", "deleted", "in_snapshot"
        )

    def quarantined(self) -> DataFrame:
        return self._quarantine.read()

    @property
    def _parcels(self) -> KeyedTable:
        return KeyedTable(self.workspace, "parcels", ["parcel_id"])

    @property
    def _quarantine(self) -> KeyedTable:
        return KeyedTable(self.workspace, "edit_quarantine", ["change_id"])


@dataclass(frozen=True)
class IncrementalAreaIndex:
    """Grid index of protected areas that reindexes only edited parcels."""

    workspace: Workspace

    def load(self, parcels: DataFrame) -> None:
        if not self._index.exists():
            self._index.put(grid_index(parcels, CELL_SIZE))

    def read(self) -> DataFrame:
        return self._index.read()

    def pieces_of(self, parcels: DataFrame) -> DataFrame:
        return self._index.rows_for(parcels.select("parcel_id"))

    def news_in(self, batch: DataFrame) -> DataFrame:
        """Return each parcel's latest edit in the batch, if it is newer than the last edit applied to that parcel."""
        edits = materialise(get_latest_edits(batch), self.workspace.spark)
        if not self._decisions.exists():
            return edits
        applied = self._decisions.rows_for(edits.select("parcel_id"))
        applied = applied.select(
            "parcel_id", F.struct("changed_at", "change_id").alias("applied")
        )
        is_newer = "applied IS NULL OR struct(changed_at, change_id) > applied"
        return materialise(
            edits.join(applied, "parcel_id", "left").filter(is_newer).drop("applied")
        )

    def apply(self, new_edits: DataFrame) -> None:
        """Update the index, then record the edits as applied. If the job fails in between, a rerun reapplies them."""
        self._index.put(_index_edited_parcels(new_edits), also_replacing=new_edits)
        self._decisions.put(new_edits.select("parcel_id", "changed_at", "change_id"))

    @property
    def _index(self) -> KeyedTable:
        return KeyedTable(self.workspace, "live_area_index", ["parcel_id"])

    @property
    def _decisions(self) -> KeyedTable:
        return KeyedTable(self.workspace, "applied_edits", ["parcel_id"])


@dataclass(frozen=True)
class IncrementalOverlap:
    """Dissolved overlap totals. Per-parcel overlaps are also stored, so only edited parcels need recomputing."""

    workspace: Workspace

    def load(self, inputs: Inputs) -> None:
        if self._totals.exists():
            return
        source = inputs.index_source("species_ranges")
        ranges, _ = run_concurrently(
            inputs.spark,
            lambda: write_index(
                self.workspace,
                RANGE_INDEX,
                build_dissolved_index(inputs),
                CELL_SIZE,
                *source,
            ),
            lambda: self._areas.load(inputs.parcels()),
        )
        self._shares.put(_parcel_overlaps(ranges, self._areas.read()))
        self._totals.put(_site_totals(self._shares.read()))

    def refresh(self, batch: DataFrame) -> None:
        """Apply a batch of edits. The index is updated last because it holds the edited parcels' previous site ids."""
        new_edits = self._areas.news_in(batch)
        pieces = materialise(_index_edited_parcels(new_edits))
        affected_keys = materialise(
            self._areas.pieces_of(new_edits)
            .unionByName(pieces)
            .select("wdpa_id", "parcel_id")
            .distinct()
        )
        ranges = read_index_for_cells(self.workspace, RANGE_INDEX, pieces)
        self._shares.put(_parcel_overlaps(ranges, pieces), also_replacing=affected_keys)
        affected_sites = affected_keys.select("wdpa_id")
        self._totals.put(
            _site_totals(self._shares.rows_for(affected_sites)),
            also_replacing=affected_sites.distinct(),
        )
        self._areas.apply(new_edits)

    def read(self) -> DataFrame:
        return self._totals.read()

    @property
    def _areas(self) -> IncrementalAreaIndex:
        return IncrementalAreaIndex(self.workspace)

    @property
    def _shares(self) -> KeyedTable:
        return KeyedTable(self.workspace, "parcel_overlap", ["wdpa_id", "parcel_id"])

    @property
    def _totals(self) -> KeyedTable:
        return KeyedTable(self.workspace, "live_overlap", ["wdpa_id"])


def merge_area_changes(
    spark: SparkSession, data_dir: str, run: str | None = None
) -> DataFrame:
    """Merge the change feed into the protected-area snapshot batch by batch, and return the resulting table."""
    register = ParcelRegister(
        Workspace.for_input(spark, data_dir).for_run("merged_areas", run)
    )
    feed, _ = run_concurrently(
        spark,
        lambda: replay_table(register.workspace, data_dir, "area_changes"),
        lambda: register.load(read_table(spark, data_dir, "protected_areas")),
    )
    for batch in feed.deliveries():
        register.merge(batch)
    return register.read()


def refresh_overlap(
    spark: SparkSession, data_dir: str, run: str | None = None
) -> DataFrame:
    """Write the overlap result for the snapshot, then refresh it incrementally from the change feed."""
    overlap = IncrementalOverlap(
        Workspace.for_input(spark, data_dir).for_run("refreshed_overlap", run)
    )
    overlap.load(Inputs(spark, data_dir))
    overlap.refresh(read_table(spark, data_dir, "area_changes"))
    return overlap.read()


def _parcel_overlaps(ranges: DataFrame, pieces: DataFrame) -> DataFrame:
    return overlap_sum(
        cell_pairs(ranges, pieces, CELL_SIZE), [*SPECIES_AND_SITE, "parcel_id"]
    )


def _site_totals(parcel_overlaps: DataFrame) -> DataFrame:
    return without_slivers(
        parcel_overlaps.groupBy(*SPECIES_AND_SITE).agg(
            F.sum("total_area").alias("total_area")
        )
    )


def _index_edited_parcels(edits: DataFrame) -> DataFrame:
    """Build grid index rows from each parcel's latest edit. Deletes produce no rows."""
    upserts = edits.filter("change_kind = 'upsert'").select(
        "parcel_id", "wdpa_id", "geom"
    )
    return grid_index(polygon_layer(upserts), CELL_SIZE)


def _merge_edits(existing: DataFrame, edits: DataFrame) -> DataFrame:
    update_columns = (
        "wdpa_id",
        "category",
        "geom",
        "change_id",
        "changed_at",
        "deleted",
    )
    incoming = edits.withColumn("deleted", F.col("change_kind") == "delete")
    is_newer = "struct(edit.changed_at, edit.change_id) > struct(changed_at, change_id)"
    should_apply = F.expr(f"edit IS NOT NULL AND (change_id IS NULL OR {is_newer})")
    return (
        existing.join(
            incoming.select("parcel_id", F.struct(*update_columns).alias("edit")),
            "parcel_id",
            "full",
        )
        .withColumns(
            {
                name: F.when(should_apply, F.col(f"edit.{name}")).otherwise(F.col(name))
                for name in update_columns
            }
        )
        .fillna({"in_snapshot": False})
        .drop("edit")
    )
