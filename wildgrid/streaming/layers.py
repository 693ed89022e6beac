"""Streaming consumers for geometry data: boundary edits, new range polygons and uploads."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wildgrid.operators.grid import grid_index
from wildgrid.operators.ingest import ingest_mixed
from wildgrid.operators.overlap import (
    SPECIES_AND_SITE,
    cell_pairs,
    merge_copies,
    overlap_sum,
    without_slivers,
)
from wildgrid.operators.rows import polygon_layer, filter_by_status
from wildgrid.plans.indexes import AREA_INDEX, CELL_SIZE, get_or_build_area_index
from wildgrid.plans.inputs import Inputs
from wildgrid.plans.updates import IncrementalAreaIndex
from wildgrid.sources.feed import replay_table
from wildgrid.sources.indexes import read_index_for_cells
from wildgrid.sources.keyed import KeyedTable
from wildgrid.sources.scratch import materialise, run_concurrently
from wildgrid.sources.workspace import Workspace


class AreaIndexConsumer(IncrementalAreaIndex):
    """Applies each micro-batch of boundary edits to the cell index of protected areas."""

    def select(self, stream: DataFrame) -> DataFrame:
        return stream.drop("category", "received_at")

    def absorb(self, batch: DataFrame, batch_id: int) -> None:
        self.apply(self.news_in(batch))


@dataclass(frozen=True)
class RangeOverlapConsumer:
    """Adds the overlap areas of each micro-batch of range polygons to running totals per species and site.

    ``indexes`` is the workspace that stores the protected area index.
    """

    workspace: Workspace
    indexes: Workspace

    def select(self, stream: DataFrame) -> DataFrame:
        return filter_by_status(stream).select("objectid", "id_no", "shape")

    def absorb(self, batch: DataFrame, batch_id: int) -> None:
        range_index = materialise(
            grid_index(polygon_layer(batch, "shape"), CELL_SIZE), self.workspace.spark
        )
        area_index = read_index_for_cells(self.indexes, AREA_INDEX, range_index)
        batch_overlaps = overlap_sum(
            cell_pairs(merge_copies(range_index, "id_no"), area_index, CELL_SIZE)
        )
        total_area = F.sum("total_area").alias("total_area")
        self._totals.absorb(
            batch_overlaps,
            lambda df: df.groupBy(*SPECIES_AND_SITE).agg(total_area),
            batch_id,
        )

    def read(self) -> DataFrame:
        return without_slivers(self._totals.read())

    @property
    def _totals(self) -> KeyedTable:
        return KeyedTable(self.workspace, "running_overlap", ["wdpa_id", "id_no"])


@dataclass(frozen=True)
class UploadConsumer:
    """Appends valid uploads to a layer, quarantines the rest, and maintains running counts per upload batch."""

    workspace: Workspace

    LAYER = "upload_layer"
    QUARANTINE = "upload_quarantine"

    def select(self, stream: DataFrame) -> DataFrame:
        return (
            ingest_mixed(stream)
            .withColumn("vertices", F.col("facts.vertices"))
            .drop("facts")
        )

    def absorb(self, batch: DataFrame, batch_id: int) -> None:
        """Write the micro-batch to its own layer and quarantine partitions, so a retry overwrites only its own rows."""
        uploads = materialise(
            batch.withColumn("intake", F.lit(batch_id)), self.workspace.spark
        )
        accepted = uploads.filter("status = 'ok'").select(
            "intake", "upload_id", "batch_id", "srid", "geom"
        )
        rejected = uploads.filter("status != 'ok'").drop("geom", "vertices")
        counts = uploads.selectExpr(
            "batch_id",
            "bigint(status = 'ok') AS accepted",
            "bigint(status = 'missing') AS missing",
            "bigint(status = 'malformed') AS malformed",
            "bigint(status = 'empty') AS empties",
            "bigint(coalesce(vertices, 0)) AS vertices",
            "received_at AS last_received_at",
        )
        run_concurrently(
            self.workspace.spark,
            lambda: self.workspace.put_partition(self.LAYER, batch_id, accepted),
            lambda: self.workspace.put_partition(self.QUARANTINE, batch_id, rejected),
            lambda: self._tallies.absorb(counts, _aggregate_batch_counts, batch_id),
        )

    def read(self) -> DataFrame:
        return self._tallies.read()

    @property
    def _tallies(self) -> KeyedTable:
        return KeyedTable(self.workspace, "delivery_tallies", ["batch_id"])


def stream_area_index(
    spark: SparkSession, data_dir: str, run: str | None = None
) -> DataFrame:
    """Index the protected area snapshot, stream all boundary edits into it, and return the updated cell index."""
    workspace = Workspace.for_input(spark, data_dir).for_run("area_index_stream", run)
    consumer = AreaIndexConsumer(workspace)
    parcels = Inputs(spark, data_dir).parcels()
    feed, _ = run_concurrently(
        spark,
        lambda: replay_table(workspace, data_dir, "area_changes"),
        lambda: consumer.load(parcels),
    )
    feed.drain(consumer)
    return consumer.read()


def stream_range_overlap(
    spark: SparkSession, data_dir: str, run: str | None = None
) -> DataFrame:
    """Stream all range polygons against the stored area index and return overlap totals, summed polygon by polygon."""
    inputs = Inputs(spark, data_dir)
    shared_workspace = Workspace.for_input(spark, data_dir)
    workspace = shared_workspace.for_run("range_overlap_stream", run)
    feed, _ = run_concurrently(
        spark,
        lambda: replay_table(workspace, data_dir, "species_ranges"),
        lambda: get_or_build_area_index(inputs, shared_workspace),
    )
    consumer = RangeOverlapConsumer(workspace, shared_workspace)
    feed.drain(consumer)
    return consumer.read()


def stream_upload_intake(
    spark: SparkSession, data_dir: str, run: str | None = None
) -> DataFrame:
    """Stream all uploads, in any encoding, into one layer and return the counts for each upload batch."""
    consumer = UploadConsumer(
        Workspace.for_input(spark, data_dir).for_run("upload_stream", run)
    )
    replay_table(consumer.workspace, data_dir, "shape_uploads").drain(consumer)
    return consumer.read()


def _aggregate_batch_counts(counts: DataFrame) -> DataFrame:
    sums = (
        F.sum(name).alias(name)
        for name in ("accepted", "missing", "malformed", "empties", "vertices")
    )
    return counts.groupBy("batch_id").agg(
        *sums, F.max("last_received_at").alias("last_received_at")
    )
