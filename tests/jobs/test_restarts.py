"""Test merges, staging and streaming with late data, duplicate batches and crashes just before a commit."""

from functools import partial
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.support.compare import assert_rows
from tests.support.frames import create_dataframe
from tests.support.odd_rows import at
from tests.support.shapes import box
from wildgrid.functions import boxes
from wildgrid.functions import geometry as geo
from wildgrid.operators.grid import grid_index
from wildgrid.operators.joins import tile_for_point_join
from wildgrid.plans import updates
from wildgrid.plans.indexes import AREA_INDEX
from wildgrid.plans.inputs import Inputs
from wildgrid.sources.feed import Feed, replay_table
from wildgrid.sources.indexes import write_index
from wildgrid.sources.tables import SCHEMAS
from wildgrid.sources.workspace import Workspace
from wildgrid.streaming.layers import (
    AreaIndexConsumer,
    RangeOverlapConsumer,
    UploadConsumer,
    stream_area_index,
)
from wildgrid.streaming.sites import SiteCountsConsumer, SiteVisitsConsumer


class CrashBeforeCommitWorkspace(Workspace):
    """A workspace that simulates a crash after the given table's files are written but before they are committed."""

    def __init__(self, workspace: Workspace, table: str):
        super().__init__(workspace.spark, workspace.root)
        self.table = table

    def _commit(self, name, *args):
        if name == self.table:
            raise InterruptedError("stopped")
        super()._commit(name, *args)


def edit(
    change_id: int, parcel_id: int, hour: int, geom=None, kind: str | None = None
) -> tuple:
    return (
        change_id,
        parcel_id,
        7,
        kind or ("upsert" if geom else "delete"),
        None,
        geom,
        at(hour),
        at(change_id),
    )


def stream_with_restart(
    workspace: Workspace,
    table: str,
    batches: list[list],
    consumer_factory,
    stop_before: str,
):
    """Stream one batch, crash during the second, and resume with a fresh workspace to simulate a process restart."""
    feed = Feed(workspace.spark, f"{workspace.root}/feed", SCHEMAS[table])
    first_df, second_df = (
        create_dataframe(workspace.spark, SCHEMAS[table], rows).coalesce(1)
        for rows in batches
    )
    first_df.write.parquet(feed.folder)
    feed.drain(consumer_factory(workspace))
    second_df.write.parquet(feed.folder, mode="append")
    with pytest.raises(Exception, match="stopped"):
        feed.drain(consumer_factory(CrashBeforeCommitWorkspace(workspace, stop_before)))
    resumed_consumer = consumer_factory(Workspace(workspace.spark, workspace.root))
    feed.drain(resumed_consumer)
    return resumed_consumer.read()


@pytest.fixture
def reserve(spark):
    return create_dataframe(
        spark,
        "parcel_id bigint, wdpa_id bigint, geom binary",
        [(1, 7, box(0, 0, 1, 1))],
    )


def test_merge_area_changes(run, world):
    snapshot = {row.parcel_id: row for row in world.table("protected_areas")}
    expected = {}
    for key, row in (
        snapshot | {change.parcel_id: change for change in world.edits}
    ).items():
        preserved_values = [
            getattr(snapshot.get(key), name, None)
            for name in ("name", "status_year", "reported_km2")
        ]
        if row.table == "protected_areas":
            expected[key] = (
                row.wdpa_id,
                row.category,
                row.geom,
                *preserved_values,
                None,
                "unchanged",
            )
        elif row.change_kind == "upsert":
            outcome = "updated" if key in snapshot else "inserted"
            expected[key] = (
                row.wdpa_id,
                row.category,
                row.geom,
                *preserved_values,
                row.change_id,
                outcome,
            )
    value_columns = (
        "wdpa_id category geom name status_year reported_km2 change_id outcome"
    )
    assert_rows(
        run(updates.merge_area_changes), "parcel_id", value_columns, expected, 0, 0
    )


def test_merge_handles_crashes_duplicate_batches_and_late_edits(spark, workspace):
    register = updates.ParcelRegister(workspace)
    register.load(
        create_dataframe(
            spark, SCHEMAS["protected_areas"], [(n, 7, *[None] * 5) for n in (1, 2)]
        )
    )
    changes_df = create_dataframe(
        spark, SCHEMAS["area_changes"], [edit(1, 1, 5), edit(2, 2, 5, kind="review")]
    )
    with pytest.raises(InterruptedError):
        updates.ParcelRegister(CrashBeforeCommitWorkspace(workspace, "parcels")).merge(
            changes_df
        )
    assert register.read().count() == 2
    for batch_df in (
        changes_df,
        changes_df,
        create_dataframe(
            spark, SCHEMAS["area_changes"], [edit(3, 1, 4, box(0, 0, 1, 1))]
        ),
    ):
        register.merge(batch_df)
    assert register.read().select("parcel_id", "outcome").collect() == [
        (2, "unchanged")
    ]
    assert register.quarantined().select("change_id").collect() == [(2,)]


def test_refresh_is_idempotent_after_crash(spark, world, workspace):
    def collect_totals() -> set:
        return set(
            overlap.read().withColumn("total_area", F.round("total_area", 4)).collect()
        )

    overlap = updates.IncrementalOverlap(workspace)
    overlap.load(Inputs(spark, world.folder))
    totals_before = collect_totals()
    files_before = set(overlap.read().inputFiles())
    site_id = min(row.wdpa_id for row in totals_before)
    parcel_ids = (row.parcel_id for row in world.parcels if row.wdpa_id == site_id)
    deletes_df = create_dataframe(
        spark,
        SCHEMAS["area_changes"],
        [edit(n, parcel_id, 0) for n, parcel_id in enumerate(parcel_ids)],
    )
    with pytest.raises(InterruptedError):
        updates.IncrementalOverlap(
            CrashBeforeCommitWorkspace(workspace, "applied_edits")
        ).refresh(deletes_df)
    for _ in range(2):
        overlap.refresh(deletes_df)
        assert collect_totals() == {
            row for row in totals_before if row.wdpa_id != site_id
        }
    assert files_before <= set(overlap.read().inputFiles())


def test_scattered_edits_have_low_write_amplification(spark, workspace):
    def get_file_stats() -> dict[Path, tuple[int, int]]:
        files = Path(workspace.root).rglob("*.parquet")
        return {file: (file.stat().st_size, file.stat().st_mtime_ns) for file in files}

    geom = geo.rectangle(
        boxes.box("id / 1e3", "sqrt(id) / 1e3", "id / 1e3 + 1e-4", "0.9D")
    )
    snapshot_df = spark.range(100_000).select(
        F.col("id").alias("parcel_id"), geom.alias("geom")
    )
    snapshot_df = create_dataframe(spark, SCHEMAS["protected_areas"], []).unionByName(
        snapshot_df, allowMissingColumns=True
    )
    register = updates.ParcelRegister(workspace)
    index = updates.IncrementalAreaIndex(workspace)
    register.load(snapshot_df)
    index.load(snapshot_df.select("parcel_id", "wdpa_id", "geom"))
    before = get_file_stats()

    changes_df = create_dataframe(
        spark,
        SCHEMAS["area_changes"],
        [edit(n, 997 * n, 1, box(-2, 0, -1, 1)) for n in range(100)],
    )
    register.merge(changes_df)
    index.apply(index.news_in(changes_df))
    after = get_file_stats()
    assert before.items() <= after.items()
    assert sum(size for size, _ in after.values()) < 1.01 * sum(
        size for size, _ in before.values()
    )
    assert register.read().selectExpr(
        "count(*)", "count_if(outcome = 'updated')"
    ).first() == (100_000, 100)
    assert index.read().selectExpr("count(*)", "count_if(cell_x = -2)").first() == (
        100_000,
        100,
    )


def test_multi_file_table_is_replayed_in_place(spark, workspace, tmp_path):
    table_path = str(tmp_path / "area_changes.parquet")
    create_dataframe(
        spark, SCHEMAS["area_changes"], [edit(n, n, 0) for n in range(60)]
    ).repartition(6).write.parquet(table_path)
    feed = replay_table(workspace, str(tmp_path), "area_changes")
    batch_sizes = [batch_df.count() for batch_df in feed.deliveries()]
    assert (feed.folder, len(batch_sizes), sum(batch_sizes)) == (
        table_path,
        3,
        60,
    ) and not Path(workspace.root).exists()


@pytest.mark.parametrize("stop_before", ["live_area_index", "applied_edits"])
def test_area_index_stream_resumes_after_crash(workspace, reserve, stop_before):
    AreaIndexConsumer(workspace).load(reserve)
    batches = [
        [edit(1, 2, 9)],
        [
            edit(2, 2, 8, box(3, 3, 4, 4)),
            edit(3, 1, 1, box(5, 5, 6.5, 6)),
            edit(1, 2, 9),
        ],
    ]
    index_df = stream_with_restart(
        workspace, "area_changes", batches, AreaIndexConsumer, stop_before
    )
    assert sorted(
        index_df.select("parcel_id", "cell_x", "fully_covered").collect()
    ) == [(1, 5, True), (1, 6, False)]


def test_named_run_resumes_without_reprocessing(spark, world, tmp_path):
    first_df, rerun_df = (
        stream_area_index(spark, world.folder, run=tmp_path.name) for _ in range(2)
    )
    assert first_df.count() > 0 and sorted(first_df.inputFiles()) == sorted(
        rerun_df.inputFiles()
    )


def test_running_totals_ignore_replayed_batch(spark, workspace, reserve):
    ranges_df = create_dataframe(
        spark, SCHEMAS["species_ranges"], [(1, None, 1, 1, 1, box(0, 0, 2, 2))]
    )
    write_index(workspace, AREA_INDEX, grid_index(reserve), 1.0, "reserve")
    consumer = RangeOverlapConsumer(workspace, workspace)
    for batch_id in (0, 1, 1):
        consumer.absorb(consumer.select(ranges_df), batch_id)
    assert consumer.read().collect() == [(None, 7, pytest.approx(2 * 12391.2059))]


def test_upload_stream_resumes_after_crash(workspace):
    payloads = [[(1, "POINT (1 2)")], [(2, "LINESTRING (0 0, 1 1)"), (3, "POINT (1")]]
    batches = [
        [(n, 5, "wkt", None, 54009, None, text, at(n)) for n, text in rows]
        for rows in payloads
    ]
    counts_df = stream_with_restart(
        workspace, "shape_uploads", batches, UploadConsumer, UploadConsumer.QUARANTINE
    )
    assert counts_df.drop("last_received_at").collect() == [(5, 2, 0, 1, 0, 3)]
    accepted_df = workspace.read(UploadConsumer.LAYER).select("upload_id", "srid")
    assert sorted(accepted_df.collect()) == [(1, 54009), (2, 54009)]
    quarantined_df = workspace.read(UploadConsumer.QUARANTINE).select(
        "status", "payload_text"
    )
    assert quarantined_df.collect() == [("malformed", "POINT (1")]


def test_sighting_stream_resumes_after_crash(workspace, reserve):
    sightings = [[(1, 10), (2, None)], [(1, 10), (3, 10), (4, 11)]]
    batches = [
        [(n, species, 0.5, 0.5, None, 2, at(0), at(n), None) for n, species in rows]
        for rows in sightings
    ]
    consumer_factory = partial(
        SiteCountsConsumer, site_tiles=tile_for_point_join(reserve)
    )
    counts_df = stream_with_restart(
        workspace, "occurrences", batches, consumer_factory, "site_days"
    )
    assert counts_df.collect() == [(7, at(0).date(), 4, 2, 8)]


def test_late_fixes_split_and_extend_visits_across_restart(workspace, reserve):
    inside_lon, outside_lon = 0.5, 3.0
    track = [
        [(0, inside_lon), (2000, inside_lon), (4000, outside_lon)],
        [(1000, outside_lon), (3000, inside_lon), (2000, inside_lon)],
    ]
    batches = [
        [(hour, 1, None, lon, 0.5, None, at(hour), at(0)) for hour, lon in fixes]
        for fixes in track
    ]
    consumer_factory = partial(
        SiteVisitsConsumer, site_tiles=tile_for_point_join(reserve)
    )
    visits_df = stream_with_restart(
        workspace, "track_fixes", batches, consumer_factory, "site_visits"
    )
    actual = visits_df.selectExpr(
        "entry_fix_id", "fixes", "timestampdiff(HOUR, entered_at, left_at)"
    ).collect()
    assert sorted(actual) == [(0, 1, 1000), (2000, 2, 2000)]
