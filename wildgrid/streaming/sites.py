"""Streaming consumers that spatially join positions to protected sites.

Late data is never dropped, so there is no watermark. Tables are keyed by day instead, and each micro-batch reads and
writes only the affected days for the sites or tags it contains.
"""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wildgrid.functions.measures import on_globe, utc_date
from wildgrid.operators.joins import (
    join_points_to_tiles,
    tile_for_point_join,
    prune_tiles_to_points,
)
from wildgrid.operators.tracks import daily_stays, merge_stays_into_visits
from wildgrid.plans.inputs import Inputs
from wildgrid.plans.sightings import sighting_aggregates
from wildgrid.sources.feed import Feed, replay_table
from wildgrid.sources.keyed import KeyedTable
from wildgrid.sources.scratch import materialise, run_concurrently
from wildgrid.sources.workspace import Workspace


@dataclass(frozen=True)
class SiteCountsConsumer:
    """Maintains daily sighting counts per site. ``site_tiles`` is a ``tile_for_point_join`` layer with ``wdpa_id``.

    Duplicates can arrive arbitrarily late, and distinct species counts are not additive across batches. Sightings
    within a site are therefore upserted into a table, avoiding unbounded streaming state, and aggregated from there.
    """

    workspace: Workspace
    site_tiles: DataFrame

    def select(self, stream: DataFrame) -> DataFrame:
        return stream.filter(on_globe() & F.isnotnull("observed_at")).select(
            "occurrence_id",
            "id_no",
            "lon",
            "lat",
            "individuals",
            utc_date("observed_at").alias("observed_on"),
        )

    def absorb(self, batch: DataFrame, batch_id: int) -> None:
        site_sightings = _join_to_sites(
            self.site_tiles, materialise(batch, self.workspace.spark)
        )
        site_sightings = materialise(
            site_sightings.drop("lon", "lat", "on_boundary").distinct()
        )
        sightings_table = KeyedTable(
            self.workspace, "site_sightings", [*self._days.key, "occurrence_id"]
        )
        sightings_table.put(site_sightings)
        affected_sightings = sightings_table.rows_for(
            site_sightings.select(*self._days.key)
        )
        self._days.put(
            affected_sightings.groupBy("wdpa_id", "observed_on").agg(
                *sighting_aggregates()
            )
        )

    def read(self) -> DataFrame:
        return self._days.read()

    @property
    def _days(self) -> KeyedTable:
        return KeyedTable(self.workspace, "site_days", ["observed_on", "wdpa_id"])


@dataclass(frozen=True)
class SiteVisitsConsumer:
    """Sessionises tracking fixes into site visits. ``site_tiles`` is a ``tile_for_point_join`` layer with ``wdpa_id``.

    A late fix can split or extend an existing visit, so fixes are stored with their matched sites and daily stays are
    recomputed for the days a batch affects. Visits that ended before a tag's earliest affected day are left unchanged;
    its remaining visits are rebuilt.
    """

    workspace: Workspace
    site_tiles: DataFrame

    def select(self, stream: DataFrame) -> DataFrame:
        return stream.filter(on_globe()).select(
            "fix_id", "tag_id", "fixed_at", "lon", "lat"
        )

    def absorb(self, batch: DataFrame, batch_id: int) -> None:
        spark = self.workspace.spark
        fixes = materialise(
            batch.distinct().withColumn("day", utc_date("fixed_at")), spark
        )
        fix_sites = (
            _join_to_sites(self.site_tiles, fixes)
            .groupBy("fix_id")
            .agg(F.collect_set("wdpa_id").alias("sites"))
        )
        fixes_table = KeyedTable(
            self.workspace, "located_fixes", ["day", "tag_id", "fix_id"]
        )
        stays_table = KeyedTable(self.workspace, "daily_stays", ["day", "tag_id"])

        def upsert_fixes_and_stays() -> None:
            fixes_table.put(fixes.join(fix_sites, "fix_id", "left").drop("lon", "lat"))
            stays_table.put(
                daily_stays(fixes_table.rows_for(fixes.select(*stays_table.key)))
            )

        _, (affected_tags, start_date) = run_concurrently(
            spark, upsert_fixes_and_stays, lambda: self._reopened(fixes)
        )
        recent_stays = (
            stays_table.read_from(start_date)
            .join(affected_tags.select("tag_id", "since"), "tag_id")
            .filter("day >= since")
        )
        rebuilt_visits = merge_stays_into_visits(recent_stays).withColumn(
            "left_on", F.coalesce(utc_date("left_at"), F.lit(date.max))
        )
        rebuilt_visits = rebuilt_visits.join(
            affected_tags.select("tag_id", "changed_on"), "tag_id"
        ).filter("left_on >= changed_on")
        stale_keys = affected_tags.select(
            "tag_id", F.explode("earlier_ends").alias("left_on")
        )
        self._visits.put(rebuilt_visits.drop("changed_on"), also_replacing=stale_keys)

    def read(self) -> DataFrame:
        return self._visits.read().drop("left_on")

    def _reopened(self, fixes: DataFrame) -> tuple[DataFrame, date | None]:
        """Return the date range to recompute for each tag in ``fixes``, and the minimum ``since`` across all tags.

        ``changed_on`` is the tag's earliest day in the batch. ``earlier_ends`` holds the end dates of its stored visits
        that are still open or end on or after that day. ``since`` is the earlier of ``changed_on`` and the first entry
        date of those visits.
        """
        affected_tags = fixes.groupBy("tag_id").agg(F.min("day").alias("changed_on"))
        if self._visits.exists():
            stored_visits = self._visits.read_from(
                fixes.agg(F.min("day")).first()[0]
            ).withColumnRenamed("tag_id", "visitor")
            tag_visits = affected_tags.join(
                stored_visits,
                F.expr("visitor = tag_id AND left_on >= changed_on"),
                "left",
            )
        else:
            tag_visits = affected_tags.selectExpr(
                "*", "date(NULL) AS left_on", "timestamp(NULL) AS entered_at"
            )
        since = F.least("changed_on", F.min(utc_date("entered_at"))).alias("since")
        affected_tags = materialise(
            tag_visits.groupBy(*affected_tags.columns).agg(
                F.collect_set("left_on").alias("earlier_ends"), since
            )
        )
        return affected_tags, affected_tags.agg(F.min("since")).first()[0]

    @property
    def _visits(self) -> KeyedTable:
        return KeyedTable(self.workspace, "site_visits", ["left_on", "tag_id"])


def stream_site_occurrences(
    spark: SparkSession, data_dir: str, run: str | None = None
) -> DataFrame:
    """Stream all sightings and return counts of sightings, species and individuals per site and UTC day."""
    workspace = Workspace.for_input(spark, data_dir).for_run(
        "site_occurrence_stream", run
    )
    feed, site_tiles = _prepare_feed_and_tiles(workspace, data_dir, "occurrences")
    consumer = SiteCountsConsumer(workspace, site_tiles)
    feed.drain(consumer)
    return consumer.read()


def stream_site_visits(
    spark: SparkSession, data_dir: str, run: str | None = None
) -> DataFrame:
    """Stream all fixes through the site geofences and return each tagged animal's visits, with entry and exit times."""
    workspace = Workspace.for_input(spark, data_dir).for_run("site_visit_stream", run)
    feed, site_tiles = _prepare_feed_and_tiles(workspace, data_dir, "track_fixes")
    consumer = SiteVisitsConsumer(workspace, site_tiles)
    feed.drain(consumer)
    return consumer.read()


def _prepare_feed_and_tiles(
    workspace: Workspace, data_dir: str, table_name: str
) -> tuple[Feed, DataFrame]:
    """Return the table's feed and the tiled site outlines, which are stored once and reused by every micro-batch."""
    outlines = Inputs(workspace.spark, data_dir).site_outlines()
    feed, site_tiles = run_concurrently(
        workspace.spark,
        lambda: replay_table(
            workspace,
            data_dir,
            table_name,
            without=["remarks", "elevation_m", "altitude_m"],
        ),
        lambda: workspace.read_or_build(
            "site_tiles", lambda: tile_for_point_join(outlines), {}
        ),
    )
    return feed, site_tiles


def _join_to_sites(site_tiles: DataFrame, positions: DataFrame) -> DataFrame:
    return join_points_to_tiles(prune_tiles_to_points(site_tiles, positions), positions)
