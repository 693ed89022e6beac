"""Jobs that ingest raw data into clean layers and export layers. Rejected rows are written to a quarantine table."""

import functools
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wildgrid.functions import crs, quadkeys
from wildgrid.functions import geometry as geo
from wildgrid.functions.boxes import BOUNDS
from wildgrid.functions.measures import epoch_seconds, is_finite, on_globe
from wildgrid.operators import ingest
from wildgrid.operators.grid import quadkey_tiles
from wildgrid.operators.layers import (
    measure_layer,
    point_layer,
    repair_layer,
    reproject_layer,
)
from wildgrid.operators.rows import (
    described,
    facts,
    deduplicate_located_records,
    with_costly,
)
from wildgrid.plans.inputs import Inputs
from wildgrid.sources.exchange import FORMATS, export_layer, import_layer
from wildgrid.sources.scratch import materialise, run_concurrently
from wildgrid.sources.tables import read_table
from wildgrid.sources.workspace import Workspace, publish

_UPLOAD_COLUMNS = ("upload_id", "batch_id", "srid")
_PAYLOAD_COLUMNS = ("payload_bytes", "payload_text")


def ingest_wkb(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the WKB uploads into a layer and return each upload's status, with its geometry if the status is ok."""
    return _ingest(
        spark,
        data_dir,
        "wkb",
        functools.partial(ingest.ingest_wkb, payload="payload_bytes"),
    )


def ingest_wkt(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the WKT uploads into a layer and return each upload's status, with its geometry if the status is ok."""
    return _ingest(
        spark,
        data_dir,
        "wkt",
        functools.partial(ingest.ingest_wkt, payload="payload_text"),
    )


def ingest_geojson(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the GeoJSON uploads into a layer and return each upload's status, with its geometry if the status is ok."""
    read = functools.partial(
        ingest.ingest_json, payload="payload_text", dialect="geojson"
    )
    return _ingest(spark, data_dir, "geojson", read)


def ingest_esri_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the Esri JSON uploads into a layer and return each upload's status, with its geometry if the status is ok."""
    read = functools.partial(
        ingest.ingest_json, payload="payload_text", dialect="esri_json"
    )
    return _ingest(spark, data_dir, "esri_json", read)


def uploads_to_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load uploads of all encodings into one WGS84 layer, reprojecting Mollweide geometries from metres to degrees."""
    srid = F.coalesce("srid", F.lit(crs.WGS84))
    wgs84_geom = F.when(srid == crs.MOLLWEIDE, geo.from_mollweide("geom")).when(
        F.col("facts.on_globe"), F.col("geom")
    )
    status = (
        F.when(F.col("status") != "ok", "unreadable")
        .when(~srid.isin(crs.WGS84, crs.MOLLWEIDE), "unsupported")
        .when(F.isnull("geom"), "off_globe")
        .when(srid == crs.MOLLWEIDE, "converted")
        .otherwise("kept")
    )
    is_accepted = F.col("status").isin("converted", "kept")
    uploads = ingest.ingest_mixed(read_table(spark, data_dir, "shape_uploads"))
    validated = materialise(
        with_costly(uploads, "geom", wgs84_geom)
        .withColumn("status", status)
        .select(
            *_UPLOAD_COLUMNS,
            "status",
            *_null_unless(is_accepted, "geom"),
            *_null_unless(~is_accepted, "encoding", *_PAYLOAD_COLUMNS),
        )
    )
    layer = validated.filter(is_accepted).select(
        "upload_id", "batch_id", F.lit(crs.WGS84).alias("srid"), "geom"
    )
    _write_layer_and_quarantine(
        data_dir,
        "uploads_in_degrees",
        layer,
        validated.filter(~is_accepted).drop("geom"),
        srid=crs.WGS84,
    )
    return described(validated).select("upload_id", "status", *facts(*BOUNDS), "geom")


def repair_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate every range polygon, write the valid and repaired ones to a clean layer, and return each one's status."""
    validated = repair_layer(read_table(spark, data_dir, "species_ranges"), "shape")
    validated = materialise(
        validated.withColumn("shape", F.when(F.isnull("geom"), F.col("shape")))
    )
    clean = validated.filter("geom IS NOT NULL").drop("shape")
    rejected = validated.filter("geom IS NULL").drop("geom")
    _write_layer_and_quarantine(
        data_dir, "clean_ranges", clean, rejected, srid=crs.WGS84
    )
    return measure_layer(described(validated)).select(
        "objectid", "status", *facts("polygons", "holes"), "area_deg2", "geom"
    )


def occurrence_point_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write occurrences as a point layer, with elevation as Z and epoch seconds as M where available."""
    occurrences = read_table(spark, data_dir, "occurrences")
    ordinates = deduplicate_located_records(
        occurrences.drop("remarks"), "occurrence_id"
    ).select(
        "occurrence_id",
        "id_no",
        F.col("lon").alias("x"),
        F.col("lat").alias("y"),
        F.when(is_finite("elevation_m"), F.col("elevation_m")).alias("z"),
        epoch_seconds("observed_at").alias("m"),
    )
    metadata_columns = {
        "coord_dim": F.expr("2 + int(z IS NOT NULL) + int(m IS NOT NULL)"),
        "srid": F.lit(crs.WGS84),
    }
    layer = point_layer(ordinates.withColumns(metadata_columns), "x", "y", "z", "m")
    reason = (
        F.when(F.isnull("lon") | F.isnull("lat"), "missing")
        .when(F.isnan("lon") | F.isnan("lat"), "not_a_number")
        .when(~on_globe(), "off_globe")
    )
    rejected = (
        occurrences.withColumn("reason", reason)
        .filter("reason IS NOT NULL")
        .dropDuplicates(["occurrence_id"])
    )
    return _write_layer_and_quarantine(
        data_dir, "occurrence_points", layer, rejected, srid=crs.WGS84
    )


def quadkey_tile_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the land-cover table as a polygon layer with one row per tile, for spatial joins."""
    raw_tiles = read_table(spark, data_dir, "cover_tiles")
    tile_stats = raw_tiles.groupBy("quadkey").agg(
        F.count("*").alias("source_rows"),
        F.expr(
            "max(tree_cover_pct) FILTER (WHERE tree_cover_pct BETWEEN 0 AND 100) AS tree_cover_pct"
        ),
    )
    layer = quadkey_tiles(tile_stats).select(
        "quadkey",
        "zoom",
        "tile_x",
        "tile_y",
        "box.*",
        "source_rows",
        "tree_cover_pct",
        "geom",
    )
    malformed = raw_tiles.filter(f"NOT {quadkeys.is_quadkey_sql('quadkey')}")
    return _write_layer_and_quarantine(
        data_dir, "cover_tile_layer", layer, malformed, srid=crs.WGS84
    )


def reproject_parcels(
    spark: SparkSession, data_dir: str, target: crs.Crs = "ESRI:54009"
) -> DataFrame:
    """Write the protected areas, unrepaired, in an equal-area CRS in metres. Only valid polygons get an area."""
    srid = crs.resolve_srid(target)
    is_valid_polygon = F.when(
        F.col("facts.kind").isin(*geo.POLYGON_KINDS), geo.is_valid("geom")
    )
    parcels = (
        described(read_table(spark, data_dir, "protected_areas"))
        .filter("facts.vertices > 0 AND facts.on_globe")
        .select("parcel_id", "geom", is_valid_polygon.alias("measurable"))
    )
    area = F.when(F.col("measurable"), geo.area("geom")).alias("area_m2")
    projected = described(reproject_layer(parcels, crs.WGS84, target))
    layer = projected.select(
        "parcel_id", "srid", *facts("vertices", *BOUNDS), area, "geom"
    )
    return Workspace.for_input(spark, data_dir).replace(
        "projected_parcels", layer, properties={"srid": srid}
    )


def export_layer_formats(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Export the cleaned protected areas in all four encodings, then read each export back and summarise it.

    Each export overwrites ``parcels_as_<encoding>`` in ``folder``, which defaults to ``exports`` in the input's workspace.
    """
    folder = folder or f"{Workspace.for_input(spark, data_dir).root}/exports"
    layer = materialise(Inputs(spark, data_dir).parcels("name"))

    def round_trip(encoding: str) -> DataFrame:
        export_path = f"{folder}/parcels_as_{encoding}"
        publish(
            spark,
            export_path,
            lambda staging_path: export_layer(layer, staging_path, encoding),
        )
        return import_layer(
            spark, export_path, encoding, layer.drop("geom").schema
        ).withColumn("format", F.lit(encoding))

    imported_layers = run_concurrently(
        spark, *(functools.partial(round_trip, encoding) for encoding in FORMATS)
    )
    return measure_layer(
        described(functools.reduce(DataFrame.unionByName, imported_layers))
    ).select(
        "parcel_id",
        "format",
        "wdpa_id",
        "name",
        *facts("polygons", "holes"),
        "area_deg2",
        *facts(*BOUNDS),
    )


def _ingest(
    spark: SparkSession, data_dir: str, encoding: str, read: Callable[..., DataFrame]
) -> DataFrame:
    uploads = read_table(spark, data_dir, "shape_uploads").filter(
        F.col("encoding") == encoding
    )
    is_ok = F.col("status") == "ok"
    validated = materialise(
        read(uploads, expect=F.col("declared_kind")).select(
            *_UPLOAD_COLUMNS,
            "status",
            *_null_unless(is_ok, "facts", "geom"),
            *_null_unless(~is_ok, "declared_kind", *_PAYLOAD_COLUMNS),
        )
    )
    layer = validated.filter(is_ok).select(*_UPLOAD_COLUMNS, "geom")
    rejected = validated.filter(~is_ok).drop("facts", "geom")
    _write_layer_and_quarantine(data_dir, f"{encoding}_uploads", layer, rejected)
    summary_columns = facts("kind", "vertices", "has_z", "has_m", *BOUNDS)
    return validated.select(
        "upload_id", "status", *summary_columns, geo.area("geom").alias("area"), "geom"
    )


def _null_unless(condition: Column, *column_names: str) -> list[Column]:
    return [F.when(condition, F.col(name)).alias(name) for name in column_names]


def _write_layer_and_quarantine(
    data_dir: str, name: str, layer: DataFrame, rejected: DataFrame, **properties: int
) -> DataFrame:
    """Overwrite a layer and its quarantine table, and return the layer read back from storage."""
    workspace = Workspace.for_input(layer.sparkSession, data_dir)
    stored_layer, _ = run_concurrently(
        workspace.spark,
        lambda: workspace.replace(name, layer, properties=properties),
        lambda: workspace.replace(f"{name}_quarantine", rejected),
    )
    return stored_layer
