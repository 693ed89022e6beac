"""Input tables, each stored as a Parquet file or directory named ``<table>.parquet`` in a common data directory."""

from pyspark.sql import DataFrame, SparkSession

from wildgrid.session import prepare
from wildgrid.sources.files import Files

_RANGES_SCHEMA = "objectid bigint, id_no bigint, presence int, origin int, seasonal int, shape binary"

SCHEMAS = {
    "species_ranges": _RANGES_SCHEMA,
    "merged_ranges": _RANGES_SCHEMA,
    "protected_areas": (
        "parcel_id bigint, wdpa_id bigint, name string, category string, status_year int, reported_km2 double,"
        " geom binary"
    ),
    "area_changes": (
        "change_id bigint, parcel_id bigint, wdpa_id bigint, change_kind string, category string, geom binary,"
        " changed_at timestamp, received_at timestamp"
    ),
    "taxa": (
        "id_no bigint, binomial string, genus string, taxon_class string, threat string, body_mass_g double,"
        " elev_min_m int, elev_max_m int"
    ),
    "occurrences": (
        "occurrence_id bigint, id_no bigint, lon double, lat double, elevation_m double, individuals int,"
        " observed_at timestamp, received_at timestamp, remarks string"
    ),
    "track_fixes": (
        "fix_id bigint, tag_id bigint, id_no bigint, lon double, lat double, altitude_m double, fixed_at timestamp,"
        " received_at timestamp"
    ),
    "line_features": "line_id bigint, kind string, name string, geom binary",
    "shape_uploads": (
        "upload_id bigint, batch_id bigint, encoding string, declared_kind string, srid int, payload_bytes binary,"
        " payload_text string, received_at timestamp"
    ),
    "survey_vertices": (
        "plot_id bigint, polygon_no int, ring_no int, vertex_no int, lon double, lat double, measured_at timestamp"
    ),
    "cover_tiles": "quadkey string, tree_cover_pct int, elevation_m int, rainfall_mm int",
    "territories": "territory_id bigint, name string, geom binary",
}

# Tables whose rows are expensive to process, mapped to the unique ID column used to repartition them evenly.
_SHAPE_ID_COLUMNS = {
    "species_ranges": "objectid",
    "merged_ranges": "objectid",
    "protected_areas": "parcel_id",
    "line_features": "line_id",
    "shape_uploads": "upload_id",
    "territories": "territory_id",
}
_MIN_BYTES_PER_TASK = 128 << 10
_ROW_GROUP_BYTES = 128 << 20


def table_path(data_dir: str, table: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{table}.parquet"


def table_bytes(spark: SparkSession, data_dir: str, table: str) -> int:
    return Files(spark).size(table_path(data_dir, table))


def table_fingerprint(spark: SparkSession, data_dir: str, table: str) -> str:
    return Files(spark).fingerprint(table_path(data_dir, table))


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a table using its declared schema.

    A scan cannot split a Parquet row group, so a geometry table with fewer row groups than there are cores is
    repartitioned first. Larger tables are processed without a shuffle.
    """
    df = prepare(spark).read.schema(SCHEMAS[table]).parquet(table_path(data_dir, table))
    if table not in _SHAPE_ID_COLUMNS:
        return df
    size_bytes = table_bytes(spark, data_dir, table)
    num_tasks = min(
        spark.sparkContext.defaultParallelism, size_bytes // _MIN_BYTES_PER_TASK
    )
    return (
        df.repartition(num_tasks, _SHAPE_ID_COLUMNS[table])
        if num_tasks > 1 + size_bytes // _ROW_GROUP_BYTES
        else df
    )
