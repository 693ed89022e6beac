"""Helpers for filtering and cleaning rows, and for adding and renaming columns.

A *layer* is a DataFrame with a WKB geometry column named ``geom``. Operators pass its other columns through.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wildgrid.functions import geometry as geo
from wildgrid.functions.measures import on_globe

# Status codes that define a species' current native range.
EXTANT_OR_PROBABLY_EXTANT = (1, 2)
NATIVE_OR_REINTRODUCED = (1, 2)
RESIDENT, BREEDING, NON_BREEDING = 1, 2, 3


def with_costly(rows: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column like ``withColumn``, but evaluate the expression exactly once per row.

    Catalyst inlines a projected expression into every filter that references it and pushes that filter below shuffles,
    down to the scan. Wrapping the expression in a generator prevents both.
    """
    return rows.withColumn(name, F.explode(F.array(value)))


def with_geometry(rows: DataFrame, geometry: Column) -> DataFrame:
    """Set ``geom`` and drop the rows where it is null."""
    return with_costly(rows, "geom", geometry).filter("geom IS NOT NULL")


def with_box(layer: DataFrame) -> DataFrame:
    """Add each geometry's bounding box as ``box``."""
    return with_costly(layer, "box", geo.box("geom"))


def filter_by_status(
    ranges: DataFrame,
    presence: Sequence[int] = EXTANT_OR_PROBABLY_EXTANT,
    origin: Sequence[int] = NATIVE_OR_REINTRODUCED,
    seasonal: Sequence[int] = (RESIDENT, BREEDING, NON_BREEDING),
) -> DataFrame:
    """Keep the range polygons whose three status codes are all allowed. Rows with a null code are dropped."""
    return ranges.filter(
        F.col("presence").isin(*presence)
        & F.col("origin").isin(*origin)
        & F.col("seasonal").isin(*seasonal)
    )


def filter_by_species_id(ranges: DataFrame, id_no: int) -> DataFrame:
    return ranges.filter(F.col("id_no") == id_no)


def prefix_columns(
    rows: DataFrame, prefix: str, exclude: Sequence[str] = ()
) -> DataFrame:
    """Prefix all column names except those in ``exclude``, to avoid ambiguous columns in a join."""
    return rows.toDF(
        *(name if name in exclude else prefix + name for name in rows.columns)
    )


def polygon_layer(rows: DataFrame, geom_col: str = "geom") -> DataFrame:
    """Keep the rows with a parseable (multi)polygon of positive area within lon/lat bounds, and repair the geometry."""
    return with_geometry(rows.withColumnRenamed(geom_col, "geom"), geo.ground("geom"))


def line_layer(rows: DataFrame, geom_col: str = "geom") -> DataFrame:
    """Keep the rows with a parseable (multi)linestring of positive length within lon/lat bounds, and strip Z and M."""
    return with_geometry(rows.withColumnRenamed(geom_col, "geom"), geo.course("geom"))


def described(rows: DataFrame, geom_col: str = "geom") -> DataFrame:
    """Add the ``geometry.describe`` struct as ``facts``, which is null for a missing or unparseable geometry."""
    return with_costly(rows, "facts", geo.describe(geom_col))


def facts(*names: str) -> list[str]:
    """Return the qualified names of the given ``facts`` struct fields, for use in a ``select``."""
    return [f"facts.{name}" for name in names]


def deduplicate_located_records(records: DataFrame, id_col: str) -> DataFrame:
    """Keep the records with a valid ``lon`` and ``lat``, and drop duplicates caused by redelivery."""
    return records.filter(on_globe()).dropDuplicates([id_col])
