"""Deduplicate geometries across ids by hashing a canonical form, which avoids pairwise comparison."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wildgrid.functions import geometry as geo
from wildgrid.operators.rows import with_costly
from wildgrid.sources.scratch import materialise


def with_geometry_digest(layer: DataFrame) -> DataFrame:
    """Add a ``digest`` that matches for topologically equal valid polygons and for other, byte-identical geometries."""
    return with_costly(layer, "digest", F.unhex(F.sha2(geo.canonical("geom"), 256)))


def distinct_shapes(
    layer: DataFrame, row_id: str, *also_by: str
) -> tuple[DataFrame, DataFrame]:
    """Split a layer into its distinct geometries and its attribute rows, linked by ``shape_id``.

    ``shape_id`` is the minimum ``row_id`` among rows with the same geometry and the same non-null ``also_by`` values.
    Self-joining the distinct geometries avoids generating pairs of duplicates, however many there are.
    """
    hashed_rows = materialise(with_geometry_digest(layer))
    dedup_keys = ["digest", *also_by]
    shapes = hashed_rows.groupBy(*dedup_keys).agg(
        F.min(row_id).alias("shape_id"), F.min_by("geom", row_id).alias("geom")
    )
    return shapes.drop(*dedup_keys), hashed_rows.drop("geom").join(
        shapes.drop("geom"), dedup_keys
    ).drop("digest")
