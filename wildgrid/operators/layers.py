"""Operators on a single layer: building, converting, repairing, measuring, profiling and taking apart."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wildgrid.functions import crs
from wildgrid.functions import geometry as geo
from wildgrid.operators.rows import described, facts, with_costly

EXTENT_COLUMNS = ("xmin", "ymin", "xmax", "ymax", "zmin", "zmax", "mmin", "mmax")

_DERIVATIONS = {
    "centroid": geo.centroid,
    "envelope": geo.envelope,
    "hull": geo.hull,
    "boundary": geo.boundary,
}
_DIMENSION_SQL = "CASE WHEN kind LIKE '%POINT' THEN 0 WHEN kind LIKE '%STRING' THEN 1 WHEN kind LIKE '%POLYGON' THEN 2 END"


def point_layer(
    rows: DataFrame, x: str, y: str, z: str | None = None, m: str | None = None
) -> DataFrame:
    """Add a point as ``geom``. The coordinate columns stay, so that filters on them still reach the files."""
    return rows.withColumn("geom", geo.point(x, y, z, m))


def reproject_layer(layer: DataFrame, source: crs.Crs, target: crs.Crs) -> DataFrame:
    """Convert a layer and tag it with the new ``srid``. An unsupported system is refused before any work starts."""
    moved = with_costly(layer, "geom", crs.transform("geom", source, target))
    return moved.withColumn("srid", F.lit(crs.resolve_srid(target)))


def repair_layer(rows: DataFrame, stored: str) -> DataFrame:
    """Check stored polygons, adding a ``status`` and, for valid and repaired ones, the valid shape as ``geom``.

    The other statuses are missing, unreadable, empty, wrong_kind, off_globe and collapsed (encloses no ground).
    """
    status = (
        F.when(F.isnull(stored), "missing")
        .when(F.isnull("facts"), "unreadable")
        .when(F.col("facts.vertices") == 0, "empty")
        .when(~F.col("facts.kind").isin(*geo.POLYGON_KINDS), "wrong_kind")
        .when(~F.col("facts.on_globe"), "off_globe")
        .when(geo.is_valid(stored), "valid")
    )
    shape = F.when(F.col("status") == "valid", geo.flat(stored)).when(
        F.isnull("status"), geo.ground(stored)
    )
    return (
        with_costly(described(rows, stored), "status", status)
        .transform(with_costly, "geom", shape)
        .withColumn(
            "status",
            F.expr("coalesce(status, IF(geom IS NULL, 'collapsed', 'repaired'))"),
        )
        .drop("facts")
    )


def measure_layer(layer: DataFrame, by: Sequence[str] | None = None) -> DataFrame:
    """Planar ``area_deg2`` and ``length_deg``, true ``area_km2`` and geodesic ``length_m``, per row or per group."""
    measures = {
        "area_deg2": geo.area("geom"),
        "length_deg": geo.length("geom"),
        "area_km2": geo.sphere_km2("geom"),
        "length_m": geo.geodesic_m("geom"),
    }
    if by is None:
        return layer.withColumns(measures)
    return layer.groupBy(*by).agg(
        *(F.sum(measure).alias(name) for name, measure in measures.items())
    )


def profile_layer(
    rows: DataFrame, stored: str = "geom", by: Sequence[str] = ()
) -> DataFrame:
    """Count stored shapes and their traits per ``kind``; MISSING and UNREADABLE ones are only counted."""
    kind = F.when(F.isnull(stored), "MISSING").otherwise(
        F.coalesce("facts.kind", F.lit("UNREADABLE"))
    )
    closed_line = F.expr("facts.kind = 'LINESTRING' AND facts.closed")
    tallies = {
        "empties": F.col("facts.vertices") == 0,
        "with_z": F.col("facts.has_z"),
        "with_m": F.col("facts.has_m"),
        "closed_lines": F.col("facts.closed"),
        "ring_lines": F.when(
            closed_line, (geo.length(stored) > 0) & geo.is_simple(stored)
        ).otherwise(closed_line),
        "members": F.col("facts.members"),
        "holes": F.col("facts.holes"),
        "vertices": F.col("facts.vertices"),
    }
    return (
        described(rows.select(*by, stored), stored)
        .groupBy(*by, kind.alias("kind"))
        .agg(
            F.count("*").alias("features"),
            *(F.sum(value.cast("long")).alias(name) for name, value in tallies.items()),
            F.max("facts.vertices").cast("long").alias("max_vertices"),
        )
        .select(
            *by,
            "kind",
            "features",
            F.expr(_DIMENSION_SQL).alias("dimension"),
            *tallies,
            "max_vertices",
        )
    )


def layer_extent(
    rows: DataFrame, stored: str = "geom", by: Sequence[str] | None = None
) -> DataFrame:
    """The least and greatest X, Y, Z and M of each readable shape that has vertices, or of each group of them."""
    extents = (
        described(rows, stored)
        .filter("facts.vertices > 0")
        .select(*rows.columns, *facts(*EXTENT_COLUMNS))
    )
    return extents if by is None else extents.groupBy(*by).agg(*extent_aggregates())


def extent_aggregates() -> list[Column]:
    """Aggregates that widen the columns of ``layer_extent`` over a group."""
    return [
        (F.min if end.endswith("min") else F.max)(end).alias(end)
        for end in EXTENT_COLUMNS
    ]


def explode_layer(layer: DataFrame, level: str) -> DataFrame:
    """One row per ``member``, ``ring`` or ``vertex``, in stored order.

    ``member_no`` and ``vertex_no`` count from 1, and ``ring_no`` from 0 for the outer ring. Vertex rows have ``x``,
    ``y``, ``z``, ``m``, ``is_start`` and ``is_end`` instead of a shape.
    """
    if level not in ("member", "ring", "vertex"):
        raise ValueError(f"cannot explode to {level!r}; use member, ring or vertex")
    others = [name for name in layer.columns if name not in ("geom", "facts")]
    if level == "vertex":
        return _explode_vertices(
            layer if "facts" in layer.columns else described(layer), others
        )
    members = _explode_members(layer, others)
    if level == "member":
        return members
    return members.select(
        *others, "member_no", F.posexplode(geo.rings("geom")).alias("ring_no", "geom")
    )


def derive_layer(
    layer: DataFrame, *derivations: str, distance: float | None = None
) -> DataFrame:
    """One row per shape and ``derived`` shape: centroid, envelope, hull, boundary, or buffer of a planar distance."""
    known = (
        _DERIVATIONS
        if distance is None
        else _DERIVATIONS | {"buffer": lambda geom: geo.buffer(geom, distance)}
    )
    if unknown := set(derivations) - known.keys():
        raise ValueError(
            f"cannot derive {sorted(unknown)}; use {', '.join(_DERIVATIONS)}, or buffer with a distance"
        )
    shapes = [
        F.struct(F.lit(name).alias("derived"), known[name]("geom").alias("geom"))
        for name in derivations
    ]
    return layer.select(
        *(name for name in layer.columns if name != "geom"), F.inline(F.array(*shapes))
    )


def _explode_members(layer: DataFrame, others: list[str]) -> DataFrame:
    members = layer.select(
        *others, F.posexplode(geo.members("geom")).alias("member_no", "geom")
    )
    return members.withColumn("member_no", F.col("member_no") + 1)


def _explode_vertices(layer: DataFrame, others: list[str]) -> DataFrame:
    members = _explode_members(layer, [*others, *facts("has_z", "has_m")])
    counted = with_costly(members, "_count", geo.describe("geom")["vertices"])
    return counted.select(
        "*", F.posexplode(geo.vertices("geom")).alias("_at", "_vertex")
    ).selectExpr(
        *others,
        "member_no",
        "_at + 1 AS vertex_no",
        "_vertex.x",
        "_vertex.y",
        "IF(has_z, _vertex.z, NULL) AS z",
        "IF(has_m, _vertex.m, NULL) AS m",
        "_at = 0 AS is_start",
        "_at + 1 = _count AS is_end",
    )
