"""Register the spatial functions under their conventional SQL names.

All geometries are WKB, and indexes are 1-based. The functions accept unvalidated columns: malformed input returns null
(or no cells) instead of failing the query. The union aggregate and the cell functions also repair invalid polygons.
"""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from wildgrid.functions import adapter, crs, quadkeys, relations
from wildgrid.session import copy_session_settings, prepare

# SQL name -> (parameters, body). In the body, @f is a placeholder for the adapter function f.
type Definitions = dict[str, tuple[str, str]]

# These names collide with Spark built-ins. They can be overridden, but the overrides cannot be dropped.
RESERVED_NAMES = ("ST_AsBinary", "ST_GeomFromWKB", "ST_SetSRID", "ST_SRID")

# SQL name -> adapter function.
_ALIASES = {
    "ST_GeomFromWKB": "from_wkb",
    "ST_GeomFromText": "from_wkt",
    "ST_GeomFromGeoJson": "from_geojson",
    "ST_GeomFromJson": "from_esri_json",
    "ST_AsBinary": "from_wkb",
    "ST_AsText": "as_wkt",
    "ST_AsGeoJson": "as_geojson",
    "ST_AsJson": "as_esri_json",
    "ST_SetSRID": "with_srid",
    "ST_SRID": "srid",
    "ST_GeomCollection": "collection",
    "ST_Intersects": "intersects",
    "esri_intersects": "intersects",
    "geotools_intersects": "intersects",
    "ST_Distance": "distance",
    "ST_Intersection": "intersection",
    "ST_Union": "union",
    "ST_Difference": "difference",
    "ST_SymmetricDiff": "symmetric_difference",
    "ST_Aggr_Union": "repairing_union_agg",
    "ST_Aggr_Intersection": "intersection_agg",
    "ST_Aggr_ConvexHull": "hull_agg",
    "ST_Buffer": "buffer",
    "ST_ConvexHull": "hull",
    "ST_Envelope": "envelope",
    "ST_Boundary": "boundary",
    "ST_Centroid": "centroid",
    "ST_Simplify": "repair",
    "ST_OGCSimplify": "repair",
    "ST_Area": "area",
    "esri_area": "area",
    "geotools_area": "area",
    "ST_Length": "length",
    "ST_GeodesicLengthWGS84": "geodesic_m",
    "ST_Dimension": "dimension",
    "ST_IsSimple": "is_simple",
    "ST_IsValid": "is_valid",
    "ST_Ground": "ground",
    "ST_Box": "box",
    "ST_FillsCell": "fills_cell",
    "ST_ProjectedArea": "projected_m2",
    "ST_ProjectedOverlap": "shared_projected_m2",
    "ST_SphereKm2": "sphere_km2",
}

# These accept alternating x and y values, points, arrays of either (one per ring or member), or an array of parts.
_CONSTRUCTORS = {
    "ST_LineString": "new_linestring",
    "ST_Polygon": "new_polygon",
    "ST_MultiPoint": "new_multipoint",
    "ST_MultiLineString": "new_multilinestring",
    "ST_MultiPolygon": "new_multipolygon",
}

# Used as LATERAL VIEW name(size, geometry). All return (cell, fully_covered). ST_CellPieces also returns the clipped
# geometry, which is much cheaper than clipping the full geometry again for each cell.
_GENERATORS = {
    "cells_udtf": "cell_cover",
    "esri_cells_udtf": "cell_cover",
    "geotools_cells_udtf": "cell_cover",
    "ST_CellPieces": "cell_pieces",
}

# WKB readers that return null for any other geometry type.
_TYPED_READERS = {
    "ST_PointFromWKB": "POINT",
    "ST_LineFromWKB": "LINESTRING",
    "ST_PolyFromWKB": "POLYGON",
    "ST_MPointFromWKB": "MULTIPOINT",
    "ST_MLineFromWKB": "MULTILINESTRING",
    "ST_MPolyFromWKB": "MULTIPOLYGON",
}

_RELATIONS = (
    "ST_Contains",
    "ST_Crosses",
    "ST_Disjoint",
    "ST_Equals",
    "ST_Overlaps",
    "ST_Touches",
    "ST_Within",
)
_CELL_CLIPS = (
    "ST_CellIntersection",
    "cell_intersects",
    "esri_cell_intersects",
    "geotools_cell_intersects",
)
_ORDINATES = ("ST_X", "ST_Y", "ST_Z", "ST_M")

# SQL name -> field of geometry.describe.
_PROPERTY_ACCESSORS = {
    "ST_Is3D": "has_z",
    "ST_IsMeasured": "has_m",
    "ST_IsClosed": "closed",
    "ST_NumGeometries": "members",
    "ST_NumInteriorRing": "holes",
    "ST_NumPoints": "vertices",
    "ST_MinX": "xmin",
    "ST_MaxX": "xmax",
    "ST_MinY": "ymin",
    "ST_MaxY": "ymax",
    "ST_MinZ": "zmin",
    "ST_MaxZ": "zmax",
    "ST_MinM": "mmin",
    "ST_MaxM": "mmax",
}

# Cell IDs are encoded as (row + offset) * 2 * offset + (column + offset).
_CELL_OFFSET = 2**30

_ONE = "g BINARY"
_TWO = "a BINARY, b BINARY"
_NTH = "g BINARY, n INT"


def names() -> list[str]:
    """Return the names of all SQL functions that ``register`` creates."""
    return [*_ALIASES, *_CONSTRUCTORS, *_GENERATORS, *_definitions()]


def register(spark: SparkSession) -> None:
    """Register the spatial SQL functions in a session. This is idempotent."""
    registry = adapter.install_for_sql(prepare(spark))
    java_session = spark._jsparkSession
    for name, function in _ALIASES.items():
        registry.register(java_session, name, function)
    for name, function in _CONSTRUCTORS.items():
        registry.registerConstructor(java_session, name, adapter.SQL_PREFIX + function)
    for name, function in _GENERATORS.items():
        registry.registerGenerator(java_session, name, adapter.SQL_PREFIX + function)
    for name, (parameters, body) in _definitions().items():
        expression = body.replace("@", adapter.SQL_PREFIX)
        spark.sql(
            f"CREATE OR REPLACE TEMPORARY FUNCTION {name}({parameters}) RETURN {expression}"
        )


def unregister(spark: SparkSession) -> None:
    """Drop the spatial SQL functions, except those in ``RESERVED_NAMES``, which remain until the session ends."""
    for name in names():
        if name not in RESERVED_NAMES:
            spark.sql(f"DROP TEMPORARY FUNCTION IF EXISTS {name}")


@contextmanager
def spatial_sql(spark: SparkSession) -> Iterator[SparkSession]:
    """Yield a new session with the same settings and the functions registered, so they don't leak into ``spark``."""
    session = copy_session_settings(spark.newSession(), spark)
    register(session)
    try:
        yield session
    finally:
        unregister(session)


def _definitions() -> Definitions:
    return _constructors() | _accessors() | _predicates() | _grid_functions()


def _constructors() -> Definitions:
    tile_sql = f"IF({quadkeys.is_quadkey_sql('quadkey')}, @rectangle({quadkeys.tile_bounds_sql('quadkey')}), NULL)"
    return {
        "ST_Point": ("x DOUBLE, y DOUBLE", "@point(x, y, NULL, NULL)"),
        "ST_PointZ": (
            "x DOUBLE, y DOUBLE, z DOUBLE, m DOUBLE DEFAULT NULL",
            "@point(x, y, z, m)",
        ),
        "ST_GeomFromQuadkey": ("quadkey STRING", tile_sql),
    } | {
        name: (_ONE, f"IF(@describe(g).kind = '{kind}', @from_wkb(g), NULL)")
        for name, kind in _TYPED_READERS.items()
    }


def _accessors() -> Definitions:
    ordinate_template = (
        "IF(@describe(g).kind = 'POINT', nanvl(get(@vertices(g), 0).{}, NULL), NULL)"
    )
    return {
        "ST_GeometryType": (_ONE, "'ST_' || @describe(g).kind"),
        "ST_CoordDim": (_ONE, "2 + int(@describe(g).has_z) + int(@describe(g).has_m)"),
        "ST_IsEmpty": (_ONE, "@describe(g).vertices = 0"),
        "ST_IsRing": (
            _ONE,
            "@describe(g).kind = 'LINESTRING' AND @describe(g).closed AND @is_simple(g)",
        ),
        "ST_GeometryN": (_NTH, "get(@members(g), n - 1)"),
        "ST_ExteriorRing": (_ONE, "get(@rings(g), 0)"),
        "ST_InteriorRingN": (_NTH, "IF(n > 0, get(@rings(g), n), NULL)"),
        "ST_PointN": (_NTH, "get(@points(g), n - 1)"),
        "ST_StartPoint": (_ONE, "get(@points(g), 0)"),
        "ST_EndPoint": (_ONE, "try_element_at(@points(g), -1)"),
        **{
            name: (_ONE, ordinate_template.format(name.removeprefix("ST_").lower()))
            for name in _ORDINATES
        },
        **{
            name: (_ONE, f"@describe(g).{field}")
            for name, field in _PROPERTY_ACCESSORS.items()
        },
    }


def _predicates() -> Definitions:
    pattern_sql = (
        "concat('^', replace(replace(upper(pattern), '*', '.'), 'T', '[012]'), '$')"
    )
    regex_by_name = {
        name: relations.relation_regex(name.removeprefix("ST_").lower())
        for name in _RELATIONS
    }
    return {
        "ST_Relate": (f"{_TWO}, pattern STRING", f"@relate(a, b) RLIKE {pattern_sql}"),
        "ST_EnvIntersects": (_TWO, "@intersects(@envelope(a), @envelope(b))"),
    } | {
        name: (_TWO, f"@relate(a, b) RLIKE '{regex}'")
        for name, regex in regex_by_name.items()
    }


def _grid_functions() -> Definitions:
    """Return the grid function definitions. Order matters: later definitions call earlier ones."""
    column, row = (
        f"(cell {operator} {2 * _CELL_OFFSET} - {_CELL_OFFSET})"
        for operator in ("%", "DIV")
    )
    envelope_sql = f"@rectangle(struct({column} * size, {row} * size, ({column} + 1) * size, ({row} + 1) * size))"
    x, y = (
        f"(floor(@box(g).{bound} / size) + {_CELL_OFFSET})"
        for bound in ("xmin", "ymin")
    )
    srid_cases = " ".join(
        f"WHEN '{name}' THEN {srid}" for name, srid in crs.SRID_BY_NAME.items()
    )
    source_srid, target_srid = (
        f"CASE upper({name}) {srid_cases} ELSE raise_error('unsupported coordinate system ' || {name}) END"
        for name in ("source", "target")
    )
    return {
        "ST_Bin": ("size DOUBLE, g BINARY", f"{y} * {2 * _CELL_OFFSET} + {x}"),
        "ST_BinEnvelope": (
            "size DOUBLE, cell BIGINT",
            f"IF(size IS NULL OR cell IS NULL, NULL, {envelope_sql})",
        ),
        "ST_Transform": (
            "source STRING, target STRING, g BINARY",
            f"IF({source_srid} = {target_srid}, g, IF({target_srid} = {crs.MOLLWEIDE}, @to_mollweide(g), @from_mollweide(g)))",
        ),
        "geotools_cell_area": (
            "cell BIGINT, size DOUBLE, source STRING, target STRING",
            "@area(ST_Transform(source, target, ST_BinEnvelope(size, cell)))",
        ),
    } | dict.fromkeys(
        _CELL_CLIPS,
        (
            "size DOUBLE, cell BIGINT, g BINARY",
            "@shared_ground(@ground(g), ST_BinEnvelope(size, cell))",
        ),
    )
