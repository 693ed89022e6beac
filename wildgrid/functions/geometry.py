"""Geometry functions over WKB columns. They run JTS in the executor JVM and return null for null input.

Functions that parse *raw* input (``describe``, ``ground``, ``course`` and the ``from_*`` parsers) return null if it
is malformed. All others expect geometries already parsed by one of those, and fail on malformed input.
"""

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from wildgrid.functions import adapter

type Operand = Column | str

# Return values of ``locate``.
INTERIOR, BOUNDARY, EXTERIOR = 0, 1, 2

LINE_KINDS = ("LINESTRING", "MULTILINESTRING")
POLYGON_KINDS = ("POLYGON", "MULTIPOLYGON")


def _call(name: str, *args: Operand | float | None) -> Column:
    adapter.install(SparkSession.active())
    columns = [
        value if isinstance(value, Column | str) else F.lit(value) for value in args
    ]
    return F.call_function(adapter.PREFIX + name, *columns)


def from_wkb(payload: Operand) -> Column:
    """Normalise ISO WKB or EWKB in either byte order to ISO WKB, dropping any embedded SRID."""
    return _call("from_wkb", payload)


def from_wkt(text: Operand) -> Column:
    return _call("from_wkt", text)


def from_geojson(text: Operand) -> Column:
    """Parse a GeoJSON geometry, or the geometry of a GeoJSON Feature."""
    return _call("from_geojson", text)


def from_esri_json(text: Operand) -> Column:
    return _call("from_esri_json", text)


def as_wkt(geom: Operand) -> Column:
    return _call("as_wkt", geom)


def as_geojson(geom: Operand) -> Column:
    """Serialise a geometry as GeoJSON, with counter-clockwise exterior rings."""
    return _call("as_geojson", geom)


def as_esri_json(geom: Operand) -> Column:
    """Serialise a geometry as Esri JSON, with clockwise exterior rings."""
    return _call("as_esri_json", geom)


def flat(geom: Operand) -> Column:
    """Force a geometry to 2D, dropping Z, M and the SRID."""
    return _call("flat", geom)


def ground(raw_wkb: Operand) -> Column:
    """Parse and repair a (multi)polygon as 2D; null unless it is well-formed, within lon/lat bounds and has area."""
    return _call("ground", raw_wkb)


def course(raw_wkb: Operand) -> Column:
    """Parse a (multi)linestring as 2D; null unless it is well-formed, within lon/lat bounds and of positive length."""
    return _call("course", raw_wkb)


def describe(raw_wkb: Operand) -> Column:
    """Return a struct of geometry metadata.

    Fields: ``kind``, ``srid``, the flags ``has_z``, ``has_m``, ``on_globe`` and ``closed``, the counts ``members``,
    ``points``, ``linestrings``, ``polygons``, ``holes`` and ``vertices``, and the bounds ``xmin`` to ``mmax``.
    """
    return _call("describe", raw_wkb)


def box(geom: Operand) -> Column:
    """Return the bounding box as ``struct<xmin, ymin, xmax, ymax>``, or null for an empty geometry."""
    return _call("box", geom)


def members(geom: Operand) -> Column:
    """Return the top-level members in stored order. A non-empty single-part geometry is its own only member."""
    return _call("members", geom)


def singles(geom: Operand) -> Column:
    """Recursively flatten a geometry into its non-empty points, linestrings and polygons."""
    return _call("singles", geom)


def rings(geom: Operand) -> Column:
    """Return a polygon's exterior ring followed by its interior rings, as linestrings."""
    return _call("rings", geom)


def vertices(geom: Operand) -> Column:
    """Return all vertices as ``struct<x, y, z, m>``, with NaN for missing ordinates."""
    return _call("vertices", geom)


def of_dimension(geom: Operand, dimension: int) -> Column:
    """Extract the points (0), lines (1) or polygons (2) of a geometry; null if it has none."""
    return _call("of_dimension", geom, dimension)


def stretches(line: Operand, max_segments: int) -> Column:
    """Split a line into consecutive linestrings of at most ``max_segments`` segments."""
    return _call("stretches", line, max_segments)


def cells(geom: Operand, cell_size: float) -> Column:
    """Clip a polygon to grid cells, returning an array of ``struct<west, south, east, north, piece>``.

    Each element is one cell with its clipped piece, or an inclusive range of fully covered cells with a null piece.
    """
    return _call("cells", geom, cell_size)


def sample_patches(geom: Operand, spacing: Operand | float) -> Column:
    """Return the lattice points inside a polygon, as one ``struct<patch_x, patch_y, bits>`` per non-empty patch.

    A patch has 32 by 32 points. ``bits`` is a bitmap of 16 words, each holding two rows, ordered south to north.
    """
    return _call("sample_patches", geom, spacing)


def sample_bits(geom: Operand, spacing: str, patch_x: str, patch_y: str) -> Column:
    """Return the ``sample_patches`` bitmap for one patch, or null if none of its points are inside the polygon."""
    return _call("sample_bits", geom, F.struct(spacing, patch_x, patch_y))


def fills_cell(piece: Operand, cell_size: float) -> Column:
    """Return whether a polygon piece clipped to one grid cell covers the entire cell."""
    return _call("fills_cell", piece, cell_size)


def views(
    geom: Operand,
    *,
    max_vertices: int,
    smallest_zone: float,
    largest_zone: float,
    margin: float,
    reach: float,
) -> Column:
    """Subdivide a complex polygon into smaller per-zone views, as ``struct<zone, view, partial>``.

    The half-open zones tile the polygon's bounding box expanded by ``reach``; zones with no polygon area nearby are
    omitted. A view is a subset of the polygon that matches it exactly, with no added or moved vertices, within
    ``reach`` of the zone extended north and east by ``margin``. Other geometry types get zones too, but are not split.
    """
    length_cols = (
        F.lit(float(value)) for value in (smallest_zone, largest_zone, margin, reach)
    )
    return _call("views", geom, F.struct(F.lit(max_vertices), *length_cols))


def point(
    x: Operand, y: Operand, z: Operand | None = None, m: Operand | None = None
) -> Column:
    """Build a point, including Z and M only when they are not null."""
    return _call("point", x, y, z, m)


def rectangle(bounds: Operand) -> Column:
    """Build a polygon from a ``struct<xmin, ymin, xmax, ymax>``."""
    return _call("rectangle", bounds)


def linestring(shapes: Operand) -> Column:
    """Build a linestring from all vertices of an array of points or lines; null if there is only one vertex."""
    return _call("linestring", shapes)


def polygon(lines: Operand) -> Column:
    """Build a polygon from an array of lines, exterior ring first. Open rings are closed automatically."""
    return _call("polygon", lines)


def multi(shapes: Operand) -> Column:
    """Build a multi-geometry from an array of single-part geometries, or a collection if their types differ."""
    return _call("multi", shapes)


def is_valid(geom: Operand) -> Column:
    return _call("is_valid", geom)


def is_simple(geom: Operand) -> Column:
    return _call("is_simple", geom)


def area(geom: Operand) -> Column:
    """Return the planar area, excluding holes."""
    return _call("area", geom)


def length(geom: Operand) -> Column:
    """Return the planar length, or a polygon's perimeter including its interior rings."""
    return _call("length", geom)


def sphere_km2(geom: Operand) -> Column:
    """Return the spherical area in square kilometres, treating edges as straight in lon/lat space."""
    return _call("sphere_km2", geom)


def sphere_km2_within(geom: Operand, bounds: Operand) -> Column:
    """Return ``sphere_km2`` of the part inside a bounding box. Much cheaper than clipping the geometry first."""
    return _call("sphere_km2_within", geom, bounds)


def sphere_km(geom: Operand) -> Column:
    """Return the spherical length in kilometres, treating segments as straight in lon/lat space."""
    return _call("sphere_km", geom)


def geodesic_m(geom: Operand) -> Column:
    """Return the geodesic length in metres on the WGS84 ellipsoid."""
    return _call("geodesic_m", geom)


def projected_m2(piece: Operand) -> Column:
    """Return the Mollweide area. Only corners are projected, so collinear vertices do not affect the result."""
    return _call("projected_m2", piece)


def repair(geom: Operand) -> Column:
    """Make a geometry valid. Polygons keep all area enclosed by exterior rings, minus holes; members are unioned."""
    return _call("repair", geom)


def canonical(geom: Operand) -> Column:
    """Normalise valid (multi)polygons so their bytes match iff they are topologically equal; others are unchanged."""
    return _call("canonical", geom)


def centroid(geom: Operand) -> Column:
    return _call("centroid", geom)


def interior_point(geom: Operand) -> Column:
    return _call("interior_point", geom)


def envelope(geom: Operand) -> Column:
    return _call("envelope", geom)


def hull(geom: Operand) -> Column:
    return _call("hull", geom)


def boundary(geom: Operand) -> Column:
    return _call("boundary", geom)


def buffer(geom: Operand, distance: float) -> Column:
    return _call("buffer", geom, distance)


def generalise(geom: Operand, tolerance: Column | float) -> Column:
    """Simplify a polygon to within ``tolerance`` of its boundary, preserving validity, members and holes."""
    return _call("generalise", geom, tolerance)


def to_mollweide(geom: Operand) -> Column:
    """Project each vertex from degrees to Mollweide metres."""
    return _call("to_mollweide", geom)


def from_mollweide(geom: Operand) -> Column:
    """Reproject from Mollweide metres to degrees; null if a vertex lies outside the projection's ellipse."""
    return _call("from_mollweide", geom)


def mollweide_xy(lon: Operand, lat: Operand) -> Column:
    """Project a lon/lat coordinate to Mollweide metres, as ``struct<x, y>``."""
    return _call("mollweide_xy", lon, lat)


def intersects(a: Operand, b: Operand) -> Column:
    return _call("intersects", a, b)


def relate(a: Operand, b: Operand) -> Column:
    """Return the DE-9IM matrix as a nine-character string."""
    return _call("relate", a, b)


def distance(a: Operand, b: Operand) -> Column:
    """Return the minimum planar distance, or null if either geometry is empty."""
    return _call("distance", a, b)


def shared_ground(a: Operand, b: Operand) -> Column:
    """Return the polygonal part of the intersection, or null if the geometries are disjoint or only touch."""
    return _call("shared_ground", a, b)


def shared_projected_m2(a: Operand, b: Operand) -> Column:
    """Return the intersection area of two polygon pieces after projecting each as in ``projected_m2``."""
    return _call("shared_projected_m2", a, b)


def intersection(a: Operand, b: Operand) -> Column:
    return _call("intersection", a, b)


def union(a: Operand, b: Operand) -> Column:
    return _call("union", a, b)


def difference(a: Operand, b: Operand) -> Column:
    return _call("difference", a, b)


def symmetric_difference(a: Operand, b: Operand) -> Column:
    return _call("symmetric_difference", a, b)


def locate(geom: Operand, x: Operand, y: Operand) -> Column:
    """Run a point-in-polygon test, returning ``INTERIOR``, ``BOUNDARY`` or ``EXTERIOR``."""
    return _call("locate", geom, x, y)


def distance_to_point(geom: Operand, x: Operand, y: Operand) -> Column:
    return _call("distance_to_point", geom, x, y)


def union_agg(geom: Operand) -> Column:
    """Aggregate function: return the union of a group, combined map-side in bounded batches."""
    return _call("union_agg", geom)


def intersection_agg(geom: Operand) -> Column:
    """Aggregate function: return the intersection of all geometries in a group."""
    return _call("intersection_agg", geom)


def hull_agg(geom: Operand) -> Column:
    """Aggregate function: return the convex hull of a group."""
    return _call("hull_agg", geom)
