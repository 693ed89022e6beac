"""Bounding box expressions. Boxes are ``struct<xmin, ymin, xmax, ymax>`` columns, passed by column name."""

from pyspark.sql import Column
from pyspark.sql import functions as F

BOUNDS = ("xmin", "ymin", "xmax", "ymax")


def box(xmin: str, ymin: str, xmax: str, ymax: str) -> Column:
    """Build a bounding box from four column names or SQL expressions."""
    return F.expr(
        f"named_struct('xmin', {xmin}, 'ymin', {ymin}, 'xmax', {xmax}, 'ymax', {ymax})"
    )


def from_point(x: str, y: str) -> Column:
    return box(x, y, x, y)


def from_cell(x: str, y: str, cell_size: float) -> Column:
    """Return the bounding box of the cell at column ``x`` and row ``y`` of a grid with origin (0, 0)."""
    return box(
        f"{x} * {cell_size}D",
        f"{y} * {cell_size}D",
        f"({x} + 1) * {cell_size}D",
        f"({y} + 1) * {cell_size}D",
    )


def expand(bbox: str, margin: float) -> Column:
    return box(
        f"{bbox}.xmin - {margin}D",
        f"{bbox}.ymin - {margin}D",
        f"{bbox}.xmax + {margin}D",
        f"{bbox}.ymax + {margin}D",
    )


def envelope_agg(bbox: str) -> Column:
    """Aggregate function: return the envelope of all boxes in a group."""
    return box(
        f"min({bbox}.xmin)",
        f"min({bbox}.ymin)",
        f"max({bbox}.xmax)",
        f"max({bbox}.ymax)",
    )


def shared(a: str, b: str) -> Column:
    """Return the intersection of two boxes, assuming they intersect."""
    return box(
        f"greatest({a}.xmin, {b}.xmin)",
        f"greatest({a}.ymin, {b}.ymin)",
        f"least({a}.xmax, {b}.xmax)",
        f"least({a}.ymax, {b}.ymax)",
    )


def intersects(a: str, b: str) -> Column:
    """Return whether two boxes intersect, including touching at an edge or corner."""
    return F.expr(
        f"{a}.xmin <= {b}.xmax AND {b}.xmin <= {a}.xmax AND {a}.ymin <= {b}.ymax AND {b}.ymin <= {a}.ymax"
    )


def min_corner_in(bbox: str, zone: str) -> Column:
    """Return whether the south-west corner of ``bbox`` lies in ``zone``, excluding the zone's north and east edges."""
    return F.expr(
        f"{zone}.xmin <= {bbox}.xmin AND {bbox}.xmin < {zone}.xmax AND {zone}.ymin <= {bbox}.ymin AND {bbox}.ymin < {zone}.ymax"
    )


def max_side_length(bbox: str) -> Column:
    """Return the larger of a box's width and height."""
    return F.expr(f"greatest({bbox}.xmax - {bbox}.xmin, {bbox}.ymax - {bbox}.ymin)")


def area(bbox: str) -> Column:
    return F.expr(f"({bbox}.xmax - {bbox}.xmin) * ({bbox}.ymax - {bbox}.ymin)")


def min_distance(a: str, b: str) -> Column:
    """Return the minimum distance between two boxes."""
    dx = f"greatest({a}.xmin - {b}.xmax, {b}.xmin - {a}.xmax, 0D)"
    dy = f"greatest({a}.ymin - {b}.ymax, {b}.ymin - {a}.ymax, 0D)"
    return F.expr(f"sqrt({dx} * {dx} + {dy} * {dy})")


def max_distance(bbox: str, x: str, y: str) -> Column:
    """Return the distance from a point to the farthest corner of a box."""
    dx = f"greatest({x} - {bbox}.xmin, {bbox}.xmax - {x})"
    dy = f"greatest({y} - {bbox}.ymin, {bbox}.ymax - {y})"
    return F.expr(f"sqrt({dx} * {dx} + {dy} * {dy})")
