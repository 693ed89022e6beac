"""Supported coordinate reference systems (CRS): WGS84 in degrees and equal-area Mollweide in metres."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from wildgrid.functions import geometry as geo

WGS84 = 4326
MOLLWEIDE = 54009

# World Mollweide has an Esri code, but is commonly written with the EPSG prefix too.
SRID_BY_NAME = {"EPSG:4326": WGS84, "ESRI:54009": MOLLWEIDE, "EPSG:54009": MOLLWEIDE}

type Crs = str | int


def resolve_srid(crs: Crs) -> int:
    """Return the SRID of a CRS given by name or SRID. Raises ``ValueError`` if it is unsupported."""
    srid = SRID_BY_NAME.get(crs.upper()) if isinstance(crs, str) else crs
    if srid not in (WGS84, MOLLWEIDE):
        raise ValueError(
            f"unsupported coordinate system {crs!r}; use one of {', '.join(SRID_BY_NAME)}"
        )
    return srid


def transform(geom: str, source_crs: Crs, target_crs: Crs) -> Column:
    """Reproject a geometry from ``source_crs`` to ``target_crs`` without adding or removing vertices."""
    if resolve_srid(source_crs) == resolve_srid(target_crs):
        return F.col(geom)
    return (
        geo.to_mollweide(geom)
        if resolve_srid(target_crs) == MOLLWEIDE
        else geo.from_mollweide(geom)
    )
