"""Helper expressions for coordinates, measurements and timestamps."""

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_M = 6378137.0

# Values below these thresholds are rounding errors from geometries that only touch, and are reported as 0.
MIN_AREA_KM2 = 1e-6
MIN_AREA_DEG2 = 1e-10
MIN_LENGTH_DEG = 1e-9


def zero_below(col: Column | str, threshold: float) -> Column:
    value = F.col(col) if isinstance(col, str) else col
    return F.when(value < threshold, 0.0).otherwise(value)


def total_km2(area: Column | str) -> Column:
    """Aggregate function: return the sum of areas, or 0 if there are none or the sum is below ``MIN_AREA_KM2``."""
    return zero_below(F.coalesce(F.sum(area), F.lit(0.0)), MIN_AREA_KM2)


def is_finite(value: str) -> Column:
    """Return false for NaN and infinite values. Relies on Spark ordering NaN above every other number."""
    return F.expr(f"abs({value}) < double('Infinity')")


def on_globe(lon: str = "lon", lat: str = "lat") -> Column:
    return F.expr(f"{lon} >= -180 AND {lon} <= 180 AND {lat} >= -90 AND {lat} <= 90")


def great_circle_m(lon_a: str, lat_a: str, lon_b: str, lat_b: str) -> Column:
    """Return the great-circle distance in metres, using the haversine formula for accuracy at short distances."""
    haversine = (
        f"pow(sin(radians({lat_b} - {lat_a}) / 2), 2)"
        f" + cos(radians({lat_a})) * cos(radians({lat_b})) * pow(sin(radians({lon_b} - {lon_a}) / 2), 2)"
    )
    return F.expr(f"2 * {EARTH_RADIUS_M}D * asin(least(sqrt({haversine}), 1D))")


def epoch_seconds(timestamp: str) -> Column:
    return F.unix_micros(timestamp) / 1e6


def period_index(timestamp: str, period_seconds: int) -> Column:
    """Return the index of the fixed-length period containing a timestamp, counted from the Unix epoch."""
    period_micros = period_seconds * 1_000_000
    return F.expr(
        f"(unix_micros({timestamp}) - pmod(unix_micros({timestamp}), {period_micros}L)) DIV {period_micros}L"
    )


def utc_date(timestamp: str) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return F.date_from_unix_date(period_index(timestamp, 86_400).cast("int"))
