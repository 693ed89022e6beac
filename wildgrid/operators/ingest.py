"""Geometry payload parsing. An invalid payload never fails the job; its ``status`` describes the problem instead.

Every function adds ``geom`` (unrepaired ISO WKB with Z and M), its ``facts`` (see ``geometry.describe``) and a
``status``, which is the first match among missing, malformed, empty, wrong_kind and ok. ``expect`` is the required
geometry type in upper case; the type is not checked where it is null.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wildgrid.functions import geometry as geo
from wildgrid.operators.rows import described, with_costly

TEXT_READERS = {
    "wkt": geo.from_wkt,
    "geojson": geo.from_geojson,
    "esri_json": geo.from_esri_json,
}


def ingest_wkb(
    rows: DataFrame, payload: str, expect: Column | None = None
) -> DataFrame:
    return _with_ingest_status(
        rows, geo.from_wkb(payload), _is_missing_bytes(payload), expect
    )


def ingest_wkt(
    rows: DataFrame, payload: str, expect: Column | None = None
) -> DataFrame:
    return _with_ingest_status(
        rows, geo.from_wkt(payload), _is_blank_text(payload), expect
    )


def ingest_json(
    rows: DataFrame, payload: str, dialect: str, expect: Column | None = None
) -> DataFrame:
    if dialect not in ("geojson", "esri_json"):
        raise ValueError(f"unknown dialect {dialect!r}; use geojson or esri_json")
    return _with_ingest_status(
        rows, TEXT_READERS[dialect](payload), _is_blank_text(payload), expect
    )


def ingest_mixed(uploads: DataFrame) -> DataFrame:
    """Parse ``payload_bytes`` or ``payload_text`` by each row's ``encoding``, marking unknown encodings malformed."""
    encoding = F.col("encoding")
    parsed_geom = F.when(encoding == "wkb", geo.from_wkb("payload_bytes"))
    for encoding_name, reader in TEXT_READERS.items():
        parsed_geom = parsed_geom.when(
            encoding == encoding_name, reader("payload_text")
        )
    is_missing = F.when(encoding == "wkb", _is_missing_bytes("payload_bytes")).when(
        encoding.isin(*TEXT_READERS), _is_blank_text("payload_text")
    )
    return _with_ingest_status(uploads, parsed_geom, is_missing, None)


def _is_missing_bytes(payload: str) -> Column:
    return F.isnull(payload) | (F.octet_length(payload) == 0)


def _is_blank_text(payload: str) -> Column:
    return F.isnull(payload) | ~F.col(payload).rlike(r"(?U)\S")


def _with_ingest_status(
    rows: DataFrame, parsed_geom: Column, is_missing: Column, expect: Column | None
) -> DataFrame:
    status = (
        F.when(is_missing, "missing")
        .when(F.isnull("facts"), "malformed")
        .when(F.col("facts.vertices") == 0, "empty")
    )
    if expect is not None:
        status = status.when(expect != F.col("facts.kind"), "wrong_kind")
    return described(with_costly(rows, "geom", parsed_geom)).withColumn(
        "status", status.otherwise("ok")
    )
