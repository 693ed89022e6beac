"""Expected geometry and status of an upload, computed with the test suite's own parsers."""

from functools import cache

from tests.support.shapes import Shape, read
from tests.support.world import Row


@cache
def shape_of(upload: Row) -> Shape | None:
    return read(
        upload.payload_bytes if upload.encoding == "wkb" else upload.payload_text,
        upload.encoding,
    )


def expected_status(upload: Row) -> str:
    if upload.encoding not in ("wkb", "wkt", "geojson", "esri_json"):
        return "malformed"
    if not (
        upload.payload_bytes
        if upload.encoding == "wkb"
        else (upload.payload_text or "").strip()
    ):
        return "missing"
    if shape_of(upload) is None:
        return "malformed"
    return "ok" if shape_of(upload).vertices else "empty"
