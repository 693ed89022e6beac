"""Helpers for comparing job output with expected rows."""

import math
from collections.abc import Iterable

from pyspark.sql import DataFrame

from tests.support import plane
from tests.support.shapes import Shape, signed_area
from tests.support.world import Row


def collect_rows(df: DataFrame) -> list[Row]:
    return [Row(**row) for row in df.toArrow().to_pylist()]


def assert_rows(
    actual: Iterable[Row],
    key_columns: str,
    value_columns: str,
    expected: dict,
    rel=1e-7,
    near=1e-9,
) -> None:
    """Assert that keys are unique and that keys and values match ``expected``, comparing floats within a tolerance."""

    def get_values(row: Row, columns: str):
        values = tuple(getattr(row, column) for column in columns.split())
        return values[0] if len(values) == 1 else values

    def values_match(a, b) -> bool:
        if isinstance(a, tuple):
            return len(a) == len(b) and all(map(values_match, a, b))
        if isinstance(a, float) and b is not None:
            return math.isclose(a, b, rel_tol=rel, abs_tol=near) or (
                math.isnan(a) and math.isnan(b)
            )
        return a == b

    actual = list(actual)
    actual_by_key = {
        get_values(row, key_columns): get_values(row, value_columns) for row in actual
    }
    assert expected, "the input gives this job nothing to do"
    assert len(actual_by_key) == len(actual), "a key comes twice"
    errors = [
        f"missing {key}: {expected[key]}"
        for key in expected.keys() - actual_by_key.keys()
    ]
    errors += [
        f"unexpected {key}: {actual_by_key[key]}"
        for key in actual_by_key.keys() - expected.keys()
    ]
    mismatched_keys = (
        key
        for key in actual_by_key.keys() & expected.keys()
        if not values_match(actual_by_key[key], expected[key])
    )
    errors += [
        f"{key}: {actual_by_key[key]} instead of {expected[key]}"
        for key in mismatched_keys
    ]
    assert not errors, f"{len(errors)} of {len(expected)} rows:\n" + "\n".join(
        error[:400] for error in errors[:6]
    )


def is_valid(shape: Shape) -> bool:
    """Check OGC validity: the stored rings must match the rings rebuilt from the region they enclose."""
    edges = plane.build_arrangement({0: shape})
    rebuilt_areas = [
        signed_area(zip(ring, ring[1:]))
        for ring in plane.build_rings(plane.outline(edges, bool))
    ]
    stored_areas = [
        abs(signed_area(zip(ring, ring[1:]))) * (-1 if ring_index else 1)
        for rings in shape.polygons
        for ring_index, ring in enumerate(rings)
    ]
    return (
        all(edge.left != edge.right for edge in edges)
        and len(rebuilt_areas) == len(stored_areas)
        and all(
            math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-14)
            for a, b in zip(sorted(rebuilt_areas), sorted(stored_areas))
        )
    )


def assert_valid_polygons(rows: Iterable[Row], area_column: str) -> None:
    """Assert that each non-null ``geom`` is a valid (multi)polygon whose area matches ``area_column``."""
    for row in rows:
        if row.geom is not None:
            assert row.figure.kind.endswith("POLYGON") and is_valid(row.figure)
            area = (
                plane.sphere_km2(row.outline)
                if area_column.endswith("km2")
                else row.figure.area
            )
            assert math.isclose(
                area, getattr(row, area_column), rel_tol=1e-7, abs_tol=1e-9
            )


def zero_below(value: float, threshold: float) -> float:
    return value if value >= threshold else 0.0
