"""Tests for the overlap analysis and its indexes, checked against exact clipping in rational arithmetic."""

from collections import defaultdict
from functools import cache

import pytest

from tests.support.compare import assert_rows, is_valid, zero_below
from tests.support.shapes import read, signed_area
from tests.support.world import Piece, Row, group_rows, pieces_of
from wildgrid.plans import indexes, updates
from wildgrid.streaming import layers

_overlap_km2 = cache(Piece.overlap_km2)


def intersecting_pieces(range_groups: list[list[Row]], parcels: list[Row]):
    """Union each group of ranges and intersect it with the parcels, cell by cell.

    Yields ``(first row of the group, parcel, cell, range piece, parcel piece, overlap in km2)``.
    """
    by_cell = defaultdict(list)
    for parcel in parcels:
        for cell, piece in pieces_of(parcel).items():
            by_cell[cell].append((parcel, piece))
    for rows in range_groups:
        for cell, piece in pieces_of(*rows).items():
            for parcel, parcel_piece in by_cell[cell]:
                if (km2 := _overlap_km2(piece, parcel_piece)) is not None:
                    yield rows[0], parcel, cell, piece, parcel_piece, km2


def assert_totals(rows, range_groups: list[list[Row]], parcels: list[Row]):
    totals = defaultdict(float)
    for range_row, parcel, *_, km2 in intersecting_pieces(range_groups, parcels):
        totals[range_row.id_no, parcel.wdpa_id] += km2
    expected = {key: zero_below(total, 1e-6) for key, total in totals.items()}
    assert_rows(rows, "id_no wdpa_id", "total_area", expected, near=1e-8)


def assert_index(rows, key_cols: str, groups: dict):
    expected = {
        (*key, *cell): (
            piece.fills_cell,
            piece.square_metres,
            None if piece.fills_cell else signed_area(piece.outline),
        )
        for key, members in groups.items()
        for cell, piece in pieces_of(*members).items()
    }
    for row in rows:
        piece = read(row.cell_intersect)
        assert piece is None or is_valid(piece)
        row.piece_deg2 = piece and piece.area
    assert_rows(
        rows,
        f"{key_cols} cell_x cell_y",
        "fully_covered area piece_deg2",
        expected,
        near=1e-4,
    )


def ranges_by_species(world) -> list[list[Row]]:
    return list(group_rows(world.ranges(), "id_no").values())


def test_streaming_overlap_totals(run, world):
    assert_totals(
        run(layers.stream_range_overlap),
        [[row] for row in world.ranges()],
        world.parcels,
    )


def test_incremental_refresh_matches_full_recompute_on_edited_layer(run, world):
    assert_totals(
        run(updates.refresh_overlap), ranges_by_species(world), world.edited_parcels
    )


def test_area_index(run, world):
    assert_index(
        run(indexes.protected_area_index),
        "parcel_id wdpa_id",
        group_rows(world.parcels, "parcel_id", "wdpa_id"),
    )


def test_streaming_area_index(run, world):
    parcels = group_rows(world.edited_parcels, "parcel_id", "wdpa_id")
    assert_index(run(layers.stream_area_index), "parcel_id wdpa_id", parcels)


def test_dissolved_range_index(run, world):
    assert_index(
        run(indexes.dissolved_range_index),
        "id_no",
        {(rows[0].id_no,): rows for rows in ranges_by_species(world)},
    )


def test_rcfile_range_index(run, world):
    assert_index(
        run(indexes.rcfile_range_index),
        "objectid id_no",
        group_rows(world.ranges(), "objectid", "id_no"),
    )
