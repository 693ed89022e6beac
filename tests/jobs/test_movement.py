"""Tests for barrier crossings and home ranges of tagged animals, checked against in-memory loops over their fixes."""

from collections import defaultdict
from datetime import timedelta
from itertools import pairwise, product

import numpy as np

from tests.support import plane
from tests.support.compare import assert_rows, zero_below
from tests.support.frames import write_table
from tests.support.odd_rows import at
from tests.support.shapes import line
from tests.support.world import Row, candidate_pairs, points_in_polygons
from wildgrid.plans import movement


def test_barrier_crossings(run, world):
    moves = [
        Row(
            tag_id=tag,
            at=start.fixed_at,
            figure=line((start.lon, start.lat), (end.lon, end.lat)),
        )
        for tag, fixes in world.fixes_by_tag.items()
        for start, end in pairwise(fixes)
        if (start.lon, start.lat) != (end.lon, end.lat)
        and end.fixed_at - start.fixed_at <= timedelta(hours=6)
    ]
    crossings = defaultdict(list)
    for move, barrier in candidate_pairs(moves, world.lines("road", "fence")):
        if any(
            plane.intersection_points(move.figure.segments[0], segment)
            for segment in barrier.figure.segments
        ):
            crossings[move.tag_id, barrier].append(move.at)
    expected = {
        (tag, row.line_id): (row.kind, len(ts), min(ts), max(ts))
        for (tag, row), ts in crossings.items()
    }
    expected |= {
        (tag, None): (None, 0, None, None)
        for tag in world.fixes_by_tag.keys() - {t for t, _ in crossings}
    }
    assert_rows(
        run(movement.barrier_crossings),
        "tag_id line_id",
        "kind moves first_at last_at",
        expected,
    )


def test_moves_are_counted_exactly_once_across_period_boundaries(spark, tmp_path):
    """Tag 1 crosses the road every six hours for 50 days, tag 2 exceeds the maximum gap, and tag 3 only touches it."""
    fixes = [
        (n, 1, None, (-1) ** n * 0.1, 0.5, None, at(6 * n), at(0)) for n in range(200)
    ]
    fixes += [
        (1000 + n, 2, None, (-1) ** n * 0.1, 0.5, None, at(7 * n), at(0))
        for n in range(9)
    ]
    fixes += [
        (2000 + n, 3, None, lon, 0.5, None, at(n), at(0))
        for n, lon in enumerate([0.1, 0.0, 0.0])
    ]
    write_table(spark, tmp_path, "track_fixes", fixes + fixes[:5])
    write_table(
        spark, tmp_path, "line_features", [(9, "road", None, line((0, 0), (0, 1)))]
    )
    result_df = movement.barrier_crossings(spark, str(tmp_path)).select(
        "tag_id", "line_id", "moves"
    )
    assert sorted(result_df.collect()) == [(1, 9, 199), (2, None, 0), (3, 9, 1)]


def mollweide_to_degrees(x: float, y: float) -> Row | None:
    half_height = np.sqrt(2) * plane.RADIUS_M
    if np.hypot(x / 2, y) > half_height:
        return None
    angle = np.arcsin(y / half_height)
    latitude = np.degrees(np.arcsin((2 * angle + np.sin(2 * angle)) / np.pi))
    return Row(
        lon=float(90 * x / half_height / np.cos(angle)),
        lat=float(latitude),
        centre=(x, y),
    )


def test_home_ranges(run, world):
    expected = {}
    for tag, fixes in world.fixes_by_tag.items():
        density = defaultdict(float)
        for x, y in plane.mollweide([(fix.lon, fix.lat) for fix in fixes]):
            for centre in product(
                *(
                    [(coord // 250 + step + 0.5) * 250 for step in range(-5, 6)]
                    for coord in (x, y)
                )
            ):
                if (dist_sq := (centre[0] - x) ** 2 + (centre[1] - y) ** 2) < 1e6:
                    density[centre] += (1 - dist_sq / 1e6) ** 2
        cum_density = np.cumsum(sorted(density.values(), reverse=True))
        centres = list(
            filter(None, (mollweide_to_degrees(*centre) for centre in density))
        )
        protected = sum(
            map(
                density.get,
                {
                    point.centre
                    for _, point in points_in_polygons(world.parcels, centres)
                },
            )
        )
        areas = [
            (1 + np.searchsorted(cum_density, share * cum_density[-1])) / 16
            for share in (0.95, 0.5)
        ]
        expected[tag] = (
            len(fixes),
            *areas,
            zero_below(protected / cum_density[-1], 1e-9),
        )
    assert_rows(
        run(movement.home_ranges),
        "tag_id",
        "fixes home_km2 core_km2 protected_share",
        expected,
    )
