"""Test the jobs that process sightings and animal tracking data."""

import math
from collections import Counter, defaultdict
from datetime import date
from itertools import groupby, pairwise, product

import numpy as np

from tests.support import plane
from tests.support.compare import assert_rows, zero_below
from tests.support.frames import write_table
from tests.support.odd_rows import at
from tests.support.shapes import box, signed_area
from tests.support.world import Row, group_rows, points_in_polygons, points_near
from wildgrid.plans import sightings
from wildgrid.streaming import sites


def count_sightings(rows: list[Row]) -> tuple[int, int, int]:
    return (
        len(rows),
        len({row.id_no for row in rows} - {None}),
        sum(row.individuals or 0 for row in rows),
    )


def nearest_polygon_distances(
    polygons: list[Row], boxes: np.ndarray, point: Row
) -> dict[Row, float]:
    """Return point-to-polygon distances, nearest bounding box first, stopping once no other polygon can be closer."""
    coords = np.array([point.lon, point.lat])
    box_distances = np.linalg.norm(
        np.maximum(0, np.maximum(boxes[:, :2] - coords, coords - boxes[:, 2:])), axis=1
    )
    distances = {}
    for index in np.argsort(box_distances):
        if distances and box_distances[index] > min(distances.values()) + 1e-9:
            break
        distances[polygons[index]] = polygons[index].distance_to(point.lon, point.lat)
    return distances


def test_occurrences_in_parcels(run, world):
    expected = {
        (row.occurrence_id, parcel.parcel_id): (
            parcel.wdpa_id,
            row.id_no,
            parcel.locate(row.lon, row.lat) != "inside",
        )
        for parcel, row in points_in_polygons(world.parcels, world.sightings)
    }
    assert_rows(
        run(sightings.occurrences_in_parcels),
        "occurrence_id parcel_id",
        "wdpa_id id_no on_boundary",
        expected,
    )


def test_occurrences_protected_as_of(run, world):
    history = group_rows(world.edits, "parcel_id")
    versions = world.parcels + [
        edit for edit in world.edits if edit.change_kind == "upsert" and edit.outline
    ]
    expected = {}
    for version, row in points_in_polygons(
        versions, [row for row in world.sightings if row.observed_at]
    ):
        prior_change_ids = [
            edit.change_id
            for edit in history.get(version.parcel_id, [])
            if edit.changed_at <= row.observed_at
        ]
        change_id = getattr(version, "change_id", None)
        if change_id == [None, *prior_change_ids][-1]:
            expected[row.occurrence_id, version.parcel_id] = (
                version.wdpa_id,
                change_id,
            )
    assert_rows(
        run(sightings.occurrences_protected_as_of),
        "occurrence_id parcel_id",
        "wdpa_id change_id",
        expected,
    )


def test_occurrences_near_roads(run, world):
    expected = {
        (row.occurrence_id, road.line_id): (row.id_no, zero_below(distance, 1e-9))
        for road, row in points_near(world.lines("road"), world.sightings, 0.01)
        if (
            distance := plane.distances_to_segments([(row.lon, row.lat)], road.edges)[0]
        )
        <= 1 / 128
    }
    rows = run(sightings.occurrences_near_roads)
    assert_rows(
        rows, "occurrence_id line_id", "id_no distance_deg", expected, near=1e-12
    )


def test_nearest_parcel(run, world):
    boxes = np.array([row.bounds for row in world.parcels])
    expected = {}
    for row in world.sightings:
        distances = nearest_polygon_distances(world.parcels, boxes, row)
        min_distance = min(distances.values())
        tied = (
            (parcel.parcel_id, parcel.wdpa_id)
            for parcel, distance in distances.items()
            if distance <= min_distance + 1e-12
        )
        expected[row.occurrence_id] = (*min(tied), zero_below(min_distance, 1e-9))
    assert_rows(
        run(sightings.nearest_parcel),
        "occurrence_id",
        "parcel_id wdpa_id distance_deg",
        expected,
        near=1e-12,
    )


def test_occurrences_outside_range(run, world):
    sightings_by_species = group_rows(world.sightings, "id_no")
    expected = {}
    for species, polygons in world.species().items():
        boxes = np.array([row.bounds for row in polygons])
        for row in sightings_by_species.get(species, []):
            distances = nearest_polygon_distances(polygons, boxes, row)
            if not any(polygon.holds(row.lon, row.lat) for polygon in distances):
                expected[row.occurrence_id] = (species, min(distances.values()))
    assert_rows(
        run(sightings.occurrences_outside_range),
        "occurrence_id",
        "id_no distance_deg",
        expected,
        near=1e-12,
    )


def test_occurrence_bins(run, world):
    bins = defaultdict(list)
    for row in world.sightings:
        bins[math.floor(row.lon * 8), math.floor(row.lat * 8)].append(row)
    expected = {
        (x, y): (*count_sightings(rows), x / 8, y / 8, (x + 1) / 8, (y + 1) / 8)
        for (x, y), rows in bins.items()
    }
    rows = run(sightings.occurrence_bins)
    assert_rows(
        rows,
        "bin_x bin_y",
        "records species individuals xmin ymin xmax ymax",
        expected,
        0,
        0,
    )
    assert all(
        row.figure.bounds == (row.xmin, row.ymin, row.xmax, row.ymax) for row in rows
    )
    assert {row.figure.area for row in rows} == {1 / 64}


def test_occurrence_extent_occupancy(run, world):
    expected = {}
    for species, rows in group_rows(
        (row for row in world.sightings if row.id_no is not None), "id_no"
    ).items():
        points = plane.mollweide({(row.lon, row.lat) for row in rows})
        extent = zero_below(
            signed_area(pairwise(plane.convex_hull(points))) / 1e6, 1e-6
        )
        expected[species] = (
            len(rows),
            len(points),
            extent,
            4 * len({(x // 2000, y // 2000) for x, y in points}),
        )
    value_columns = "records places extent_km2 occupancy_km2"
    assert_rows(
        run(sightings.occurrence_extent_occupancy), "id_no", value_columns, expected
    )


def test_approx_cell_species(run, world):
    groups = defaultdict(list)
    for row in world.sightings:
        if row.id_no is not None and row.observed_at is not None:
            for year in (row.observed_at.year, None):
                groups[math.floor(row.lon), math.floor(row.lat), year].append(row)
    rows = run(sightings.approx_cell_species)
    assert_rows(
        rows,
        "cell_x cell_y observed_year",
        "records",
        {key: len(group) for key, group in groups.items()},
    )
    for row in rows:
        exact_count = count_sightings(
            groups[row.cell_x, row.cell_y, row.observed_year]
        )[1]
        assert abs(row.species - exact_count) <= max(1, 0.03 * exact_count)


def test_approx_elevation_limits(run, world):
    deduplicated = {
        row.occurrence_id: row for row in world.table("occurrences")
    }.values()
    valid_rows = (
        row
        for row in deduplicated
        if None not in (row.id_no, row.elevation_m) and math.isfinite(row.elevation_m)
    )
    elevations = {
        key: sorted(row.elevation_m for row in rows)
        for key, rows in group_rows(valid_rows, "id_no").items()
    }
    rows = run(sightings.approx_elevation_limits)
    assert_rows(
        rows,
        "id_no",
        "records",
        {species: len(values) for species, values in elevations.items()},
    )
    for row in rows:
        for quantile, estimate in (
            (0.05, row.low_m),
            (0.5, row.median_m),
            (0.95, row.high_m),
        ):
            min_rank = math.floor((quantile - 0.01) * row.records)
            max_rank = math.ceil((quantile + 0.01) * row.records)
            assert estimate in elevations[row.id_no][max(min_rank - 1, 0) : max_rank]


def test_streamed_site_occurrences(run, world):
    sightings_by_site_day = defaultdict(set)
    for parcel, row in points_in_polygons(
        world.parcels, [row for row in world.sightings if row.observed_at]
    ):
        sightings_by_site_day[parcel.wdpa_id, row.observed_at.date()].add(row)
    expected = {
        key: count_sightings(list(rows)) for key, rows in sightings_by_site_day.items()
    }
    assert_rows(
        run(sites.stream_site_occurrences),
        "wdpa_id observed_on",
        "records species individuals",
        expected,
    )


def test_streamed_site_visits(run, world):
    expected = {}
    for tag_id, fixes in world.fixes_by_tag.items():
        fixes_by_site = defaultdict(set)
        for parcel, fix in points_in_polygons(world.parcels, fixes):
            fixes_by_site[parcel.wdpa_id].add(fix)
        for site_id, site_fixes in fixes_by_site.items():
            runs = [list(group) for _, group in groupby(fixes, site_fixes.__contains__)]
            for visit, next_run in pairwise([*runs, None]):
                if visit[0] in site_fixes:
                    expected[tag_id, site_id, visit[0].fix_id] = (
                        visit[0].fixed_at,
                        next_run and next_run[0].fixed_at,
                        len(visit),
                    )
    assert_rows(
        run(sites.stream_site_visits),
        "tag_id wdpa_id entry_fix_id",
        "entered_at left_at fixes",
        expected,
    )


def test_sighting_just_outside_range_is_flagged(spark, tmp_path):
    write_table(spark, tmp_path, "species_ranges", [(1, 5, 1, 1, 1, box(0, 0, 1.5, 1))])
    occurrences = [
        (n, 5, lon, 0.5, None, None, None, at(0), None)
        for n, lon in enumerate([1.5, 1.5 + 5e-13])
    ]
    write_table(spark, tmp_path, "occurrences", occurrences)
    (row,) = sightings.occurrences_outside_range(spark, str(tmp_path)).collect()
    assert row.occurrence_id == 1 and 4e-13 < row.distance_deg < 6e-13


def test_sighting_hotspots(run, world):
    counts = Counter(
        (
            math.floor(row.lon * 8),
            math.floor(row.lat * 8),
            row.observed_at.year * 12 + row.observed_at.month - 1,
        )
        for row in world.sightings
        if row.observed_at
    )
    bins = {
        (*cell, month)
        for cell, month in product(
            {key[:2] for key in counts}, {key[2] for key in counts}
        )
    }
    records = np.array([counts[key] for key in bins])
    mean = records.mean()
    stddev = records.std()
    expected = {}
    for x, y, month in bins:
        neighbours = bins.intersection(
            product(*((coord - 1, coord, coord + 1) for coord in (x, y, month)))
        )
        size = len(neighbours)
        nearby_records = sum(counts[key] for key in neighbours)
        z_score = (nearby_records - size * mean) / (
            stddev * math.sqrt(size * (len(bins) - size) / (len(bins) - 1))
        )
        expected[x, y, date(month // 12, month % 12 + 1, 1)] = (
            counts[x, y, month],
            size,
            nearby_records,
            z_score,
            z_score > 1.96,
        )
    value_columns = "records neighbours nearby_records z_score is_hot"
    assert_rows(
        run(sightings.sighting_hotspots), "bin_x bin_y month", value_columns, expected
    )


def test_single_bin_has_null_z_score(spark, tmp_path):
    write_table(
        spark,
        tmp_path,
        "occurrences",
        [(1, 5, 0.0, 0.0, None, None, at(0), at(0), None)],
    )
    assert sightings.sighting_hotspots(spark, str(tmp_path)).select(
        "z_score", "is_hot"
    ).collect() == [(None, False)]
