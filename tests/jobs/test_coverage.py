"""Tests for area overlay jobs, checked against the faces of an exact planar arrangement of all layers."""

from collections import Counter, defaultdict
from itertools import accumulate, combinations, product

import pytest

from tests.support import plane
from tests.support.compare import assert_valid_polygons, assert_rows
from tests.support.frames import layer, write_table
from tests.support.shapes import box
from tests.support.world import (
    candidate_pairs,
    group_rows,
    is_disjoint,
    matrix_of,
    pieces_of,
    points_in_polygons,
)
from wildgrid.operators.sampling import estimate_covered_share
from wildgrid.plans import coverage, species

CATEGORIES = ["IA", "IB", "II", "III", "IV", "V", "VI", "OTHER"]


def range_km2(world) -> dict[int, float]:
    return world.areas(lambda face: face.species)


def protected_km2(world) -> dict[int, float]:
    return defaultdict(
        float, world.areas(lambda face: face.species if face.parcels else ())
    )


def nest_areas(areas: dict[tuple, float]) -> dict:
    """Convert ``{(outer_key, inner_key): area}`` to ``{outer_key: {inner_key: area}}``."""
    nested = defaultdict(dict)
    for (outer_key, inner_key), area in areas.items():
        nested[outer_key][inner_key] = area
    return nested


def test_flatten_protected_layer(run, world):
    parcel_counts = Counter(
        cell for cell, _ in world.areas(lambda face: product([face.cell], face.parcels))
    )
    expected = {
        (x, y): (
            parcel_counts[x, y],
            km2,
            km2 / plane.sphere_km2(box(x, y, x + 1, y + 1).segments),
        )
        for (x, y), km2 in world.areas(
            lambda face: [face.cell] * bool(face.parcels)
        ).items()
    }
    rows = run(coverage.flatten_protected_layer)
    assert_rows(rows, "cell_x cell_y", "parcels protected_km2 cell_share", expected)
    assert_valid_polygons(rows, "protected_km2")


def test_species_protected_share(run, world):
    covered = protected_km2(world)
    expected = {
        key: (km2, covered[key], covered[key] / km2, not covered[key])
        for key, km2 in range_km2(world).items()
    }
    assert_rows(
        run(coverage.species_protected_share),
        "id_no",
        "range_km2 protected_km2 share is_gap",
        expected,
    )


def test_approx_protected_share(run, world):
    covered = protected_km2(world)
    expected = {key: covered[key] / km2 for key, km2 in range_km2(world).items()}
    assert_rows(
        run(coverage.approx_protected_share), "id_no", "share", expected, near=0.02
    )


def test_species_by_territory(run, world):
    totals = range_km2(world)
    covered = world.areas(
        lambda face: product(face.species, face.territories) if face.parcels else ()
    )
    expected = {
        (key, region.territory_id): (
            km2,
            km2 / totals[key],
            km2 / totals[key] >= 0.99,
            covered.get((key, region), 0),
        )
        for (key, region), km2 in world.areas(
            lambda face: product(face.species, face.territories)
        ).items()
    }
    value_cols = "range_km2 share is_endemic protected_km2"
    assert_rows(
        run(coverage.species_by_territory), "id_no territory_id", value_cols, expected
    )


def areas_by_territory_and_min_rank(world, rank_fn) -> dict:
    return nest_areas(
        world.areas(
            lambda face: product(
                face.territories, sorted(map(rank_fn, face.parcels))[:1]
            )
        )
    )


def test_territory_coverage_by_category(run, world):
    def category_rank(parcel) -> int:
        category = (parcel.category or "").strip(" ").upper()
        return CATEGORIES.index(category if category in CATEGORIES else "OTHER")

    expected = {
        (region.territory_id, CATEGORIES[min_rank]): (
            km2,
            km2 / plane.sphere_km2(region.outline),
        )
        for region, areas in areas_by_territory_and_min_rank(
            world, category_rank
        ).items()
        for min_rank, km2 in areas.items()
    }
    rows = run(coverage.territory_coverage_by_category)
    assert_rows(
        rows, "territory_id category", "protected_km2 share", expected, near=1e-12
    )


def test_territory_coverage_by_year(run, world):
    expected = {}
    for region, areas in areas_by_territory_and_min_rank(
        world, lambda parcel: max(parcel.status_year or 0, 0)
    ).items():
        years, region_km2 = sorted(areas), plane.sphere_km2(region.outline)
        for year, running_total in zip(
            years, accumulate(areas[year] for year in years)
        ):
            expected[region.territory_id, year] = (
                areas[year],
                running_total,
                running_total / region_km2,
            )
    rows = run(coverage.territory_coverage_by_year)
    assert_rows(
        rows, "territory_id first_year", "new_km2 total_km2 share", expected, near=1e-12
    )


def test_unprotected_threatened_ground(run, world):
    def exposed_species(face) -> set[int]:
        return set() if face.parcels else face.species & world.threatened

    counts = Counter(
        cell
        for cell, _ in world.areas(
            lambda face: product([face.cell], exposed_species(face))
        )
    )
    areas = world.areas(lambda face: [face.cell] * bool(exposed_species(face)))
    rows = run(coverage.unprotected_threatened_ground)
    assert_rows(
        rows,
        "cell_x cell_y",
        "species exposed_km2",
        {key: (counts[key], km2) for key, km2 in areas.items()},
    )
    assert_valid_polygons(rows, "exposed_km2")


def expected_ratings(world, areas_by_zone: dict) -> dict:
    totals = range_km2(world)
    return {
        zone: (
            len(areas),
            len(areas.keys() & world.threatened),
            sum(km2 / totals[key] for key, km2 in areas.items()),
        )
        for zone, areas in areas_by_zone.items()
    }


def test_site_species_richness(run, world):
    areas_by_site = nest_areas(
        world.areas(lambda face: product(face.sites, face.species))
    )
    expected = expected_ratings(
        world, {row.wdpa_id: areas_by_site[row.wdpa_id] for row in world.parcels}
    )
    assert_rows(
        run(species.site_species_richness),
        "wdpa_id",
        "species threatened irreplaceability",
        expected,
    )


def test_cell_richness(run, world):
    expected = expected_ratings(
        world, nest_areas(world.areas(lambda face: product([face.cell], face.species)))
    )
    assert_rows(
        run(species.cell_richness),
        "cell_x cell_y",
        "species threatened rarity",
        expected,
    )


def test_top_sites_per_species(run, world):
    totals, expected = range_km2(world), {}
    for key, areas in nest_areas(
        world.areas(lambda face: product(face.species, face.sites))
    ).items():
        top = sorted((-round(km2, 2), site, km2) for site, km2 in areas.items())[:3]
        expected |= {
            (key, rank): (site, km2, km2 / totals[key])
            for rank, (_, site, km2) in enumerate(top, start=1)
        }
    assert_rows(
        run(species.top_sites_per_species),
        "id_no place",
        "wdpa_id overlap_km2 range_share",
        expected,
    )


def test_site_species_confirmed(run, world):
    mapped_by_site = defaultdict(set)
    observed_by_site = defaultdict(set)
    for polygon, parcel in candidate_pairs(world.ranges(), world.parcels):
        if not is_disjoint(matrix_of(polygon, parcel)):
            mapped_by_site[parcel.wdpa_id].add(polygon.id_no)
    for parcel, row in points_in_polygons(world.parcels, world.sightings):
        observed_by_site[parcel.wdpa_id].add(row.id_no)
    expected = {}
    for site in group_rows(world.parcels, "wdpa_id"):
        mapped = mapped_by_site[site] - {None}
        observed = observed_by_site[site] - {None}
        share = len(mapped & observed) / len(mapped) if mapped else None
        expected[site] = (
            len(mapped),
            len(observed),
            len(mapped & observed),
            len(observed - mapped),
            share,
        )
    value_cols = "expected observed confirmed unexpected confirmed_share"
    assert_rows(run(species.site_species_confirmed), "wdpa_id", value_cols, expected)


def test_range_cell_footprints(run, world):
    expected = {}
    for key, rows in world.species().items():
        pieces = pieces_of(*rows)
        cell_km2 = {
            (x, y): plane.sphere_km2(box(x, y, x + 1, y + 1).segments)
            for x, y in pieces
        }
        filled_km2 = [
            cell_km2[cell] for cell, piece in pieces.items() if piece.fills_cell
        ]
        expected[key] = (
            len(pieces),
            len(filled_km2),
            sum(cell_km2.values()),
            sum(filled_km2),
        )
    rows = run(species.range_cell_footprints, size=1.0)
    assert_rows(rows, "id_no", "cells filled_cells cells_km2 filled_km2", expected)


def test_footprints_count_polar_cells_covered_by_union_of_two_polygons(spark, tmp_path):
    range_rows = [
        (1, 5, 1, 1, 1, box(0, 89.75, 10, 89.9)),
        (2, 5, 1, 1, 1, box(0, 89.8, 10, 90)),
    ]
    write_table(spark, tmp_path, "species_ranges", range_rows)
    km2 = pytest.approx(plane.sphere_km2(box(0, 89.75, 10, 90).segments))
    assert species.range_cell_footprints(spark, str(tmp_path)).collect() == [
        (5, 40, 40, km2, km2)
    ]


def test_estimate_covered_share_handles_sliver_and_tiny_polygons(spark):
    ranges_df = layer(
        spark,
        "id_no",
        [box(0, 0.3, 1, 0.3 + 1e-11), box(5, 5, 5 + 1e-9, 5 + 1e-9), box(7, 7, 8, 8)],
    )
    parcels_df = layer(spark, "parcel_id", [box(-1, 0, 2, 1), box(4, 4, 5 + 5e-10, 6)])
    actual = dict(
        estimate_covered_share(ranges_df, "id_no", parcels_df, 4096).collect()
    )
    assert actual == {0: 1, 1: pytest.approx(0.5, abs=0.02), 2: 0}


def test_priority_cells(run, world):
    areas_by_cell = nest_areas(
        world.areas(lambda face: product([face.cell], face.species), "deg2")
    )
    covered_species, expected = set(), {}
    for pick_no in range(1, 26):
        neg_gain, cell = min(
            (-len(areas.keys() - covered_species), cell)
            for cell, areas in areas_by_cell.items()
        )
        if neg_gain:
            covered_species |= areas_by_cell[cell].keys()
            expected[pick_no] = (*cell, -neg_gain, len(covered_species))
    assert_rows(
        run(species.priority_cells),
        "pick_no",
        "cell_x cell_y new_species total_species",
        expected,
    )


def test_congener_range_overlap(run, world):
    totals = range_km2(world)
    genus = {
        row.id_no: row.genus for row in world.table("taxa") if row.genus is not None
    }

    def congener_pairs(face):
        return (
            (a, b)
            for a, b in combinations(sorted(face.species & genus.keys()), 2)
            if genus[a] == genus[b]
        )

    expected = {
        (a, b): (
            genus[a],
            km2,
            km2 / (totals[a] + totals[b] - km2),
            km2 / min(totals[a], totals[b]),
        )
        for (a, b), km2 in world.areas(congener_pairs).items()
    }
    assert_rows(
        run(species.congener_range_overlap),
        "id_a id_b",
        "genus shared_km2 jaccard smaller_share",
        expected,
    )


def test_range_change(run, world, stored):
    old = world.species("merged_ranges").keys()
    new = world.species().keys()
    changes = (
        world.areas(lambda face: face.earlier_species & face.species),
        world.areas(lambda face: face.earlier_species - face.species),
        world.areas(lambda face: face.species - face.earlier_species),
    )
    statuses = (
        dict.fromkeys(old, "dropped")
        | dict.fromkeys(new, "added")
        | dict.fromkeys(old & new, "both")
    )
    expected = {
        key: (status, *(areas.get(key, 0) for areas in changes))
        for key, status in statuses.items()
    }
    assert_rows(
        run(species.range_change),
        "id_no",
        "status kept_km2 lost_km2 gained_km2",
        expected,
    )
    by_change = group_rows(stored("range_changes"), "change")
    for change, areas in zip(("lost", "gained"), changes[1:]):
        assert sum(
            plane.sphere_km2(row.outline) for row in by_change[change]
        ) == pytest.approx(sum(areas.values()))
