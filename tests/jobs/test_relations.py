"""Check spatial joins against a brute-force pairwise reference that uses exact arithmetic."""

from collections import Counter
from itertools import product

from tests.support import plane
from tests.support.compare import assert_valid_polygons, assert_rows, zero_below
from tests.support.shapes import total_length, signed_area
from tests.support.world import Row, candidate_pairs, is_disjoint, matrix_of
from wildgrid.plans import relations


def relation_of(a: Row, b: Row) -> str:
    matrix = matrix_of(a, b)
    if matrix[0] == "F":
        return "disjoint" if is_disjoint(matrix) else "touches"
    return {"FF": "equals", "F2": "within", "2F": "contains", "22": "overlaps"}[
        matrix[2] + matrix[6]
    ]


def parcel_pairs(world, relation: str) -> list[tuple[Row, Row]]:
    pairs = candidate_pairs(world.parcels, world.parcels)
    return [
        (a, b)
        for a, b in pairs
        if a.parcel_id < b.parcel_id and relation_of(a, b) == relation
    ]


def test_envelope_join(run, world):
    def get_envelopes(table: str, key: str) -> list[Row]:
        rows = (
            row
            for row in world.table(table)
            if row.figure and row.figure.vertices and row.figure.on_globe
        )
        return [Row(key=getattr(row, key), bounds=row.figure.bounds) for row in rows]

    expected = {}
    for a, b in candidate_pairs(
        get_envelopes("species_ranges", "objectid"),
        get_envelopes("protected_areas", "parcel_id"),
    ):
        width, height = (
            min(a.bounds[i + 2], b.bounds[i + 2]) - max(a.bounds[i], b.bounds[i])
            for i in (0, 1)
        )
        expected[a.key, b.key] = width * height
    assert_rows(
        run(relations.envelope_join), "objectid parcel_id", "box_deg2", expected, 0, 0
    )


def test_range_parcel_relations(run, world):
    expected = {
        (a.objectid, b.parcel_id): (a.id_no, b.wdpa_id, relation_of(a, b))
        for a, b in candidate_pairs(world.ranges(), world.parcels)
        if relation_of(a, b) != "disjoint"
    }
    assert_rows(
        run(relations.range_parcel_relations),
        "objectid parcel_id",
        "id_no wdpa_id relation",
        expected,
    )


def test_range_parcel_overlay(run, world):
    total_areas = world.areas(lambda face: face.ranges + face.parcels, "deg2")
    expected = {
        (a.objectid, b.parcel_id): (
            a.id_no,
            b.wdpa_id,
            area,
            area / total_areas[a],
            area / total_areas[b],
        )
        for (a, b), area in world.areas(
            lambda face: product(face.ranges, face.parcels), "deg2"
        ).items()
    }
    rows = run(relations.range_parcel_overlay)
    assert_rows(
        rows,
        "objectid parcel_id",
        "id_no wdpa_id area_deg2 range_share parcel_share",
        expected,
        near=1e-11,
    )
    assert_valid_polygons(rows, "area_deg2")


def test_regional_extracts(run, world):
    expected = {}
    overlap_areas = world.areas(
        lambda face: product(face.territories, face.all_ranges + face.parcels), "deg2"
    )
    for (territory, row), area in overlap_areas.items():
        feature_id, owner_id = (
            (row.objectid, row.id_no)
            if row.table == "species_ranges"
            else (row.parcel_id, row.wdpa_id)
        )
        expected[territory.territory_id, row.table, feature_id] = (
            owner_id,
            area,
            area / signed_area(row.outline),
        )
    rows = run(relations.regional_extracts)
    assert_rows(
        rows,
        "territory_id layer feature_id",
        "owner_id area_deg2 share",
        expected,
        near=1e-11,
    )
    assert_valid_polygons(rows, "area_deg2")
    rows_after_overwrite = run(
        relations.regional_extracts, territory_ids=[rows[0].territory_id]
    )
    assert_rows(
        rows_after_overwrite,
        "territory_id layer feature_id",
        "owner_id area_deg2 share",
        expected,
        near=1e-11,
    )


def test_seasonal_range_relations(run, world):
    counts = Counter(
        (species, matrix_of(a, b))
        for species, rows in world.species().items()
        for a, b in product(rows, rows)
        if (a.seasonal, b.seasonal) == (2, 3)
    )
    expected = {
        key: (pair_count, is_disjoint(key[1]), key[1][0] != "F")
        for key, pair_count in counts.items()
    }
    assert_rows(
        run(relations.seasonal_range_relations),
        "id_no matrix",
        "pairs disjoint interiors_meet",
        expected,
    )


def test_adjacent_parcels(run, world):
    expected = {}
    for a, b in parcel_pairs(world, "touches"):
        segments = plane.build_arrangement({a: a.figure, b: b.figure})
        border = [
            (segment.start, segment.end)
            for segment in segments
            if len(segment.left ^ segment.right) == 2
        ]
        expected[a.parcel_id, b.parcel_id] = (
            a.wdpa_id == b.wdpa_id,
            total_length(border),
        )
    assert_rows(
        run(relations.adjacent_parcels),
        "parcel_a parcel_b",
        "same_site border_deg",
        expected,
    )


def test_overlapping_parcels(run, world):
    operations = {
        "intersection": lambda side: len(side) == 2,
        "union": bool,
        "difference": lambda side: side == {"a"},
        "symmetric_difference": lambda side: len(side) == 1,
    }
    expected = {}
    for a, b in parcel_pairs(world, "overlaps"):
        segments = plane.build_arrangement({"a": a.figure, "b": b.figure})
        for name, is_inside in operations.items():
            expected[a.parcel_id, b.parcel_id, name] = zero_below(
                signed_area(plane.outline(segments, is_inside)), 1e-10
            )
    rows = run(relations.overlapping_parcels)
    assert_rows(rows, "parcel_a parcel_b operation", "area_deg2", expected, near=1e-13)
    assert_valid_polygons(rows, "area_deg2")


def test_boundary_edit_relations(run, world):
    snapshot = {row.parcel_id: row for row in world.table("protected_areas")}
    statuses = {
        (): "both_unusable",
        ("new",): "old_unusable",
        ("old",): "new_unusable",
        ("new", "old"): "compared",
    }
    expected = {}
    for key, new in {row.parcel_id: row for row in world.edits}.items():
        if new.change_kind == "upsert" and (old := snapshot.get(key)):
            usable = {
                side: row.figure
                for side, row in (("new", new), ("old", old))
                if row.outline
            }
            segments = plane.build_arrangement(usable) if usable else []
            differences = (
                plane.outline(segments, {side}.__eq__) for side in ("new", "old")
            )
            gained, lost = (
                plane.sphere_km2(outline) if outline else 0.0 for outline in differences
            )
            relation = relation_of(new, old) if len(usable) == 2 else None
            expected[key] = (
                new.change_id,
                statuses[tuple(usable)],
                relation,
                gained,
                lost,
            )
    assert any(status != "compared" for _, status, *_ in expected.values())
    value_columns = "change_id status relation gained_km2 lost_km2"
    assert_rows(
        run(relations.boundary_edit_relations), "parcel_id", value_columns, expected
    )


def test_lines_crossing_parcels(run, world):
    expected = {}
    for line, parcel in candidate_pairs(world.lines(), world.parcels):
        segments = plane.build_arrangement({line: line.figure, parcel: parcel.figure})
        line_segments = [segment for segment in segments if line in segment.along]
        inside = [segment for segment in line_segments if segment.left or segment.right]
        if inside or plane.segment_endpoints(line_segments) & plane.segment_endpoints(
            plane.outline(segments, bool)
        ):
            enters_interior = any(segment.left and segment.right for segment in inside)
            relation = (
                "touches"
                if not enters_interior
                else "within" if inside == line_segments else "crosses"
            )
            length = zero_below(total_length(segment[:2] for segment in inside), 1e-9)
            expected[line.line_id, parcel.parcel_id] = (
                line.kind,
                parcel.wdpa_id,
                relation,
                length,
            )
    value_columns = "kind wdpa_id relation inside_deg"
    assert_rows(
        run(relations.lines_crossing_parcels),
        "line_id parcel_id",
        value_columns,
        expected,
    )


def test_road_river_crossings(run, world):
    expected = {}
    for road, river in candidate_pairs(world.lines("road"), world.lines("river")):
        segments = plane.build_arrangement({road: road.figure, river: river.figure})
        on_road, on_river, on_both = (
            plane.segment_endpoints(
                segment for segment in segments if segment.along == lines
            )
            for lines in ({road}, {river}, {road, river})
        )
        for crossing_no, point in enumerate(
            sorted(on_road & on_river - on_both), start=1
        ):
            expected[road.line_id, river.line_id, crossing_no] = tuple(
                map(float, point)
            )
    assert_rows(
        run(relations.road_river_crossings),
        "road_id river_id crossing_no",
        "lon lat",
        expected,
        1e-13,
        1e-13,
    )
