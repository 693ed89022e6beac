"""Tests for the ML models, evaluated on held-out rows of the largest dataset."""

import math
from collections import Counter, defaultdict
from statistics import fmean

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.support.compare import assert_rows, collect_rows
from tests.support.world import ReferenceDataset, group_rows
from wildgrid.plans import models


@pytest.fixture(scope="module")
def large_world(data_root) -> ReferenceDataset:
    return ReferenceDataset(data_root / "sf0.1")


def roc_auc(scores, labels) -> float:
    scores = np.array(list(scores))
    labels = np.array(list(labels), dtype=bool)
    return (np.sign(scores[labels, None] - scores[~labels]).mean() + 1) / 2


def test_threat_model_rows(run, world):
    areas = world.areas(lambda face: face.species, "deg2")
    expected = {}
    for row in world.table("taxa"):
        label = {"VU": 1, "EN": 1, "CR": 1, "LC": 0, "NT": 0}.get(row.threat)
        if row.id_no in areas:
            split = (
                "unlabelled" if label is None else "train" if row.id_no % 5 else "test"
            )
            expected[row.id_no] = (areas[row.id_no], label, split)
    rows = run(models.threat_model)
    assert_rows(rows, "id_no", "range_deg2 label split", expected)
    assert all(0 <= row.probability <= 1 for row in rows)


def test_threat_model_beats_range_size_baseline_without_label_leakage(
    spark, large_world, tmp_path
):
    rows = collect_rows(models.threat_model(spark, large_world.folder))
    held_out = group_rows(rows, "split")["test"]
    labels = [row.label for row in held_out]
    baseline_auc = roc_auc((-row.range_deg2 for row in held_out), labels)
    assert roc_auc((row.probability for row in held_out), labels) > baseline_auc

    taxa = pq.read_table(f"{large_world.folder}/taxa.parquet")
    flipped_threats = {row.id_no: "LC" if row.label else "CR" for row in held_out}
    flipped_rows = [
        row | {"threat": flipped_threats.get(row["id_no"], row["threat"])}
        for row in taxa.to_pylist()
    ]
    pq.write_table(
        pa.Table.from_pylist(flipped_rows, taxa.schema), tmp_path / "taxa.parquet"
    )
    pq.write_table(
        pq.read_table(f"{large_world.folder}/species_ranges.parquet"),
        tmp_path / "species_ranges.parquet",
    )
    retrained_rows = collect_rows(models.threat_model(spark, str(tmp_path)))
    assert_rows(
        retrained_rows,
        "id_no",
        "probability",
        {row.id_no: row.probability for row in rows},
        1e-9,
        1e-10,
    )


def test_habitat_suitability_rows_and_held_out_accuracy(spark, large_world):
    cover = {}
    quadkey_by_xy = {}
    quadkeys_by_block = defaultdict(list)
    for tile in large_world.tiles:
        cover_values = [
            row.tree_cover_pct
            for row in tile.rows
            if None not in (row.elevation_m, row.rainfall_mm)
        ]
        if len(tile.quadkey) == 13 and (
            valid := [value for value in cover_values if value in range(101)]
        ):
            cover[tile.quadkey], quadkey_by_xy[tile.x, tile.y] = (
                max(valid),
                tile.quadkey,
            )
            quadkeys_by_block[tile.quadkey[:10]].append(tile.quadkey)
    occupied = defaultdict(set)
    for row in large_world.sightings:
        x = (row.lon + 180) / 360
        y = 0.5 - math.asinh(math.tan(math.radians(row.lat))) / math.tau
        if row.id_no is not None and (
            key := quadkey_by_xy.get((math.floor(x * 8192), math.floor(y * 8192)))
        ):
            occupied[row.id_no].add(key)
    expected = {
        (species, key): (key in keys, "test" if key[-1] == "3" else "train")
        for species, keys in occupied.items()
        if len(keys) >= 10
        for block in {key[:10] for key in keys}
        for key in quadkeys_by_block[block]
    }
    rows = collect_rows(models.habitat_suitability(spark, large_world.folder))
    assert_rows(rows, "id_no quadkey", "occupied split", expected)
    assert all(0 <= row.score <= 1 for row in rows)

    auc_gains = []
    for species, held_out in group_rows(
        group_rows(rows, "split")["test"], "id_no"
    ).items():
        labels = [row.occupied for row in held_out]
        if min(labels.count(True), labels.count(False)) >= 10:
            mean_train_cover = fmean(
                cover[key] for key in occupied[species] if key[-1] != "3"
            )
            baseline_auc = roc_auc(
                (-abs(cover[row.quadkey] - mean_train_cover) for row in held_out),
                labels,
            )
            auc_gains.append(
                roc_auc((row.score for row in held_out), labels) - baseline_auc
            )
    assert len(auc_gains) >= 20 and fmean(auc_gains) > 0


def test_bioregions_cover_all_cells_and_cluster_single_species_cells_by_species(
    run, world
):
    presence = world.areas(
        lambda face: ((face.cell, species) for species in face.species), "deg2"
    )
    rows = run(models.bioregions)
    assert_rows(rows, "cell_x cell_y", "species", Counter(cell for cell, _ in presence))
    single_species_cells = {
        (row.cell_x, row.cell_y): row.region for row in rows if row.species == 1
    }
    assignments = {
        (species, single_species_cells[cell])
        for cell, species in presence
        if cell in single_species_cells
    }
    assert (
        1
        < len(set(single_species_cells.values()))
        <= len(assignments)
        == len(dict(assignments))
    )
    assert all(0 < row.typical_share <= 1 for row in rows)
