"""Greedy maximum coverage: select the cells that together cover the most species."""

import itertools

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wildgrid.operators.grid import CELL_COLUMNS
from wildgrid.sources.scratch import materialise

type Cell = tuple[int, int]

_PICKS_SCHEMA = pa.schema(
    dict.fromkeys(("pick_no", *CELL_COLUMNS), pa.int32())
    | dict.fromkeys(("new_species", "total_species"), pa.int64())
)


def select_complementary_cells(
    presence: DataFrame, max_cells: int, max_candidates: int = 16
) -> DataFrame:
    """Repeatedly select the cell that adds the most species, given distinct rows of ``id_no`` and cell.

    Ties are broken by lowest ``cell_x`` and then ``cell_y``. Selection stops early when no cell adds a new species.

    A cell's marginal gain never increases, so one pass over the data yields several exact greedy selections. Species
    are counted per subset of the top candidate cells, giving at most ``2 ** max_candidates`` counts, and candidates are
    selected on the driver for as long as one outranks the best non-candidate cell.
    """
    presence = materialise(presence.select("id_no", *CELL_COLUMNS))
    selected: dict[Cell, int] = {}
    uncovered = presence
    while len(selected) < max_cells:
        top_cells = (
            uncovered.groupBy(*CELL_COLUMNS)
            .count()
            .orderBy(F.desc("count"), *CELL_COLUMNS)
            .take(max_candidates + 1)
        )
        if not top_cells:
            break
        candidates = [(x, y) for x, y, _ in top_cells[:max_candidates]]
        cutoff = (
            (-top_cells[-1]["count"], tuple(top_cells[-1][:2]))
            if len(top_cells) > max_candidates
            else (0, ())
        )
        selected |= _select_cells_greedily(
            candidates,
            _count_species_by_subset(uncovered, candidates),
            cutoff,
            max_cells - len(selected),
        )
        uncovered = presence.join(
            presence.filter(_cell_position(list(selected)) > 0), "id_no", "left_anti"
        )
    steps = zip(
        itertools.count(1), selected.items(), itertools.accumulate(selected.values())
    )
    rows = [
        dict(zip(_PICKS_SCHEMA.names, (pick_no, *cell, gain, total)))
        for pick_no, (cell, gain), total in steps
    ]
    return presence.sparkSession.createDataFrame(
        pa.Table.from_pylist(rows, _PICKS_SCHEMA)
    )


def _cell_position(cells: list[Cell]) -> Column:
    """Return the 1-based position of a row's cell in ``cells``, or 0 if it is absent."""
    cell_literals = ", ".join(f"struct({x} AS cell_x, {y} AS cell_y)" for x, y in cells)
    return F.expr(
        f"int(array_position(array({cell_literals}), struct(cell_x, cell_y)))"
    )


def _count_species_by_subset(presence: DataFrame, cells: list[Cell]) -> dict[int, int]:
    """Count species by the exact subset of ``cells`` they occur in, keyed by a bitmask where bit i is cell i."""
    matched = presence.withColumn("place", _cell_position(cells)).filter("place > 0")
    subsets = matched.groupBy("id_no").agg(
        F.expr("bit_or(shiftleft(1L, place - 1)) AS subset")
    )
    return dict(subsets.groupBy("subset").count().collect())


def _select_cells_greedily(
    cells: list[Cell], subset_counts: dict[int, int], cutoff: tuple, limit: int
) -> dict[Cell, int]:
    selected = {}
    while len(selected) < limit:
        gains = [
            sum(count for subset, count in subset_counts.items() if subset >> bit & 1)
            for bit in range(len(cells))
        ]
        negated_gain, cell, bit = min(
            (-gain, cells[bit], bit) for bit, gain in enumerate(gains)
        )
        if (negated_gain, cell) > cutoff:
            break
        selected[cell] = -negated_gain
        subset_counts = {
            subset: count
            for subset, count in subset_counts.items()
            if not subset >> bit & 1
        }
    return selected
