"""Find connected components under a similarity predicate within groups of any size, without materialising all pairs.

The unit of work is a tile: one block of a group's members, or a pair of blocks. Each tile is traversed as a graph,
comparing only against unvisited members and emitting one edge for each newly reached label.
"""

from collections.abc import Callable, Iterator
from itertools import batched, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wildgrid.llm.frames import prepare_lookup_table
from wildgrid.operators.graph import connected_components
from wildgrid.sources.scratch import materialise

# Takes the index of one tile member and an array of candidate indices, and reports which candidates are similar to it.
Matcher = Callable[[int, np.ndarray], np.ndarray]

LARGE_GROUP_BLOCKS = 16

_NUM_PROBES = 8
_SMALL_GROUP_SIZE = 256


def link_within_groups(
    members: DataFrame,
    matcher_factory: Callable[[pa.Array], Matcher],
    link_large_groups: Callable[[DataFrame], DataFrame] | None = None,
    max_outlier_blocks: int = LARGE_GROUP_BLOCKS,
    central: Column | bool = False,
    block_bytes: int = 4 << 20,
) -> DataFrame:
    """Return the ``component`` (minimum node ID) of each ``node`` similar to another member of one of its groups.

    ``members`` has ``group``, ``node`` and ``payload``. ``matcher_factory`` builds a matcher from a tile's payloads.

    The first pass links each block independently, with probe members replicated to every block of their group: a few
    sampled by hash, plus those flagged ``central``. This merges a cluster of near duplicates at linear cost. If a
    multi-block group still has outliers (members outside its largest component), a second pass compares them with each
    other and with that component. The result is equivalent to comparing all pairs in every group.

    A group with more than ``max_outlier_blocks`` blocks of outliers is too large for pairwise comparison. Its members
    are passed to ``link_large_groups``, if given, with their current component ``label`` and the group's ``largest``
    component. The callback returns edges between labels ``a`` and members ``b``.
    """
    extra_cols = (
        F.octet_length("payload").alias("bytes"),
        F.lit(central).alias("central"),
    )
    members = materialise(members.select("group", "node", "payload", *extra_cols))
    sizes = members.groupBy("group").agg(
        F.count("*").alias("size"),
        _num_blocks(F.lit(True), block_bytes).alias("blocks"),
    )
    multi_block_groups = prepare_lookup_table(sizes.filter("blocks > 1"))

    num_blocks = F.coalesce("blocks", F.lit(1))
    is_probe = F.col("central") | (
        F.pmod(F.xxhash64("group", "node"), F.col("size")) < _NUM_PROBES
    )
    block_ids = F.when(is_probe, F.sequence(F.lit(0), num_blocks - 1)).otherwise(
        F.array(_block_id(num_blocks))
    )
    tiles = members.join(multi_block_groups, "group", "left").withColumn(
        "block", F.explode(block_ids)
    )
    tiles = tiles.select(
        F.xxhash64("group", "block").alias("tile"),
        F.col("node").alias("label"),
        "payload",
    )
    components = _compute_components(_link_within_tiles(tiles, matcher_factory))
    if multi_block_groups.isEmpty():
        return components

    labelled_df = members.join(multi_block_groups, "group", "left_semi").join(
        components, "node", "left"
    )
    labelled_df = _with_largest_component(
        materialise(labelled_df.withColumn("label", F.coalesce("component", "node")))
    )
    layout = prepare_lookup_table(_outlier_block_layout(labelled_df, block_bytes))
    is_large = (F.col("stray_blocks") > max_outlier_blocks) & F.lit(
        link_large_groups is not None
    )
    edges = _link_within_tiles(
        _outlier_tiles(labelled_df.join(layout.filter(~is_large), "group")),
        matcher_factory,
    )
    if not (large_groups := layout.filter(is_large)).isEmpty():
        edges = edges.union(
            link_large_groups(labelled_df.join(large_groups, "group", "left_semi"))
        )
    merged = _compute_components(edges)
    remapped = components.join(merged.toDF("component", "merged"), "component", "left")
    return (
        remapped.select("node", F.coalesce("merged", "component").alias("component"))
        .union(merged)
        .distinct()
    )


def _num_blocks(condition: Column, block_bytes: int) -> Column:
    """Aggregate the block count needed to bound a tile's bytes and keep its comparisons linear in the group size."""
    size = F.count_if(condition)
    min_blocks = F.when(size > _SMALL_GROUP_SIZE, F.sqrt(size) / 6).otherwise(
        F.sign(size)
    )
    return F.ceil(
        F.greatest(min_blocks, F.sum(F.when(condition, F.col("bytes"))) / block_bytes)
    ).cast("int")


def _block_id(num_blocks: Column) -> Column:
    return F.pmod(F.xxhash64("node"), num_blocks).cast("int")


def _with_largest_component(labelled_df: DataFrame) -> DataFrame:
    counts = labelled_df.groupBy("group", "label").count()
    largest = counts.groupBy("group").agg(
        F.max(F.struct("count", "label")).label.alias("largest")
    )
    return labelled_df.join(prepare_lookup_table(largest), "group").withColumn(
        "stray", F.col("label") != F.col("largest")
    )


def _outlier_block_layout(labelled_df: DataFrame, block_bytes: int) -> DataFrame:
    """For each group with outliers, count the blocks needed for the outliers and for the largest component."""
    is_outlier = F.col("stray")
    aggs = (
        _num_blocks(is_outlier, block_bytes).alias("stray_blocks"),
        _num_blocks(~is_outlier, block_bytes).alias("main_blocks"),
    )
    return labelled_df.groupBy("group").agg(*aggs).filter("stray_blocks > 0")


def _outlier_tiles(members: DataFrame) -> DataFrame:
    """Build tiles that pair each outlier block with every block, skipping pairs within the largest component."""
    is_outlier = F.col("stray")
    outlier_blocks = F.col("stray_blocks")
    main_blocks = F.col("main_blocks")
    block_id = F.when(is_outlier, _block_id(outlier_blocks)).otherwise(
        outlier_blocks + _block_id(main_blocks)
    )
    paired_blocks = F.sequence(
        F.lit(0), outlier_blocks - 1 + F.when(is_outlier, main_blocks).otherwise(0)
    )
    tile_id = F.xxhash64(
        "group", F.least(block_id, "other"), F.greatest(block_id, "other")
    )
    return members.withColumn("other", F.explode(paired_blocks)).select(
        tile_id.alias("tile"), "label", "payload"
    )


def _compute_components(edges: DataFrame) -> DataFrame:
    return materialise(connected_components(edges.distinct()))


def _link_within_tiles(
    tiles: DataFrame, matcher_factory: Callable[[pa.Array], Matcher]
) -> DataFrame:
    def link_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        edges = (
            edge
            for labels, payloads in _iter_tiles(batches)
            for edge in _spanning_links(labels, matcher_factory(payloads))
        )
        for edge_batch in batched(edges, 10_000):
            yield pa.record_batch(list(np.array(edge_batch, np.int64).T), ["a", "b"])

    return (
        tiles.repartition("tile")
        .sortWithinPartitions("tile", "label")
        .mapInArrow(link_partition, "a long, b long")
    )


def _iter_tiles(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[np.ndarray, pa.Array]]:
    """Yield each tile's labels and payloads. Most tiles have two rows, too few to justify a grouped UDF call each."""
    buffer = None
    for batch in batches:
        buffer = batch if buffer is None else pa.concat_batches([buffer, batch])
        tile_ids = buffer["tile"].to_numpy()
        labels = buffer["label"].to_numpy()
        payloads = buffer["payload"]
        starts = [0, *(np.flatnonzero(tile_ids[1:] != tile_ids[:-1]) + 1).tolist()]
        for start, stop in pairwise(starts):
            yield labels[start:stop], payloads[start:stop]
        buffer = buffer[starts[-1] :]
    if buffer is not None:
        yield buffer["label"].to_numpy(), buffer["payload"]


def _spanning_links(labels: np.ndarray, matcher: Matcher) -> Iterator[tuple[int, int]]:
    """Yield edges from each component's first label to its other labels. Members sharing a label are already linked."""
    unvisited = np.arange(len(labels))
    while len(unvisited) > 1:
        root = labels[unvisited[0]]
        reached = labels[unvisited] == root
        frontier = unvisited[reached].tolist()
        unvisited = unvisited[~reached]
        while frontier and len(unvisited):
            if matched_labels := sorted(
                set(labels[unvisited[matcher(frontier.pop(), unvisited)]].tolist())
            ):
                yield from ((root, label) for label in matched_labels)
                reached = np.isin(labels[unvisited], matched_labels, kind="sort")
                frontier += unvisited[reached].tolist()
                unvisited = unvisited[~reached]
