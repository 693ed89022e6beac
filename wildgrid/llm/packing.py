"""Retrieval-based sequence packing, which places related documents in the same training sequence."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wildgrid.llm.frames import broadcast_object, prepare_lookup_table
from wildgrid.llm.retrieval import Bm25Index, find_best_neighbours, map_indexed_shards
from wildgrid.llm.text import lengths_to_offsets, release_arrow_memory, iter_text_slices
from wildgrid.llm.tokens import Encoder
from wildgrid.sources.scratch import (
    materialise,
    materialise_with_metric,
    materialise_and_clean_up,
)

_PIECES_SCHEMA = (
    "doc_id bigint, copy int, start bigint, length bigint, doc_tokens bigint, sequence_id bigint, offset bigint,"
    " ids binary"
)
_ROW_BYTES = 256


def pack_by_retrieval(
    docs: DataFrame, encoder: Encoder, window: int = 1024, shard_bytes: int = 8 << 20
) -> DataFrame:
    """Pack all documents into sequences of ``window`` tokens, returning one row per document piece in a sequence.

    Each document's best BM25 neighbour is found across the whole corpus, at a cost quadratic in corpus size. Documents
    are ordered along these edges and split into shards of about ``shard_bytes``. Within a shard, a seed document starts
    a sequence and its best unused neighbours, scored with corpus-wide statistics, fill the rest. The neighbour that
    overflows is split and seeds the next sequence, so only the last sequence of a shard needs padding.

    A piece covers ``length`` of its document's ``doc_tokens`` tokens, beginning at ``start``, and is placed at
    ``offset`` in sequence ``sequence_id``. ``ids`` holds its token ids as little-endian 32-bit integers. Sequence ids
    are unique but not consecutive.

    A null or empty text encodes to just the EOS token, and a null id is packed like any other. Duplicate rows are all
    packed and numbered by ``copy``; a shard packs all first copies before any second copy, so that a text is not
    retrieved as its own neighbour. Ties go to the lowest id. Other columns are ignored, and empty input yields no rows.
    """
    docs = docs.select(
        F.col("doc_id").cast("bigint"), F.coalesce("text", F.lit("")).alias("text")
    )
    docs = docs.withColumn("key", F.xxhash64("doc_id", "text"))
    sizes = docs.groupBy("key").agg(
        F.sum(F.octet_length("text") + _ROW_BYTES).alias("size")
    )
    sizes, total_bytes = materialise_with_metric(sizes, F.sum("size"))
    num_shards = 1 + total_bytes // shard_bytes
    broadcast_encoder = broadcast_object(docs.sparkSession, encoder)

    def pack_shard(distinct_docs: pa.Table, index: Bm25Index) -> pa.Table:
        return _pack_shard(distinct_docs, index, broadcast_encoder.value, window)

    if num_shards == 1:
        sharded_docs = docs.withColumn("shard", F.lit(0))
    else:
        edges = materialise_and_clean_up(
            docs.sparkSession, lambda: find_best_neighbours(docs, num_shards)
        )
        paths = _compute_tree_paths(edges.join(sizes, "key"))
        sharded_docs = docs.join(
            prepare_lookup_table(_assign_shards(paths, total_bytes / num_shards)), "key"
        )
    return map_indexed_shards(sharded_docs, num_shards, pack_shard, _PIECES_SCHEMA)


def _compute_tree_paths(edges: DataFrame) -> DataFrame:
    """Return each ``key`` with its ``size`` and its ``path`` from the root of its tree in the best-neighbour graph.

    Every walk along the edges ends in a cycle, whose minimum key is the root. Each iteration uses pointer jumping to
    double the length of the walks that have not yet closed their cycle.
    """
    walks = edges.select("key", "size", F.array("key").alias("path"), "neighbour")
    is_open = ~F.array_contains("path", F.col("neighbour"))
    while True:
        walks, num_open = materialise_with_metric(walks, F.count_if(is_open))
        if not num_open:
            break
        neighbour_walks = walks.selectExpr(
            "key AS neighbour", "path AS further", "neighbour AS beyond"
        )
        next_neighbour = F.coalesce(
            F.get(F.array_intersect("further", "path"), 0), "beyond"
        )
        extended = walks.filter(is_open).join(neighbour_walks, "neighbour")
        walks = walks.filter(~is_open).union(
            extended.select(
                "key", "size", F.array_union("path", "further"), next_neighbour
            )
        )

    cycle = F.slice(
        "path", F.array_position("path", F.col("neighbour")).cast("int"), F.size("path")
    )
    path_to_root = F.slice(
        "path", 1, F.array_position("path", F.array_min(cycle)).cast("int")
    )
    return walks.select("key", "size", F.reverse(path_to_root).alias("path"))


def _assign_shards(paths: DataFrame, shard_bytes: float) -> DataFrame:
    """Order keys by path (depth-first) and assign each ``key`` the ``shard`` containing its byte range's midpoint."""
    partitioned = materialise(
        paths.repartitionByRange("path").withColumn("part", F.spark_partition_id())
    )
    partition_sizes = dict(partitioned.groupBy("part").sum("size").collect())
    offsets = lengths_to_offsets(
        [partition_sizes.get(part, 0) for part in range(max(partition_sizes) + 1)]
    ).astype(np.int64)
    end_offset = F.get(F.lit(offsets), F.col("part")) + F.sum("size").over(
        Window.partitionBy("part").orderBy("path")
    )
    return partitioned.select(
        "key",
        ((end_offset - F.col("size") / 2) / shard_bytes).cast("int").alias("shard"),
    )


def _retrieval_order(
    index: Bm25Index, token_counts: list[int], copy_counts: np.ndarray, window: int
) -> Iterator[tuple[int, int]]:
    """Yield (document index, copy number) pairs in packing order."""
    remaining_capacity = 0
    for copy in range(copy_counts.max()):
        unused = copy_counts > copy
        scores = np.zeros(len(token_counts))
        for _ in range(unused.sum()):
            best = int(np.where(unused, scores, -1).argmax())
            unused[best] = False
            yield best, copy
            if token_counts[best] > remaining_capacity:
                scores = index.scores(best)
            remaining_capacity = (remaining_capacity - token_counts[best]) % window


def _pack_shard(
    distinct_docs: pa.Table, index: Bm25Index, encoder: Encoder, window: int
) -> pa.Table:
    texts = distinct_docs["text"].combine_chunks()
    encoded = release_arrow_memory(
        pa.concat_arrays([encoder.encode(chunk) for chunk in iter_text_slices(texts)])
    )
    token_counts = encoded.value_lengths().to_numpy().astype(np.int64)
    packing_order = _retrieval_order(
        index, token_counts.tolist(), distinct_docs["count_all"].to_numpy(), window
    )
    doc_order, copy_numbers = np.array(list(packing_order)).T

    token_stream = encoded.take(doc_order).flatten().to_numpy().astype("<u4")
    doc_offsets = lengths_to_offsets(token_counts[doc_order])
    piece_offsets = np.union1d(doc_offsets, np.arange(0, len(token_stream), window))
    piece_starts = piece_offsets[:-1]
    doc_positions = np.searchsorted(doc_offsets, piece_starts, side="right") - 1
    buffers = [None, pa.py_buffer(4 * piece_offsets), pa.py_buffer(token_stream)]
    return pa.table(
        {
            "doc_id": distinct_docs["doc_id"].take(doc_order[doc_positions]),
            "copy": copy_numbers[doc_positions].astype(np.int32),
            "start": piece_starts - doc_offsets[doc_positions],
            "length": np.diff(piece_offsets),
            "doc_tokens": token_counts[doc_order[doc_positions]],
            "sequence_id": (distinct_docs["shard"][0].as_py() << 32)
            + piece_starts // window,
            "offset": piece_starts % window,
            "ids": pa.Array.from_buffers(
                pa.large_binary(), len(piece_starts), buffers
            ).cast(pa.binary()),
        }
    )
