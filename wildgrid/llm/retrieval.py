"""Exact BM25 retrieval over a sharded corpus."""

import math
import struct
from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from wildgrid.functions import adapter
from wildgrid.llm.frames import get_shuffle_partitions
from wildgrid.llm.text import (
    lengths_to_offsets,
    ranges,
    release_arrow_memory,
    iter_text_slices,
    word_hashes,
)
from wildgrid.sources.scratch import materialise

_MAX_SHARDS_PER_TASK = 64
_DENSE_POSTINGS_RATIO = 0.03
_SEARCHED_PARTS = 4
_SEED_SHARDS = 4


@dataclass(frozen=True)
class CorpusStatistics:
    """Corpus-wide statistics for one shard. ``spread`` is the document frequency of each of its terms, in hash order."""

    documents: int
    mean_length: float
    spread: np.ndarray


class Bm25Index:
    """An inverted index over one shard, weighted by the ``corpus`` statistics if given and by its own otherwise.

    No terms are dropped as stop words. Long posting lists are summed as rows of a dense matrix, purely for speed.
    """

    def __init__(
        self,
        texts: pa.Array,
        k1: float = 1.2,
        b: float = 0.75,
        corpus: CorpusStatistics | None = None,
    ):
        self._size = len(texts)
        self._words, term_ids, doc_indices, term_freqs = _build_postings(texts)
        self._spread = np.bincount(term_ids).astype(np.int32)
        self._texts = _downcast_counts(doc_indices)
        self._frequency = _downcast_counts(term_freqs)
        self._k1 = k1
        doc_lengths = np.bincount(doc_indices, term_freqs, self._size)

        corpus = corpus or CorpusStatistics(
            self._size, doc_lengths.mean(), self._spread
        )
        self._corpus_size = corpus.documents
        self._corpus_spread = _downcast_counts(corpus.spread)
        self._damping = k1 * (1 - b + b * doc_lengths / (corpus.mean_length or 1))

    def scores(self, query_index: int) -> np.ndarray:
        """Return every document's BM25 score, using the distinct terms of document ``query_index`` as the query."""
        term_ids = self._words_by_text[
            self._first_word[query_index] : self._first_word[query_index + 1]
        ]
        term_to_row, matrix = self._dense
        dense_rows = term_to_row[term_ids]
        sparse_terms = term_ids[dense_rows < 0]
        postings = ranges(self._first_posting[sparse_terms], self._spread[sparse_terms])
        dense_scores = matrix[dense_rows[dense_rows >= 0]].sum(axis=0, dtype=np.float64)
        return dense_scores + np.bincount(
            self._texts[postings], self._weights[postings], self._size
        )

    def packed(self, shard: int) -> bytes:
        """Serialise the index for ``Postings.java``: the shard id, then arrays prefixed with item size and length.

        Terms that occur in only one document of the corpus are omitted, as they cannot affect any other's score.
        """
        is_shared = self._corpus_spread > 1
        posting_mask = np.repeat(is_shared, self._spread)
        int_arrays = (
            self._spread[is_shared],
            self._texts[posting_mask],
            self._frequency[posting_mask],
        )
        float_arrays = self._rarity[is_shared].astype(np.float32), self._damping.astype(
            np.float32
        )
        parts = [struct.pack("<i", shard)]
        for values in (
            self._words[is_shared],
            *float_arrays,
            *map(_downcast_counts, int_arrays),
        ):
            parts += [
                struct.pack("<ii", values.itemsize, len(values)),
                values.tobytes(),
            ]
        return b"".join(parts)

    @property
    def _rarity(self) -> np.ndarray:
        return np.log((self._corpus_size + 1) / (self._corpus_spread + 0.5)) * (
            self._k1 + 1
        )

    @cached_property
    def _weights(self) -> np.ndarray:
        saturation = self._frequency / (self._frequency + self._damping[self._texts])
        return (np.repeat(self._rarity, self._spread) * saturation).astype(np.float32)

    @cached_property
    def _words_by_text(self) -> np.ndarray:
        term_ids = np.repeat(np.arange(len(self._words), dtype=np.int32), self._spread)
        return term_ids[np.argsort(self._texts, kind="stable")]

    @cached_property
    def _first_word(self) -> np.ndarray:
        return lengths_to_offsets(np.bincount(self._texts, minlength=self._size))

    @cached_property
    def _first_posting(self) -> np.ndarray:
        return lengths_to_offsets(self._spread)

    @cached_property
    def _dense(self) -> tuple[np.ndarray, np.ndarray]:
        """A term-to-row mapping (-1 for infrequent terms) and the dense term-document weight matrix it indexes."""
        dense_terms = np.flatnonzero(
            self._spread > max(1, _DENSE_POSTINGS_RATIO * self._size)
        )
        term_to_row = np.full(len(self._spread), -1, np.int32)
        term_to_row[dense_terms] = np.arange(len(dense_terms))
        postings = ranges(self._first_posting[dense_terms], self._spread[dense_terms])
        matrix = np.zeros((len(dense_terms), self._size), np.float32)
        matrix[
            np.repeat(term_to_row[dense_terms], self._spread[dense_terms]),
            self._texts[postings],
        ] = self._weights[postings]
        return term_to_row, matrix


def map_indexed_shards(
    sharded_docs: DataFrame,
    num_shards: int,
    func: Callable[[pa.Table, Bm25Index], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each shard's documents and their BM25 index, which uses corpus-wide statistics.

    ``sharded_docs`` has ``shard``, ``doc_id``, ``text`` and a ``key`` identifying the id and text. ``func`` receives the
    rows deduplicated and sorted by id and text, with each row's number of occurrences in ``count_all``.
    """
    num_partitions = max(
        min(num_shards, get_shuffle_partitions(sharded_docs)),
        num_shards // _MAX_SHARDS_PER_TASK,
    )

    def repartition_and_group(column: str, df: DataFrame) -> GroupedData:
        return df.repartitionById(num_partitions, column).groupBy(column)

    def count_doc_freqs(rows: pa.Table) -> pa.Table:
        return release_arrow_memory(_shard_document_frequencies(rows, num_shards))

    docs_by_shard = repartition_and_group("shard", sharded_docs)
    shard_freqs = docs_by_shard.applyInArrow(
        count_doc_freqs, "shard int, bucket int, words array<long>, counts array<long>"
    )
    corpus_freqs = repartition_and_group("bucket", shard_freqs).applyInArrow(
        _corpus_document_frequencies, "shard int, bucket int, counts array<long>"
    )

    def process_shard(rows: pa.Table, corpus_counts: pa.Table) -> pa.Table:
        counts = (
            corpus_counts.sort_by("bucket")["counts"]
            .combine_chunks()
            .flatten()
            .to_numpy()
        )
        corpus = CorpusStatistics(counts[0], counts[1] / counts[0], counts[2:])
        unique_docs = release_arrow_memory(_deduplicate_documents(rows))
        index = release_arrow_memory(
            Bm25Index(unique_docs["text"].combine_chunks(), corpus=corpus)
        )
        return release_arrow_memory(func(unique_docs, index))

    return docs_by_shard.cogroup(
        repartition_and_group("shard", corpus_freqs)
    ).applyInArrow(process_shard, schema)


def find_best_neighbours(docs: DataFrame, num_shards: int) -> DataFrame:
    """Map each document's ``key`` to the key of its top-scoring BM25 ``neighbour``.

    A key identifies a ``doc_id`` and ``text`` pair. Every shard is queried with every document, so memory is bounded
    but work is quadratic in corpus size. Scores are single precision, and ties go to the lowest id. A document that
    shares no terms with any other is its own neighbour.
    """

    def serialise_index(unique_docs: pa.Table, index: Bm25Index) -> pa.Table:
        columns = (
            unique_docs["key"].combine_chunks(),
            unique_docs["doc_id"].combine_chunks(),
        )
        keys, ids = (
            pa.ListArray.from_arrays([0, len(unique_docs)], column)
            for column in columns
        )
        shard = unique_docs["shard"][:1]
        return pa.table(
            {
                "shard": shard,
                "keys": keys,
                "ids": ids,
                "index": [index.packed(shard[0].as_py())],
            }
        )

    adapter.install(docs.sparkSession)
    sharded_docs = docs.withColumn(
        "shard", F.pmod("key", F.lit(num_shards)).cast("int")
    )
    indexes = map_indexed_shards(
        sharded_docs,
        num_shards,
        serialise_index,
        "shard int, keys array<long>, ids array<long>, index binary",
    )
    indexes = materialise(indexes, rows_per_file=1)

    # Each task holds a few query shards in memory, streams one partition of indexes, and keeps each query's best match.
    query_blocks = _build_seed_blocks(
        indexes, math.ceil(num_shards / _SEED_SHARDS)
    ).hint("shuffle_replicate_nl")
    pairs = indexes.coalesce(_SEARCHED_PARTS).crossJoin(query_blocks)
    best_matches = F.call_function(
        adapter.PREFIX + "best_offers", "seed_keys", "seeds", "keys", "ids", "index"
    )
    block_matches = pairs.groupBy(F.col("seed_keys").alias("key")).agg(
        best_matches["keys"].alias("neighbour")
    )
    neighbours = block_matches.select(F.inline(F.arrays_zip("key", "neighbour")))

    # Keep one neighbour per key, so that key collisions do not duplicate rows in a later join.
    return neighbours.groupBy("key").agg(F.min("neighbour").alias("neighbour"))


def _build_seed_blocks(indexes: DataFrame, num_blocks: int) -> DataFrame:
    """Group the indexes and keys into query blocks of a few shards each, with one row per block and partition.

    The second shuffle adds a stage boundary. Without it, every search task would hold the aggregation's buffers.
    """
    by_block = (
        indexes.withColumn("block", F.col("shard") % num_blocks)
        .repartitionById(num_blocks, "block")
        .groupBy("block")
    )
    grouped = by_block.agg(
        F.sort_array(F.collect_list(F.struct("shard", "keys", "index"))).alias("own")
    )
    query_blocks = grouped.selectExpr(
        "own[0].shard AS first_shard",
        "flatten(own.keys) AS seed_keys",
        "own.index AS seeds",
    )
    return query_blocks.repartitionById(num_blocks, "first_shard")


def _deduplicate_documents(rows: pa.Table) -> pa.Table:
    unique_docs = rows.group_by(
        ["shard", "key", "doc_id", "text"], use_threads=False
    ).aggregate([([], "count_all")])
    return unique_docs.sort_by([("doc_id", "ascending"), ("text", "ascending")])


def _downcast_counts(counts: np.ndarray) -> np.ndarray:
    return counts.astype(np.min_scalar_type(counts.max(initial=0)))


def _build_postings(
    texts: pa.Array,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted distinct term hashes, and each posting's term id, document index and frequency, in term order."""
    hashed_slices = [word_hashes(text_slice) for text_slice in iter_text_slices(texts)]
    doc_lengths = np.concatenate([np.diff(offsets) for _, offsets in hashed_slices])
    encoded = pa.array(
        np.concatenate([slice_hashes for slice_hashes, _ in hashed_slices]).view(
            np.int64
        )
    ).dictionary_encode()
    hashes, ranks = np.unique(encoded.dictionary.to_numpy(), return_inverse=True)
    term_ids = ranks[encoded.indices.to_numpy()]

    # Pack the term id and document index into one integer, so a single sort both orders and counts the postings.
    keys, term_freqs = np.unique(
        term_ids << 32 | np.repeat(np.arange(len(texts)), doc_lengths),
        return_counts=True,
    )
    return hashes, (keys >> 32).astype(np.int32), keys.astype(np.int32), term_freqs


def _shard_document_frequencies(rows: pa.Table, num_buckets: int) -> pa.Table:
    """Compute each term's document frequency within a shard, with one output row per hash-range bucket.

    Term buckets are numbered from 1. Bucket 0 holds the document count and total length as two pseudo-terms.
    """
    texts = _deduplicate_documents(rows)["text"].combine_chunks()
    hashes, term_ids, _, term_freqs = _build_postings(texts)
    term_buckets = 1 + (((hashes >> 32) + (1 << 31)) * num_buckets >> 32)
    bucket_ids, bucket_sizes = np.unique(
        np.append([0, 0], term_buckets), return_counts=True
    )
    offsets = lengths_to_offsets(bucket_sizes)
    return pa.table(
        {
            "shard": pa.repeat(rows["shard"][0], len(bucket_ids)),
            "bucket": bucket_ids.astype(np.int32),
            "words": pa.ListArray.from_arrays(offsets, np.append([0, 1], hashes)),
            "counts": pa.ListArray.from_arrays(
                offsets,
                np.append([len(texts), term_freqs.sum()], np.bincount(term_ids)),
            ),
        }
    )


def _corpus_document_frequencies(bucket: pa.Table) -> pa.Table:
    """Replace each count in one bucket of ``_shard_document_frequencies`` rows with its sum over all shards.

    The term hashes are dropped from the output because each shard recomputes its own.
    """
    hashes = bucket["words"].combine_chunks()
    counts = bucket["counts"].combine_chunks()
    _, term_ids = np.unique(hashes.flatten().to_numpy(), return_inverse=True)
    totals = np.bincount(term_ids, counts.flatten().to_numpy()).astype(np.int64)
    corpus_counts = pa.ListArray.from_arrays(
        lengths_to_offsets(counts.value_lengths().to_numpy()), totals[term_ids]
    )
    return bucket.select(["shard", "bucket"]).append_column("counts", corpus_counts)
