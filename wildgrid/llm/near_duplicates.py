"""Near-duplicate detection using weighted MinHash over TF-IDF shingles.

Signatures are computed with improved consistent weighted sampling (ICWS) and split into LSH bands. Documents that share
a band and have similar signatures form candidate groups, which are verified with exact weighted Jaccard similarity.
A very large group that is not a single duplicate class, such as templated pages, is first split by its rare shingles.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wildgrid.llm.fingerprints import SAMPLE_BYTES, WeightedMinHashSampler
from wildgrid.llm.frames import broadcast_object, prepare_lookup_table
from wildgrid.llm.linking import LARGE_GROUP_BLOCKS, Matcher, link_within_groups
from wildgrid.llm.rare_shingles import split_by_rare_shingles
from wildgrid.llm.text import (
    flatten_bytes,
    lengths_to_offsets,
    ranges,
    shingle_counts,
    iter_text_slices,
    make_text_udf,
)
from wildgrid.sources.scratch import materialise

_NUM_COUNTERS = 1 << 20
_COUNTER_PARTITIONS = 64


@dataclass(frozen=True)
class SimilarityConfig:
    """MinHash LSH settings. The default bands miss a pair at the threshold with probability 1 in 20,000."""

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 25
    band_samples: int = 5

    @property
    def samples(self) -> int:
        return self.bands * self.band_samples

    @property
    def least_agreement(self) -> float:
        """Minimum number of matching samples: five standard deviations below the mean for a pair at the threshold."""
        return self.samples * self.threshold - 5 * math.sqrt(
            self.samples * self.threshold * (1 - self.threshold)
        )


@dataclass(frozen=True)
class ShingleWeights:
    """TF-IDF shingle weights, computed as (1 + ln tf) * sqrt(1 + ln(N / df)).

    Document frequencies are counted over the corpus in a fixed number of hashed counters, so shingles are never
    shuffled. Collisions add the same fraction of N to every count at any corpus size, so rare shingles get similar
    weights and boilerplate gets less. The square root dampens the IDF: a large duplicate cluster makes its own shingles
    frequent, and would otherwise be split by the much higher weights of the shingles from small edits.
    """

    width: int
    rarity: np.ndarray

    def weighted_sets(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for chunk in iter_text_slices(texts):
            for shingles, counts in shingle_counts(chunk, self.width):
                yield shingles, (1 + np.log(counts)) * self.rarity[
                    _counter_index(shingles)
                ]


def fit_shingle_weights(docs: DataFrame, width: int) -> ShingleWeights:
    def count_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(_NUM_COUNTERS, np.int64)
        for texts in (
            chunk for batch in batches for chunk in iter_text_slices(batch["text"])
        ):
            np.add.at(
                counts,
                _counter_index(
                    np.concatenate(
                        [shingles for shingles, _ in shingle_counts(texts, width)]
                    )
                ),
                1,
            )
        if counts.any():
            parts = [part.tobytes() for part in np.split(counts, _COUNTER_PARTITIONS)]
            yield pa.record_batch(
                {"part": np.arange(_COUNTER_PARTITIONS), "counts": parts}
            )

    def sum_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(_NUM_COUNTERS // _COUNTER_PARTITIONS, np.int64)
        for batch in batches:
            part = batch["part"][:1]
            total += (
                flatten_bytes(batch["counts"])[0]
                .view(np.int64)
                .reshape(len(batch), -1)
                .sum(axis=0)
            )
        yield pa.record_batch({"part": part, "counts": [total.tobytes()]})

    # Use a two-level tree aggregation so that no reducer reads from every task of a large scan.
    schema = "part long, counts binary"
    parts = (
        docs.select("text")
        .mapInArrow(count_shingles, schema)
        .withColumn("branch", F.expr("spark_partition_id() DIV 1024"))
    )
    parts = (
        parts.groupBy("part", "branch")
        .applyInArrow(sum_counts, schema)
        .groupBy("part")
        .applyInArrow(sum_counts, schema)
    )
    doc_freq = np.zeros((_COUNTER_PARTITIONS, _NUM_COUNTERS // _COUNTER_PARTITIONS))
    for row in parts.collect():
        doc_freq[row.part] = np.frombuffer(row.counts, np.int64)
    num_docs = max(1, docs.count())
    return ShingleWeights(
        width,
        np.sqrt(1 + np.log(num_docs / doc_freq.ravel().clip(1, num_docs))).astype(
            np.float32
        ),
    )


def weighted_shingles(text: Column | str, weights: Broadcast) -> Column:
    """Return an array of each distinct ``shingle`` in the text, its ``weight`` and the text's ``total`` weight."""

    def build_shingle_lists(texts: pa.Array) -> pa.Array:
        shingles, shingle_weights = zip(*weights.value.weighted_sets(texts))
        lengths = [len(doc_weights) for doc_weights in shingle_weights]
        totals = np.repeat(
            [doc_weights.sum() for doc_weights in shingle_weights], lengths
        )
        columns = [
            np.concatenate(shingles).view(np.int64),
            np.concatenate(shingle_weights),
            totals,
        ]
        entries = pa.StructArray.from_arrays(columns, ["shingle", "weight", "total"])
        return pa.ListArray.from_arrays(
            pa.array(lengths_to_offsets(lengths), pa.int32()), entries
        )

    return make_text_udf(
        build_shingle_lists, "array<struct<shingle long, weight double, total double>>"
    )(text)


def find_duplicate_classes(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    crowd_blocks: int = LARGE_GROUP_BLOCKS,
) -> DataFrame:
    """Return one row per ``doc_id`` with its ``class_id``: the minimum id in its near-duplicate connected component.

    Matching ignores case and whitespace differences. A text shorter than one shingle only matches the same words, so
    null, empty and blank texts form one class. Rows that share an id count as one document, using the text with the
    smallest shingle digest. Rows with a null id are dropped, other columns are ignored, and empty input produces no
    classes. ``crowd_blocks`` sets the size at which a candidate group is split; splitting does not lose any matches.
    """
    texts = docs.select(
        F.col("doc_id").cast("bigint").alias("node"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    texts = texts.filter("node IS NOT NULL")
    weights = broadcast_object(
        docs.sparkSession, fit_shingle_weights(texts, similarity.shingle_words)
    )
    signatures = materialise(_compute_signatures(texts, weights, similarity))
    agg_exprs = (
        F.min("node").alias("node"),
        F.any_value("signature").alias("payload"),
        F.count("*").alias("copies"),
    )
    representatives = materialise(signatures.groupBy("digest").agg(*agg_exprs))

    buckets = _candidate_buckets(representatives, similarity)
    candidate_groups = link_within_groups(
        buckets,
        lambda tile: _signature_matcher(tile, similarity),
        _link_bucket_unverified,
        crowd_blocks,
    )
    candidate_keys = candidate_groups.join(signatures, "node").select(
        "node", "text_hash", F.col("component").alias("group")
    )
    candidates = texts.withColumn("text_hash", F.xxhash64("text")).join(
        prepare_lookup_table(candidate_keys), ["node", "text_hash"]
    )
    components = _verify_candidates(
        candidates.withColumnRenamed("text", "payload"),
        weights,
        similarity.threshold,
        crowd_blocks,
    )

    classes = representatives.join(components, "node", "left").filter(
        "copies > 1 OR component IS NOT NULL"
    )
    classes = prepare_lookup_table(
        classes.select("digest", F.coalesce("component", "node").alias("class_id"))
    )
    rows = signatures.join(classes, "digest", "left")
    return rows.select(
        F.col("node").alias("doc_id"), F.coalesce("class_id", "node").alias("class_id")
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one unchanged row per duplicate class, the one with the minimum id. Null-id rows are deduplicated by text."""
    duplicate_ids = (
        find_duplicate_classes(docs, similarity)
        .filter("class_id != doc_id")
        .select("doc_id")
    )
    rows = docs.select("doc_id", F.struct("*").alias("row")).join(
        prepare_lookup_table(duplicate_ids), "doc_id", "left_anti"
    )
    dedup_window = Window.partitionBy(
        "doc_id", F.when(F.col("doc_id").isNull(), F.xxhash64("row.text"))
    ).orderBy("row.text")
    return (
        rows.withColumn("place", F.row_number().over(dedup_window))
        .filter("place = 1")
        .select("row.*")
    )


def _counter_index(shingles: np.ndarray) -> np.ndarray:
    return (shingles // np.uint64(2**64 // _NUM_COUNTERS)).astype(np.intp)


def _compute_signatures(
    texts: DataFrame, weights: Broadcast, similarity: SimilarityConfig
) -> DataFrame:
    """Return one row per ``node`` with its MinHash ``signature`` and a ``digest`` of its weighted shingle set."""
    sampler = WeightedMinHashSampler(similarity.samples)

    def hash_batch(batch: pa.Array) -> pa.Array:
        shingle_sets = list(weights.value.weighted_sets(batch))
        digests = [
            xxhash.xxh3_128_digest(
                shingles.tobytes() + weight.astype(np.float32).tobytes()
            )
            for shingles, weight in shingle_sets
        ]
        columns = [pa.array(digests, pa.binary()), sampler.signatures(shingle_sets)]
        return pa.StructArray.from_arrays(columns, ["digest", "signature"])

    hashes = make_text_udf(hash_batch, "digest binary, signature binary")("text")
    rows = texts.select(
        "node", hashes.alias("signed"), F.xxhash64("text").alias("text_hash")
    )
    min_by_digest = F.min(
        F.struct("signed.digest", "text_hash", "signed.signature")
    ).alias("least")
    return rows.groupBy("node").agg(min_by_digest).select("node", "least.*")


def _candidate_buckets(
    representatives: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the members of non-singleton LSH buckets. Signatures are joined last, as most buckets are singletons."""
    band_bytes = similarity.band_samples * SAMPLE_BYTES
    band_starts = range(1, 1 + similarity.bands * band_bytes, band_bytes)
    band_keys = (
        F.xxhash64(F.lit(start), F.substring("payload", start, band_bytes))
        for start in band_starts
    )
    buckets = representatives.select(
        "node", F.explode(F.array(*band_keys)).alias("group")
    )
    shared_buckets = prepare_lookup_table(
        buckets.groupBy("group").count().filter("count > 1").select("group")
    )
    return buckets.join(shared_buckets, "group", "left_semi").join(
        representatives.select("node", "payload"), "node"
    )


def _link_bucket_unverified(crowd: DataFrame) -> DataFrame:
    """Merge an oversized bucket into one group, unverified: texts can be separated in linear time, signatures cannot."""
    return crowd.filter("label != largest").selectExpr("label AS a", "largest AS b")


def _verify_candidates(
    candidates: DataFrame, weights: Broadcast, threshold: float, crowd_blocks: int
) -> DataFrame:
    """Return the connected components within each candidate group, using exact weighted Jaccard similarity."""

    def make_matcher(tile: pa.Array) -> Matcher:
        return _text_matcher(tile, weights.value, threshold)

    def link_large_groups(crowd: DataFrame) -> DataFrame:
        groups = split_by_rare_shingles(
            crowd, weighted_shingles("payload", weights), threshold
        )
        regrouped = crowd.select("node", "payload").join(
            prepare_lookup_table(groups), "node"
        )
        components = link_within_groups(
            regrouped, make_matcher, central=F.col("central")
        )
        return components.join(crowd.select("node", "label"), "node").selectExpr(
            "label AS a", "component AS b"
        )

    return link_within_groups(candidates, make_matcher, link_large_groups, crowd_blocks)


def _signature_matcher(signatures: pa.Array, similarity: SimilarityConfig) -> Matcher:
    samples = flatten_bytes(signatures)[0].view(np.uint16).reshape(len(signatures), -1)
    min_matches = similarity.least_agreement
    return (
        lambda query, candidates: (samples[candidates] == samples[query]).sum(axis=1)
        >= min_matches
    )


def _text_matcher(
    texts: pa.Array, weights: ShingleWeights, threshold: float
) -> Matcher:
    shingle_sets = list(weights.weighted_sets(texts))
    totals = np.array([weight.sum() for _, weight in shingle_sets])
    doc_ids = np.repeat(
        np.arange(len(shingle_sets)), [len(shingles) for shingles, _ in shingle_sets]
    )
    shingles, weight = map(np.concatenate, zip(*shingle_sets))

    # Only shingles shared by two or more texts can overlap, so their total weight is an upper bound on a text's overlaps.
    _, shingle_ids, doc_freq = np.unique(
        shingles, return_inverse=True, return_counts=True
    )
    is_shared = doc_freq[shingle_ids] > 1
    doc_ids, shingle_ids, weight = (
        doc_ids[is_shared],
        shingle_ids[is_shared],
        weight[is_shared],
    )
    lengths = np.bincount(doc_ids, minlength=len(shingle_sets))
    offsets = lengths_to_offsets(lengths)
    max_overlap = np.bincount(doc_ids, weight, len(shingle_sets))
    query_weights = np.zeros(len(doc_freq))

    def matches(query: int, candidates: np.ndarray) -> np.ndarray:
        min_overlap = (totals[query] + totals[candidates]) * (
            threshold / (1 + threshold) - 1e-12
        )
        is_match = (
            np.minimum(max_overlap[query], max_overlap[candidates]) >= min_overlap
        )
        if len(viable := candidates[is_match]):
            query_slice = slice(offsets[query], offsets[query + 1])
            candidate_idx = ranges(offsets[viable], lengths[viable])
            query_weights[shingle_ids[query_slice]] = weight[query_slice]
            min_weights = np.minimum(
                weight[candidate_idx], query_weights[shingle_ids[candidate_idx]]
            )
            query_weights[shingle_ids[query_slice]] = 0
            is_match[is_match] = (
                np.add.reduceat(min_weights, lengths_to_offsets(lengths[viable])[:-1])
                >= min_overlap[is_match]
            )
        return is_match

    return matches
