"""Store token ids as Parquet list columns, laid out so that readers fetch only the pages they need."""

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wildgrid.llm.frames import (
    broadcast_object,
    nested_literal,
    range_partition_id,
    compute_range_boundaries,
    get_shuffle_partitions,
)
from wildgrid.llm.text import iter_text_slices
from wildgrid.llm.tokens import Encoder

_DOCUMENTS_SCHEMA = "doc_id bigint, shard int, begin_in_shard bigint, end_in_shard bigint, ids array<int>"
_SHARDS_SCHEMA = "shard int, shard_start bigint, shard_end bigint"

# Parquet v2 pages delta-encode integers whenever dictionary encoding is not used.
_ENCODINGS = {
    "dictionary": {"parquet.enable.dictionary": "true"},
    "delta": {"parquet.enable.dictionary": "false"},
}


class TokenStore:
    """A directory of tokenized documents that form a single token stream in ascending ``doc_id`` order.

    ``documents/`` has one sorted file per ``doc_id`` range. Each row holds a document's token ids and their offsets
    within the file's shard, so row-group statistics and page indexes can prune reads by id or by position. ``shards/``
    holds each shard's offsets in the stream. It is written last, so a partially written store cannot be read by mistake.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = str(folder).rstrip("/")

    def write(
        self,
        docs: DataFrame,
        encoder: Encoder,
        *,
        encoding: str = "dictionary",
        shards: int | None = None,
        row_group_bytes: int = 32 << 20,
        page_bytes: int = 256 << 10,
        page_rows: int = 256,
    ) -> None:
        """Tokenize ``text`` and write it with ``doc_id`` to the store's directory, which must be new.

        ``shards`` defaults to the number of shuffle partitions. Every row is stored, including duplicates; other columns
        are ignored. Null ids sort first, and ties are broken by text. A null or empty text is encoded as just the end
        token. Empty input produces an empty store.
        """
        if encoding not in _ENCODINGS:
            raise ValueError(
                f"encoding must be one of {sorted(_ENCODINGS)}, not {encoding!r}"
            )
        broadcast_encoder = broadcast_object(self._spark, encoder)

        def encode_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            tokens_written = 0
            for batch in batches:
                for texts in iter_text_slices(batch["text"]):
                    rows = batch[: len(texts)]
                    batch = batch[len(texts) :]
                    token_ids = broadcast_encoder.value.encode(texts)
                    offsets = tokens_written + token_ids.offsets.to_numpy().astype(
                        np.int64
                    )
                    tokens_written = offsets[-1]
                    position_cols = {
                        "shard": rows["shard"],
                        "begin_in_shard": offsets[:-1],
                        "end_in_shard": offsets[1:],
                    }
                    yield pa.record_batch(
                        {"doc_id": rows["doc_id"], **position_cols, "ids": token_ids}
                    )

        docs = docs.select(F.col("doc_id").cast("bigint"), "text")
        boundaries = compute_range_boundaries(
            docs, shards or get_shuffle_partitions(docs)
        )
        parquet_options = {
            "parquet.writer.version": "v2",
            "parquet.block.size": row_group_bytes,
            "parquet.page.size": page_bytes,
            "parquet.page.row.count.limit": page_rows,
            "parquet.page.size.row.check.min": 1,
        }
        (
            docs.withColumn("shard", range_partition_id(boundaries))
            .repartitionById(max(1, len(boundaries)), "shard")
            .sortWithinPartitions("doc_id", "text")
            .mapInArrow(encode_shard, _DOCUMENTS_SCHEMA)
            .write.options(**parquet_options, **_ENCODINGS[encoding])
            .parquet(f"{self._folder}/documents", compression="zstd")
        )
        self._write_shard_table()

    def documents(self) -> DataFrame:
        """Return each document's ``doc_id``, ``start`` offset in the stream, ``n_tokens`` and token ``ids``.

        Filters on ``doc_id`` are pushed down to the page indexes, and queries that omit ``ids`` skip that column's pages.
        """
        # The shard table has only one row per file, so it is cheap to broadcast.
        return (
            self._stored()
            .join(F.broadcast(self._shards()), "shard")
            .selectExpr(
                "doc_id",
                "shard_start + begin_in_shard AS start",
                "end_in_shard - begin_in_shard AS n_tokens",
                "ids",
            )
        )

    def token_range(self, start: int, stop: int) -> DataFrame:
        """Return the tokens at stream positions ``[start, stop)`` as ``doc_id``, ``start`` and ``ids`` per document."""
        shards = self._shards().filter(
            (F.col("shard_start") < stop) & (F.col("shard_end") > start)
        )
        shard_bounds = shards.agg(
            F.min(F.struct("shard", "shard_start")),
            F.max(F.struct("shard", "shard_start")),
        ).first()
        in_range = F.lit(False)
        if shard_bounds[0] is not None and start < stop:
            (first_shard, first_start), (last_shard, last_start) = shard_bounds
            in_range = (
                F.col("shard").between(first_shard, last_shard)
                & (
                    (F.col("shard") > first_shard)
                    | (F.col("end_in_shard") > start - first_start)
                )
                & (
                    (F.col("shard") < last_shard)
                    | (F.col("begin_in_shard") < stop - last_start)
                )
            )
        doc_start, doc_end = (
            F.col("shard_start") + F.col(offset_col)
            for offset_col in ("begin_in_shard", "end_in_shard")
        )
        slice_start = F.greatest(doc_start, F.lit(start))
        slice_end = F.least(doc_end, F.lit(stop))
        sliced_ids = F.slice(
            "ids",
            (slice_start - doc_start + 1).cast("int"),
            (slice_end - slice_start).cast("int"),
        )
        matching_docs = (
            self._stored().filter(in_range).join(F.broadcast(shards), "shard")
        )
        return matching_docs.select(
            "doc_id", slice_start.alias("start"), sliced_ids.alias("ids")
        )

    def _write_shard_table(self) -> None:
        shard_sizes = sorted(
            self._stored().groupBy("shard").agg(F.max("end_in_shard")).collect()
        )
        end_offsets = accumulate(size for _, size in shard_sizes)
        rows = [
            dict(shard=shard, shard_start=end - size, shard_end=end)
            for (shard, size), end in zip(shard_sizes, end_offsets)
        ]
        shards_df = self._spark.range(1, numPartitions=1).select(
            F.inline(nested_literal(rows, f"array<struct<{_SHARDS_SCHEMA}>>"))
        )
        shards_df.write.parquet(f"{self._folder}/shards")

    def _stored(self) -> DataFrame:
        return self._spark.read.schema(_DOCUMENTS_SCHEMA).parquet(
            f"{self._folder}/documents"
        )

    def _shards(self) -> DataFrame:
        return self._spark.read.schema(_SHARDS_SCHEMA).parquet(f"{self._folder}/shards")
