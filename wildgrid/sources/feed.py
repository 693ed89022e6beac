"""A streaming source over a landing directory of Parquet files."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import Protocol
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from wildgrid.functions import adapter
from wildgrid.sources.files import Files
from wildgrid.sources.scratch import scratch_scope
from wildgrid.sources.tables import SCHEMAS, read_table, table_bytes, table_path
from wildgrid.sources.workspace import Workspace

_SMALLEST_FILE_BYTES = 128 << 10
_LARGEST_FILE_BYTES = 128 << 20
_MAX_BATCH_BYTES = 16 << 30


class Consumer(Protocol):
    """Updates stored tables from a stream. Must be idempotent, since a batch may be replayed after a restart."""

    workspace: Workspace

    def select(self, stream_df: DataFrame) -> DataFrame:
        """Select the rows and columns of the stream that this consumer needs."""

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch to the stored tables."""


@dataclass(frozen=True)
class Feed:
    """A Parquet file source. Each batch contains whole files totalling up to ``batch_bytes``, and at least one file."""

    spark: SparkSession
    folder: str
    schema: str
    batch_bytes: int = _MAX_BATCH_BYTES

    def follow(self, consumer: Consumer, interval: str | None = None) -> StreamingQuery:
        """Start a streaming query that resumes from the consumer's checkpoint.

        Given a trigger ``interval`` such as ``"1 minute"``, the query polls for new files. Otherwise it processes the
        files that are available now and stops.
        """

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            # A stream runs in a cloned session, which does not inherit added JARs when artifact isolation is enabled.
            if self.spark.conf.get("spark.sql.artifact.isolation.enabled") == "true":
                adapter.install(batch_df.sparkSession)
            with scratch_scope(self.spark):
                consumer.absorb(batch_df, batch_id)

        reader = self.spark.readStream.schema(self.schema).option(
            "maxBytesPerTrigger", self.batch_bytes
        )
        writer = consumer.select(reader.parquet(self.folder)).writeStream.foreachBatch(
            process_batch
        )
        writer = (
            writer.trigger(availableNow=True)
            if interval is None
            else writer.trigger(processingTime=interval)
        )
        return writer.start(
            checkpointLocation=f"{consumer.workspace.root}/stream_progress"
        )

    def drain(self, consumer: Consumer) -> None:
        """Run the consumer on all unprocessed files and block until it finishes."""
        self.follow(consumer).awaitTermination()

    def deliveries(self) -> Iterator[DataFrame]:
        """Yield the currently available files as batch DataFrames, for non-streaming consumers."""
        files = Files(self.spark)
        reader = self.spark.read.schema(self.schema)
        batch_paths = []
        remaining_bytes = self.batch_bytes
        for path in sorted(map(unquote, reader.parquet(self.folder).inputFiles())):
            file_bytes = files.size(path)
            if batch_paths and file_bytes > remaining_bytes:
                yield reader.parquet(*batch_paths)
                batch_paths = []
                remaining_bytes = self.batch_bytes
            batch_paths.append(path)
            remaining_bytes -= file_bytes
        if batch_paths:
            yield reader.parquet(*batch_paths)


def replay_table(
    workspace: Workspace,
    data_dir: str,
    table: str,
    num_batches: int = 3,
    without: Sequence[str] = (),
) -> Feed:
    """Return a feed that replays an archived table for backfills, in ``num_batches`` batches or more if it is large.

    A directory of files is streamed in place. A stream cannot split a file across batches, so a table with too few
    files is rewritten, range-partitioned by arrival order and with the ``without`` columns dropped. A resumed run
    reuses the same files.
    """
    spark = workspace.spark
    feed_name = f"{table}_feed"
    df = read_table(spark, data_dir, table)
    path = table_path(data_dir, table)
    if len(df.inputFiles()) < num_batches:
        if workspace.properties(feed_name) is None:
            batch_bytes = table_bytes(spark, data_dir, table) // num_batches
            parallelism = min(
                spark.sparkContext.defaultParallelism,
                batch_bytes // _SMALLEST_FILE_BYTES,
            )
            num_files = num_batches * max(
                parallelism, 1 + batch_bytes // _LARGEST_FILE_BYTES
            )
            sort_cols = [
                column
                for column in ("received_at", df.columns[0])
                if column in df.columns
            ]
            workspace.replace_files(
                feed_name,
                df.drop(*without)
                .repartitionByRange(num_files, *sort_cols)
                .write.parquet,
            )
        path = workspace.folder(feed_name)
    # Batches end on file boundaries, so add some headroom to avoid a tiny trailing batch.
    batch_bytes = 1 + int(1.2 * Files(spark).size(path) / num_batches)
    return Feed(spark, path, SCHEMAS[table], min(batch_bytes, _MAX_BATCH_BYTES))
