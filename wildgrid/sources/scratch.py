"""Intermediate results, written to shared storage so that they survive executor loss."""

import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession

from wildgrid.session import shared_folder
from wildgrid.sources.files import Files

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_scratch_folders: ContextVar[list[str] | None] = ContextVar(
    "scratch_folders", default=None
)


def materialise(
    rows: DataFrame, spark: SparkSession | None = None, rows_per_file: int | None = None
) -> DataFrame:
    """Write a DataFrame to scratch Parquet files and read it back, truncating its lineage and avoiding recomputation.

    Unlike a checkpoint, Parquet is compressed and supports column pruning. The files are removed when the application
    or the enclosing ``scratch_scope`` ends. They are read with ``spark``, which defaults to the DataFrame's session.
    Spark reads thousands of rows per batch, so set ``rows_per_file`` when individual rows are megabytes in size.
    """
    spark = spark or rows.sparkSession
    path = f"{shared_folder(spark)}/wildgrid/scratch/{uuid.uuid4().hex}"
    writer = (
        rows.write.option("maxRecordsPerFile", rows_per_file)
        if rows_per_file
        else rows.write
    )
    writer.parquet(path)
    if (scope_paths := _scratch_folders.get()) is not None:
        scope_paths.append(path)
    else:
        Files(spark).remove_at_exit(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialise_with_metric(
    rows: DataFrame, metric: Column
) -> tuple[DataFrame, int | float]:
    """Materialise a DataFrame and compute an aggregate metric in the same pass. The metric is 0 for empty input."""
    observation = Observation()
    materialised_df = materialise(rows.observe(observation, metric.alias("measure")))
    return materialised_df, observation.get["measure"] or 0


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete everything materialised in the block, so that long-running streams do not accumulate files."""
    paths = []
    token = _scratch_folders.set(paths)
    try:
        yield
    finally:
        _scratch_folders.reset(token)
        for path in paths:
            Files(spark).remove(path)


def materialise_and_clean_up(
    spark: SparkSession, build: Callable[[], DataFrame]
) -> DataFrame:
    """Materialise the result of ``build``, then delete its intermediate scratch and shuffle files."""
    outer_context = copy_context()
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        with scratch_scope(spark):
            return outer_context.run(materialise, build())
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, previous_setting)


def run_concurrently[T](spark: SparkSession, *steps: Callable[[], T]) -> list[T]:
    """Run independent Spark actions concurrently, so that straggler tasks do not leave the cluster idle."""
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(step))
            for step in steps
        ]
        return [future.result() for future in futures]
