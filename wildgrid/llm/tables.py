"""Readers for the corpus tables, and the train/holdout split of their labels."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wildgrid.sources.tables import table_path


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``documents`` table: ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``."""
    return spark.read.parquet(table_path(data_dir, "documents"))


def read_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``pages`` table: ``page_id``, ``url`` and ``html``."""
    return spark.read.parquet(table_path(data_dir, "pages"))


def read_training_labels(
    spark: SparkSession, data_dir: str, label_col: str
) -> DataFrame:
    """Read ``doc_id`` and ``label_col`` (as ``label``) from the ``labels`` table, excluding held-out documents."""
    labels = spark.read.parquet(table_path(data_dir, "labels"))
    return labels.filter(~is_held_out()).select(
        "doc_id", F.col(label_col).alias("label")
    )


def is_held_out() -> Column:
    """Flag the deterministic 25% of ids whose labels are excluded from training and used to measure model accuracy."""
    return (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)
