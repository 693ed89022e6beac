"""Pipeline from raw documents to training sequences: filter, deduplicate, redact, mix and pack.

Each stage consumes the output of the previous one. All stages except the last preserve the input columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wildgrid.llm.jobs import pack_with_checksums, plan_source_mix
from wildgrid.llm.mixing import word_count
from wildgrid.llm.near_duplicates import drop_near_duplicates
from wildgrid.llm.personal_data import redact_text
from wildgrid.llm.quality_rules import assess_quality, fit_language_profiles
from wildgrid.llm.tables import read_documents
from wildgrid.sources.scratch import materialise


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that are short, repetitive or don't match their language profile. Null and empty count as short."""
    return (
        assess_quality(docs, fit_language_profiles(docs))
        .filter("kept")
        .select("document.*")
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each near-duplicate group, and only one row if that id is repeated."""
    return drop_near_duplicates(docs)


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace personal data with placeholders and recompute ``n_chars``. Preserves all rows and null texts."""
    return docs.withColumn("text", redact_text(F.col("text"))).withColumn(
        "n_chars", F.length("text").cast("bigint")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample the sources to their target weights. Each document appears zero to three times with its original id."""
    mix, _ = plan_source_mix(docs)
    return mix.take(docs, word_count("text"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the training sequence segments with their token ``ids``. ``copy`` distinguishes repeats of a document."""
    return pack_with_checksums(docs)


STAGES = [
    ("quality_rules", filter_by_quality),
    ("near_duplicates", remove_near_duplicates),
    ("personal_data", redact_personal_data),
    ("source_mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``.

    Intermediate results are materialised as Parquet in the cluster's shared directory.
    """
    docs = read_documents(spark, sf_dir)
    *intermediate_stages, (_, final_stage) = STAGES
    for _, stage in intermediate_stages:
        docs = materialise(stage(spark, docs, sf_dir))
    return final_stage(spark, docs, sf_dir)
