"""Jobs that run each operator on the full tables in a data directory and return a result small enough to audit."""

import uuid
import zlib
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wildgrid.llm.mixing import SourceMix, assign_cyclic_weights, word_count
from wildgrid.llm.near_duplicates import find_duplicate_classes
from wildgrid.llm.packing import pack_by_retrieval
from wildgrid.llm.personal_data import BASE_KINDS, find_personal_data
from wildgrid.llm.quality_model import score_quality
from wildgrid.llm.quality_rules import (
    METRIC_COLUMNS,
    assess_quality,
    fit_language_profiles,
)
from wildgrid.llm.tables import (
    is_held_out,
    read_documents,
    read_pages,
    read_training_labels,
)
from wildgrid.llm.token_store import TokenStore
from wildgrid.llm.tokens import Encoder
from wildgrid.llm.toxicity import score_toxicity
from wildgrid.llm.url_filter import (
    ListedRule,
    classify_urls,
    mine_block_rules,
    build_seed_labels,
)
from wildgrid.session import shared_folder
from wildgrid.sources.files import Files
from wildgrid.sources.scratch import materialise

SOURCE_WEIGHTS = (1, 2, 3)

URL_RULES = (
    ListedRule("com", "/", "allow"),
    ListedRule("example.com", "/en/", "block"),
    ListedRule("www.example.com", "/en/", "allow"),
    ListedRule("net", "/es/", "block"),
    ListedRule("net", "/fr/", "block"),
)


def token_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write all documents as token IDs, then read back each document's stream offset, token count and checksum.

    The store is written to the new directory ``output``. If omitted, it is temporary and deleted on application exit.
    """
    store_dir = output or f"{shared_folder(spark)}/wildgrid/scratch/{uuid.uuid4().hex}"
    store = TokenStore(spark, store_dir)
    store.write(read_documents(spark, data_dir), Encoder())
    if output is None:
        Files(spark).remove_at_exit(store_dir)

    @F.arrow_udf("bigint")
    def checksum(ids: pa.Array) -> pa.Array:
        values = ids.values.to_numpy().astype("<i4", copy=False)
        return pa.array(
            [
                zlib.crc32(values[start:end])
                for start, end in pairwise(ids.offsets.to_numpy())
            ],
            pa.int64(),
        )

    return store.documents().select(
        "doc_id", "start", "n_tokens", checksum("ids").alias("ids_crc32")
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quality metrics for each document and classify it by its distance from its language profile."""
    docs = read_documents(spark, data_dir)
    assessed_df = assess_quality(docs, fit_language_profiles(docs))
    distance_cols = ("class_distance", "word_distance", "profile_lang")
    return assessed_df.select(
        "document.doc_id", *METRIC_COLUMNS, "base_failed", "kept", *distance_cols
    )


def toxicity_scores(
    spark: SparkSession, data_dir: str, threshold: float = 0.3
) -> DataFrame:
    """Score each document for toxicity. Labels of ``held_out`` documents are excluded from training."""
    scores, _ = score_toxicity(
        read_documents(spark, data_dir), read_training_labels(spark, data_dir, "toxic")
    )
    predicted = (F.col("score") >= threshold).cast("int").alias("predicted")
    return scores.select("doc_id", is_held_out().alias("held_out"), "score", predicted)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack lexically similar documents into 1,024-token sequences and return one row per document chunk."""
    return pack_with_checksums(read_documents(spark, data_dir)).drop("ids")


def pack_with_checksums(docs: DataFrame) -> DataFrame:
    """Return the packed document chunks, each with a checksum that training jobs can use to verify its token IDs."""
    checksum = F.crc32("ids").alias("ids_crc32")
    chunks = pack_by_retrieval(docs, Encoder())
    return chunks.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "copy",
        "ids",
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the PII spans in each document, with counts and a SHA-256 digest for the four ``BASE_KINDS``."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return find_personal_data(read_documents(spark, data_dir)).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in BASE_KINDS
        ),
        F.sha2(format_spans(filter_spans(*BASE_KINDS)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix the sources according to their weights and report how many words each document contributes."""
    mix, doc_sizes = plan_source_mix(read_documents(spark, data_dir))
    sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    return mix.allot(doc_sizes).select(
        "doc_id", "size", "source_size", "target", sampled_words, "copies", "source"
    )


def plan_source_mix(docs: DataFrame) -> tuple[SourceMix, DataFrame]:
    """Return a mix that assigns ``SOURCE_WEIGHTS`` to sources round-robin, and the document sizes it is based on."""
    doc_sizes = materialise(
        docs.select("doc_id", "source", word_count("text").alias("size"))
    )
    return (
        SourceMix(doc_sizes, assign_cyclic_weights(doc_sizes, SOURCE_WEIGHTS)),
        doc_sizes,
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each document with the minimum ID in its near-duplicate cluster, and flag that ID's document as kept."""
    return find_duplicate_classes(read_documents(spark, data_dir)).withColumn(
        "kept", F.col("doc_id") == F.col("class_id")
    )


def quality_scores(
    spark: SparkSession, data_dir: str, threshold: float = 0.5
) -> DataFrame:
    """Score each document for quality. Labels of ``held_out`` documents are excluded from training."""
    scores, _ = score_quality(
        read_documents(spark, data_dir),
        read_training_labels(spark, data_dir, "quality"),
    )
    meets_threshold = F.col("score") >= threshold
    prediction_cols = (
        meets_threshold.alias("kept"),
        "score",
        meets_threshold.cast("int").alias("predicted"),
    )
    return scores.select(
        "doc_id",
        *prediction_cols,
        is_held_out().alias("held_out"),
        "content_score",
        "metadata_score",
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using ``URL_RULES``, falling back to rules mined from known bad URLs."""
    pages = read_pages(spark, data_dir)
    return classify_urls(
        pages, URL_RULES, mine_block_rules(build_seed_labels(pages, URL_RULES))
    )
