"""End-to-end pipeline tests on injected cases and edge-case tables. All PII here is synthetic."""

import random
from collections import Counter

from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.corpus import DOCUMENTS_SCHEMA, documents, edge_case_documents, prose
from tests.llm.test_packing import unpack_documents
from tests.support.frames import create_dataframe
from wildgrid.sources.scratch import materialise


def test_each_stage_processes_previous_stage_output(spark, ids_of):
    rng = random.Random(1)
    clean_texts = {n: prose(rng, 200) for n in range(100, 160)}
    clean_texts[101] += " Write to jo@example.org."
    injected_texts = {
        200: clean_texts[100],
        201: clean_texts[102] + " Amen.",
        202: clean_texts[103].upper(),
        203: "Too short.",
    }
    rows = [
        (doc_id, text, "en", "abc"[doc_id % 3])
        for doc_id, text in (clean_texts | injected_texts).items()
    ]
    docs_df = edge_case_documents(spark).unionByName(
        create_dataframe(spark, DOCUMENTS_SCHEMA, rows), allowMissingColumns=True
    )
    docs_df = docs_df.withColumn("n_chars", F.length("text").cast("bigint"))

    expected_dtypes, outputs = docs_df.dtypes, []
    for _, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == expected_dtypes
        docs_df = materialise(stage(spark, docs_df, "unused"))
        outputs.append(docs_df.collect())
    filtered, deduplicated, redacted, mixed, pieces = outputs

    def get_doc_ids(rows: list) -> set:
        return {row.doc_id for row in rows}

    assert get_doc_ids(filtered) & {*clean_texts, *injected_texts, 0, 1, 2, 3, 4} == {
        *clean_texts,
        200,
        201,
    }
    assert get_doc_ids(filtered) - get_doc_ids(deduplicated) == {200, 201}
    (changed_row,) = set(redacted) - set(deduplicated)
    assert changed_row.text.endswith(
        "Write to [EMAIL]."
    ) and changed_row.n_chars == len(changed_row.text)
    assert set(mixed) <= set(redacted) and max(Counter(mixed).values()) == 3
    assert unpack_documents(pieces, 1024) == Counter(
        (row.doc_id, *ids_of(row.text)) for row in mixed
    )


def test_pipeline_handles_empty_input(spark, tmp_path):
    documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
