"""Tests for encoding against the tokenizer library, and for the token store's Parquet round trip."""

import os
import zlib
from array import array
from itertools import accumulate

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import documents, edge_case_documents, edge_case_rows
from tests.support.frames import final_plan
from wildgrid.llm import jobs
from wildgrid.llm.token_store import TokenStore
from wildgrid.llm.tokens import Encoder

FRAGMENTS = [
    *" \n\t\r\x1c\x85\xa0\u2003as'.|1é×ж語😀",
    "  ",
    "ll",
    " the",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def encoder() -> Encoder:
    return Encoder(remembered_words=50)


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join),
        min_size=1,
        max_size=5,
    )
)
def test_per_word_encoding_matches_full_text_encoding(encoder, ids_of, texts):
    assert encoder.encode(pa.array(texts)).to_pylist() == list(map(ids_of, texts))


def test_normalising_tokenizer_encodes_full_texts():
    encoder = Encoder(
        os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), end_id=7
    )
    mixed_case_ids, lowercase_ids = encoder.encode(
        pa.array(["Two  WORDS", "two words"])
    ).to_pylist()
    assert (
        mixed_case_ids == lowercase_ids
        and len(lowercase_ids) == 3
        and lowercase_ids[-1] == 7
    )


@pytest.mark.parametrize(
    ("encoding", "on_disk"),
    [("dictionary", "RLE_DICTIONARY"), ("delta", "DELTA_BINARY_PACKED")],
)
def test_edge_case_rows_round_trip_in_order_with_page_indexes(
    spark, tmp_path, encoder, ids_of, encoding, on_disk
):
    store = TokenStore(spark, tmp_path)
    store.write(
        edge_case_documents(spark),
        encoder,
        encoding=encoding,
        shards=3,
        row_group_bytes=2000,
        page_rows=2,
    )
    rows = sorted(
        edge_case_rows(),
        key=lambda row: (row[0] is not None, row[0] or 0, row[1] or ""),
    )
    token_ids = [ids_of(row[1]) for row in rows]
    starts = accumulate(map(len, token_ids), initial=0)
    expected = [
        (row[0], start, len(ids), ids)
        for row, start, ids in zip(rows, starts, token_ids)
    ]
    assert store.documents().orderBy("start").collect() == expected

    footers = [
        pq.ParquetFile(file).metadata for file in tmp_path.glob("documents/*.parquet")
    ]
    column_chunks = [
        footer.row_group(i).column(4)
        for footer in footers
        for i in range(footer.num_row_groups)
    ]
    assert len(column_chunks) > len(footers) == 3
    assert all(
        chunk.has_column_index and chunk.has_offset_index for chunk in column_chunks
    )
    assert on_disk in max(column_chunks, key=lambda chunk: chunk.num_values).encodings


def test_supports_token_range_reads_predicate_pushdown_and_column_pruning(
    spark, tmp_path, encoder, ids_of
):
    texts = [f"document number {n} " * (n % 5) for n in range(60)]
    all_tokens = [token for text in texts for token in ids_of(text)]
    store = TokenStore(spark, tmp_path)
    store.write(documents(spark, texts), encoder, shards=4)
    for start, stop in [
        (0, 1),
        (17, 301),
        (40, 40),
        (len(all_tokens) - 3, 10**12),
        (10**6, 10**7),
    ]:
        rows = store.token_range(start, stop).orderBy("start").collect()
        assert [token for row in rows for token in row.ids] == all_tokens[start:stop]
    plan = final_plan(store.documents().filter("doc_id = 7").drop("ids"))
    assert "EqualTo(doc_id,7)" in plan and "ids:array" not in plan


def test_empty_input_yields_empty_store(spark, tmp_path, encoder):
    store = TokenStore(spark, tmp_path)
    store.write(documents(spark, []), encoder)
    assert store.documents().collect() == store.token_range(0, 9).collect() == []


def test_token_files_job(spark, small_tables, ids_of):
    docs = pq.read_table(f"{small_tables}/documents.parquet").sort_by("doc_id")
    token_ids = list(map(ids_of, docs["text"].to_pylist()))
    starts = accumulate(map(len, token_ids), initial=0)
    expected = [
        (start, len(ids), zlib.crc32(array("I", ids)))
        for start, ids in zip(starts, token_ids)
    ]
    assert [
        row[1:]
        for row in jobs.token_files(spark, small_tables).orderBy("doc_id").collect()
    ] == expected
