"""Tests for lossless sequence packing, and for retrieval against a reference BM25 implementation."""

import math
import random
import zlib
from array import array
from collections import Counter
from itertools import accumulate, pairwise

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import documents, edge_case_documents, edge_case_rows
from tests.support.frames import create_dataframe
from tests.support.world import group_rows
from wildgrid.llm import jobs
from wildgrid.llm.packing import pack_by_retrieval
from wildgrid.llm.retrieval import Bm25Index, find_best_neighbours, map_indexed_shards
from wildgrid.llm.tokens import Encoder
from wildgrid.sources import scratch


def unpack_documents(pieces: list, window: int) -> Counter:
    """Reassemble documents from packed pieces, asserting that sequences and documents have no gaps or overlaps."""
    pieces = sorted(pieces, key=lambda piece: (piece.sequence_id, piece.offset))
    for sequence in group_rows(pieces, "sequence_id").values():
        *offsets, end = accumulate((piece.length for piece in sequence), initial=0)
        assert [piece.offset for piece in sequence] == offsets and end <= window
    doc_counts, token_ids = Counter(), array("I")
    for piece in pieces:
        assert piece.start == len(token_ids) and len(piece.ids) == 4 * piece.length > 0
        token_ids.frombytes(piece.ids)
        if len(token_ids) == piece.doc_tokens:
            doc_counts[piece.doc_id, *token_ids] += 1
            token_ids = array("I")
    return doc_counts


def test_packs_every_token_of_edge_case_rows_exactly_once(spark, ids_of):
    pieces = pack_by_retrieval(
        edge_case_documents(spark), Encoder(), window=100, shard_bytes=400_000
    ).collect()
    assert unpack_documents(pieces, 100) == Counter(
        (row[0], *ids_of(row[1])) for row in edge_case_rows()
    )
    assert {piece.copy for piece in pieces if piece.doc_id == 10} == {0, 1}
    lengths = [
        sum(piece.length for piece in sequence)
        for sequence in group_rows(pieces, "sequence_id").values()
    ]
    assert (
        sum(length < 100 for length in lengths)
        <= len({piece.sequence_id >> 32 for piece in pieces})
        == 3
    )


def test_empty_input_yields_no_pieces_and_empty_text_yields_one_token(spark):
    assert pack_by_retrieval(documents(spark, []), Encoder()).collect() == []
    pieces_df = pack_by_retrieval(documents(spark, [None, ""]), Encoder())
    assert pieces_df.select("doc_id", "length", "offset").collect() == [
        (0, 1, 0),
        (1, 1, 1),
    ]


def test_scores_match_bm25_formula():
    rng = random.Random(1)
    texts = [
        [f"w{rng.randrange(80)}" for _ in range(rng.randrange(30))] for _ in range(25)
    ]
    doc_freq = Counter(word for text in texts for word in set(text))
    mean_length = sum(map(len, texts)) / 25

    def term_weight(word: str, text: list[str]) -> float:
        tf = text.count(word)
        length_norm = 1.2 * (0.25 + 0.75 * len(text) / mean_length)
        return (
            math.log(1 + (25.5 - doc_freq[word]) / (doc_freq[word] + 0.5))
            * tf
            * 2.2
            / (tf + length_norm)
        )

    index = Bm25Index(pa.array([" ".join(text) for text in texts]))
    for query_id, query in enumerate(texts):
        other_ids = [doc_id for doc_id in range(25) if doc_id != query_id]
        expected = [
            sum(term_weight(word, texts[doc_id]) for word in set(query))
            for doc_id in other_ids
        ]
        assert index.scores(query_id)[other_ids].tolist() == pytest.approx(expected)


def test_sequences_group_documents_by_topic(spark):
    rng = random.Random(2)
    texts = [
        " ".join(f"topic{n % 12}word{rng.randrange(15)}" for _ in range(12))
        for n in range(360)
    ]
    sequences = group_rows(
        pack_by_retrieval(documents(spark, texts), Encoder(), window=200).collect(),
        "sequence_id",
    )
    mixed_topic_count = sum(
        len({piece.doc_id % 12 for piece in pieces}) > 1
        for pieces in sequences.values()
    )
    assert mixed_topic_count < 12 < len(sequences) / 5


def bm25_scores(texts: list[str]) -> list[list[float]]:
    """Return the BM25 score matrix, indexed [query][document], using each text's distinct words as a query."""
    term_freqs = [Counter(text.split()) for text in texts]
    doc_freq = Counter(word for tf in term_freqs for word in tf)
    mean_length = sum(tf.total() for tf in term_freqs) / len(texts)

    def term_weight(word: str, tf: Counter) -> float:
        idf = math.log(1 + (len(texts) - doc_freq[word] + 0.5) / (doc_freq[word] + 0.5))
        return (
            idf
            * tf[word]
            * 2.2
            / (tf[word] + 1.2 * (0.25 + 0.75 * tf.total() / mean_length))
        )

    weights = [{word: term_weight(word, tf) for word in tf} for tf in term_freqs]
    return [
        [sum(doc[word] for word in query.keys() & doc.keys()) for doc in weights]
        for query in term_freqs
    ]


def test_frequent_terms_contribute_to_scores():
    rng = random.Random(3)
    texts = [
        " ".join(
            f"t{n % 3}word{rng.randrange(9)} w{rng.randrange(900)}" for _ in range(6)
        )
        for n in range(300)
    ]
    index = Bm25Index(pa.array(texts))
    for query_id, expected in enumerate(bm25_scores(texts)):
        assert index.scores(query_id).tolist() == pytest.approx(expected)


def test_sequences_group_documents_by_topic_for_large_topics(spark):
    rng = random.Random(2)
    texts = [
        " ".join(f"topic{n % 12}word{rng.randrange(15)}" for _ in range(12))
        for n in range(3600)
    ]
    sequences = group_rows(
        pack_by_retrieval(documents(spark, texts), Encoder(), window=200).collect(),
        "sequence_id",
    )
    assert (
        sum(
            len({piece.doc_id % 12 for piece in pieces}) > 1
            for pieces in sequences.values()
        )
        < 12
    )


def test_best_neighbours_match_brute_force_across_shards(spark):
    rng = random.Random(4)
    texts = [
        " ".join(f"w{int(3000 ** rng.random())}" for _ in range(rng.randrange(5, 60)))
        for _ in range(400)
    ]
    texts += ["", "alone"]
    actual = dict(
        find_best_neighbours(
            documents(spark, texts).selectExpr("doc_id", "text", "doc_id AS key"), 5
        ).collect()
    )
    assert (actual[400], actual[401]) == (400, 401)
    for query_id, scores in enumerate(bm25_scores(texts)):
        scores[query_id] = 0
        assert scores[actual[query_id]] == pytest.approx(max(scores))


def test_search_reads_one_index_file_per_shard_without_python_udfs(spark):
    docs_df = documents(spark, [f"w{n % 7} w{n % 11}" for n in range(120)]).selectExpr(
        "doc_id", "text", "doc_id AS key"
    )
    neighbours_df = find_best_neighbours(docs_df, 12)
    assert len(neighbours_df.inputFiles()) == 12
    plan = neighbours_df._jdf.queryExecution().executedPlan().toString()
    assert "Arrow" not in plan and "Python" not in plan


def plan_row_counts(node) -> list[int]:
    """Return the output row count of each node in an executed plan that reports one."""
    if node.nodeName() == "AdaptiveSparkPlan":
        return plan_row_counts(node.executedPlan())
    if node.nodeName().endswith("QueryStage"):
        return plan_row_counts(node.plan())
    metric = node.metrics().get("numOutputRows")
    children = node.children()
    child_counts = [
        count
        for i in range(children.size())
        for count in plan_row_counts(children.apply(i))
    ]
    return [metric.get().value(), *child_counts] if metric.isDefined() else child_counts


def test_search_avoids_document_by_shard_row_explosion(spark):
    docs_df = documents(spark, [f"pair{n // 2} common" for n in range(300)]).selectExpr(
        "doc_id", "text", "doc_id AS key"
    )
    neighbours_df = find_best_neighbours(docs_df, 12)
    assert sorted(neighbours_df.collect()) == [(n, n ^ 1) for n in range(300)]
    assert (
        max(plan_row_counts(neighbours_df._jdf.queryExecution().executedPlan())) == 300
    )


def test_best_neighbours_match_brute_force_for_large_mixed_vocabulary_shards(spark):
    rng = random.Random(6)
    vocabularies = rng.choices(["a", "b", "c", "ab"], [6, 2, 2, 1], k=1200)
    texts = [
        " ".join(f"{rng.choice(vocab)}{int(500 ** rng.random())}" for _ in range(20))
        for vocab in vocabularies
    ]
    texts += ["a1 " * 70_000]
    actual = dict(
        find_best_neighbours(
            documents(spark, texts).selectExpr("doc_id", "text", "doc_id AS key"), 2
        ).collect()
    )
    for query_id, scores in enumerate(bm25_scores(texts)):
        scores[query_id] = 0
        assert scores[actual[query_id]] == pytest.approx(max(scores))


def test_search_breaks_ties_by_lowest_id_and_handles_shards_without_terms(spark):
    rows = [
        (9, "x", 0),
        (7, "x", 3),
        (6, "x", 1),
        (8, "x", 4),
        (1, "", 2),
        (1, "z", 5),
        (None, "y", 6),
        (2, "y", 7),
    ]
    neighbours_df = find_best_neighbours(
        create_dataframe(spark, "doc_id bigint, text string, key bigint", rows), 3
    )
    assert dict(neighbours_df.collect()) == {
        0: 1,
        3: 1,
        4: 1,
        1: 3,
        2: 2,
        5: 5,
        6: 7,
        7: 6,
    }


def test_search_batches_multiple_query_shards_per_index(spark):
    docs_df = documents(spark, [f"pair{n // 2} common" for n in range(24)]).selectExpr(
        "doc_id", "text", "doc_id AS key"
    )
    neighbours_df = find_best_neighbours(docs_df, 12)
    assert sorted(neighbours_df.collect()) == [(n, n ^ 1) for n in range(24)]
    assert (
        max(plan_row_counts(neighbours_df._jdf.queryExecution().executedPlan()))
        == 12 * 3
    )


def test_duplicates_score_equally_across_shards_and_near_duplicates_are_distinguished(
    spark,
):
    rng = random.Random(7)
    words = [f"w{int(400 ** rng.random())}" for _ in range(150)]
    texts = [
        " ".join(
            words if n % 3 == 1 or n < 9 else rng.sample(words, rng.randrange(100, 150))
        )
        for n in range(270)
    ]
    texts += [" ".join(f"w{rng.randrange(400)}" for _ in range(30)) for _ in range(60)]
    actual = dict(
        find_best_neighbours(
            documents(spark, texts).selectExpr("doc_id", "text", "doc_id AS key"), 3
        ).collect()
    )
    for query_id, scores in enumerate(bm25_scores(texts)):
        scores[query_id] = 0
        assert scores[actual[query_id]] == pytest.approx(max(scores))
        assert actual[query_id] == next(
            n
            for n, text in enumerate(texts)
            if text == texts[actual[query_id]] and n != query_id
        )


def test_search_handles_many_queries_and_long_texts(spark):
    texts = [f"pair{n // 2}" for n in range(70_000)]
    texts += [
        " ".join(f"w{k}" for k in range(start, start + 40_000))
        for start in (0, 1, 30_000, 30_001)
    ]
    neighbours_df = find_best_neighbours(
        documents(spark, [*texts, "alone"]).selectExpr(
            "doc_id", "text", "doc_id AS key"
        ),
        3,
    )
    assert dict(neighbours_df.collect()) == {n: n ^ 1 for n in range(len(texts))} | {
        len(texts): len(texts)
    }


def test_shards_share_corpus_statistics_without_exploding_terms(spark):
    texts = [" ".join(f"w{n * k % 1000}" for k in range(200 + n)) for n in range(30)]
    sharded_df = documents(spark, texts).selectExpr(
        "doc_id", "text", "doc_id AS key", "int(doc_id % 3) AS shard"
    )

    def score_against_first_doc(rows: pa.Table, index: Bm25Index) -> pa.Table:
        return pa.table({"doc_id": rows["doc_id"], "score": index.scores(0)})

    scores_df = map_indexed_shards(
        sharded_df, 3, score_against_first_doc, "doc_id long, score double"
    )
    expected = bm25_scores(texts)
    assert dict(scores_df.collect()) == pytest.approx(
        {n: expected[n % 3][n] for n in range(30)}
    )
    assert max(plan_row_counts(scores_df._jdf.queryExecution().executedPlan())) == 30


def test_index_files_are_deleted_before_sequences_are_packed(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(scratch, "shared_folder", lambda _: str(tmp_path))
    pieces_df = pack_by_retrieval(
        documents(spark, [f"pair{n // 2}" for n in range(20)]),
        Encoder(),
        shard_bytes=2000,
    )
    stored_columns = {
        column
        for file in tmp_path.rglob("*.parquet")
        for column in pq.read_schema(file).names
    }
    assert "shard" in stored_columns and "index" not in stored_columns
    assert pieces_df.count() == 20


def test_related_pairs_are_packed_adjacently_with_many_shards(spark):
    rng = random.Random(5)
    texts = [
        " ".join(f"pair{n // 2}word{k} w{rng.randrange(50)}" for k in range(8))
        for n in range(400)
    ]
    pieces = pack_by_retrieval(
        documents(spark, texts), Encoder(), window=32, shard_bytes=16_000
    ).collect()
    assert len({piece.sequence_id >> 32 for piece in pieces}) == 10
    pair_ids = [
        piece.doc_id // 2
        for piece in sorted(pieces, key=lambda piece: piece.sequence_id)
        if piece.start == 0
    ]
    assert sum(first == second for first, second in pairwise(pair_ids)) > 200 - 10


def test_packed_sequences_job(spark, small_tables, ids_of):
    token_ids = {
        row.doc_id: ids_of(row.text)
        for row in spark.read.parquet(f"{small_tables}/documents.parquet").collect()
    }
    pieces = jobs.packed_sequences(spark, small_tables).collect()
    assert sum(piece.length for piece in pieces) == sum(map(len, token_ids.values()))
    for piece in pieces:
        assert piece.ids_crc32 == zlib.crc32(
            array("I", token_ids[piece.doc_id][piece.start :][: piece.length])
        )
