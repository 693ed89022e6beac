"""Check weighted MinHash against exact similarities, and near-duplicate classes against a brute-force pairwise comparison."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.jobs.test_networks import min_component_labels
from tests.llm.corpus import documents, edge_case_documents, edge_case_rows, prose
from tests.support.frames import create_dataframe
from wildgrid.llm.fingerprints import (
    WeightedMinHashSampler,
    fingerprint,
    estimate_similarity,
)
from wildgrid.llm.frames import broadcast_object
from wildgrid.llm.linking import LARGE_GROUP_BLOCKS, link_within_groups
from wildgrid.llm.near_duplicates import (
    drop_near_duplicates,
    find_duplicate_classes,
    fit_shingle_weights,
    weighted_shingles,
)
from wildgrid.llm.rare_shingles import split_by_rare_shingles
from wildgrid.llm.text import shingle_counts


def shingles(text: str, width: int) -> Counter:
    words = text.lower().split()
    return Counter(
        tuple(words[start : start + width])
        for start in range(max(1, len(words) - width + 1))
    )


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    words = text.split()
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = rng.choice(["this", "that"])
    return " ".join(words)


def test_shingle_hashes_map_one_to_one_to_shingles():
    rng = random.Random(1)
    words = [
        "a",
        "A",
        "é",
        "a\x00",
        "12345678",
        "123456789",
        "1234567812345678",
        "x" * 99,
        "x" * 100,
    ]
    texts = [
        "".join(word + rng.choice(" \n\t") for word in rng.choices(words, k=n % 40))
        for n in range(400)
    ]
    actual = list(shingle_counts(pa.array(texts), 3))
    assert [sorted(counts) for _, counts in actual] == [
        sorted(shingles(text, 3).values()) for text in texts
    ]
    distinct_shingles = {key for text in texts for key in shingles(text, 3)}
    assert len({key for hashes, _ in actual for key in hashes}) == len(
        distinct_shingles
    )


@pytest.mark.parametrize("terms", [1, 3, 2000])
def test_minhash_collision_rate_matches_weighted_jaccard_similarity(terms):
    rng = np.random.default_rng(terms)
    keys = rng.integers(0, 2**64, terms, np.uint64)
    weights = rng.lognormal(0, 1, (2, terms))
    signatures = (
        WeightedMinHashSampler(4000)
        .signatures((keys, doc_weights) for doc_weights in weights)
        .to_pylist()
    )
    collision_rate = np.equal(
        *(np.frombuffer(signature, np.uint16) for signature in signatures)
    ).mean()
    assert collision_rate == pytest.approx(
        weights.min(0).sum() / weights.max(0).sum(), abs=0.025
    )


def test_fingerprint_similarity_approximates_text_similarity(spark):
    rng = random.Random(2)
    text = prose(rng, 400)
    pairs = [
        (text, other)
        for other in (
            text.upper(),
            apply_random_edits(rng, text, 40),
            f"{text} {text}",
            prose(rng, 400),
            "",
        )
    ]
    pairs_df = create_dataframe(spark, "a string, b string", [*pairs, (None, " ")])
    actual = [
        row[0]
        for row in pairs_df.select(
            estimate_similarity(fingerprint("a", 1024), fingerprint("b", 1024))
        ).collect()
    ]
    shingle_pairs = [(shingles(a, 2), shingles(b, 2)) for a, b in pairs]
    assert actual == pytest.approx(
        [*((a & b).total() / (a | b).total() for a, b in shingle_pairs), 1], abs=0.05
    )


def test_edge_case_fingerprints_depend_only_on_text(spark):
    actual = edge_case_documents(spark).select("text", fingerprint("text")).collect()
    assert len(actual) == len(edge_case_rows()) and len(set(actual)) == len(
        {row[1] for row in edge_case_rows()}
    )
    assert documents(spark, []).select(fingerprint("text")).collect() == []


def test_weights_are_tf_idf(spark):
    texts = ["common rare rare", *["common"] * 6, *["other"] * 3]
    ((_, weights),) = fit_shingle_weights(
        documents(spark, texts).repartition(3), 1
    ).weighted_sets(pa.array(texts[:1]))
    assert sorted(weights) == pytest.approx(
        [np.sqrt(1 + np.log(10 / 7)), (1 + np.log(2)) * np.sqrt(1 + np.log(10))]
    )


@pytest.mark.parametrize("crowd_blocks", [LARGE_GROUP_BLOCKS, 0])
def test_duplicate_classes_match_brute_force(spark, crowd_blocks):
    """Cover a large cluster with outliers, exact duplicates, a chain of edits, and short texts that share boilerplate."""
    rng = random.Random(3)
    base = prose(rng, 200)
    boilerplate = prose(rng, 60)
    chain = [prose(rng, 200)]
    for _ in range(12):
        chain.append(apply_random_edits(rng, chain[-1], 2))
    texts = (
        [apply_random_edits(rng, base, rng.randrange(5)) for _ in range(450)]
        + [prose(rng, 90)] * 150
        + chain
    )
    texts += [f"{boilerplate} {prose(rng, 25)}" for _ in range(60)]
    rng.shuffle(texts)
    docs_df = documents(spark, texts).repartition(3)

    weighted_sets = [
        dict(zip(*keys_and_weights))
        for keys_and_weights in fit_shingle_weights(docs_df, 5).weighted_sets(
            pa.array(texts)
        )
    ]
    columns = {
        key: column
        for column, key in enumerate(
            {key for weights in weighted_sets for key in weights}
        )
    }
    matrix = np.zeros((len(weighted_sets), len(columns)))
    for row, weights in zip(matrix, weighted_sets):
        row[[columns[key] for key in weights]] = list(weights.values())
    totals, neighbours = matrix.sum(1), {}
    for doc_id, row in enumerate(matrix):
        intersection = np.minimum(matrix[:, row > 0], row[row > 0]).sum(1)
        neighbours[doc_id] = np.flatnonzero(
            intersection / (totals + row.sum() - intersection) >= 0.8
        ).tolist()
    expected = min_component_labels(neighbours)

    assert (
        dict(find_duplicate_classes(docs_df, crowd_blocks=crowd_blocks).collect())
        == expected
    )
    assert len({expected[texts.index(text)] for text in chain}) == 1
    assert all(
        expected[doc_id] == doc_id
        for doc_id, text in enumerate(texts)
        if text.startswith(boilerplate)
    )


def test_rare_shingles_ignore_shared_template_and_find_source_of_edited_copies(spark):
    rng = random.Random(4)
    template = prose(rng, 150)
    source = prose(rng, 200)
    pages = [f"{template} {prose(rng, 40)}" for _ in range(200)]
    docs_df = documents(
        spark,
        [
            *pages,
            f"{pages[7]} again",
            source,
            *(apply_random_edits(rng, source, 2) for _ in range(50)),
        ],
    )
    shingles_col = weighted_shingles(
        "text", broadcast_object(spark, fit_shingle_weights(docs_df, 5))
    )
    members_df = docs_df.selectExpr(
        "0 AS group", "doc_id AS node", "doc_id AS label", "text"
    )
    rows = split_by_rare_shingles(members_df, shingles_col, 0.8).collect()
    assert {row.node: row.group for row in rows} == {7: 7, 200: 7} | dict.fromkeys(
        range(201, 252), 201
    )
    assert [row.node for row in rows if row.central and row.group == 201] == [201]


def test_linking_preserves_cross_block_links(spark):
    """Numbers match if they differ by one, so with tiny blocks nearly every link crosses a block boundary."""

    def make_matcher(payloads: pa.Array):
        values = payloads.cast("int64").to_numpy()
        return lambda index, candidates: abs(values[candidates] - values[index]) == 1

    numbers_df = spark.range(300).filter("id % 100 != 50")
    members_df = numbers_df.selectExpr(
        "id DIV 200 AS group", "id AS node", "string(id) AS payload"
    )
    component_sizes_df = (
        link_within_groups(members_df, make_matcher, block_bytes=60)
        .groupBy("component")
        .count()
    )
    assert dict(component_sizes_df.collect()) == {
        0: 50,
        51: 99,
        151: 49,
        200: 50,
        251: 49,
    }


def test_deduplicating_edge_cases_keeps_one_unchanged_row_per_class(spark):
    docs_df = edge_case_documents(spark)
    deduplicated = drop_near_duplicates(docs_df).collect()
    blank_duplicates_of_doc_0 = {1, 2}
    expected = [
        None,
        *({row[0] for row in edge_case_rows()} - blank_duplicates_of_doc_0),
    ]
    assert Counter(row.doc_id for row in deduplicated) == Counter(expected)
    assert set(deduplicated) <= set(docs_df.collect())


def test_empty_table_has_no_duplicate_classes(spark):
    assert (
        find_duplicate_classes(
            documents(spark, []).withColumn("payload", F.lit(1))
        ).collect()
        == []
    )
