"""Tests for the quality rules against a pure-Python reference and on synthetic junk text."""

import math
import random
import re
from collections import Counter

import pytest

from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    documents,
    edge_case_documents,
    edge_case_rows,
    prose,
)
from tests.support.frames import final_plan, create_dataframe
from wildgrid.llm import jobs
from wildgrid.llm.quality_rules import (
    METRIC_COLUMNS,
    assess_quality,
    fit_language_profiles,
)


def measures(text: str | None) -> tuple:
    def split_words(segment: str) -> list[str]:
        return re.findall(r"[^\x20\x09-\x0D]+", segment)

    words = split_words(text or "")
    lines = list(filter(split_words, (text or "").split("\n")))
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    n_repeated = len(
        {
            i + offset
            for i, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    base_failed = len(words) < 50 or 2 * n_repeated > len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        base_failed,
    )


def distance(counts: list[int], reference_probs: list[float]) -> float:
    pairs = [
        (count / sum(counts), prob)
        for count, prob in zip(counts, reference_probs, strict=True)
    ]
    return math.sqrt(
        sum(p * math.log2(2 * p / sum(pair)) for pair in pairs for p in pair if p) / 2
    )


@pytest.fixture(scope="module")
def profiles(spark) -> list:
    """Language profiles fitted on a corpus where a third of the English documents are the same junk text."""
    rng = random.Random(1)
    rows = [
        (n, prose(rng, 300, lang), lang, "web")
        for n in range(30)
        for lang in ("en", "de")
    ]
    return fit_language_profiles(
        create_dataframe(
            spark, DOCUMENTS_SCHEMA, rows + [(0, "HA!! " * 500, "en", "web")] * 15
        )
    )


def test_metrics_match_reference_on_edge_case_rows(spark, profiles):
    assessed_df = assess_quality(edge_case_documents(spark), profiles)
    actual = assessed_df.select(
        "document.doc_id", *METRIC_COLUMNS, "base_failed"
    ).collect()
    assert Counter(actual) == Counter(
        (row[0], *measures(row[1])) for row in edge_case_rows()
    )
    assert (
        assessed_df.select("document.*").columns == edge_case_documents(spark).columns
    )


def test_metrics_match_reference_on_repetitive_texts(spark):
    rng = random.Random(2)
    texts = [
        "".join(rng.choices(["a", "b ", " ", "\n", "\r", "#é", "\xa0", "😀"], k=n))
        for n in range(0, 400, 3)
    ]
    metrics_df = (
        assess_quality(documents(spark, texts), [])
        .orderBy("document.doc_id")
        .select(*METRIC_COLUMNS, "base_failed")
    )
    assert metrics_df.collect() == list(map(measures, texts))


def test_distances_match_jensen_shannon_formula(spark, profiles):
    text = prose(random.Random(3), 200) + " 42 # ! €"
    english = next(profile for profile in profiles if profile.lang == "en")
    class_counts = [
        sum(map(predicate, text))
        for predicate in (str.isupper, str.isdigit, ".,".__contains__)
    ] + [1, 1, 1]
    word_counts = [text.split().count(word) for word in english.words]
    (row,) = assess_quality(documents(spark, [text]), profiles).collect()
    assert row.class_distance == pytest.approx(
        distance([len(text) - sum(class_counts), *class_counts], english.classes)
    )
    assert row.word_distance == pytest.approx(
        distance([*word_counts, 204 - sum(word_counts)], english.word_shares)
    )


def test_drops_junk_and_keeps_prose_regardless_of_language_tag(spark, profiles):
    rng = random.Random(4)
    words = prose(rng, 300).split()
    rare_words = [word for word in words if len(word) > 4]
    junk_texts = [
        " ".join(words).upper(),
        "!! ".join(words),
        "### ".join(words),
        " | ".join(rare_words),
        " ".join(rare_words),
    ]
    rows = [(0, text, "en", "junk") for text in junk_texts]
    rows += [
        (0, prose(rng, n, "de"), tag, "prose")
        for n in (50, 60, 90, 2000)
        for tag in ("de", "en", None, "xx")
    ]
    actual = assess_quality(
        create_dataframe(spark, DOCUMENTS_SCHEMA, rows), profiles
    ).collect()
    assert [row.kept for row in actual] == [
        row.document.source == "prose" for row in actual
    ]
    assert {row.profile_lang for row in actual if row.n_words == 2000} == {"de"}


def generate_junk_texts(rng: random.Random) -> list[str]:
    """Generate synthetic junk: all-caps text, text with symbol runs, and a keyword list."""
    words = prose(rng, 300).split()
    return [
        " ".join(words).upper(),
        "### ".join(words),
        " ".join(word for word in words if len(word) > 4),
    ]


def test_drops_junk_when_language_tag_has_no_profile(spark, profiles):
    rows = [
        (0, text, tag, "junk")
        for text in generate_junk_texts(random.Random(5))
        for tag in ("en-US", "", "xx")
    ]
    actual = assess_quality(
        create_dataframe(spark, DOCUMENTS_SCHEMA, rows), profiles
    ).collect()
    assert [(row.base_failed, row.kept) for row in actual] == [(False, False)] * 9


def test_rare_language_gets_profile_and_spurious_tag_does_not_admit_junk_in_other_languages(
    spark,
):
    rng = random.Random(6)
    rows = [
        (0, prose(rng, 300, lang), lang, "prose") for lang in ["en"] * 30 + ["de"] * 6
    ]
    rows += [(0, generate_junk_texts(rng)[0], "xx", "stray") for _ in range(5)]
    rows += [
        (0, text, tag, "junk")
        for text in generate_junk_texts(rng)
        for tag in ("en", "de")
    ]
    docs_df = create_dataframe(spark, DOCUMENTS_SCHEMA, rows)
    fitted_profiles = fit_language_profiles(
        docs_df.union(spark.range(20_000).selectExpr("id", "'Short.'", "'en'", "'web'"))
    )
    actual = assess_quality(
        docs_df.filter("source != 'stray'"), fitted_profiles
    ).collect()
    assert [row.kept for row in actual] == [
        row.document.source == "prose" for row in actual
    ]
    assert all(row.profile_lang == row.document.lang for row in actual if row.kept)


def test_falls_back_to_pooled_profile_when_all_language_tags_are_rare(spark):
    rng = random.Random(7)
    texts = [prose(rng, 300) for _ in range(20)] + generate_junk_texts(rng)
    docs_df = create_dataframe(
        spark,
        DOCUMENTS_SCHEMA,
        [(n, text, f"tag{n}", "web") for n, text in enumerate(texts)],
    )
    actual = (
        assess_quality(docs_df, fit_language_profiles(docs_df))
        .orderBy("document.doc_id")
        .collect()
    )
    assert [row.kept for row in actual] == [True] * 20 + [False] * 3


def test_empty_input_yields_no_profiles_or_verdicts(spark):
    empty_df = documents(spark, [])
    assert (
        fit_language_profiles(empty_df) == assess_quality(empty_df, []).collect() == []
    )


def test_quality_verdicts_job_matches_labels_without_python_udfs_or_shuffles(
    spark, small_tables
):
    verdicts_df = jobs.quality_verdicts(spark, small_tables)
    assert not re.search("Python|Arrow|Exchange", final_plan(verdicts_df))
    labelled_df = verdicts_df.filter("n_words >= 50").join(
        spark.read.parquet(f"{small_tables}/labels.parquet"), "doc_id"
    )
    assert labelled_df.selectExpr("avg(int(kept = (quality = 1)))").first()[0] > 0.97
