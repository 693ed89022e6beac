"""Tests for URL rule matching, and for rule mining against brute-force counts of token combinations."""

import random
import re
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from tests.support.frames import final_plan, create_dataframe
from wildgrid.llm import jobs
from wildgrid.llm.url_filter import classify_urls, mine_block_rules, build_seed_labels

PAGES_SCHEMA = "page_id bigint, url string"
LABELLED_URLS_SCHEMA = "url string, blocked boolean"


@pytest.fixture(scope="module")
def crawl() -> list[tuple[str, bool, set[str]]]:
    """Synthetic (url, blocked, tokens) rows, labelled by a one-token and a two-token rule with 2% label noise."""
    rng, rows = random.Random(1), []
    for n in range(3000):
        first, second = rng.sample(
            ["free", "maps", "news", "win", "shop", "lottery"], 2
        )
        section = rng.choice(["prize", "about", "help"])
        should_block = "lottery" in (first, second) or (
            "free" in (first, second) and section == "prize"
        )
        tokens = {f"host:{first}", f"host:{second}", "host:org", f"path:{section}"}
        rows.append(
            (
                f"https://{first}-{second}.org/{section}/{n}",
                should_block != (n % 50 == 0),
                tokens,
            )
        )
    return rows


@pytest.fixture(scope="module")
def mined(spark, crawl):
    return mine_block_rules(
        create_dataframe(
            spark,
            LABELLED_URLS_SCHEMA,
            [row[:2] for row in crawl] + [(None, True), ("x://y", None)],
        )
    )


def test_mined_rules_are_minimal_itemsets_meeting_support_and_confidence(crawl, mined):
    totals, support = Counter(), Counter()
    for _, blocked, tokens in crawl:
        itemsets = [
            frozenset(subset)
            for size in (1, 2, 3)
            for subset in combinations(tokens, size)
        ]
        totals.update(itemsets)
        support.update(itemsets * blocked)
    confident_rules = {
        rule
        for rule in support
        if support[rule] >= 3 and support[rule] / totals[rule] >= 0.95
    }
    expected = {
        rule: support[rule]
        for rule in confident_rules
        if not any(other < rule for other in confident_rules)
    }
    assert {frozenset(row.tokens): row.support for row in mined.collect()} == expected
    assert {
        frozenset(["host:lottery"]),
        frozenset(["host:free", "path:prize"]),
    } == expected.keys()


def test_explicit_rules_take_precedence_and_edge_case_rows_are_preserved(spark, mined):
    expected = {
        "https://WWW.Example.COM/en/a?x#y": (
            "www.example.com",
            "/en/a",
            "www.example.com/en/",
            "allow",
        ),
        "http://m.example.com/en/": (
            "m.example.com",
            "/en/",
            "example.com/en/",
            "block",
        ),
        "http://anexample.com/en/": ("anexample.com", "/en/", "com/", "allow"),
        "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
        "http://example.com?/en/": ("example.com", "", None, "allow"),
        "http://lottery.com/": ("lottery.com", "/", "com/", "allow"),
        "http://Lottery.org": ("lottery.org", "", None, "block"),
        "http://free.org/a/prize": ("free.org", "/a/prize", None, "block"),
        "http://prize.org/free": ("prize.org", "/free", None, "allow"),
        "a/b://NET/es/\n?u=http://x.com/": ("net", "/es/\n", "net/es/", "block"),
        "://É.net:80/fr/": ("É.net:80", "/fr/", None, "allow"),
        "x://h/" + "ab/" * 50_000: ("h", "/" + "ab/" * 50_000, None, "allow"),
        "lottery.net/es/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    rows = [
        *enumerate(expected),
        (None, "http://Lottery.org"),
        (None, "http://Lottery.org"),
    ]
    pages_df = create_dataframe(spark, PAGES_SCHEMA, rows).withColumns(
        dict.fromkeys(["host", "rule", "tokens", "best"], F.lit(1))
    )
    verdicts_df = classify_urls(pages_df, jobs.URL_RULES, mined).select(
        "page_id", "host", "path", "rule", "verdict"
    )
    assert Counter(verdicts_df.collect()) == Counter(
        (page_id, *expected[url]) for page_id, url in rows
    )


def test_mining_avoids_combinatorial_explosion_on_long_similar_urls(spark):
    path = "/".join(a + b for a in "abcdefgh" for b in "abcdefgh")
    rows = [
        (f"http://{'bad' if n % 2 else 'good'}.org/{path}/{n}", n % 2 == 1)
        for n in range(200)
    ]
    assert [
        row.tokens
        for row in mine_block_rules(
            create_dataframe(spark, LABELLED_URLS_SCHEMA, rows)
        ).collect()
    ] == [["host:bad"]]


@pytest.mark.parametrize("long_urls", [1, 2, 3])
def test_mines_rule_of_low_confidence_tokens_in_long_and_short_urls(spark, long_urls):
    """Twelve tokens each have higher confidence than ``free`` or ``prize``, but only that pair meets the threshold."""
    words = "/".join(f"w{letter}" for letter in "abcdefghijkl")
    rows = [
        (f"http://free.org/prize/{words * (n < long_urls)}/{n}", True) for n in range(3)
    ]
    rows += [(f"http://other.org/{words}/{n}", n < 5) for n in range(10)]
    rows += [
        (f"http://{page}/{n}", False)
        for page in ("free.org", "other.org/prize")
        for n in range(40)
    ]
    rows += [
        (f"http://{page}/{words}", False) for page in ("free.org", "other.org/prize")
    ]
    rules = mine_block_rules(
        create_dataframe(spark, LABELLED_URLS_SCHEMA, rows)
    ).collect()
    assert [(set(row.tokens), row.support) for row in rules] == [
        ({"host:free", "path:prize"}, 3)
    ]


@pytest.mark.parametrize(("size", "padding"), [(4, ""), (5, "p/q/r/s/t/u")])
def test_mines_rule_with_more_than_three_tokens(spark, size, padding):
    """These synthetic URLs are labelled as blocked only when they contain all of the words."""
    words = "abcde"[:size]
    paths = [words, *combinations(words, size - 1)]
    rows = [
        (f"http://x.org/{'/'.join(path)}/{padding}/{n}", path == words)
        for path in paths
        for n in range(4)
    ]
    rules = mine_block_rules(
        create_dataframe(spark, LABELLED_URLS_SCHEMA, rows)
    ).collect()
    assert [(set(row.tokens), row.support) for row in rules] == [
        ({f"path:{word}" for word in words}, 4)
    ]


def test_empty_input_yields_no_rules_or_verdicts(spark):
    pages_df = create_dataframe(spark, PAGES_SCHEMA, [])
    assert (
        classify_urls(
            pages_df, [], mine_block_rules(build_seed_labels(pages_df, []))
        ).collect()
        == []
    )


def test_url_verdicts_job_blocks_unlisted_abusive_hosts_without_python_udfs(
    spark, data_root
):
    verdicts_df = jobs.url_verdicts(spark, str(data_root / "sf0.1"))
    assert not re.search("Python|Arrow", final_plan(verdicts_df))
    for row in verdicts_df.filter("rule IS NULL").collect():
        assert (row.verdict == "block") == bool(
            re.search("casino|bets|pills|adult|spam|ads-", row.host)
        )
