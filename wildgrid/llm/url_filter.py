"""URL filtering with allow/block lists and association rules, using only Spark built-in functions and FP-growth."""

import functools
import math
import string
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wildgrid.llm.frames import nested_literal, let, prepare_lookup_table
from wildgrid.sources.scratch import materialise, materialise_with_metric

# Hostname keywords that indicate gambling, online pharmacies, adult sites, spam and ad networks.
ABUSE_WORDS = (
    "casino",
    "bets",
    "poker",
    "pills",
    "viagra",
    "adult",
    "porn",
    "xxx",
    "spam",
    "ads",
)

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
_LISTED_RULES_SCHEMA = "array<struct<host string, path string, verdict string>>"
_COUNTED_ITEMS = 3


class ListedRule(NamedTuple):
    """An ``allow`` or ``block`` rule for a host and its subdomains, matching URL paths that start with ``path``."""

    host: str
    path: str
    verdict: str


def url_host(url: Column) -> Column:
    """Extract the host, with ASCII letters lowercased, or an empty string if there is none.

    The host runs from the first ``://`` to the next slash, query or fragment.
    """
    host = F.regexp_extract(F.coalesce(url, F.lit("")), _HOST_AND_PATH, 1)
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def url_path(url: Column) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), _HOST_AND_PATH, 2)


def url_tokens(url: Column) -> Column:
    """Split a URL into distinct alphabetic tokens prefixed with their component, e.g. ``host:shop``, ``query:ref``."""

    def tokenize(prefix: str, component: Column) -> Column:
        words = F.regexp_extract_all(F.lower(component), F.lit(r"\p{L}+"), 0)
        return F.transform(words, lambda word: F.concat(F.lit(f"{prefix}:"), word))

    query = F.regexp_extract(
        F.coalesce(url, F.lit("")), _HOST_AND_PATH + r"(\?[^#]*)?", 3
    )
    components = {"host": url_host(url), "path": url_path(url), "query": query}
    return F.array_distinct(
        F.concat(
            *(tokenize(prefix, component) for prefix, component in components.items())
        )
    )


def match_listed_rule(url: Column, rules: Sequence[ListedRule]) -> Column:
    """Return the longest matching rule, or null if none matches. Ties are broken by list order."""
    sorted_rules = nested_literal(
        [rule._asdict() for rule in sorted(rules, key=lambda r: -len(r.host + r.path))],
        _LISTED_RULES_SCHEMA,
    )

    def filter_matching_rules(host_and_path: Column) -> Column:
        def matches_domain(rule: Column) -> Column:
            return (host_and_path[0] == rule.host) | host_and_path[0].endswith(
                F.concat(F.lit("."), rule.host)
            )

        return F.filter(
            sorted_rules,
            lambda rule: matches_domain(rule) & host_and_path[1].startswith(rule.path),
        )

    return F.get(let(F.array(url_host(url), url_path(url)), filter_matching_rules), 0)


def build_seed_labels(
    pages: DataFrame,
    rules: Sequence[ListedRule],
    abuse_words: Sequence[str] = ABUSE_WORDS,
) -> DataFrame:
    """Return ``url`` and ``blocked`` for an unlabelled crawl, blocking by listed rule or by hostname keyword.

    All other URLs are labelled as allowed, so the confidence of rules mined from these labels is conservative.
    """
    url = F.col("url")
    has_abuse_word = F.arrays_overlap(
        url_tokens(url),
        nested_literal([f"host:{word}" for word in abuse_words], "array<string>"),
    )
    return pages.select(
        "url",
        (
            has_abuse_word | match_listed_rule(url, rules).verdict.eqNullSafe("block")
        ).alias("blocked"),
    )


def mine_block_rules(
    labelled: DataFrame,
    min_support: float = 0.002,
    min_confidence: float = 0.95,
    min_urls: int = 3,
    tokens_per_basket: int = 8,
) -> DataFrame:
    """Mine the sets of ``tokens`` that predict ``blocked`` for a ``url``, with their ``support`` and ``confidence``.

    A rule must match at least ``min_urls`` blocked URLs and a ``min_support`` fraction of them, and must not contain a
    shorter rule. All such rules are found, regardless of length. FP-growth enumerates every subset of a frequent
    basket, so for baskets larger than ``tokens_per_basket`` the short itemsets are counted directly instead and then
    extended one token at a time.

    URLs are deduplicated and count as blocked if any of their rows is. Rows with a null URL or label are ignored.
    """
    urls = (
        labelled.select("url", "blocked")
        .dropna()
        .groupBy("url")
        .agg(F.max("blocked").alias("blocked"))
    )
    urls = materialise(
        urls.select(url_tokens(F.col("url")).alias("url_tokens"), "blocked")
    )
    blocked_count = urls.filter("blocked").count()
    min_count = max(min_urls, min_support * blocked_count, 1)
    if blocked_count < min_count:
        return labelled.sparkSession.range(0).selectExpr(
            "array('') AS tokens", "0L AS support", "0D AS confidence"
        )

    # A site's URLs often differ only in digits, so pre-aggregate URLs that have the same tokens.
    token_sets = materialise(
        urls.groupBy("url_tokens").agg(
            F.count("*").alias("urls"), F.count_if("blocked").alias("bad")
        )
    )
    rule_metrics = (
        F.sum("bad").alias("support"),
        (F.sum("bad") / F.sum("urls")).alias("confidence"),
    )
    by_token = token_sets.select("*", F.explode("url_tokens").alias("token")).groupBy(
        "token"
    )
    frequent_tokens = prepare_lookup_table(
        by_token.agg(*rule_metrics, F.sum("urls").alias("urls")).filter(
            F.col("support") >= min_count
        )
    )

    # Exclude tokens that are rules on their own, since any longer rule containing them would be redundant.
    baskets = materialise(
        _build_baskets(
            urls.filter("blocked"),
            frequent_tokens.filter(F.col("confidence") < min_confidence),
        )
    )
    candidates = _candidate_itemsets(
        baskets, min_count, _COUNTED_ITEMS, tokens_per_basket
    )

    def filter_by_support(itemsets: DataFrame) -> DataFrame:
        allowed_count = F.sum(F.col("urls") - F.col("bad")).alias("allowed")
        stats = (
            _match_rules(
                token_sets, _sort_tokens_by_frequency(itemsets, frequent_tokens)
            )
            .groupBy("tokens")
            .agg(*rule_metrics, allowed_count)
        )
        return materialise(stats.filter(F.col("support") >= min_count))

    rules = level = filter_by_support(
        materialise(
            candidates.union(frequent_tokens.select(F.array("token"))).distinct()
        )
    )
    max_basket_size = (
        baskets.filter(F.size("items") > tokens_per_basket)
        .agg(F.max(F.size("items")))
        .first()[0]
        or 0
    )
    for size in range(_COUNTED_ITEMS, max_basket_size):
        low_confidence = level.filter(
            (F.size("tokens") == size) & (F.col("confidence") < min_confidence)
        )
        extended, extended_count = materialise_with_metric(
            _extend_itemsets(low_confidence, size), F.count("*")
        )
        if not extended_count:
            break
        # Prune: a token that excludes no allowed URL cannot raise the confidence of this itemset or any superset.
        level = (
            filter_by_support(extended)
            .withColumn("items", F.sort_array("tokens"))
            .join(extended, "items")
        )
        level = materialise(
            level.filter("allowed < fewest_allowed").select(rules.columns)
        )
        rules = rules.filter(F.size("tokens") <= size).union(level)

    rules = materialise(
        rules.filter(F.col("confidence") >= min_confidence).drop("allowed")
    )
    subset_pairs = _match_rules(
        rules.select(F.col("tokens").alias("url_tokens")), rules
    )
    redundant = subset_pairs.filter(F.size("tokens") < F.size("url_tokens")).select(
        F.col("url_tokens").alias("tokens")
    )
    return rules.join(redundant, "tokens", "left_anti")


def classify_urls(
    pages: DataFrame, listed_rules: Sequence[ListedRule], mined_rules: DataFrame
) -> DataFrame:
    """Return each row's ``page_id``, ``host``, ``path``, listed ``rule``, ``verdict`` and best mined rule.

    A matching listed rule takes precedence. Otherwise a URL is blocked if it contains all tokens of a mined rule, and
    ``mined_rule`` and ``confidence`` describe the highest-confidence match, with ties broken by support and then by
    tokens. A null or malformed URL has an empty host and path and is allowed. Duplicate rows and null ids are
    preserved, other columns are ignored, and empty input produces empty output.
    """
    url = F.coalesce(F.col("url"), F.lit(""))
    pages = pages.select(
        "page_id",
        url.alias("url"),
        F.explode(F.array(match_listed_rule(url, listed_rules))).alias("listed"),
    )
    unlisted = (
        pages.filter("listed IS NULL")
        .select("url")
        .distinct()
        .withColumn("url_tokens", url_tokens(url))
    )
    top_rule = F.max(F.struct("confidence", "support", "tokens"))
    best_matches = (
        _match_rules(unlisted, mined_rules).groupBy("url").agg(top_rule.alias("best"))
    )
    return pages.join(materialise(best_matches), "url", "left").select(
        "page_id",
        url_host(url).alias("host"),
        url_path(url).alias("path"),
        F.concat("listed.host", "listed.path").alias("rule"),
        F.coalesce(
            "listed.verdict", F.when(F.col("best").isNull(), "allow").otherwise("block")
        ).alias("verdict"),
        F.array_join("best.tokens", " ").alias("mined_rule"),
        "best.confidence",
    )


def _build_baskets(urls: DataFrame, tokens: DataFrame) -> DataFrame:
    """Return one basket per URL that contains any of ``tokens``, with the matching tokens sorted in ``items``."""
    key = F.xxhash64("url_tokens").alias("key")
    postings = urls.select(key, F.explode("url_tokens").alias("token")).join(
        tokens, "token"
    )
    baskets = materialise(
        postings.groupBy("key").agg(F.sort_array(F.collect_set("token")).alias("items"))
    )
    return urls.select(key).join(baskets, "key").select("items")


def _candidate_itemsets(
    baskets: DataFrame, min_count: float, max_items: int, max_short_size: int
) -> DataFrame:
    """Return sorted candidate ``items``, including every itemset of up to ``max_items`` with ``min_count`` support.

    Such an itemset has at least half that support in either the short or the long baskets, so the two groups are mined
    independently. Itemsets from the short baskets are not limited to ``max_items``.
    """
    half_support = math.ceil(min_count / 2)
    short_baskets = baskets.filter(F.size("items") <= max_short_size)
    long_baskets = baskets.filter(F.size("items") > max_short_size)
    subset_counts = (
        _enumerate_subsets(long_baskets.groupBy("items").count(), max_items)
        .groupBy("items")
        .agg(F.sum("count").alias("freq"))
    )
    candidates = subset_counts.filter(F.col("freq") >= half_support)
    if (short_count := short_baskets.count()) >= half_support:
        candidates = candidates.union(
            FPGrowth(minSupport=(half_support - 0.5) / short_count)
            .fit(short_baskets)
            .freqItemsets
        )
    return candidates.select(F.sort_array("items").alias("items"))


def _extend_itemsets(low_confidence: DataFrame, size: int) -> DataFrame:
    """Generate Apriori candidates one token longer, whose subsets of length ``size`` are all in ``low_confidence``.

    Returns the sorted ``items`` and ``fewest_allowed``, the minimum allowed-URL count among those subsets.
    """
    itemsets = low_confidence.select(F.sort_array("tokens").alias("subset"), "allowed")
    prefixes = itemsets.select(
        F.slice("subset", 1, size - 1).alias("prefix"),
        F.element_at("subset", size).alias("last"),
    )
    pairs = prefixes.join(prefixes.withColumnRenamed("last", "added"), "prefix").filter(
        "last < added"
    )
    candidates = pairs.select(
        F.concat("prefix", F.array("last", "added")).alias("items")
    )
    subsets = candidates.withColumn(
        "subset",
        F.explode(F.transform("items", lambda item: F.array_remove("items", item))),
    )
    by_candidate = subsets.join(itemsets, "subset").groupBy("items")
    return by_candidate.agg(
        F.min("allowed").alias("fewest_allowed"), F.count("*").alias("n")
    ).filter(F.col("n") > size)


def _enumerate_subsets(baskets: DataFrame, max_items: int) -> DataFrame:
    """Return every subset of size 1 to ``max_items`` of each basket's ``items``, with the basket's ``count``."""
    levels = [
        baskets.selectExpr(
            "cast(array() AS array<string>) AS items", "items AS later", "count"
        )
    ]
    for _ in range(max_items):
        exploded = levels[-1].select("*", F.posexplode("later").alias("place", "item"))
        remaining = F.slice("later", F.col("place") + 2, F.size("later")).alias("later")
        levels.append(
            exploded.select(
                F.array_append("items", F.col("item")).alias("items"),
                remaining,
                "count",
            )
        )
    return functools.reduce(DataFrame.union, levels[1:]).drop("later")


def _sort_tokens_by_frequency(
    itemsets: DataFrame, frequent_tokens: DataFrame
) -> DataFrame:
    postings = itemsets.select("items", F.explode("items").alias("token")).join(
        frequent_tokens, "token"
    )
    tokens = F.sort_array(F.collect_list(F.struct("urls", "token"))).token
    return postings.groupBy("items").agg(tokens.alias("tokens")).select("tokens")


def _match_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Join each row to the rules whose ``tokens`` are a subset of its ``url_tokens``.

    The inverted index keys each rule only by its first (rarest) token, so a URL is compared with few rules, once each.
    """
    index = prepare_lookup_table(rules.withColumn("token", F.col("tokens")[0]))
    postings = urls.withColumn("token", F.explode("url_tokens"))
    return postings.join(index, "token").filter(
        F.size(F.array_except("tokens", "url_tokens")) == 0
    )
