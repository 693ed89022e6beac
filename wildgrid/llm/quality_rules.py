"""Quality rules based on distribution divergence, implemented using only Spark built-in functions.

Each document is compared with its language profile on two histograms: character classes and common words. All-caps
text, symbol runs, keyword lists and keyword stuffing each make one of them diverge sharply from the profile.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wildgrid.llm.frames import nested_literal, let
from wildgrid.llm.text import WORD_PATTERN

METRIC_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

# Character classes: plain text (lowercase or caseless letters and whitespace), uppercase, digits, plain punctuation,
# emphatic punctuation and markup symbols. All remaining characters fall into a final catch-all class.
_PLAIN_TEXT_CHARS = r"\x09-\x0D\p{Ll}\p{Lo}\p{Lm}\p{M}"
_SYMBOLS = r"#*$%&|<>"
_CHARACTER_CLASSES = (
    r"\p{Lu}\p{Lt}",
    r"\p{N}",
    r""".,;:'"()\p{Pd}\p{Pi}\p{Pf}、。，""",
    r"!?¡¿",
    _SYMBOLS,
)

_MAX_COMMON_WORD_LENGTH = 4
_MIN_SHORT_WORDS = 5
_POOLED_LANG = "*"
_PROFILE_SCHEMA = "struct<lang string, classes array<double>, words array<string>, word_shares array<double>, major boolean>"


@dataclass(frozen=True)
class LanguageProfile:
    """Expected character class and word distributions for a language.

    ``word_shares`` holds the relative frequency of each of the common ``words``, then that of all other words combined.

    A ``major`` profile also serves as a fallback for texts with other language tags. Minor profiles do not, because a
    few junk documents under a rare tag would then let similar junk pass across the whole corpus.
    """

    lang: str
    classes: list[float]
    words: list[str]
    word_shares: list[float]
    major: bool = True


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds for the quality rules. Distances are base-2 Jensen-Shannon distances, ranging from 0 to 1."""

    min_words: int = 50
    max_repeat_percent: int = 50
    max_class_distance: float = 0.2
    max_word_distance: float = 0.25


def fit_language_profiles(
    docs: DataFrame,
    thresholds: QualityThresholds = QualityThresholds(),
    num_common_words: int = 20,
    min_documents: int = 5,
    min_share: float = 0.001,
) -> list[LanguageProfile]:
    """Fit a profile for each ``lang`` from all of its documents that meet the minimum word count.

    A language needs ``min_documents`` such documents regardless of corpus size, and is major if they make up at least
    ``min_share`` of all rows. If no language has enough, a single profile named ``*`` is fitted on the pooled documents.
    For robustness to junk, class shares are medians, and word counts skip texts with very few distinct short words.
    """
    fit_args = (thresholds, num_common_words, min_documents, min_share * docs.count())
    return _compute_profiles(docs, *fit_args) or _compute_profiles(
        docs.withColumn("lang", F.lit(_POOLED_LANG)), *fit_args
    )


def _compute_profiles(
    docs: DataFrame,
    thresholds: QualityThresholds,
    num_common_words: int,
    min_documents: int,
    min_major_documents: float,
) -> list[LanguageProfile]:
    texts = docs.filter(
        F.col("lang").isNotNull() & _has_min_words(F.col("text"), thresholds.min_words)
    ).select("lang", "text")
    shares = texts.select(
        "lang",
        F.explode(F.array(_shares(_char_class_counts(F.col("text"))))).alias("shares"),
    )
    # Rounding caps the exact median's aggregation state at 1,001 distinct values.
    medians = [
        F.median(F.round(F.col("shares")[i], 3))
        for i in range(len(_CHARACTER_CLASSES) + 2)
    ]
    lang_stats = shares.groupBy("lang").agg(
        F.count("*").alias("documents"), F.array(*medians).alias("classes")
    )
    eligible_rows = lang_stats.filter(F.col("documents") >= min_documents).collect()
    class_medians = {row.lang: row.classes for row in eligible_rows}
    major_langs = {
        row.lang for row in eligible_rows if row.documents >= min_major_documents
    }

    def build_count_entries(words: Column, short_words: Column) -> Column:
        """Emit a count of 1 per short word, plus the total word count keyed by a null word."""
        ones = F.transform(
            short_words, lambda word: F.struct(word.alias("word"), F.lit(1).alias("n"))
        )
        total = F.struct(
            F.lit(None).cast("string").alias("word"), F.size(words).alias("n")
        )
        return F.when(
            F.size(F.array_distinct(short_words)) >= _MIN_SHORT_WORDS,
            F.array_append(ones, total),
        )

    entries = let(
        _words(F.col("text")),
        lambda words: let(
            _filter_short_words(words),
            lambda short_words: build_count_entries(words, short_words),
        ),
    )
    word_counts = (
        texts.filter(F.col("lang").isin(list(class_medians)))
        .select("lang", F.inline(entries))
        .groupBy("lang", "word")
        .agg(F.sum("n").alias("n"))
        .withColumn(
            "place",
            F.row_number().over(
                Window.partitionBy("lang").orderBy(F.desc("n"), "word")
            ),
        )
        .filter(F.col("place") <= num_common_words + 1)
        .groupBy("lang")
        .agg(F.sort_array(F.collect_list(F.struct("place", "word", "n"))))
    )
    profiles = []
    for lang, (total, *top_words) in sorted(word_counts.collect()):
        word_shares = [row.n / total.n for row in top_words] + [
            1 - sum(row.n for row in top_words) / total.n
        ]
        class_shares = [
            share / (sum(class_medians[lang]) or 1) for share in class_medians[lang]
        ]
        profiles.append(
            LanguageProfile(
                lang,
                class_shares,
                [row.word for row in top_words],
                word_shares,
                lang in major_langs,
            )
        )
    return profiles


def assess_quality(
    docs: DataFrame,
    profiles: Sequence[LanguageProfile],
    thresholds: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Return each input row as a ``document`` struct, with its ``METRIC_COLUMNS``, distances and quality flags.

    ``base_failed`` flags texts that are too short (including null and empty ones) or that consist mostly of repeated
    word trigrams. Other texts are ``kept`` if both distances are within their thresholds, which are widened to allow for
    sampling noise at the text's length. A text that does not fit its ``lang``, or whose ``lang`` is null or has no
    profile, is scored against the best-fitting ``profile_lang``, so a wrong tag alone neither fails nor passes it.
    The base rules decide alone only when there are no profiles. Rows are evaluated independently, regardless of their
    ids and other columns, and empty input produces empty output.
    """
    text = F.coalesce(F.col("text"), F.lit(""))

    def compute_metrics(words: Column, class_counts: Column) -> Column:
        lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
        metrics = (
            F.size(words),
            F.length(F.array_join(words, "")),
            class_counts[1 + _CHARACTER_CLASSES.index(_SYMBOLS)],
            let(lines, lambda lines: F.size(lines) - F.size(F.array_distinct(lines))),
            _count_repeated_trigram_words(words),
        )
        fit = let(
            _filter_short_words(words),
            lambda short_words: _best_profile_fit(
                profiles, thresholds, class_counts, short_words, F.size(words)
            ),
        )
        metric_cols = (
            value.cast("bigint").alias(name)
            for name, value in zip(METRIC_COLUMNS, metrics)
        )
        return F.struct(*metric_cols, fit.alias("fit"))

    # The inline generator blocks predicate pushdown of filters on the quality flags, which would recompute the metrics.
    metrics_struct = let(
        _words(text),
        lambda words: let(
            _char_class_counts(text),
            lambda class_counts: compute_metrics(words, class_counts),
        ),
    )
    metrics_df = docs.select(
        F.struct("*").alias("document"), F.inline(F.array(metrics_struct))
    )
    too_repetitive = 100 * F.col(
        "n_repeat_words"
    ) > thresholds.max_repeat_percent * F.col("n_words")
    base_failed = (F.col("n_words") < thresholds.min_words) | too_repetitive
    is_kept = ~base_failed & F.coalesce(F.col("fit.strain") <= 1, F.lit(True))
    fit_cols = ("fit.class_distance", "fit.word_distance", "fit.profile_lang")
    return metrics_df.select(
        "document",
        *METRIC_COLUMNS,
        base_failed.alias("base_failed"),
        is_kept.alias("kept"),
        *fit_cols,
    )


def _words(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)


def _has_min_words(text: Column, min_words: int) -> Column:
    return text.rlike(rf"\A(?:[\x20\x09-\x0D]*+{WORD_PATTERN}+){{{max(1, min_words)}}}")


def _filter_short_words(words: Column) -> Column:
    return F.filter(words, lambda word: F.length(word) <= _MAX_COMMON_WORD_LENGTH)


def _char_class_counts(text: Column) -> Column:
    """Count the characters in each class.

    Spaces and a-z are stripped first, so the slow Unicode patterns only scan about a tenth of the characters.
    """

    def count_classes(remaining: Column) -> Column:
        counts = F.array(
            *(
                F.length(F.regexp_replace(remaining, f"[^{char_class}]+", ""))
                for char_class in _CHARACTER_CLASSES
            )
        )
        return _append_remainder(
            F.array_prepend(counts, F.length(text) - F.length(remaining)),
            F.length(text),
        )

    return let(
        F.regexp_replace(
            F.regexp_replace(text, "[a-z ]+", ""), f"[{_PLAIN_TEXT_CHARS}]+", ""
        ),
        count_classes,
    )


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)


def _append_remainder(counts: Column, total: Column) -> Column:
    return let(
        counts,
        lambda counts: F.array_append(counts, (total - _array_sum(counts)).cast("int")),
    )


def _shares(counts: Column) -> Column:
    return let(
        counts,
        lambda values: let(
            _array_sum(values),
            lambda total: F.transform(values, lambda n: F.try_divide(n, total)),
        ),
    )


def _count_repeated_trigram_words(words: Column) -> Column:
    """Count the words covered by a trigram that occurs more than once.

    Duplicates are found by sorting. Integers sort fastest, so each trigram is first encoded as a 32-bit hash with its
    position in the low bits. Only trigrams that share a hash are then sorted by their actual words.
    """

    def trigram_at(pos: Column) -> list[Column]:
        return [F.get(words, pos + offset) for offset in range(3)]

    def encode_trigram(pos: Column) -> Column:
        return F.shiftleft(F.hash(*trigram_at(pos)).cast("bigint"), 32).bitwiseOR(pos)

    def decode_trigram(encoded: Column) -> Column:
        pos = encoded.bitwiseAND(2**31 - 1).cast("int")
        return F.struct(
            F.concat_ws(" ", *trigram_at(pos)).alias("key"), pos.alias("at")
        )

    starts = F.when(
        F.size(words) > 3, F.sequence(F.lit(0), F.size(words) - 3)
    ).otherwise(F.array())
    candidates = _filter_duplicates(
        F.transform(starts, encode_trigram), lambda encoded: F.shiftright(encoded, 32)
    )
    repeated = _filter_duplicates(
        F.transform(candidates, decode_trigram), lambda trigram: trigram.key
    )
    return F.size(
        F.array_distinct(
            F.flatten(
                F.transform(repeated.at, lambda pos: F.array(pos, pos + 1, pos + 2))
            )
        )
    )


def _filter_duplicates(values: Column, key: Callable[[Column], Column]) -> Column:
    """Keep only the elements whose key occurs more than once. Sorting ``values`` must order them by that key."""

    def keep_adjacent_duplicates(sorted_values: Column) -> Column:
        def has_equal_neighbour(value: Column, i: Column) -> Column:
            return (key(value) == key(F.get(sorted_values, i - 1))) | (
                key(value) == key(F.get(sorted_values, i + 1))
            )

        return F.filter(sorted_values, has_equal_neighbour)

    return let(F.sort_array(values), keep_adjacent_duplicates)


def _jensen_shannon_distance(counts: Column, expected_shares: Column) -> Column:
    def kl_term(p: Column, q: Column) -> Column:
        return F.when(p > 0, p * F.log2(2 * p / (p + q))).otherwise(p)

    divergence = _array_sum(
        F.zip_with(
            _shares(counts),
            expected_shares,
            lambda p, q: (kl_term(p, q) + kl_term(q, p)) / 2,
        )
    )
    return F.sqrt(F.abs(divergence))


def _adjusted_threshold(threshold: float, n_bins: Column, n_words: Column) -> Column:
    """Widen the threshold by twice the divergence expected from sampling noise in ``n_words`` draws."""
    return F.sqrt(threshold**2 + F.try_divide(n_bins - 1, 4 * math.log(2) * n_words))


def _best_profile_fit(
    profiles: Sequence[LanguageProfile],
    thresholds: QualityThresholds,
    class_counts: Column,
    short_words: Column,
    n_words: Column,
) -> Column:
    """Return both distances to the selected profile, and ``strain``, the larger distance-to-threshold ratio."""

    def score_profile(profile: Column) -> Column:
        word_counts = F.transform(
            profile.words,
            lambda word: F.size(short_words)
            - F.size(F.array_remove(short_words, word)),
        )
        distances = F.array(
            _jensen_shannon_distance(class_counts, profile.classes),
            _jensen_shannon_distance(
                _append_remainder(word_counts, n_words), profile.word_shares
            ),
        )
        class_threshold = _adjusted_threshold(
            thresholds.max_class_distance, F.size(class_counts), n_words
        )
        word_threshold = _adjusted_threshold(
            thresholds.max_word_distance, F.size(profile.word_shares), n_words
        )
        return let(
            distances,
            lambda distance: F.struct(
                F.greatest(
                    distance[0] / class_threshold, distance[1] / word_threshold
                ).alias("strain"),
                distance[0].alias("class_distance"),
                distance[1].alias("word_distance"),
                profile.lang.alias("profile_lang"),
            ),
        )

    all_profiles = nested_literal(
        [asdict(profile) for profile in profiles], f"array<{_PROFILE_SCHEMA}>"
    )
    declared_fit = F.get(
        F.transform(
            F.filter(all_profiles, lambda profile: profile.lang == F.col("lang")),
            score_profile,
        ),
        0,
    )
    fallback_profiles = [profile for profile in profiles if profile.major] or profiles
    nearest_fit = F.array_min(
        F.transform(
            nested_literal(
                [asdict(profile) for profile in fallback_profiles],
                f"array<{_PROFILE_SCHEMA}>",
            ),
            score_profile,
        )
    )
    return let(
        declared_fit,
        lambda fit: F.when(fit.strain <= 1, fit).otherwise(F.least(fit, nearest_fit)),
    )
