"""Lexicons for toxicity labelling functions: curated lists, and lists mined from labelled documents in any language."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wildgrid.llm.frames import prepare_lookup_table
from wildgrid.llm.text import flatten_bytes, make_text_udf
from wildgrid.sources.scratch import materialise

INSULTS = (
    "idiot idiots moron morons stupid imbecile cretin dumbass loser losers scum scumbag pathetic worthless disgusting"
    " trash clown jerk vermin dummkopf trottel abschaum abruti crétin imbécile idiota imbécil estúpido"
).split()
PROFANITY = "fuck fucking shit bullshit asshole bastard bitch arschloch scheiße merde connard mierda cabrón".split()
COURTESY = "please thanks thank sorry welcome regards sincerely bitte danke merci cordialement gracias saludos".split()

STEM_LENGTH = 5


@dataclass(frozen=True)
class MinedLexicons:
    """High-confidence words (``sure``), lower-confidence words (``likely``) and prefixes that match inflected forms."""

    sure: list[str]
    likely: list[str]
    stems: list[str]


def plain_words(texts: pa.Array) -> pa.ListArray:
    """Tokenise each text into lowercase words, splitting on whitespace, digits and Western punctuation."""
    data, offsets = flatten_bytes(pc.utf8_lower(texts))
    data = np.where(
        (data < 0x80) & ((data < ord("a")) | (data > ord("z"))), np.uint8(0x20), data
    )
    # The UTF-8 lead byte is C2 for U+0080 to U+00BF and E2 for U+2000 to U+2FFF. Both are punctuation and symbols.
    for lead_byte, num_bytes in ((0xC2, 2), (0xE2, 3)):
        data[np.flatnonzero(data == lead_byte)[:, None] + np.arange(num_bytes)] = 0x20
    normalised = pa.StringArray.from_buffers(
        len(texts), pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)
    )
    return pc.ascii_split_whitespace(pc.ascii_trim_whitespace(normalised))


def mine_lexicons(
    labelled_df: DataFrame,
    min_precision: float = 0.6,
    min_evidence: float = 6.0,
    lexicon_size: int = 20_000,
) -> MinedLexicons:
    """Find the top ``lexicon_size`` words and stems in ``text`` that predict ``label`` 1.

    A term's evidence is the log-likelihood ratio of its toxicity rate against the base rate. Duplicates of a toxic
    text would inflate the evidence for all of its rare words, so texts are deduplicated first. Each toxic text also
    splits one unit of credit evenly among its candidate terms, and a term needs a total credit of at least 0.5.
    """
    term_sets = materialise(_distinct_term_sets(labelled_df))
    base_rate = term_sets.agg(F.avg("label")).first()[0]
    if not base_rate or base_rate == 1:
        return MinedLexicons([], [], [])

    def partial_llr(count: Column, expected_rate: float) -> Column:
        return F.when(
            count > 0, count * F.log(count / (F.col("texts") * expected_rate))
        ).otherwise(0)

    postings = term_sets.select("key", "label", F.explode("terms").alias("term"))
    term_counts = postings.groupBy("term").agg(
        F.count("*").alias("texts"), F.sum("label").alias("toxic")
    )
    evidence = partial_llr(F.col("toxic"), base_rate) + partial_llr(
        F.col("texts") - F.col("toxic"), 1 - base_rate
    )
    is_candidate = (F.col("toxic") > max(min_precision, base_rate) * F.col("texts")) & (
        evidence >= min_evidence
    )
    candidates = prepare_lookup_table(
        term_counts.filter(is_candidate).select("term", evidence.alias("evidence"))
    )

    by_text = postings.filter("label = 1").join(candidates, "term").groupBy("key")
    by_text = by_text.agg(F.collect_list(F.struct("term", "evidence")).alias("found"))
    term_credits = by_text.select(
        (1 / F.size("found")).cast("decimal(10, 9)").alias("credit"), F.inline("found")
    )
    eligible = (
        term_credits.groupBy("term", "evidence")
        .agg(F.sum("credit").alias("credit"))
        .filter("credit >= 0.5")
    )
    top_terms = (
        eligible.orderBy(F.desc("evidence"), "term").limit(lexicon_size).collect()
    )
    words = [row for row in top_terms if not row.term.endswith("-")]
    return MinedLexicons(
        sure=[row.term for row in words if row.evidence >= 3 * min_evidence],
        likely=[row.term for row in words if row.evidence < 3 * min_evidence],
        stems=[
            row.term.removesuffix("-") for row in top_terms if row.term.endswith("-")
        ],
    )


def _distinct_term_sets(labelled_df: DataFrame) -> DataFrame:
    """Extract each text's words and stems, deduplicating texts by label and their two smallest long-word hashes."""
    tokenise_udf = make_text_udf(plain_words, "array<string>")
    words_df = labelled_df.select(
        "label", F.array_distinct(tokenise_udf("text")).alias("words")
    )
    long_words = F.filter("words", lambda word: F.length(word) > STEM_LENGTH)
    stems = F.transform(
        long_words, lambda word: F.concat(F.left(word, F.lit(STEM_LENGTH)), F.lit("-"))
    )
    hashes = F.transform(
        F.filter("words", lambda word: F.length(word) >= 8),
        lambda word: F.xxhash64(word),
    )
    dedup_key = F.when(
        F.size(hashes) > 2, F.xxhash64(F.slice(F.sort_array(hashes), 1, 2))
    ).otherwise(F.xxhash64("words"))
    terms_df = words_df.select(
        dedup_key.alias("key"),
        "label",
        F.array_remove(F.array_union("words", stems), "").alias("terms"),
    )
    row_number = F.row_number().over(
        Window.partitionBy("key", "label").orderBy(F.xxhash64("terms"))
    )
    return terms_df.withColumn("place", row_number).filter("place = 1").drop("place")
