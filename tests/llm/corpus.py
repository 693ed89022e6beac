"""Small test corpora. All text is synthetic, including any personal data and credentials."""

import itertools
import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support.frames import create_dataframe

DOCUMENTS_SCHEMA = "doc_id bigint, text string, lang string, source string"

_LANGUAGES = {
    "en": (
        "the of and to in is it that was for",
        "th er on an re he in ed nd ha at en es or nt ea ti st",
    ),
    "de": (
        "der die und den von zu das mit sich des",
        "ch ei ge ung keit be ver sch au ie tz pf lich ö ü ä ß te",
    ),
}

# Column names that the operators use internally, plus one that needs quoting.
_CONFLICTING_COLUMNS = "spans size row label score ids shard group node rank place document kept copies weight fit key a.b".split()


def prose(rng: random.Random, num_words: int, lang: str = "en") -> str:
    """Generate random sentences from stop words and synthetic words."""
    stop_words, syllables = (entries.split() for entries in _LANGUAGES[lang])
    words = []
    for _ in range(num_words):
        word = (
            rng.choice(stop_words)
            if rng.random() < 0.3
            else "".join(rng.choices(syllables, k=rng.randint(2, 5)))
        )
        starts_sentence = not words or words[-1].endswith(".")
        words.append(
            (word.capitalize() if starts_sentence else word)
            + rng.choices(["", ",", "."], [16, 1, 2])[0]
        )
    return " ".join(words)


def documents(
    spark: SparkSession, texts: Iterable[str | None], lang: str | None = "en"
) -> DataFrame:
    """Create a documents DataFrame from the texts, with sequential IDs starting at 0 and a single source."""
    return create_dataframe(
        spark,
        DOCUMENTS_SCHEMA,
        [(doc_id, text, lang, "web") for doc_id, text in enumerate(texts)],
    )


def edge_case_rows() -> list[tuple]:
    """Return rows covering nulls in every column, empty, blank and very long texts, extreme IDs, and duplicate rows and IDs."""
    rng = random.Random(0)
    normal_rows = [
        (n, prose(rng, 80), "en", source)
        for n, source in zip(range(10, 22), itertools.cycle("ab"))
    ]
    return [
        *normal_rows,
        normal_rows[0],
        (11, prose(rng, 70), "en", "a"),
        (None, prose(rng, 60), "en", "a"),
        (None, None, None, None),
        (0, None, "en", "a"),
        (1, "", None, "b"),
        (2, " \t\r\n\x0b\x0c ", "en", None),
        (3, "語😀 \x00 a\u00a0b\u2028c \n\n  <|endoftext|> it's\r\n", "", ""),
        (-(2**63), prose(rng, 60), None, None),
        (2**63 - 1, prose(rng, 120_000), "en", "b"),
        (4, "x" * 20_000, "en", "a"),
    ]


def edge_case_documents(spark: SparkSession) -> DataFrame:
    """Return ``edge_case_rows`` in several partitions, with extra columns that collide with the operators' internal names."""
    return (
        create_dataframe(spark, DOCUMENTS_SCHEMA, edge_case_rows())
        .repartition(3)
        .withColumns(dict.fromkeys(_CONFLICTING_COLUMNS, F.lit("extra")))
    )
