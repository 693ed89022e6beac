"""Toxicity scoring with weak supervision.

Lexicon and regex labeling functions vote on every document. A generative label model learns their accuracies and
correlations from the votes over the whole corpus, and a linear classifier is trained on its posterior labels. The
classifier uses term count and density features, so it can rank documents that received identical votes.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wildgrid.llm.frames import prepare_lookup_table
from wildgrid.llm.label_model import ABSTAIN, AGAINST, FOR, LabelModel, fit_label_model
from wildgrid.llm.lexicons import (
    COURTESY,
    INSULTS,
    PROFANITY,
    STEM_LENGTH,
    MinedLexicons,
    mine_lexicons,
    plain_words,
)
from wildgrid.llm.linear import (
    LinearModel,
    bounded_sample,
    fit_logistic,
    pack_features,
    unpack_features,
    filter_valid_labels,
)
from wildgrid.llm.text import make_text_udf
from wildgrid.sources.scratch import materialise

_PATTERNS = {
    "threat": r"(?i)\b(?:i(?: will|'ll)|gonna|going to) (?:kill|hurt|beat|destroy) you\b|\b(?:kill yourself|go die)\b",
    "addressed_insult": rf"(?i)\byou(?:'re| are)?(?: such)?(?: an?)? (?:{'|'.join(INSULTS)})\b",
    "dismissal": r"(?i)\b(?:shut up|go to hell|nobody (?:likes|wants) you|i hate you)\b",
    "masked_profanity": r"(?i)\b(?:f[*#@]+c?k|sh[*!1]t|b[*!1]tch|a[*$]{2}hole)",
    "shouting": r"[A-Z]{3,} [A-Z]{3,} [A-Z]{3,}!",
}
_TERM_SLOTS = 64
_DENSE, _SPARSE = 1 / 200, 1 / 1000


class _LexiconHits(NamedTuple):
    """Lexicon matches per text: total count, distinct count, and matches as a fraction of all words."""

    count: np.ndarray
    distinct: np.ndarray
    density: np.ndarray


@dataclass(frozen=True)
class LabelingFunctions:
    mined: MinedLexicons

    @property
    def names(self) -> list[str]:
        return list(self.examine(pa.array([""]))[0])

    @property
    def feature_count(self) -> int:
        return self.examine(pa.array([""]))[1].shape[1]

    def examine(self, texts: pa.Array) -> tuple[dict[str, np.ndarray], np.ndarray]:
        """Return the votes keyed by labeling function, and the classifier's feature matrix."""
        tokenized = plain_words(texts)
        words, doc_indices = (
            tokenized.flatten(),
            tokenized.value_parent_indices().to_numpy(),
        )
        doc_lengths = np.maximum(1, tokenized.value_lengths().to_numpy())

        # Filter once to the few words that match any lexicon, so later lookups scan only those.
        lexicons = {
            "insults": INSULTS,
            "profanity": PROFANITY,
            "sure": self.mined.sure,
            "likely": self.mined.likely,
        }
        abusive_words = [word for lexicon in lexicons.values() for word in lexicon]
        has_stem = _is_in_lexicon(
            pc.utf8_slice_codeunits(words, 0, STEM_LENGTH), self.mined.stems
        )
        match_indices = np.flatnonzero(
            has_stem | _is_in_lexicon(words, abusive_words + COURTESY)
        )
        words, doc_indices, has_stem = (
            words.take(match_indices),
            doc_indices[match_indices],
            has_stem[match_indices],
        )
        word_ids = words.dictionary_encode().indices.to_numpy()

        def count_hits(mask: np.ndarray) -> _LexiconHits:
            count = np.bincount(doc_indices[mask], minlength=len(texts))
            distinct = np.bincount(
                np.unique(doc_indices[mask] << 32 | word_ids[mask]) >> 32,
                minlength=len(texts),
            )
            return _LexiconHits(count, distinct, count / doc_lengths)

        lexicon_hits = {
            name: count_hits(_is_in_lexicon(words, lexicon))
            for name, lexicon in lexicons.items()
        }
        lexicon_hits |= {
            "stems": count_hits(has_stem),
            "any": count_hits(has_stem | _is_in_lexicon(words, abusive_words)),
        }
        lexicon_hits["courtesy"] = count_hits(_is_in_lexicon(words, COURTESY))
        regex_matches = {
            name: _to_numpy_mask(pc.match_substring_regex(texts, pattern))
            for name, pattern in _PATTERNS.items()
        }

        term_ids = pc.index_in(words, pa.array(abusive_words)).fill_null(-1).to_numpy()
        term_counts = np.zeros((len(texts), _TERM_SLOTS))
        np.add.at(
            term_counts,
            (doc_indices[term_ids >= 0], term_ids[term_ids >= 0] % _TERM_SLOTS),
            1,
        )
        lexicon_features = [
            column for hits in lexicon_hits.values() for column in _hit_features(hits)
        ]
        features = np.column_stack(
            [
                *lexicon_features,
                *regex_matches.values(),
                _saturate_density(term_counts / doc_lengths[:, None]),
            ]
        )
        return _compute_votes(lexicon_hits, regex_matches), features


@dataclass(frozen=True)
class ToxicityModel:
    voters: LabelingFunctions
    label_model: LabelModel
    classifier: LinearModel

    def score(self, text: Column | str) -> Column:
        """Return the probability that a text is toxic. Use this to score documents outside the training corpus."""

        def predict_proba(texts: pa.Array) -> pa.Array:
            _, features = self.voters.examine(texts)
            return pa.array(self.classifier.chances(features))

        return make_text_udf(predict_proba, "double")(text)


def score_toxicity(
    docs: DataFrame, labels: DataFrame, training_rows: int = 20_000
) -> tuple[DataFrame, ToxicityModel]:
    """Return ``doc_id`` and a toxicity ``score`` from 0 to 1 for every row, along with the fitted model.

    Given the model, a row's score depends only on its full ``text``.

    ``labels`` holds a ``label`` for a subset of ``doc_id``s and may be empty. Lexicons are mined from at most
    ``training_rows`` labelled documents, and the classifier is fitted on at most that many posterior labels; votes are
    counted over all documents. Null text is scored as empty text. Duplicate rows and null ids are preserved, other
    columns are ignored, and empty input produces no scores.
    """
    docs = docs.select("doc_id", "text")
    labels = materialise(filter_valid_labels(labels))
    labeling_functions = LabelingFunctions(
        mine_lexicons(
            docs.join(
                prepare_lookup_table(bounded_sample(labels, training_rows)), "doc_id"
            )
        )
    )

    def featurize(texts: pa.Array) -> pa.Array:
        votes, features = labeling_functions.examine(texts)
        columns = [
            pack_features(np.column_stack(list(votes.values()))),
            pack_features(features),
        ]
        return pa.StructArray.from_arrays(columns, ["votes", "features"])

    def unpack_votes_and_labels(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        return (
            unpack_features(table["votes"], len(labeling_functions.names)).astype(int),
            table["label"].cast("double").to_numpy(),
        )

    featurized = docs.select(
        "doc_id",
        make_text_udf(featurize, "votes binary, features binary")("text").alias(
            "found"
        ),
    )
    featurized = materialise(featurized.select("doc_id", "found.*"))

    # Safe to collect: the number of vote patterns is bounded by the labeling functions, regardless of corpus size.
    vote_patterns = (
        featurized.join(labels, "doc_id", "left")
        .groupBy("votes", "label")
        .count()
        .toArrow()
    )
    vote_patterns = vote_patterns.sort_by(
        [("votes", "ascending"), ("label", "ascending")]
    )
    votes, known_labels = unpack_votes_and_labels(vote_patterns)
    label_model = fit_label_model(
        votes, vote_patterns["count"].to_numpy(), known_labels
    )

    sample = (
        bounded_sample(featurized, training_rows)
        .join(labels, "doc_id", "left")
        .toArrow()
    )
    sample = sample.sort_by([("doc_id", "ascending"), ("features", "ascending")])
    votes, known_labels = unpack_votes_and_labels(sample)
    targets = np.where(
        np.isnan(known_labels), label_model.posterior(votes), known_labels
    )
    classifier = fit_logistic(
        unpack_features(sample["features"], labeling_functions.feature_count),
        targets,
        penalty=0.3,
    )

    @F.arrow_udf("double")
    def score(features: pa.Array) -> pa.Array:
        return pa.array(
            classifier.chances(unpack_features(features, len(classifier.weights)))
        )

    return featurized.select("doc_id", score("features").alias("score")), ToxicityModel(
        labeling_functions, label_model, classifier
    )


def _compute_votes(
    lexicon_hits: dict[str, _LexiconHits], regex_matches: dict[str, np.ndarray]
) -> dict[str, np.ndarray]:
    def vote(
        toxic: np.ndarray | bool = False, clean: np.ndarray | bool = False
    ) -> np.ndarray:
        return np.where(toxic, FOR, np.where(clean, AGAINST, ABSTAIN))

    abusive_hits = lexicon_hits["any"]
    return {
        "density": vote(
            toxic=abusive_hits.density >= _DENSE, clean=abusive_hits.density < _SPARSE
        ),
        "variety": vote(
            toxic=abusive_hits.distinct >= 3, clean=abusive_hits.count == 0
        ),
        "insults": vote(toxic=lexicon_hits["insults"].count > 0),
        "profanity": vote(toxic=lexicon_hits["profanity"].count > 0),
        "sure_words": vote(toxic=lexicon_hits["sure"].count > 0),
        "likely_words": vote(toxic=lexicon_hits["likely"].count > 1),
        "stems": vote(toxic=lexicon_hits["stems"].density >= _DENSE),
        "courtesy": vote(clean=lexicon_hits["courtesy"].count > abusive_hits.count),
        **{name: vote(toxic=mask) for name, mask in regex_matches.items()},
    }


def _hit_features(hits: _LexiconHits) -> tuple[np.ndarray, ...]:
    return (
        hits.count > 0,
        np.log1p(hits.count),
        np.log1p(hits.distinct),
        _saturate_density(hits.density),
    )


def _saturate_density(density: np.ndarray) -> np.ndarray:
    return np.minimum(1, density / (2 * _DENSE))


def _is_in_lexicon(words: pa.Array, lexicon: list[str]) -> np.ndarray:
    return _to_numpy_mask(pc.is_in(words, pa.array(lexicon, pa.string())))


def _to_numpy_mask(values: pa.BooleanArray) -> np.ndarray:
    return values.to_numpy(zero_copy_only=False)
