"""A document quality classifier trained with co-training (Blum and Mitchell 1998).

One classifier uses text content features, and the other uses only crawl metadata: source, language, size, layout and
compressed size. In each round, each classifier's high-confidence predictions on unlabelled documents become
pseudo-labels for the other. Their calibrated predictions are then combined.
"""

from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wildgrid.llm.linear import (
    LinearModel,
    bounded_sample,
    fit_logistic,
    sampling_key,
    pack_features,
    sigmoid,
    unpack_features,
    filter_valid_labels,
)
from wildgrid.llm.text import flatten_bytes, make_text_udf, word_hashes
from wildgrid.sources.scratch import materialise

VIEWS = ("content", "metadata")

_WORD_SLOTS = 64
_SOURCE_SLOTS = 32
_LANGUAGE_SLOTS = 16
_CONTENT_WIDTH = _WORD_SLOTS + 96 + 4
_LAYOUT_WIDTH = 8
_FEATURE_COLUMNS = ("content", "layout", "source_slot", "language_slot")
_NUM_FOLDS = 3
_L2_PENALTY = 0.03


class _Examples(NamedTuple):
    features: np.ndarray
    labels: np.ndarray


@dataclass(frozen=True)
class QualityModel:
    """The calibrated classifier for each view, the model that combines them, and the pseudo-label count per view."""

    views: dict[str, LinearModel]
    combiner: LinearModel
    pseudo_labels: dict[str, int]

    def score(self, docs: DataFrame) -> DataFrame:
        """Score new documents with the trained model."""
        return _with_scores(_extract_features(docs), self).select("doc_id", "scores.*")


def score_quality(
    docs: DataFrame,
    labels: DataFrame,
    num_rounds: int = 3,
    confidence: float = 0.95,
    training_rows: int = 10_000,
    pseudo_label_rows: int = 6_000,
) -> tuple[DataFrame, QualityModel]:
    """Train a quality model and return the scores for every row, along with the model.

    Each output row has ``doc_id`` and the probability of label 1 as ``score``, ``content_score`` and ``metadata_score``.

    ``labels`` has a ``label`` for some ``doc_id``s. Each view is fitted on at most ``training_rows`` of those, plus a
    pseudo-labelled set that grows to about ``pseudo_label_rows`` over ``num_rounds``. Each round scores all unlabelled
    documents. Without labels every score is 0.5. A null text is treated as empty, and a null source or language as its
    own category. Duplicate rows and null ids are preserved, other columns are ignored, and empty input yields no rows.
    """
    features_df = materialise(
        _extract_features(docs).join(filter_valid_labels(labels), "doc_id", "left")
    )
    sample = bounded_sample(
        features_df.filter("label IS NOT NULL"), training_rows
    ).toArrow()
    targets = sample["label"].to_numpy().astype(float)
    matrices = _build_feature_matrices(*(sample[name] for name in _FEATURE_COLUMNS))
    labelled = {view: _Examples(matrices[view], targets) for view in VIEWS}

    model = _fit_quality_model(
        labelled, {view: _Examples(matrices[view][:0], targets[:0]) for view in VIEWS}
    )
    if 0 < targets.sum() < len(targets):
        unlabelled = features_df.filter("label IS NULL")
        for round_number in range(1, num_rounds + 1):
            quotas = (
                pseudo_label_rows
                * round_number
                / num_rounds
                * np.array([1 - targets.mean(), targets.mean()])
            )
            model = _fit_quality_model(
                labelled, _select_pseudo_labels(unlabelled, model, confidence, quotas)
            )
    return _with_scores(features_df, model).select("doc_id", "scores.*"), model


def _fit_quality_model(
    labelled: dict[str, _Examples], pseudo_labelled: dict[str, _Examples]
) -> QualityModel:
    """Fit each view, then calibrate and combine the views using out-of-fold predictions on the labelled examples."""
    views, view_logits = {}, []
    for view, (features, targets) in labelled.items():
        fold_ids = np.arange(len(targets)) % _NUM_FOLDS
        oof_logits, models = np.zeros((len(targets), 1)), []
        for fold in range(_NUM_FOLDS):
            train_split = (features[fold_ids != fold], targets[fold_ids != fold])
            models.append(
                fit_logistic(
                    *map(np.concatenate, zip(train_split, pseudo_labelled[view])),
                    _L2_PENALTY,
                )
            )
            oof_logits[fold_ids == fold, 0] = models[-1].logits(
                features[fold_ids == fold]
            )
        calibrator = fit_logistic(oof_logits, _smooth_targets(targets), _L2_PENALTY)
        weights = np.mean([model.weights for model in models], axis=0)
        bias = np.mean([model.bias for model in models])
        views[view] = LinearModel(
            calibrator.weights[0] * weights,
            calibrator.weights[0] * bias + calibrator.bias,
        )
        view_logits.append(calibrator.logits(oof_logits))
    combiner = fit_logistic(
        np.column_stack(view_logits), _smooth_targets(targets), _L2_PENALTY
    )
    return QualityModel(
        views, combiner, {view: len(pseudo_labelled[view].labels) for view in VIEWS}
    )


def _smooth_targets(targets: np.ndarray) -> np.ndarray:
    """Apply Platt's label smoothing, which prevents overconfident calibration on small or separable datasets."""
    num_positive = targets.sum()
    num_negative = len(targets) - targets.sum()
    return np.where(
        targets == 1, (num_positive + 1) / (num_positive + 2), 1 / (num_negative + 2)
    )


def _select_pseudo_labels(
    unlabelled: DataFrame, model: QualityModel, confidence: float, quotas: np.ndarray
) -> dict[str, _Examples]:
    """For each view and label, sample about ``quotas[label]`` documents that the other view confidently gives that label."""
    pseudo_labels = []
    for student, teacher in zip(VIEWS, reversed(VIEWS)):
        probability = F.col(f"scores.{teacher}_score")
        label = F.when(probability >= confidence, 1).when(
            probability <= 1 - confidence, 0
        )
        pseudo_labels.append(
            F.struct(F.lit(student).alias("pupil"), label.alias("label"))
        )
    confident_labels = F.filter(F.array(*pseudo_labels), lambda x: x.label.isNotNull())
    candidates = _with_scores(unlabelled, model).select(
        "doc_id", *_FEATURE_COLUMNS, F.inline(confident_labels)
    )

    fraction = F.lit(0.0)
    for student, label, count in candidates.groupBy("pupil", "label").count().collect():
        in_stratum = (F.col("pupil") == student) & (F.col("label") == label)
        fraction = F.when(in_stratum, float(quotas[label] / count)).otherwise(fraction)
    sample = (
        candidates.filter(sampling_key() < fraction)
        .orderBy(sampling_key(), *candidates.columns)
        .limit(int(3 * quotas.sum()))
        .toArrow()
    )
    matrices = _build_feature_matrices(*(sample[name] for name in _FEATURE_COLUMNS))
    students = sample["pupil"].to_numpy()
    labels = sample["label"].to_numpy()
    return {
        view: _Examples(matrices[view][students == view], labels[students == view])
        for view in VIEWS
    }


def _with_scores(features_df: DataFrame, model: QualityModel) -> DataFrame:
    score_names = ["score", *(f"{view}_score" for view in VIEWS)]

    @F.arrow_udf(", ".join(f"{name} double" for name in score_names))
    def predict_scores(
        content: pa.Array,
        layout: pa.Array,
        source_slot: pa.Array,
        language_slot: pa.Array,
    ) -> pa.Array:
        matrices = _build_feature_matrices(content, layout, source_slot, language_slot)
        view_logits = [model.views[view].logits(matrices[view]) for view in VIEWS]
        probabilities = [
            model.combiner.chances(np.column_stack(view_logits)),
            *map(sigmoid, view_logits),
        ]
        return pa.StructArray.from_arrays(probabilities, score_names)

    return features_df.withColumn("scores", predict_scores(*_FEATURE_COLUMNS))


def _build_feature_matrices(
    content: pa.Array, layout: pa.Array, source_slot: pa.Array, language_slot: pa.Array
) -> dict[str, np.ndarray]:
    one_hots = [
        np.eye(_SOURCE_SLOTS)[source_slot.to_numpy()],
        np.eye(_LANGUAGE_SLOTS)[language_slot.to_numpy()],
    ]
    # Scale down the one-hot features to regularise them more strongly, as each appears in only a few labelled rows.
    metadata = np.column_stack(
        [
            unpack_features(layout, _LAYOUT_WIDTH),
            *(0.1 * one_hot for one_hot in one_hots),
        ]
    )
    return {"content": unpack_features(content, _CONTENT_WIDTH), "metadata": metadata}


def _extract_features(docs: DataFrame) -> DataFrame:
    text_features = make_text_udf(_featurize_texts, "content binary, layout binary")(
        "text"
    ).alias("described")
    source = F.pmod(F.xxhash64("source"), F.lit(_SOURCE_SLOTS)).alias("source_slot")
    language = F.pmod(F.xxhash64("lang"), F.lit(_LANGUAGE_SLOTS)).alias("language_slot")
    return docs.select("doc_id", text_features, source, language).select(
        "doc_id", "described.*", *_FEATURE_COLUMNS[2:]
    )


def _featurize_texts(texts: pa.Array) -> pa.Array:
    (data, offsets), (words, word_offsets) = flatten_bytes(texts), word_hashes(texts)
    compressor = zstandard.ZstdCompressor(level=1)
    content = np.zeros((len(texts), _CONTENT_WIDTH))
    layout = np.zeros((len(texts), _LAYOUT_WIDTH))
    for row, ((start, end), (word_start, word_end)) in enumerate(
        zip(pairwise(offsets), pairwise(word_offsets))
    ):
        if word_end > word_start:
            content[row] = _content_features(
                data[start:end], words[word_start:word_end]
            )
            layout[row] = _layout_features(
                data[start:end].tobytes(), word_end - word_start, compressor
            )
    return pa.StructArray.from_arrays(
        [pack_features(content), pack_features(layout)], ["content", "layout"]
    )


def _content_features(text: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Return the square roots of hashed word and ASCII character frequencies, plus four lexical diversity metrics."""
    word_freqs = np.bincount(
        (words % _WORD_SLOTS).astype(np.intp), minlength=_WORD_SLOTS
    ) / len(words)
    char_freqs = np.bincount(text, minlength=128)[32:128] / len(text)
    _, counts = np.unique(words, return_counts=True)
    trigrams = np.sort(words[2:] + 3 * words[1:-1] + 5 * words[:-2])
    diversity = [
        len(counts),
        counts.max() - 1,
        (words[1:] == words[:-1]).sum(),
        (trigrams[1:] == trigrams[:-1]).sum(),
    ]
    return np.concatenate(
        [np.sqrt(word_freqs), np.sqrt(char_freqs), np.array(diversity) / len(words)]
    )


def _layout_features(
    text: bytes, num_words: int, compressor: zstandard.ZstdCompressor
) -> list[float]:
    lines = text.splitlines()
    log_size, log_word_size, log_line_size = np.log(
        [len(text), len(text) / num_words, len(text) / len(lines)]
    )
    log_compression_ratio = np.log(len(compressor.compress(text)) / len(text))
    distinct_line_ratio = len(set(lines)) / len(lines)
    # Second-order terms let a linear model favour mid-range sizes and account for long pages compressing better.
    second_order = [
        (log_size - 7) ** 2 / 4,
        log_word_size**2,
        log_compression_ratio * log_size / 7,
    ]
    return [
        log_size,
        log_word_size,
        log_line_size,
        distinct_line_ratio,
        log_compression_ratio,
        *second_order,
    ]
