"""Weighted MinHash document fingerprints, using improved consistent weighted sampling (Ioffe 2010).

The probability that two weighted sets produce the same sample equals their generalised Jaccard similarity: the sum of
the per-term minimum weights divided by the sum of the per-term maximum weights.
"""

from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column
from pyspark.sql import functions as F

from wildgrid.llm.frames import let
from wildgrid.llm.text import mix_bits, shingle_counts, make_text_udf

SAMPLE_BYTES = 2

_VARIATE_POOL_SIZE = 1 << 16
_TERM_BATCH_SIZE = 512


def fingerprint(
    text: Column | str, num_samples: int = 64, shingle_size: int = 2, seed: int = 0
) -> Column:
    """Compute a binary signature of the full text from its lowercased word shingles, weighted by frequency.

    A text shorter than ``shingle_size`` words is a single shingle, so null, empty and blank texts share a fingerprint.
    The signature does not depend on other rows, so it can be persisted and compared across tables.
    """
    sampler = WeightedMinHashSampler(num_samples, seed)
    return make_text_udf(
        lambda texts: sampler.signatures(shingle_counts(texts, shingle_size)), "binary"
    )(text)


def estimate_similarity(left: Column | str, right: Column | str) -> Column:
    """Estimate the similarity of two texts as the fraction of matching samples in their signatures."""

    def match_ratio(pair: Column) -> Column:
        positions = F.sequence(F.lit(1), F.length(pair[0]), F.lit(SAMPLE_BYTES))
        width = F.lit(SAMPLE_BYTES)
        matches = F.filter(
            positions,
            lambda pos: pair[0].substr(pos, width) == pair[1].substr(pos, width),
        )
        return F.when(pair[1].isNotNull(), F.size(matches) / F.size(positions))

    return let(F.array(left, right), match_ratio)


class WeightedMinHashSampler:
    """Draws ``num_samples`` consistent samples from a set of 64-bit terms with positive weights.

    Each term needs two gamma variates and one uniform variate per sample, identical across documents. They are
    precomputed in three pools, and a different bit range of the term gives its start offset in each pool.
    """

    def __init__(self, num_samples: int, seed: int = 0):
        rng = np.random.RandomState(seed)
        size = _VARIATE_POOL_SIZE + num_samples
        self._samples = num_samples
        variates = [
            rng.gamma(2, size=size),
            np.log(rng.gamma(2, size=size)),
            rng.uniform(size=size),
        ]
        self._pools = np.array(variates, np.float32)

    def signatures(
        self, weighted_sets: Iterable[tuple[np.ndarray, np.ndarray]]
    ) -> pa.Array:
        """Return one signature per ``(terms, weights)`` pair, with 16 bits per sample."""
        windows = list(sliding_window_view(self._pools, self._samples, axis=1))
        return pa.array(
            [
                self._signature(terms, weights, windows)
                for terms, weights in weighted_sets
            ],
            pa.binary(),
        )

    def _signature(
        self, terms: np.ndarray, weights: np.ndarray, windows: list[np.ndarray]
    ) -> bytes:
        pool_offsets = terms.view("<u2").reshape(-1, 4).T.astype(np.intp)
        log_weights = np.log(weights).astype(np.float32)[:, None]
        sample_idx = np.arange(self._samples)
        min_log_a = np.full(self._samples, np.inf, np.float32)
        best_samples = np.zeros(self._samples, np.uint64)
        for start in range(0, len(terms), _TERM_BATCH_SIZE):
            batch = slice(start, start + _TERM_BATCH_SIZE)
            r, log_c, beta = (
                window[offsets[batch]] for window, offsets in zip(windows, pool_offsets)
            )
            t = np.floor(log_weights[batch] / r + beta)
            log_a = log_c - r * (t - beta + 1)
            min_idx = log_a.argmin(axis=0)
            batch_samples = terms[batch][min_idx] + t[min_idx, sample_idx].astype(
                np.int64
            ).view(np.uint64)
            best_samples = np.where(
                log_a[min_idx, sample_idx] < min_log_a, batch_samples, best_samples
            )
            min_log_a = np.minimum(min_log_a, log_a[min_idx, sample_idx])
        return mix_bits(best_samples).astype("<u2").tobytes()
