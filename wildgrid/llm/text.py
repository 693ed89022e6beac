"""Vectorised word and shingle hashing over Arrow batches of text."""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_SLICE_BYTES = 2 << 20
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def make_text_udf(
    func: Callable[[pa.Array], pa.Array], return_type: str
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF that applies ``func`` to each slice from ``iter_text_slices``, bounding task working memory."""

    @F.arrow_udf(return_type)
    def text_udf(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(text_slice) for text_slice in iter_text_slices(texts)]
        )

    return text_udf


def iter_text_slices(texts: pa.Array) -> Iterator[pa.Array]:
    """Yield consecutive slices of about 2 MB without splitting any text. Nulls become empty strings."""
    texts = texts.fill_null("")
    end_offsets = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64)
    split_points = np.flatnonzero(np.diff(end_offsets // _SLICE_BYTES)) + 1
    for start, stop in pairwise([0, *split_points, len(texts)]):
        yield texts[start:stop].cast(pa.string())


def release_arrow_memory[T](result: T) -> T:
    """Release unused Arrow pool memory, which the worker would otherwise retain, and return ``result`` unchanged."""
    pa.default_memory_pool().release_unused()
    return result


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of a string or binary array, and each value's start offset plus the final end."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges defined by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def mix_bits(values: np.ndarray) -> np.ndarray:
    """Apply a bijective (collision-free) avalanche mix to 64-bit integers."""
    for _ in range(2):
        values = (values ^ (values >> np.uint64(32))) * _HASH_MULTIPLIER
    return values ^ (values >> np.uint64(29))


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a 64-bit hash of each lowercased, whitespace-delimited word, and each text's offset into those hashes."""
    data, offsets = flatten_bytes(
        pc.binary_join_element_wise(pc.utf8_lower(texts), "", " " * 8)
    )
    boundaries = np.flatnonzero(
        np.diff((data != 0x20) & ((data < 0x09) | (data > 0x0D)), prepend=False)
    )
    starts = boundaries[::2]
    lengths = boundaries[1::2] - boundaries[::2]

    # Words are read in 8-byte chunks; the padding added above keeps the last read in bounds.
    chunk_counts = (lengths + 7) // 8
    chunk_offsets = lengths_to_offsets(chunk_counts)
    chunk_indices = ranges(np.zeros_like(chunk_counts), chunk_counts)
    chunks = np.ndarray(max(0, len(data) - 7), "<u8", data, strides=(1,))[
        np.repeat(starts, chunk_counts) + 8 * chunk_indices
    ]
    chunks[chunk_offsets[1:] - 1] <<= (8 * (-lengths & 7)).astype(np.uint64)
    prefix_sums = np.zeros(len(chunks) + 1, np.uint64)
    np.cumsum(
        mix_bits(chunks + (chunk_indices + 1).astype(np.uint64) * _HASH_MULTIPLIER),
        out=prefix_sums[1:],
    )
    return np.diff(prefix_sums[chunk_offsets]), np.searchsorted(starts, offsets)


def shingle_counts(
    texts: pa.Array, shingle_size: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield, for each text, the sorted hashes of its distinct ``shingle_size``-word shingles and their counts.

    A text with fewer words, including an empty one, yields a single shingle containing all of its words.
    """
    hashes, offsets = word_hashes(texts)
    padded = np.insert(hashes, np.repeat(offsets[1:], shingle_size), 0)
    shingles = np.zeros(max(0, len(padded) - shingle_size + 1), np.uint64)
    for shift in range(shingle_size):
        shingles *= _HASH_MULTIPLIER
        shingles += padded[shift : shift + len(shingles)]
    shingles = mix_bits(shingles)
    for row, (word_start, word_end) in enumerate(pairwise(offsets.tolist())):
        start = word_start + row * shingle_size
        yield np.unique(
            shingles[start : start + max(1, word_end - word_start - shingle_size + 1)],
            return_counts=True,
        )
