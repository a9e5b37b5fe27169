"""Vectorized whitespace tokenization and hashing of words and n-grams.

A word is a maximal run of characters other than space, tab, line feed, vertical tab, form feed and
carriage return. A null text has no words.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from shopmill.llm.arrays import mix64, lengths_to_offsets, concat_ranges, run_boundaries

# Tasks process about this many bytes at a time to bound memory use. A single text is never split.
SLICE_BYTES = 1 << 20

# For steps that benefit from repeated values within a slice.
LARGE_SLICE_BYTES = 4 << 20

_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


def slice_by_text_size(texts: pa.Array, target_bytes: int = SLICE_BYTES) -> list[slice]:
    """Return consecutive row slices with about ``target_bytes`` of text each."""
    starts = lengths_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy())[:-1]
    return [
        slice(*bounds)
        for bounds in pairwise(run_boundaries(starts // target_bytes).tolist())
    ]


def split_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches by the size of their ``text`` column, using ``slice_by_text_size``."""
    for batch in batches:
        for row_slice in slice_by_text_size(batch["text"], target_bytes):
            yield batch[row_slice]


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of all texts and the offsets that delimit them."""
    texts = texts.fill_null("").cast(pa.large_binary())
    _, offsets, content = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(content, np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


class WordIndex:
    """Word boundaries for a batch of texts, with words indexed consecutively across the batch.

    Attributes:
        content, offsets: as returned by ``utf8_bytes``.
        starts, ends: byte offsets of each word in ``content``.
        first: index of each text's first word, followed by the total word count.
        counts: number of words in each text.
    """

    def __init__(self, texts: pa.Array):
        self.content, self.offsets = utf8_bytes(texts)
        in_word = (self.content != 0x20) & (self.content - np.uint8(0x09) > 0x0D - 0x09)
        is_boundary = np.zeros(len(in_word) + 1, bool)
        is_boundary[1:-1] = in_word[1:] != in_word[:-1]
        is_boundary[self.offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        start_indices = np.flatnonzero(in_word[boundaries[:-1]])
        self.starts = boundaries[start_indices]
        self.ends = boundaries[start_indices + 1]
        self.first = np.searchsorted(self.starts, self.offsets)
        self.counts = np.diff(self.first)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed over all of its bytes."""
        padded = np.concatenate([self.content, np.zeros(8, np.uint8)])
        uint64_view = np.ndarray(len(self.content) + 1, "<u8", padded, strides=(1,))

        def load_block(start: np.ndarray, remaining_bytes: np.ndarray) -> np.ndarray:
            return uint64_view[start] & _LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)]

        lengths = self.ends - self.starts
        hashes = mix64(
            load_block(self.starts, lengths) + lengths.view(np.uint64) * _GOLDEN_RATIO
        )
        long_ids = np.flatnonzero(lengths > 8)
        tail_counts = (lengths[long_ids] - 1) // 8
        word_ids = np.repeat(long_ids, tail_counts)
        tail_offsets = 8 * concat_ranges(np.ones_like(long_ids), tail_counts)
        tail_hashes = mix64(
            load_block(
                self.starts[word_ids] + tail_offsets, lengths[word_ids] - tail_offsets
            )
        )
        tail_hashes = mix64(tail_hashes + tail_offsets.view(np.uint64))
        hashes[long_ids] += np.add.reduceat(
            tail_hashes, lengths_to_offsets(tail_counts)[:-1]
        )
        return hashes


def combine_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Combine the hashes of two consecutive sequences into one order-sensitive hash."""
    return mix64(left * _GOLDEN_RATIO + right)


def rolling_hashes(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Hash every sliding window of ``window_size`` values, using recursive doubling."""
    if len(hashes) < window_size:
        return hashes[:0]
    if window_size == 1:
        return hashes
    half_size = window_size // 2
    half_hashes = rolling_hashes(hashes, half_size)
    combined = combine_hashes(half_hashes[:-half_size], half_hashes[half_size:])
    return (
        combine_hashes(combined[:-1], hashes[window_size - 1 :])
        if window_size % 2
        else combined
    )


def word_count(text: Column | str) -> Column:
    """Return the number of words in a text, or 0 for null."""

    @arrow_udf("bigint")
    def count_words(texts: pa.Array) -> pa.Array:
        return pa.array(
            np.concatenate(
                [WordIndex(texts[rows]).counts for rows in slice_by_text_size(texts)]
            )
        )

    return count_words(text)
