"""Locality-sensitive text fingerprints based on quartile bucket digests.

A five-byte window slides over the text. The six triplets that include its last byte are hashed
into buckets and counted. The digest encodes the quartile of each bucket's count, along with the
text length and the quartile ratios. The approach follows Oliver, Cheng and Chen, "TLSH - A
Locality Sensitive Hash" (2013), but the hash function and layout are specific to this module.

A fingerprint is 132 hex digits: two for the length, two for the ratios, and two bits per bucket.

The bucket counts of very long texts converge to the distribution of their language, so even
unrelated long texts score as fairly similar. Similarity thresholds should increase with length.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    bit_count,
    conv,
    greatest,
    isnotnull,
    least,
    lit,
    regexp_extract_all,
    shiftright,
    substring,
    transform,
    when,
    zip_with,
)

from shopmill.llm.arrays import mix64
from shopmill.llm.words import slice_by_text_size, utf8_bytes

NUM_BUCKETS = 256

# The distance at which similarity reaches 0: the expected bucket distance of two unrelated texts.
UNRELATED_DISTANCE = NUM_BUCKETS * 13 // 8

_WINDOW_SIZE = 5
_TRIPLET_OFFSETS = tuple(combinations(range(1, _WINDOW_SIZE), 2))
_HASH_MULTIPLIERS = (
    mix64(np.arange(1, len(_TRIPLET_OFFSETS) + 1, dtype=np.uint64)).astype(np.uint32)
    | 1
)
_BLOCK_BYTES = 1 << 16

_LENGTH_STEPS_PER_DOUBLING = 4
_HEADER_DIGITS = 4
_DIGITS_PER_WORD = 8

# Distance weights: the penalty for a bucket in the lowest quartile of one text and the highest of
# the other (added to its base distance of 3), the weights per step of length and quartile ratio
# difference, and the cap on those steps.
_OPPOSITE_QUARTILE_PENALTY = 3
_LENGTH_POINTS, _SPREAD_POINTS = 8, 4
_MAX_STEPS = 12

MAX_DISTANCE = (
    NUM_BUCKETS * (3 + _OPPOSITE_QUARTILE_PENALTY)
    + (_LENGTH_POINTS + 2 * _SPREAD_POINTS) * _MAX_STEPS
)


def fingerprint(text: Column | str) -> Column:
    """Compute the fingerprint of the full text, regardless of its length.

    The result depends only on the text, so equal texts have equal fingerprints. Null is treated as
    the empty string, whose fingerprint is all zeros. A bucket count equal to a quartile boundary
    is assigned to the lower quartile.
    """

    @arrow_udf("string")
    def quartile_digest(texts: pa.Array) -> pa.Array:
        digests = [
            row
            for row_slice in slice_by_text_size(texts)
            for row in _compute_digests(texts[row_slice])
        ]
        return pa.array([digest.tobytes().hex() for digest in digests], pa.string())

    return quartile_digest(text)


def fingerprint_distance(one: Column | str, other: Column | str) -> Column:
    """Return the fingerprint distance, from 0 to ``MAX_DISTANCE``, or null if either is null."""

    def header_diff(pos: int, digits: int) -> Column:
        left, right = (
            _hex_to_long(substring(digest, pos, digits)) for digest in (one, other)
        )
        return least(F.abs(left - right), lit(_MAX_STEPS))

    word_distances = zip_with(
        _bucket_words(one), _bucket_words(other), _bucket_distance
    )
    body_distance = aggregate(word_distances, lit(0), lambda acc, x: acc + x)
    return (
        body_distance
        + header_diff(1, 2) * _LENGTH_POINTS
        + (header_diff(3, 1) + header_diff(4, 1)) * _SPREAD_POINTS
    )


def fingerprint_similarity(one: Column | str, other: Column | str) -> Column:
    """Return the similarity, from 0 (unrelated) to 1 (equal), or null if either input is null."""
    similarity = greatest(
        1 - fingerprint_distance(one, other) / UNRELATED_DISTANCE, lit(0.0)
    )
    return when(isnotnull(one) & isnotnull(other), similarity)


def _compute_digests(texts: pa.Array) -> np.ndarray:
    """Return the digests as a byte matrix with one row per text."""
    content, offsets = utf8_bytes(texts)
    counts = _bucket_counts(content, offsets)
    quartiles = np.sort(counts, axis=1)[:, NUM_BUCKETS // 4 - 1 : -1 : NUM_BUCKETS // 4]
    codes = sum((counts > quartile[:, None]).view(np.uint8) for quartile in quartiles.T)
    body = (
        codes[:, 0::4] << 6 | codes[:, 1::4] << 4 | codes[:, 2::4] << 2 | codes[:, 3::4]
    )
    q1_ratio, q2_ratio = 15 * quartiles.T[:2] // np.maximum(quartiles.T[2], 1)
    log_length = np.log2(np.diff(offsets) + 1) * _LENGTH_STEPS_PER_DOUBLING
    return np.column_stack(
        [log_length.astype(np.uint8), (q1_ratio << 4 | q2_ratio).astype(np.uint8), body]
    )


def _bucket_counts(content: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Count each text's triplets per bucket, processing blocks that fit in the CPU cache."""
    pad = _WINDOW_SIZE - 1
    # Zero-pad the start of each text so that windows never overlap the previous text.
    padded = np.insert(content, np.repeat(offsets[:-1], pad), 0)
    shifts = pad * np.arange(1, len(offsets))
    starts = offsets[:-1] + shifts
    ends = offsets[1:] + shifts
    counts = np.zeros((len(starts), NUM_BUCKETS), np.int64)
    for block_start in range(pad, len(padded), _BLOCK_BYTES):
        block = padded[block_start - pad : block_start + _BLOCK_BYTES].astype(np.uint32)
        last = block[pad:]
        second = block << 8
        third = block << 16
        buckets = np.empty((len(_TRIPLET_OFFSETS), len(last)), np.uint8)
        for row, (near_offset, far_offset) in enumerate(_TRIPLET_OFFSETS):
            triplets = (
                last
                | second[pad - near_offset : -near_offset]
                | third[pad - far_offset : -far_offset]
            )
            buckets[row] = triplets * _HASH_MULTIPLIERS[row] >> 24
        for text_idx in range(
            ends.searchsorted(block_start, "right"),
            starts.searchsorted(block_start + len(last)),
        ):
            text_buckets = buckets[
                :, max(starts[text_idx] - block_start, 0) : ends[text_idx] - block_start
            ]
            counts[text_idx] += np.bincount(text_buckets.ravel(), minlength=NUM_BUCKETS)
    return counts


def _hex_to_long(digits: Column) -> Column:
    return conv(digits, 16, 10).cast("bigint")


def _bucket_words(digest: Column | str) -> Column:
    body = substring(digest, _HEADER_DIGITS + 1, NUM_BUCKETS // 2)
    return transform(
        regexp_extract_all(body, lit("." * _DIGITS_PER_WORD), 0), _hex_to_long
    )


def _bucket_distance(one: Column, other: Column) -> Column:
    """Sum the distances of 16 packed buckets; each quartile boundary between two codes adds 1."""

    def above_quartile_masks(word: Column) -> list[Column]:
        high_bits = shiftright(word, 1)
        return [high_bits.bitwiseOR(word), high_bits, high_bits.bitwiseAND(word)]

    q1_diff, q2_diff, q3_diff = (
        left.bitwiseXOR(right).bitwiseAND(0x55555555)
        for left, right in zip(
            above_quartile_masks(one), above_quartile_masks(other), strict=True
        )
    )
    penalty = bit_count(q1_diff.bitwiseAND(q3_diff)) * _OPPOSITE_QUARTILE_PENALTY
    return bit_count(q1_diff) + bit_count(q2_diff) + bit_count(q3_diff) + penalty
