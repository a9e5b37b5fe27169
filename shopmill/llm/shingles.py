"""Word shingling and set sketches for comparing texts by Jaccard similarity."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property, partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, log2

from shopmill.llm.arrays import to_list_array, lengths_to_offsets, run_boundaries
from shopmill.llm.tables import KEY_TYPE
from shopmill.llm.words import (
    LARGE_SLICE_BYTES,
    WordIndex,
    split_batches,
    rolling_hashes,
    slice_by_text_size,
)

# Shingle frequencies are stored in a table of 2^22 one-byte slots, regardless of corpus size.
_SLOT_BITS = 22
_MIN_COMMON_COUNT = 8

_BANDS_TYPE = pa.list_(pa.struct({"band": pa.int32(), "bitmap": pa.binary()}))
_SKETCH_SCHEMA = (
    f"key {KEY_TYPE}, size bigint, digest binary, prefix array<bigint>, "
    "bands array<struct<band: int, bitmap: binary>>"
)


@dataclass(frozen=True)
class JaccardSimilarity:
    """Match texts whose shingle sets have a Jaccard similarity of at least ``threshold``.

    A shingle is ``width`` consecutive words, ASCII-lowercased and represented by a 64-bit hash.
    A shorter text has a single shingle containing all its words, and a text with no words has none.
    """

    width: int = 5
    threshold: float = 0.8

    def __post_init__(self):
        if self.width < 1 or not 0 < self.fraction <= 1:
            raise ValueError(
                "the width must be positive and the threshold above 0, up to 1"
            )

    @cached_property
    def fraction(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(1_000_000)

    def sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the distinct shingle hashes of each text, in ascending order."""
        return [
            shingles
            for row_slice in slice_by_text_size(texts)
            for shingles in self._sets_of_slice(texts[row_slice])
        ]

    def _sets_of_slice(self, texts: pa.Array) -> list[np.ndarray]:
        words = WordIndex(pc.ascii_lower(texts))
        word_hashes = words.hashes()
        shingles = rolling_hashes(word_hashes, self.width)
        shingle_sets = []
        for start, end in pairwise(words.first.tolist()):
            if end - start < self.width:
                shingle_sets.append(
                    rolling_hashes(word_hashes[start:end], max(end - start, 1))
                )
            else:
                text_shingles = np.sort(shingles[start : end - self.width + 1])
                shingle_sets.append(text_shingles[run_boundaries(text_shingles)[:-1]])
        return shingle_sets

    def is_reached(self, overlap: np.ndarray, size_sum: np.ndarray) -> np.ndarray:
        """Check the threshold in exact arithmetic, given each pair's overlap and summed sizes."""
        threshold = self.fraction
        return (
            overlap * threshold.denominator
            >= (size_sum - overlap) * threshold.numerator
        )


def sketch_texts(texts: DataFrame, similarity: JaccardSimilarity) -> DataFrame:
    """Compute a sketch of the shingle set of each ``key, text`` row.

    ``size`` and ``digest`` describe the full set. ``prefix`` is used for prefix filtering: it holds
    enough of the rarest shingles to intersect the prefix of every similar set. ``bands`` lists the
    power-of-two size bands of this set and of all smaller sets that could be similar, each with a
    parity bitmap of that band's width.
    """
    commonness = texts.sparkSession.sparkContext.broadcast(
        _estimate_shingle_frequencies(texts, similarity)
    )
    return texts.mapInArrow(
        partial(_sketch_batches, similarity, commonness), _SKETCH_SCHEMA
    )


def parity_bitmap(shingles: np.ndarray, band: int) -> bytes:
    """Build a bitmap in which each shingle flips one bit.

    The Hamming distance between two bitmaps is at most the size of their sets' symmetric difference.
    """
    num_bits = max(64, 2 << band)
    flip_counts = np.bincount(
        shingles.view(np.int64) & (num_bits - 1), minlength=num_bits
    )
    return np.packbits(flip_counts & 1).tobytes()


def intersection_sizes(
    sorted_values: np.ndarray, others: list[np.ndarray]
) -> np.ndarray:
    """Count the values each of ``others`` shares with ``sorted_values``. No array may be empty."""
    other_values = np.concatenate(others)
    is_shared = (
        sorted_values.take(sorted_values.searchsorted(other_values), mode="clip")
        == other_values
    )
    return np.add.reduceat(
        is_shared, lengths_to_offsets(list(map(len, others)))[:-1], dtype=np.int64
    )


def _estimate_shingle_frequencies(
    texts: DataFrame, similarity: JaccardSimilarity
) -> np.ndarray:
    """Return, per hash slot, the log2 count of shingle repeats within input slices.

    The matched pairs are the same for any shingle ordering. Ordering by frequency keeps boilerplate
    out of the prefixes.
    """

    def count_repeats(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, LARGE_SLICE_BYTES):
            shingles = np.sort(np.concatenate(similarity.sets(batch["text"])))
            slots = _hash_slots(shingles[1:][shingles[1:] == shingles[:-1]])
            bounds = run_boundaries(slots)
            yield pa.record_batch(
                {"slot": slots[bounds[:-1]], "count": np.diff(bounds)}
            )

    frequent_slots = (
        texts.select("text")
        .mapInArrow(count_repeats, "slot bigint, count bigint")
        .groupBy("slot")
        .agg(F.sum("count").alias("count"))
        .filter(col("count") >= _MIN_COMMON_COUNT)
        .select(col("slot").cast("int"), log2("count").cast("tinyint").alias("level"))
        .toArrow()
    )
    log_frequencies = np.zeros(1 << _SLOT_BITS, np.uint8)
    log_frequencies[frequent_slots["slot"].to_numpy()] = frequent_slots[
        "level"
    ].to_numpy()
    return log_frequencies


def _sketch_batches(
    similarity: JaccardSimilarity,
    commonness: Broadcast,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    log_frequencies = commonness.value
    for batch in split_batches(batches):
        shingle_sets = similarity.sets(batch["text"])
        prefixes, bands = [], []
        for shingles in shingle_sets:
            min_overlap = max(math.ceil(similarity.fraction * len(shingles)), 1)
            frequency_order = np.argsort(
                log_frequencies[_hash_slots(shingles)], kind="stable"
            )
            prefixes.append(
                shingles[frequency_order[: len(shingles) - min_overlap + 1]]
            )
            band_range = range(min_overlap.bit_length() - 1, len(shingles).bit_length())
            bands.append([(band, parity_bitmap(shingles, band)) for band in band_range])
        prefix_offsets = lengths_to_offsets(list(map(len, prefixes)))
        yield pa.record_batch(
            {
                "key": batch["key"],
                "size": pa.array(map(len, shingle_sets), pa.int64()),
                "digest": pa.array(
                    map(xxhash.xxh3_128_digest, shingle_sets), pa.binary()
                ),
                "prefix": to_list_array(
                    np.concatenate(prefixes).view(np.int64), prefix_offsets
                ),
                "bands": pa.array(bands, _BANDS_TYPE),
            }
        )


def _hash_slots(shingles: np.ndarray) -> np.ndarray:
    return (shingles >> (64 - _SLOT_BITS)).view(np.int64)
