"""Deterministic random value generation.

``rand(seed)`` depends on partitioning, so a task retry or a different cluster can produce different
values. These expressions hash the seed, a label and the row's key columns instead.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    concat_ws,
    get,
    lit,
    pmod,
    sha2,
    sort_array,
    substring,
    xxhash64,
)

_UNIFORM_RESOLUTION = 2**53


class RowRandom:
    """Deterministic per-row random generator. Different labels produce independent values."""

    def __init__(self, seed: int, *key_columns: Column | str):
        self._seed = seed
        self._identity = key_columns

    def below(self, label: str, bound: int | Column) -> Column:
        """Return a random integer from 0 to ``bound - 1``."""
        return pmod(xxhash64(self._salt(label), *self._identity), lit(bound))

    def between(self, label: str, low: int, high: int) -> Column:
        """Return a random integer from ``low`` to ``high``, inclusive."""
        return self.below(label, high - low + 1) + low

    def amount(self, label: str, low: int, high: int, step: Decimal) -> Column:
        """Return a random multiple of ``step`` from ``low`` to ``high``, inclusive."""
        return self.between(label, int(low / step), int(high / step)) * lit(step)

    def one_of(self, label: str, options: Sequence) -> Column:
        """Return a random element of ``options``. List an option twice to double its weight."""
        return get(lit(list(options)), self.below(label, len(options)).cast("int"))

    def chance(self, label: str, probability: float) -> Column:
        return self.below(label, _UNIFORM_RESOLUTION) < int(
            probability * _UNIFORM_RESOLUTION
        )

    def different_below(self, label: str, bound: int, count: int) -> Column:
        """Sample an array of ``count`` integers below ``bound``, uniformly without replacement.

        Each draw picks an index into the remaining values, then skips over those already sampled.
        """
        sampled = array(self.below(f"{label} 0", bound))
        for index in range(1, count):
            next_value = aggregate(
                sort_array(sampled),
                self.below(f"{label} {index}", bound - index),
                lambda acc, x: acc + (acc >= x).cast("bigint"),
            )
            sampled = array_append(sampled, next_value)
        return sampled

    def hex_digits(self, label: str, length: int) -> Column:
        """Return a random lowercase hex string of ``length`` digits (at most 64)."""
        digest = sha2(concat_ws(":", self._salt(label), *self._identity), 256)
        return substring(digest, 1, length)

    def _salt(self, label: str) -> Column:
        return lit(f"{self._seed}:{label}")
