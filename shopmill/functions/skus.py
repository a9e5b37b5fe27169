"""SKU generation from serial numbers. Distinct serial numbers map to distinct SKUs."""

from __future__ import annotations

import random
import string
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import call_function, concat, lit, lpad, pmod, substring

# Coprime with both formats' capacities, so modular multiplication permutes the serial numbers.
# Small enough that the product does not overflow 64 bits.
_STRIDE = 7_368_787


@dataclass(frozen=True)
class SkuFormat:
    """A SKU encoding for the integers below ``capacity``."""

    capacity: int
    spell: Callable[[Column], Column]

    def code(self, serial: Column, seed: int) -> Column:
        """Return the SKU for ``serial``, permuted so sequential serials get non-sequential SKUs."""
        offset = random.Random(seed).randrange(self.capacity)
        capacity = lit(self.capacity)
        return self.spell(pmod(pmod(serial, capacity) * _STRIDE + offset, capacity))


def ean13(number: Column) -> Column:
    """Format a number as EAN-13: twelve digits followed by a check digit."""
    weighted_sum = sum(
        _int_div(number, 10**place) % 10 * (1 if place % 2 else 3)
        for place in range(12)
    )
    return _zero_pad(number * 10 + pmod(-weighted_sum, lit(10)), 13)


def lettered(number: Column) -> Column:
    """Format a number as two ASCII letters, a dash and eight digits."""
    alphabet_size = len(string.ascii_letters)
    first_letter, second_letter = (
        substring(
            lit(string.ascii_letters),
            (_int_div(number, divisor) % alphabet_size + 1),
            1,
        )
        for divisor in (alphabet_size * 10**8, 10**8)
    )
    return concat(first_letter, second_letter, lit("-"), _zero_pad(number % 10**8, 8))


def _int_div(number: Column, divisor: int) -> Column:
    return call_function("div", number, lit(divisor))


def _zero_pad(number: Column, width: int) -> Column:
    return lpad(number.cast("string"), width, "0")


EAN13 = SkuFormat(10**12, ean13)
LETTERED = SkuFormat(len(string.ascii_letters) ** 2 * 10**8, lettered)
