"""A filter of fixed size for membership in a table of any size.

Tasks test their candidates against it and send only those that may be in the table to the
exact join that follows. It is one row of bits, so what the driver gathers and broadcasts is
bounded by the number of bits, not by the table; a fuller filter lets more candidates pass.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BITS_LOG2 = 24


def build(frame: DataFrame, hashed: str) -> np.ndarray:
    """The filter for the 64-bit values in column ``hashed``."""
    slots = 1 << (BITS_LOG2 - 6)
    rows = (
        frame.where(F.col(hashed).isNotNull())
        .groupBy(F.shiftrightunsigned(F.col(hashed), 6).bitwiseAND(slots - 1).alias("slot"))
        .agg(F.expr(f"bit_or(shiftleft(1L, cast({hashed} & 63 as int)))").alias("bits"))
        .collect()
    )
    filled = np.zeros(slots, np.int64)
    for slot, bits in rows:
        filled[slot] = bits
    return filled.view(np.uint64)


def passes(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Which of the values may be in the table: never false for one that is."""
    word = bits[((hashes >> np.uint64(6)) & np.uint64(len(bits) - 1)).astype(np.int64)]
    return (word >> (hashes & np.uint64(63))) & np.uint64(1) == 1
