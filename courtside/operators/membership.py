"""A test of fixed size for whether a table of any size may hold a row's keys.

Rows that fail it need not cross the network for an exact join with that table. The test is one
array of bits, so its size does not grow with the table; a larger table lets more rows pass.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORDS = 1 << 18
"""64-bit words of the array: 2 MB, in which three million keys leave five bits of six unset."""


def _place(keys: tuple[str, ...]) -> tuple[Column, Column]:
    """Word and bit of a row's keys, which are whole numbers of any width."""
    hashed = F.xxhash64(*[F.col(k).cast("bigint") for k in keys])
    return F.shiftrightunsigned(hashed, 6).bitwiseAND(WORDS - 1).cast("int"), hashed.bitwiseAND(63).cast("int")


def may_be_in(table: DataFrame, *keys: str) -> Column:
    """Whether ``table`` may have a row with the same ``keys``: never false where it has one."""
    word, bit = _place(keys)
    one = F.lit(1).cast("bigint")
    marks = table.select(word.alias("word"), F.call_function("shiftleft", one, bit).alias("bits"))
    blank = table.sparkSession.range(WORDS).select(F.col("id").cast("int").alias("word"), F.lit(0).cast("bigint").alias("bits"))
    words = marks.unionByName(blank).groupBy("word").agg(F.bit_or("bits").alias("bits"))
    array = words.agg(F.sort_array(F.collect_list(F.struct("word", "bits"))).alias("all")).select("all.bits")
    return F.getbit(F.get(array.scalar(), word), bit) == 1
