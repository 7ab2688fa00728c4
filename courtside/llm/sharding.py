"""Shards along a Hilbert curve, so that readers can skip files by several columns at once.

Each metadata dimension is scaled to a grid, a row's cell gets its index on the curve, and
rows are sorted by that index and cut into runs of equal length. Neighbours on the curve are
neighbours in every dimension, so each shard spans a small range of each column.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from courtside.llm.tables import stored

BITS = 6


def hilbert_index(cells: np.ndarray, bits: int = BITS) -> np.ndarray:
    """Curve index of grid cells, an array ``(rows, dimensions)`` of integers below ``2**bits``.

    The transform of John Skilling, "Programming the Hilbert curve" (2004), on whole columns.
    """
    x = cells.astype(np.int64).T.copy()
    n = len(x)
    for bit in reversed(range(1, bits)):
        low = (1 << bit) - 1
        for i in range(n):
            is_set = (x[i] >> bit & 1).astype(bool)
            swap = np.where(is_set, 0, (x[0] ^ x[i]) & low)
            x[0] ^= np.where(is_set, low, swap)
            x[i] ^= swap
    for i in range(1, n):
        x[i] ^= x[i - 1]
    turn = np.zeros_like(x[0])
    for bit in reversed(range(1, bits)):
        turn ^= np.where(x[n - 1] >> bit & 1, (1 << bit) - 1, 0)
    x ^= turn
    index = np.zeros_like(x[0])
    for bit in reversed(range(bits)):
        for i in range(n):
            index = index << 1 | (x[i] >> bit & 1)
    return index


def _cells(docs: DataFrame, dimensions: Sequence[str], bits: int) -> list[Column]:
    """Each dimension scaled to 1 .. 2**bits - 1 between its least and greatest value; 0 for null.

    Numbers count by their logarithm, strings by the three bytes after the prefix that all
    values share. Both keep the column's order.
    """
    ends = docs.agg(*[f(F.col(d)).alias(f"{f.__name__}{i}") for i, d in enumerate(dimensions) for f in (F.min, F.max)]).first()
    out = []
    for i, name in enumerate(dimensions):
        low, high = ends[f"min{i}"], ends[f"max{i}"]
        if isinstance(docs.schema[name].dataType, T.StringType):
            a, b = (low or "").encode(), (high or "").encode()
            shared = next((k for k, (p, q) in enumerate(zip(a, b)) if p != q), min(len(a), len(b)))
            code = lambda raw: int.from_bytes(raw[shared : shared + 3].ljust(3, b"\0"), "big")
            value = F.conv(F.rpad(F.hex(F.substring(F.col(name).cast("binary"), shared + 1, 3)), 6, "0"), 16, 10).cast("double")
            low, high = code(a), code(b)
        else:
            value = F.log1p(F.col(name).cast("double") - F.lit(low).cast("double"))
            low, high = 0.0, float(np.log1p(float(high) - float(low))) if low is not None else 0.0
        share = (value - low) / (high - low) if high > low else F.lit(0.0)
        cell = 1 + F.floor(F.least(F.greatest(share, F.lit(0.0)), F.lit(1.0)) * (2**bits - 2))
        out.append(F.when(F.col(name).isNull() | F.isnan(value), 0).otherwise(cell).cast("int").alias(f"d{i}"))
    return out


def assign_shards(docs: DataFrame, dimensions: Sequence[str], shards: int, order: str = "doc_id", bits: int = BITS) -> DataFrame:
    """The rows with ``curve`` (Hilbert index), ``shard`` (from 0) and ``slot`` (from 0 in each shard).

    Sizes of shards differ by one row at most. Rows in one cell stand in the order of column
    ``order``; rows that are equal there too get slots of their own in any order. Columns of
    these three names in the input are replaced. Range partitions are cut by both values, so
    a cell that holds a third of all rows spreads over as many tasks as it needs.
    """
    @F.pandas_udf("long")
    def curve(cells: pd.DataFrame) -> pd.Series:
        return pd.Series(hilbert_index(cells.to_numpy(), bits))

    docs = docs.drop("curve", "shard", "slot")
    placed = docs.withColumn("curve", curve(F.struct(*_cells(docs, dimensions, bits))))
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = placed.repartitionByRange(parts, "curve", order).sortWithinPartitions("curve", order)
    # the id is the partition, then the row's number in it: stored before it is used twice
    ordered = stored(ordered.withColumn("_at", F.monotonically_increasing_id()), "curve-order")
    part, row = F.shiftright("_at", 33), F.col("_at").bitwiseAND((1 << 33) - 1)
    before, total = {}, 0
    for k, n in sorted(ordered.groupBy(part.alias("part")).count().collect()):  # one number per task
        before[k], total = total, total + n
    first = F.element_at(F.create_map(*[F.lit(x).cast("long") for pair in before.items() for x in pair]), part) if before else F.lit(0)
    return (
        ordered.withColumn("_rank", first + row)
        .withColumn("shard", F.expr(f"cast(_rank * {shards} div {total or 1} as int)"))
        .withColumn("slot", F.expr(f"_rank - (shard * {total}L + {shards - 1}) div {shards}"))
        .select(*docs.columns, "curve", "shard", "slot")
    )


def write_shards(assigned: DataFrame, path: str) -> None:
    """Write rows with ``curve`` and ``shard`` to one folder per shard, each file sorted along the curve."""
    assigned.repartition("shard", F.floor(F.col("slot") / 1_000_000)).sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)
