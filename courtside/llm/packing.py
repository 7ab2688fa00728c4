"""Best-fit packing of documents into training sequences of several permitted lengths.

Tokens are UTF-8 bytes, plus one end mark for each document. Pieces are placed longest first
into the open sequence with the least room that still holds them. When none does, a new
sequence is opened at the length with the least cost for each token it can expect to hold:
the piece itself and what the shorter pieces still to come can fill. At the end each sequence
shrinks to the shortest permitted length that holds its contents.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtside.llm.tables import bound_batches
from courtside.llm.words import row_ids

CAPACITIES = (2048, 4096, 8192, 16384)
GROUP_PIECES = 2048


def sequence_cost(capacity: int) -> float:
    """Relative cost of training on one sequence: linear layers, attention, and a fixed part."""
    return capacity * (1 + capacity / 65536) + 64


def best_fit(lengths: Sequence[int], capacities: Sequence[int] = CAPACITIES, cost: Callable[[int], float] = sequence_cost) -> tuple[list[int], list[int], list[int]]:
    """Each piece's bin and offset, and each bin's final capacity. No length exceeds the largest capacity."""
    sizes = sorted(capacities)
    room: list[tuple[int, int]] = []  # open bins by the room they have left
    opened, filled = [], []
    bins, offsets = [0] * len(lengths), [0] * len(lengths)
    to_come = sum(lengths)
    for i in sorted(range(len(lengths)), key=lambda i: (-lengths[i], i)):
        n = lengths[i]
        to_come -= n
        at = bisect_left(room, (n, -1))
        if at < len(room):
            _, b = room.pop(at)
        else:
            b = len(opened)
            opened.append(min((c for c in sizes if c >= n), key=lambda c: (cost(c) / max(1, n + min(c - n, to_come)), c)))
            filled.append(0)
        bins[i], offsets[i] = b, filled[b]
        filled[b] += n
        if opened[b] > filled[b]:
            insort(room, (opened[b] - filled[b], b))
    return bins, offsets, [sizes[bisect_left(sizes, n)] for n in filled]


def pack(docs: DataFrame, capacities: Sequence[int] = CAPACITIES, group_pieces: int = GROUP_PIECES) -> DataFrame:
    """One row per piece of a document, placed in a sequence.

    ``doc_id``; ``piece`` (from 0), ``start`` and ``n_tokens``: the tokens of the document that
    the piece holds; ``sequence_id``, ``position`` (of its first token there) and ``capacity``;
    ``content``: the piece's bytes, without the end mark. A document longer than the largest
    capacity is cut into full pieces and a rest; all others stay whole. Null and empty texts
    are one piece with an end mark. Repeated rows are packed each for itself.

    Each task packs the pieces it reads, ``group_pieces`` at a time however they arrive, so nothing is shuffled and
    memory is bounded by that many pieces; a group leaves a few sequences partly filled.
    """
    bound_batches(docs.sparkSession)
    largest = max(capacities)
    tokens = F.octet_length("bytes") + 1
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).cast("binary").alias("bytes"))
    pieces = texts.select("doc_id", "bytes", F.explode(F.sequence(F.lit(0), F.expr(f"cast(octet_length(bytes) div {largest} as int)"))).alias("piece")).select(
        "doc_id", "piece", (F.col("piece") * largest).cast("long").alias("start"),
        F.least(tokens - F.col("piece") * largest, F.lit(largest)).alias("n_tokens"),
        F.substring("bytes", F.col("piece") * largest + 1, F.lit(largest)).alias("content"),
    )

    def packed(group: list[pa.RecordBatch], ids: Iterator[int]) -> Iterator[pa.RecordBatch]:
        bins, positions, sizes = best_fit([n for part in group for n in part.column("n_tokens").to_pylist()], capacities)
        sequences, sizes, at = np.fromiter((next(ids) for _ in sizes), np.int64, len(sizes))[bins], np.array(sizes, np.int32)[bins], 0
        for part in group:
            own = slice(at, at + part.num_rows)
            placed = [pa.array(sequences[own]), pa.array(positions[own], pa.int32()), pa.array(sizes[own])]
            yield pa.RecordBatch.from_arrays([*part.columns[:4], *placed, part.column("content")], [*part.schema.names[:4], "sequence_id", "position", "capacity", "content"])
            at += part.num_rows

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids = row_ids()
        group, missing = [], group_pieces
        for batch in batches:
            while batch.num_rows:
                group.append(batch.slice(0, missing))
                batch = batch.slice(group[-1].num_rows)
                missing -= group[-1].num_rows
                if not missing:
                    yield from packed(group, ids)
                    group, missing = [], group_pieces
        if group:
            yield from packed(group, ids)

    kind = docs.schema["doc_id"].dataType.simpleString()
    return pieces.mapInArrow(place, f"doc_id {kind}, piece int, start bigint, n_tokens int, sequence_id bigint, position int, capacity int, content binary")
