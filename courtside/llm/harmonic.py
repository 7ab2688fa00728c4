"""Harmonic packing of tokenised documents into training sequences of one length.

Class k holds the pieces of which k fit into a sequence but k + 1 don't. A sequence is filled
with k pieces of class k, whichever come first, so a task needs no knowledge of other pieces or
tasks, and no search. Documents may be cut, so a piece that would leave its class's sequences
too empty gives off a head that fits the next class exactly.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtside.llm.tables import bound_batches
from courtside.llm.tokens import token_ids, vocabulary
from courtside.llm.words import row_ids

CAPACITY = 2048
END_ID = 1
SLACK = 1 / 64
"""Share of a sequence that may stay empty where a piece is not cut."""


def cut(tokens: int, capacity: int = CAPACITY, slack: float = SLACK) -> list[int]:
    """Lengths of a document's pieces: full sequences, then parts that fill their class well."""
    out = [capacity] * (tokens // capacity)
    rest = tokens % capacity
    while rest:
        fit = capacity // rest
        if capacity - fit * rest <= max(slack * capacity, fit) or rest <= slack * capacity:
            return out + [rest]
        out.append(capacity // (fit + 1))
        rest -= out[-1]
    return out


def in_powers(tokens: int) -> list[int]:
    """Powers of two that add up to ``tokens``, greatest first."""
    return [1 << b for b in reversed(range(tokens.bit_length())) if tokens >> b & 1]


class Packer:
    """Fills sequences of each class. A piece is (row, start, its document's length, ids)."""

    def __init__(self, ids: Iterator[int], capacity: int):
        self.ids, self.capacity = ids, capacity
        self.open: dict[int, list[tuple]] = {}

    def add(self, piece: tuple) -> Iterator[tuple]:
        """Takes a piece. Yields a sequence's pieces with its id and their offsets once it is full."""
        k = self.capacity // len(piece[3])
        held = self.open.setdefault(k, [])
        held.append(piece)
        if len(held) == k:
            del self.open[k]
            yield from self.sequence(held)

    def sequence(self, pieces: list[tuple]) -> Iterator[tuple]:
        sequence, offset = next(self.ids), 0
        for piece in pieces:
            yield (*piece, sequence, offset)
            offset += len(piece[3])

    def close(self) -> Iterator[tuple]:
        """Joins what the open sequences hold: full ones first, the rest in powers of two, which need no padding."""
        left = [p for k in sorted(self.open) for p in self.open[k]]
        self.open = {}
        total = sum(len(p[3]) for p in left)
        for size in [self.capacity] * (total // self.capacity) + in_powers(total % self.capacity):
            held = []
            while size:
                row, start, length, ids = left.pop(0)
                held.append((row, start, length, ids[:size]))
                if len(ids) > size:
                    left.insert(0, (row, start + size, length, ids[size:]))
                size -= len(held[-1][3])
            yield from self.sequence(held)


def pack_tokens(docs: DataFrame, ranks: str | None = None, capacity: int = CAPACITY, end_id: int = END_ID, slack: float = SLACK) -> DataFrame:
    """One row per piece of a document, placed in a sequence of at most ``capacity`` tokens.

    ``doc_id``; ``start`` and ``length``: the document's tokens that the piece holds; ``doc_tokens``: how many it has,
    with the ``end_id`` after its last; ``sequence_id`` and ``offset`` of the piece in its sequence;
    ``ids``: the tokens, as little-endian unsigned 32-bit numbers.

    ``ranks``: path of a byte-level vocabulary, by default ``byte_bpe_50k.tiktoken`` in the folder named by
    ``TOKENIZER_DIR``. It is read once and sent along (about 1 MB). Null and empty texts have the end mark
    alone. Repeated rows are packed each for itself; columns other than ``doc_id`` and ``text`` are ignored.

    Each task packs what it reads and nothing is shuffled. A task holds back less than one
    sequence of tokens for each class. If it is run again, it makes the same sequences.
    """
    spark = docs.sparkSession
    bound_batches(spark)
    with open(ranks or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as f:
        definition = spark.sparkContext.broadcast(f.read())
    form = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, start bigint, length bigint, doc_tokens bigint, sequence_id bigint, offset bigint, ids binary"

    def table(placed: list[tuple], kind: pa.DataType) -> pa.RecordBatch:
        row, start, total, ids, sequence, offset = zip(*placed)
        numbers = [pa.array(c, pa.int64()) for c in (start, [len(i) for i in ids], total, sequence, offset)]
        return pa.RecordBatch.from_arrays([pa.array(row, kind), *numbers, pa.array([i.tobytes() for i in ids], pa.binary())], ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"])

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = vocabulary(definition.value)
        packer = Packer(row_ids(), capacity)
        end = np.array([end_id], np.uint32)
        kind = None
        for batch in batches:
            if not batch.num_rows:
                continue
            kind = batch.column("doc_id").type
            ids, first = token_ids(batch.column("text"), known)
            placed = []
            for row, a, b in zip(batch.column("doc_id").to_pylist(), first[:-1].tolist(), first[1:].tolist()):
                own = np.concatenate([ids[a:b], end])
                start = 0
                for length in cut(len(own), capacity, slack):
                    placed.extend(packer.add((row, start, len(own), own[start : start + length])))
                    start += length
            if placed:
                yield table(placed, kind)
        if rest := list(packer.close()):
            yield table(rest, kind)

    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).mapInArrow(place, form)
