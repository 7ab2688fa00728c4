"""Words of many texts at once, as flat arrays over the UTF-8 bytes of an Arrow batch.

Splitting a batch costs a few array operations however many words it holds. A word is a run
of the bytes that a table marks; A-Z count as a-z. Words never cross the end of a text.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext

SLICE_BYTES = 1 << 19
_BASE = 0x9E3779B97F4A7C15
_STEP = np.uint64(0xD6E8FEB86659FD93)


def byte_table(*ranges: tuple[int, int]) -> np.ndarray:
    """Marks of the bytes in the given ranges, ends included."""
    table = np.zeros(256, bool)
    for low, high in ranges:
        table[low : high + 1] = True
    return table


#: Digits, A-Z, a-z and every character beyond ASCII.
ALPHANUMERIC = byte_table((0x30, 0x39), (0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF))
#: The same without digits.
LETTERS = byte_table((0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF))

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[0x41:0x5B] += 32


def slices(batches: Iterator[pa.RecordBatch], text: str) -> Iterator[pa.RecordBatch]:
    """The batches cut into runs of rows with about ``SLICE_BYTES`` of text, one row at least.

    Bounds the memory of the flat arrays; a longer text is a slice of its own.
    """
    for batch in batches:
        ends = np.cumsum(_offsets(batch.column(text))[1:] - _offsets(batch.column(text))[:-1])
        at = 0
        while at < batch.num_rows:
            before = ends[at - 1] if at else 0
            to = max(at + 1, int(np.searchsorted(ends, before + SLICE_BYTES, side="right")))
            yield batch.slice(at, to - at)
            at = to


def row_ids() -> Iterator[int]:
    """Numbers for this task's rows that no other task uses."""
    at = TaskContext.get().partitionId() << 33
    while True:
        yield at
        at += 1


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all others."""
    h = (h ^ (h >> np.uint64(32))) * _STEP
    h = (h ^ (h >> np.uint64(29))) * _STEP
    return h ^ (h >> np.uint64(32))


def ngrams(hashes: np.ndarray, n: int) -> np.ndarray:
    """A hash for the ``n`` words from each word on (also across texts; see ``Words.left``)."""
    size = max(0, len(hashes) - n + 1)
    total = np.full(size, n, np.uint64)
    for k in range(n if size else 0):
        total = total * _STEP + hashes[k : k + size]
    return mix(total)


class Words:
    """``starts`` and ``ends``: byte places of all words; ``first``: each text's first word, and the end."""

    def __init__(self, texts: pa.Array, marks: np.ndarray = ALPHANUMERIC):
        offsets = _offsets(texts)
        buffer = texts.buffers()[2]
        raw = np.frombuffer(buffer, np.uint8)[offsets[0] : offsets[-1]] if buffer else np.zeros(0, np.uint8)
        offsets = offsets - offsets[0]
        self.data = _LOWER[raw]
        inside = marks[raw]
        before, after = np.zeros_like(inside), np.zeros_like(inside)
        before[1:], after[:-1] = inside[:-1], inside[1:]
        edges = offsets[(offsets > 0) & (offsets < len(raw))]
        before[edges] = after[edges - 1] = False
        self.starts = np.flatnonzero(inside & ~before)
        self.ends = np.flatnonzero(inside & ~after) + 1
        self.first = np.searchsorted(self.starts, offsets)

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    @property
    def text(self) -> np.ndarray:
        """The row of each word's text."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts)

    @property
    def left(self) -> np.ndarray:
        """How many words the text holds from each word on, itself included."""
        return np.repeat(self.first[1:], self.counts) - np.arange(len(self.starts))

    def hashes(self) -> np.ndarray:
        """64-bit hashes of the words: differences of one running sum of weighted bytes."""
        powers, inverses = _powers(1 << max(16, (len(self.data)).bit_length()))
        sums = np.zeros(len(self.data) + 1, np.uint64)
        np.cumsum((self.data + np.uint64(1)) * powers[: len(self.data)], out=sums[1:])
        return mix((sums[self.ends] - sums[self.starts]) * inverses[self.starts])

    def wording(self, start: int, n: int) -> str:
        """The ``n`` words from ``start`` on, joined by spaces."""
        return b" ".join(self.data[a:b].tobytes() for a, b in zip(self.starts[start : start + n], self.ends[start : start + n])).decode()


def _offsets(texts: pa.Array) -> np.ndarray:
    wide = pa.types.is_large_string(texts.type) or pa.types.is_large_binary(texts.type)
    if not len(texts):
        return np.zeros(1, np.int64)
    return np.frombuffer(texts.buffers()[1], np.int64 if wide else np.int32)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)


@lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base and of its inverse modulo 2**64."""
    out = []
    for base in (_BASE, pow(_BASE, -1, 1 << 64)):
        values = np.full(size, base, np.uint64)
        values[0] = 1
        out.append(np.cumprod(values))
    return out[0], out[1]
