"""Token ids of many texts at once.

A byte-level tokenizer never joins a space and the visible character after it to what stands
before, so texts are cut there, and the distinct pieces of a window are tokenised in one go:
natural text repeats most of its words. The ids are those of the whole text.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken

from courtside.llm.words import _offsets

WINDOW = 1 << 22
#: How a text is split before byte pairs are merged; belongs to the vocabulary.
PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

#: First bytes of characters that are surely no white space: visible ASCII, and all lead bytes but those of Unicode's spaces.
_VISIBLE = np.zeros(256, bool)
_VISIBLE[0x21:0x7F] = _VISIBLE[0xC3:0xF5] = True
_VISIBLE[[0xE1, 0xE2, 0xE3]] = False


class Vocabulary:
    """Byte pair ranks, which are the token ids, from lines of a base64 token and its rank."""

    def __init__(self, ranks: bytes):
        tokens = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
        self.encoding = tiktoken.Encoding("pieces", pat_str=PATTERN, mergeable_ranks=tokens, special_tokens={})
        self.sizes = np.zeros(max(tokens.values()) + 1, np.int64)
        self.sizes[list(tokens.values())] = [len(t) for t in tokens]

    def ids(self, text: str) -> np.ndarray:
        return np.array(self.encoding.encode_ordinary(text), np.uint32)


@lru_cache(maxsize=2)
def vocabulary(ranks: bytes) -> Vocabulary:
    return Vocabulary(ranks)


def _cuts(data: np.ndarray, offsets: np.ndarray) -> Iterator[np.ndarray]:
    """Places where pieces begin, window by window; each window ends where the next begins."""
    at, end = int(offsets[0]), int(offsets[-1])
    size = WINDOW
    while at < end:
        to = min(at + size, end)
        starts = np.zeros(to - at + 1, bool)
        starts[1:-2] = (data[at + 1 : to - 1] == 0x20) & _VISIBLE[data[at + 2 : to]]
        texts = offsets[np.searchsorted(offsets, at, "right") : np.searchsorted(offsets, to, "right")] - at
        starts[texts - 1] = False  # a space at the end of a text has no character after it
        starts[texts] = True
        places = at + np.flatnonzero(starts)
        if not len(places):  # one long piece: look further
            size *= 2
            continue
        yield np.concatenate([[at], places])
        at, size = int(places[-1]), WINDOW


def _take(values: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The runs of ``values`` with these starts and lengths, one after the other."""
    before = np.cumsum(lengths) - lengths
    return values[np.arange(lengths.sum()) + np.repeat(starts - before, lengths)]


def token_ids(texts: pa.Array, known: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """All ids of the texts, one after the other, and where each text's ids begin (and the end)."""
    offsets = _offsets(texts)
    if offsets[-1] == offsets[0]:
        return np.zeros(0, np.uint32), np.zeros(len(offsets), np.int64)
    buffer = texts.buffers()[2]
    data = np.frombuffer(buffer, np.uint8)
    found, places, counts = [], [], []
    for edges in _cuts(data, offsets):
        a, b = int(edges[0]), int(edges[-1])
        pieces = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(edges) - 1, [None, pa.py_buffer(edges - a), buffer.slice(a, b - a)]).dictionary_encode()
        distinct = pieces.dictionary
        ends = _offsets(distinct)[1:]
        joined = np.frombuffer(distinct.buffers()[2], np.uint8)[: ends[-1]]
        begins = np.concatenate([[0], ends[:-1]])
        # pieces that don't begin with a space and a visible character could merge with the one before
        apart = np.flatnonzero((joined[begins] != 0x20) | (ends - begins < 2) | ~_VISIBLE[joined[np.minimum(begins + 1, ends[-1] - 1)]])
        runs = np.unique(np.concatenate([[0], apart, apart + 1, [len(ends)]]))
        ids = np.concatenate([known.ids(joined[begins[i] : ends[j - 1]].tobytes().decode()) for i, j in zip(runs[:-1], runs[1:])])
        closes = np.searchsorted(np.cumsum(known.sizes[ids]), ends) + 1
        starts = np.concatenate([[0], closes[:-1]])
        which = pieces.indices.to_numpy()
        lengths = (closes - starts)[which]
        found.append(_take(ids, starts[which], lengths))
        places.append(edges[:-1])
        counts.append(lengths)
    places, ends = np.concatenate(places), np.concatenate([[0], np.cumsum(np.concatenate(counts))])
    return np.concatenate(found), ends[np.searchsorted(places, offsets)]
