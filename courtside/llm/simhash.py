"""SimHash near-duplicates: 64-bit fingerprints compared in bit-sliced blocks.

Documents whose fingerprints differ in at most ``radius`` bits are linked. Fingerprints are
cut into 8 bytes; two that differ in 2 bits agree in 6 bytes at least, so each fingerprint is
filed under every choice of 6 bytes. A file holds distinct fingerprints that differ in 16 bits
only: 65,536 at most, whatever the corpus repeats. Within a file, 64 fingerprints at a time
are stored as bit planes, and their distances to another one grow together in carry-save
counters, plane by plane; a block is abandoned once all its distances exceed the radius.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from courtside.llm.components import connected_components
from courtside.llm.tables import bound_batches, stored

SHINGLE = 3
RADIUS = 2
SEED = 42
_LANES = 64
_BLOCKS_AT_ONCE = 4096


def fingerprint(text: str | None, shingle: int = SHINGLE) -> int:
    """A bit is set if it is set in over half the XXH64 hashes of the text's word shingles.

    Words stand between ASCII white space, A-Z count as a-z; repeated shingles count again. A
    text of fewer words is one shingle; one without words has fingerprint 0.
    """
    words = text.encode().lower().split() if text else []
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1]).tolist()
    ends = ends.tolist()[min(shingle, len(words)) - 1 :]
    counts, at = np.zeros(64, np.int64), 0
    while at < len(ends):  # in runs, so that a very long text needs little memory
        hashes = np.array([xxh64_intdigest(joined[a:b], SEED) for a, b in zip(starts[at : at + 65536], ends[at : at + 65536])], np.uint64)
        counts += np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(-1, 64).sum(0, dtype=np.int64)
        at += 65536
    return int(np.packbits(2 * counts > len(ends), bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, shingle: int = SHINGLE) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (as a signed long) of every row."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.fromiter((fingerprint(text.as_py(), shingle) for text in batch.column("text")), np.uint64, batch.num_rows)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(prints.view(np.int64))], ["doc_id", "fingerprint"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, fingerprint bigint")


def planes(prints: np.ndarray, file: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bit planes of fingerprints sorted by file: ``(blocks, 64)`` words, each file in blocks of its own.

    Also the blocks' first fingerprints and sizes.
    """
    heads = np.flatnonzero(np.diff(file, prepend=file[0] - 1))
    sizes = np.diff(heads, append=len(file))
    n_blocks = -(-sizes // _LANES)
    within = np.arange(n_blocks.sum()) - np.repeat(np.cumsum(n_blocks) - n_blocks, n_blocks)
    first = np.repeat(heads, n_blocks) + within * _LANES
    size = np.minimum(_LANES, np.repeat(heads + sizes, n_blocks) - first)
    out = np.zeros((len(first), 64), np.uint64)
    for at in range(0, len(first), _BLOCKS_AT_ONCE):
        some, many = first[at : at + _BLOCKS_AT_ONCE], size[at : at + _BLOCKS_AT_ONCE]
        lanes = np.zeros((len(some), _LANES), np.uint64)
        used = np.arange(_LANES) < many[:, None]
        lanes[used] = prints[(some[:, None] + np.arange(_LANES))[used]]
        bits = np.unpackbits(lanes.view(np.uint8).reshape(len(some), _LANES, 8), axis=2, bitorder="little")
        out[at : at + len(some)] = np.packbits(bits.transpose(0, 2, 1), axis=2, bitorder="little").reshape(len(some), 64, 8).copy().view(np.uint64)[:, :, 0]
    return out, first, size


def within_radius(prints: np.ndarray, query: np.ndarray, block: np.ndarray, planes: np.ndarray, used: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Compare fingerprint ``query[i]`` with block ``block[i]`` for all i at once.

    Returns the comparisons with a lane within the radius, and a word with these lanes. The
    counters hold a distance in binary, one word for each digit; a lane beyond the radius is
    struck from ``near`` and a comparison without lanes is abandoned.
    """
    digits = radius.bit_length() + 1
    at, near = np.arange(len(query)), used[block]
    counters = [np.zeros(len(query), np.uint64) for _ in range(digits)]
    for bit in range(64):
        flip = np.uint64(0) - ((prints[query[at]] >> np.uint64(bit)) & np.uint64(1))
        carry = planes[block[at], bit] ^ flip
        for k in range(digits):
            counters[k], carry = counters[k] ^ carry, counters[k] & carry
        equal, above = ~np.uint64(0) * np.ones(len(at), np.uint64), np.zeros(len(at), np.uint64)
        for k in reversed(range(digits)):
            if radius >> k & 1:
                equal &= counters[k]
            else:
                above |= equal & counters[k]
                equal &= ~counters[k]
        near &= ~above
        if bit % 4 == 3:
            left = near != 0
            at, near, counters = at[left], near[left], [c[left] for c in counters]
    return at, near


def link_files(prints: np.ndarray, file: np.ndarray, radius: int = RADIUS) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect what is connected within the radius in each file, at most one per fingerprint.

    ``prints`` are sorted by ``file``. Returns places in ``prints``.
    """
    if not len(prints):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    sliced, first, size = planes(prints, file)
    used = np.where(size == _LANES, ~np.uint64(0), (np.uint64(1) << (size % _LANES).astype(np.uint64)) - np.uint64(1))
    lowest = np.searchsorted(file[first], file, side="left")
    n_blocks = np.searchsorted(file[first], file, side="right") - lowest
    label = np.arange(len(prints))
    ends = np.cumsum(n_blocks)
    pairs = []
    at = 0
    while at < len(prints):
        to = max(at + 1, int(np.searchsorted(ends, (ends[at - 1] if at else 0) + (1 << 17), side="right")))
        query = np.repeat(np.arange(at, to), n_blocks[at:to])
        block = lowest[query] + np.arange(len(query)) - np.repeat(ends[at:to] - n_blocks[at:to] - (ends[at - 1] if at else 0), n_blocks[at:to])
        hit, near = within_radius(prints, query, block, sliced, used, radius)
        lanes = np.unpackbits(near.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        row, lane = np.nonzero(lanes)
        a, b = query[hit[row]], first[block[hit[row]]] + lane
        pairs.append((a[a > b], b[a > b]))
        at = to
    a, b = (np.concatenate(x) for x in zip(*pairs))
    while True:
        low = label.copy()
        np.minimum.at(low, a, label[b])
        np.minimum.at(low, b, label[a])
        low = low[low]
        if (low == label).all():
            break
        label = low
    linked = np.flatnonzero(label != np.arange(len(label)))
    return linked, label[linked]


def near_links(prints: DataFrame, radius: int = RADIUS) -> DataFrame:
    """Links (a, b) between the ``doc_id`` of distinct ``fingerprint`` values within the radius."""
    free = radius  # bytes that may differ
    masks = [sum(0xFF << 8 * k for k in range(8) if k not in gone) for gone in combinations(range(8), free)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    filed = prints.select(
        "doc_id", "fingerprint",
        F.posexplode(F.array(*[F.col("fingerprint").bitwiseAND(F.lit(m).cast("long")) for m in signed])).alias("choice", "shared"),
    )
    filed = filed.groupBy("choice", "shared").agg(F.collect_list(F.struct("doc_id", "fingerprint")).alias("members")).where(F.size("members") > 1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            members = batch.column("members")
            sizes = np.diff(members.offsets.to_numpy())
            flat = members.flatten()
            ids, values = flat.field("doc_id"), flat.field("fingerprint").to_numpy(zero_copy_only=False).view(np.uint64)
            a, b = link_files(values, np.repeat(np.arange(len(sizes)), sizes), radius)
            yield pa.RecordBatch.from_arrays([ids.take(pa.array(a)), ids.take(pa.array(b))], ["a", "b"])

    kind = prints.schema["doc_id"].dataType.simpleString()
    return filed.select("members").mapInArrow(run, f"a {kind}, b {kind}")


def near_duplicates(docs: DataFrame, shingle: int = SHINGLE, radius: int = RADIUS) -> DataFrame:
    """``doc_id``, ``fingerprint`` (signed long) and ``component_id`` of every row.

    ``component_id`` is the smallest id that a chain of links reaches, the row's own included.
    Texts without words all have fingerprint 0 and are linked like any others; repeated rows
    get equal answers. Rows without an id get a component only from rows that have one.
    """
    bound_batches(docs.sparkSession)
    prints = stored(fingerprints(docs, shingle), "fingerprints")
    distinct = stored(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("doc_id")), "distinct-fingerprints")
    parts = connected_components(near_links(distinct.where("doc_id is not null"), radius))
    lowest = distinct.join(parts, distinct["doc_id"] == parts["node"], "left").select("fingerprint", F.coalesce("component", "doc_id").alias("component_id"))
    return prints.join(lowest, "fingerprint").select("doc_id", "fingerprint", "component_id")


def keep_one_of_each(docs: DataFrame, shingle: int = SHINGLE, radius: int = RADIUS) -> DataFrame:
    """The document with the smallest id of every group of near-duplicates, with all its columns.

    Of repeated rows (the same id and fingerprint) one stays. Rows without an id all stay.
    """
    # by id alone: a fingerprint that many documents share would put them all into one task
    found = near_duplicates(docs, shingle, radius).where("doc_id is not null").groupBy("doc_id").agg(
        F.bool_or(F.col("doc_id") != F.col("component_id")).alias("is_surplus"), F.count("*").alias("n_rows"),
    )
    found = stored(found.where("is_surplus or n_rows > 1"), "near-copies")
    surplus = found.where("is_surplus").select(F.col("doc_id").alias("_surplus"))
    kept = docs.join(surplus, docs["doc_id"] == surplus["_surplus"], "left_anti")
    repeated = found.where("not is_surplus").select(F.col("doc_id").alias("_repeated"))
    if repeated.isEmpty():
        return kept

    @F.pandas_udf("long")
    def printed(texts: pd.Series) -> pd.Series:
        return pd.Series(np.fromiter((fingerprint(text, shingle) for text in texts), np.uint64, len(texts)).view(np.int64))

    is_repeated = kept["doc_id"] == repeated["_repeated"]
    one_each = kept.join(repeated, is_repeated, "left_semi").withColumn("_fingerprint", printed("text")).dropDuplicates(["doc_id", "_fingerprint"])
    return kept.join(repeated, is_repeated, "left_anti").union(one_each.drop("_fingerprint"))
