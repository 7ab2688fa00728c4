"""Benchmark decontamination by winnowing.

Of every run of consecutive k-gram hashes, only the smallest is kept as a fingerprint
(Schleimer, Wilkerson and Aiken, 2003). Two texts that share ``window`` words share such a
run, and so a fingerprint: none of these spans is missed, though most k-grams are never
looked up. A fingerprint that a document shares with the benchmark is extended to the windows
around it, and these are joined with the benchmark's windows by their wording.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtside.llm import sieve
from courtside.llm.tables import bound_batches, stored
from courtside.llm.words import Words, ngrams, row_ids, slices

WINDOW = 10
GRAM = 5


def fingerprints(words: Words, hashes: np.ndarray, window: int, gram: int) -> np.ndarray:
    """Places of the k-grams that winnowing keeps: the last smallest of each run in one text."""
    span = window - gram + 1
    if len(hashes) < window:
        return np.zeros(0, np.int64)
    runs = np.lib.stride_tricks.sliding_window_view(ngrams(hashes, gram), span)
    inside = words.left[: len(runs)] >= window
    last = span - 1 - runs[:, ::-1].argmin(axis=1)
    return np.unique((np.arange(len(runs)) + last)[inside])


def benchmark_windows(benchmark: DataFrame, window: int = WINDOW, gram: int = GRAM) -> DataFrame:
    """One row per item with words: ``item_id``, ``n`` (words in a window), ``windows``, ``prints``.

    An item shorter than a window is one window, found by the hash of all its words.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            words = Words(batch.column("text"))
            hashes = words.hashes()
            chosen = fingerprints(words, hashes, window, gram)
            grams = ngrams(hashes, gram)
            rows = []
            for item, first, end in zip(batch.column("item_id").to_pylist(), words.first, words.first[1:]):
                n = min(window, end - first)
                if n:
                    own = grams[chosen[(chosen >= first) & (chosen < end)]] if n == window else ngrams(hashes[first:end], n)
                    rows.append((item, int(n), sorted({words.wording(s, n) for s in range(first, end - n + 1)}), own.view(np.int64).tolist()))
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows) if rows else [()] * 4, (pa.string(), pa.int32(), pa.list_(pa.string()), pa.list_(pa.int64())))], ["item_id", "n", "windows", "prints"])

    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), F.coalesce("text", F.lit("")).alias("text"))
    return items.mapInArrow(run, "item_id string, n int, windows array<string>, prints array<bigint>")


def find_windows(docs: DataFrame, prints: np.ndarray, lengths: list[int], window: int = WINDOW, gram: int = GRAM) -> DataFrame:
    """``row`` (a number of its own), ``doc_id``, ``n_words`` and the windows around shared fingerprints.

    ``prints`` is the filter of the benchmark's fingerprints, ``lengths`` the sizes of items
    shorter than a window; those are looked up at every word.
    """
    bits = docs.sparkSession.sparkContext.broadcast(prints)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = row_ids()
        for batch in slices(batches, "text"):
            words = Words(batch.column("text"))
            hashes, left = words.hashes(), words.left
            chosen = fingerprints(words, hashes, window, gram)
            hits = chosen[sieve.passes(bits.value, ngrams(hashes, gram)[chosen])]
            around = np.unique((hits[:, None] - np.arange(window - gram + 1)).ravel())
            around = around[around >= 0]
            found = [(around[left[around] >= window], window)]
            for n in lengths:
                places = np.flatnonzero(left[: max(0, len(hashes) - n + 1)] >= n)
                found.append((places[sieve.passes(bits.value, ngrams(hashes, n)[places])], n))
            starts = np.concatenate([s for s, _ in found])
            sizes = np.concatenate([np.full(len(s), n) for s, n in found])
            order = np.argsort(starts, kind="stable")
            starts, sizes = starts[order], sizes[order]
            windows = pa.StructArray.from_arrays(
                [pa.array(starts - words.first[words.text[starts]]), pa.array(sizes, pa.int32()), pa.array([words.wording(s, n) for s, n in zip(starts, sizes)], pa.string())],
                ["start", "n", "window"],
            )
            bounds = pa.array(np.searchsorted(starts, words.first), pa.int32())
            yield pa.RecordBatch.from_arrays(
                [pa.array([next(rows) for _ in range(batch.num_rows)], pa.int64()), batch.column("doc_id"), pa.array(words.counts, pa.int64()), pa.ListArray.from_arrays(bounds, windows)],
                ["row", "doc_id", "n_words", "windows"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    return texts.mapInArrow(run, f"row bigint, doc_id {kind}, n_words bigint, windows array<struct<start:bigint,n:int,window:string>>")


def find_contamination(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, gram: int = GRAM) -> DataFrame:
    """Per document: ``doc_id``, ``n_words``, ``n_hit`` and ``items``.

    ``n_hit`` counts the words inside any ``window`` consecutive words of a benchmark item
    (all its words, if it has fewer), ``items`` lists the items with such windows as sorted
    strings. Words are runs of letters, digits and characters beyond ASCII; A-Z equal a-z.
    Null and empty texts have no words and no hits, items without words match nothing, and
    each repeated row gets its own answer.
    """
    bound_batches(docs.sparkSession)
    items = stored(benchmark_windows(benchmark, window, gram), "benchmark-windows")
    lengths = [n for (n,) in items.where(F.col("n") < window).select("n").distinct().collect()]
    prints = sieve.build(items.select(F.explode("prints").alias("print")), "print")
    scanned = stored(find_windows(docs, prints, lengths, window, gram), "document-windows")

    known = stored(items.select("item_id", F.explode("windows").alias("window")), "item-windows")
    hits = scanned.select("row", F.inline("windows")).join(known, "window")
    end = F.col("start") + F.col("n")
    per_row = hits.groupBy("row").agg(F.sort_array(F.collect_set(F.struct("start", end.alias("end")))).alias("spans"), F.sort_array(F.collect_set("item_id")).alias("items"))
    zero = F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("end"))
    covered = F.aggregate(
        "spans", zero,
        lambda a, s: F.struct((a["n"] + F.greatest(s["end"] - F.greatest(s["start"], a["end"]), F.lit(0))).alias("n"), F.greatest(s["end"], a["end"]).alias("end")),
    )["n"]
    return scanned.select("row", "doc_id", "n_words").join(per_row.select("row", covered.alias("n_hit"), "items"), "row", "left").select(
        "doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"), F.coalesce("items", F.array().cast("array<string>")).alias("items"),
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """The documents without any benchmark window, with all their columns.

    Rows that repeat a ``doc_id`` go together if one of them is contaminated.
    """
    found = find_contamination(docs, benchmark, window).where("n_hit > 0").select(F.col("doc_id").alias("_hit"))
    found = stored(found.distinct(), "contaminated")
    return docs.join(found, docs["doc_id"].eqNullSafe(found["_hit"]), "left_anti")
