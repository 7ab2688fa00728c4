"""Line deduplication: lines that many documents repeat stay in one of them only."""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtside.llm.tables import bound_batches, stored

MIN_CHARS = 20
MIN_DOCUMENTS = 3
_SPACES = b" \t\n\x0b\x0c\r"


def line_keys(text: str, min_chars: int = MIN_CHARS) -> list[bytes | None]:
    """For each line, a 128-bit hash of its key, or None if the key is shorter than ``min_chars``.

    The key is the line without ASCII white space at its ends, with A-Z as a-z.
    """
    keys = [line.strip(_SPACES) for line in text.encode().lower().split(b"\n")]
    return [blake2b(key, digest_size=16).digest() if len(key) >= min_chars and len(key.decode()) >= min_chars else None for key in keys]


def repeated_lines(docs: DataFrame, min_chars: int = MIN_CHARS, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """``doc_id`` and the ``keys`` of the lines it loses to a document with a larger id.

    Counting combines before it shuffles, in two steps of which the first is by line and
    document: a line found in a third of all documents burdens no single task.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = [sorted({k for k in line_keys(text, min_chars) if k}) for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(keys, pa.list_(pa.binary()))], ["doc_id", "keys"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    texts = docs.where(F.col("doc_id").isNotNull() & F.col("text").isNotNull()).select("doc_id", "text")
    lines = stored(texts.mapInArrow(run, f"doc_id {kind}, keys array<binary>"), "line-keys").select("doc_id", F.explode("keys").alias("key"))
    common = (
        lines.groupBy("key")
        .agg(F.count_distinct("doc_id").alias("n"), F.max("doc_id").alias("last"))
        .where(F.col("n") >= min_documents)
        .select("key", "last")
    )
    # stored, so that the join reads both sides from shuffles of its own and can split a line that very many share
    return lines.join(stored(common, "common-lines"), "key").where(F.col("doc_id") < F.col("last")).groupBy("doc_id").agg(F.collect_set("key").alias("keys"))


def dedup_lines(docs: DataFrame, min_chars: int = MIN_CHARS, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """``document`` (the row as a struct), ``kept`` (its new text), ``n_lines`` and ``n_dropped``.

    A line whose key has ``min_chars`` characters and stands in ``min_documents`` documents
    stays only in the document with the largest id that holds it; the other lines keep their
    order. A null text stays null and counts as one empty line. Rows with the same id count
    as one document and lose the same lines; rows without an id lose none.
    """
    @F.pandas_udf("kept string, n_lines bigint, n_dropped bigint")
    def rebuild(text: pd.Series, keys: pd.Series) -> pd.DataFrame:
        rows = []
        for whole, gone in zip(text, keys):
            lines = (whole or "").split("\n")
            if gone is None or not len(gone):
                rows.append((whole, len(lines), 0))
                continue
            gone = {bytes(k) for k in gone}
            left = [line for line, key in zip(lines, line_keys(whole, min_chars)) if key not in gone]
            rows.append(("\n".join(left), len(lines), len(lines) - len(left)))
        return pd.DataFrame(rows, columns=["kept", "n_lines", "n_dropped"])

    bound_batches(docs.sparkSession)
    losing = stored(repeated_lines(docs, min_chars, min_documents), "repeated-lines").withColumnRenamed("doc_id", "_losing")
    whole = docs.select(F.struct("*").alias("document"))
    # merged at every size: the table of losing documents grows with the corpus
    joined = whole.join(losing.hint("merge"), F.col("document.doc_id") == F.col("_losing"), "left")
    return joined.select("document", rebuild("document.text", "keys").alias("new")).select("document", "new.*")


def drop_repeated_lines(docs: DataFrame, min_chars: int = MIN_CHARS, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """The documents with their texts rebuilt, all other columns unchanged."""
    done = dedup_lines(docs, min_chars, min_documents)
    return done.select(*[F.col("kept").alias(c) if c == "text" else F.col("document")[c].alias(c) for c in docs.columns])
