"""Merkle proofs against a plain recursive version, with a level limit that splits the climb."""

import hashlib
import zlib

import pytest
from pyspark.sql import functions as F

from courtside.llm import manifest, queries

FIELDS = ["doc_id", "source", "lang", "n_chars", "text"]
FORM = "doc_id long, text string, lang string, source string, n_chars long, place long, node string"


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row, text):
    values = (row["doc_id"], row["source"], row["lang"], row["n_chars"], text)
    return digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])


def grow(digests):
    """The last digest, and for each of ``digests`` its siblings level by level as (before, after)."""
    nodes, siblings = [(d, [i]) for i, d in enumerate(digests)], [[] for _ in digests]
    while len(nodes) > 1:
        up = []
        for at in range(0, len(nodes), 8):
            run = nodes[at : at + 8]
            for k, (_, below) in enumerate(run):
                for i in below:
                    siblings[i].append(([d for d, _ in run[:k]], [d for d, _ in run[k + 1 :]]))
            up.append((digest(*[d for d, _ in run]), [i for _, below in run for i in below]))
        nodes = up
    return nodes[0][0], siblings


def proofs(rows):
    groups = {}
    for row in sorted(rows, key=lambda r: (r["lang"] is not None, (r["lang"] or "").encode(), r["doc_id"])):
        groups.setdefault(row["lang"], []).append(row)
    trees = [(own, *grow([leaf(r, r["text"]) for r in own])) for own in groups.values()]
    root, above = grow([subroot for _, subroot, _ in trees])
    out = []
    for (own, subroot, within), top in zip(trees, above):
        for row, path in zip(own, within):
            text = row["text"]
            if text is not None and zlib.crc32(str(row["doc_id"]).encode()) % 3 == 0:
                text = "".join(c.lower() if c.isascii() else c for c in text)
            folded = leaf(row, text)
            for before, after in path + top:
                folded = digest(*before, folded, *after)
            proof = digest(*[d for before, after in path + top for d in before + after])
            out.append((row["doc_id"], leaf(row, row["text"]), subroot, root, proof, folded, folded == root))
    return sorted(out)


def made_up(n):
    langs = [None, "", "de", "é", "Z"] + ["en"] * 9
    texts = [None, "", "Plain Text", "lower only", "ÄÖ É", "Xy" * 400]
    return [(i, texts[i % 6], langs[i % 14], None if i % 5 == 0 else f"s{i % 3}", i % 7 or None, -1, "extra") for i in range(n)]


@pytest.mark.parametrize("count,crown", [(0, 1 << 16), (1, 1 << 16), (9, 1 << 16), (150, 1 << 16), (150, 12)])
def test_proofs_equal_plain_version(spark, tmp_path, monkeypatch, count, crown):
    monkeypatch.setattr(manifest, "CROWN_NODES", crown)
    rows = spark.createDataFrame(made_up(count), FORM)
    rows.repartition(3).write.parquet(str(tmp_path / "documents.parquet"))
    got = queries.manifest_proofs(spark, str(tmp_path))
    assert got.columns == ["doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified"]
    assert sorted(map(tuple, got.collect())) == (proofs([r.asDict() for r in rows.collect()]) if count else [])


def test_repeated_records_keep_their_own_leaves(spark):
    rows = spark.createDataFrame(made_up(20) + made_up(20), FORM)
    got = manifest.prove(rows, FIELDS, manifest.record_digest(FIELDS))
    assert got.count() == 40 and got.where("verified").count() == 40
    assert got.select("leaf").distinct().count() == 20 and got.select("root").distinct().count() == 1


def test_lengths_keep_neighbouring_values_apart(spark):
    rows = spark.createDataFrame([("ab", "c"), ("a", "bc"), ("-", None), (None, "-")], "a string, b string")
    assert rows.select(manifest.record_digest(["a", F.col("b")])).distinct().count() == 4
