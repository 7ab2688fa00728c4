"""Token ids against the tokenizer itself, and packed sequences by a full round trip."""

import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from courtside.llm import harmonic, queries, tokens

#: Pieces for invented texts: spaces of all kinds, contractions, other scripts, a special token's name.
PARTS = [" ", " ", "  ", "\n", "\t", "\r\n", "a", "word", "B", "'s", "'", "9", "é", "漢", "　", "\xa0", "\x85", "\x00", ".", "<|endoftext|>", "😀", "́"]


@pytest.fixture(scope="module")
def folder():
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="module")
def tokenizer(folder):
    own = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    own.encode_special_tokens = True
    return lambda text: own.encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("window", [7, 64, tokens.WINDOW])
def test_ids_are_those_of_whole_texts(monkeypatch, folder, tokenizer, window):
    monkeypatch.setattr(tokens, "WINDOW", window)
    with open(os.path.join(folder, "byte_bpe_50k.tiktoken"), "rb") as f:
        known = tokens.vocabulary(f.read())
    rng = random.Random(window)
    for _ in range(80):
        texts = ["".join(rng.choices(PARTS, k=rng.randint(0, 30))) for _ in range(rng.randint(1, 9))]
        ids, first = tokens.token_ids(pa.array(texts), known)
        assert [ids[a:b].tolist() for a, b in zip(first, first[1:])] == [tokenizer(t) for t in texts]


def test_every_token_lies_in_one_piece(spark, tmp_path, tokenizer):
    rng = random.Random(4)
    texts = [None, "", " ", "x", "long " * 9000, "long " * 9000] + ["".join(rng.choices(PARTS, k=rng.randint(0, 4000))) for _ in range(60)]
    rows = [(i, t, 1, 2) for i, t in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, start long, ids long").repartition(2).write.parquet(str(tmp_path / "documents.parquet"))
    got = queries.token_packing(spark, str(tmp_path)).collect()
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for r in got:
        by_doc[r.doc_id].append(r)
        by_sequence[r.sequence_id].append((r.offset, r.length))
    for i, text in enumerate(texts):
        ids, at = np.array([*tokenizer(text), 1], "<u4"), 0
        for r in sorted(by_doc[i], key=lambda r: r.start):
            assert (r.start, r.doc_tokens, r.ids_crc32) == (at, len(ids), zlib.crc32(ids[at : at + r.length].tobytes()))
            at += r.length
        assert at == len(ids)
    padded = total = 0
    for pieces in by_sequence.values():
        at = 0
        for offset, length in sorted(pieces):
            assert offset == at
            at += length
        assert at <= 2048
        padded += 0 if at & (at - 1) == 0 else 2048 - at
        total += at
    assert padded < 0.02 * total


def test_no_documents(spark):
    assert harmonic.pack_tokens(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_cuts_fill_their_class():
    for n in range(1, 3 * 2048):
        lengths = harmonic.cut(n)
        assert sum(lengths) == n and len(lengths) <= n // 2048 + 4
        assert all(2048 - (2048 // k) * k <= max(32, 2048 // k) for k in lengths)
