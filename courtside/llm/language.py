"""Language of every word, and of the whole text, by a linear-chain conditional random field.

A word's evidence is the sum of learned weights of its affixes, its character trigrams and the
word itself; learned transitions say how readily one language follows another. Forward-backward
gives each word a probability for each language, given the words around it, so passages in
another language inside a text keep their own labels; their sum decides on the text.

The field is fitted on short passages of labelled documents, spliced together to code-switched
runs. Its size and the training sample are bounded by parameters.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtside.llm.tables import bound_batches
from courtside.llm.words import LETTERS, Words, mix, slices

FEATURES_LOG2 = 18
RUN_WORDS = 64
PASSAGES = 300
PASSAGE_CHARS = 600
UNDETERMINED = "und"


@dataclass
class Field:
    """``weights``: a row per feature and a column per language; ``transitions``: from row to column."""

    languages: list[str]
    weights: np.ndarray
    transitions: np.ndarray


def word_features(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Feature numbers: the trigrams of all words in a row, where each word's begin, and three per word.

    A word of n bytes has n trigrams, the outer ones with a mark for the word's edge. The other
    three are its first three bytes, its last three, and the whole word.
    """
    sizes = words.ends - words.starts
    first = np.cumsum(sizes) - sizes
    at = np.repeat(words.starts - first, sizes) + np.arange(sizes.sum())
    codes = words.data[at].astype(np.uint64)
    left, right = np.concatenate([[0], codes[:-1]]).astype(np.uint64), np.concatenate([codes[1:], [0]]).astype(np.uint64)
    left[first], right[first + sizes - 1] = 0, 0
    number = lambda h: (mix(h) >> np.uint64(64 - FEATURES_LOG2)).astype(np.int64)
    trigrams = number(left << np.uint64(16) | codes << np.uint64(8) | right)

    def affix(start: np.ndarray, tag: int) -> np.ndarray:
        out = np.full(len(first), tag, np.uint64)
        for k in range(3):
            inside = (start + k < first + sizes) & (start + k >= first)
            out = out << np.uint64(8) | np.where(inside, codes[np.minimum(np.maximum(start + k, 0), max(0, len(codes) - 1))], 0)
        return number(out)

    if not len(first):
        return trigrams, first, np.zeros((3, 0), np.int64)
    return trigrams, first, np.stack([affix(first, 1), affix(first + sizes - 3, 2), number(words.hashes())])


def evidence(features: tuple[np.ndarray, np.ndarray, np.ndarray], weights: np.ndarray) -> np.ndarray:
    """Summed weights of each word's features, for each language."""
    trigrams, first, whole = features
    if not len(first):
        return np.zeros((0, weights.shape[1]))
    return np.add.reduceat(weights[trigrams], first, axis=0) + weights[whole].sum(axis=0)


def marginals(scores: np.ndarray, run: np.ndarray, at: np.ndarray, transitions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward-backward over many runs of words at once.

    ``run`` and ``at`` say which run a word belongs to and its place there. Returns each word's
    probabilities and the expected number of each transition.
    """
    n_runs, longest, n = int(run.max()) + 1, int(at.max()) + 1, scores.shape[1]
    seen, there = np.ones((longest, n_runs, n)), np.zeros((longest, n_runs, 1), bool)
    seen[at, run] = np.exp(scores - scores.max(axis=1, keepdims=True))
    there[at, run] = True
    step = np.exp(transitions)
    ahead, behind = np.empty_like(seen), np.ones_like(seen)
    for t in range(longest):
        now = seen[t] * (ahead[t - 1] @ step) if t else seen[t]
        ahead[t] = now / now.sum(axis=1, keepdims=True)
    for t in range(longest - 2, -1, -1):
        now = (seen[t + 1] * behind[t + 1]) @ step.T
        behind[t] = np.where(there[t + 1], now / now.sum(axis=1, keepdims=True), 1)
    both = ahead * behind
    both /= both.sum(axis=2, keepdims=True)
    pairs = np.zeros((n, n))
    if longest > 1:
        follow = seen[1:] * behind[1:] * there[1:]
        weight = np.einsum("tri,ij,trj->tr", ahead[:-1], step, follow)
        pairs = step * np.einsum("tri,trj->ij", ahead[:-1] / np.where(weight > 0, weight, 1)[:, :, None], follow)
    return both[at, run], pairs


def _runs(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Cut each text's words into runs of ``RUN_WORDS``: each word's run, and its place there."""
    within = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    n_runs = -(-counts // RUN_WORDS)
    return np.repeat(np.cumsum(n_runs) - n_runs, counts) + within // RUN_WORDS, within % RUN_WORDS


def fit_field(passages: list[tuple[str, str]], rounds: int = 40, rate: float = 0.3, penalty: float = 1e-3, seed: int = 7) -> Field:
    """Fit the field to (language, text) passages by gradient steps on its log-likelihood.

    Passages are cut into pieces of 4 to 24 words and shuffled, so that runs switch languages.
    """
    rng = np.random.default_rng(seed)
    languages = sorted({language for language, _ in passages})
    pieces = []
    for language, text in passages:
        own = Words(pa.array([text]), LETTERS)
        cuts = np.cumsum(rng.integers(4, 25, len(own.starts) // 4 + 1))
        for a, b in zip([0, *cuts], cuts):
            if a < len(own.starts):
                pieces.append((languages.index(language), own.wording(a, min(b, len(own.starts)) - a)))
    pieces = [pieces[i] for i in rng.permutation(len(pieces))]
    words = Words(pa.array([text for _, text in pieces], pa.string()), LETTERS)
    if not len(words.starts):
        return Field(languages, np.zeros((1 << FEATURES_LOG2, len(languages)), np.float32), np.zeros((len(languages),) * 2))
    label = np.repeat([k for k, _ in pieces], words.counts).astype(np.int64)
    run, at = _runs(np.array([len(label)]))

    trigrams, first, whole = word_features(words)
    known, numbered = np.unique(np.concatenate([trigrams, whole.ravel()]), return_inverse=True)
    features = (numbered[: len(trigrams)], first, numbered[len(trigrams) :].reshape(whole.shape))
    owner = np.concatenate([np.repeat(np.arange(len(first)), np.diff(first, append=len(trigrams))), np.tile(np.arange(len(first)), 3)])

    n = len(languages)
    truth = np.eye(n)[label]
    same_run = run[1:] == run[:-1]
    steps = np.zeros((n, n))
    np.add.at(steps, (label[:-1][same_run], label[1:][same_run]), 1)
    weights, transitions = np.zeros((len(known), n)), np.zeros((n, n))
    weight_squares, step_squares = np.full_like(weights, 1e-6), np.full_like(transitions, 1e-6)
    for _ in range(rounds):
        probable, expected = marginals(evidence(features, weights), run, at, transitions)
        error = truth - probable
        slope = np.stack([np.bincount(numbered, error[owner, k], len(known)) for k in range(n)], axis=1) - penalty * weights
        step_slope = steps - expected - penalty * transitions
        weight_squares += slope**2
        step_squares += step_slope**2
        weights += rate * slope / np.sqrt(weight_squares)
        transitions += rate * step_slope / np.sqrt(step_squares)
    table = np.zeros((1 << FEATURES_LOG2, n), np.float32)
    table[known] = weights
    return Field(languages, table, transitions)


def training_passages(labelled: DataFrame, per_language: int = PASSAGES, chars: int = PASSAGE_CHARS) -> list[tuple[str, str]]:
    """About ``per_language`` passages of at most ``chars`` characters for each value of ``lang``.

    The rows, and the place of the passage in each, are picked by a hash of the ``doc_id``.
    """
    usable = labelled.where("lang is not null and text is not null")
    counts = usable.groupBy("lang").count().collect()
    if not counts:
        return []
    share = F.create_map(*[F.lit(x) for lang, n in counts for x in (lang, min(1.0, per_language / n))])
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20))
    start = 1 + F.pmod(F.xxhash64("doc_id", F.lit("place")), F.greatest(F.char_length("text") - chars, F.lit(1)))
    picked = usable.where(draw < F.element_at(share, F.col("lang")) * (1 << 20))
    return [(lang, text) for lang, text in picked.select("lang", F.substring("text", start, F.lit(chars))).collect()]


def label_words(text: str, field: Field) -> list[tuple[str, str]]:
    """The words of one text in lower case, each with its most probable language."""
    words = Words(pa.array([text]), LETTERS)
    if not len(words.starts):
        return []
    probable, _ = marginals(evidence(word_features(words), field.weights), *_runs(words.counts), field.transitions)
    return [(words.wording(i, 1), field.languages[k]) for i, k in enumerate(probable.argmax(axis=1))]


def identify(docs: DataFrame, field: Field) -> DataFrame:
    """Per row: ``doc_id``, ``language`` and ``score``, the share of its words in that language.

    Only the text is read. A text that is null or has no letter is ``und`` with score 0; so is
    every text if the field knows no language. Ties go to the language first in the alphabet.
    """
    bound_batches(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(field)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        field = shared.value
        for batch in slices(batches, "text"):
            words = Words(batch.column("text"), LETTERS)
            counts, n = words.counts, len(field.languages)
            sums = np.zeros((batch.num_rows, max(1, n)))
            if n and len(words.starts):
                probable, _ = marginals(evidence(word_features(words), field.weights), *_runs(counts), field.transitions)
                for k in range(n):
                    sums[:, k] = np.bincount(words.text, probable[:, k], batch.num_rows)
            ascii_letter = np.zeros(batch.num_rows, bool)
            ascii_letter[words.text[words.data[words.starts] < 0x80]] = True
            texts = batch.column("text")
            lettered = [bool(a) or (c > 0 and any(map(str.isalpha, texts[i].as_py()))) for i, (a, c) in enumerate(zip(ascii_letter, counts))]
            best = sums.argmax(axis=1)
            known = np.array(lettered, bool) & (n > 0)
            names = [field.languages[k] if ok else UNDETERMINED for k, ok in zip(best, known)]
            scores = np.where(known, sums.max(axis=1) / np.maximum(counts, 1), 0.0)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(names, pa.string()), pa.array(np.clip(scores, 0, 1))], ["doc_id", "language", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, language string, score double")
