"""Personal data: pattern matches, and the terms that give them away.

Direct identifiers are found by their form. Other words can reveal them too: if a rare name
stands only in documents that hold a certain e-mail address, removing the address alone
protects nobody. Following the information-theoretic view of Sanchez and Batet, a term t
reveals an entity e as far as their pointwise mutual information reaches the information
content of e, both estimated from how many documents of the corpus hold them:

    disclosure(t, e) = log(p(t, e) / (p(t) p(e))) / -log(p(e))        1: t never occurs without e

Terms above one threshold are generalised, above a higher one removed. Words inside identifiers
count like all others, so a name is tied to the addresses that contain it. An estimate must also be
sure: the lower confidence bound of p(e | t) has to lie above p(e), and a term seen beside an entity
in one document only counts if it is written like a name there.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtside.llm import sieve
from courtside.llm.tables import bound_batches, stored
from courtside.llm.words import LETTERS, Words, mix, row_ids, slices

KINDS = ("email", "ip", "card", "phone", "term")
GENERALISE = 0.8
REMOVE = 0.95
HELD_TERMS = 1 << 18  # terms that a task counts in memory before it passes them on
COMMON_SHARE = 0.001  # terms in a larger share of all documents are few: at most 1,000 times those of a mean document
KNOWN_TERMS = 1 << 20  # up to this many of them are sent to every task
SURENESS = 1.645  # standard errors below the estimate: a one-sided bound of 95%

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_DIGIT = re.compile("[0-9]")
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_TERM = re.compile("[A-Za-z\x80-\U0010ffff]+")


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """From each @, the address's local part is read backwards and its domain forwards."""
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            done = domain.end()
            yield start, done
        at = text.find("@", max(at + 1, done))


def _luhn(digits: str) -> bool:
    doubled = [int(d) * (1 + k % 2) for k, d in enumerate(reversed(digits))]
    return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0


def direct_identifiers(text: str | None) -> list[tuple[str, int, int]]:
    """(kind, start, end) of e-mail and IP addresses, payment card and phone numbers, in code points.

    For each kind from left to right, without overlap; ordered by kind, then start. A match
    of the right form with wrong contents (an address part over 255, a card number of the
    wrong length or check digit, a phone number of the wrong length) is passed over whole.
    """
    if not text:
        return []
    found = [("email", a, b) for a, b in _emails(text)]
    if _DIGIT.search(text):
        found += [("ip", *m.span()) for m in _IP.finditer(text) if all(len(p.lstrip("0")) <= 3 and int(p) <= 255 for p in m[0].split("."))]
        for m in _CARD.finditer(text):
            digits = m[0].replace(" ", "").replace("-", "")
            if 13 <= len(digits) <= 19 and _luhn(digits):
                found.append(("card", *m.span()))
        found += [("phone", *m.span()) for m in _PHONE.finditer(text) if 9 <= sum(c.isdigit() for c in m[0]) <= 15]
    return found


def _entity(kind: str, value: str) -> str:
    """The same for every way to write the value."""
    return f"{kind}:{re.sub('[^0-9]', '', value) if kind in ('card', 'phone') else value.lower()}"


def _terms(text: str, taken: list[tuple[str, int, int]]) -> dict[str, tuple[list[int], bool]]:
    """Each term of the text, in lower case: where it stands outside all identifiers, and whether it is written like a name there.

    Names have a capital or, as in Chinese, letters without case.
    """
    spans, at = sorted((a, b) for _, a, b in taken), 0
    out: dict[str, tuple[list[int], bool]] = {}
    for m in _TERM.finditer(text):
        start, end = m.span()
        while at < len(spans) and spans[at][1] <= start:
            at += 1
        term = m[0].encode().lower().decode()
        starts, named = out.get(term, ([], True))
        if at == len(spans) or spans[at][0] >= end:
            starts.append(start)
            named = named and not m[0][0].islower()
        out[term] = starts, named
    return out


def _scan(docs: DataFrame) -> DataFrame:
    """``row``, ``doc_id``, ``text_hash``, ``found`` (direct identifiers), their ``entities``, and all ``terms`` of texts with any."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = row_ids()
        for batch in slices(batches, "text"):
            found, entities, terms = [], [], []
            for text in batch.column("text").to_pylist():
                spans = direct_identifiers(text)
                found.append([{"kind": k, "start": a, "end": b} for k, a, b in spans])
                entities.append(sorted({_entity(k, text[a:b]) for k, a, b in spans}))
                terms.append([{"term": t, "starts": at, "named": named} for t, (at, named) in _terms(text, spans).items()] if spans else [])
            yield pa.RecordBatch.from_arrays([
                pa.array([next(rows) for _ in found], pa.int64()), batch.column("doc_id"), batch.column("text_hash"),
                pa.array(found, pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))),
                pa.array(entities, pa.list_(pa.string())),
                pa.array(terms, pa.list_(pa.struct([("term", pa.string()), ("starts", pa.list_(pa.int64())), ("named", pa.bool_())]))),
            ], ["row", "doc_id", "text_hash", "found", "entities", "terms"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash")).mapInArrow(
        run, f"row bigint, doc_id {kind}, text_hash bigint, found array<struct<kind:string,start:bigint,end:bigint>>, entities array<string>, terms array<struct<term:string,starts:array<bigint>,named:boolean>>",
    )


def _document_counts(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """``term`` and ``with_term``: in how many documents of the whole corpus each of the terms stands.

    Each task adds up its own documents first. A few other terms may be among the rows.
    """
    def hash_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = Words(batch.column("term"), LETTERS)
            yield pa.RecordBatch.from_arrays([pa.array(words.hashes().view(np.int64))], ["hash"])

    bits = docs.sparkSession.sparkContext.broadcast(sieve.build(terms.mapInArrow(hash_terms, "hash bigint"), "hash"))

    def told(totals: Counter[str]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(totals.keys(), pa.string()), pa.array(totals.values(), pa.int64())], ["term", "n"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: Counter[str] = Counter()
        for batch in slices(batches, "text"):
            words = Words(batch.column("text"), LETTERS)
            hashes = words.hashes()
            places = np.flatnonzero(sieve.passes(bits.value, hashes))
            once = places[np.unique(mix(hashes[places]) + words.text[places].astype(np.uint64), return_index=True)[1]]
            _, first, counts = np.unique(hashes[once], return_index=True, return_counts=True)
            for place, n in zip(once[first].tolist(), counts.tolist()):
                totals[words.wording(place, 1)] += n
            if len(totals) > HELD_TERMS:
                yield told(totals)
                totals = Counter()
        yield told(totals)

    counted = docs.select(F.coalesce("text", F.lit("")).alias("text")).mapInArrow(run, "term string, n bigint")
    return counted.groupBy("term").agg(F.sum("n").alias("with_term"))


def _candidates(scanned: DataFrame, with_term: DataFrame, total: int, generalise: float) -> DataFrame:
    """``row``, ``term``, ``starts``, ``named``, ``holders`` and ``with_entity``: the terms that may disclose an entity of their document.

    Entities that stand in the same documents are disclosed alike, so they count as one, named
    by these documents (``holders``): a long list of addresses costs no more than a single one.
    A term in more than N (with_entity / N)^generalise of N documents cannot reach the threshold.
    """
    own = scanned.select("row", F.explode("entities").alias("entity"))
    held = own.groupBy("entity").agg(
        F.count("*").alias("with_entity"), F.bit_xor(F.xxhash64("row")).alias("_a"), F.bit_xor(F.xxhash64("row", F.lit(1))).alias("_b"),
    )
    held = stored(held.select("entity", "with_entity", F.concat_ws(":", "with_entity", "_a", "_b").alias("holders")), "entity-holders")
    groups = own.join(held, "entity").groupBy("row").agg(F.collect_set(F.struct("holders", "with_entity")).alias("groups"))
    common = stored(with_term.where(F.col("with_term") > COMMON_SHARE * total), "common-terms")
    if common.count() <= KNOWN_TERMS:
        common = F.broadcast(common)
    in_reach = lambda g: F.coalesce("with_term", F.lit(0)) <= 1.000001 * total * F.pow(g["with_entity"] / F.lit(float(total)), F.lit(generalise))
    return (
        scanned.select("row", "terms").join(groups, "row").select("row", "groups", F.inline("terms"))
        .join(common, "term", "left")
        .select("row", "term", "starts", "named", F.inline(F.filter("groups", in_reach)))
    )


def _surely(part: Column, whole: Column) -> Column:
    """Lower confidence bound (Wilson) of a share of which ``part`` in ``whole`` cases were seen."""
    share, z2 = part / whole, SURENESS**2
    return (share + z2 / (2 * whole) - SURENESS * F.sqrt((share * (1 - share) + z2 / (4 * whole)) / whole)) / (1 + z2 / whole)


def find_disclosures(docs: DataFrame, min_documents: int = 2, generalise: float = GENERALISE, remove: float = REMOVE) -> DataFrame:
    """Per row: ``doc_id``, ``text_hash`` and ``spans``, an array of (kind, start, end, action).

    Direct identifiers come first, by kind, with the action "mask". Spans of kind "term" are
    words that disclose an identifier of the same document by ``generalise`` or more
    ("generalise") or ``remove`` or more ("remove"), wherever they stand in it. Counts cover
    every document, each as a whole; words found together with an identifier in fewer than
    ``min_documents`` are passed over, unless written like names. Texts without personal data have no spans; nor have null and empty texts. A
    repeated row counts as a document of its own.
    """
    bound_batches(docs.sparkSession)
    scanned = stored(_scan(docs), "identifiers")
    total = scanned.count()
    with_term = stored(_document_counts(docs, scanned.select(F.explode("terms.term").alias("term")).distinct()), "term-counts")
    candidates = stored(_candidates(scanned, with_term, total, generalise), "entity-terms")
    content = F.log(F.lit(float(max(total, 1))) / F.col("with_entity"))
    shared = F.log(F.col("together") * F.lit(float(total)) / (F.col("with_term") * F.col("with_entity")))
    revealing = (
        candidates.groupBy("holders", "with_entity", "term").agg(F.count("*").alias("together"), F.bool_and("named").alias("named"))
        .where((F.col("together") >= min_documents) | F.col("named"))
        .join(with_term, "term").where(_surely(F.col("together"), F.col("with_term")) > F.col("with_entity") / F.lit(float(max(total, 1))))
        .withColumn("disclosure", F.when(content > 0, shared / content).otherwise(0.0))
        .where(F.col("disclosure") >= generalise)
        .select("holders", "term", F.when(F.col("disclosure") >= remove, "remove").otherwise("generalise").alias("action"))
    )
    terms = (
        candidates.join(stored(revealing, "revealing-terms"), ["holders", "term"])
        .select("row", F.explode("starts").alias("start"), F.char_length("term").alias("length"), "action")
        .groupBy("row", "start", (F.col("start") + F.col("length")).alias("end")).agg(F.max("action").alias("action"))
        .groupBy("row").agg(F.sort_array(F.collect_list(F.struct("start", "end", "action"))).alias("terms"))
    )
    as_span = lambda s, kind, action: F.struct(kind.alias("kind"), s["start"].alias("start"), s["end"].alias("end"), action.alias("action"))
    direct = F.transform("found", lambda s: as_span(s, s["kind"], F.lit("mask")))
    indirect = F.transform("terms", lambda s: as_span(s, F.lit("term"), s["action"]))
    return scanned.select("row", "doc_id", "text_hash", "found").join(terms, "row", "left").select("doc_id", "text_hash", F.when(F.col("terms").isNull(), direct).otherwise(F.concat(direct, indirect)).alias("spans"))


def sanitise(docs: DataFrame, disclosures: DataFrame, spans: str | None = None) -> DataFrame:
    """The documents with each span replaced: identifiers by their kind, revealing terms by
    what they are in general (<name> if capitalised, else <word>) or by nothing.

    ``disclosures`` comes from :func:`find_disclosures` for the same documents. Repeated rows stay, each
    redacted alike. With ``spans``, a column of that name holds what was replaced; it is empty where nothing was.
    """
    @F.pandas_udf("string")
    def redact(texts: pd.Series, spans: pd.Series) -> pd.Series:
        out = []
        for text, own in zip(texts, spans):
            if text is None or own is None or not len(own):
                out.append(text)
                continue
            parts, at = [], 0
            for s in sorted(own, key=lambda s: (s["start"], -s["end"])):
                if s["start"] >= at:
                    word = text[s["start"] : s["end"]]
                    general = "<name>" if word[:1].isupper() else "<word>"
                    parts += [text[at : s["start"]], {"mask": f"<{s['kind']}>", "generalise": general, "remove": ""}[s["action"]]]
                at = max(at, s["end"])
            out.append("".join([*parts, text[at:]]))
        return pd.Series(out, dtype=object)

    found = disclosures.where(F.size("spans") > 0).groupBy(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash")).agg(F.first("spans").alias("_spans"))
    same = F.col("document.doc_id").eqNullSafe(F.col("_id")) & (F.xxhash64("document.text") == F.col("_hash"))
    joined = docs.select(F.struct("*").alias("document")).join(found, same, "left")
    columns = [redact("document.text", "_spans").alias(c) if c == "text" else F.col("document")[c].alias(c) for c in docs.columns]
    return joined.select(*columns, *([F.coalesce("_spans", F.array()).alias(spans)] if spans else []))
