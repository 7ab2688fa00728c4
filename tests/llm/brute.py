"""Plain, slow versions of the text operations, on lists of (doc_id, text)."""

import math
import re
from collections import defaultdict

from xxhash import xxh64_intdigest

SPACED = re.compile(r"[^\x20\x09-\x0D]+")
ALPHANUMERIC = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def ascii_lower(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


def quality_counts(text):
    words = SPACED.findall(text or "")
    windows = defaultdict(list)
    for i in range(len(words) - 2):
        windows[tuple(words[i : i + 3])].append(i)
    repeated = {i + k for places in windows.values() if len(places) > 1 for i in places for k in range(3)}
    lines = [x for x in (text or "").split("\n") if SPACED.search(x)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated)


def contamination(docs, benchmark, window=10):
    out = []
    items = [(str(i), ALPHANUMERIC.findall(ascii_lower(t))) for i, t in benchmark]
    windows = defaultdict(set)
    for item, words in items:
        n = min(window, len(words))
        for i in range(len(words) - n + 1) if n else ():
            windows[tuple(words[i : i + n])].add(item)
    for doc_id, text in docs:
        words = ALPHANUMERIC.findall(ascii_lower(text))
        hit, found = set(), set()
        for n in range(1, window + 1):
            for i in range(len(words) - n + 1):
                if got := windows.get(tuple(words[i : i + n])):
                    hit.update(range(i, i + n))
                    found |= got
        out.append((doc_id, len(words), len(hit), sorted(found)))
    return out


def phrases(text, wanted):
    words = ALPHANUMERIC.findall(ascii_lower(text))
    return len(words), sorted((i, label) for label, phrase in wanted for p in [phrase.split()] for i in range(len(words)) if words[i : i + len(p)] == p)


EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
IP = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")


def luhn(digits):
    total = 0
    for k, d in enumerate(map(int, reversed(digits))):
        total += d if k % 2 == 0 else sum(divmod(2 * d, 10))
    return total % 10 == 0


def identifiers(text):
    text = text or ""
    number = lambda m: re.sub("[^0-9]", "", m[0])
    out = [("email", *m.span()) for m in EMAIL.finditer(text)]
    out += [("ip", *m.span()) for m in IP.finditer(text) if max(map(int, m[0].split("."))) <= 255]
    out += [("card", *m.span()) for m in CARD.finditer(text) if 13 <= len(number(m)) <= 19 and luhn(number(m))]
    return out + [("phone", *m.span()) for m in PHONE.finditer(text) if 9 <= len(number(m)) <= 15]


def deduped_lines(docs, min_chars=20, min_documents=3):
    key = lambda line: ascii_lower(line.strip(" \t\n\x0b\x0c\r"))
    holders = defaultdict(set)
    for doc_id, text in docs:
        for line in (text or "").split("\n"):
            holders[key(line)].add(doc_id)
    gone = lambda doc_id, k: len(k) >= min_chars and len(holders[k]) >= min_documents and doc_id != max(holders[k])
    out = []
    for doc_id, text in docs:
        lines = (text or "").split("\n")
        kept = [x for x in lines if not gone(doc_id, key(x))]
        out.append((doc_id, len(lines), len(lines) - len(kept), "\n".join(kept)))
    return out


def fingerprint(text, shingle=3):
    words = SPACED.findall(ascii_lower(text))
    if not words:
        return 0
    n = min(shingle, len(words))
    hashes = [xxh64_intdigest(" ".join(words[i : i + n]).encode(), 42) for i in range(len(words) - n + 1)]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups(prints, radius=2):
    """Smallest reachable id of each (id, fingerprint)."""
    part = {i: i for i, _ in prints}
    changed = True
    while changed:
        changed = False
        for a, x in prints:
            for b, y in prints:
                if part[b] > part[a] and (x ^ y).bit_count() <= radius:
                    part[b], changed = part[a], True
    return part


def revealing_terms(texts, generalise, remove, min_documents):
    """For each text, the (term, action) pairs that disclose one of its e-mail addresses; every pair of term and address is tried."""
    total = len(texts)
    words = [{ascii_lower(w) for w in re.findall("[A-Za-z\x80-\U0010ffff]+", t)} for t in texts]
    mails = [{t[a:b].lower() for kind, a, b in identifiers(t) if kind == "email"} for t in texts]
    out = [{} for _ in texts]
    for mail in set().union(*mails):
        held = [i for i in range(total) if mail in mails[i]]
        for term in set().union(*(words[i] for i in held)):
            n, k = sum(term in w for w in words), sum(term in words[i] for i in held)
            outside = {i: [m[0] for m in re.finditer("[A-Za-z\x80-\U0010ffff]+", re.sub("[^ ]*@[^ ]*", "", texts[i])) if ascii_lower(m[0]) == term] for i in held}
            named = all(not m[0].islower() for found in outside.values() for m in found)
            share, z = k / n, 1.645
            low = (share + z * z / (2 * n) - z * math.sqrt(share * (1 - share) / n + z * z / (4 * n * n))) / (1 + z * z / n)
            score = math.log(k * total / (n * len(held))) / math.log(total / len(held)) if len(held) < total else 0
            if (k >= min_documents or named) and low > len(held) / total and score >= generalise - 1e-12:
                for i in held:
                    if outside[i]:
                        out[i][term] = max(out[i].get(term, ""), "remove" if score >= remove - 1e-12 else "generalise")
    return [set(o.items()) for o in out]
