"""The text operators against plain versions, on small rows with odd ones among them."""

import os
import random
from collections import Counter

import brute
import numpy as np
import pytest
from pyspark.sql import functions as F

from courtside.llm import contamination, disclosure, licenses, lines, packing, quality, queries, sharding, simhash, urls

#: Invented texts: nulls, empty and very short ones, repeats, other alphabets, junk.
ODD = [
    None, "", " ", "\n", "\n\n a \n\n", "one", "One two", "A b\tc\x0bd\x0ce\rf", "\xa0x\u2003y z", "É é É é É é ß 漢字 漢字 漢字 漢字",
    "a b c a b c a b c", "x" * 5000, "w " * 3000, "the end\nthe end\nThe End\n the end", "#*$%&|<> # * !! ?! ..", "a a a a", "a a a",
]


def made_up_texts(n, seed=3):
    rng = random.Random(seed)
    words = "the of and River stone cloud paper Light under window seven été naïve über 42 x9".split()
    shared = [" ".join(rng.choices(words, k=12)) for _ in range(6)]
    out = []
    for _ in range(n):
        parts = [" ".join(rng.choices(words, k=rng.randint(1, 40))) for _ in range(rng.randint(1, 5))]
        parts[rng.randrange(len(parts))] += rng.choice(["", ".", " " + rng.choice(shared)])
        parts.insert(0, rng.choice(["", *shared, "  " + shared[0].upper() + "\t"]))
        out.append("\n".join(parts))
    return out + rng.sample(out, n // 5), shared


@pytest.fixture(scope="module")
def texts():
    return ODD + made_up_texts(60)[0]


@pytest.fixture(scope="module")
def docs(spark, texts):
    """With extra columns named like those that the operators make."""
    rows = [(i, t, "en", "s", None, -1, None) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_words long, row long, keys string").repartition(3).cache()


@pytest.fixture(scope="module")
def empty(docs):
    return docs.where("doc_id < 0")


def by_id(frame, *columns):
    return {r[0]: tuple(r)[1:] for r in frame.select("doc_id", *columns).collect()}


def test_quality_counts(docs, texts):
    got = by_id(quality.judge(docs), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    assert got == {i: brute.quality_counts(t) for i, t in enumerate(texts)}


def test_quality_rules_name_what_is_broken(spark):
    good = " ".join(f"the {a}{b}er {b}{a}ing" for a in "bdfgk" for b in "aeiou")
    rows = [(1, good), (2, "short text"), (3, good.upper().replace(" ", "!! ")), (4, "Der " * 90), (5, None)]
    got = by_id(quality.judge(spark.createDataFrame(rows, "doc_id long, text string")), "broken", "kept")
    assert got[1] == ([], True) and got[2][1] is False and got[5][1] is False
    assert got[3] == (["shouts_per_word", "stop_word_share"], False) and got[4] == (["repeated_word_share"], False)


def test_contamination_finds_every_shared_window(spark, docs, texts):
    _, shared = made_up_texts(60)
    items = [(i, t) for i, t in enumerate([*shared, shared[0] + " and more words after it", "River stone", "42", "", None, "...", shared[1]])]
    found = contamination.find_contamination(docs, spark.createDataFrame(items, "item_id long, text string"))
    want = {i: (n, hit, own) for i, n, hit, own in brute.contamination(list(enumerate(texts)), items)}
    assert by_id(found, "n_words", "n_hit", "items") == want
    assert any(hit for _, hit, _ in want.values())


def test_benchmark_without_items(docs, spark):
    none = spark.createDataFrame([], "item_id long, text string")
    assert contamination.drop_contaminated(docs, none).count() == docs.count()


def test_license_mentions_and_templates(docs, spark, texts):
    extra = [
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License.",
        "Licensed under the Apache License, Version 2.0; you may not use this big old source file except in compliance with the License.",
        "Licensed under the Apache License, Version 2.0; you may use this file.", "CC BY-NC, under the MIT license under the mit\nLicense", "All rights reserved",
    ]
    rows = list(enumerate([*texts, *extra]))
    found = licenses.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string"))
    got = {r.doc_id: r for r in found.collect()}
    for i, text in rows:
        n, places = brute.phrases(text, licenses.MENTIONS)
        assert (got[i].n_words, sorted((m["start"], m["label"]) for m in got[i].mentions)) == (n, places)
    n = len(texts)
    wordings = [[(w["label"], w["start"]) for w in got[n + k].wordings] for k in range(5)]
    assert wordings == [[("apache-2", 0)], [("apache-2", 0)], [], [], [("all-rights-reserved", 0)]]
    assert got[n].licensed_words == got[n].n_words


def test_template_regions():
    match = lambda template, text: licenses.Automaton(template).match(iter(text.split()))
    assert match("a b c [d [e] f] g", "a b c g h") == 4
    assert match("a b c [d [e] f] g", "a b c d f g") == 6 == match("a b c [d [e] f] g", "a b c d f g x")
    assert match("a b c {2} g", "a b c x y g") == 6 and match("a b c {2} g", "a b c x y z g") == 0
    assert match("a b c {2} g", "a b c g g") == 5 and match("a b c d", "a b c") == 0


MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation
files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge,
publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so,
subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF
MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR
ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH
THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""
ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided
that the above copyright notice and this permission notice appear in all copies.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF
MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY
DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION,
ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE."""
BSD = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following
conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the
   documentation and/or other materials provided with the distribution.
3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from
   this software without specific prior written permission.

THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT
LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT
HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT
LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY
THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF
THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""


def test_licenses_are_compared_to_their_end(spark):
    # the changed licenses are made up, except for the clause on good and evil
    whole = [("mit", MIT), ("mit", MIT.replace("NONINF", "NON-INF")), ("isc", ISC), ("bsd", BSD), ("bsd", BSD[: BSD.index("3. ")] + BSD[BSD.index("THIS SOFTWARE IS") :])]
    changed = [MIT.replace("\n\nTHE", "\n\nThe Software shall be used for Good, not Evil.\n\nTHE"), MIT.replace("AND NONINFRINGEMENT", "AND"), BSD.replace("ARE DISCLAIMED", "ARE GRANTED")]
    changed += [text[: text.index(" SOFTWARE IS PROVIDED")] for text in (MIT, ISC, BSD)]
    rows = list(enumerate([*[text for _, text in whole], *changed]))
    got = {r.doc_id: r for r in licenses.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [[(w["label"], w["n"]) for w in got[i].wordings] for i, _ in rows] == [[(label, got[i].n_words)] for i, (label, _) in enumerate(whole)] + [[]] * len(changed)


def test_direct_identifiers():
    # invented addresses and numbers, some of them malformed on purpose
    parts = ["a.b@c.d", "a@b.c_d@e.ff", "@x.y", "x@y", "1.2.3.4.5.6.7.8", "256.1.1.1", "1.1.1.256.9.9.9.9", "0001.2.3.4", "4111 1111-1111 1111", "4111111111111112",
             "+1 (017) 555-7713", "+12345", "+1 23456789012345678", "é@b.cc", "++44 20 7946 0958-", "9 9 9", "a@b-c.d-e.", "x%y+z@q.r.s..t", "4111111111111111 2"]
    rng = random.Random(5)
    for _ in range(400):
        text = "".join(rng.choice(parts) + rng.choice(["", " ", "  ", ".", "\n", "-"]) for _ in range(rng.randint(1, 6)))
        assert disclosure.direct_identifiers(text) == brute.identifiers(text), text
    assert disclosure.direct_identifiers(None) == []


def test_terms_that_disclose_an_address(spark):
    # invented people and addresses
    filler = made_up_texts(300, seed=9)[0]
    rows = [(i, t) for i, t in enumerate(filler)] + [(1000 + i, f"{filler[i]} the Zweibrook mail is jo@mail.example.com and {filler[i + 9]}") for i in range(6)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = disclosure.find_disclosures(docs)
    spans = {r.doc_id: r.spans for r in found.collect()}
    assert len(spans) == len(rows) and not any(spans[i] for i in range(len(filler)))
    text = dict(rows)[1000]
    assert {(s["kind"], text[s["start"] : s["end"]].lower()) for s in spans[1000]} >= {("email", "jo@mail.example.com"), ("term", "zweibrook")}
    assert not any(text[s["start"] : s["end"]].lower() in ("the", "and") for s in spans[1000])
    clean = by_id(disclosure.sanitise(docs, found), "text")
    assert clean[0][0] == filler[0] and "Zweibrook" not in clean[1000][0] and "<email>" in clean[1000][0]


def test_terms_disclose_from_anywhere_in_the_document(spark):
    # invented letters: the name stands far from the address, and again in the middle
    filler = [" ".join(t.split()) for t in made_up_texts(300, seed=9)[0]]
    far = " ".join(filler[:5])
    rows = [(i, t) for i, t in enumerate(filler)]
    rows += [(1000 + i, f"Zweibrook {far} zweibrook {far} jo@mail.example.com") for i in range(4)]
    rows += [(2000, f"Quillhaven {far} al@mail.example.com, bo@mail.example.com")]
    spans = {r.doc_id: r.spans for r in disclosure.find_disclosures(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    marked = lambda i: [(dict(rows)[i][s["start"] : s["end"]], s["action"]) for s in spans[i] if s["kind"] == "term"]
    assert all(marked(1000 + i) == [("Zweibrook", "remove"), ("zweibrook", "remove")] for i in range(4))
    assert marked(2000) == [("Quillhaven", "remove")]
    assert not any(spans[i] for i in range(len(filler)))


def test_names_inside_addresses_and_short_names(spark):
    # invented people and addresses
    filler = [" ".join(t.split()) for t in made_up_texts(300, seed=9)[0]]
    rows = [(i, t) for i, t in enumerate(filler)]
    rows += [(1000, "Smithers wrote quickly about stone, see smithers@mail.example.com")]
    rows += [(1001 + i, f"{filler[i]} smithers@mail.example.com") for i in range(5)]
    rows += [(2000, "\u738b\u82b3 wandered, fang@post.example.com")] * 2 + [(None, "Ottokar: otto@post.example.com")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = disclosure.find_disclosures(docs)
    clean = disclosure.sanitise(docs, found, "spans").collect()
    assert len(clean) == len(rows)
    text = {r.doc_id: r.text for r in clean}
    assert text[1000] == " wrote quickly about stone, see <email>"
    assert text[1001] == f"{filler[0]} <email>"
    assert "\u738b\u82b3" not in text[2000] and "<email>" in text[2000]
    assert "Ottokar" not in text[None]


def test_disclosing_terms_against_brute_force(spark):
    # invented texts in which a few people's addresses stand beside their own rare words
    rng = random.Random(4)
    texts = made_up_texts(120, seed=12)[0]
    for k in range(60):
        who = rng.randrange(9)
        texts.append(f"{rng.choice(texts[:100])} {rng.choice(['Rare', 'rare', 'odd'])}{'abcdefghi'[who]} {rng.choice('uvwxyz') * 3} p{who}@mail{who % 3}.example.org")
    found = disclosure.find_disclosures(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    got = {r.doc_id: {(texts[r.doc_id][s["start"] : s["end"]].lower(), s["action"]) for s in r.spans if s["kind"] == "term"} for r in found.collect()}
    want = brute.revealing_terms(texts, disclosure.GENERALISE, disclosure.REMOVE, 2)
    assert got == dict(enumerate(want)) and sum(map(len, want)) > 20


def test_line_dedup(docs, texts):
    done = lines.dedup_lines(docs).select("document.doc_id", "n_lines", "n_dropped", F.coalesce("kept", F.lit("")).alias("kept"))
    want = {i: rest for i, *rest in brute.deduped_lines(list(enumerate(texts)))}
    assert by_id(done, "n_lines", "n_dropped", "kept") == {i: tuple(r) for i, r in want.items()}
    assert sum(r[1] for r in want.values()) > 0
    assert lines.drop_repeated_lines(docs).columns == docs.columns


def test_fingerprints_and_groups(docs, texts):
    got = by_id(simhash.near_duplicates(docs), "fingerprint", "component_id")
    prints = [(i, brute.fingerprint(t)) for i, t in enumerate(texts)]
    part = brute.groups(prints)
    assert {i: (f & (1 << 64) - 1, c) for i, (f, c) in got.items()} == {i: (f, part[i]) for i, f in prints}


@pytest.mark.parametrize("radius", [1, 2, 3])
def test_chains_of_close_fingerprints(spark, radius):
    rng = np.random.default_rng(radius)
    prints = []
    for _ in range(12):  # chains that drift away from their start, and dense clusters
        value = int(rng.integers(1 << 63)) << 1
        for _ in range(40):
            value ^= sum({1 << int(b) for b in rng.integers(0, 64, radius + int(rng.random() < 0.1))})
            prints.append(value)
    base = int(rng.integers(1 << 63))
    prints = sorted({*prints, *(base ^ k for k in range(200))}, key=lambda v: hash((v, 1)))
    signed = [(i, v - (1 << 64) if v >> 63 else v) for i, v in enumerate(prints)]
    links = simhash.near_links(spark.createDataFrame(signed, "doc_id long, fingerprint long"), radius)
    parts = dict(map(tuple, simhash.connected_components(links).collect()))
    want = brute.groups(list(enumerate(prints)), radius)
    assert {i: parts.get(i, i) for i in want} == want


def test_packing_is_an_exact_round_trip(docs, texts):
    sizes = (64, 128, 512)
    rows = packing.pack(docs, sizes, group_pieces=20).collect()
    bins, by_doc = {}, {}
    for r in rows:
        bins.setdefault(r.sequence_id, []).append(r)
        by_doc.setdefault(r.doc_id, []).append(r)
    for i, text in enumerate(texts):
        own = sorted(by_doc[i], key=lambda r: r.piece)
        assert b"".join(bytes(r.content) for r in own) == (text or "").encode()
        assert sum(r.n_tokens for r in own) == len((text or "").encode()) + 1 and all(r.n_tokens == 512 for r in own[:-1])
    for own in bins.values():
        own.sort(key=lambda r: r.position)
        assert [r.position for r in own] == [sum(x.n_tokens for x in own[:k]) for k in range(len(own))]
        filled = sum(r.n_tokens for r in own)
        assert {r.capacity for r in own} == {min(s for s in sizes if s >= filled)}
    assert sum(r.n_tokens for r in rows) > 0.9 * sum(own[0].capacity for own in bins.values())


def test_packing_fills_sequences_across_batches(spark):
    docs = spark.createDataFrame([(i, "x" * 63) for i in range(40)], "doc_id long, text string").coalesce(1)
    conf = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(conf)
    spark.conf.set(conf, "3")
    try:
        rows = packing.pack(docs, (64, 512), group_pieces=16).collect()
    finally:
        spark.conf.set(conf, before)
    filled = Counter(r.sequence_id for r in rows)
    assert sorted(r.doc_id for r in rows) == list(range(40)) and sorted(filled.values()) == [8] * 5


def test_hilbert_curve_visits_every_cell_by_single_steps():
    for n, bits in ((2, 3), (3, 2), (4, 2)):
        cells = np.stack(np.meshgrid(*[np.arange(1 << bits)] * n), -1).reshape(-1, n)
        index = sharding.hilbert_index(cells, bits)
        assert sorted(index) == list(range(len(cells)))
        assert (np.abs(np.diff(cells[np.argsort(index)], axis=0)).sum(axis=1) == 1).all()


def test_shards_are_even_and_gapless(docs, texts, tmp_path):
    sized = docs.withColumn("size", F.length("text"))
    for shards in (4, 7, 200):
        rows = sharding.assign_shards(sized, ["lang", "source", "size"], shards).collect()
        slots = {}
        for r in rows:
            slots.setdefault(r.shard, []).append(r.slot)
        assert len(rows) == len(texts) and all(sorted(s) == list(range(len(s))) for s in slots.values())
        assert max(map(len, slots.values())) - min(len(slots.get(k, ())) for k in range(shards)) <= 1
    placed = sharding.assign_shards(sized, ["size"], 3)
    sharding.write_shards(placed, str(tmp_path / "shards"))
    assert docs.sparkSession.read.parquet(str(tmp_path / "shards")).count() == len(texts)


def test_url_verdicts(spark):
    # invented addresses
    cases = {
        "http://a.example.org/es/1": ("a.example.org", "/es/1", "example.org/es/", "block"), "https://EXAMPLE.org/en/12?x#y": ("example.org", "/en/12", "example.org/en/1", "block"),
        "x://b.org/q": ("b.org", "/q", "org/", "allow"), "http://b.org": ("b.org", "", None, None), "http://b.com/de/?u=http://c.org/": ("b.com", "/de/", "com/de/", "block"),
        "b.org/x": ("", "", None, "allow"), None: ("", "", None, "allow"), "": ("", "", None, "allow"), "http://cheap-pills.b.net/buy": ("cheap-pills.b.net", "/buy", None, "block"),
        "http://xorg/": ("xorg", "/", None, None), "http://" + "a" * 20000 + ".net/": ("a" * 20000 + ".net", "/", None, None),
    }
    rows = [(i, u) for i, u in enumerate(cases)]
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in urls.judge_urls(spark.createDataFrame(rows, "page_id long, url string"), queries.URL_RULES).collect()}
    for (i, _), want in zip(rows, cases.values()):
        assert got[i] == want or (want[3] is None and got[i][:3] == want[:3]), got[i]


def test_empty_tables(spark, empty):
    benchmark = spark.createDataFrame([(1, "a b c")], "item_id long, text string")
    for frame in (
        quality.keep_good(empty), contamination.drop_contaminated(empty, benchmark), licenses.scan_licenses(empty), disclosure.find_disclosures(empty),
        lines.drop_repeated_lines(empty), simhash.keep_one_of_each(empty), packing.pack(empty), sharding.assign_shards(empty, ["lang", "n_words"], 4),
    ):
        assert frame.count() == 0


def test_repeated_rows_keep_their_number(docs):
    twice = docs.union(docs)
    benchmark = docs.sparkSession.createDataFrame([(1, "River stone")], "item_id long, text string")
    for frame in (quality.judge(twice), contamination.find_contamination(twice, benchmark), licenses.scan_licenses(twice), disclosure.find_disclosures(twice),
                  lines.dedup_lines(twice), simhash.near_duplicates(twice), sharding.assign_shards(twice, ["lang"], 4)):
        assert frame.count() == 2 * docs.count()


def test_near_dedup_keeps_one_of_each_group(docs, texts):
    kept = {r.doc_id for r in simhash.keep_one_of_each(docs).select("doc_id").collect()}
    assert kept == set(brute.groups([(i, brute.fingerprint(t)) for i, t in enumerate(texts)]).values())


def test_near_dedup_keeps_one_of_repeated_rows(spark, docs, texts):
    twice = docs.union(docs).union(spark.createDataFrame([(None, "no id")] * 2, "doc_id long, text string").select(*[c if c in ("doc_id", "text") else F.lit(None).alias(c) for c in docs.columns]))
    kept = [r.doc_id for r in simhash.keep_one_of_each(twice).select("doc_id").collect()]
    want = set(brute.groups([(i, brute.fingerprint(t)) for i, t in enumerate(texts)]).values())
    assert kept.count(None) == 2 and sorted(i for i in kept if i is not None) == sorted(want)
