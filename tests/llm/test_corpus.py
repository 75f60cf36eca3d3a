"""Corpus operators against brute-force versions on small invented rows."""

from __future__ import annotations

import datetime as dt
import hashlib
import os
import random
import re
import time
from bisect import bisect_left, insort
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from scolaria.llm import (
    decontamination,
    license_scan,
    main_text,
    packing,
    pseudonyms,
    quality_model,
    repeated_spans,
    repetition,
    simhash,
    url_rules,
)
from scolaria.llm.tokens import TextEncoder

DOCS = "doc_id long, text string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def repeated_words(text: str) -> int:
    words, places = WORD.findall(text), defaultdict(list)
    for i in range(len(words) - 4):
        places[tuple(words[i : i + 5])].append(i)
    return len({k for at in places.values() if len(at) > 1 for i in at for k in range(i, i + 5)})


def test_repetition_counts(spark):
    rng = random.Random(1)
    texts = ["".join(rng.choice(["a ", "b ", "é c ", "\n", "x\t"]) for _ in range(rng.randint(0, 60))) for _ in range(300)]
    texts += ["", " \n ", "a " * 500, None]
    rows = spark.createDataFrame(list(enumerate(texts)), DOCS)
    for r in repetition.document_repetition(rows).collect():
        text = texts[r.doc_id] or ""
        lines = [x for x in text.split("\n") if WORD.search(x)]
        assert (r.n_words, r.n_repeat_words) == (len(WORD.findall(text)), repeated_words(text))
        assert r.n_dup_lines == len(lines) - len(set(lines))
    clash = rows.withColumn("n_words", F.lit("kept as it is"))
    assert repetition.keep_unrepetitive(clash).columns == clash.columns


def test_quality_rules_against_a_plain_count(spark):
    rng = random.Random(11)
    texts = ["".join(rng.choice(["a ", "bé ", "#x ", "c|d ", "\n", "<> ", "w%d " % rng.randint(0, 50)]) for _ in range(rng.randint(0, 90))) for _ in range(200)]
    rows = spark.createDataFrame([*enumerate(texts), (900, None)], DOCS)
    got = {r.doc_id: r for r in repetition.document_repetition(rows).collect()}
    for i, text in [*enumerate(texts), (900, "")]:
        words, row = WORD.findall(text), got[i]
        failed = len(words) < 10 or 100 * repeated_words(text) > 20 * len(words)
        assert (row.word_chars, row.n_symbols) == (sum(map(len, words)), sum(c in "#*$%&|<>" for c in text))
        assert row.base_failed == failed and not (failed and row.kept)
    kept = {r.doc_id for r in repetition.keep_unrepetitive(rows).collect()}
    assert kept == {i for i, row in got.items() if row.kept}


def test_near_duplicate_groups_lose_no_link(spark):
    rng = random.Random(2)
    base = [f"w{i}" for i in range(300)]
    texts = []
    for _ in range(120):
        words = list(base[: rng.choice([60, 250])])
        for _ in range(rng.randint(0, 3)):
            words[rng.randrange(len(words))] = rng.choice("xyz")
        texts.append(" ".join(words))
    texts += ["", None, "One", "one"]
    prints = np.array([simhash.text_fingerprint(t, 4) for t in texts], dtype=np.uint64)
    group = list(range(len(texts)))
    for _ in texts:
        for i in range(len(texts)):
            near = np.flatnonzero(np.bitwise_count(prints ^ prints[i]) <= 4)
            group[i] = min(group[j] for j in near)
    got = simhash.document_fingerprints(spark.createDataFrame(list(enumerate(texts)), DOCS)).collect()
    assert {r.doc_id: (r.fingerprint, r.component_id) for r in got} == {
        i: (f"{int(p):016x}", group[i]) for i, p in enumerate(prints)
    }
    kept = simhash.keep_one_per_group(spark.createDataFrame([*enumerate(texts), (0, texts[0])], DOCS), 4, 4)
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(group))


def test_any_number_of_segments_finds_the_same_links(spark):
    assert [simhash.segment_count(n, 4) for n in (0, 10**5, 10**10)] == [3, 3, 2]
    rng = random.Random(5)
    near = {0, 2**63}
    for _ in range(60):
        near.add(rng.choice(sorted(near)) ^ sum({1 << rng.randrange(64) for _ in range(rng.randint(1, 5))}))
    prints = np.array(sorted(near), dtype=np.uint64)
    rows = spark.createDataFrame([(int(p),) for p in prints.view(np.int64)], "fingerprint long")
    want = {
        tuple(sorted((int(a), int(b))))
        for a, x in zip(prints.view(np.int64), prints)
        for b, y in zip(prints.view(np.int64), prints)
        if 1 <= int(x ^ y).bit_count() <= 4
    }
    for segments in (2, 3, 4):
        assert {(r.a, r.b) for r in simhash.linked_fingerprints(rows, 4, segments).collect()} == want


def test_aliases_share_a_decision_and_allow_wins(spark):
    def canonical(url):
        return f'<link rel="canonical" href="{url}">'

    rows = [
        (1, "http://a.org/x?utm_source=f#top", canonical("http://b.example.com/en/p")),
        (2, "http://c.org/y", '<meta http-equiv="refresh" content="0; url=http://A.org/x">'),
        (3, "http://d.org/z", canonical("http://www.example.com/en/q")),
        (4, "http://d.org/w", canonical("http://x.example.com/en/q")),
        (5, "http://d.org/w", canonical("/z")),
        (6, None, None),
        (7, "no scheme", ""),
        (8, "https://EX.net/es/?q", ""),
    ]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = {r.page_id: (r.rule, r.verdict) for r in url_rules.page_verdicts(pages).collect()}
    assert got == {
        1: (None, "block"), 2: (None, "block"), 3: (None, "allow"), 4: (None, "allow"), 5: (None, "allow"),
        6: (None, "allow"), 7: (None, "allow"), 8: ("net/es/", "block"),
    }


def test_declared_targets_are_resolved(spark):
    page, canonical = "http://ex.net/a/b/c.html?q=1", '<link rel="canonical" href="{}">'
    wanted = {
        canonical.format("page.html"): "http://ex.net/a/b/page.html",
        canonical.format("../x"): "http://ex.net/a/x",
        canonical.format("../../../x/./y/.."): "http://ex.net/x/",
        canonical.format("?a=1&amp;b=&#50;&#x33;&eacute;&none;"): "http://ex.net/a/b/c.html?a=1&b=23é&none;",
        canonical.format("/x?u=../y"): "http://ex.net/x?u=../y",
        canonical.format("//Other.net/x"): "http://Other.net/x",
        canonical.format("https://other.net"): "https://other.net",
        '<base href="/z/">' + canonical.format("page.html"): "http://ex.net/z/page.html",
        '<meta http-equiv="refresh" content="0; url=&#39;n.html&#39;">': "http://ex.net/a/b/n.html",
    }
    pages = spark.createDataFrame([(i, page, h) for i, h in enumerate(wanted)], "page_id long, url string, html string")
    assert sorted(r.target for r in url_rules.declared_links(pages).collect()) == sorted(wanted.values())


def test_edited_passages_are_found():
    rng = random.Random(3)
    letters = "etaoin shrdlu "
    items = [(i, "".join(rng.choice(letters) for _ in range(rng.randint(60, 300)))) for i in range(40)]
    passages = decontamination.Passages([*items, (99, "short"), (98, None)])
    for item, text in items:
        edited = list(text)
        for _ in range(int(len(text) * decontamination.MAX_EDITS)):
            edited[rng.randrange(len(edited))] = "#"
        around = "".join(rng.choice(letters) for _ in range(700))
        found = decontamination.find_passages(pa.array(["", around[:300] + "".join(edited).upper() + around[300:], around]), passages)
        assert [[m["item"] for m in f] for f in found] == [[], [item], []]


def test_passages_with_sparse_parts_are_found():
    rng = random.Random(5)
    text = "".join(rng.choice("etaoin shrdlu") for _ in range(250))
    others = [(i, "".join(rng.choice("bcfgjkmpqvwxyz") for _ in range(100))) for i in range(1, 20)]
    passages = decontamination.Passages([(0, text), *others])
    for shift in range(0, 60, 4):
        edited = list(text)
        for i in range(18):
            edited[40 + shift + 8 * i] = "#"
        found = decontamination.find_passages(pa.array(["-" * 300 + "".join(edited) + "-" * 300]), passages)
        assert [m["item"] for m in found[0]] == [0], shift


def test_short_passages_are_found_as_whole_words():
    items = [(1, "What is 2 + 2?"), (2, " cat "), (3, "Cat"), (4, "水的沸点是多少"), (5, " "), (6, "x" * 60)]
    texts = ["", "Q: what is\t2 + 2? A cat, a cat.", "concatenate", "请问水的沸点是多少呢", "cat"]
    found = decontamination.find_passages(pa.array(texts), decontamination.Passages(items))
    got = [sorted((m["item"], m["edits"], m["end_char"]) for m in f) for f in found]
    assert got == [[], [(1, 0, 17), (2, 0, 23), (3, 0, 23)], [], [(4, 0, 9)], [(2, 0, 3), (3, 0, 3)]]


def test_pseudonyms_keep_format_and_links(spark):
    # Made-up personal data.
    text = "card 4845168114407329, 4111-1111-1111-1111 tel +1 (717) 555-0202 at 97.51.17.173 on 2020-02-29 x.34@mail7.example.com"
    rows = [(1, text), (2, "4845168114407329"), (3, "4845168114407328 999.1.1.1 30/02/2001"), (4, None), (5, "")]
    got = {r.doc_id: r.text for r in pseudonyms.mask_documents(spark.createDataFrame(rows, DOCS), "k").collect()}
    assert not set(re.findall(r"\S{8,}", text)) & set(re.findall(r"\S{8,}", got[1]))
    assert got[2] in got[1] and got[2] != rows[1][1]
    digits = [int(c) for c in reversed(got[2])]
    assert sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(digits)) % 10 == 0
    assert re.fullmatch(r"card \d{16}, \d{4}-\d{4}-\d{4}-\d{4} tel \+1 \(\d{3}\) \d{3}-\d{4} at [\d.]+ on \d{4}-\d\d-\d\d \S+@\S+", got[1])
    assert (got[3], got[4], got[5]) == (rows[2][1], None, "")
    n = F.lit(25).cast("bigint")
    values = spark.range(625).select(pseudonyms.feistel(F.col("id"), n, n, "k", "t").alias("v"))
    assert sorted(r.v for r in values.collect()) == list(range(625))


def test_single_digit_addresses_and_month_first_dates_are_replaced(spark):
    # Made-up personal data.
    dates = [f"{m:02}/{d}/{y}" for y in (1985, 1990, 2001) for m in range(1, 13) for d in range(13, 29)]
    rows = [(1, "8.8.8.8"), (2, "at 8.8.8.8 in room 12"), (3, " ".join(dates)), (4, "12-31-1985 12.31.1985 13/31/1985")]
    rows += [(5, " ".join(f"{x[6:]}-{x[:2]}-{x[3:5]}" for x in dates))]
    got = {r.doc_id: r.text for r in pseudonyms.mask_documents(spark.createDataFrame(rows, DOCS), "k").collect()}
    assert got[1] != "8.8.8.8" and got[2] == f"at {got[1]} in room 12"
    new = got[3].split()
    assert len(set(new)) == len(dates) and not any(a == b for a, b in zip(dates, new))
    # Read day first where that is a date, each is the day that its ISO form became.
    read = [(x[6:], x[3:5], x[:2]) if int(x[3:5]) <= 12 else (x[6:], x[:2], x[3:5]) for x in new]
    assert ["-".join(x) for x in read] == got[5].split()
    assert [a == b for a, b in zip(got[4].split(), rows[3][1].split())] == [False, False, True]


def test_more_formats_of_personal_data(spark):
    # Made-up personal data.
    values = (
        "+15551234567 5551234567 +44 20 7946 0958|+33 6 12 34 56 78|06 12 34 56 78|0612345678|3/4/1985|03/04/1985|12 March 1985|"
        "March 12, 1985|2/28/1850|2222-12-31|0999-01-01|GB82 WEST 1234 5698 7654 32|DE89370400440532013000|2001:db8::ff00:42:8329|"
        "2001:0DB8:0:0:0:FF00:42:8329|fe80::1|a@b.co|A@B.CO|+1 (717) 555-0202|717-555-0202"
    ).replace(" 5551234567 ", "|5551234567|").split("|")
    untouched = ["GB82 WEST 1234 5698 7654 33", "31 February 1985", "12:30:45", "0.123456789", "std::add", "1700000000", "3.14", "May 1985"]
    rows = spark.createDataFrame(list(enumerate(values + untouched + ["in " + v + ", so" for v in values])), DOCS)
    got = [r.text for r in pseudonyms.mask_documents(rows, "k").orderBy("doc_id").collect()]
    new = dict(zip(values, got))
    assert got[len(values) : len(values) + len(untouched)] == untouched
    assert got[len(values) + len(untouched) :] == [f"in {v}, so" for v in new.values()]
    for old, made in new.items():
        assert made != old, old
        if not set("@:") & set(old) and "/" not in old and "March" not in old:
            assert re.sub("[0-9]", "9", made) == re.sub("[0-9]", "9", old)
    digits = {v: re.sub("[^0-9]", "", made) for v, made in new.items()}
    assert digits["+33 6 12 34 56 78"][-8:] == digits["06 12 34 56 78"][-8:] == digits["0612345678"][-8:]
    assert digits["+1 (717) 555-0202"][1:] == digits["717-555-0202"] and digits["+15551234567"][1:] == digits["5551234567"]
    assert new["a@b.co"] == new["A@B.CO"]
    assert new["2001:db8::ff00:42:8329"] == new["2001:0DB8:0:0:0:FF00:42:8329"] != new["fe80::1"]
    for account in ("GB82 WEST 1234 5698 7654 32", "DE89370400440532013000"):
        plain = new[account].replace(" ", "")
        assert int("".join(str(int(c, 36)) for c in plain[4:] + plain[:4])) % 97 == 1
    parse = lambda text, form: dt.datetime.strptime(text, form)
    assert parse(new["3/4/1985"], "%d/%m/%Y") == parse(new["03/04/1985"], "%d/%m/%Y")
    assert parse(new["12 March 1985"], "%d %B %Y") == parse(new["March 12, 1985"], "%B %d, %Y")


@pytest.mark.parametrize("seed", range(4))
def test_packing_plan_places_each_document_once(seed):
    rng = random.Random(seed)
    counts = Counter(min(1024, int(rng.lognormvariate(5.5, 1)) + 1) for _ in range(20_000))
    placed, sequences = Counter(), defaultdict(list)
    for length, first, count, sequence, offset in packing.plan_packing(counts, 1024):
        placed.update({(length, first + i): 1 for i in range(count)})
        for i in range(count):
            sequences[sequence + i].append((offset, length))
    assert placed == Counter({(length, i): 1 for length, n in counts.items() for i in range(n)})
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 1024
    assert len(sequences) <= 1.03 * sum(length * n for length, n in counts.items()) / 1024 + 1


@pytest.mark.parametrize("seed", range(3))
def test_packing_needs_no_more_than_best_fit(seed):
    rng = random.Random(seed)
    lengths = [[min(1024, int(rng.lognormvariate(5.5, 1)) + 1), rng.randint(1, 1024), rng.randint(130, 400)][seed] for _ in range(4000)]
    rooms: list[int] = []  # sorted
    for length in sorted(lengths, reverse=True):
        at = bisect_left(rooms, length)
        insort(rooms, (rooms.pop(at) if at < len(rooms) else 1024) - length)
    assert packing.sequences_used(packing.plan_packing(Counter(lengths), 1024)) <= len(rooms)


def test_ids_equal_the_tokenizers_own():
    folder = os.environ["TOKENIZER_DIR"]
    whole = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    spaces = [chr(c) for c in (9, 10, 0x1C, 0x20, 0x85, 0xA0, 0x2003, 0x2028, 0x3000)]
    texts = ["", " ", "a b", "it's  b ", "<|endoftext|> a", "é z\n", *[f"a {s}b c{s} d" for s in spaces]]
    ids, offsets = TextEncoder(folder).encode(pa.array(texts))
    for text, low, high in zip(texts, offsets, offsets[1:]):
        assert ids[low:high].tolist() == whole.encode(text, add_special_tokens=False).ids


def test_packed_documents_round_trip(spark):
    folder = os.environ["TOKENIZER_DIR"]
    texts = ["word " * 300, "", None, "a b c"]
    docs = spark.createDataFrame(list(enumerate(texts)), DOCS)
    rows = packing.pack(packing.document_pieces(docs, folder, 64), 64).collect()
    whole = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    for i, text in enumerate(texts):
        own = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.piece)
        ids = np.frombuffer(b"".join(r.ids for r in own), "<u4").tolist()
        assert ids == [*whole.encode(text or "", add_special_tokens=False).ids, packing.END_OF_TEXT]
        assert all(r.length == 64 for r in own[1:])
    assert packing.pack(packing.document_pieces(docs.limit(0), folder, 64), 64).count() == 0


def test_quality_on_held_out_documents(spark, data_dir):
    docs, labels = (spark.read.parquet(f"{data_dir}/sf0.01/{t}.parquet") for t in ("documents", "labels"))
    scored = quality_model.document_quality(docs, labels).join(labels, "doc_id").where("held_out")
    right = scored.agg(F.avg((F.col("predicted") == F.col("quality")).cast("int"))).first()[0]
    assert right > 0.9


def test_quality_of_texts_without_words(spark):
    docs = [(3 * i, "good words here" if i % 2 else "bad bad bad") for i in range(40)] + [(200, ""), (201, None), (202, " \n"), (203, "x")]
    labels = [(i, int("good" in (t or ""))) for i, t in docs]
    rows, marks = spark.createDataFrame(docs, DOCS), spark.createDataFrame(labels, "doc_id long, quality int")
    scored = {r.doc_id: r for r in quality_model.document_quality(rows.coalesce(1), marks).collect()}
    assert len(scored) == len(docs) and all(0 <= r.score <= 1 for r in scored.values())
    assert scored[200].score == scored[201].score == scored[202].score
    assert all(r.predicted == dict(labels)[i] for i, r in scored.items() if i < 120)
    empty = rows.where("text is null or text = ''")
    assert len(quality_model.document_quality(empty, marks).collect()) == 2
    assert {r.score for r in quality_model.document_quality(rows, marks.limit(0)).collect()} == {0.5}
    assert quality_model.document_quality(rows.limit(0), marks).collect() == []


def test_quality_score_is_that_of_the_learned_vectors():
    model = quality_model.QualityModel(np.random.default_rng(3).normal(size=quality_model.SHARED + 1).astype(np.float32))
    texts = ["a b b c", "", "one", "b b", "c  é\n é"]
    for text, score in zip(texts, model.score(pa.array(texts))):
        bag = quality_model._counts(text)
        odds = np.frombuffer(bag["shares"], "<f4") @ model.weights[np.frombuffer(bag["buckets"], "<u4")]
        assert abs(score - 1 / (1 + np.exp(-odds))) < 1e-5


def test_repeated_spans_match_brute_force(spark):
    rng = random.Random(4)
    base = [f"w{i}" for i in range(300)]
    rows = []
    for i in range(150):
        words = []
        for _ in range(rng.randint(0, 5)):
            start = rng.randint(0, 250)
            words += base[start : start + rng.randint(5, 50)] + [rng.choice("abc")] * rng.randint(0, 25)
        rows.append((3 * i, " \n".join(words) if i % 40 else None))
    texts = {i: WORD.findall(t or "") for i, t in rows}
    first = {}
    for i, words in texts.items():
        for k in range(len(words) - 19):
            first.setdefault(tuple(words[k : k + 20]), (i, k))
    for r in repeated_spans.documents_without_repeats(spark.createDataFrame(rows, DOCS)).collect():
        words = texts[r.doc_id]
        gone = {j for k in range(len(words) - 19) if first[tuple(words[k : k + 20])] < (r.doc_id, k) for j in range(k, k + 20)}
        kept = " ".join(w for j, w in enumerate(words) if j not in gone)
        assert (r.n_words, r.n_removed) == (len(words), len(gone))
        assert r.kept_sha256 == hashlib.sha256(kept.encode()).hexdigest()


def test_license_labels():
    got = license_scan.scan("x Under the MIT-License, and CC BY-NC 4.0; GNU General Public License version 3")
    assert (got["n_base"], got["first_word"], got["last_word"]) == (2, 1, 6)
    assert got["base_labels"] == ["cc-by-nc", "mit"]
    assert license_scan.scan("licensed under the GNU General Public License version 3")["labels"] == ["gpl-3"]
    assert license_scan.scan(None)["labels"] == [] and license_scan.scan("under a tree")["score"] == 0


def test_licenses_without_version_in_notices_and_by_their_text():
    notice = "modify it under the terms of the GNU {} as published by the Free Software Foundation; either version {} of the License"
    for text, labels in {
        "licensed under the GNU General Public License.": ["gpl"],
        "licensed under the GNU Lesser General Public License.": ["lgpl"],
        "See the GNU Library General Public License for details": ["lgpl"],
        notice.format("General Public License", 2): ["gpl-2"],
        notice.format("General Public License", 3): ["gpl-3"],
        notice.format("Lesser General Public License", "2.1"): ["lgpl-2.1"],
        notice.format("Library General Public License", 2): ["lgpl-2"],
        notice.format("Affero General Public License", 3): ["agpl-3"],
        "under the terms of version 2 of the GNU General Public License": ["gpl-2"],
        "GNU General Public License, version 3": ["gpl-3"],
        "version 3 of the GNU General Public License": ["gpl-3"],
        "licensed under the Expat license": ["mit"],
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software": ["mit"],
        "The general public licensed nothing": [],
    }.items():
        assert license_scan.scan(text)["labels"] == labels, text


def test_license_identifiers_dual_licenses_and_plain_words():
    for text, labels in {
        "This project is MIT licensed.": ["mit"],
        "dual licensed MIT or Apache 2.0": ["apache-2", "mit"],
        "Licensed under either the MIT license or the Apache License, Version 2.0": ["apache-2", "mit"],
        "Text: CC-BY-SA 4.0": ["cc-by-sa"],
        "a Creative Commons Attribution-ShareAlike 4.0 International License": ["cc-by-sa"],
        "SPDX-License-Identifier: GPL-3.0-or-later": ["gpl-3"],
        "SPDX-License-Identifier: MIT OR Apache-2.0": ["apache-2", "mit"],
        "She took some artistic license with the plot": [],
        "under the Artistic License": ["artistic"],
        "you may not use this file except in compliance with the License": ["apache-2"],
        "the attribution of this poem to her": [],
    }.items():
        assert license_scan.scan(text)["labels"] == labels, (text, license_scan.scan(text)["labels"])


def test_license_phrases_match_a_plain_search():
    rng = random.Random(8)
    pool = "under the MIT license Apache version 2 cc by nc , - é under the mit License".split()
    for _ in range(300):
        text = " ".join(rng.choice(pool) for _ in range(rng.randint(0, 40)))
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", "".join(c.lower() if c.isascii() else c for c in text))
        places = [(i, label) for phrase, label in license_scan.PHRASES.items() for i in range(len(words)) if words[i : i + len(phrase.split())] == phrase.split()]
        got = license_scan.scan(text)
        assert (got["n_words"], got["n_base"], got["base_labels"]) == (len(words), len(places), sorted({x for _, x in places}))
        assert (got["first_word"], got["last_word"]) == ((min(places)[0], max(places)[0]) if places else (None, None))


def test_many_license_mentions_take_linear_time():
    signatures = license_scan.rules()

    def seconds(n: int) -> float:
        text = "licensed under the mit license and the gpl v3 license , " * n
        start = time.process_time()
        license_scan.scan(text, signatures)
        return time.process_time() - start

    assert seconds(16_000) < 12 * seconds(4_000) + 0.5


def test_main_text_of_articles_and_plain_pages():
    article = """<body class="x"><nav><a href="/">Home</a></nav><div class="ad">Buy now</div><article><h1>Title &amp; more</h1>
    <script>var t="</p>";</script><p>One.<p>Two<br>lines</p><div class="comments"><p>First!</p></div></article><footer>c</footer>"""
    assert main_text.main_blocks(article) == ["Title & more", "One.", "Two lines"]
    prose = "This is the text that we have on the page, and it is as long as it has to be for a decision."
    plain = f"<ul><li><a href=a>Menu</a></li></ul><p>{prose}</p><p>Short.</p><p>{prose}</p><div id=footer>end</div>"
    assert main_text.main_blocks(plain) == [prose, "Short.", prose]
    assert main_text.main_blocks("") == []


def test_main_text_beside_a_teaser_and_link_lists_inside_main():
    prose = "This is the text that we have on the page, and it is as long as it has to be for a decision."
    links = "<ul><li><a href=a>First story</a></li><li><a href=b>Second story</a></li></ul>"
    teaser = f"<article><p>Teaser.</p></article><div><h2>Title</h2><p>{prose}</p><p>Short.</p></div>{links}"
    assert main_text.main_blocks(teaser) == ["Teaser.", "Title", prose, "Short."]
    main = f"<main><h1><a href=x>Title</a></h1><p>{prose}</p><p><a href=y>Source</a></p><p>{prose}</p>{links}</main><p>Imprint</p>"
    assert main_text.main_blocks(main) == ["Title", prose, "Source", prose]


def test_main_text_where_end_tags_are_left_out_and_frames_are_marked():
    prose = "This is the text that we have on the page, and it is as long as it has to be for a decision."
    menu, end = "<nav><a href=/>Home</a></nav>", "<footer>Imprint</footer>"
    pages = {
        f"<html><head><title>T</title><meta charset=utf-8><body>{menu}<p>{prose}</p>": [prose],
        f"<head><title>T</title><p>{prose}": [prose],
        f"<p class=ad>Buy<p>{prose}<p>{prose}": [prose, prose],
        f"<ul><li class=share>Tell all<li>{prose}<li>{prose}</ul>": [prose, prose],
        f"<table><tr><td class=ad>Buy<td>{prose}<tr><td>{prose}</table>": [prose, prose],
        f"<dl><dt class=ad>Buy<dd>{prose}</dl>": [prose],
        f"<body><form action=x>{menu}<h1>Title</h1><p>{prose}</p><input name=q></form>{end}": ["Title", prose],
        f"<form>{menu}<p>{prose}</p>{end}</form>": [prose],
        f'<div class="no-sidebar">{menu}<p>{prose}</p></div>': [prose],
        f'<div class="page sidebar-right"><article><p>{prose}</p></article><div class=sidebar>Popular</div></div>': [prose],
        f"<p>{prose} <a href=x>more</p><p>{prose}</p><p>{prose}</p>": [prose + " more", prose, prose],
        f"<p>{prose}</p><form><p>Write to us</p><label>Name</label></form>": [prose],
        f"<article><p>Short.</p></article><div class=comments><p>{prose}</p><p>{prose}</p></div>": ["Short."],
        f"<article><h1>A.</h1></article><div class=ad>{prose}</div><footer>{prose * 3}</footer>": ["A."],
    }
    for page, texts in pages.items():
        assert main_text.main_blocks(page) == texts, page


def test_main_text_of_long_and_broken_pages(spark):
    prose = "This is the text that we have on the page, and it is as long as it has to be for a decision."
    pages = [(1, None), (2, ""), (3, f"<p>{prose}</p>" * 5000), (4, "<div></b>" * 50_000 + prose), (5, "<a href=<p <!-- <![CDATA["), (3, "x")]
    rows = spark.createDataFrame(pages, "page_id long, html string").withColumn("url", F.lit("u")).withColumn("text", F.lit(1))
    got = [(r.page_id, r.n_chars) for r in main_text.page_texts(rows).collect()]
    assert len(got) == len(pages) and {(1, 0), (2, 0), (3, 5000 * (len(prose) + 1) - 1), (4, len(prose))} < set(got)
    assert main_text.page_texts(rows.limit(0)).collect() == []


def test_main_text_in_other_languages_and_of_short_paragraphs():
    menu = "<ul><li><a href=a>A</a></li><li><a href=b>B</a></li></ul>"
    russian = "Это длинный текст о том, как люди жили в старом городе у большой реки много лет назад. " * 3
    chinese = "这是一篇关于古老城市和大河的文章。" * 15
    finnish = "Vanhassa kaupungissa asui paljon ihmisiä suuren joen rannalla monta vuotta sitten. " * 3
    for text in (russian.strip(), chinese, finnish.strip()):
        assert main_text.main_blocks(f"{menu}<p>{text}</p><p>!</p><p>{text}</p>{menu}") == [text, "!", text]
    english = "This is the text that we have on the page, and it is as long as it has to be for a decision."
    keywords = "cheap flights hotel deals car rental " * 6
    assert main_text.main_blocks(f"<p>{english * 4}</p><p>{russian}</p><div>{keywords}</div>") == [english * 4, russian.strip()]
    assert main_text.main_blocks(f"{menu}<p>One line.</p><p>Another line.</p>{menu}") == ["One line.", "Another line."]
