"""License mentions found by ordered signature rules.

Licenses are known by sentences of their own texts and notices, by identifiers
that stand for themselves, and by their names together with a way of citing a
license, which gives some hundred rules, each a regular expression over the
text's words. A rule runs only on texts holding its keyword. Where detections overlap, one that lies
inside a detection of a higher-ranked rule is dropped, so "gnu general public
license version 3" is not also read as the license without a version.

Words are lower-cased runs of digits, ASCII letters and all characters beyond
ASCII. Every text is read whole, in time that grows with its length; a null text
counts as empty, and repeated documents are scanned each.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Phrases that name a license wherever they stand, and their labels.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

#: What may stand between a GNU license's name and its version, as in the notice that its authors recommend.
GNU_VERSION = "(?: [al]?gpl)?(?: as published by the free software foundation(?: inc)?)?(?: either)?(?: version| v)? ?"
#: The general license, not one of those with a word before "general".
GPL = "(?<!lesser )(?<!library )(?<!affero )(?:gnu )?general public"

#: Label: (keyword every mention holds, names as patterns over words).
NAMES = {
    "0bsd": ("bsd", "(?:0bsd|zero clause bsd)"),
    "afl-3": ("academic", "academic free license(?: version| v)? 3"),
    "agpl-3": ("affero", f"(?:gnu )?affero general public license{GNU_VERSION}3"),
    "agpl": ("affero", "(?:gnu )?affero general public license"),
    "apache-1.1": ("apache", "apache(?: software)? license(?: version| v)? ?1 1"),
    "apache-2": ("apache", "apache(?: software)?(?: license)?(?: version| v)? ?2(?: 0)?"),
    "apache": ("apache", "apache(?: software)?"),
    "artistic-2": ("artistic", "artistic(?: license)?(?: version| v)? ?2(?: 0)?"),
    # Without one of these before it, artistic license is what writers take.
    "artistic": ("artistic", "(?:(?<= the )|(?<= perl )|(?<= identifier )|(?<= license ))artistic"),
    "boost-1": ("boost", "boost software(?: license)?"),
    "bsd-2-clause": ("bsd", "(?:bsd 2 clause|2 clause bsd|simplified bsd|freebsd)"),
    "bsd-3-clause": ("bsd", "(?:bsd 3 clause|3 clause bsd|new bsd|modified bsd)"),
    "bsd": ("bsd", "bsd"),
    "cc0": ("cc0", "(?:creative commons )?cc0(?: 1 0)?"),
    "cc-by": ("cc", "cc by(?: [1-4] 0)?(?! (?:nc|nd|sa))"),
    "cc-by-sa": ("cc", "cc by sa(?: [1-4] 0)?"),
    "cc-by-nd": ("cc", "cc by nd(?: [1-4] 0)?"),
    "cc-by-nc": ("cc", "cc by nc(?: [1-4] 0)?(?! (?:nd|sa))"),
    "cc-by-nc-sa": ("cc", "cc by nc sa(?: [1-4] 0)?"),
    "cc-by-nc-nd": ("cc", "cc by nc nd(?: [1-4] 0)?"),
    "creative-commons": ("creative", "creative commons"),
    "cddl-1": ("cddl", "cddl(?: 1 0)?"),
    "cecill": ("cecill", "cecill(?: [12] [01])?"),
    "ecl-2": ("educational", "educational community(?: license)?"),
    "epl-1": ("eclipse", "eclipse public license(?: version| v)? ?1 0"),
    "epl-2": ("eclipse", "eclipse public license(?: version| v)? ?2 0"),
    "epl": ("eclipse", "eclipse public"),
    "eupl": ("eupl", "eupl(?: 1 [12])?"),
    "gfdl": ("documentation", "(?:gnu )?free documentation"),
    "gpl-2": ("general", f"{GPL} license{GNU_VERSION}2"),
    "gpl-3": ("general", f"{GPL} license{GNU_VERSION}3"),
    "gpl": ("gpl", "(?:gnu )?gpl(?: ?v?[23])?"),
    "isc": ("isc", "isc"),
    "lgpl-2": ("library", f"(?:gnu )?library general public license{GNU_VERSION}2"),
    "lgpl-2.1": ("lesser", f"(?:gnu )?lesser general public license{GNU_VERSION}2 1"),
    "lgpl-3": ("lesser", f"(?:gnu )?lesser general public license{GNU_VERSION}3"),
    "lgpl": ("lgpl", "(?:gnu )?lgpl(?: ?v?[23])?"),
    "mit": ("mit", "mit"),
    "mpl-1.1": ("mozilla", "mozilla public license(?: version| v)? ?1 1"),
    "mpl-2": ("mozilla", "mozilla public license(?: version| v)? ?2 0"),
    "mpl": ("mozilla", "mozilla public"),
    "ms-pl": ("microsoft", "microsoft public"),
    "odbl": ("database", "open database"),
    "ofl-1.1": ("font", "(?:sil )?open font"),
    "postgresql": ("postgresql", "postgresql"),
    "python": ("python", "python software foundation"),
    "unlicense": ("unlicense", "(?:the )?unlicense"),
    "upl": ("universal", "universal permissive"),
    "vim": ("vim", "vim"),
    "wtfpl": ("wtfpl", "wtfpl"),
    "zlib": ("zlib", "zlib"),
    "zope-2": ("zope", "zope public"),
}

#: (label, keyword, name) of further spellings, which do not hold the keyword above.
SPELLINGS = (
    ("agpl-3", "affero", "version 3 of the (?:gnu )?affero general public license"),
    ("agpl", " agpl", "(?:gnu )?agpl(?: ?v?3)?"),
    ("gpl-2", "general public", "version 2 of the (?:gnu )?general public license"),
    ("gpl-3", "general public", "version 3 of the (?:gnu )?general public license"),
    ("gpl", "general public", f"{GPL} license"),
    ("lgpl-2.1", "lesser", "version 2 1 of the (?:gnu )?lesser general public license"),
    ("lgpl-3", "lesser", "version 3 of the (?:gnu )?lesser general public license"),
    ("lgpl", "lesser general", "(?:gnu )?lesser general public license"),
    ("lgpl", "library general", "(?:gnu )?library general public license"),
    ("mit", "expat", "expat"),
    ("gpl-2", "gpl", "(?:gnu )?gpl ?v?2(?: 0)?(?: only| or later)?"),
    ("gpl-3", "gpl", "(?:gnu )?gpl ?v?3(?: 0)?(?: only| or later)?"),
    ("lgpl-2.1", "lgpl", "(?:gnu )?lgpl ?v?2 1(?: only| or later)?"),
    ("lgpl-3", "lgpl", "(?:gnu )?lgpl ?v?3(?: 0)?(?: only| or later)?"),
    ("agpl-3", " agpl", "(?:gnu )?agpl ?v?3(?: 0)?(?: only| or later)?"),
    ("mpl-2", "mpl", "mpl ?v?2 0"),
    ("epl-2", "epl", "epl ?v?2 0"),
)

#: (label, keyword, pattern) of licenses known by their own text.
TEXTS = (
    ("boost-1", "hereby granted", "permission is hereby granted free of charge to any person or organization obtaining a copy of the software"),
    ("mit", "hereby granted", "permission is hereby granted free of charge to any person obtaining a copy of this software"),
    ("isc", "hereby granted", "permission to use copy modify and (?:or )?distribute this software for any purpose with or without fee is hereby granted"),
    ("bsd", "binary forms", "redistribution and use in source and binary forms with or without modification are permitted provided that"),
    ("unlicense", "unencumbered", "this is free and unencumbered software released into the public domain"),
    ("apache-2", "in compliance", "you may not use (?:this|these) files? except in compliance with the license"),
    ("bsd-3-clause", "to endorse", "neither the names? of .{1,80}? nor the names of (?:its|their) contributors may be used to endorse"),
    ("zlib", "held liable", "in no event will the authors? be held liable for any damages arising from the use of this software"),
    ("postgresql", "written agreement", "for any purpose without fee and without a written agreement is hereby granted"),
    ("cc0", "waived all", "waived all copyright and related or neighboring rights"),
    ("cddl-1", "common development", "common development and distribution license"),
    ("ms-pl", "accompanying software", "this license governs use of the accompanying software"),
    ("wtfpl", "what the fuck", "do what the fuck you want to"),
    ("cc-by", "attribution", "creative commons attribution(?: [1-4] 0)?(?: international| unported)? licen[cs]e"),
    ("cc-by-sa", "attribution", "creative commons attribution share ?alike(?: [1-4] 0)?(?: international| unported)?"),
    ("cc-by-nd", "attribution", "creative commons attribution no ?deriv(?:atives|s)?(?: [1-4] 0)?"),
    ("cc-by-nc-sa", "attribution", "creative commons attribution non ?commercial share ?alike(?: [1-4] 0)?"),
    ("cc-by-nc-nd", "attribution", "creative commons attribution non ?commercial no ?deriv(?:atives|s)?(?: [1-4] 0)?"),
    ("cc-by-nc", "attribution", "creative commons attribution non ?commercial(?! share| no)(?: [1-4] 0)?"),
    ("cc-by", "cc by", "cc by [1-4] 0"),
    ("cc-by-sa", "cc by", "cc by sa [1-4] 0"),
    ("cc-by-nd", "cc by", "cc by nd [1-4] 0"),
    ("cc-by-nc-sa", "cc by", "cc by nc sa [1-4] 0"),
    ("cc-by-nc-nd", "cc by", "cc by nc nd [1-4] 0"),
)

#: Ways of citing a license, strongest first: (pattern around the name, weight of a find).
#: Where the name is a group, other licenses may be named before it, so only the name counts as found.
CITATIONS = (
    ("spdx license identifier {}", 1.0),
    ("spdx license identifier (?:[a-z0-9]+ ){{1,12}}?(?:or|and) ({})", 1.0),
    ("(?:licensed|released|distributed|published|available|provided) under (?:the )?(?:terms (?:and conditions )?of )?(?:the )?{}(?: license)?", 0.95),
    ("(?:subject to|governed by|covered by) (?:the )?(?:terms (?:and conditions )?of )?(?:the )?{}(?: license)?", 0.9),
    ("under (?:the )?(?:terms (?:and conditions )?of )?(?:the )?{} licen[cs]e", 0.85),
    ("dual licen[cs]ed (?:under )?(?:the )?{}", 0.85),
    ("licen[cs]ed (?:under )?(?:the )?(?:[a-z0-9]+ ){{1,8}}?(?:or|and) (?:the )?({})", 0.8),
    ("{} licen[cs]ed", 0.7),
    ("licen[cs]e {}", 0.6),
    ("{} licen[cs]e", 0.5),
)

#: Every citation and every license text holds one of these.
CITING = (
    b"licen", b" under ", b"subject to", b"governed by", b"covered by", b"hereby granted", b"binary forms", b"unencumbered",
    b" cc by ", b"attribution", b"to endorse", b"held liable", b"waived all", b"what the fuck",
)

_SEPARATORS = bytes(b if b in range(0x30, 0x3A) or b in range(0x61, 0x7B) or b > 0x7F else 0x20 for b in range(256))
_FOLD = bytes(_SEPARATORS[b + 32 if b in range(0x41, 0x5B) else b] for b in range(256))

FINDINGS = (
    "struct<n_words:bigint,n_base:bigint,first_word:bigint,last_word:bigint,"
    "base_labels:array<string>,labels:array<string>,score:double>"
)


@dataclass(frozen=True)
class Rule:
    rank: int
    keyword: bytes
    pattern: re.Pattern
    label: str
    weight: float


def rules() -> tuple[Rule, ...]:
    """All signatures in order of rank; names with a version rank before those without."""
    names = [(label, *x) for label, x in NAMES.items()] + list(SPELLINGS)
    cited = [
        # A name with the word in it needs no other "license" after it.
        (label, keyword, (form.removesuffix(" licen[cs]e") if "public license" in name else form).format(name), weight)
        for form, weight in CITATIONS
        for label, keyword, name in sorted(names, key=lambda x: (not x[0][-1].isdigit(), -len(x[2])))
    ]
    return tuple(
        Rule(i, k.encode(), re.compile(rf"(?<= ){pattern}(?= )".encode()), label, weight)
        for i, (label, k, pattern, weight) in enumerate([*((*x, 0.95) for x in TEXTS), *cited])
    )


def detections(padded: bytes, signatures: Sequence[Rule]) -> list[tuple[int, int, str, float]]:
    """(start, end, label, weight) in a text of words with a space around each,
    without those inside a detection of higher rank."""
    if not any(w in padded for w in CITING):
        return []
    present = {k: k in padded for k in {r.keyword for r in signatures}}
    kept: list[tuple[int, int, str, float]] = []
    #: Where kept detections start, in order, and how far those up to each one reach.
    starts: list[int] = []
    reach: list[int] = []
    for rule in signatures:
        if not present[rule.keyword]:
            continue
        new = []
        for m in rule.pattern.finditer(padded):
            start, end = m.span(rule.pattern.groups)
            before = bisect_right(starts, start)
            if not before or reach[before - 1] < end:
                new.append((start, end, rule.label, rule.weight))
        if new:
            kept = sorted(kept + new)
            starts = [start for start, *_ in kept]
            reach = list(accumulate((end for _, end, *_ in kept), max))
    return kept


def scan(text: str | None, signatures: Sequence[Rule] | None = None) -> dict:
    """Findings for one text, by ``rules`` or the given ones; word positions count from 0."""
    words = (text or "").encode().translate(_FOLD).split()
    padded = b" " + b" ".join(words) + b" "
    places, found = [], set()
    for phrase, label in PHRASES.items():
        wanted = b" " + phrase.encode() + b" "
        at, before, word = padded.find(wanted), 0, 0
        while at >= 0:
            word += padded.count(b" ", before, at)
            places.append(word)
            found.add(label)
            at, before = padded.find(wanted, at + 1), at
    cited = detections(padded, rules() if signatures is None else signatures)
    return {
        "n_words": len(words),
        "n_base": len(places),
        "first_word": min(places, default=None),
        "last_word": max(places, default=None),
        "base_labels": sorted(found),
        "labels": sorted(found | {label for _, _, label, _ in cited}),
        "score": max([0.9 if places else 0.0, *(w for *_, w in cited)]),
    }


def license_findings(text: Column) -> Column:
    """Struct of findings for each text of a column."""

    @F.arrow_udf(FINDINGS)
    def findings(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kind = pa.struct(
            [(n, pa.int64()) for n in ("n_words", "n_base", "first_word", "last_word")]
            + [("base_labels", pa.list_(pa.string())), ("labels", pa.list_(pa.string())), ("score", pa.float64())]
        )
        signatures = rules()
        for texts in batches:
            yield pa.array([scan(t.as_py(), signatures) for t in texts], type=kind)

    return findings(text)


def document_licenses(docs: DataFrame) -> DataFrame:
    """License labels of every document, with the places of the fixed phrases."""
    return docs.select("doc_id", license_findings(F.col("text")).alias("f")).select(
        "doc_id", "f.n_words", "f.n_base", "f.first_word", "f.last_word",
        F.array_join("f.base_labels", ",").alias("base_labels"),
        F.array_join("f.labels", ",").alias("labels"), "f.score",
    )
