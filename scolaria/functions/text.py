"""Text column functions: white space, accent folding, name case, null sentinels.

Every function maps Column -> Column and stays inside the JVM, so it runs in
whole-stage code generation and never ships rows to Python.
"""

from __future__ import annotations

import functools
import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space (Java's White_Space property: space, tab, line breaks,
# no-break space and the other space separators) plus the four information
# separators U+001C to U+001F, which Python's str.split() also treats as space.
WHITE_SPACE_RUN = r"[\p{IsWhite_Space}\x{1C}-\x{1F}]+"
# A run of white space other than one plain space.
_UNTIDY_RUN = r"[\p{IsWhite_Space}\x{1C}-\x{1F}](?:[\p{IsWhite_Space}\x{1C}-\x{1F}]+|(?<! ))"
_OUTER_WHITE_SPACE = r"^[\p{IsWhite_Space}\x{1C}-\x{1F}]+|[\p{IsWhite_Space}\x{1C}-\x{1F}]+$"

# French name particles written in lower case wherever they stand.
NAME_PARTICLES = ("d", "l", "de", "du", "des", "la", "le", "les")

# Texts that spreadsheet users and tools write for a missing value.
MISSING_MARKERS = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA",
    "NULL", "NaN", "None", "n/a", "nan", "null",
)

# Null sentinels of the clean text export, compared after trimming and upper-casing.
NULL_TOKENS = ("", "NULL")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_white_space(c: Column | str) -> Column:
    """Remove leading and trailing Unicode white space (not only ASCII spaces).

    Only texts with white space at an end are searched, which spares long texts.
    """
    c = _col(c)
    ends = F.concat(F.left(c, F.lit(1)), F.right(c, F.lit(1)))
    return F.when(ends.rlike(WHITE_SPACE_RUN), F.regexp_replace(c, _OUTER_WHITE_SPACE, "")).otherwise(c)


def missing_to_null(c: Column | str) -> Column:
    """Null for a text that is exactly one of ``MISSING_MARKERS``."""
    return F.when(~_col(c).isin(*MISSING_MARKERS), _col(c))


def clean_text(c: Column | str) -> Column:
    """Collapse every run of Unicode white space to one space and trim.

    A blank cell becomes the empty string, null stays null; nothing else changes.
    """
    return F.trim(F.regexp_replace(_col(c), _UNTIDY_RUN, " "))


def _particle_pattern(initial: str, tails: list[str]) -> str:
    alternatives = "|".join(t for t in tails if t)
    tail = f"(?:{alternatives})?" if alternatives else ""
    return rf"(?<![\p{{L}}\p{{N}}_]){initial}(?={tail}(?![\p{{L}}\p{{N}}_]))"


# Marks the start of each run of letters that follows another character, so that
# initcap (which capitalises after a space) capitalises every run; U+FDD0 is a
# Unicode noncharacter, never found in text.
_RUN_MARK = "\ufdd0 "
_SHARP_S = "\ufdd1"


def name_case(c: Column | str, particles: tuple[str, ...] = NAME_PARTICLES) -> Column:
    """Name case: clean, lower-case, capitalise each run of letters, then
    lower-case the particle words (runs of letters, digits and underscore).

    JEAN-PIERRE -> Jean-Pierre, D'ARC -> d'Arc, DE LA TOUR -> de la Tour.
    """
    lowered = F.lower(clean_text(c))
    # ß has no capital of one letter, so it stands aside while words are capitalised.
    marked = F.translate(F.regexp_replace(lowered, r"(?<=\P{L})(?=\p{L})", _RUN_MARK), "ß", _SHARP_S)
    out = F.translate(F.replace(F.initcap(marked), F.lit(_RUN_MARK), F.lit("")), _SHARP_S, "ß")
    # After capitalisation a particle reads "De", "La", ...: only its first letter
    # differs from the lower-case form, so one replacement per initial suffices.
    by_initial: dict[str, list[str]] = {}
    for p in particles:
        by_initial.setdefault(p[0], []).append(p[1:])
    for initial, tails in sorted(by_initial.items()):
        out = F.regexp_replace(out, _particle_pattern(initial.upper(), tails), initial)
    return out


@functools.lru_cache(maxsize=1)
def _fold_tables() -> tuple[str, str, str, list[str], list[str]]:
    """Tables for NFKD decomposition with combining marks removed, built by rule
    from Python's Unicode database.

    Returns (translate source, translate target, expanding characters, map keys,
    map values). The translate pair maps each character whose decomposition
    leaves one base character to that character and deletes combining marks
    and characters that leave nothing; characters that expand to several go
    through the map.
    """
    one_from, one_to, deleted = [], [], []
    multi_keys, multi_values = [], []
    for cp in range(0x110000):
        if 0xD800 <= cp <= 0xDFFF:
            continue
        ch = chr(cp)
        if unicodedata.combining(ch):
            deleted.append(ch)
            continue
        decomposed = unicodedata.normalize("NFKD", ch)
        if decomposed == ch:
            continue
        stripped = "".join(x for x in decomposed if not unicodedata.combining(x))
        if len(stripped) == 1:
            one_from.append(ch)
            one_to.append(stripped)
        elif not stripped:
            deleted.append(ch)
        else:
            multi_keys.append(ch)
            multi_values.append(stripped)
    return (
        "".join(one_from) + "".join(deleted),
        "".join(one_to),
        "".join(multi_keys),
        multi_keys,
        multi_values,
    )


def fold_accents(c: Column | str) -> Column:
    """NFKD-decompose, drop combining marks and lower-case; null becomes "".

    Hélène -> helene, while œ, ø and ß have no decomposition and stay. One
    translate does the one-to-one decompositions and the deletions; characters
    that expand to several (ﬁ -> fi) go through a map lookup, taken only by the
    rare strings that hold one.
    """
    src, dst, expanding, multi_keys, multi_values = _fold_tables()
    s = F.coalesce(_col(c), F.lit(""))
    has_expanding = F.length(F.translate(s, expanding, "")) != F.length(s)
    # One string literal parsed into a map: the plan carries a single constant
    # instead of an expression with thousands of children.
    expansions = F.str_to_map(
        F.lit("\u0002".join(f"{k}\u0001{v}" for k, v in zip(multi_keys, multi_values))),
        F.lit("\u0002"),
        F.lit("\u0001"),
    )
    expanded = F.when(
        has_expanding,
        F.array_join(
            F.transform(F.split(s, ""), lambda ch: F.coalesce(F.element_at(expansions, ch), ch)),
            "",
        ),
    ).otherwise(s)
    return F.lower(F.translate(expanded, src, dst))


def null_sentinels(c: Column | str) -> Column:
    """Trim white space; the empty string and NULL in any case become null."""
    t = trim_white_space(c)
    longer = F.length(t) > max(map(len, NULL_TOKENS))
    return F.when(longer | ~F.upper(t).isin(*NULL_TOKENS), t)


def blank_to_null(c: Column | str) -> Column:
    """SQL NULLIF(c, '')."""
    return F.nullif(_col(c), F.lit(""))


def trimmed_sentinel_to_null(c: Column | str) -> Column:
    """Trim spaces, then null the empty string and the two spellings NULL and null."""
    t = F.trim(_col(c))
    return F.when(~t.isin("", "NULL", "null"), t)
