"""The column rules written as DuckDB SQL expressions.

They state the same rules as the Spark column functions in plain SQL, for the
reference SQL that tests compare each query with. Each builder takes the SQL
text of its input expression and returns the SQL text of the result.
"""

from __future__ import annotations

# Unicode white space (the 9-13 controls, U+0085 and the separators \pZ) and U+001C..U+001F.
WS = r"[\t\n\x0B\f\r\x{85}\pZ\x{1c}-\x{1f}]"

PARTICLES_SQL = "('d', 'l', 'de', 'du', 'des', 'la', 'le', 'les')"
TRUE_SQL = "('true', 'vrai', 'oui', 'o', 'yes', 'y', 't', 'x', '✓', '✔', 'publié', 'published')"
FALSE_SQL = "('false', 'faux', 'non', 'n', 'no', 'f', '✗', '×', 'non publié', 'unpublished')"


def clean_text(x: str) -> str:
    return f"trim(regexp_replace({x}, '{WS}+', ' ', 'g'))"


def trim_ws(x: str) -> str:
    return f"regexp_replace({x}, '^{WS}+|{WS}+$', '', 'g')"


def name_case(x: str) -> str:
    low = f"lower({clean_text(x)})"
    cap = (
        f"array_to_string(list_transform(regexp_extract_all({low}, '\\p{{L}}+|\\P{{L}}+'), "
        "lambda t: CASE WHEN regexp_matches(t, '^\\p{L}') THEN upper(t[1]) || t[2:] ELSE t END), '')"
    )
    return (
        f"array_to_string(list_transform(regexp_extract_all({cap}, '[\\p{{L}}\\p{{N}}_]+|[^\\p{{L}}\\p{{N}}_]+'), "
        f"lambda w: CASE WHEN lower(w) IN {PARTICLES_SQL} THEN lower(w) ELSE w END), '')"
    )


def fold(x: str) -> str:
    return f"lower(strip_accents(coalesce({x}, '')))"


def _valid_date(y: str, m: str, d: str) -> str:
    leap = f"(({y} % 4 = 0 AND {y} % 100 <> 0) OR {y} % 400 = 0)"
    days = f"(CASE WHEN {m} = 2 THEN CASE WHEN {leap} THEN 29 ELSE 28 END WHEN {m} IN (4, 6, 9, 11) THEN 30 ELSE 31 END)"
    return (
        f"CASE WHEN {m} BETWEEN 1 AND 12 AND {y} BETWEEN 1 AND 9999 AND {d} BETWEEN 1 AND {days} "
        f"THEN make_date({y}, {m}, {d}) END"
    )


def _by_pattern(t: str, pattern: str, yi: int, mi: int, di: int) -> str:
    def part(i: int) -> str:
        return f"CAST(regexp_extract({t}, '{pattern}', {i}) AS INTEGER)"

    return f"CASE WHEN regexp_matches({t}, '{pattern}') THEN {_valid_date(part(yi), part(mi), part(di))} END"


DATE_PATTERNS = (
    (r"^(\d{4})-(\d{1,2})-(\d{1,2})$", 1, 2, 3, "yyyy-M-d"),
    (r"^(\d{1,2})/(\d{1,2})/(\d{4})$", 3, 2, 1, "d/M/yyyy"),
    (r"^(\d{1,2})-(\d{1,2})-(\d{4})$", 3, 2, 1, "d-M-yyyy"),
    (r"^(\d{1,2})/(\d{1,2})/(\d{4})$", 3, 1, 2, "M/d/yyyy"),
    (r"^(\d{4})/(\d{1,2})/(\d{1,2})$", 1, 2, 3, "yyyy/M/d"),
    (r"^(\d{4})-(\d{2})-(\d{2})[ T]([01]\d|2[0-3]):[0-5]\d(:[0-5]\d(\.\d+)?)?$", 1, 2, 3, "datetime"),
    (r"^(\d{1,2})\.(\d{1,2})\.(\d{4})$", 3, 2, 1, "d.M.yyyy"),
    (r"^(\d{4})(\d{2})(\d{2})$", 1, 2, 3, "yyyyMMdd"),
)


def parse_date(x: str) -> str:
    t = trim_ws(x)
    return "coalesce(" + ", ".join(_by_pattern(t, p, y, m, d) for p, y, m, d, _ in DATE_PATTERNS) + ")"


def date_format_name(x: str) -> str:
    t = trim_ws(x)
    whens = " ".join(
        f"WHEN {_by_pattern(t, p, y, m, d)} IS NOT NULL THEN '{name}'" for p, y, m, d, name in DATE_PATTERNS
    )
    return f"CASE WHEN {x} IS NULL THEN NULL WHEN {t} = '' THEN 'empty' {whens} ELSE 'unreadable' END"


def parse_integer(x: str) -> str:
    t = trim_ws(x)
    p = r"^([+-]?\d+)(?:\.0*)?$"
    return f"CASE WHEN regexp_matches({t}, '{p}') THEN TRY_CAST(regexp_extract({t}, '{p}', 1) AS INTEGER) END"


def parse_boolean(x: str) -> str:
    t = f"lower({trim_ws(x)})"
    return (
        f"CASE WHEN regexp_matches({t}, '^1(\\.0+)?$') OR {t} IN {TRUE_SQL} THEN true "
        f"WHEN regexp_matches({t}, '^0(\\.0+)?$') OR {t} IN {FALSE_SQL} THEN false END"
    )


def null_sentinel(x: str) -> str:
    t = trim_ws(x)
    return f"CASE WHEN upper({t}) IN ('', 'NULL') THEN NULL ELSE {t} END"


def strict_boolean(x: str) -> str:
    t = trim_ws(x)
    return f"CASE WHEN {t} = 'True' THEN true WHEN {t} = 'False' THEN false END"


def strict_date(x: str) -> str:
    return _by_pattern(x, r"^(\d{4})-(\d{2})-(\d{2})$", 1, 2, 3)


def strict_integer(x: str) -> str:
    return f"CASE WHEN regexp_matches({x}, '^[+-]?\\d+$') THEN TRY_CAST({x} AS INTEGER) END"


def sentinel_trim(x: str) -> str:
    return f"CASE WHEN trim({x}) IN ('', 'NULL', 'null') THEN NULL ELSE trim({x}) END"
